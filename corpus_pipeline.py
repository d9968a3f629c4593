"""From raw documents to sharded training text.

``STAGES`` names the steps in order. Each takes the session, the documents that
the step before kept, and the folder of the other tables. ``run`` applies them all
and writes the result of each step, so that a later one never repeats it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm import benchmark, jaccard, language, mixing, sharding
from panelforge.llm.queries import DOMAINS, domain
from panelforge.llm.tables import stored, table


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    labeller = language.fit_language_labeller(docs)
    return language.keep_identified(docs, language.language_of(labeller, spark))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return benchmark.decontaminate(docs, table(spark, root, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out toxic text and repeat the scarcer of good and plain text up to 85 % good and 15 % plain."""
    model = mixing.fit_domains(docs, table(spark, root, "labels"), domain(), DOMAINS)
    return mixing.mixed(docs, model, {"good": 0.85, "plain": 0.15}, keep=True)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the shard of each document, among eight."""
    return docs.withColumn("shard", sharding.shard_of("doc_id", 8))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_text),
    ("mixture", mix_domains),
    ("shards", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` in ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
