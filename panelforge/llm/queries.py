"""The operators of this subpackage applied to whole tables, as functions of (spark, root)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm import benchmark, infill, jaccard, language, lines, mixing, neighbours, pii, quality, secrets, sharding, trie
from panelforge.llm.tables import table

DOMAINS = ["good", "plain", "toxic"]


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 4-word shingles overlap by 85 % or more."""
    return jaccard.near_duplicates(table(spark, root, "documents"), width=4, percent=85).select("doc_id", "n_shingles", "component_id")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data, with a digest of the four basic kinds."""
    found = table(spark, root, "documents").select("doc_id", pii.personal_data("text").alias("s"))
    base = F.filter("s", lambda s: s["kind"].isin(pii.BASE_KINDS))
    return found.select("doc_id", *[_count(F.col("s"), k).alias(f"n_{k}") for k in pii.BASE_KINDS],
                        F.sha2(pii.span_list(base), 256).alias("base_sha256"), pii.span_list(F.col("s")).alias("spans"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that occur more than once in the corpus, up to two edits apart."""
    return lines.repeated_lines(table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    label = language.language_of(language.fit_language_labeller(docs.where(~held_out)), spark)
    return (docs.select("doc_id", held_out.alias("held_out"), label("text").alias("l"))
            .select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    found = benchmark.with_benchmark_hits(table(spark, root, "documents"), table(spark, root, "benchmark")).select("doc_id", "found")
    items = F.array_sort(F.transform("found.items", lambda i: i.cast("string")))
    return found.select("doc_id", "found.n_words", benchmark.hit_words("found").alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("found.hits") > 0).alias("contaminated"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest_neighbours(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document, with a digest of the basic kinds and how many are live or copied examples."""
    found = secrets.secret_scan(table(spark, root, "documents"))
    place = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(secrets.BASE_KINDS))
    live = F.size(F.filter("secrets", lambda s: s["live"])).cast("long")
    return found.select("doc_id", *[_count(F.col("secrets"), k).alias(f"n_{k}") for k in secrets.BASE_KINDS],
                        F.sha2(place(base), 256).alias("base_sha256"), place(F.col("secrets")).alias("spans"),
                        live.alias("n_live"), (F.size("secrets") - live).alias("n_examples"))


def domain(labels_quality: str = "quality", labels_toxic: str = "toxic") -> Column:
    """Domain of a labelled document: toxic, good or plain; null without a label."""
    return (F.when(F.col(labels_toxic) == 1, "toxic").when(F.col(labels_quality) == 1, "good").when(F.col(labels_quality) == 0, "plain"))


def mixture_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to use each document for 85 % good, 15 % plain and no toxic text."""
    docs = table(spark, root, "documents")
    model = mixing.fit_domains(docs, table(spark, root, "labels"), domain(), DOMAINS)
    return mixing.document_rates(docs, model, {"good": 0.85, "plain": 0.15})


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard of each document among eight, and among nine."""
    return (sharding.assign_shards(table(spark, root, "documents"), 8)
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels; 1 is predicted from a score of 0.7."""
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality.fit_quality(docs, table(spark, root, "labels").where(~held_out), at_cut=0.7)
    return (docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text").cast("string")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def conversation_trie(spark: SparkSession, root: str) -> DataFrame:
    """Shared beginnings of all conversations, after each took over up to five opening turns of the first of its hundred."""
    own = trie.turns(table(spark, root, "conversations"))
    opening = F.crc32(F.col("conv_id").cast("string")) % 6
    return trie.prefix_trie(trie.with_shared_openings(own, F.expr("conv_id - conv_id % 100"), opening, longest=5))


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut in three for filling in the middle, with digests of the result and of the text restored from it."""
    cut = infill.fill_in_middle(table(spark, root, "documents"))
    part = lambda chars: F.when(F.col("infill.form") != "plain", chars)
    return cut.select("doc_id", F.col("infill.units").alias("n"), "infill.form", part(F.col("infill.first")).alias("prefix_chars"),
                      part(F.expr("infill.second - infill.first")).alias("middle_chars"), F.sha2("infill.output", 256).alias("output_sha256"),
                      F.sha2(infill.restored(), 256).alias("restored_sha256"))
