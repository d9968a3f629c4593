"""A stored train/test split, reused across runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _saved(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return None
    if "split" not in df.columns:
        return None
    sides = {r["split"] for r in df.select("split").distinct().collect()}
    return df if {"train", "test"} <= sides else None


def load_or_prepare_split(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the split saved at ``path`` (partitioned by ``split``) when it
    holds both sides; otherwise build, save and read it back.

    ``origin`` tells which happened ('reused' or 'rebuilt').
    """
    saved = _saved(spark, path)
    origin = "reused"
    if saved is None:
        fresh = build()
        cols = fresh.columns
        fresh.repartition("split").write.mode("overwrite").partitionBy("split").parquet(path)
        saved = spark.read.parquet(path).select(*cols)
        origin = "rebuilt"
    else:
        cols = [c for c in saved.columns if c != "split"]
        order = ["municipality_id", "year", "split"] + [c for c in cols if c not in ("municipality_id", "year")]
        saved = saved.select(*order)
    return saved.withColumn("origin", F.lit(origin))
