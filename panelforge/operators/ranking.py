"""Global positions and running sums without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row to one
task. Here rows are first assigned to ordered buckets; bucket sizes (one
row per bucket) give each bucket's offset, and rows are numbered inside
their bucket with a window partitioned by bucket. The bucket must be
monotone in the order: every row of a smaller bucket sorts before every
row of a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_BITS = 10


def hash_bucket(*cols, bits: int = HASH_BUCKET_BITS) -> Column:
    """Top bits of a 64-bit hash, shifted to be non-negative (monotone in the hash)."""
    h = F.xxhash64(*cols)
    return F.shiftrightunsigned(h, 64 - bits).cast("int")


def signed_hash_order(*cols) -> Column:
    """A hash whose signed order agrees with :func:`hash_bucket`'s buckets."""
    h = F.xxhash64(*cols)
    return F.shiftrightunsigned(h, 1)


def global_positions(df: DataFrame, bucket: Column, order: list[Column], partition_cols: list[str] | None = None,
                     out: str = "position") -> DataFrame:
    """0-based position of each row in ``order`` (within ``partition_cols``)."""
    parts = list(partition_cols or [])
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    # The window runs over bucket counts (one row per bucket), not rows.
    wb = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, "_bucket", F.coalesce(F.sum("_bn").over(wb), F.lit(0)).alias("_off"))
    j = b.join(F.broadcast(offsets), on=[*parts, "_bucket"])
    wr = Window.partitionBy(*parts, "_bucket").orderBy(*order)
    return j.withColumn(out, F.col("_off") + F.row_number().over(wr) - 1).drop("_bucket", "_off")


def value_buckets(col: str, lo: Column, hi: Column, n: int = 1024, descending: bool = False) -> Column:
    """Range bucket of a numeric column between ``lo`` and ``hi`` (monotone)."""
    x = F.col(col)
    width = F.greatest(hi - lo, F.lit(1e-300))
    b = F.least(F.floor((x - lo) / width * n), F.lit(n - 1)).cast("int")
    return (F.lit(n - 1) - b) if descending else b
