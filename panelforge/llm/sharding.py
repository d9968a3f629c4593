"""Stable shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone; there is no
ring table to keep. Appending a shard moves only the rows that it takes over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from panelforge.llm.tables import stored, text_or_empty

ROWS_PER_PART = 1 << 16
# Jumps grow with the logarithm of the shard count; 32-bit counts never come near this many.
MOST_JUMPS = 256

_UNSIGNED = T.DecimalType(20, 0)


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards - 1`` of a bigint key.

    Follows the published function: a 64-bit linear congruential generator
    seeded with the key draws where the key jumps to as shards are added; the
    last jump below ``shards`` counts. Decimals hold the unsigned products.
    """
    state = lambda k, b, j: F.struct(k.cast(_UNSIGNED).alias("k"), b.alias("b"), j.alias("j"))
    whole = F.lit("18446744073709551616").cast(_UNSIGNED)
    upper = F.lit(1 << 33).cast(_UNSIGNED)

    def jump(s: Column, _: Column) -> Column:
        k = ((s["k"] * F.lit("2862933555777941757").cast(T.DecimalType(19, 0)) + 1) % whole).cast(_UNSIGNED)
        high = (k - k % upper).cast("double") / float(1 << 33) + 1
        return F.when(s["j"] >= shards, s).otherwise(
            state(k, s["j"], F.floor((s["j"] + 1) * (F.lit(float(1 << 31)) / high)).cast("long")))

    seed = key.cast(_UNSIGNED)
    seed = F.when(key < 0, seed + whole).otherwise(seed)
    start = state(seed, F.lit(-1).cast("long"), F.lit(0).cast("long"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS))), start, jump, lambda s: s["b"].cast("int"))


def shard_of(key: str, shards: int) -> Column:
    """Shard of any column; null keys are a key of their own."""
    return jump_shard(F.xxhash64(F.col(key)), shards)


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document with its shard and its place in it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus one), ``text_crc32``,
    ``shard``, ``slot`` (0, 1, 2 … within the shard, without gaps) and
    ``grown_shard``, the shard once one more is appended. Null texts count as
    empty; rows that repeat a doc_id share its shard and have slots of their own.

    Slots are numbered within parts of a shard and shifted by the sizes of the
    parts before, so no task sorts a whole shard.
    """
    text = text_or_empty()
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
                  .withColumns({"shard": shard_of("doc_id", shards), "grown_shard": shard_of("doc_id", shards + 1)}), "shards")
    parts = rows.count() // ROWS_PER_PART + 1
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    offsets = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    return (rows.withColumn("row", within).join(offsets, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("row") - 1).alias("slot"), "grown_shard"))


def write_shards(docs: DataFrame, path: str, shards: int = 8, key: str = "doc_id") -> None:
    """Write ``docs`` as Parquet, one folder per shard; large shards are split over tasks."""
    docs.withColumn("shard", shard_of(key, shards)).hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
