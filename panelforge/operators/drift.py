"""How far the columns of a modelling table have moved between its training and test side."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.operators.ranking import value_buckets

SIDES = ["train", "test"]


def feature_drift(split: DataFrame, numbers: list[str], texts: list[str]) -> DataFrame:
    """Missing share, mean and distance between the sides, one row per column.

    The distance goes from 0 (same distribution) to 1. For ``numbers`` it is the largest gap between the two cumulative
    distributions (Kolmogorov-Smirnov), for ``texts`` half the sum of the differences between the shares of each value
    (total variation). Nulls count only as missing. Without a value on one side the distance is null.
    """
    items = [F.struct(F.lit(c).alias("column_name"), F.lit(c in numbers).alias("is_number"),
                      (F.col(c) if c in numbers else F.lit(None)).cast("double").alias("number"),
                      F.col(c).cast("string").alias("written")) for c in numbers + texts]
    long = split.select("split", F.explode(F.array(*items)).alias("x")).select("split", "x.*")
    values = long.groupBy("column_name", "is_number", "number", "written").agg(*[F.count_if(F.col("split") == s).alias(s) for s in SIDES])

    known = F.col("written").isNotNull()
    totals = values.groupBy("column_name").agg(
        F.min("number").alias("low"), F.max("number").alias("high"),
        *[F.sum(s).alias(f"{s}_rows") for s in SIDES], *[F.sum(F.when(known, F.col(s)).otherwise(0)).alias(f"{s}_known") for s in SIDES],
        *[F.sum(F.col("number") * F.col(s)).alias(f"{s}_sum") for s in SIDES])

    # Running counts over ordered buckets of values, so that a column with very many values is not sorted in one task.
    bucket = F.coalesce(value_buckets("number", F.col("low"), F.col("high"), 256), F.pmod(F.hash("written"), F.lit(256)))
    placed = values.where(known).join(F.broadcast(totals), "column_name").withColumn("bucket", bucket)
    earlier = Window.partitionBy("column_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("column_name", "bucket").agg(*[F.sum(s).alias(s) for s in SIDES])
               .select("column_name", "bucket", *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in SIDES]))
    within = Window.partitionBy("column_name", "bucket").orderBy("number")
    gap = lambda count: F.abs(F.try_divide(count("train"), F.col("train_known")) - F.try_divide(count("test"), F.col("test_known")))
    gaps = placed.join(F.broadcast(offsets), ["column_name", "bucket"]).select(
        "column_name", "is_number", gap(F.col).alias("apart"), gap(lambda s: F.col(f"{s}_before") + F.sum(s).over(within)).alias("apart_up_to"))
    distance = gaps.groupBy("column_name").agg(F.round(F.when(F.first("is_number"), F.max("apart_up_to")).otherwise(F.sum("apart") / 2), 6).alias("distance"))

    return totals.join(distance, "column_name", "left").select(
        "column_name", *[F.try_divide(F.col(f"{s}_rows") - F.col(f"{s}_known"), F.col(f"{s}_rows")).alias(f"{s}_missing") for s in SIDES],
        *[F.try_divide(F.col(f"{s}_sum"), F.col(f"{s}_known")).alias(f"{s}_mean") for s in SIDES], "distance")
