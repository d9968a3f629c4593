"""Cross-validation folds and balanced class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.operators.ranking import global_positions, hash_bucket, signed_hash_order


def group_folds(train: DataFrame, k: int = 5, group_col: str = "group_id", seed: int = 42) -> DataFrame:
    """Fold in 0..k'-1 per row, k' = min(k, groups); a group never spans two folds.

    Groups are ordered by size (largest first), then by a seeded hash of
    the group id, and dealt round-robin: fold sizes then differ by at most
    the largest group's size, every fold is non-empty, and the assignment
    depends only on the data, never on partitioning.
    """
    groups = train.groupBy(group_col).agg(F.count(F.lit(1)).alias("_size"))
    n_groups = groups.agg(F.count(F.lit(1))).scalar()
    kk = F.least(F.lit(k), n_groups)
    bucket = F.struct((-F.col("_size")).alias("s"), hash_bucket(F.lit(seed), F.col(group_col)).alias("h"))
    ranked = global_positions(groups, bucket, [signed_hash_order(F.lit(seed), F.col(group_col)), F.col(group_col)])
    folds = ranked.select(group_col, F.pmod(F.col("position"), kk).cast("int").alias("fold"))
    return train.join(folds, group_col)


def stratified_folds(train: DataFrame, k: int = 5, seed: int = 42, label_col: str = "label") -> DataFrame:
    """k class-balanced folds: rows of each label, in a seeded hash order, dealt round-robin.

    Per label, fold counts differ by at most one; the order is a hash of
    (seed, id, year), so it is reproducible and partition-independent.
    """
    key = [F.lit(seed), F.col("municipality_id"), F.col("year")]
    ranked = global_positions(train, hash_bucket(*key), [signed_hash_order(*key), F.col("municipality_id"),
                                                          F.col("year")], partition_cols=[label_col])
    return ranked.withColumn("fold", F.pmod(F.col("position"), F.lit(k)).cast("int")).drop("position")


def class_weights(train: DataFrame, label_col: str = "label") -> DataFrame:
    """Balanced weights n / (2 * n_c) per label present."""
    counts = train.groupBy(label_col).agg(F.count(F.lit(1)).alias("rows"))
    n = train.agg(F.count(F.lit(1))).scalar()
    return counts.select(F.col(label_col).cast("int").alias("label"), F.col("rows").cast("bigint"),
                         (n / (2.0 * F.col("rows"))).alias("weight"))


def with_class_weights(train: DataFrame, label_col: str = "label", out: str = "weight") -> DataFrame:
    """Attach the balanced weight of each row's label (weights of these rows only)."""
    w = class_weights(train, label_col).select(F.col("label").alias(label_col), F.col("weight").alias(out))
    return train.join(F.broadcast(w), label_col)
