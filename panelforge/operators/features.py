"""Labels, leakage control, derived features and the temporal split.

All steps are ``DataFrame -> DataFrame`` transforms over the panel. Only
column names and a few fitted scalars (medians, means, category lists of
the chosen features) ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.schema import LEVEL_COLS, REGIONS

# Outcome columns that would leak the label into the features: the rate
# itself, the score, the base rate and band of the target, and the gaps.
LEAKAGE_COLUMNS = [
    "literacy_rate", "avg_portuguese_score", "municipality_target_base_rate",
    "municipality_target_literacy_level", "gap_municipality", "gap_state", "gap_national",
    "reached_target_municipality",
]
# Columns that are identifiers, outcomes or metadata rather than candidate features.
NON_CANDIDATES = ["municipality_id", "year", "municipality_name", "source", "literacy_rate", "avg_portuguese_score",
                  "municipality_target_base_rate", "municipality_target_literacy_level"]
# The honest feature set, in model order.
ALLOWLIST = ["state_name", "region", "municipality_target_participation_rate", "state_target_participation_rate",
             "state_target_literacy_2024", "region_code"]
DERIVED_COLS = ["has_all_levels", "low_levels_sum", "high_levels_sum", "target_diff", "has_target_2024",
                "region_code"]
SPLIT_COLS = ["municipality_id", "year", "split", "label", "group_id"]


class SplitError(ValueError):
    """An unsupported split strategy or an empty side."""


def label_vs_target(panel: DataFrame, target_col: str = "municipality_target_literacy_2024") -> DataFrame:
    """label = 1 when the rate reaches the 2024 target, for rows of every year.

    Rows missing the rate or the target are dropped. If the 2024 column is
    absent the own-year municipality target is used.
    """
    if target_col not in panel.columns:
        target_col = "target_municipality"
    rows = panel.where(F.col("literacy_rate").isNotNull() & F.col(target_col).isNotNull())
    return rows.withColumn("target_2024", F.col(target_col)).withColumn(
        "label", (F.col("literacy_rate") >= F.col("target_2024")).cast("int"))


def default_threshold(panel: DataFrame) -> Column:
    """Median of the non-null rates over all rows and years (scalar subquery)."""
    return panel.agg(F.median("literacy_rate")).scalar()


def label_vs_threshold(panel: DataFrame, threshold: float | None = None) -> DataFrame:
    """label = 1 when the rate reaches the threshold; a null rate gets 0."""
    if threshold is not None and threshold > 100:
        raise ValueError(f"threshold {threshold} is above 100")
    t = F.lit(float(threshold)) if threshold is not None else default_threshold(panel)
    return panel.select("*", t.cast("double").alias("threshold")).withColumn(
        "label", F.coalesce(F.col("literacy_rate") >= F.col("threshold"), F.lit(False)).cast("int"))


def drop_leakage(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in LEAKAGE_COLUMNS if c in df.columns])


def _sum_skip_nulls(cols: list[str]) -> Column:
    arr = F.array_compact(F.array(*[F.col(c) for c in cols]))
    return F.when(F.size(arr) > 0, F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x))


def derived_features(df: DataFrame) -> DataFrame:
    """Add coverage flag, level sums, target difference, target flag and region code.

    Each feature is added only when its inputs exist.
    """
    cols = set(df.columns)
    new: dict[str, Column] = {}
    if all(c in cols for c in LEVEL_COLS):
        new["has_all_levels"] = F.forall(F.array(*[F.col(c) for c in LEVEL_COLS]), lambda x: x.isNotNull()).cast("int")
        new["low_levels_sum"] = _sum_skip_nulls(LEVEL_COLS[0:4])
        new["high_levels_sum"] = _sum_skip_nulls(LEVEL_COLS[6:9])
    if {"municipality_target_literacy_2024", "state_target_literacy_2024"} <= cols:
        new["target_diff"] = F.col("municipality_target_literacy_2024") - F.col("state_target_literacy_2024")
    if "municipality_target_literacy_2024" in cols:
        new["has_target_2024"] = F.col("municipality_target_literacy_2024").isNotNull().cast("int")
    if "region" in cols:
        pairs = []
        for i, r in enumerate(REGIONS):
            pairs += [F.lit(r), F.lit(i + 1)]
        new["region_code"] = F.try_element_at(F.create_map(*pairs), F.col("region")).cast("int")
    return df.withColumns(new)


def temporal_split(labeled: DataFrame, strategy: str = "temporal", train_year: int = 2023,
                   test_year: int = 2024) -> DataFrame:
    """Training year vs test year; the municipality is the CV group.

    Only the temporal strategy exists; an empty side is an error.
    """
    if strategy != "temporal":
        raise SplitError(f"unsupported split strategy {strategy!r}")
    rows = labeled.where(F.col("year").isin(train_year, test_year))
    rows = rows.withColumn("split", F.when(F.col("year") == train_year, "train").otherwise("test"))
    rows = rows.withColumn("group_id", F.col("municipality_id"))
    sides = {r["split"]: r["n"] for r in rows.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    for side in ("train", "test"):
        if not sides.get(side):
            raise SplitError(f"the {side} side of the split is empty")
    return rows


def split_overlap(split: DataFrame) -> DataFrame:
    """Split sizes, positive shares and entities present on both sides."""
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    both = (train.select("municipality_id").distinct()
            .join(test.select("municipality_id").distinct(), "municipality_id"))
    stats = split.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.avg(F.when(F.col("split") == "train", F.col("label"))).alias("train_positive_share"),
        F.avg(F.when(F.col("split") == "test", F.col("label"))).alias("test_positive_share"),
    )
    return stats.select(F.col("train_rows").cast("bigint"), F.col("test_rows").cast("bigint"),
                        "train_positive_share", "test_positive_share",
                        both.agg(F.count(F.lit(1))).scalar().cast("bigint").alias("overlap"))


def candidate_columns(df: DataFrame) -> list[str]:
    excluded = set(NON_CANDIDATES) | set(SPLIT_COLS) | {"target_2024", "label"}
    return [c for c in df.columns if c not in excluded]


def _leaking_family(c: str) -> bool:
    return (c.startswith("municipality_target_literacy_") or c.startswith("proficiency_level_")
            or c in ("low_levels_sum", "high_levels_sum", "target_diff", "state_target_base_rate")
            or (c.startswith("state_target_literacy_") and c != "state_target_literacy_2024"))


def unusable_features(train: DataFrame, candidates: list[str] | None = None) -> DataFrame:
    """Candidates that are all-null, constant (null counts as a value) or
    leaking, judged on the training rows only; first reason wins."""
    spark = train.sparkSession
    cands = candidates if candidates is not None else candidate_columns(train)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cands):
        x = F.col(f"`{c}`")
        aggs += [F.count(x).alias(f"c{i}"), F.min(x).cast("string").alias(f"lo{i}"),
                 F.max(x).cast("string").alias(f"hi{i}")]
    row = train.agg(*aggs).first()
    out = []
    for i, c in enumerate(cands):
        n_non_null = row[f"c{i}"]
        if n_non_null == 0:
            out.append((c, "all_null"))
        elif n_non_null == row["_n"] and row[f"lo{i}"] == row[f"hi{i}"]:
            out.append((c, "constant"))
        elif _leaking_family(c):
            out.append((c, "leaking_family"))
    return spark.createDataFrame(out, "column_name string, reason string")


def feature_allowlist(train: DataFrame, unusable: DataFrame | None = None) -> DataFrame:
    """Allow-listed features that survive the unusable filter, with kind."""
    spark = train.sparkSession
    cands = candidate_columns(train)
    bad = unusable if unusable is not None else unusable_features(train, cands)
    dropped = {r["column_name"] for r in bad.collect()}
    types = {f.name: f.dataType for f in train.schema.fields}
    kept = [c for c in ALLOWLIST if c in types and c not in dropped]
    if not kept:
        kept = [c for c in cands if c not in dropped]
    numeric = (T.DoubleType, T.IntegerType, T.LongType, T.FloatType, T.ShortType, T.DecimalType)
    rows = [(c, i + 1, "numeric" if isinstance(types[c], numeric) else "categorical") for i, c in enumerate(kept)]
    return spark.createDataFrame(rows, "column_name string, position int, kind string")


def modelling_frame(panel: DataFrame) -> DataFrame:
    """label -> drop leakage -> derived features -> temporal split."""
    labeled = label_vs_target(panel)
    clean = drop_leakage(labeled.drop("target_2024"))
    feats = derived_features(clean)
    return temporal_split(feats)


def prepare_training_set(panel: DataFrame) -> tuple[DataFrame, list[tuple[str, str]]]:
    """The leakage-free modelling table and its chosen (feature, kind) list.

    Raises if an outcome column survived.
    """
    split = modelling_frame(panel)
    train = split.where(F.col("split") == "train")
    chosen = [(r["column_name"], r["kind"]) for r in feature_allowlist(train).orderBy("position").collect()]
    leaked = [c for c, _ in chosen if c in LEAKAGE_COLUMNS]
    out = split.select(*SPLIT_COLS, *[c for c, _ in chosen])
    leaked += [c for c in out.columns if c in LEAKAGE_COLUMNS]
    if leaked:
        raise AssertionError(f"outcome columns leaked into the features: {sorted(set(leaked))}")
    return out, chosen
