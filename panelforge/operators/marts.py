"""Gold marts over the Silver panel: projections, target comparison,
time evolution and the dashboard's rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.schema import LEVEL_COLS, TARGET_YEARS

MUNICIPALITY_INDICATOR_COLS = (
    ["state_name", "region", "municipality_id", "municipality_name", "literacy_rate", "avg_portuguese_score",
     "source"] + LEVEL_COLS + ["year", "state_code"]
)
TARGET_VS_RESULT_COLS = [
    "state_name", "region", "municipality_id", "municipality_name", "literacy_rate",
    "target_municipality", "gap_municipality", "target_state", "gap_state", "target_national", "gap_national",
    "reached_target_municipality", "year", "state_code",
]
# Means are taken over exact decimals, so rounding a half to even does not
# depend on the order in which partitions were summed.
EXACT = "decimal(38,10)"
TIME_EVOLUTION_COLS = [
    "aggregation_level", "year", "state_code", "state_name", "region", "municipalities_assessed",
    "avg_literacy_rate", "literacy_target", "official_state_indicator_rate", "gap",
]


def target_for_year(level: str, year_col: str = "year") -> Column:
    """The row's ``<level>_target_literacy_<year>`` for its own year.

    A literal map from year to column, looked up with ``try_element_at``:
    null outside the schedule's years.
    """
    pairs = []
    for y in TARGET_YEARS:
        pairs += [F.lit(y), F.col(f"{level}_target_literacy_{y}")]
    return F.try_element_at(F.create_map(*pairs), F.col(year_col))


def municipality_indicator(silver: DataFrame) -> DataFrame:
    return silver.select(*MUNICIPALITY_INDICATOR_COLS)


def target_vs_result(silver: DataFrame) -> DataFrame:
    """Own-year targets and unrounded gaps at three levels.

    ``reached_target_municipality`` is null when there is no target:
    NULL propagation through ``>=`` gives the three-valued flag.
    """
    rate = F.col("literacy_rate")
    out = silver.select("*", *[target_for_year(lv).alias(f"target_{lv}") for lv in ("municipality", "state",
                                                                                     "national")])
    out = out.select("*", *[(rate - F.col(f"target_{lv}")).alias(f"gap_{lv}")
                            for lv in ("municipality", "state", "national")])
    out = out.withColumn("reached_target_municipality", F.col("gap_municipality") >= 0)
    return out.select(*TARGET_VS_RESULT_COLS)


def time_evolution(silver: DataFrame) -> DataFrame:
    """National rows per year and state rows per (year, state, name, region).

    One ``GROUPING SETS`` aggregate (an ``Expand`` plus partial and final
    aggregation) computes both levels in a single pass; null state groups
    are kept. The mean and gap are exact decimals rounded half to even. The group-constant target and official rate are the first
    non-null value; it is constant within a group (one target row per
    year, or per state and year), so ``max`` finds it with a hash
    aggregate.
    """
    df = silver.select(
        "year", "state_code", "state_name", "region", "municipality_id", "literacy_rate",
        target_for_year("national").alias("_t_nat"), target_for_year("state").alias("_t_state"),
        "state_indicator_literacy_rate",
    )
    keys = ["year", "state_code", "state_name", "region"]
    grouped = df.groupingSets([["year"], keys], *keys).agg(
        F.grouping("state_code").alias("_g"),
        F.count_distinct("municipality_id").alias("municipalities_assessed"),
        F.avg(F.col("literacy_rate").cast(EXACT)).alias("_avg"),
        F.max("_t_nat").alias("_nat"),
        F.max("_t_state").alias("_st"),
        F.max("state_indicator_literacy_rate").alias("_official"),
    )
    national = F.col("_g") != 0
    target = F.when(national, F.col("_nat")).otherwise(F.col("_st"))
    out = grouped.select(
        F.when(national, "national").otherwise("state").alias("aggregation_level"),
        F.col("year").cast("int").alias("year"), "state_code", "state_name", "region",
        F.col("municipalities_assessed").cast("bigint"),
        F.bround("_avg", 2).cast("double").alias("avg_literacy_rate"),
        target.alias("literacy_target"),
        F.when(national, F.lit(None).cast("double")).otherwise(F.col("_official")).alias(
            "official_state_indicator_rate"),
        F.bround(F.col("_avg") - target.cast(EXACT), 2).cast("double").alias("gap"),
    )
    return out.select(*TIME_EVOLUTION_COLS)


def level_series(evolution: DataFrame) -> DataFrame:
    """National series by year and state series by (state, year), numbered.

    The numbering windows are partitioned by series, over the aggregate
    mart (years x states rows), not over row-level data.
    """
    df = evolution.withColumn("series", F.col("aggregation_level"))
    w = Window.partitionBy("series").orderBy(
        F.when(F.col("series") == "state", F.col("state_code")).asc_nulls_first(),
        F.col("year").asc_nulls_first(), F.col("state_name").asc_nulls_first(),
        F.col("region").asc_nulls_first())
    return df.select("series", F.row_number().over(w).alias("position"), "year", "state_code",
                     "avg_literacy_rate", "literacy_target", "gap")


def latest_year_with(df: DataFrame, col: str | None = None) -> Column:
    """Largest year with a non-null ``col`` (else the largest year), as a scalar subquery."""
    if col is None:
        return df.agg(F.max("year")).scalar()
    return df.agg(F.coalesce(F.max(F.when(F.col(col).isNotNull(), F.col("year"))), F.max("year"))).scalar()


def state_gap(tvr: DataFrame) -> DataFrame:
    """Mean result, target and gap per state in the latest year with a state target."""
    y = latest_year_with(tvr, "target_state")
    g = tvr.where(F.col("year") == y).groupBy("state_code", "state_name").agg(
        F.avg("literacy_rate").alias("result"), F.avg("target_state").alias("target"),
        F.avg("gap_state").alias("gap"))
    g = g.where(F.col("target").isNotNull())
    w = Window.orderBy(F.col("gap").asc_nulls_last(), F.col("state_code").asc_nulls_first(),
                       F.col("state_name").asc_nulls_first())
    # One row per state reaches this window (a few dozen rows).
    return g.select(y.cast("int").alias("year"), "state_code", "state_name", "result", "target", "gap",
                    (F.col("gap") >= 0).alias("reached"), F.row_number().over(w).alias("rank"))


def top_bottom_entities(indicator: DataFrame, k: int = 15) -> DataFrame:
    """The k highest and k lowest rates of the latest year (top-k, not a sort)."""
    y = latest_year_with(indicator)
    rows = indicator.where((F.col("year") == y) & F.col("literacy_rate").isNotNull()).select(
        "municipality_id", "municipality_name", "state_code", "literacy_rate", "year")
    top = rows.orderBy(F.col("literacy_rate").desc(), F.col("municipality_id").asc_nulls_last()).limit(k)
    bottom = rows.orderBy(F.col("literacy_rate").asc(), F.col("municipality_id").asc_nulls_last()).limit(k)
    wt = Window.partitionBy("side").orderBy(F.col("literacy_rate").desc(), F.col("municipality_id"))
    wb = Window.partitionBy("side").orderBy(F.col("literacy_rate").asc(), F.col("municipality_id"))
    top = top.withColumn("side", F.lit("top")).withColumn("rank", F.row_number().over(wt))
    bottom = bottom.withColumn("side", F.lit("bottom")).withColumn("rank", F.row_number().over(wb))
    cols = ["side", "rank", "municipality_id", "municipality_name", "state_code", "literacy_rate",
            F.col("year").cast("int").alias("year")]
    return top.select(*cols).unionByName(bottom.select(*cols))


def state_ranking(indicator: DataFrame) -> DataFrame:
    """Mean rate per (state, name, region) in the latest year, descending."""
    y = latest_year_with(indicator)
    g = (indicator.where(F.col("year") == y)
         .where(F.col("state_code").isNotNull() & F.col("state_name").isNotNull() & F.col("region").isNotNull())
         .groupBy("state_code", "state_name", "region").agg(F.avg("literacy_rate").alias("literacy_rate")))
    w = Window.orderBy(F.col("literacy_rate").desc_nulls_last(), "state_code", "state_name", "region")
    # One row per state reaches this window.
    return g.select(y.cast("int").alias("year"), "state_code", "state_name", "region", "literacy_rate",
                    F.row_number().over(w).alias("rank"))


def attainment_by_region(tvr: DataFrame) -> DataFrame:
    """Per year and region: municipalities with an own-year target, how many
    reach it, that share, and the mean gap (rows without a target or region
    are left out)."""
    rows = tvr.where(F.col("target_municipality").isNotNull() & F.col("region").isNotNull())
    g = rows.groupBy("year", "region").agg(
        F.count(F.lit(1)).alias("municipalities"),
        F.count_if(F.col("reached_target_municipality")).alias("reached"),
        F.avg("gap_municipality").alias("mean_gap"))
    return g.select("year", "region", F.col("municipalities").cast("bigint"), F.col("reached").cast("bigint"),
                    (F.col("reached") / F.col("municipalities")).alias("reached_share"), "mean_gap")
