"""Where municipalities fall behind: inequality by region and state, and gaps that widen every year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SOUTH = ("Sul", "Sudeste")
NORTH = ("Norte", "Nordeste")


def regional_inequality(panel: DataFrame, states: DataFrame) -> DataFrame:
    """Per year, the variance of literacy rates split into parts between regions, between states of a region and within states.

    The region is that of the state in ``states``; states without one form a group. Rows are reduced to one per year and
    state first, so the windows hold a few dozen rows.
    """
    n, mean = F.col("n"), F.col("mean")
    by_state = panel.groupBy("year", "state_code").agg(F.count("*").alias("n"), F.avg("literacy_rate").alias("mean"), F.var_pop("literacy_rate").alias("spread"))
    by_state = by_state.join(F.broadcast(states.select("state_code", F.col("region").alias("of_region"))), "state_code", "left")

    def mean_over(*keys: str) -> Column:
        w = Window.partitionBy(*keys)
        return F.sum(n * mean).over(w) / F.sum(n).over(w)

    parts = by_state.withColumn("region_mean", mean_over("year", "of_region")).withColumn("year_mean", mean_over("year"))
    share = lambda value: F.sum(n * value) / F.sum(n)
    mean_of = lambda regions: F.sum(F.when(F.col("of_region").isin(*regions), n * mean)) / F.sum(F.when(F.col("of_region").isin(*regions), n))
    out = parts.groupBy("year").agg(
        F.sum("n").cast("bigint").alias("municipalities"), share(mean).alias("mean_rate"),
        share(F.pow(F.col("region_mean") - F.col("year_mean"), 2)).alias("between_regions"), share(F.pow(mean - F.col("region_mean"), 2)).alias("between_states"),
        share(F.col("spread")).alias("within_states"), (mean_of(SOUTH) - mean_of(NORTH)).alias("south_north_gap"))
    rounded = lambda value, name: F.round(value, 6).alias(name)
    total = F.col("between_regions") + F.col("between_states") + F.col("within_states")
    return out.select("year", "municipalities", rounded("mean_rate", "mean_rate"), rounded(total, "total_variance"),
                      *[rounded(c, c) for c in ("between_regions", "between_states", "within_states", "south_north_gap")])


def worsening_gaps(results: DataFrame) -> DataFrame:
    """Municipalities below their target in every year that has one, and further below each time.

    ``results`` are rows of the target-vs-result mart. At least two years are needed; years without a gap are skipped.
    """
    key = ["municipality_id", "municipality_name", "state_code", "region"]
    gaps = results.where("gap_municipality is not null").select(*key, "year", F.round("gap_municipality", 6).alias("gap"))
    before = F.lag("gap").over(Window.partitionBy("municipality_id").orderBy("year"))
    found = gaps.withColumn("worse", F.coalesce(F.col("gap") < before, F.lit(True))).groupBy(*key).agg(
        F.count("*").alias("years"), F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.min_by("gap", "year").alias("first_gap"),
        F.max_by("gap", "year").alias("last_gap"), F.every(F.col("worse") & (F.col("gap") < 0)).alias("always"))
    change = (F.col("last_gap") - F.col("first_gap")) / (F.col("last_year") - F.col("first_year"))
    return found.where("always and years > 1").drop("always").withColumn("yearly_change", change)
