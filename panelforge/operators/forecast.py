"""Lag-1 forecasting: pair consecutive periods, fit OLS, score forecasters.

All fits are in-sample: the line is fitted and scored on the same pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.functions import ols_intercept, ols_slope, safe_ratio
from panelforge.operators.evaluate import metrics_from_counts, regression_metrics

PAIR_COLS = ["municipality_id", "rate_lag", "rate_target", "target_2024", "region", "state_name", "region_lag",
             "state_name_lag"]


def pair_periods(panel: DataFrame, lag_year: int = 2023, target_year: int = 2024, id_col: str = "municipality_id",
                 rate_col: str = "literacy_rate", meta_col: str = "municipality_target_literacy_2024") -> DataFrame:
    """Inner join of the lag-year and target-year rows on the entity id.

    Rows with a null rate on either side are dropped; a null target is kept.
    Both sides are filtered before the join, so only two years shuffle.
    """
    for c in (id_col, "year", rate_col, meta_col, "region", "state_name"):
        if c not in panel.columns:
            raise KeyError(f"missing column {c!r}")
    lag = panel.where((F.col("year") == lag_year) & F.col(rate_col).isNotNull()).select(
        id_col, F.col(rate_col).alias("rate_lag"), F.col("region").alias("region_lag"),
        F.col("state_name").alias("state_name_lag"))
    tgt = panel.where((F.col("year") == target_year) & F.col(rate_col).isNotNull()).select(
        id_col, F.col(rate_col).alias("rate_target"), F.col(meta_col).alias("target_2024"), "region", "state_name")
    return lag.join(tgt, id_col).select(*PAIR_COLS)


def lag_regression(pairs: DataFrame) -> DataFrame:
    """OLS rate_target = intercept + slope * rate_lag (null if < 2 pairs or constant lag)."""
    return pairs.agg(F.count(F.lit(1)).alias("pairs"), ols_slope("rate_target", "rate_lag").alias("slope"),
                     ols_intercept("rate_target", "rate_lag").alias("intercept")).select(
        F.col("pairs").cast("bigint"), "slope", "intercept")


def with_forecasts(pairs: DataFrame, fit: DataFrame | None = None) -> DataFrame:
    """Add mean, persistence and OLS forecasts (fit's scalars as subqueries)."""
    fit = fit if fit is not None else lag_regression(pairs)
    slope, icpt = fit.select("slope").scalar(), fit.select("intercept").scalar()
    mean = pairs.agg(F.avg("rate_target")).scalar()
    return pairs.select("*", mean.alias("p_mean"), F.col("rate_lag").alias("p_persistence"),
                        (icpt + slope * F.col("rate_lag")).alias("p_ols"), slope.alias("slope"),
                        icpt.alias("intercept"))


def _long(forecasts: DataFrame, predictors: list[str]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(p).alias("predictor"), F.col(f"p_{p}").cast("double").alias("p"))
                    for p in predictors])
    return forecasts.select("rate_target", "target_2024", F.explode(arr).alias("x")).select(
        "rate_target", "target_2024", "x.predictor", "x.p")


def regression_report(forecasts: DataFrame, predictors: list[str] = ("mean", "persistence", "ols")) -> DataFrame:
    long = _long(forecasts, list(predictors)).withColumnRenamed("rate_target", "y")
    out = regression_metrics(long, "y", "p", ["predictor"])
    # The constant mean forecast has no defined correlation.
    return out.withColumn("corr", F.when(F.col("predictor") == "mean", F.lit(None).cast("double"))
                          .otherwise(F.col("corr")))


def forecast_vs_target(forecasts: DataFrame, predictors: list[str] = ("persistence", "ols", "always_1")) -> DataFrame:
    """Does each forecaster call target attainment right? A null target is class 0 on both sides."""
    f = forecasts.withColumn("p_always_1", F.lit(None).cast("double"))
    long = _long(f, list(predictors))
    actual = F.coalesce(F.col("rate_target") >= F.col("target_2024"), F.lit(False)).cast("int")
    pred = F.when(F.col("predictor") == "always_1", F.lit(1)).otherwise(
        F.coalesce(F.col("p") >= F.col("target_2024"), F.lit(False)).cast("int"))
    long = long.select("predictor", actual.alias("y"), pred.alias("yhat"))
    c = long.groupBy("predictor").agg(
        F.count(F.lit(1)).alias("n"), F.count_if((F.col("y") == 0) & (F.col("yhat") == 0)).alias("tn"),
        F.count_if((F.col("y") == 0) & (F.col("yhat") == 1)).alias("fp"),
        F.count_if((F.col("y") == 1) & (F.col("yhat") == 0)).alias("fn"),
        F.count_if((F.col("y") == 1) & (F.col("yhat") == 1)).alias("tp"))
    c = c.withColumn("prevalence", safe_ratio(F.col("tp") + F.col("fn"), F.col("n")))
    m = metrics_from_counts(c)
    return m.select("predictor", F.col("n").cast("bigint"), "prevalence", "f1", "balanced_accuracy")
