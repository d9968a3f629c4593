"""What comes next: forecasts of the next year, projections to 2030 and the order in which municipalities need support."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.operators.ranking import global_positions, value_buckets

PREDICTORS = ["rate", "state_mean", "region_mean"]


def fit_plane(rows: DataFrame, outcome: str, predictors: list[str]) -> dict[str, float]:
    """Least squares with several predictors and an ``intercept``, from one aggregate of means and covariances.

    Predictors that follow from others share their coefficient. Without rows all coefficients are NaN.
    """
    columns = [outcome, *predictors]
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    sums = rows.agg(*[F.avg(c).alias(f"mean_{c}") for c in columns], *[F.covar_pop(a, b).alias(f"{a}:{b}") for a, b in pairs]).first()
    if sums[0] is None:
        return dict.fromkeys([*predictors, "intercept"], float("nan"))
    shared = lambda a, b: sums[f"{a}:{b}"] if (a, b) in pairs else sums[f"{b}:{a}"]
    slopes = np.linalg.lstsq(np.array([[shared(a, b) for b in predictors] for a in predictors]), np.array([shared(a, outcome) for a in predictors]), rcond=1e-12)[0]
    start = sums[f"mean_{outcome}"] - sum(s * sums[f"mean_{p}"] for s, p in zip(slopes, predictors))
    return {**dict(zip(predictors, map(float, slopes))), "intercept": float(start)}


def with_surroundings(panel: DataFrame, states: DataFrame) -> DataFrame:
    """Each row's rate, its state's and its region's mean rate of that year; a state without region has the group null.

    ``states`` gives the region of each ``state_code``, so spellings in ``panel`` do not matter.
    """
    placed = (panel.select("municipality_id", "state_code", "year", F.col("literacy_rate").alias("rate"))
              .join(F.broadcast(states.select("state_code", F.struct("region").alias("region"))), "state_code", "left")
              .withColumn("region", F.coalesce("region", F.struct(F.lit(None).cast("string").alias("region")))))
    # One row per state or region and year.
    by_state, by_region = (placed.groupBy("year", c).agg(F.avg("rate").alias(name)) for c, name in (("state_code", "state_mean"), ("region", "region_mean")))
    return placed.join(F.broadcast(by_state), ["year", "state_code"]).join(F.broadcast(by_region), ["year", "region"]).drop("region")


def next_year_forecast(panel: DataFrame, states: DataFrame, report_path: str, year: int = 2024) -> DataFrame:
    """Forecast the rate of ``year`` + 1 from the results of ``year``.

    The weights of a municipality's own, its state's and its region's rate are those that explain ``year`` best from the year
    before. They are saved to ``report_path``, with the mean absolute error of the forecast and that of repeating the
    last rate where the next year is known. Later results only enter ``actual`` and ``error``.
    """
    rows = with_surroundings(panel, states).persist()
    own = rows.select("municipality_id", (F.col("year") - 1).alias("year"), F.col("rate").alias("next"))
    plane = fit_plane(rows.where(F.col("year") == year - 1).join(own, ["municipality_id", "year"]), "next", PREDICTORS)
    forecast = F.lit(plane["intercept"])
    for p in PREDICTORS:
        forecast = forecast + F.lit(plane[p]) * F.col(p)
    out = (rows.where(F.col("year") == year).join(own, ["municipality_id", "year"], "left")
           .select("municipality_id", "state_code", *PREDICTORS, forecast.alias("forecast"), F.col("next").alias("actual"))
           .withColumn("error", F.col("forecast") - F.col("actual")))
    report = out.agg(F.count("actual").alias("judged"), F.avg(F.abs("error")).alias("mean_abs_error"), F.avg(F.abs(F.col("rate") - F.col("actual"))).alias("repeated_mean_abs_error"))
    report.select(*[F.lit(v).alias(f"weight_{k}") for k, v in plane.items()], "*").coalesce(1).write.mode("overwrite").json(report_path)
    return out


def support_queue(panel: DataFrame, rate_year: int = 2023, target_year: int = 2024) -> DataFrame:
    """All municipalities with a target for ``target_year``, the one furthest below it by its rate of ``rate_year`` first.

    Positions count over the country and within the state; equal gaps go by id. Those that have reached the target already come last.
    """
    target = F.col(f"municipality_target_literacy_{target_year}")
    rows = (panel.where((F.col("year") == rate_year) & target.isNotNull())
            .select("municipality_id", "municipality_name", "state_code", "region", "literacy_rate", target.alias("target"),
                    F.round(F.col("literacy_rate") - target, 6).alias("gap")).persist())
    bucket = value_buckets("gap", rows.agg(F.min("gap")).scalar(), rows.agg(F.max("gap")).scalar())
    order = [F.col("gap"), F.col("municipality_id")]
    ranked = global_positions(global_positions(rows, bucket, order), bucket, order, ["state_code"], "state_position")
    return ranked.select((F.col("position") + 1).cast("bigint").alias("position"), (F.col("state_position") + 1).cast("bigint").alias("state_position"), *rows.columns)


def target_projection(panel: DataFrame, state_targets: DataFrame, national_targets: DataFrame) -> DataFrame:
    """When each state and the country reach their 2030 target if the rate keeps growing as between its last two years.

    Rates are unweighted means over municipalities. ``reach_year`` is the first year from the latest one on in which the
    straight line is at or above the target; null if it never is, or if growth or target are unknown.
    """
    rate = F.avg("literacy_rate").alias("rate")
    yearly = (panel.groupBy(F.lit("state").alias("level"), "state_code", "year").agg(rate)
              .unionByName(panel.groupBy(F.lit("national").alias("level"), F.lit(None).cast("string").alias("state_code"), "year").agg(rate)))
    # One row per state and year from here on.
    newest = Window.partitionBy("level", "state_code").orderBy(F.desc("year"))
    slope = (F.col("rate") - F.lead("rate").over(newest)) / (F.col("year") - F.lead("year").over(newest))
    latest = (yearly.select("*", F.row_number().over(newest).alias("_at"), slope.alias("yearly_growth")).where("_at = 1")
              .select("level", "state_code", F.col("year").alias("latest_year"), F.col("rate").alias("latest_rate"), "yearly_growth"))
    newest_target = lambda level: F.max_by(f"{level}_target_literacy_2030", F.when(F.col(f"{level}_target_literacy_2030").isNotNull(), F.col("year"))).alias("target_2030")
    targets, whole = state_targets.groupBy("state_code").agg(newest_target("state")), national_targets.agg(newest_target("national")).scalar()
    out = (latest.join(F.broadcast(targets), "state_code", "left").withColumn("target_2030", F.when(F.col("level") == "national", whole).otherwise(F.col("target_2030"))))
    line = lambda years: F.col("latest_rate") + F.col("yearly_growth") * years
    years = F.ceil((F.col("target_2030") - F.col("latest_rate")) / F.col("yearly_growth"))
    # The division may be off by a rounding error; the line itself decides.
    reached = F.when(line(years - 1) >= F.col("target_2030"), years - 1).when(line(years) >= F.col("target_2030"), years).otherwise(years + 1)
    wait = (F.when(F.col("yearly_growth").isNull() | F.col("target_2030").isNull(), None).when(F.col("latest_rate") >= F.col("target_2030"), 0)
            .when(F.col("yearly_growth") > 0, reached))
    return (out.withColumn("projected_2030", line(2030 - F.col("latest_year"))).withColumn("on_track", F.col("projected_2030") >= F.col("target_2030"))
            .select("level", "state_code", "latest_year", "latest_rate", "yearly_growth", "target_2030", "projected_2030", "on_track",
                    (F.col("latest_year") + wait).cast("bigint").alias("reach_year")))
