"""What the event stream reported at any time, as periods of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.operators.audit import newest_first

KEY = ["municipality_id", "year"]


def rate_history(events: DataFrame) -> DataFrame:
    """Periods in which the reported rate of a municipality and year stays the same.

    ``events`` are conformed events with their ``arrival_ts``. At any time the first event by ``newest_first`` among those that have
    arrived counts. ``valid_to`` is null for the rate that still holds. Events are ordered within a key and arrival day; what passes from
    day to day is one row each, so a municipality with very many events is spread over its days.
    """
    daily = [*KEY, "day"]
    in_day, over_days = Window.partitionBy(*daily).orderBy("arrival_ts"), Window.partitionBy(*KEY).orderBy("day")
    arrived = (events.where("municipality_id is not null and year is not null").groupBy(*KEY, "arrival_ts").agg(F.min(newest_first()).alias("own"))
               .withColumn("day", F.to_date("arrival_ts")))
    days = arrived.groupBy(*daily).agg(F.min("own").alias("best"))
    days = days.select(*daily, F.min("best").over(over_days.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    chosen = arrived.join(days, daily).withColumn("chosen", F.least("earlier", F.min("own").over(in_day)))
    before = F.coalesce(F.lag("chosen").over(in_day), "earlier")
    starts = chosen.withColumn("before", before).where("before is null or not (before.rate <=> chosen.rate)").select(*daily, "arrival_ts", F.col("chosen.rate").alias("literacy_rate"))
    following = starts.groupBy(*daily).agg(F.min("arrival_ts").alias("first")).select(*daily, F.lead("first").over(over_days).alias("next_day"))
    valid_to = F.coalesce(F.lead("arrival_ts").over(in_day), "next_day")
    return starts.join(following, daily).select(*KEY, F.col("arrival_ts").alias("valid_from"), valid_to.alias("valid_to"), "literacy_rate")
