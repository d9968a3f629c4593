"""Incremental Silver: merge stream records that arrived after a build.

The current event of each municipality and year is kept in a table of its
own, so a merge decodes only the new records: they compete with the stored
events of their years. Only the keys they touch are then recomputed, from
their batch rows and their current event, with the same merge, integration
and filters as a full build. The (year, state) partitions holding those keys
are rebuilt, gated by the quality report, and replaced with dynamic partition
overwrite; every other partition keeps its files. The current events are
replaced last, so a merge that died is completed by running it again, and
running a finished one again changes nothing.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.operators import merge, quality
from panelforge.plans import silver as S
from panelforge.schema import INDICATOR_COLS, SILVER_COLS, silver_type
from panelforge.sources import lake
from panelforge.sources.tables import RawTables
from panelforge.streaming.decode import decode_records
from panelforge.operators.clean import clean_events

KEY = ["municipality_id", "year"]
PARTS = ["year", "state_code"]
EVENT_SCHEMA = T.StructType([*[T.StructField(c, silver_type(c)) for c in INDICATOR_COLS],
                             T.StructField("event_ts", T.TimestampType()), T.StructField("event_id", T.StringType())])


def read_current_events(spark: SparkSession, path: str) -> DataFrame:
    return lake.read_partitioned(spark, path, EVENT_SCHEMA)


def store_current_events(events: DataFrame, path: str) -> DataFrame:
    """Write the current event of each municipality and year, partitioned by year, and read it back."""
    lake.write_partitioned(merge.winning_events(events), path, ["year"])
    return read_current_events(events.sparkSession, path)


def upsert_events(spark: SparkSession, raw: RawTables, new_records: DataFrame, silver_path: str, events_path: str,
                  report_dir: str) -> DataFrame:
    """Merge ``new_records`` into the Silver table at ``silver_path``.

    ``events_path`` holds the current events that Silver was built from, as
    ``store_current_events`` writes them. Returns the quality report of the merged
    partitions; raises if it fails, leaving both tables untouched.
    """
    # Read several times below; decoded once.
    new_events = merge.winning_events(clean_events(decode_records(new_records))).checkpoint()
    touched = new_events.select(*KEY).where(F.col("municipality_id").isNotNull() & F.col("year").isNotNull())
    years = F.broadcast(new_events.select(F.col("year").alias("of_year")).distinct())
    earlier = read_current_events(spark, events_path).join(years, F.col("year").eqNullSafe(F.col("of_year")), "left_semi")
    current = merge.winning_events(earlier.unionByName(new_events)).checkpoint()

    c = S.conform(raw, new_records)
    c = replace(c, indicator=c.indicator.join(touched, KEY, "left_semi"), events=current.join(touched, KEY, "left_semi"))
    rebuilt = S.silver_panel(c)

    old = S.read_silver(spark, silver_path)
    old_touched = old.join(touched, KEY, "left_semi")
    parts = rebuilt.select(*PARTS).unionByName(old_touched.select(*PARTS)).distinct()
    kept_old = old.join(F.broadcast(parts), PARTS, "left_semi").join(touched, KEY, "left_anti")
    content = kept_old.unionByName(rebuilt.select(*SILVER_COLS)).checkpoint()

    report = quality.quality_report(content, S.parent_ids(c)).persist()
    passed = bool(report.select("overall_passed").first()[0])
    S.save_report(report, report_dir, "silver_upsert")
    if not passed:
        raise S.QualityGateError("the merged partitions failed the quality report; Silver was left as it was")

    emptied = parts.join(content.select(*PARTS).distinct(), PARTS, "left_anti").collect()
    lake.write_partitioned(content, silver_path, PARTS, dynamic=True)
    lake.empty_partitions(content, silver_path, PARTS, emptied)
    lake.write_partitioned(current, events_path, ["year"], dynamic=True)
    return report
