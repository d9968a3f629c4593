"""Bronze -> Silver: conform, merge, integrate, filter, gate and publish.

The whole build is one lazy plan. The filtered panel is persisted once and
consumed by both the quality gate and the partitioned write.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from panelforge.operators import clean, merge, quality
from panelforge.schema import SILVER_COLS, SILVER_SCHEMA
from panelforge.sources import lake
from panelforge.sources.tables import RawTables
from panelforge.streaming.decode import decode_records


@dataclass
class Conformed:
    states: DataFrame
    municipalities: DataFrame
    municipality_targets: DataFrame
    state_targets: DataFrame
    national_targets: DataFrame
    state_indicator: DataFrame
    indicator: DataFrame
    events: DataFrame


def conform(raw: RawTables, stream_records: DataFrame | None = None) -> Conformed:
    """The cleaning stage over every Bronze table and the stream records."""
    records = raw.stream_records if stream_records is None else stream_records
    return Conformed(
        states=clean.clean_states(raw.states),
        municipalities=clean.clean_municipalities(raw.municipalities),
        municipality_targets=clean.clean_municipality_targets(raw.municipality_targets, with_removed=False),
        state_targets=clean.clean_state_targets(raw.state_targets),
        national_targets=clean.clean_national_targets(raw.national_targets),
        state_indicator=clean.clean_state_indicator(raw.state_indicator),
        indicator=clean.clean_indicator(raw.indicator),
        events=clean.clean_events(decode_records(records)),
    )


def merged(c: Conformed) -> DataFrame:
    return merge.priority_merge(c.indicator, c.events)


def integrated(c: Conformed) -> DataFrame:
    return merge.integrate_panel(merged(c), c.municipalities, c.municipality_targets, c.state_targets,
                                 c.national_targets, c.state_indicator)


def tagged(c: Conformed) -> DataFrame:
    """Integrated rows with the first failing filter rule (null = kept)."""
    return quality.with_reject_reason(integrated(c), c.states)


def silver_panel(c: Conformed) -> DataFrame:
    """The filtered Silver panel (before the gate), in Silver column order."""
    return quality.kept_rows(tagged(c)).select(*SILVER_COLS)


def parent_ids(c: Conformed) -> DataFrame:
    return c.municipalities.select("municipality_id")


class EmptyPanelError(RuntimeError):
    """Raised when a build would publish an empty table."""


class QualityGateError(RuntimeError):
    """Raised when the quality report fails and nothing is published."""


@dataclass
class SilverResult:
    silver_path: str
    rejected_path: str
    report_path: str
    passed: bool
    rows: int


def report_name(table: str, passed: bool, now: dt.datetime | None = None) -> str:
    now = now or dt.datetime.now(dt.timezone.utc)
    return f"{table}-{now.strftime('%Y%m%dT%H%M%SZ')}-{'passed' if passed else 'failed'}"


def save_report(report: DataFrame, report_dir: str, table: str) -> str:
    """Save a quality report as JSON, named by table, UTC time and status; returns its path."""
    path = f"{report_dir.rstrip('/')}/{report_name(table, bool(report.select('overall_passed').first()[0]))}"
    report.coalesce(1).write.mode("overwrite").json(path)
    return path


def silver_build(c: Conformed, silver_path: str, rejected_path: str, report_dir: str,
                 files_per_partition: int = 1) -> SilverResult:
    """Gate and publish the Silver panel.

    The quarantine table of rejected rows is written next to Silver on every
    run. An empty panel then aborts with no report. Otherwise the report is
    always saved; Silver itself is written, partitioned by year and state_code
    and replacing any previous version, only when every check passes.
    """
    t = tagged(c).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lake.write_partitioned(quality.rejected_rows(t), rejected_path, ["reason"], files_per_partition)
        panel = quality.kept_rows(t).select(*SILVER_COLS)
        if panel.isEmpty():
            raise EmptyPanelError("the Silver panel is empty; nothing was written")
        report = quality.quality_report(panel, parent_ids(c)).persist()
        passed = bool(report.select("overall_passed").first()[0])
        report_path = save_report(report, report_dir, "silver")
        report.unpersist()
        rows = 0
        if passed:
            rows = lake.write_partitioned(panel, silver_path, ["year", "state_code"], files_per_partition)
        return SilverResult(silver_path, rejected_path, report_path, passed, rows)
    finally:
        t.unpersist()


def read_silver(spark, path: str) -> DataFrame:
    """Silver with its declared schema; partition columns come from paths."""
    return lake.read_partitioned(spark, path, SILVER_SCHEMA).select(*SILVER_COLS)


def filtered_counts_by_reason(c: Conformed) -> DataFrame:
    return quality.quality_filter_funnel(tagged(c))


def event_rows(c: Conformed) -> DataFrame:
    return c.events


def union_for_key_check(c: Conformed) -> DataFrame:
    """Batch and event rows before the merge, on the merge key."""
    b = c.indicator.select("municipality_id", "year")
    e = c.events.select("municipality_id", "year")
    return b.unionByName(e)

