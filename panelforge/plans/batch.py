"""The whole batch run: raw CSV extracts and landed events to the published Gold marts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from panelforge.operators import clean
from panelforge.plans import gold, silver
from panelforge.schema import STREAM_SCHEMA
from panelforge.sources import bronze
from panelforge.sources.tables import load_raw
from panelforge.streaming import landing


def csv_to_gold(spark: SparkSession, sources: dict[str, str], events_path: str, out: str) -> DataFrame:
    """Load the extracts in ``sources`` (path per table), build and gate Silver, publish the marts; returns target_vs_result.

    Everything goes to folders below ``out``, where a rerun replaces it. The run stops with an error at the first stage that
    fails: a required extract is missing, the panel is empty or a quality check does not pass. An optional extract or an event
    folder that is not there counts as empty.
    """
    status = bronze.ingest(spark, sources, f"{out}/bronze")
    raw = load_raw(spark, f"{out}/bronze", spark.createDataFrame([], STREAM_SCHEMA))
    # One row per table. An earlier run may have left an extract that is no longer delivered.
    if "state_literacy_indicator" in {r["table_name"] for r in status.where("status = 'skipped'").collect()}:
        raw = replace(raw, state_indicator=raw.state_indicator.limit(0))
    conformed = replace(silver.conform(raw), events=clean.clean_events(landing.scan_landed_events(spark, events_path)))
    built = silver.silver_build(conformed, f"{out}/silver", f"{out}/rejected", f"{out}/reports")
    if not built.passed:
        raise silver.QualityGateError(f"quality report failed: {built.report_path}")
    gold.gold_build(silver.read_silver(spark, built.silver_path), f"{out}/gold")
    return gold.read_mart(spark, f"{out}/gold", "target_vs_result")
