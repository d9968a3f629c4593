"""Priority merge of batch rows and stream events, and panel integration.

The merge keeps one row per (municipality_id, year): the batch row with
the smallest ``line_no`` if any, else the event with the latest event
time (nulls last, ties to the smallest event id). It is one aggregate of
``min(struct(sort key..., payload...))``: Spark combines it map-side, so a
municipality that carries a large share of all events is reduced to one
row per input partition before anything is shuffled. No validity filter
runs here: an invalid winner is rejected later and takes its key with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.schema import INDICATOR_COLS, LEVEL_COLS, SILVER_COLS

MERGE_KEY = ["municipality_id", "year"]
PAYLOAD_COLS = ["literacy_rate", "avg_portuguese_score", "source"] + LEVEL_COLS


def union_sources(batch: DataFrame, events: DataFrame) -> DataFrame:
    """Batch and event rows in one frame with ``priority`` 0 / 1."""
    return _batch_candidates(batch).unionByName(_event_candidates(events))


def _batch_candidates(batch: DataFrame) -> DataFrame:
    return batch.select(
        *MERGE_KEY, *PAYLOAD_COLS,
        F.lit(0).alias("priority"),
        F.col("line_no").cast("bigint").alias("line_no"),
        F.lit(None).cast("timestamp").alias("event_ts"),
        F.lit(None).cast("string").alias("event_id"),
    )


def _event_candidates(events: DataFrame) -> DataFrame:
    return events.select(
        *MERGE_KEY, *PAYLOAD_COLS,
        F.lit(1).alias("priority"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("event_ts"),
        F.col("event_id"),
    )


def priority_merge(batch: DataFrame, events: DataFrame) -> DataFrame:
    """One winning row per (municipality_id, year), with its provenance.

    Returns the key, the payload columns, ``winner_priority`` (0 batch, 1
    event), ``line_no`` (batch) and ``event_id``/``event_ts`` (event).
    """
    return _winners(union_sources(batch, events))


def winning_events(events: DataFrame) -> DataFrame:
    """The event per (municipality_id, year) that the merge would choose among ``events``.

    Merging these rows gives the same panel as merging all events.
    """
    return _winners(_event_candidates(events)).select(*MERGE_KEY, *PAYLOAD_COLS, "event_ts", "event_id")


def _winners(rows: DataFrame) -> DataFrame:
    ts_missing = F.col("event_ts").isNull().cast("int")
    # Larger timestamps must sort first, so order on the negated epoch.
    neg_ts = F.coalesce(-F.unix_micros("event_ts"), F.lit(0))
    rank_key = F.struct(
        F.col("priority").alias("p"),
        F.col("line_no").alias("l"),
        ts_missing.alias("tn"),
        neg_ts.alias("t"),
        F.col("event_id").isNull().cast("int").alias("en"),
        F.col("event_id").alias("e"),
    )
    best = rows.groupBy(*MERGE_KEY).agg(
        F.min(F.struct(rank_key.alias("k"), *[F.col(c) for c in PAYLOAD_COLS],
                       "event_ts", "event_id", "line_no", "priority")).alias("w"))
    return best.select(
        *MERGE_KEY,
        *[F.col(f"w.{c}").alias(c) for c in PAYLOAD_COLS],
        F.col("w.priority").alias("winner_priority"),
        F.col("w.line_no").alias("line_no"),
        F.col("w.event_id").alias("event_id"),
        F.col("w.event_ts").alias("event_ts"),
    )


def integrate_panel(merged: DataFrame, municipalities: DataFrame, municipality_targets: DataFrame,
                    state_targets: DataFrame, national_targets: DataFrame,
                    state_indicator: DataFrame | None = None) -> DataFrame:
    """Attach directory attributes, three target levels and the state rate.

    All joins are left joins on already-deduplicated right sides, so no
    panel row is dropped or repeated. The municipality targets join first
    on the merge key, which the merge aggregate has already hash-
    partitioned; the directory join is left to AQE (broadcast when the
    runtime size is small, sort-merge otherwise). State and national
    tables have one row per (state, year) and year and are broadcast.
    """
    mt = municipality_targets.drop("removed_duplicates")
    panel = merged.join(mt, on=MERGE_KEY, how="left")
    panel = panel.join(municipalities, on="municipality_id", how="left")
    panel = panel.join(F.broadcast(state_targets), on=["state_code", "year"], how="left")
    panel = panel.join(F.broadcast(national_targets), on="year", how="left")
    if state_indicator is not None:
        panel = panel.join(F.broadcast(state_indicator), on=["state_code", "year"], how="left")
    else:
        panel = panel.withColumn("state_indicator_literacy_rate", F.lit(None).cast("double"))
    return panel.select(*SILVER_COLS)


def indicator_rows(batch: DataFrame) -> DataFrame:
    return batch.select(*INDICATOR_COLS)
