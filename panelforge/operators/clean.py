"""Conforming the Bronze extracts into typed tables (cleaning stage).

Each cleaner pads ids, normalises codes, parses numbers and, where the
table has a key, keeps the first row per key in file order. "First" is
the smallest ``line_no``; the dedup is a ``min(struct(line_no, ...))``
aggregate, so a hot key is reduced map-side before the shuffle instead of
being sorted whole inside one window task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.functions import pad_id, state_code, strip_space, to_number, to_timestamp_iso, to_whole_int
from panelforge.schema import LEVEL_COLS, TARGET_YEARS


def first_per_key(df: DataFrame, keys: list[str], order_col: str = "line_no",
                  count_col: str | None = None) -> DataFrame:
    """Keep the row with the smallest ``order_col`` for each key (nulls are a key value).

    With ``count_col`` the number of input rows of the key is kept too.
    """
    values = [c for c in df.columns if c not in keys and c != order_col]
    aggs = [F.min(F.struct(order_col, *values)).alias("_first")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    picked = [F.col(f"_first.{order_col}").alias(order_col)] + [F.col(f"_first.{c}").alias(c) for c in values]
    extra = [count_col] if count_col else []
    return out.select(*keys, *picked, *extra)


def clean_states(states: DataFrame) -> DataFrame:
    """Valid state codes: trimmed upper-case ``sigla``, first row per code."""
    conformed = states.select(
        "line_no",
        state_code("sigla").alias("state_code"),
        F.col("nome").alias("state_name"),
        F.col("regiao").alias("region"),
    )
    return first_per_key(conformed, ["state_code"]).select("state_code", "state_name", "region")


def clean_municipalities(municipalities: DataFrame) -> DataFrame:
    """Directory: padded id, upper-case state code, first row per id."""
    conformed = municipalities.select(
        "line_no",
        pad_id("id_municipio").alias("municipality_id"),
        F.col("nome").alias("municipality_name"),
        state_code("sigla_uf").alias("state_code"),
        F.col("nome_uf").alias("state_name"),
        F.col("nome_regiao").alias("region"),
    )
    return first_per_key(conformed, ["municipality_id"]).select(
        "municipality_id", "municipality_name", "state_code", "state_name", "region")


def _measures(prefix: str, measure_names: dict[str, str]) -> list[Column]:
    return [to_number(src).alias(f"{prefix}{dst}") for src, dst in measure_names.items()]


def _target_measures(level: str) -> dict[str, str]:
    names = {"taxa_alfabetizacao": "base_rate", "percentual_participacao": "participation_rate"}
    names.update({f"meta_alfabetizacao_{y}": f"literacy_{y}" for y in TARGET_YEARS})
    return names


def _target_order(level: str) -> list[str]:
    cols = [f"{level}_target_base_rate", f"{level}_target_participation_rate"]
    if level == "municipality":
        cols.append("municipality_target_literacy_level")
    return cols + [f"{level}_target_literacy_{y}" for y in TARGET_YEARS]


def clean_targets(df: DataFrame, level: str, with_removed: bool = False) -> DataFrame:
    """One target cleaner for the three levels.

    Keys: ``(municipality_id, year)``, ``(state_code, year)`` or ``year``.
    With ``with_removed`` every row carries ``removed_duplicates``, the
    number of input rows the dedup dropped.
    """
    key_cols: list[Column] = []
    keys: list[str] = []
    if level == "municipality":
        key_cols.append(pad_id("id_municipio").alias("municipality_id"))
        keys.append("municipality_id")
    elif level == "state":
        key_cols.append(state_code("sigla_uf").alias("state_code"))
        keys.append("state_code")
    key_cols.append(to_whole_int("ano").alias("year"))
    keys.append("year")
    values = _measures(f"{level}_target_", _target_measures(level))
    if level == "municipality":
        values.append(F.col("nivel_alfabetizacao").alias("municipality_target_literacy_level"))
    conformed = df.select("line_no", *key_cols, *values)
    out = first_per_key(conformed, keys, count_col="_n" if with_removed else None)
    cols = keys + _target_order(level)
    if with_removed:
        removed = out.agg(F.sum(F.col("_n") - 1)).scalar()
        return out.select(*cols, F.coalesce(removed, F.lit(0)).cast("bigint").alias("removed_duplicates"))
    return out.select(*cols)


def clean_municipality_targets(df: DataFrame, with_removed: bool = True) -> DataFrame:
    return clean_targets(df, "municipality", with_removed=with_removed)


def clean_state_targets(df: DataFrame) -> DataFrame:
    return clean_targets(df, "state")


def clean_national_targets(df: DataFrame) -> DataFrame:
    return clean_targets(df, "national")


def _level_measures() -> dict[str, str]:
    return {f"proporcao_aluno_nivel_{i}": LEVEL_COLS[i] for i in range(9)}


def clean_indicator(indicator: DataFrame, network: str = "3") -> DataFrame:
    """Municipal-network rows of the literacy extract, typed; no dedup.

    The network filter compares the trimmed text, so ``'03'`` and
    ``'3.0'`` are out. It sits before any join, so Parquet scans skip
    nothing but the plan stays narrow.
    """
    levels = [to_number(src).alias(dst) for src, dst in _level_measures().items()]
    return indicator.where(strip_space("rede") == network).select(
        "line_no",
        pad_id("id_municipio").alias("municipality_id"),
        to_whole_int("ano").alias("year"),
        to_number("taxa_alfabetizacao").alias("literacy_rate"),
        to_number("media_portugues").alias("avg_portuguese_score"),
        F.lit("batch").alias("source"),
        *levels,
    )


def clean_events(events: DataFrame, *more: str) -> DataFrame:
    """Decoded stream events conformed to the batch indicator schema.

    The rate is the event's ``literacy_percentage``; the score and level
    ratios do not exist for events and are null. The payload's state code
    is discarded (the directory is authoritative); ``event_id`` is kept
    for tie-breaks. ``more`` names further columns to keep.
    """
    levels = [F.lit(None).cast("double").alias(c) for c in LEVEL_COLS]
    return events.select(
        "event_id",
        pad_id("municipality_id").alias("municipality_id"),
        F.col("year").cast("int").alias("year"),
        F.col("literacy_percentage").cast("double").alias("literacy_rate"),
        F.lit(None).cast("double").alias("avg_portuguese_score"),
        "source",
        to_timestamp_iso("event_timestamp").alias("event_ts"),
        *levels,
        *more,
    )


def clean_state_indicator(state_indicator: DataFrame, network: str = "3") -> DataFrame:
    """Official state rate of one network, first row per (state, year)."""
    df = state_indicator
    if "rede" in df.columns:
        df = df.where(strip_space("rede") == network)
    conformed = df.select(
        "line_no",
        state_code("sigla_uf").alias("state_code"),
        to_whole_int("ano").alias("year"),
        to_number("taxa_alfabetizacao").alias("state_indicator_literacy_rate"),
    )
    return first_per_key(conformed, ["state_code", "year"]).select(
        "state_code", "year", "state_indicator_literacy_rate")
