"""Cleaning, merge, integration, filter and check jobs against their reference SQL."""

from __future__ import annotations

import pytest
from helpers import assert_matches_sql, data_root, duck

from panelforge.plans import literacy as L
from panelforge.plans import reference_sql as R

CASES = [
    ("clean_states", R.CLEAN_STATES),
    ("clean_municipalities", R.CLEAN_MUNICIPALITIES),
    ("clean_municipality_targets", R.CLEAN_MUNICIPALITY_TARGETS),
    ("clean_state_targets", R.CLEAN_STATE_TARGETS),
    ("clean_national_targets", R.CLEAN_NATIONAL_TARGETS),
    ("clean_state_indicator", R.CLEAN_STATE_INDICATOR),
    ("clean_indicator", R.CLEAN_INDICATOR),
    ("clean_events", R.CLEAN_EVENTS),
    ("priority_merge", R.PRIORITY_MERGE),
    ("integrate_panel", R.INTEGRATE_PANEL),
    ("quality_filter_funnel", R.QUALITY_FILTER_FUNNEL),
    ("rejected_rows", R.REJECTED_ROWS),
    ("target_for_year", R.TARGET_FOR_YEAR),
    ("check_not_null", R.CHECK_NOT_NULL),
    ("check_unique_key", R.CHECK_UNIQUE_KEY),
    ("check_value_range", R.CHECK_VALUE_RANGE),
    ("check_categories", R.CHECK_CATEGORIES),
    ("check_foreign_key", R.CHECK_FOREIGN_KEY),
    ("stream_decode", R.STREAM_DECODE),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, scale, name, sql):
    root = data_root(scale)
    df = getattr(L, name)(spark, root)
    assert_matches_sql(df, duck(root), sql)


GOLD_CASES = [
    ("silver_build", R.SILVER_BUILD),
    ("municipality_indicator", R.MUNICIPALITY_INDICATOR),
    ("target_vs_result", R.TARGET_VS_RESULT),
    ("time_evolution", R.TIME_EVOLUTION),
    ("level_series", R.LEVEL_SERIES),
    ("state_gap", R.STATE_GAP),
    ("top_bottom_entities", R.TOP_BOTTOM_ENTITIES),
    ("state_ranking", R.STATE_RANKING),
    ("sql_state_average", R.SQL_STATE_AVERAGE),
    ("typed_table_load", R.TYPED_TABLE_LOAD),
    ("attainment_by_region", R.ATTAINMENT_BY_REGION),
]


@pytest.mark.parametrize("name,sql", GOLD_CASES, ids=[c[0] for c in GOLD_CASES])
def test_gold_job_matches_reference_sql(spark, name, sql):
    root = data_root("sf0.01")
    df = getattr(L, name)(spark, root)
    assert_matches_sql(df, duck(root), sql)
