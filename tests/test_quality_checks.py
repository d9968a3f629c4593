"""The five quality checks on the two-row panel: each passes unchanged and
fails on one injected defect."""

from __future__ import annotations

import pytest

from panelforge.operators import quality

SCHEMA = "municipality_id string, year int, literacy_rate double, state_code string"
ROWS = [("1100015", 2023, 60.0, "RO"), ("1100023", 2024, 61.0, "RO")]


def _report(spark, rows, parents=("1100015", "1100023")):
    panel = spark.createDataFrame(rows, SCHEMA)
    par = spark.createDataFrame([(p,) for p in parents], "municipality_id string")
    return {r["check_name"]: r for r in quality.quality_report(panel, par).collect()}


def test_clean_panel_passes_every_check(spark):
    rep = _report(spark, ROWS)
    assert all(r["passed"] for r in rep.values())
    assert all(r["overall_passed"] for r in rep.values())


@pytest.mark.parametrize("change,check,failed", [
    (lambda r: [("1100015", 2023, 140.0, "RO"), r[1]], "value_range", 1),
    (lambda r: [r[0], r[0], r[1]], "unique_key", 2),
    (lambda r: [("1100015", 2023, None, "RO"), r[1]], "not_null", 1),
    (lambda r: [("1100015", 2023, 60.0, "XX"), r[1]], "valid_categories", 1),
])
def test_one_defect_fails_one_check(spark, change, check, failed):
    rep = _report(spark, change(ROWS))
    assert rep[check]["failed_rows"] == failed
    assert not rep[check]["passed"]
    assert not rep[check]["overall_passed"]
    assert all(r["passed"] for name, r in rep.items() if name != check)


def test_missing_parent_fails_foreign_key(spark):
    rep = _report(spark, ROWS, parents=("1100015",))
    assert rep["referential_integrity"]["failed_rows"] == 1


def test_empty_parent_set_passes_as_skipped(spark):
    panel = spark.createDataFrame(ROWS, SCHEMA)
    par = spark.createDataFrame([], "municipality_id string")
    row = quality.check_foreign_key(panel, par).first()
    assert row["passed"] and row["skipped"] and row["failed_rows"] == 0


def test_duplicate_surplus_and_null_keys(spark):
    rows = ROWS + [ROWS[0], (None, None, 1.0, "RO"), (None, None, 2.0, "RO")]
    row = quality.check_unique_key(spark.createDataFrame(rows, SCHEMA)).first()
    assert (row["duplicate_groups"], row["failed_rows"], row["surplus_rows"]) == (2, 4, 2)


def test_bounds_and_nulls_pass_the_range_check(spark):
    rows = [("a", 2024, 0.0, "RO"), ("b", 2024, 100.0, "RO"), ("c", 2024, None, "RO"), ("d", 2024, 100.01, "RO")]
    row = quality.check_value_range(spark.createDataFrame(rows, SCHEMA)).first()
    assert row["failed_rows"] == 1 and row["min_value"] == 0.0 and row["max_value"] == 100.01


def test_samples_list_failing_rows_as_text(spark):
    rows = ROWS + [("1100031", 2024, 150.0, "rO"), (None, 2024, 10.0, "RO")]
    panel = spark.createDataFrame(rows, SCHEMA)
    par = spark.createDataFrame([("1100015",), ("1100023",)], "municipality_id string")
    s = {(r["check_name"], r["rank"]): r for r in quality.check_samples(panel, par).collect()}
    assert s[("value_range", 1)]["literacy_rate"] == "150.0"
    assert s[("valid_categories", 1)]["state_code"] == "rO"
    assert s[("referential_integrity", 1)]["municipality_id"] is None
    assert s[("referential_integrity", 2)]["municipality_id"] == "1100031"
