"""Target alerts, merging of landed files, and drift between training and test side. All records and rows are made up for the tests."""

from __future__ import annotations

import os

import pytest
from helpers import assert_matches_sql, data_root, duck

from panelforge.operators import drift
from panelforge.plans import literacy as L
from panelforge.plans import reference_sql as R
from panelforge.streaming import alerts, compaction


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_alerts_match_reference_sql(spark, scale):
    root = data_root(scale)
    assert_matches_sql(L.stream_target_alerts(spark, root), duck(root), R.STREAM_TARGET_ALERTS)


def test_absent_and_empty_folders_stay(spark, scratch):
    compaction.compact_landed(spark, f"{scratch}/absent", f"{scratch}/work")
    os.makedirs(f"{scratch}/empty")
    compaction.compact_landed(spark, f"{scratch}/empty", f"{scratch}/work")
    assert os.listdir(f"{scratch}/empty") == [] and not os.path.exists(f"{scratch}/absent")


def test_drift_equals_brute_force(spark):
    rows = [("train", x, t, None) for x, t in [(1.0, "a"), (2.0, "a"), (2.0, "b"), (None, None), (1000.0, "c")]]
    rows += [("test", x, t, 5.0) for x, t in [(2.0, "a"), (3.5, "d"), (-4.0, None)]]
    split = spark.createDataFrame(rows, "split string, x double, t string, late double")
    got = {r.column_name: r for r in drift.feature_drift(split, ["x", "late"], ["t"]).collect()}
    side = lambda s, i: [r[i] for r in rows if r[0] == s and r[i] is not None]
    upto = lambda values, v: sum(x <= v for x in values) / len(values)
    a, b = side("train", 1), side("test", 1)
    assert got["x"].distance == round(max(abs(upto(a, v) - upto(b, v)) for v in a + b), 6)
    a, b = side("train", 2), side("test", 2)
    assert got["t"].distance == round(sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in set(a + b)) / 2, 6)
    assert (got["x"].train_missing, got["x"].test_missing) == (pytest.approx(0.2), 0) and got["x"].train_mean == 1005 / 4
    assert got["t"].train_mean is None and got["late"].distance is None and got["late"].train_missing == 1 and got["late"].test_mean == 5
    doubled = drift.feature_drift(split.unionByName(split.where("split = 'test'")), ["x", "late"], ["t"])
    assert {r.column_name: r.distance for r in doubled.collect()} == {c: r.distance for c, r in got.items()}
