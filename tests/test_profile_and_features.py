"""Profiles and model features of a published panel, against pandas over the same rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from helpers import data_root

from panelforge.operators import features, marts, profile
from panelforge.plans import literacy as L
from panelforge.schema import LEVEL_COLS, REGIONS

TARGET = "municipality_target_literacy_2024"


@pytest.fixture(scope="module")
def panel(spark):
    return L.panel(spark, data_root("sf0.001")).persist()


@pytest.fixture(scope="module")
def rows(panel):
    return pd.DataFrame(panel.collect(), columns=panel.columns).convert_dtypes(convert_integer=False)


def _by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def _near(got, expected):
    """Equal up to rounding; a missing value equals a missing value."""
    return (got is None) == bool(pd.isna(expected)) and (got is None or got == pytest.approx(float(expected), rel=1e-9, abs=1e-9))


def _numbers(rows, column):
    return pd.to_numeric(rows[column]).astype(float)


def test_overview_missing_and_constant_columns(panel, rows):
    overview = _by(profile.dataset_overview(panel), "column_name")
    missing = _by(profile.missing_profile(panel), "column_name")
    constant = _by(profile.constant_columns(panel), "column_name")
    assert len(overview) == len(panel.columns)
    for c in panel.columns:
        empty, distinct = int(rows[c].isna().sum()), rows[c].nunique()
        assert (overview[c].non_null, overview[c].total_rows) == (len(rows) - empty, len(rows))
        assert (c in missing) == (empty > 0) and (c not in missing or _near(missing[c].null_percent, 100 * empty / len(rows)))
        assert (c in constant) == (distinct <= 1) and (c not in constant or constant[c].distinct_non_null == distinct)
    assert overview["year"].distinct_municipalities == rows.municipality_id.nunique() and overview["year"].distinct_regions == rows.region.nunique()
    order = sorted(missing.values(), key=lambda r: r["rank"])
    assert [r.column_name for r in order] == [r.column_name for r in sorted(order, key=lambda r: (-r.null_count, r.column_name))]


def test_description_and_histogram(panel, rows):
    got = _by(profile.describe_numeric(panel), "column_name")
    assert set(got) == set(profile.numeric_columns(panel))
    for c, r in got.items():
        x = _numbers(rows, c)
        expected = [x.mean(), x.std(), x.min(), *x.quantile([0.25, 0.5, 0.75]), x.max()]
        assert r["count"] == x.count() and all(map(_near, [r["mean"], r["std"], r["min"], r.q25, r.q50, r.q75, r["max"]], expected)), c
    x = _numbers(rows, "literacy_rate").dropna()
    bins = sorted(profile.histogram(panel, ["literacy_rate"], bins=7).collect(), key=lambda r: r.bin)
    counts, edges = np.histogram(x, 7)
    assert [r["count"] for r in bins] == counts.tolist() and np.allclose([r.lower for r in bins] + [bins[-1].upper], edges)


def test_boxes_and_groups(panel, rows):
    rated = rows.assign(x=_numbers(rows, "literacy_rate")).dropna(subset=["x"])
    boxes = _by(profile.box_stats(panel), "region")
    assert set(boxes) == set(rated.region.dropna())
    for region, x in rated.groupby("region").x:
        q1, q3 = x.quantile(0.25), x.quantile(0.75)
        inside = x[(x >= q1 - 1.5 * (q3 - q1)) & (x <= q3 + 1.5 * (q3 - q1))]
        b = boxes[region]
        assert b.outliers == len(x) - len(inside) and all(map(_near, [b.q1, b.q3, b.lower_whisker, b.upper_whisker], [q1, q3, inside.min(), inside.max()]))
    groups = _by(profile.grouped_stats(panel, k=3), "grouping", "group_value")
    means = rated.groupby("state_code").x.mean().sort_values()
    assert {g for k, g in groups if k == "state"} == set(means.index[:3]) | set(means.index[-3:])
    for (kind, value), g in groups.items():
        x = rated[rated[{"region": "region", "band": "municipality_target_literacy_level", "state": "state_code"}[kind]] == value].x
        assert g.n == len(x) and all(map(_near, [g["mean"], g["median"], g["std"]], [x.mean(), x.median(), x.std()]))


def test_level_coverage_and_target_trajectory(panel, rows):
    got = _by(profile.block_coverage(panel), "item")
    some, rate = rows[LEVEL_COLS].notna().any(axis=1), _numbers(rows, "literacy_rate")
    assert (got["with_levels"].rows, got["without_levels"].rows) == (some.sum(), (~some).sum())
    assert _near(got["with_levels"].mean_rate, rate[some].mean()) and _near(got[LEVEL_COLS[3]].mean_value, _numbers(rows, LEVEL_COLS[3]).mean())
    for (level, year), r in _by(profile.target_trajectory(panel), "level", "target_year").items():
        x = _numbers(rows, f"{level}_target_literacy_{year}")
        assert _near(r.mean_target, x.mean()) and _near(r.null_percent, 100 * x.isna().mean())


def test_the_correlation_matrix_aggregates_its_rows_once(spark):
    numbers = spark.createDataFrame([(1.0, 2.0, None), (2.0, 4.5, 1.0), (4.0, 5.0, 1.0)], "a double, b double, c double")
    matrix = profile.correlation_matrix(numbers, ["a", "b", "c"])
    assert matrix._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1
    found = _by(matrix, "column_a", "column_b")
    assert len(found) == 9 and found["a", "b"]["corr"] == found["b", "a"]["corr"] == pytest.approx(np.corrcoef([1, 2, 4], [2, 4.5, 5])[0, 1])
    assert found["c", "a"]["pairs"] == 2 and found["c", "a"]["corr"] is None


def test_correlations_trend_and_attainment(panel, rows):
    for (a, b), r in _by(profile.correlation_matrix(panel), "column_a", "column_b").items():
        pair = pd.DataFrame({"a": _numbers(rows, a), "b": _numbers(rows, b)}).dropna()
        assert r.pairs == len(pair) and (r["corr"] is None or abs(r["corr"] - pair.a.corr(pair.b)) < 1e-9)
    full = rows[["literacy_rate", *LEVEL_COLS]].apply(pd.to_numeric).astype(float).dropna()
    outcome = _by(profile.correlation_with_outcome(panel), "column_name")
    known = {c: full[c].corr(full.literacy_rate) for c in LEVEL_COLS}
    assert all(r.n == len(full) and abs(r["corr"] - known[c]) < 1e-9 for c, r in outcome.items())
    assert [c for c, r in outcome.items() if r.most_negative] == [min(known, key=known.get)]
    pair = rows[["avg_portuguese_score", "literacy_rate"]].apply(pd.to_numeric).astype(float).dropna()
    line = profile.trend_line(panel).first()
    assert np.allclose([line.slope, line.intercept], np.polyfit(pair.avg_portuguese_score, pair.literacy_rate, 1)) and line.n == len(pair)
    compared = pd.DataFrame([(r.literacy_rate, r.target_municipality) for r in marts.target_vs_result(panel).collect()], columns=["rate", "target"]).dropna().astype(float)
    reached = profile.target_attainment(marts.target_vs_result(panel)).first()
    assert (reached.pairs, reached.reached) == (len(compared), (compared.rate >= compared.target).sum())


def test_labels_their_counts_and_crosstab(panel, rows):
    labelled = features.label_vs_target(panel)
    both = rows.assign(rate=_numbers(rows, "literacy_rate"), target=_numbers(rows, TARGET)).dropna(subset=["rate", "target"])
    expected = (both.rate >= both.target).astype(int)
    assert {(r.municipality_id, r.year): r.label for r in labelled.collect()} == dict(zip(zip(both.municipality_id, both.year), expected))
    counts = _by(profile.value_counts(panel, labelled), "dimension", "value")
    assert [counts["label", str(v)]["count"] for v in (0, 1)] == [(expected == v).sum() for v in (0, 1)]
    assert [counts["region", r]["count"] for r in REGIONS] == [(rows.region == r).sum() for r in REGIONS]
    for region, r in _by(profile.label_crosstab(labelled), "region").items():
        assert _near(r.share_1, expected[both.region == region].mean()) and r.share_0 + r.share_1 == pytest.approx(1)


def test_split_overlap_and_training_columns(panel):
    split = features.modelling_frame(panel)
    ids = {side: [r.municipality_id for r in split.where(f"split = '{side}'").collect()] for side in ("train", "test")}
    overlap = features.split_overlap(split).first()
    assert (overlap.train_rows, overlap.test_rows, overlap.overlap) == (len(ids["train"]), len(ids["test"]), len(set(ids["train"]) & set(ids["test"])))
    assert {(r.split, r.year) for r in split.select("split", "year").distinct().collect()} == {("train", 2023), ("test", 2024)}
    prepared, chosen = features.prepare_training_set(panel)
    assert prepared.columns == [*features.SPLIT_COLS, *[c for c, _ in chosen]] and not set(prepared.columns) & {"literacy_rate", TARGET, *LEVEL_COLS}
    with pytest.raises(features.SplitError):
        features.temporal_split(split.drop("split", "group_id"), train_year=1990)


def test_paired_years_are_stored_before_several_readers_start(spark, monkeypatch):
    def stored():
        return {i.id() for i in spark.sparkContext._jsc.sc().getRDDStorageInfo() if i.numCachedPartitions() == i.numPartitions()}

    before = stored()
    monkeypatch.setattr(L, "pair_periods", lambda spark, root: spark.range(7001, 7008, 1, 3))
    pairs = L._computed_pairs(spark, "")
    assert stored() - before
    pairs.unpersist()
