"""Outlook, clusters and source audits: against reference SQL on given tables, or brute force on small made-up ones."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from helpers import assert_matches_sql, assert_same_rows, data_root, duck, rows_of_spark
from pyspark.sql import functions as F

from panelforge.operators import audit, clusters, history, outlook
from panelforge.plans import literacy as L
from panelforge.plans import reference_sql as R

CASES = [("coercion_losses", R.COERCION_LOSSES), ("source_reconciliation", R.SOURCE_RECONCILIATION), ("support_queue", R.SUPPORT_QUEUE),
         ("target_projection", R.TARGET_PROJECTION), ("region_name_variants", R.REGION_NAME_VARIANTS), ("missing_results", R.MISSING_RESULTS),
         ("regional_inequality", R.REGIONAL_INEQUALITY), ("worsening_gaps", R.WORSENING_GAPS)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, scale, name, sql):
    root = data_root(scale)
    assert_matches_sql(getattr(L, name)(spark, root), duck(root), sql)


def _panel(spark, later=0.0, seed=3):
    """Made-up rates of 60 municipalities in three states, one of them without a region."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(60):
        state, rate = ["BA", "SP", "XX"][i % 3], float(rng.normal(55, 8))
        for year in (2023, 2024, 2025):
            if (i + year) % 11:
                rows.append((f"{i:07d}", state, year, rate + (later if year == 2025 else 0)))
            rate = 10 + 0.8 * rate + float(rng.normal(0, 2))
    states = spark.createDataFrame([("BA", "Nordeste"), ("SP", "Sudeste"), ("XX", None)], "state_code string, region string")
    return spark.createDataFrame(rows, "municipality_id string, state_code string, year int, literacy_rate double"), states, rows


def test_forecast_equals_least_squares_and_ignores_the_year_ahead(spark, scratch):
    panel, states, rows = _panel(spark)
    got = {r.municipality_id: r for r in outlook.next_year_forecast(panel, states, f"{scratch}/report").collect()}
    rate = {(i, y): v for i, _, y, v in rows}
    mean = lambda state, year: np.mean([v for _, s, y, v in rows if s == state and y == year])
    row = lambda i, year: [1, rate[i, year], mean(["BA", "SP", "XX"][int(i) % 3], year)]  # each state is its region here
    both = [i for i, y in rate if y == 2023 and (i, 2024) in rate]
    fit = np.linalg.lstsq(np.array([row(i, 2023) for i in both]), np.array([rate[i, 2024] for i in both]), rcond=None)[0]
    assert set(got) == {i for i, y in rate if y == 2024}
    for i, r in got.items():
        assert abs(r.forecast - np.dot(row(i, 2024), fit)) < 1e-6 and r.actual == rate.get((i, 2025))
    report = spark.read.json(f"{scratch}/report").first()
    assert abs(report.mean_abs_error - np.mean([abs(r.error) for r in got.values() if r.error is not None])) < 1e-9 and report.repeated_mean_abs_error > 0
    other = {r.municipality_id: r for r in outlook.next_year_forecast(*_panel(spark, later=9.0)[:2], f"{scratch}/other").collect()}
    assert all(abs(r.forecast - other[i].forecast) < 1e-9 for i, r in got.items())


def _points(spark, rows):
    return spark.createDataFrame([(i, *map(float, p), 1.0) for i, p in enumerate(rows)], "id int, a double, b double, c double")


def test_clusters_are_near_the_best_and_independent_of_order(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(0, 12, (5, 2))
    points = np.concatenate([centres[i % 5] + rng.normal(0, 1.0, 2) for i in range(200)]).reshape(-1, 2)
    rows = _points(spark, [*points, *points[:20]])
    found = {r.id: r.cluster for r in clusters.similar_groups(rows, ["a", "b", "c"], 5).collect()}
    again = {r.id: r.cluster for r in clusters.similar_groups(rows.orderBy(F.desc("id")).repartition(5), ["a", "b", "c"], 5).collect()}
    assert found == again and all(found[i] == found[200 + i] for i in range(20))
    level = np.concatenate([points, points[:20]])
    level = (level - level.mean(axis=0)) / level.std(axis=0)
    cost = lambda groups: sum(((level[groups == g] - level[groups == g].mean(axis=0)) ** 2).sum() for g in np.unique(groups))
    planted = np.r_[np.arange(200) % 5, np.arange(20) % 5]
    assert cost(np.array([found[i] for i in range(220)])) <= 1.1 * cost(planted)
    means = rows.join(spark.createDataFrame(list(found.items()), "id int, g int"), "id").groupBy("g").agg(F.avg("a")).orderBy("g").collect()
    assert [m[0] for m in means] == list(range(5)) and np.all(np.diff([m[1] for m in means]) >= 0)


def test_few_distinct_points_are_clusters_of_their_own(spark):
    rows = _points(spark, [(3, 1), (1, 1), (3, 1), (2, 5)])
    assert [r.cluster for r in clusters.similar_groups(rows, ["a", "b", "c"], 5).orderBy("id").collect()] == [2, 0, 2, 1]
    assert clusters.similar_groups(rows.limit(0), ["a", "b", "c"], 5).count() == 0


def test_municipality_clusters_use_years_with_a_target(spark):
    rows = [("1", "BA", "N", 2023, 50.0, -5.0), ("1", "BA", "N", 2024, 53.0, -2.0), ("2", "BA", "N", 2024, 60.0, 1.0), ("3", "BA", "N", 2023, 40.0, 1.0),
            ("3", "BA", "N", 2024, 40.0, None)]
    results = spark.createDataFrame(rows, "municipality_id string, state_code string, region string, year int, literacy_rate double, gap_municipality double")
    assert [tuple(r) for r in clusters.with_evolution(results, 2024).collect()] == [("1", "BA", "N", 53.0, -2.0, 3.0)]


def test_names_are_folded_to_letters_and_digits(spark):
    names = ["Centro-Oeste", " centro  oeste", "São Paulo", "Sa\u0303o PAULO!", "ﬁ 2", "--", None]
    got = spark.createDataFrame([(n,) for n in names], "name string").select(audit.folded("name")).collect()
    assert [r[0] for r in got] == ["centro oeste", "centro oeste", "sao paulo", "sao paulo", "fi 2", "", None]


def test_rate_history_replays_the_stream(spark):
    # Made-up events of two municipalities over a few days, late and repeated ones included.
    rng = np.random.default_rng(8)
    start = dt.datetime(2024, 5, 1)
    pick = lambda *values: values[int(rng.integers(len(values)))]
    rows = []
    for _ in range(300):
        at = start + dt.timedelta(hours=int(rng.integers(200)))
        event = None if rng.random() < 0.1 else start + dt.timedelta(hours=int(rng.integers(-100, 200)))
        rows.append((pick("0000001", "0000002"), 2024, at, event, pick("a", "b", None), pick(50.0, 60.0, 70.0, None)))
    rows += rows[:50] + [(None, 2024, start, start, "a", 1.0)]
    got = history.rate_history(spark.createDataFrame(rows, "municipality_id string, year int, arrival_ts timestamp, event_ts timestamp, event_id string, literacy_rate double"))
    last = lambda v, missing: (v is None, missing if v is None else v)
    order = lambda r: (r[3] is None, r[3] and -r[3].timestamp(), last(r[4], ""), last(r[5], 0.0))
    expected = []
    for key in ("0000001", "0000002"):
        own, periods = [r for r in rows if r[0] == key], []
        for at in sorted({r[2] for r in own}):
            rate = min((r for r in own if r[2] <= at), key=order)[5]
            if not periods or periods[-1][1] != rate:
                periods.append((at, rate))
        ends = [at for at, _ in periods[1:]] + [None]
        expected += [(key, 2024, at, end, rate) for (at, rate), end in zip(periods, ends)]
    assert len(expected) > 6
    assert_same_rows(rows_of_spark(got), expected)
