"""Models that are fitted together, against models fitted one by one."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.operators import models, search
from panelforge.operators.logistic import fit_logistic


def _folds(spark, n=150, seed=4):
    """Made-up rows in three folds; the label follows a threshold on one feature, with noise."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        a, b = float(np.round(rng.normal(50, 10), 1)), None if i % 17 == 0 else float(rng.integers(0, 9))
        rows.append((f"{i:07d}", i % 3, a, b, ["Norte", "Sul", None][int(rng.integers(3))], int(a + (b or 4) + rng.normal(0, 4) > 54)))
    return spark.createDataFrame(rows, "municipality_id string, fold int, a double, b double, region string, label int")


@pytest.fixture(scope="module")
def encoded(spark):
    return search.encode_folds(_folds(spark), ["a", "b"], ["region"], partitions=2)


def _rows(encoded, run, held_out):
    rows = sorted(encoded.rows.where((F.col("run") == run) & (F.col("held_out") == held_out)).collect(), key=lambda r: r.row_key)
    return np.array([r.x for r in rows]), np.array([r.bins for r in rows]), np.array([r.label for r in rows]), np.array([r.weight for r in rows])


def test_folds_are_encoded_by_their_training_rows(spark, encoded):
    x, bins, label, weight = _rows(encoded, 1, False)
    assert len(x) == 100 and np.allclose(x[:, :2].mean(axis=0), 0) and np.allclose(x[:, :2].std(axis=0), 1)
    assert np.isclose(weight[label == 1].sum(), weight[label == 0].sum()) and (x[:, 2:].sum(axis=1) == 1).all()
    fitted = models.fit_prep(_folds(spark).where("fold != 1"), ["a", "b"], ["region"])
    other = fitted.pipeline().transform(_folds(spark).where("fold = 1")).select("features").collect()
    held_out = _rows(encoded, 1, True)[0]
    assert np.allclose(sorted(map(tuple, held_out)), sorted(tuple(r[0].toArray()) for r in other))
    for i in range(2):  # bins keep the order of the values
        assert (np.diff(bins[np.argsort(x[:, i], kind="stable"), i]) >= 0).all()


def test_logistic_models_of_a_search_are_optimal(encoded):
    wanted = [(run, c) for run in range(3) for c in (0.1, 10.0)]
    for (run, c), beta in zip(wanted, fit_logistic(encoded.training_rows, wanted)):
        x, _, y, w = _rows(encoded, run, False)
        x = np.column_stack([np.ones(len(x)), x])
        slope = x.T @ (w * (1 / (1 + np.exp(-x @ beta)) - y)) + np.r_[0, beta[1:] / c]
        assert np.abs(slope).max() < 1e-6


def test_search_reports_every_point_and_failures(spark, encoded):
    folds = _folds(spark)
    board = {r.model: r for r in models.cross_validate(folds, ["a", "b"], ["region"], ["majority", "logistic_regression", "decision_tree"],
                                                        {"decision_tree": {"maxDepth": None}}, encoded).collect()}
    assert board["logistic_regression"].folds == 3 and board["logistic_regression"].cv_f1 > 0.75
    assert board["decision_tree"].error and board["decision_tree"].cv_f1 is None
    best, table = models.grid_search(folds, ["a", "b"], ["region"], "decision_tree", encoded=encoded)
    rows = table.orderBy("point").collect()
    assert len(rows) == 12 and max(r.score for r in rows) == rows[models.grid_points("decision_tree").index(best)].score
