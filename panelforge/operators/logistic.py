"""Balanced L2 logistic regression for many data sets and penalties at once.

Newton's method needs only the loss, the gradient and the second derivatives of each
model. One aggregate per step yields them for all models, so a whole search over folds
and penalties costs under ten passes over the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

SUMS = "model int, sums array<double>"


def _sums(x: np.ndarray, y: np.ndarray, w: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Loss, gradient and second derivatives of the rows, as one flat array."""
    x = np.column_stack([np.ones(len(x)), x])
    margin = x @ beta
    chance = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
    loss = w @ (np.logaddexp(0, margin) - y * margin)
    curve = (x * (w * chance * (1 - chance))[:, None]).T @ x
    return np.concatenate([[loss], x.T @ (w * (chance - y)), curve.ravel()])


def _total(table):
    values = table.column("sums").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    return pa.Table.from_pydict({"model": table.column("model")[:1], "sums": pa.array([values.sum(axis=0)], pa.list_(pa.float64()))})


def rows_by_run(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each run in a batch: its number, the places of its rows, and ``column`` as a matrix with a line per row."""
    runs = batch.column("run").to_numpy(zero_copy_only=False)
    for run in np.unique(runs):
        at = np.flatnonzero(runs == run)
        own = batch.column(column).take(pa.array(at))
        yield int(run), at, own.flatten().to_numpy(zero_copy_only=False).reshape(len(at), -1)


def fit_logistic(rows: DataFrame, models: list[tuple[int, float]], steps: int = 50, tolerance: float = 1e-9) -> list[np.ndarray]:
    """Coefficients, intercept first, of one model per (run, C) in ``models``.

    ``rows`` has ``run`` (which data set a row belongs to), ``x`` (array of features, of one length per run), ``label`` and
    ``weight``. Minimises the weighted loss plus |b|^2 / (2C), the intercept going free. A step that would raise
    the loss is halved. A run without rows gives an empty array.
    """
    count = len(models)
    now: list[np.ndarray | None] = [None] * count
    best: list[tuple[float, np.ndarray, np.ndarray] | None] = [None] * count
    open_ = set(range(count))
    for _ in range(steps):
        asked = {i: (models[i][0], now[i]) for i in open_}

        def partial(batches):
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                y, w = (batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in ("label", "weight"))
                for run, at, x in rows_by_run(batch, "x"):
                    for i, (wanted, beta) in asked.items():
                        if wanted == run:
                            sums[i] = sums.get(i, 0) + _sums(x, y[at], w[at], np.zeros(x.shape[1] + 1) if beta is None else beta)
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(list(sums.values()), pa.list_(pa.float64()))], ["model", "sums"])

        totals = {r["model"]: np.array(r["sums"]) for r in rows.mapInArrow(partial, SUMS).groupBy("model").applyInArrow(_total, SUMS).toArrow().to_pylist()}
        for i in list(open_):
            if i not in totals:
                open_.remove(i)
                continue
            size = int(round(((4 * len(totals[i]) - 3) ** 0.5 - 1) / 2))
            beta = np.zeros(size) if now[i] is None else now[i]
            free = np.r_[0, np.full(size - 1, 1 / models[i][1])]
            loss = totals[i][0] + free @ beta ** 2 / 2
            if best[i] is not None and loss > best[i][0] * (1 + 1e-12):
                step = best[i][2] / 2
                best[i] = (best[i][0], best[i][1], step)
            else:
                gradient, curve = totals[i][1:size + 1] + free * beta, totals[i][size + 1:].reshape(size, size) + np.diag(free)
                step = -np.linalg.lstsq(curve, gradient, rcond=None)[0]
                best[i] = (loss, beta, step)
            now[i] = best[i][1] + step
            if np.abs(step).max() < tolerance:
                open_.remove(i)
        if not open_:
            break
    return [np.empty(0) if b is None else b for b in now]


def as_model(spark: SparkSession, beta: np.ndarray) -> LogisticRegressionModel:
    """An MLlib model with these coefficients, so that it can join a pipeline and be saved."""
    coefficients = _py2java(spark.sparkContext, Vectors.dense(beta[1:]))
    return LogisticRegressionModel(spark.sparkContext._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        f"newton_logistic_{abs(hash(beta.tobytes())):x}", coefficients, float(beta[0])))
