"""Cross-validation and grid search: all folds and all candidates in shared passes over the rows.

Every row is encoded once per fold, with the statistics of that fold's training rows. A fold is a
``run`` from then on, and each kind of model fits all of its runs and settings together.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.operators.evaluate import metrics_from_counts
from panelforge.operators.logistic import fit_logistic, rows_by_run
from panelforge.operators.trees import BINS, Forest, Plan, boost, grow, training_blocks

MISSING = "missing"


@dataclass
class EncodedFolds:
    """``rows`` (run, held_out, label, weight, row_key, x, bins), persisted, and per run its width and share of label 1."""

    rows: DataFrame
    widths: dict[int, int]
    positive: dict[int, float]

    @property
    def training_rows(self) -> DataFrame:
        return self.rows.where("not held_out")

    @cached_property
    def blocks(self) -> RDD:
        """The training rows as trees take them."""
        return training_blocks(self.training_rows)


def encode_folds(train_folds: DataFrame, numeric: list[str], categorical: list[str], partitions: int = 32) -> EncodedFolds:
    """Encode the rows once per ``fold``: imputed, scaled and one-hot by what the rows of the other folds hold.

    ``x`` has the encoded features, ``bins`` the same in at most 64 steps for trees. ``weight`` balances the two labels of a run's
    training rows. ``partitions`` tasks share the rows; results do not depend on it. A feature that is null in all training
    rows of a run is 0 there.
    """
    key = F.xxhash64(*[c for c in train_folds.columns if c != "fold"])
    # A list as long as the number of folds.
    numbers = sorted(r["fold"] for r in train_folds.select("fold").distinct().collect())
    n, c = [f"n{i}" for i in range(len(numeric))], [f"c{i}" for i in range(len(categorical))]
    every = (train_folds.select(F.col("label").cast("int").alias("label"), key.alias("row_key"), F.col("fold").alias("_fold"), F.explode(F.array(*map(F.lit, numbers))).alias("run"),
                                *[F.col(f"`{s}`").cast("double").alias(d) for s, d in zip(numeric, n)],
                                *[F.coalesce(F.col(f"`{s}`").cast("string"), F.lit(MISSING)).alias(d) for s, d in zip(categorical, c)])
             .withColumn("held_out", F.col("run") == F.col("_fold")).drop("_fold").repartition(partitions, "row_key").persist())
    fitted = every.where(~F.col("held_out")).groupBy("run")
    first = fitted.agg(F.count("*").alias("rows"), F.sum("label").alias("ones"), *[F.median(v).alias(f"{v}_median") for v in n],
                       *[F.array_sort(F.collect_set(v)).alias(f"{v}_values") for v in c])
    # One row per fold from here on.
    first = first.persist()
    imputed = every.join(F.broadcast(first), "run").withColumns({v: F.coalesce(v, f"{v}_median") for v in n})
    moments = imputed.where(~F.col("held_out")).groupBy("run").agg(F.lit(0).alias("_"), *[f for v in n for f in (F.avg(v).alias(f"{v}_mean"), F.stddev_pop(v).alias(f"{v}_scale"))])
    steps = [i / BINS for i in range(1, BINS)]
    cuts = imputed.where(~F.col("held_out")).groupBy("run").agg(F.lit(0).alias("_"), *[F.array_distinct(F.percentile_approx(v, steps, 10000)).alias(f"{v}_cuts") for v in n])
    known = imputed.join(F.broadcast(moments.drop("_")), "run").join(F.broadcast(cuts.drop("_")), "run")
    scaled = [F.coalesce((F.col(v) - F.col(f"{v}_mean")) / F.when(F.col(f"{v}_scale") > 0, F.col(f"{v}_scale")).otherwise(1.0), F.lit(0.0)) for v in n]
    binned = [F.expr(f"coalesce(size(filter({v}_cuts, t -> t < {v})), 0)") for v in n]
    slots = [F.expr(f"transform({v}_values, s -> cast(s = {v} AS int))") for v in c]
    empty = F.array().cast("array<int>")
    share = F.when(F.col("label") == 1, F.col("ones")).otherwise(F.col("rows") - F.col("ones"))
    rows = known.select("run", "held_out", "label", "row_key", F.when(~F.col("held_out"), F.col("rows") / (2 * share)).otherwise(0.0).alias("weight"),
                        F.concat(F.array(*scaled).cast("array<double>"), *[s.cast("array<double>") for s in slots]).alias("x"),
                        F.concat(F.array(*binned) if n else empty, *slots).alias("bins")).persist()
    stats = rows.groupBy("run").agg(F.max(F.size("x")).alias("width"), F.avg(F.when(~F.col("held_out"), F.col("label"))).alias("ones")).collect()
    every.unpersist()
    first.unpersist()
    return EncodedFolds(rows, {r["run"]: r["width"] for r in stats}, {r["run"]: r["ones"] for r in stats})


# A fitted candidate tells the class (0 or 1) of rows from their features and bins.
Predictor = Callable[[np.ndarray, np.ndarray], np.ndarray]
Fitted = dict[tuple[int, int], Predictor]


def _fit_majority(folds: EncodedFolds, candidates: list[dict]) -> Fitted:
    ones = {run: int(share > 0.5) for run, share in folds.positive.items()}
    return {(i, run): (lambda x, bins, one=one: np.full(len(x), one)) for i in range(len(candidates)) for run, one in ones.items()}


def _fit_logistic(folds: EncodedFolds, candidates: list[dict]) -> Fitted:
    wanted = [(i, run, p["C"]) for i, p in enumerate(candidates) for run in folds.widths]
    fitted = fit_logistic(folds.training_rows, [(run, c) for _, run, c in wanted])
    return {(i, run): (lambda x, bins, b=b: (x @ b[1:] + b[0] >= 0).astype(int)) for (i, run, _), b in zip(wanted, fitted)}


def _vote(forest: Forest, roots: np.ndarray, depth: int) -> Predictor:
    def predict(x, bins):
        sums = forest.sums[forest.reach(roots, bins, depth)]
        return ((sums[..., 0] / sums[..., 1]).mean(axis=1) >= 0.5).astype(int)
    return predict


def _fit_trees(folds: EncodedFolds, candidates: list[dict]) -> Fitted:
    """Single trees, and forests where ``numTrees`` is given. Shallower and shorter ones are prefixes of the largest."""
    plans, places = [], {}
    sizes = {}
    for p in candidates:
        kind = (p["minInstancesPerNode"], "numTrees" in p)
        sizes[kind] = max(sizes.get(kind, 0), p.get("numTrees", 1))
    for (least, drawn), trees in sizes.items():
        for run in folds.widths:
            places[least, drawn, run] = len(plans)
            plans += [Plan(run, least, 1000 * run + t if drawn else None) for t in range(trees)]
    forest = grow(folds.blocks, plans, max(p["maxDepth"] for p in candidates), folds.widths)
    roots = lambda p, run: places[p["minInstancesPerNode"], "numTrees" in p, run] + np.arange(p.get("numTrees", 1))
    return {(i, run): _vote(forest, roots(p, run), p["maxDepth"]) for i, p in enumerate(candidates) for run in folds.widths}


def _fit_boosted(folds: EncodedFolds, candidates: list[dict]) -> Fitted:
    """Boosted trees without weights; fewer rounds are a prefix of more."""
    out, runs = {}, list(folds.widths)
    odds = [float(np.log(np.clip(s, 1e-6, 1 - 1e-6) / (1 - np.clip(s, 1e-6, 1 - 1e-6)))) for s in map(folds.positive.get, runs)]
    for depth in sorted({p["maxDepth"] for p in candidates}):
        own = [(i, p) for i, p in enumerate(candidates) if p["maxDepth"] == depth]
        rates = sorted({p["stepSize"] for _, p in own})
        boosting = boost(folds.blocks, runs * len(rates), odds * len(rates), [r for r in rates for _ in runs], max(p["maxIter"] for _, p in own), depth, folds.widths)
        for i, p in own:
            for k, run in enumerate(runs):
                model = rates.index(p["stepSize"]) * len(runs) + k
                out[i, run] = lambda x, bins, m=model, n=p["maxIter"], b=boosting: (b.margin(m, bins, n) >= 0).astype(int)
    return out


FITS = {"majority": _fit_majority, "logistic_regression": _fit_logistic, "decision_tree": _fit_trees, "random_forest": _fit_trees, "gradient_boosting": _fit_boosted}


def _judged(folds: EncodedFolds, fitted: Fitted) -> list[dict]:
    """Metrics of each candidate on the held-out rows of each run."""
    def predict(batches):
        for batch in batches:
            label = batch.column("label").to_numpy()
            bins = {run: b for run, _, b in rows_by_run(batch, "bins")}
            rows = []
            for run, at, x in rows_by_run(batch, "x"):
                for (i, of), predictor in fitted.items():
                    if of == run:
                        found = np.bincount(2 * label[at] + predictor(x, bins[run]), minlength=4)
                        rows.append((i, run, *found.tolist()))
            yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in (zip(*rows) if rows else [[]] * 6)], ["candidate", "run", "tn", "fp", "fn", "tp"])

    counts = folds.rows.where("held_out").mapInArrow(predict, "candidate bigint, run bigint, tn bigint, fp bigint, fn bigint, tp bigint")
    sums = counts.groupBy("candidate", "run").agg(*[F.sum(c).alias(c) for c in ("tn", "fp", "fn", "tp")])
    return [r.asDict() for r in metrics_from_counts(sums).orderBy("candidate", "run").collect()]


SCORES = ("cv_f1 double, cv_f1_std double, cv_balanced_accuracy double, cv_precision double, cv_recall double, "
          "folds int, cv_time_sec double, error string")


def candidate_scores(folds: EncodedFolds, name: str, candidates: list[dict]) -> list[tuple]:
    """The ``SCORES`` of each setting of the model ``name``: fold means, population deviation of F1, seconds of the shared fit.

    If the fit fails, its candidates carry the error instead, so that other models can still be compared.
    """
    start = time.time()
    try:
        rows = _judged(folds, FITS[name](folds, candidates))
    except Exception as exc:
        return [(None, None, None, None, None, 0, None, f"{type(exc).__name__}: {exc}"[:500])] * len(candidates)
    spent = time.time() - start
    out = []
    for i in range(len(candidates)):
        own = [r for r in rows if r["candidate"] == i]
        means = [float(np.mean([r[m] for r in own])) for m in ("f1", "balanced_accuracy", "precision", "recall")]
        out.append((means[0], float(np.std([r["f1"] for r in own])), *means[1:], len(own), spent, None))
    return out
