"""Preprocessing, classifiers, cross-validation, tuning and model storage.

The fitted preprocessor is a ``PipelineModel`` of built-in stages: one
``SQLTransformer`` holding the fitted medians, means, deviations and
training categories as literals, and a ``VectorAssembler``. A classifier
appended to it gives one savable, reloadable pipeline. Fitting runs in
MLlib; only coefficients, fitted scalars and metric rows reach the driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators.folds import with_class_weights
from panelforge.operators.logistic import as_model, fit_logistic
from panelforge.operators.search import MISSING, SCORES, EncodedFolds, candidate_scores, encode_folds

# Tasks that share the training rows of a fit, unless told otherwise.
FIT_PARTITIONS = 32
UNLIMITED_DEPTH = 30  # MLlib's largest tree depth


def _lit(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _q(c: str) -> str:
    return f"`{c}`"


def _dbl(x: float) -> str:
    """A double literal (plain decimal text would be read as DECIMAL)."""
    return f"CAST('{float(x)!r}' AS DOUBLE)"


@dataclass
class Prep:
    """Fitted preprocessing: impute + z-score numerics, one-hot categoricals."""

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float]
    means: dict[str, float]
    stds: dict[str, float]
    categories: dict[str, list[str]]
    slot_names: list[str] = field(default_factory=list)

    def scaled_expr(self, c: str) -> str:
        m = self.medians[c]
        m = "CAST(NULL AS DOUBLE)" if m is None else _dbl(m)
        sd = self.stds[c] or 0.0
        sd = sd if sd != 0 else 1.0
        mu = self.means[c] if self.means[c] is not None else 0.0
        return f"(coalesce(CAST({_q(c)} AS DOUBLE), {m}) - {_dbl(mu)}) / {_dbl(sd)}"

    def category_expr(self, c: str) -> str:
        return f"coalesce(CAST({_q(c)} AS STRING), {_lit(MISSING)})"

    def feature_names(self) -> list[str]:
        names = list(self.numeric)
        for c in self.categorical:
            names += [f"{c}={v}" for v in self.categories[c]]
        return names

    def pipeline(self) -> PipelineModel:
        parts, cols = [], []
        for i, c in enumerate(self.numeric):
            parts.append(f"{self.scaled_expr(c)} AS `_f{i}`")
            cols.append(f"_f{i}")
        j = len(self.numeric)
        for c in self.categorical:
            cat = self.category_expr(c)
            for v in self.categories[c]:
                parts.append(f"CASE WHEN {cat} = {_lit(v)} THEN {_dbl(1)} ELSE {_dbl(0)} END AS `_f{j}`")
                cols.append(f"_f{j}")
                j += 1
        select = ", ".join(["*"] + parts)
        sql = SQLTransformer(statement=f"SELECT {select} FROM __THIS__")
        asm = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")
        return PipelineModel(stages=[sql, asm])


def fit_prep(train: DataFrame, numeric: list[str], categorical: list[str]) -> Prep:
    """Fit on training rows only: exact medians, then mean and population
    std of the imputed columns; sorted training categories (code-point order)."""
    med = train.agg(*[F.median(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(numeric)]).first() \
        if numeric else None
    medians = {c: (med[f"m{i}"] if med else None) for i, c in enumerate(numeric)}
    means, stds = {}, {}
    if numeric:
        aggs = []
        for i, c in enumerate(numeric):
            x = F.coalesce(F.col(c).cast("double"), F.lit(medians[c]).cast("double"))
            aggs += [F.avg(x).alias(f"a{i}"), F.stddev_pop(x).alias(f"s{i}")]
        row = train.agg(*aggs).first()
        means = {c: row[f"a{i}"] for i, c in enumerate(numeric)}
        stds = {c: row[f"s{i}"] for i, c in enumerate(numeric)}
    categories = {}
    for c in categorical:
        vals = (train.select(F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias("v")).distinct()
                .orderBy("v").collect())
        categories[c] = [r["v"] for r in vals]
    return Prep(numeric, categorical, medians, means, stds, categories)


class Preprocessor(Estimator):
    """Imputer, scaler and encoder that are still to be fitted, as the first stage of an MLlib ``Pipeline``.

    ``chosen`` lists the features with their kind, ``numeric`` or ``categorical``. The fitted stage adds ``features``.
    """

    def __init__(self, chosen: list[tuple[str, str]]):
        super().__init__()
        self.chosen = chosen

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        by_kind = {kind: [c for c, k in self.chosen if k == kind] for kind in ("numeric", "categorical")}
        return fit_prep(dataset, by_kind["numeric"], by_kind["categorical"]).pipeline()


# --- classifiers ------------------------------------------------------------------

MODEL_NAMES = ["majority", "logistic_regression", "decision_tree", "random_forest", "gradient_boosting"]
# Hyper-parameter grids searched for the tuned model (values as published).
GRIDS = {
    "logistic_regression": {"C": [0.1, 1.0, 10.0]},
    "decision_tree": {"maxDepth": [5, 10, 20, UNLIMITED_DEPTH], "minInstancesPerNode": [1, 4, 10]},
    "random_forest": {"numTrees": [100, 200], "maxDepth": [10, 20, UNLIMITED_DEPTH], "minInstancesPerNode": [1, 4]},
    "gradient_boosting": {"maxIter": [100, 200], "stepSize": [0.05, 0.1], "maxDepth": [2, 3]},
}
DEFAULTS = {
    "logistic_regression": {"C": 0.1},
    "decision_tree": {"maxDepth": UNLIMITED_DEPTH, "minInstancesPerNode": 1},
    "random_forest": {"numTrees": 100, "maxDepth": UNLIMITED_DEPTH, "minInstancesPerNode": 1},
    "gradient_boosting": {"maxIter": 100, "stepSize": 0.1, "maxDepth": 3},
}


def _estimator(name: str, params: dict):
    if name == "decision_tree":
        return DecisionTreeClassifier(featuresCol="features", labelCol="label", weightCol="weight", impurity="gini",
                                      maxDepth=params["maxDepth"], minInstancesPerNode=params["minInstancesPerNode"],
                                      maxBins=64, seed=42)
    if name == "random_forest":
        return RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight", impurity="gini",
                                      numTrees=params["numTrees"], maxDepth=params["maxDepth"],
                                      minInstancesPerNode=params["minInstancesPerNode"],
                                      featureSubsetStrategy="sqrt", maxBins=64, seed=42)
    if name == "gradient_boosting":
        return GBTClassifier(featuresCol="features", labelCol="label", maxIter=params["maxIter"],
                             stepSize=params["stepSize"], maxDepth=params["maxDepth"], maxBins=64, seed=42)
    raise ValueError(f"unknown model {name!r}")


def majority_scores(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Predict the commonest training label (ties to 0); P(1) = training share of 1."""
    stats = train.agg(F.avg(F.col("label").cast("double")).alias("p"),
                      F.count_if(F.col("label") == 1).alias("n1"), F.count_if(F.col("label") == 0).alias("n0"))
    p = stats.select("p").scalar()
    pred = stats.select(F.when(F.col("n1") > F.col("n0"), 1).otherwise(0)).scalar()
    return rows.select("*", pred.cast("int").alias("prediction"), p.alias("probability"))


def _dealt(rows: DataFrame, source: list[str], columns: list[str], partitions: int) -> DataFrame:
    """``columns`` of ``rows``, in an order that only the values of ``source`` decide.

    Bootstrap samples depend on the partition and the place of a row, so both are the same in every run.
    """
    keyed = rows.select(*columns, F.xxhash64(*source).alias("row_key"))
    return keyed.repartition(partitions, "row_key").sortWithinPartitions("row_key").select(*columns)


@dataclass
class FittedModel:
    name: str
    params: dict
    prep: Prep
    model: PipelineModel | None  # prep stages + classifier; None for the majority baseline
    train: DataFrame
    partitions: int = FIT_PARTITIONS

    def score(self, rows: DataFrame) -> DataFrame:
        """Rows with ``probability`` (of class 1) and ``prediction``."""
        if self.model is None:
            return majority_scores(self.train, rows)
        return score_with(self.model, rows)


def fit_model(name: str, train: DataFrame, numeric: list[str], categorical: list[str],
              params: dict | None = None, partitions: int = FIT_PARTITIONS) -> FittedModel:
    """Fit preprocessing and one classifier on ``train`` (weights recomputed here).

    ``partitions`` tasks share the rows. Forests depend on it, so it is saved with the model.
    """
    prep = fit_prep(train, numeric, categorical)
    params = dict(DEFAULTS.get(name, {}), **(params or {}))
    if name == "majority":
        return FittedModel(name, params, prep, None, train, partitions)
    weighted = with_class_weights(train)
    prepared = _dealt(prep.pipeline().transform(weighted), train.columns, ["features", "label", "weight"], partitions)
    if name == "logistic_regression":
        rows = prepared.select(F.lit(0).alias("run"), vector_to_array("features").alias("x"), "label", "weight").persist()
        clf = as_model(train.sparkSession, fit_logistic(rows, [(0, params["C"])])[0])
        rows.unpersist()
    else:
        clf = _estimator(name, params).fit(prepared)
    model = PipelineModel(stages=list(prep.pipeline().stages) + [clf])
    return FittedModel(name, params, prep, model, train, partitions)


def coefficients(fm: FittedModel) -> DataFrame:
    """Signed coefficients (or tree importances) named after encoding, by magnitude."""
    spark = fm.train.sparkSession
    names = fm.prep.feature_names()
    clf = fm.model.stages[-1] if fm.model is not None else None
    if clf is None:
        rows = [(n, 0.0) for n in names]
    elif hasattr(clf, "coefficients"):
        rows = list(zip(names, [float(v) for v in clf.coefficients.toArray()]))
    else:
        rows = list(zip(names, [float(v) for v in clf.featureImportances.toArray()]))
    df = spark.createDataFrame(rows, "feature string, value double")
    return df.orderBy(F.abs("value").desc(), "feature")


def intercept(fm: FittedModel) -> float:
    clf = fm.model.stages[-1]
    return float(clf.intercept)


# --- cross-validation ---------------------------------------------------------------

def cross_validate(train_folds: DataFrame, numeric: list[str], categorical: list[str], models: list[str] | None = None,
                   params: dict[str, dict] | None = None, encoded: EncodedFolds | None = None, partitions: int = FIT_PARTITIONS) -> DataFrame:
    """Per model: fold means of F1, balanced accuracy, precision, recall; population std of F1; time of its fits.

    ``train_folds`` carries a ``fold`` column; preprocessing is refitted per
    fold, or taken from ``encoded``. A model that fails is reported with its error
    instead of stopping the run.
    """
    models, params = models or MODEL_NAMES, params or {}
    encoded = encoded or encode_folds(train_folds, numeric, categorical, partitions)
    rows = [(name, *candidate_scores(encoded, name, [dict(DEFAULTS.get(name, {}), **params.get(name, {}))])[0]) for name in models]
    return train_folds.sparkSession.createDataFrame(rows, f"model string, {SCORES}")


def grid_points(name: str) -> list[dict]:
    grid = GRIDS[name]
    points = [{}]
    for k, values in grid.items():
        points = [dict(p, **{k: v}) for p in points for v in values]
    return points


def grid_search(train_folds: DataFrame, numeric: list[str], categorical: list[str], name: str, metric: str = "cv_f1",
                encoded: EncodedFolds | None = None, partitions: int = FIT_PARTITIONS) -> tuple[dict, DataFrame]:
    """Best grid point by mean CV ``metric`` on the same folds (ties to grid order), and the scores of all points."""
    points = grid_points(name)
    encoded = encoded or encode_folds(train_folds, numeric, categorical, partitions)
    scores = candidate_scores(encoded, name, points)
    table = train_folds.sparkSession.createDataFrame(
        [(i, str(sorted(p.items())), *s) for i, (p, s) in enumerate(zip(points, scores))], f"point int, params string, {SCORES}")
    table = table.withColumn("score", F.col(metric))
    best = table.orderBy(F.col("score").desc_nulls_last(), "point").first()["point"]
    return points[best], table


def select_model(leaderboard: DataFrame, metric: str = "cv_f1") -> str:
    """Name of the best model by ``metric``; test data plays no part."""
    return leaderboard.orderBy(F.col(metric).desc_nulls_last(), "model").first()["model"]


# --- storage ----------------------------------------------------------------------

def save_model(fm: FittedModel, path: str, leaderboard: DataFrame | None = None) -> None:
    """Store preprocessing + classifier as one pipeline, with how it was fitted and the leaderboard."""
    fm.model.write().overwrite().save(f"{path}/pipeline")
    fitted = fm.train.sparkSession.createDataFrame([(fm.name, json.dumps(fm.params), fm.partitions)], "model string, params string, partitions int")
    fitted.coalesce(1).write.parquet(f"{path}/pipeline/fitted")
    if leaderboard is not None:
        leaderboard.coalesce(1).write.mode("overwrite").parquet(f"{path}/leaderboard")


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    return PipelineModel.load(f"{path}/pipeline")


def score_with(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with P(class 1) and the class: 1 when that probability is at least 0.5."""
    out = model.transform(rows)
    prob = vector_to_array("probability")[1]
    return out.select(*rows.columns, prob.alias("probability"), (prob >= 0.5).cast("int").alias("prediction"))

