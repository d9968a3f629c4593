"""Classifier fitting, folds and evaluation against brute-force references."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from panelforge.operators import evaluate, features, folds, forecast, models
from panelforge.plans import literacy


def _newton_logistic(X, y, w, C, iters=50):
    """Exact weighted L2 logistic regression (unpenalised intercept) by Newton's method."""
    Xb = np.hstack([np.ones((len(X), 1)), X])
    beta = np.zeros(Xb.shape[1])
    pen = np.eye(Xb.shape[1]) / C
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ beta))
        g = Xb.T @ (w * (p - y)) + pen @ beta
        H = (Xb * (w * p * (1 - p))[:, None]).T @ Xb + pen
        beta -= np.linalg.solve(H, g)
    return beta


def _panel(spark, n=200, seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        a = float(rng.normal(50, 10))
        b = None if i % 17 == 0 else float(rng.normal(5, 2))
        region = ["Norte", "Sul", None][i % 3]
        y = int(a / 10 + (b or 5) + rng.normal(0, 1.5) > 10.5)
        rows.append((f"{i:07d}", 2023, a, b, region, y))
    return spark.createDataFrame(rows, "municipality_id string, year int, a double, b double, region string, label int")


def test_logistic_regression_matches_exact_optimum(spark):
    train = _panel(spark)
    fm = models.fit_model("logistic_regression", train, ["a", "b"], ["region"])
    scored = fm.score(train).orderBy("municipality_id").select("probability").collect()
    enc = fm.prep.pipeline().transform(train).orderBy("municipality_id")
    pdf = enc.select([c for c in enc.columns if c.startswith("_f")] + ["label"]).toPandas()
    X = pdf.drop(columns=["label"]).to_numpy()
    y = pdf["label"].to_numpy().astype(float)
    n1 = y.sum()
    n0 = len(y) - n1
    w = np.where(y == 1, len(y) / (2 * n1), len(y) / (2 * n0))
    beta = _newton_logistic(X, y, w, 0.1)
    p_exact = 1 / (1 + np.exp(-(beta[0] + X @ beta[1:])))
    p_spark = np.array([r[0] for r in scored])
    assert np.max(np.abs(p_spark - p_exact) / p_exact) < 1e-4


def test_forests_share_rows_among_tasks_and_are_reproducible(spark, scratch):
    train = _panel(spark)
    fit = lambda rows: models.fit_model("random_forest", rows, ["a", "b"], ["region"], {"numTrees": 5, "maxDepth": 4}, partitions=6)
    fm, again = fit(train), fit(train.repartition(5, "a"))
    chances = [[r.probability for r in m.score(train).orderBy("municipality_id").collect()] for m in (fm, again)]
    assert np.allclose(*chances, rtol=0, atol=1e-9)
    models.save_model(fm, f"{scratch}/model")
    assert spark.read.parquet(f"{scratch}/model/pipeline/fitted").first()["partitions"] == 6
    assert models.load_model(spark, f"{scratch}/model").transform(train).count() == 200
    folds_ = models.encode_folds(train.withColumn("fold", F.col("label")), ["a"], [], partitions=6)
    assert folds_.rows.rdd.getNumPartitions() == 6 and folds_.rows.count() == 2 * 200


def test_preprocessing_is_fitted_on_training_rows_only(spark):
    train = spark.createDataFrame([(1.0, "x"), (2.0, "y"), (3.0, None), (10.0, "x")], "v double, c string")
    prep = models.fit_prep(train, ["v"], ["c"])
    assert prep.medians["v"] == 2.5
    assert prep.categories["c"] == ["missing", "x", "y"]
    test = spark.createDataFrame([(None, "z")], "v double, c string")
    row = prep.pipeline().transform(test).first()
    assert list(row["features"].toArray()[1:]) == [0.0, 0.0, 0.0]


def test_unfitted_preprocessing_works_in_a_pipeline(spark):
    train = _panel(spark)
    stages = [models.Preprocessor([("a", "numeric"), ("b", "numeric"), ("region", "categorical")]), DecisionTreeClassifier(maxDepth=2)]
    fitted = Pipeline(stages=stages).fit(train.where("a < 55"))
    rows = fitted.transform(train.where("a >= 55")).select("features", "prediction").collect()
    assert rows and all(len(r.features) == 5 for r in rows)
    assert fitted.stages[0].transform(train.where("a < 55")).agg(F.abs(F.avg("_f0"))).first()[0] < 1e-9


def test_published_confusion_counts_give_published_scores(spark):
    counts = spark.createDataFrame([(1591, 853, 1744, 1044)], "tn long, fp long, fn long, tp long")
    m = evaluate.metrics_from_counts(counts).first()
    assert round(m["accuracy"], 4) == 0.5036
    assert round(m["precision"], 4) == 0.5503
    assert round(m["recall"], 4) == 0.3745
    assert round(m["f1"], 4) == 0.4457
    assert round(m["balanced_accuracy"], 4) == 0.5127


def test_roc_auc_matches_pairwise_count(spark):
    rng = np.random.default_rng(3)
    probs = np.round(rng.random(300), 2)  # ties on purpose
    labels = (rng.random(300) < probs).astype(int)
    df = spark.createDataFrame([(float(p), int(y)) for p, y in zip(probs, labels)], "probability double, label int")
    out = evaluate.roc_auc(df)
    auc = out.select("auc").first()[0]
    pos, neg = probs[labels == 1], probs[labels == 0]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert abs(auc - brute) < 1e-12
    assert out.count() == len(np.unique(probs)) + 1


def test_group_folds_keep_groups_whole_and_balanced(spark):
    rows = [(f"g{i % 23}", i, 1) for i in range(200)]
    df = spark.createDataFrame(rows, "group_id string, year int, label int").withColumn(
        "municipality_id", F.col("group_id"))
    out = folds.group_folds(df, k=5).toPandas()
    assert out.groupby("group_id")["fold"].nunique().max() == 1
    sizes = out.groupby("fold").size()
    assert len(sizes) == 5
    assert sizes.max() - sizes.min() <= out.groupby("group_id").size().max()


def test_stratified_folds_are_class_balanced_and_repeatable(spark):
    rows = [(f"{i:07d}", 2023, int(i % 7 == 0)) for i in range(101)]
    df = spark.createDataFrame(rows, "municipality_id string, year int, label int")
    a = folds.stratified_folds(df).toPandas().sort_values("municipality_id")
    b = folds.stratified_folds(df.repartition(7)).toPandas().sort_values("municipality_id")
    assert list(a["fold"]) == list(b["fold"])
    per = a.groupby(["label", "fold"]).size().unstack(fill_value=0)
    assert (per.max(axis=1) - per.min(axis=1)).max() <= 1


def test_lag_regression_recovers_a_constant_shift(spark):
    rows = []
    for i in range(10):
        rows.append((f"{1100000 + i}", 2023, 50.0 + i, 60.0, "Norte", "RO"))
        rows.append((f"{1100000 + i}", 2024, 54.0 + i, 60.0, "Norte", "RO"))
    panel = spark.createDataFrame(rows, "municipality_id string, year int, literacy_rate double, "
                                        "municipality_target_literacy_2024 double, region string, state_name string")
    pairs = forecast.pair_periods(panel)
    fit = forecast.lag_regression(pairs).first()
    assert fit["pairs"] == 10 and abs(fit["slope"] - 1) < 1e-9 and abs(fit["intercept"] - 4) < 1e-9
    rep = {r["predictor"]: r for r in forecast.regression_report(forecast.with_forecasts(pairs)).collect()}
    assert abs(rep["persistence"]["mae"] - 4) < 1e-9 and rep["ols"]["mae"] < 1e-9
    cls = {r["predictor"]: r for r in forecast.forecast_vs_target(forecast.with_forecasts(pairs)).collect()}
    assert abs(cls["always_1"]["f1"] - 4 / 7) < 1e-9 and cls["persistence"]["f1"] == 0.0


def test_fits_read_stored_training_rows_instead_of_the_panel_plan(spark, tiny_root):
    prepared, chosen = literacy._train_rows(spark, tiny_root)
    assert "Join" not in prepared._jdf.queryExecution().analyzed().toString()
    fresh, same = features.prepare_training_set(literacy.panel(spark, tiny_root))
    assert chosen == same and prepared.dtypes == fresh.dtypes
    assert prepared.exceptAll(fresh).isEmpty() and fresh.exceptAll(prepared).isEmpty()
