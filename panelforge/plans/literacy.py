"""The literacy panel jobs, one function per job taking ``(spark, root)``.

``root`` is the folder holding the Bronze extracts and the stream records
(``<root>/<table>.parquet``). Every job reads those tables and derives
everything else with Spark; jobs that publish tables write under the
session's shared folder (``spark.checkpoint.dir``) and return what they
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Window

from panelforge.functions import to_timestamp_iso
from panelforge.operators import audit, clean, clusters, drift, evaluate, features, folds, forecast, history, inequality, marts, models, outlook, profile, quality
from panelforge.plans import backtest
from panelforge.plans import gold as G
from panelforge.plans import silver as S
from panelforge.schema import LEVELS
from panelforge.plans import incremental
from panelforge.sources import bronze, lake, stores, translate
from panelforge.streaming import alerts, compaction, landing
from panelforge.streaming.decode import decode_records
from panelforge.session import run_dir
from panelforge.sources.tables import RawTables, load_raw


def conformed(spark: SparkSession, root: str) -> S.Conformed:
    return S.conform(load_raw(spark, root))


def panel(spark: SparkSession, root: str) -> DataFrame:
    """The filtered Silver panel derived from the raw tables, persisted.

    Most jobs read it several times (aggregates plus scalar subqueries).
    It holds one row per municipality and year, so it is bounded by the
    entity count times the years, not by the raw event volume; identical
    plans share one cache entry.
    """
    return S.silver_panel(conformed(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)


# --- cleaning -----------------------------------------------------------------

def clean_states(spark: SparkSession, root: str) -> DataFrame:
    """Valid state codes with their name and region, one row per code."""
    return clean.clean_states(load_raw(spark, root).states)


def clean_municipalities(spark: SparkSession, root: str) -> DataFrame:
    """Municipality directory: padded ids, upper-case codes, one row per id."""
    return clean.clean_municipalities(load_raw(spark, root).municipalities)


def clean_municipality_targets(spark: SparkSession, root: str) -> DataFrame:
    """Municipality targets, one row per (id, year), with the dedup count."""
    return clean.clean_municipality_targets(load_raw(spark, root).municipality_targets)


def clean_state_targets(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_state_targets(load_raw(spark, root).state_targets)


def clean_national_targets(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_national_targets(load_raw(spark, root).national_targets)


def clean_state_indicator(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_state_indicator(load_raw(spark, root).state_indicator)


def clean_indicator(spark: SparkSession, root: str) -> DataFrame:
    """Municipal-network literacy rows, typed, not deduplicated."""
    return clean.clean_indicator(load_raw(spark, root).indicator)


def clean_events(spark: SparkSession, root: str) -> DataFrame:
    """Decoded stream events in the batch indicator schema."""
    return conformed(spark, root).events


# --- merge, integrate, filter -------------------------------------------------

def priority_merge(spark: SparkSession, root: str) -> DataFrame:
    """One row per (municipality_id, year): batch first, then newest event."""
    m = S.merged(conformed(spark, root))
    return m.select("municipality_id", "year", "literacy_rate", "avg_portuguese_score", "source",
                    "winner_priority", "line_no", "event_id")


def integrate_panel(spark: SparkSession, root: str) -> DataFrame:
    """Merged rows with directory attributes and the three target levels."""
    return S.integrated(conformed(spark, root))


def quality_filter_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows dropped by each Silver filter rule, first failing rule only."""
    return quality.quality_filter_funnel(S.tagged(conformed(spark, root)))


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined rows, each with its first failing rule."""
    return quality.rejected_rows(S.tagged(conformed(spark, root)))


def target_for_year(spark: SparkSession, root: str) -> DataFrame:
    """Each panel row's own-year target at the three levels."""
    p = panel(spark, root)
    return p.select("municipality_id", "year",
                    *[marts.target_for_year(lv).alias(f"target_{lv}") for lv in LEVELS])


# --- quality checks -----------------------------------------------------------

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(integrate_panel(spark, root))


def check_unique_key(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate (municipality_id, year) keys among batch and event rows."""
    return quality.check_unique_key(S.union_for_key_check(conformed(spark, root)))


def check_value_range(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_value_range(integrate_panel(spark, root))


def check_categories(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_categories(integrate_panel(spark, root).persist(StorageLevel.MEMORY_AND_DISK))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    c = conformed(spark, root)
    return quality.check_foreign_key(S.integrated(c).persist(StorageLevel.MEMORY_AND_DISK), S.parent_ids(c))


def check_samples(spark: SparkSession, root: str) -> DataFrame:
    c = conformed(spark, root)
    return quality.check_samples(S.integrated(c).persist(StorageLevel.MEMORY_AND_DISK), S.parent_ids(c))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The five checks over the filtered panel, against the directory ids; the report is saved as JSON too."""
    c = conformed(spark, root)
    report = quality.quality_report(S.silver_panel(c).persist(StorageLevel.MEMORY_AND_DISK), S.parent_ids(c)).persist()
    S.save_report(report, f"{run_dir(spark, 'quality')}/reports", "silver")
    return report


# --- Silver build ---------------------------------------------------------------

def silver_build(spark: SparkSession, root: str) -> DataFrame:
    """Gate and publish Silver; returns the published table read back."""
    return published_silver(spark, root)[0]


def published_silver(spark: SparkSession, root: str) -> tuple[DataFrame, str]:
    """Build and publish Silver under a fresh run folder; returns it read back."""
    out = run_dir(spark, "silver")
    res = S.silver_build(conformed(spark, root), f"{out}/silver", f"{out}/rejected", f"{out}/reports")
    if not res.passed:
        raise S.QualityGateError(f"quality report failed: {res.report_path}")
    return S.read_silver(spark, res.silver_path), out


# --- Gold ---------------------------------------------------------------------

def _publish_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    silver, out = published_silver(spark, root)
    df = G.build_marts(silver)[name]
    G.write_mart(df, f"{out}/gold", name)
    return G.read_mart(spark, f"{out}/gold", name)


def municipality_indicator(spark: SparkSession, root: str) -> DataFrame:
    """Municipality indicator mart, written partitioned by year and state."""
    return _publish_mart(spark, root, "municipality_indicator")


def target_vs_result(spark: SparkSession, root: str) -> DataFrame:
    """Results against own-year targets at three levels, written partitioned."""
    return _publish_mart(spark, root, "target_vs_result")


def time_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Yearly national and state summaries, written as one file."""
    return _publish_mart(spark, root, "time_evolution")


def level_series(spark: SparkSession, root: str) -> DataFrame:
    return marts.level_series(marts.time_evolution(panel(spark, root)))


def state_gap(spark: SparkSession, root: str) -> DataFrame:
    return marts.state_gap(marts.target_vs_result(panel(spark, root)))


def top_bottom_entities(spark: SparkSession, root: str) -> DataFrame:
    return marts.top_bottom_entities(marts.municipality_indicator(panel(spark, root)))


def state_ranking(spark: SparkSession, root: str) -> DataFrame:
    return marts.state_ranking(marts.municipality_indicator(panel(spark, root)))


def attainment_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Share of municipalities reaching their own-year target, per year and region."""
    return marts.attainment_by_region(marts.target_vs_result(panel(spark, root)))


def gold_build(spark: SparkSession, root: str) -> DataFrame:
    """Publish Silver, then the three marts; one status row per mart."""
    silver, out = published_silver(spark, root)
    return G.status_frame(spark, G.gold_build(silver, f"{out}/gold"))


def _registered(spark: SparkSession, root: str) -> tuple[DataFrame, str, str]:
    silver, out = published_silver(spark, root)
    G.gold_build(silver, f"{out}/gold")
    db = "gold_" + out.rsplit("-", 1)[-1]
    return G.register_marts(spark, f"{out}/gold", db), out, db


def catalog_tables(spark: SparkSession, root: str) -> DataFrame:
    """Register the marts (twice, to show it is idempotent) and count them back."""
    first, out, db = _registered(spark, root)
    first.collect()
    return G.register_marts(spark, f"{out}/gold", db)


def sql_state_average(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Mean rate per state in one year over the registered mart (pruned to that year)."""
    status, _, db = _registered(spark, root)
    status.collect()
    return spark.sql(G.state_average_sql(f"{db}.municipality_indicator"), args={"year": year})


def typed_table_load(spark: SparkSession, root: str) -> DataFrame:
    """target_vs_result from the catalog, else its path, with declared types."""
    status, out, db = _registered(spark, root)
    status.collect()
    return lake.typed_load(spark, [f"{db}.target_vs_result", f"{out}/gold/target_vs_result"],
                           G.MART_SCHEMAS["target_vs_result"])


# --- profiling ------------------------------------------------------------------

def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    return profile.dataset_overview(panel(spark, root))


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe_numeric(panel(spark, root))


def histogram(spark: SparkSession, root: str) -> DataFrame:
    """30-bin histograms of the rate and the Portuguese score."""
    return profile.histogram(panel(spark, root), ["literacy_rate", "avg_portuguese_score"], bins=30)


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    return profile.box_stats(panel(spark, root))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    p = panel(spark, root)
    return profile.value_counts(p, features.label_vs_target(p))


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.missing_profile(panel(spark, root))


def block_coverage(spark: SparkSession, root: str) -> DataFrame:
    return profile.block_coverage(panel(spark, root))


def constant_columns(spark: SparkSession, root: str) -> DataFrame:
    return profile.constant_columns(panel(spark, root))


def target_trajectory(spark: SparkSession, root: str) -> DataFrame:
    return profile.target_trajectory(panel(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return profile.correlation_matrix(panel(spark, root))


def correlation_with_outcome(spark: SparkSession, root: str) -> DataFrame:
    return profile.correlation_with_outcome(panel(spark, root))


def trend_line(spark: SparkSession, root: str) -> DataFrame:
    return profile.trend_line(panel(spark, root))


def target_attainment(spark: SparkSession, root: str) -> DataFrame:
    return profile.target_attainment(marts.target_vs_result(panel(spark, root)))


def grouped_stats(spark: SparkSession, root: str) -> DataFrame:
    return profile.grouped_stats(panel(spark, root))


def label_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return profile.label_crosstab(features.label_vs_target(panel(spark, root)))


# --- labels, features, split ------------------------------------------------------

def label_vs_target(spark: SparkSession, root: str) -> DataFrame:
    lab = features.label_vs_target(panel(spark, root))
    return lab.select("municipality_id", "year", "literacy_rate", "target_2024", "label")


def label_vs_threshold(spark: SparkSession, root: str, threshold: float | None = None) -> DataFrame:
    lab = features.label_vs_threshold(panel(spark, root), threshold)
    return lab.select("municipality_id", "year", "threshold", "label")


def derived_features(spark: SparkSession, root: str) -> DataFrame:
    return features.derived_features(panel(spark, root)).select("municipality_id", "year", *features.DERIVED_COLS)


def _modelling(spark: SparkSession, root: str) -> DataFrame:
    return features.modelling_frame(panel(spark, root))


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    return _modelling(spark, root).select(*features.SPLIT_COLS)


def split_overlap(spark: SparkSession, root: str) -> DataFrame:
    return features.split_overlap(temporal_split(spark, root))


def _train(spark: SparkSession, root: str) -> DataFrame:
    return _modelling(spark, root).where(F.col("split") == "train")


def unusable_features(spark: SparkSession, root: str) -> DataFrame:
    return features.unusable_features(_train(spark, root))


def feature_allowlist(spark: SparkSession, root: str) -> DataFrame:
    return features.feature_allowlist(_train(spark, root))


def prepare_training_set(spark: SparkSession, root: str) -> DataFrame:
    return features.prepare_training_set(panel(spark, root))[0]


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the label and each feature have moved between the training and the test year."""
    prepared, chosen = features.prepare_training_set(panel(spark, root))
    numeric, categorical = _feature_sets(chosen)
    return drift.feature_drift(prepared, ["label", *numeric], categorical)


def split_store(spark: SparkSession, root: str) -> DataFrame:
    """Reuse the split saved for this dataset, else rebuild and save it."""
    import hashlib

    key = hashlib.sha1(root.encode()).hexdigest()[:12]
    from panelforge.session import shared_root

    path = f"{shared_root(spark)}/panelforge/split_store/{key}"
    return stores.load_or_prepare_split(spark, path, lambda: prepare_training_set(spark, root))


def _feature_sets(chosen: list[tuple[str, str]]) -> tuple[list[str], list[str]]:
    return [c for c, k in chosen if k == "numeric"], [c for c, k in chosen if k == "categorical"]


def impute_and_scale(spark: SparkSession, root: str) -> DataFrame:
    """Numeric features imputed and z-scored with training-year statistics, long format."""
    prepared, chosen = features.prepare_training_set(panel(spark, root))
    numeric, _ = _feature_sets(chosen)
    prep = models.fit_prep(prepared.where(F.col("split") == "train"), numeric, [])
    items = [F.struct(F.lit(c).alias("feature"), F.expr(prep.scaled_expr(c)).alias("value")) for c in numeric]
    return prepared.select("municipality_id", "year", "split", F.explode(F.array(*items)).alias("x")).select(
        "municipality_id", "year", "x.feature", "split", "x.value")


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    """Categorical features as a slot per training category (unseen: null slot), long format."""
    prepared, chosen = features.prepare_training_set(panel(spark, root))
    _, categorical = _feature_sets(chosen)
    train = prepared.where(F.col("split") == "train")
    cats = [train.select(F.lit(c).alias("feature"),
                         F.coalesce(F.col(c).cast("string"), F.lit(models.MISSING)).alias("category")).distinct()
            for c in categorical]
    table = cats[0]
    for t in cats[1:]:
        table = table.unionByName(t)
    # One row per (feature, training category): bounded by the categories.
    w = Window.partitionBy("feature").orderBy("category")
    table = table.select("feature", "category", (F.row_number().over(w) - 1).alias("slot"),
                         F.count(F.lit(1)).over(Window.partitionBy("feature")).alias("slots"))
    items = [F.struct(F.lit(c).alias("feature"),
                      F.coalesce(F.col(c).cast("string"), F.lit(models.MISSING)).alias("category"))
             for c in categorical]
    long = prepared.select("municipality_id", "year", "split", F.explode(F.array(*items)).alias("x")).select(
        "municipality_id", "year", "split", "x.feature", "x.category")
    slots = table.select("feature", "slots").distinct()
    out = long.join(F.broadcast(table.drop("slots")), ["feature", "category"], "left").join(
        F.broadcast(slots), "feature", "left")
    return out.select("municipality_id", "year", "feature", "split", "category", F.col("slot").cast("int"),
                      F.col("slots").cast("int"))


def _train_rows(spark: SparkSession, root: str) -> tuple[DataFrame, list[tuple[str, str]]]:
    """The prepared split, stored once: every fit reads it many times.

    Reads of the stored rows need neither the panel's plan nor its partitions, which would otherwise be
    planned and scheduled anew for each of the many small passes of a fit.
    """
    prepared, chosen = features.prepare_training_set(panel(spark, root))
    path = f"{run_dir(spark, 'training_rows')}/rows"
    prepared.write.parquet(path)
    return spark.read.schema(prepared.schema).parquet(path).persist(), chosen


def group_folds(spark: SparkSession, root: str) -> DataFrame:
    prepared, _ = _train_rows(spark, root)
    return folds.group_folds(prepared.where(F.col("split") == "train")).select("municipality_id", "year", "fold")


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    prepared, _ = _train_rows(spark, root)
    return folds.stratified_folds(prepared.where(F.col("split") == "train")).select("municipality_id", "year", "fold")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    prepared, _ = _train_rows(spark, root)
    return folds.class_weights(prepared.where(F.col("split") == "train"))


ROWS_PER_FIT_TASK = 50_000


def _fit_tasks(train: DataFrame) -> int:
    """Tasks that share the training rows of a fit: one per ``ROWS_PER_FIT_TASK`` rows."""
    return 1 + train.count() // ROWS_PER_FIT_TASK


def _fit_and_score(spark: SparkSession, root: str, name: str) -> tuple[models.FittedModel, DataFrame]:
    prepared, chosen = _train_rows(spark, root)
    numeric, categorical = _feature_sets(chosen)
    train = prepared.where(F.col("split") == "train")
    test = prepared.where(F.col("split") == "test")
    fm = models.fit_model(name, train, numeric, categorical, partitions=_fit_tasks(train))
    return fm, fm.score(test)


def _scores(spark: SparkSession, root: str, name: str) -> DataFrame:
    _, scored = _fit_and_score(spark, root, name)
    return scored.select("municipality_id", "year", "probability", "prediction")


def majority_baseline(spark: SparkSession, root: str) -> DataFrame:
    return _scores(spark, root, "majority").select("municipality_id", "year", "prediction", "probability")


def logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    """Balanced L2 logistic regression (C = 0.1) fitted on 2023, scored on 2024."""
    return _scores(spark, root, "logistic_regression")


def decision_tree(spark: SparkSession, root: str) -> DataFrame:
    return _scores(spark, root, "decision_tree")


def random_forest(spark: SparkSession, root: str) -> DataFrame:
    return _scores(spark, root, "random_forest")


def gradient_boosting(spark: SparkSession, root: str) -> DataFrame:
    return _scores(spark, root, "gradient_boosting")


def _scored_test(spark: SparkSession, root: str) -> DataFrame:
    """Test rows with label, region and the logistic model's scores, cached once."""
    _, scored = _fit_and_score(spark, root, "logistic_regression")
    return scored.persist()


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.confusion_matrix(_scored_test(spark, root))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.classification_metrics(_scored_test(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.classification_report(_scored_test(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.roc_auc(_scored_test(spark, root))


def baseline_comparison(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.baseline_comparison(_scored_test(spark, root))


def errors_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Errors per region of the panel, whether or not the model uses the region."""
    region = panel(spark, root).select("municipality_id", "year", "region")
    return evaluate.errors_by_segment(_scored_test(spark, root).drop("region").join(region, ["municipality_id", "year"]))


def error_score_histogram(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.error_score_histogram(_scored_test(spark, root))


def linear_attributions(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute linear attributions of the logistic model on test rows, top 15."""
    fm, _ = _fit_and_score(spark, root, "logistic_regression")
    prepared, _ = _train_rows(spark, root)
    test = prepared.where(F.col("split") == "test")
    enc = fm.prep.pipeline().transform(test).select("municipality_id", "year",
                                                    vector_to_array("features").alias("x"))
    weights = [float(v) for v in fm.model.stages[-1].coefficients.toArray()]
    return evaluate.linear_attributions(enc, fm.prep.feature_names(), weights)


def cross_validate(spark: SparkSession, root: str) -> DataFrame:
    """Five classifiers, five group folds, preprocessing refitted per fold."""
    prepared, chosen = _train_rows(spark, root)
    train = folds.group_folds(prepared.where(F.col("split") == "train")).persist()
    return models.cross_validate(train, *_feature_sets(chosen), partitions=_fit_tasks(train))


def grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Tune the best non-baseline model of the cross-validation over its grid."""
    prepared, chosen = _train_rows(spark, root)
    numeric, categorical = _feature_sets(chosen)
    train = folds.group_folds(prepared.where(F.col("split") == "train")).persist()
    encoded = models.encode_folds(train, numeric, categorical, _fit_tasks(train))
    board = models.cross_validate(train, numeric, categorical, encoded=encoded).persist()
    leader = models.select_model(board.where(F.col("model") != "majority"))
    _, table = models.grid_search(train, numeric, categorical, leader, encoded=encoded)
    return table.select(F.lit(leader).alias("model"), "point", "params", "score", "cv_time_sec")


def batch_score(spark: SparkSession, root: str) -> DataFrame:
    """Save the logistic model with its metrics on the test year, reload it and score that year."""
    fm, scored = _fit_and_score(spark, root, "logistic_regression")
    prepared, _ = _train_rows(spark, root)
    path = run_dir(spark, "model")
    board = evaluate.classification_metrics(scored).select(
        F.lit("logistic_regression").alias("model"), F.lit(str(sorted(fm.params.items()))).alias("params"), "*")
    models.save_model(fm, path, board)
    coefs = models.coefficients(fm)
    coefs.coalesce(1).write.mode("overwrite").parquet(f"{path}/coefficients")
    reloaded = models.load_model(spark, path)
    test = prepared.where(F.col("split") == "test")
    return models.score_with(reloaded, test).select("municipality_id", "year", "probability", "prediction")


def classifier_backtest(spark: SparkSession, root: str) -> DataFrame:
    prepared, chosen = _train_rows(spark, root)
    return backtest.classifier_backtest(spark, (prepared, chosen), run_dir(spark, "backtest"), partitions=_fit_tasks(prepared))


# --- lag forecasting ----------------------------------------------------------------

def pair_periods(spark: SparkSession, root: str) -> DataFrame:
    return forecast.pair_periods(panel(spark, root))


def _computed_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The paired years, computed before the line, the means and the report read them all at once.

    Otherwise each of these would start to compute them on whichever executor it runs.
    """
    pairs = pair_periods(spark, root).persist()
    pairs.count()
    return pairs


def lag_regression(spark: SparkSession, root: str) -> DataFrame:
    return forecast.lag_regression(pair_periods(spark, root))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    f = forecast.with_forecasts(_computed_pairs(spark, root))
    out = forecast.regression_report(f, ["ols"])
    return out.select("n", "mae", "rmse", "r2", "corr")


def lag_baselines(spark: SparkSession, root: str) -> DataFrame:
    return forecast.regression_report(forecast.with_forecasts(_computed_pairs(spark, root)))


def forecast_vs_target(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_vs_target(forecast.with_forecasts(_computed_pairs(spark, root)))


def lag_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Pair years, fit the line, and report every forecaster (in-sample)."""
    return backtest.lag_forecast(panel(spark, root), run_dir(spark, "lag_forecast"))


def next_year_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each municipality's next rate, forecast from its own, its state's and its region's latest results."""
    return outlook.next_year_forecast(panel(spark, root), conformed(spark, root).states, f"{run_dir(spark, 'next_year_forecast')}/report")


def target_projection(spark: SparkSession, root: str) -> DataFrame:
    """When states and country reach their 2030 target at the current growth."""
    c = conformed(spark, root)
    return outlook.target_projection(panel(spark, root), c.state_targets, c.national_targets)


def support_queue(spark: SparkSession, root: str) -> DataFrame:
    """All municipalities by how far last year's rate lies below this year's target."""
    return outlook.support_queue(panel(spark, root))


def municipality_clusters(spark: SparkSession, root: str, year: int = 2024, k: int = 5) -> DataFrame:
    """Groups of municipalities with similar result, distance from target and yearly change, the weakest first."""
    rows = clusters.with_evolution(marts.target_vs_result(panel(spark, root)), year).persist()
    return clusters.similar_groups(rows, ["literacy_rate", "gap_municipality", "evolution"], k)


# --- trust in the sources --------------------------------------------------------------

def coercion_losses(spark: SparkSession, root: str) -> DataFrame:
    """Raw measurements that are lost when text becomes numbers, per extract and column."""
    raw = load_raw(spark, root)
    return audit.coercion_losses({"national_targets": raw.national_targets, "state_targets": raw.state_targets, "municipality_targets": raw.municipality_targets,
                                  "literacy_indicator": raw.indicator, "state_literacy_indicator": raw.state_indicator})


def source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Streamed against official measurements of the same municipality and year."""
    raw = load_raw(spark, root)
    c = S.conform(raw, landing.dealt(raw.stream_records))
    return audit.source_reconciliation(c.indicator, c.events)


def region_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """How regions and state names are spelled, and the literacy rate when their spellings are folded."""
    raw = load_raw(spark, root)
    return audit.name_variants(raw.municipalities.select(F.col("nome_regiao").alias("region"), F.col("nome_uf").alias("state_name")),
                               raw.states.select(F.col("regiao").alias("region"), F.col("nome").alias("state_name")), panel(spark, root))


def missing_results(spark: SparkSession, root: str) -> DataFrame:
    """Municipalities without a published result in a year, and why."""
    c = conformed(spark, root)
    return audit.missing_results(c.municipalities, S.tagged(c).select("municipality_id", "year", "reject_reason").persist(), load_raw(spark, root).indicator)


def reported_rate_history(spark: SparkSession, root: str) -> DataFrame:
    """Every rate that the stream has reported for a municipality and year, with its period of validity."""
    return history.rate_history(clean.clean_events(decode_records(load_raw(spark, root).stream_records), "arrival_ts"))


# --- inequality ------------------------------------------------------------------------

def regional_inequality(spark: SparkSession, root: str) -> DataFrame:
    """How much of the inequality between municipalities lies between regions, between their states and within states."""
    return inequality.regional_inequality(panel(spark, root), conformed(spark, root).states)


def worsening_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Municipalities that miss their target every year and fall further behind each time."""
    return inequality.worsening_gaps(marts.target_vs_result(panel(spark, root)))


# --- stream ------------------------------------------------------------------------

def _records_path(root: str) -> str:
    return f"{root.rstrip('/')}/stream_records.parquet"


def stream_decode(spark: SparkSession, root: str) -> DataFrame:
    """Valid stream records decoded into event rows (bad payloads dropped)."""
    return decode_records(load_raw(spark, root).stream_records)


def stream_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land valid records as NDJSON under their UTC arrival date (streaming), read back."""
    out = run_dir(spark, "landing")
    landing.land_records(landing.read_record_stream(spark, _records_path(root)), f"{out}/events",
                         f"{out}/checkpoint")
    return landing.read_landed(spark, f"{out}/events")


def stream_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """The files that landing leaves per arrival date, and how many of their lines an event scan finds."""
    out = run_dir(spark, "landing")
    landing.land_records(landing.read_record_stream(spark, _records_path(root)), f"{out}/events", f"{out}/checkpoint")
    return landing.landed_files(spark, f"{out}/events")


def stream_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records received, written and rejected per UTC arrival date, counted by a streaming job."""
    out = run_dir(spark, "batch_counts")
    landing.count_batches(landing.read_record_stream(spark, _records_path(root)), f"{out}/counts",
                          f"{out}/checkpoint")
    return landing.batch_counts_by_date(spark, f"{out}/counts")


def stream_latest_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Current event per (municipality_id, year), kept by a stateful streaming aggregation."""
    out = run_dir(spark, "latest")
    landing.latest_by_key(landing.read_record_stream(spark, _records_path(root)), f"{out}/updates",
                          f"{out}/checkpoint")
    return landing.current_by_key(spark, f"{out}/updates")


def late_event_audit(spark: SparkSession, root: str) -> DataFrame:
    return landing.late_event_audit(load_raw(spark, root).stream_records)


def landed_event_scan(spark: SparkSession, root: str) -> DataFrame:
    """Land the stream, then read every landed event file back as typed rows."""
    out = run_dir(spark, "landing")
    landing.land_records(landing.read_record_stream(spark, _records_path(root)), f"{out}/events",
                         f"{out}/checkpoint")
    return landing.scan_landed_events(spark, f"{out}/events")


def landed_event_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Land the stream, merge the small files of each arrival date, and count lines and files per date."""
    out = run_dir(spark, "landing")
    landing.land_records(landing.read_record_stream(spark, _records_path(root)), f"{out}/events", f"{out}/checkpoint")
    compaction.compact_landed(spark, f"{out}/events", f"{out}/compaction")
    return landing.landed_files(spark, f"{out}/events").select("dt", "lines", "files")


def stream_target_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Streamed measurements below their municipality's target of that year, each raised once."""
    out, raw = run_dir(spark, "target_alerts"), load_raw(spark, root)
    alerts.raise_target_alerts(landing.read_record_stream(spark, _records_path(root)), clean.clean_municipality_targets(raw.municipality_targets, with_removed=False),
                               clean.clean_municipalities(raw.municipalities), f"{out}/alerts", f"{out}/checkpoint")
    return alerts.read_alerts(spark, f"{out}/alerts")


def approx_daily_reporters(spark: SparkSession, root: str) -> DataFrame:
    return landing.daily_reporters(load_raw(spark, root).stream_records)


def approx_rate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of the rate per (year, state) with an exact count."""
    return profile.approx_quantiles(panel(spark, root), ["year", "state_code"])


# --- Bronze, export, incremental -------------------------------------------------------

def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the seven extracts as all-text Bronze tables; one status row per manifest table."""
    out = run_dir(spark, "bronze")
    return bronze.ingest(spark, bronze.parquet_sources(root), f"{out}/bronze")


def export_translated(spark: SparkSession, root: str) -> DataFrame:
    """Silver under the modelling schema's Portuguese names, partitioned by ano."""
    silver, out = published_silver(spark, root)
    return translate.export_translated(silver, f"{out}/silver_pt")


def _split_records(spark: SparkSession, root: str, cutoff: str):
    records = load_raw(spark, root).stream_records
    t = to_timestamp_iso(F.lit(cutoff))
    return records.where(F.col("arrival_ts") < t), records.where(F.col("arrival_ts") >= t)


UPSERT_CUTOFF = "2025-07-01 00:00:00"


def _early_silver(raw: RawTables, records: DataFrame, out: str) -> None:
    """Publish Silver from ``records``, and beside it the current events that later merges need."""
    base = S.conform(raw, records)
    base.events = incremental.store_current_events(base.events, f"{out}/events")
    res = S.silver_build(base, f"{out}/silver", f"{out}/rejected", f"{out}/reports")
    if not res.passed:
        raise S.QualityGateError(f"quality report failed: {res.report_path}")


def silver_event_upsert(spark: SparkSession, root: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Build Silver from records before ``cutoff``, then merge the later records
    into it, rewriting only the touched (year, state) partitions."""
    raw = load_raw(spark, root)
    before, after = _split_records(spark, root, cutoff)
    out = run_dir(spark, "upsert")
    _early_silver(raw, before, out)
    incremental.upsert_events(spark, raw, after, f"{out}/silver", f"{out}/events", f"{out}/reports")
    return S.read_silver(spark, f"{out}/silver")


def gold_partition_refresh(spark: SparkSession, root: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Gold over the early Silver, then an upsert of later events and a refresh
    of only the changed (year, state) partitions."""
    raw = load_raw(spark, root)
    before, after = _split_records(spark, root, cutoff)
    out = run_dir(spark, "refresh")
    _early_silver(raw, before, out)
    old = S.read_silver(spark, f"{out}/silver")
    G.gold_build(old, f"{out}/gold")
    # Keep the pre-merge version for the comparison: the upsert rewrites the folder.
    old.write.mode("overwrite").parquet(f"{out}/silver_before")
    incremental.upsert_events(spark, raw, after, f"{out}/silver", f"{out}/events", f"{out}/reports")
    new = S.read_silver(spark, f"{out}/silver")
    rows = G.refresh_marts(spark.read.parquet(f"{out}/silver_before"), new, f"{out}/gold")
    return spark.createDataFrame(rows, "table_name string, rewritten_partitions bigint, row_count bigint")

