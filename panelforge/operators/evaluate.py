"""Evaluation of scored rows: every metric is an aggregate over a DataFrame
with ``label``, ``prediction`` and ``probability``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions import ols_intercept, ols_slope, pearson, safe_ratio
from panelforge.operators.profile import histogram


def confusion_counts(scored: DataFrame, keys: list[str] | None = None, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    keys = keys or []
    y, p = F.col(label), F.col(prediction)
    agg = [F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
           F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp")]
    out = scored.groupBy(*keys).agg(*agg) if keys else scored.agg(*agg)
    return out.select(*keys, *[F.col(c).cast("bigint") for c in ["tn", "fp", "fn", "tp"]])


def _balanced(tn: Column, fp: Column, fn: Column, tp: Column) -> Column:
    """Mean recall over the classes present among the labels."""
    pos, neg = tp + fn, tn + fp
    r1 = F.try_divide(tp.cast("double"), pos)
    r0 = F.try_divide(tn.cast("double"), neg)
    n_classes = F.when(pos > 0, 1).otherwise(0) + F.when(neg > 0, 1).otherwise(0)
    return F.coalesce(F.try_divide(F.coalesce(r1, F.lit(0.0)) + F.coalesce(r0, F.lit(0.0)), n_classes), F.lit(0.0))


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Accuracy, balanced accuracy and class-1 precision, recall, F1 (zero denominators give 0)."""
    tn, fp, fn, tp = (F.col(c) for c in ["tn", "fp", "fn", "tp"])
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    f1 = safe_ratio(2 * precision * recall, precision + recall)
    keys = [c for c in counts.columns if c not in ("tn", "fp", "fn", "tp")]
    return counts.select(*keys, safe_ratio(tp + tn, tn + fp + fn + tp).alias("accuracy"),
                         _balanced(tn, fp, fn, tp).alias("balanced_accuracy"), precision.alias("precision"),
                         recall.alias("recall"), f1.alias("f1"))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    c = confusion_counts(scored)
    total = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return c.select("tn", "fp", "fn", "tp", total.alias("total"),
                    safe_ratio(F.col("tn") + F.col("tp"), total).alias("hit_share"),
                    safe_ratio(F.col("fp") + F.col("fn"), total).alias("error_share"))


def classification_metrics(scored: DataFrame) -> DataFrame:
    return metrics_from_counts(confusion_counts(scored))


def _support_weighted(a: str, b: str) -> Column:
    return safe_ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))


def classification_report(scored: DataFrame) -> DataFrame:
    """Per-class precision/recall/F1/support, macro and weighted averages, accuracy."""
    c = confusion_counts(scored)
    tn, fp, fn, tp = (F.col(x) for x in ["tn", "fp", "fn", "tp"])
    total = tn + fp + fn + tp
    p1, r1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn)
    p0, r0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp)
    f1_1, f1_0 = safe_ratio(2 * p1 * r1, p1 + r1), safe_ratio(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    wide = c.select(p0.alias("p0"), r0.alias("r0"), f1_0.alias("f0"), s0.alias("s0"), p1.alias("p1"),
                    r1.alias("r1"), f1_1.alias("f1"), s1.alias("s1"), total.alias("n"),
                    safe_ratio(tp + tn, total).alias("acc"))
    wide = wide.select("*", ((F.col("p0") + F.col("p1")) / 2).alias("mp"), ((F.col("r0") + F.col("r1")) / 2).alias("mr"),
                       ((F.col("f0") + F.col("f1")) / 2).alias("mf"), _support_weighted("p0", "p1").alias("wp"),
                       _support_weighted("r0", "r1").alias("wr"), _support_weighted("f0", "f1").alias("wf"))
    out = wide.selectExpr(
        "stack(5, '0', p0, r0, f0, s0, '1', p1, r1, f1, s1, 'accuracy', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), "
        "acc, n, 'macro avg', mp, mr, mf, n, 'weighted avg', wp, wr, wf, n) as (row_name, precision, recall, f1, "
        "support)")
    return out.select("row_name", "precision", "recall", "f1", F.col("support").cast("bigint"))


def roc_auc(scored: DataFrame, score: str = "probability", label: str = "label", buckets: int = 1024) -> DataFrame:
    """ROC points at every distinct score (descending) and the trapezoid AUC.

    Scores are grouped per distinct value, then cumulative counts come
    from range buckets: per-bucket totals (one row per bucket) give each
    bucket's offset, and the running sum inside a bucket uses a window
    partitioned by bucket. No window spans all rows.
    """
    per = scored.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    tot = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.min("threshold").alias("lo"),
                  F.max("threshold").alias("hi"))
    P, N = tot.select("P").scalar(), tot.select("N").scalar()
    lo, hi = tot.select("lo").scalar(), tot.select("hi").scalar()
    width = F.greatest(hi - lo, F.lit(1e-300))
    b = (F.lit(buckets - 1) - F.least(F.floor((F.col("threshold") - lo) / width * buckets),
                                       F.lit(buckets - 1))).cast("int")
    per = per.withColumn("_b", b)
    bt = per.groupBy("_b").agg(F.sum("pos").alias("bp"), F.sum("neg").alias("bn"))
    wb = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket reaches this window.
    off = bt.select("_b", F.coalesce(F.sum("bp").over(wb), F.lit(0)).alias("op"),
                    F.coalesce(F.sum("bn").over(wb), F.lit(0)).alias("on"))
    wr = Window.partitionBy("_b").orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, 0)
    pts = per.join(F.broadcast(off), "_b").select(
        "threshold", "pos", "neg", (F.col("op") + F.sum("pos").over(wr)).alias("tp"),
        (F.col("on") + F.sum("neg").over(wr)).alias("fp"))
    # Each point's trapezoid reaches back to the previous point, which is
    # (tp - pos, fp - neg): the area is one sum, with no pairing of rows.
    auc = pts.agg(F.try_divide(F.sum(F.col("neg") * (2 * F.col("tp") - F.col("pos"))).cast("double"),
                               2.0 * N * P).alias("a")).select("a").scalar()
    origin = per.sparkSession.range(1).select(F.lit(None).cast("double").alias("threshold"),
                                              F.lit(0).cast("bigint").alias("tp"), F.lit(0).cast("bigint").alias("fp"))
    pts = origin.unionByName(pts.select("threshold", F.col("tp").cast("bigint"), F.col("fp").cast("bigint")))
    return pts.select("threshold", F.try_divide(F.col("fp").cast("double"), N).alias("fpr"),
                      F.try_divide(F.col("tp").cast("double"), P).alias("tpr"),
                      F.when((P > 0) & (N > 0), auc).alias("auc"))


def baseline_comparison(scored: DataFrame) -> DataFrame:
    """Metrics of the model, always-1 and always-0 on the same rows."""
    long = scored.select("label", F.explode(F.array(
        F.struct(F.lit("model").alias("predictor"), F.col("prediction").alias("p")),
        F.struct(F.lit("always_1").alias("predictor"), F.lit(1).alias("p")),
        F.struct(F.lit("always_0").alias("predictor"), F.lit(0).alias("p")))).alias("x"))
    long = long.select("label", "x.predictor", F.col("x.p").alias("prediction"))
    return metrics_from_counts(confusion_counts(long, ["predictor"]))


def errors_by_segment(scored: DataFrame, segment: str = "region") -> DataFrame:
    """FP/FN totals and rates per non-null segment value, plus 'ALL'."""
    def agg(df: DataFrame, keys: list) -> DataFrame:
        g = df.groupBy(*keys) if keys else df
        return g.agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if((F.col("label") == 0) & (F.col("prediction") == 1)).alias("fp"),
                     F.count_if((F.col("label") == 1) & (F.col("prediction") == 0)).alias("fn"),
                     F.count_if(F.col("label") == 1).alias("a"), F.count_if(F.col("prediction") == 1).alias("p"))

    seg = agg(scored.where(F.col(segment).isNotNull()), [segment]).withColumnRenamed(segment, "region")
    allr = agg(scored, []).select(F.lit("ALL").alias("region"), "*")
    out = seg.unionByName(allr)
    return out.select("region", F.col("rows").cast("bigint"), F.col("fp").cast("bigint"), F.col("fn").cast("bigint"),
                      _share3("a").alias("actual_rate"), _share3("p").alias("predicted_rate"),
                      _share3(F.col("fp") + F.col("fn")).alias("error_rate"))


def _share3(count) -> Column:
    """count / rows rounded to 3 decimals, halves to even, on exact decimals."""
    c = F.col(count) if isinstance(count, str) else count
    return F.bround(c.cast("decimal(20,0)") / F.col("rows").cast("decimal(20,0)"), 3).cast("double")


def error_score_histogram(scored: DataFrame, bins: int = 20) -> DataFrame:
    """Probability histograms of false positives and false negatives, each on its own range."""
    err = scored.select(F.when((F.col("label") == 0) & (F.col("prediction") == 1), "fp")
                        .when((F.col("label") == 1) & (F.col("prediction") == 0), "fn").alias("error_type"),
                        "probability").where(F.col("error_type").isNotNull())
    return histogram(err, ["probability"], bins=bins, group_col="error_type")


def _sql_text(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def linear_attributions(encoded: DataFrame, names: list[str], weights: list[float], explain_rows: int = 400,
                        top: int = 15) -> DataFrame:
    """Mean |w_j (x_ij - mean_j)| over the first ``explain_rows`` rows by id; top features.

    ``encoded`` holds ``municipality_id`` and ``x`` (array of encoded
    features). Means are over all of ``encoded``; the explained rows are a
    top-k by id, not a sort of the whole set.
    """
    n = len(names)
    # One mean per encoded feature: a handful of numbers.
    m = encoded.agg(*[F.avg(F.col("x")[j]).alias(f"m{j}") for j in range(n)]).first()
    explained = encoded.orderBy("municipality_id", "year").limit(explain_rows)
    row = explained.agg(*[F.avg(F.abs(F.lit(weights[j]) * (F.col("x")[j] - F.lit(m[f"m{j}"]))))
                          .alias(f"a{j}") for j in range(n)])
    items = ", ".join(f"{_sql_text(names[j])}, CAST('{float(weights[j])!r}' AS DOUBLE), a{j}" for j in range(n))
    long = row.selectExpr(f"stack({n}, {items}) as (feature, coefficient, mean_abs_attribution)")
    ranked = long.orderBy(F.col("mean_abs_attribution").desc(), "feature").limit(top)
    # At most ``top`` rows reach this window.
    w = Window.orderBy(F.col("mean_abs_attribution").desc(), "feature")
    return ranked.select("feature", F.col("coefficient").cast("double"), "mean_abs_attribution",
                         F.row_number().over(w).alias("rank"))


# --- regression ----------------------------------------------------------------------

def regression_metrics(df: DataFrame, y: str = "y", p: str = "p", keys: list[str] | None = None) -> DataFrame:
    """n, MAE, RMSE, R^2 = 1 - SSE/SST (null when y is constant), Pearson corr."""
    keys = keys or []
    err = F.col(y) - F.col(p)
    agg = [F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
           F.sum(err * err).alias("sse"), F.var_pop(y).alias("vy"), pearson(y, p).alias("corr")]
    out = df.groupBy(*keys).agg(*agg) if keys else df.agg(*agg)
    sst = F.col("vy") * F.col("n")
    return out.select(*keys, F.col("n").cast("bigint"), "mae", "rmse",
                      F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"), "corr")


def ols_fit(df: DataFrame, y: str, x: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("pairs"), ols_slope(y, x).alias("slope"), ols_intercept(y, x).alias("intercept"))
