"""Profiling of the Silver panel: the tables behind the exploratory charts.

Every profile is one or two aggregates over the panel; wide results are
turned into rows with ``stack`` after aggregation, so nothing row-level is
unpivoted. Exact quantiles use ``percentile``, whose buffer is a map from
value to count: it is bounded by the number of distinct values (rates
carry two decimals in [0, 100]), not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.functions import count_where, ols_intercept, ols_slope, pearson
from panelforge.schema import LEVEL_COLS, REGIONS, TARGET_YEARS

CORRELATION_COLS = (["literacy_rate", "avg_portuguese_score"] + LEVEL_COLS
                    + ["municipality_target_base_rate", "municipality_target_participation_rate",
                       "municipality_target_literacy_2024", "state_target_literacy_2024",
                       "state_indicator_literacy_rate"])


def _stack(agg_row: DataFrame, items: list[tuple[str, list[str]]], names: list[str]) -> DataFrame:
    """Turn one wide aggregate row into one row per item.

    ``items`` pairs a label with the aggregate columns of that item.
    """
    parts = []
    for label, cols in items:
        parts.append(f"'{label}'")
        parts += [f"`{c}`" for c in cols]
    expr = f"stack({len(items)}, {', '.join(parts)}) as ({', '.join(names)})"
    return agg_row.selectExpr(expr)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.DoubleType, T.IntegerType, T.LongType, T.FloatType))]


def dataset_overview(panel: DataFrame) -> DataFrame:
    """Per column: Spark type and non-null count; plus panel-wide totals."""
    cols = panel.columns
    aggs = [F.count(F.col(f"`{c}`")).alias(f"nn_{i}") for i, c in enumerate(cols)]
    aggs += [F.count(F.lit(1)).alias("total_rows"),
             F.count_distinct("municipality_id").alias("distinct_municipalities"),
             F.count_distinct("state_code").alias("distinct_states"),
             F.count_distinct("region").alias("distinct_regions")]
    row = panel.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in panel.schema.fields}
    stacked = row.selectExpr(
        f"stack({len(cols)}, " + ", ".join(f"'{c}', '{types[c]}', nn_{i}" for i, c in enumerate(cols))
        + ") as (column_name, data_type, non_null)",
        "total_rows", "distinct_municipalities", "distinct_states", "distinct_regions")
    return stacked.select("column_name", "data_type", F.col("non_null").cast("bigint"),
                          F.col("total_rows").cast("bigint"), F.lit(len(cols)).alias("total_columns"),
                          *[F.col(c).cast("bigint") for c in
                            ["distinct_municipalities", "distinct_states", "distinct_regions"]])


def describe_numeric(panel: DataFrame, approx: bool = False) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column.

    ``approx=True`` swaps the exact quantiles for ``percentile_approx``.
    """
    cols = numeric_columns(panel)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        q = (F.percentile_approx(x, [0.25, 0.5, 0.75], 10000) if approx
             else F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))))
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), q.alias(f"q{i}"), F.max(x).alias(f"hi{i}")]
    row = panel.agg(*aggs)
    row = row.select(*[c for i in range(len(cols)) for c in (
        F.col(f"n{i}"), F.col(f"m{i}"), F.col(f"s{i}"), F.col(f"lo{i}"),
        F.col(f"q{i}")[0].alias(f"a{i}"), F.col(f"q{i}")[1].alias(f"b{i}"), F.col(f"q{i}")[2].alias(f"c{i}"),
        F.col(f"hi{i}"))])
    items = [(c, [f"n{i}", f"m{i}", f"s{i}", f"lo{i}", f"a{i}", f"b{i}", f"c{i}", f"hi{i}"])
             for i, c in enumerate(cols)]
    out = _stack(row, items, ["column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"])
    return out.select("column_name", F.col("count").cast("bigint"),
                      *[F.col(c).cast("double") for c in ["mean", "std", "min", "q25", "q50", "q75", "max"]])


def histogram(df: DataFrame, columns: list[str], bins: int = 30, group_col: str | None = None) -> DataFrame:
    """Equal-width bins from min to max (last bin closed); empty bins kept.

    A zero range is widened to [min - 0.5, max + 0.5]. Bin edges come from
    one small aggregate per column (or group); rows are then counted per
    bin with a grouped aggregate, and the bin list is generated from the
    edges (``sequence``), so no row is compared with every bin.
    """
    label = group_col or "column_name"
    longs = []
    for c in columns:
        sel = [F.lit(c).alias("column_name") if group_col is None else F.col(group_col).alias(label),
               F.col(c).cast("double").alias("x")]
        longs.append(df.select(*sel).where(F.col("x").isNotNull()))
    long = longs[0]
    for extra in longs[1:]:
        long = long.unionByName(extra)
    edges = long.groupBy(label).agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"))
    same = F.col("lo0") == F.col("hi0")
    edges = edges.select(label, F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
                         F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    edges = edges.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    binned = long.join(F.broadcast(edges), label).select(
        label, F.least(F.floor((F.col("x") - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(bins)).alias("bin"))
    counts = binned.groupBy(label, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = edges.select(label, "lo", "hi", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [label, "bin"], "left")
    upper = F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * F.col("w"))
    return out.select(label, "bin", (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
                      upper.alias("upper"), F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def box_stats(panel: DataFrame, value: str = "literacy_rate", group: str = "region") -> DataFrame:
    """Quartiles, 1.5 x IQR whiskers and outlier counts per group."""
    rows = panel.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(group, F.col(value).alias("x"))
    q = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
    q = q.select(group, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    j = rows.join(F.broadcast(q), group)
    w = j.groupBy(group).agg(
        F.min(F.when(F.col("x") >= lo, F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= hi, F.col("x"))).alias("upper_whisker"),
        count_where((F.col("x") < lo) | (F.col("x") > hi)).cast("bigint").alias("outliers"))
    return q.join(w, group).select(group, F.col("n").cast("bigint"), "q1", "median", "q3", "iqr",
                                   "lower_whisker", "upper_whisker", "outliers")


def value_counts(panel: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and shares of labels, regions, the top 10 states and bands."""
    spark = panel.sparkSession
    total = panel.agg(F.count(F.lit(1)).alias("t")).select("t").scalar()

    lab = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    lab_total = labels.agg(F.count(F.lit(1))).scalar()
    lab_grid = spark.createDataFrame([(0, 1), (1, 2)], "label int, position int")
    lab_out = lab_grid.join(lab, "label", "left").select(
        F.lit("label").alias("dimension"), F.col("label").cast("string").alias("value"), "position",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("count"),
        F.try_divide(F.coalesce("n", F.lit(0)).cast("double"), lab_total).alias("share"))

    reg = panel.groupBy("region").agg(F.count(F.lit(1)).alias("n"))
    reg_grid = spark.createDataFrame([(r, i + 1) for i, r in enumerate(REGIONS)], "region string, position int")
    reg_out = reg_grid.join(reg, "region", "left").select(
        F.lit("region").alias("dimension"), F.col("region").alias("value"), "position",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("count"),
        F.try_divide(F.coalesce("n", F.lit(0)).cast("double"), total).alias("share"))

    st = panel.groupBy("state_code").agg(F.count(F.lit(1)).alias("n"))
    st = st.orderBy(F.col("n").desc(), F.col("state_code").asc_nulls_last()).limit(10)
    # At most 10 rows reach this window.
    w = Window.orderBy(F.col("n").desc(), F.col("state_code").asc_nulls_last())
    st_out = st.select(F.lit("state").alias("dimension"), F.col("state_code").alias("value"),
                       F.row_number().over(w).alias("position"), F.col("n").cast("bigint").alias("count"),
                       F.try_divide(F.col("n").cast("double"), total).alias("share"))

    band = panel.groupBy("municipality_target_literacy_level").agg(F.count(F.lit(1)).alias("n"))
    wb = Window.orderBy(F.col("municipality_target_literacy_level").asc_nulls_last())
    band_out = band.select(F.lit("band").alias("dimension"),
                           F.col("municipality_target_literacy_level").alias("value"),
                           F.row_number().over(wb).alias("position"), F.col("n").cast("bigint").alias("count"),
                           F.try_divide(F.col("n").cast("double"), total).alias("share"))
    return lab_out.unionByName(reg_out).unionByName(st_out).unionByName(band_out)


def missing_profile(panel: DataFrame) -> DataFrame:
    """Null count and percent of every column with nulls, largest first."""
    cols = panel.columns
    row = panel.agg(F.count(F.lit(1)).alias("_total"),
                    *[count_where(F.col(f"`{c}`").isNull()).alias(f"z{i}") for i, c in enumerate(cols)])
    out = row.selectExpr(f"stack({len(cols)}, " + ", ".join(f"'{c}', z{i}" for i, c in enumerate(cols))
                         + ") as (column_name, null_count)", "_total")
    out = out.where(F.col("null_count") > 0)
    # One row per column reaches this window.
    w = Window.orderBy(F.col("null_count").desc(), F.col("column_name"))
    return out.select("column_name", F.col("null_count").cast("bigint"),
                      (100.0 * F.col("null_count") / F.col("_total")).alias("null_percent"),
                      F.row_number().over(w).alias("rank"))


def block_coverage(panel: DataFrame, block: list[str] = LEVEL_COLS, rate: str = "literacy_rate") -> DataFrame:
    """Rows with any / no block value and the mean rate of each; per-column coverage."""
    anyv = F.lit(False)
    for c in block:
        anyv = anyv | F.col(c).isNotNull()
    aggs = [F.count(F.lit(1)).alias("_total"), count_where(anyv).alias("w_n"), count_where(~anyv).alias("wo_n"),
            F.avg(F.when(anyv, F.col(rate))).alias("w_m"), F.avg(F.when(~anyv, F.col(rate))).alias("wo_m")]
    for i, c in enumerate(block):
        aggs += [F.count(c).alias(f"n{i}"), F.avg(c).alias(f"m{i}")]
    row = panel.agg(*aggs)
    blocks = row.selectExpr("stack(2, 'with_levels', w_n, w_m, 'without_levels', wo_n, wo_m) as (item, rows, "
                            "mean_rate)")
    blocks = blocks.select("item", F.col("rows").cast("bigint"), "mean_rate",
                           F.lit(None).cast("double").alias("null_percent"),
                           F.lit(None).cast("double").alias("mean_value"))
    per = row.selectExpr(f"stack({len(block)}, " + ", ".join(f"'{c}', n{i}, m{i}" for i, c in enumerate(block))
                         + ") as (item, rows, mean_value)", "_total")
    per = per.select("item", F.col("rows").cast("bigint"), F.lit(None).cast("double").alias("mean_rate"),
                     (100.0 * (F.col("_total") - F.col("rows")) / F.col("_total")).alias("null_percent"),
                     "mean_value")
    return blocks.unionByName(per)


def constant_columns(panel: DataFrame) -> DataFrame:
    """Columns whose non-null values are all equal or absent (nulls ignored).

    ``min <=> max`` per column in one aggregate; no distinct shuffle.
    """
    cols = panel.columns
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(f"`{c}`")
        aggs += [F.count(x).alias(f"n{i}"), F.min(x).cast("string").alias(f"lo{i}"),
                 F.max(x).cast("string").alias(f"hi{i}")]
    row = panel.agg(*aggs)
    out = row.selectExpr(f"stack({len(cols)}, " + ", ".join(f"'{c}', n{i}, lo{i}, hi{i}" for i, c in enumerate(cols))
                         + ") as (column_name, n, lo, hi)")
    out = out.where((F.col("n") == 0) | (F.col("lo") == F.col("hi")))
    return out.select("column_name", F.when(F.col("n") == 0, 0).otherwise(1).alias("distinct_non_null"))


def target_trajectory(panel: DataFrame, levels: list[str] = ("municipality", "state", "national")) -> DataFrame:
    """Mean and null percent of each level's target for each target year."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    items = []
    for lv in levels:
        for y in TARGET_YEARS:
            c = f"{lv}_target_literacy_{y}"
            aggs += [F.avg(c).alias(f"m_{lv}_{y}"), count_where(F.col(c).isNull()).alias(f"z_{lv}_{y}")]
            items.append(f"'{lv}', {y}, m_{lv}_{y}, z_{lv}_{y}")
    row = panel.agg(*aggs)
    out = row.selectExpr(f"stack({len(items)}, {', '.join(items)}) as (level, target_year, mean_target, z)",
                         "_total")
    return out.select("level", F.col("target_year").cast("int"), "mean_target",
                      (100.0 * F.col("z") / F.col("_total")).alias("null_percent"))


def correlation_matrix(panel: DataFrame, columns: list[str] = CORRELATION_COLS) -> DataFrame:
    """Pearson correlation of every ordered pair with pairwise deletion.

    One aggregate computes ``regr_count`` and the correlation of each
    unordered pair; its row is then spread out in both orders, so the
    panel is aggregated once.
    """
    aggs, items = [], []
    for i, a in enumerate(columns):
        for j in range(i, len(columns)):
            b = columns[j]
            aggs += [F.regr_count(F.col(b), F.col(a)).alias(f"n_{i}_{j}"), pearson(b, a).alias(f"r_{i}_{j}")]
            items += [f"'{x}', '{y}', n_{i}_{j}, r_{i}_{j}" for x, y in dict.fromkeys([(a, b), (b, a)])]
    out = panel.agg(*aggs).selectExpr(f"stack({len(items)}, {', '.join(items)}) as (column_a, column_b, pairs, corr)")
    return out.select("column_a", "column_b", F.col("pairs").cast("bigint"),
                      F.when(F.col("pairs") >= 2, F.col("corr")).alias("corr"))


def correlation_with_outcome(panel: DataFrame, block: list[str] = LEVEL_COLS,
                             outcome: str = "literacy_rate") -> DataFrame:
    """Each block column against the outcome over complete rows (listwise)."""
    complete = panel.dropna(subset=[outcome] + list(block))
    row = complete.agg(F.count(F.lit(1)).alias("n"), *[pearson(outcome, c).alias(f"r{i}") for i, c in enumerate(block)])
    out = row.selectExpr(f"stack({len(block)}, " + ", ".join(f"'{c}', r{i}" for i, c in enumerate(block))
                         + ") as (column_name, corr)", "n")
    valid = out.where(F.col("corr").isNotNull())
    neg = valid.orderBy(F.col("corr").asc(), "column_name").limit(1).select("column_name").scalar()
    pos = valid.orderBy(F.col("corr").desc(), "column_name").limit(1).select("column_name").scalar()
    return out.select("column_name", F.col("n").cast("bigint"), "corr",
                      F.coalesce(F.col("column_name") == neg, F.lit(False)).alias("most_negative"),
                      F.coalesce(F.col("column_name") == pos, F.lit(False)).alias("most_positive"))


def trend_line(panel: DataFrame, x: str = "avg_portuguese_score", y: str = "literacy_rate") -> DataFrame:
    """OLS line of y on x over complete pairs."""
    return panel.agg(F.regr_count(F.col(y), F.col(x)).alias("n"), ols_slope(y, x).alias("slope"),
                     ols_intercept(y, x).alias("intercept")).select(
        F.col("n").cast("bigint"), "slope", "intercept")


def target_attainment(tvr: DataFrame) -> DataFrame:
    """Pairs with rate and own-year target; how many reach it; their correlation."""
    rows = tvr.where(F.col("literacy_rate").isNotNull() & F.col("target_municipality").isNotNull())
    out = rows.agg(F.count(F.lit(1)).alias("pairs"),
                   count_where(F.col("literacy_rate") >= F.col("target_municipality")).alias("reached"),
                   pearson("target_municipality", "literacy_rate").alias("corr"))
    return out.select(F.col("pairs").cast("bigint"), F.col("reached").cast("bigint"),
                      F.try_divide(100.0 * F.col("reached"), F.col("pairs")).alias("reached_percent"), "corr")


def _stats(df: DataFrame, key: str, grouping: str) -> DataFrame:
    return df.groupBy(F.col(key).alias("group_value")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.median("x").alias("median"),
        F.stddev_samp("x").alias("std"), F.min("x").alias("min"), F.max("x").alias("max"),
    ).select(F.lit(grouping).alias("grouping"), F.col("group_value").cast("string"), F.col("n").cast("bigint"),
             "mean", "median", "std", "min", "max")


def grouped_stats(panel: DataFrame, k: int = 5) -> DataFrame:
    """Rate statistics by region, by band, and for the k weakest and strongest states."""
    rows = panel.where(F.col("literacy_rate").isNotNull()).withColumn("x", F.col("literacy_rate"))
    region = _stats(rows.where(F.col("region").isNotNull()), "region", "region")
    band = _stats(rows.where(F.col("municipality_target_literacy_level").isNotNull()),
                  "municipality_target_literacy_level", "band")
    states = _stats(rows.where(F.col("state_code").isNotNull()), "state_code", "state")
    low = states.orderBy(F.col("mean").asc(), "group_value").limit(k)
    high = states.orderBy(F.col("mean").desc(), "group_value").limit(k)
    return region.unionByName(band).unionByName(low.unionByName(high).distinct())


def label_crosstab(labeled: DataFrame, category: str = "region") -> DataFrame:
    """Share of each label within each non-null category (rows normalised to 1)."""
    g = labeled.where(F.col(category).isNotNull()).groupBy(category).agg(
        F.count(F.lit(1)).alias("rows"), count_where(F.col("label") == 0).alias("n0"),
        count_where(F.col("label") == 1).alias("n1"))
    return g.select(category, F.col("rows").cast("bigint"), (F.col("n0") / F.col("rows")).alias("share_0"),
                    (F.col("n1") / F.col("rows")).alias("share_1"))



def approx_quantiles(panel: DataFrame, keys: list[str], value: str = "literacy_rate",
                     probabilities: tuple[float, ...] = (0.25, 0.5, 0.75), accuracy: int = 1000) -> DataFrame:
    """Exact count and approximate quantiles per group (Greenwald-Khanna sketches).

    Each returned value is a value of the group whose rank is within
    n / ``accuracy`` of the exact rank; sketches merge map-side, so a hot
    group costs no more memory than any other.
    """
    rows = panel.where(F.col(value).isNotNull())
    g = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                F.percentile_approx(value, list(probabilities), accuracy).alias("q"))
    names = [f"q{int(round(p * 100))}" for p in probabilities]
    return g.select(*keys, F.col("n").cast("bigint"), *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
