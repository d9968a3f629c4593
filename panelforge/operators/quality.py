"""Silver filter funnel and the five data-quality checks.

The checks are fused: not-null, value-range and category counts come from
one aggregate over the panel; the unique-key check is one grouped count;
referential integrity is a left-anti join against the parent keys (never
collected). Samples are per-check top-10s (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions import count_where
from panelforge.schema import RATE_RANGE, VALID_STATES

FILTER_RULES = ["missing_municipality", "null_year", "null_rate", "rate_out_of_range", "invalid_state"]
CHECK_NAMES = ["not_null", "unique_key", "value_range", "valid_categories", "referential_integrity"]
CRITICAL_COLUMNS = ["municipality_id", "year", "literacy_rate"]
SAMPLE_COLUMNS = ["municipality_id", "year", "literacy_rate", "state_code"]
SAMPLE_SIZE = 10


def reject_reason(valid_state: Column, low: float = RATE_RANGE[0], high: float = RATE_RANGE[1]) -> Column:
    """The first failing filter rule of a row, null when it passes all."""
    rate = F.col("literacy_rate")
    return (
        F.when(F.col("municipality_name").isNull(), "missing_municipality")
        .when(F.col("year").isNull(), "null_year")
        .when(rate.isNull(), "null_rate")
        .when(~rate.between(low, high), "rate_out_of_range")
        .when(F.col("state_code").isNull() | ~F.coalesce(valid_state, F.lit(False)), "invalid_state")
    )


def with_reject_reason(panel: DataFrame, states: DataFrame) -> DataFrame:
    """Tag each integrated row with ``reject_reason`` (null = kept).

    ``states`` is the conformed state list (one row per code); it is tiny
    and broadcast, and joined as a flag so no row is dropped or repeated.
    """
    codes = F.broadcast(states.select(F.col("state_code").alias("_valid_code")).distinct())
    tagged = panel.join(codes, panel["state_code"] == codes["_valid_code"], "left")
    tagged = tagged.withColumn("reject_reason", reject_reason(F.col("_valid_code").isNotNull()))
    return tagged.drop("_valid_code")


def quality_filter_funnel(tagged: DataFrame) -> DataFrame:
    """Rows charged to each rule (first failing only) plus ``kept``."""
    spark = tagged.sparkSession
    reasons = spark.createDataFrame(
        [(r, i + 1) for i, r in enumerate(FILTER_RULES + ["kept"])], "reason string, step int")
    counts = tagged.groupBy(F.coalesce("reject_reason", F.lit("kept")).alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"))
    out = reasons.join(counts, "reason", "left")
    return out.select("reason", "step", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")).orderBy("step")


def rejected_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reject_reason").isNotNull()).select(
        "municipality_id", "year", "literacy_rate", "state_code", "source", F.col("reject_reason").alias("reason"))


def kept_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")


# --- checks -----------------------------------------------------------------

def _valid_state_expr(col: str = "state_code") -> Column:
    return F.coalesce(F.col(col).isin(*VALID_STATES), F.lit(False))


def check_not_null(df: DataFrame, columns: list[str] = CRITICAL_COLUMNS) -> DataFrame:
    """Null rows per critical column and rows with any critical null."""
    present = [c for c in columns if c in df.columns]
    if not present:
        agg = df.agg(F.lit(0).cast("bigint").alias("failed_rows"))
        return agg.select(F.lit(None).cast("string").alias("column_name"),
                          F.lit(None).cast("bigint").alias("null_rows"), "failed_rows",
                          (F.col("failed_rows") == 0).alias("passed")).limit(0)
    any_null = F.lit(False)
    for c in present:
        any_null = any_null | F.col(c).isNull()
    row = df.agg(count_where(any_null).alias("failed_rows"),
                 *[count_where(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(present)])
    stack = ", ".join(f"'{c}', n_{i}" for i, c in enumerate(present))
    out = row.selectExpr(f"stack({len(present)}, {stack}) as (column_name, null_rows)", "failed_rows")
    return out.select("column_name", F.col("null_rows").cast("bigint"), F.col("failed_rows").cast("bigint"),
                      (F.col("failed_rows") == 0).alias("passed"))


def check_unique_key(df: DataFrame, keys: list[str] = ("municipality_id", "year")) -> DataFrame:
    """Duplicate-key measures; null keys are equal to each other.

    The grouped count is a hash aggregate with map-side combine, so a hot
    key is counted per partition first.
    """
    keys = list(keys)
    if any(k not in df.columns for k in keys):
        total = df.agg(F.count(F.lit(1)).alias("total_rows"))
        return total.select("total_rows", F.lit(0).cast("bigint").alias("duplicate_groups"),
                            F.col("total_rows").alias("failed_rows"),
                            F.lit(0).cast("bigint").alias("surplus_rows"),
                            (F.col("total_rows") == 0).alias("passed"))
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    dup = F.col("n") > 1
    out = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        count_where(dup).cast("bigint").alias("duplicate_groups"),
        F.coalesce(F.sum(F.when(dup, F.col("n"))), F.lit(0)).cast("bigint").alias("failed_rows"),
        F.coalesce(F.sum(F.when(dup, F.col("n") - 1)), F.lit(0)).cast("bigint").alias("surplus_rows"),
    )
    return out.withColumn("passed", F.col("failed_rows") == 0)


def check_value_range(df: DataFrame, column: str = "literacy_rate", low: float = RATE_RANGE[0],
                      high: float = RATE_RANGE[1]) -> DataFrame:
    """Numbers outside [low, high] fail; bounds and nulls pass."""
    if column not in df.columns:
        out = df.agg(F.count(F.lit(1)).alias("total_rows"))
        return out.select("total_rows", F.col("total_rows").alias("failed_rows"),
                          F.lit(None).cast("double").alias("min_value"),
                          F.lit(None).cast("double").alias("max_value"),
                          (F.col("total_rows") == 0).alias("passed"))
    v = F.col(column).cast("double")
    out = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_where(~v.between(low, high)).cast("bigint").alias("failed_rows"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )
    return out.withColumn("passed", F.col("failed_rows") == 0)


def check_categories(df: DataFrame, column: str = "state_code", valid: list[str] = VALID_STATES) -> DataFrame:
    """Closed-set check compared exactly; null fails; first 10 bad values."""
    if column not in df.columns:
        out = df.agg(F.count(F.lit(1)).alias("total_rows"))
        return out.select("total_rows", F.col("total_rows").alias("failed_rows"),
                          F.array().cast("array<string>").alias("bad_values"),
                          (F.col("total_rows") == 0).alias("passed"))
    ok = F.coalesce(F.col(column).isin(*valid), F.lit(False))
    counts = df.agg(F.count(F.lit(1)).alias("total_rows"), count_where(~ok).cast("bigint").alias("failed_rows"))
    # Distinct bad values: a grouped aggregate (bounded by distinct values),
    # then the 10 smallest.
    bad = (df.where(~ok & F.col(column).isNotNull()).groupBy(column).agg(F.lit(1).alias("_one"))
           .orderBy(column).limit(SAMPLE_SIZE))
    bad_list = bad.agg(F.sort_array(F.collect_list(column)).alias("bad_values"))
    out = counts.select("total_rows", "failed_rows",
                        F.coalesce(bad_list.select("bad_values").scalar(),
                                   F.array().cast("array<string>")).alias("bad_values"))
    return out.withColumn("passed", F.col("failed_rows") == 0)


def failing_foreign_key(df: DataFrame, parents: DataFrame, column: str = "municipality_id",
                        parent_column: str = "municipality_id") -> DataFrame:
    """Rows whose key is null or absent from the parents (left-anti join)."""
    keys = parents.select(F.col(parent_column).cast("string").alias("_parent")).where(
        F.col("_parent").isNotNull()).distinct()
    child = df.withColumn("_child", F.col(column).cast("string"))
    missing = child.join(keys, child["_child"] == keys["_parent"], "left_anti")
    return missing.drop("_child")


def check_foreign_key(df: DataFrame, parents: DataFrame, column: str = "municipality_id",
                      parent_column: str = "municipality_id") -> DataFrame:
    """Keys compared as text; null fails; an empty parent set passes as skipped."""
    parent_keys = parents.select(F.col(parent_column).cast("string").alias("k")).where(
        F.col("k").isNotNull()).agg(F.count_distinct("k").alias("parent_keys"))
    n_parents = parent_keys.select("parent_keys").scalar()
    total = df.agg(F.count(F.lit(1)).alias("total_rows"))
    failed = failing_foreign_key(df, parents, column, parent_column).agg(F.count(F.lit(1)).alias("f"))
    out = total.select(
        "total_rows",
        n_parents.cast("bigint").alias("parent_keys"),
        F.when(n_parents == 0, F.lit(0)).otherwise(failed.select("f").scalar()).cast("bigint").alias("failed_rows"),
    )
    return out.select("total_rows", "parent_keys", "failed_rows",
                      (F.col("failed_rows") == 0).alias("passed"), (F.col("parent_keys") == 0).alias("skipped"))


def _sample_text(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) for c in SAMPLE_COLUMNS])


def _top(df: DataFrame, name: str) -> DataFrame:
    ordered = df.select(*SAMPLE_COLUMNS).orderBy(F.col("municipality_id").asc_nulls_first(),
                                                 F.col("year").asc_nulls_first(),
                                                 F.col("literacy_rate").asc_nulls_first(),
                                                 F.col("state_code").asc_nulls_first()).limit(SAMPLE_SIZE)
    return _sample_text(ordered).withColumn("check_name", F.lit(name))


def failing_rows(df: DataFrame, parents: DataFrame) -> dict[str, DataFrame]:
    """Per check, the rows that fail it (unique_key: members of duplicate groups)."""
    any_null = F.lit(False)
    for c in CRITICAL_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    rate = F.col("literacy_rate").cast("double")
    return {
        "not_null": df.where(any_null),
        "value_range": df.where(F.coalesce(~rate.between(*RATE_RANGE), F.lit(False))),
        "valid_categories": df.where(~_valid_state_expr()),
        "referential_integrity": failing_foreign_key(df, parents),
    }


def check_samples(df: DataFrame, parents: DataFrame) -> DataFrame:
    """Up to 10 failing rows per check, smallest (municipality_id, year) first, as text."""
    parts = [_top(rows, name) for name, rows in failing_rows(df, parents).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # At most 40 rows reach this window: it only numbers the samples.
    w = Window.partitionBy("check_name").orderBy(F.col("municipality_id").asc_nulls_first(),
                                                 F.col("year").cast("int").asc_nulls_first())
    return out.select("check_name", F.row_number().over(w).alias("rank"), *SAMPLE_COLUMNS)


def _one(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.lit(name).alias("check_name"), F.col("total_rows").cast("bigint"),
                     F.col("failed_rows").cast("bigint"), "passed")


def quality_report(panel: DataFrame, parents: DataFrame,
                   key: list[str] = ("municipality_id", "year")) -> DataFrame:
    """Run all five checks without short-circuit; one row per check.

    ``parents`` holds the padded directory ids. ``sample`` lists up to 10
    offending rows of each check as ``map<string,string>``, smallest
    (municipality_id, year) first.
    """
    key = list(key)
    nn = check_not_null(panel).groupBy().agg(F.max("failed_rows").alias("failed_rows"))
    nn = panel.agg(F.count(F.lit(1)).alias("total_rows")).select(
        "total_rows", F.coalesce(nn.select("failed_rows").scalar(), F.lit(0)).alias("failed_rows"))
    nn = nn.withColumn("passed", F.col("failed_rows") == 0)
    checks = [
        _one(nn, "not_null"),
        _one(check_unique_key(panel, key), "unique_key"),
        _one(check_value_range(panel), "value_range"),
        _one(check_categories(panel), "valid_categories"),
        _one(check_foreign_key(panel, parents), "referential_integrity"),
    ]
    base = checks[0]
    for c in checks[1:]:
        base = base.unionByName(c)

    samples = check_samples(panel, parents)
    dup_keys = panel.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    dup_rows = panel.join(dup_keys, on=key, how="left_semi")
    w = Window.partitionBy("check_name").orderBy(F.col("municipality_id").asc_nulls_first(),
                                                 F.col("year").cast("int").asc_nulls_first())
    dup_sample = _top(dup_rows, "unique_key")
    samples = samples.unionByName(dup_sample.select("check_name", F.row_number().over(w).alias("rank"),
                                                    *SAMPLE_COLUMNS))
    sample_maps = samples.groupBy("check_name").agg(
        F.sort_array(F.collect_list(F.struct("rank", *SAMPLE_COLUMNS))).alias("s"))
    sample_maps = sample_maps.select("check_name", F.transform(
        "s", lambda x: F.create_map(*[v for c in SAMPLE_COLUMNS for v in (F.lit(c), x[c])])).alias("sample"))

    overall = base.agg(F.bool_and("passed")).scalar()
    out = base.join(F.broadcast(sample_maps), "check_name", "left")
    return out.select(
        "check_name", "passed", "total_rows", "failed_rows", overall.alias("overall_passed"),
        F.coalesce("sample", F.array().cast("array<map<string,string>>")).alias("sample"),
    )
