"""Silver -> Gold: build, publish, register and refresh the three marts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.operators import marts
from panelforge.plans.silver import EmptyPanelError
from panelforge.schema import silver_type
from panelforge.sources import lake

PARTITION_COLS = ["year", "state_code"]
SORT_COLS = ["year", "state_code", "municipality_id"]
MART_NAMES = ["municipality_indicator", "target_vs_result", "time_evolution"]


def _schema(cols: list[str], extra: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(c, extra.get(c) or silver_type(c), True) for c in cols])


_GAP_TYPES = {c: T.DoubleType() for c in marts.TARGET_VS_RESULT_COLS if c.startswith(("target_", "gap_"))}
MART_SCHEMAS = {
    "municipality_indicator": _schema(marts.MUNICIPALITY_INDICATOR_COLS, {}),
    "target_vs_result": _schema(marts.TARGET_VS_RESULT_COLS,
                                {**_GAP_TYPES, "reached_target_municipality": T.BooleanType()}),
    "time_evolution": T.StructType([
        T.StructField("aggregation_level", T.StringType()), T.StructField("year", T.IntegerType()),
        T.StructField("state_code", T.StringType()), T.StructField("state_name", T.StringType()),
        T.StructField("region", T.StringType()), T.StructField("municipalities_assessed", T.LongType()),
        T.StructField("avg_literacy_rate", T.DoubleType()), T.StructField("literacy_target", T.DoubleType()),
        T.StructField("official_state_indicator_rate", T.DoubleType()), T.StructField("gap", T.DoubleType()),
    ]),
}


def build_marts(silver: DataFrame) -> dict[str, DataFrame]:
    return {
        "municipality_indicator": marts.municipality_indicator(silver),
        "target_vs_result": marts.target_vs_result(silver),
        "time_evolution": marts.time_evolution(silver),
    }


@dataclass
class MartStatus:
    table_name: str
    row_count: int
    partitioned: bool
    partitions: int


def mart_path(gold_root: str, name: str) -> str:
    return f"{gold_root.rstrip('/')}/{name}"


def write_mart(df: DataFrame, gold_root: str, name: str, files_per_partition: int = 1,
               dynamic: bool = False) -> MartStatus:
    path = mart_path(gold_root, name)
    if name == "time_evolution":
        n = lake.write_single(df, path, sort_cols=["aggregation_level", "year", "state_code"])
        return MartStatus(name, n, False, 1)
    n = lake.write_partitioned(df, path, PARTITION_COLS, files_per_partition, sort_cols=SORT_COLS,
                               dynamic=dynamic)
    parts = lake.partition_values(df.sparkSession, path, PARTITION_COLS).count()
    return MartStatus(name, n, True, parts)


def gold_build(silver: DataFrame, gold_root: str, files_per_partition: int = 1) -> list[MartStatus]:
    """Write the three marts; an empty Silver writes nothing and fails.

    Each write replaces the previous version, so a rerun never grows the
    row counts.
    """
    if silver.isEmpty():
        raise EmptyPanelError("Silver is empty; no mart was written")
    out = build_marts(silver)
    return [write_mart(out[n], gold_root, n, files_per_partition) for n in MART_NAMES]


def status_frame(spark: SparkSession, statuses: list[MartStatus]) -> DataFrame:
    return spark.createDataFrame(
        [(s.table_name, s.row_count, s.partitioned, s.partitions) for s in statuses],
        "table_name string, row_count bigint, partitioned boolean, partitions bigint")


def read_mart(spark: SparkSession, gold_root: str, name: str) -> DataFrame:
    schema = MART_SCHEMAS[name]
    return lake.read_partitioned(spark, mart_path(gold_root, name), schema).select(*schema.names)


def register_marts(spark: SparkSession, gold_root: str, database: str | None = None) -> DataFrame:
    """Create the mart tables if absent and recover their partitions.

    Returns one row per table: registered partitions and the row count read
    back through SQL.
    """
    rows = []
    for name in MART_NAMES:
        partitioned = name != "time_evolution"
        full = lake.register_table(spark, name, mart_path(gold_root, name), MART_SCHEMAS[name],
                                   PARTITION_COLS if partitioned else None, database)
        parts = lake.partition_count(spark, full) if partitioned else 0
        n = spark.sql(f"SELECT count(*) FROM {full}").first()[0]
        rows.append((name, parts, n))
    return spark.createDataFrame(rows, "table_name string, partition_count bigint, row_count bigint")


def state_average_sql(table: str = "municipality_indicator") -> str:
    """The ad-hoc question: mean rate per state in one year (partition-pruned)."""
    return (f"SELECT state_code, avg(literacy_rate) AS avg_rate, count(*) AS municipalities "
            f"FROM {table} WHERE year = :year GROUP BY state_code")


def changed_partitions(before: DataFrame, after: DataFrame, cols: list[str] = PARTITION_COLS) -> DataFrame:
    """(year, state_code) pairs whose rows differ between two Silver versions.

    Each side is reduced to a per-partition fingerprint (row count and the
    sum of a 64-bit hash of every column) before the two are joined, so
    only one row per partition is shuffled.
    """
    def fp(df: DataFrame) -> DataFrame:
        others = [c for c in df.columns if c not in cols]
        h = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in others])
        return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("h"))

    b = fp(before).withColumnsRenamed({"n": "n_b", "h": "h_b"})
    a = fp(after).withColumnsRenamed({"n": "n_a", "h": "h_a"})
    j = b.join(a, on=cols, how="full_outer")
    diff = ~F.coalesce((F.col("n_b") == F.col("n_a")) & (F.col("h_b") == F.col("h_a")), F.lit(False))
    return j.where(diff).select(*cols, F.col("n_a").isNull().alias("removed"))


def refresh_marts(before: DataFrame, after: DataFrame, gold_root: str) -> list[tuple[str, int, int]]:
    """Rebuild only the changed (year, state) partitions of the partitioned
    marts; time_evolution is rebuilt whole.

    Changed partitions are rewritten with dynamic partition overwrite, so
    every other partition keeps its files. A partition that disappears
    entirely is replaced by one without rows.
    """
    spark = after.sparkSession
    changed = changed_partitions(before, after).persist()
    n_changed = changed.count()
    removed = changed.where("removed").collect()
    out = []
    new = build_marts(after)
    for name in MART_NAMES[:2]:
        if n_changed:
            keys = changed.select(*PARTITION_COLS)
            rows = new[name].join(F.broadcast(keys), on=PARTITION_COLS, how="left_semi")
            write_mart(rows, gold_root, name, dynamic=True)
            lake.empty_partitions(new[name], mart_path(gold_root, name), PARTITION_COLS, removed)
        n = read_mart(spark, gold_root, name).count()
        out.append((name, n_changed, n))
    st = write_mart(new["time_evolution"], gold_root, "time_evolution")
    out.append(("time_evolution", 1, st.row_count))
    changed.unpersist()
    return out
