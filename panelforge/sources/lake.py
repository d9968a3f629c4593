"""Partitioned and single-file Parquet tables, catalog registration and
typed loads of the published marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

MAX_RECORDS_PER_FILE = 5_000_000


def _layout(df: DataFrame, partition_cols: list[str], files_per_partition: int,
            sort_cols: list[str] | None) -> DataFrame:
    """Cluster rows so each output partition is written by few tasks.

    Rows are gathered by partition value, and adaptive execution splits a
    value that is too large for one task. ``files_per_partition`` deals the
    rows of each value to that many tasks from the start.
    """
    if files_per_partition > 1:
        others = [c for c in df.columns if c not in partition_cols][:4]
        salt = F.pmod(F.xxhash64(*others), F.lit(files_per_partition))
        df = df.repartition(*partition_cols, salt)
    else:
        df = df.hint("rebalance", *partition_cols)
    if sort_cols:
        df = df.sortWithinPartitions(*sort_cols)
    return df


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], files_per_partition: int = 1,
                      sort_cols: list[str] | None = None, dynamic: bool = False) -> int:
    """Write a Hive-style partitioned Parquet table; returns rows written.

    The default replaces the whole table (a rerun never appends
    duplicates). ``dynamic=True`` replaces only the partitions present in
    ``df`` and leaves every other partition's files untouched.
    """
    out = _layout(df, partition_cols, files_per_partition, sort_cols)
    w = out.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.partitionBy(*partition_cols).parquet(path)
    # An empty table has no file to take a schema from.
    return df.sparkSession.read.schema(df.schema).parquet(path).count()


def empty_partitions(like: DataFrame, path: str, partition_cols: list[str], values: list[Row]) -> None:
    """Replace each partition that ``values`` names by one without rows; a dynamic overwrite leaves such partitions as they were.

    ``like`` has the columns of the table. Partition values are numbers or plain codes.
    """
    nothing = like.drop(*partition_cols).limit(0)
    for v in values:
        nothing.write.mode("overwrite").parquet("/".join([path.rstrip("/"), *[f"{c}={v[c]}" for c in partition_cols]]))


def write_single(df: DataFrame, path: str, sort_cols: list[str] | None = None) -> int:
    """Replace a small aggregate table with one Parquet file."""
    out = df.coalesce(1)
    if sort_cols:
        out = df.repartition(1).sortWithinPartitions(*sort_cols)
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).count()


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with a declared schema.

    Partition columns are rebuilt from ``k=v`` paths and typed by the
    schema (so ``id=007`` stays text and an all-null column keeps its
    type); files are unioned by name.
    """
    return spark.read.schema(schema).parquet(path)


def partition_values(spark: SparkSession, path: str, cols: list[str]) -> DataFrame:
    """Distinct partition tuples present in a table (read from the paths)."""
    return spark.read.parquet(path).select(*cols).distinct()


# --- catalog --------------------------------------------------------------

def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(spark: SparkSession, name: str, location: str, schema: T.StructType,
                   partition_cols: list[str] | None = None, database: str | None = None) -> str:
    """``CREATE TABLE IF NOT EXISTS ... USING parquet LOCATION``, then
    recover partitions so a partitioned table does not read as empty."""
    full = f"`{database}`.`{name}`" if database else f"`{name}`"
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    part = ""
    if partition_cols:
        part = " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_cols) + ")"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({_ddl(schema)}) USING parquet{part} LOCATION '{location}'")
    if partition_cols:
        spark.catalog.recoverPartitions(full.replace("`", ""))
    return full


def partition_count(spark: SparkSession, table: str) -> int:
    try:
        return spark.sql(f"SHOW PARTITIONS {table}").count()
    except AnalysisException:
        return 0


def _coerce(col: str, t: T.DataType):
    c = F.col(col)
    if isinstance(t, T.BooleanType):
        s = F.lower(F.trim(c.cast("string")))
        return F.when(s == "true", True).when(s == "false", False).otherwise(F.lit(None).cast("boolean")).alias(col)
    if isinstance(t, (T.DoubleType, T.IntegerType, T.LongType)):
        return c.cast("string").try_cast(t).alias(col)
    return c.cast(t).alias(col)


def typed_load(spark: SparkSession, sources: list[str], schema: T.StructType) -> DataFrame:
    """First source (catalog table name or storage path) that loads and has rows.

    Every column is cast to the declared type: unparsable numbers become
    null, booleans accept only true/false spellings (any case).
    """
    for src in sources:
        try:
            if src.startswith("/") or "://" in src:
                df = spark.read.parquet(src)
            else:
                df = spark.table(src)
            if df.isEmpty():
                continue
        except AnalysisException:
            continue
        present = set(df.columns)
        cols = [_coerce(f.name, f.dataType) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
                for f in schema.fields]
        return df.select(*cols)
    raise FileNotFoundError(f"no source with rows among {sources}")
