"""Scans of the raw extracts and the event stream table.

Each table is one Parquet dataset named ``<root>/<table>.parquet``; the
declared schema is passed on read so nothing is inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from panelforge.schema import BRONZE_COLUMNS, STREAM_SCHEMA, bronze_schema

BRONZE_TABLES = list(BRONZE_COLUMNS)
OPTIONAL_TABLES = {"state_literacy_indicator"}


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_bronze(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All-text Bronze extract with its ``line_no``. An optional extract that is not there reads as empty."""
    try:
        return spark.read.schema(bronze_schema(table)).parquet(table_path(root, table))
    except AnalysisException as exc:
        if table in OPTIONAL_TABLES and exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], bronze_schema(table))
        raise


def read_stream_records(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """Stream records as the consumer receives them, read as a batch.

    Decoding (base64 and JSON) is the costliest step per row. ``partitions``
    deals the raw records out to that many tasks first, which pays off for a single
    file with one row group; it shuffles all payloads, so larger sources are read as they are split.
    """
    records = spark.read.schema(STREAM_SCHEMA).parquet(table_path(root, "stream_records"))
    return records.repartition(partitions) if partitions else records


@dataclass(frozen=True)
class RawTables:
    """The seven Bronze extracts plus the stream records of one dataset."""

    states: DataFrame
    municipalities: DataFrame
    national_targets: DataFrame
    state_targets: DataFrame
    municipality_targets: DataFrame
    indicator: DataFrame
    state_indicator: DataFrame
    stream_records: DataFrame


def load_raw(spark: SparkSession, root: str, stream_records: DataFrame | None = None) -> RawTables:
    """All tables in ``root``; ``stream_records`` take the place of those stored there."""
    return RawTables(
        states=read_bronze(spark, root, "state_codes"),
        municipalities=read_bronze(spark, root, "municipality_directory"),
        national_targets=read_bronze(spark, root, "national_targets"),
        state_targets=read_bronze(spark, root, "state_targets"),
        municipality_targets=read_bronze(spark, root, "municipality_targets"),
        indicator=read_bronze(spark, root, "literacy_indicator"),
        state_indicator=read_bronze(spark, root, "state_literacy_indicator"),
        stream_records=read_stream_records(spark, root) if stream_records is None else stream_records,
    )
