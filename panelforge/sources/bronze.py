"""Raw extracts -> Bronze: all-text tables with standardized headers.

Sources may be CSV, gzip CSV or Parquet. A CSV that is not valid UTF-8 is
re-read as Latin-1; the standard missing-value tokens become null; values
are otherwise copied unchanged as text. Only the headers change.
"""

from __future__ import annotations

import os
import re
import unicodedata
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.sources.tables import table_path

# Cell texts read as missing values (the usual CSV reader defaults).
NA_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
             "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

# Spark numbers the rows of a task in this many steps.
ROWS_PER_TASK = 1 << 33


@dataclass(frozen=True)
class ManifestEntry:
    table: str
    required: bool = True


MANIFEST = [
    ManifestEntry("state_codes"), ManifestEntry("municipality_directory"), ManifestEntry("national_targets"),
    ManifestEntry("state_targets"), ManifestEntry("municipality_targets"), ManifestEntry("literacy_indicator"),
    ManifestEntry("state_literacy_indicator", required=False),
]


class MissingSourceError(FileNotFoundError):
    """A required extract was not found; the other tables were still loaded."""


class HeaderCollisionError(ValueError):
    """Two headers of one extract have the same standard form."""


def standard_header(header: str) -> str:
    """Lower-case ASCII words joined by underscores; ``column`` if nothing is left.

    Accents are dropped with their letter kept, other non-ASCII characters are
    dropped whole, and camel case is not split.
    """
    plain = "".join(c for c in unicodedata.normalize("NFKD", header) if c.isascii())
    return "_".join(re.findall("[a-z0-9]+", plain.lower())) or "column"


def with_standard_headers(df: DataFrame) -> DataFrame:
    by_name: dict[str, list[str]] = {}
    for header in df.columns:
        by_name.setdefault(standard_header(header), []).append(header)
    if len(by_name) < len(df.columns):
        clashes = {name: headers for name, headers in by_name.items() if len(headers) > 1}
        raise HeaderCollisionError(f"headers with the same standard form: {clashes}")
    return df.toDF(*by_name)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def parquet_sources(root: str) -> dict[str, str]:
    """Map manifest tables to ``<root>/<table>.parquet`` sources."""
    return {e.table: f"{root.rstrip('/')}/{e.table}.parquet" for e in MANIFEST}


def csv_sources(folder: str) -> dict[str, str]:
    """Map manifest tables to ``<table>.csv`` or ``<table>.csv.gz`` in a local or mounted folder
    (the first that exists, in that order)."""
    out = {}
    for e in MANIFEST:
        for ext in (".csv", ".csv.gz"):
            p = os.path.join(folder, e.table + ext)
            if os.path.exists(p):
                out[e.table] = p
                break
    return out


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """CSV as text columns; re-read as Latin-1 when any line is not valid UTF-8."""
    lines = spark.read.text(path)
    bad = lines.where(~F.is_valid_utf8("value")).limit(1).count()
    encoding = "ISO-8859-1" if bad else "UTF-8"
    df = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
          .option("encoding", encoding).option("inferSchema", False).csv(path))
    return df


def read_source(spark: SparkSession, path: str) -> DataFrame:
    """An extract as text columns.

    A CSV gets a first column ``line_no``, its rows numbered in file order, those
    of a folder file after file by name; its missing-value tokens become null. Parquet values are left as they are,
    and an existing ``line_no`` stays a number.
    """
    if path.endswith(".parquet"):
        df = spark.read.parquet(path)
        return df.select(*[F.col(f"`{c}`").cast("bigint" if c == "line_no" else "string").alias(c) for c in df.columns])
    df = read_csv_text(spark, path)
    cells = [F.when(~F.col(f"`{c}`").isin(*NA_TOKENS), F.col(f"`{c}`")).alias(c) for c in df.columns]
    # A file is never split when quoted cells may hold line breaks, so the lower bits of the ids rise within it.
    within = F.monotonically_increasing_id().bitwiseAND(F.lit(ROWS_PER_TASK - 1))
    files = sorted(df.inputFiles())
    if len(files) < 2:
        return df.select(within.alias("line_no"), *cells)
    before = F.array_position(F.array(*map(F.lit, files)), F.input_file_name()) - 1
    return df.select((before * ROWS_PER_TASK + within).alias("line_no"), *cells)


def ingest(spark: SparkSession, sources: dict[str, str], out_root: str) -> DataFrame:
    """Load every manifest table into ``<out_root>/<table>.parquet`` (replacing it).

    Returns one status row per manifest table: loaded, skipped (optional and
    absent) or missing (required and absent). Every table is tried; afterwards
    the run fails if a required one is missing or headers of one collide.
    """
    rows, missing, clashes = [], [], []
    for e in MANIFEST:
        path = sources.get(e.table)
        if path is None or not _exists(spark, path):
            rows.append((e.table, "missing" if e.required else "skipped", None, None, None))
            missing += [e.table] if e.required else []
            continue
        try:
            df = with_standard_headers(read_source(spark, path))
        except HeaderCollisionError as clash:
            clashes.append(f"{e.table}: {clash}")
            continue
        dest = table_path(out_root, e.table)
        df.write.mode("overwrite").parquet(dest)
        n = spark.read.schema(df.schema).parquet(dest).count()
        rows.append((e.table, "loaded", n, len(df.columns), ",".join(df.columns)))
    if missing:
        raise MissingSourceError(f"required extracts missing: {missing}")
    if clashes:
        raise HeaderCollisionError("; ".join(clashes))
    return spark.createDataFrame(rows, "table_name string, status string, row_count bigint, column_count int, columns string")
