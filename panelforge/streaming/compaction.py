"""Merge the many small files that landing leaves per arrival date.

A run first writes the merged files and the list of files that they stand for into a folder of its
own. Only then does it move the listed files out of the landed folder and the merged ones in. Every move can be
repeated, so the next run finishes what an interrupted one has left.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from panelforge.streaming.landing import data_files, located


def _move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file unless an earlier attempt has done so."""
    old, fs = located(spark, source)
    new, _ = located(spark, target)
    if fs.exists(old):
        fs.mkdirs(new.getParent())
        if not fs.rename(old, new):
            raise OSError(f"{source} could not be renamed to {target}")


def _swap(spark: SparkSession, path: str, run: str) -> None:
    """Move the files that a prepared run replaces into its folder, and its merged files into ``path``."""
    # File names only: as many as there are small files, not lines.
    for row in spark.read.schema("day string, name string").parquet(f"{run}/sources").toLocalIterator():
        _move(spark, f"{path}/{row.day}/{row.name}", f"{run}/replaced/{row.day}/{row.name}")
    for file in data_files(spark, f"{run}/merged"):
        name = f"merged-{run.rsplit('-', 1)[1]}-{file.getName().removesuffix('.txt')}.json"
        _move(spark, file.toString(), f"{path}/{file.getParent().getName()}/{name}")
    done, fs = located(spark, f"{run}/_DONE")
    fs.create(done, True).close()


def _finish_interrupted(spark: SparkSession, path: str, work: str) -> None:
    folder, fs = located(spark, work)
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        run = status.getPath().toString()
        exists = lambda name: fs.exists(located(spark, f"{run}/{name}")[0])
        if exists("sources/_SUCCESS") and not exists("_DONE"):
            _swap(spark, path, run)


def _crowded_files(spark: SparkSession, path: str, lines_per_file: int) -> list[tuple[str, str]]:
    """Day folder and name of each file of the dates that could do with fewer files, but for full files."""
    lines = spark.read.schema("value string, dt date").text(path).where(F.trim("value") != "")
    files = lines.groupBy("dt", F.col("_metadata.file_name").alias("name")).agg(F.count("*").alias("n")).where(F.col("n") != lines_per_file)
    day = Window.partitionBy("dt")
    crowded = files.withColumns({"files": F.count("*").over(day), "longest": F.max("n").over(day)}).where((F.col("files") > 1) | (F.col("longest") > lines_per_file))
    return [(f"dt={r.dt}", r.name) for r in crowded.select("dt", "name").collect()]


def compact_landed(spark: SparkSession, path: str, work: str, lines_per_file: int = 100_000) -> None:
    """Leave each arrival date in ``path`` with the fewest files of at most ``lines_per_file`` lines, contents unchanged.

    Full files stay, so only what has landed since the last run is written again. ``work`` keeps the state of the
    runs: the same folder for all of them, outside ``path`` and in its file system. Replaced files stay there under
    ``run-*/replaced`` until their owner clears them. Landing may go on meanwhile. Scans should wait, since lines
    are missing while files are swapped. An empty or absent folder stays as it is.
    """
    path, work = path.rstrip("/"), work.rstrip("/")
    _finish_interrupted(spark, path, work)
    if next(data_files(spark, path), None) is None:
        return
    # File names only, as many as there are small files.
    if not (crowded := _crowded_files(spark, path, lines_per_file)):
        return
    run = f"{work}/run-{uuid.uuid4().hex[:12]}"
    lines = (spark.read.schema("value string, dt date").option("basePath", path).text([f"{path}/{day}/{name}" for day, name in crowded])
             .where(F.trim("value") != "")
             .select("dt", "value", F.col("_metadata.file_name").alias("name"), F.col("_metadata.file_block_start").alias("piece"),
                     F.monotonically_increasing_id().alias("at")).persist(StorageLevel.DISK_ONLY))
    # Lines of one piece of a file are numbered without gaps; the pieces before it give its place within the date.
    before = Window.partitionBy("dt").orderBy("name", "piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = lines.groupBy("dt", "name", "piece").agg(F.count("*").alias("n"), F.min("at").alias("start"))
    shifts = pieces.select("dt", "name", "piece", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("start")).alias("shift"))
    placed = lines.join(shifts, ["dt", "name", "piece"]).withColumn("part", F.floor((F.col("at") + F.col("shift")) / lines_per_file))
    # All parts of a date but one are full, so a task that gets several of them still writes the fewest files.
    placed.repartition("dt", "part").select("dt", "value").write.option("maxRecordsPerFile", lines_per_file).partitionBy("dt").text(f"{run}/merged")
    lines.unpersist()
    spark.createDataFrame(crowded, "day string, name string").write.parquet(f"{run}/sources")
    _swap(spark, path, run)
