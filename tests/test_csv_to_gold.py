"""From clean CSV extracts through Bronze and Silver to Gold, and the parts that this path relies on."""

from __future__ import annotations

import os
import shutil

import pytest
from panelforge.plans import batch, gold, silver
from panelforge.schema import BRONZE_COLUMNS, STREAM_SCHEMA, TARGET_YEARS
from panelforge.sources import bronze
from panelforge.sources.tables import load_raw

# Made up for the test: two municipalities without any fault.
TARGETS = ["60.0"] * len(TARGET_YEARS)
ROWS = {
    "state_codes": [["BA", "Bahia", "Nordeste"]],
    "municipality_directory": [["2900108", "BA", "Alfa", "Bahia", "Nordeste"], ["2900207", "BA", "Beta", "Bahia", "Nordeste"]],
    "national_targets": [["2024", "55.0", "90.0", *TARGETS]],
    "state_targets": [["BA", "2024", "55.0", "90.0", *TARGETS]],
    "municipality_targets": [["2900108", "2024", "55.0", "90.0", "3", *TARGETS]],
    "literacy_indicator": [["2024", m, "2", "3", rate, "740.0", *["0.1"] * 9] for m, rate in (("2900108", "61.5"), ("2900207", "48.0"))],
}


def _write_extracts(folder):
    os.makedirs(folder)
    for table, rows in ROWS.items():
        with open(os.path.join(folder, f"{table}.csv"), "w", encoding="utf-8") as out:
            out.write("\n".join(",".join(r) for r in [BRONZE_COLUMNS[table], *rows]) + "\n")


def test_clean_extracts_become_gold_and_a_second_run_changes_nothing(spark, scratch):
    source, raw_root = os.path.join(scratch, "csv"), os.path.join(scratch, "bronze")
    _write_extracts(source)
    counts = []
    for _ in range(2):
        bronze.ingest(spark, bronze.csv_sources(source), raw_root)
        spark.createDataFrame([], STREAM_SCHEMA).write.mode("overwrite").parquet(os.path.join(raw_root, "stream_records.parquet"))
        built = silver.silver_build(silver.conform(load_raw(spark, raw_root)), *[os.path.join(scratch, d) for d in ("silver", "rejected", "reports")])
        assert built.passed and built.rows == 2
        panel = silver.read_silver(spark, built.silver_path)
        gold.gold_build(panel, os.path.join(scratch, "gold"))
        counts.append([panel.count(), *[spark.read.parquet(os.path.join(scratch, "gold", t)).count() for t in sorted(os.listdir(os.path.join(scratch, "gold")))]])
    assert counts[0] == counts[1] and counts[0][0] == 2


def test_the_whole_batch_run_takes_in_events_and_repeats_without_growth(spark, scratch):
    source, events, out = (os.path.join(scratch, d) for d in ("csv", "events", "out"))
    _write_extracts(source)
    run = lambda: sorted(map(tuple, batch.csv_to_gold(spark, bronze.csv_sources(source), events, out).collect()))
    first = run()
    assert len(first) == 2 and run() == first
    os.makedirs(os.path.join(events, "dt=2025-03-01"))
    # Made-up events: one for a year without a batch result, one that a batch result beats.
    with open(os.path.join(events, "dt=2025-03-01", "a.json"), "w", encoding="utf-8") as lines:
        for year in (2025, 2024):
            lines.write(f'{{"event_id":"e{year}","municipality_id":"2900108","year":{year},"literacy_percentage":70.5,"event_timestamp":"2025-03-01T00:00:00Z"}}\n')
    rows = batch.csv_to_gold(spark, bronze.csv_sources(source), events, out).select("municipality_id", "year", "literacy_rate").collect()
    assert sorted(map(tuple, rows)) == [("2900108", 2024, 61.5), ("2900108", 2025, 70.5), ("2900207", 2024, 48.0)]


def test_the_batch_run_stops_where_an_extract_is_missing(spark, scratch):
    source, out = os.path.join(scratch, "csv"), os.path.join(scratch, "out")
    _write_extracts(source)
    sources = bronze.csv_sources(source)
    del sources["municipality_directory"]
    with pytest.raises(bronze.MissingSourceError):
        batch.csv_to_gold(spark, sources, f"{scratch}/events", out)
    assert not os.path.exists(f"{out}/silver")


def test_colliding_headers_fail_after_the_other_tables_have_loaded(spark, scratch):
    source, out = os.path.join(scratch, "csv"), os.path.join(scratch, "bronze")
    _write_extracts(source)
    with open(os.path.join(source, "state_codes.csv"), "w", encoding="utf-8") as text:
        text.write("Sigla,sigla!,regiao\nBA,BA,Nordeste\n")
    with pytest.raises(bronze.HeaderCollisionError, match="state_codes"):
        bronze.ingest(spark, bronze.csv_sources(source), out)
    assert spark.read.parquet(os.path.join(out, "literacy_indicator.parquet")).count() == 2


def test_parquet_values_keep_missing_value_words(spark, scratch):
    path = os.path.join(scratch, "t.parquet")
    spark.createDataFrame([(1, "NA"), (2, None)], "line_no bigint, nome string").write.parquet(path)
    assert [tuple(r) for r in bronze.read_source(spark, path).orderBy("line_no").collect()] == [(1, "NA"), (2, None)]


def test_rows_of_an_extract_in_several_files_are_numbered_file_after_file(spark, scratch):
    folder = os.path.join(scratch, "state_codes.csv")
    os.makedirs(folder)
    # Made-up rows. The last file is the largest, so Spark reads it first.
    for part, rows in (("part 0", ["a,1"]), ("part 1", ["b,2", "c,3"]), ("part 2", [f"d{i:03},4" for i in range(500)])):
        with open(os.path.join(folder, f"{part}.csv"), "w", encoding="utf-8") as out:
            out.write("\n".join(["sigla,nome", *rows]) + "\n")
    read = bronze.read_source(spark, folder)
    assert [r["sigla"] for r in read.orderBy("line_no").collect()] == ["a", "b", "c", *[f"d{i:03}" for i in range(500)]]
    assert read.select("line_no").distinct().count() == 503
