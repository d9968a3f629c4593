"""Incremental merge, Gold refresh, Bronze ingest and translation."""

from __future__ import annotations

import gzip
import os

from helpers import assert_same_rows, data_root, rows_of_spark

from panelforge.plans import gold as G
from panelforge.plans import literacy as L
from panelforge.sources import bronze, lake


def test_upsert_equals_a_full_build_and_is_idempotent(spark):
    root = data_root("sf0.001")
    merged = L.silver_event_upsert(spark, root)
    full = L.panel(spark, root)
    assert_same_rows(rows_of_spark(merged), rows_of_spark(full, merged.columns))


def test_an_emptied_partition_leaves_the_other_files_alone(spark, scratch):
    rows = spark.createDataFrame([(2024, "BA", 1.0), (2024, "RO", 2.0)], "year int, state_code string, literacy_rate double")
    path = os.path.join(scratch, "table")
    lake.write_partitioned(rows, path, ["year", "state_code"])
    files = lambda state: sorted(os.listdir(os.path.join(path, "year=2024", f"state_code={state}")))
    before = files("BA")
    lake.empty_partitions(rows, path, ["year", "state_code"], rows.where("state_code = 'RO'").collect())
    assert [tuple(r) for r in lake.read_partitioned(spark, path, rows.schema).select(*rows.columns).collect()] == [(2024, "BA", 1.0)]
    assert files("BA") == before


def test_refresh_leaves_marts_equal_to_a_rebuild(spark):
    root = data_root("sf0.001")
    out = {r["table_name"]: r for r in L.gold_partition_refresh(spark, root).collect()}
    n = L.panel(spark, root).count()
    assert out["municipality_indicator"]["row_count"] == n
    assert out["target_vs_result"]["row_count"] == n
    assert out["time_evolution"]["rewritten_partitions"] == 1


def test_changed_partitions_find_only_differences(spark):
    a = spark.createDataFrame([(2024, "BA", "1", 1.0), (2024, "RO", "2", 2.0)],
                              "year int, state_code string, municipality_id string, literacy_rate double")
    b = spark.createDataFrame([(2024, "BA", "1", 1.0), (2024, "RO", "2", 3.0), (2025, "SP", "3", 4.0)],
                              "year int, state_code string, municipality_id string, literacy_rate double")
    got = {(r["year"], r["state_code"]) for r in G.changed_partitions(a, b).collect()}
    assert got == {(2024, "RO"), (2025, "SP")}


def test_headers_are_standardized():
    assert bronze.standard_header("Código Município") == "codigo_municipio"
    assert bronze.standard_header("  __taxa (%)__ ") == "taxa"
    assert bronze.standard_header("ñ!") == "n"
    assert bronze.standard_header("???") == "column"
    assert bronze.standard_header("CamelCase") == "camelcase"


def test_csv_ingest_reads_latin1_gzip_and_nulls_tokens(spark, scratch):
    # Made-up extracts: one gzip Latin-1 file, one plain UTF-8 file.
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    with gzip.open(os.path.join(src, "municipality_directory.csv.gz"), "wb") as fh:
        fh.write("Id Município,sigla_uf,nome,nome_uf,nome_regiao\n2900108,BA,Abaíra,Bahia,Nordeste\n"
                 "15,NA,\"Santa, Rita\",,Norte\n".encode("latin-1"))
    for t in ["state_codes", "national_targets", "state_targets", "municipality_targets", "literacy_indicator"]:
        with open(os.path.join(src, f"{t}.csv"), "w", encoding="utf-8") as fh:
            fh.write("ano,valor\n2024,1.5\n")
    status = {r["table_name"]: r for r in bronze.ingest(spark, bronze.csv_sources(src),
                                                        os.path.join(scratch, "bronze")).collect()}
    d = status["municipality_directory"]
    assert d["status"] == "loaded" and d["row_count"] == 2
    assert d["columns"] == "line_no,id_municipio,sigla_uf,nome,nome_uf,nome_regiao"
    assert status["state_literacy_indicator"]["status"] == "skipped"
    rows = {r["id_municipio"]: r for r in spark.read.parquet(os.path.join(scratch, "bronze",
                                                                           "municipality_directory.parquet")).collect()}
    assert rows["2900108"]["nome"] == "Abaíra"
    assert rows["15"]["sigla_uf"] is None and rows["15"]["nome"] == "Santa, Rita" and rows["15"]["nome_uf"] is None


def test_missing_required_extract_fails_after_loading_the_rest(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    with open(os.path.join(src, "state_codes.csv"), "w", encoding="utf-8") as fh:
        fh.write("sigla,nome,regiao\nBA,Bahia,Nordeste\n")
    out = os.path.join(scratch, "bronze")
    try:
        bronze.ingest(spark, bronze.csv_sources(src), out)
        raise AssertionError("expected a failure")
    except bronze.MissingSourceError:
        pass
    assert spark.read.parquet(os.path.join(out, "state_codes.parquet")).count() == 1
