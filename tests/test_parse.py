"""Parsing rules of the raw text, on small rows built here (odd values included)."""

from __future__ import annotations

import base64
import datetime as dt

from pyspark.sql import functions as F

from panelforge.functions import pad_id, payload_object, payload_text, state_code, to_number, to_timestamp_iso, \
    to_whole_int


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_ids_are_trimmed_and_zero_filled_but_never_truncated(spark):
    got = _one(spark, ["15", " 1100015 ", "123456789", "\t42", None, "0001023"], pad_id)
    assert got == ["0000015", "1100015", "123456789", "0000042", None, "0001023"]


def test_state_codes_are_trimmed_and_upper_cased(spark):
    assert _one(spark, [" ba", "Sp ", "RO", None], state_code) == ["BA", "SP", "RO", None]


def test_numbers_accept_dot_decimals_only(spark):
    values = ["61.4", " 100.00", "0", "-3.5", "1e2", "61,4", "NaN", "NA", "abc", "", "-", "1.5d", "Infinity", None]
    got = _one(spark, values, to_number)
    assert got == [61.4, 100.0, 0.0, -3.5, 100.0, None, None, None, None, None, None, None, None, None]


def test_white_space_around_ids_and_numbers_does_not_count(spark):
    """All six characters that regular expressions take as white space, and no other."""
    around = " \t\n\x0b\f\r"
    assert _one(spark, [f"{around}1100015{around}", "\u00a042"], pad_id) == ["1100015", "0000\u00a042"]
    assert _one(spark, [f"{around}61.4{around}", "\u00a061.4", "6 1"], to_number) == [61.4, None, None]


def test_years_must_be_whole(spark):
    got = _one(spark, ["2024", "2024.0", "2024.5", "", "n/d", None], to_whole_int)
    assert got == [2024, 2024, None, None, None, None]


def test_iso_timestamps_in_several_layouts_become_utc(spark):
    values = ["2024-03-01T06:48:10Z", "2024-03-01T06:48:10+00:00", "2024-03-01 06:48:10",
              "2024-03-01T03:48:10-03:00", "ontem", ""]
    got = _one(spark, values, to_timestamp_iso)
    expected = dt.datetime(2024, 3, 1, 6, 48, 10)
    assert got[:4] == [expected] * 4
    assert got[4:] == [None, None]


def test_payload_validity(spark):
    ok = base64.b64encode(b'{"event_id": "e1", "year": "2024"}').decode()
    bad_json = base64.b64encode(b'{"event_id": "e1", "ye').decode()
    json_null = base64.b64encode(b"null").decode()
    json_list = base64.b64encode(b"[1, 2]").decode()
    latin1 = base64.b64encode('{"n": "Abaíra"}'.encode("latin-1")).decode()
    values = [ok, "!" + ok[1:], bad_json, json_null, json_list, latin1, ok[:-1]]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r[0] for r in df.select(payload_object(payload_text(F.col("d"))).isNotNull()).collect()]
    assert got == [True, False, False, False, False, False, False]
