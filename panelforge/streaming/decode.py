"""Decoding of raw stream records (base64 JSON payloads) into event rows.

Everything here is a stateless projection, so the same function serves a
``readStream`` plan and a batch scan of the landed records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.functions import computed_once, json_text, payload_object, payload_text, to_number, whole_int

STRING_FIELDS = ["event_id", "municipality_id", "state_code", "source", "event_timestamp"]


def with_payload(records: DataFrame, data_col: str = "data") -> DataFrame:
    """Add ``payload_json`` (decoded text) and ``payload`` (VARIANT object).

    Both are null for a record that is not standard padded base64 of UTF-8
    text parsing as a JSON object.
    """
    texts = computed_once(records, payload_text(F.col(data_col)).alias("payload_json"))
    return computed_once(texts, payload_object(F.col("payload_json")).alias("payload"))


def with_event(decoded: DataFrame) -> DataFrame:
    """Add the typed event fields of the VARIANT ``payload``."""
    v = F.col("payload")
    texts = computed_once(decoded, *[json_text(v, k).alias(k) for k in STRING_FIELDS],
                          json_text(v, "year").alias("_year"), json_text(v, "literacy_percentage").alias("_rate"))
    numbers = computed_once(texts, to_number("_year").alias("_number"), to_number("_rate").alias("literacy_percentage"))
    fields = [*STRING_FIELDS[:3], whole_int(F.col("_number")).alias("year"), "literacy_percentage", *STRING_FIELDS[3:]]
    return numbers.select(*decoded.columns, *fields)


def decode_records(records: DataFrame) -> DataFrame:
    """One event row per valid record; invalid payloads are dropped.

    Repeated deliveries stay repeated. Payload strings are kept as sent
    (white space, case and ranges untouched); ``year`` must be whole and
    ``literacy_percentage`` numeric, else null.
    """
    decoded = with_payload(records).where(F.col("payload").isNotNull())
    return with_event(decoded.select("sequence_number", "shard_id", "arrival_ts", "payload")).drop("payload")
