"""Streaming jobs on record files built here: restarts add nothing, counts add up.

The payloads are made up for the test (invented ids, rates and times).
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from panelforge.streaming.decode import decode_records

SCHEMA = "sequence_number string, shard_id string, partition_key string, arrival_ts timestamp, data string"


def _payload(event_id, mid, year, rate, ts):
    obj = {"event_id": event_id, "municipality_id": mid, "state_code": "ba", "year": year,
           "literacy_percentage": rate, "source": "simulated-streaming", "event_timestamp": ts}
    return base64.b64encode(json.dumps(obj).encode()).decode()


def _records(start):
    t = dt.datetime(2025, 1, 1, 12, 0, 0)
    return [
        (f"{start}", "shardId-000000000000", "1100015", t, _payload(f"e{start}", "1100015", 2024, 61.0,
                                                                     "2025-01-01T11:00:00Z")),
        (f"{start + 1}", "shardId-000000000000", "15", t, _payload(f"e{start + 1}", " 15", "2024", "62.5",
                                                                    "2024-12-31T09:00:00-03:00")),
        (f"{start + 2}", "shardId-000000000001", "15", t + dt.timedelta(days=1), "!!notbase64"),
        (f"{start + 3}", "shardId-000000000001", "15", t + dt.timedelta(days=1),
         base64.b64encode(b'{"event_id": "cut').decode()),
    ]


def _write(spark, folder, name, rows):
    """One Parquet file straight into the watched folder, as a producer would add it."""
    cols = ["sequence_number", "shard_id", "partition_key", "arrival_ts", "data"]
    table = pa.table({c: [r[i] for r in rows] for i, c in enumerate(cols)})
    table = table.set_column(3, "arrival_ts", pa.array([r[3] for r in rows], pa.timestamp("us", tz="UTC")))
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_decode_keeps_types_and_drops_bad_payloads(spark):
    df = spark.createDataFrame(_records(1), SCHEMA)
    rows = decode_records(df).orderBy("sequence_number").collect()
    assert len(rows) == 2
    assert rows[1]["municipality_id"] == " 15" and rows[1]["year"] == 2024 and rows[1]["literacy_percentage"] == 62.5


def test_filters_on_decoded_events_do_not_parse_payloads_again(spark, capsys):
    events = decode_records(spark.createDataFrame(_records(1), SCHEMA)).where("municipality_id is not null and year = 2024")
    assert events.count() == 2
    capsys.readouterr()
    events.explain()
    assert capsys.readouterr().out.count("parseJson") == 1
