"""Strict payload decoding: every message lands in exactly one of decoded or rejected."""

import json

import pytest
from pyspark.sql import functions as F
from relaykit.operators import messages as M
from relaykit.schemas import MQTT_MESSAGES, ZERO_TIME_SECONDS

Z = ZERO_TIME_SECONDS

# Payloads below are made up for the test; several are deliberately broken.
DECODES = [
    (b'{"sensor":"sensor-A","value":42,"timestamp":"2024-01-01T00:00:07.179575Z"}',
     ("sensor-A", 42.0, 1704067207, 179575000)),
    (b'{"sensor":"sensor-D","value":25.060459624734243,"timestamp":"2024-01-01T02:00:07.123456789+02:00"}',
     ("sensor-D", 25.060459624734243, 1704067207, 123456789)),
    (b'{"sensor":"s1"}', ("s1", 0.0, Z, 0)),
    (b'{}', ("", 0.0, Z, 0)),
    (b'null', ("", 0.0, Z, 0)),
    (b' \t{"value":null}\r\n', ("", 0.0, Z, 0)),
    (b'{"SENSOR":"a","Value":1}', ("a", 1.0, Z, 0)),
    (b'{"sensor":"a","x":{"y":1}}', ("a", 0.0, Z, 0)),
    (b'{"sensor":"a","value":0,"timestamp":"1970-01-01T00:00:00Z"}', ("a", 0.0, 0, 0)),
    (b'{"timestamp":"1969-12-31T23:59:59.5Z"}', ("", 0.0, -1, 500000000)),
    (b'{"sensor":"a","Sensor":"b"}', ("b", 0.0, Z, 0)),
    (b'{"value":1,"value":2}', ("", 2.0, Z, 0)),
    (b'{"sensor":"a","sensor":null}', ("", 0.0, Z, 0)),
    (b'{"sensor":"  caf\\u00e9 "}', ("  café ", 0.0, Z, 0)),
    (b'{"sensor":"\xff"}', ("�", 0.0, Z, 0)),
    (b'{"sensor":"\\ud800"}', ("�", 0.0, Z, 0)),
    (b'{"value":-0}', ("", -0.0, Z, 0)),
    (b'{"value":1e-400}', ("", 0.0, Z, 0)),
    (b'{"timestamp":"2024-02-29T23:59:59.000000001-23:59"}', ("", 0.0, 1709337539, 1)),
    (b'{"timestamp":"0001-01-01T00:00:00Z"}', ("", 0.0, Z, 0)),
]

REJECTS = [
    (b'invalid-json{', "syntax"),
    (b'', "syntax"),
    (b"{'sensor':'a'}", "syntax"),
    (b'{"value":NaN}', "syntax"),
    (b'{"sensor":"a"} x', "syntax"),
    (b'{"sensor":"a"}]', "syntax"),
    (b'{"sensor":"a"},{}', "syntax"),
    (b'{"sensor":"a",}', "syntax"),
    (b'{"value":01}', "syntax"),
    (b'\xef\xbb\xbf{}', "syntax"),
    (b'[]', "not_object"),
    (b'5', "not_object"),
    (b'"text"', "not_object"),
    (b'true', "not_object"),
    (b'{"sensor":5}', "bad_type"),
    (b'{"value":"12.5"}', "bad_type"),
    (b'{"value":1e999}', "bad_type"),
    (b'{"value":true}', "bad_type"),
    (b'{"value":{"v":1}}', "bad_type"),
    (b'{"sensor":5,"timestamp":"bad"}', "bad_type"),
    (b'{"timestamp":1704067200}', "bad_timestamp"),
    (b'{"timestamp":"2024-01-01"}', "bad_timestamp"),
    (b'{"timestamp":"2024-02-30T00:00:00Z"}', "bad_timestamp"),
    (b'{"timestamp":"2024-01-01 00:00:00Z"}', "bad_timestamp"),
    (b'{"timestamp":"2024-01-01T24:00:00Z"}', "bad_timestamp"),
    (b'{"timestamp":"2024-01-01T00:00:00.1234567890Z"}', "bad_timestamp"),
    (b'{"timestamp":"2024-01-01T00:00:00z"}', "bad_timestamp"),
    (b'{"timestamp":"2024-01-01T00:00:00+0100"}', "bad_timestamp"),
    (b'{"timestamp":"2024-01-01T00:00:00Z","timestamp":"x"}', "bad_timestamp"),
]


def test_decode_and_reject_partition_the_input(spark):
    rows = [(i, "s", None, "sensors/a", p) for i, (p, _) in enumerate(DECODES + REJECTS)]
    df = spark.createDataFrame(rows, MQTT_MESSAGES).withColumn("arrival_ts", F.current_timestamp())
    decoded = M.decode_messages(df)
    rejected = M.reject_messages(df)
    ok_ids = {r.msg_id for r in decoded.select("msg_id").collect()}
    bad = {r.msg_id: r.reason for r in rejected.select("msg_id", "reason").collect()}
    assert ok_ids == set(range(len(DECODES)))
    assert bad == {len(DECODES) + i: reason for i, (_, reason) in enumerate(REJECTS)}
    ts = {r.msg_id: r.ts for r in decoded.select("msg_id", "ts").collect()}
    assert ts[2] is None and ts[8] is not None


def test_frames_leave_out_zero_fields(spark):
    from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

    schema = StructType([StructField("frame_id", LongType()), StructField("gateway", StringType()),
                         StructField("offered_ts", StringType()), StructField("sensor", StringType()),
                         StructField("value", DoubleType()), StructField("ts_seconds", LongType()),
                         StructField("ts_nanos", IntegerType())])
    rows = [(1, "g", None, "s1", 0.0, Z, 0), (2, "g", None, "a", 0.0, 0, 0), (3, "g", None, "", 1.0, 0, 500000000),
            (4, "g", None, "x", float("inf"), 1, 1), (5, "g", None, "y", 2.0, None, None)]
    frames = {r.frame_id: r.frame for r in M.render_frames(spark.createDataFrame(rows, schema)).collect()}
    assert json.loads(frames[1]) == {"sensor": "s1", "timestamp": {"seconds": Z}}
    assert json.loads(frames[2]) == {"sensor": "a", "timestamp": {}}
    assert json.loads(frames[3]) == {"value": 1, "timestamp": {"nanos": 500000000}}
    assert frames[4] == ""
    assert json.loads(frames[5]) == {"sensor": "y", "value": 2}
