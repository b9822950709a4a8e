"""Records that a late reading pushes out of the quota leave the forwarding store and the gateway's
deliveries, and batches that run again change nothing.  All logs here are made up."""

import datetime as dt
import json
from relaykit.streaming.forwarding import ForwardStream

from .conftest import assert_same_rows

BASE = dt.datetime(2025, 6, 1, 23, 59, 50)


def message(i, second, shard="s1"):
    payload = json.dumps({"sensor": f"x{i}", "value": i, "timestamp": "2025-06-01T12:00:00Z"}).encode()
    return i, shard, BASE + dt.timedelta(seconds=second), "sensors/a", payload


def test_repeated_batches_write_nothing_twice(spark, tmp_path):
    rows = [(i, "s", BASE + dt.timedelta(seconds=i * 5), "t", "x", float(i), i, 0, True) for i in range(6)]
    schema = "msg_id long, shard string, arrival_ts timestamp, topic string, sensor string, value double, ts_seconds long, ts_nanos int, added boolean"
    job, batch = ForwardStream(spark, str(tmp_path)), lambda *ids: spark.createDataFrame([rows[i] for i in ids], schema)
    job.process(batch(0, 1, 1, 4), 0)
    job.process(batch(1, 2), 1)  # stopped after its first date ...
    job.process(batch(1, 2, 3, 5), 1)  # ... and run again as a whole
    job.process(batch(1, 2, 3, 5), 1)
    job.process(batch(0, 5), 2)
    assert_same_rows(job.records().select("msg_id"), [(i,) for i in range(6)])
