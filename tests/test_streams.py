"""Streaming jobs on small logs built here, split into several files whose rows
are not in time order.  Each job runs over part of the files, stops, and is
restarted from its checkpoint over the rest (and once more with nothing new);
its tables must then equal the batch rules over all rows."""

import datetime as dt
import json
import random
from relaykit.plans import ingest
from relaykit.schemas import INGEST_SHARDS, MQTT_MESSAGES
from relaykit.streaming.jobs import (
                                      run_ingest_stream)

from .conftest import assert_same_rows

BASE = dt.datetime(2025, 6, 1, 23, 30)
SHARDS = [("s1", "g1", 3, 4, BASE), ("s2", "g2", 2, 4, BASE)]


def write_files(spark, rows, schema, folder, parts):
    """Write ``rows`` as ``parts`` parquet files in ``folder`` (appending)."""
    for i in range(parts):
        chunk = rows[i::parts]
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(folder)


def shuffled(rows, seed):
    rows = list(rows)
    random.Random(seed).shuffle(rows)
    return rows


def message_log(n=160, seed=5):
    """Made-up messages over two UTC days: valid readings, broken payloads,
    other topics, equal arrival times and logged copies."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # Three bursts, one across midnight, so that the quota drops readings.
        t = BASE + dt.timedelta(seconds=rnd.choice([0, 1795, 3590]) + rnd.randrange(0, 10))
        kind = rnd.random()
        if kind < 0.75:
            payload = json.dumps({"sensor": f"sensor-{rnd.randrange(4)}", "value": rnd.randrange(100) / 4,
                                  "timestamp": "2025-06-01T12:00:00Z"}).encode()
        elif kind < 0.9:
            payload = b"{not json"
        else:
            payload = b'{"sensor": 5}'
        topic = "sensors/temperature" if rnd.random() < 0.9 else "alerts/x"
        rows.append((1000 + i, rnd.choice(["s1", "s2"]), t, topic, payload))
    return rows + rows[:8]


def test_relay_stream_restarts_and_matches_batch(spark, tmp_path):
    root = str(tmp_path / "logs")
    spark.createDataFrame(SHARDS, INGEST_SHARDS).write.parquet(f"{root}/ingest_shards.parquet")
    rows = shuffled(message_log(), 1)
    half = len(rows) // 2
    base = str(tmp_path / "state")
    folder = f"{root}/mqtt_messages.parquet"
    write_files(spark, rows[:half], MQTT_MESSAGES, folder, 2)
    run_ingest_stream(spark, root, base)
    write_files(spark, rows[half:], MQTT_MESSAGES, folder, 2)
    run_ingest_stream(spark, root, base)
    job = run_ingest_stream(spark, root, base)  # nothing new: no change
    cols = ingest.FORWARDED_COLUMNS
    assert_same_rows(job.forwarded(), ingest.forwarded(spark, root), cols)
    assert_same_rows(job.quarantine(), ingest.reject_messages(spark, root))
    assert_same_rows(job.counters(), ingest.ingest_counters(spark, root))
    assert job.counters().where("dropped > 0").count() > 0


FRAME_SCHEMA = "frame_id bigint, gateway string, offered_ts timestamp, frame string"


OFFER_SCHEMA = "subscriber_id bigint, start_ts timestamp, frame_id bigint, offered_ts timestamp"
