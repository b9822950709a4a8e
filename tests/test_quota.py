"""The quota kept in streaming state, on made-up logs whose rows come late and in several files."""

import datetime as dt

from relaykit.plans import ingest
from relaykit.schemas import INGEST_SHARDS, MQTT_MESSAGES
from relaykit.streaming.forwarding import run_forward_stream
from relaykit.streaming.quota import quota_changes, rocksdb_state, run_quota_stream

from .conftest import assert_same_rows
from .test_forwarding import message
from .test_streams import SHARDS, message_log, shuffled, write_files


def test_slots_over_many_batches_equal_one_pass(spark, tmp_path):
    root, base = str(tmp_path / "logs"), str(tmp_path / "state")
    shards = spark.createDataFrame(SHARDS[:1], INGEST_SHARDS)  # the other shard has the default queue
    shards.write.parquet(f"{root}/ingest_shards.parquet")
    rows, folder = shuffled(message_log(240, 8), 3), f"{root}/mqtt_messages.parquet"
    for part in (rows[:120], rows[120:], []):
        if part:
            write_files(spark, part, MQTT_MESSAGES, folder, 2)
        stream = spark.readStream.schema(MQTT_MESSAGES).option("maxFilesPerTrigger", 1).parquet(folder)
        with rocksdb_state(spark):
            store = run_forward_stream(spark, quota_changes(stream, shards), base)
    expected = ingest.forwarded(spark, root)
    assert_same_rows(store.records(), expected, ["msg_id", "shard", "arrival_ts", "sensor", "value"])
    assert spark.read.parquet(f"{base}/records").where("not added").count() > 0


def test_the_log_of_changes_resumes(spark, tmp_path):
    shards = spark.createDataFrame([("s1", "g1", 1, 4, dt.datetime(2025, 1, 1))], INGEST_SHARDS)
    folder, base = str(tmp_path / "log"), str(tmp_path / "relay")
    for rows in ([message(2, 2)], [message(1, 1)], None):
        if rows:
            spark.createDataFrame(rows, MQTT_MESSAGES).coalesce(1).write.mode("append").parquet(folder)
        run_quota_stream(spark.readStream.schema(MQTT_MESSAGES).parquet(folder), shards, base)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{base}/changes").select("msg_id", "added").collect())
    assert got == [(1, True), (2, False), (2, True)]
