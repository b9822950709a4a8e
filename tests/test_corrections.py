"""Orders of events that are easy to get wrong: sessions before frames, second batches of a
day, frames read at once, queues that never hold anything."""

import datetime as dt

from relaykit.operators import admission, subscribers
from relaykit.operators.messages import classify_messages
from relaykit.schemas import WS_CONTROL
from relaykit.sources import sinks
from relaykit.streaming.jobs import FanOutStream, frames_and_control

T0 = dt.datetime(2025, 6, 1, 12)


def seconds(n):
    return T0 + dt.timedelta(seconds=n)


def test_subscribers_may_connect_before_the_first_frame(spark, tmp_path):
    control = spark.createDataFrame([(1, 7, "g", "register", T0)], "ctl_id long, subscriber_id long, gateway string, action string, ts timestamp")
    control = control.select(*[f.name for f in WS_CONTROL])
    frames = spark.createDataFrame([(5, "g", seconds(3), "f")], "frame_id long, gateway string, offered_ts timestamp, frame string")
    job = FanOutStream(spark, str(tmp_path))
    job.process(frames_and_control(frames.limit(0), control), 0)
    batch = frames_and_control(frames, control.limit(0))
    job.process(batch, 1)
    assert [r["frame_id"] for r in job.fan_out().collect()] == [5]


def test_batches_of_one_day_add_up(spark, tmp_path):
    rows = spark.createDataFrame([(1, T0.date()), (2, T0.date())], "msg_id long, arrival_date date")
    store = str(tmp_path / "store")
    for batch in (rows.where("msg_id = 1"), rows.where("msg_id = 2"), rows):
        sinks.forward_readings(batch, store)
    assert sorted(r["msg_id"] for r in spark.read.parquet(store).collect()) == [1, 2]


def test_frame_read_at_once_does_not_wait(spark):
    offers = spark.createDataFrame([(7, T0, i, seconds(i)) for i in range(3)], "subscriber_id long, start_ts timestamp, frame_id long, offered_ts timestamp")
    reads = spark.createDataFrame([(1, 7, 0, seconds(0))], "read_id long, subscriber_id long, msg_id long, taken_ts timestamp")
    assert [r["cut_frame_id"] for r in subscribers.outbox_cuts(offers, reads, buffer=1).collect()] == [2]


def test_queue_that_never_holds_anything_has_ticks(spark):
    log = spark.createDataFrame([(1, "s", seconds(1), seconds(1))], "msg_id long, shard string, enqueued_ts timestamp, dequeued_ts timestamp")
    shards = spark.createDataFrame([("s", 10)], "shard string, queue_size int")
    ticks = admission.backlog_gauge(log, shards).collect()
    assert ticks and all(r["used"] == 0 for r in ticks)


def test_payloads_are_decoded_once(spark):
    messages = spark.createDataFrame([(1, "s", T0, "sensors/a", b"{}")], "msg_id long, shard string, arrival_ts timestamp, topic string, payload binary")
    plan = classify_messages(messages).where("reason is null")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
