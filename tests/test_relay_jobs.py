"""Every gateway and monitoring job on one tiny made-up log, against rows worked out by hand."""

import datetime as dt
import json

import pytest

from relaykit.plans import gateway, ingest, monitoring, storage
from relaykit.schemas import TABLES

from .conftest import assert_same_rows

BASE = dt.datetime(2025, 6, 1, 12)  # a full minute, so windows and ticks begin here too
NOON = 1748779200  # BASE in seconds
ZERO = -62135596800  # the time of a reading that names none


def at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """One shard with a queue of two.  Reading 3 is the third of its window, 4 is broken, 5 is empty.
    Subscriber 7 leaves after 40 s, and 8 never sends a heartbeat."""
    folder = tmp_path_factory.mktemp("logs")
    reading = lambda sensor, value: json.dumps({"Sensor": sensor, "value": value, "timestamp": "2025-06-01T14:00:00+02:00"}).encode()
    logs = {
        "mqtt_messages": [(1, "s1", at(0), "sensors/a", reading("a", 1)), (2, "s1", at(1), "sensors/b", reading("b", 2.5)), (3, "s1", at(2), "sensors/a", reading("a", 3)),
                          (4, "s1", at(10), "sensors/a", b"{"), (5, "s1", at(11), "sensors/a", b"{}"), (5, "s1", at(11), "sensors/a", b"{}"), (6, "s1", at(12), "alerts/a", b"{}")],
        "ingest_shards": [("s1", "g1", 2, 4, at(-60))],
        "ingest_queue_log": [(1, "s1", at(0), at(7)), (5, "s1", at(11), None)],
        "grpc_records": [(90, "g1", "p", at(12), "c", 0.0, None)],
        "ws_control": [(1, 7, "register", at(0), "g1"), (2, 7, "pong", at(30), "g1"), (3, 7, "unregister", at(40), "g1"), (4, 8, "register", at(11), "g1"), (5, 9, "ping", at(100), "g1")],
        "outbox_reads": [(1, 7, 1, at(3)), (2, 7, 2, at(4)), (3, 8, 2, at(20))],
    }
    for name, rows in logs.items():
        spark.createDataFrame(rows, TABLES[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


FRAME = {1: {"sensor": "a", "value": 1.0, "timestamp": {"seconds": NOON}}, 2: {"sensor": "b", "value": 2.5, "timestamp": {"seconds": NOON}},
         3: {"sensor": "a", "value": 3.0, "timestamp": {"seconds": NOON}}, 5: {"timestamp": {"seconds": ZERO}}, 90: {"sensor": "c"}}
DELIVERED = [(7, at(0), 1, at(0), 1), (7, at(0), 2, at(1), 2), (7, at(0), 5, at(11), 3), (7, at(0), 90, at(12), 4), (8, at(11), 5, at(11), 1), (8, at(11), 90, at(12), 2)]

EXPECTED = {
    ingest.to_wire_records: [(1, "s1", at(0), "a", 1.0, (NOON, 0)), (2, "s1", at(1), "b", 2.5, (NOON, 0)), (3, "s1", at(2), "a", 3.0, (NOON, 0)), (5, "s1", at(11), "", 0.0, (ZERO, 0))],
    ingest.status_line: [("s1", at(5), 1, 2, 50.0, 2, 1), ("s1", at(10), 0, 2, 0.0, 2, 1), ("s1", at(15), 1, 2, 50.0, 3, 1)],
    gateway.merge_sources: [(1, "mqtt", "g1", at(0), "a", 1.0, NOON, 0), (2, "mqtt", "g1", at(1), "b", 2.5, NOON, 0), (5, "mqtt", "g1", at(11), "", 0.0, ZERO, 0), (90, "grpc", "g1", at(12), "c", 0.0, None, None)],
    gateway.hub_admission: [(1, "g1", at(0), 1, True), (2, "g1", at(0), 2, True), (5, "g1", at(10), 1, True), (90, "g1", at(10), 2, True)],
    gateway.effective_sessions: [(7, "g1", at(0), at(40), "unregister"), (8, "g1", at(11), at(71), "idle")],
    gateway.delivery_summary: [(7, at(0), "unregister", 4, 4, 0, 2), (8, at(11), "idle", 2, 2, 0, 0)],
    gateway.hub_counters: [("g1", 4, 0, 6, 2, 0, 1)],
    monitoring.live_queue_drops: [("s1", at(0), 4, 2, 1, 1)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_gives_expected_rows(spark, root, job):
    got = [tuple(tuple(x) if isinstance(x, tuple) else x for x in row) for row in job(spark, root).collect()]
    assert_same_rows(got, EXPECTED[job])


def test_hub_quota_drops_the_latest(spark, root):
    assert [r["frame_id"] for r in gateway.hub_admission(spark, root, capacity=1).where("not admitted").orderBy("frame_id").collect()] == [2, 90]


def test_frames_reach_their_subscribers(spark, root):
    got = gateway.gateway_batch(spark, root).collect()
    assert sorted((r["subscriber_id"], r["start_ts"], r["frame_id"], r["offered_ts"], r["seq"]) for r in got) == DELIVERED
    assert all(json.loads(r["frame"]) == FRAME[r["frame_id"]] for r in got)
    written = gateway.deliver_frames(spark, root).collect()
    assert sorted((r["subscriber_id"], r["seq"], json.loads(r["frame"]).get("sensor", "")) for r in written) == [
        (s, seq, FRAME[i].get("sensor", "")) for s, _, i, _, seq in DELIVERED]
    assert {r["msg_id"]: json.loads(r["frame"]) for r in ingest.client_frames(spark, root).collect()} == {i: f for i, f in FRAME.items() if i != 90}


def test_audit_names_both_kinds_of_faults(spark, root):
    got = {tuple(v for v in r if not isinstance(v, dt.datetime)) for r in gateway.delivery_audit(spark, root).collect()}
    assert {(s, f) for s, f, *_ in got} == {(7, 5), (7, 90), (8, 5), (8, 90), (8, 2)}
    assert len({kind for _, _, kind, *_ in got}) == 2


def test_payloads_are_canonical(spark, root):
    payload = lambda sensor, value, time: {"sensor": sensor, "value": value, "timestamp": time}
    noon = "2025-06-01T12:00:00Z"
    got = {r["msg_id"]: json.loads(r["payload"]) for r in ingest.canonicalize_messages(spark, root).collect()}
    assert got == {1: payload("a", 1, noon), 2: payload("b", 2.5, noon), 3: payload("a", 3, noon), 5: payload("", 0, "0001-01-01T00:00:00Z")}
    row = storage.publish_readings(spark, root).first()
    assert (row["record_id"], row["topic"], json.loads(row["payload"])) == (90, "sensors/temperature", payload("c", 0, "1970-01-01T00:00:00Z"))


def test_sketches_are_exact_on_few_rows(spark, root):
    latency = monitoring.delivery_latency_quantiles_approx(spark, root).first()
    assert (latency["frames"], latency["p50_us"], latency["p99_us"]) == (3, 3_000_000, 19_000_000)
    counts = {tuple(v for v in r if isinstance(v, (str, int))) for r in monitoring.distinct_sensors_approx(spark, root).collect()}
    assert counts == {("sensors/a", 3, 2), ("sensors/b", 1, 1)}
    values = {r["sensor"]: r for r in monitoring.sensor_value_quantiles_approx(spark, root).collect()}
    assert set(values) >= {"a", "b"} and 2.5 in list(values["b"])
