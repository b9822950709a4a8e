"""What the live relay lost, connect snapshots, delivery gaps and queue planning against
simulations that follow small made-up logs event by event."""

import datetime as dt
import random

import pytest
from relaykit.operators import subscribers as S
from relaykit.operators.capacity import queue_capacity
from relaykit.operators.gaps import delivery_gaps
from relaykit.operators.live_relay import hub_outcomes, merged_stalls, message_traces, queue_outcomes
from relaykit.operators.snapshots import connect_snapshots
from relaykit.schemas import HUB_STALLS, INGEST_QUEUE_LOG

from .conftest import assert_same_rows

BASE = dt.datetime(2025, 6, 1, 22, 58)
FRAMES = "frame_id long, gateway string, offered_ts timestamp, outcome string"


def at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def stall_log(rnd, last):
    rows = [(i, rnd.choice("ab"), at(start := rnd.randrange(last)), at(start + rnd.randrange(-20, 900))) for i in range(14)]
    return rows + rows[:4] + [(90, "a", at(last), at(last + 60)), (91, "a", at(last + 60), at(last + 90))]


def plain_stalls(rows):
    """Seconds in which each gateway stalls, put together from the single reports."""
    out = {}
    for _, gateway, start, end in set(rows):
        if end > start:
            out.setdefault(gateway, []).append((start, end))
    merged = []
    for gateway, spells in out.items():
        for start, end in sorted(spells):
            if merged and merged[-1][0] == gateway and start <= merged[-1][2]:
                merged[-1] = (gateway, merged[-1][1], max(end, merged[-1][2]))
            else:
                merged.append((gateway, start, end))
    return merged


def plain_hub(frames, stalls, capacity):
    waiting, out = {}, {}
    for frame, gateway, t, outcome in sorted((f for f in frames if f[3] is None), key=lambda f: (f[2], f[0])):
        stall = next((s for s in stalls if s[0] == gateway and s[1] <= t < s[2]), None)
        held = waiting.setdefault(stall, [])
        if stall is None:
            out[frame] = ("broadcast", t)
        elif len(held) < capacity:
            held.append(frame)
            out[frame] = ("broadcast", stall[2])
        else:
            out[frame] = ("hub_dropped", None)
    return out | {f[0]: (f[3], None) for f in frames if f[3]}


@pytest.mark.parametrize("capacity", [1, 20, 1000])
def test_hub_drops_match_simulation(spark, capacity):
    rnd = random.Random(capacity)
    stalls = stall_log(rnd, 7200)
    frames = [(i, rnd.choice("aab"), at(rnd.randrange(7400)), None) for i in range(700)]
    frames += [(1000, "a", None, "queued"), (1001, "b", None, "queue_dropped"), (1002, "c", at(5), None)]
    merged = plain_stalls(stalls)
    table = spark.createDataFrame(stalls, HUB_STALLS)
    assert_same_rows(merged_stalls(table), merged, ["gateway", "stalled_ts", "resumed_ts"])
    got = hub_outcomes(spark.createDataFrame(frames, FRAMES), table, capacity)
    wanted = plain_hub(frames, merged, capacity)
    assert_same_rows(got, [(f[0], f[1], f[2], wanted[f[0]][1], wanted[f[0]][0]) for f in frames],
                     ["frame_id", "gateway", "offered_ts", "broadcast_ts", "outcome"])


def test_readings_leave_the_ingest_queue(spark):
    readings = spark.createDataFrame([(1, "s"), (2, "s"), (3, "s"), (4, "other")], "msg_id long, shard string")
    log = [(1, "s", at(0), at(1)), (1, "s", at(0), at(1)), (2, "s", at(0), None), (9, "s", at(0), at(2))]
    shards = spark.createDataFrame([("s", "g")], "shard string, gateway string")
    got = queue_outcomes(readings, spark.createDataFrame(log, INGEST_QUEUE_LOG), shards)
    assert_same_rows(got, [(1, "g", at(1), None), (2, "g", None, "queued"), (3, "g", None, "queue_dropped"), (4, None, None, "queue_dropped")])


def test_traces_tell_whom_a_frame_reached(spark):
    arrived = [(i, "g", at(0), i == 9) for i in range(1, 10)]
    replayed = [(1, "g", at(1), at(10), "broadcast"), (2, "g", at(1), at(11), "broadcast"), (3, "g", at(1), at(12), "broadcast"),
                (4, "g", at(30), at(30), "broadcast"), (5, "g", at(1), None, "hub_dropped"), (6, "g", None, None, "queued"), (7, "g", None, None, "queue_dropped"),
                (8, "g", at(20), at(20), "broadcast")]
    sessions = [(1, "g", at(10), at(20)), (2, "g", at(5), at(30)), (3, "h", at(0), None)]
    reads = [(1, 1, at(13)), (2, 1, at(12)), (3, 1, at(1)), (1, 2, at(40)), (1, 8, at(50))]
    got = message_traces(
        spark.createDataFrame(arrived, "frame_id long, gateway string, arrived_ts timestamp, rejected boolean"),
        spark.createDataFrame(replayed, "frame_id long, gateway string, offered_ts timestamp, broadcast_ts timestamp, outcome string"),
        spark.createDataFrame(sessions, "subscriber_id long, gateway string, start_ts timestamp, end_ts timestamp"),
        spark.createDataFrame(reads, "subscriber_id long, msg_id long, taken_ts timestamp"))
    found = {r["frame_id"]: (r["connected"], r["reached"], r["first_written_ts"], r["last_written_ts"], r["fate"]) for r in got.collect()}
    assert found == {1: (2, 2, at(12), at(13), "delivered"), 2: (2, 1, at(40), at(40), "partial"), 3: (2, 0, None, None, "undelivered"),
                     4: (0, 0, None, None, "unheard"), 5: (0, 0, None, None, "hub_dropped"), 6: (0, 0, None, None, "queued"),
                     7: (0, 0, None, None, "queue_dropped"), 8: (1, 0, None, None, "undelivered"), 9: (0, 0, None, None, "rejected")}


def test_snapshots_hold_the_last_frame_of_each_sensor(spark):
    rnd = random.Random(2)
    day = 86_400
    frames = [(i, rnd.choice("ab"), at(rnd.choice([0, 0, 5 * day]) + rnd.randrange(0, 9000, 60)), f"s{min(rnd.randrange(9), rnd.randrange(9))}", f"f{i}") for i in range(300)]
    sessions = [(i, rnd.choice("abc"), at(rnd.choice([0, 2 * day, 5 * day]) + rnd.randrange(0, 9000, 60)), None) for i in range(40)]
    sessions += [(100, *sessions[0][1:]), (101, "a", at(-5), None)]
    wanted = []
    for subscriber, gateway, start, _ in sessions:
        last = {}
        for frame, where, t, sensor, text in sorted(frames, key=lambda f: (f[2], f[0])):
            if where == gateway and t < start:
                last[sensor] = (frame, t, text)
        wanted += [(subscriber, start, sensor, *x) for sensor, x in last.items()]
    got = connect_snapshots(
        spark.createDataFrame(frames, "frame_id long, gateway string, offered_ts timestamp, sensor string, frame string"),
        spark.createDataFrame(sessions, "subscriber_id long, gateway string, start_ts timestamp, end_ts timestamp"))
    assert len(wanted) > 100
    assert_same_rows(got, wanted, ["subscriber_id", "start_ts", "sensor", "frame_id", "offered_ts", "frame"])


def plain_gaps(offers, end, reads, threshold):
    """``offers``: (frame, time) of one session before its cut; ``end``: when it ends, or None."""
    events = []
    for frame, t in offers:
        read = reads.get(frame)
        if read is not None and read >= t:
            events.append((read, 0, frame))
        if read != t:
            events.append((t, 1, frame))
    out, begun, last, n = [], None, None, 0

    def close(until):
        if begun is not None and until - begun > threshold:
            out.append((begun, until, n))

    for t, offer, _ in sorted(events):
        if offer:
            begun, last, n = (t if begun is None else begun), t, n + 1
        else:
            close(t if end is None else min(t, end))
            begun, last, n = None, None, 0
    close(last if end is None else end) if begun is not None else None
    return out


def test_delivery_gaps_match_simulation(spark):
    rnd = random.Random(7)
    sessions, offers, reads, cuts, wanted = [], [], [], [], []
    for subscriber in range(12):
        start, open_end = at(subscriber), subscriber % 3 == 0
        own = sorted((rnd.randrange(20, 1200, 10), rnd.randrange(10**6)) for _ in range(60))
        taken = {frame: t + rnd.choice([-20, 0, 10, 40, 200]) for t, frame in own if rnd.random() < 0.3}
        end = None if open_end else 1210
        sessions.append((subscriber, "g", start, None if end is None else at(end)))
        offers += [(subscriber, start, frame, at(t)) for t, frame in own]
        reads += [(subscriber, frame, at(t)) for frame, t in taken.items()]
        if subscriber % 4 == 1:
            cut_t, cut_frame = own[40]
            cuts.append((subscriber, start, at(cut_t), cut_frame, 20))
            own, end = own[:40], cut_t
        wanted += [(subscriber, start, at(a), at(b), (b - a) * 10**6, n) for a, b, n in plain_gaps([(f, t) for t, f in own], end, taken, 60)]
    session = "subscriber_id long, start_ts timestamp"
    got = delivery_gaps(
        spark.createDataFrame(offers, f"{session}, frame_id long, offered_ts timestamp"),
        spark.createDataFrame(cuts, f"{session}, cut_ts timestamp, cut_frame_id long, lost long"),
        spark.createDataFrame(reads, "subscriber_id long, msg_id long, taken_ts timestamp"),
        spark.createDataFrame(sessions, "subscriber_id long, gateway string, start_ts timestamp, end_ts timestamp"))
    assert len(wanted) > 20
    assert_same_rows(got, wanted, ["subscriber_id", "start_ts", "gap_from", "gap_to", "gap_us", "offered"])


def plain_queue(times, size, workers, forward):
    """Moves the clock from event to event: workers that get free, then arrivals."""
    busy, waiting, dropped, peak, longest = [], [], 0, 0, 0
    for t in sorted(times):
        while busy and min(busy) <= t:
            now = min(busy)
            busy.remove(now)
            if waiting:
                longest = max(longest, now - waiting.pop(0))
                busy.append(now + forward)
        if len(busy) < workers:
            busy.append(t + forward)
        elif len(waiting) < size:
            waiting.append(t)
        else:
            dropped += 1
        peak = max(peak, len(waiting))
    for t in waiting:  # the log is over, but those that wait still get their turn
        now = min(busy)
        busy.remove(now)
        busy.append(now + forward)
        longest = max(longest, now - t)
    return len(times), dropped, peak, longest


def test_queue_plans_match_simulation(spark):
    rnd = random.Random(3)
    hour = 3_600_000_000
    logs = {"quiet": [i * 50_000 for i in range(40)],
            "storm": [hour - 300_000 + rnd.randrange(0, 600_000, 1000) for _ in range(400)] + [3 * hour],
            "waves": [w * hour // 7 + rnd.randrange(0, 150_000, 5000) for w in range(20) for _ in range(rnd.randrange(1, 60))],
            "one": [5]}
    rows = [(shard, BASE.replace(minute=0) + dt.timedelta(microseconds=t), i) for shard, times in logs.items() for i, t in enumerate(times)]
    rnd.shuffle(rows)
    sizes, workers = (0, 3, 50), (2, 3)
    got = queue_capacity(spark.createDataFrame(rows, "shard string, arrival_ts timestamp, msg_id long").repartition(3), sizes, workers, "10 milliseconds")
    wanted = [(shard, s, w, *plain_queue(times, s, w, 10_000)) for shard, times in logs.items() for s in sizes for w in workers]
    assert any(w[4] for w in wanted)
    assert_same_rows(got, wanted, ["shard", "queue_size", "workers", "readings", "dropped", "peak_waiting", "longest_wait_us"])


def test_sessions_number_frames_across_minutes(spark):
    rnd = random.Random(1)
    offers = [(1, at(0), i, at(rnd.randrange(900)), "x") for i in range(150)]
    table = spark.createDataFrame(offers, "subscriber_id long, start_ts timestamp, frame_id long, offered_ts timestamp, frame string")
    none = spark.createDataFrame([], "subscriber_id long, start_ts timestamp, cut_ts timestamp, cut_frame_id long, lost long")
    got = {r["frame_id"]: r["seq"] for r in S.kept_deliveries(table, none).collect()}
    assert got == {o[2]: i + 1 for i, o in enumerate(sorted(offers, key=lambda o: (o[3], o[2])))}
