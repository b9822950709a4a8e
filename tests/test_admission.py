"""Admission quota, ingest counters, status ticks and the queue gauge against
brute-force computations on small logs built here."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from relaykit.operators import admission as A
from relaykit.operators import messages as M
from relaykit.schemas import INGEST_QUEUE_LOG, INGEST_SHARDS, MQTT_MESSAGES

EPOCH = dt.datetime(1970, 1, 1)
BASE = dt.datetime(2025, 6, 1, 0, 0, 0)
STEP = 5_000_000


def us(t):
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def at(micros):
    return EPOCH + dt.timedelta(microseconds=micros)


def make_messages(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        shard = rnd.choice(["s1", "s2", "s3"])
        t = BASE + dt.timedelta(microseconds=rnd.choice([0, 1, 4_999_999, 5_000_000]) + rnd.randrange(0, 90_000_000))
        if i % 17 == 0:
            payload = b"broken{"  # made-up undecodable payload
        else:
            payload = b'{"sensor":"x","value":1}'
        topic = "sensors/t" if i % 23 else "alerts/t"
        rows.append((1000 + i, shard, t, topic, payload))
    rows += rows[:9]  # logged copies
    return rows


@pytest.fixture(scope="module")
def logs(spark):
    rows = make_messages()
    msgs = spark.createDataFrame(rows, MQTT_MESSAGES)
    shards = spark.createDataFrame([("s1", "g1", 2, 1, BASE), ("s2", "g1", 0, 1, BASE)], INGEST_SHARDS)
    return rows, msgs, shards


def brute_fates(rows, caps):
    seen = {}
    for r in rows:
        if r[3] == "sensors" or r[3].startswith("sensors/"):
            seen[r[0]] = r
    groups = {}
    for r in seen.values():
        ok = r[4] != b"broken{"
        groups.setdefault((r[1], us(r[2]) // STEP, ok), []).append(r)
    fates = {}
    for (shard, _, ok), rs in groups.items():
        rs.sort(key=lambda r: (r[2], r[0]))
        for rank, r in enumerate(rs, 1):
            fates[r[0]] = ("rejected" if not ok else "processed" if rank <= caps.get(shard, 1000) else "dropped",
                           r[1], r[2])
    return fates


def test_counters_balance_and_match_brute_force(spark, logs):
    rows, msgs, shards = logs
    fated = A.classify_admission(M.classify_messages(M.matched_messages(msgs)), shards)
    got = {(r.shard, r.matched, r.rejected, r.processed, r.dropped) for r in A.ingest_counters(fated).collect()}
    fates = brute_fates(rows, {"s1": 2, "s2": 0})
    want = set()
    for shard in {f[1] for f in fates.values()}:
        mine = [f[0] for f in fates.values() if f[1] == shard]
        want.add((shard, len(mine), mine.count("rejected"), mine.count("processed"), mine.count("dropped")))
    assert got == want
    for _, m, rj, p, d in got:
        assert m == rj + p + d


def test_admit_readings_capacity_one(spark):
    rows = [(1, "s", BASE, "sensors/a", b"{}"), (2, "s", BASE + dt.timedelta(seconds=1), "sensors/a", b"{}")]
    readings = M.decode_messages(spark.createDataFrame(rows, MQTT_MESSAGES))
    got = {(r.msg_id, r.rank, r.admitted) for r in A.admit_readings(readings, capacity=1).collect()}
    assert got == {(1, 1, True), (2, 2, False)}


def test_status_report_matches_brute_force(spark, logs):
    rows, msgs, shards = logs
    fated = A.classify_admission(M.classify_messages(M.matched_messages(msgs)), shards)
    got = {(r.shard, us(r.tick_ts), r.processed, r.dropped) for r in A.status_report(fated).collect()}
    fates = brute_fates(rows, {"s1": 2, "s2": 0})
    want = set()
    for shard in {f[1] for f in fates.values()}:
        mine = [f for f in fates.values() if f[1] == shard]
        first = min(us(f[2]) for f in mine)
        last = max(us(f[2]) for f in mine)
        t = (first // STEP + 1) * STEP
        while t <= last + STEP:
            p = sum(1 for f in mine if us(f[2]) < t and f[0] == "processed")
            d = sum(1 for f in mine if us(f[2]) < t and f[0] == "dropped")
            want.add((shard, t, p, d))
            t += STEP
    assert got == want


def test_backlog_gauge_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(150):
        shard = rnd.choice(["s1", "s2"])
        enq = us(BASE) + rnd.randrange(0, 60_000_000)
        kind = rnd.random()
        if kind < 0.15:
            deq = None
        elif kind < 0.2:
            deq = enq - rnd.randrange(1, 3_000_000)  # clock step
        else:
            deq = enq + rnd.choice([0, 5_000_000 - enq % STEP, rnd.randrange(0, 20_000_000)])
        rows.append((i, shard, at(enq), None if deq is None else at(deq)))
    rows += rows[:5]
    q = spark.createDataFrame(rows, INGEST_QUEUE_LOG)
    shards = spark.createDataFrame([("s1", "g", 8, 1, BASE), ("s2", "g", 0, 1, BASE)], INGEST_SHARDS)
    got = {(r.shard, us(r.tick_ts), r.used, r.capacity, r.percent) for r in A.backlog_gauge(q, shards).collect()}
    uniq = {r[0]: r for r in rows}.values()
    want = set()
    for shard, cap in (("s1", 8), ("s2", 0)):
        mine = [r for r in uniq if r[1] == shard]
        lo = min(us(r[2]) for r in mine)
        hi = max([us(r[2]) for r in mine] + [us(r[3]) for r in mine if r[3] is not None])
        t = (lo // STEP + 1) * STEP
        while t <= hi + STEP:
            used = sum(1 for r in mine if us(r[2]) < t and (r[3] is None or (r[3] >= r[2] and t <= us(r[3]))))
            pct = None if cap == 0 else int((2000 * used + cap) // (2 * cap)) / 10
            want.add((shard, t, used, cap, pct))
            t += STEP
    assert got == want


def test_percent_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(3, 2000), (1, 16), (1, 3), (0, 5), (5, 0)], "u bigint, c int")
    got = [r.p for r in df.select(A.percent_of(F.col("u"), F.col("c")).alias("p")).collect()]
    assert got == [0.2, 6.3, 33.3, 0.0, None]


def test_expand_ticks_crosses_days(spark):
    lo = us(BASE) - 3 * STEP
    hi = lo + 86_400_000_000 * 2 + 7 * STEP
    df = spark.createDataFrame([("k", lo, hi)], "key string, lo bigint, hi bigint")
    ticks = [us(r.tick_ts) for r in A.expand_ticks(df, "lo", "hi", STEP).collect()]
    assert sorted(ticks) == list(range(lo, hi, STEP))
