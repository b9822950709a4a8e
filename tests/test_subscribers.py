"""Subscriber sessions, idle expiry, fan-out, outbox cuts and the connected gauge
against brute-force simulations on small logs built here."""

import datetime as dt
import random

import pytest

from relaykit.operators import subscribers as S
from relaykit.schemas import OUTBOX_READS, WS_CONTROL

EPOCH = dt.datetime(1970, 1, 1)
BASE = dt.datetime(2025, 6, 1)
MIN = 60_000_000


def us(t):
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def at(micros):
    return EPOCH + dt.timedelta(microseconds=micros)


def control_log(seed=11, n=300):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        sub = rnd.choice([1, 2, 3, 4])
        action = rnd.choice(["register", "register", "unregister", "pong", "pong", "pong", "ping"])
        t = us(BASE) + rnd.randrange(0, 120) * 20_000_000  # equal times happen
        rows.append((10_000 + rnd.randrange(0, 10**6) * 100 + i, sub, action, at(t), f"g{sub % 2}"))
    rows += rows[:6]  # logged copies
    return rows


def brute_sessions(rows):
    uniq = {r[0]: r for r in rows}.values()
    out = []
    for sub in {r[1] for r in uniq}:
        ev = sorted((r for r in uniq if r[1] == sub), key=lambda r: (r[3], r[0]))
        open_ = None
        for r in ev:
            if r[2] == "register" and open_ is None:
                open_ = r
            elif r[2] == "unregister" and open_ is not None:
                out.append((sub, open_[4], open_[3], r[3]))
                open_ = None
        if open_ is not None:
            out.append((sub, open_[4], open_[3], None))
    return out


def test_sessions_match_simulation(spark):
    rows = control_log()
    got = {tuple(r) for r in S.subscriber_sessions(spark.createDataFrame(rows, WS_CONTROL)).collect()}
    assert got == set(brute_sessions(rows))


def test_idle_expiry_matches_simulation(spark):
    rows = control_log(seed=5)
    control = spark.createDataFrame(rows, WS_CONTROL)
    timeout = 2 * MIN
    sessions = brute_sessions(rows)
    horizon = max(us(r[3]) for r in rows)
    got = {(r.subscriber_id, us(r.start_ts), us(r.expire_ts), r.heartbeats)
           for r in S.idle_expiry(control, S.subscriber_sessions(control), timeout).collect()}
    pongs = {(r[1], us(r[3])) for r in rows if r[2] == "pong"}
    want = set()
    for sub, _, start, end in sessions:
        s, e = us(start), (horizon if end is None else us(end))
        beats = [s] + sorted({t for (p, t) in pongs if p == sub and s < t < e})
        for i, h in enumerate(beats):
            nxt = beats[i + 1] if i + 1 < len(beats) else e
            if h + timeout < nxt:
                want.add((sub, s, h + timeout, i + 1))
                break
    assert got == want


def test_gap_equal_to_timeout_does_not_expire(spark):
    rows = [(1, 7, "register", at(0), "g"), (2, 7, "pong", at(MIN), "g"), (3, 7, "unregister", at(2 * MIN), "g")]
    control = spark.createDataFrame(rows, WS_CONTROL)
    assert S.idle_expiry(control, S.subscriber_sessions(control), MIN).count() == 0
    assert S.idle_expiry(control, S.subscriber_sessions(control), MIN - 1).count() == 1


def test_fan_out_matches_brute_force(spark):
    rnd = random.Random(2)
    sessions = [(1, "g0", at(0), at(90 * MIN)), (2, "g0", at(30 * MIN), None), (1, "g0", at(90 * MIN), at(200 * MIN)),
                (3, "g1", at(10 * MIN), at(10 * MIN)), (4, "g1", at(59 * MIN), None)]
    frames = [(i, rnd.choice(["g0", "g1"]), at(rnd.randrange(0, 240) * MIN // 2), f"f{i}") for i in range(300)]
    frames.append((999, "g0", at(90 * MIN), "edge"))
    sdf = spark.createDataFrame(sessions, "subscriber_id bigint, gateway string, start_ts timestamp, end_ts timestamp")
    fdf = spark.createDataFrame(frames, "frame_id bigint, gateway string, offered_ts timestamp, frame string")
    got = {(r.subscriber_id, us(r.start_ts), r.frame_id) for r in S.fan_out(fdf, sdf).collect()}
    want = {(s[0], us(s[2]), f[0]) for s in sessions for f in frames
            if s[1] == f[1] and s[2] <= f[2] and (s[3] is None or f[2] < s[3])}
    assert got == want


def simulate_cut(offers, reads, buffer):
    """Event-by-event outbox simulation of one session."""
    events = [(t, 1, fid) for fid, t in offers]  # a frame read as it is offered never waits
    first = {}
    for fid, t in reads:
        first[fid] = min(t, first.get(fid, t))
    offered = dict(offers)
    events += [(t, 0, fid) for fid, t in first.items() if fid in offered and t > offered[fid]]
    events.sort()
    waiting = 0
    for i, (t, kind, fid) in enumerate(events):
        if kind == 0:
            waiting -= 1
        else:
            if waiting >= buffer:
                later = sum(1 for (tt, k, ff) in events[i:] if k == 1)
                return t, fid, later
            waiting += first.get(fid) != t
    return None


@pytest.mark.parametrize("spread", [1, 12])
def test_outbox_cuts_match_simulation(spark, spread):
    # spread 12 stretches each session over about ten minutes of offers and reads.
    rnd = random.Random(9)
    offers_rows, read_rows, want = [], [], set()
    for sub in range(1, 6):
        start = at(sub * MIN)
        offers = [(sub * 1000 + k, us(start) + rnd.randrange(0, 50) * 1_000_000 * spread) for k in range(40)]
        reads = []
        for fid, t in offers:
            if rnd.random() < 0.6:
                reads.append((fid, t + rnd.choice([0, 1_000_000, 5_000_000, 20_000_000]) * spread))
            if rnd.random() < 0.1:
                reads.append((fid, t - 1))  # a read logged before its offer is ignored
        for fid, t in offers:
            offers_rows.append((sub, start, fid, at(t)))
        for j, (fid, t) in enumerate(reads):
            read_rows.append((sub * 10**6 + j, sub, fid, at(t)))
        cut = simulate_cut(offers, reads, buffer=4)
        if cut:
            want.add((sub, us(start), cut[0], cut[1], cut[2]))
    read_rows += read_rows[:3]
    odf = spark.createDataFrame(offers_rows, "subscriber_id bigint, start_ts timestamp, frame_id bigint, offered_ts timestamp")
    rdf = spark.createDataFrame(read_rows, OUTBOX_READS)
    got = {(r.subscriber_id, us(r.start_ts), us(r.cut_ts), r.cut_frame_id, r.lost)
           for r in S.outbox_cuts(odf, rdf, 4).collect()}
    assert want and got == want


def test_connected_gauge_matches_brute_force(spark):
    rows = control_log(seed=21, n=120) + [(1, 9, "ping", at(us(BASE) + 7), "g9")]
    control = spark.createDataFrame(rows, WS_CONTROL)
    got = {(r.gateway, us(r.tick_ts), r.connected)
           for r in S.connected_gauge(control, S.subscriber_sessions(control)).collect()}
    sessions = brute_sessions(rows)
    want = set()
    for gw in {r[4] for r in rows}:
        lo = min(us(r[3]) for r in rows if r[4] == gw)
        hi = max(us(r[3]) for r in rows if r[4] == gw)
        t = -(-lo // MIN) * MIN
        while t <= hi:
            n = sum(1 for s in sessions if s[1] == gw and us(s[2]) <= t and (s[3] is None or t < us(s[3])))
            want.add((gw, t, n))
            t += MIN
    assert got == want
