"""Overload incidents against a plain search through small made-up queue logs."""

import datetime as dt
import random
from collections import Counter

from relaykit.operators.overload import overload_incidents
from relaykit.schemas import INGEST_QUEUE_LOG

from .conftest import assert_same_rows

BASE = dt.datetime(2025, 6, 1, 12)


def test_incidents_match_a_plain_search(spark):
    rnd = random.Random(5)
    at = lambda seconds: BASE + dt.timedelta(seconds=seconds)
    readings = [(i, rnd.choice("st"), at(rnd.randrange(0, 1500, 3)), rnd.choice(["a", "a", "B", "é", ""])) for i in range(300)]
    log = [(i, shard, t + dt.timedelta(seconds=rnd.choice([0, 1])), None if rnd.random() < 0.1 else t + dt.timedelta(seconds=rnd.choice([-1, 1, 3, 9, 130 if i % 40 == 0 else 2])))
           for i, shard, t, _ in readings if rnd.random() < 0.7]
    spans = {}
    for _, shard, start, end in sorted(log, key=lambda r: r[2]):
        if end and end > start:
            own = spans.setdefault(shard, [])
            if own and start <= own[-1][1]:
                own[-1] = (own[-1][0], max(end, own[-1][1]))
            else:
                own.append((start, end))
    queued, wanted = {r[0]: r[2] for r in log}, []
    for shard, own in spans.items():
        for start, end in own:
            there = [(queued.get(i, t), i not in queued, sensor) for i, s, t, sensor in readings if s == shard and start <= queued.get(i, t) <= end]
            drops = [t for t, lost, _ in there if lost]
            if drops:
                counts = Counter(sensor for *_, sensor in there)
                top = min(counts, key=lambda x: (-counts[x], x))
                wanted.append((shard, start, end, min(drops), len(there), len(drops), len(counts), top, counts[top]))
    got = overload_incidents(spark.createDataFrame(readings, "msg_id long, shard string, arrival_ts timestamp, sensor string"),
                             spark.createDataFrame(log + log[:20], INGEST_QUEUE_LOG))
    assert len(wanted) > 10
    assert_same_rows(got, wanted, ["shard", "started_ts", "ended_ts", "first_drop_ts", "readings", "dropped", "sensors", "top_sensor", "top_readings"])
