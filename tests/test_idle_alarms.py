"""Idle alarms on a made-up control log: raised by the clock alone, taken back by late heartbeats."""

import datetime as dt
import time

from relaykit.schemas import WS_CONTROL
from relaykit.streaming.idle import watch_idle


def wait_for(condition, seconds=90):
    end = time.monotonic() + seconds
    while not condition() and time.monotonic() < end:
        time.sleep(0.5)
    return condition()


def test_alarms_need_no_new_rows(spark, tmp_path):
    folder, seen = str(tmp_path / "control"), []
    now = dt.datetime.now().replace(microsecond=0)
    at = lambda seconds: now + dt.timedelta(seconds=seconds)
    write = lambda rows: spark.createDataFrame(rows, WS_CONTROL).coalesce(1).write.mode("append").parquet(folder)
    # 1 stays silent from now on, 2 disconnects, 3 has been silent for long, 4 goes on for an hour.
    write([(1, 1, "register", at(0), "g"), (2, 2, "register", at(0), "g"), (3, 2, "unregister", at(1), "g"),
           (4, 3, "register", at(-500), "g"), (5, 3, "ping", at(0), "g"), (6, 4, "pong", at(3600), "g"), (7, 4, "register", at(0), "g")])
    query = watch_idle(spark.readStream.schema(WS_CONTROL).parquet(folder),
                       lambda batch, _: seen.extend((r["subscriber_id"], r["expire_ts"], r["raised"], dt.datetime.now()) for r in batch.collect()),
                       str(tmp_path / "checkpoint"), "20 seconds", "1 second")
    try:
        assert wait_for(lambda: len(seen) >= 2), query.exception()
        assert sorted(r[:3] for r in seen) == [(1, at(20), True), (3, at(-480), True)]
        assert all(raised_at >= expire for _, expire, _, raised_at in seen)
        # A late row shows that 3 was alive; it is silent since then all the same.
        write([(8, 3, "pong", at(-490), "g")])
        assert wait_for(lambda: len(seen) >= 4), query.exception()
        assert [r[:3] for r in seen[2:]] == [(3, at(-480), False), (3, at(-470), True)]
    finally:
        query.stop()
