"""Alarms for connected subscribers whose heartbeats stop, raised by the clock.

Each subscriber has a timer in Spark's streaming state, set to its last heartbeat plus the timeout.  When
it runs out, the alarm is raised even if no log gets another row.  A heartbeat or a disconnect that was logged late
takes its alarm back.  The state is one small row for each subscriber, whatever its history, and
depends only on which rows were read, not on their order.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from ..functions.timeparts import interval_micros
from .quota import rocksdb_state

STATE = "beat_us bigint, gateway string, left_us bigint, alarm_us bigint"
ALARMS = "subscriber_id bigint, gateway string, beat_us bigint, raised boolean"
NEVER = -(2**63)


class IdleProcessor(StatefulProcessor):
    """Last heartbeat, last disconnect and standing alarm (the heartbeat it is about) of one subscriber."""

    def __init__(self, timeout_us: int):
        self.timeout_us = timeout_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.known = handle.getValueState("known", STATE)

    def _alarm(self, key: Any, gateway: str | None, beat: int, raised: bool) -> Row:
        return Row(subscriber_id=key[0], gateway=gateway, beat_us=beat, raised=raised)

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        beat, gateway, left, alarm = self.known.get() or (NEVER, None, NEVER, None)
        for row in rows:
            if row["action"] == "unregister":
                left = max(left, row["us"])
            elif (row["us"], row["gateway"] or "") > (beat, gateway or ""):
                # A heartbeat after the deadline begins a new wait; the alarm for the old one was right.
                if alarm is not None and row["us"] > alarm + self.timeout_us:
                    alarm = None
                beat, gateway = row["us"], row["gateway"]
        if alarm is not None and (beat > alarm or alarm <= left <= alarm + self.timeout_us):
            yield self._alarm(key, gateway, alarm, False)
            alarm = None
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if beat > left and alarm is None:
            # A timer in the past would be refused or lost, so an overdue one runs out at the next trigger.
            due = -(-(beat + self.timeout_us) // 1000)
            self.handle.registerTimer(max(due, timerValues.getCurrentProcessingTimeInMs() + 1))
        self.known.update((beat, gateway, left, alarm))

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        beat, gateway, left, alarm = self.known.get()
        if beat > left and alarm is None:
            self.known.update((beat, gateway, left, beat))
            yield self._alarm(key, gateway, beat, True)

    def close(self) -> None:
        pass


def idle_alarms(control: DataFrame, timeout: str | int = "60 seconds") -> DataFrame:
    """A control stream -> ``subscriber_id``, ``gateway``, ``last_heartbeat``, ``expire_ts`` and ``raised``, which is
    false where an alarm is taken back.  Rows without a time and client pings have no effect."""
    timeout_us = interval_micros(timeout)
    rows = control.where(F.col("action").isin("register", "pong", "unregister") & F.col("ts").isNotNull()).select(
        "subscriber_id", "gateway", "action", F.unix_micros("ts").alias("us"))
    alarms = rows.groupBy("subscriber_id").transformWithState(IdleProcessor(timeout_us), ALARMS, "Append", "ProcessingTime")
    return alarms.select("subscriber_id", "gateway", F.timestamp_micros("beat_us").alias("last_heartbeat"),
                         F.timestamp_micros(F.col("beat_us") + timeout_us).alias("expire_ts"), "raised")


def watch_idle(control: DataFrame, process, checkpoint: str, timeout: str | int = "60 seconds", every: str = "5 seconds") -> StreamingQuery:
    """Start the alarms and hand those of each trigger to ``process(batch, batch_id)`` until the query is stopped."""
    with rocksdb_state(control.sparkSession):
        return idle_alarms(control, timeout).writeStream.outputMode("append").foreachBatch(process).option(
            "checkpointLocation", checkpoint).trigger(processingTime=every).start()
