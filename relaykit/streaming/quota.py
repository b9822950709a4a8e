"""The relay's quota in Spark's streaming state.

For every shard and window the state holds the readings that have a slot: the earliest ones, as many as
the shard's queue takes.  A trigger emits only what it changed, readings that got a slot and
readings that lost theirs to an earlier one that came late, so its work follows its own rows, not the log's
length.  A row is never too late: the state holds a window for good, at most a queue's length of readings.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..functions.timeparts import floor_ts, interval_micros
from ..operators.admission import DEFAULT_QUEUE_SIZE, shard_capacity
from ..operators.messages import SENSOR_FILTER, decode_messages, filter_topics

SLOT = "msg_id bigint, arrival_us bigint, topic string, sensor string, value double, ts_seconds bigint, ts_nanos int"
SLOT_COLUMNS = [c.split()[0] for c in SLOT.split(", ")]
FIRST = -(2**63)  # a missing time or id comes before all others, as in Spark's own order
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started in here keep their state in RocksDB, which stateful processors need."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(PROVIDER)
        else:
            spark.conf.set(PROVIDER, before)


def _place(slot: tuple) -> tuple[int, int]:
    """Where a reading stands in its window's queue, negated: a heap then has the last one on top."""
    msg_id, arrival = slot[:2]
    return -(FIRST if arrival is None else arrival), -(FIRST if msg_id is None else msg_id)


class QuotaProcessor(StatefulProcessor):
    """Holds the slots of one shard's window."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.slots = handle.getListState("slots", SLOT)

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        before = {slot[0]: tuple(slot) for slot in self.slots.get()}
        held = dict(before)
        queue = [(_place(slot), msg_id) for msg_id, slot in held.items()]
        heapq.heapify(queue)
        for row in rows:
            slot = tuple(row[c] for c in SLOT_COLUMNS)
            if slot[0] in held or row["capacity"] <= 0:
                continue
            entry = (_place(slot), slot[0])
            if len(queue) < row["capacity"]:
                heapq.heappush(queue, entry)
            else:
                last = heapq.heappushpop(queue, entry)
                if last is entry:
                    continue
                del held[last[1]]
            held[slot[0]] = slot
        new = [slot for msg_id, slot in held.items() if msg_id not in before]
        gone = [slot for msg_id, slot in before.items() if msg_id not in held]
        if gone:
            self.slots.put(list(held.values()))
        elif new:
            self.slots.appendList(new)
        for slots, added in ((new, True), (gone, False)):
            for slot in slots:
                yield Row(shard=key[0], **dict(zip(SLOT_COLUMNS, slot)), added=added)

    def close(self) -> None:
        pass


def quota_changes(messages: DataFrame, shards: DataFrame, per: str | int = "5 seconds", pattern: str = SENSOR_FILTER) -> DataFrame:
    """A message stream -> the records to forward, as rows that are ``added`` or, if that is false, taken back.

    Logged copies add nothing.  A record that was taken back never returns.  Start the stream within
    :func:`rocksdb_state`, in append mode.
    """
    readings = decode_messages(filter_topics(messages, pattern)).join(shard_capacity(shards), "shard", "left")
    rows = readings.select("shard", floor_ts(F.col("arrival_ts"), interval_micros(per)).alias("window_start"),
                           F.unix_micros("arrival_ts").alias("arrival_us"), *(c for c in SLOT_COLUMNS if c != "arrival_us"),
                           F.coalesce("_capacity", F.lit(DEFAULT_QUEUE_SIZE)).alias("capacity"))
    changes = rows.groupBy("shard", "window_start").transformWithState(
        QuotaProcessor(), f"shard string, {SLOT}, added boolean", "Append", "None")
    return changes.select("msg_id", "shard", F.timestamp_micros("arrival_us").alias("arrival_ts"), "topic", "sensor", "value",
                          "ts_seconds", "ts_nanos", "added")


def run_quota_stream(messages: DataFrame, shards: DataFrame, base: str, files_per_trigger: int = 10) -> DataFrame:
    """Run (or resume) the quota over all present messages, log its changes under ``base`` and
    return that log as a stream, for several readers."""
    spark, changes = messages.sparkSession, quota_changes(messages, shards)
    with rocksdb_state(spark):
        changes.writeStream.format("parquet").option("checkpointLocation", f"{base}/_checkpoint").trigger(
            availableNow=True).start(f"{base}/changes").awaitTermination()
    return spark.readStream.schema(changes.schema).option("maxFilesPerTrigger", str(files_per_trigger)).parquet(f"{base}/changes")
