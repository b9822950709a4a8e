"""What ingestion shards would have dropped and delayed with other queues and worker counts.

A queue must be followed reading by reading, but only while it is busy.  Whenever all earlier
readings are done before the next one arrives, a shard starts afresh, so its log falls into busy
periods that different tasks can replay.  Most periods hold so few readings that none can wait.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparts import MICROS, floor_div, interval_micros

QUEUE_SIZES, WORKERS = (250, 500, 1000, 2000, 4000), (2, 4, 8)


def busy_periods(readings: DataFrame, workers: int, forward: int, chunk: int = MICROS["hour"]) -> DataFrame:
    """``shard``, ``t`` (arrival in microseconds) and ``period``, the number of the reading that began the busy period.

    A period begins where ``workers`` workers without any limit on waiting are surely done with all earlier
    readings.  More workers or a limited queue are done no later.  Reading ``i`` finds
    them done if, for each earlier reading ``j``, ``t_j + forward * (i - j + workers - 1) / workers <= t_i``; so a
    running maximum of ``workers * t_j + forward * -j`` decides, taken inside hours and then over hours.
    """
    rows = readings.select("shard", F.unix_micros("arrival_ts").alias("t"), "msg_id").withColumn("chunk", floor_div(F.col("t"), chunk))
    inside = Window.partitionBy("shard", "chunk").orderBy("t", "msg_id")
    rows = rows.withColumn("i", F.row_number().over(inside)).withColumn("load", F.col("t") * workers - F.col("i") * forward)
    rows = rows.withColumn("most", F.max("load").over(inside.rowsBetween(Window.unboundedPreceding, -1))).drop("msg_id", "load").checkpoint()

    earlier = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("shard", "chunk").agg(F.count("*").alias("n"), F.max(F.col("t") * workers - F.col("i") * forward).alias("load"))
    chunks = chunks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    chunks = chunks.withColumn("carried", F.max(F.col("load") - F.col("before") * forward).over(earlier)).drop("n", "load")
    numbered = rows.join(chunks, ["shard", "chunk"])
    done = F.greatest(F.col("most") + F.col("i") * forward, F.col("carried") + (F.col("before") + F.col("i")) * forward) + (workers - 1) * forward
    begins = F.when(F.coalesce(done <= F.col("t") * workers, F.lit(True)), F.col("before") + F.col("i"))
    begun = numbered.select("shard", "chunk", "t", "i", begins.alias("begins")).checkpoint()

    last = begun.groupBy("shard", "chunk").agg(F.max("begins").alias("last"))
    carried = last.select("shard", "chunk", F.max("last").over(earlier).alias("carried"))
    own = F.max("begins").over(Window.partitionBy("shard", "chunk").orderBy("i").rowsBetween(Window.unboundedPreceding, 0))
    return begun.withColumn("own", own).join(carried, ["shard", "chunk"]).select("shard", "t", F.coalesce("own", "carried").alias("period"))


class Queue:
    """One shard with a queue of ``size`` and ``workers`` workers, each busy for ``forward`` microseconds a reading."""

    def __init__(self, size: int, workers: int, forward: int):
        self.size, self.workers, self.forward = size, workers, forward
        self.taken: deque[int] = deque(maxlen=workers)  # when the last readings went to a worker
        self.waiting: deque[int] = deque()  # when those that wait will go
        self.dropped = self.peak = self.longest = 0

    def arrive(self, times: list[int]) -> None:
        taken, waiting = self.taken, self.waiting
        for t in times:
            while waiting and waiting[0] <= t:
                waiting.popleft()
            free = taken[0] + self.forward if len(taken) == self.workers else t
            if free <= t:
                free = t
            elif len(waiting) >= self.size:
                self.dropped += 1
                continue
            else:
                waiting.append(free)
                self.peak, self.longest = max(self.peak, len(waiting)), max(self.longest, free - t)
            taken.append(free)


REPLAYED = "shard string, queue_size int, workers int, dropped long, peak_waiting long, longest_wait_us long"


def _replayed(sizes: tuple[int, ...], workers: tuple[int, ...], forward: int):
    """Replays sorted busy periods one after another; only the current one's queues are held."""

    def result(shard: str, queues: list[Queue]) -> pa.RecordBatch:
        rows = [(shard, q.size, q.workers, q.dropped, q.peak, q.longest) for q in queues]
        types = (pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)],
                                          ["shard", "queue_size", "workers", "dropped", "peak_waiting", "longest_wait_us"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, queues = None, []
        for batch in batches:
            period, times = batch["period"].to_numpy(), batch["t"].to_pylist()
            shard = batch["shard"].dictionary_encode()
            code = shard.indices.to_numpy()
            edges = np.flatnonzero((np.diff(period) != 0) | (np.diff(code) != 0)) + 1
            for low, high in zip([0, *edges], [*edges, len(times)]):
                if low == high:
                    continue
                key = (shard.dictionary[int(code[low])].as_py(), int(period[low]))
                if key != current:
                    if current:
                        yield result(current[0], queues)
                    current, queues = key, [Queue(s, w, forward) for s in sizes for w in workers]
                for queue in queues:
                    queue.arrive(times[low:high])
        if current:
            yield result(current[0], queues)

    return rows


def queue_capacity(readings: DataFrame, sizes: tuple[int, ...] = QUEUE_SIZES, workers: tuple[int, ...] = WORKERS,
                   forward: str | int = "10 milliseconds") -> DataFrame:
    """For each shard, queue size and worker count: ``readings``, ``dropped``, ``peak_waiting`` and ``longest_wait_us``.

    Every worker forwards one reading at a time, in ``forward``.  A reading goes to a free worker at once; else it
    waits its turn, or is dropped if the queue is full.  A worker that gets free at the moment when a reading arrives
    takes the longest-waiting one first.
    """
    forward = interval_micros(forward)
    periods = busy_periods(readings, min(workers), forward).checkpoint()
    # No reading waits in a period with no more readings than workers.
    long = periods.groupBy("shard", "period").agg(F.count("*").alias("n")).where(F.col("n") > min(workers)).drop("n")
    busy = periods.join(long, ["shard", "period"]).repartition("shard", "period").sortWithinPartitions("shard", "period", "t")
    key = ["shard", "queue_size", "workers"]
    replayed = busy.select("shard", "period", "t").mapInArrow(_replayed(tuple(sizes), tuple(workers), forward), REPLAYED).groupBy(*key).agg(
        F.sum("dropped").alias("dropped"), F.max("peak_waiting").alias("peak_waiting"), F.max("longest_wait_us").alias("longest_wait_us"))
    plans = periods.groupBy("shard").agg(F.count("*").alias("readings")).withColumn(
        "queue_size", F.explode(F.lit(list(sizes)).cast("array<int>"))).withColumn("workers", F.explode(F.lit(list(workers)).cast("array<int>")))
    none = F.lit(0).cast("long")
    return plans.join(replayed, key, "left").select(
        *key, "readings", *[F.coalesce(c, none).alias(c) for c in ("dropped", "peak_waiting", "longest_wait_us")])
