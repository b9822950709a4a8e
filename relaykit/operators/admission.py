"""Load shedding and the ingest counters, status ticks and queue gauge.

Admission is a deterministic quota: within each shard (or gateway) and
epoch-aligned window, rows ranked by arrival time then id are admitted up to the
capacity.  Rank is a ``row_number`` over a window partitioned by
(key, window_start), so every task holds one key's rows of one short window,
whatever the skew across keys.

Status ticks are dense (idle ticks included).  They are generated from the
sparse per-window changes: each run of equal cumulative values becomes an
interval, and intervals are expanded day by day into ticks, so no window
function ever runs over the dense tick series and no single row explodes into
more than one day of ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparts import MICROS, floor_div, floor_ts, interval_micros, next_tick

DEFAULT_QUEUE_SIZE = 1000


def shard_capacity(shards: DataFrame) -> DataFrame:
    return shards.select("shard", F.col("queue_size").alias("_capacity"))


def rank_in_windows(df: DataFrame, key: str, ts: str, tiebreak: str, per: str | int) -> DataFrame:
    """Add ``window_start`` and ``rank`` (1-based, by ts then tiebreak) per key and window."""
    step = interval_micros(per)
    w = Window.partitionBy(key, "window_start").orderBy(F.col(ts), F.col(tiebreak))
    return df.withColumn("window_start", floor_ts(F.col(ts), step)) \
        .withColumn("rank", F.row_number().over(w).cast("bigint"))


def admit_readings(readings: DataFrame, shards: DataFrame | None = None, per: str | int = "5 seconds",
                   capacity: int | None = None) -> DataFrame:
    """Per shard and window keep the earliest readings up to the capacity.

    ``capacity`` defaults to each shard's ``queue_size`` (1000 for a shard
    without configuration).  Returns msg_id, shard, window_start, rank, admitted.
    """
    ranked = rank_in_windows(readings.select("msg_id", "shard", "arrival_ts"), "shard", "arrival_ts", "msg_id", per)
    if capacity is not None:
        cap = F.lit(int(capacity))
    else:
        if shards is None:
            raise ValueError("shards is required when capacity is not given")
        ranked = ranked.join(shard_capacity(shards), "shard", "left")
        cap = F.coalesce(F.col("_capacity"), F.lit(DEFAULT_QUEUE_SIZE))
    return ranked.select("msg_id", "shard", "window_start", "rank", (F.col("rank") <= cap).alias("admitted"))


def classify_admission(classified: DataFrame, shards: DataFrame, per: str | int = "5 seconds",
                       capacity: int | None = None) -> DataFrame:
    """Matched messages with their fate: 'rejected', 'processed' or 'dropped'.

    Rejected messages never take a queue slot, so ranking runs over decoded
    readings only (the decoded flag is part of the window key).
    """
    step = interval_micros(per)
    df = classified.withColumn("_ok", F.col("reason").isNull()) \
        .withColumn("window_start", floor_ts(F.col("arrival_ts"), step))
    w = Window.partitionBy("shard", "window_start", "_ok").orderBy("arrival_ts", "msg_id")
    df = df.withColumn("rank", F.row_number().over(w).cast("bigint"))
    if capacity is not None:
        cap = F.lit(int(capacity))
    else:
        df = df.join(shard_capacity(shards), "shard", "left")
        cap = F.coalesce(F.col("_capacity"), F.lit(DEFAULT_QUEUE_SIZE))
    fate = F.when(~F.col("_ok"), F.lit("rejected")) \
        .when(F.col("rank") <= cap, F.lit("processed")).otherwise(F.lit("dropped"))
    return df.withColumn("fate", fate).drop("_ok", "_capacity")


def count_fates(fated: DataFrame, keys: list[str]) -> DataFrame:
    return fated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("matched"),
        F.count_if(F.col("fate") == "rejected").alias("rejected"),
        F.count_if(F.col("fate") == "processed").alias("processed"),
        F.count_if(F.col("fate") == "dropped").alias("dropped"),
    )


def ingest_counters(fated: DataFrame) -> DataFrame:
    """Per shard: matched = rejected + processed + dropped."""
    return count_fates(fated, ["shard"]).select("shard", "matched", "rejected", "processed", "dropped")


def expand_ticks(intervals: DataFrame, lo: str, hi: str, step: int) -> DataFrame:
    """Expand rows holding [lo, hi) tick ranges into one row per tick ``tick_ts``.

    ``lo`` and ``hi`` are epoch microseconds on the tick grid.  Expansion goes
    through whole days first so that a long idle stretch becomes many moderate
    rows instead of one huge array.
    """
    day = MICROS["day"]
    chunk = max(step, (day // step) * step)
    rest = [c for c in intervals.columns if c not in (lo, hi)]
    chunks = intervals.select(
        *rest, F.col(lo), F.col(hi),
        F.explode(F.sequence(F.lit(0).cast("bigint"),
                             floor_div(F.col(hi) - F.col(lo) - F.lit(1), chunk))).alias("_chunk"))
    chunks = chunks.withColumn("_from", F.col(lo) + F.col("_chunk") * F.lit(chunk)) \
        .withColumn("_to", F.least(F.col(hi), F.col("_from") + F.lit(chunk)) - F.lit(step))
    ticks = chunks.select(*rest, F.explode(F.sequence(F.col("_from"), F.col("_to"), F.lit(step))).alias("_t"))
    return ticks.select(*rest, F.timestamp_micros(F.col("_t")).alias("tick_ts"))


def step_series(changes: DataFrame, key: str, values: list[str], first_tick: str, end_tick: str, step: int) -> DataFrame:
    """Dense tick series from sparse cumulative values.

    ``changes`` holds (key, tick, values...) rows: at ``tick`` (epoch micros) the
    values take effect and hold until the next change of the key or ``end_tick``
    (exclusive).  ``first_tick`` is the first tick to emit; ticks before the first
    change carry zeros.
    """
    w = Window.partitionBy(key).orderBy("tick")
    runs = changes.withColumn("_next", F.lead("tick").over(w)) \
        .withColumn("_hi", F.coalesce(F.col("_next"), F.col(end_tick))) \
        .select(key, *values, F.col("tick").alias("_lo"), "_hi")
    lead_in = changes.groupBy(key).agg(F.min("tick").alias("_hi"), F.first(first_tick).alias("_lo")) \
        .where(F.col("_lo") < F.col("_hi")) \
        .select(key, *[F.lit(0).cast("bigint").alias(v) for v in values], "_lo", "_hi")
    return expand_ticks(runs.unionByName(lead_in).where(F.col("_lo") < F.col("_hi")), "_lo", "_hi", step)


def status_report(fated: DataFrame, every: str | int = "5 seconds") -> DataFrame:
    """Cumulative processed/dropped per shard at every tick T, first < T <= last + every.

    A message counts at tick T when arrival_ts < T, i.e. from the first tick
    after its arrival; ticks run from the first such tick of the shard to the one
    after its last message.
    """
    step = interval_micros(every)
    x = F.unix_micros(F.col("arrival_ts"))
    per_tick = fated.withColumn("tick", x - F.pmod(x, F.lit(step)) + F.lit(step)) \
        .groupBy("shard", "tick").agg(
            F.count_if(F.col("fate") == "processed").alias("p"),
            F.count_if(F.col("fate") == "dropped").alias("d"))
    running = Window.partitionBy("shard").orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("shard")
    changes = per_tick.select(
        "shard", "tick",
        F.sum("p").over(running).cast("bigint").alias("processed"),
        F.sum("d").over(running).cast("bigint").alias("dropped"),
        F.min("tick").over(whole).alias("_first"),
        (F.max("tick").over(whole) + F.lit(step)).alias("_end"),
    )
    return step_series(changes, "shard", ["processed", "dropped"], "_first", "_end", step) \
        .select("shard", "tick_ts", "processed", "dropped")


def percent_of(used: Column, capacity: Column) -> Column:
    """round(100 * used / capacity, 1) with halves away from zero, computed exactly."""
    num = F.abs(used.cast("bigint")) * F.lit(2000) + F.abs(capacity.cast("bigint"))
    den = F.abs(capacity.cast("bigint")) * F.lit(2)
    mag = F.call_function("div", num, den).cast("double") / F.lit(10.0)
    sign = F.when((used < 0) != (capacity < 0), F.lit(-1.0)).otherwise(F.lit(1.0))
    return F.when(capacity.isNull() | (capacity == 0), F.lit(None).cast("double")).otherwise(sign * mag)


def queue_changes(queue_log: DataFrame, every: str | int = "5 seconds", keys: list[str] = ()) -> DataFrame:
    """Sparse gauge changes of distinct queue rows: (keys..., shard, tick, delta).

    Each waiting row contributes +1 at the first tick after it entered and -1
    at the first tick after it left; a row that left before it entered never
    waits.  Changes are additive, so they can be summed per part of the log and
    the parts added later.
    """
    step = interval_micros(every)
    enq = F.unix_micros(F.col("enqueued_ts"))
    deq = F.unix_micros(F.col("dequeued_ts"))
    valid = queue_log.where(F.col("dequeued_ts").isNull() | (F.col("dequeued_ts") >= F.col("enqueued_ts")))
    plus = valid.select(*keys, "shard", (enq - F.pmod(enq, F.lit(step)) + F.lit(step)).alias("tick"),
                        F.lit(1).alias("delta"))
    minus = valid.where(F.col("dequeued_ts").isNotNull()) \
        .select(*keys, "shard", (deq - F.pmod(deq, F.lit(step)) + F.lit(step)).alias("tick"), F.lit(-1).alias("delta"))
    return plus.unionByName(minus)


def queue_bounds(queue_log: DataFrame, keys: list[str] = ()) -> DataFrame:
    """Per shard: earliest enqueued_ts (lo) and latest logged enqueue or dequeue time (hi)."""
    return queue_log.groupBy(*keys, "shard").agg(
        F.min("enqueued_ts").alias("lo"),
        F.greatest(F.max("enqueued_ts"), F.max("dequeued_ts")).alias("hi"))


def gauge_from_changes(changes: DataFrame, bounds: DataFrame, shards: DataFrame,
                       every: str | int = "5 seconds") -> DataFrame:
    """Dense gauge over lo < T <= hi + every from summed changes and per-shard bounds."""
    step = interval_micros(every)
    b = bounds.select(
        "shard",
        F.unix_micros(next_tick(F.col("lo"), step)).alias("_first"),
        (F.unix_micros(floor_ts(F.col("hi"), step)) + F.lit(step * 2)).alias("_end"))
    # A shard whose rows never wait has no changes, but its ticks all the same.
    start = b.select("shard", F.col("_first").alias("tick"), F.lit(0).alias("delta"))
    deltas = changes.select("shard", "tick", "delta").unionByName(start).groupBy("shard", "tick").agg(F.sum("delta").alias("delta"))
    # Every change point lies in [first tick, end): +1 ticks follow the earliest
    # entry and -1 ticks follow exits no later than the latest logged time.
    w = Window.partitionBy("shard").orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    levels = deltas.withColumn("used", F.sum("delta").over(w).cast("bigint")).join(b, "shard")
    series = step_series(levels.select("shard", "tick", "used", "_first", "_end"), "shard", ["used"],
                         "_first", "_end", step)
    cap = shards.select("shard", F.col("queue_size").alias("capacity"))
    return series.join(cap, "shard", "left").select(
        "shard", "tick_ts", "used", "capacity", percent_of(F.col("used"), F.col("capacity")).alias("percent"))


def backlog_gauge(queue_log: DataFrame, shards: DataFrame, every: str | int = "5 seconds") -> DataFrame:
    """Waiting queue rows per shard at every tick T: enqueued_ts < T <= dequeued_ts.

    A running sum over the sparse change points gives the gauge, expanded densely
    over lo < T <= hi + every.
    """
    q = queue_log.distinct()
    return gauge_from_changes(queue_changes(q, every), queue_bounds(q), shards, every)


def status_line(report: DataFrame, gauge: DataFrame, shards: DataFrame) -> DataFrame:
    """Status report rows with the queue gauge of the same shard and tick (0 when absent)."""
    g = gauge.select("shard", "tick_ts", "used")
    cap = shards.select("shard", F.col("queue_size").alias("capacity"))
    return report.join(g, ["shard", "tick_ts"], "left").join(cap, "shard", "left").select(
        "shard", "tick_ts", F.coalesce(F.col("used"), F.lit(0).cast("bigint")).alias("used"), "capacity",
        percent_of(F.coalesce(F.col("used"), F.lit(0)), F.col("capacity")).alias("percent"),
        "processed", "dropped")
