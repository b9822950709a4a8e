"""What the live relay did with each frame: lost at the ingest queue, lost at the hub, or broadcast.

A gateway's hub takes frames at once, except while it stalls.  Then frames wait in its
buffer, and what finds the buffer full is lost.  The stalls are logged, the losses aren't: they follow from
the number of frames offered since the stall began.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.running import running
from ..functions.timeparts import floor_div, interval_micros
from .subscribers import bucketed

HUB_CAPACITY = 1024


def merged_stalls(stalls: DataFrame) -> DataFrame:
    """``gateway``, ``stalled_ts``, ``resumed_ts``: reports that overlap or touch as one stall each.

    Logged copies count once, and reports that don't last count as none.
    """
    reports = stalls.distinct().where(F.col("resumed_ts") > F.col("stalled_ts"))
    order = Window.partitionBy("gateway").orderBy("stalled_ts", "resumed_ts")
    reached = F.max("resumed_ts").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("stalled_ts") <= F.col("_reached"), 0).otherwise(1)
    spells = reports.withColumn("_reached", reached).withColumn("_spell", F.sum(begins).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return spells.groupBy("gateway", "_spell").agg(F.min("stalled_ts").alias("stalled_ts"), F.max("resumed_ts").alias("resumed_ts")).drop("_spell")


def queue_outcomes(readings: DataFrame, queue_log: DataFrame, shards: DataFrame) -> DataFrame:
    """Decoded readings as frames: ``frame_id``, ``gateway``, ``offered_ts`` (when a worker took the reading
    from the ingest queue) and ``outcome`` for those that no worker took."""
    log = queue_log.select("msg_id", "dequeued_ts", F.lit(True).alias("_logged")).distinct()
    found = readings.select("msg_id", "shard").join(log, "msg_id", "left").join(shards.select("shard", "gateway"), "shard", "left")
    outcome = F.when(F.col("_logged").isNull(), "queue_dropped").when(F.col("dequeued_ts").isNull(), "queued")
    return found.select(F.col("msg_id").alias("frame_id"), "gateway", F.col("dequeued_ts").alias("offered_ts"), outcome.alias("outcome"))


def with_stalls(frames: DataFrame, stalls: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Add the merged stall in which each frame was offered, if any.

    Stalls and frames meet by gateway and hour, so a busy gateway is spread over its hours.
    """
    step = interval_micros(bucket)
    parts = bucketed(stalls.withColumn("_end", F.unix_micros("resumed_ts")), "stalled_ts", "_end", step).select(
        F.col("gateway").alias("_gateway"), "stalled_ts", "resumed_ts", "_bucket")
    offered = F.col("offered_ts")
    inside = (F.col("gateway") == F.col("_gateway")) & (floor_div(F.unix_micros(offered), step) == F.col("_bucket")) \
        & (offered >= F.col("stalled_ts")) & (offered < F.col("resumed_ts"))
    return frames.join(parts, inside, "left").drop("_gateway", "_bucket")


def hub_outcomes(frames: DataFrame, stalls: DataFrame, capacity: int = HUB_CAPACITY) -> DataFrame:
    """``frames`` with their ``outcome`` at the hub and ``broadcast_ts``, when the hub took them.

    Frames that come with an outcome were never offered and keep it.  Of the frames
    offered during a stall the first ``capacity`` wait until it ends, by ``offered_ts``, then
    ``frame_id``, and the others are dropped.  A long stall is ranked minute by minute.
    """
    frames = with_stalls(frames, merged_stalls(stalls)).checkpoint()
    free = frames.where("stalled_ts is null").withColumns({
        "broadcast_ts": F.when(F.col("outcome").isNull(), F.col("offered_ts")), "outcome": F.coalesce("outcome", F.lit("broadcast"))})
    held = running(frames.where("stalled_ts is not null"), ["gateway", "stalled_ts"], "offered_ts", ["frame_id"], {"_waiting": (F.count, F.lit(1))})
    taken = F.col("_waiting") < capacity
    held = held.withColumns({"broadcast_ts": F.when(taken, F.col("resumed_ts")), "outcome": F.when(taken, "broadcast").otherwise("hub_dropped")})
    columns = ["frame_id", "gateway", "offered_ts", "broadcast_ts", "outcome"]
    return free.select(columns).union(held.select(columns))


def message_traces(arrived: DataFrame, replayed: DataFrame, sessions: DataFrame, reads: DataFrame) -> DataFrame:
    """Each frame's way through the relay, with how many connected subscribers it reached.

    ``arrived``: ``frame_id``, ``gateway``, ``arrived_ts`` and ``rejected``.  ``replayed``: what :func:`hub_outcomes` gives.
    ``sessions``: subscriber sessions.  ``reads``: first read of each frame by subscriber.
    """
    from .subscribers import fan_out

    taken = replayed.where("broadcast_ts is not null").select("frame_id", "gateway", F.col("broadcast_ts").alias("offered_ts"), F.lit("").alias("frame"))
    first = reads.select("subscriber_id", F.col("msg_id").alias("frame_id"), "taken_ts")
    heard = fan_out(taken, sessions).select("subscriber_id", "frame_id").join(first, ["subscriber_id", "frame_id"], "left").groupBy("frame_id").agg(
        F.count(F.lit(1)).alias("connected"), F.count("taken_ts").alias("reached"),
        F.min("taken_ts").alias("first_written_ts"), F.max("taken_ts").alias("last_written_ts"))
    both = arrived.join(replayed.drop("gateway"), "frame_id", "left").join(heard, "frame_id", "left")
    connected, reached = (F.coalesce(c, F.lit(0).cast("long")) for c in ("connected", "reached"))
    fate = F.when(F.col("rejected"), "rejected").when(F.col("outcome") != "broadcast", F.col("outcome")) \
        .when(connected == 0, "unheard").when(reached == 0, "undelivered").when(reached < connected, "partial").otherwise("delivered")
    return both.select("frame_id", "gateway", "arrived_ts", "offered_ts", "broadcast_ts", connected.alias("connected"), reached.alias("reached"),
                       "first_written_ts", "last_written_ts", fate.alias("fate"))
