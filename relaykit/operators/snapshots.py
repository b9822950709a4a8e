"""The last known frame of every sensor at the moment a subscriber connects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparts import MICROS, floor_div


def connect_snapshots(frames: DataFrame, sessions: DataFrame) -> DataFrame:
    """For every session one row per sensor that its gateway had a frame of before ``start_ts``.

    ``frames``: ``frame_id``, ``gateway``, ``offered_ts``, ``sensor`` and ``frame``.  Frames offered at ``start_ts`` itself
    belong to the session.  Returns ``subscriber_id``, ``start_ts``, ``sensor``, ``frame_id``, ``offered_ts``, ``frame``.

    A gateway's connects are numbered.  Each frame is put to the first connect after it, where only
    the last frame of a sensor counts, and that one is carried forward until the sensor has a newer one.  So
    the frames are read once, however many sessions there are and however long a sensor was silent.
    """
    hour = floor_div(F.unix_micros("ts"), MICROS["hour"])
    by_gateway = Window.partitionBy("gateway")
    connects = sessions.select("gateway", F.col("start_ts").alias("ts")).distinct().withColumn("connect", F.row_number().over(by_gateway.orderBy("ts")))

    # The first later connect within a frame's hour.
    last = F.struct(F.col("offered_ts"), F.col("frame_id"), F.col("frame"))
    events = frames.select("gateway", F.col("offered_ts").alias("ts"), "sensor", last.alias("last")).unionByName(connects, allowMissingColumns=True)
    backwards = Window.partitionBy("gateway", "hour").orderBy(F.desc("ts"), F.desc(F.col("last").isNotNull()))
    seen = events.withColumn("hour", hour).withColumn("next", F.last("connect", True).over(backwards.rowsBetween(Window.unboundedPreceding, 0)))
    kept = seen.where("last is not null").groupBy("gateway", "sensor", "hour", "next").agg(F.max("last").alias("last"))

    # Else the first one of a later hour.
    hours = kept.select("gateway", "hour").distinct().unionByName(
        connects.withColumn("hour", hour).groupBy("gateway", "hour").agg(F.min("connect").alias("connect")), allowMissingColumns=True)
    hours = hours.groupBy("gateway", "hour").agg(F.min("connect").alias("connect"))
    later = F.last("connect", True).over(by_gateway.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1))
    kept = kept.join(hours.select("gateway", "hour", later.alias("later")), ["gateway", "hour"]).withColumn("connect", F.coalesce("next", "later"))
    known = kept.where("connect is not null").groupBy("gateway", "sensor", "connect").agg(F.max("last").alias("last"))

    newer = F.lead("connect").over(Window.partitionBy("gateway", "sensor").orderBy("connect"))
    count = connects.groupBy("gateway").agg(F.max("connect").alias("connects"))
    carried = known.withColumn("newer", newer).join(count, "gateway").withColumn(
        "connect", F.explode(F.sequence(F.col("connect"), F.coalesce(F.col("newer") - 1, F.col("connects")))))
    at = carried.join(connects, ["gateway", "connect"]).select("gateway", F.col("ts").alias("start_ts"), "sensor", "last")
    return sessions.select("subscriber_id", "gateway", "start_ts").join(at, ["gateway", "start_ts"]).select(
        "subscriber_id", "start_ts", "sensor", "last.frame_id", "last.offered_ts", "last.frame")
