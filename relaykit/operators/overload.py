"""Spells in which a shard's live ingest queue overflowed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.running import running
from ..functions.timeparts import MICROS, floor_div
from .subscribers import bucketed


def backlogs(queue_log: DataFrame) -> DataFrame:
    """``shard``, ``started_ts``, ``ended_ts``: the longest spans in which a message waits at every moment.

    ``queue_log`` has each message once.  Those that nobody took, or that left no later than they came, never wait.
    """
    waits = queue_log.where(F.col("dequeued_ts") > F.col("enqueued_ts")).select("msg_id", "shard", "enqueued_ts", "dequeued_ts")
    reached = running(waits, ["shard"], "enqueued_ts", ["msg_id"], {"reached": (F.max, F.col("dequeued_ts"))})
    starts = reached.where("reached is null or enqueued_ts > reached")
    # All that came before the next backlog was over by then.
    before_next = F.lead("reached").over(Window.partitionBy("shard").orderBy("enqueued_ts"))
    last = waits.groupBy("shard").agg(F.max("dequeued_ts").alias("last"))
    return starts.withColumn("ended_ts", before_next).join(last, "shard").select(
        "shard", F.col("enqueued_ts").alias("started_ts"), F.coalesce("ended_ts", "last").alias("ended_ts"))


def overload_incidents(readings: DataFrame, queue_log: DataFrame) -> DataFrame:
    """Each backlog in which readings were dropped, with what came in during it and the sensor that sent most.

    ``readings``: ``msg_id``, ``shard``, ``arrival_ts`` and ``sensor`` of decoded messages.  One that the queue log doesn't have was
    dropped when it arrived.  Drops outside every backlog are left out.
    """
    log = queue_log.distinct().checkpoint()
    placed = readings.join(log.select("msg_id", "enqueued_ts"), "msg_id", "left").select(
        "shard", "sensor", F.coalesce("enqueued_ts", "arrival_ts").alias("ts"), F.col("enqueued_ts").isNull().alias("lost"))
    # A backlog and its readings meet minute by minute.
    spans = bucketed(backlogs(log).withColumn("_end", F.unix_micros("ended_ts") + 1), "started_ts", "_end", MICROS["minute"]).drop("_end")
    inside = placed.withColumn("_bucket", floor_div(F.unix_micros("ts"), MICROS["minute"])).join(spans, ["shard", "_bucket"]).where(
        F.col("ts").between(F.col("started_ts"), F.col("ended_ts")))
    spell = ["shard", "started_ts", "ended_ts"]
    sensors = inside.groupBy(*spell, "sensor").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("lost").alias("lost"), F.min(F.when(F.col("lost"), F.col("ts"))).alias("first"))
    return sensors.groupBy(*spell).agg(
        F.min("first").alias("first_drop_ts"), F.sum("n").alias("readings"), F.sum("lost").alias("dropped"), F.count(F.lit(1)).alias("sensors"),
        F.min(F.struct((-F.col("n")).alias("n"), "sensor")).alias("top")).where("dropped > 0").select(
        *spell, "first_drop_ts", "readings", "dropped", "sensors", F.col("top.sensor").alias("top_sensor"), (-F.col("top.n")).alias("top_readings"))
