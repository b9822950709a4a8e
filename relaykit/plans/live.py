"""Jobs on what the live relay really did, or would have done: frames lost on the way, what a
new subscriber should see, gaps in delivery, and queue sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import messages as M
from ..operators import subscribers as S
from ..operators.capacity import queue_capacity
from ..operators.gaps import delivery_gaps as gaps
from ..operators.live_relay import HUB_CAPACITY, hub_outcomes, message_traces, queue_outcomes
from ..operators.overload import overload_incidents as incidents
from ..operators.snapshots import connect_snapshots
from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from . import gateway, ingest


def _replayed(spark: SparkSession, root: str, readings: DataFrame, capacity: int) -> DataFrame:
    ensure_checkpoint_dir(spark)
    queued = queue_outcomes(readings, read_table(spark, root, "ingest_queue_log"), read_table(spark, root, "ingest_shards"))
    records = read_table(spark, root, "grpc_records").select(
        F.col("record_id").alias("frame_id"), "gateway", F.col("received_ts").alias("offered_ts"), F.lit(None).cast("string").alias("outcome"))
    return hub_outcomes(queued.unionByName(records), read_table(spark, root, "hub_stalls"), capacity)


def replay_live_queue(spark: SparkSession, root: str, capacity: int = HUB_CAPACITY) -> DataFrame:
    """Where every reading and external record ended: at the ingest queue, in the hub's full buffer, or broadcast."""
    return _replayed(spark, root, ingest.readings(spark, root), capacity).select("frame_id", "gateway", "offered_ts", "outcome")


def trace_messages(spark: SparkSession, root: str, capacity: int = HUB_CAPACITY) -> DataFrame:
    """Every sensor message and external record with the times of each stage and whom it reached."""
    ensure_checkpoint_dir(spark)
    classified = ingest.classified(spark, root).select("msg_id", "shard", "arrival_ts", F.col("reason").isNotNull().alias("rejected")).checkpoint()
    shards = read_table(spark, root, "ingest_shards").select("shard", "gateway")
    arrived = classified.join(shards, "shard", "left").select(F.col("msg_id").alias("frame_id"), "gateway", F.col("arrival_ts").alias("arrived_ts"), "rejected")
    records = read_table(spark, root, "grpc_records").select(
        F.col("record_id").alias("frame_id"), "gateway", F.col("received_ts").alias("arrived_ts"), F.lit(False).alias("rejected"))
    replayed = _replayed(spark, root, classified.where("not rejected"), capacity)
    return message_traces(arrived.union(records), replayed, gateway.sessions(spark, root), S.first_reads(read_table(spark, root, "outbox_reads")))


def overload_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Spells in which a shard's live queue overflowed: how long, how many readings it lost, which sensor sent most."""
    ensure_checkpoint_dir(spark)
    return incidents(ingest.readings(spark, root), read_table(spark, root, "ingest_queue_log"))


def connect_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The last frame of every sensor that each session's gateway had broadcast before the session began."""
    frame = M.frame_text(F.col("sensor"), F.col("value"), F.col("ts_seconds"), F.col("ts_nanos"))
    admitted = S.admit_frames(gateway.merge_sources(spark, root).select("frame_id", "gateway", "offered_ts", "sensor", frame.alias("frame")), gateway.HUB_CAPACITY)
    return connect_snapshots(admitted.where("sensor <> '' and frame <> ''"), gateway.sessions(spark, root))


def delivery_gaps(spark: SparkSession, root: str, threshold: str = "60 seconds", buffer: int = gateway.OUTBOX_BUFFER) -> DataFrame:
    """Stretches longer than ``threshold`` in which a session was offered frames but none was written."""
    offers = gateway.offers(spark, root)
    reads = read_table(spark, root, "outbox_reads")
    return gaps(offers, S.outbox_cuts(offers, reads, buffer), S.first_reads(reads), gateway.sessions(spark, root), threshold)


def plan_queue_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Drops and waits of each shard's logged readings under other queue sizes and worker counts."""
    ensure_checkpoint_dir(spark)
    return queue_capacity(ingest.readings(spark, root))
