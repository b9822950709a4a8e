"""Gateway jobs: merge hub input, render frames, admit at the hub, fan out to
connected subscribers, end sessions at idle deadlines and slow-subscriber cuts,
and deliver each subscriber's frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import messages as M
from ..operators import subscribers as S
from ..session import ensure_checkpoint_dir, fresh_dir
from ..sources.sinks import write_subscriber_frames
from ..sources.tables import read_table
from . import ingest

HUB_CAPACITY = 1024
OUTBOX_BUFFER = 256
IDLE_TIMEOUT = "60 seconds"
SESSION_KEY = ["subscriber_id", "start_ts"]


def merge_hub_input(forwarded: DataFrame, shards: DataFrame, records: DataFrame) -> DataFrame:
    """Union (duplicates kept) of forwarded ingest records and external wire records."""
    a = forwarded.join(shards.select("shard", "gateway"), "shard", "left").select(
        F.col("msg_id").alias("frame_id"), F.lit("mqtt").alias("source"), "gateway",
        F.col("arrival_ts").alias("offered_ts"), "sensor", "value", "ts_seconds", "ts_nanos")
    b = records.select(
        F.col("record_id").alias("frame_id"), F.lit("grpc").alias("source"), "gateway",
        F.col("received_ts").alias("offered_ts"), "sensor", "value",
        F.col("timestamp.seconds").alias("ts_seconds"), F.col("timestamp.nanos").alias("ts_nanos"))
    return a.unionByName(b)


def merge_sources(spark: SparkSession, root: str) -> DataFrame:
    """Hub input: forwarded ingest records and external producers' records."""
    return merge_hub_input(ingest.forwarded(spark, root), read_table(spark, root, "ingest_shards"),
                           read_table(spark, root, "grpc_records"))


def render_frames(spark: SparkSession, root: str) -> DataFrame:
    """Client JSON frame text of every hub input row."""
    return M.render_frames(merge_sources(spark, root))


def sessions(spark: SparkSession, root: str) -> DataFrame:
    return S.subscriber_sessions(read_table(spark, root, "ws_control"))


def subscriber_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Subscriber membership intervals from the control log."""
    return sessions(spark, root)


def latest_offer(spark: SparkSession, root: str) -> int:
    """A time, in epoch microseconds, after which no frame was offered; the raw logs tell without decoding."""
    latest = [read_table(spark, root, name).agg(F.max(F.unix_micros(ts))).first()[0]
              for name, ts in (("mqtt_messages", "arrival_ts"), ("grpc_records", "received_ts"))]
    return max((t for t in latest if t is not None), default=0) + 1


def fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Every frame paired with every session of its gateway covering its time."""
    return S.fan_out(render_frames(spark, root), sessions(spark, root), horizon_micros=latest_offer(spark, root))


def offers(spark: SparkSession, root: str) -> DataFrame:
    """The fan-out without frame texts, written once for jobs that read it several times."""
    ensure_checkpoint_dir(spark)
    return fan_out(spark, root).drop("frame").checkpoint()


def hub_admission(spark: SparkSession, root: str, capacity: int = HUB_CAPACITY, per: str = "5 seconds") -> DataFrame:
    """Hub buffer quota per gateway and window."""
    return S.hub_admission(merge_sources(spark, root), capacity, per)


def slow_subscribers(spark: SparkSession, root: str, buffer: int = OUTBOX_BUFFER) -> DataFrame:
    """Sessions cut at their first frame that overflows the outbox."""
    return S.outbox_cuts(offers(spark, root), read_table(spark, root, "outbox_reads"), buffer)


def idle_subscribers(spark: SparkSession, root: str, timeout: str = IDLE_TIMEOUT, horizon: int | None = None) -> DataFrame:
    """Sessions ended by the read deadline (no heartbeat within the timeout)."""
    control = read_table(spark, root, "ws_control")
    return S.idle_expiry(control, S.subscriber_sessions(control), timeout, horizon)


def admitted_frames(spark: SparkSession, root: str) -> DataFrame:
    """Rendered frames that pass the hub buffer quota."""
    return S.admit_frames(M.render_frames(merge_sources(spark, root)), HUB_CAPACITY)


class GatewayRun:
    """The gateway's derived tables for one set of logs.

    The hub input and the offers feed several results (quota, cuts, deliveries,
    counts), so each is computed once and checkpointed to the shared checkpoint
    folder: later plans read it back instead of re-running the ingestion chain,
    and a lost executor costs a re-read, not a recomputation from the logs.
    """

    def __init__(self, spark: SparkSession, root: str, timeout: str = IDLE_TIMEOUT, buffer: int = OUTBOX_BUFFER):
        ensure_checkpoint_dir(spark)
        control = read_table(spark, root, "ws_control")
        reads = read_table(spark, root, "outbox_reads")
        self.hub = merge_sources(spark, root).checkpoint()
        self.sessions = S.subscriber_sessions(control)
        self.idle = S.idle_expiry(control, self.sessions, timeout)
        shortened = self.sessions.join(self.idle, SESSION_KEY, "left") \
            .withColumn("_eff_end", F.coalesce(F.col("expire_ts"), F.col("end_ts")))
        self.shortened = shortened
        live = shortened.select("subscriber_id", "gateway", "start_ts", F.col("_eff_end").alias("end_ts"))
        admitted = S.admit_frames(M.render_frames(self.hub), HUB_CAPACITY)
        self.offers = S.fan_out(admitted, live).checkpoint()
        self.cuts = S.outbox_cuts(self.offers, reads, buffer)
        self.reads = reads

    def effective_sessions(self) -> DataFrame:
        s = self.shortened.join(self.cuts, SESSION_KEY, "left")
        reason = F.when(F.col("cut_ts").isNotNull(), F.lit("slow")) \
            .when(F.col("expire_ts").isNotNull(), F.lit("idle")) \
            .when(F.col("end_ts").isNotNull(), F.lit("unregister")).otherwise(F.lit("open"))
        return s.select("subscriber_id", "gateway", "start_ts",
                        F.coalesce(F.col("cut_ts"), F.col("_eff_end")).alias("end_ts"), reason.alias("end_reason"))

    def deliveries(self) -> DataFrame:
        return S.kept_deliveries(self.offers, self.cuts)


def effective_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions ended by unregister, idle deadline or slow-subscriber cut, whichever is first."""
    return GatewayRun(spark, root).effective_sessions()


def gateway_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return GatewayRun(spark, root).deliveries()


def gateway_batch(spark: SparkSession, root: str) -> DataFrame:
    """Gateway run: delivered frames per session in order, written one folder per subscriber."""
    out = fresh_dir(spark, "gateway")
    deliveries = gateway_deliveries(spark, root)
    write_subscriber_frames(deliveries, out)
    # The schema is given: a run that delivers nothing writes no data files.
    return spark.read.schema(deliveries.schema).parquet(out) \
        .select("subscriber_id", "start_ts", "frame_id", "offered_ts", "frame", "seq")


def deliver_frames(spark: SparkSession, root: str) -> DataFrame:
    """Each subscriber's frames written in (start_ts, seq) order and read back."""
    out = fresh_dir(spark, "frames")
    deliveries = gateway_deliveries(spark, root)
    write_subscriber_frames(deliveries, out)
    return spark.read.schema(deliveries.schema).parquet(out).select("subscriber_id", "start_ts", "seq", "frame")


def delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per session: frames offered, written, lost and read."""
    run = GatewayRun(spark, root)
    eff = run.effective_sessions().select(*SESSION_KEY, "end_reason")
    offered = run.offers.groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("offered"))
    written = run.deliveries()
    reads = run.reads.select("subscriber_id", F.col("msg_id").alias("frame_id")).distinct() \
        .withColumn("_read", F.lit(1))
    wr = written.join(reads, ["subscriber_id", "frame_id"], "left").groupBy(*SESSION_KEY).agg(
        F.count(F.lit(1)).alias("written"), F.count("_read").alias("frames_read"))
    zero = F.lit(0).cast("bigint")
    return eff.join(offered, SESSION_KEY, "left").join(wr, SESSION_KEY, "left").select(
        *SESSION_KEY, "end_reason",
        F.coalesce(F.col("offered"), zero).alias("offered"),
        F.coalesce(F.col("written"), zero).alias("written"),
        (F.coalesce(F.col("offered"), zero) - F.coalesce(F.col("written"), zero)).alias("lost"),
        F.coalesce(F.col("frames_read"), zero).alias("frames_read"))


def hub_counters(spark: SparkSession, root: str) -> DataFrame:
    """Per gateway: frames in and dropped, deliveries, sessions, evictions, idle expiries."""
    run = GatewayRun(spark, root)
    hub = run.hub
    admission = S.hub_admission(hub)
    frames = admission.groupBy("gateway").agg(
        F.count(F.lit(1)).alias("frames_in"), F.count_if(~F.col("admitted")).alias("frames_dropped"))
    sess_gw = run.sessions.select(*SESSION_KEY, "gateway")
    deliveries = run.deliveries().join(sess_gw, SESSION_KEY).groupBy("gateway").agg(
        F.count(F.lit(1)).alias("deliveries"))
    eff = run.effective_sessions().groupBy("gateway").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("end_reason") == "slow").alias("evicted"),
        F.count_if(F.col("end_reason") == "idle").alias("idle_expired"))
    gateways = hub.select("gateway").unionByName(read_table(spark, root, "ws_control").select("gateway")).distinct()
    zero = F.lit(0).cast("bigint")
    out = gateways.join(frames, "gateway", "left").join(deliveries, "gateway", "left").join(eff, "gateway", "left")
    return out.select("gateway", *[F.coalesce(F.col(c), zero).alias(c) for c in
                                   ["frames_in", "frames_dropped", "deliveries", "sessions", "evicted", "idle_expired"]])


def connected_subscribers(spark: SparkSession, root: str, every: str = "1 minute") -> DataFrame:
    """Connected sessions per gateway at every minute of its control log."""
    control = read_table(spark, root, "ws_control")
    return S.connected_gauge(control, S.subscriber_sessions(control), every)


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Expected deliveries never read, and reads of frames never expected."""
    from ..operators.reports import delivery_audit as audit

    return audit(gateway_deliveries(spark, root), read_table(spark, root, "outbox_reads"))
