"""Ingestion jobs: subscribe to sensor topics, decode, quarantine, shed load,
forward, and count.

The chain mirrors the ingestion service: filter_topics -> decode/reject ->
admit -> wire records, with the per-shard counters beside it.  Only two
shuffles are involved: removing logged copies (hash aggregate on the message)
and ranking inside (shard, window) for the quota.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparts import utc_date
from ..operators import admission as A
from ..operators import messages as M
from ..session import fresh_dir
from ..sources.sinks import forward_readings
from ..sources.tables import read_table, table_path
from ..sources.tables import scan_messages as _scan_messages
from ..sources.tables import scan_wire_records as _scan_wire_records

FORWARDED_COLUMNS = ["msg_id", "shard", "arrival_ts", "topic", "sensor", "value", "ts_seconds", "ts_nanos"]


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mqtt_messages")


def matched(spark: SparkSession, root: str, pattern: str = M.SENSOR_FILTER) -> DataFrame:
    return M.matched_messages(messages(spark, root), pattern)


def classified(spark: SparkSession, root: str) -> DataFrame:
    return M.classify_messages(matched(spark, root))


def readings(spark: SparkSession, root: str) -> DataFrame:
    return classified(spark, root).where(F.col("reason").isNull()).select(*M.READING_COLUMNS)


def fated(spark: SparkSession, root: str, per: str = "5 seconds", capacity: int | None = None) -> DataFrame:
    return A.classify_admission(classified(spark, root), read_table(spark, root, "ingest_shards"), per, capacity)


def forwarded(spark: SparkSession, root: str) -> DataFrame:
    """Admitted readings in the forwarded-record shape (no files written)."""
    return fated(spark, root).where(F.col("fate") == "processed").select(*FORWARDED_COLUMNS)


# ---- registered jobs -------------------------------------------------------

def scan_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the message log with the declared schema, copies included."""
    return _scan_messages(spark, table_path(root, "mqtt_messages"))


def scan_wire_records(spark: SparkSession, root: str) -> DataFrame:
    """External producers' wire records with the reading time rebuilt."""
    return _scan_wire_records(spark, table_path(root, "grpc_records"))


def filter_topics(spark: SparkSession, root: str, pattern: str = M.SENSOR_FILTER) -> DataFrame:
    """Distinct messages whose topic matches an MQTT filter (default sensors/#)."""
    return matched(spark, root, pattern)


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings of the matched messages that decode."""
    return readings(spark, root)


def reject_messages(spark: SparkSession, root: str) -> DataFrame:
    """Matched messages that do not decode, with the reason."""
    return classified(spark, root).where(F.col("reason").isNotNull()).select(*M.MESSAGE_COLUMNS, "reason")


def to_wire_records(spark: SparkSession, root: str) -> DataFrame:
    """Decoded readings shaped as wire records."""
    return M.to_wire_records(readings(spark, root))


def client_frames(spark: SparkSession, root: str) -> DataFrame:
    """Frames a connected client receives when nothing is dropped."""
    return M.client_frames(readings(spark, root))


def canonicalize_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decodable messages rewritten as canonical publisher payloads."""
    return M.canonicalize_messages(readings(spark, root))


def encode_messages(spark: SparkSession, root: str, topic: str = "sensors/temperature") -> DataFrame:
    """External wire records encoded as publisher JSON messages."""
    return M.encode_messages(read_table(spark, root, "grpc_records"), topic)


def admit_readings(spark: SparkSession, root: str, per: str = "5 seconds", capacity: int | None = None) -> DataFrame:
    """Deterministic per-shard, per-window quota over decoded readings."""
    return A.admit_readings(readings(spark, root), read_table(spark, root, "ingest_shards"), per, capacity)


def ingest_counters(spark: SparkSession, root: str) -> DataFrame:
    """Per shard matched, rejected, processed and dropped counts."""
    return A.ingest_counters(fated(spark, root))


def status_report(spark: SparkSession, root: str, every: str = "5 seconds") -> DataFrame:
    """Cumulative processed/dropped per shard at every status tick."""
    return A.status_report(fated(spark, root), every)


def backlog_gauge(spark: SparkSession, root: str, every: str = "5 seconds") -> DataFrame:
    """Waiting queue rows and percent of capacity per shard at every tick."""
    return A.backlog_gauge(read_table(spark, root, "ingest_queue_log"), read_table(spark, root, "ingest_shards"), every)


def status_line(spark: SparkSession, root: str, every: str = "5 seconds") -> DataFrame:
    """The ingestion status line: queue gauge and cumulative counters per tick."""
    shards = read_table(spark, root, "ingest_shards")
    return A.status_line(status_report(spark, root, every), backlog_gauge(spark, root, every), shards)


def run_ingest(spark: SparkSession, root: str, out: str, per: str = "5 seconds") -> dict[str, str]:
    """Run the ingestion service over a message log and write its outputs.

    Writes, under ``out``: ``forwarded`` (partitioned by arrival_date),
    ``quarantine`` (rejects with reasons) and ``counters`` (per shard).  The
    classified messages are staged once so that decoding and ranking run once
    for all three outputs.  Returns the folder of each output.
    """
    staged = f"{out}/staged"
    fated(spark, root, per).write.mode("overwrite").parquet(staged)
    st = spark.read.parquet(staged)
    paths = {"forwarded": f"{out}/forwarded", "quarantine": f"{out}/quarantine", "counters": f"{out}/counters"}
    forward_readings(st.where(F.col("fate") == "processed").select(
        *FORWARDED_COLUMNS, utc_date(F.col("arrival_ts")).alias("arrival_date")), paths["forwarded"])
    st.where(F.col("fate") == "rejected").select(*M.MESSAGE_COLUMNS, "reason") \
        .write.mode("overwrite").parquet(paths["quarantine"])
    A.ingest_counters(st).write.mode("overwrite").parquet(paths["counters"])
    return paths


def ingest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Ingestion service run: forwarded wire records (side outputs written beside them)."""
    paths = run_ingest(spark, root, fresh_dir(spark, "ingest"))
    schema = forwarded(spark, root).withColumn("arrival_date", utc_date(F.col("arrival_ts"))).schema
    return spark.read.schema(schema).parquet(paths["forwarded"]).select(*FORWARDED_COLUMNS)
