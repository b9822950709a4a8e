"""Monitoring jobs: traffic, quarantine, queue waits, delivery, sensors, routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports as R
from ..operators.anomalies import sensor_anomalies as anomalies
from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from . import ingest


def event_rate_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """Distinct messages per exact topic and arrival minute."""
    return R.event_rate_by_topic(ingest.messages(spark, root))


def message_copies(spark: SparkSession, root: str) -> DataFrame:
    """Repeated copies in the message log per shard and day."""
    return R.message_copies(ingest.messages(spark, root))


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined messages per day, shard, topic and reason."""
    return R.reject_summary(ingest.reject_messages(spark, root))


def queue_wait_stats(spark: SparkSession, root: str) -> DataFrame:
    """Ingest queue waits per shard and hour."""
    return R.queue_wait_stats(read_table(spark, root, "ingest_queue_log"))


def delivery_rate(spark: SparkSession, root: str) -> DataFrame:
    """Frames written per subscriber and minute."""
    return R.delivery_rate(read_table(spark, root, "outbox_reads"))


def delivery_latency(spark: SparkSession, root: str) -> DataFrame:
    """Exact delivery latency percentiles per subscriber and hour."""
    return R.delivery_latency(read_table(spark, root, "outbox_reads"), ingest.messages(spark, root),
                              read_table(spark, root, "grpc_records"))


def delivery_latency_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delivery latency quantiles per gateway and day."""
    return R.delivery_latency_quantiles_approx(
        read_table(spark, root, "outbox_reads"), ingest.messages(spark, root),
        read_table(spark, root, "grpc_records"), read_table(spark, root, "ingest_shards"))


def ingest_lag(spark: SparkSession, root: str, late_after: str = "60 seconds") -> DataFrame:
    """Arrival lag of readings per shard and hour."""
    return R.ingest_lag(ingest.readings(spark, root), late_after)


def sensor_window_stats(spark: SparkSession, root: str, width: str = "1 minute") -> DataFrame:
    """Per-sensor event-time window statistics."""
    return R.sensor_window_stats(ingest.readings(spark, root), width)


def top_sensors_by_volume(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each day's busiest sensors."""
    return R.top_sensors_by_volume(ingest.readings(spark, root), k)


def distinct_sensors_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct sensors per topic and hour."""
    return R.distinct_sensors_approx(ingest.readings(spark, root))


def sensor_value_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily median and p95 value per sensor."""
    return R.sensor_value_quantiles_approx(ingest.readings(spark, root))


def silent_sensors(spark: SparkSession, root: str, gap: str = "1 hour") -> DataFrame:
    """Gaps longer than ``gap`` between consecutive readings of a sensor."""
    return R.silent_sensors(ingest.readings(spark, root), gap)


def sensor_anomalies(spark: SparkSession, root: str, n: int = 20, k: float = 6) -> DataFrame:
    """Readings far from the sensor's recent values: faulty devices and real alarms."""
    ensure_checkpoint_dir(spark)
    readings = ingest.readings(spark, root).select("sensor", "msg_id", "arrival_ts", "value").checkpoint()
    return anomalies(readings, n, k)


def producer_retry_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of external wire records that repeat an earlier reading, per producer and hour."""
    return R.producer_retry_rate(read_table(spark, root, "grpc_records"))


def validate_wire_records(spark: SparkSession, root: str) -> DataFrame:
    """Contract problems of external wire records."""
    return R.validate_wire_records(read_table(spark, root, "grpc_records"))


def validate_topic_filters(spark: SparkSession, root: str) -> DataFrame:
    """Validity and reason for every subscription filter."""
    return R.validate_topic_filters(read_table(spark, root, "topic_filters"))


def match_topic_filters(spark: SparkSession, root: str) -> DataFrame:
    """Messages routed to every valid subscription filter they match."""
    return R.match_topic_filters(ingest.messages(spark, root), read_table(spark, root, "topic_filters"))


def subscription_match_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages routed per filter and day."""
    return R.subscription_match_counts(ingest.messages(spark, root), read_table(spark, root, "topic_filters"))


def live_queue_drops(spark: SparkSession, root: str) -> DataFrame:
    """Readings the live queue dropped compared with the deterministic quota."""
    return R.live_queue_drops(ingest.readings(spark, root), ingest.admit_readings(spark, root),
                              read_table(spark, root, "ingest_queue_log"))
