"""Storage jobs: publish to topic folders, forward and persist readings,
keyed merges into current-state tables, and reprocessing of chosen days.

Jobs that keep a table take its folder as ``table`` and can run again on it, with the same
log or with a later one; without it they start a new one.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparts import utc_date
from ..operators import admission as A
from ..operators import messages as M
from ..operators import reports as R
from ..session import fresh_dir
from ..sources import sinks
from ..sources.tables import read_table
from . import ingest


def publish_messages(spark: SparkSession, root: str) -> DataFrame:
    """Append the whole message log under topic folders and read it back."""
    out = fresh_dir(spark, "published")
    sinks.publish_messages(ingest.messages(spark, root).select("msg_id", "topic", "payload"), out)
    return sinks.read_published(spark, out)


def publish_readings(spark: SparkSession, root: str, topic: str = "sensors/temperature") -> DataFrame:
    """Encode external readings as publisher messages and append them to a topic-partitioned log."""
    out = fresh_dir(spark, "generated")
    sinks.publish_messages(M.encode_messages(read_table(spark, root, "grpc_records"), topic), out)
    return sinks.read_published(spark, out, id_col="record_id", payload_type="string")


def forward_readings(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write forwarded wire records partitioned by arrival date and read them back."""
    table = table or fresh_dir(spark, "forwarded")
    rows = wire_store_rows(ingest.forwarded(spark, root))
    sinks.forward_readings(rows, table)
    return spark.read.schema(rows.schema).parquet(table)


def wire_store_rows(forwarded: DataFrame) -> DataFrame:
    return forwarded.select(
        "msg_id", "shard", "arrival_ts", "sensor", "value",
        M.wire_time(F.col("ts_seconds"), F.col("ts_nanos")).alias("timestamp"),
        utc_date(F.col("arrival_ts")).alias("arrival_date"))


def persist_rows(readings: DataFrame) -> DataFrame:
    day = F.call_function("div", F.col("ts_seconds") - F.pmod(F.col("ts_seconds"), F.lit(86400)), F.lit(86400))
    return readings.select(*M.READING_COLUMNS, F.date_from_unix_date(day.cast("int")).alias("reading_date"))


def persist_readings(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Decoded readings inserted into a store keyed by msg_id and partitioned by reading date."""
    table = table or fresh_dir(spark, "readings")
    rows = persist_rows(ingest.readings(spark, root))
    sinks.insert_new_keys(spark, rows, table, "msg_id", "reading_date")
    return spark.read.schema(rows.schema).parquet(table)


def upsert_latest(batch: DataFrame, table: str) -> None:
    """Upsert a batch of readings into the latest-reading-per-sensor table; known messages add nothing."""
    rows = batch.where((F.col("sensor") != "") & F.col("ts").isNotNull()).select(
        "msg_id", "sensor", "value", "ts", "ts_seconds", "ts_nanos", "arrival_ts")
    sinks.merge_once(rows, table, "msg_id", R.latest_readings, R.merge_latest)


def latest_reading_per_sensor(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Current-state table of each sensor's latest reading after the log was upserted into it."""
    table = table or fresh_dir(spark, "latest")
    upsert_latest(ingest.readings(spark, root), table)
    return sinks.read_merged(spark, table)


def merge_catalog(batch: DataFrame, table: str) -> None:
    """Merge a batch of readings into the sensor catalog; known messages add nothing."""
    rows = batch.where(F.col("sensor") != "").select("msg_id", "sensor", "shard", "arrival_ts", "topic")
    sinks.merge_once(rows, table, "msg_id", R.catalog_rows, R.merge_catalog_rows)


def sensor_catalog(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Sensor dimension table after the log was merged into it."""
    table = table or fresh_dir(spark, "sensors")
    merge_catalog(ingest.readings(spark, root), table)
    return R.catalog(sinks.read_merged(spark, table))


def reprocess_days(spark: SparkSession, root: str, days: Iterable[date] | None = None,
                   table: str | None = None) -> DataFrame:
    """Run ingestion again for the given UTC arrival dates (all dates of the log by default) and
    replace only their partitions of the forwarded records.  Returns those partitions."""
    table = table or fresh_dir(spark, "reprocess")
    messages = ingest.messages(spark, root).withColumn("_day", utc_date(F.col("arrival_ts")))
    if days is None:  # one value per day of the log
        days = [r[0] for r in messages.select("_day").where(F.col("_day").isNotNull()).distinct().collect()]
    days = sorted(set(days))
    classified = M.classify_messages(M.matched_messages(messages.where(F.col("_day").isin(days)).drop("_day")))
    rows = A.classify_admission(classified, read_table(spark, root, "ingest_shards")).where(F.col("fate") == "processed") \
        .select(*ingest.FORWARDED_COLUMNS, utc_date(F.col("arrival_ts")).alias("arrival_date"))
    sinks.replace_days(rows, table, days)
    return spark.read.schema(rows.schema).parquet(table).where(F.col("arrival_date").isin(days))
