"""Readers for the relay logs, batch and streaming, always with declared schemas.

A log is either a file or a folder of files.  A streaming read of a single file watches the
folder that holds it and keeps only that file, so the same layouts serve both modes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.messages import reading_ts
from ..schemas import GRPC_RECORDS, MQTT_MESSAGES, TABLES
from .files import is_file


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one relay log with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one relay log with its declared schema."""
    return _scan(spark, TABLES[name], table_path(root, name), "parquet", True, max_files_per_trigger)


def _scan(spark: SparkSession, schema: StructType | str, path: str, fmt: str, streaming: bool,
          max_files_per_trigger: int | None) -> DataFrame:
    reader = (spark.readStream if streaming else spark.read).schema(schema).format(fmt)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if streaming and is_file(spark, path):
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).load(folder or ".")
    return reader.load(path)


def scan_messages(spark: SparkSession, path: str, fmt: str = "parquet", streaming: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw message log rows (msg_id, shard, arrival_ts, topic, payload), copies included.

    ``fmt`` is 'parquet' or 'json' (JSON lines with a base64 ``payload``).
    Nothing is filtered, decoded or validated.
    """
    if fmt not in ("parquet", "json"):
        raise ValueError("fmt must be 'parquet' or 'json'")
    if fmt == "parquet":
        return _scan(spark, MQTT_MESSAGES, path, fmt, streaming, max_files_per_trigger)
    schema = "msg_id bigint, shard string, arrival_ts timestamp, topic string, payload string"
    return _scan(spark, schema, path, fmt, streaming, max_files_per_trigger).withColumn("payload", F.unbase64("payload"))


def wire_records_view(records: DataFrame) -> DataFrame:
    """Wire records with the reading time rebuilt; values are kept as stored.

    ``ts`` is the instant ``ts_seconds`` s + ``ts_nanos`` ns after the epoch,
    rounded down to a microsecond, NULL when the time is unset or Go's zero time.
    Out-of-range nanos enter ``ts`` by the same sum.
    """
    seconds = F.col("timestamp.seconds")
    nanos = F.col("timestamp.nanos")
    return records.select(
        "record_id", "gateway", "producer", "received_ts", "sensor", "value",
        seconds.alias("ts_seconds"), nanos.alias("ts_nanos"),
        F.when(F.col("timestamp").isNull(), F.lit(None).cast("timestamp"))
        .otherwise(reading_ts(seconds, nanos)).alias("ts"),
    )


def scan_wire_records(spark: SparkSession, path: str, streaming: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed wire records from external producers, read with the wire schema."""
    return wire_records_view(_scan(spark, GRPC_RECORDS, path, "parquet", streaming, max_files_per_trigger))
