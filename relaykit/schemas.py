"""Declared schemas of the relay logs and of the tables the jobs produce.

Reads always pass these schemas, so nothing is inferred and streaming reads of
the same folders agree with batch reads.
"""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

WIRE_TIME = StructType([StructField("seconds", LongType()), StructField("nanos", IntegerType())])

MQTT_MESSAGES = StructType([
    StructField("msg_id", LongType()),
    StructField("shard", StringType()),
    StructField("arrival_ts", TimestampType()),
    StructField("topic", StringType()),
    StructField("payload", BinaryType()),
])

INGEST_SHARDS = StructType([
    StructField("shard", StringType()),
    StructField("gateway", StringType()),
    StructField("queue_size", IntegerType()),
    StructField("workers", IntegerType()),
    StructField("started_ts", TimestampType()),
])

INGEST_QUEUE_LOG = StructType([
    StructField("msg_id", LongType()),
    StructField("shard", StringType()),
    StructField("enqueued_ts", TimestampType()),
    StructField("dequeued_ts", TimestampType()),
])

GRPC_RECORDS = StructType([
    StructField("record_id", LongType()),
    StructField("gateway", StringType()),
    StructField("producer", StringType()),
    StructField("received_ts", TimestampType()),
    StructField("sensor", StringType()),
    StructField("value", DoubleType()),
    StructField("timestamp", WIRE_TIME),
])

WS_CONTROL = StructType([
    StructField("ctl_id", LongType()),
    StructField("subscriber_id", LongType()),
    StructField("action", StringType()),
    StructField("ts", TimestampType()),
    StructField("gateway", StringType()),
])

OUTBOX_READS = StructType([
    StructField("read_id", LongType()),
    StructField("subscriber_id", LongType()),
    StructField("msg_id", LongType()),
    StructField("taken_ts", TimestampType()),
])

TOPIC_FILTERS = StructType([
    StructField("filter_id", LongType()),
    StructField("consumer", StringType()),
    StructField("filter_text", StringType()),
    StructField("created_ts", TimestampType()),
])

HUB_STALLS = StructType([
    StructField("stall_id", LongType()),
    StructField("gateway", StringType()),
    StructField("stalled_ts", TimestampType()),
    StructField("resumed_ts", TimestampType()),
])

TABLES = {
    "mqtt_messages": MQTT_MESSAGES,
    "ingest_shards": INGEST_SHARDS,
    "ingest_queue_log": INGEST_QUEUE_LOG,
    "grpc_records": GRPC_RECORDS,
    "ws_control": WS_CONTROL,
    "outbox_reads": OUTBOX_READS,
    "topic_filters": TOPIC_FILTERS,
    "hub_stalls": HUB_STALLS,
}

# Seconds of Go's zero time, 0001-01-01T00:00:00Z, the default reading instant.
ZERO_TIME_SECONDS = -62135596800
