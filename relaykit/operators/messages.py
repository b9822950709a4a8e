"""Message-path operators: topic filter, decode, quarantine, wire shape, frames.

All are narrow ``DataFrame -> DataFrame`` transforms (no shuffle) except
:func:`distinct_messages`, which removes logged copies of a message with one
hash aggregation on ``msg_id``.  They run unchanged on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.payloads import decoded
from ..functions.timeparts import instant_micros, normalize_instant, rfc3339_utc
from ..functions.topics import topic_matches
from ..schemas import ZERO_TIME_SECONDS

SENSOR_FILTER = "sensors/#"
MESSAGE_COLUMNS = ["msg_id", "shard", "arrival_ts", "topic", "payload"]
READING_COLUMNS = ["msg_id", "shard", "arrival_ts", "topic", "sensor", "value", "ts", "ts_seconds", "ts_nanos"]


def filter_topics(messages: DataFrame, pattern: str = SENSOR_FILTER) -> DataFrame:
    """Keep messages whose topic matches the MQTT filter ``pattern``.

    Raises :class:`~relaykit.functions.topics.InvalidTopicFilter` for an invalid filter.
    """
    return messages.where(topic_matches(F.col("topic"), pattern))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``msg_id``: rows sharing a msg_id are logged copies."""
    # Copies are identical rows, so a distinct over all columns keeps one of each;
    # it plans as a hash aggregate with a map-side partial step.
    return messages.distinct()


def matched_messages(messages: DataFrame, pattern: str = SENSOR_FILTER) -> DataFrame:
    """Distinct messages on the ingest subscription (filter first, so the scan prunes)."""
    return distinct_messages(filter_topics(messages, pattern))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Attach the decoding result to every message.

    Adds ``reason`` (NULL when the payload decodes) and the reading columns
    ``sensor``, ``value``, ``ts_seconds``, ``ts_nanos`` and ``ts``.  The decoder
    runs once per row; both :func:`decode_messages` and :func:`reject_messages`
    are projections of this result.
    """
    d = messages.withColumn("_d", decoded(F.col("payload")))
    return d.select(
        *[F.col(c) for c in messages.columns],
        F.col("_d.reason").alias("reason"),
        F.col("_d.sensor").alias("sensor"),
        F.col("_d.value").alias("value"),
        F.col("_d.ts_seconds").alias("ts_seconds"),
        F.col("_d.ts_nanos").alias("ts_nanos"),
    ).withColumn("ts", reading_ts(F.col("ts_seconds"), F.col("ts_nanos")))


def reading_ts(seconds: Column, nanos: Column) -> Column:
    """Microsecond timestamp of an instant; NULL for the default (zero) time."""
    is_zero = (seconds == F.lit(ZERO_TIME_SECONDS)) & (nanos == 0)
    return F.when(seconds.isNull() | is_zero, F.lit(None).cast("timestamp")) \
        .otherwise(F.timestamp_micros(instant_micros(seconds, nanos)))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Typed readings of the messages whose payload decodes (absent fields defaulted)."""
    c = classify_messages(messages)
    return c.where(F.col("reason").isNull()).select(*READING_COLUMNS)


def reject_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload does not decode, with the first reason that applies."""
    c = classify_messages(messages)
    return c.where(F.col("reason").isNotNull()).select(*MESSAGE_COLUMNS, "reason")


def wire_time(seconds: Column, nanos: Column) -> Column:
    return F.struct(seconds.cast("bigint").alias("seconds"), nanos.cast("int").alias("nanos"))


def to_wire_records(readings: DataFrame) -> DataFrame:
    """Wire records: the three reading fields with the time as (seconds, nanos)."""
    return readings.select(
        "msg_id", "shard", "arrival_ts", "sensor", "value",
        wire_time(F.col("ts_seconds"), F.col("ts_nanos")).alias("timestamp"),
    )


def is_finite(value: Column) -> Column:
    return ~(F.isnan(value) | (F.abs(value) == F.lit(float("inf"))))


def frame_text(sensor: Column, value: Column, seconds: Column, nanos: Column) -> Column:
    """Client JSON frame of a wire record, leaving out zero-valued fields.

    ``sensor`` is omitted when '', ``value`` when 0, ``seconds``/``nanos`` when 0,
    and ``timestamp`` when the record has no time.  A non-finite value cannot be
    encoded, so the frame is the empty string.
    """
    ts = F.when(seconds.isNull() & nanos.isNull(), F.lit(None)).otherwise(
        F.struct(F.nullif(seconds, F.lit(0)).alias("seconds"), F.nullif(nanos, F.lit(0)).alias("nanos")))
    body = F.struct(
        F.nullif(sensor, F.lit("")).alias("sensor"),
        F.when(value == 0, F.lit(None)).otherwise(value).alias("value"),
        ts.alias("timestamp"),
    )
    return F.when(value.isNotNull() & ~is_finite(value), F.lit("")).otherwise(F.to_json(body))


def render_frames(records: DataFrame) -> DataFrame:
    """Frames of hub input rows (``merge_sources`` shape): frame_id, gateway, offered_ts, frame."""
    return records.select(
        "frame_id", "gateway", "offered_ts",
        frame_text(F.col("sensor"), F.col("value"), F.col("ts_seconds"), F.col("ts_nanos")).alias("frame"),
    )


def payload_text(sensor: Column, value: Column, seconds: Column, nanos: Column) -> Column:
    """Publisher JSON payload: all three keys always present, RFC 3339 UTC time.

    ``seconds``/``nanos`` are normalized first (nanos carried into seconds).  A
    non-finite value cannot be encoded, so the payload is the empty string.
    """
    s, n = normalize_instant(seconds, nanos)
    body = F.struct(
        sensor.alias("sensor"),
        value.alias("value"),
        rfc3339_utc(s, n).alias("timestamp"),
    )
    return F.when(~is_finite(value), F.lit("")).otherwise(F.to_json(body, {"ignoreNullFields": "false"}))


def encode_messages(records: DataFrame, topic: str = "sensors/temperature") -> DataFrame:
    """Encode wire records (``grpc_records`` shape) as publisher messages.

    A NULL ``timestamp`` means the epoch.
    """
    seconds = F.coalesce(F.col("timestamp.seconds"), F.lit(0).cast("bigint"))
    nanos = F.coalesce(F.col("timestamp.nanos"), F.lit(0))
    return records.select(
        "record_id",
        F.lit(topic).alias("topic"),
        payload_text(F.col("sensor"), F.col("value"), seconds, nanos).alias("payload"),
    )


def canonicalize_messages(readings: DataFrame) -> DataFrame:
    """Rewrite decoded readings as the canonical publisher payload."""
    return readings.select(
        "msg_id", "topic",
        payload_text(F.col("sensor"), F.col("value"), F.col("ts_seconds"), F.col("ts_nanos")).alias("payload"),
    )


def client_frames(readings: DataFrame) -> DataFrame:
    """Frames a connected client receives for decoded readings when nothing is dropped."""
    return readings.select(
        "msg_id", "arrival_ts",
        frame_text(F.col("sensor"), F.col("value"), F.col("ts_seconds"), F.col("ts_nanos")).alias("frame"),
    )
