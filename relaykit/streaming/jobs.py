"""Streaming relay jobs: decode and quarantine, the per-shard quota, counters,
status ticks, the whole ingestion relay, per-sensor window statistics, and
subscriber sessions and idle expiry.

Each job reads its log as a stream with the declared schema (a few files per
trigger), keeps its stores and results under one folder, and is restartable from
its checkpoint: see :mod:`relaykit.streaming.incremental`.
"""

from __future__ import annotations

from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparts import MICROS, floor_div, interval_micros, utc_date
from ..operators import admission as A
from ..operators import messages as M
from ..operators import reports as R
from ..operators import subscribers as S
from ..sources.files import exists, names_in
from ..sources.sinks import insert_new_keys
from ..sources.tables import read_stream, read_table
from .incremental import (overwrite_partitions, partition_values, read_parts, read_replaced, read_result,
                          replace_partitions, run_gathered, touched)

HOUR, DAY = MICROS["hour"], MICROS["day"]
JUDGED_COLUMNS = ["msg_id", "shard", "arrival_ts"]
FORWARDED_COLUMNS = ["msg_id", "shard", "arrival_ts", "topic", "sensor", "value", "ts_seconds", "ts_nanos"]
SUBSCRIBER_BUCKETS = 64
FRAME_COLUMNS = ["frame_id", "gateway", "offered_ts", "frame"]
CONTROL_COLUMNS = ["action", "ctl_id", "gateway", "subscriber_id", "ts"]


# Schemas of the result tables, for reading a result the stream never wrote.
READINGS_DDL = ("msg_id bigint, shard string, arrival_ts timestamp, topic string, sensor string, value double, "
                "ts timestamp, ts_seconds bigint, ts_nanos int")
QUARANTINE_DDL = "msg_id bigint, shard string, arrival_ts timestamp, topic string, payload binary, reason string"
FATED_DDL = ("msg_id bigint, shard string, arrival_ts timestamp, topic string, sensor string, value double, "
             "ts timestamp, ts_seconds bigint, ts_nanos int, reason string, window_start timestamp, rank bigint, "
             "fate string")
COUNTS_DDL = "shard string, arrival_date date, matched bigint, rejected bigint, processed bigint, dropped bigint"
FORWARDED_DDL = ("msg_id bigint, shard string, arrival_ts timestamp, topic string, sensor string, value double, "
                 "ts_seconds bigint, ts_nanos int")
STATS_DDL = ("sensor string, window_start timestamp, window_end timestamp, readings bigint, min_value double, "
             "max_value double, avg_value double")
SESSIONS_DDL = "subscriber_id bigint, gateway string, start_ts timestamp, end_ts timestamp"
IDLE_DDL = "subscriber_id bigint, start_ts timestamp, expire_ts timestamp, heartbeats bigint"
FAN_OUT_DDL = "subscriber_id bigint, start_ts timestamp, frame_id bigint, offered_ts timestamp, frame string"
CUTS_DDL = "subscriber_id bigint, start_ts timestamp, cut_ts timestamp, cut_frame_id bigint, lost bigint"
DELIVERED_DDL = ("subscriber_id bigint, start_ts timestamp, frame_id bigint, offered_ts timestamp, frame string, "
                 "seq bigint")


def _day_id(ts: str):
    return floor_div(F.unix_micros(F.col(ts)), DAY)


def _spread(messages: DataFrame) -> DataFrame:
    """Messages dealt out to all cores: a micro-batch of one file would be decoded in one task."""
    return messages.repartition(messages.sparkSession.sparkContext.defaultParallelism)


def _subscriber_bucket():
    return F.pmod(F.xxhash64("subscriber_id"), F.lit(SUBSCRIBER_BUCKETS))


class IngestStream:
    """Ingestion state for a message stream, kept under ``base``.

    Results, by arrival date: ``readings`` and ``quarantine`` (insert-only), and with
    admission ``fated`` (every matched message with its fate), ``counts`` (per shard
    and day), ``forwarded`` (admitted wire records) and, by batch, ``changes`` (what was
    added to these records, and what was taken back because an earlier reading came late).
    Quota windows never cross a day, so recomputing the touched days from the readings
    and rejects gives the same fates as one pass over the whole log.

    A job keeps only what its results need.  Without ``changes`` it has no such log, and
    without ``records`` no forwarded records either: readings, rejects and fates
    then have only the columns in ``JUDGED_COLUMNS``, the reason and the verdict, which is enough
    for the quota, counters and status ticks.  A job resumes with the settings it began with.
    """

    def __init__(self, spark: SparkSession, base: str, shards: DataFrame | None = None, admission: bool = True,
                 per: str = "5 seconds", pattern: str = M.SENSOR_FILTER, records: bool = True, changes: bool = True):
        if admission and HOUR % interval_micros(per):
            raise ValueError("the admission window must divide an hour")
        self.spark, self.base, self.shards = spark, base, shards
        self.admission, self.per, self.pattern = admission, per, pattern
        self.records, self.keeps_changes = records, records and changes

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def classified(self, messages: DataFrame) -> DataFrame:
        """Messages on the subscription with their readings; rejected ones keep their payload."""
        c = M.classify_messages(_spread(M.filter_topics(messages, self.pattern)))
        if not self.records:
            return c.select(*JUDGED_COLUMNS, "reason")
        return c.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))

    def process(self, classified: DataFrame, batch_id: int) -> None:
        spark = self.spark
        b = classified.withColumn("arrival_date", utc_date(F.col("arrival_ts")))
        readings, rejects = (M.READING_COLUMNS, M.MESSAGE_COLUMNS) if self.records else (JUDGED_COLUMNS, JUDGED_COLUMNS)
        insert_new_keys(spark, b.where(F.col("reason").isNull()).select(*readings, "arrival_date"),
                        self.path("readings"), "msg_id", "arrival_date")
        insert_new_keys(spark, b.where(F.col("reason").isNotNull()).select(*rejects, "reason", "arrival_date"),
                        self.path("quarantine"), "msg_id", "arrival_date")
        days = touched(b, "arrival_date") if self.admission else []
        if not days:
            return
        of_days = F.col("arrival_date").isin(days)
        seen = read_result(spark, self.path("readings"), f"{READINGS_DDL}, arrival_date date").where(of_days).unionByName(
            read_result(spark, self.path("quarantine"), f"{QUARANTINE_DDL}, arrival_date date").where(of_days).drop("payload"),
            allowMissingColumns=True)
        overwrite_partitions(A.classify_admission(seen, self.shards, self.per), self.path("fated"), "arrival_date")
        fated = read_parts(spark, self.path("fated"), "arrival_date", days)
        overwrite_partitions(A.count_fates(fated, ["shard", "arrival_date"]), self.path("counts"), "arrival_date")
        if not self.records:
            return
        forwarded = fated.where(F.col("fate") == "processed").select(*FORWARDED_COLUMNS, "arrival_date")
        if self.keeps_changes:
            self._log_changes(forwarded, days, batch_id)
        overwrite_partitions(forwarded, self.path("forwarded"), "arrival_date")

    def _log_changes(self, new: DataFrame, days: list, batch_id: int) -> None:
        """Write how the forwarded records of ``days`` change, before they do.

        A batch that runs again finds its changes complete, or else the records as they were.
        """
        path = f"{self.path('changes')}/batch_id={batch_id}"
        if exists(self.spark, f"{path}/_SUCCESS"):
            return
        new = new.drop("arrival_date")
        if not names_in(self.spark, self.path("forwarded")):
            new.withColumn("added", F.lit(True)).write.mode("overwrite").parquet(path)
            return
        old = self.spark.read.parquet(self.path("forwarded"))
        old = old.where(F.col("arrival_date").isin(days)).select(*FORWARDED_COLUMNS)
        added, gone = new.join(old, "msg_id", "left_anti"), old.join(new, "msg_id", "left_anti")
        added.withColumn("added", F.lit(True)).unionByName(gone.withColumn("added", F.lit(False))).write.mode("overwrite").parquet(path)

    def changes(self, files_per_trigger: int = 10) -> DataFrame:
        """The forwarded records as a stream of rows that are ``added`` or, if that is false, taken back.

        A record that was taken back never returns.
        """
        return self.spark.readStream.schema(f"{FORWARDED_DDL}, added boolean, batch_id bigint").option(
            "maxFilesPerTrigger", str(files_per_trigger)).parquet(self.path("changes")).drop("batch_id")

    # ---- results -------------------------------------------------------
    def readings(self) -> DataFrame:
        return read_result(self.spark, self.path("readings"), READINGS_DDL).select(*M.READING_COLUMNS)

    def quarantine(self) -> DataFrame:
        return read_result(self.spark, self.path("quarantine"), QUARANTINE_DDL).select(*M.MESSAGE_COLUMNS, "reason")

    def fated(self) -> DataFrame:
        return read_result(self.spark, self.path("fated"), FATED_DDL).drop("arrival_date")

    def admission_rows(self) -> DataFrame:
        return self.fated().where(F.col("fate") != "rejected").select(
            "msg_id", "shard", "window_start", "rank", (F.col("fate") == "processed").alias("admitted"))

    def counters(self) -> DataFrame:
        c = read_result(self.spark, self.path("counts"), COUNTS_DDL)
        return c.groupBy("shard").agg(*[F.sum(x).cast("bigint").alias(x) for x in
                                        ["matched", "rejected", "processed", "dropped"]])

    def forwarded(self) -> DataFrame:
        return read_result(self.spark, self.path("forwarded"), FORWARDED_DDL).select(*FORWARDED_COLUMNS)


def _messages_stream(spark: SparkSession, root: str, files_per_trigger: int) -> DataFrame:
    return read_stream(spark, root, "mqtt_messages", files_per_trigger)


def run_ingest_stream(spark: SparkSession, root: str, base: str, admission: bool = True,
                      files_per_trigger: int = 1, stream: DataFrame | None = None,
                      stop: Event | None = None, records: bool = True, changes: bool = True) -> IngestStream:
    """Run (or resume) the ingestion stream over ``root``'s message log into ``base``.

    ``records`` and ``changes`` say what it keeps: see :class:`IngestStream`.

    It ends with the present input or, if ``stop`` is given, goes on until that is set.
    """
    shards = read_table(spark, root, "ingest_shards") if admission else None
    job = IngestStream(spark, base, shards, admission, records=records, changes=changes)
    src = stream if stream is not None else _messages_stream(spark, root, files_per_trigger)
    run_gathered(src, job.process, base, stop, job.classified)
    return job


class SensorStatsStream:
    """Per-sensor event-time window statistics kept under ``base``.

    Store: readings with a sensor and a time, keyed by msg_id and partitioned by
    the day of the reading's own time; windows never cross a day, so the
    touched days are recomputed whole.  Late readings, hours or days behind,
    update their own window.
    """

    def __init__(self, spark: SparkSession, base: str, width: str = "1 minute"):
        if HOUR % interval_micros(width):
            raise ValueError("the window width must divide an hour")
        self.spark, self.base, self.width = spark, base, width

    @staticmethod
    def readings(messages: DataFrame) -> DataFrame:
        """The readings that have a sensor and a time."""
        return M.decode_messages(_spread(M.filter_topics(messages))).where((F.col("sensor") != "") & F.col("ts").isNotNull()) \
            .select("msg_id", "sensor", "value", "ts", _day_id("ts").alias("ts_day"))

    def process(self, readings: DataFrame, batch_id: int) -> None:
        insert_new_keys(self.spark, readings, f"{self.base}/readings", "msg_id", "ts_day")
        days = touched(readings, "ts_day")
        if days:
            store = read_parts(self.spark, f"{self.base}/readings", "ts_day", days)
            stats = R.sensor_window_stats(store, self.width).withColumn("ts_day", _day_id("window_start"))
            overwrite_partitions(stats, f"{self.base}/stats", "ts_day")

    def stats(self) -> DataFrame:
        return read_result(self.spark, f"{self.base}/stats", STATS_DDL).drop("ts_day")


class ControlStream:
    """Subscriber sessions and idle expiry from the control stream, kept under ``base``.

    Store: control rows keyed by ctl_id and partitioned by a hash bucket of the
    subscriber, so a subscriber's whole history sits in one bucket; sessions are
    recomputed for touched buckets.  Idle expiry depends on the latest control
    time (the horizon for open sessions), so it is recomputed over the store.
    """

    def __init__(self, spark: SparkSession, base: str, timeout: str = "60 seconds", idle: bool = True):
        self.spark, self.base, self.timeout, self.idle = spark, base, timeout, idle

    def process(self, batch: DataFrame, batch_id: int) -> None:
        b = batch.withColumn("bucket", F.pmod(F.xxhash64("subscriber_id"), F.lit(SUBSCRIBER_BUCKETS))).persist()
        try:
            insert_new_keys(self.spark, b, f"{self.base}/control", "ctl_id", "bucket")
            buckets = touched(b, "bucket")
            if buckets:
                store = read_parts(self.spark, f"{self.base}/control", "bucket", buckets)
                sessions = S.subscriber_sessions(store.drop("bucket")) \
                    .withColumn("bucket", F.pmod(F.xxhash64("subscriber_id"), F.lit(SUBSCRIBER_BUCKETS)))
                overwrite_partitions(sessions, f"{self.base}/sessions", "bucket")
                if self.idle:
                    control = self.spark.read.parquet(f"{self.base}/control").drop("bucket")
                    current = self.spark.read.parquet(f"{self.base}/sessions").drop("bucket")
                    S.idle_expiry(control, current, self.timeout).write.mode("overwrite").parquet(f"{self.base}/idle")
        finally:
            b.unpersist()

    def sessions(self) -> DataFrame:
        return read_result(self.spark, f"{self.base}/sessions", SESSIONS_DDL).drop("bucket")

    def idle_rows(self) -> DataFrame:
        return read_result(self.spark, f"{self.base}/idle", IDLE_DDL)



class QueueStream:
    """The queue backlog gauge from the queue log stream, kept under ``base``.

    Store: distinct queue rows keyed by msg_id, partitioned by enqueue day.
    State: the additive gauge changes and the bounds of each enqueue day, by
    shard, recomputed for the days a micro-batch touches (a partition depends
    on its store partition alone).  The gauge is a running sum over the summed
    changes, one row per shard and tick with a change, so late rows and rows
    still waiting at the end of input count at every tick they wait.
    """

    def __init__(self, spark: SparkSession, base: str, shards: DataFrame, every: str = "5 seconds"):
        self.spark, self.base, self.shards, self.every = spark, base, shards, every

    def process(self, batch: DataFrame, batch_id: int) -> None:
        b = batch.withColumn("day_id", _day_id("enqueued_ts")).persist()
        try:
            insert_new_keys(self.spark, b, f"{self.base}/queue", "msg_id", "day_id")
            days = touched(b, "day_id")
            if days:
                store = read_parts(self.spark, f"{self.base}/queue", "day_id", days)
                changes = A.queue_changes(store, self.every, keys=["day_id"]) \
                    .groupBy("day_id", "shard", "tick").agg(F.sum("delta").alias("delta"))
                overwrite_partitions(changes, f"{self.base}/changes", "day_id")
                overwrite_partitions(A.queue_bounds(store, keys=["day_id"]), f"{self.base}/bounds", "day_id")
        finally:
            b.unpersist()

    def gauge(self) -> DataFrame:
        changes = self.spark.read.parquet(f"{self.base}/changes")
        bounds = self.spark.read.parquet(f"{self.base}/bounds").groupBy("shard").agg(
            F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        return A.gauge_from_changes(changes, bounds, self.shards, self.every)


def frames_and_control(frames: DataFrame, control: DataFrame) -> DataFrame:
    """One stream of frame rows and control rows (``kind`` tells them apart)."""
    f = frames.select(*FRAME_COLUMNS).withColumn("kind", F.lit("frame"))
    c = control.select(*CONTROL_COLUMNS).withColumn("kind", F.lit("control"))
    return f.unionByName(c, allowMissingColumns=True)


class FanOutStream:
    """Frames fanned out to the sessions connected at their moment, kept under ``base``.

    Stores: frames keyed by frame_id (by offered day) and control rows keyed by
    ctl_id (by subscriber bucket); sessions by subscriber bucket.  A micro-batch
    recomputes the fan-out of the days that received frames and of the days
    covered by sessions that changed (a late register opens a session for frames
    already seen; a late unregister shortens one), and replaces exactly those
    days of the result.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def _current_sessions(self, buckets: list) -> DataFrame:
        control = read_parts(self.spark, self.path("control"), "bucket", buckets).drop("bucket")
        return S.subscriber_sessions(control).withColumn("bucket", _subscriber_bucket())

    def _changed_days(self, new: DataFrame, buckets: list, horizon_day: int) -> list:
        """Hours covered by ``new`` sessions of ``buckets`` that differ from the stored ones."""
        spark = self.spark
        old = read_parts(spark, self.path("sessions"), "bucket", buckets)
        changed = new if old is None else new.exceptAll(old).unionByName(old.exceptAll(new))
        last = F.coalesce(floor_div(F.unix_micros(F.col("end_ts")) - F.lit(1), DAY), F.lit(horizon_day))
        days = changed.select(F.explode(F.sequence(_day_id("start_ts"), F.greatest(
            _day_id("start_ts"), F.least(last, F.lit(horizon_day))))).alias("h")).distinct()
        return sorted(r[0] for r in days.collect() if r[0] <= horizon_day)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        b = batch.persist()
        try:
            fr = b.where(F.col("kind") == "frame").select(*FRAME_COLUMNS).withColumn("day_id", _day_id("offered_ts"))
            ct = b.where(F.col("kind") == "control").select(*CONTROL_COLUMNS).withColumn("bucket", _subscriber_bucket())
            insert_new_keys(spark, fr, self.path("frames"), "frame_id", "day_id")
            insert_new_keys(spark, ct, self.path("control"), "ctl_id", "bucket")
            frame_days = partition_values(spark, self.path("frames"), "day_id")
            days = set(touched(fr, "day_id"))
            buckets = touched(ct, "bucket")
            new = self._current_sessions(buckets) if buckets else None
            if buckets and frame_days:
                days |= set(self._changed_days(new, buckets, frame_days[-1]))
            if days:
                self._replace_days(sorted(days), new, buckets)
            # Last, so that a batch that failed before this finds the same changes again.
            if buckets:
                overwrite_partitions(new, self.path("sessions"), "bucket")
        finally:
            b.unpersist()

    def _replace_days(self, days: list, new: DataFrame | None, buckets: list) -> None:
        """Fan out the frames of ``days`` to the stored sessions, with ``new`` ones for ``buckets``."""
        spark = self.spark
        lo, hi = days[0] * DAY, (days[-1] + 1) * DAY
        frames = read_parts(spark, self.path("frames"), "day_id", days).drop("day_id")
        sessions = new
        if partition_values(spark, self.path("sessions"), "bucket"):
            stored = spark.read.parquet(self.path("sessions"))
            sessions = stored if new is None else stored.where(~F.col("bucket").isin(buckets)).unionByName(new)
        if sessions is None:
            fan = spark.createDataFrame([], "subscriber_id bigint, start_ts timestamp, frame_id bigint, "
                                            "offered_ts timestamp, frame string")
        else:
            sessions = sessions.drop("bucket").where((F.unix_micros("start_ts") < F.lit(hi))
                                                     & (F.col("end_ts").isNull() | (F.unix_micros("end_ts") > F.lit(lo))))
            fan = S.fan_out(frames, sessions, horizon_micros=hi, since_micros=lo)
        replace_partitions(spark, fan.withColumn("day_id", _day_id("offered_ts")), self.path("fan_out"), "day_id", days)

    def fan_out(self) -> DataFrame:
        return read_replaced(self.spark, self.path("fan_out"), FAN_OUT_DDL).drop("day_id")


class SlowSubscriberStream:
    """Slow-subscriber cuts from a stream of offers and outbox reads, kept under ``base``.

    Stores: offers keyed by (subscriber_id, start_ts, frame_id) and reads keyed by
    read_id, both by subscriber bucket, so a subscriber's whole history sits in
    one bucket.  Cuts are recomputed for the buckets a micro-batch touches and
    those buckets of the result are replaced (a late read can undo a cut).
    """

    OFFER_KEY = ["subscriber_id", "start_ts", "frame_id"]

    def __init__(self, spark: SparkSession, base: str, buffer: int = 256):
        self.spark, self.base, self.buffer = spark, base, buffer

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        b = batch.withColumn("bucket", _subscriber_bucket()).persist()
        try:
            offers = b.where(F.col("kind") == "offer").select(*self.OFFER_KEY, "offered_ts", "bucket")
            reads = b.where(F.col("kind") == "read").select("read_id", "subscriber_id", "msg_id", "taken_ts", "bucket")
            insert_new_keys(spark, offers, self.path("offers"), self.OFFER_KEY, "bucket")
            insert_new_keys(spark, reads, self.path("reads"), "read_id", "bucket")
            buckets = touched(b, "bucket")
            if not buckets or not partition_values(spark, self.path("offers"), "bucket"):
                return
            o = read_parts(spark, self.path("offers"), "bucket", buckets).drop("bucket")
            r = read_parts(spark, self.path("reads"), "bucket", buckets)
            r = r.drop("bucket") if r is not None else spark.createDataFrame(
                [], "read_id bigint, subscriber_id bigint, msg_id bigint, taken_ts timestamp")
            cuts = S.outbox_cuts(o, r, self.buffer).withColumn("bucket", _subscriber_bucket())
            replace_partitions(spark, cuts, self.path("cuts"), "bucket", buckets)
        finally:
            b.unpersist()

    def cuts(self) -> DataFrame:
        return read_replaced(self.spark, self.path("cuts"), CUTS_DDL).drop("bucket")


def offers_and_reads(offers: DataFrame, reads: DataFrame) -> DataFrame:
    """One stream of fan-out offers and outbox reads (``kind`` tells them apart)."""
    o = offers.select("subscriber_id", "start_ts", "frame_id", "offered_ts").withColumn("kind", F.lit("offer"))
    r = reads.select("read_id", "subscriber_id", "msg_id", "taken_ts").withColumn("kind", F.lit("read"))
    return o.unionByName(r, allowMissingColumns=True)


def gateway_input(frames: DataFrame, control: DataFrame, reads: DataFrame) -> DataFrame:
    """One stream of frames, control rows and outbox reads (``kind`` tells them apart).

    Where ``frames`` has a column ``added`` that is false, the frame is taken back.
    """
    r = reads.select("read_id", "subscriber_id", "msg_id", "taken_ts").withColumn("kind", F.lit("read"))
    both = frames_and_control(frames, control)
    if "added" in frames.columns:
        gone = frames.where(~F.col("added")).select("frame_id", "offered_ts").withColumn("kind", F.lit("withdrawn"))
        both = frames_and_control(frames.where("added"), control).unionByName(gone, allowMissingColumns=True)
    return both.unionByName(r, allowMissingColumns=True)


class GatewayStream:
    """The gateway kept up to date from frame, control and outbox-read streams, under ``base``.

    Stores: frames and those taken back (by offered day), control rows and reads
    (by subscriber bucket).  Derived tables, each replaced only where a micro-batch changes it:

    * ``admitted``: frames within the hub quota, per offered day (quota windows
      never cross an day);
    * ``effective``: sessions ended at unregister or at the idle deadline, per
      bucket.  The idle horizon is the latest control time, so when it moves,
      buckets with open sessions are recomputed too;
    * ``offers``: admitted frames fanned out to effective sessions, per day,
      for days with new frames or covered by a changed session;
    * ``delivered``: per bucket, each session's offers before its slow-subscriber
      cut, numbered in order (``seq``), for buckets with new reads, changed
      sessions or changed offers.

    After all input, ``delivered`` equals the batch gateway run over all rows.
    A batch finds what it has to do by comparing with the stored tables, so each table is saved
    after those that follow from it: a batch that failed in between finds the same again.
    """

    def __init__(self, spark: SparkSession, base: str, capacity: int = 1024, buffer: int = 256,
                 timeout: str = "60 seconds"):
        self.spark, self.base = spark, base
        self.capacity, self.buffer, self.timeout = capacity, buffer, timeout

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def _horizon(self) -> int | None:
        return self.spark.read.parquet(self.path("control")).agg(F.max(F.unix_micros("ts"))).first()[0]

    def _updated(self, name: str, col: str, new: DataFrame | None, values: list) -> DataFrame | None:
        """A stored table as it will be with ``new`` in its partitions ``values``; None without any rows."""
        if not partition_values(self.spark, self.path(name), col):
            return new
        stored = read_replaced(self.spark, self.path(name))
        return stored if new is None else stored.where(~F.col(col).isin(values)).unionByName(new)

    def _effective(self, buckets: list, horizon: int, horizon_day: int) -> tuple[DataFrame, list, list]:
        """Effective sessions of ``buckets``, with the days and buckets where they differ from the stored ones."""
        spark = self.spark
        control = read_parts(spark, self.path("control"), "bucket", buckets).drop("bucket")
        sessions = S.subscriber_sessions(control)
        idle = S.idle_expiry(control, sessions, self.timeout, horizon)
        new = sessions.join(idle.select("subscriber_id", "start_ts", "expire_ts"), ["subscriber_id", "start_ts"], "left") \
            .select("subscriber_id", "gateway", "start_ts",
                    F.coalesce(F.col("expire_ts"), F.col("end_ts")).alias("end_ts"),
                    F.col("end_ts").isNull().alias("open")) \
            .withColumn("bucket", _subscriber_bucket()).persist()
        old = read_replaced(spark, self.path("effective")).where(F.col("bucket").isin(buckets)) \
            if partition_values(spark, self.path("effective"), "bucket") else None
        changed = (new if old is None else new.exceptAll(old).unionByName(old.exceptAll(new))).persist()
        last = F.coalesce(floor_div(F.unix_micros(F.col("end_ts")) - F.lit(1), DAY), F.lit(horizon_day))
        days = changed.select(F.explode(F.sequence(_day_id("start_ts"), F.greatest(
            _day_id("start_ts"), F.least(last, F.lit(horizon_day))))).alias("h")).distinct()
        found = sorted(r[0] for r in days.collect()), touched(changed, "bucket")
        changed.unpersist()
        return new, *found

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        b = batch.persist()
        new_sessions = new_offers = None
        recompute = set()
        try:
            fr = b.where(F.col("kind") == "frame").select(*FRAME_COLUMNS).withColumn("day_id", _day_id("offered_ts"))
            ct = b.where(F.col("kind") == "control").select(*CONTROL_COLUMNS).withColumn("bucket", _subscriber_bucket())
            rd = b.where(F.col("kind") == "read").select("read_id", "subscriber_id", "msg_id", "taken_ts") \
                .withColumn("bucket", _subscriber_bucket())
            insert_new_keys(spark, fr, self.path("frames"), "frame_id", "day_id")
            insert_new_keys(spark, ct, self.path("control"), "ctl_id", "bucket")
            insert_new_keys(spark, rd, self.path("reads"), "read_id", "bucket")
            gone = b.where(F.col("kind") == "withdrawn").select("frame_id", _day_id("offered_ts").alias("day_id"))
            insert_new_keys(spark, gone, self.path("withdrawn"), "frame_id", "day_id")
            frame_days = partition_values(spark, self.path("frames"), "day_id")
            new_days = sorted((set(touched(fr, "day_id")) | set(touched(gone, "day_id"))) & set(frame_days))
            if new_days:
                frames = read_parts(spark, self.path("frames"), "day_id", new_days).drop("day_id")
                if partition_values(spark, self.path("withdrawn"), "day_id"):
                    # The reading that pushed a frame out is of the same day, so no day is left without frames.
                    frames = frames.join(read_parts(spark, self.path("withdrawn"), "day_id", new_days), "frame_id", "left_anti")
                overwrite_partitions(S.admit_frames(frames, self.capacity).withColumn("day_id", _day_id("offered_ts")),
                                     self.path("admitted"), "day_id")
            buckets = set(touched(ct, "bucket")) | set(touched(rd, "bucket"))
            days = set(new_days)
            if partition_values(spark, self.path("control"), "bucket"):
                horizon, horizon_day = self._horizon(), (frame_days[-1] if frame_days else -1)
                recompute = set(touched(ct, "bucket"))
                old_eff = self.path("effective")
                if ct.take(1) and partition_values(spark, old_eff, "bucket"):
                    # A later control time moves every open session's idle horizon.
                    recompute |= set(touched(read_replaced(spark, old_eff).where(F.col("open")), "bucket"))
                if recompute:
                    new_sessions, changed_days, changed_buckets = self._effective(sorted(recompute), horizon, horizon_day)
                    days |= set(changed_days)
                    buckets |= set(changed_buckets)
            days = sorted(h for h in days if frame_days and h <= frame_days[-1])
            sessions = self._updated("effective", "bucket", new_sessions, sorted(recompute))
            if days and sessions is not None:
                lo, hi = days[0] * DAY, (days[-1] + 1) * DAY
                admitted = read_parts(spark, self.path("admitted"), "day_id", days).drop("day_id")
                there = sessions.where(
                    (F.unix_micros("start_ts") < F.lit(hi)) & (F.col("end_ts").isNull() | (F.unix_micros("end_ts") > F.lit(lo))))
                new_offers = S.fan_out(admitted, there.drop("bucket", "open"), horizon_micros=hi, since_micros=lo) \
                    .withColumn("day_id", _day_id("offered_ts")).persist()
                buckets |= set(touched(new_offers.withColumn("bucket", _subscriber_bucket()), "bucket"))
                if partition_values(spark, self.path("offers"), "day_id"):
                    gone = read_replaced(spark, self.path("offers")).where(F.col("day_id").isin(days))
                    buckets |= set(touched(gone.withColumn("bucket", _subscriber_bucket()), "bucket"))
            offers = self._updated("offers", "day_id", new_offers, days)
            if buckets and offers is not None:
                self._deliver(offers.drop("day_id"), sorted(buckets))
            if new_offers is not None:
                replace_partitions(spark, new_offers, self.path("offers"), "day_id", days)
            if new_sessions is not None:
                replace_partitions(spark, new_sessions, self.path("effective"), "bucket", sorted(recompute))
        finally:
            for df in (b, new_offers, new_sessions):
                if df is not None:
                    df.unpersist()

    def _deliver(self, offers: DataFrame, buckets: list) -> None:
        """Replace the deliveries of ``buckets``; their files hold each subscriber's frames in order."""
        spark = self.spark
        offers = offers.withColumn("bucket", _subscriber_bucket()).where(F.col("bucket").isin(buckets)).drop("bucket")
        reads = read_parts(spark, self.path("reads"), "bucket", buckets)
        reads = reads.drop("bucket") if reads is not None else spark.createDataFrame(
            [], "read_id bigint, subscriber_id bigint, msg_id bigint, taken_ts timestamp")
        delivered = S.kept_deliveries(offers, S.outbox_cuts(offers, reads, self.buffer)) \
            .withColumn("bucket", _subscriber_bucket()).persist()
        try:
            replace_partitions(spark, delivered, self.path("delivered"), "bucket", buckets,
                               order=("subscriber_id", "start_ts", "seq"))
        finally:
            delivered.unpersist()

    def delivered(self) -> DataFrame:
        return read_replaced(self.spark, self.path("delivered"), DELIVERED_DDL).drop("bucket")
