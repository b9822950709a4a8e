"""Monitoring reports over the relay logs: rates, waits, latencies, sensor
statistics, routing, audits.

Aggregations use Spark's partial (map-side) aggregation.  Exact percentiles use
a sort within each group (spillable) and pick the nearest-rank row, so no group
is ever held in memory as a collection; approximate ones use Spark's bounded
sketches (``percentile_approx``, ``approx_count_distinct``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparts import diff_micros, floor_ts, interval_micros, utc_date, utc_hour, utc_minute
from ..functions.topics import filter_problem_expr
from ..session import ensure_checkpoint_dir


def nearest_rank(df: DataFrame, keys: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles per group.

    For each output name -> XX, the smallest value v of the group with at least
    XX% of the group's values <= v, i.e. the value at 1-based position
    ceil(XX * n / 100) in ascending order.  Also returns ``_n`` and ``_max``.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(value))
    whole = Window.partitionBy(*keys)
    ranked = df.select(*keys, value).withColumn("_rn", F.row_number().over(w)) \
        .withColumn("_n", F.count(F.lit(1)).over(whole))
    wanted = {name: F.call_function("div", F.col("_n") * F.lit(xx) + F.lit(99), F.lit(100)) for name, xx in percents.items()}
    hit = None
    for pos in wanted.values():
        hit = (F.col("_rn") == pos) if hit is None else (hit | (F.col("_rn") == pos))
    hit = hit | (F.col("_rn") == F.col("_n"))
    picked = ranked.where(hit)
    aggs = [F.max(F.when(F.col("_rn") == pos, F.col(value))).alias(name) for name, pos in wanted.items()]
    aggs += [F.first("_n").alias("_n"), F.max(value).alias("_max")]
    return picked.groupBy(*keys).agg(*aggs)


def event_rate_by_topic(messages: DataFrame) -> DataFrame:
    """Distinct messages per exact topic and UTC arrival minute."""
    return messages.select("msg_id", "topic", utc_minute(F.col("arrival_ts")).alias("minute")).distinct() \
        .groupBy("topic", "minute").agg(F.count(F.lit(1)).alias("messages"))


def message_copies(messages: DataFrame) -> DataFrame:
    """Log rows, distinct messages and repeated copies per shard and UTC arrival day."""
    per_msg = messages.groupBy("shard", utc_date(F.col("arrival_ts")).alias("day"), "msg_id") \
        .agg(F.count(F.lit(1)).alias("_rows"))
    return per_msg.groupBy("shard", "day").agg(
        F.sum("_rows").cast("bigint").alias("log_rows"), F.count(F.lit(1)).alias("messages")) \
        .select("shard", "day", "log_rows", "messages", (F.col("log_rows") - F.col("messages")).alias("copies"))


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Quarantined messages per UTC day, shard, topic and reason."""
    return rejects.groupBy(utc_date(F.col("arrival_ts")).alias("day"), "shard", "topic", "reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("arrival_ts").alias("first_arrival_ts"),
        F.max("arrival_ts").alias("last_arrival_ts"))


def queue_wait_stats(queue_log: DataFrame) -> DataFrame:
    """Queue waits per shard and UTC hour of entry (rows sharing msg_id once)."""
    q = queue_log.distinct().withColumn("hour", utc_hour(F.col("enqueued_ts"))) \
        .withColumn("wait", diff_micros(F.col("dequeued_ts"), F.col("enqueued_ts")))
    counts = q.groupBy("shard", "hour").agg(
        F.count(F.lit(1)).alias("queued"),
        F.count("dequeued_ts").alias("taken"),
        F.count_if(F.col("dequeued_ts").isNull()).alias("never_taken"),
        F.avg("wait").alias("avg_wait_us"))
    p95 = nearest_rank(q.where(F.col("wait").isNotNull()), ["shard", "hour"], "wait", {"p95_wait_us": 95})
    return counts.join(p95, ["shard", "hour"], "left").select(
        "shard", "hour", "queued", "taken", "never_taken", "avg_wait_us",
        F.col("_max").alias("max_wait_us"), "p95_wait_us")


def delivery_rate(reads: DataFrame) -> DataFrame:
    """Frames written per subscriber and UTC minute (earliest read of each frame)."""
    from .subscribers import first_reads

    return first_reads(reads).groupBy("subscriber_id", utc_minute(F.col("taken_ts")).alias("minute")) \
        .agg(F.count(F.lit(1)).alias("frames"))


def frame_origins(messages: DataFrame, records: DataFrame, shards: DataFrame | None = None) -> DataFrame:
    """Arrival time (and gateway) of every frame id: messages by msg_id, wire records by record_id."""
    m = messages.select(F.col("msg_id").alias("frame_id"), F.col("arrival_ts").alias("origin_ts"), "shard").distinct()
    if shards is not None:
        m = m.join(shards.select("shard", "gateway"), "shard", "left")
    else:
        m = m.withColumn("gateway", F.lit(None).cast("string"))
    g = records.select(F.col("record_id").alias("frame_id"), F.col("received_ts").alias("origin_ts"), "gateway")
    return m.select("frame_id", "origin_ts", "gateway").unionByName(g)


def read_latencies(reads: DataFrame, messages: DataFrame, records: DataFrame,
                   shards: DataFrame | None = None) -> DataFrame:
    from .subscribers import first_reads

    r = first_reads(reads).withColumnRenamed("msg_id", "frame_id")
    o = frame_origins(messages, records, shards)
    return r.join(o, "frame_id").withColumn("latency_us", diff_micros(F.col("taken_ts"), F.col("origin_ts")))


def delivery_latency(reads: DataFrame, messages: DataFrame, records: DataFrame) -> DataFrame:
    """Exact delivery latency percentiles per subscriber and UTC hour of the read."""
    lat = read_latencies(reads, messages, records).withColumn("hour", utc_hour(F.col("taken_ts")))
    p = nearest_rank(lat, ["subscriber_id", "hour"], "latency_us", {"p50_us": 50, "p95_us": 95, "p99_us": 99})
    return p.select("subscriber_id", "hour", F.col("_n").cast("bigint").alias("frames"),
                    "p50_us", "p95_us", "p99_us", F.col("_max").alias("max_us"))


def delivery_latency_quantiles_approx(reads: DataFrame, messages: DataFrame, records: DataFrame,
                                      shards: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate latency quantiles per gateway and UTC day (rank error <= frames/accuracy)."""
    lat = read_latencies(reads, messages, records, shards).withColumn("day", utc_date(F.col("taken_ts")))
    q = F.percentile_approx("latency_us", [0.5, 0.95, 0.99], accuracy)
    return lat.groupBy("gateway", "day").agg(F.count(F.lit(1)).alias("frames"), q.alias("_q")).select(
        "gateway", "day", "frames",
        F.col("_q")[0].alias("p50_us"), F.col("_q")[1].alias("p95_us"), F.col("_q")[2].alias("p99_us"))


def ingest_lag(readings: DataFrame, late_after: str | int = "60 seconds") -> DataFrame:
    """Arrival lag of readings behind their own time, per shard and UTC hour."""
    late_us = interval_micros(late_after)
    r = readings.where(F.col("ts").isNotNull()) \
        .withColumn("hour", utc_hour(F.col("arrival_ts"))) \
        .withColumn("lag_us", diff_micros(F.col("arrival_ts"), F.col("ts")))
    counts = r.groupBy("shard", "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("lag_us") > late_us).alias("late"),
        F.count_if(F.col("lag_us") < 0).alias("future"))
    p = nearest_rank(r, ["shard", "hour"], "lag_us", {"p50_lag_us": 50})
    return counts.join(p, ["shard", "hour"]).select(
        "shard", "hour", "readings", "late", "future", "p50_lag_us", F.col("_max").alias("max_lag_us"))


def sensor_window_stats(readings: DataFrame, width: str | int = "1 minute") -> DataFrame:
    """Per sensor and event-time tumbling window: count, min, max, mean value."""
    step = interval_micros(width)
    r = readings.where((F.col("sensor") != "") & F.col("ts").isNotNull()) \
        .withColumn("window_start", floor_ts(F.col("ts"), step))
    return r.groupBy("sensor", "window_start").agg(
        F.count(F.lit(1)).alias("readings"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.avg("value").alias("avg_value")).select(
        "sensor", "window_start",
        F.timestamp_micros(F.unix_micros(F.col("window_start")) + F.lit(step)).alias("window_end"),
        "readings", "min_value", "max_value", "avg_value")


def top_sensors_by_volume(readings: DataFrame, k: int = 10) -> DataFrame:
    """Each UTC day's k busiest sensors by readings (ties by sensor, code-point order)."""
    per = readings.where(F.col("sensor") != "").groupBy(utc_date(F.col("arrival_ts")).alias("day"), "sensor") \
        .agg(F.count(F.lit(1)).alias("readings"))
    w = Window.partitionBy("day").orderBy(F.col("readings").desc(), F.col("sensor"))
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("day", "rank", "sensor", "readings")


def distinct_sensors_approx(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings and estimated distinct sensors per topic and UTC hour (HyperLogLog++)."""
    return readings.groupBy("topic", utc_hour(F.col("arrival_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.approx_count_distinct("sensor", rsd).alias("sensors"))


def sensor_value_quantiles_approx(readings: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate daily median and 95th percentile value per sensor."""
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return readings.where(F.col("sensor") != "").groupBy("sensor", utc_date(F.col("arrival_ts")).alias("day")) \
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")) \
        .select("sensor", "day", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def silent_sensors(readings: DataFrame, gap: str | int = "1 hour", bucket: str | int = "1 day") -> DataFrame:
    """Consecutive readings of a sensor more than ``gap`` apart (by arrival_ts, msg_id).

    Consecutive pairs are found inside (sensor, time bucket) partitions, and the
    pair spanning two buckets from each bucket's first reading and the previous
    non-empty bucket's last one, so a very chatty sensor is spread over many
    tasks instead of one.
    """
    gap_us = interval_micros(gap)
    step = interval_micros(bucket)
    r = readings.where(F.col("sensor") != "").select(
        "sensor", "arrival_ts", "msg_id",
        F.call_function("div", F.unix_micros(F.col("arrival_ts")) - F.pmod(F.unix_micros(F.col("arrival_ts")),
                                                                             F.lit(step)), F.lit(step)).alias("_b"))
    w = Window.partitionBy("sensor", "_b").orderBy("arrival_ts", "msg_id")
    inside = r.withColumn("_prev", F.lag("arrival_ts").over(w)).where(F.col("_prev").isNotNull()) \
        .select("sensor", F.col("_prev").alias("silent_from"), F.col("arrival_ts").alias("silent_to"))
    ends = r.groupBy("sensor", "_b").agg(
        F.min(F.struct("arrival_ts", "msg_id")).alias("_first"), F.max(F.struct("arrival_ts", "msg_id")).alias("_last"))
    wb = Window.partitionBy("sensor").orderBy("_b")
    across = ends.withColumn("_prev_last", F.lag("_last").over(wb)).where(F.col("_prev_last").isNotNull()) \
        .select("sensor", F.col("_prev_last.arrival_ts").alias("silent_from"), F.col("_first.arrival_ts").alias("silent_to"))
    pairs = inside.unionByName(across).withColumn("gap_us", diff_micros(F.col("silent_to"), F.col("silent_from")))
    return pairs.where(F.col("gap_us") > gap_us).select("sensor", "silent_from", "silent_to", "gap_us")


def validate_wire_records(records: DataFrame) -> DataFrame:
    """One row per wire record and contract problem it has."""
    t = F.col("timestamp")
    checks = [
        ("no_timestamp", t.isNull()),
        ("bad_nanos", t.isNotNull() & ((t["nanos"] < 0) | (t["nanos"] > 999_999_999))),
        ("epoch_time", t.isNotNull() & (t["seconds"] == 0) & (t["nanos"] == 0)),
        ("non_finite", F.isnan("value") | (F.abs(F.col("value")) == F.lit(float("inf")))),
        ("empty_sensor", F.col("sensor") == ""),
    ]
    problems = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks]))
    return records.select("record_id", "producer", F.explode(problems).alias("problem"))


def producer_retry_rate(records: DataFrame) -> DataFrame:
    """Per producer and UTC hour, how many wire records repeat an earlier reading.

    Producers resend a reading under a new record id, so equal sensor, value and time mark a
    retry, whichever producer or gateway the first one came through.  Of equal readings all but
    the earliest are retries, so it is enough to count records and first ones; no group of equal
    readings is ever gathered.  Records without a set time count as records only.
    """
    t = F.col("timestamp")
    rows = records.select(
        "producer", "received_ts", "record_id", "sensor", "value", t["seconds"].alias("seconds"), t["nanos"].alias("nanos"))
    timed = F.col("seconds").isNotNull() & F.col("nanos").isNotNull() & ((F.col("seconds") != 0) | (F.col("nanos") != 0))
    firsts = rows.where(timed).groupBy("sensor", "value", "seconds", "nanos").agg(
        F.min(F.struct("received_ts", "record_id", "producer")).alias("first")).select("first.producer", "first.received_ts", F.lit(-1).alias("retry"), F.lit(0).alias("record"))
    counted = rows.select("producer", "received_ts", F.when(timed, 1).otherwise(0).alias("retry"), F.lit(1).alias("record")).unionByName(firsts)
    return counted.groupBy("producer", utc_hour(F.col("received_ts")).alias("hour")).agg(
        F.sum("record").alias("records"), F.sum("retry").alias("retries")).withColumn("retry_rate", F.col("retries") / F.col("records"))


def validate_topic_filters(filters: DataFrame) -> DataFrame:
    reason = filter_problem_expr(F.col("filter_text"))
    return filters.select("filter_id", "filter_text", reason.isNull().alias("valid"), reason.alias("reason"))


def filter_topics_matched(messages: DataFrame, filters: DataFrame) -> DataFrame:
    """Pairs (filter_id, consumer, topic) of valid filters and the logged topics that they match.

    Matching is a walk down the trie of filter prefixes: at level i every topic
    extends each prefix it has reached with its own i-th level or '+', and keeps
    only extensions that are prefixes of some filter (an equi-join on the
    prefix).  A filter then matches the topics that reach its whole body: at
    exactly its depth, or at any depth for a trailing '#'.  Each level starts from
    the checkpointed topics of the one above, and the walk ends when none is left.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    f = filters.where(filter_problem_expr(F.col("filter_text")).isNull()) \
        .withColumn("_lv", F.split(F.col("filter_text"), "/", -1)) \
        .withColumn("_hash", F.element_at(F.col("_lv"), -1) == "#") \
        .withColumn("_body", F.when(F.col("_hash"), F.slice(F.col("_lv"), 1, F.size(F.col("_lv")) - 1))
                    .otherwise(F.col("_lv"))) \
        .select("filter_id", "consumer", "_hash",
                F.element_at(F.col("_lv"), 1).isin("+", "#").alias("_wild"),
                F.size(F.col("_body")).alias("i"), F.array_join(F.col("_body"), "/").alias("prefix"), "_body")
    prefixes = f.where(F.col("i") > 0).select(
        F.explode(F.sequence(F.lit(1), F.col("i"))).alias("_k"), "_body") \
        .select(F.col("_k").alias("i"), F.array_join(F.slice(F.col("_body"), 1, F.col("_k")), "/").alias("prefix")) \
        .distinct().checkpoint()
    state = messages.select("topic").distinct().withColumn("_tl", F.split(F.col("topic"), "/", -1)).select(
        "topic", "_tl", F.size("_tl").alias("_n"), F.lit(0).alias("i"), F.lit("").alias("prefix")).checkpoint()
    reached, level = state, 0
    while not state.isEmpty():
        level += 1
        step = state.where(F.col("_n") >= level).select(
            "topic", "_tl", "_n", F.lit(level).alias("i"), "prefix",
            F.explode(F.array_distinct(F.array(F.get("_tl", F.lit(level - 1)), F.lit("+")))).alias("_lvl"))
        extended = F.concat(F.col("prefix"), F.lit("/"), F.col("_lvl")) if level > 1 else F.col("_lvl")
        state = step.select("topic", "_tl", "_n", "i", extended.alias("prefix")) \
            .join(prefixes.where(F.col("i") == level), ["i", "prefix"], "left_semi") \
            .select("topic", "_tl", "_n", "i", "prefix").checkpoint()
        reached = reached.union(state)
    return reached.select("topic", "_n", "i", "prefix").join(f.drop("_body"), ["i", "prefix"]) \
        .where((F.col("_hash") | (F.col("_n") == F.col("i"))) & ~(F.col("_wild") & F.col("topic").startswith("$"))) \
        .select("filter_id", "consumer", "topic")


def match_topic_filters(messages: DataFrame, filters: DataFrame) -> DataFrame:
    """Pairs of distinct messages and valid subscription filters that match them."""
    return messages.select("msg_id", "topic").distinct().join(filter_topics_matched(messages, filters), "topic") \
        .select("filter_id", "consumer", "msg_id", "topic")


def subscription_match_counts(messages: DataFrame, filters: DataFrame) -> DataFrame:
    """Messages routed per valid filter and UTC arrival day.

    Messages are counted by topic and day first, so a busy topic meets its filters as one row a day.
    """
    per_topic = messages.where(F.col("msg_id").isNotNull()) \
        .select("msg_id", "topic", utc_date(F.col("arrival_ts")).alias("day")).distinct() \
        .groupBy("topic", "day").agg(F.count(F.lit(1)).alias("n"))
    return filter_topics_matched(messages, filters).distinct().join(per_topic, "topic") \
        .groupBy("filter_id", "consumer", "day").agg(F.sum("n").alias("messages"))


def live_queue_drops(readings: DataFrame, admission: DataFrame, queue_log: DataFrame) -> DataFrame:
    """Per shard and UTC minute: readings, dropped by the live queue, by the quota, by both."""
    queued = queue_log.select("msg_id").distinct().withColumn("_queued", F.lit(True))
    r = readings.select("msg_id", "shard", "arrival_ts") \
        .join(admission.select("msg_id", "admitted"), "msg_id", "left") \
        .join(queued, "msg_id", "left") \
        .withColumn("_live", F.col("_queued").isNull()) \
        .withColumn("_quota", ~F.coalesce(F.col("admitted"), F.lit(True)))
    return r.groupBy("shard", utc_minute(F.col("arrival_ts")).alias("minute")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("_live")).alias("live_dropped"),
        F.count_if(F.col("_quota")).alias("quota_dropped"),
        F.count_if(F.col("_live") & F.col("_quota")).alias("both_dropped"))


def delivery_audit(expected: DataFrame, reads: DataFrame) -> DataFrame:
    """Expected deliveries never read ('missing') and reads never expected ('unexpected')."""
    from .subscribers import first_reads

    e = expected.select("subscriber_id", "frame_id").distinct().withColumn("_e", F.lit(True))
    a = first_reads(reads).select("subscriber_id", F.col("msg_id").alias("frame_id"), "taken_ts") \
        .withColumn("_a", F.lit(True))
    both = e.join(a, ["subscriber_id", "frame_id"], "full_outer")
    return both.where(F.col("_e").isNull() | F.col("_a").isNull()).select(
        "subscriber_id", "frame_id",
        F.when(F.col("_a").isNull(), F.lit("missing")).otherwise(F.lit("unexpected")).alias("kind"),
        "taken_ts")


def catalog_rows(readings: DataFrame) -> DataFrame:
    """What the sensor catalog holds of each sensor, in a form that can be merged."""
    return readings.where(F.col("sensor") != "").groupBy("sensor").agg(
        F.min("arrival_ts").alias("first_arrival_ts"), F.max("arrival_ts").alias("last_arrival_ts"),
        F.count(F.lit(1)).alias("readings"), F.collect_set("shard").alias("shards"),
        F.max(F.struct("arrival_ts", "msg_id", "topic")).alias("last"))


def merge_catalog_rows(current: DataFrame, more: DataFrame) -> DataFrame:
    """Combine catalog rows of different readings.  A fleet has a few hundred shards at most."""
    return current.unionByName(more).groupBy("sensor").agg(
        F.min("first_arrival_ts").alias("first_arrival_ts"), F.max("last_arrival_ts").alias("last_arrival_ts"),
        F.sum("readings").alias("readings"), F.array_distinct(F.flatten(F.collect_list("shards"))).alias("shards"),
        F.max("last").alias("last"))


def catalog(rows: DataFrame) -> DataFrame:
    """Sensor dimension from catalog rows."""
    return rows.select("sensor", "first_arrival_ts", "last_arrival_ts", "readings",
                       F.size("shards").cast("bigint").alias("shards"), F.col("last.topic").alias("last_topic"))


def latest_readings(readings: DataFrame) -> DataFrame:
    """Each sensor's latest reading by (instant, arrival_ts, msg_id) and its reading count."""
    r = readings.where((F.col("sensor") != "") & F.col("ts").isNotNull())
    order = F.struct("ts_seconds", "ts_nanos", "arrival_ts", "msg_id")
    latest = F.max_by(F.struct("msg_id", "value", "ts", "ts_seconds", "ts_nanos", "arrival_ts"), order)
    return r.groupBy("sensor").agg(latest.alias("_l"), F.count(F.lit(1)).alias("readings")).select(
        "sensor", "_l.msg_id", "_l.value", "_l.ts", "_l.ts_seconds", "_l.ts_nanos", "_l.arrival_ts", "readings")


def merge_latest(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert: the later of the stored and the new latest reading per sensor; counts add up."""
    order = F.struct("ts_seconds", "ts_nanos", "arrival_ts", "msg_id")
    both = current.unionByName(fresh)
    latest = F.max_by(F.struct("msg_id", "value", "ts", "ts_seconds", "ts_nanos", "arrival_ts"), order)
    return both.groupBy("sensor").agg(latest.alias("_l"), F.sum("readings").cast("bigint").alias("readings")).select(
        "sensor", "_l.msg_id", "_l.value", "_l.ts", "_l.ts_seconds", "_l.ts_nanos", "_l.arrival_ts", "readings")
