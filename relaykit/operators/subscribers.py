"""Subscriber membership, fan-out and the gateway's eviction rules.

* Sessions come from the control log with ``lag``/``lead`` over each
  subscriber's events (membership is a set, so only state changes matter).
* Fan-out pairs frames with sessions of the same gateway that cover the frame's
  time.  The only equality key, the gateway, is coarse and skewed, so sessions
  are expanded into time buckets and the join runs on (gateway, bucket) before
  the exact range test; Spark broadcasts the session side when its estimated size
  is small and uses a shuffled join (with AQE skew splitting) otherwise.
* Slow-subscriber cuts are a running sum of +1 offers and -1 reads per session,
  computed per (session, minute) from per-minute offsets.
* Idle expiry compares each heartbeat's deadline with the next heartbeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.running import running
from ..functions.timeparts import MICROS, floor_div, interval_micros

CUT_CHUNK_MICROS = MICROS["minute"]


def subscriber_sessions(control: DataFrame) -> DataFrame:
    """Membership intervals: subscriber_id, gateway, start_ts, end_ts (NULL while open)."""
    events = control.distinct().where(F.col("action").isin("register", "unregister"))
    w = Window.partitionBy("subscriber_id").orderBy("ts", "ctl_id")
    changes = events.withColumn("_prev", F.lag("action").over(w)) \
        .where(F.col("action") != F.coalesce(F.col("_prev"), F.lit("unregister")))
    changes = changes.withColumn("_next_ts", F.lead("ts").over(w))
    return changes.where(F.col("action") == "register").select(
        "subscriber_id", "gateway", F.col("ts").alias("start_ts"), F.col("_next_ts").alias("end_ts"))


def bucketed(df: DataFrame, lo: str, hi_exclusive: str, bucket: int, since_micros: int | None = None) -> DataFrame:
    """One row per time bucket overlapped by [lo, hi) (``hi`` in epoch micros, exclusive),
    starting no earlier than the bucket holding ``since_micros``."""
    first = floor_div(F.unix_micros(F.col(lo)), bucket)
    if since_micros is not None:
        first = F.greatest(first, F.lit(since_micros // bucket))
    last = floor_div(F.col(hi_exclusive) - F.lit(1), bucket)
    return df.withColumn("_bucket", F.explode(F.sequence(first, F.greatest(first, last))))


def fan_out(frames: DataFrame, sessions: DataFrame, bucket: str | int = "1 hour",
            horizon_micros: int | None = None, since_micros: int | None = None) -> DataFrame:
    """Pair each frame with every session of its gateway with start_ts <= offered_ts < end_ts.

    ``frames``: frame_id, gateway, offered_ts, frame.  ``sessions``: subscriber_id,
    gateway, start_ts, end_ts (NULL = open).  Open sessions are clipped to the
    latest frame time (``horizon_micros``, computed when not given) so that they
    expand into finitely many buckets.  When every frame is known to be at or
    after ``since_micros``, sessions are expanded only from there.
    """
    step = interval_micros(bucket)
    if horizon_micros is None:
        latest = frames.agg(F.max(F.unix_micros("offered_ts"))).first()[0]
        horizon_micros = (latest if latest is not None else 0) + 1
    end = F.coalesce(F.unix_micros(F.col("end_ts")), F.lit(horizon_micros))
    s = sessions.select("subscriber_id", "gateway", "start_ts", "end_ts", F.least(end, F.lit(horizon_micros)).alias("_hi"))
    s = bucketed(s.where(F.unix_micros(F.col("start_ts")) < F.col("_hi")), "start_ts", "_hi", step, since_micros) \
        .select("subscriber_id", F.col("gateway").alias("_gw"), "start_ts", "end_ts", "_bucket")
    f = frames.withColumn("_fbucket", floor_div(F.unix_micros(F.col("offered_ts")), step))
    cond = [
        f["gateway"] == s["_gw"],
        f["_fbucket"] == s["_bucket"],
        s["start_ts"] <= f["offered_ts"],
        s["end_ts"].isNull() | (f["offered_ts"] < s["end_ts"]),
    ]
    return f.join(s, cond, "inner").select("subscriber_id", "start_ts", "frame_id", "offered_ts", "frame")


def first_reads(reads: DataFrame) -> DataFrame:
    """Earliest read time per subscriber and frame (read rows sharing read_id once)."""
    return reads.distinct().groupBy("subscriber_id", "msg_id").agg(F.min("taken_ts").alias("taken_ts"))


def outbox_cuts(offers: DataFrame, reads: DataFrame, buffer: int = 256) -> DataFrame:
    """First offer per session that finds ``buffer`` frames waiting.

    ``offers``: subscriber_id, start_ts, frame_id, offered_ts.  ``reads``: the
    outbox read log.  A read counts for a session's frame when it is the
    subscriber's earliest read of that frame and not earlier than the offer.
    Events are ordered by time, reads before offers at equal times, offers by
    frame_id; waiting at an offer = earlier offers minus earlier reads.
    Returns subscriber_id, start_ts, cut_ts, cut_frame_id, lost.
    """
    o = offers.select("subscriber_id", "start_ts", "frame_id", "offered_ts")
    r = first_reads(reads).withColumnRenamed("msg_id", "frame_id")
    matched = o.join(r, ["subscriber_id", "frame_id"], "left")
    # A frame read at the very moment of its offer never waits.
    waits = F.when(F.col("taken_ts") == F.col("offered_ts"), 0).otherwise(1)
    events = matched.select("subscriber_id", "start_ts", F.col("offered_ts").alias("_t"), F.lit(1).alias("_kind"),
                            "frame_id", waits.alias("_delta")) \
        .unionByName(matched.where(F.col("taken_ts") > F.col("offered_ts")).select("subscriber_id", "start_ts", F.col("taken_ts").alias("_t"),
                                    F.lit(0).alias("_kind"), "frame_id", F.lit(-1).alias("_delta")))
    session = ["subscriber_id", "start_ts"]
    # Running sums in two levels, so that a long session on a busy gateway is not
    # one task: per (session, minute) totals get their offsets from a running sum
    # over the session's minutes (one row per minute with events), then rows run
    # within their (session, minute) partition from that offset.
    events = events.withColumn("_chunk", floor_div(F.unix_micros(F.col("_t")), CUT_CHUNK_MICROS))
    totals = events.groupBy(*session, "_chunk").agg(F.sum("_delta").alias("_d"), F.sum("_kind").alias("_k"))
    earlier = Window.partitionBy(*session).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*session, "_chunk",
                            F.coalesce(F.sum("_d").over(earlier), F.lit(0)).alias("_d0"),
                            F.coalesce(F.sum("_k").over(earlier), F.lit(0)).alias("_k0"))
    w = Window.partitionBy(*session, "_chunk").orderBy("_t", "_kind", "frame_id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    scored = events.join(offsets, [*session, "_chunk"]) \
        .withColumn("_waiting", F.col("_d0") + F.coalesce(F.sum("_delta").over(before), F.lit(0))) \
        .withColumn("_offer_no", F.col("_k0") + F.sum("_kind").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .where(F.col("_kind") == 1)
    total = o.groupBy(*session).agg(F.count(F.lit(1)).alias("_offers"))
    cut = scored.where(F.col("_waiting") >= buffer).groupBy(*session).agg(
        F.min(F.struct("_t", "frame_id", "_offer_no")).alias("_c"))
    return cut.join(total, session).select(
        *session,
        F.col("_c._t").alias("cut_ts"),
        F.col("_c.frame_id").alias("cut_frame_id"),
        (F.col("_offers") - F.col("_c._offer_no") + F.lit(1)).cast("bigint").alias("lost"),
    )


def kept_deliveries(offers: DataFrame, cuts: DataFrame) -> DataFrame:
    """Offers written to the client: those before the session's cut (if any), numbered
    1, 2, ... per session by offered_ts then frame_id (``seq``)."""
    session = ["subscriber_id", "start_ts"]
    c = cuts.select(*session, "cut_ts", "cut_frame_id")
    kept = offers.join(c, session, "left").where(
        F.col("cut_ts").isNull() | (F.col("offered_ts") < F.col("cut_ts"))
        | ((F.col("offered_ts") == F.col("cut_ts")) & (F.col("frame_id") < F.col("cut_frame_id"))))
    numbered = running(kept, session, "offered_ts", ["frame_id"], {"_before": (F.count, F.lit(1))})
    return numbered.select("subscriber_id", "start_ts", "frame_id", "offered_ts", "frame",
                           (F.col("_before") + F.lit(1)).cast("bigint").alias("seq"))


def idle_expiry(control: DataFrame, sessions: DataFrame, timeout: str | int = "60 seconds",
                horizon: int | None = None) -> DataFrame:
    """Sessions whose client sent no heartbeat within ``timeout``.

    Heartbeats: the session start and the subscriber's pongs strictly inside the
    session (end = end_ts, or ``horizon`` in epoch microseconds while open; by
    default the latest control time).  The session expires at the first deadline (heartbeat +
    timeout) earlier than the next heartbeat or the end.
    Returns subscriber_id, start_ts, expire_ts, heartbeats.
    """
    t_us = interval_micros(timeout)
    if horizon is None:
        horizon = control.agg(F.max(F.unix_micros("ts"))).first()[0]
    elif not isinstance(horizon, int):
        raise TypeError("horizon is epoch microseconds")
    hz = F.timestamp_micros(F.lit(horizon).cast("bigint"))
    s = sessions.select("subscriber_id", "start_ts", F.coalesce(F.col("end_ts"), hz).alias("_end"))
    pongs = control.where(F.col("action") == "pong").select("subscriber_id", F.col("ts").alias("hb")).distinct()
    # Each pong belongs to the latest session that started at or before it (an
    # as-of lookup over the subscriber's time line, no pairing of all sessions
    # with all pongs); it is a heartbeat if it falls strictly inside that session.
    timeline = s.select("subscriber_id", F.col("start_ts").alias("hb"), F.lit(0).alias("_k"),
                        F.struct("start_ts", "_end").alias("_s")) \
        .unionByName(pongs.select("subscriber_id", "hb", F.lit(1).alias("_k"), F.lit(None).cast(
            "struct<start_ts:timestamp,_end:timestamp>").alias("_s")))
    asof = Window.partitionBy("subscriber_id").orderBy("hb", "_k").rowsBetween(Window.unboundedPreceding, 0)
    owned = timeline.withColumn("_own", F.last("_s", ignorenulls=True).over(asof)).where(F.col("_k") == 1) \
        .select("subscriber_id", F.col("_own.start_ts").alias("start_ts"), F.col("_own._end").alias("_end"), "hb")
    inner = owned.where((F.col("hb") > F.col("start_ts")) & (F.col("hb") < F.col("_end")))
    beats = s.select("subscriber_id", "start_ts", "_end", F.col("start_ts").alias("hb")) \
        .unionByName(inner.select("subscriber_id", "start_ts", "_end", "hb"))
    session = ["subscriber_id", "start_ts"]
    w = Window.partitionBy(*session).orderBy("hb")
    scored = beats.withColumn("_n", F.row_number().over(w)) \
        .withColumn("_next", F.coalesce(F.lead("hb").over(w), F.col("_end"))) \
        .withColumn("_deadline", F.timestamp_micros(F.unix_micros(F.col("hb")) + F.lit(t_us)))
    expired = scored.where(F.col("_deadline") < F.col("_next"))
    return expired.groupBy(*session).agg(F.min(F.struct("_deadline", "_n")).alias("_e")).select(
        *session, F.col("_e._deadline").alias("expire_ts"), F.col("_e._n").cast("bigint").alias("heartbeats"))


def hub_admission(records: DataFrame, capacity: int = 1024, per: str | int = "5 seconds") -> DataFrame:
    """Per gateway and window keep the earliest frames up to ``capacity``."""
    step = interval_micros(per)
    x = F.unix_micros(F.col("offered_ts"))
    w = Window.partitionBy("gateway", "window_start").orderBy("offered_ts", "frame_id")
    return records.select("frame_id", "gateway", "offered_ts") \
        .withColumn("window_start", F.timestamp_micros(x - F.pmod(x, F.lit(step)))) \
        .withColumn("rank", F.row_number().over(w).cast("bigint")) \
        .select("frame_id", "gateway", "window_start", "rank", (F.col("rank") <= capacity).alias("admitted"))


def admit_frames(frames: DataFrame, capacity: int = 1024, per: str | int = "5 seconds") -> DataFrame:
    """Frames (frame_id, gateway, offered_ts, frame) that pass the hub buffer quota."""
    step = interval_micros(per)
    x = F.unix_micros(F.col("offered_ts"))
    w = Window.partitionBy("gateway", "_win").orderBy("offered_ts", "frame_id")
    ranked = frames.withColumn("_win", x - F.pmod(x, F.lit(step))).withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") <= capacity).drop("_win", "_rank")


def connected_gauge(control: DataFrame, sessions: DataFrame, every: str | int = "1 minute") -> DataFrame:
    """Sessions connected per gateway at every tick lo <= T <= hi of its control log.

    Sessions contribute +1 at the first tick at or after start and -1 at the
    first tick at or after end; a running sum over the sparse change points is
    expanded densely per gateway.
    """
    from .admission import step_series

    step = interval_micros(every)

    def ceil_tick(c):
        x = F.unix_micros(c)
        return x + F.pmod(-x, F.lit(step))

    bounds = control.groupBy("gateway").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")) \
        .select("gateway", ceil_tick(F.col("lo")).alias("_first"),
                (F.unix_micros(F.col("hi")) - F.pmod(F.unix_micros(F.col("hi")), F.lit(step)) + F.lit(step)).alias("_end"))
    plus = sessions.select("gateway", ceil_tick(F.col("start_ts")).alias("tick"), F.lit(1).alias("d"))
    minus = sessions.where(F.col("end_ts").isNotNull()) \
        .select("gateway", ceil_tick(F.col("end_ts")).alias("tick"), F.lit(-1).alias("d"))
    # A zero change at the first tick gives gateways without sessions their series.
    zero = bounds.select("gateway", F.col("_first").alias("tick"), F.lit(0).alias("d"))
    deltas = plus.unionByName(minus).unionByName(zero).groupBy("gateway", "tick").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("gateway").orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    levels = deltas.withColumn("connected", F.sum("d").over(w).cast("bigint")).join(bounds, "gateway")
    # Level at the first tick: last change at or before it.
    head = levels.where(F.col("tick") <= F.col("_first")).groupBy("gateway").agg(
        F.max_by("connected", "tick").alias("connected"), F.first("_first").alias("tick"),
        F.first("_first").alias("_first"), F.first("_end").alias("_end"))
    body = levels.where((F.col("tick") > F.col("_first")) & (F.col("tick") < F.col("_end"))) \
        .select("gateway", "connected", "tick", "_first", "_end")
    series = step_series(body.unionByName(head.select("gateway", "connected", "tick", "_first", "_end")),
                         "gateway", ["connected"], "_first", "_end", step)
    return series.select("gateway", "tick_ts", "connected")


__all__ = ["subscriber_sessions", "fan_out", "outbox_cuts", "kept_deliveries", "admit_frames", "idle_expiry", "hub_admission", "connected_gauge",
           "first_reads", "MICROS"]
