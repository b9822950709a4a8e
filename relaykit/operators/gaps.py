"""Stretches of a session in which frames were offered but none was written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.running import running
from ..functions.timeparts import diff_micros, interval_micros

SESSION = ["subscriber_id", "start_ts"]


def delivery_gaps(offers: DataFrame, cuts: DataFrame, reads: DataFrame, sessions: DataFrame, threshold: str | int = "60 seconds") -> DataFrame:
    """Gaps longer than ``threshold``: ``gap_from``, ``gap_to``, ``gap_us`` and ``offered``, by session.

    ``offers``: frames offered to each session.  ``cuts``: where slow sessions were cut, which ends them.
    ``reads``: first read of each frame by subscriber.  A gap starts at the first offer after a write (or of the session)
    and ends at the next write or the session's end; in an open session without a further write it ends at
    the last offer.  Times without offers are no gap, and a frame written at once isn't waited for.
    """
    cut = cuts.select(*SESSION, "cut_ts", "cut_frame_id")
    kept = offers.select(*SESSION, "frame_id", "offered_ts").join(cut, SESSION, "left").where(
        "cut_ts is null or offered_ts < cut_ts or offered_ts = cut_ts and frame_id < cut_frame_id")
    first = reads.select("subscriber_id", F.col("msg_id").alias("frame_id"), "taken_ts")
    found = kept.join(first, ["subscriber_id", "frame_id"], "left")
    written = found.where("taken_ts >= offered_ts").select(*SESSION, "frame_id", F.col("taken_ts").alias("ts"), F.lit(1).alias("write"))
    waited = found.where("taken_ts is null or taken_ts <> offered_ts").select(*SESSION, "frame_id", F.col("offered_ts").alias("ts"), F.lit(0).alias("write"))
    events = written.union(waited).withColumn("offer", 1 - F.col("write")).checkpoint()
    # The number of writes before it says which gap an offer is in, and which one a write ends.
    placed = running(events, SESSION, "ts", ["offer", "frame_id"], {"writes": (F.sum, F.col("write"))})
    offered = lambda c: F.when(F.col("offer") == 1, c)
    gaps = placed.groupBy(*SESSION, F.col("writes").alias("gap")).agg(
        F.min(offered(F.col("ts"))).alias("gap_from"), F.max(offered(F.col("ts"))).alias("last_offer"), F.count(offered(F.lit(1))).alias("offered"),
        F.min(F.when(F.col("write") == 1, F.col("ts"))).alias("next_write"))
    ends = sessions.select(*SESSION, "end_ts").join(cut, SESSION, "left").select(*SESSION, F.coalesce("cut_ts", "end_ts").alias("end"))
    closed = gaps.where("offered > 0").join(ends, SESSION).withColumn("gap_to", F.coalesce(F.least("next_write", "end"), "last_offer"))
    closed = closed.withColumn("gap_us", diff_micros(F.col("gap_to"), F.col("gap_from")))
    return closed.where(F.col("gap_us") > interval_micros(threshold)).select(*SESSION, "gap_from", "gap_to", "gap_us", "offered")
