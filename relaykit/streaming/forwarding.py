"""The forwarding sink on a stream: wire records in a store by arrival date, each written once."""

from __future__ import annotations

from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparts import utc_date
from ..operators.messages import wire_time
from .incremental import overwrite_partitions, read_result, run_gathered

STORE_DDL = ("msg_id bigint, shard string, arrival_ts timestamp, sensor string, value double, "
             "timestamp struct<seconds: bigint, nanos: int>, added boolean, arrival_date date, batch_id bigint")


class ForwardStream:
    """The store under ``base``.

    Every batch has a folder of its own in each date it has records of.  A batch that failed at any point
    and runs again replaces these folders, so nothing is lost or repeated.  Records that the relay takes back
    are written as such, and left out when the store is read.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def _stored(self) -> DataFrame:
        return read_result(self.spark, f"{self.base}/records", STORE_DDL)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["msg_id", "added"]).select(
            "msg_id", "shard", "arrival_ts", "sensor", "value", wire_time(F.col("ts_seconds"), F.col("ts_nanos")).alias("timestamp"), "added",
            utc_date(F.col("arrival_ts")).alias("arrival_date"), F.lit(batch_id).cast("bigint").alias("batch_id")).persist()
        try:
            # Only the dates of the batch are looked through for records that an earlier one has.
            earlier = self._stored().where(F.col("batch_id") < batch_id).join(F.broadcast(rows.select("arrival_date").distinct()), "arrival_date", "left_semi")
            fresh = rows.join(earlier.select("msg_id", "added"), ["msg_id", "added"], "left_anti").select(rows.columns)
            overwrite_partitions(fresh, f"{self.base}/records", "arrival_date", "batch_id")
        finally:
            rows.unpersist()

    def records(self) -> DataFrame:
        """Forwarded wire records: ``msg_id``, ``shard``, ``arrival_ts``, ``sensor``, ``value``, ``timestamp``, ``arrival_date``."""
        rows = self._stored().drop("batch_id")
        gone = rows.where("not added").select("arrival_date", "msg_id")
        return rows.where("added").join(gone, ["arrival_date", "msg_id"], "left_anti").select(
            "msg_id", "shard", "arrival_ts", "sensor", "value", "timestamp", "arrival_date")


def run_forward_stream(spark: SparkSession, changes: DataFrame, base: str, stop: Event | None = None) -> ForwardStream:
    """Run (or resume) the sink over a stream of forwarded records with ``added``."""
    job = ForwardStream(spark, base)
    run_gathered(changes, job.process, base, stop)
    return job
