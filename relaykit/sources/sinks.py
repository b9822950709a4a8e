"""Writers: topic-partitioned message folders, date-partitioned record stores,
per-subscriber frame folders and idempotent merges keyed by id.

There is no table format with MERGE in the environment, so merges are written
as plain Parquet: an insert-only merge appends the rows whose key is not yet in
the table (reruns append nothing), and a keyed upsert writes a new version of the
table from the one before and the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from .files import exists, names_in


def topic_dir(topic: Column) -> Column:
    """Folder name of a topic: its SHA-256, as topics may be longer than a file name can be."""
    return F.sha2(topic, 256)


def publish_messages(df: DataFrame, path: str) -> None:
    """Append messages (msg_id or record_id, topic, payload) under topic folders."""
    df.withColumn("topic_dir", topic_dir(F.col("topic"))).hint("rebalance", "topic_dir") \
        .write.mode("append").partitionBy("topic_dir").parquet(path)


def read_published(spark: SparkSession, path: str, id_col: str = "msg_id", payload_type: str = "binary") -> DataFrame:
    schema = f"{id_col} bigint, topic string, payload {payload_type}, topic_dir string"
    return spark.read.schema(schema).parquet(path).drop("topic_dir")


def forward_readings(df: DataFrame, path: str) -> None:
    """Add wire records to a store partitioned by UTC arrival date, each message once.

    Messages that the store already has are left out, so any batches of a day add up and a
    rerun neither loses nor repeats rows.
    """
    insert_new_keys(df.sparkSession, df, path, "msg_id", "arrival_date")


def replace_days(df: DataFrame, path: str, days: Iterable[date]) -> None:
    """Make the partitions of ``days`` hold exactly the rows of ``df``, all of which are of those days.

    The rows are computed before the table changes.  A day without rows gets an empty
    partition, since an overwrite of partitions leaves those alone that receive nothing.
    """
    spark = df.sparkSession
    staged = fresh_dir(spark, "days")
    df.write.partitionBy("arrival_date").parquet(staged)
    rows = spark.read.schema(df.schema).parquet(staged)
    rows.hint("rebalance", "arrival_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("arrival_date").parquet(path)
    filled = set(names_in(spark, staged))
    for partition in sorted({f"arrival_date={day}" for day in days} - filled):
        spark.createDataFrame([], rows.drop("arrival_date").schema).write.mode("overwrite").parquet(f"{path}/{partition}")


def write_subscriber_frames(deliveries: DataFrame, path: str) -> None:
    """One folder per subscriber, frames in (start_ts, seq) order across its files.

    Rows are split by ranges of that order, so a busy subscriber takes several tasks and
    its files, by name, continue one another.
    """
    order = ("subscriber_id", "start_ts", "seq")
    deliveries.repartitionByRange(*order).sortWithinPartitions(*order) \
        .write.mode("overwrite").partitionBy("subscriber_id").parquet(path)


def insert_new_keys(spark: SparkSession, batch: DataFrame, path: str, key: str | list[str],
                    partition_col: str | None = None) -> None:
    """Append the batch rows whose ``key`` (one column or several) is not in the table at ``path``.

    Rows of the batch sharing a key are reduced to one.  When the table is
    partitioned, only partitions the batch touches are read for the key check.
    """
    keys = [key] if isinstance(key, str) else list(key)
    batch = batch.dropDuplicates(keys)
    writer_parts = [partition_col] if partition_col else []
    if names_in(spark, path):
        existing = spark.read.parquet(path)
        if partition_col:
            # A semi-join on the partition column lets dynamic partition pruning
            # skip the partitions the batch does not touch.
            existing = existing.join(batch.select(partition_col).distinct(), partition_col, "left_semi")
        fresh = batch.join(existing.select(*keys), keys, "left_anti")
    else:
        fresh = batch
    if writer_parts:
        # Cluster by partition value (few files each); AQE splits oversized ones.
        fresh.hint("rebalance", *writer_parts).write.mode("append").partitionBy(*writer_parts).parquet(path)
    else:
        fresh.write.mode("append").parquet(path)


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(n[2:]) for n in names_in(spark, path) if n.startswith("v="))


def _finished(spark: SparkSession, path: str) -> list[int]:
    return [v for v in _versions(spark, path) if exists(spark, f"{path}/v={v}/table/_SUCCESS")]


def merge_once(batch: DataFrame, path: str, key: str, summed: Callable[[DataFrame], DataFrame],
               combined: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Merge those rows of ``batch`` whose ``key`` was never merged before into the table at ``path``.

    ``summed`` turns rows into table rows, and ``combined`` puts a table and such rows together.
    Each merge makes a version with the rows that it added and, written last, the table after it.
    Versions without a finished table don't count, so a merge that was stopped can simply run again.
    """
    spark = batch.sparkSession
    finished = _finished(spark, path)
    rows = batch.dropDuplicates([key])
    if finished:
        merged = spark.read.parquet(*[f"{path}/v={v}/rows" for v in finished])
        rows = rows.join(merged.select(key), key, "left_anti").select(batch.columns)
    version = f"{path}/v={max(_versions(spark, path), default=-1) + 1}"
    rows.write.parquet(f"{version}/rows")
    table = summed(spark.read.schema(rows.schema).parquet(f"{version}/rows"))
    if finished:
        table = combined(read_merged(spark, path), table)
    table.write.parquet(f"{version}/table")


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The table after the last finished merge."""
    return spark.read.parquet(f"{path}/v={_finished(spark, path)[-1]}/table")
