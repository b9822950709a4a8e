"""Reading the corpus tables, and tables that a job writes for its own later steps."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from relaykit.session import fresh_dir

CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


class Scratch:
    """Folders that :func:`stored` made while this was open."""

    def __init__(self) -> None:
        self.folders: list[str] = []

    @contextmanager
    def open(self) -> Iterator[None]:
        _OPEN.append(self)
        try:
            yield
        finally:
            _OPEN.remove(self)

    def clear(self, spark: SparkSession) -> None:
        """Delete the folders.  Whatever still reads them must have been written elsewhere."""
        for folder in self.folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
        self.folders.clear()


_OPEN: list[Scratch] = []


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Each query run in here deletes its shuffle files when it ends, not when the driver next collects garbage."""
    before = spark.conf.get(CLEANUP_CONF, None)
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP_CONF)
        else:
            spark.conf.set(CLEANUP_CONF, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor sees, so a lost executor
    costs no more than its own tasks.
    """
    path = fresh_dir(df.sparkSession, name)
    for scratch in _OPEN:
        scratch.folders.append(path)
    with shuffles_deleted(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer's file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
