"""Looking at files where Spark looks for them: on the file system that a path belongs to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _located(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _located(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, hidden ones left out; none if there is no such folder."""
    fs, hadoop_path = _located(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _located(spark, path)
    fs.mkdirs(hadoop_path)
