"""Intermediate tables are deleted by whoever tracked them, and only theirs."""

import time

from relaykit.llm.tables import CLEANUP_CONF, Scratch, stored


def test_tracked_folders_are_deleted(spark):
    before, scratch = stored(spark.range(3), "rows"), Scratch()
    with scratch.open():
        during = stored(spark.range(4), "rows")
    after = stored(spark.range(5), "rows")
    assert during.count() == 4 and len(scratch.folders) == 1
    folder = scratch.folders[0]
    scratch.clear(spark)
    assert not scratch.folders and before.count() == 3 and after.count() == 5
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    assert not path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path)


def test_shuffle_files_go_once_a_table_is_stored(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    setting, before = spark.conf.get(CLEANUP_CONF, None), files.getAllFiles().size()
    table = stored(spark.range(1000).repartition(3).groupBy("id").count(), "rows")
    until = time.time() + 20  # the files are deleted in the background
    while files.getAllFiles().size() > before and time.time() < until:
        time.sleep(0.1)
    assert files.getAllFiles().size() <= before
    assert spark.conf.get(CLEANUP_CONF, None) == setting
    assert table.count() == 1000
