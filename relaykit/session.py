"""Session helpers: a tuned local session for tests and tools, and the shared
work folder for written tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "relaykit") -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs expect.

    UTC session time, AQE on, the web UI off.  The jobs themselves never rely on
    the session time zone: every UTC day, hour and tick is computed from epoch
    microseconds.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.python.worker.reuse", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only in local mode.

    On a cluster the folder must be shared storage named by ``spark.checkpoint.dir``;
    a machine-local folder would be lost with its executor, so it is an error there.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        try:
            current = spark.sparkContext.getCheckpointDir()
        except Exception:
            current = None
    if current:
        try:
            has_dir = spark.sparkContext.getCheckpointDir() is not None
        except Exception:
            has_dir = False
        if not has_dir:
            # DataFrame.checkpoint() writes under the context's folder; use the named one.
            spark.sparkContext.setCheckpointDir(current)
        if current.startswith("file:"):
            current = current[len("file:"):]
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="relaykit-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one job run."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
