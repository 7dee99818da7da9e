"""Session helpers: building a local session and finding shared storage.

Jobs never invent storage locations on a cluster.  Lineage is cut with
``DataFrame.checkpoint()`` into the folder named by ``spark.checkpoint.dir``;
tables the jobs write (quarantines, stored state, exports) go below the folder
named by ``spark.tillroll.tables.dir`` or, when that is unset, below the
checkpoint folder.  Only a session whose master is ``local`` may fall back to a
fresh temporary folder, because there the "cluster" is this one machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES_DIR_CONF = "spark.tillroll.tables.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "tillroll",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    driver_memory: str = "8g",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or get) a session configured the way the jobs expect.

    Adaptive execution is on so that shuffle partitions are coalesced and
    skewed join partitions are split at run time.  The web UI is off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, taking it from the settings.

    A local session with no setting gets a private temporary folder; on a
    cluster a missing setting is an error, since a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def tables_root(spark: SparkSession) -> str:
    """Folder below which jobs write the tables they keep."""
    configured = spark.conf.get(TABLES_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/tables"


def new_table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh, never reused location for one run's output table ``name``."""
    base = (root or tables_root(spark)).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used with the os module."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
