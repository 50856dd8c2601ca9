"""Session settings and shared working folders.

Jobs that write intermediate tables, stream checkpoints or models need a
folder every executor can reach. That folder is the one the cluster names in
``spark.checkpoint.dir``; a job never invents its own on a cluster. Only a
local-mode session without that setting gets a fresh temporary folder, so
tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "kiln") -> SparkSession:
    """A session with the settings every job here assumes: UTC, AQE, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(STATE_STORE_KEY, ROCKSDB)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None)
    return root or None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate data.

    Uses the session's checkpoint folder (``spark.checkpoint.dir``) when the
    cluster sets it. A local-mode session without it gets a new temporary
    folder, registered as the checkpoint folder so later calls agree. A cluster session without it is
    an error: a machine-local folder would not survive a lost executor.
    """
    root = _configured_root(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="kiln-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder, unique to this run, under the shared root, on whichever file system that is."""
    path = f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return path
