"""Session helpers: a sensibly configured SparkSession and job working folders.

Jobs that write intermediate or final outputs (sinks, snapshots, stream
checkpoints) put them under the cluster's shared checkpoint folder, read from
``spark.checkpoint.dir`` (or the SparkContext checkpoint folder).  Only a local
session without such a setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# For streams whose state outgrows executor heaps (large vocabularies, many open
# windows): keep state in RocksDB with changelog checkpointing.  Pass as
# ``get_spark(extra=LARGE_STATE_CONF)`` or set on the cluster session before a
# query first starts; a query keeps the provider it started with.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def writers(spark: SparkSession) -> int:
    """Shuffle width for folder-per-key writes: one task per core, never coalesced away."""
    return max(1, spark.sparkContext.defaultParallelism)


# Lines per writer chunk of one folder: a folder holding more lines than this is
# written by several tasks (one part file each), so a huge file or version is
# never funnelled through one task.
LINES_PER_WRITER = 1_000_000


def get_spark(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tessera",
              extra: dict | None = None, driver_memory: str | None = "8g") -> SparkSession:
    """Build (or reuse) a session with UTC time, adaptive execution and no web UI.

    ``driver_memory`` only takes effect when this call starts the JVM; in
    local mode the driver is also the only executor.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if driver_memory and master.startswith("local"):
        conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` or the SparkContext's checkpoint folder.  When
    neither is set and the session is local, a fresh folder is created and set;
    a cluster session without the setting is an error, because a machine-local
    folder would not be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tessera-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root}/jobs/{job}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tessera`` importable in Python workers (for pandas-backed operators).

    Zips the installed package once per SparkContext and adds it with
    ``addPyFile``; Spark copies it to every executor.
    """
    import shutil

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="tessera-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "tessera"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
