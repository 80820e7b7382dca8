"""Spark session settings and shared locations used by the jobs."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for date cuts, adaptive
# execution for runtime broadcast/skew/coalesce decisions, RocksDB state for
# streams whose state grows with the number of feeds and hours.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Amounts are printed as plain decimals, and checkpoints go when unused.
    "spark.sql.ansi.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Scratch folders given out by this process.
_given: set[str] = set()


def build_session(app_name: str = "ratewise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    """Whether the whole session runs in one process."""
    return re.match(r"local($|\[)", spark.sparkContext.master) is not None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Uses ``spark.checkpoint.dir`` (or a directory set on the context). When
    neither is set, a local session gets a fresh temporary folder, so that
    ``DataFrame.checkpoint`` works. On a cluster this is an error, because
    executors do not see each other's folders.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not _is_local(spark):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = configured or tempfile.mkdtemp(prefix="ratewise-checkpoint-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def scratch_location(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    location = f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    _given.add(location)
    return location


def discard_scratch(spark: SparkSession, location: str) -> None:
    """Remove a folder that :func:`scratch_location` gave in this run and that nothing reads any more."""
    if location not in _given:
        raise ValueError(f"{location} is no scratch folder of this run")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    _given.remove(location)


def _default_warehouse() -> str:
    """The warehouse folder that Spark takes if none is set."""
    return os.path.join(os.getcwd(), "spark-warehouse")


def _executors_see(spark: SparkSession, folder: str) -> bool:
    """Whether a file that is put into ``folder`` here is there for the executors too."""
    os.makedirs(folder, exist_ok=True)
    slots = spark.sparkContext.defaultParallelism
    with tempfile.NamedTemporaryFile(dir=folder, prefix=".shared-") as mark:
        return spark.sparkContext.parallelize([mark.name] * slots, slots).map(os.path.exists).min()


def warehouse_location(spark: SparkSession, name: str) -> str:
    """Default location of a table the jobs keep (findings, outbox, store).

    Spark's own default is a folder where the driver was started. A cluster may
    use it if its executors share it. Otherwise it is refused: each executor would
    write to its own disk, and readers would find a part of the rows.
    """
    root = spark.conf.get("spark.sql.warehouse.dir")
    folder = re.sub("^file:/+", "/", root).rstrip("/")
    if not _is_local(spark) and folder == _default_warehouse() and not _executors_see(spark, folder):
        raise ValueError("set spark.sql.warehouse.dir to a folder that all executors share, or give the output's location")
    return f"{root.rstrip('/')}/ratewise/{name}"
