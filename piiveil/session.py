"""Spark session helpers and the shared work folder.

Jobs that write (inventories, masked tables, quarantine tables, stream
checkpoints) write below one shared folder. On a cluster this is the folder the
cluster names in ``spark.checkpoint.dir``; the setting is read from the session.
Only a local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "piiveil.work.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Starting point for large clusters (about 1000 executors, 100 TB of input):
# many initial shuffle partitions that AQE coalesces to about 256 MB each,
# skewed partitions split above 1 GB, 256 MB scan splits, and a broadcast
# threshold that AQE applies to measured, not estimated, sizes.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "piiveil",
                  extra: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for;
    ``cluster`` adds :data:`CLUSTER_CONF`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    base = {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {})}
    for key, value in {**base, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only for a
    local session that has none (tests, single-machine runs)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster run needs a shared folder")
        current = tempfile.mkdtemp(prefix="piiveil-checkpoint-")
        sc.setCheckpointDir(current)
    return current


def release_finished(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files and checkpoints that nothing refers to any more.

    It does so when the driver collects garbage, by itself only every half hour. A loop that
    shuffles in every round would fill disks and the driver's heap until then."""
    spark.sparkContext._jvm.System.gc()


def work_dir(spark: SparkSession) -> str:
    """Root folder for everything the jobs write.

    ``piiveil.work.dir`` wins when set; otherwise a ``piiveil`` folder inside the
    folder that ``spark.checkpoint.dir`` names. Both are the same in every
    application, so a restarted job finds what it had finished.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{shared.rstrip('/')}/piiveil"


def new_run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of a job. A new run id gives a folder no earlier run
    used, so nothing is ever written over an input or an earlier output."""
    rid = run_id or uuid.uuid4().hex
    return f"{work_dir(spark)}/{job}/run-{rid}"
