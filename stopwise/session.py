"""Spark session configuration and the shared working directory for jobs."""

import atexit
import shutil
import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# These take effect only when a session is created.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Prevent checkpoints from accumulating in long-running jobs and streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # With the default cache size of 100 classes, trip matching is recompiled for each day and each batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These can be changed in a running session. They affect performance only, not results.
_RUNTIME_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Merge a tracker's sessions before the shuffle, so that a shared id can't overload one streaming task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Inferred null checks would recompute grid cells and distances.
    "spark.sql.constraintPropagation.enabled": "false",
    # Share the codegen cache across queries and streaming sessions.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

# These apply to local mode only.
_LOCAL_SETTINGS = {
    # GPS rows compress well and are expensive to process, so even a few megabytes are worth parallelizing.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # On a local disk, Hadoop's default rename spawns several processes for each streaming state file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def session_builder(app_name: str = "stopwise") -> SparkSession.Builder:
    """Return a builder with the project defaults. The caller configures master, memory and partitions."""
    return SparkSession.builder.appName(app_name).config(
        map=_STARTUP_SETTINGS | _RUNTIME_SETTINGS
    )


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime settings that are not already set. No other function changes a session's config."""
    for key, value in (
        _RUNTIME_SETTINGS | (_LOCAL_SETTINGS if _is_local(spark) else {})
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and set it as the checkpoint directory if there is none.

    The path comes from ``spark.checkpoint.dir`` or the context's checkpoint directory. Only a local
    session may leave both unset, in which case a temporary directory is created and removed on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or checkpoint_dir
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="stopwise-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory, for a run with no output path."""
    return f"{ensure_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def ship_to_executors(module_name: str) -> None:
    """Register a module to be pickled by value, so that executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
