"""Spark session settings and shared scratch locations.

Jobs that persist intermediate or output tables write them below the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), never to a machine-local
temporary folder, so that any executor can read them back after a failure.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for zone-less times, adaptive
# execution for runtime re-planning and skew splitting, dynamic partition
# overwrite for window replaces.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Rows go to Python in batches of this size, so that a worker's memory does not depend on long rows.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # A JSON object that repeats a key keeps its last value instead of failing the job.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def build_session(master: str | None = None, app_name: str = "fareline",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime-modifiable settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure RDD/DataFrame checkpoints go to the shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder below the shared checkpoint folder."""
    parent = _scratch_folder.get() or f"{checkpoint_root(spark)}/fareline"
    return f"{parent}/{label}-{uuid.uuid4().hex}"


@contextmanager
def passing_scratch(spark: SparkSession, label: str) -> Iterator[None]:
    """Scratch tables written inside the block go to one new folder, removed at its end."""
    folder = scratch_path(spark, label)
    outer = _scratch_folder.set(folder)
    try:
        yield
    finally:
        _scratch_folder.reset(outer)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, empty files included."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [file.getPath().toString() for file in found or []]


def job(fn):
    """Mark a function of (spark, root, ...) as a job: it runs with the library's
    session settings (UTC wall clock, adaptive execution, dynamic overwrite)."""
    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        apply_settings(spark)
        return fn(spark, *args, **kwargs)
    return run
