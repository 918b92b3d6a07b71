"""Session settings, the shared work folder and the run clock.

Every job in the library takes a ``SparkSession`` and paths as arguments.
Scratch output (tables written during a run, checkpoints that cut lineage)
goes under the folder the cluster names in ``spark.checkpoint.dir``; that
folder must be on shared storage so that a lost executor's work can be
recomputed and re-read by any other executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

# Settings every job relies on: UTC for all time arithmetic, adaptive
# execution for partition coalescing and skew-join splitting, and JSON
# objects that repeat a key (the last value counts).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(app_name: str = "shoplake", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the library's settings.

    On a cluster leave ``master`` unset so the launcher decides; locally pass
    ``local[N]``.  Extra keyword settings use underscores for dots.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    # Finding the calling line for every column expression takes longer than planning most jobs.
    builder = builder.config("spark.python.sql.dataFrameDebugging.enabled", "false")
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    spark = builder.getOrCreate()
    apply_session_settings(spark)
    return spark


def apply_session_settings(spark: SparkSession) -> None:
    """Set the runtime settings the jobs depend on (UTC above all)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for scratch tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset
    and Spark runs in local mode (tests, a laptop) does the library pick a
    folder of its own; on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running shoplake jobs")
    local = tempfile.mkdtemp(prefix="shoplake-work-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, under the shared work folder."""
    return f"{shared_work_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def run_clock(now: datetime | None = None) -> datetime:
    """The single processing time stamped on every row of one run (UTC)."""
    if now is None:
        return datetime.now(timezone.utc)
    if now.tzinfo is None:
        return now.replace(tzinfo=timezone.utc)
    return now.astimezone(timezone.utc)


def run_together(actions: Sequence[Callable[[], T]], at_once: int = 6) -> list[T]:
    """Run independent Spark actions at the same time, so that small ones share the cluster; their results in order."""
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(lambda action: action(), actions))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark would write it to."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can open a local path."""
    return path[len("file:"):] if path.startswith("file:") else path


__all__ = [
    "build_session",
    "apply_session_settings",
    "shared_work_dir",
    "new_run_dir",
    "run_clock",
    "run_together",
    "path_exists",
    "local_path",
]
