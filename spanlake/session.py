"""Session helpers: the shared work folder and run settings.

Jobs that must write (layers, staged publishes, checkpoints) put their files under the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared by all executors, so tables
written there survive the loss of any executor.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

# The year up to which period months are accepted, and the time stamped on rows of a run.
DEFAULT_REPORTING_YEAR = 2026
DEFAULT_RUN_TIME = _dt.datetime(2027, 1, 1, tzinfo=_dt.timezone.utc)


@dataclass(frozen=True)
class RunSettings:
    """Values that must agree across every table a run writes."""

    reporting_year: int = DEFAULT_REPORTING_YEAR
    run_time: _dt.datetime = field(default=DEFAULT_RUN_TIME)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster the folder must be configured (``spark.checkpoint.dir``); only a local session
    without one gets a fresh folder of its own.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current  # setting it again would nest a new folder in it
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        current = tempfile.mkdtemp(prefix="spanlake-ckpt-")
    spark.sparkContext.setCheckpointDir(current)
    return spark.sparkContext.getCheckpointDir() or current


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder for one run of a job, under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/spanlake-{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Sets a session setting for the enclosed steps, then brings back what it was."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def join_path(root: str, *parts: str) -> str:
    """Join path parts as strings, keeping URI schemes such as ``file://`` or ``s3a://`` intact."""
    out = root.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def local_path(path: str) -> str:
    """The local file-system path of a ``file:`` URI (other paths unchanged)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_fs(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_dir(path: str) -> str:
    """Create a local folder (no-op for remote URIs, which Spark creates on write)."""
    if is_local_fs(path):
        os.makedirs(local_path(path), exist_ok=True)
    return path
