"""Parquet layer tables: full overwrite with read-back, per-year partitions, staged publishing.

File-system steps (markers, listing) go through Hadoop's ``FileSystem`` API of the session, so
they work on any storage Spark can write to, not only the local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spanlake.session import join_path


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Creates (or replaces) a small marker file."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return line
    finally:
        stream.close()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replaces the table at ``path`` in full and returns the number of rows written.

    The count is observed while writing (``DataFrame.observe``), so it costs no extra pass.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def overwrite_and_verify(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Overwrites the table, reads it back and fails when the counts differ.

    Returns the table as read back. Writing twice leaves one copy, never an append.
    """
    written = overwrite_table(df, path)
    back = spark.read.parquet(path)
    read = back.count()
    if read != written:
        raise RuntimeError(f"read-back of {path} holds {read} rows, {written} were written")
    return back


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> int:
    """Writes a table split into one folder per partition value, replacing only those written.

    Dynamic partition overwrite: partitions present in ``df`` are replaced, others stay.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    (
        observed.repartition(*partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return int(obs.get["rows"])


PUBLISHED_MARKER = "_PUBLISHED"


def staged_write(df: DataFrame, root: str) -> str:
    """Writes ``df`` to a new run folder under ``root`` and returns that folder's path.

    Run folders sort by creation time, so the newest published one is easy to find.
    """
    import time

    run = f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = join_path(root, "runs", run)
    df.write.mode("errorifexists").parquet(path)
    return path


def publish(spark: SparkSession, run_path: str) -> None:
    """Marks a staged run as published; readers switch to it atomically (one file create)."""
    write_marker(spark, join_path(run_path, PUBLISHED_MARKER), "published")


def published_path(spark: SparkSession, root: str) -> str | None:
    """The newest published run folder under ``root``, or None."""
    runs_root = join_path(root, "runs")
    for name in reversed(list_children(spark, runs_root)):
        candidate = join_path(runs_root, name)
        if path_exists(spark, join_path(candidate, PUBLISHED_MARKER)):
            return candidate
    return None


def read_published(spark: SparkSession, root: str) -> DataFrame | None:
    path = published_path(spark, root)
    return spark.read.parquet(path) if path else None
