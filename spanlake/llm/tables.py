"""Shared plumbing of the text operators: source tables, written intermediates, Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.session import join_path, work_folder

# Text held by one step of a Python task; a longer single text is processed alone.
SLICE_BYTES = 4 << 20
# About 100 MB as a broadcast table of numbers.
BROADCAST_KEYS = 4_000_000


def source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table in the shared checkpoint folder: computed once, safe from lost executors."""
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_with(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` is in ``keys``, a written table of that one column.

    Up to ``BROADCAST_KEYS`` keys are counted and broadcast, which spares ``df`` a shuffle; more are
    joined by shuffling.
    """
    few = keys.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS
    return df.join(F.broadcast(keys) if few else keys, column, "left_semi")


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of ``column``, so that memory stays bounded."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(sizes.astype(np.int64)) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(groups, prepend=-1)) if len(groups) else []
        for start, end in zip(starts, [*starts[1:], len(groups)], strict=True):
            yield batch.slice(int(start), int(end - start))


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; a missing text is an empty one."""
    return ["" if t is None else t for t in batch.column(column).to_pylist()]
