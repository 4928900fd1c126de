"""Streaming current state: the latest version of each person while versions arrive.

The stream keeps one row of state per person: the best version seen so far under the version
order (time, then id, then all columns), as ``max`` of a struct laid out in that order. A late
version never wins against a newer one, and a repeated row changes nothing. Each micro-batch's
updated persons are written to a folder of their own (replaced if the batch is replayed after a
restart); readers take the best row per person across those folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanlake import schema as S
from spanlake.functions.times import version_time
from spanlake.operators.versions import WIDE_COLUMNS
from spanlake.session import join_path


def version_rank_struct(columns: list[str], *, id_col: str = S.ID, time_col: str = S.VERSION_TIME) -> Column:
    """A struct whose ``max`` is the first version under the batch version order."""
    t = version_time(time_col)
    rest = [c for c in columns if c != id_col]
    return F.struct(
        t.isNotNull().alias("_has_time"), t.alias("_time"), F.col(id_col).alias("_id"),
        *[(F.md5(F.col(c)) if c in WIDE_COLUMNS else F.col(c)).alias(f"_o_{c}") for c in rest],
        *[F.col(c).alias(c) for c in columns],
    )


def best_versions(df: DataFrame, columns: list[str], key: str = S.ENTITY_KEY) -> DataFrame:
    """The best version per key of ``df`` (batch or stream) as an aggregate of the rank struct."""
    return df.groupBy(F.col(key).alias("_key")).agg(F.max(version_rank_struct(columns)).alias("_best"))


def start_current_state(
    spark: SparkSession,
    versions: DataFrame,
    updates_root: str,
    checkpoint_path: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintains the best version per person from a stream of version rows."""
    columns = versions.columns

    def write_updates(batch: DataFrame, epoch_id: int) -> None:
        batch.select("_best").write.mode("overwrite").parquet(join_path(updates_root, f"batch={epoch_id:012d}"))

    writer = (
        best_versions(versions, columns)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_updates)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_current_state(spark: SparkSession, updates_root: str, columns: list[str], key: str = S.ENTITY_KEY) -> DataFrame:
    """The current version per person from all batch outputs (best row per person wins)."""
    updates = spark.read.parquet(updates_root).select("_best")
    best = updates.groupBy(F.col(f"_best.{key}").alias("_key")).agg(F.max("_best").alias("_best"))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in columns])
