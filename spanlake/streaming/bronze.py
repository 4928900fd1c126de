"""Streaming Bronze ingest: delivered CSV files appended to Bronze as they land in a folder.

The file source records which files each micro-batch read, and the Parquet file sink commits
each batch's files in its own log, so every record lands exactly once even when the job is
stopped and restarted between (or during) files. ``load_time`` is the micro-batch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spanlake import schema as S
from spanlake.sources.csv_files import CSV_OPTIONS


def detail_file_stream(spark: SparkSession, watch_dir: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Delivered CSV files of ``watch_dir`` as a stream of text rows with lineage columns."""
    stream = (
        spark.readStream.options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("maxFilesPerTrigger", files_per_batch)
        .schema(schema)
        .csv(watch_dir)
    )
    return stream.withColumns({
        "source_file": F.col("_metadata.file_name"),
        "load_time": F.current_timestamp(),
        "layer": F.lit(S.BRONZE),
    })


def start_bronze_ingest(
    spark: SparkSession,
    watch_dir: str,
    schema: StructType,
    bronze_path: str,
    checkpoint_path: str,
    *,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Starts appending new files of ``watch_dir`` to the Bronze table at ``bronze_path``.

    With ``available_now`` the query processes the files present and stops; otherwise it keeps
    watching the folder.
    """
    writer = (
        detail_file_stream(spark, watch_dir, schema, files_per_batch)
        .writeStream.format("parquet")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
