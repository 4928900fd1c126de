"""A monthly report kept up to date while versions and periods of several extracts stream in.

Each micro-batch is merged into a stored lake (:class:`spanlake.plans.stored_lake.StoredLake`), which
reads and writes only the buckets that the batch touches. The lake's manifest also records the batch,
so a batch that a restarted stream sends again is not counted twice. The live report is a log: a batch
adds rows only for the months whose measures it changed, and readers take each month's last row. A
month that is no longer covered gets a row without measures, which readers skip.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spanlake import schema as S
from spanlake.plans.stored_lake import StoredLake
from spanlake.session import RunSettings, join_path
from spanlake.sources import parquet as P

MEASURES = S.REPORT_COLUMNS[1:]
REFRESH = "refresh"


class LiveReport:
    """The lake and the monthly report of streamed rows, below ``root``.

    Extracts arrive in order: a row of a later one that repeats a stored row of another is ignored.
    Streams of one ``LiveReport`` may run at the same time; their batches are merged one by one.
    """

    def __init__(self, spark: SparkSession, root: str, versions: StructType, periods: StructType,
                 settings: RunSettings = RunSettings(), *, buckets: int = 64) -> None:
        self.spark, self.root, self.settings = spark, root, settings
        self._merging = threading.Lock()
        lake = StoredLake(spark, self.lake_path, buckets=buckets, settings=settings)
        if not lake.state["tables"]:
            lake.rebuild(spark.createDataFrame([], versions), spark.createDataFrame([], periods))

    @property
    def lake_path(self) -> str:
        return join_path(self.root, "lake")

    @property
    def report_path(self) -> str:
        return join_path(self.root, "report")

    def start(self, table: str, stream: DataFrame, extract: str, *, available_now: bool = True) -> StreamingQuery:
        """Starts merging ``stream``, the ``versions`` or ``periods`` of an extract, and refreshing the report."""
        name = f"{table}-{extract}"

        def on_batch(batch: DataFrame, number: int) -> None:
            # Stored first: a stream's own session plans without adaptive execution.
            path = join_path(self.root, "incoming", name, f"batch={number:012d}")
            batch.write.mode("overwrite").parquet(path)
            rows = self.spark.read.schema(batch.schema).parquet(path)
            with self._merging:
                lake = StoredLake(self.spark, self.lake_path, settings=self.settings)
                lake.merge(**{table: rows}, extract=extract, batch=(name, number))
                self.refresh()

        writer = stream.writeStream.option("checkpointLocation", join_path(self.root, "_checkpoints", name)).foreachBatch(on_batch)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def refresh(self) -> int:
        """Replaces the months in which the lake's report differs from the live one; returns their number."""
        new = StoredLake(self.spark, self.lake_path, settings=self.settings).read("report")
        old = self.read().select(F.col(S.REPORT_MONTH).alias("_month"), F.struct(*MEASURES).alias("_old"))
        both = new.select(S.REPORT_MONTH, F.struct(*MEASURES).alias("_new")).join(old, F.col(S.REPORT_MONTH) == F.col("_month"), "full")
        month = F.coalesce(S.REPORT_MONTH, "_month").alias(S.REPORT_MONTH)
        changed = both.where(~F.col("_new").eqNullSafe(F.col("_old"))).select(month, "_new.*")
        if changed.isEmpty():
            return 0
        number = len(P.list_children(self.spark, self.report_path))
        return P.overwrite_table(changed.coalesce(1), join_path(self.report_path, f"{REFRESH}={number:09d}"))

    def read(self) -> DataFrame:
        """The current report: covered months only, ordered by month."""
        schema = StoredLake(self.spark, self.lake_path).stored("report", []).schema
        if not P.path_exists(self.spark, self.report_path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(self.report_path)
        last = rows.groupBy(S.REPORT_MONTH).agg(F.max_by(F.struct(*MEASURES), REFRESH).alias("_last"))
        return last.select(S.REPORT_MONTH, "_last.*").where(F.col(MEASURES[0]).isNotNull()).orderBy(S.REPORT_MONTH)
