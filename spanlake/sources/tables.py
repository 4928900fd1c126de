"""Reading the source tables of an extract folder (one Parquet table per name)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spanlake.session import join_path

VERSIONS = "insured_versions"
PERIODS = "insured_periods"
VERSIONS_NEXT = "insured_versions_next"
PERIODS_NEXT = "insured_periods_next"
EXTRACT_FILES = "extract_files"
RAW_TABLES = [VERSIONS, PERIODS, VERSIONS_NEXT, PERIODS_NEXT, EXTRACT_FILES]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A source table ``<folder>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


@dataclass(frozen=True)
class SourceTables:
    """Lazy handles on the tables of one extract folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def versions(self) -> DataFrame:
        return self.table(VERSIONS)

    @property
    def periods(self) -> DataFrame:
        return self.table(PERIODS)

    @property
    def versions_next(self) -> DataFrame:
        return self.table(VERSIONS_NEXT)

    @property
    def periods_next(self) -> DataFrame:
        return self.table(PERIODS_NEXT)

    @property
    def extract_files(self) -> DataFrame:
        return self.table(EXTRACT_FILES)
