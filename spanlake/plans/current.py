"""Current-state jobs: versions, cleaning, linking and classification of periods.

Every function takes ``(spark, source_dir)``, reads the raw tables of that folder and returns
the rows it computes; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake import schema as S
from spanlake.functions.amounts import amount_is_valid, amount_value
from spanlake.functions.months import clean_month, month_is_valid, period_in_order
from spanlake.operators import versions as V
from spanlake.operators.typing import apply_schema
from spanlake.plans.state import LINK_COLUMNS, refine, report_rows
from spanlake.session import RunSettings
from spanlake.sources.tables import SourceTables

SETTINGS = RunSettings()


def current_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current version of each person: latest version per insurance book number."""
    return V.latest_per_key(SourceTables(spark, source_dir).versions)


def cleaned_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Period months without surrounding spaces and one trailing ``.0``."""
    p = SourceTables(spark, source_dir).periods
    return p.select("id", "master_id", clean_month("tu_thang").alias("tu_thang"), clean_month("den_thang").alias("den_thang"))


def month_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each cleaned month is a real month from 1960 to the reporting year."""
    p = SourceTables(spark, source_dir).periods
    c = p.select("id", clean_month("tu_thang").alias("tu_thang"), clean_month("den_thang").alias("den_thang"))
    return c.withColumns({
        "_valid_TU_THANG": month_is_valid(F.col("tu_thang"), SETTINGS.reporting_year),
        "_valid_DEN_THANG": month_is_valid(F.col("den_thang"), SETTINGS.reporting_year),
    })


def period_order_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each cleaned start month is not after the cleaned end month (as text)."""
    p = SourceTables(spark, source_dir).periods
    c = p.select("id", clean_month("tu_thang").alias("tu_thang"), clean_month("den_thang").alias("den_thang"))
    return c.withColumn("_valid_period_range", period_in_order("tu_thang", "den_thang"))


def amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw salary text and its decimal value with two places."""
    p = SourceTables(spark, source_dir).periods
    return p.select("id", F.col("muc_luong").alias("muc_luong_raw"), amount_value("muc_luong").alias("muc_luong"))


def amount_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each raw salary is absent or an unsigned plain decimal that fits."""
    p = SourceTables(spark, source_dir).periods
    return p.select("id", F.col("muc_luong").alias("muc_luong_raw"), amount_is_valid("muc_luong").alias("_valid_MUC_LUONG"))


def owner_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods of current versions, and whether their worker id matches the version's."""
    t = SourceTables(spark, source_dir)
    out = V.owner_match(t.periods, V.latest_per_key(t.versions.select(*LINK_COLUMNS)))
    return out.select("id", "master_id", "nld_id", "owner_matches")


def periods_with_current_parent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every period with the (id, worker id) of its current version, NULL if not current."""
    t = SourceTables(spark, source_dir)
    out = V.attach_current_parent(t.periods, V.latest_per_key(t.versions.select(*LINK_COLUMNS)))
    return out.select("id", "master_id", "nld_id", "current_master_id", "current_nld_id")


def current_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw periods that belong to a current version, unchanged."""
    t = SourceTables(spark, source_dir)
    return V.current_children(t.periods, V.latest_per_key(t.versions.select(*LINK_COLUMNS)))


def current_link_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (id, worker id) pairs of current versions."""
    return V.current_link_keys(V.latest_per_key(SourceTables(spark, source_dir).versions.select(*LINK_COLUMNS)))


QUARANTINE_VIEW = [
    "id", "master_id", "nld_id", "tu_thang", "den_thang", "ma_don_vi", "muc_luong",
    "_raw_tu_thang", "_raw_den_thang", "_raw_muc_luong", *V.FLAG_COLUMNS, "_quarantine_reason", "layer",
]


def rejected_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every period that is not a valid period of a current version, with one reason."""
    t = SourceTables(spark, source_dir)
    return refine(t.versions, t.periods, SETTINGS, link_only=True).quarantine.select(*QUARANTINE_VIEW)


def quarantine_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rejected period with its reason, all three kinds in one table."""
    t = SourceTables(spark, source_dir)
    return refine(t.versions, t.periods, SETTINGS, link_only=True).quarantine.select("id", "master_id", "_quarantine_reason")


def valid_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods of current versions with a matching owner, and whether all four checks pass."""
    t = SourceTables(spark, source_dir)
    classified = refine(t.versions, t.periods, SETTINGS, link_only=True).classified
    reason = F.col("_quarantine_reason")
    owned = classified.where(reason.isNull() | (reason == S.INVALID_VALUE))
    return owned.select("id", "master_id", reason.isNull().alias("is_valid"))


def layer_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the three Silver tables with their table name and layer label."""
    t = SourceTables(spark, source_dir)
    st = refine(t.versions, t.periods, SETTINGS, link_only=True)
    valid = F.col("_quarantine_reason").isNull()
    periods = st.classified.select(
        F.when(valid, "silver_periods").otherwise("quarantine").alias("table_name"),
        "id",
        F.when(valid, S.SILVER).otherwise(S.QUARANTINE).alias("layer"),
    )
    return st.silver_masters.select(F.lit("silver_masters").alias("table_name"), "id", "layer").unionByName(periods)


def silver_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver periods computed in memory (no layer is written)."""
    t = SourceTables(spark, source_dir)
    return refine(t.versions, t.periods, SETTINGS, link_only=True).periods


def periods_with_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid current periods with the person key of their current version."""
    t = SourceTables(spark, source_dir)
    st = refine(t.versions, t.periods, SETTINGS, link_only=True)
    return report_rows(st).select(
        "id", "master_id", "so_so_bhxh", "tu_thang", "den_thang", "ma_don_vi", "muc_luong"
    )


REPORTING_VIEW = "current_participation"


def reporting_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current valid periods joined to their person, registered as a temporary view.

    The view ``current_participation`` adds the version's worker id and time, so reporting
    queries can be written in SQL against one relation.
    """
    t = SourceTables(spark, source_dir)
    st = refine(t.versions, t.periods, SETTINGS, link_only=True)
    rows = report_rows(st, extra={"nld_id": "worker_id", "created_at": "version_created_at"})
    view = rows.select(
        "id", "master_id", "so_so_bhxh", "worker_id", "version_created_at", "tu_thang", "den_thang", "ma_don_vi", "muc_luong"
    )
    view.createOrReplaceTempView(REPORTING_VIEW)
    return spark.table(REPORTING_VIEW)


def typed_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw period text cast to the declared column types, listing the columns whose cast failed."""
    p = SourceTables(spark, source_dir).periods
    typed = apply_schema(p, S.DECLARED_PERIOD_TYPES)
    return typed.select("id", "muc_luong", "tyle_bhxh", "is_bhxh", "created_at", "cast_errors")
