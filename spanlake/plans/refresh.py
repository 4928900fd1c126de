"""What a later extract changes: late, resent and deleted versions, changed reports, linked workers.

The merge itself is in :mod:`spanlake.plans.stored_lake`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake import schema as S
from spanlake.functions.times import version_time
from spanlake.operators import versions as V
from spanlake.operators.extracts import resent_rows, without_resent
from spanlake.operators.identity import connected_groups
from spanlake.plans.state import LINK_COLUMNS
from spanlake.plans.stored_lake import lake_before_and_after
from spanlake.session import RunSettings, join_path, work_folder
from spanlake.sources.tables import SourceTables

SETTINGS = RunSettings()


def soft_delete_marks(
    previous_masters: DataFrame,
    new_masters: DataFrame,
    as_of: _dt.datetime,
    prior_marks: DataFrame | None = None,
) -> DataFrame:
    """One row per id among previous and new current versions, deleted when no longer current.

    ``deleted_at`` is ``as_of`` for ids that stopped being current, NULL otherwise; an id
    already marked deleted in ``prior_marks`` keeps its first deletion time, and keeps its row
    however many refreshes ago it stopped being current.
    """
    new = new_masters.groupBy("id").agg(F.min(S.ENTITY_KEY).alias("_new_key"), F.lit(True).alias("_in_new"))
    old = previous_masters.groupBy("id").agg(F.min(S.ENTITY_KEY).alias("_old_key"))
    both = old.join(new, "id", "full_outer")
    marks = both.select(
        "id",
        F.when(F.col("_in_new"), F.col("_new_key")).otherwise(F.col("_old_key")).alias(S.ENTITY_KEY),
        F.col("_in_new").isNull().alias("is_deleted"),
    )
    stamp = F.lit(as_of).cast("timestamp")
    if prior_marks is not None:
        prior = prior_marks.where("is_deleted").select(F.col("id").alias("_p_id"), F.col("deleted_at").alias("_p_at"))
        marks = marks.join(prior, F.col("id") == F.col("_p_id"), "left")
        deleted_at = F.when(F.col("is_deleted"), F.coalesce(F.col("_p_at"), stamp))
        now = marks.select("id", S.ENTITY_KEY, "is_deleted", deleted_at.alias("deleted_at"))
        earlier = prior_marks.where("is_deleted").join(marks.select("id"), "id", "left_anti")
        return now.unionByName(earlier.select(*now.columns))
    return marks.select("id", S.ENTITY_KEY, "is_deleted", F.when(F.col("is_deleted"), stamp).alias("deleted_at"))


def soft_deleted_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions that stop being current after the merge, marked deleted, written to a new folder."""
    t = SourceTables(spark, source_dir)
    # Only ids and keys are marked, so versions are ranked on their link columns alone.
    previous = V.latest_per_key(t.versions.select(*LINK_COLUMNS))
    later = without_resent(t.versions_next, t.versions).select(*LINK_COLUMNS)
    new = V.latest_per_key(previous.unionByName(later))
    marks = soft_delete_marks(previous, new, SETTINGS.run_time)
    path = join_path(work_folder(spark, "soft-delete"), "version_marks")
    marks.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def late_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Later-extract versions that rank behind the person's current first-extract version."""
    t = SourceTables(spark, source_dir)
    current = V.latest_per_key(t.versions.select(*LINK_COLUMNS)).select(
        F.col(S.ENTITY_KEY).alias("_k"), F.col("id").alias("current_id"),
        F.col("created_at").alias("current_created_at"),
    )
    new = without_resent(t.versions_next, t.versions).select("id", S.ENTITY_KEY, "created_at").distinct()
    joined = new.join(current, F.col(S.ENTITY_KEY).eqNullSafe(F.col("_k")), "inner")
    t_new, t_cur = version_time("created_at"), version_time("current_created_at")
    current_first = (
        (t_cur.isNotNull() & t_new.isNull())
        | (t_cur > t_new)
        | ((t_cur == t_new) & (F.col("current_id") > F.col("id")))
        | (t_cur.isNull() & t_new.isNull() & (F.col("current_id") > F.col("id")))
    )
    return joined.where(F.coalesce(current_first, F.lit(False))).select(
        "id", S.ENTITY_KEY, "created_at", "current_id", "current_created_at"
    )


def resent_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the later extract that repeat a first-extract row unchanged, and its totals."""
    t = SourceTables(spark, source_dir)
    parts = []
    for name, later, first in (("versions", t.versions_next, t.versions), ("periods", t.periods_next, t.periods)):
        resent = resent_rows(later, first).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.col("n").alias("resent"), F.lit(0).cast("bigint").alias("total")
        )
        total = later.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.lit(0).cast("bigint").alias("resent"), F.col("n").alias("total")
        )
        parts += [resent, total]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("table_name").agg(
        F.sum("resent").cast("bigint").alias("resent"), F.sum("total").cast("bigint").alias("total")
    )


def report_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly report before and after the merge, month by month, flagging changes."""
    before, after = (lake.read("report") for lake in lake_before_and_after(spark, source_dir))
    measures = ["SO_NGUOI_THAM_GIA", "SO_DON_VI", "TONG_QUY_LUONG", "LUONG_BINH_QUAN", "SO_NGUOI_LUONG_0"]
    b = before.select(F.col("THANG_ID").alias("_b_month"), *[F.col(c).alias(f"b_{c}") for c in measures])
    a = after.select(F.col("THANG_ID").alias("_a_month"), *[F.col(c).alias(f"a_{c}") for c in measures])
    both = b.join(a, F.col("_b_month") == F.col("_a_month"), "full_outer")
    differs = F.lit(False)
    for c in measures:
        differs = differs | ~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
    changed = F.col("_b_month").isNull() | F.col("_a_month").isNull() | differs
    return both.select(
        F.coalesce("_b_month", "_a_month").alias("THANG_ID"),
        F.col("b_SO_NGUOI_THAM_GIA").alias("people_before"),
        F.col("a_SO_NGUOI_THAM_GIA").alias("people_after"),
        F.col("b_TONG_QUY_LUONG").alias("total_before"),
        F.col("a_TONG_QUY_LUONG").alias("total_after"),
        changed.alias("changed"),
    )


def book_number_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Book numbers grouped into workers through shared worker ids, across both extracts."""
    t = SourceTables(spark, source_dir)
    edges = t.versions.select(S.ENTITY_KEY, "nld_id").unionByName(t.versions_next.select(S.ENTITY_KEY, "nld_id"))
    return connected_groups(edges, S.ENTITY_KEY, "nld_id")
