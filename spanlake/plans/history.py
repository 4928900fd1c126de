"""How persons' histories and the reports changed from version to version and refresh to refresh.

Refreshes run at fixed times, each over the versions made before it. Every function of
``(spark, source_dir)`` reads both extracts of that folder.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanlake import schema as S
from spanlake.functions.amounts import amount_value
from spanlake.functions.months import clean_month, month_label
from spanlake.functions.times import version_time_utc
from spanlake.operators import versions as V
from spanlake.operators.intervals import MONTH, coverage_frame
from spanlake.operators.reports import _report_columns, bucket_month_sums, bucket_unit_spans, measures_from_buckets
from spanlake.plans.sql_definitions import _STATE, _UNION_BOTH, CURRENT_VERSIONS, MONTHLY_PARTICIPATION
from spanlake.plans.state import LINK_COLUMNS, union_extracts
from spanlake.session import RunSettings, join_path, work_folder
from spanlake.sources.tables import SourceTables

SETTINGS = RunSettings()
# Midnight (UTC) on the first day of each quarter.
REFRESHES = [_dt.datetime(2025 + q // 4, q % 4 * 3 + 1, 1, tzinfo=_dt.timezone.utc) for q in range(1, 9)]
ENTRY = [S.START, S.END, S.UNIT, S.AMOUNT]
VERSION = [S.ENTITY_KEY, S.ID, "version_time"]
SEEN_BY = "_seen_by"


def version_changes(versions: DataFrame, periods: DataFrame) -> DataFrame:
    """Per person and version, the entries that it adds to the version before it or drops from it.

    Versions of a person are ordered by their latest time, then by id. An entry is a distinct
    (start, end, employer, amount) after cleaning; a corrected period is one removed and one added.
    Each entry counts for its own version and against the next one, so that one join and one sum find
    all differences.
    """
    times = versions.where(F.col(S.ENTITY_KEY).isNotNull()).groupBy(S.ENTITY_KEY, S.ID).agg(
        F.max(version_time_utc(S.VERSION_TIME)).alias("_time"))
    order = Window.partitionBy(S.ENTITY_KEY).orderBy(F.col("_time").asc_nulls_first(), S.ID)
    chain = times.select(S.ENTITY_KEY, S.ID, F.lag(S.ID).over(order).alias("_before"), F.lead(S.ID).over(order).alias("_after"))
    entries = periods.where(F.col(S.PARENT_ID).isNotNull()).select(
        F.col(S.PARENT_ID).alias(S.ID), clean_month(S.START).alias(S.START), clean_month(S.END).alias(S.END), S.UNIT,
        amount_value(S.AMOUNT).alias(S.AMOUNT)).distinct()
    uses = chain.join(entries, S.ID).select(S.ENTITY_KEY, *ENTRY, F.explode(F.array(
        F.struct(F.col("_before").alias("previous_id"), F.col(S.ID).alias(S.ID), F.lit(1).alias("n")),
        F.struct(F.col(S.ID).alias("previous_id"), F.col("_after").alias(S.ID), F.lit(-1).alias("n")))).alias("_use"))
    uses = uses.select(S.ENTITY_KEY, *ENTRY, "_use.*").where("previous_id IS NOT NULL AND id IS NOT NULL")
    found = uses.groupBy(S.ENTITY_KEY, "previous_id", S.ID, *ENTRY).agg(F.sum("n").alias("n")).where("n != 0")
    return found.select(S.ENTITY_KEY, "previous_id", S.ID, F.when(F.col("n") > 0, "ADDED").otherwise("REMOVED").alias("change"), *ENTRY)


def version_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each new version changes in a person's history, over both extracts."""
    t = SourceTables(spark, source_dir)
    columns = [S.PARENT_ID, *ENTRY]
    return version_changes(t.versions.select(*LINK_COLUMNS).unionByName(t.versions_next.select(*LINK_COLUMNS)),
                           t.periods.select(*columns).unionByName(t.periods_next.select(*columns)))


def refresh_marks(marks: DataFrame | None, arrived: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """The marks of all versions that were ever current, after one more refresh.

    ``marks`` is the result of the refresh before (None at the first), ``arrived`` the versions new
    since then, with ``version_time``. Only the previous current version of a person competes with
    them; versions marked deleted pass unchanged and keep their first deletion time.
    """
    stamp = F.lit(as_of).cast("timestamp")
    rows = arrived.select(*VERSION, S.OWNER, F.lit(None).cast("timestamp").alias("first_current_at"))
    if marks is not None:
        rows = rows.unionByName(marks.where("NOT is_deleted").select(*rows.columns))
    rows = rows.groupBy(*VERSION).agg(F.max(S.OWNER).alias(S.OWNER), F.min("first_current_at").alias("first_current_at"))
    best = Window.partitionBy(S.ENTITY_KEY).orderBy(F.col("version_time").desc_nulls_last(), F.col(S.ID).desc())
    ranked = rows.withColumn("is_deleted", F.row_number().over(best) > 1)
    ranked = ranked.where("NOT is_deleted OR first_current_at IS NOT NULL").select(
        *VERSION, S.OWNER, F.coalesce("first_current_at", stamp).alias("first_current_at"), "is_deleted",
        F.when(F.col("is_deleted"), stamp).alias("deleted_at"))
    return ranked if marks is None else ranked.unionByName(marks.where("is_deleted"))


def marks_over_refreshes(versions: DataFrame, refreshes: Sequence[_dt.datetime], root: str) -> DataFrame:
    """Runs all refreshes, each from the stored result of the one before; returns the last result.

    Versions without a time arrive with the first refresh. One pass deals all versions to their
    refresh, so that each refresh reads only what is new to it.
    """
    spark = versions.sparkSession
    time = version_time_utc(S.VERSION_TIME)
    number = F.lit(0)
    for as_of in refreshes:
        number = number + F.coalesce(time >= F.lit(as_of).cast("timestamp"), F.lit(False)).cast("int")
    arrivals = versions.select(S.ENTITY_KEY, S.ID, S.OWNER, time.alias("version_time"), number.alias("refresh"))
    arrivals.write.partitionBy("refresh").parquet(join_path(root, "arrivals"))
    arrivals = spark.read.schema(arrivals.schema).parquet(join_path(root, "arrivals"))
    marks = None
    for n, as_of in enumerate(refreshes):
        found, path = refresh_marks(marks, arrivals.where(F.col("refresh") == n), as_of), join_path(root, f"marks-{n}")
        found.write.parquet(path)
        marks = spark.read.schema(found.schema).parquet(path)
    return marks


def _marks(t: SourceTables) -> DataFrame:
    versions = t.versions.select(*LINK_COLUMNS).unionByName(t.versions_next.select(*LINK_COLUMNS))
    return marks_over_refreshes(versions, REFRESHES, work_folder(t.spark, "deletion-history"))


def soft_delete_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version that was ever current over eight quarterly refreshes, and when it stopped being so."""
    return _marks(SourceTables(spark, source_dir)).drop(S.OWNER)


def report_vintages(marks: DataFrame, periods: DataFrame, refreshes: Sequence[_dt.datetime], reporting_year: int) -> DataFrame:
    """The monthly report as each refresh would have published it, and which months were revised.

    ``marks`` tells from which refresh to which a version was current. A period counts once for all
    refreshes that see its version with the same persons, not once for each. A person has one current
    version at a time, so sums over such groups of refreshes add up; employers are counted from their
    merged spans.
    """
    times = F.array(*[F.lit(r).cast("timestamp") for r in refreshes])
    lived = F.filter(times, lambda r: (r >= F.col("first_current_at")) & (F.col("deleted_at").isNull() | (r < F.col("deleted_at"))))
    current = marks.select(S.ENTITY_KEY, S.ID, S.OWNER, F.explode(lived).alias("as_of"))
    parents = current.groupBy("as_of", F.col(S.ID).alias("_cur_id")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(S.OWNER).alias("_owner"), S.ENTITY_KEY))).alias(V.PARENTS))
    # Numbers of the refreshes as text, which is short and can be grouped by.
    numbers = F.transform(F.sort_array(F.collect_list("as_of")), lambda r: F.array_position(times, r).cast("string"))
    parents = parents.groupBy("_cur_id", V.PARENTS).agg(F.array_join(numbers, ",").alias(SEEN_BY))
    valid = V.with_clean_values(periods, reporting_year).where(V.all_flags_true())
    rows = valid.join(parents, F.col(S.PARENT_ID) == F.col("_cur_id")).where(V.owned_by_parent())
    rows = rows.select(SEEN_BY, S.START, S.END, S.UNIT, S.AMOUNT, F.explode(V.PARENTS).alias("_p")).withColumn(
        S.ENTITY_KEY, F.col(f"_p.{S.ENTITY_KEY}"))
    cov = coverage_frame(rows, extra=[SEEN_BY])

    def at_each(df: DataFrame) -> DataFrame:
        return df.withColumn("_n", F.explode(F.split(SEEN_BY, ","))).withColumn(
            "as_of", F.element_at(times, F.col("_n").cast("int"))).drop("_n", SEEN_BY)

    swept = measures_from_buckets(at_each(bucket_month_sums(cov, SEEN_BY)), at_each(bucket_unit_spans(cov, SEEN_BY)), ["as_of"])
    report = swept.withColumn(S.REPORT_MONTH, month_label(MONTH)).select("as_of", *_report_columns(swept, S.REPORT_MONTH))
    measures = F.struct(*report.columns[2:])
    before = Window.partitionBy(S.REPORT_MONTH).orderBy("as_of")
    previous = F.element_at(times, F.array_position(times, F.col("as_of")).cast("int") - 1)
    follows = F.lag("as_of").over(before) == F.when(F.col("as_of") != refreshes[0], previous)
    return report.withColumn("revised", F.when(follows, ~measures.eqNullSafe(F.lag(measures).over(before))))


def quarterly_report_vintages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly reports of eight quarterly refreshes over both extracts, with revisions flagged."""
    t = SourceTables(spark, source_dir)
    columns = [S.PARENT_ID, S.OWNER, *ENTRY]
    return report_vintages(_marks(t), union_extracts(t.periods, t.periods_next).select(*columns), REFRESHES, SETTINGS.reporting_year)


# SQL statements of the same results (DuckDB), straight from their definitions.

_VERSION_TIME = r"""CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
     THEN try_cast(created_at AS TIMESTAMP) END"""

VERSION_CHANGES = f"""
WITH versions AS (
  SELECT so_so_bhxh, id, max({_VERSION_TIME}) AS t FROM (FROM insured_versions UNION ALL FROM insured_versions_next)
  WHERE so_so_bhxh IS NOT NULL GROUP BY ALL),
chain AS (SELECT so_so_bhxh, id, lag(id) OVER (PARTITION BY so_so_bhxh ORDER BY t NULLS FIRST, id) AS previous_id FROM versions),
entries AS (SELECT DISTINCT master_id, tu_thang, den_thang, ma_don_vi, muc_luong FROM ({_STATE}
  SELECT master_id, _c1 AS tu_thang, _c2 AS den_thang, ma_don_vi, _amt AS muc_luong FROM p2) UNION
  SELECT DISTINCT master_id, tu_thang, den_thang, ma_don_vi, muc_luong FROM (WITH insured_periods AS (FROM insured_periods_next)
  SELECT * FROM ({_STATE} SELECT master_id, _c1 AS tu_thang, _c2 AS den_thang, ma_don_vi, _amt AS muc_luong FROM p2))),
mine AS (SELECT so_so_bhxh, previous_id, id, e.* EXCLUDE (master_id) FROM chain JOIN entries e ON e.master_id = id WHERE previous_id IS NOT NULL),
before AS (SELECT so_so_bhxh, previous_id, id, e.* EXCLUDE (master_id) FROM chain JOIN entries e ON e.master_id = previous_id)
SELECT so_so_bhxh, previous_id, id, change, tu_thang, den_thang, ma_don_vi, muc_luong FROM (
  SELECT *, 'ADDED' AS change FROM (FROM mine EXCEPT FROM before) UNION ALL
  SELECT *, 'REMOVED' AS change FROM (FROM before EXCEPT FROM mine))
"""


def _at_each_refresh(query: str) -> str:
    """``query`` over both extracts with only the versions made before each refresh, stacked."""
    return " UNION ALL ".join(f"""
SELECT TIMESTAMP '{r:%Y-%m-%d}' AS as_of, * FROM ({_UNION_BOTH}, known AS (
  SELECT * FROM insured_versions WHERE coalesce({_VERSION_TIME} < TIMESTAMP '{r:%Y-%m-%d}', true))
SELECT * FROM (WITH insured_versions AS (FROM known) SELECT * FROM ({query})))""" for r in REFRESHES)


VERSIONS_EVER_CURRENT = f"""
WITH found AS ({_at_each_refresh(CURRENT_VERSIONS)}),
marks AS (SELECT so_so_bhxh, id, {_VERSION_TIME} AS version_time, min(as_of) AS first_current_at, max(as_of) AS last FROM found GROUP BY ALL)
SELECT so_so_bhxh, id, version_time, first_current_at, last < TIMESTAMP '{REFRESHES[-1]:%Y-%m-%d}' AS is_deleted,
       CASE WHEN last < TIMESTAMP '{REFRESHES[-1]:%Y-%m-%d}' THEN last + INTERVAL 3 MONTH END AS deleted_at FROM marks
"""

_REVISED = " OR ".join(f"f.{c} IS DISTINCT FROM b.{c}" for c in (
    "SO_NGUOI_THAM_GIA", "SO_DON_VI", "TONG_QUY_LUONG", "LUONG_BINH_QUAN", "SO_NGUOI_LUONG_0"))

REPORT_VINTAGES = f"""
WITH found AS ({_at_each_refresh(MONTHLY_PARTICIPATION)})
SELECT f.*, CASE WHEN b.as_of IS NOT NULL THEN {_REVISED} END AS revised
FROM found f LEFT JOIN found b ON b.THANG_ID = f.THANG_ID AND b.as_of = f.as_of - INTERVAL 3 MONTH
"""
