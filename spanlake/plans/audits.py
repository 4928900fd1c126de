"""Audit jobs: gates on the raw tables and checks of the current state and the report.

Each function takes ``(spark, source_dir)`` and returns the check's rows; use
:func:`spanlake.operators.quality.enforce` (or the layer jobs) to fail a run on violations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from spanlake import schema as S
from spanlake.functions.months import clean_month, month_is_valid
from spanlake.operators import quality as Qy
from spanlake.operators import versions as V
from spanlake.operators.extracts import DIGEST, with_digest
from spanlake.operators.reports import monthly_report, report_grain_violations
from spanlake.plans.state import LINK_COLUMNS, CurrentState, refine, state_coverage
from spanlake.session import RunSettings
from spanlake.sources import tables as T
from spanlake.sources.tables import SourceTables

SETTINGS = RunSettings()

# Row counts the ingest expects by default (the size of a full source extract).
DEFAULT_EXPECTED_MASTER_ROWS = 142857
DEFAULT_EXPECTED_DETAIL_ROWS = 1000000


def raw_table_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of every raw table, repeated rows included."""
    t = SourceTables(spark, source_dir)
    return Qy.row_counts({name: t.table(name) for name in T.RAW_TABLES})


def expected_row_counts(
    spark: SparkSession,
    source_dir: str,
    expected_master: int = DEFAULT_EXPECTED_MASTER_ROWS,
    expected_detail: int = DEFAULT_EXPECTED_DETAIL_ROWS,
) -> DataFrame:
    """Raw master and detail counts against the counts the caller expects."""
    t = SourceTables(spark, source_dir)
    return Qy.expected_counts(
        {"master": t.versions, "detail": t.periods}, {"master": expected_master, "detail": expected_detail}
    )


def broken_period_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw periods whose version is missing or whose worker id differs, with the reason."""
    t = SourceTables(spark, source_dir)
    return Qy.raw_link_violations(t.periods, t.versions).select("id", "master_id", "nld_id", "reason")


def raw_link_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of raw periods with a missing version or a worker id differing from it."""
    t = SourceTables(spark, source_dir)
    return Qy.raw_link_violations(t.periods, t.versions).agg(F.count(F.lit(1)).alias("violations"))


def raw_month_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of raw periods whose months are malformed or reversed (no cleaning)."""
    p = SourceTables(spark, source_dir).periods
    return Qy.count_where(p, Qy.raw_month_violation(F.col("tu_thang"), F.col("den_thang")))


def orphan_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw periods pointing to no version at all."""
    t = SourceTables(spark, source_dir)
    return Qy.orphan_children(t.periods, t.versions).select("id", "master_id", "nld_id")


def duplicate_raw_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids occurring in more than one row of the raw version and period tables."""
    t = SourceTables(spark, source_dir)
    parts = [
        Qy.duplicate_ids(t.table(name)).select(F.lit(name).alias("table_name"), "id", "copies", "distinct_rows")
        for name in (T.VERSIONS, T.PERIODS)
    ]
    return parts[0].unionByName(parts[1])


def declared_constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the source's declared keys, NOT NULL, lengths and foreign key."""
    t = SourceTables(spark, source_dir)
    versions = Qy.constraint_violations(
        T.VERSIONS, t.versions, not_null=S.DECLARED_NOT_NULL[T.VERSIONS], max_lengths=S.DECLARED_MAX_LENGTHS[T.VERSIONS]
    )
    periods = Qy.constraint_violations(
        T.PERIODS, t.periods, not_null=S.DECLARED_NOT_NULL[T.PERIODS], max_lengths=S.DECLARED_MAX_LENGTHS[T.PERIODS],
        parents=t.versions,
    )
    return versions.unionByName(periods)


# Checks of the current state and the report ------------------------------------------------


def period_order_count(silver_periods: DataFrame) -> DataFrame:
    return Qy.count_where(silver_periods, F.col("tu_thang") > F.col("den_thang"))


def unique_entity_rows(silver_masters: DataFrame) -> DataFrame:
    return Qy.duplicate_keys(silver_masters, S.ENTITY_KEY, "rows")


def no_orphan_count(silver_periods: DataFrame, silver_masters: DataFrame) -> DataFrame:
    return Qy.orphan_children(silver_periods, silver_masters).agg(F.count(F.lit(1)).alias("violations"))


def lake_checks(silver_periods: DataFrame, silver_masters: DataFrame, report: DataFrame) -> DataFrame:
    """The four lake checks as ``check, violations`` rows, computed in one job."""
    return Qy.unionize_checks({
        "period_order": period_order_count(silver_periods),
        "report_grain": report_grain_violations(report).agg(F.count(F.lit(1)).alias("violations")),
        "unique_entity": unique_entity_rows(silver_masters).agg(F.count(F.lit(1)).alias("violations")),
        "no_orphans": no_orphan_count(silver_periods, silver_masters),
    })


def require_clean(checks: list[Row]) -> None:
    """Fails with the counts of all collected ``check, violations`` rows if any is not 0."""
    if any(r["violations"] for r in checks):
        detail = ", ".join(f"{r['check']}={r['violations']}" for r in checks)
        raise Qy.CheckFailed(f"lake validation failed: {detail}")


def checks_as_row(checks: DataFrame) -> DataFrame:
    """The four checks side by side with their sum ``ERROR_ROWS``."""
    wide = checks.groupBy().pivot("check", ["period_order", "report_grain", "unique_entity", "no_orphans"]).agg(
        F.first("violations")
    )
    cols = ["period_order", "report_grain", "unique_entity", "no_orphans"]
    wide = wide.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    return wide.withColumn("ERROR_ROWS", sum((F.col(c) for c in cols[1:]), F.col(cols[0])))


def _state(spark: SparkSession, source_dir: str) -> CurrentState:
    t = SourceTables(spark, source_dir)
    return refine(t.versions, t.periods, SETTINGS, link_only=True)


def silver_period_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of Silver periods whose cleaned start is after their end (text order)."""
    return period_order_count(_state(spark, source_dir).periods)


def report_month_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report months occurring more than once in the monthly report."""
    return report_grain_violations(monthly_report(state_coverage(_state(spark, source_dir))))


def entity_keys_with_several_masters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person keys with more than one Silver master row."""
    return unique_entity_rows(_state(spark, source_dir).silver_masters)


def silver_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of Silver periods with no Silver master."""
    st = _state(spark, source_dir)
    return no_orphan_count(st.periods, st.silver_masters)


def silver_owner_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of Silver periods whose worker id differs from a Silver master's with their id."""
    st = _state(spark, source_dir)
    return Qy.owner_differs(st.periods, st.silver_masters).agg(F.count(F.lit(1)).alias("violations"))


def lake_check_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four lake checks side by side with their total as the error count; fails unless it is 0."""
    st = _state(spark, source_dir)
    report = monthly_report(state_coverage(st))
    checks = lake_checks(st.periods, st.silver_masters, report).collect()
    require_clean(checks)
    return checks_as_row(spark.createDataFrame(checks, "check string, violations bigint"))


def quarantine_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined periods per reason, Silver periods, and whether they add up to the input."""
    t = SourceTables(spark, source_dir)
    st = refine(t.versions, t.periods, SETTINGS, link_only=True)
    return reason_counts(st.classified, t.periods)


def reason_counts(classified: DataFrame, raw_periods: DataFrame) -> DataFrame:
    label = F.coalesce(F.col("_quarantine_reason"), F.lit(S.SILVER))
    counts = classified.groupBy(label.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))
    # The input count enters as a negative row: the parts balance when everything sums to 0.
    total = raw_periods.agg((-F.count(F.lit(1))).alias("rows")).select(F.lit(None).cast("string").alias("reason"), "rows")
    w = Window.partitionBy()
    # At most five rows, so the unpartitioned window is tiny.
    both = counts.unionByName(total).withColumn("balanced", F.sum("rows").over(w) == 0)
    return both.where(F.col("reason").isNotNull())


def versions_per_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person key: distinct versions, raw periods their versions carry, current version id."""
    t = SourceTables(spark, source_dir)
    versions = t.versions
    key = S.ENTITY_KEY
    n_versions = with_digest(versions).select(key, DIGEST).distinct().groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
    per_id = t.periods.groupBy(F.col("master_id").alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    ids = versions.select(key, "id").distinct()
    n_periods = ids.join(per_id, F.col("id") == F.col("_pid"), "left").groupBy(key).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("periods")
    )
    cur = V.latest_per_key(versions.select(*LINK_COLUMNS)).select(F.col(key).alias("_k"), F.col("id").alias("current_id"))
    out = n_versions.join(n_periods.withColumnRenamed(key, "_k2"), F.col(key).eqNullSafe(F.col("_k2")), "left")
    out = out.join(cur, F.col(key).eqNullSafe(F.col("_k")), "left")
    return out.select(key, "versions", F.coalesce("periods", F.lit(0)).cast("bigint").alias("periods"), "current_id")


def history_not_in_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods of superseded versions that the person's current version no longer contains.

    Months are cleaned and only valid months of superseded periods count; rows with a NULL
    key or month are left out. Reported for review, never fatal.

    No full ranking is needed: current versions come from the top-1 per key (limited on both
    sides of its shuffle), and superseded ``(key, id)`` pairs are all others (an anti-join), so a
    person with a huge number of versions never lands in one window.
    """
    t = SourceTables(spark, source_dir)
    key = S.ENTITY_KEY
    # NULL keys are left out of the result, so they are dropped first; only link columns are read.
    versions = t.versions.select(*LINK_COLUMNS).where(F.col(key).isNotNull())
    current = V.latest_per_key(versions).select(F.col(key).alias("_ck"), F.col("id").alias("_cid"))
    pairs = versions.select(key, "id").distinct()
    superseded = pairs.join(current, (F.col(key) == F.col("_ck")) & (F.col("id") == F.col("_cid")), "left_anti")
    periods = t.periods.where(F.col("master_id").isNotNull()).select(
        "master_id", clean_month("tu_thang").alias("tu_thang"), clean_month("den_thang").alias("den_thang")
    )
    year = SETTINGS.reporting_year
    old = (
        periods.join(superseded, F.col("master_id") == F.col("id"), "inner")
        .where(F.coalesce(month_is_valid("tu_thang", year) & month_is_valid("den_thang", year), F.lit(False)))
        .select(key, "tu_thang", "den_thang")
        .distinct()
    )
    kept = periods.join(current, F.col("master_id") == F.col("_cid"), "inner").select(
        F.col("_ck").alias("_k"), F.col("tu_thang").alias("_t"), F.col("den_thang").alias("_d")
    )
    cond = (F.col(key) == F.col("_k")) & (F.col("tu_thang") == F.col("_t")) & (F.col("den_thang") == F.col("_d"))
    return old.join(kept, cond, "left_anti")
