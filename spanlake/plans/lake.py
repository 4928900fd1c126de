"""Layer jobs of the lake: Bronze ingest, Silver refine, Gold report, validation and refresh.

Layout under a lake root (all Parquet, each table replaced in full by its layer)::

    bronze/versions, bronze/periods           all-text rows of the delivered CSV files
    silver/versions, silver/periods           current versions; their valid cleaned periods
    quarantine/periods                        every other period with flags and a reason
    gold/month_spine, gold/monthly_report     the month spine and the monthly report
    _layers/<layer>                           completion marker: the refresh it belongs to

A refresh runs the layers in order and stops at the first failure. A layer is complete for a
refresh when its marker names that refresh, so a stopped refresh resumes at the first layer
without one; a rerun layer overwrites its tables, leaving nothing of the stopped attempt.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake import schema as S
from spanlake.operators import intervals as I
from spanlake.operators import quality as Qy
from spanlake.operators import reports as R
from spanlake.operators.versions import classify_children, quarantine_children, silver_children
from spanlake.plans import audits
from spanlake.plans.state import coverage, refine, state_coverage
from spanlake.session import RunSettings, join_path, work_folder
from spanlake.sources import csv_files as C
from spanlake.sources import parquet as P
from spanlake.sources.tables import SourceTables

LAYERS = ("bronze", "silver", "gold", "validate")


@dataclass(frozen=True)
class Lake:
    """Paths of the lake's tables under one root folder."""

    root: str

    def path(self, *parts: str) -> str:
        return join_path(self.root, *parts)

    @property
    def bronze_versions(self) -> str:
        return self.path("bronze", "versions")

    @property
    def bronze_periods(self) -> str:
        return self.path("bronze", "periods")

    @property
    def silver_versions(self) -> str:
        return self.path("silver", "versions")

    @property
    def silver_periods(self) -> str:
        return self.path("silver", "periods")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine", "periods")

    @property
    def spine(self) -> str:
        return self.path("gold", "month_spine")

    @property
    def report(self) -> str:
        return self.path("gold", "monthly_report")

    def marker(self, layer: str) -> str:
        return self.path("_layers", layer)


# Names the refresh that began last, whether or not it finished any layer.
STARTED = "started"


def _mark_done(spark: SparkSession, lake: Lake, layer: str, refresh_id: str) -> None:
    P.write_marker(spark, lake.marker(layer), refresh_id)


def _done_for(spark: SparkSession, lake: Lake, layer: str) -> str | None:
    return P.read_marker(spark, lake.marker(layer))


# Bronze ----------------------------------------------------------------------------------


def bronze_ingest(
    spark: SparkSession,
    master_paths: Sequence[str],
    detail_paths: Sequence[str],
    lake: Lake,
    *,
    load_time: _dt.datetime | None = None,
    expected_master: int | None = None,
    expected_detail: int | None = None,
    on_violation: str = "fail",
    multi_line: bool = True,
) -> dict[str, int]:
    """Ingests delivered master and detail CSV files into all-text Bronze tables.

    Order: header schemas and required columns (no data read), one pass that parses all files into
    an intermediate table, input gates (row counts, broken links, malformed months), overwrite of
    both tables, read-back of the counts. A malformed record or a failed gate raises and leaves the
    Bronze tables as they were. ``on_violation='report'`` only reports link and month violations.
    ``multi_line=False`` lets Spark split large files whose fields hold no newlines. Returns the
    metrics of the run.
    """
    load_time = load_time or _dt.datetime.now(_dt.timezone.utc)
    master_schema = C.csv_header_schema(spark, master_paths[0])
    detail_schema = C.csv_header_schema(spark, detail_paths[0])
    C.require_columns(master_schema.fieldNames(), S.REQUIRED_MASTER_COLUMNS, "master")
    C.require_columns(detail_schema.fieldNames(), S.REQUIRED_DETAIL_COLUMNS, "detail")
    parsed = work_folder(spark, "parsed")
    tables = []
    for name, paths, columns in (("master", master_paths, master_schema), ("detail", detail_paths, detail_schema)):
        rows = C.read_csv_text(spark, list(paths), columns, multi_line=multi_line)
        rows.write.parquet(join_path(parsed, name))
        tables.append(spark.read.schema(rows.schema).parquet(join_path(parsed, name)))
    master, detail = tables

    versions = C.to_source_columns(master)
    periods = C.to_source_columns(detail)
    link = Qy.raw_link_violations(periods, versions).agg(F.count(F.lit(1)).alias("v"))
    months = Qy.count_where(periods, Qy.raw_month_violation(F.col("tu_thang"), F.col("den_thang")), "v")
    gate_rows = (
        versions.agg(F.count(F.lit(1)).alias("v")).select(F.lit("master_rows").alias("k"), "v")
        .unionByName(periods.agg(F.count(F.lit(1)).alias("v")).select(F.lit("detail_rows").alias("k"), "v"))
        .unionByName(link.select(F.lit("link_violations").alias("k"), "v"))
        .unionByName(months.select(F.lit("month_violations").alias("k"), "v"))
    )
    # One action computes all four gates.
    metrics = {r["k"]: int(r["v"]) for r in gate_rows.collect()}
    if expected_master is not None and metrics["master_rows"] != expected_master:
        raise Qy.CheckFailed(f"master rows {metrics['master_rows']} != expected {expected_master}")
    if expected_detail is not None and metrics["detail_rows"] != expected_detail:
        raise Qy.CheckFailed(f"detail rows {metrics['detail_rows']} != expected {expected_detail}")
    if on_violation != "report":
        Qy.enforce("broken links", metrics["link_violations"])
        Qy.enforce("malformed months", metrics["month_violations"])

    stamped_master = C.add_lineage(master, load_time)
    stamped_detail = C.add_lineage(detail, load_time)
    P.overwrite_and_verify(spark, stamped_master, lake.bronze_versions)
    P.overwrite_and_verify(spark, stamped_detail, lake.bronze_periods)
    return metrics


def bronze_as_source(spark: SparkSession, lake: Lake) -> tuple[DataFrame, DataFrame]:
    """The stored Bronze tables as source columns (lower-case names, integer ids)."""
    return (
        C.to_source_columns(spark.read.parquet(lake.bronze_versions)),
        C.to_source_columns(spark.read.parquet(lake.bronze_periods)),
    )


# Silver ----------------------------------------------------------------------------------


def silver_refine(
    spark: SparkSession, versions: DataFrame, periods: DataFrame, lake: Lake, settings: RunSettings = RunSettings()
) -> dict[str, int]:
    """Writes Silver versions, Silver periods and the quarantine, each replaced in full.

    The classified periods are persisted once and filtered twice, so the joins against the
    current versions run once for both tables. Current versions without periods are kept.
    """
    state = refine(versions, periods, settings)
    masters_rows = P.overwrite_table(state.silver_masters, lake.silver_versions)
    # Periods are classified against the stored current versions (lineage cut at the write).
    stored_masters = spark.read.parquet(lake.silver_versions).drop("layer")
    classified = classify_children(periods, stored_masters, settings.reporting_year).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cols = list(periods.columns)
        silver_rows = P.overwrite_table(silver_children(classified, cols), lake.silver_periods)
        quarantine_rows = P.overwrite_table(quarantine_children(classified, cols), lake.quarantine)
    finally:
        classified.unpersist()
    return {"silver_masters": masters_rows, "silver_periods": silver_rows, "quarantine_periods": quarantine_rows}


# Gold ------------------------------------------------------------------------------------


def gold_report(spark: SparkSession, lake: Lake) -> dict[str, int]:
    """Checks Silver, then writes the month spine and the monthly report, then checks the grain."""
    silver = spark.read.parquet(lake.silver_periods)
    masters = spark.read.parquet(lake.silver_versions)
    any_reversed = silver.where(F.col("tu_thang") > F.col("den_thang")).limit(1).count()
    Qy.enforce("Silver periods starting after they end", any_reversed)
    spine_rows = P.overwrite_table(I.month_spine(silver).orderBy(S.REPORT_MONTH), lake.spine)
    report_rows = P.overwrite_table(R.monthly_report(coverage(silver, masters)), lake.report)
    copies = R.report_grain_violations(spark.read.parquet(lake.report)).count()
    Qy.enforce("report months occurring more than once", copies)
    return {"spine_months": spine_rows, "report_rows": report_rows}


# Validate --------------------------------------------------------------------------------


def validate_lake(spark: SparkSession, lake: Lake) -> DataFrame:
    """Audits the stored Silver and Gold tables; writes nothing, fails on any violation.

    Returns the four ``check, violations`` rows, computed by one job.
    """
    silver = spark.read.parquet(lake.silver_periods)
    masters = spark.read.parquet(lake.silver_versions)
    report = spark.read.parquet(lake.report)
    rows = audits.lake_checks(silver, masters, report).collect()
    audits.require_clean(rows)
    return spark.createDataFrame(rows, "check string, violations bigint")


# Refresh ---------------------------------------------------------------------------------


@dataclass
class RefreshResult:
    refresh_id: str
    ran: list[str]
    metrics: dict[str, int]
    checks: DataFrame | None


def refresh(
    spark: SparkSession,
    lake: Lake,
    *,
    master_paths: Sequence[str] | None = None,
    detail_paths: Sequence[str] | None = None,
    sources: tuple[DataFrame, DataFrame] | None = None,
    settings: RunSettings = RunSettings(),
    on_violation: str = "fail",
    multi_line: bool = True,
    resume: bool = False,
    stop_after: str | None = None,
) -> RefreshResult:
    """Runs Bronze, Silver, Gold and validation in order, stopping at the first failure.

    Input is delivered CSV files (all four layers) or source DataFrames (Bronze is skipped).
    A new refresh records itself before it writes anything. With ``resume`` the refresh recorded
    last continues at the first layer not completed for it, so markers of earlier refreshes count
    for nothing. ``stop_after`` ends the refresh after that layer.
    """
    layers = list(LAYERS) if sources is None else [x for x in LAYERS if x != "bronze"]
    refresh_id = None
    if resume:
        refresh_id = _done_for(spark, lake, STARTED)
    skip = set()
    if refresh_id is not None:
        for layer in layers:
            if _done_for(spark, lake, layer) == refresh_id:
                skip.add(layer)
            else:
                break
    else:
        refresh_id = f"refresh-{uuid.uuid4().hex}"
        _mark_done(spark, lake, STARTED, refresh_id)

    ran: list[str] = []
    metrics: dict[str, int] = {}
    checks = None
    for layer in layers:
        if layer in skip:
            continue
        if layer == "bronze":
            assert master_paths and detail_paths, "delivered files are needed for Bronze"
            metrics.update(
                bronze_ingest(spark, master_paths, detail_paths, lake, load_time=settings.run_time, on_violation=on_violation,
                              multi_line=multi_line)
            )
        elif layer == "silver":
            versions, periods = sources if sources is not None else bronze_as_source(spark, lake)
            metrics.update(silver_refine(spark, versions, periods, lake, settings))
        elif layer == "gold":
            metrics.update(gold_report(spark, lake))
        elif layer == "validate":
            checks = validate_lake(spark, lake)
        _mark_done(spark, lake, layer, refresh_id)
        ran.append(layer)
        if layer == stop_after:
            break
    return RefreshResult(refresh_id, ran, metrics, checks)


# Publishing, partitions, samples --------------------------------------------------------


def staged_report_publish(
    spark: SparkSession, silver: DataFrame, masters: DataFrame, root: str
) -> DataFrame | None:
    """Writes a new report to a run folder, audits it, and publishes it only if it passes.

    On failure the previously published report stays the one readers see. Returns the
    published report after the run.
    """
    report = R.monthly_report(coverage(silver, masters))
    run_path = P.staged_write(report, root)
    written = spark.read.parquet(run_path)
    checks = Qy.unionize_checks({
        "report_grain": R.report_grain_violations(written).agg(F.count(F.lit(1)).alias("violations")),
        "period_order": audits.period_order_count(silver),
    }).collect()
    if sum(int(r["violations"]) for r in checks) == 0:
        P.publish(spark, run_path)
    return P.read_published(spark, root)


def write_report_by_year(spark: SparkSession, unit_rows: DataFrame, path: str) -> DataFrame:
    """Writes the employer report with one folder per year, replacing only the years present."""
    with_year = unit_rows.withColumn(S.REPORT_YEAR, F.substring(S.REPORT_MONTH, 1, 4))
    P.overwrite_partitions(with_year, path, [S.REPORT_YEAR])
    # Folder names carry the year as text; read it back as text, not as an inferred integer.
    back = spark.read.option("basePath", path).parquet(path)
    return back.withColumn(S.REPORT_YEAR, F.lpad(F.col(S.REPORT_YEAR).cast("string"), 4, "0"))


SAMPLE_COLUMNS = ["nld_id", "so_so_bhxh", "created_at", "master_id", "tu_thang", "den_thang", "muc_luong"]
# Key columns shown for each kind of table: versions show their person, periods their span.
VERSION_SAMPLE_KEYS = ["nld_id", "so_so_bhxh", "created_at"]
PERIOD_SAMPLE_KEYS = ["master_id", "tu_thang", "den_thang", "muc_luong"]


def layer_samples(tables: dict[str, tuple[DataFrame, list[str]]], n: int, out_root: str) -> DataFrame:
    """The ``n`` rows with the smallest id of each table, its key columns as text, one CSV each.

    ``tables`` maps a name to (table, key columns). Ties on id are broken by all columns.
    The ids are chosen first, from the columns that decide which rows a table has; only rows up to
    the last of them are then read in full. Each sample is stored once, for its CSV and the result.
    """
    parts, stored = [], work_folder(next(iter(tables.values()))[0].sparkSession, "sample-rows")
    for name, (df, keys) in tables.items():
        ids = [r[0] for r in df.select("id").orderBy(F.col("id").asc_nulls_last()).limit(n).collect()]
        if len(ids) == n and n and ids[-1] is not None:
            df = df.where(F.col("id") <= ids[-1])
        order = [F.col("id").asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in df.columns if c != "id"]
        path = join_path(stored, name)
        df.orderBy(*order).limit(n).write.parquet(path)
        top = df.sparkSession.read.schema(df.schema).parquet(path)
        top.select("id", *[F.col(c).cast("string").alias(c) for c in keys]).coalesce(1).write.mode(
            "overwrite"
        ).option("header", "true").csv(join_path(out_root, name))
        cols = [(F.col(c).cast("string") if c in keys else F.lit(None).cast("string")).alias(c) for c in SAMPLE_COLUMNS]
        parts.append(top.select(F.lit(name).alias("table_name"), F.col("id"), *cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Jobs of (spark, source_dir) ------------------------------------------------------------

SETTINGS = RunSettings()


def _fresh_lake(spark: SparkSession, purpose: str) -> Lake:
    return Lake(work_folder(spark, purpose))


def refine_to_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds Silver from the raw tables into a new lake; returns the stored Silver periods."""
    t = SourceTables(spark, source_dir)
    lake = _fresh_lake(spark, "silver")
    silver_refine(spark, t.versions, t.periods, lake, SETTINGS)
    return spark.read.parquet(lake.silver_periods)


def report_to_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds Silver and Gold into a new lake; returns the stored report by month."""
    t = SourceTables(spark, source_dir)
    lake = _fresh_lake(spark, "gold")
    refresh(spark, lake, sources=(t.versions, t.periods), settings=SETTINGS, stop_after="gold")
    return spark.read.parquet(lake.report).orderBy(S.REPORT_MONTH)


def validated_lake_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds Silver and Gold, then audits the stored tables; returns the four checks."""
    t = SourceTables(spark, source_dir)
    lake = _fresh_lake(spark, "validate")
    result = refresh(spark, lake, sources=(t.versions, t.periods), settings=SETTINGS)
    return result.checks


def resumed_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """A refresh stopped after Silver, resumed: Gold and validation run from stored Silver."""
    t = SourceTables(spark, source_dir)
    lake = _fresh_lake(spark, "resume")
    first = refresh(spark, lake, sources=(t.versions, t.periods), settings=SETTINGS, stop_after="silver")
    second = refresh(spark, lake, sources=(t.versions, t.periods), settings=SETTINGS, resume=True)
    if "silver" in second.ran or second.refresh_id != first.refresh_id:
        raise RuntimeError("resume reran a completed layer")
    return spark.read.parquet(lake.report).orderBy(S.REPORT_MONTH)


def published_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stages, audits and publishes a new monthly report; returns the published one."""
    t = SourceTables(spark, source_dir)
    st = refine(t.versions, t.periods, SETTINGS, link_only=True)
    root = work_folder(spark, "publish")
    out = staged_report_publish(spark, st.periods, st.masters, root)
    return out.orderBy(S.REPORT_MONTH)


def layer_row_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts each layer wrote in a refresh, as layer, metric, value rows."""
    t = SourceTables(spark, source_dir)
    lake = _fresh_lake(spark, "metrics")
    m = refresh(spark, lake, sources=(t.versions, t.periods), settings=SETTINGS, stop_after="gold").metrics
    rows = [
        (S.SILVER, "masters", m["silver_masters"]),
        (S.SILVER, "periods", m["silver_periods"]),
        (S.QUARANTINE, "periods", m["quarantine_periods"]),
        (S.GOLD, "spine_months", m["spine_months"]),
        (S.GOLD, "report_rows", m["report_rows"]),
    ]
    return spark.createDataFrame(rows, "layer string, metric string, value bigint")


def layer_table_samples(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The five lowest-id rows of each Silver table and the quarantine, also written as CSV."""
    t = SourceTables(spark, source_dir)
    st = refine(t.versions, t.periods, SETTINGS)
    root = work_folder(spark, "samples")
    return layer_samples(
        {
            "silver_masters": (st.silver_masters, VERSION_SAMPLE_KEYS),
            "silver_periods": (st.periods, PERIOD_SAMPLE_KEYS),
            "quarantine": (st.quarantine, PERIOD_SAMPLE_KEYS),
        },
        n,
        root,
    )


def report_by_year_folders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The employer report written with one folder per year, read back."""
    t = SourceTables(spark, source_dir)
    units = R.unit_report(state_coverage(refine(t.versions, t.periods, SETTINGS, link_only=True)))
    path = join_path(work_folder(spark, "by-year"), "unit_report")
    back = write_report_by_year(spark, units, path)
    return back.select(
        S.REPORT_YEAR, S.REPORT_MONTH, S.UNIT, "SO_NGUOI_THAM_GIA", "TONG_QUY_LUONG", "LUONG_BINH_QUAN", "SO_NGUOI_LUONG_0"
    )


def versions_written_and_read_back(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw versions written twice as a layer table (overwrite), then read back."""
    versions = SourceTables(spark, source_dir).versions
    path = join_path(work_folder(spark, "readback"), "versions")
    P.overwrite_and_verify(spark, versions, path)
    return P.overwrite_and_verify(spark, versions, path)
