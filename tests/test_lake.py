"""Layer jobs: refresh, resume, staged publishing, partitioned writes and read-back."""

from __future__ import annotations

import os

import edge_fixture as E
import pytest
from row_bags import bag
from pyspark.sql import functions as F

from spanlake.operators import quality as Qy
from spanlake.operators import reports as R
from spanlake.plans import lake as L
from spanlake.plans.state import coverage, refine
from spanlake.session import RunSettings
from spanlake.sources import parquet as P
from spanlake.sources.tables import SourceTables

SETTINGS = RunSettings()


def test_refresh_writes_every_layer_and_rerun_is_identical(spark, odd_dir, scratch):
    t = SourceTables(spark, odd_dir)
    lake = L.Lake(scratch)
    first = L.refresh(spark, lake, sources=(t.versions, t.periods), settings=SETTINGS)
    assert first.ran == ["silver", "gold", "validate"]
    assert {r["violations"] for r in first.checks.collect()} == {0}
    tables = [lake.silver_versions, lake.silver_periods, lake.quarantine, lake.spine, lake.report]
    snapshot = {p: bag(spark.read.parquet(p).collect()) for p in tables}
    L.refresh(spark, lake, sources=(t.versions, t.periods), settings=SETTINGS)
    for p in tables:
        assert bag(spark.read.parquet(p).collect()) == snapshot[p]
    # Silver plus quarantine is the input.
    assert spark.read.parquet(lake.silver_periods).count() + spark.read.parquet(lake.quarantine).count() == t.periods.count()


def test_resume_runs_only_missing_layers(spark, odd_dir, scratch, tmp_path):
    t = SourceTables(spark, odd_dir)
    lake = L.Lake(scratch)
    stopped = L.refresh(spark, lake, sources=(t.versions, t.periods), settings=SETTINGS, stop_after="silver")
    assert stopped.ran == ["silver"]
    resumed = L.refresh(spark, lake, sources=(t.versions, t.periods), settings=SETTINGS, resume=True)
    assert resumed.ran == ["gold", "validate"] and resumed.refresh_id == stopped.refresh_id
    other = L.Lake(str(tmp_path / "uninterrupted"))
    L.refresh(spark, other, sources=(t.versions, t.periods), settings=SETTINGS)
    for a, b in ((lake.report, other.report), (lake.spine, other.spine), (lake.silver_periods, other.silver_periods),
                 (lake.quarantine, other.quarantine)):
        assert bag(spark.read.parquet(a).collect()) == bag(spark.read.parquet(b).collect())
    again = L.refresh(spark, lake, sources=(t.versions, t.periods), settings=SETTINGS, resume=True)
    assert again.ran == []


def test_gold_fails_before_writing_on_reversed_period(spark, scratch):
    lake = L.Lake(scratch)
    versions, periods = E.frames(spark)
    L.silver_refine(spark, versions, periods, lake, SETTINGS)
    # Hand-made Silver table with a reversed period.
    bad = spark.read.parquet(lake.silver_periods).withColumn(
        "tu_thang", F.when(F.col("id") == 1, F.lit("202405")).otherwise(F.col("tu_thang"))
    )
    bad_lake = L.Lake(os.path.join(scratch, "bad"))
    bad.write.parquet(bad_lake.silver_periods)
    spark.read.parquet(lake.silver_versions).write.parquet(bad_lake.silver_versions)
    with pytest.raises(Qy.CheckFailed):
        L.gold_report(spark, bad_lake)
    assert not P.path_exists(spark, bad_lake.report)


def test_validate_fails_on_duplicate_report_month(spark, odd_dir, scratch):
    t = SourceTables(spark, odd_dir)
    lake = L.Lake(scratch)
    L.refresh(spark, lake, sources=(t.versions, t.periods), settings=SETTINGS, stop_after="gold")
    report = spark.read.parquet(lake.report)
    doubled = report.unionByName(report.limit(1))
    doubled_path = os.path.join(scratch, "doubled")
    doubled.write.parquet(doubled_path)
    broken = L.Lake(os.path.join(scratch, "broken"))
    spark.read.parquet(lake.silver_periods).write.parquet(broken.silver_periods)
    spark.read.parquet(lake.silver_versions).write.parquet(broken.silver_versions)
    spark.read.parquet(doubled_path).write.parquet(broken.report)
    with pytest.raises(Qy.CheckFailed, match="report_grain=1"):
        L.validate_lake(spark, broken)


def test_staged_publish_keeps_previous_report_on_failure(spark, odd_dir, scratch):
    t = SourceTables(spark, odd_dir)
    st = refine(t.versions, t.periods, SETTINGS)
    first = L.staged_report_publish(spark, st.periods, st.masters, scratch)
    expected = bag(R.monthly_report(coverage(st.periods, st.masters)).collect())
    assert bag(first.collect()) == expected
    # A reversed Silver period fails the audit: the published report must not change.
    bad_silver = st.periods.withColumn("tu_thang", F.lit("209912"))
    after = L.staged_report_publish(spark, bad_silver, st.masters, scratch)
    assert bag(after.collect()) == expected


def test_partitioned_write_replaces_only_written_years(spark, scratch):
    path = os.path.join(scratch, "by_year")
    # Made-up report rows for two years.
    rows = [("202401", "U1", 1), ("202402", "U1", 2), ("202501", "U1", 3)]
    df = spark.createDataFrame(rows, "THANG_ID string, ma_don_vi string, n bigint")
    L.write_report_by_year(spark, df, path)
    assert sorted(os.listdir(path))[-2:] == ["NAM=2024", "NAM=2025"]
    L.write_report_by_year(spark, spark.createDataFrame([("202503", "U2", 9)], df.schema), path)
    back = sorted((r["THANG_ID"], r["n"], r["NAM"]) for r in spark.read.parquet(path).collect())
    assert [(m, n) for m, n, _ in back] == [("202401", 1), ("202402", 2), ("202503", 9)]


def test_overwrite_readback_keeps_one_copy(spark, sf001, scratch):
    versions = SourceTables(spark, sf001).versions
    path = os.path.join(scratch, "versions")
    P.overwrite_and_verify(spark, versions, path)
    back = P.overwrite_and_verify(spark, versions, path)
    assert bag(back.collect()) == bag(versions.collect())


def test_layer_samples_pick_lowest_ids(spark, odd_dir, scratch):
    t = SourceTables(spark, odd_dir)
    st = refine(t.versions, t.periods, SETTINGS)
    out = L.layer_samples(
        {"silver_periods": (st.periods, L.PERIOD_SAMPLE_KEYS), "quarantine": (st.quarantine, L.PERIOD_SAMPLE_KEYS)},
        3,
        scratch,
    )
    assert out.where("nld_id IS NOT NULL OR so_so_bhxh IS NOT NULL").count() == 0
    got = out.where("table_name = 'silver_periods'").select("id").collect()
    lowest = sorted(r["id"] for r in st.periods.select("id").collect())[:3]
    assert sorted(r["id"] for r in got) == lowest
    assert os.path.isdir(os.path.join(scratch, "quarantine"))


def test_layer_samples_compute_each_table_once(spark, scratch):
    # Made up: ids with ties at the limit, and a table with fewer rows than asked for.
    periods = spark.createDataFrame([(3, "b"), (1, "z"), (2, "c"), (2, "a"), (2, None), (None, "n")], "id bigint, tu_thang string")
    source = os.path.join(scratch, "periods")
    periods.write.parquet(source)
    tables = {"many": (spark.read.parquet(source), ["tu_thang"]), "few": (spark.read.parquet(source).where("id IS NULL"), ["tu_thang"])}
    out = L.layer_samples(tables, 3, os.path.join(scratch, "samples"))
    assert sorted((r.table_name, r.id, r.tu_thang or "") for r in out.collect()) == [
        ("few", None, "n"), ("many", 1, "z"), ("many", 2, ""), ("many", 2, "a")]
    # The result comes from the stored samples, not from the tables again.
    assert out.inputFiles() and not any(source in f for f in out.inputFiles())


def test_resume_ignores_markers_of_an_earlier_refresh(spark, odd_dir, scratch, monkeypatch):
    t = SourceTables(spark, odd_dir)
    lake = L.Lake(scratch)
    L.refresh(spark, lake, sources=(t.versions, t.periods), settings=SETTINGS)

    def killed(*args, **kwargs):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(L, "silver_refine", killed)
        with pytest.raises(RuntimeError):
            L.refresh(spark, lake, sources=(t.versions, t.periods), settings=SETTINGS)
    assert L.refresh(spark, lake, sources=(t.versions, t.periods), settings=SETTINGS, resume=True).ran == ["silver", "gold", "validate"]


@pytest.mark.parametrize("multi_line", [True, False])
def test_bronze_ingest_keeps_the_tables_when_a_later_file_is_malformed(spark, scratch, multi_line):
    # Made-up files; the second detail file lacks a field.
    files = {
        "master.csv": "ID,NLD_ID,SO_SO_BHXH,CREATED_AT\n10,100,A,2026-01-01 00:00:00\n",
        "detail.csv": "ID,MASTER_ID,NLD_ID,TU_THANG,DEN_THANG,MA_DON_VI,MUC_LUONG,CREATED_AT\n"
                      '1,10,100,202401,202402,U1,"1,000",\n2,10,100,202403,202403,,5,\n',
        "ragged.csv": "ID,MASTER_ID,NLD_ID,TU_THANG,DEN_THANG,MA_DON_VI,MUC_LUONG,CREATED_AT\n3,10,100,202401\n",
    }
    paths = {name: f"{scratch}/{name}" for name in files}
    for name, text in files.items():
        with open(paths[name], "w", encoding="utf-8") as fh:
            fh.write(text)
    lake = L.Lake(f"{scratch}/lake")
    metrics = L.bronze_ingest(spark, [paths["master.csv"]], [paths["detail.csv"]], lake, multi_line=multi_line)
    assert metrics == {"master_rows": 1, "detail_rows": 2, "link_violations": 0, "month_violations": 0}
    with pytest.raises(Exception, match="(?i)malformed"):
        L.bronze_ingest(spark, [paths["master.csv"]], [paths["detail.csv"], paths["ragged.csv"]], lake, multi_line=multi_line)
    rows = spark.read.parquet(lake.bronze_periods).orderBy("ID").collect()
    assert [(r.ID, r.MUC_LUONG, r.MA_DON_VI, r.source_file, r.layer) for r in rows] == [
        ("1", "1,000", "U1", "detail.csv", "BRONZE"), ("2", "5", None, "detail.csv", "BRONZE")]
