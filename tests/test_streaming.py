"""Streaming jobs: files landing one by one, restarts from checkpoints, equality with batch."""

from __future__ import annotations

import os
import shutil

import edge_fixture
from row_bags import bag

from spanlake.operators import versions as V
from spanlake.operators.reports import monthly_report
from spanlake.plans.state import coverage, refine, union_extracts
from spanlake.plans.stored_lake import StoredLake
from spanlake.session import RunSettings
from spanlake.sources.tables import SourceTables
from spanlake.streaming import current_state as SC
from spanlake.streaming.report import LiveReport

HEADER = "ID,MASTER_ID,NLD_ID,TU_THANG,DEN_THANG,MA_DON_VI,MUC_LUONG,GHI_CHU,CREATED_AT\n"


def _land_parquet(spark, df, parts, staging):
    df.repartition(parts).write.parquet(staging)
    return sorted(os.path.join(staging, n) for n in os.listdir(staging) if n.startswith("part-"))


def test_current_state_stream_equals_batch(spark, odd_dir, scratch):
    t = SourceTables(spark, odd_dir)
    files = _land_parquet(spark, t.versions, 3, os.path.join(scratch, "s1")) + _land_parquet(
        spark, t.versions_next, 2, os.path.join(scratch, "s2")
    )
    watch, updates, ckpt = (os.path.join(scratch, x) for x in ("watch", "updates", "ckpt"))
    os.makedirs(watch)
    for i, f in enumerate(files):
        shutil.move(f, os.path.join(watch, f"{i:03d}.parquet"))
        stream = spark.readStream.schema(t.versions.schema).option("maxFilesPerTrigger", 1).parquet(watch)
        SC.start_current_state(spark, stream, updates, ckpt).awaitTermination()
    got = SC.read_current_state(spark, updates, t.versions.columns)
    expected = V.latest_per_key(union_extracts(t.versions, t.versions_next))
    assert bag(got.collect()) == bag(expected.collect())


def test_live_report_equals_batch_report(spark, odd_dir, scratch):
    t = SourceTables(spark, odd_dir)
    settings = RunSettings()
    live = LiveReport(spark, os.path.join(scratch, "live"), t.versions.schema, t.periods.schema, settings, buckets=4)
    for table, extract, df, parts in (("versions", "first", t.versions, 2), ("periods", "first", t.periods, 2),
                                      ("versions", "later", t.versions_next, 1), ("periods", "later", t.periods_next, 1)):
        watch = os.path.join(scratch, "watch", f"{table}-{extract}")
        os.makedirs(watch)
        for i, f in enumerate(_land_parquet(spark, df, parts, os.path.join(scratch, f"st-{table}-{extract}"))):
            shutil.move(f, os.path.join(watch, f"{i:03d}.parquet"))
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(watch)
        live.start(table, stream, extract).awaitTermination()
    versions, periods = union_extracts(t.versions, t.versions_next), union_extracts(t.periods, t.periods_next)
    st = refine(versions, periods, settings)
    assert bag(live.read().collect()) == bag(monthly_report(coverage(st.periods, st.masters)).collect())
    assert StoredLake(spark, live.lake_path).read("bronze_detail").count() == periods.count()
    # Nothing new: a refresh rewrites no month.
    assert live.refresh() == 0


def test_a_batch_replaces_only_the_months_it_changes(spark, scratch):
    versions, periods = edge_fixture.frames(spark)
    live = LiveReport(spark, os.path.join(scratch, "live"), versions.schema, periods.schema, buckets=2)
    lake = StoredLake(spark, live.lake_path)
    lake.merge(versions, periods, extract="first", batch=("periods-first", 0))
    assert live.refresh() == live.read().count() > 1
    known = {r.THANG_ID: r for r in live.read().collect()}
    # Made up: one more period of a current version, in one month.
    parent = next(p for p in lake.read("silver_detail").collect())
    month = parent.tu_thang
    extra = spark.createDataFrame([(900, parent.master_id, parent.nld_id, month, month, "U77", "3")], edge_fixture.PERIOD_SCHEMA)
    for _ in range(2):  # A restarted stream sends its batch again.
        StoredLake(spark, live.lake_path).merge(periods=extra, extract="first", batch=("periods-first", 1))
    assert live.refresh() == 1
    now = {r.THANG_ID: r for r in live.read().collect()}
    assert [m for m in now if now[m] != known[m]] == [month]
    assert now[month].TONG_QUY_LUONG == known[month].TONG_QUY_LUONG + 3
    # A later version without periods supersedes the parent: its months lose it, and empty ones disappear.
    key = next(v.so_so_bhxh for v in lake.read("silver_master").collect() if v.id == parent.master_id)
    newer = spark.createDataFrame([(901, parent.nld_id, key, "2025-12-31 00:00:00")], edge_fixture.VERSION_SCHEMA)
    StoredLake(spark, live.lake_path).merge(versions=newer, extract="later")
    assert live.refresh() > 0
    full = StoredLake(spark, os.path.join(scratch, "full"), buckets=2)
    full.rebuild(versions.unionByName(newer), periods.unionByName(extra))
    assert bag(live.read().collect()) == bag(full.read("report").collect())
