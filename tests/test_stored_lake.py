"""The stored lake: tables switch together, and merging an extract equals rebuilding from all rows."""

from __future__ import annotations

import edge_fixture
import pytest
from pyspark.sql import functions as F
from row_bags import bag

from spanlake.operators.id_filter import with_possible
from spanlake.plans import stored_lake
from spanlake.plans.state import union_extracts
from spanlake.plans.stored_lake import TABLES, Stopped, StoredLake, lake_before_and_after, refreshes_with_a_failure
from spanlake.sources.tables import SourceTables


def contents(lake: StoredLake) -> dict:
    rows = {}
    for name in TABLES:
        df = lake.read(name)
        rows[name] = bag(df.select(sorted(df.columns)).collect())
    return rows


@pytest.fixture(scope="module")
def later(spark):
    # Made up: a newer version of A with one known and one new period, a late version of B, rows sent again.
    versions = [(20, 101, "A", "2024-05-01 08:00:00"), (21, 102, "B", "2023-01-01 08:00:00"), edge_fixture.VERSIONS[0], (22, 107, "E", None)]
    periods = [(50, 20, 101, "202311", "202403", "U1", "1,000"), (51, 20, 101, "202404", "202405", "U9", None), (52, 21, 102, "202401", "202401", "U1", "7"),
               edge_fixture.PERIODS[2], (53, None, 101, "202401", "202401", "U1", "7"), (54, 22, 107, "202401", "202402", "U1", "0")]
    return spark.createDataFrame(versions, edge_fixture.VERSION_SCHEMA), spark.createDataFrame(periods, edge_fixture.PERIOD_SCHEMA)


def test_merge_equals_rebuild_and_leaves_other_buckets(spark, scratch, later):
    first = edge_fixture.frames(spark)
    lake = StoredLake(spark, f"{scratch}/merged", buckets=16)
    lake.rebuild(*first)
    before = lake.state["tables"]
    lake.merge(*later)
    full = StoredLake(spark, f"{scratch}/full", buckets=16)
    full.rebuild(union_extracts(first[0], later[0]), union_extracts(first[1], later[1]))
    assert contents(StoredLake(spark, f"{scratch}/merged")) == contents(full)
    for name in ("silver_master", "silver_detail", "quarantine"):
        old, new = before[name]["parts"], lake.state["tables"][name]["parts"]
        assert any(new.get(b) == path for b, path in old.items()) and any(new[b] != old.get(b) for b in new)
    # Merging the same rows once more changes nothing.
    known = contents(lake)
    lake.merge(*later)
    assert contents(lake) == known


@pytest.mark.parametrize("table", ["bronze_detail", "silver_master", "quarantine", "report"])
def test_a_stopped_refresh_changes_nothing(spark, scratch, later, table):
    def stop(name: str) -> None:
        if name == table:
            raise Stopped(name)

    StoredLake(spark, scratch, buckets=2).rebuild(*edge_fixture.frames(spark))
    known = contents(StoredLake(spark, scratch))
    for refresh in ("rebuild", "merge"):
        with pytest.raises(Stopped):
            getattr(StoredLake(spark, scratch, on_write=stop), refresh)(*later)
        assert StoredLake(spark, scratch).state["tables"]["report"] and contents(StoredLake(spark, scratch)) == known


def test_tasks_of_a_join_hold_whole_buckets(spark, scratch):
    lake = StoredLake(spark, scratch, buckets=4)
    dealt = spark.range(1000).repartition(8, "id").select(F.spark_partition_id().alias("task"), lake.bucket_of("id").alias("bucket"))
    assert dealt.distinct().count() == 8


def test_few_rows_pass_besides_those_of_the_ids(spark):
    rows = spark.range(50_000).select(F.when(F.col("id") > 0, F.col("id")).alias("parent"))
    found = with_possible(rows, "parent", spark.range(1, 50_000, 10), "id", "possible")
    counts = {(r.wanted, r.possible): r["count"] for r in found.groupBy(
        F.coalesce(F.col("parent") % 10 == 1, F.lit(False)).alias("wanted"), "possible").count().collect()}
    assert counts[True, True] == 5_000 and (True, False) not in counts
    assert counts[False, False] > 44_000 and found.where("parent IS NULL AND NOT possible").count() == 1


def test_a_merge_shuffles_only_periods_of_changed_versions(spark, scratch, later, monkeypatch):
    lake, plans = StoredLake(spark, scratch, buckets=2), []
    lake.rebuild(*edge_fixture.frames(spark))
    monkeypatch.setattr(stored_lake, "with_possible", lambda rows, *a: plans.append(with_possible(rows, *a)) or plans[-1])
    lake.merge(*later)
    relinked = plans[0].groupBy("_relink").count().collect()
    assert {r["_relink"] for r in relinked} == {True, False}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_a_rebuild_shuffles_only_periods_that_may_be_current(spark, scratch, monkeypatch):
    # Made up: 500 versions of one person, each with a period; and a period without a version.
    versions = spark.createDataFrame([(n, 101, "A", f"2024-05-01 08:{n // 60:02d}:{n % 60:02d}") for n in range(500)], edge_fixture.VERSION_SCHEMA)
    periods = spark.createDataFrame([(n, n if n < 500 else None, 101, "202401", "202402", "U1", "7") for n in range(501)], edge_fixture.PERIOD_SCHEMA)
    joined = []
    monkeypatch.setattr(stored_lake, "with_possible", lambda *a: joined.append(with_possible(*a)) or joined[-1])
    lake = StoredLake(spark, scratch, buckets=2)
    lake.rebuild(versions, periods)
    assert 1 <= joined[0].where("_may_match").count() < 10
    assert [r.id for r in lake.read("silver_detail").collect()] == [499]
    rejected = lake.read("quarantine")
    assert rejected.count() == 500 and rejected.where("_quarantine_reason = 'MASTER_NOT_CURRENT'").count() == 500
    assert "_may_match" not in rejected.columns


def test_a_merge_into_many_small_files_deals_all_rows_anew(spark, scratch, later, monkeypatch):
    first = edge_fixture.frames(spark)
    lake, full = StoredLake(spark, f"{scratch}/merged", buckets=2), StoredLake(spark, f"{scratch}/full", buckets=2)
    lake.rebuild(*first)
    monkeypatch.setattr(stored_lake, "FILES_PER_BUCKET", 0)
    lake.merge(*later)
    full.rebuild(union_extracts(first[0], later[0]), union_extracts(first[1], later[1]))
    assert contents(lake) == contents(full)


def test_refreshes_on_dirty_tables(spark, odd_dir):
    t = SourceTables(spark, odd_dir)
    rows = {(r.refresh, r.table_name): (r.rows, r.id_sum) for r in refreshes_with_a_failure(spark, odd_dir).collect()}
    assert len(rows) == 21 and all(rows[1, n] == rows[2, n] for n in TABLES)
    assert rows[1, "bronze_detail"][0] == t.periods.count()
    _, merged = lake_before_and_after(spark, odd_dir)
    assert {n: merged.read(n).count() for n in TABLES} == {n: rows[3, n][0] for n in TABLES}
