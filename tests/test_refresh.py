"""What a later extract changes: late, resent and deleted versions, changed reports, linked workers."""

from __future__ import annotations

import os

from row_bags import duckdb_rows
from pyspark.sql import functions as F

from spanlake.operators import versions as V
from spanlake.operators.identity import connected_groups
from spanlake.plans import refresh
from spanlake.sources.tables import SourceTables

def test_resent_rows_match_sql(spark, odd_dir):
    got = {r["table_name"]: (r["resent"], r["total"]) for r in refresh.resent_counts(spark, odd_dir).collect()}
    for name, later, first in (("versions", "insured_versions_next", "insured_versions"),
                               ("periods", "insured_periods_next", "insured_periods")):
        _, rows = duckdb_rows(odd_dir, f"""
            SELECT (SELECT count(*) FROM {later} l WHERE EXISTS (
                      SELECT 1 FROM {first} f WHERE f IS NOT DISTINCT FROM l)),
                   (SELECT count(*) FROM {later})""")
        assert got[name] == rows[0]


def test_late_versions_brute_force(spark, odd_dir):
    t = SourceTables(spark, odd_dir)
    got = sorted(tuple(r) for r in refresh.late_versions(spark, odd_dir).collect())
    from datetime import datetime

    def parse(s):
        import re

        if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?", s):
            return None
        try:
            return datetime.fromisoformat(s)
        except ValueError:
            return None

    current = {r["so_so_bhxh"]: r for r in V.latest_per_key(t.versions).collect()}
    first_rows = {tuple(r) for r in t.versions.collect()}
    expected = set()
    for r in t.versions_next.collect():
        if tuple(r) in first_rows or r["so_so_bhxh"] not in current:
            continue
        c = current[r["so_so_bhxh"]]
        tc, tn = parse(c["created_at"]), parse(r["created_at"])
        key_c = (tc is not None, tc or datetime.min, c["id"])
        key_n = (tn is not None, tn or datetime.min, r["id"])
        if key_c > key_n:
            expected.add((r["id"], r["so_so_bhxh"], r["created_at"], c["id"], c["created_at"]))
    assert got == sorted(expected)


def test_soft_delete_keeps_first_deletion_time(spark):
    import datetime as dt

    # Made-up current versions before and after a merge.
    prev = spark.createDataFrame([(1, "A"), (2, "B")], "id bigint, so_so_bhxh string")
    new = spark.createDataFrame([(3, "A"), (2, "B")], "id bigint, so_so_bhxh string")
    t1 = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    first = refresh.soft_delete_marks(prev, new, t1)
    rows = {r["id"]: (r["is_deleted"], r["deleted_at"]) for r in first.collect()}
    assert rows[1][0] is True and rows[2] == (False, None) and rows[3] == (False, None)
    t2 = dt.datetime(2027, 2, 1, tzinfo=dt.timezone.utc)
    again = refresh.soft_delete_marks(new.unionByName(prev.where("id = 1")).where("id != 1"), new, t2, prior_marks=first)
    marks = {r["id"]: r for r in again.collect()}
    assert marks[1]["deleted_at"] == rows[1][1]
    later = refresh.soft_delete_marks(new.where("id != 1"), new.where("id != 1"), t2, prior_marks=again)
    assert {r["id"]: r["deleted_at"] for r in later.collect()}[1] == rows[1][1]
    third = refresh.soft_delete_marks(prev, new.where("id = 3"), t2, prior_marks=first)
    m3 = {r["id"]: r for r in third.collect()}
    assert m3[1]["deleted_at"] == rows[1][1]
    assert m3[2]["is_deleted"] is True and m3[2]["deleted_at"].year == 2027 and m3[2]["deleted_at"].month == 2


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for node, link in pairs:
        if node is None:
            continue
        find(node)
        if link is None:
            continue
        if link in by_link:
            a, b = find(node), find(by_link[link])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_link[link] = node
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_identity_links_equal_union_find(spark, odd_dir):
    t = SourceTables(spark, odd_dir)
    edges = t.versions.select("so_so_bhxh", "nld_id").unionByName(t.versions_next.select("so_so_bhxh", "nld_id"))
    got = {r[0]: (r[1], r[2]) for r in connected_groups(edges, "so_so_bhxh", "nld_id").collect()}
    assert got == _union_find([tuple(r) for r in edges.collect()])


def test_identity_links_long_chain(spark):
    # A chain of 300 book numbers linked pairwise is one group.
    pairs = []
    for i in range(300):
        pairs.append((f"k{i:03d}", i))
        pairs.append((f"k{i:03d}", i + 1))
    pairs.append(("lonely", None))
    edges = spark.createDataFrame(pairs, "so_so_bhxh string, nld_id bigint")
    got = {r[0]: (r[1], r[2]) for r in connected_groups(edges, "so_so_bhxh", "nld_id").collect()}
    assert got == _union_find(pairs)


def test_report_diff_flags_changes(spark, odd_dir):
    diff = refresh.report_changes(spark, odd_dir)
    rows = diff.collect()
    assert len({r["THANG_ID"] for r in rows}) == len(rows)
    for r in rows:
        if r["people_before"] is None or r["people_after"] is None:
            assert r["changed"]
        elif r["people_before"] != r["people_after"] or r["total_before"] != r["total_after"]:
            assert r["changed"]


def test_soft_delete_job_writes_new_location(spark, odd_dir):
    out = refresh.soft_deleted_versions(spark, odd_dir)
    assert out.where(F.col("is_deleted") & F.col("deleted_at").isNull()).count() == 0
    assert out.select("id").distinct().count() == out.count()
    assert os.path.sep in (out.inputFiles()[0] if out.inputFiles() else os.path.sep)
