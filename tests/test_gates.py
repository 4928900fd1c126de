"""Checks on rows that break them, made up for the test, and on rows that do not."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spanlake.operators import quality as Qy
from spanlake.plans import audits

PERIODS = "id bigint, master_id bigint, nld_id bigint, tu_thang string, den_thang string"
MASTERS = "id bigint, nld_id bigint, so_so_bhxh string"
REPORT = "THANG_ID string"
GOOD = ([(1, 10, 7, "202401", "202403")], [(10, 7, "a"), (11, 8, "b")], [("202401",), ("202402",)])


def frames(spark, periods=GOOD[0], masters=GOOD[1], report=GOOD[2]):
    return spark.createDataFrame(periods, PERIODS), spark.createDataFrame(masters, MASTERS), spark.createDataFrame(report, REPORT)


def test_clean_tables_pass(spark):
    checks = audits.lake_checks(*frames(spark)).collect()
    audits.require_clean(checks)
    assert len(checks) == 4


@pytest.mark.parametrize("check, broken", [
    ("period_order", {"periods": [*GOOD[0], (2, 10, 7, "202405", "202404")]}),
    ("no_orphans", {"periods": [*GOOD[0], (2, 99, 7, "202401", "202401")]}),
    ("no_orphans", {"periods": [*GOOD[0], (2, None, 7, "202401", "202401")]}),
    ("unique_entity", {"masters": [*GOOD[1], (12, 9, "b")]}),
    ("report_grain", {"report": [*GOOD[2], ("202402",)]}),
])
def test_each_violation_is_counted_and_fails_the_lake(spark, check, broken):
    checks = audits.lake_checks(*frames(spark, **broken)).collect()
    assert {r["check"]: r["violations"] for r in checks if r["violations"]} == {check: 1}
    with pytest.raises(Qy.CheckFailed, match=f"{check}=1"):
        audits.require_clean(checks)


def test_other_owner_is_found(spark):
    periods, masters, _ = frames(spark, periods=[*GOOD[0], (2, 10, 8, "202401", "202401"), (3, 10, None, "202401", "202401")])
    assert sorted(r["id"] for r in Qy.owner_differs(periods, masters).collect()) == [2, 3]


def test_any_violation_is_true_only_with_one(spark):
    periods, *_ = frames(spark)
    assert Qy.any_violation(periods, F.col("tu_thang") > F.col("den_thang")).first()["found"] is False
    assert Qy.any_violation(periods, F.col("tu_thang") < F.col("den_thang")).first()["found"] is True
