"""Plan properties the jobs rely on at scale, read from the executed physical plan."""

from __future__ import annotations

import re

from spanlake.plans import current, reporting


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_has_no_nested_loop_join_and_no_python(spark, sf001):
    plan = _plan(reporting.monthly_participation(spark, sf001))
    for node in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan


def test_current_version_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(current.current_versions(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_linking_scans_only_link_columns_of_versions(spark, sf001):
    plan = _plan(reporting.monthly_participation(spark, sf001))
    schemas = re.findall(r"insured_versions\.parquet\].*?ReadSchema: (struct<[^ ]*>)", plan)
    assert schemas and all("raw_response" not in s for s in schemas)


def test_report_joins_periods_to_versions_once(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for report in (reporting.monthly_participation, reporting.yearly_participation, reporting.unit_participation):
            assert len(re.findall(r"\w*Join\b", _plan(report(spark, sf001)))) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
