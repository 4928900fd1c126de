"""The current state, the gates and the report on a hand-made extract of edge cases."""

from __future__ import annotations

import edge_fixture as E
import pytest
from pyspark.sql import functions as F

from spanlake.operators import intervals as I
from spanlake.operators import quality as Qy
from spanlake.operators import reports as R
from spanlake.plans.state import refine, state_coverage
from spanlake.session import RunSettings

SETTINGS = RunSettings(reporting_year=2026)


def _ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_current_versions(spark):
    versions, periods = E.frames(spark)
    st = refine(versions, periods, SETTINGS)
    assert _ids(st.masters) == E.CURRENT_MASTER_IDS


def test_silver_and_quarantine(spark):
    versions, periods = E.frames(spark)
    st = refine(versions, periods, SETTINGS)
    assert _ids(st.periods) == E.VALID_PERIOD_IDS
    q = st.quarantine.collect()
    got = {}
    for r in q:
        got.setdefault(r["_quarantine_reason"], []).append(r["id"])
    assert {k: sorted(v) for k, v in got.items()} == E.REASONS
    # Silver plus quarantine is the input, each row exactly once.
    assert st.periods.count() + len(q) == periods.count()


def test_cleaned_values_and_raw_copies(spark):
    versions, periods = E.frames(spark)
    st = refine(versions, periods, SETTINGS)
    silver = {r["id"]: r for r in st.periods.collect()}
    assert silver[2]["tu_thang"] == "202401"
    assert str(silver[1]["muc_luong"]) == "1000.00"
    assert str(silver[3]["muc_luong"]) == "2000.51"
    assert silver[5]["muc_luong"] is None
    quarantine = {r["id"]: r for r in st.quarantine.collect()}
    # A signed amount reads as a number but is not an accepted salary.
    assert quarantine[16]["_raw_muc_luong"] == "-5" and str(quarantine[16]["muc_luong"]) == "-5.00"
    assert quarantine[16]["_valid_MUC_LUONG"] is False
    assert quarantine[15]["_valid_TU_THANG"] is None and quarantine[15]["_valid_period_range"] is None
    assert quarantine[14]["_valid_period_range"] is False
    assert quarantine[18]["_valid_MUC_LUONG"] is False


def test_report(spark):
    versions, periods = E.frames(spark)
    st = refine(versions, periods, SETTINGS)
    rows = [tuple(r) for r in R.monthly_report(state_coverage(st)).collect()]
    assert rows == E.REPORT


def test_spine_includes_gaps(spark):
    versions, periods = E.frames(spark)
    st = refine(versions, periods, SETTINGS)
    assert [r[0] for r in I.month_spine(st.periods).orderBy("THANG_ID").collect()] == E.SPINE


def test_raw_gates(spark):
    versions, periods = E.frames(spark)
    links = Qy.raw_link_violations(periods, versions)
    assert _ids(links) == E.RAW_LINK_VIOLATIONS
    reasons = {r["id"]: r["reason"] for r in links.collect()}
    assert reasons == {8: "MISSING_MASTER", 9: "NLD_ID_MISMATCH"}
    months = periods.where(Qy.raw_month_violation(F.col("tu_thang"), F.col("den_thang")))
    assert _ids(months) == E.RAW_MONTH_VIOLATIONS


def test_gate_passes_on_clean_and_fails_on_dirty():
    Qy.enforce("clean", 0)
    try:
        Qy.enforce("dirty", 2)
    except Qy.CheckFailed as e:
        assert "2 violation" in str(e)
    else:
        raise AssertionError("a failing gate must raise")


def test_reporting_year_is_a_parameter(spark):
    versions, periods = E.frames(spark)
    # With 2099 accepted, period 13 becomes valid and widens the spine.
    st = refine(versions, periods, RunSettings(reporting_year=2099))
    assert 13 in _ids(st.periods)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_results_do_not_depend_on_ansi_mode(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        versions, periods = E.frames(spark)
        st = refine(versions, periods, SETTINGS)
        assert _ids(st.periods) == E.VALID_PERIOD_IDS
        assert [tuple(r) for r in R.monthly_report(state_coverage(st)).collect()] == E.REPORT
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_text_ids_rank_numerically_or_lexically(spark):
    from spanlake.operators import versions as V

    # Made-up versions of one person with text ids and one shared time.
    rows = [("9", "A", "2024-01-01 00:00:00"), ("10", "A", "2024-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "id string, so_so_bhxh string, created_at string")
    assert V.latest_per_key(df).first()["id"] == "10"
    assert V.latest_per_key(df, numeric_id=False).first()["id"] == "9"


def test_apply_schema_fills_defaults_and_lists_failures(spark):
    from pyspark.sql import functions as F

    from spanlake.operators.typing import apply_schema

    # Made-up text rows with one failing cast and one missing time.
    df = spark.createDataFrame([(1, " 12.5 ", "x", None), (2, None, "1", "2026-01-01 00:00:00")],
                               "id bigint, amount string, flag string, created_at string")
    out = apply_schema(df, {"amount": "decimal(19,4)", "flag": "tinyint", "created_at": "timestamp"},
                       {"created_at": F.lit("2000-01-01 00:00:00")})
    rows = {r["id"]: r for r in out.collect()}
    assert str(rows[1]["amount"]) == "12.5000" and rows[1]["cast_errors"] == ["flag"]
    assert rows[1]["created_at"].year == 2000 and rows[2]["cast_errors"] == []
