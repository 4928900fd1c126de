"""Reports over the current state, compared with direct SQL statements of the same results."""

from __future__ import annotations

import pytest
from row_bags import assert_same_bag

from spanlake.plans import current, reporting
from spanlake.plans import sql_definitions as Q


@pytest.mark.parametrize("folder_fixture", ["sf001", "sf01", "odd_dir"])
def test_monthly_report_matches_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_bag(reporting.monthly_participation(spark, folder), folder, Q.MONTHLY_PARTICIPATION)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd_dir"])
def test_current_versions_match_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_bag(current.current_versions(spark, folder), folder, Q.CURRENT_VERSIONS)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd_dir"])
def test_silver_periods_match_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_bag(current.silver_periods(spark, folder), folder, Q.SILVER_PERIODS)


def test_rejected_periods_match_sql(spark, odd_dir):
    assert_same_bag(current.rejected_periods(spark, odd_dir), odd_dir, Q.REJECTED_PERIODS)


def test_unit_report_matches_sql(spark, odd_dir):
    assert_same_bag(reporting.unit_participation(spark, odd_dir), odd_dir, Q.UNIT_PARTICIPATION)


def test_yearly_report_matches_sql(spark, odd_dir):
    assert_same_bag(reporting.yearly_participation(spark, odd_dir), odd_dir, Q.YEARLY_PARTICIPATION)


def test_month_spine_matches_sql(spark, odd_dir):
    assert_same_bag(reporting.report_months(spark, odd_dir), odd_dir, Q.MONTH_SPINE)


def test_person_coverage_matches_sql(spark, odd_dir):
    assert_same_bag(reporting.person_coverage(spark, odd_dir), odd_dir, Q.PERSON_COVERAGE)
