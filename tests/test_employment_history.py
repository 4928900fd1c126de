"""Jobs about employers, careers and earlier reports, compared with SQL statements of their results."""

from __future__ import annotations

import pytest
from row_bags import assert_same_bag

from spanlake.operators.intervals import coverage_frame
from spanlake.plans import employment, history
from spanlake.session import work_folder

CASES = {
    "people_at_two_employers": (employment.people_at_two_employers, employment.PEOPLE_AT_TWO_EMPLOYERS),
    "tenure_by_employer": (employment.tenure_by_employer, employment.TENURE_BY_EMPLOYER),
    "employers": (employment.employers, employment.EMPLOYERS),
    "yearly_statements": (employment.yearly_statements, employment.YEARLY_STATEMENTS),
    "version_change_log": (history.version_change_log, history.VERSION_CHANGES),
    "soft_delete_history": (history.soft_delete_history, history.VERSIONS_EVER_CURRENT),
    "quarterly_report_vintages": (history.quarterly_report_vintages, history.REPORT_VINTAGES),
}


@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_bag(job(spark, odd_dir), odd_dir, sql)


def test_vintages_count_a_period_once_for_all_refreshes(spark, monkeypatch):
    # Made up: A keeps one version; B's second version takes over at the third refresh.
    versions = [(1, 101, "A", "2025-01-01 00:00:00"), (2, 102, "B", "2025-01-01 00:00:00"), (3, 102, "B", "2025-08-01 00:00:00")]
    periods = [(1, 101, "202401", "202402", "U1", "10"), (2, 102, "202401", "202401", "U1", "20"), (3, 102, "202401", "202401", "U2", "0")]
    versions = spark.createDataFrame(versions, "id bigint, nld_id bigint, so_so_bhxh string, created_at string")
    periods = spark.createDataFrame(periods, "master_id bigint, nld_id bigint, tu_thang string, den_thang string, ma_don_vi string, muc_luong string")
    read = []

    def seen(rows, **options):
        read.append(coverage_frame(rows, **options))
        return read[-1]

    monkeypatch.setattr(history, "coverage_frame", seen)
    marks = history.marks_over_refreshes(versions, history.REFRESHES, work_folder(spark, "marks"))
    report = history.report_vintages(marks, periods, history.REFRESHES, 2026).where("THANG_ID = '202401'").orderBy("as_of").collect()
    assert [(r.SO_NGUOI_THAM_GIA, r.SO_DON_VI, int(r.TONG_QUY_LUONG), r.SO_NGUOI_LUONG_0, r.revised) for r in report] == [
        (2, 1, 30, 0, None), (2, 1, 30, 0, False), (2, 2, 10, 1, True), *[(2, 2, 10, 1, False)] * 5]
    assert [df.count() for df in read] == [3]
