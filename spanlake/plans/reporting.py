"""Reporting jobs over the current state: monthly, yearly and per-employer participation.

Each function takes ``(spark, source_dir)``, builds the current state in memory and reports
on the valid current periods joined to their person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.operators import intervals as I
from spanlake.operators import quality as Qy
from spanlake.operators import reports as R
from spanlake.plans.state import refine, state_coverage
from spanlake.session import RunSettings
from spanlake.sources.tables import SourceTables

SETTINGS = RunSettings()


def _state(spark: SparkSession, source_dir: str):
    t = SourceTables(spark, source_dir)
    return refine(t.versions, t.periods, SETTINGS, link_only=True)


def _coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return state_coverage(_state(spark, source_dir))


def monthly_participation(spark: SparkSession, source_dir: str) -> DataFrame:
    """People, employers, total and mean salary, and people at zero salary, per covered month."""
    return R.monthly_report(_coverage(spark, source_dir))


def monthly_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct people covered per month."""
    return R.monthly_measure(_coverage(spark, source_dir), "people", "people")


def monthly_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct employers covered per month."""
    return R.monthly_measure(_coverage(spark, source_dir), "units", "units")


def monthly_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of the full salary of every covering period per month."""
    return R.monthly_measure(_coverage(spark, source_dir), "total", "total")


def monthly_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean positive salary of covering periods per month (per row, not per person)."""
    return R.monthly_measure(_coverage(spark, source_dir), "mean", "mean_amount")


def monthly_zero_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct people with a covering period at salary exactly zero, per month."""
    return R.monthly_measure(_coverage(spark, source_dir), "zero_people", "zero_people")


def first_and_last_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest start and latest end month of the valid current periods."""
    return I.period_bounds(_state(spark, source_dir).periods)


def report_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every calendar month from the earliest start to the latest end, ascending."""
    return I.month_spine(_state(spark, source_dir).periods).orderBy("THANG_ID")


def months_with_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each spine month paired with every valid current period covering it."""
    silver = _state(spark, source_dir).periods
    return I.month_interval_join(I.month_spine(silver), silver, ["id", "master_id", "ma_don_vi", "muc_luong"])


def period_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each valid current period expanded into one row per covered month."""
    return I.expand_months(_state(spark, source_dir).periods, ["id"])


def yearly_participation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five measures per calendar year."""
    return R.yearly_report(_coverage(spark, source_dir))


def unit_participation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Participation measures per month and employer."""
    return R.unit_report(_coverage(spark, source_dir))


def top_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five employers per year with most distinct people covered."""
    return R.top_units_by_headcount(_coverage(spark, source_dir), 5)


def approximate_monthly_participation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly participation with approximate distinct counts."""
    return R.approx_monthly_report(_coverage(spark, source_dir))


def salary_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of positive monthly salaries per year."""
    return R.approx_salary_quantiles(_coverage(spark, source_dir))


def person_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person's maximal continuous spans of participation."""
    return R.participation_islands(_coverage(spark, source_dir))


def person_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person's gaps between consecutive spans."""
    return R.coverage_gaps(_coverage(spark, source_dir))


def person_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person: distinct covered months, first and last month, number of spans."""
    return R.coverage_per_person(_coverage(spark, source_dir))


def unit_joiners_leavers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and employer, people starting and stopping coverage there."""
    return R.unit_turnover(_coverage(spark, source_dir))


def first_report_months(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` report months in order, values untruncated."""
    return R.monthly_report(_coverage(spark, source_dir)).orderBy("THANG_ID").limit(n)


def period_order_found(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether any Silver period starts after it ends; stops at the first one found."""
    return Qy.any_violation(_state(spark, source_dir).periods, F.col("tu_thang") > F.col("den_thang"))


def unit_participation_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Participation measures per calendar year and employer."""
    return R.unit_report_by_year(_coverage(spark, source_dir))


def rejects_by_start_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined periods per reason and month of their cleaned start."""
    return R.quarantine_trend(_state(spark, source_dir).classified)
