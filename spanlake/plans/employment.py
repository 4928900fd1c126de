"""Jobs about employers and careers over the current state, with SQL that states their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.operators import employers as E
from spanlake.operators.intervals import coverage_frame
from spanlake.plans.sql_definitions import _MEAN, _STATE
from spanlake.plans.state import refine, report_rows
from spanlake.session import RunSettings
from spanlake.sources.tables import SourceTables

SETTINGS = RunSettings()


def _rows(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return report_rows(refine(t.versions, t.periods, SETTINGS, link_only=True))


def people_at_two_employers(spark: SparkSession, source_dir: str) -> DataFrame:
    """People whom two employers cover in the same months: a sign of double contributions."""
    return E.concurrent_employment(coverage_frame(_rows(spark, source_dir)))


def tenure_by_employer(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long the people of each employer stay without a break."""
    return E.unit_tenure(coverage_frame(_rows(spark, source_dir)))


def employers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The employer dimension: name, spellings, months of activity and people."""
    return E.unit_dimension(_rows(spark, source_dir))


def yearly_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months, salary and contributions of every person and year, with the months so far."""
    rows = _rows(spark, source_dir).withColumn("rate", F.trim("tyle_bhxh").try_cast("decimal(10,4)"))
    return E.contribution_statement(coverage_frame(rows, extra=["rate"]))


PEOPLE_AT_TWO_EMPLOYERS = _STATE + """,
coded AS (SELECT DISTINCT person, upper(trim(unit, ' ')) AS code, mi FROM row_months
          WHERE person IS NOT NULL AND trim(unit, ' ') <> '')
SELECT a.person AS so_so_bhxh, a.code AS unit_a, b.code AS unit_b, count(*) AS overlap_months,
       printf('%04d%02d', min(a.mi) // 12, min(a.mi) % 12 + 1) AS first_month,
       printf('%04d%02d', max(a.mi) // 12, max(a.mi) % 12 + 1) AS last_month
FROM coded a JOIN coded b ON a.person = b.person AND a.mi = b.mi AND a.code < b.code GROUP BY ALL
"""

TENURE_BY_EMPLOYER = _STATE + f""",
months AS (SELECT DISTINCT unit, person, mi FROM row_months WHERE person IS NOT NULL AND unit IS NOT NULL),
spans AS (SELECT unit, person, count(*) AS n FROM (
  SELECT *, mi - row_number() OVER (PARTITION BY unit, person ORDER BY mi) AS island FROM months) GROUP BY unit, person, island)
SELECT unit AS ma_don_vi, count(*) AS spans, count(DISTINCT person) AS people,
       {_MEAN.format(s="sum(n)", n="count(*)")} AS mean_months, min(n) AS min_months,
       quantile_disc(n, 0.25) AS p25_months, quantile_disc(n, 0.5) AS p50_months,
       quantile_disc(n, 0.75) AS p75_months, quantile_disc(n, 0.9) AS p90_months, max(n) AS max_months
FROM spans GROUP BY unit
"""

EMPLOYERS = _STATE + """,
named AS (SELECT s.*, m.so_so_bhxh, upper(trim(ma_don_vi, ' ')) AS unit_code
          FROM silver s JOIN cur m ON s.master_id = m.id WHERE trim(ma_don_vi, ' ') <> '')
SELECT unit_code,
       (SELECT ten_don_vi FROM named x WHERE x.unit_code = n.unit_code AND ten_don_vi IS NOT NULL
        ORDER BY den_thang DESC, id DESC LIMIT 1) AS unit_name,
       list_sort(list(DISTINCT ma_don_vi)) AS spellings, min(tu_thang) AS first_month, max(den_thang) AS last_month,
       count(DISTINCT so_so_bhxh) AS people
FROM named n GROUP BY unit_code
"""

YEARLY_STATEMENTS = _STATE + """,
paid AS (SELECT r.person, r.unit, r.mi, r.amount, try_cast(trim(s.tyle_bhxh, ' ') AS DECIMAL(10,4)) AS rate
         FROM row_months r JOIN (SELECT DISTINCT id, tyle_bhxh FROM silver) s USING (id) WHERE r.person IS NOT NULL),
years AS (SELECT person, mi // 12 AS y, count(DISTINCT mi) AS covered_months, count(DISTINCT unit) AS units,
                 coalesce(sum(amount), 0) AS salary_total, coalesce(sum(CAST(amount AS DECIMAL(28,2)) * rate), 0) AS contribution_total
          FROM paid GROUP BY person, mi // 12)
SELECT person AS so_so_bhxh, printf('%04d', y) AS NAM, covered_months,
       CAST(sum(covered_months) OVER (PARTITION BY person ORDER BY y) AS BIGINT) AS months_to_date, units,
       CAST(salary_total AS DECIMAL(38,2)) AS salary_total, CAST(contribution_total AS DECIMAL(38,6)) AS contribution_total
FROM years
"""
