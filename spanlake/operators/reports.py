"""Participation reports over month intervals.

Input is a *coverage frame* (see :func:`spanlake.operators.intervals.coverage_frame`): one row per
valid current period joined to its person, with ``person``, ``unit``, ``amount`` and month
indexes ``_lo``/``_hi``. Every report here is exact unless its name says otherwise, and none
expands rows into months except the approximate ones, which aggregate map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanlake import schema as S
from spanlake.functions.months import month_label, year_label
from spanlake.operators.intervals import (
    ADDITIVE,
    BEFORE,
    DISTINCT,
    HI,
    LO,
    MONTH,
    coverage_sweep,
    islands,
    tagged_spans,
    mean_half_up,
    with_covered_before,
)

YEAR = "_y"


def _report_columns(df: DataFrame, label: str) -> list:
    return [
        F.col(label),
        F.col("people").alias("SO_NGUOI_THAM_GIA"),
        F.col("units").alias("SO_DON_VI"),
        F.col("total").cast(S.TOTAL_TYPE).alias("TONG_QUY_LUONG"),
        mean_half_up(F.col("pos_sum"), F.col("pos_cnt")).alias("LUONG_BINH_QUAN"),
        F.col("zero_people").alias("SO_NGUOI_LUONG_0"),
    ]


def monthly_report(cov: DataFrame) -> DataFrame:
    """Per covered month: distinct people and units, total and mean positive salary, zero people.

    ``SO_NGUOI_THAM_GIA``/``SO_DON_VI``: distinct non-NULL persons/units; ``TONG_QUY_LUONG``: the
    full amount of every covering row (0.00 if all NULL); ``LUONG_BINH_QUAN``: mean of positive
    amounts per row, half up to 6 places; ``SO_NGUOI_LUONG_0``: persons with a row at exactly 0.
    Months nobody covers have no row. Sorted by month.
    """
    return _labelled(coverage_sweep(cov))


def _labelled(measures: DataFrame) -> DataFrame:
    rows = measures.withColumn(S.REPORT_MONTH, month_label(MONTH))
    return rows.select(*_report_columns(rows, S.REPORT_MONTH)).orderBy(S.REPORT_MONTH)


# The monthly report in parts. A person's valid periods all name one current version. Where periods
# are dealt by version id, people of different buckets are therefore different people, and monthly
# counts of them add up. Employers are spread over buckets: each bucket keeps their merged spans.


def bucket_month_sums(cov: DataFrame, bucket: str) -> DataFrame:
    """Per bucket and month: every measure of the monthly report that adds up over buckets."""
    return coverage_sweep(cov, by=[bucket], measures=[m for m in ADDITIVE + DISTINCT if m != "units"])


def bucket_unit_spans(cov: DataFrame, bucket: str) -> DataFrame:
    """Per bucket and employer: the spans in which some period of the bucket covers every month."""
    return islands(cov.where(F.col("unit").isNotNull()), [bucket, "unit"])


def measures_from_buckets(sums: DataFrame, spans: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """All measures per (``by``, month) from the month sums and employer spans of buckets."""
    keys = [*by, MONTH]
    total = sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ADDITIVE + DISTINCT if c != "units"])
    nobody = spans.withColumns({"person": F.lit(None).cast("string"), "amount": F.lit(None).cast(S.AMOUNT_TYPE)})
    units = coverage_sweep(nobody, by, measures=["units"]).select(*keys, "units")
    return total.join(units, keys, "left").fillna(0, ["units"])


def report_from_buckets(sums: DataFrame, spans: DataFrame) -> DataFrame:
    """:func:`monthly_report` of all buckets from their month sums and employer spans."""
    return _labelled(measures_from_buckets(sums, spans))


def monthly_measure(cov: DataFrame, measure: str, alias: str) -> DataFrame:
    """One measure of :func:`monthly_report` alone; the sweep computes only what it needs."""
    needed = {"people": ["people"], "units": ["units"], "total": ["total"], "mean": ["pos_sum", "pos_cnt"],
              "zero_people": ["zero_people"]}[measure]
    swept = coverage_sweep(cov, measures=needed)
    if measure == "mean":
        value = mean_half_up(F.col("pos_sum"), F.col("pos_cnt"))
    elif measure == "total":
        value = F.col("total").cast(S.TOTAL_TYPE)
    else:
        value = F.col(measure)
    return swept.select(month_label(MONTH).alias(S.REPORT_MONTH), value.alias(alias))


def unit_report(cov: DataFrame) -> DataFrame:
    """Per month and unit (NULL unit is its own group): people, total, mean, zero people.

    The sweep is partitioned by unit, so its window per unit holds at most two rows per month.
    """
    swept = coverage_sweep(cov, by=["unit"], measures=["total", "pos_sum", "pos_cnt", "people", "zero_people"])
    return swept.select(
        month_label(MONTH).alias(S.REPORT_MONTH),
        F.col("unit").alias(S.UNIT),
        F.col("people").alias("SO_NGUOI_THAM_GIA"),
        F.col("total").cast(S.TOTAL_TYPE).alias("TONG_QUY_LUONG"),
        mean_half_up(F.col("pos_sum"), F.col("pos_cnt")).alias("LUONG_BINH_QUAN"),
        F.col("zero_people").alias("SO_NGUOI_LUONG_0"),
    )


def _yearly_distinct(cov: DataFrame, key: str, cond, by: Sequence[str] = ()) -> DataFrame:
    """Distinct ``key`` per (``by``, year): month islands widened to years, merged, swept."""
    by = list(by)
    month_isl = islands(cov.where(cond), by + [key])
    year_spans = month_isl.select(*by, key, F.floor(F.col(LO) / 12).alias("_ylo"), F.floor(F.col(HI) / 12).alias("_yhi"))
    year_isl = islands(year_spans, by + [key], lo="_ylo", hi="_yhi")
    return year_isl


def _year_counts(year_isl: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Counts islands covering each year per ``by`` group (islands are disjoint per key)."""
    by = list(by)
    ev = year_isl.select(*by, F.explode(F.array(
        F.struct(F.col(LO).alias(YEAR), F.lit(1).cast("bigint").alias("d")),
        F.struct((F.col(HI) + 1).alias(YEAR), F.lit(-1).cast("bigint").alias("d")),
    )).alias("_e")).select(*by, "_e.*")
    deltas = ev.groupBy(*by, YEAR).agg(F.sum("d").alias("d"))
    w = Window.partitionBy(*by).orderBy(YEAR) if by else Window.orderBy(YEAR)
    run = deltas.select(*by, YEAR, F.lead(YEAR).over(w).alias("_next"),
                        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(name))
    return run.where(F.col(name) > 0).select(*by, F.explode(F.sequence(YEAR, F.col("_next") - 1)).alias(YEAR), name)


def yearly_report(cov: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The five measures per calendar year ``NAM`` (and per ``by`` group, e.g. the unit).

    Distinct counts are over the whole year (a person present in several months counts once);
    the total and mean are over row-months (a 12-month row adds its amount 12 times). A NULL
    ``by`` value forms its own group.

    Plan: coverage is read once into tagged spans. Every span is spread over the years it touches:
    row sums weighted by the months inside each year, and for distinct kinds only the years that
    no earlier span of the same key touches. One aggregate then gives all measures.
    """
    by = list(by)
    distinct = ["people", "zero_people"] + ([] if "unit" in by else ["units"])
    spans = with_covered_before(tagged_spans(cov, by, distinct), by)
    year = {c: F.floor(F.col(c) / 12) for c in (LO, HI, BEFORE)}
    first = F.when(F.col("kind") == "rows", year[LO]).otherwise(F.greatest(year[LO], year[BEFORE] + 1))
    spans = spans.withColumns({"_first": first, "_last": year[HI]}).where("_first <= _last")
    years = spans.select("*", F.explode(F.sequence("_first", "_last")).alias(YEAR))
    inside = (F.least(F.col(HI), F.col(YEAR) * 12 + 11) - F.greatest(F.col(LO), F.col(YEAR) * 12) + 1).cast("bigint")
    # Sums are 0 in the tags of distinct kinds.
    out = years.groupBy(*by, YEAR).agg(
        *[F.sum(F.col(c) * inside).alias(c) for c in ("total", "pos_sum", "pos_cnt")],
        *[F.count_if(F.col("kind") == k).alias(k) for k in distinct],
    )
    cols = [F.format_string("%04d", F.col(YEAR).cast("int")).alias(S.REPORT_YEAR)]
    cols += [F.col(c).alias(S.UNIT if c == "unit" else c) for c in by]
    cols.append(F.col("people").alias("SO_NGUOI_THAM_GIA"))
    if "units" in distinct:
        cols.append(F.col("units").alias("SO_DON_VI"))
    cols += [
        F.col("total").cast(S.TOTAL_TYPE).alias("TONG_QUY_LUONG"),
        mean_half_up(F.col("pos_sum"), F.col("pos_cnt")).alias("LUONG_BINH_QUAN"),
        F.col("zero_people").alias("SO_NGUOI_LUONG_0"),
    ]
    return out.select(*cols).orderBy(S.REPORT_YEAR, *([S.UNIT] if "unit" in by else []))


def unit_report_by_year(cov: DataFrame) -> DataFrame:
    """Per year and unit: distinct people over the year, total and mean over row-months, zero people."""
    return yearly_report(cov, by=["unit"])


def quarantine_trend(classified: DataFrame) -> DataFrame:
    """Rejected periods per reason and month of their cleaned start (NULL when it is invalid)."""
    rejected = classified.where(F.col("_quarantine_reason").isNotNull())
    month = F.when(F.col("_valid_TU_THANG"), F.col(S.START))
    return rejected.groupBy(month.alias(S.REPORT_MONTH), F.col("_quarantine_reason")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def top_units_by_headcount(cov: DataFrame, k: int = 5) -> DataFrame:
    """Per year, the ``k`` units with the most distinct persons covered in that year.

    Ties rank by unit ascending. The per-year ranking is a ``row_number <= k`` window, which
    Spark limits per year on the map side before shuffling.
    """
    cond = F.col("person").isNotNull() & F.col("unit").isNotNull()
    counts = _year_counts(_yearly_distinct(cov, "person", cond, by=["unit"]), ["unit"], "people")
    w = Window.partitionBy(YEAR).orderBy(F.col("people").desc(), F.col("unit").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        F.format_string("%04d", F.col(YEAR).cast("int")).alias(S.REPORT_YEAR),
        F.col("rank").cast("int").alias("rank"),
        F.col("unit").alias(S.UNIT),
        F.col("people").cast("bigint").alias("people"),
    )


def participation_islands(cov: DataFrame) -> DataFrame:
    """Each person's maximal continuous spans (overlapping or touching periods merge)."""
    isl = islands(cov.where(F.col("person").isNotNull()), ["person"])
    return isl.select(
        F.col("person").alias(S.ENTITY_KEY),
        month_label(LO).alias("island_start"),
        month_label(HI).alias("island_end"),
        (F.col(HI) - F.col(LO) + 1).cast("bigint").alias("months"),
    )


def coverage_gaps(cov: DataFrame) -> DataFrame:
    """Each person's gaps between consecutive spans: first and last month missing, and length."""
    isl = islands(cov.where(F.col("person").isNotNull()), ["person"])
    w = Window.partitionBy("person").orderBy(LO)
    nxt = isl.withColumn("_next_lo", F.lead(LO).over(w)).where(F.col("_next_lo").isNotNull())
    return nxt.select(
        F.col("person").alias(S.ENTITY_KEY),
        month_label(F.col(HI) + 1).alias("gap_start"),
        month_label(F.col("_next_lo") - 1).alias("gap_end"),
        (F.col("_next_lo") - F.col(HI) - 1).cast("bigint").alias("months"),
    )


def coverage_per_person(cov: DataFrame) -> DataFrame:
    """Per person: distinct covered months, first and last covered month, number of spans."""
    isl = islands(cov.where(F.col("person").isNotNull()), ["person"])
    agg = isl.groupBy("person").agg(
        F.sum(F.col(HI) - F.col(LO) + 1).cast("bigint").alias("covered_months"),
        F.min(LO).alias("_first"),
        F.max(HI).alias("_last"),
        F.count(F.lit(1)).alias("spans"),
    )
    return agg.select(
        F.col("person").alias(S.ENTITY_KEY),
        "covered_months",
        month_label("_first").alias("first_month"),
        month_label("_last").alias("last_month"),
        F.col("spans").cast("bigint"),
    )


def unit_turnover(cov: DataFrame) -> DataFrame:
    """Per month and unit: persons whose span at that unit starts (joiners) or ends (leavers).

    Spans are a person's merged periods at one unit; they are disjoint and never touch, so
    counting span starts and ends counts distinct persons.
    """
    cond = F.col("person").isNotNull() & F.col("unit").isNotNull()
    isl = islands(cov.where(cond), ["unit", "person"])
    ev = isl.select("unit", F.explode(F.array(
        F.struct(F.col(LO).alias(MONTH), F.lit(1).alias("j"), F.lit(0).alias("l")),
        F.struct(F.col(HI).alias(MONTH), F.lit(0).alias("j"), F.lit(1).alias("l")),
    )).alias("_e")).select("unit", "_e.*")
    agg = ev.groupBy("unit", MONTH).agg(F.sum("j").cast("bigint").alias("joiners"), F.sum("l").cast("bigint").alias("leavers"))
    return agg.select(month_label(MONTH).alias(S.REPORT_MONTH), F.col("unit").alias(S.UNIT), "joiners", "leavers")


def approx_monthly_report(cov: DataFrame, lg_k: int = 14) -> DataFrame:
    """:func:`monthly_report` with HyperLogLog distinct counts, for very large inputs.

    Rows are expanded into months but never shuffled as such: each distinct count is a
    DataSketches HLL sketch (``hll_sketch_agg``, ``2**lg_k`` buckets, about 0.8 % relative
    error at the default) kept per month on the map side and merged after a shuffle of months
    x tasks sketches. Sketches stay sparse while cardinalities are small. Totals and means
    stay exact.
    """
    months = cov.where(F.col(LO) <= F.col(HI)).select(
        "person", "unit", "amount", F.explode(F.sequence(LO, HI)).alias(MONTH)
    )
    agg = months.groupBy(MONTH).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("person", lg_k)).alias("people"),
        F.hll_sketch_estimate(F.hll_sketch_agg("unit", lg_k)).alias("units"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("total"),
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("pos_sum"),
        F.count(F.when(F.col("amount") > 0, F.lit(1))).alias("pos_cnt"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("amount") == 0, F.col("person")), lg_k)).alias("zero_people"),
    ).withColumn(S.REPORT_MONTH, month_label(MONTH))
    return agg.select(*_report_columns(agg, S.REPORT_MONTH)).orderBy(S.REPORT_MONTH)


def approx_salary_quantiles(cov: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per year, approximate median and 90th percentile of positive salaries over row-months.

    ``percentile_approx`` keeps a mergeable quantile summary per year on the map side; its rank
    error is at most ``1 / accuracy`` of the row-month count.
    """
    months = cov.where((F.col(LO) <= F.col(HI)) & (F.col("amount") > 0)).select(
        "amount", F.explode(F.sequence(LO, HI)).alias(MONTH)
    )
    agg = months.groupBy(F.floor(F.col(MONTH) / 12).alias(YEAR)).agg(
        F.percentile_approx("amount", [0.5, 0.9], accuracy).alias("_q")
    )
    return agg.select(
        F.format_string("%04d", F.col(YEAR).cast("int")).alias(S.REPORT_YEAR),
        F.col("_q")[0].cast(S.AMOUNT_TYPE).alias("p50"),
        F.col("_q")[1].cast(S.AMOUNT_TYPE).alias("p90"),
    )


def report_grain_violations(report: DataFrame, month: str = S.REPORT_MONTH) -> DataFrame:
    """Months that occur more than once in a report, with their number of rows."""
    return report.groupBy(month).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


__all__ = [
    "monthly_report", "monthly_measure", "unit_report", "yearly_report", "top_units_by_headcount",
    "participation_islands", "coverage_gaps", "coverage_per_person", "unit_turnover",
    "approx_monthly_report", "approx_salary_quantiles", "report_grain_violations", "year_label",
    "unit_report_by_year", "quarantine_trend", "bucket_month_sums", "bucket_unit_spans", "measures_from_buckets",
    "report_from_buckets",
]
