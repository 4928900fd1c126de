"""Reports about employers and about people at several employers, over merged month spans.

``cov`` is a coverage frame (:func:`spanlake.operators.intervals.coverage_frame`). Codes of one
employer may differ in case and surrounding spaces; :func:`unit_code` makes them one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanlake import schema as S
from spanlake.functions.months import month_label
from spanlake.operators.intervals import HI, LO, islands, mean_half_up

PERCENTILES = (25, 50, 75, 90)


def unit_code(unit: Column) -> Column:
    """The code in upper case without surrounding spaces; NULL if nothing is left."""
    code = F.upper(F.trim(unit))
    return F.when(code != "", code)


def concurrent_employment(cov: DataFrame) -> DataFrame:
    """Per person and two employers that both cover them in some month: how many months, first and last.

    A person's periods at one employer merge into spans first. Spans of two employers then meet in an
    equi-join on the person, and as spans of one employer never overlap, their common months add up.
    """
    coded = cov.withColumn("unit", unit_code(F.col("unit"))).where("person IS NOT NULL AND unit IS NOT NULL")
    spans = islands(coded, ["person", "unit"])
    a = spans.select("person", F.col("unit").alias("unit_a"), F.col(LO).alias("_alo"), F.col(HI).alias("_ahi"))
    b = spans.select("person", F.col("unit").alias("unit_b"), F.col(LO).alias("_blo"), F.col(HI).alias("_bhi"))
    both = a.join(b, "person").where("unit_a < unit_b AND _alo <= _bhi AND _blo <= _ahi").select(
        "person", "unit_a", "unit_b", F.greatest("_alo", "_blo").alias(LO), F.least("_ahi", "_bhi").alias(HI))
    return both.groupBy(F.col("person").alias(S.ENTITY_KEY), "unit_a", "unit_b").agg(
        F.sum(F.col(HI) - F.col(LO) + 1).cast("bigint").alias("overlap_months"),
        month_label(F.min(LO)).alias("first_month"), month_label(F.max(HI)).alias("last_month"))


def unit_tenure(cov: DataFrame) -> DataFrame:
    """Per employer, how long its people stay without a break: exact percentiles of span lengths.

    Spans are counted by length first. An employer has at most as many lengths as there are months,
    however many people it has, so that its percentiles come from a short running count.
    """
    spans = islands(cov.where("person IS NOT NULL AND unit IS NOT NULL"), ["unit", "person"])
    first = F.row_number().over(Window.partitionBy("unit", "person").orderBy(LO)) == 1
    lengths = spans.select("unit", (F.col(HI) - F.col(LO) + 1).cast("bigint").alias("months"), first.cast("int").alias("_first"))
    lengths = lengths.groupBy("unit", "months").agg(F.count(F.lit(1)).alias("n"), F.sum("_first").alias("people"))
    unit = Window.partitionBy("unit")
    counted = lengths.withColumns({
        "_upto": F.sum("n").over(unit.orderBy("months")), "_all": F.sum("n").over(unit)})
    reached = {p: F.min(F.when(100 * F.col("_upto") >= p * F.col("_all"), F.col("months"))).alias(f"p{p}_months") for p in PERCENTILES}
    return counted.groupBy(F.col("unit").alias(S.UNIT)).agg(
        F.sum("n").alias("spans"), F.sum("people").alias("people"),
        mean_half_up(F.sum(F.col("n") * F.col("months")), F.sum("n")).alias("mean_months"),
        F.min("months").alias("min_months"), *reached.values(), F.max("months").alias("max_months"))


def unit_dimension(rows: DataFrame) -> DataFrame:
    """One row per employer: latest name, all spellings of its code, months of activity, people.

    ``rows`` are valid periods with the key of their person. The name is that of the latest end month
    (then the larger id) among the periods that have one.
    """
    named = F.when(F.col("ten_don_vi").isNotNull(), F.struct(S.END, S.ID, "ten_don_vi"))
    coded = rows.withColumn("unit_code", unit_code(F.col(S.UNIT))).where("unit_code IS NOT NULL")
    return coded.groupBy("unit_code").agg(
        F.max(named)["ten_don_vi"].alias("unit_name"), F.array_sort(F.collect_set(S.UNIT)).alias("spellings"),
        F.min(S.START).alias("first_month"), F.max(S.END).alias("last_month"), F.count_distinct(S.ENTITY_KEY).alias("people"))


def contribution_statement(cov: DataFrame, rate: str = "rate") -> DataFrame:
    """Per person and year: covered months, months so far, employers, salary and contributions.

    ``cov`` also has the contribution ``rate``. Money counts every row in every month it covers;
    covered months count once. Periods are spread over the years they touch, never over months.
    """
    known = cov.where(F.col("person").isNotNull() & (F.col(LO) <= F.col(HI)))

    def by_year(df: DataFrame) -> DataFrame:
        years = df.select("*", F.explode(F.sequence(F.floor(F.col(LO) / 12), F.floor(F.col(HI) / 12))).alias("_y"))
        inside = F.least(F.col(HI), F.col("_y") * 12 + 11) - F.greatest(F.col(LO), F.col("_y") * 12) + 1
        return years.withColumn("_months", inside.cast("decimal(4,0)"))

    salary, paid = F.col("amount") * F.col("_months"), F.col("amount") * F.col(rate) * F.col("_months")
    money = by_year(known).groupBy("person", "_y", "unit").agg(F.sum(salary).alias("salary"), F.sum(paid).alias("paid"))
    money = money.select("*", F.lit(0).cast("decimal(4,0)").alias("_months"))
    months = by_year(islands(known, ["person"])).select("person", "_y", "_months")
    both = money.unionByName(months, allowMissingColumns=True).groupBy("person", "_y").agg(
        F.sum("_months").cast("bigint").alias("covered_months"), F.count("unit").alias("units"),
        F.coalesce(F.sum("salary"), F.lit(0)).cast(S.TOTAL_TYPE).alias("salary_total"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(38,6)").alias("contribution_total"))
    so_far = F.sum("covered_months").over(Window.partitionBy("person").orderBy("_y"))
    return both.select(
        F.col("person").alias(S.ENTITY_KEY), F.format_string("%04d", F.col("_y").cast("int")).alias(S.REPORT_YEAR),
        "covered_months", so_far.alias("months_to_date"), "units", "salary_total", "contribution_total")
