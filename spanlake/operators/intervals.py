"""Month intervals: bounds, spine, expansion, range join, islands and the coverage sweep.

A period covers every month from its start to its end, both included. Inside this module months
are integer indexes (``year * 12 + month - 1``).

Why a sweep
-----------
Reporting over month intervals is naturally a range join (every month with every interval that
covers it) or an explode (every interval into its months). Both grow with N x L rows (N intervals,
L mean length) and the distinct counts then shuffle every ``(month, key)`` pair. The sweep below
shuffles O(N) rows instead:

* additive measures emit ``+x`` at the start month and ``-x`` at the month after the end; a running
  sum over months gives the value of every month;
* a distinct count first merges each key's intervals into disjoint islands, then emits ``+1`` and
  ``-1`` per island, so a key is counted once per month however many of its rows overlap.

Before the per-key island window, rows are reduced to distinct ``(key, start, end)`` with a map-side
partial aggregate. Months are bounded (valid months lie between 1960 and the reporting year), so
the rows one key can bring into its window are bounded by ``months^2 / 2`` whatever the data size:
even an employer holding a third of all rows fits one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanlake import schema as S
from spanlake.functions.months import month_index, month_label

LO = "_lo"
HI = "_hi"
MONTH = "_m"
BEFORE = "_before"


def with_month_range(df: DataFrame, start: str = S.START, end: str = S.END) -> DataFrame:
    """Adds integer month indexes ``_lo`` and ``_hi`` of the start and end text."""
    return df.withColumns({LO: month_index(F.col(start)), HI: month_index(F.col(end))})


def period_bounds(silver: DataFrame, start: str = S.START, end: str = S.END) -> DataFrame:
    """One row: the smallest start and the largest end as text (both NULL on empty input)."""
    return silver.agg(F.min(start).alias("first_month"), F.max(end).alias("last_month"))


def month_spine(silver: DataFrame, start: str = S.START, end: str = S.END) -> DataFrame:
    """Every month ``THANG_ID`` from the smallest start to the largest end, gaps included.

    Empty on empty input. The spine holds at most one row per calendar month in the accepted
    range, so it is small by construction and safe to broadcast.
    """
    bounds = silver.agg(F.min(month_index(F.col(start))).alias("lo"), F.max(month_index(F.col(end))).alias("hi"))
    months = bounds.where(F.col("lo").isNotNull() & (F.col("lo") <= F.col("hi"))).select(
        F.explode(F.sequence("lo", "hi")).alias(MONTH)
    )
    return months.select(month_label(MONTH).alias(S.REPORT_MONTH))


def expand_months(df: DataFrame, keep: Sequence[str], start: str = S.START, end: str = S.END) -> DataFrame:
    """One row per input row and covered month: ``keep`` columns, ``THANG_ID``, ``month_index``.

    A reversed or unparsable period gives no row (``sequence`` is only called when lo <= hi).
    """
    ranged = with_month_range(df, start, end)
    covered = ranged.where(F.col(LO) <= F.col(HI))
    return covered.select(*keep, F.explode(F.sequence(LO, HI)).alias("month_index")).select(
        *keep, month_label("month_index").alias(S.REPORT_MONTH), F.col("month_index").cast("int")
    )


def month_interval_join(spine: DataFrame, df: DataFrame, keep: Sequence[str], start: str = S.START, end: str = S.END) -> DataFrame:
    """Pairs each spine month with every row whose period covers it (both ends included).

    Rather than a nested-loop range join (N x M comparisons), each row is expanded into its own
    months and equi-joined with the spine, which is bounded and broadcast.
    """
    months = expand_months(df, keep, start, end)
    sp = F.broadcast(spine.select(F.col(S.REPORT_MONTH).alias("_spine_month")))
    joined = months.join(sp, F.col(S.REPORT_MONTH) == F.col("_spine_month"), "inner")
    return joined.select(S.REPORT_MONTH, *keep)


def islands(df: DataFrame, keys: Sequence[str], lo: str = LO, hi: str = HI, *, distinct: bool = True) -> DataFrame:
    """Merges each key's intervals that overlap or touch into maximal islands.

    Returns ``keys``, ``_lo`` and ``_hi`` per island. Islands of one key never overlap or touch.
    Rows are first reduced to distinct ``(keys, lo, hi)``, which bounds every key's window
    (pass ``distinct=False`` when the input is distinct already).
    """
    spans = df.where(F.col(lo) <= F.col(hi)).select(*keys, F.col(lo).alias(LO), F.col(hi).alias(HI))
    if distinct:
        spans = spans.distinct()
    w = Window.partitionBy(*keys).orderBy(LO, HI)
    prev_end = F.max(HI).over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn("_new", F.when(prev_end.isNull() | (F.col(LO) > prev_end + 1), 1).otherwise(0))
    numbered = starts.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_island").agg(F.min(LO).alias(LO), F.max(HI).alias(HI)).drop("_island")


# Measures the sweep can produce, each a running sum of one delta column.
ADDITIVE = ("rows", "total", "pos_sum", "pos_cnt")
DISTINCT = ("people", "units", "zero_people")


def tagged_spans(
    cov: DataFrame,
    by: Sequence[str],
    distinct: Sequence[str],
    *,
    person: str = "person",
    unit: str = "unit",
    amount: str = "amount",
) -> DataFrame:
    """Coverage rows combined per ``(by, kind, key, _lo, _hi)``, reading ``cov`` once.

    Kind ``rows`` (key NULL) keeps the multiplicity ``n`` and the sums ``total``, ``pos_sum``,
    ``pos_cnt`` of the rows with that month range; each distinct kind (``people``, ``units``,
    ``zero_people``) keeps one row per distinct span of its key. The aggregate combines rows
    map-side, so hot keys and hot ranges leave each task as one row per distinct group.
    """
    by = list(by)
    dec_zero = F.lit(0).cast(S.AMOUNT_TYPE)
    amt = F.col(amount)
    tags = [F.struct(
        F.lit("rows").alias("kind"), F.lit(None).cast("string").alias("key"),
        F.coalesce(amt, dec_zero).alias("total"),
        F.when(amt > 0, amt).otherwise(dec_zero).alias("pos_sum"),
        F.when(amt > 0, 1).otherwise(0).cast("bigint").alias("pos_cnt"),
    )]
    conds = {
        "people": (person, F.col(person).isNotNull()),
        "units": (unit, F.col(unit).isNotNull()),
        "zero_people": (person, F.col(person).isNotNull() & (amt == 0)),
    }
    for name in distinct:
        key, cond = conds[name]
        tags.append(F.when(cond, F.struct(
            F.lit(name).alias("kind"), F.col(key).cast("string").alias("key"),
            dec_zero.alias("total"), dec_zero.alias("pos_sum"), F.lit(0).cast("bigint").alias("pos_cnt"),
        )))
    tagged = cov.where(F.col(LO) <= F.col(HI)).select(*by, LO, HI, F.explode(F.array(*tags)).alias("_t"))
    tagged = tagged.where(F.col("_t").isNotNull()).select(*by, "_t.*", LO, HI)
    return tagged.groupBy(*by, "kind", "key", LO, HI).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total").alias("total"),
        F.sum("pos_sum").alias("pos_sum"), F.sum("pos_cnt").alias("pos_cnt"),
    )


def with_covered_before(spans: DataFrame, by: Sequence[str]) -> DataFrame:
    """Adds ``_before``: how far the earlier spans of the same ``(by, kind, key)`` reach, or NULL.

    In order of their starts, the months of a span after ``_before`` are those that no earlier span
    covers. :func:`tagged_spans` has made spans distinct, which bounds every window.
    """
    w = Window.partitionBy(*by, "kind", "key").orderBy(LO, HI).rowsBetween(Window.unboundedPreceding, -1)
    return spans.withColumn(BEFORE, F.max(HI).over(w))


def coverage_sweep(
    cov: DataFrame,
    by: Sequence[str] = (),
    measures: Sequence[str] = ADDITIVE + DISTINCT,
    *,
    person: str = "person",
    unit: str = "unit",
    amount: str = "amount",
) -> DataFrame:
    """Measures of the rows covering each month, per ``by`` group, without expanding rows.

    ``cov`` holds one row per covering row with ``_lo``/``_hi`` month indexes, ``person``,
    ``unit`` and ``amount``. Output: ``by`` columns, ``_m`` (month index) and the requested
    measures, one row per group and month covered by at least one row:

    * ``rows``: covering rows; ``total``: sum of amounts (NULL as 0);
    * ``pos_sum``/``pos_cnt``: sum and count of positive amounts;
    * ``people``/``units``: distinct non-NULL persons/units;
    * ``zero_people``: distinct non-NULL persons with a covering row of amount exactly 0.

    Plan: ``cov`` is read once. Each row is tagged with the kinds it feeds (``rows`` for the
    additive measures, and one tag per distinct measure with its key), then one aggregate on
    ``(by, kind, key, lo, hi)`` combines rows map-side: additive sums keep their multiplicity,
    distinct kinds become distinct spans. All kinds pass one window that tells which months of a
    span are new to its key, and one aggregate of the changes per month; nothing branches.
    """
    by = list(by)
    additive = [m for m in ADDITIVE if m in measures or m == "rows"]
    distinct = [m for m in DISTINCT if m in measures]
    all_cols = additive + distinct

    spans = with_covered_before(tagged_spans(cov, by, distinct, person=person, unit=unit, amount=amount), by)
    first = F.when(F.col("kind") == "rows", F.col(LO)).otherwise(F.greatest(LO, F.col(BEFORE) + 1))
    spans = spans.withColumn("_first", first).where(F.col("_first") <= F.col(HI))
    changes = spans.select("*", F.explode(F.array(
        F.struct(F.col("_first").alias(MONTH), F.lit(True).alias("_starts")),
        F.struct((F.col(HI) + 1).alias(MONTH), F.lit(False).alias("_starts")),
    )).alias("_change")).select("*", "_change.*")
    # Sums are 0 in the tags of distinct kinds.
    size = {"rows": F.when(F.col("kind") == "rows", F.col("n")).otherwise(0)}
    size |= {m: F.col(m) for m in additive if m != "rows"}
    size |= {m: F.when(F.col("kind") == m, 1).otherwise(0).cast("bigint") for m in distinct}
    deltas = changes.groupBy(*by, MONTH).agg(
        *[F.sum(F.when(F.col("_starts"), c).otherwise(-c)).alias(m) for m, c in size.items()]
    )
    w = Window.partitionBy(*by).orderBy(MONTH) if by else Window.orderBy(MONTH)
    running = deltas.select(
        *by,
        MONTH,
        F.lead(MONTH).over(w).alias("_next"),
        *[F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in all_cols],
    )
    # Each segment [_m, _next) has constant measures; expand covered segments to their months.
    covered = running.where(F.col("rows") > 0)
    return covered.select(
        *by, F.explode(F.sequence(MONTH, F.col("_next") - 1)).alias(MONTH), *all_cols
    )


def coverage_frame(
    rows: DataFrame,
    *,
    person: str = S.ENTITY_KEY,
    unit: str = S.UNIT,
    amount: str = S.AMOUNT,
    start: str = S.START,
    end: str = S.END,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Normalises report rows to ``person``, ``unit``, ``amount``, ``_lo``, ``_hi`` (+ ``extra``)."""
    return with_month_range(rows, start, end).select(
        F.col(person).alias("person"),
        F.col(unit).alias("unit"),
        F.col(amount).alias("amount"),
        LO,
        HI,
        *extra,
    )


def mean_half_up(total: Column, count: Column) -> Column:
    """``total / count`` rounded half up to six places as ``decimal(22,6)``; NULL if count is 0."""
    q = total.cast("decimal(38,2)") / count.cast("decimal(20,0)")
    return F.when(count > 0, q.cast(S.MEAN_TYPE))
