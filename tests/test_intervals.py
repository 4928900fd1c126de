"""Sweep-based reports and islands against brute-force month-by-month counting.

Rows are random, made up for the tests, small, and include NULL persons, units and amounts, zero amounts, one-month
periods, overlaps and touching periods.
"""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from spanlake.functions.months import month_label
from spanlake.operators import reports as R

SCHEMA = "person string, unit string, amount decimal(18,2), _lo int, _hi int"


def _random_rows(seed: int, n: int = 300):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        lo = rng.randint(2000 * 12, 2000 * 12 + 40)
        hi = lo + rng.choice([0, 0, 1, 2, 5, 11, 30])
        person = rng.choice(["p1", "p2", "p3", "p4", "p5", None])
        unit = rng.choice(["U1", "u1", "U2", " U3", None])
        amount = rng.choice([None, Decimal("0.00"), Decimal("0.00"), Decimal("1000.50"), Decimal("333.33"),
                             Decimal(rng.randint(1, 10**6)) / 100])
        rows.append((person, unit, amount, lo, hi))
    return rows


def _label(i: int) -> str:
    return f"{i // 12:04d}{i % 12 + 1:02d}"


def _mean(total: Decimal, n: int):
    return (total / Decimal(n)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP) if n else None


def _brute_monthly(rows):
    by = defaultdict(list)
    for r in rows:
        for m in range(r[3], r[4] + 1):
            by[m].append(r)
    out = []
    for m in sorted(by):
        rs = by[m]
        pos = [r[2] for r in rs if r[2] is not None and r[2] > 0]
        out.append((
            _label(m),
            len({r[0] for r in rs if r[0] is not None}),
            len({r[1] for r in rs if r[1] is not None}),
            sum((r[2] for r in rs if r[2] is not None), Decimal("0.00")),
            _mean(sum(pos, Decimal(0)), len(pos)),
            len({r[0] for r in rs if r[0] is not None and r[2] is not None and r[2] == 0}),
        ))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_monthly_sweep_equals_brute_force(spark, seed):
    rows = _random_rows(seed)
    cov = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in R.monthly_report(cov).collect()]
    assert got == _brute_monthly(rows)


def test_unit_sweep_equals_brute_force(spark):
    rows = _random_rows(7)
    cov = spark.createDataFrame(rows, SCHEMA)
    got = sorted((tuple(r) for r in R.unit_report(cov).collect()), key=lambda t: (t[0], str(t[1])))
    expected = []
    units = {r[1] for r in rows}
    for u in units:
        sub = [r for r in rows if r[1] == u]
        for t in _brute_monthly(sub):
            expected.append((t[0], u, t[1], t[3], t[4], t[5]))
    assert got == sorted(expected, key=lambda t: (t[0], str(t[1])))


def test_yearly_equals_brute_force(spark):
    rows = _random_rows(11)
    cov = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in R.yearly_report(cov).collect()]
    by = defaultdict(list)
    for r in rows:
        for m in range(r[3], r[4] + 1):
            by[m // 12].append(r)
    expected = []
    for y in sorted(by):
        rs = by[y]
        pos = [r[2] for r in rs if r[2] is not None and r[2] > 0]
        expected.append((
            f"{y:04d}",
            len({r[0] for r in rs if r[0] is not None}),
            len({r[1] for r in rs if r[1] is not None}),
            sum((r[2] for r in rs if r[2] is not None), Decimal("0.00")),
            _mean(sum(pos, Decimal(0)), len(pos)),
            len({r[0] for r in rs if r[0] is not None and r[2] is not None and r[2] == 0}),
        ))
    assert got == expected


def _brute_islands(rows):
    months = defaultdict(set)
    for r in rows:
        if r[0] is not None:
            months[r[0]].update(range(r[3], r[4] + 1))
    out = []
    for p, ms in months.items():
        ms = sorted(ms)
        start = prev = ms[0]
        for m in ms[1:]:
            if m != prev + 1:
                out.append((p, _label(start), _label(prev), prev - start + 1))
                start = m
            prev = m
        out.append((p, _label(start), _label(prev), prev - start + 1))
    return sorted(out)


def test_islands_and_gaps_equal_brute_force(spark):
    rows = _random_rows(5, 120)
    cov = spark.createDataFrame(rows, SCHEMA)
    isl = sorted(tuple(r) for r in R.participation_islands(cov).collect())
    assert isl == _brute_islands(rows)
    gaps = sorted(tuple(r) for r in R.coverage_gaps(cov).collect())
    expected = []
    by_person = defaultdict(list)
    for p, s, e, _ in isl:
        by_person[p].append((s, e))
    for p, spans in by_person.items():
        spans.sort()
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            a = int(e1[:4]) * 12 + int(e1[4:]) - 1 + 1
            b = int(s2[:4]) * 12 + int(s2[4:]) - 1 - 1
            expected.append((p, _label(a), _label(b), b - a + 1))
    assert gaps == sorted(expected)


def test_unit_turnover_equals_brute_force(spark):
    rows = _random_rows(9, 150)
    cov = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in R.unit_turnover(cov).collect())
    counts = defaultdict(lambda: [0, 0])
    for u in {r[1] for r in rows if r[1] is not None}:
        sub = [r for r in rows if r[1] == u]
        for p, s, e, _ in _brute_islands(sub):
            counts[(s, u)][0] += 1
            counts[(e, u)][1] += 1
    expected = sorted((m, u, j, l) for (m, u), (j, l) in counts.items())
    assert got == expected


def test_top_units_equals_brute_force(spark):
    rows = _random_rows(13, 200)
    cov = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in R.top_units_by_headcount(cov, 2).collect())
    people = defaultdict(set)
    for r in rows:
        if r[0] is None or r[1] is None:
            continue
        for m in range(r[3], r[4] + 1):
            people[(m // 12, r[1])].add(r[0])
    expected = []
    for y in sorted({k[0] for k in people}):
        ranked = sorted(((u, len(ps)) for (yy, u), ps in people.items() if yy == y), key=lambda t: (-t[1], t[0]))
        for i, (u, n) in enumerate(ranked[:2], start=1):
            expected.append((f"{y:04d}", i, u, n))
    assert got == sorted(expected)


def test_approx_report_within_tolerance(spark):
    rows = _random_rows(3)
    cov = spark.createDataFrame(rows, SCHEMA)
    exact = {r[0]: r for r in _brute_monthly(rows)}
    for r in R.approx_monthly_report(cov).collect():
        e = exact[r[0]]
        for i in (1, 2, 5):
            assert abs(r[i] - e[i]) <= max(2, 0.05 * e[i])
        assert r[3] == e[3] and r[4] == e[4]


def test_month_label(spark):
    got = spark.range(1).select(month_label(F.lit(2024 * 12 + 2)).alias("m")).first()["m"]
    assert got == "202403"


def test_salary_quantiles_within_rank_tolerance(spark):
    rows = _random_rows(21, 400)
    cov = spark.createDataFrame(rows, SCHEMA)
    got = {r[0]: (r[1], r[2]) for r in R.approx_salary_quantiles(cov).collect()}
    per_year = defaultdict(list)
    for r in rows:
        if r[2] is not None and r[2] > 0:
            for m in range(r[3], r[4] + 1):
                per_year[m // 12].append(r[2])
    assert set(got) == {f"{y:04d}" for y in per_year}
    for y, values in per_year.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9), got[f"{y:04d}"]):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            # Some rank of v (ties span lo..hi) lies within 1% of the row-month count of q * n.
            assert v in values and lo - 0.01 * n <= q * n <= hi + 0.01 * n
