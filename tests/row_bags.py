"""Comparison of results as bags of rows, with rows of a DuckDB statement or others."""

from __future__ import annotations

import decimal
import math
import os


def duckdb_rows(folder: str, sql: str, tables=("insured_versions", "insured_periods",
                                                 "insured_versions_next", "insured_periods_next",
                                                 "extract_files")):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else str(v.normalize())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows, columns=None):
    """Rows as a sorted list of normalised tuples (a bag comparison)."""
    out = []
    for r in rows:
        if hasattr(r, "asDict"):
            d = r.asDict()
            vals = [d[c] for c in columns] if columns else list(d.values())
        else:
            vals = list(r)
        out.append(tuple(_norm(v) for v in vals))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_bag(spark_df, folder: str, sql: str):
    cols, expected = duckdb_rows(folder, sql)
    got = spark_df.collect()
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols]
    assert bag(got, spark_df.columns) == bag(expected)
