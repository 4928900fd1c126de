"""Data-quality checks between layers.

Each check returns rows (a count, or the violating keys) so that it can be queried; the single
step :func:`enforce` raises when a check fails. Checks over one table are merged into one
aggregate (one scan, ``count_if`` per rule) wherever they can be.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake import schema as S
from spanlake.operators.extracts import DIGEST, row_digest
from spanlake.functions.months import SIX_DIGITS


class CheckFailed(RuntimeError):
    """A data-quality gate found violations."""


def enforce(name: str, violations: int, detail: str = "") -> None:
    if violations:
        raise CheckFailed(f"{name}: {violations} violation(s){' ' + detail if detail else ''}")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table: ``table_name`` and ``rows`` (repeated rows included)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def expected_counts(actual: Mapping[str, DataFrame], expected: Mapping[str, int]) -> DataFrame:
    """Rows ``dataset, expected, actual, passed`` comparing counts with the caller's numbers."""
    counts = row_counts(actual).withColumnRenamed("table_name", "dataset")
    exp = F.create_map(*[x for k, v in expected.items() for x in (F.lit(k), F.lit(int(v)).cast("bigint"))])
    return counts.select(
        "dataset",
        exp[F.col("dataset")].alias("expected"),
        F.col("rows").alias("actual"),
    ).withColumn("passed", F.col("expected") == F.col("actual"))


def _link_summary(parents: DataFrame, id_col: str, owner: str) -> DataFrame:
    """Per parent id: existence, and the smallest and largest non-NULL owner of its rows."""
    return parents.groupBy(F.col(id_col).alias("_p_id")).agg(
        F.min(owner).alias("_p_min"), F.max(owner).alias("_p_max")
    )


def raw_link_violations(
    children: DataFrame,
    parents: DataFrame,
    *,
    parent_id: str = S.PARENT_ID,
    id_col: str = S.ID,
    owner: str = S.OWNER,
) -> DataFrame:
    """Children whose parent is missing or whose owner differs from a parent row's owner.

    A child violates when no parent has its parent id (a NULL parent id included), or when a
    matching parent row has a non-NULL owner different from the child's non-NULL owner. Each
    child row appears once with ``reason`` ``MISSING_MASTER`` or ``NLD_ID_MISMATCH``.

    The parents are reduced to one row per id (smallest and largest owner), so the join never
    multiplies children: some owner differs from ``x`` exactly when min or max differs.
    """
    summary = _link_summary(parents, id_col, owner)
    # NULL parent ids never match: they bypass the join instead of meeting in one partition.
    keyed = children.where(F.col(parent_id).isNotNull())
    unkeyed = children.where(F.col(parent_id).isNull()).withColumns(
        {"_p_id": F.lit(None).cast(summary.schema["_p_id"].dataType),
         "_p_min": F.lit(None).cast(summary.schema["_p_min"].dataType),
         "_p_max": F.lit(None).cast(summary.schema["_p_max"].dataType)}
    )
    joined = keyed.join(summary, F.col(parent_id) == F.col("_p_id"), "left").unionByName(unkeyed)
    missing = F.col("_p_id").isNull()
    mismatch = F.col(owner).isNotNull() & F.col("_p_min").isNotNull() & (
        (F.col("_p_min") != F.col(owner)) | (F.col("_p_max") != F.col(owner))
    )
    reason = F.when(missing, F.lit("MISSING_MASTER")).when(mismatch, F.lit("NLD_ID_MISMATCH"))
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_p_id", "_p_min", "_p_max")


def raw_month_violation(start: Column, end: Column) -> Column:
    """Raw months malformed or reversed, without cleaning; a NULL month alone is fine."""

    def bad(m: Column) -> Column:
        return m.isNotNull() & (~m.rlike(SIX_DIGITS) | ~F.substring(m, 5, 2).isin([f"{i:02d}" for i in range(1, 13)]))

    reversed_ = start.isNotNull() & end.isNotNull() & (start > end)
    return bad(start) | bad(end) | reversed_


def count_where(df: DataFrame, cond: Column, name: str = "violations") -> DataFrame:
    """One row with the number of rows satisfying ``cond``."""
    return df.agg(F.count_if(F.coalesce(cond, F.lit(False))).alias(name))


def any_violation(df: DataFrame, cond: Column) -> DataFrame:
    """One row ``found``: whether any row satisfies ``cond``; stops at the first one."""
    return df.where(cond).limit(1).agg((F.count(F.lit(1)) > 0).alias("found"))


def orphan_children(children: DataFrame, parents: DataFrame, *, parent_id: str = S.PARENT_ID, id_col: str = S.ID) -> DataFrame:
    """Children whose parent id is NULL or matches no parent (a left anti-join).

    NULL parent ids are orphans by definition and bypass the join.
    """
    ids = parents.select(F.col(id_col).alias("_p_id"))
    keyed = children.where(F.col(parent_id).isNotNull())
    return keyed.join(ids, F.col(parent_id) == F.col("_p_id"), "left_anti").unionByName(
        children.where(F.col(parent_id).isNull())
    )


def duplicate_keys(df: DataFrame, key: str, name: str = "copies") -> DataFrame:
    """Keys occurring more than once (NULL is a key), with their number of rows."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def duplicate_ids(df: DataFrame, id_col: str = S.ID) -> DataFrame:
    """Ids in more than one row: ``copies`` rows and ``distinct_rows`` different rows.

    Rows are told apart by their digest, so the shuffle carries no other column.
    """
    distinct_rows = df.select(id_col, row_digest(df.columns).alias(DIGEST)).groupBy(id_col, DIGEST).agg(F.count(F.lit(1)).alias("_n"))
    per_id = distinct_rows.groupBy(id_col).agg(
        F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_id.where(F.col("copies") > 1)


def constraint_violations(
    table_name: str,
    df: DataFrame,
    *,
    id_col: str = S.ID,
    not_null: Sequence[str] = (),
    max_lengths: Mapping[str, int] | None = None,
    parents: DataFrame | None = None,
    parent_id: str = S.PARENT_ID,
) -> DataFrame:
    """Counts of declared-constraint violations of one table, one row per constraint.

    ``primary_key`` counts rows whose id occurs more than once; ``not_null_<c>`` NULL values;
    ``length_<c>`` values longer than the declared length; ``foreign_key_master`` children
    whose parent id is NULL or no parent's id.
    """
    rules: list[tuple[str, Column]] = [(f"not_null_{c}", F.col(c).isNull()) for c in not_null]
    for c, n in (max_lengths or {}).items():
        rules.append((f"length_{c}", F.char_length(F.col(c)) > n))
    single = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules])
    stacked = single.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("constraint_name"), F.col(name).cast("bigint").alias("violations"))
        for name, _ in rules
    ])).alias("_r")).select("_r.*")
    pk = duplicate_keys(df, id_col).agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("violations"))
    parts = [pk.select(F.lit("primary_key").alias("constraint_name"), "violations"), stacked]
    if parents is not None:
        fk = orphan_children(df, parents, parent_id=parent_id, id_col=id_col).agg(
            F.count(F.lit(1)).alias("violations")
        )
        parts.append(fk.select(F.lit("foreign_key_master").alias("constraint_name"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(table_name).alias("table_name"), "constraint_name", "violations")


def owner_differs(
    children: DataFrame, parents: DataFrame, *, parent_id: str = S.PARENT_ID, id_col: str = S.ID, owner: str = S.OWNER
) -> DataFrame:
    """Children for which some parent with ``id = parent id`` has a different owner (NULL-safe).

    Parents are reduced per id to (min owner, max owner, has NULL owner), so each child is
    tested once: some parent differs unless every parent equals the child's owner.
    """
    summary = parents.groupBy(F.col(id_col).alias("_p_id")).agg(
        F.min(owner).alias("_p_min"), F.max(owner).alias("_p_max"),
        F.max(F.col(owner).isNull().cast("int")).alias("_p_null"),
        F.max(F.col(owner).isNotNull().cast("int")).alias("_p_value"),
    )
    joined = children.join(summary, F.col(parent_id) == F.col("_p_id"), "inner")
    c = F.col(owner)
    differs = F.when(
        c.isNull(), F.col("_p_value") == 1
    ).otherwise(
        (F.col("_p_null") == 1) | (F.col("_p_min") != c) | (F.col("_p_max") != c)
    )
    return joined.where(differs).drop("_p_id", "_p_min", "_p_max", "_p_null", "_p_value")


def unionize_checks(checks: Mapping[str, DataFrame]) -> DataFrame:
    """Stacks one-row ``violations`` frames as ``check, violations`` rows (one action for all)."""
    parts = [df.select(F.lit(name).alias("check"), F.col("violations").cast("bigint")) for name, df in checks.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
