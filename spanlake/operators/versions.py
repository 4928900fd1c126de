"""Versioned parents and their children: current state, linking and classification.

A person has several versions (parents); each version carries periods (children). Later versions
repeat earlier periods, so everything downstream works on the *current* version of each person
and routes every other period to a quarantine with one reason.

Plan notes
----------
* ``latest_per_key`` is a ``row_number() == 1`` window, which Catalyst turns into a
  ``WindowGroupLimit`` on both sides of the shuffle: a hot key (for example all NULL keys) is
  cut to one row per map task before it is shuffled.
* Children are linked to current parents by equi-joins on the parent id. Neither side is
  hinted: parents grow with the data, so Spark (and AQE at run time) picks broadcast or
  sort-merge from measured sizes, and AQE splits skewed join partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from spanlake import schema as S
from spanlake.functions.amounts import amount_is_valid, amount_value
from spanlake.functions.months import clean_month, month_is_valid, period_in_order
from spanlake.functions.times import version_time

FLAG_COLUMNS = ["_valid_TU_THANG", "_valid_DEN_THANG", "_valid_period_range", "_valid_MUC_LUONG"]
RAW_COLUMNS = ["_raw_tu_thang", "_raw_den_thang", "_raw_muc_luong"]
PARENTS = "_parents"


# Wide payload columns: versions are tie-broken on their MD5, so ranking compares 32 characters, not
# payloads. Where full versions are returned, the shuffle still carries the payload of each task's best.
WIDE_COLUMNS = ("raw_response",)


def version_order(
    df: DataFrame,
    *,
    time_col: str = S.VERSION_TIME,
    id_col: str = S.ID,
    numeric_id: bool = True,
    wide: tuple[str, ...] = WIDE_COLUMNS,
) -> list[Column]:
    """Ranking of versions, best first: latest valid time, then larger id, then all columns.

    The trailing columns (each descending, NULL last) only break exact ties between different
    rows: the choice is deterministic, so every reader of the current state sees the same rows,
    and it equals ``max(struct(...))`` of the same fields, which the streaming state uses.
    """
    id_type = df.schema[id_col].dataType
    order = [version_time(time_col).desc_nulls_last()]
    if numeric_id and not isinstance(id_type, IntegralType):
        # Text ids rank by their number ('10' above '9'), then by the text itself.
        order.append(F.col(id_col).try_cast("decimal(38,0)").desc_nulls_last())
    order.append(F.col(id_col).desc_nulls_last())
    order += [
        (F.md5(F.col(c)) if c in wide else F.col(c)).desc_nulls_last() for c in df.columns if c != id_col
    ]
    return order


def latest_per_key(
    versions: DataFrame,
    *,
    key: str = S.ENTITY_KEY,
    time_col: str = S.VERSION_TIME,
    id_col: str = S.ID,
    numeric_id: bool = True,
) -> DataFrame:
    """One row per key value (exact text, NULL keys form one group): its latest version.

    Latest means the greatest parsed time (no time ranks last), then the greatest id. All
    columns pass unchanged. The result does not depend on input order and is idempotent.
    """
    w = Window.partitionBy(key).orderBy(
        *version_order(versions, time_col=time_col, id_col=id_col, numeric_id=numeric_id)
    )
    return versions.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def current_link_keys(current: DataFrame, *, id_col: str = S.ID, owner: str = S.OWNER) -> DataFrame:
    """Distinct ``(id, owner)`` pairs of current versions, the keys children link against."""
    return current.select(id_col, owner).distinct()


def attach_current_parent(
    children: DataFrame,
    current: DataFrame,
    *,
    parent_id: str = S.PARENT_ID,
    id_col: str = S.ID,
    owner: str = S.OWNER,
) -> DataFrame:
    """Left-join every child to the distinct ``(id, owner)`` pairs of current parents.

    Adds ``current_master_id`` and ``current_nld_id`` (NULL when the parent is not current).
    A child appears once per matching pair; a NULL parent id never matches.
    """
    pairs = current_link_keys(current, id_col=id_col, owner=owner).select(
        F.col(id_col).alias("current_master_id"), F.col(owner).alias("current_nld_id")
    )
    keyed = children.where(F.col(parent_id).isNotNull())
    joined = keyed.join(pairs, F.col(parent_id) == F.col("current_master_id"), "left")
    unlinked = children.where(F.col(parent_id).isNull()).withColumns(
        {"current_master_id": F.lit(None).cast(pairs.schema[0].dataType),
         "current_nld_id": F.lit(None).cast(pairs.schema[1].dataType)}
    )
    return joined.unionByName(unlinked)


def current_children(
    children: DataFrame, current: DataFrame, *, parent_id: str = S.PARENT_ID, id_col: str = S.ID
) -> DataFrame:
    """Children whose parent id is the id of a current version (a left semi-join)."""
    ids = current.select(F.col(id_col).alias("_cur_id"))
    return children.join(ids, F.col(parent_id) == F.col("_cur_id"), "left_semi")


def gathered_parents(
    current: DataFrame, *, id_col: str = S.ID, owner: str = S.OWNER, carry: Sequence[str] = ()
) -> DataFrame:
    """``_cur_id`` and ``_parents``: owner and ``carry`` columns of all current versions with that id."""
    return current.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_cur_id")).agg(
        F.collect_list(F.struct(F.col(owner).alias("_owner"), *carry)).alias(PARENTS)
    )


def owned_by_parent(owner: str = S.OWNER) -> Column:
    """Whether some version in ``_parents`` has the child's owner, two NULLs being equal."""
    return F.coalesce(F.exists(PARENTS, lambda p: p["_owner"].eqNullSafe(F.col(owner))), F.lit(False))


def link_to_current(
    children: DataFrame,
    current: DataFrame,
    *,
    parent_id: str = S.PARENT_ID,
    id_col: str = S.ID,
    owner: str = S.OWNER,
    carry: Sequence[str] = (),
    may_match: str | None = None,
) -> DataFrame:
    """Adds ``_is_current`` and ``_owner_matches`` to every child, one output row per input row.

    ``_is_current``: some current version has the child's parent id.
    ``_owner_matches``: some current version with that id has the child's owner, two NULLs
    being equal. With ``carry``, ``_parents`` lists these columns of every current version with
    the id (NULL if there is none), so that reports need no second join.

    Current versions are gathered by id first (rarely more than one), so the children meet them in
    one join keyed on the parent id. Children with a NULL parent id cannot match and bypass it, so
    however many there are they never pile up in the one partition a NULL join key hashes to.
    ``may_match`` names a boolean column of the children that is false where the parent id is NULL or
    surely of no current version; all these bypass the join, and the column is dropped.
    """
    parents = gathered_parents(current, id_col=id_col, owner=owner, carry=carry)
    joins = F.col(may_match) if may_match else F.col(parent_id).isNotNull()
    linked = children.where(joins).join(parents, F.col(parent_id) == F.col("_cur_id"), "left")
    linked = linked.withColumns(
        {
            "_is_current": F.col("_cur_id").isNotNull(),
            "_owner_matches": owned_by_parent(owner),
        }
    ).drop("_cur_id")
    unlinked = children.where(~joins).withColumns(
        {PARENTS: F.lit(None).cast(parents.schema[PARENTS].dataType), "_is_current": F.lit(False),
         "_owner_matches": F.lit(False)}
    )
    both = linked.unionByName(unlinked).drop(*([may_match] if may_match else []))
    return both if carry else both.drop(PARENTS)


def owner_match(children: DataFrame, current: DataFrame, **roles: str) -> DataFrame:
    """Children of current versions with ``owner_matches`` (null-safe owner equality)."""
    return (
        link_to_current(children, current, **roles)
        .where("_is_current")
        .withColumnRenamed("_owner_matches", "owner_matches")
        .drop("_is_current")
    )


def with_clean_values(
    children: DataFrame,
    reporting_year: int,
    *,
    start: str = S.START,
    end: str = S.END,
    amount: str = S.AMOUNT,
) -> DataFrame:
    """Cleans months and amount in place, keeping the input text in ``_raw_*`` and adding flags."""
    cleaned = children.withColumns(
        {
            "_raw_tu_thang": F.col(start),
            "_raw_den_thang": F.col(end),
            "_raw_muc_luong": F.col(amount),
        }
    ).withColumns(
        {
            start: clean_month(F.col("_raw_tu_thang")),
            end: clean_month(F.col("_raw_den_thang")),
            amount: amount_value(F.col("_raw_muc_luong")),
            "_valid_MUC_LUONG": amount_is_valid(F.col("_raw_muc_luong")),
        }
    )
    return cleaned.withColumns(
        {
            "_valid_TU_THANG": month_is_valid(F.col(start), reporting_year),
            "_valid_DEN_THANG": month_is_valid(F.col(end), reporting_year),
            "_valid_period_range": period_in_order(F.col(start), F.col(end)),
        }
    )


def all_flags_true(flags: list[str] = FLAG_COLUMNS) -> Column:
    """AND of the value flags; a NULL flag counts as false."""
    cond = F.lit(True)
    for f in flags:
        cond = cond & F.col(f)
    return F.coalesce(cond, F.lit(False))


def rejection_reason(is_current: Column, owner_matches: Column) -> Column:
    """The first reason that applies to a child with value flags; NULL for a valid one."""
    return (
        F.when(~is_current, F.lit(S.MASTER_NOT_CURRENT))
        .when(~owner_matches, F.lit(S.NLD_ID_MISMATCH))
        .when(~all_flags_true(), F.lit(S.INVALID_VALUE))
    )


def classify_children(
    children: DataFrame,
    current: DataFrame,
    reporting_year: int,
    *,
    carry: Sequence[str] = (),
    may_match: str | None = None,
    **roles: str,
) -> DataFrame:
    """Every child with cleaned values, the four flags and ``_quarantine_reason``.

    The reason is the first that applies: ``MASTER_NOT_CURRENT`` (NULL or superseded or
    missing parent), ``NLD_ID_MISMATCH`` (owner differs from the current version's),
    ``INVALID_VALUE`` (a flag is false or NULL). Valid children have no reason. ``carry`` and
    ``may_match``: see :func:`link_to_current`.
    """
    link_roles = {k: v for k, v in roles.items() if k in ("parent_id", "id_col", "owner")}
    value_roles = {k: v for k, v in roles.items() if k in ("start", "end", "amount")}
    linked = link_to_current(children, current, carry=carry, may_match=may_match, **link_roles)
    cleaned = with_clean_values(linked, reporting_year, **value_roles)
    reason = rejection_reason(F.col("_is_current"), F.col("_owner_matches"))
    return cleaned.withColumn("_quarantine_reason", reason).drop("_is_current", "_owner_matches")


def silver_children(classified: DataFrame, child_columns: list[str]) -> DataFrame:
    """The valid side of a classified frame: the child's columns and ``layer = SILVER``."""
    return (
        classified.where(F.col("_quarantine_reason").isNull())
        .select(*child_columns)
        .withColumn("layer", F.lit(S.SILVER))
    )


def quarantine_children(classified: DataFrame, child_columns: list[str]) -> DataFrame:
    """The rejected side: child columns, raw text, flags, reason and ``layer = QUARANTINE``."""
    return (
        classified.where(F.col("_quarantine_reason").isNotNull())
        .select(*child_columns, *RAW_COLUMNS, *FLAG_COLUMNS, "_quarantine_reason")
        .withColumn("layer", F.lit(S.QUARANTINE))
    )


def silver_with_parents(
    classified: DataFrame, child_columns: Sequence[str], parent_columns: dict[str, str]
) -> DataFrame:
    """Valid children with columns of their current version (name -> name in the result).

    ``classified`` carries these columns. A child whose id several current versions share appears
    once per version; a child column with the name of an added one is replaced.
    """
    own = [c for c in child_columns if c not in parent_columns.values()]
    rows = classified.where(F.col("_quarantine_reason").isNull()).select(*own, F.explode(PARENTS).alias("_parent"))
    return rows.select(*own, *(F.col(f"_parent.{c}").alias(name) for c, name in parent_columns.items()))


def relabel_layer(df: DataFrame, layer: str) -> DataFrame:
    """Sets the ``layer`` column to the layer the rows now belong to."""
    return df.withColumn("layer", F.lit(layer))


def with_entity_key(
    silver: DataFrame,
    masters: DataFrame,
    *,
    parent_id: str = S.PARENT_ID,
    id_col: str = S.ID,
    key: str = S.ENTITY_KEY,
    extra: dict[str, str] | None = None,
) -> DataFrame:
    """Inner-joins Silver children to every Silver master with ``id = parent id``.

    Adds the master's entity key (and any ``extra`` master columns, renamed). A child whose
    id matches several masters appears once per master; one matching none is dropped.
    """
    cols = [F.col(id_col).alias("_m_id"), F.col(key).alias(key)]
    for src, dst in (extra or {}).items():
        cols.append(F.col(src).alias(dst))
    m = masters.select(*cols)
    child = silver.drop(key) if key in silver.columns else silver
    return child.join(m, F.col(parent_id) == F.col("_m_id"), "inner").drop("_m_id")
