"""Places of pattern matches in texts, with Spark's own functions.

``regexp_extract_all`` gives the matches but not their places. Splitting the text at the same
pattern gives the parts between them, and adding up the lengths of parts and matches gives every
place in code points.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,kind:int,end:int>>"
FOUND = "array<struct<start:int,kind:int,end:int,match:string,before:string>>"

# Characters of context that a match keeps.
BEFORE = 16
# Matches whose spans are listed together.
BLOCK = 256


@dataclass(frozen=True)
class Rule:
    """``keep`` tells of a match (text, as a column) whether it counts; a failing one is dropped."""

    kind: str
    pattern: str
    keep: Callable[[Column], Column] | None = None


def no_spans(kind: str = SPANS) -> Column:
    return F.expr(f"cast(array() as {kind})")


def with_matches(df: DataFrame, rules: Sequence[Rule], name: str = "matches") -> DataFrame:
    """``df`` (text) with the places of all rules' matches: (start, kind, end, match, before), by start and kind.

    ``kind`` is the rule's number, ``before`` the end of the text between the last match and this. Matches of one rule do not overlap; those of several may.
    A missing text has none. A column called ``name`` is replaced.
    """
    df = df.drop(name)
    columns = df.columns
    # Each pattern runs in a projection of its own, so that its matches are computed once.
    df = df.select("*", *(F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0)).alias(f"_found_{i}")
                          for i, r in enumerate(rules)))
    df = df.select(*columns, *(F.arrays_zip(F.col(f"_found_{i}").alias("match"), F.slice(
        F.split("text", r.pattern, -1), 1, F.size(f"_found_{i}")).alias("part")).alias(f"_parts_{i}") for i, r in enumerate(rules)))

    def placed(i: int, rule: Rule) -> Column:
        parts = F.col(f"_parts_{i}")

        def step(state: Column, x: Column) -> Column:
            start = state["at"] + F.length(x["part"])
            end = start + F.length(x["match"])
            span = F.struct(start.alias("start"), F.lit(i).alias("kind"), end.alias("end"), x["match"].alias("match"),
                            F.substring(x["part"], -BEFORE, BEFORE).alias("before"))
            kept = F.concat(state["spans"], F.array(span))
            if rule.keep:
                kept = F.when(rule.keep(x["match"]), kept).otherwise(state["spans"])
            return F.struct(end.alias("at"), kept.alias("spans"))

        def spans_from(at: Column, some: Column) -> Column:
            return F.aggregate(some, F.struct(at.alias("at"), no_spans(FOUND).alias("spans")), step, lambda state: state["spans"])

        # Adding a span copies the list so far. Blocks, whose places are summed first, keep lists short.
        def block(n: Column) -> Column:
            return F.slice(parts, n * BLOCK + 1, F.lit(BLOCK))

        def next_start(state: Column, n: Column) -> Column:
            size = F.aggregate(block(n), F.lit(0), lambda total, x: total + F.length(x["part"]) + F.length(x["match"]))
            return F.struct((state["at"] + size).alias("at"), F.concat(
                state["starts"], F.array(F.struct(n.alias("n"), state["at"].alias("at")))).alias("starts"))

        blocks = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / BLOCK).cast("int"))
        none = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<n:int,at:int>>)").alias("starts"))
        starts = F.aggregate(blocks, none, next_start, lambda state: state["starts"])
        many = F.flatten(F.transform(starts, lambda s: spans_from(s["at"], block(s["n"]))))
        return F.when(F.size(parts) > BLOCK, many).when(F.size(parts) > 0, spans_from(F.lit(0), parts)).otherwise(no_spans(FOUND))

    return df.select(*columns, F.array_sort(F.concat(*(placed(i, r) for i, r in enumerate(rules)))).alias(name))


def places(matches: str) -> Column:
    """The matches without their texts."""
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end")))


def joined(spans: Column, kinds: Sequence[str]) -> Column:
    """Spans as ``kind:start:end`` texts with commas between."""
    names = F.array(*map(F.lit, kinds))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))))


def count_of(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
