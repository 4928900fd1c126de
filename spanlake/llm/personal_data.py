"""Finds personal data in texts: well-formed items by rule, look-alikes by boosted trees.

Generators propose spans generously, and they may overlap. E-mail and IP addresses, payment cards
and international phone numbers are certain once they pass their format and checksum. Other
grouped numbers are candidates: trees learn from their format and context which of them look like
the certain items, and a threshold calibrated on the same counts selects them.

The trees learn from counts over the whole corpus, one row for each combination of features, so
what reaches the driver has a fixed bound. Scoring is a column expression; only Spark's own
functions touch the data.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.llm.boosting import Trees, fit
from spanlake.llm.spans import Rule, count_of, joined, places, with_matches
from spanlake.llm.tables import source, written

LOCAL = r"[A-Za-z0-9._%+-]"
PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# A word for a phone number, with nothing but a country code after it.
CONTEXT = r"(?i)(?:tel|phone|call|mobile|fax|contact)[^A-Za-z0-9]*(?:\+[0-9]{1,3}[^A-Za-z0-9]*)?$"
# A candidate is chosen if this share of equally scored or better ones is certain. The rest are those
# sought and chance look-alikes, so a higher share would find numbers only where they are rare.
PRECISION = 0.7


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts doubled."""
    doubled = F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))
    ordered = F.split(F.reverse(number), "")
    values = F.transform(ordered, lambda d, i: F.when(i % 2 == 1, F.element_at(doubled, d.cast("int") + 1)).otherwise(d.cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, d: total + d) % 10 == 0


# Matches start where the plain pattern would start, so lookbehinds only spare hopeless attempts.
RULES = [
    Rule("email", rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda m: m.rlike(rf"^{PART}(?:\.{PART}){{3}}$")),
    Rule("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])", lambda m: luhn(digits(m))),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(digits(m)).between(10, 15)),
    Rule("number", r"(?<![0-9A-Za-z.-])\(?[0-9]{2,5}\)?(?:[\x20.-][0-9]{2,5}){2,4}(?![0-9A-Za-z])",
         lambda m: F.length(digits(m)).between(9, 15)),
]
KINDS = [r.kind for r in RULES]
BASE = KINDS.index("number")


def features(match: Column) -> dict[str, Column]:
    """Format and context of a candidate, as small whole numbers."""
    text = match["match"]
    return {
        "digits": F.length(digits(text)),
        "groups": F.size(F.split(text, "[^0-9]+")),
        "brackets": text.contains(")").cast("int"),
        "dots": text.contains(".").cast("int"),
        "context": match["before"].rlike(CONTEXT).cast("int"),
    }


def certain(match: Column, matches: Column) -> Column:
    """Whether a certain item overlaps the candidate."""
    return F.exists(matches, lambda m: (m["kind"] < BASE) & (m["start"] < match["end"]) & (match["start"] < m["end"]))


def log_odds(trees: Trees, values: list[Column]) -> Column:
    """The score of ``trees`` as an expression over the features."""
    def walk(tree: int, node: int) -> Column:
        inner = trees.feature.shape[1]
        if node >= inner:
            return F.lit(float(trees.leaf[tree, node - inner]))
        if np.isinf(trees.threshold[tree, node]):
            return walk(tree, 2 * node + 1)
        left = values[trees.feature[tree, node]] <= float(trees.threshold[tree, node])
        return F.when(left, walk(tree, 2 * node + 1)).otherwise(walk(tree, 2 * node + 2))

    return reduce(lambda a, b: a + b, (walk(t, 0) for t in range(len(trees.leaf))), F.lit(trees.base))


def learn(found: DataFrame) -> tuple[Trees, float]:
    """Trees and threshold (log-odds) from all candidates of ``found`` (matches)."""
    candidates = found.select("matches", F.explode(F.filter("matches", lambda m: m["kind"] == BASE)).alias("one"))
    grid = candidates.select(*(c.alias(n) for n, c in features(F.col("one")).items()),
                             certain(F.col("one"), F.col("matches")).cast("int").alias("sure"))
    names = grid.columns[:-1]
    rows = np.array(grid.groupBy(*names).agg(F.count("sure"), F.sum("sure")).collect(), float).reshape(-1, len(names) + 2)
    values, times, sure = rows[:, :-2], rows[:, -2], rows[:, -1]
    both = np.vstack([values, values])
    trees = fit(both, np.repeat([1.0, 0.0], len(values)), weights=np.concatenate([sure, times - sure]), trees=12, depth=2)
    score = trees.log_odds(values)
    order = np.argsort(-score)
    enough = np.cumsum(sure[order]) >= PRECISION * np.cumsum(times[order])
    last = np.flatnonzero(enough & (np.cumsum(sure[order]) > 0))
    return trees, float(score[order][last[-1]]) - 1e-9 if len(last) else np.inf


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id and spans (start, kind, end), by start and kind.

    A missing or empty text has no spans; repeated rows keep a row each; other columns are ignored.
    Candidates that overlap a certain item add nothing and are left out.
    """
    found = written(with_matches(docs.select("doc_id", "text"), RULES).select("doc_id", "matches"), "personal-data")
    trees, threshold = learn(found)

    def selected(m: Column) -> Column:
        chosen = log_odds(trees, list(features(m).values())) >= threshold
        return (m["kind"] < BASE) | (chosen & ~certain(m, F.col("matches")))

    return found.withColumn("matches", F.filter("matches", selected)).select("doc_id", places("matches").alias("spans"))


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many certain items of each kind it holds, and all places."""
    found = find_personal_data(source(spark, folder, "documents"))
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"] < BASE)
    return found.select("doc_id", *(count_of(spans, i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:BASE])),
                        F.sha2(joined(base, KINDS), 256).alias("base_sha256"), joined(spans, KINDS).alias("spans"))
