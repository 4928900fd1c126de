"""Ranked search against a plain calculation of every score."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest

from spanlake.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs: list[tuple], items: list[tuple], best: int = 10) -> list[tuple]:
    found = [(i, collections.Counter(terms(t))) for i, t in docs]
    found = [(i, c) for i, c in found if c]
    total, holding = sum(c.total() for _, c in found), collections.Counter(t for _, c in found for t in c)
    rows = []
    for item, text in items:
        weights = [(t, math.floor(1000 * math.log((2 * len(found) + 2) / (2 * holding[t] + 1)))) for t in terms(text)]
        scores = []
        for i, c in found:
            length = 25 + 75 * c.total() * len(found) // total
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t, w in weights if c[t])
            scores += [(-score, i)] if score else []
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    pick = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)]
    found = [" ".join(pick.choices(vocabulary[k % 3 * 15:k % 3 * 15 + 30], k=pick.randint(1, 40))) for k in range(400)]
    found += [None, "", " .,- ", "École école ÉCOLE w1", "W1 w1.w1_W1", found[3], found[3], " ".join(vocabulary) * 3000]
    return list(enumerate(found))


ITEMS = [(1, "w1 w2 w2 w40"), (2, None), (3, ""), (4, "nothing here"), (5, "école"), (5, "w3 W3 w17 w31 w59"), (None, "w9")]


def frames(spark, docs, items=ITEMS):
    rows = spark.createDataFrame([(i, t, "kept out") for i, t in docs], "doc_id bigint, text string, score string").repartition(4)
    return rows, spark.createDataFrame(items, "item_id bigint, text string")


def key(row: tuple) -> tuple:
    return tuple(-1 if v is None else v for v in row)


def test_ranks_equal_all_scores(spark, docs):
    got = ranked_search.rank_documents(*frames(spark, docs)).collect()
    assert sorted(map(key, map(tuple, got))) == sorted(map(key, plain_ranking(docs, [(i if i else -1, t) for i, t in ITEMS])))


def test_items_in_several_blocks_get_the_same_ranks(spark, docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", 3)
    monkeypatch.setattr(ranked_search, "BATCH_CELLS", 500)
    got = ranked_search.rank_documents(*frames(spark, docs)).where("item_id = 1").collect()
    assert sorted(map(tuple, got)) == plain_ranking(docs, ITEMS[:1])


def test_empty_tables_rank_nothing(spark, docs):
    some, items = frames(spark, docs)
    assert ranked_search.rank_documents(some.limit(0), items).count() == 0
    assert ranked_search.rank_documents(some, items.limit(0)).count() == 0


def test_maxima_bound_every_row():
    rows = np.random.default_rng(2).uniform(size=(77, 9)).astype(np.float32)
    tree = ranked_search.Tree(rows, 4)
    assert sorted(tree.order) == list(range(77)) and len(tree.levels[-1]) == 1
    for level, maxima in enumerate(tree.levels):
        bounds = [*tree.runs(level), 77]
        assert len(maxima) == len(bounds) - 1
        for most, a, b in zip(maxima, bounds, bounds[1:], strict=False):
            assert (rows[tree.order[a:b]] <= most).all()
