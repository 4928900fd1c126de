"""Language profiles: held-out accuracy on made-up languages, and odd texts."""

from __future__ import annotations

import random

import numpy as np

from spanlake.llm import language_profiles
from spanlake.llm.language_profiles import Profiler

SYLLABLES = {"aa": "ka ri to nu sel", "bb": "ska wie ten och ab", "cc": "ção li que nhe ra"}


def prose(lang: str, seed: int, n: int = 30) -> str:
    pick = random.Random(f"{lang}{seed}")
    return " ".join("".join(pick.choices(SYLLABLES[lang].split(), k=pick.randint(1, 3))) for _ in range(n))


def test_held_out_texts_get_their_language(spark):
    profiler = Profiler()
    train = spark.createDataFrame([(prose(lang, i), lang) for lang in SYLLABLES for i in range(20)] + [(None, "aa"), ("kari", None), ("", "bb")],
                                  "text string, lang string")
    prototypes = language_profiles.learn(train, profiler)
    assert list(prototypes) == list(SYLLABLES)
    rows = [(f"{lang}", prose(lang, 100 + i).upper()) for lang in SYLLABLES for i in range(20)]
    rows += [("und", None), ("und", ""), ("und", " 12 ?! \n"), ("aa", prose("aa", 7, 60_000)), ("aa", prose("aa", 3)), ("aa", prose("aa", 3))]
    table = spark.createDataFrame([(w, t, "kept out", 7) for w, t in rows], "wanted string, text string, lang_pred string, extra int")
    got = language_profiles.tell_language(table, prototypes, profiler).collect()
    assert len(got) == len(rows) and all(r.lang_pred == r.wanted and 0 <= r.score <= 1 and r.extra == 7 for r in got)
    assert {r.score for r in got if r.wanted == "und"} == {0.0}
    assert language_profiles.tell_language(table.limit(0), prototypes, profiler).count() == 0


def test_nothing_learned_tells_nothing(spark):
    none = spark.createDataFrame([], "text string, lang string")
    assert language_profiles.learn(none, Profiler()) == {}
    row = language_profiles.tell_language(spark.createDataFrame([("word",)], "text string"), {}, Profiler()).first()
    assert (row.lang_pred, row.score) == ("und", 0.0)


def test_profiles_add_up_n_gram_vectors(monkeypatch):
    monkeypatch.setattr(language_profiles, "GRAMS", 2)
    p = Profiler(dimensions=64)
    gap, a, b = (p.vector(c).astype(int) for c in (0, ord("a"), ord("b")))
    gram = lambda x, y, z: np.roll(x, 2) * np.roll(y, 1) * z
    sums, letters = p(["A, ab", "!"], np.array([0, 1]), 2)
    assert (sums[0] == gram(gap, a, gap) + gram(gap, a, b) + gram(a, b, gap)).all()
    assert not sums[1].any() and letters.tolist() == [3, 0]
