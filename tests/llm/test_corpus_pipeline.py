"""The whole preparation on a small made-up corpus with odd rows and clashing column names."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = [a + b for a in "ba ne ti ro su lo mi ka".split() for b in "ra den tor vil sam pe".split()]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def write(spark, folder: str, docs, labels, benchmark) -> None:
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_keep_clean_documents_and_their_columns(spark, scratch):
    item, key = prose(1, 30), "AKIA" + "B" * 16  # made up for the test
    texts = [*(prose(10 + i, 60) for i in range(8)), prose(10, 60) + " end", f"{prose(30, 40)} {item}", f"{prose(31, 40)} {key}", "", None]
    rows = [(i, t, f"own {i}", i, [i], True) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, features string, n_words int, spans array<int>, kept boolean")
    write(spark, scratch, docs, [], [(1, item)])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
    got = {r.doc_id: r for r in docs.collect()}
    assert sorted(got) == [0, 1, 2, 3, 4, 5, 6, 7, 10]
    assert all(tuple(r)[2:] == (f"own {i}", i, [i], True) for i, r in got.items())
    assert got[10].text == f"{prose(31, 40)} [SECRET]" and got[1].text == texts[1]
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(got)


def test_empty_tables(spark, scratch):
    write(spark, scratch, spark.createDataFrame([], "doc_id bigint, text string, n_chars bigint"), [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
