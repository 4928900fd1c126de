"""Token alignment against a plain walk along both tokenisations."""

from __future__ import annotations

import collections
import hashlib

from tokenizers import Tokenizer

from spanlake.llm import tokenizer_alignment as alignment
from spanlake.llm.byte_pairs import byte_alphabet, definition

TEXTS = [None, "", " ", "a", "Hello, world! Hello", "Hello, world! Hello", "naïve café 日本語 👍🏽", "<s> <|endoftext|> </s>", "tab\tand\r\nlines\n\n",
         "0123456789abcdef " * 5, "x" * 3000, " " * 70 + "end", "unbelievable internationalisation", "The world is not the world.", "▁ odd", "ﬁ ½"]


def plain_alignment(rows: list[tuple]) -> dict:
    first = Tokenizer.from_str(definition("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = alignment.Pieces(alignment.model("piece_bpe_32k.model")).model
    letters, aligned, documents = byte_alphabet(), {}, collections.Counter()
    for key, text in rows:
        aligned[key] = (0, 0, [], [])
        if not text:
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        spelled_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        spelled_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
            continue
        groups, mine, theirs, ahead, left = [], [], [], 0, list(zip(b, spelled_b, strict=True))
        for token, letters_a in zip(a, spelled_a, strict=True):
            mine.append(token)
            ahead += len(letters_a)
            while ahead > 0 and left and len(left[0][1]) <= ahead:
                theirs.append(left[0][0])
                ahead -= len(left.pop(0)[1])
            if ahead > 0:  # the next token of the other side reaches beyond this one
                left[0] = (left[0][0], left[0][1][ahead:])
                ahead, open_ = 0, True
            else:
                open_ = False
            if not open_:
                groups.append((mine, theirs))
                mine, theirs = [], []
        links = [(x, y) for g, h in groups for x in g for y in h]
        aligned[key] = (len(a), len(b), groups, links)
        documents.update(set(links))
    best = collections.defaultdict(int)
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    text_of = lambda groups: ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
    return {key: (na, nb, len(groups), len(links), sum(documents[p] == best[p[0]] for p in links), sum(documents[p] for p in links),
                  hashlib.sha256(text_of(groups).encode()).hexdigest() if na else "")
            for key, (na, nb, groups, links) in aligned.items()}


def test_alignment_equals_a_plain_walk(spark):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in rows], "doc_id bigint, text string, n_a string").repartition(3)
    got = alignment.align_documents(docs, definition("byte_bpe_50k.json"), alignment.model("piece_bpe_32k.model"))
    expected = plain_alignment(rows)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected
    assert sum(e[0] > 0 for e in expected.values()) > 10
    assert alignment.align_documents(docs.limit(0), definition("byte_bpe_50k.json"), alignment.model("piece_bpe_32k.model")).count() == 0


def test_merged_runs_add_up():
    runs = [{1 << 20 | 5: 2, 1 << 20 | 6: 1, 3 << 20: 4}, {1 << 20 | 6: 7}, {1 << 20 | 5: 1, 3 << 20: 1}]
    packed = [(10 + i, alignment.unpacked(alignment.packed(pair=alignment.np.array([*r]), docs=alignment.np.array([*r.values()]))))
              for i, r in enumerate(runs)]
    counts, most = alignment.merged_runs(packed)
    assert {k: v.tolist() for k, v in counts.items()} == {10: [3, 8, 5], 11: [8], 12: [3, 5]}
    assert most == {1: 8, 3: 5}
