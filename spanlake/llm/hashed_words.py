"""Words of many texts as flat numpy arrays of 64-bit hashes.

A word is a run of characters other than ASCII white space. Arrays hold all words of a batch one
after the other, so that windows, sets and minima are vectorised over the whole batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def split(texts: list[str], *, lower: bool = False) -> list[list[bytes]]:
    """The words of each text; ``lower`` turns A-Z into a-z."""
    return [(t.encode().lower() if lower else t.encode()).split() for t in texts]


def coded(words: list[list[bytes]]) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """(code of every word, the distinct words by code, where each text begins and the last ends)."""
    ends = np.cumsum([0, *map(len, words)])
    found = pa.array([w for text in words for w in text], pa.binary()).dictionary_encode()
    return found.indices.to_numpy().astype(np.int64), found.dictionary.to_pylist(), ends


def hashed(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, where each text begins and the last ends)."""
    codes, distinct, ends = coded(words)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))[codes], ends


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` consecutive entries, across the borders of texts too."""
    total = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for i in range(size if len(total) else 0):
        total = total * ODD + hashes[i:i + len(total)]
    return mix(total)
