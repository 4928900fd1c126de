"""Byte-level BPE ids from a ``tokenizers`` JSON definition, encoded by the faster ``tiktoken``.

Both libraries give the same ids when merges are ranked in the order of their ids, which
``ByteLevelEncoder`` checks once for each definition; otherwise ``tokenizers`` encodes.
"""

from __future__ import annotations

import json
import os

import tiktoken
from tokenizers import Tokenizer

# The split of byte-level BPE: contractions, then letter, digit, symbol and white-space runs.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def definition(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's JSON file, read once on the driver and sent with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in of every byte: itself where printable, else the next from U+0100."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteLevelEncoder:
    """Encodes texts to ids; special strings inside a text become their special ids."""

    def __init__(self, text: str) -> None:
        parts = json.loads(text)
        vocabulary, merges = parts["model"]["vocab"], parts["model"]["merges"]
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        joined = ["".join(m.split(" ") if isinstance(m, str) else m) for m in merges]
        in_order = [vocabulary[m] for m in joined] == list(range(256, 256 + len(joined)))
        plain = (parts["normalizer"] is None and parts["pre_tokenizer"]["type"] == "ByteLevel"
                 and not parts["pre_tokenizer"]["add_prefix_space"])
        self.text, self.slow, self.fast = text, None, None
        if in_order and plain:
            letters = byte_alphabet()
            ranks = {bytes(letters[c] for c in t): i for t, i in vocabulary.items() if t not in special}
            self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> list[int]:
        if self.fast is not None:
            try:
                return self.fast.encode(text, allowed_special="all", disallowed_special=())
            except ValueError:
                pass  # its pattern engine gives up on very long runs of white space
        self.slow = self.slow or Tokenizer.from_str(self.text)
        return self.slow.encode(text, add_special_tokens=False).ids
