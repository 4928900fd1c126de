"""Finds benchmark items inside documents, allowing for small edits.

An item of ``m`` characters may differ by ``k`` edits, a share of its length. Cut into ``k + 1``
pieces, at least one piece must occur unchanged, so one automaton over all pieces finds every
place worth a look, and the edit distance of the whole item against that place (Myers'
bit-parallel method, one step for each character) confirms it. Short items, where an edit could turn
one word into another, must occur unchanged and as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.llm.tables import slices, source, texts

# Items sent to the tasks at once; more items are searched block after block.
BLOCK_CHARS = 4 << 20


@dataclass(frozen=True)
class Matching:
    """``edit_share``: edits allowed, as a share of an item's characters, in items of at least
    ``edit_chars``; shorter ones allow none."""

    edit_share: float = 0.08
    edit_chars: int = 32


def normal(text: str) -> str:
    """Lower case, with single spaces between words."""
    return " ".join(text.lower().split())


class Item:
    """One item's pieces and bit masks."""

    def __init__(self, key: int, text: str, matching: Matching) -> None:
        self.key, self.text, self.short = key, text, len(text) < matching.edit_chars
        self.edits = 0 if self.short else int(len(text) * matching.edit_share)
        self.masks: dict[str, int] = {}
        for i, char in enumerate(text):
            self.masks[char] = self.masks.get(char, 0) | 1 << i

    def pieces(self) -> Iterator[tuple[int, str]]:
        parts = self.edits + 1
        bounds = [len(self.text) * i // parts for i in range(parts + 1)]
        for start, end in zip(bounds, bounds[1:], strict=False):
            yield start, self.text[start:end]

    def within(self, text: str) -> bool:
        """Whether some part of ``text`` is at most ``edits`` edits away from the item."""
        size = len(self.text)
        full, top = (1 << size) - 1, 1 << size - 1
        plus, minus, distance = full, 0, size
        for char in text:
            equal = self.masks.get(char, 0)
            vertical = equal | minus
            horizontal = ((equal & plus) + plus ^ plus) | equal
            up, down = minus | ~(horizontal | plus) & full, plus & horizontal
            if up & top:
                distance += 1
            elif down & top:
                distance -= 1
                if distance <= self.edits:
                    return True
            up, down = up << 1 & full, down << 1 & full
            plus, minus = down | ~(vertical | up) & full, up & vertical
        return False


class Finder:
    """Searches texts for one block of items."""

    def __init__(self, items: list[tuple[int, str]], matching: Matching) -> None:
        self.automaton = ahocorasick.Automaton()
        places: dict[str, list[tuple[Item, int]]] = {}
        for key, text in items:
            item = Item(key, text, matching)
            for start, piece in item.pieces():
                places.setdefault(piece, []).append((item, start))
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def found(self, text: str) -> set[int]:
        """Keys of the items in ``text``."""
        text, found, seen = normal(text), set(), set()
        for end, (length, where) in self.automaton.iter(text):
            for item, start in where:
                if item.key in found:
                    continue
                if item.short:
                    start = end + 1 - length
                    if not (text[start - 1:start].isalnum() or text[end + 1:end + 2].isalnum()):
                        found.add(item.key)
                    continue
                # Nearby diagonals share one look: the window is wide enough for both.
                place = end + 1 - length - start
                step = item.edits + 1
                if (item.key, place // step) in seen:
                    continue
                seen.add((item.key, place // step))
                low = place // step * step - item.edits
                if item.within(text[max(0, low):max(0, low + len(item.text) + 3 * step)]):
                    found.add(item.key)
        return found


def blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The normalised items in blocks of bounded size."""
    block, size = [], 0
    for key, text in items.where("item_id is not null and text is not null").toLocalIterator():
        text = normal(text)
        if text:
            block.append((key, text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def match_items(docs: DataFrame, items: DataFrame, matching: Matching = Matching()) -> DataFrame:
    """``docs`` with ``item_ids``: the items (item_id, text) each document's text holds, in order.

    A missing or empty text holds none; a column named ``item_ids`` is replaced. Repeated rows
    are judged each alike.
    """
    docs = docs.drop("item_ids").withColumn("item_ids", F.expr("cast(array() as array<bigint>)"))

    def search(block: list[tuple[int, str]]):
        def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = Finder(block, matching)
            for batch in slices(batches):
                earlier = batch.column("item_ids").to_pylist()
                found = [sorted({*old, *finder.found(text)}) for old, text in zip(earlier, texts(batch), strict=True)]
                yield batch.set_column(batch.schema.get_field_index("item_ids"), "item_ids",
                                       pa.array(found, pa.list_(pa.int64())))
        return searched

    for block in blocks(items.select("item_id", "text")):
        docs = docs.mapInArrow(search(block), docs.schema)
    return docs


def documents_with_items(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the benchmark items it contains and whether there are any."""
    docs = source(spark, folder, "documents").select("doc_id", "text")
    found = match_items(docs, source(spark, folder, "benchmark"))
    return found.select("doc_id", (F.size("item_ids") > 0).alias("contaminated"), "item_ids")
