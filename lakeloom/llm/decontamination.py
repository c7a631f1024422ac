"""Benchmark passages inside documents, found by Wu-Manber multi-pattern search.

The alphabet is words.  Patterns are windows of consecutive benchmark words; an
item with fewer words is one pattern.  For patterns of ``m`` words a table says,
for each block of two words, how far the end of a match can still be: the scan
jumps that far.  Where the distance is zero, the bucket of that block holds the
patterns that end with it, and their words are compared with the text's.

A benchmark is read in slices of bounded size.  One slice is one pass over the
documents, so neither the driver nor a task holds more than a slice.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.storage import stored
from lakeloom.llm.words import ALPHANUMERIC, U64, Words, mix, split_words

#: Words of benchmark text that one pass searches for.
SLICE_WORDS = 500_000
_TABLE_BITS = 20
_STATE = "struct<n_words:bigint, ranges:array<bigint>, items:array<string>>"


def _blocks(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of the block of ``size`` words that ends at each word (its first entries may be partial)."""
    if size == 1 or len(hashes) < 2:
        return hashes
    blocks = hashes.copy()
    blocks[1:] = mix(hashes[:-1], 3) ^ hashes[1:]
    return blocks


def _window(words: Words, end: int, length: int) -> bytes:
    first = end - length + 1
    return b" ".join(words.data[a:b].tobytes() for a, b in zip(words.starts[first : end + 1], words.ends[first : end + 1], strict=True))


class Patterns:
    """All patterns of one length: the shift table and the buckets by last block."""

    def __init__(self, length: int) -> None:
        self.length, self.block = length, min(2, length)
        self.shifts = np.full(1 << _TABLE_BITS, length - self.block + 1, np.uint8)
        self.buckets: dict[int, dict[bytes, set[str | None]]] = defaultdict(dict)

    def add(self, words: Words, first: int, item: str | None) -> None:
        """Adds the pattern whose first word is ``first``."""
        last = first + self.length - 1
        blocks = _blocks(words.hashes[first : last + 1], self.block)[self.block - 1 :]
        np.minimum.at(self.shifts, blocks & U64((1 << _TABLE_BITS) - 1), np.arange(len(blocks) - 1, -1, -1, dtype=np.uint8))
        self.buckets[int(blocks[-1])].setdefault(_window(words, last, self.length), set()).add(item)

    def search(self, words: Words) -> Iterator[tuple[int, int, set[str | None]]]:
        """(text, last word, items) for every occurrence in a run of texts."""
        blocks = _blocks(words.hashes, self.block)
        shifts = self.shifts[blocks & U64((1 << _TABLE_BITS) - 1)].tobytes()
        first = words.first.tolist()
        for text in range(len(first) - 1):
            i, stop = first[text] + self.length - 1, first[text + 1]
            while i < stop:
                if shift := shifts[i]:
                    i += shift
                    continue
                if (bucket := self.buckets.get(int(blocks[i]))) and (items := bucket.get(_window(words, i, self.length))):
                    yield text, i, items
                i += 1


def compile_patterns(items: list[tuple[str | None, str | None]], window: int) -> list[Patterns]:
    """Pattern tables, one for each length, for (item id, text) pairs."""
    tables: dict[int, Patterns] = {}
    at = 0
    for words in split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC):
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            length = min(window, b - a)
            if length:
                table = tables.setdefault(length, Patterns(length))
                for first in range(a, b - length + 1):
                    table.add(words, first, items[at][0])
            at += 1
    return list(tables.values())


def _slices(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[str | None, str | None]]]:
    part, size = [], 0
    for item, text in benchmark.select(F.col(id_column).cast("string"), F.col(text_column)).toLocalIterator():
        part.append((item, text))
        size += len((text or "").split())
        if size >= SLICE_WORDS:
            yield part
            part, size = [], 0
    yield part


def _searcher(tables):
    @F.arrow_udf(_STATE)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, before in batches:
            earlier = before.to_pylist() if before.null_count < len(before) else None
            counts, ranges, items, at = [], [], [], 0
            for words in split_words(texts, ALPHANUMERIC):
                hit, found = np.zeros(len(words.hashes) + 1, np.int8), defaultdict(set)
                for table in tables.value:
                    for text, last, ids in table.search(words):
                        hit[last - table.length + 1 : last + 1] = 1
                        found[text] |= ids
                for text, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
                    if earlier and earlier[at]:
                        found[text].update(earlier[at]["items"])
                        for x, y in zip(earlier[at]["ranges"][::2], earlier[at]["ranges"][1::2], strict=True):
                            hit[a + x : a + y] = 1
                    counts.append(b - a)
                    edges = np.flatnonzero(np.diff(hit[a:b], prepend=0, append=0)) if text in found or earlier else np.zeros(0, int)
                    ranges.append(edges.tolist())
                    items.append(sorted(x for x in found[text] if x is not None) if text in found else [])
                    at += 1
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(ranges, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
                ["n_words", "ranges", "items"],
            )

    return search


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, *, text_column: str = "text", item_column: str = "item_id", item_text: str = "text", window: int = 10, into: str = "leaks"
) -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_words``, ``ranges`` and ``items``.

    Words are runs of ASCII letters (in either case), digits and non-ASCII
    characters.  ``ranges`` lists the first and one past the last word of each
    stretch covered by benchmark windows; ``items`` lists the ids found, sorted as
    strings.  Null texts have no words.  Items without words match nothing;
    repeated items count once; an item without an id marks words but is not listed.
    An existing column ``into`` is replaced.
    """
    spark = docs.sparkSession
    found = docs.withColumn(into, F.lit(None).cast(_STATE))
    for n, part in enumerate(_slices(benchmark, item_column, item_text)):
        if n:
            found = stored(found, "leaks")
        tables = spark.sparkContext.broadcast(compile_patterns(part, window))
        found = found.withColumn(into, _searcher(tables)(F.col(text_column), F.col(into)))
    return found


def words_hit(leaks: str = "leaks"):
    """How many words of a document its leaks cover."""
    edges = F.col(leaks)["ranges"]
    signed = F.transform(edges, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x))
    return F.aggregate(signed, F.lit(0).cast("bigint"), lambda total, x: total + x)


def longest_stretch(leaks: str = "leaks"):
    """The most consecutive words of a document that its leaks cover; null without leaks."""
    edges = F.col(leaks)["ranges"]
    return F.array_max(F.transform(edges, lambda x, i: F.when(i % 2 == 1, x - F.get(edges, i - 1))))
