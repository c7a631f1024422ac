"""The text blocks of an HTML page and what surrounds them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa

from lakeloom.llm.words import ALPHANUMERIC, U64, split_words

#: Elements that stay inside a block of text, formulas and the text in place of an object among them.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark object q s samp small span strike strong sub sup time tt u var wbr "
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup "
    "mtable mtd mtext mtr munder munderover semantics".split()
)
#: Elements without text of their own, and those that have no end tag.
SILENT = frozenset("script style template noscript title head select textarea button iframe svg annotation".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an element of the same kind ends.
_SIBLINGS = frozenset("p li dt dd tr td th option".split())

PATH_BUCKETS, WORD_BUCKETS = 96, 32
INPUTS = PATH_BUCKETS + WORD_BUCKETS + 3


@dataclass
class Block:
    path: tuple[str, ...]  # tags and their class and id words, from the outside in
    text: str
    linked: int  # characters inside links


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.parts: list[str] = []
        self.silent = False
        self.links = self.linked = 0

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.blocks.append(Block(tuple(word for _, words in self.open for word in words), text, self.linked))
            self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        self.end_block()
        self.links = 0
        if tag in VOID:
            return
        if tag == "body":  # ends a head that was left open
            self.silent, self.open = False, []
        if "p" in (names := [name for name, _ in self.open]) and tag not in SILENT:
            self._close("p")
        if tag in _SIBLINGS and tag in names[-2:]:
            self._close(tag)
        words = [f"{name}={word}" for name, value in attrs if name in ("class", "id", "role") for word in (value or "").lower().replace("-", " ").replace("_", " ").split()]
        self.open.append((tag, (tag, *words)))
        self.silent |= tag in SILENT and tag != "head"

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.end_block()
        self._close(tag)

    def _close(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                self.silent = any(name in SILENT and name != "head" for name, _ in self.open)
                return

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def read_blocks(html: str) -> list[Block]:
    """The blocks of text of a page in page order, white space collapsed and references decoded."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


@lru_cache(maxsize=50_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(PATH_BUCKETS, np.float32)
    for word in path:
        vector[crc32(word.encode()) % PATH_BUCKETS] = 1
    return vector


def block_inputs(blocks: list[Block]) -> np.ndarray:
    """A row of inputs for each block: its hashed path, its hashed words, its length and its share of links."""
    rows = np.zeros((len(blocks), INPUTS), np.float32)
    at = 0
    for words in split_words(pa.array([block.text for block in blocks], pa.string()), ALPHANUMERIC):
        n = len(words.first) - 1
        count = np.diff(words.first)
        owner = np.repeat(np.arange(n), count)
        hashed = np.bincount(owner * WORD_BUCKETS + (words.hashes % U64(WORD_BUCKETS)).astype(np.int64), minlength=n * WORD_BUCKETS)
        rows[at : at + n, PATH_BUCKETS:-3] = np.sqrt(hashed.reshape(n, -1) / np.maximum(count, 1)[:, None])
        rows[at : at + n, -3] = np.log1p(count) / 5
        at += n
    for row, block in zip(rows, blocks, strict=True):
        row[:PATH_BUCKETS] = _path_vector(block.path)
        row[-2] = block.linked / len(block.text)
        row[-1] = 1
    return rows
