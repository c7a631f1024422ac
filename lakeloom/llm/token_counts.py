"""Exact token counts of a byte-level BPE tokenizer without encoding every word.

Text is first cut into pre-tokens.  Most vocabulary strings encode alone as one
token, which is proven once per tokenizer by encoding each of them.  Pre-tokens
among them count one; only the others are merged, and their counts are remembered.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: The byte-level split: English contractions, then letters, digits or other marks
#: with at most one space before them, then white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters whose letter, digit and space classes every Unicode version shares:
#: Latin to Cyrillic, punctuation, kana, the first ideographs and Hangul.  A text
#: with any other character is split by the tokenizer itself.
SETTLED = regex.compile(r"[\x00-ȳΑ-ΡΣ-ώЀ-ҁḀ-ẛ‐-‧‰-⁆€぀-ゖァ-ヺ一-龥가-힣]*")


def byte_alphabet() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else the next free one."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {byte: chr(byte if byte in printable else next(others)) for byte in range(256)}


ALPHABET = byte_alphabet()


class TokenCounter:
    """Counts tokens as ``tokenizer.encode(text, add_special_tokens=False)`` would."""

    def __init__(self, definition: str, remembered: int = 400_000) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.model, self.remembered = self.tokenizer.model, remembered
        byte = {ord(char): byte for byte, char in ALPHABET.items()}
        self.whole = {}
        for piece in self.tokenizer.get_vocab(with_added_tokens=False):
            if len(self.model.tokenize(piece)) == 1:
                self.whole[piece.translate(byte).encode("latin-1").decode(errors="replace")] = 1
        self.whole = {text: 1 for text in self.whole if "\ufffd" not in text}
        self.counts = dict(self.whole)
        specials = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.specials = regex.compile("|".join(map(regex.escape, specials))) if specials else None

    def _merged(self, piece: str) -> int:
        if len(self.counts) >= len(self.whole) + self.remembered:
            self.counts = dict(self.whole)
        n = self.counts[piece] = len(self.model.tokenize(piece.encode().decode("latin-1").translate(ALPHABET)))
        return n

    def count(self, text: str) -> int:
        """The number of tokens of ``text``; special strings inside it are one token each."""
        if not SETTLED.fullmatch(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        total, parts = 0, [text]
        if self.specials and self.specials.search(text):
            parts = self.specials.split(text)
            total = len(parts) - 1
        for part in parts:
            known = self.counts.get
            total += sum([known(piece) or self._merged(piece) for piece in SPLIT.findall(part)])
        return total


@lru_cache(maxsize=2)
def _shared_counter(definition: str) -> TokenCounter:
    """One counter for all tasks of a worker, so that merges are remembered between them."""
    return TokenCounter(definition)


def token_counter(spark: SparkSession, path: str | None = None):
    """A function from a text column to its token count (null: 0).

    ``path`` is a ``tokenizers`` file of a byte-level BPE; by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _shared_counter(definition.value)
        for texts in batches:
            yield pa.array(np.fromiter((counter.count(x.as_py() or "") for x in texts), np.int64, len(texts)))

    def counted(text: str | Column) -> Column:
        return count(text)

    return counted
