"""Vectorised word splitting and hashing of Arrow text columns.

Texts are split on their UTF-8 bytes, so a word class is a table of 256 flags.
ASCII letters count as lower case.  Every word gets a 64-bit hash computed with
prefix sums, which keeps the work inside numpy whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Everything but the ASCII white space \x20 and \x09-\x0D.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: ASCII digits and letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_powers = {"up": np.ones(1, U64), "down": np.ones(1, U64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, factor, U64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=U64)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scrambles 64-bit values; a different ``salt`` gives an independent hash."""
    x = x + U64((salt * _BASE + 0x632BE59BD9B4E019) & _MASK)
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@dataclass
class Words:
    """The words of a run of texts: text ``i`` owns words ``first[i]:first[i + 1]``."""

    data: np.ndarray  # lower-cased bytes of the texts, end to end
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offset of each text (null: empty)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def runs(offsets: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about ``size`` bytes; a longer text is a range of its own."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1
        j = min(max(j, i + 1), n)
        yield i, j
        i = j


def split_words(texts: pa.Array, kind: np.ndarray) -> Iterator[Words]:
    """The words of ``texts`` made of the bytes that ``kind`` flags, a run of texts at a time."""
    data, offsets = text_bytes(texts)
    for i, j in runs(offsets):
        part, at = _LOWER[data[offsets[i] : offsets[j]]], offsets[i : j + 1] - offsets[i]
        inside = kind[part]
        n = len(part)
        fresh, last = inside.copy(), inside.copy()
        if n:
            fresh[1:] &= ~inside[:-1]
            last[:-1] &= ~inside[1:]
            edges = at[(at > 0) & (at < n)]  # a word never spans two texts
            fresh[edges] = inside[edges]
            last[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(fresh), np.flatnonzero(last) + 1
        up, down = _power_tables(n + 1)
        sums = np.zeros(n + 1, U64)
        np.cumsum(_CODES[part] * up[:n], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        yield Words(part, starts, ends, hashes, np.searchsorted(starts, at))
