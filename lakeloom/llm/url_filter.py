"""URL allow and block lists answered by cascades of Bloom filters.

The keys of a URL are its host's suffixes joined with beginnings of its path, as
far as the rules have that form.  A first filter holds the listed keys.  The keys
of the corpus that it wrongly accepts go into a second filter, the listed keys
that this one accepts go into a third, and so on until nothing is wrong: for every
key of the corpus the depth at which it is first rejected tells exactly whether it
is listed.  Checking a URL then needs no join and no list of rules.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.storage import stored
from lakeloom.llm.words import U64, mix

#: The least number of hash functions of a filter; there are two bits for each of them and key.
KEY_HASHES = 4
#: Keys that one filter takes; longer lists are answered in several passes.
FILTER_KEYS = 4_000_000


def with_host_and_path(pages: DataFrame, url_column: str = "url") -> DataFrame:
    """Adds ``host``, lower-cased in A-Z, and ``path``, which starts with its slash; both are empty without ``://``."""
    form = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_column), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumns({"host": F.translate(F.regexp_extract(url, form, 1), upper, upper.lower()), "path": F.regexp_extract(url, form, 2)})


def _positions(one: np.ndarray, two: np.ndarray, level: int, bits: int, hashes: int) -> np.ndarray:
    """The bits of each key in the filter of a level (keys x hashes)."""
    step = mix(two.view(U64), 2 * level + 1) | U64(1)
    return (mix(one.view(U64), 2 * level)[:, None] + step[:, None] * np.arange(hashes, dtype=U64)) % U64(bits)


class Cascade:
    """Filters that alternately hold listed keys and false positives."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, int]] = []  # bits and number of hash functions

    def accepts(self, one: np.ndarray, two: np.ndarray, level: int) -> np.ndarray:
        """Whether the filter of a level holds each key, given by two hashes."""
        words, hashes = self.levels[level]
        at = _positions(one, two, level, 64 * len(words), hashes)
        return np.all((words[at >> U64(6)] >> (at & U64(63))) & U64(1), axis=1)

    def lists(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether each key is listed; exact for the keys of the corpus."""
        depth = np.zeros(len(one), int)
        rest = np.arange(len(one))
        for level in range(len(self.levels)):
            rest = rest[self.accepts(one[rest], two[rest], level)]
            depth[rest] += 1
        return depth % 2 == 1


def _add_level(cascade: Cascade, keys: DataFrame, count: int, others: int) -> None:
    """Adds a filter of ``count`` keys that wrongly accepts about as many of ``others`` keys, so the next filter is no larger."""
    hashes = max(KEY_HASHES, math.ceil(math.log(max(others, 1) / count) / 0.93))  # each lets 39 percent pass at two bits a hash
    level, bits = len(cascade.levels), 64 * max(1, -(-count * 2 * hashes // 64))

    @F.arrow_udf("array<bigint>")
    def positions(one: pa.Array, two: pa.Array) -> pa.Array:
        at = _positions(one.to_numpy(zero_copy_only=False), two.to_numpy(zero_copy_only=False), level, bits, hashes).view(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(0, at.size + 1, hashes, dtype=np.int32)), pa.array(at.ravel()))

    at = keys.select(F.explode(positions("one", "two")).alias("at"))
    bit = F.expr("shiftleft(1L, cast(at % 64 as int))")
    words = np.zeros(bits // 64, np.int64)
    for word, value in at.groupBy(F.expr("at div 64")).agg(F.bit_or(bit)).collect():
        words[word] = value
    cascade.levels.append((words.view(U64), hashes))


def _accepted(cascade: Cascade, level: int):
    @F.arrow_udf("boolean")
    def accepted(one: pa.Array, two: pa.Array) -> pa.Array:
        return pa.array(cascade.accepts(one.to_numpy(zero_copy_only=False), two.to_numpy(zero_copy_only=False), level))

    return accepted


def build_cascade(listed: DataFrame, corpus: DataFrame) -> Cascade:
    """A cascade that tells ``listed`` keys from all others of ``corpus``; both hold distinct hashes (one, two)."""
    cascade, key = Cascade(), ["one", "two"]
    inside = stored(corpus.join(listed, key, "left_semi"), "listed")
    outside = corpus.join(listed, key, "left_anti")
    others = outside.count()
    while count := inside.count():
        _add_level(cascade, inside, count, others)
        accepted = _accepted(cascade, len(cascade.levels) - 1)
        inside, outside, others = stored(outside.where(accepted("one", "two")), "accepted"), inside, count
    return cascade


def _keys(shapes: list[tuple[int, int]]) -> Column:
    """The keys of a URL in the given forms (host labels, path length), longest first."""
    def key(labels: int, length: int) -> Column:
        fits = (F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= length)
        text = F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length))
        return F.when(fits, F.struct((-F.length(text)).alias("order"), text.alias("key")))

    found = F.array_compact(F.array(*[key(*shape) for shape in shapes]))
    return F.transform(F.sort_array(found), lambda x: x["key"])


def _first_listed(cascades):
    """The place of a URL's first listed key (-1: none) and its verdict, from two hashes of each key."""

    @F.arrow_udf("struct<place:int, verdict:string>")
    def first_listed(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ones, twos in batches:
            one, two = (x.flatten().to_numpy(zero_copy_only=False) for x in (ones, twos))
            owner = np.repeat(np.arange(len(ones)), np.diff(ones.offsets.to_numpy()))
            place = np.arange(len(owner)) - (ones.offsets.to_numpy()[:-1] - ones.offsets.to_numpy()[0])[owner]
            block, allow = (cascade.lists(one, two) for cascade in cascades.value)
            hits = np.flatnonzero(block | allow)
            urls, first = np.unique(owner[hits], return_index=True)
            places, verdicts = np.full(len(ones), -1, np.int32), np.full(len(ones), None, object)
            places[urls] = place[hits[first]]
            verdicts[urls] = np.where(block[hits[first]], "block", "allow")
            yield pa.StructArray.from_arrays([pa.array(places), pa.array(verdicts, pa.string())], ["place", "verdict"])

    return first_listed


def judge_urls(pages: DataFrame, rules: DataFrame, *, url_column: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` (with its leading slash) and ``verdict``, allow
    or block.  A rule fits its host and all subdomains if the URL's path starts with
    the rule's; the longest wins, and a rule listed both ways blocks.  URLs that no
    rule fits have a null ``rule`` and the verdict ``otherwise``.  Null URLs and
    URLs without ``://`` have an empty host and path.  Rules with a null part are
    ignored; columns of ``pages`` named like a result are replaced.
    """
    spark = pages.sparkSession
    rules = rules.where("host <> '' and path is not null and verdict in ('allow', 'block')")
    keyed = rules.select(F.xxhash64(F.concat("host", "path")).alias("one"), F.xxhash64(F.concat("host", "path"), F.lit(1)).alias("two"), "verdict")
    keyed = stored(keyed.distinct(), "rules")
    shapes = [tuple(r) for r in rules.select(F.size(F.split("host", r"\.")), F.length("path")).distinct().collect()]
    judged = with_host_and_path(pages, url_column).withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    if not shapes:
        return judged

    keys = _keys(shapes)
    corpus = with_host_and_path(pages.select(F.col(url_column).alias("url"))).select(F.explode(keys).alias("key"))
    corpus = stored(corpus.select(F.xxhash64("key").alias("one"), F.xxhash64("key", F.lit(1)).alias("two")).distinct(), "keys")
    parts = -(-keyed.count() // FILTER_KEYS)
    for part in range(parts):
        mine = keyed.where(F.pmod("one", F.lit(parts)) == part)
        lists = [build_cascade(mine.where(F.col("verdict") == verdict).select("one", "two"), corpus) for verdict in ("block", "allow")]
        cascades = spark.sparkContext.broadcast(lists)
        judged = judged.withColumn("_keys", keys)
        found = _first_listed(cascades)(F.transform("_keys", lambda x: F.xxhash64(x)), F.transform("_keys", lambda x: F.xxhash64(x, F.lit(1))))
        judged = judged.withColumn("_found", found)
        rule = F.when(F.col("_found.place") >= 0, F.get("_keys", F.col("_found.place")))
        better = rule.isNotNull() & (F.col("rule").isNull() | (F.length(rule) > F.length("rule")))
        judged = judged.withColumns({"rule": F.when(better, rule).otherwise(F.col("rule")), "verdict": F.when(better, F.col("_found.verdict")).otherwise(F.col("verdict"))})
        judged = judged.drop("_keys", "_found")
        judged = stored(judged, "judged") if part + 1 < parts else judged
    return judged
