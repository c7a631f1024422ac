"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles.  Each register of its sketch is the
minimum of exponentially distributed hashes, truncated to an exponent of a base
near one; registers of a union are the maxima of its parts' registers, and equal
registers become likelier with the Jaccard similarity.

1.  Documents with equal sets form a class, and one document stands for it.
2.  Bands of registers are hashed; classes that share a band are candidates, and
    connected candidates form a neighbourhood.
3.  The joint likelihood of two sketches rules out most pairs of a neighbourhood,
    and the others are confirmed on their full shingle sets.
4.  Connected links give components; the smallest id of each is kept.

Classes and links stay in Spark tables throughout, and no task ever holds a whole
large neighbourhood.  Its members are first compared in pieces around the classes
that they share bands with, which connects most copies at a cost in proportion to
their number.  After that only bands that still hold separate components are
compared, and only across these, so chains of unlike texts cost what their bands hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.components import connected
from lakeloom.llm.storage import stored
from lakeloom.llm.words import NOT_SPACE, U64, mix, split_words
from lakeloom.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small, estimated_bytes

BANDS, ROWS = 48, 8
REGISTERS = BANDS * ROWS
_RATE, _LOG_BASE, _TOP = 20.0, np.log(1.1), 255
_A = np.random.default_rng(11).integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_B = np.random.default_rng(12).integers(0, 1 << 32, REGISTERS, dtype=np.uint32)
#: Members that are compared with each other in one piece.
BLOCK = 128


def shingle_sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than ``shingle`` make one."""
    for words in split_words(texts, NOT_SPACE):
        h, n = words.hashes, len(words.hashes)
        rolled = mix(h, 1)
        for k in range(1, shingle):
            rolled[: n - k] = mix(rolled[: n - k] ^ h[k:], k + 1) if n > k else rolled[: n - k]
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            if b - a >= shingle:
                yield np.unique(rolled[a : b - shingle + 1])
            elif b > a:
                whole = mix(h[a : a + 1], 101 + int(b - a))
                for k in range(a + 1, b):
                    whole = mix(whole ^ h[k], int(k - a))
                yield whole
            else:
                yield h[:0]


def registers(members: np.ndarray) -> np.ndarray:
    """The SetSketch registers of a non-empty set of 64-bit hashes, one byte each."""
    x = (members >> U64(32)).astype(np.uint32)[:, None]
    low = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(x), 1024):
        np.minimum(low, (x[i : i + 1024] * _A + _B).min(axis=0), out=low)
    smallest = -np.log1p(-(low + 0.5) / 2.0**32) / _RATE
    return np.clip(np.floor(1 - np.log(smallest) / _LOG_BASE), 0, _TOP).astype(np.uint8)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of registers."""
    parts = sketch.view(U64) if ROWS == 8 else sketch.reshape(BANDS, ROWS).astype(U64) @ mix(np.arange(ROWS, dtype=U64))
    return mix(mix(parts) + np.arange(BANDS, dtype=U64)).view(np.int64)


def _profile(shingle: int):
    kind = "struct<size:bigint, sum_a:bigint, sum_b:bigint, bands:array<bigint>>"

    @F.arrow_udf(kind)
    def profile(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            size, a, b = (np.zeros(len(texts), np.int64) for _ in range(3))
            bands = np.zeros((len(texts), BANDS), np.int64)
            for i, members in enumerate(shingle_sets(texts, shingle)):
                if size_i := len(members):
                    size[i], bands[i] = size_i, band_keys(registers(members))
                    a[i] = mix(members, 201).sum(dtype=U64).view(np.int64)
                    b[i] = mix(members, 202).sum(dtype=U64).view(np.int64)
            offsets = np.concatenate([[0], np.cumsum(np.where(size > 0, BANDS, 0))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands[size > 0].ravel()))
            yield pa.StructArray.from_arrays([pa.array(size), pa.array(a), pa.array(b), lists], ["size", "sum_a", "sum_b", "bands"])

    return profile


def _set_bytes(shingle: int):
    @F.arrow_udf("binary")
    def set_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([x.tobytes() for x in shingle_sets(texts, shingle)], pa.binary())

    return set_bytes


def likely_similarity(size_u: float, size_v: np.ndarray, more: np.ndarray, fewer: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of one sketch with others.

    ``more`` and ``fewer`` count the registers in which the first sketch is the
    larger and the smaller.  The sizes of both sets are known exactly.
    """
    base = np.exp(_LOG_BASE)
    log_share = lambda x: -np.log1p(-np.clip(x, 0, 1) * (base - 1) / base) / _LOG_BASE
    u, v = (size_u / (size_u + size_v))[:, None], (size_v / (size_u + size_v))[:, None]
    top = np.minimum(u / v, v / u)
    grid = top * np.linspace(0.3, 1, 71)
    up, down = log_share(u - v * grid), log_share(v - u * grid)
    floor = 1e-9
    fit = more[:, None] * np.log(up + floor) + fewer[:, None] * np.log(down + floor)
    fit += (REGISTERS - more - fewer)[:, None] * np.log(np.maximum(1 - up - down, floor))
    return grid[np.arange(len(grid)), fit.argmax(axis=1)]


def links_between(ids: np.ndarray, labels: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between ``left`` and ``right`` members that connect them as fully as all their links would.

    Members with equal ``labels`` are connected already.
    """
    sizes = np.array([len(s) for s in sets])
    sketches = np.stack([registers(s) for s in sets])
    group = np.unique(labels, return_inverse=True)[1]
    found: list[tuple[int, int]] = []
    threshold = percent / 100
    slack = 5 * np.sqrt(threshold * (1 - threshold) / REGISTERS)
    ends = np.cumsum(sizes)
    everything, start = np.concatenate(sets), ends - sizes

    def compare(i: int) -> None:
        near = (right if left[i] else left) & (group != group[i])
        near &= 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
        j = np.flatnonzero(near)
        if len(j):
            more, fewer = (sketches[i] > sketches[j]).sum(axis=1), (sketches[i] < sketches[j]).sum(axis=1)
            j = j[likely_similarity(sizes[i], sizes[j], more, fewer) >= threshold - slack]
        if not len(j):
            return
        member = np.concatenate([everything[start[k] : ends[k]] for k in j])
        at = np.minimum(np.searchsorted(sets[i], member), sizes[i] - 1)
        both = np.add.reduceat((sets[i][at] == member).astype(np.int64), np.cumsum(sizes[j]) - sizes[j])
        for k in j[100 * both >= percent * (sizes[i] + sizes[j] - both)]:
            if group[k] != group[i]:
                found.append((int(ids[i]), int(ids[k])))
                group[group == group[k]] = group[i]

    for i in range(min(8, len(ids))):
        compare(i)
    # Of two members in different groups at least one is outside the largest group.
    for i in np.flatnonzero(group != np.bincount(group).argmax()):
        compare(i)
    return found


def _confirmed(percent: int):
    def confirm(members: pd.DataFrame) -> pd.DataFrame:
        one, two = members["one"].iloc[0], members["two"].iloc[0]
        block = members["block"].to_numpy()
        sets = [np.frombuffer(x, U64) for x in members["members"]]
        links = links_between(members["id"].to_numpy(), members["label"].to_numpy(), sets, block == one, block == two, percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return confirm


def near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id``, ``kept`` and ``text_key``.

    Two documents are linked when ``100 * |A & B| >= percent * |A | B|`` for their
    sets of ``shingle``-word shingles.  ``component_id`` is the smallest id that
    links lead to and ``kept`` marks that document.  Ids are integers.  ``text_key``,
    a hash of the text, tells apart rows that share an id.

    * Null and blank texts have no shingles and are linked with nothing.
    * Rows that repeat an id and text get the same answer, each in a row of its own.
    * Rows without an id are linked with nothing and kept.
    * An empty table gives an empty result; other columns are not read.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    rows = docs.select("id", F.xxhash64("text").alias("text_key"), _profile(shingle)("text").alias("p"))
    rows = stored(rows.select("id", "text_key", "p.*"), "profiles")

    key = ["size", "sum_a", "sum_b"]
    classes = stored(rows.where("size > 0 and id is not null").groupBy(*key).agg(F.min("id").alias("class")), "classes")
    heads = rows.join(classes.select(*key, F.col("class").alias("id")), [*key, "id"], "left_semi")
    banded = heads.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("to"), F.max("id").alias("last")).where("last > to")
    # Members of one neighbourhood share most of their bands' first ids: linking these once keeps the link table short.
    firsts = stored(banded.join(shared, "band").where("id > to").groupBy("id").agg(F.array_sort(F.collect_set("to")).alias("firsts")), "firsts")
    chains = firsts.select(F.get("firsts", F.lit(0)).alias("a"), F.explode(F.array_append("firsts", F.col("id"))).alias("b"))
    near = connected(chains.distinct())

    large = near.groupBy("component").agg(F.count("*").alias("members")).where(F.col("members") > BLOCK)
    large = stored(near.join(broadcast_if_small(large), "component").select("id"), "large")
    links = stored(_confirmed_links(docs, _first_places(near, large, firsts), shingle, percent), "links")
    if not large.isEmpty():
        mates = banded.join(broadcast_if_small(shared.select("band")), "band").join(broadcast_if_small(large), "id")
        links = links.union(stored(_confirmed_links(docs, _open_places(mates, connected(links)), shingle, percent), "links"))
    joined = connected(links).withColumnRenamed("id", "class")
    answers = stored(classes.join(joined, "class", "left").select(*key, F.coalesce("component", "class").alias("component")), "answers")
    found = rows.drop("bands").join(answers, key, "left").withColumn("component", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")))
    return found.select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"),
        "text_key",
    )


def _first_places(near: DataFrame, large: DataFrame, firsts: DataFrame) -> DataFrame:
    """Pieces for a first comparison: each small neighbourhood, and blocks around the first band mates in ``large`` ones."""
    small = near.join(broadcast_if_small(large), "id", "left_anti").select("id", F.col("component").alias("piece"), F.lit(0).cast("bigint").alias("block"))
    homes = large.join(firsts, "id", "left").select("id", F.coalesce(F.get("firsts", F.lit(0)), "id").alias("piece"))
    blocks = stored(homes.groupBy("piece").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "blocks")
    homes = homes.where("id <> piece").join(broadcast_if_small(blocks), "piece").select("id", "piece", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
    spread = small.union(homes).select("id", F.col("id").alias("label"), "piece", "block", F.col("block").alias("low"), F.col("block").alias("high"))
    # The mate itself joins every block, and so connects them.
    mates = blocks.select(F.col("piece").alias("id"), F.col("piece").alias("label"), "piece", F.lit(None).cast("bigint"), F.lit(0).cast("bigint"), F.col("blocks") - 1)
    return spread.union(mates)


def _open_places(mates: DataFrame, joined: DataFrame) -> DataFrame:
    """Pieces for bands of ``mates`` (id, band) whose members ``joined`` leaves in several components.

    The largest component of a band is not compared with itself, and of bands with the same members one counts.
    """
    mates = mates.select("id", "band").distinct().join(joined, "id", "left")
    mates = stored(mates.select("id", "band", F.coalesce("component", "id").alias("label")), "mates")
    code = F.xxhash64("id")
    parts = mates.groupBy("band", "label").agg(F.count("*").alias("n"), F.bit_xor(code).alias("x"), F.sum(F.pmod(code, F.lit(1 << 31))).alias("s"))
    bands = parts.groupBy("band").agg(F.sum("n").alias("n"), F.bit_xor("x").alias("x"), F.sum("s").alias("s"), F.max(F.struct("n", "label")).alias("top"))
    bands = bands.where("top.n < n").groupBy("n", "x", "s").agg(F.min(F.struct("band", "top")).alias("one")).select("n", "one.*")

    whole, apart = F.col("n") <= BLOCK, F.col("label") != F.col("top.label")
    rest, settled = F.ceil((F.col("n") - F.col("top.n")) / BLOCK), F.ceil(F.col("top.n") / BLOCK)
    block = F.when(whole, 0).when(apart, F.pmod(code, rest)).otherwise(rest + F.pmod(code, settled))
    high = F.when(whole, 0).when(apart, rest + settled - 1).otherwise(rest - 1)
    placed = mates.join(broadcast_if_small(stored(bands, "bands")), "band")
    return placed.select("id", "label", F.col("band").alias("piece"), block.alias("block"), F.lit(0).cast("bigint").alias("low"), high.alias("high"))


def _confirmed_links(docs: DataFrame, places: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) that connect what meets in ``places`` (id, label, piece, block, low, high).

    In each piece a block meets the blocks from ``low`` to ``high``; a member without a block belongs to all of these.
    """
    places = stored(places, "places")
    held = places.groupBy("id").agg(F.collect_list(F.struct("label", "piece", "block", "low", "high")).alias("places"))
    held = F.broadcast(held) if estimated_bytes(places) <= DEFAULT_BROADCAST_BYTES else held
    members = docs.join(held, "id").select("id", "places", _set_bytes(shingle)("text").alias("members"))
    members = members.select("id", "members", F.inline("places")).withColumn("other", F.explode(F.sequence("low", "high")))
    members = members.select("id", "label", "members", "piece", F.coalesce("block", "other").alias("block"), F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    return members.groupBy("piece", "one", "two").applyInPandas(_confirmed(percent), "a bigint, b bigint")
