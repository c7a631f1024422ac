"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Each source is cut into blocks by a hash of its document ids.  Its target decides
how many of its blocks the mix draws, whole epochs first; one more block is drawn
in part, and further ones if its documents do not fill the target.  The quotas of all sources are then split between two halves of the
output shards by a multivariate hypergeometric draw, and again within each half,
so every shard gets the share that drawing blocks at random would give it.  Shards
take disjoint blocks in a permuted order and shuffle their documents locally.

Only totals of blocks, at most ``BLOCKS`` for each source, reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.storage import stored
from lakeloom.operators.joins import broadcast_if_small

BLOCKS = 1024
#: Documents of a block, unless a source has more than fill ``BLOCKS`` of them.
BLOCK_DOCUMENTS = 64
#: Words that one task shuffles, about 50 MB of text.
PART_WORDS = 8_000_000


def share_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], total: float, most: float) -> dict[str | None, float]:
    """Splits ``total`` by weight; what exceeds ``most`` times a source's size goes to the others by weight."""
    targets = {s: 0.0 for s in sizes}
    open_sources, left = {s for s in sizes if weights[s] > 0 and sizes[s] > 0}, total
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * unit >= most * sizes[s]}
        for s in full or open_sources:
            targets[s] = float(most * sizes[s] if full else weights[s] * unit)
            left -= targets[s]
        open_sources = open_sources - full if full else set()
    return targets


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Blocks of each source for each shard (shards x sources), by recursive random halving."""
    if shards == 1:
        return quotas[None, :]
    half = shards // 2
    left = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return np.concatenate([split_quotas(left, half, random), split_quotas(quotas - left, shards - half, random)])


def _key(id_column: str, text_column: str) -> Column:
    """What tells the documents of a source apart: the id, or a hash of the text where there is none."""
    return F.coalesce(F.col(id_column).cast("bigint"), F.xxhash64(text_column))


def _fill(block: pd.DataFrame) -> pd.DataFrame:
    """The documents of a block, largest first, that still fit into what the source lacks."""
    docs = block.groupby("id", as_index=False)["size"].sum().sort_values(["size", "id"], ascending=[False, True])
    left, taken = float(block["lacks"].iloc[0]), []
    for size in docs["size"]:
        taken.append(size <= left)
        left -= size if taken[-1] else 0
    docs = docs[np.array(taken, bool)]
    return docs.assign(source=block["source"].iloc[0], block=block["block"].iloc[0])[["source", "block", "id", "size"]]


def _at_blocks(docs: DataFrame, blocks: list[tuple], column: str, how: str = "inner") -> DataFrame:
    """``docs`` joined to (source, block, value), with the value in ``column``."""
    table = docs.sparkSession.createDataFrame(blocks, f"of string, at int, {column}")
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))
    return docs.join(broadcast_if_small(table), same, how).drop("of", "at")


def _choose(sized: DataFrame, later: dict[str | None, list[int]], lacks: dict[str | None, float]) -> DataFrame:
    """(source, block, id): documents of the blocks ``later`` that fill up what each source ``lacks``.

    The first block is too large to be taken whole and gives what fits.  If that is
    too little, as next to a very long document, the following blocks give all their
    documents of up to half the lack, until one block is again too large for that and
    gives what fits.  So each pass halves the lack at least, and at the end no
    document left out would fit.
    """
    spark, kind = sized.sparkSession, "source string, block int, id bigint, size bigint"
    later, lacks = dict(later), dict(lacks)
    crossed = [(s, later[s][0], lacks[s]) for s in later]
    later = {s: blocks[1:] for s, blocks in later.items()}
    chosen, whole, rest = spark.createDataFrame([], kind), [], None
    while crossed:
        filled = stored(_at_blocks(sized, crossed, "lacks double").groupBy("source", "block").applyInPandas(_fill, kind), "chosen")
        chosen = chosen.unionByName(filled)
        lacks |= {s: left for s, _, left in crossed}
        for r in filled.groupBy("source").agg(F.sum("size").alias("size")).collect():
            lacks[r["source"]] -= r["size"]
        still = [(s, lacks[s]) for s, _, _ in crossed if lacks[s] >= 1 and later[s]]
        crossed = []
        if not still:
            break
        lack = F.broadcast(spark.createDataFrame(still, "of string, lack double"))
        if rest is None:
            per_id = sized.join(lack, F.col("source").eqNullSafe(F.col("of"))).groupBy("source", "block", "id", "lack").agg(F.sum("size").alias("size"))
            rest = stored(per_id.where("size <= lack").drop("lack"), "rest")
        small = F.col("size") <= F.col("lack") / 2
        sums = rest.join(lack, F.col("source").eqNullSafe(F.col("of"))).groupBy("source", "block")
        found = {(r["source"], r["block"]): r for r in sums.agg(F.sum(F.when(small, F.col("size"))).alias("small"), F.min(F.when(~small, F.col("size"))).alias("least")).collect()}
        for s, left in still:
            blocks = [b for b in later[s] if (s, b) in found]
            words = np.array([found[s, b]["small"] or 0 for b in blocks], np.int64)
            n = int(np.searchsorted(np.cumsum(words), left, side="right"))
            spare = left - int(words[:n].sum())
            later[s] = blocks[n + 1 :]
            if n == len(blocks):  # at most one larger document fits as well
                n = next((i for i, b in enumerate(blocks) if (found[s, b]["least"] or np.inf) <= spare), n)
                spare += int(words[n]) if n < len(blocks) else 0
                whole += [(s, b, left / 2) for b, size in zip(blocks[n + 1 :], words[n + 1 :], strict=True) if size]
            whole += [(s, b, left / 2) for b, size in zip(blocks[:n], words[:n], strict=True) if size]
            if n < len(blocks):
                crossed.append((s, blocks[n], spare))
    if whole:
        chosen = chosen.unionByName(_at_blocks(rest, whole, "most double").where("size <= most").drop("most"))
    return stored(chosen.drop("size"), "chosen")


@dataclass(frozen=True)
class MixPlan:
    """Which documents a mix takes and how often, as small tables of sources, blocks and single documents."""

    documents: DataFrame
    sources: DataFrame
    draws: DataFrame
    chosen: DataFrame
    seed: int


def _with_shards(rows: DataFrame, sources: DataFrame, draws: DataFrame, chosen: DataFrame, seed: int) -> DataFrame:
    """Adds ``_shards``, ``_source_size`` and ``_target`` to rows with ``_id`` and ``_source``.

    All three tables are broadcast, so the rows stay where they are.
    """
    same = F.col("_source").eqNullSafe(F.col("of"))
    rows = rows.join(broadcast_if_small(sources), same).drop("of")
    rows = rows.withColumn("_block", F.pmod(F.xxhash64("_id", F.lit(seed)), "_blocks").cast("int"))
    rows = rows.join(broadcast_if_small(draws), same & (F.col("_block") == F.col("at")), "left").drop("of", "at")
    rows = rows.join(broadcast_if_small(chosen), same & (F.col("_id") == F.col("own")), "left")
    copies = F.coalesce("_drawn", F.array().cast("array<int>"))
    # The last draw of a partial block takes only the chosen documents.
    copies = F.when(F.col("_partial") & F.col("own").isNull(), F.slice(copies, 1, F.size(copies) - 1)).otherwise(copies)
    return rows.withColumn("_shards", copies).drop("of", "own", "_blocks", "_block", "_drawn", "_partial")


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    share: float = 1.5,
    most: float = 2,
    shards: int = 64,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """A plan whose ``documents`` have a row each: id, ``source``, ``size``, ``source_size``, ``target`` and ``shards``.

    The mix holds ``share`` times the words of all documents, shared by ``weights``
    (by default 3, 1, 2, repeating over the sources in code point order, null last)
    up to ``most`` times a source's own words.  ``shards`` lists the output shards
    that take the document, once per copy.  Words are separated by ASCII white
    space.  The same input and seed give the same plan.

    Null and empty texts have size 0 and come along with their block.  Rows that
    repeat an id in a source share one fate, each with its own row; so do rows
    without an id that repeat a text.  A null source is a source.
    """
    spark, random = docs.sparkSession, np.random.default_rng(seed)
    sized = docs.select(
        F.col(id_column).cast("bigint").alias("given"),
        _key(id_column, text_column).alias("id"),
        F.col(source_column).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_column), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint").alias("size"),
    )
    sized = stored(sized, "sizes")
    totals = {r["source"]: r for r in sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()}
    sources = sorted(totals, key=lambda s: (s is None, s))
    sizes = {s: totals[s]["size"] for s in sources}
    weights = weights or {s: (3, 1, 2)[i % 3] for i, s in enumerate(sources)}
    targets = share_targets(sizes, weights, share * sum(sizes.values()), most)

    kind = "of string, _blocks int, _source_size bigint, _target double"
    blocks = {s: min(BLOCKS, max(1, totals[s]["docs"] // BLOCK_DOCUMENTS)) for s in sources}
    table = spark.createDataFrame([(s, blocks[s], sizes[s], targets[s]) for s in sources], kind)
    narrow = sized
    sized = sized.join(broadcast_if_small(table), F.col("source").eqNullSafe(F.col("of")))
    sized = sized.select("id", "source", "size", F.pmod(F.xxhash64("id", F.lit(seed)), "_blocks").cast("int").alias("block"))

    words: dict[str | None, np.ndarray] = {s: np.zeros(blocks[s], np.int64) for s in sources}
    for r in sized.groupBy("source", "block").agg(F.sum("size").alias("size")).collect():
        words[r["source"]][r["block"]] = r["size"]
    draws: dict[str | None, list[int]] = {}
    later: dict[str | None, list[int]] = {}
    lacks: dict[str | None, float] = {}
    for s in sources:
        epochs = int(targets[s] // sizes[s]) if sizes[s] else 0
        order = random.permutation(blocks[s])
        left = targets[s] - epochs * sizes[s]
        whole = int(np.searchsorted(np.cumsum(words[s][order]), left, side="right")) if left > 0 else 0
        draws[s] = [int(b) for _ in range(epochs) for b in random.permutation(blocks[s])] + order[:whole].tolist()
        if 0 < left and whole < blocks[s]:
            later[s], lacks[s] = order[whole:].tolist(), float(left - words[s][order[:whole]].sum())
    chosen = _choose(sized, later, lacks)
    partial = sorted(((r["source"], r["block"]) for r in chosen.select("source", "block").distinct().collect()), key=lambda x: (x[0] is None, x))
    for s, block in partial:
        draws[s].append(block)

    quotas = np.array([len(draws[s]) for s in sources], np.int64)
    shares = split_quotas(quotas, max(1, min(shards, int(quotas.sum()))), random) if len(sources) else np.zeros((1, 0), int)
    taken: dict[tuple[str | None, int], list[int]] = {}
    for s, share_of in zip(sources, shares.T, strict=True):
        for block, shard in zip(draws[s], np.repeat(np.arange(len(share_of)), share_of).tolist(), strict=True):
            taken.setdefault((s, block), []).append(shard)
    last = set(partial)
    drawn = [(s, b, shards_of, (s, b) in last) for (s, b), shards_of in taken.items()]
    draws_table = spark.createDataFrame(drawn, "of string, at int, _drawn array<int>, _partial boolean")
    chosen = chosen.select(F.col("source").alias("of"), F.col("id").alias("own"))
    planned = _with_shards(narrow.withColumnsRenamed({"id": "_id", "source": "_source"}), table, draws_table, chosen, seed)
    names = {"given": id_column, "_source": "source", "size": "size", "_source_size": "source_size", "_target": "target", "_shards": "shards"}
    return MixPlan(planned.select(*[F.col(old).alias(new) for old, new in names.items()]), table, draws_table, chosen, seed)


def draw_mix(
    docs: DataFrame, plan: MixPlan, *, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
) -> DataFrame:
    """The mix itself: a row for each copy of a document, with its ``shard``, shuffled within shards.

    Texts move once, to the tasks of their shards.  A shard of more than ``PART_WORDS``
    words is dealt at random to several tasks, each of which shuffles its part.
    """
    words, shards = plan.documents.agg(F.sum(F.col("size") * F.size("shards")), F.max(F.array_max("shards"))).first()
    parts = 1 + (words or 0) // (PART_WORDS * ((shards or 0) + 1))
    keyed = docs.drop("shard").withColumns({"_id": _key(id_column, text_column), "_source": F.col(source_column).cast("string")})
    rows = _with_shards(keyed, plan.sources, plan.draws, plan.chosen, plan.seed).select("*", F.posexplode("_shards").alias("_copy", "shard"))
    rows = rows.withColumn("_order", F.xxhash64("_id", "_copy", F.lit(plan.seed))).withColumn("_part", F.pmod("_order", F.lit(parts)))
    dealt = rows.repartition("shard", "_part").sortWithinPartitions("shard", "_part", "_order")
    return dealt.select(*[c for c in docs.columns if c != "shard"], "shard")
