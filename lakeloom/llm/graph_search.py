"""Approximate nearest neighbours in directed graphs, one for each shard of the vectors.

Every vector is a node.  A greedy search for the vector in the graph so far proposes
its neighbours, and relaxed distance pruning keeps those that lead in different
directions: a candidate goes if a kept neighbour is nearer to it than the node is, by
the factor ``RELAXED``.  A query starts in the middle of each shard and follows the
links from the nearest nodes of its beam until no node in the beam is left to follow.

Equal vectors are one node, so copies never crowd out other neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.storage import stored
from lakeloom.llm.vectors import match_parts, matrix, usable

#: Vectors in a shard, links from a node, and nodes kept in view by a search while building and by one for a query.
SHARD_VECTORS, LINKS, BUILD_BEAM, BEAM = 8192, 32, 64, 128
RELAXED = 1.2
#: Nodes of the beam followed in one step, and searches done side by side.
_STEP, _TOGETHER = 4, 512


def beam_search(points: np.ndarray, links: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the ``beam`` nearest nodes met and their squared distances, and all nodes whose links were followed (-1: none)."""
    rows = np.arange(len(queries))[:, None]
    ids = np.full((len(queries), beam), start)
    far = np.full(ids.shape, np.inf, np.float32)
    far[:, 0] = ((points[start] - queries) ** 2).sum(axis=1)
    to_follow = np.zeros(ids.shape, bool)
    to_follow[:, 0] = True
    seen = np.zeros((len(queries), len(points)), bool)
    seen[:, start] = True
    followed = []
    while to_follow.any():
        at = np.argsort(~to_follow, axis=1, kind="stable")[:, :_STEP]  # the beam is sorted by distance
        nodes, fresh = ids[rows, at], to_follow[rows, at]
        to_follow[rows, at] = False
        followed.append(np.where(fresh, nodes, -1))
        near = np.sort(np.where(fresh[:, :, None], links[nodes], start).reshape(len(queries), -1), axis=1)
        new = ~seen[rows, near]
        new[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[rows, near] = True
        q, n = np.nonzero(new)
        away = np.full(near.shape, np.inf, np.float32)
        gap = points[near[q, n]] - queries[q]
        away[q, n] = np.einsum("ij,ij->i", gap, gap)
        every = np.concatenate([far, away], axis=1)
        best = np.argsort(every, axis=1, kind="stable")[:, :beam]
        ids = np.concatenate([ids, near], axis=1)[rows, best]
        far = every[rows, best]
        to_follow = np.concatenate([to_follow, new], axis=1)[rows, best]
    return ids, far, np.concatenate(followed, axis=1)


def prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """For each node at most ``LINKS`` diverse neighbours out of its ``candidates`` (-1: none), padded with the node itself."""
    kept = np.repeat(nodes[:, None], LINKS, axis=1)
    width = candidates.shape[1]
    for i in range(0, len(nodes), max(1, (1 << 21) // (width * width))):
        part = slice(i, i + max(1, (1 << 21) // (width * width)))
        found, own = np.sort(candidates[part], axis=1), nodes[part]
        alive = (found >= 0) & (found != own[:, None])
        alive[:, 1:] &= found[:, 1:] != found[:, :-1]
        vectors = points[found] - points[own][:, None]  # small differences keep the distances precise
        size = np.einsum("ijk,ijk->ij", vectors, vectors)
        between = size[:, :, None] + size[:, None, :] - 2 * (vectors @ vectors.transpose(0, 2, 1))
        rows = np.arange(len(own))
        for link in range(LINKS):
            left = np.where(alive, size, np.inf)
            nearest = left.argmin(axis=1)
            some = alive[rows, nearest]
            if not some.any():
                break
            kept[part][some, link] = found[rows, nearest][some]
            alive &= RELAXED**2 * between[rows, nearest] > size
            alive[rows, nearest] = False
    return kept


def link_nodes(points: np.ndarray, seed: int = 0) -> tuple[np.ndarray, int]:
    """The links of a graph over distinct ``points``, and the node in which searches start."""
    random, n = np.random.default_rng(seed), len(points)
    start = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    links = random.integers(0, n, (n, LINKS))
    order = random.permutation(n)
    for i in range(0, n, _TOGETHER):
        nodes = order[i : i + _TOGETHER]
        followed = beam_search(points, links, start, points[nodes], BUILD_BEAM)[2]
        links[nodes] = prune(points, nodes, np.concatenate([followed, links[nodes]], axis=1))
        _link_back(points, links, nodes)
    return links, start


def _link_back(points: np.ndarray, links: np.ndarray, nodes: np.ndarray) -> None:
    """Adds the links from the neighbours of ``nodes`` back to them, pruning where there are too many."""
    to, back = links[nodes].ravel(), np.repeat(nodes, LINKS)
    to, back = to[to != back], back[to != back]
    order = np.argsort(to, kind="stable")
    targets, first, count = np.unique(to[order], return_index=True, return_counts=True)
    incoming = np.full((len(targets), count.max(initial=0)), -1)
    incoming[np.repeat(np.arange(len(targets)), count), np.arange(len(order)) - np.repeat(first, count)] = back[order]
    widths = np.ceil(np.log2(np.maximum(count, 1))).astype(int)
    for width in np.unique(widths):  # alike in width, so that one popular node does not widen the rows of all
        mine = widths == width
        links[targets[mine]] = prune(points, targets[mine], np.concatenate([links[targets[mine]], incoming[mine, : 1 << width]], axis=1))


def _search_shard(k: int):
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not len(rows) or not len(queries):
            return empty
        nodes, asked = matrix(rows["vector"]), matrix(queries["vector"])
        largest = max(np.abs(nodes).max(), np.abs(asked).max())
        points = np.ascontiguousarray(nodes / largest, np.float32)
        links = np.frombuffer(b"".join(rows["links"].to_pylist()), np.int32).reshape(len(rows), LINKS)
        place = np.argsort(rows["node"].to_numpy())
        nodes, points, links = nodes[place], points[place], links[place]
        copies, start = rows["ids"].take(pa.array(place)).to_pylist(), int(np.flatnonzero(rows["is_start"].take(pa.array(place)).to_numpy(zero_copy_only=False))[0])
        out: list[tuple[int, int, float]] = []
        for i in range(0, len(asked), _TOGETHER):
            ids, far, _ = beam_search(points, links, start, (asked[i : i + _TOGETHER] / largest).astype(np.float32), max(BEAM, 2 * k))
            for own, query, found in zip(queries["id"][i : i + _TOGETHER].to_pylist(), asked[i : i + _TOGETHER], np.where(np.isfinite(far), ids, -1), strict=True):
                found = found[found >= 0]
                exact = np.sqrt(((nodes[found] - query) ** 2).sum(axis=1))
                near = sorted((score, i) for score, node in zip(exact.tolist(), found.tolist(), strict=True) for i in copies[node] if i != own)
                out += [(own, i, score) for score, i in near[:k]]
        return pa.table(list(zip(*out, strict=True)), schema=empty.schema) if out else empty

    return search


def _build_shard(rows: pa.Table) -> pa.Table:
    """One row for each distinct vector of a shard: its number, its ids, and its links."""
    vectors = matrix(rows["vector"]) + 0.0  # no negative zeros
    keys = vectors.view(np.dtype((np.void, vectors.shape[1] * 8)))[:, 0]
    _, first, node = np.unique(keys, return_index=True, return_inverse=True)
    order = np.argsort(node, kind="stable")
    ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(node))), pa.int32()), rows["id"].combine_chunks().take(pa.array(order)))
    points = np.ascontiguousarray(vectors[first] / max(np.abs(vectors).max(), 1e-300), np.float32)
    links, start = link_nodes(points)
    payload = pa.array([row.tobytes() for row in links.astype(np.int32)], pa.binary())
    head = rows.take(pa.array(first))
    return pa.table({
        "part": head["part"], "dims": head["dims"], "node": pa.array(np.arange(len(first)), pa.int32()), "ids": ids,
        "vector": head["vector"], "links": payload, "is_start": pa.array(np.arange(len(first)) == start),
    })


def search_graphs(vectors: DataFrame, is_query, *, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest vectors found for each query among all other ids, by Euclidean distance.

    ``is_query`` is a condition on the column ``id``.  All vectors are in the index;
    an answer may miss a neighbour that no path of the beam reaches.

    * Vectors that are null, empty or zero, or hold a null or non-finite component, and
      rows without an id take no part.  Only vectors of equal length are compared.
    * Equal distances go to the smaller id.  Rows that repeat both id and vector count once.
    * Of different vectors with one id each is a candidate, and the smallest is the query.
    * An empty table gives an empty result; other columns are not read.
    """
    named = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector"))
    named = named.where(F.col("id").isNotNull() & usable("vector") & F.exists("vector", lambda x: x != 0)).withColumn("dims", F.size("vector"))
    # An answer needs at most k other ids of a vector, so the smallest k + 1 stand for any number of copies.
    copies = Window.partitionBy("vector").orderBy("id")
    nodes = stored(named.dropDuplicates(["id", "vector"]).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1), "vectors")
    shards = max(1, -(-nodes.count() // SHARD_VECTORS))
    sharded = nodes.select("id", "vector", "dims", F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("part"))
    kind = f"part bigint, dims int, node int, ids array<bigint>, vector {named.schema['vector'].dataType.simpleString()}, links binary, is_start boolean"
    index = stored(sharded.groupBy("dims", "part").applyInArrow(_build_shard, kind), "graphs")

    queries = named.where(is_query).groupBy("id").agg(F.min("vector").alias("vector")).withColumn("dims", F.size("vector"))
    found = match_parts(index, shards, queries, _search_shard(k), "query_id bigint, id bigint, score double")
    best = Window.partitionBy("query_id").orderBy("score", "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")
