"""Exact top-k search by inner product with a vector-approximation file.

Components are whole numbers.  Next to each vector stands its approximation: a
cell for each component, a few bits wide.  A cell bounds the component, so the
cells bound the score.

1.  A scan of the cells finds, for each query, the ``k`` best lower bounds of all
    vectors.  The ``k``-th of them is a score that the answer surely reaches.
2.  A second scan keeps the vectors whose upper bound reaches it.  Their exact
    components are read in the order of their bounds until no other can improve
    the ``k`` best.

Queries come in blocks of bounded size; each block is matched with all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.storage import stored
from lakeloom.llm.vectors import whole_scores

#: Queries matched in one pass, and those whose scores a task holds at a time.
PASS_QUERIES, HELD_QUERIES = 20_000, 512
_CELL_BITS = 5


def approximate(batches: Iterator[pa.RecordBatch], scale: float) -> Iterator[pa.RecordBatch]:
    """(id, dims, width, cells, exact) for each complete vector of (id, vector)."""
    for batch in batches:
        rows = []
        for i, vector in zip(batch["id"].to_pylist(), batch["vector"], strict=True):
            values = vector.values
            if i is None or values is None or values.null_count or not len(values):
                continue
            exact = np.floor(scale * values.to_numpy(zero_copy_only=False).astype(np.float64))
            if not np.all(np.isfinite(exact)):
                continue
            width = 2.0 ** max(0, int(np.frexp(np.abs(exact).max())[1]) + 1 - _CELL_BITS)
            rows.append((i, len(exact), width, np.floor(exact / width).astype(np.int8).tobytes(), exact.tobytes()))
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        kinds = [pa.int64(), pa.int32(), pa.float64(), pa.binary(), pa.binary()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["id", "dims", "width", "cells", "exact"])


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


class _Queries:
    """A block of queries of one length and the bounds of their scores."""

    def __init__(self, ids: list[int], vectors: list[bytes]) -> None:
        self.ids = np.array(ids)
        self.exact = np.frombuffer(b"".join(vectors)).reshape(len(ids), -1)
        self.above = np.maximum(self.exact, 0).sum(axis=1)
        self.below = np.minimum(self.exact, 0).sum(axis=1)

    def bounds(self, cells: np.ndarray, width: np.ndarray, side: np.ndarray, sign: int) -> np.ndarray:
        """The lowest (``side`` below, ``sign`` -1) or highest scores that the cells allow, and a little more for rounding."""
        single = np.abs(self.exact).max() * cells.shape[1] * (1 << _CELL_BITS) < 1 << 24
        kind = np.float32 if single else np.float64
        products = (self.exact.astype(kind) @ cells.T.astype(kind)).astype(np.float64) * width
        rounding = np.outer(self.above - self.below, width) * ((1 << _CELL_BITS) * 1e-13)
        return products + np.outer(side, width - 1) + sign * rounding


def top_matches(vectors: DataFrame, is_query, *, k: int = 20, scale: float = 64, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` best matches of each query among all other ids.

    Components count as ``floor(scale * x)``.  ``is_query`` is a condition on the
    column ``id``.  Equal scores go to the smaller id.  Vectors that are null or
    empty, or hold a null or non-finite component, take no part, and only vectors of
    equal length are compared.  A candidate's score that does not fit 64 bits is an
    error.  A repeated id is matched once for each of its rows, and never with
    itself; of its vectors the smallest by stored bytes is the query.
    """
    spark = vectors.sparkSession
    named = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector"))
    kind = "id bigint, dims int, width double, cells binary, exact binary"
    table = stored(named.mapInArrow(lambda batches: approximate(batches, scale), kind), "cells")
    asked = table.where(is_query).groupBy("id", "dims").agg(F.min("exact").alias("exact"))

    found, block = [], []
    for row in asked.toLocalIterator():
        block.append(row)
        if len(block) == PASS_QUERIES:
            found.append(_match_block(spark, table, block, k))
            block = []
    found.append(_match_block(spark, table, block, k))
    matches = found[0]
    for more in found[1:]:
        matches = matches.union(more)
    best = Window.partitionBy("query_id", "dims").orderBy(F.desc("score"), "id")
    return matches.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")


def _match_block(spark, table: DataFrame, block: list, k: int) -> DataFrame:
    groups = []
    for dims in sorted({row["dims"] for row in block}):
        rows = [row for row in block if row["dims"] == dims]
        for i in range(0, len(rows), HELD_QUERIES):
            part = rows[i : i + HELD_QUERIES]
            groups.append((dims, _Queries([row["id"] for row in part], [bytes(row["exact"]) for row in part])))
    queries = spark.sparkContext.broadcast(groups)

    def lower_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths, ids = batch["dims"].to_numpy(), batch["id"].to_numpy()
            for n, (dims, held) in enumerate(queries.value):
                mine = np.flatnonzero(lengths == dims)
                if not len(mine):
                    continue
                width = batch["width"].to_numpy()[mine]
                low = held.bounds(_matrix(batch["cells"].take(pa.array(mine)), np.int8), width, held.below, -1)
                low[held.ids[:, None] == ids[mine]] = -np.inf
                low = np.concatenate([best[n], low], axis=1) if n in best else low
                best[n] = np.partition(low, -k, axis=1)[:, -k:] if low.shape[1] > k else low
        for n, low in best.items():
            yield pa.record_batch([pa.array([n], pa.int32()), pa.array([low.astype(np.float64).tobytes()], pa.binary())], ["n", "low"])

    def kth(rows: pd.DataFrame) -> pd.DataFrame:
        n = int(rows["n"].iloc[0])
        count = len(queries.value[n][1].ids)
        low = np.concatenate([np.frombuffer(x).reshape(count, -1) for x in rows["low"]], axis=1)
        least = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] >= k else np.full(count, -np.inf)
        return pd.DataFrame({"n": [n], "least": [least.tobytes()]})

    cells = table.select("id", "dims", "width", "cells")
    bounds = cells.mapInArrow(lower_bounds, "n int, low binary").groupBy("n").applyInPandas(kth, "n int, least binary")
    least = spark.sparkContext.broadcast({row["n"]: np.frombuffer(row["least"]) for row in bounds.collect()})

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ids = batch["dims"].to_numpy(), batch["id"].to_numpy()
            for n, (dims, held) in enumerate(queries.value):
                mine = np.flatnonzero(lengths == dims)
                if not len(mine):
                    continue
                width = batch["width"].to_numpy()[mine]
                high = held.bounds(_matrix(batch["cells"].take(pa.array(mine)), np.int8), width, held.above, 1)
                high[held.ids[:, None] == ids[mine]] = -np.inf
                exact, out = batch["exact"].take(pa.array(mine)), []
                hopeful = high >= np.maximum(least.value[n], np.finfo(float).min)[:, None]
                for q in np.flatnonzero(hopeful.any(axis=1)):
                    order = np.flatnonzero(hopeful[q])
                    order = order[np.argsort(-high[q, order], kind="stable")]
                    out.append(_read_in_order(held.exact[q], exact, ids[mine], order, high[q, order], k, int(held.ids[q])))
                if out:
                    query, found, score = (np.concatenate(x) for x in zip(*out, strict=True))
                    yield pa.record_batch(
                        [pa.array(query), pa.array(np.full(len(query), dims, np.int32)), pa.array(found), pa.array(score)], ["query_id", "dims", "id", "score"]
                    )

    return table.mapInArrow(matches, "query_id bigint, dims int, id bigint, score bigint")


def _read_in_order(query: np.ndarray, exact: pa.Array, ids: np.ndarray, order: np.ndarray, high: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of ``order``, reading vectors by falling upper bound until the rest cannot matter."""
    scores = np.zeros(0, np.int64)
    step = 2 * k
    for i in range(0, len(order), step):
        if len(scores) >= k and high[i] < np.partition(scores, -k)[-k]:
            break
        vectors = _matrix(exact.take(pa.array(order[i : i + step])), np.float64)
        scores = np.append(scores, whole_scores(vectors, query))
    found = ids[order[: len(scores)]]
    best = np.lexsort((found, -scores))[:k]
    return np.full(len(best), own, np.int64), found[best], scores[best]
