"""Columns of vectors: which ones can be compared, and their components as numbers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Queries that are matched with one part of a table in one piece.
BLOCK_QUERIES = 8192


def usable(vector: str) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """The components of vectors of one length, a row for each vector, in double precision."""
    flat = np.concatenate([np.asarray(chunk.flatten(), np.float64) for chunk in vectors.chunks] or [np.zeros(0)])
    return flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0))


def match_parts(table: DataFrame, parts: int, queries: DataFrame, match: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``match(rows, queries)`` for each part of ``table`` and each block of ``queries``.

    ``table`` has a column ``part`` below ``parts``; both have a column ``dims``, and
    only equal ``dims`` meet.  A task holds one part and one block, whatever the
    number of queries, and every query meets every part.
    """
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("part", every(parts))
    rows = table.withColumn("block", every(blocks))
    key = ["dims", "part", "block"]
    return rows.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(match, schema)


def whole_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole components of any size; an error if one does not fit 64 bits."""
    with np.errstate(over="ignore", invalid="ignore"):
        scores, reach = vectors @ query, np.abs(vectors) @ np.abs(query)
    large = np.flatnonzero(~(reach < 2.0**53))  # beyond this, doubles round
    scores[large] = 0
    exact = scores.astype(np.int64)
    for i in large:
        exact[i] = sum(int(a) * int(b) for a, b in zip(vectors[i], query, strict=True))
    return exact
