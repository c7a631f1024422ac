"""Hard negatives for training an embedding model, found by coordinate pruning.

An anchor's positives are its best matches of the same label.  Hard negatives score
somewhat lower than a positive but carry another label.  Scores are inner products.

Vectors are cut into buckets of similar length, and a bucket keeps each coordinate in
sorted order.  A score to beat means a least cosine with the anchor, and that confines
every coordinate to a range.  The ranges of the anchor's largest coordinates, its focus,
are looked up in the sorted lists, and only vectors inside all of them are compared in
full.  Components are whole numbers, so scores are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.storage import stored
from lakeloom.llm.vectors import match_parts, matrix, usable, whole_scores

#: Vectors in a bucket, about, and coordinates of an anchor that are looked up.
BUCKET_VECTORS, FOCUS = 8192, 4


class Bucket:
    """Vectors of similar length with sorted coordinate lists."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        length = np.sqrt((vectors**2).sum(axis=1))
        self.longest = length.max()
        unit = vectors / np.maximum(length, 1e-300)[:, None]
        self.order = np.argsort(unit, axis=0)
        self.sorted = np.take_along_axis(unit, self.order, axis=0)

    def reaching(self, anchor: np.ndarray, length: float, focus: np.ndarray, least: float) -> np.ndarray:
        """Flags of all vectors whose score with ``anchor`` may reach ``least``."""
        if least <= 0:  # no range follows from it
            return np.ones(len(self.ids), bool)
        if least > length * self.longest * (1 + 1e-9):
            return np.zeros(len(self.ids), bool)
        angle = np.arccos(min(1.0, least / (length * self.longest))) + 1e-6
        hits = np.zeros(len(self.ids), np.int8)
        for f in focus:
            own = np.arccos(np.clip(anchor[f] / length, -1, 1))
            low, high = np.cos(min(own + angle, np.pi)) - 1e-9, np.cos(max(own - angle, 0)) + 1e-9
            at = np.searchsorted(self.sorted[:, f], [low, high], side="left")
            hits[self.order[at[0] : at[1], f]] += 1
        return hits == len(focus)

    def scores(self, anchor: np.ndarray, length: float, rows: np.ndarray) -> np.ndarray:
        """Exact scores of ``anchor`` with some rows."""
        if length * self.longest >= 2.0**52:
            return whole_scores(self.vectors[rows], anchor)
        if 4 * len(rows) > len(self.ids):  # reading them all in place is faster than copying these
            return (self.vectors @ anchor)[rows].astype(np.int64)
        return (self.vectors[rows] @ anchor).astype(np.int64)

    def best(self, anchor: np.ndarray, mine: np.ndarray, k: int, ranges: list[tuple[float, float]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each range of scores, the ids and scores of the ``k`` best of ``mine`` (flags) inside it."""
        length, focus = np.sqrt((anchor**2).sum()), np.argsort(-np.abs(anchor))[:FOCUS]
        # The vectors that do best on the largest coordinate set a first score to beat.
        end = self.order[:, focus[0]]
        first = end[-16 * k :] if anchor[focus[0]] > 0 else end[: 16 * k]
        first = np.sort(self.scores(anchor, length, first[mine[first]]))
        to_beat = []
        for least, most in ranges:
            inside = first[(first >= least) & (first <= most)]
            to_beat.append(inside[-k] if len(inside) >= k else least)
        near = np.flatnonzero(self.reaching(anchor, length, focus, float(min(to_beat))) & mine)
        scores, found = self.scores(anchor, length, near), []
        for least, (_, most) in zip(to_beat, ranges, strict=True):
            fits = np.flatnonzero((scores >= least) & (scores <= most))
            if len(fits) > k:
                fits = fits[scores[fits] >= np.partition(scores[fits], -k)[-k]]
            top = fits[np.lexsort((self.ids[near[fits]], -scores[fits]))[:k]]
            found.append((self.ids[near[top]], scores[top]))
        return found


def _bucket(rows: pa.Table, scale: float) -> Bucket:
    return Bucket(rows["id"].to_numpy(), rows["label"].to_numpy(), np.floor(scale * matrix(rows["vector"])))


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.table([pa.array(column, pa.int64()) for column in columns], names)


def _positives(k: int, scale: float):
    def match(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(rows) and len(anchors):
            bucket = _bucket(rows, scale)
            for own, label, anchor in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), np.floor(scale * matrix(anchors["vector"])), strict=True):
                [(ids, scores)] = bucket.best(anchor, (bucket.labels == label) & (bucket.ids != own), k, [(-np.inf, np.inf)])
                out += [(own, i, score) for i, score in zip(ids.tolist(), scores.tolist(), strict=True)]
        return _table(out, ["anchor_id", "positive_id", "score"])

    return match


def _negatives(k: int, low: int, high: int, scale: float):
    def match(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(rows) and len(anchors):
            bucket = _bucket(rows, scale)
            vectors = np.floor(scale * matrix(anchors["vector"]))
            for own, label, positives, anchor in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), anchors["positives"].to_pylist(), vectors, strict=True):
                others = (bucket.labels != label) & (bucket.ids != own)
                # Whole bounds: the least score with 100 * score >= low * positive, the largest with 100 * score <= high * positive.
                ranges = [(-(-low * positive["score"] // 100), high * positive["score"] // 100) for positive in positives]
                for number, (positive, (ids, scores)) in enumerate(zip(positives, bucket.best(anchor, others, k, ranges), strict=True)):
                    out += [(own, number, positive["id"], positive["score"], i, score) for i, score in zip(ids.tolist(), scores.tolist(), strict=True)]
        return _table(out, ["anchor_id", "number", "positive_id", "positive_score", "negative_id", "negative_score"])

    return match


def hard_negatives(
    vectors: DataFrame, is_anchor, *, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: float = 256,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), best negatives first.

    ``is_anchor`` is a condition on the column ``id``.  Components count as
    ``floor(scale * x)``.  The positives of an anchor are its ``positives`` best rows of
    the same label.  For each of them come the ``negatives`` best rows of other labels
    that score ``low`` to ``high`` percent of the positive.  Equal scores go to the
    smaller id.

    * Rows without an id or label, and vectors that are null or empty or hold a null or
      non-finite component, take no part.  Only vectors of equal length are compared.
    * Each of several rows with one id counts; none is a partner of its own id, and one
      of them, the smallest by label and vector, is the anchor.
    * An anchor without positives, or a positive without fitting negatives, has no rows.
    * A score that does not fit 64 bits is an error.
    """
    named = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("bigint").alias("label"), F.col(vector_column).alias("vector"))
    named = named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable("vector")).withColumn("dims", F.size("vector"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    buckets = max(1, -(-named.count() // BUCKET_VECTORS))
    # The id parts vectors of equal length, so a bucket stays small however many there are.
    ranged = named.withColumn("length", length).repartitionByRange(buckets, F.desc("length"), F.col("id"))
    part = F.pmod(F.spark_partition_id(), F.lit(buckets)).cast("bigint")  # a session may cut more partitions than asked for
    table = stored(ranged.withColumn("part", part).drop("length"), "buckets")

    one = table.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = stored(one.select("id", "row.*", F.size("row.vector").alias("dims")), "anchors")
    found = match_parts(table, buckets, anchors, _positives(positives, scale), "anchor_id bigint, positive_id bigint, score bigint")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    kept = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    chosen = kept.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", F.col("positive_id").alias("id"), "score"))).alias("positives"))

    kind = "anchor_id bigint, number bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    mined = match_parts(table, buckets, stored(anchors.join(chosen, "id"), "positives"), _negatives(negatives, low, high, scale), kind)
    best = Window.partitionBy("anchor_id", "number").orderBy(F.desc("negative_score"), "negative_id")
    ranked = mined.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
