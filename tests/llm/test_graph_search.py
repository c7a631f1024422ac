import math
import random

import numpy as np
from pyspark.sql import functions as F

from lakeloom.llm import graph_search, vectors
from lakeloom.llm.graph_search import search_graphs

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def nearest(rows, queries, k):
    """The answer of a comparison with every vector."""
    out = {}
    for own, query in queries.items():
        found = {(math.dist(query, v), i) for i, v in rows if i != own and len(v) == len(query)}
        out[own] = sorted(found)[:k]
    return out


def test_finds_the_nearest_of_all_shards(spark, monkeypatch):
    monkeypatch.setattr(graph_search, "SHARD_VECTORS", 500)
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", 40)
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 24)) * 3
    points = (centres[random.integers(0, 12, 2000)] + random.normal(size=(2000, 24))).astype(np.float32)
    rows = [(i, point.tolist(), "x") for i, point in enumerate(points)]
    found = search_graphs(spark.createDataFrame(rows, SCHEMA), F.col("id") % 20 == 0).collect()
    true = nearest([(i, v) for i, v, _ in rows], {i: v for i, v, _ in rows if i % 20 == 0}, 10)
    got = {own: [(r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == own] for own in true}
    assert all(len(x) == 10 and x == sorted(x) for x in got.values())
    assert all(math.isclose(score, math.dist(points[own], points[i]), rel_tol=1e-12) for own, x in got.items() for score, i in x)
    hits = sum(len({i for _, i in got[own]} & {i for _, i in true[own]}) for own in true)
    assert hits >= 0.95 * 10 * len(true)


def test_copies_odd_vectors_and_repeated_rows(spark):
    rng = random.Random(4)
    one = [0.5, -0.25, 0.125]
    rows = [(i, one, "") for i in range(1, 400)]  # one vector holds most rows
    rows += [(1000 + i, [rng.gauss(0, 1) for _ in range(3)], "") for i in range(100)]
    rows += [(1100, one, ""), (1100, one, ""), (7, one, ""), (None, one, ""), (2000, None, ""), (2100, [], ""), (2200, [0.0, -0.0, 0.0], ""), (2300, [math.nan] * 3, ""), (2400, [1.0, None, 1.0], ""), (2500, [math.inf] * 3, ""), (2600, [1.0, 2.0], ""), (2601, [1.0, 3.0], "")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = search_graphs(table, F.col("id") % 100 == 0, k=5).collect()
    stored = [(r.vec_id, r.embedding) for r in table.where("vec_id < 2000 or vec_id >= 2600").collect()]
    true = nearest(stored, {i: v for i, v in stored if i % 100 == 0}, 5)
    got = {own: [(r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == own] for own in {r.query_id for r in found}}
    assert got.keys() == true.keys()
    assert all([i for _, i in got[own]] == [i for _, i in true[own]] for own in true)
    assert got[2600] == [(1.0, 2601)]
    assert search_graphs(table.limit(0), F.col("id") == 0).count() == 0
