import math
import random

from pyspark.sql import functions as F

from lakeloom.llm import nearest
from lakeloom.llm.nearest import top_matches


def test_matches_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PASS_QUERIES", 7)
    monkeypatch.setattr(nearest, "HELD_QUERIES", 3)
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 1) * (50 if i % 7 == 0 else 0.2) for _ in range(12)]) for i in range(300)]
    rows += [(1000 + i, [0.25] * 12) for i in range(60)]  # ties
    rows += [(2000, None), (2020, []), (2040, [None] * 12), (2060, [math.nan] * 12), (2080, [math.inf] * 12), (2100, [1.0, 2.0]), (2101, [1.0, 1.0]), (None, [1.0] * 12)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("rank", F.lit("x"))
    stored = {r.vec_id: r.embedding for r in table.collect()}
    whole = {i: [math.floor(64 * x) for x in v] for i, v in stored.items() if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found: dict = {}
    for r in top_matches(table, F.col("id") % 20 == 0, k=20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in (i for i in whole if i % 20 == 0):
        scores = [(-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
        assert found.pop(q) == [(i, -s) for s, i in sorted(scores)[:20]]
    assert not found


def test_large_components_take_part(spark):
    rows = [(0, [2.0**21, 1.0]), (1, [2.0**22, -1.0]), (2, [2.0**22, 3.0]), (3, [1.0, 1.0]), (4, [-(2.0**40), 0.5]), (5, [2.0**22, -1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = top_matches(table, F.col("id") == 0, k=4).orderBy("rank").collect()
    scores = sorted((-sum(math.floor(64 * a) * math.floor(64 * b) for a, b in zip(rows[0][1], v, strict=True)), i) for i, v in rows[1:])
    assert [(r.vec_id, r.score) for r in found] == [(i, -s) for s, i in scores[:4]]


def test_empty_table(spark):
    assert top_matches(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), F.lit(True)).count() == 0
