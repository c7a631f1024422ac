import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeloom.llm.mixing import draw_mix, plan_mix, share_targets, split_quotas


def test_mix_meets_its_targets_and_repeats(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.choice([0, 1, 5, 40, 300]), rng.choice(["b", "a", None, "ü", "hot", "hot", "hot"]), "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, shard string")
    plan = plan_mix(docs, shards=8)
    found = plan.documents.collect()
    assert len(found) == 3000 and all(r.size == rows[r.doc_id][1].count("w") and len(r.shards) <= 2 for r in found)
    order = ["a", "b", "hot", "ü", None]
    size = {s: sum(r.size for r in found if r.source == s) for s in order}
    targets = share_targets(size, dict(zip(order, (3, 1, 2, 3, 1), strict=True)), 1.5 * sum(size.values()), 2)
    for s in order:
        own = [r for r in found if r.source == s]
        assert {r.target for r in own} == {targets[s]} and {r.source_size for r in own} == {size[s]}
        assert sum(r.size * len(r.shards) for r in own) == pytest.approx(targets[s], abs=5)
    mix = draw_mix(docs, plan)
    assert mix.count() == sum(len(r.shards) for r in found) and mix.columns == ["doc_id", "text", "source", "shard"]
    assert mix.select("shard").distinct().count() == 8
    assert sorted(map(str, plan_mix(docs, shards=8).documents.collect())) == sorted(map(str, found))
    moves = [line for line in mix._jdf.queryExecution().optimizedPlan().toString().splitlines() if "RepartitionByExpression" in line]
    physical = mix._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert len(moves) == 1 and "SortMergeJoin" not in physical and "ShuffledHashJoin" not in physical  # texts are shuffled once


def test_a_very_long_document_leaves_no_gap(spark):
    rng = random.Random(5)
    sizes = {(s, i): rng.randrange(5, 40) for s in range(12) for i in range(400)}
    for s in range(12):
        sizes[s, 0] = sum(sizes[s, i] for i in range(1, 400)) * 3 // 7  # 30 percent of the source
    docs = spark.createDataFrame([(1000 * s + i, "w " * n, str(s)) for (s, i), n in sizes.items()], "doc_id bigint, text string, source string")
    plan = plan_mix(docs, {str(s): 1 for s in range(12)}, share=0.5).documents
    taken = plan.groupBy("source", "target").agg(F.sum(F.col("size") * F.size("shards")).alias("words")).collect()
    assert len(taken) == 12
    for r in taken:
        assert r.target - 5 < r.words <= r.target


def test_rows_without_an_id_are_drawn(spark):
    rows = [(i if i % 3 == 0 else None, f"w{i // 2} " * (1 + i % 7), ("a", None)[i % 2]) for i in range(600)]
    rows += [(None, "same words", "a"), (None, "same words", None), (None, None, "a"), (3, "same id", "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    plan = plan_mix(docs, share=0.7)
    copies = sorted((str(r.source), r.doc_id or -1, r.size) for r in plan.documents.collect() for _ in r.shards)
    mix = draw_mix(docs, plan).collect()
    assert sorted((str(r.source), r.doc_id or -1, len((r.text or "").split())) for r in mix) == copies
    assert 200 < len({r.text for r in mix if r.doc_id is None}) < 400


def test_targets_reshare_what_exceeds_the_limit():
    assert share_targets({"a": 100, "b": 10, "c": 0}, {"a": 1, "b": 1, "c": 5}, 165, 2) == {"a": 145, "b": 20, "c": 0}


def test_shards_take_every_block_once():
    quotas = np.array([500, 20, 0, 3])
    shares = split_quotas(quotas, 7, np.random.default_rng(0))
    assert (shares.sum(axis=0) == quotas).all()
    assert np.ptp(shares.sum(axis=1)) <= 3


def test_odd_tables(spark):
    kind = "doc_id bigint, text string, source string"
    assert plan_mix(spark.createDataFrame([], kind)).documents.count() == 0
    rows = plan_mix(spark.createDataFrame([(1, None, None), (1, None, None), (None, "a b", "x"), (2, "a b", "x")], kind)).documents.withColumn("n", F.size("shards")).collect()
    assert len(rows) == 4 and all(r.n <= 2 for r in rows)
