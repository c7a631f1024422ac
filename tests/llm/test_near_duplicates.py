import random

import numpy as np

from pyspark.sql import functions as F

from lakeloom.llm import near_duplicates as module
from lakeloom.llm.components import connected
from lakeloom.llm.near_duplicates import REGISTERS, likely_similarity, near_duplicates, registers
from tests.llm.helpers import components, shingle_set, similar

COLUMNS = "doc_id bigint, text string, component_id string"


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    base = [[f"w{rng.randrange(500)}" for _ in range(80)] for _ in range(4)]
    # A large group whose members are only partly within reach of each other.
    texts = [edited(rng, base[0], rng.randrange(0, 12)) for _ in range(300)]
    texts += [edited(rng, rng.choice(base[1:]), rng.randrange(0, 9)) for _ in range(60)]
    texts += [texts[3].upper(), texts[3] + " ", None, None, "", " \t", "one", "One", "two words", "é\u00a0x y", "É\u00a0x y"]
    for k in (2, 5):
        rows = near_duplicates(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], COLUMNS), shingle=k).collect()
        sets = {i: shingle_set(t, k) for i, t in enumerate(texts)}
        expected = components(list(sets), lambda a, b: similar(sets[a], sets[b]))
        assert {r.doc_id: r.component_id for r in rows} == expected
        assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in rows)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    same = "a b c d e f g h"
    rows = near_duplicates(spark.createDataFrame([(7, same, ""), (7, same, ""), (9, same, ""), (None, same, "")], COLUMNS)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in rows) == [(0, None, True), (7, 7, True), (7, 7, True), (9, 7, False)]
    assert near_duplicates(spark.createDataFrame([], COLUMNS)).count() == 0


def test_sketches_merge_and_estimate_similarity():
    rng = np.random.default_rng(1)
    shared, one, two = (rng.integers(0, 2**63, n, dtype=np.uint64) for n in (3000, 500, 500))
    a, b = np.concatenate([shared, one]), np.concatenate([shared, two])
    ka, kb = registers(a), registers(b)
    assert (registers(np.concatenate([a, b])) == np.maximum(ka, kb)).all()
    found = likely_similarity(len(a), np.array([len(b)]), np.array([(ka > kb).sum()]), np.array([(ka < kb).sum()]))
    assert abs(found[0] - 0.75) < 5 * (0.75 * 0.25 / REGISTERS) ** 0.5


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(500, 499), (499, 499)], "a bigint, b bigint"))
    found = {r.id: r.component for r in connected(links).collect()}
    assert found == {i: 0 for i in range(201)} | {499: 499, 500: 499}


def test_comparisons_grow_with_the_texts_that_share_bands(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 16)
    compare, met = module._confirmed_links, []

    def counted(docs, places, shingle, percent):
        met.append(places.agg(F.sum(F.expr("high - low + 1"))).first()[0] or 0)
        return compare(docs, places, shingle, percent)

    monkeypatch.setattr(module, "_confirmed_links", counted)
    rng, work = random.Random(3), []
    copied = [f"c{i}" for i in range(200)]
    for n in (100, 300):
        # Each text of the chain is a candidate for the next one, but not similar enough.
        texts = [" ".join(f"w{k}" for k in range(15 * i, 15 * i + 100)) for i in range(n)]
        texts += [edited(rng, copied, rng.randrange(0, 8)) for _ in range(n)]
        rows = near_duplicates(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], COLUMNS), shingle=2).collect()
        assert {r.doc_id: r.component_id for r in rows} == {i: min(i, n) for i in range(2 * n)}
        work.append(sum(met))
        met.clear()
    assert work[1] < 3.6 * work[0], work
