import math
import random

import pytest
from pyspark.sql import functions as F

from lakeloom.llm import hard_negatives as module
from lakeloom.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank string"


def mined(rows, anchors, scale=256):
    """The answer of a comparison of all pairs."""
    whole = [(i, label, [math.floor(scale * x) for x in v]) for i, v, label in rows]
    out = []
    for own, label, a in whole:
        if own not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v, strict=True)), i, other) for i, other, v in whole if i != own and len(v) == len(a))
        for positive, i, _ in [x for x in scored if x[2] == label][:5]:
            fits = [(-s, j) for s, j, other in scored if other != label and 50 * -positive <= 100 * -s <= 95 * -positive]
            out += [(own, i, rank, j, -positive, s) for rank, (s, j) in enumerate(fits[:3], 1)]
    return sorted(out)


def test_equals_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(module, "BUCKET_VECTORS", 150)
    rng = random.Random(9)
    centres = [[rng.gauss(0, 1) for _ in range(10)] for _ in range(6)]
    rows = []
    for i in range(900):
        label, long = rng.randrange(6), rng.choice([0.1, 1, 1, 5])
        rows.append((i, [long * (x + rng.gauss(0, 0.7)) for x in centres[label]], label if rng.random() < 0.9 else (label + 1) % 6, ""))
    rows += [(2000 + i, [0.5] * 10, i % 2, "") for i in range(200)] + [(3000, [0.0] * 10, 1, ""), (3050, [-1.0] * 10, 9, "")]
    odd = [(4000, None, 1, ""), (4050, [], 1, ""), (4100, [math.nan] * 10, 1, ""), (4150, [1.0] * 10, None, ""), (4200, [1.0, None], 1, ""), (None, [1.0] * 10, 1, "")]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    kept = [(r.vec_id, r.embedding, r.label) for r in table.where("vec_id < 4000").collect()]
    found = hard_negatives(table, F.col("id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == mined(kept, {i for i, *_ in kept if i % 50 == 0})
    assert hard_negatives(table.limit(0), F.col("id") == 0).count() == 0


def test_large_components_stay_exact(spark):
    rows = [(0, [3e6, 1.0], 1, ""), (1, [3e6, 2.0], 1, ""), (2, [2.7e6, 1.0], 2, ""), (3, [2.7e6, 3.0], 2, "")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") == 0).collect()
    assert sorted(map(tuple, found)) == mined([(i, v, label) for i, v, label, _ in rows], {0})
    with pytest.raises(Exception, match="too large"):
        hard_negatives(spark.createDataFrame([(0, [1e30], 1, ""), (1, [1e30], 1, "")], SCHEMA), F.col("id") == 0).count()
