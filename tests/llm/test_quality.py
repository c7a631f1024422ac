import random

import numpy as np
import pyarrow as pa

from lakeloom.llm.quality import FEATURES, features, fit, learn_quality, quality_score


def text(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choices("etaoinsr", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 200))]
    if good:
        return " ".join(words).capitalize() + "."
    return rng.choice([" | ".join(words), " ".join(w.upper() + "!!" for w in words), " ".join(w + "$#%" for w in words), " ".join([words[0]] * len(words))])


def test_held_out_accuracy_with_bad_texts_only_among_the_unlabelled(spark):
    rng = random.Random(2)
    truth = [rng.random() < 0.8 for _ in range(1200)]
    docs = spark.createDataFrame([(i, text(rng, good), None) for i, good in enumerate(truth)], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, int(truth[i])) for i in range(400)], "doc_id bigint, quality int")
    model = learn_quality(docs, labels)
    scores = [r[0] for r in docs.orderBy("doc_id").select(quality_score("text", model)).collect()]
    right = np.mean([(s >= 0.7) == good for s, good in zip(scores[400:], truth[400:], strict=True)])
    assert right > 0.97
    assert learn_quality(docs, labels).bias == model.bias
    assert learn_quality(docs, labels.where("quality = 1")).bias == model.bias  # trusted positives are all it needs


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x"), (4, "long " * 200_000), (None, "a"), (1, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id bigint, quality int")
    scores = [r[0] for r in docs.select(quality_score("text", learn_quality(docs, labels))).collect()]
    assert len(scores) == 6 and all(0 <= s <= 1 for s in scores)
    empty = docs.limit(0)
    assert empty.select(quality_score("text", learn_quality(empty, labels.limit(0)))).count() == 0


def test_features_do_not_depend_on_neighbours():
    texts = ["Ab c", "", None, "!! 12\n", "é"]
    together = np.concatenate(list(features(pa.array(texts))))
    alone = np.concatenate([next(features(pa.array([t], pa.string()))) for t in texts])
    assert together.shape == (5, FEATURES) and np.allclose(together, alone)


def test_without_negatives_the_risk_stays_bounded():
    rows = np.random.default_rng(0).random((50, FEATURES), np.float32)
    assert np.isfinite(fit(rows, rows, 0.9).score(rows)).all()
