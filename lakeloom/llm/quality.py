"""A document quality classifier learnt from positive and unlabelled texts.

Trusted documents are the positives and plain corpus text is unlabelled, so it
holds good documents too.  With ``p`` the estimated share of good documents, the
risk of calling bad text good is the unlabelled risk less ``p`` times the positive
one.  That estimate is kept from going below zero, which would be over-fitting.

Features are the frequencies of neighbouring character classes in the whole text,
its length, and how often a word repeats the one before it: they tell prose from
markup, tables, shouting, symbol noise and stuttering in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from lakeloom.llm.words import NOT_SPACE, runs, split_words, text_bytes
from lakeloom.operators.joins import broadcast_if_small

#: Documents of each kind, positive and unlabelled, that a fit reads at most.
FIT_DOCUMENTS = 4000

_KINDS = np.zeros(256, np.int64)  # control characters
_KINDS[[32, 10, 9]] = 1, 2, 3
_KINDS[48:58], _KINDS[65:91], _KINDS[97:123], _KINDS[128:] = 4, 5, 6, 7
for _n, _code in enumerate([*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)], 8):
    _KINDS[_code] = _n
_WIDTH = int(_KINDS.max()) + 1
FEATURES = _WIDTH * _WIDTH + 2


def _repeated(texts: pa.Array) -> np.ndarray:
    """The share of each text's words that equal the word before them."""
    shares = []
    for words in split_words(texts, NOT_SPACE):
        same = np.zeros(len(words.hashes) + 1, np.int64)
        same[2:] = np.cumsum(words.hashes[1:] == words.hashes[:-1])
        first, last = words.first[:-1], words.first[1:]
        shares.append((same[last] - same[np.minimum(first + 1, last)]) / np.maximum(last - first, 1))
    return np.concatenate(shares) if shares else np.zeros(0)


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Feature rows of consecutive runs of ``texts``; an empty text is all zeros."""
    data, offsets = text_bytes(texts)
    repeated = np.sqrt(_repeated(texts))
    for i, j in runs(offsets, 1 << 19):
        at = offsets[i : j + 1] - offsets[i]
        kinds, size = _KINDS[data[offsets[i] : offsets[j]]], np.diff(at)
        owner = np.repeat(np.arange(j - i), size)
        inner = owner[1:] == owner[:-1]
        pairs = (owner[:-1] * (_WIDTH * _WIDTH) + kinds[:-1] * _WIDTH + kinds[1:])[inner]
        counts = np.bincount(pairs, minlength=(j - i) * _WIDTH * _WIDTH).reshape(j - i, -1)
        rows = np.empty((j - i, FEATURES), np.float32)
        rows[:, :-2] = np.sqrt(counts / np.maximum(size - 1, 1)[:, None])
        rows[:, -2] = np.log1p(size) / 10
        rows[:, -1] = repeated[i:j]
        yield rows


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass(frozen=True)
class Classifier:
    """A logistic score over the features."""

    weights: np.ndarray
    bias: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return _logistic((rows @ self.weights + self.bias).astype(np.float64))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 250, rate: float = 0.05, decay: float = 1e-4) -> Classifier:
    """Minimises the non-negative unbiased risk with the logistic loss."""
    if not len(positive) or not len(unlabelled):
        return Classifier(np.zeros(FEATURES, np.float32), float(np.log(prior / (1 - prior))))
    both = np.concatenate([positive, unlabelled])
    centre, spread = both.mean(axis=0), both.std(axis=0) + np.float32(0.01)
    positive, unlabelled = (positive - centre) / spread, (unlabelled - centre) / spread
    w, b = np.zeros(FEATURES, np.float32), 0.0
    mean, square = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(1, steps + 1):
        zp, zu = positive @ w + b, unlabelled @ w + b
        sp, su = _logistic(zp), _logistic(zu)
        bad_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        gp, gu = -prior * sp / len(sp), su / len(su)
        if bad_risk < 0:  # step back from over-fitting
            gp, gu = -gp, -gu
        else:
            gp = gp + prior * (sp - 1) / len(sp)
        slope = np.append(gp.astype(np.float32) @ positive + gu.astype(np.float32) @ unlabelled + decay * w, gp.sum() + gu.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        w, b = (w - move[:-1]).astype(np.float32), float(b - move[-1])
    weights = w / spread
    return Classifier(weights.astype(np.float32), float(b - centre @ weights))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled ones, judged by how many score like positives.

    Above any score lie at least as many unlabelled texts as the good ones among them,
    so the least ratio to the share of positives above it is the estimate.  Half of the
    texts teach the scores and the other half are counted.
    """
    if min(len(positive), len(unlabelled)) < 20:
        return 0.5
    scores = fit(positive[::2], unlabelled[::2], 0.5)
    good, every = scores.score(positive[1::2]), scores.score(unlabelled[1::2])
    ratios = [(every >= cut).mean() / (good >= cut).mean() for cut in np.quantile(good, np.linspace(0.02, 0.5, 13))]
    return float(np.clip(min(ratios), 0.01, 0.99))


@F.arrow_udf(BinaryType())
def _feature_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([row.tobytes() for rows in features(texts) for row in rows], pa.binary())


def _sample(docs: DataFrame, ids: DataFrame, id_column: str, text_column: str, most: int) -> np.ndarray:
    """Features of the ``most`` documents of ``ids`` that come first by a hash of their id."""
    chosen = ids.select(F.col(id_column).alias("_id")).where("_id is not null").distinct().orderBy(F.xxhash64("_id"), "_id").limit(most)
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).join(broadcast_if_small(chosen), "_id")
    rows = texts.select("_id", _feature_bytes("_text").alias("row")).collect()
    rows = sorted((r["_id"], r["row"]) for r in rows)  # the same order, and so the same fit, in every run
    return np.frombuffer(b"".join(row for _, row in rows), np.float32).reshape(-1, FEATURES)


def learn_quality(
    docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", most: int = FIT_DOCUMENTS
) -> Classifier:
    """Fits a classifier on ``docs``, the unlabelled text, and the documents that ``labels`` marks 1.

    At most ``most`` documents of each kind are read, chosen by a hash of their id.
    Other labels are not used: the share of good documents is estimated from the
    texts.  With too few texts of a kind it counts as one half, and without any every
    score is that share.
    """
    positive = _sample(docs, labels.where(F.col(label_column) == 1), id_column, text_column, most)
    unlabelled = _sample(docs, docs, id_column, text_column, most)
    return fit(positive, unlabelled, estimate_prior(positive, unlabelled))


def quality_score(text: str | Column, classifier: Classifier) -> Column:
    """The score of a text column, from 0 to 1; null and empty texts get the score of an empty text."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [classifier.score(rows) for rows in features(texts)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)
