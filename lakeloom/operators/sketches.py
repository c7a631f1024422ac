"""Bounded-memory estimates: distinct counts, quantiles and samples.

* distinct counts use HyperLogLog++ (``approx_count_distinct``),
* quantiles use Spark's percentile sketch (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, key: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-null ``value`` per ``key`` (relative sd ``rsd``)."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).cast("double").alias("est"))


def approx_quantiles_by(df: DataFrame, key: str, value: str, probs=(0.5, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of non-null ``value`` per ``key``; rank error <= n / accuracy."""
    q = F.percentile_approx(F.col(value), list(probs), accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(key).agg(q.alias("_q"))
    return out.select(key, *[F.col("_q")[i].cast("double").alias(f"p{int(round(p * 100))}") for i, p in enumerate(probs)])


def stratified_sample(df: DataFrame, key: str, fraction: float, seed: int = 17, fractions: dict | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction`` in every stratum of ``key``.

    With one fraction for all strata a Bernoulli sample is already stratified; a
    per-stratum ``fractions`` mapping uses ``sampleBy``.  Rows are never repeated.
    """
    if fractions:
        return df.sampleBy(key, fractions, seed)
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
