"""Connected components of a link table, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is its smallest id.

    Each round hangs every id below its smallest neighbour, merges each tree into
    its root and keeps only the links between different roots.  At least half of
    the linked ids go in a round, so few rounds and ever fewer links remain.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    labels = links.select(F.col("a").alias("id"), F.col("b").alias("component")).limit(0)
    while not links.isEmpty():
        roots = _roots(links)
        merged = roots.select(F.col("id").alias("component"), "root")
        fresh = roots.join(labels.select("id"), "id", "left_anti").select("id", F.col("root").alias("component"))
        labels = labels.join(merged, "component", "left").select("id", F.coalesce("root", "component").alias("component"))
        labels = stored(labels.union(fresh), "labels")
        links = links.join(roots.select(F.col("id").alias("a"), F.col("root").alias("root_a")), "a")
        links = links.join(roots.select(F.col("id").alias("b"), F.col("root").alias("root_b")), "b").where("root_a <> root_b")
        links = stored(links.select(F.greatest("root_a", "root_b").alias("a"), F.least("root_a", "root_b").alias("b")).distinct(), "links")
    return labels


def _roots(links: DataFrame) -> DataFrame:
    """(id, root): where the smallest neighbours lead, one after another."""
    ways = links.select("a", "b").union(links.select("b", "a"))
    up = stored(ways.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low")).select("id", F.least("id", "low").alias("root")), "roots")
    while True:
        above = up.select(F.col("id").alias("root"), F.col("root").alias("next"))
        up = stored(up.join(above, "root").select("id", F.col("next").alias("root"), (F.col("next") < F.col("root")).alias("moved")), "roots")
        if up.where("moved").isEmpty():
            return up.select("id", "root")
