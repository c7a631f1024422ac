"""Joins of sales facts to dimensions.

A dimension is broadcast only after its size has been measured against a limit;
beyond the limit the join stays a shuffle join and adaptive execution splits
skewed keys (one product may carry a large share of the sales).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Measured size of a (small) DataFrame: UTF-8 bytes of strings plus 8 per other value."""
    parts = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)) + F.lit(8))
        else:
            parts.append(F.lit(8))
    width = parts[0]
    for p in parts[1:]:
        width = width + p
    row = df.agg(F.sum(width.cast("long")).alias("b"), F.count(F.lit(1)).alias("n")).first()
    return int(row["b"] or 0) + 16 * int(row["n"] or 0)


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its measured size is within ``max_bytes``, else ``df`` unchanged."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def hashed_side(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``df`` as the side of an equi-join that is hashed, so that the rows on the other side are never sorted.

    It is broadcast when small.  If not, each partition of it must fit into a task's memory.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df.hint("shuffle_hash")


def enrich(
    facts: DataFrame,
    dim: DataFrame,
    on: str = "product",
    columns: Sequence[str] = ("supplier", "margin_pct"),
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Left equi-join of facts to selected dimension columns on exact key text.

    Unmatched facts keep null dimension columns; a key present k times in the
    dimension yields k rows.  The key becomes the first output column.
    """
    side = broadcast_if_small(dim.select(on, *columns), max_broadcast_bytes)
    return facts.join(side, on=on, how="left")


def unmatched_keys(facts: DataFrame, dim: DataFrame, on: str = "product", max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Distinct non-null keys of ``facts`` with no dimension row, with their fact row counts."""
    keys = broadcast_if_small(dim.select(on).distinct(), max_broadcast_bytes)
    return (
        facts.where(F.col(on).isNotNull())
        .join(keys, on=on, how="left_anti")
        .groupBy(on)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
