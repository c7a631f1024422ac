"""Conditional updates of a plain DataFrame."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Replaces values on rows where ``condition`` is true; rows where it is false or null keep theirs."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({name: F.when(hit, value).otherwise(F.col(name)) for name, value in assignments.items()})
