"""Order-dependent lookups that stay balanced when one key holds a large share of rows.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a hot key to
one task.  Here rows are first split into (key, time bucket) groups, the lag
runs inside each bucket, and the first row of a bucket takes the last row of
the previous bucket from a small per-bucket aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(
    events: DataFrame, keys: Sequence[str], time_col: str, value_col: str, bucket: Column, out: str = "prev_value"
) -> DataFrame:
    """One row per distinct (keys, time) with ``value_col`` of the latest earlier time.

    Rows sharing (keys, time) collapse to their largest ``value_col``.  ``out`` is
    the value at the greatest time strictly below this one within ``keys``, null
    when there is none.  ``bucket`` must be monotone in time (e.g. the day).
    """
    keys = list(keys)
    ev = events.groupBy(*keys, time_col).agg(F.max(value_col).alias(value_col)).withColumn("_bucket", bucket)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(time_col)
    local = ev.withColumn("_local_prev", F.lag(value_col).over(inside))
    last = ev.groupBy(*keys, "_bucket").agg(F.max(F.struct(F.col(time_col), F.col(value_col))).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last.select(*keys, "_bucket", F.lag(F.col("_last")[value_col]).over(across).alias("_carried"))
    return local.join(carried, [*keys, "_bucket"], "left").select(
        *keys, time_col, value_col, F.coalesce("_local_prev", "_carried").alias(out)
    )
