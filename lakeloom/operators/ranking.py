"""Top-k reports over sales rows.

Rows are cut with a full, deterministic sort key so that results never depend
on task order.  Per-group top-k filters a ranking function against a literal,
which Spark turns into a per-task group limit before the shuffle: a hot region
ships at most k rows per task, not its whole partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.money import as_double, line_total
from lakeloom.operators.joins import broadcast_if_small

SALE_OUTPUT = ["id", "sale_date", "product", "category", "quantity", "unit_price", "region"]


def top_sales(sales: DataFrame, n: int = 10) -> DataFrame:
    """The n largest sales by exact total; ties by id (nulls last), then the other keys."""
    order = [
        F.desc("_total"), F.asc_nulls_last("id"), F.asc_nulls_last("sale_date"), F.asc_nulls_last("product"),
        F.asc_nulls_last("region"), F.asc_nulls_last("source_file"), F.asc_nulls_last("ingestion_ts"),
    ]
    t = line_total()
    cut = sales.withColumn("_total", t).where(F.col("_total").isNotNull()).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return cut.select(
        F.row_number().over(w).cast("int").alias("rank"), *SALE_OUTPUT, as_double("_total").alias("total")
    )


def top_sales_per_region(sales: DataFrame, n: int = 3) -> DataFrame:
    """The n largest sales of every region (null region included); ties at the cut are broken.

    Rows that cannot be among them are left out first, so only a few are sorted.
    """
    t = line_total()
    w = Window.partitionBy("region").orderBy(
        F.desc("_total"), F.asc_nulls_last("id"), F.asc_nulls_last("sale_date"), F.asc_nulls_last("product"),
        F.asc_nulls_last("source_file"), F.asc_nulls_last("ingestion_ts"),
    )
    priced = sales.withColumn("_total", t).where(F.col("_total").isNotNull())
    # The largest totals of n parts of a region are n sales, so no smaller total is among its n largest.
    parts = priced.groupBy("region", F.pmod(F.xxhash64("id", "product", "_total"), F.lit(64 * n)).alias("_part")).agg(F.max("_total").alias("_most"))
    least = parts.groupBy(F.col("region").alias("_region")).agg(F.get(F.sort_array(F.collect_list("_most"), asc=False), F.lit(n - 1)).alias("_least"))
    near = priced.join(broadcast_if_small(least), F.col("region").eqNullSafe(F.col("_region"))).where("_least is null or _total >= _least")
    ranked = near.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(
        "region", F.col("rank").cast("int").alias("rank"), "id", "product", "quantity", "unit_price",
        as_double("_total").alias("total"),
    )


def top_products_per_region(sales: DataFrame, n: int = 3) -> DataFrame:
    """Products by summed revenue within each region; ties at the cut are all kept."""
    grouped = sales.groupBy("region", "product").agg(F.sum(line_total()).alias("_rev"))
    w = Window.partitionBy("region").orderBy(F.desc_nulls_last("_rev"))
    ranked = grouped.withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= n).select(
        "region", "product", as_double("_rev").alias("revenue"), F.col("rank").cast("int").alias("rank")
    )


def newest_sales(sales: DataFrame, n: int = 5) -> DataFrame:
    """The n rows with the highest ids (newest loads first on equal ids)."""
    order = [
        F.desc("id"), F.desc("ingestion_ts"), F.asc_nulls_last("sale_date"), F.asc_nulls_last("product"),
        F.asc_nulls_last("region"), F.asc_nulls_last("source_file"),
    ]
    cut = sales.where(F.col("id").isNotNull()).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return cut.select(F.row_number().over(w).cast("int").alias("position"), *cut.columns)
