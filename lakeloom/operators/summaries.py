"""Small stored summaries of sales, merged to answer any period without the sales.

Per load, month and region a summary holds the number of sales, a sketch of the distinct
products (HyperLogLog) and one of the unit prices (KLL quantiles).  Both sketches merge
without loss beyond their stated error: about 1.6 percent for distinct products and
half a percent of the rows for the place of a quantile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.calendar import year_month
from lakeloom.operators.joins import broadcast_if_small
from lakeloom.sources import sinks

LOAD = ["source_file", "ingestion_ts"]
PRODUCT_BITS, PRICE_ITEMS = 12, 800


def summarise(sales: DataFrame) -> DataFrame:
    """One summary per load, month and region; sales without a date are in no month."""
    return sales.where("sale_date is not null").groupBy(*LOAD, year_month("sale_date").alias("month"), "region").agg(
        F.count(F.lit(1)).alias("sales"),
        F.hll_sketch_agg("product", F.lit(PRODUCT_BITS)).alias("products"),
        F.count("unit_price").alias("prices"),
        F.kll_sketch_agg_double(F.col("unit_price").cast("double"), F.lit(PRICE_ITEMS)).alias("price_places"),
    )


def add_summaries(spark: SparkSession, sales: DataFrame, path: str) -> None:
    """Append the summaries of the loads in ``sales`` that ``path`` does not hold yet."""
    if sinks.path_exists(spark, path):
        sales = sales.join(broadcast_if_small(spark.read.parquet(path).select(*LOAD).distinct()), LOAD, "left_anti")
    summarise(sales).write.mode("append").parquet(path)


def estimate_period(summaries: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Per region: sales in the months from ``first_month`` to ``last_month``, estimated distinct products and price quantiles."""
    merged = summaries.where(F.col("month").between(first_month, last_month)).groupBy("region").agg(
        F.sum("sales").alias("sales"), F.hll_union_agg("products").alias("products"),
        F.sum("prices").alias("prices"), F.kll_merge_agg_double("price_places").alias("price_places"),
    )
    place = lambda share: F.when(F.col("prices") > 0, F.kll_sketch_get_quantile_double("price_places", F.lit(share)))
    return merged.select(
        "region", "sales", F.hll_sketch_estimate("products").cast("double").alias("est_products"), place(0.5).alias("p50"), place(0.9).alias("p90")
    )
