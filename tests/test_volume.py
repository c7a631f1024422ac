"""Steps that keep shuffles and task memory small on large tables.  All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from lakeloom.operators import ranking
from lakeloom.operators.joins import hashed_side


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _loads(spark, parts=3):
    return spark.range(0, 60, 1, parts).select("id", F.floor(F.col("id") / 12).alias("load"), F.when(F.col("id") % 3 > 0, "N").alias("region"))


def test_repeated_ids_are_hashed_not_sorted(spark):
    rows, ids = spark.range(50), spark.range(5)
    joined = rows.join(hashed_side(ids, max_bytes=0), "id", "left_semi")
    assert "ShuffledHashJoin" in _plan(joined) and joined.count() == 5


def test_top_sales_leave_out_small_ones_before_sorting(spark):
    values = [(i, r, "p", 1, i % 90) for r in ("N", None) for i in range(200)] + [(1, "few", "p", 1, 5), (2, "few", "p", 1, 5)]
    sales = spark.createDataFrame(values, "id long, region string, product string, quantity long, unit_price int").select(
        "id", "region", "product", "quantity", F.col("unit_price").cast("decimal(12,2)").alias("unit_price"),
        F.lit(None).cast("date").alias("sale_date"), F.lit("f").alias("source_file"), F.current_timestamp().alias("ingestion_ts"))
    top = ranking.top_sales_per_region(sales, 3)
    assert "Join" in _plan(top)  # with the least total that can be among the largest
    found = {(r["region"], r["rank"], r["id"]) for r in top.collect()}
    assert found == {(r, k, i) for r in ("N", None) for k, i in ((1, 89), (2, 179), (3, 88))} | {("few", 1, 1), ("few", 2, 2)}
