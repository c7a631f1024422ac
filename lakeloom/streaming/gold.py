"""Gold metrics maintained from a stream of Bronze loads.

Arriving rows are cleaned, enriched (stream-static left join to the dimension,
broadcast after a size check) and priced exactly as the batch Silver job does.
Exact sums and counts per Gold group live in the checkpointed state store; each
micro-batch publishes the complete, updated Gold table by overwriting it.  No
watermark is used, so a row dated long before its load still updates its month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.calendar import year_month_of
from lakeloom.functions.money import as_double, line_profit, line_total, mean_half_up
from lakeloom.plans import medallion as M
from lakeloom.operators.joins import enrich
from lakeloom.session import work_dir
from lakeloom.sources.tables import BRONZE_SCHEMA
from lakeloom.streaming.sources import read_landing, run_available

#: There is only one key for each Gold row.
STATE_PARTITIONS = 8


def gold_state(bronze_stream: DataFrame, dim: DataFrame) -> DataFrame:
    """Streaming aggregate of exact Gold sums per region, category, year and month."""
    silver = enrich(M.valid_sales(bronze_stream), dim, on="product", columns=("supplier", "margin_pct"))
    total = line_total()
    return silver.groupBy(
        "region", "category", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")
    ).agg(
        F.sum(total).alias("_revenue"),
        F.sum(line_profit(total, "margin_pct")).alias("_profit"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").alias("units"),
    )


def publish_gold(spark: SparkSession, state: DataFrame, gold_path: str) -> None:
    """Overwrite the Gold table with the complete, updated aggregate."""
    # Sorting reads its input twice; written once, the aggregate updates the state behind it once.
    path = work_dir(spark, "gold_state")
    state.write.parquet(path)
    gold = spark.read.schema(state.schema).parquet(path).select(
        "region", "category", "year", "month", year_month_of("year", "month").alias("year_month"),
        as_double("_revenue").alias("revenue"), as_double("_profit").alias("profit"), "transactions",
        mean_half_up(F.col("_revenue"), F.col("transactions")).alias("avg_ticket"), "units",
        F.current_timestamp().alias("gold_ts"),
    )
    gold.orderBy("region", "year", "month", "category").write.mode("overwrite").parquet(gold_path)


def gold_stream(
    spark: SparkSession, landing: str, dim: DataFrame, gold_path: str, checkpoint: str, max_files_per_trigger: int | None = None
):
    """Update Gold from every load available in ``landing``, resuming from ``checkpoint``; waits until done."""
    loads = read_landing(spark, landing, BRONZE_SCHEMA, max_files_per_trigger).select(*BRONZE_SCHEMA.fieldNames())
    state = gold_state(loads, dim)
    writer = state.writeStream.outputMode("complete").foreachBatch(lambda b, _id: publish_gold(spark, b, gold_path))
    return run_available(writer, checkpoint, spark, STATE_PARTITIONS)
