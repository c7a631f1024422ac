"""Per-load audit of late, future-dated and undated rows over a stream of Bronze loads.

Each micro-batch counts its rows per load and writes the partial counts into its
own partition (rewritten in place on replay).  The audit is the sum of partials
per load, so it is the same whatever the batch boundaries or arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.calendar import utc_date
from lakeloom.session import session_time_zone
from lakeloom.sources.tables import BRONZE_SCHEMA
from lakeloom.streaming.sources import read_landing, run_available

LATE_DAYS = 14


def load_counts(loads: DataFrame, session_tz: str, late_days: int = LATE_DAYS) -> DataFrame:
    """Per (source_file, ingestion_ts): rows, rows dated over ``late_days`` before the load day, after it, undated."""
    load_date = utc_date("ingestion_ts", session_tz)
    return loads.groupBy("source_file", "ingestion_ts").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("sale_date") < F.date_sub(load_date, late_days)).alias("late_rows"),
        F.count_if(F.col("sale_date") > load_date).alias("future_rows"),
        F.count_if(F.col("sale_date").isNull()).alias("undated_rows"),
    )


def audit_batch(batch: DataFrame, batch_id: int, audit_path: str, session_tz: str) -> None:
    """Write one micro-batch's per-load counts into its own partition (rewritten on replay)."""
    (
        load_counts(batch, session_tz).withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(audit_path)
    )


def read_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    """Per-load counts summed over all micro-batches."""
    return spark.read.parquet(audit_path).groupBy("source_file", "ingestion_ts").agg(
        *[F.sum(c).cast("long").alias(c) for c in ["row_count", "late_rows", "future_rows", "undated_rows"]]
    )


def audit_stream(spark: SparkSession, landing: str, audit_path: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Audit every load available in ``landing``, resuming from ``checkpoint``."""
    tz = session_time_zone(spark)
    loads = read_landing(spark, landing, BRONZE_SCHEMA, max_files_per_trigger).select(*BRONZE_SCHEMA.fieldNames())
    writer = loads.writeStream.foreachBatch(lambda b, i: audit_batch(b, i, audit_path, tz))
    return run_available(writer, checkpoint)
