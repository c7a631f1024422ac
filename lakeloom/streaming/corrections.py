"""Applying the correction feed to a versioned table as an upsert stream.

The latest change per sale id (largest changed_at, then correction_id) is kept
in Spark's checkpointed state store by a streaming aggregate.  In update mode
each micro-batch emits the current winner of every id it touched; that set is
merged into the table as one version tagged with the batch id.  A late change
that is older than the id's winner leaves the winner in place, so re-applying it
changes nothing.  A replayed micro-batch whose version is already committed is
skipped, so each batch takes effect exactly once.  Corrections without an id are
set aside by a separate file sink, which is exactly-once by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.plans.versioned import VersionedTable
from lakeloom.session import work_dir
from lakeloom.sources.tables import CORRECTION_SCHEMA
from lakeloom.streaming.sources import read_landing, run_available

ORDER = ["changed_at", "correction_id"]
BATCH_TAG = "stream-batch"


def latest_changes(feed: DataFrame) -> DataFrame:
    """Streaming winner per non-null id: the change with the largest (changed_at, correction_id)."""
    values = [c for c in CORRECTION_SCHEMA.fieldNames() if c not in ("id", *ORDER)]
    best = feed.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max(F.struct(*[F.col(c) for c in ORDER], *[F.col(c) for c in values])).alias("_w")
    )
    return best.select("id", *[F.col(f"_w.{c}").alias(c) for c in [*ORDER, *values]])


def apply_batch(table: VersionedTable, winners: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch's winners as a table version, unless that batch is already committed."""
    if str(batch_id) in table.commit_tags(BATCH_TAG):
        return
    # The merge reads the winners several times; written once, they update the state behind them once.
    path = work_dir(table.spark, "correction_batch")
    winners.write.parquet(path)
    table.merge(table.spark.read.schema(winners.schema).parquet(path), key="id", tag={BATCH_TAG: str(batch_id)})


def corrections_stream(
    spark: SparkSession, landing: str, table: VersionedTable, set_aside_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Merge every correction available in ``landing`` into ``table``, resuming from ``checkpoint``."""
    feed = read_landing(spark, landing, CORRECTION_SCHEMA, max_files_per_trigger).select(*CORRECTION_SCHEMA.fieldNames())
    aside = (
        feed.where(F.col("id").isNull()).writeStream.format("parquet").option("path", set_aside_path)
        .option("checkpointLocation", checkpoint + "/set_aside").trigger(availableNow=True).start()
    )
    writer = latest_changes(feed).writeStream.outputMode("update").foreachBatch(lambda b, i: apply_batch(table, b, i))
    try:
        run_available(writer, checkpoint + "/merge")
    except Exception:
        aside.stop()
        raise
    aside.awaitTermination()
