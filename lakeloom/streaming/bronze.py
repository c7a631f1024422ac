"""Continuous ingestion of CSV deliveries into Bronze.

Every micro-batch is parsed exactly like the batch ingestion job and written into
one folder of Bronze and one of the quarantine, named for the batch.  A micro-batch
replayed after a restart writes the same folders again instead of adding copies.  A
Bronze table therefore belongs to one checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.plans import ingest as I
from lakeloom.sources import delivery as D
from lakeloom.sources.tables import DELIVERY_SCHEMA
from lakeloom.streaming.sources import read_landing, run_available


def ingest_batch(lines: DataFrame, batch_id: int, bronze_path: str, quarantine_path: str) -> None:
    """Parse one micro-batch of delivery lines into Bronze and the quarantine."""
    I.write_run(D.bronze_rows(lines, F.current_timestamp()), bronze_path, f"batch-{batch_id}")
    I.write_run(D.quarantine_rows(lines), quarantine_path, f"batch-{batch_id}")


def _run(lines: DataFrame, bronze_path: str, quarantine_path: str, checkpoint: str):
    writer = lines.writeStream.foreachBatch(lambda batch, batch_id: ingest_batch(batch, batch_id, bronze_path, quarantine_path))
    return run_available(writer, checkpoint)


def bronze_stream(
    spark: SparkSession, landing: str, bronze_path: str, quarantine_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Ingest every delivery available in ``landing``, resuming from ``checkpoint``; waits until done."""
    return _run(read_landing(spark, landing, DELIVERY_SCHEMA, max_files_per_trigger), bronze_path, quarantine_path, checkpoint)


def csv_folder_stream(
    spark: SparkSession, folder: str, bronze_path: str, quarantine_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Ingest the CSV files below ``folder`` that ``checkpoint`` has not seen yet, each once; waits until done.

    Files count by path, so one file name may arrive in several folders.  However old
    a file's modification time is, it is loaded.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _run(D.read_csv_folder(reader, folder), bronze_path, quarantine_path, checkpoint)
