"""Normalised word count kept up to date as text files arrive.

Running counts per word live in the checkpointed state store (a streaming
aggregate); each micro-batch publishes the full, updated counts.  The file
source commits which files were read, so a restart counts each file once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.words import tokens
from lakeloom.sources.tables import CORPUS_SCHEMA
from lakeloom.streaming.sources import read_landing, run_available

#: Enough for the counts of a large vocabulary.
STATE_PARTITIONS = 16


def publish_counts(counts: DataFrame, out_path: str) -> None:
    """Overwrite the published counts with the complete, updated word counts."""
    counts.write.mode("overwrite").parquet(out_path)


def word_count_stream(spark: SparkSession, landing: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Count every text file available in ``landing``, resuming from ``checkpoint``."""
    lines = read_landing(spark, landing, CORPUS_SCHEMA, max_files_per_trigger)
    counts = tokens(lines, True).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(lambda b, _i: publish_counts(b, out_path))
    return run_available(writer, checkpoint, spark, STATE_PARTITIONS)
