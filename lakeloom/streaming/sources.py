"""Streaming readers over landing folders of arriving files.

Each arriving unit (a CSV delivery, a sales load, a text file, a slice of the
correction feed) is one or more Parquet files under the landing folder.  The
file source records which files it has consumed in the checkpoint, so a
restarted query continues after the last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_landing(spark: SparkSession, landing: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a landing folder of Parquet files with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def run_available(query_builder, checkpoint: str, spark: SparkSession | None = None, state_partitions: int | None = None):
    """Start a writeStream builder that processes everything available now, then stops; waits for it.

    Every micro-batch loads and stores each partition of a query's state, however few
    keys it holds.  With ``state_partitions``, a query of ``spark`` has at most so many
    instead of one for each shuffle partition.  It keeps the number it first started with.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name) if state_partitions else None
    try:
        if state_partitions:  # a query keeps the settings it started with
            spark.conf.set(name, str(min(int(before), state_partitions)))
        q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        if state_partitions:
            spark.conf.set(name, before)
    q.awaitTermination()
    return q
