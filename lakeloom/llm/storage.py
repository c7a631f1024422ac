"""Intermediate results kept on the session's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeloom.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Cuts the lineage: what follows never repeats the work, and a lost executor
    costs only a re-read.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
