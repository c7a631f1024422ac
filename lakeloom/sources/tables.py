"""Explicit schemas of the lakehouse tables and a reader that applies them.

Every read passes a schema, so no inference pass runs and a column that drifts
in type fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SALE_COLUMNS = ["id", "sale_date", "product", "category", "quantity", "unit_price", "region"]

SALE_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("product", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", T.DecimalType(12, 2)),
    T.StructField("region", T.StringType()),
]

BRONZE_SCHEMA = T.StructType(
    SALE_FIELDS
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("ingestion_ts", T.TimestampType()),
    ]
)

PRODUCT_DIM_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("margin_pct", T.DoubleType()),
    ]
)

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

CORRECTION_SCHEMA = T.StructType(
    [T.StructField("correction_id", T.LongType()), T.StructField("id", T.LongType()), T.StructField("action", T.StringType())]
    + SALE_FIELDS[1:]
    + [T.StructField("discount", T.DecimalType(5, 4)), T.StructField("changed_at", T.TimestampType())]
)

CORPUS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SNAPSHOT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("operation", T.StringType()),
        T.StructField("summary", T.MapType(T.StringType(), T.StringType())),
    ]
)

SNAPSHOT_REFS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("made_current_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "sale_rows": BRONZE_SCHEMA,
    "product_dim": PRODUCT_DIM_SCHEMA,
    "delivery_lines": DELIVERY_SCHEMA,
    "resent_lines": DELIVERY_SCHEMA,
    "sale_corrections": CORRECTION_SCHEMA,
    "corpus_lines": CORPUS_SCHEMA,
    "snapshot_log": SNAPSHOT_LOG_SCHEMA,
    "snapshot_refs": SNAPSHOT_REFS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))
