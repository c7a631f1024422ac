"""The versioned-table walkthrough: why plain Parquet needs a whole rewrite to change,
and how a versioned table records each change instead.

Steps: rewrite a plain Parquet copy to change one product's price; then create a
versioned table from the sales (version 1), update the same price (2), run a
delete that matches nothing (3), add a nullable discount column (no version),
append extra rows (4), and read version 1 back with its original prices.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.plans.versioned import VersionedTable
from lakeloom.sources import sinks


@dataclass
class LifecycleResult:
    """The walkthrough's table, version list, first version and schema after the added column."""
    table: VersionedTable
    versions: DataFrame
    first_version: DataFrame
    schema_after_add: T.StructType


def changed_rows(versions: DataFrame) -> DataFrame:
    """Rows each version changed: added for appends, updated for overwrites, removed for deletes."""
    s = F.col("summary")
    changed = (
        F.when(F.col("operation") == "delete", s.getItem("deleted-records"))
        .when(F.col("operation") == "overwrite", F.coalesce(s.getItem("changed-records"), s.getItem("added-records")))
        .otherwise(s.getItem("added-records"))
    ).cast("long")
    return versions.select("version", "operation", changed.alias("changed_rows"), "total_records")


def sales_lifecycle(
    spark: SparkSession, sales: DataFrame, extra_rows: DataFrame, table_root: str, plain_path: str,
    product: str, new_price, delete_condition: Column,
) -> LifecycleResult:
    """Run the walkthrough: plain rewrite, create, update, no-op delete, add column, append."""
    price = F.lit(new_price).cast("decimal(12,2)")
    match = F.col("product") == F.lit(product)
    # A plain dataset has no row-level update: it is rewritten whole, then swapped in.
    sinks.write_parquet(sales, plain_path)
    sinks.rewrite_dataset(spark, plain_path, lambda df: df.withColumn("unit_price", F.when(match, price).otherwise(F.col("unit_price"))))

    table = VersionedTable(spark, table_root)
    table.create(sales)
    table.update_where(match, {"unit_price": price})
    table.delete_where(delete_condition)
    table.add_column("discount", T.DecimalType(5, 4))
    schema_after_add = table.read().schema
    table.append(extra_rows)
    return LifecycleResult(table, changed_rows(table.list_versions()), table.read(1), schema_after_add)
