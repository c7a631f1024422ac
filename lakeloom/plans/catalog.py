"""Catalog housekeeping and ad hoc SQL over named tables and views.

Tables are registered as external tables over their storage paths, so dropping
a table or a namespace never deletes data.  Namespaces get an explicit location
so nothing lands in the process's working directory.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def drop_tables(spark: SparkSession, namespace: str, tables: Iterable[str]) -> None:
    """Drop the named tables of a namespace if they exist (external data stays)."""
    for t in tables:
        spark.sql(f"DROP TABLE IF EXISTS {_q(namespace)}.{_q(t)}")


def drop_namespace(spark: SparkSession, namespace: str) -> None:
    """Drop an empty namespace, if it exists; one that still holds tables is an error."""
    spark.sql(f"DROP NAMESPACE IF EXISTS {_q(namespace)}")


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create a namespace, optionally at an explicit location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_q(namespace)}{where}")


def reset_namespace(spark: SparkSession, namespace: str, tables: Iterable[str] = (), location: str | None = None) -> None:
    """Drop the named tables and the namespace if present, then create the namespace.

    Fails when the namespace holds other tables: they are never dropped.
    """
    if spark.catalog.databaseExists(namespace):
        drop_tables(spark, namespace, tables)
    drop_namespace(spark, namespace)
    create_namespace(spark, namespace, location)


def register_table(spark: SparkSession, namespace: str, name: str, path: str, fmt: str = "parquet") -> None:
    """An external table over ``path``, replacing an earlier registration (the data stays in place)."""
    spark.sql(f"DROP TABLE IF EXISTS {_q(namespace)}.{_q(name)}")
    spark.sql(f"CREATE TABLE {_q(namespace)}.{_q(name)} USING {fmt} LOCATION '{path}'")


def list_catalog(spark: SparkSession, namespace: str | None = None) -> DataFrame:
    """Namespaces, or the tables of one namespace."""
    if namespace is None:
        return spark.sql("SHOW NAMESPACES")
    return spark.sql(f"SHOW TABLES IN {_q(namespace)}")


def table_sizes(spark: SparkSession, namespace: str) -> DataFrame:
    """Each table of a namespace with its column count and row count (one aggregate per table)."""
    names = [r["tableName"] for r in list_catalog(spark, namespace).collect() if not r["isTemporary"]]
    parts = [
        spark.table(f"{_q(namespace)}.{_q(n)}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(namespace).alias("namespace"), F.lit(n).alias("table_name"),
            F.lit(len(spark.table(f"{_q(namespace)}.{_q(n)}").columns)).alias("columns"), "row_count",
        )
        for n in sorted(names)
    ]
    if not parts:
        return spark.createDataFrame([], "namespace string, table_name string, columns int, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def create_view(spark: SparkSession, name: str, query: str | DataFrame) -> None:
    """A session view named ``name`` over a SQL text or a DataFrame."""
    if isinstance(query, DataFrame):
        query.createOrReplaceTempView(name)
    else:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {_q(name)} AS {query}")


def run_sql(spark: SparkSession, text: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Ad hoc SQL over the given DataFrames, each registered as a view under its name."""
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


def describe(df: DataFrame) -> list[tuple[int, str, str]]:
    """(position, name, lower-case type) of each column."""
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
