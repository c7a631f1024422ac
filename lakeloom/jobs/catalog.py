"""Catalog queries: resetting and listing the namespace the jobs write to, and analyst SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.jobs.common import product_dim, sales
from lakeloom.plans import catalog as C
from lakeloom.session import work_dir
from lakeloom.sources.tables import SCHEMAS, table_path

NAMESPACE = "lakehouse"
LAKEHOUSE_TABLES = ["sale_rows", "product_dim", "delivery_lines", "sale_corrections", "corpus_lines", "snapshot_log", "snapshot_refs"]


def _register_all(spark: SparkSession, data_dir: str) -> None:
    for name in LAKEHOUSE_TABLES:
        C.register_table(spark, NAMESPACE, name, table_path(data_dir, name))


def reset_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the lakehouse namespace twice (a rerun starts clean), register the tables; list them."""
    location = work_dir(spark, "catalog") + f"/{NAMESPACE}.db"
    for _ in range(2):
        C.reset_namespace(spark, NAMESPACE, LAKEHOUSE_TABLES, location)
        _register_all(spark, data_dir)
    return C.table_sizes(spark, NAMESPACE)


RESET_NAMESPACE_SQL = "\nUNION ALL\n".join(
    f"SELECT 'lakehouse' AS namespace, '{t}' AS table_name, {len(SCHEMAS[t].fields)} AS columns, COUNT(*) AS row_count FROM {t}"
    for t in sorted(LAKEHOUSE_TABLES)
)


def list_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Namespaces of the catalog, with the lakehouse namespace's tables listed under it."""
    location = work_dir(spark, "catalog") + f"/{NAMESPACE}.db"
    if not spark.catalog.databaseExists(NAMESPACE):
        C.create_namespace(spark, NAMESPACE, location)
    _register_all(spark, data_dir)
    return C.table_sizes(spark, NAMESPACE)


LIST_CATALOG_SQL = RESET_NAMESPACE_SQL

# Analyst SQL: a CTE, a derived table, grouping by an alias and by an ordinal.
ADHOC_SQL = """
WITH valid AS (
    SELECT s.*, s.quantity * s.unit_price AS total
    FROM sale_rows s
    WHERE s.id IS NOT NULL AND s.sale_date IS NOT NULL AND s.product IS NOT NULL AND s.quantity IS NOT NULL
      AND s.unit_price IS NOT NULL AND s.region IS NOT NULL AND s.quantity > 0 AND s.unit_price > 0
)
SELECT region AS sales_region, year(sale_date) AS sale_year, COUNT(*) AS sales,
       CAST(SUM(total) AS DOUBLE) AS revenue, COUNT(supplier) AS matched_rows
FROM (SELECT v.*, d.supplier FROM valid v LEFT JOIN product_dim d ON v.product = d.product) AS enriched
GROUP BY sales_region, 2
"""


def run_sql_adhoc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyst SQL over the sales and product tables registered as views."""
    return C.run_sql(spark, ADHOC_SQL, {"sale_rows": sales(spark, data_dir), "product_dim": product_dim(spark, data_dir)})


RUN_SQL_ADHOC_SQL = ADHOC_SQL.replace("year(sale_date) AS", "CAST(year(sale_date) AS INTEGER) AS")
