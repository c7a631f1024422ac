"""Shared pieces of the query jobs: loading tables and reference SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.sources.tables import read_table


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sales table (Bronze as loaded)."""
    return read_table(spark, data_dir, "sale_rows")


def product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension as delivered."""
    return read_table(spark, data_dir, "product_dim")


# DuckDB reference fragments.  Money is exact decimal; doubles appear only in the
# final projection.  A margin is read as the decimal it prints as.
SILVER_CTE_SQL = """
silver AS (
    SELECT s.product, s.id, s.sale_date, s.category, s.quantity, s.unit_price, s.region,
           s.source_file, s.ingestion_ts, d.supplier, d.margin_pct,
           s.quantity * s.unit_price AS total_exact,
           ROUND(CAST(s.quantity * s.unit_price AS DECIMAL(23,2))
                 * CAST(CAST(d.margin_pct AS VARCHAR) AS DECIMAL(14,8)), 2) AS profit_exact
    FROM sale_rows s LEFT JOIN product_dim d ON s.product = d.product
    WHERE s.id IS NOT NULL AND s.sale_date IS NOT NULL AND s.product IS NOT NULL
      AND s.quantity IS NOT NULL AND s.unit_price IS NOT NULL AND s.region IS NOT NULL
      AND s.quantity > 0 AND s.unit_price > 0
)"""

GOLD_CTE_SQL = """
gold AS (
    SELECT region, category, year, month,
           printf('%04d-%02d', year, month) AS year_month,
           CAST(rev AS DOUBLE) AS revenue,
           CAST(prof AS DOUBLE) AS profit,
           rev AS revenue_exact,
           prof AS profit_exact,
           CAST(n AS BIGINT) AS transactions,
           CAST((2 * CAST(rev * 100 AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS avg_ticket,
           CAST(units AS BIGINT) AS units
    FROM (
        SELECT region, category, CAST(year(sale_date) AS INTEGER) AS year,
               CAST(month(sale_date) AS INTEGER) AS month,
               SUM(total_exact) AS rev, SUM(profit_exact) AS prof, COUNT(*) AS n, SUM(quantity) AS units
        FROM silver GROUP BY 1, 2, 3, 4
    )
)"""

# Exact line total of raw sales, as a CTE over sale_rows.
SALES_CTE_SQL = """
sales AS (
    SELECT *, quantity * unit_price AS total_exact FROM sale_rows
)"""
