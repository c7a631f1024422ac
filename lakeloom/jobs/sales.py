"""Queries over the raw sales table: aggregates, rankings, trends, exports and samples.

Sales are every ``sale_rows`` row as stored, repeats and dirty values included;
total = quantity x unit_price, exact, null when either is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.money import as_double, line_total
from lakeloom.jobs.common import SALES_CTE_SQL, sales
from lakeloom.operators import ranking, sketches
from lakeloom.operators import sales as S
from lakeloom.plans.report import sales_report as build_report
from lakeloom.session import work_dir
from lakeloom.sources import sinks
from lakeloom.sources.tables import BRONZE_SCHEMA, read_table


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: transactions, units, revenue and average sale total."""
    return S.sales_summary(sales(spark, data_dir))


SALES_SUMMARY_SQL = f"""
WITH {SALES_CTE_SQL}
SELECT COUNT(id) AS transactions, CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(total_exact) AS DOUBLE) AS revenue,
       CAST(SUM(total_exact) AS DOUBLE) / COUNT(total_exact) AS avg_total
FROM sales
"""


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, units, revenue, mean total and mean unit price per region."""
    return S.sales_by_region(sales(spark, data_dir))


def _by_sql(key: str) -> str:
    return f"""
WITH {SALES_CTE_SQL}
SELECT {key}, COUNT(*) AS sales, CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(total_exact) AS DOUBLE) AS revenue,
       CAST(SUM(total_exact) AS DOUBLE) / NULLIF(COUNT(total_exact), 0) AS avg_total,
       CAST(SUM(unit_price) AS DOUBLE) / NULLIF(COUNT(unit_price), 0) AS avg_price
FROM sales GROUP BY {key} ORDER BY revenue DESC NULLS LAST
"""


SALES_BY_REGION_SQL = _by_sql("region")


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, units, revenue, mean total and unweighted mean unit price per category."""
    return S.sales_by_category(sales(spark, data_dir))


SALES_BY_CATEGORY_SQL = _by_sql("category")


def categories_over_threshold(spark: SparkSession, data_dir: str, threshold=None) -> DataFrame:
    """Categories with revenue strictly above the threshold (default: a twelfth of all revenue)."""
    return S.categories_over(sales(spark, data_dir), threshold)


CATEGORIES_OVER_THRESHOLD_SQL = f"""
WITH {SALES_CTE_SQL}
SELECT category, COUNT(*) AS sales, CAST(SUM(total_exact) AS DOUBLE) AS revenue
FROM sales GROUP BY category
HAVING SUM(total_exact) * 12 > (SELECT SUM(total_exact) FROM sales)
"""


def price_stats_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, mean and maximum unit price per category."""
    return S.price_stats(sales(spark, data_dir))


PRICE_STATS_BY_CATEGORY_SQL = """
SELECT category, CAST(MIN(unit_price) AS DOUBLE) AS min_price,
       CAST(SUM(unit_price) AS DOUBLE) / NULLIF(COUNT(unit_price), 0) AS avg_price,
       CAST(MAX(unit_price) AS DOUBLE) AS max_price
FROM sale_rows GROUP BY category ORDER BY avg_price DESC NULLS LAST
"""


def product_revenue_in_region(spark: SparkSession, data_dir: str, region: str | None = "Centro") -> DataFrame:
    """Revenue per product within one region (all regions when ``region`` is None)."""
    return S.product_revenue(sales(spark, data_dir), region)


PRODUCT_REVENUE_IN_REGION_SQL = f"""
WITH {SALES_CTE_SQL}
SELECT product, CAST(SUM(total_exact) AS DOUBLE) AS revenue FROM sales WHERE region = 'Centro' GROUP BY product
"""


def revenue_by_category_month_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category and calendar month number, years merged."""
    return S.revenue_by_category_month(sales(spark, data_dir))


REVENUE_BY_CATEGORY_MONTH_NUMBER_SQL = f"""
WITH {SALES_CTE_SQL}
SELECT category, CAST(month(sale_date) AS INTEGER) AS month, CAST(SUM(total_exact) AS DOUBLE) AS revenue
FROM sales GROUP BY 1, 2 ORDER BY month NULLS LAST, revenue DESC NULLS LAST
"""


def revenue_by_category_month_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and transactions per category, month number and region, saved as Parquet."""
    path = work_dir(spark, "category_month_region") + "/result"
    sinks.write_parquet(S.revenue_by_category_month_region(sales(spark, data_dir)), path)
    return spark.read.parquet(path)


REVENUE_BY_CATEGORY_MONTH_REGION_SQL = f"""
WITH {SALES_CTE_SQL}
SELECT category, CAST(month(sale_date) AS INTEGER) AS month, region, COUNT(*) AS transactions,
       CAST(SUM(total_exact) AS DOUBLE) AS revenue
FROM sales GROUP BY 1, 2, 3
"""


def quantity_price_ratio_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, the mean of quantity / unit_price to eight places."""
    return S.quantity_price_ratio(sales(spark, data_dir))


QUANTITY_PRICE_RATIO_BY_REGION_SQL = """
SELECT region, ROUND(AVG(CASE WHEN unit_price <> 0 THEN CAST(quantity AS DOUBLE) / CAST(unit_price AS DOUBLE) END), 8) AS avg_ratio
FROM sale_rows GROUP BY region ORDER BY avg_ratio DESC NULLS LAST
"""


def flag_high_value_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale labelled 'Si' when its total reaches 5000.00, else 'No'."""
    return S.flag_high_value(sales(spark, data_dir))


FLAG_HIGH_VALUE_SALES_SQL = f"""
WITH {SALES_CTE_SQL}
SELECT id, product, region, CAST(total_exact AS DOUBLE) AS total,
       CASE WHEN total_exact >= 5000.00 THEN 'Si' ELSE 'No' END AS high_value
FROM sales
"""


def high_value_sales_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of region 'Centro' with total above 2000.00."""
    return S.high_value_in_region(sales(spark, data_dir))


HIGH_VALUE_SALES_IN_REGION_SQL = f"""
WITH {SALES_CTE_SQL}
SELECT id, sale_date, product, category, quantity, unit_price, region, CAST(total_exact AS DOUBLE) AS total
FROM sales WHERE region = 'Centro' AND total_exact > 2000.00
"""


def top_sales(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n individual sales with the largest totals."""
    return ranking.top_sales(sales(spark, data_dir), n)


_TOP_ORDER = "total_exact DESC, id ASC NULLS LAST, sale_date ASC NULLS LAST, product ASC NULLS LAST, region ASC NULLS LAST, source_file ASC NULLS LAST, ingestion_ts ASC NULLS LAST"

TOP_SALES_SQL = f"""
WITH {SALES_CTE_SQL}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY {_TOP_ORDER}) AS INTEGER) AS rank, id, sale_date, product, category, quantity,
       unit_price, region, CAST(total_exact AS DOUBLE) AS total
FROM sales WHERE total_exact IS NOT NULL ORDER BY {_TOP_ORDER} LIMIT 10
"""


def top_sales_per_region(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n largest sales of each region; ties at the cut are broken."""
    return ranking.top_sales_per_region(sales(spark, data_dir), n)


TOP_SALES_PER_REGION_SQL = f"""
WITH {SALES_CTE_SQL}
SELECT region, CAST(rank AS INTEGER) AS rank, id, product, quantity, unit_price, CAST(total_exact AS DOUBLE) AS total FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY total_exact DESC, id ASC NULLS LAST, sale_date ASC NULLS LAST,
                                 product ASC NULLS LAST, source_file ASC NULLS LAST, ingestion_ts ASC NULLS LAST) AS rank
    FROM sales WHERE total_exact IS NOT NULL
) WHERE rank <= 3
"""


def top_products_per_region(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Products ranked by summed revenue within each region; ties at the cut kept."""
    return ranking.top_products_per_region(sales(spark, data_dir), n)


TOP_PRODUCTS_PER_REGION_SQL = f"""
WITH {SALES_CTE_SQL},
g AS (SELECT region, product, SUM(total_exact) AS rev FROM sales GROUP BY region, product)
SELECT region, product, CAST(rev AS DOUBLE) AS revenue, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, RANK() OVER (PARTITION BY region ORDER BY rev DESC NULLS LAST) AS rank FROM g
) WHERE rank <= 3
"""


def monthly_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar month with the change from the previous month present."""
    return S.monthly_change(sales(spark, data_dir))


MONTHLY_REVENUE_CHANGE_SQL = f"""
WITH {SALES_CTE_SQL},
m AS (SELECT strftime(sale_date, '%Y-%m') AS year_month, SUM(total_exact) AS rev FROM sales
      WHERE sale_date IS NOT NULL GROUP BY 1),
p AS (SELECT year_month, rev, LAG(rev) OVER (ORDER BY year_month) AS prev FROM m)
SELECT year_month, CAST(rev AS DOUBLE) AS revenue, CAST(prev AS DOUBLE) AS prev_revenue,
       CAST(rev - prev AS DOUBLE) AS change,
       CASE WHEN prev IS NOT NULL AND prev <> 0 AND rev IS NOT NULL
            THEN 100.0 * CAST(rev - prev AS DOUBLE) / CAST(prev AS DOUBLE) END AS change_pct
FROM p ORDER BY year_month
"""


def fastest_growing_region(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Region(s) with the largest growth from January to their best month of ``year``."""
    return S.fastest_growing_region(sales(spark, data_dir), year)


FASTEST_GROWING_REGION_SQL = f"""
WITH {SALES_CTE_SQL},
m AS (SELECT region, CAST(month(sale_date) AS INTEGER) AS month, SUM(total_exact) AS rev FROM sales
      WHERE year(sale_date) = 2023 AND total_exact IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2),
b AS (SELECT region, SUM(CASE WHEN month = 1 THEN rev END) AS base FROM m GROUP BY region),
best AS (SELECT region, month AS best_month, rev AS best_rev FROM (
            SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY rev DESC, month ASC) AS rn FROM m) WHERE rn = 1),
s AS (SELECT b.region, CAST(base AS DOUBLE) AS base_revenue, best_month, CAST(best_rev AS DOUBLE) AS best_revenue,
             100.0 * CAST(best_rev - base AS DOUBLE) / CAST(base AS DOUBLE) AS growth_pct
      FROM b JOIN best ON b.region = best.region WHERE base IS NOT NULL AND base > 0)
SELECT * FROM s WHERE growth_pct = (SELECT MAX(growth_pct) FROM s)
"""


def best_seller_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each calendar month, the product(s) with the most units."""
    return S.best_seller_per_month(sales(spark, data_dir))


BEST_SELLER_PER_MONTH_SQL = """
WITH m AS (SELECT strftime(sale_date, '%Y-%m') AS year_month, product, CAST(SUM(quantity) AS BIGINT) AS units
           FROM sale_rows WHERE sale_date IS NOT NULL AND product IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2)
SELECT year_month, product, units FROM m
WHERE units = (SELECT MAX(units) FROM m m2 WHERE m2.year_month = m.year_month)
"""


def newest_sales_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n sales with the highest ids."""
    return ranking.newest_sales(sales(spark, data_dir), n)


_NEWEST_ORDER = "id DESC, ingestion_ts DESC, sale_date ASC NULLS LAST, product ASC NULLS LAST, region ASC NULLS LAST, source_file ASC NULLS LAST"

NEWEST_SALES_PREVIEW_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY {_NEWEST_ORDER}) AS INTEGER) AS position, *
FROM sale_rows WHERE id IS NOT NULL ORDER BY {_NEWEST_ORDER} LIMIT 5
"""


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary, regions, categories, top ten sales and price statistics as one long table."""
    return build_report(sales(spark, data_dir))


SALES_REPORT_SQL = f"""
WITH {SALES_CTE_SQL},
summary AS (
    SELECT 'summary' AS section, CAST(NULL AS VARCHAR) AS item, * FROM (
        SELECT CAST(COUNT(id) AS DOUBLE) AS transactions, CAST(SUM(quantity) AS DOUBLE) AS units,
               CAST(SUM(total_exact) AS DOUBLE) AS revenue,
               CAST(SUM(total_exact) AS DOUBLE) / NULLIF(COUNT(total_exact), 0) AS avg_total FROM sales)
),
region AS (
    SELECT 'region' AS section, region AS item, CAST(COUNT(*) AS DOUBLE) AS sales, CAST(SUM(quantity) AS DOUBLE) AS units,
           CAST(SUM(total_exact) AS DOUBLE) AS revenue,
           CAST(SUM(total_exact) AS DOUBLE) / NULLIF(COUNT(total_exact), 0) AS avg_total,
           CAST(SUM(unit_price) AS DOUBLE) / NULLIF(COUNT(unit_price), 0) AS avg_price
    FROM sales GROUP BY region
),
category AS (
    SELECT 'category' AS section, category AS item, CAST(COUNT(*) AS DOUBLE) AS sales, CAST(SUM(quantity) AS DOUBLE) AS units,
           CAST(SUM(total_exact) AS DOUBLE) AS revenue,
           CAST(SUM(total_exact) AS DOUBLE) / NULLIF(COUNT(total_exact), 0) AS avg_total,
           CAST(SUM(unit_price) AS DOUBLE) / NULLIF(COUNT(unit_price), 0) AS avg_price
    FROM sales GROUP BY category
),
top AS (
    SELECT 'top_sales' AS section, CAST(ROW_NUMBER() OVER (ORDER BY {_TOP_ORDER}) AS VARCHAR) AS item,
           CAST(id AS DOUBLE) AS id, CAST(total_exact AS DOUBLE) AS total
    FROM sales WHERE total_exact IS NOT NULL ORDER BY {_TOP_ORDER} LIMIT 10
),
prices AS (
    SELECT 'prices' AS section, category AS item, CAST(MIN(unit_price) AS DOUBLE) AS min_price,
           CAST(SUM(unit_price) AS DOUBLE) / NULLIF(COUNT(unit_price), 0) AS avg_price,
           CAST(MAX(unit_price) AS DOUBLE) AS max_price
    FROM sales GROUP BY category
)
SELECT section, item, metric, value FROM summary UNPIVOT INCLUDE NULLS (value FOR metric IN (transactions, units, revenue, avg_total))
UNION ALL SELECT section, item, metric, value FROM region UNPIVOT INCLUDE NULLS (value FOR metric IN (sales, units, revenue, avg_total, avg_price))
UNION ALL SELECT section, item, metric, value FROM category UNPIVOT INCLUDE NULLS (value FOR metric IN (sales, units, revenue, avg_total, avg_price))
UNION ALL SELECT section, item, metric, value FROM top UNPIVOT INCLUDE NULLS (value FOR metric IN (id, total))
UNION ALL SELECT section, item, metric, value FROM prices UNPIVOT INCLUDE NULLS (value FOR metric IN (min_price, avg_price, max_price))
"""


def region_report_csv_export(spark: SparkSession, data_dir: str, export_path: str | None = None) -> DataFrame:
    """Region statistics with the mean ticket rounded to cents, overwritten as a CSV export."""
    path = export_path or work_dir(spark, "region_report") + "/region_report.csv"
    report = S.region_report(sales(spark, data_dir))
    sinks.write_csv(report, path)
    return sinks.read_csv(spark, path, report.schema)


REGION_REPORT_CSV_EXPORT_SQL = f"""
WITH {SALES_CTE_SQL}
SELECT region, COUNT(*) AS sales, CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(total_exact) AS DOUBLE) AS revenue,
       CASE WHEN COUNT(total_exact) > 0 THEN
           SIGN(SUM(total_exact)) * CAST((2 * ABS(CAST(SUM(total_exact) * 100 AS HUGEINT)) + COUNT(total_exact))
                                          // (2 * COUNT(total_exact)) AS DOUBLE) / 100 END AS avg_total
FROM sales GROUP BY region
"""


def final_price_with_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price after discount, rounded to whole units, for every upsert correction."""
    return S.final_price(read_table(spark, data_dir, "sale_corrections"))


FINAL_PRICE_WITH_DISCOUNT_SQL = """
SELECT correction_id, id, unit_price, discount,
       CAST(ROUND(unit_price * (1 - COALESCE(discount, 0)), 0) AS DOUBLE) AS final_price
FROM sale_corrections WHERE action = 'upsert'
"""


def sales_to_parquet_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales with an explicit schema, add the exact total, write as Parquet; return the dataset."""
    path = work_dir(spark, "sales_with_total") + "/sales"
    raw = spark.read.schema(BRONZE_SCHEMA).parquet(f"{data_dir.rstrip('/')}/sale_rows.parquet")
    sinks.write_parquet(raw.withColumn("total", as_double(line_total())), path)
    return spark.read.parquet(path)


SALES_TO_PARQUET_WITH_TOTAL_SQL = f"""
WITH {SALES_CTE_SQL}
SELECT id, sale_date, product, category, quantity, unit_price, region, source_file, ingestion_ts,
       CAST(total_exact AS DOUBLE) AS total FROM sales
"""


def describe_sales_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column positions, names and lower-case types of the Bronze sales table, as stored."""
    stored = spark.read.parquet(f"{data_dir.rstrip('/')}/sale_rows.parquet")
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(stored.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


DESCRIBE_SALES_SCHEMA_SQL = """
SELECT * FROM (VALUES (1, 'id', 'bigint'), (2, 'sale_date', 'date'), (3, 'product', 'string'), (4, 'category', 'string'),
                      (5, 'quantity', 'bigint'), (6, 'unit_price', 'decimal(12,2)'), (7, 'region', 'string'),
                      (8, 'source_file', 'string'), (9, 'ingestion_ts', 'timestamp')) AS t(position, column_name, data_type)
"""


def rows_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, loads and first load time per ingested batch file."""
    return S.rows_by_source(sales(spark, data_dir))


ROWS_BY_SOURCE_FILE_SQL = """
SELECT source_file, COUNT(*) AS row_count, COUNT(DISTINCT ingestion_ts) AS loads, MIN(ingestion_ts) AS first_loaded_at
FROM sale_rows GROUP BY source_file
"""


def duplicate_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale ids held by several rows, told apart as plain repeats or conflicting records."""
    return S.duplicate_ids(sales(spark, data_dir))


DUPLICATE_SALE_IDS_SQL = """
SELECT id, COUNT(*) AS row_count, COUNT(DISTINCT (source_file, ingestion_ts)) AS loads,
       COUNT(DISTINCT (sale_date, product, category, quantity, unit_price, region)) AS versions,
       CASE WHEN COUNT(DISTINCT (sale_date, product, category, quantity, unit_price, region)) = 1 THEN 'repeat' ELSE 'conflict' END AS kind
FROM sale_rows WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
"""


def approx_distinct_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct products per region in one bounded-memory pass."""
    est = sketches.approx_distinct_by(sales(spark, data_dir), "region", "product", rsd=0.01)
    return est.select("region", F.col("est").alias("est_products"))


def approx_price_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile unit price per category."""
    return sketches.approx_quantiles_by(sales(spark, data_dir), "category", "unit_price", (0.5, 0.9), accuracy=10_000)


def stratified_sample_sales(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A random sample with the same fraction of rows from every region."""
    return sketches.stratified_sample(sales(spark, data_dir), "region", fraction, seed)
