"""Queries over the Bronze -> Silver -> Gold pipeline built from the sales table.

Bronze is the stored ``sale_rows`` table; Silver and Gold are derived from it with
the product dimension.  Read-only queries compose the layers lazily (one plan,
no intermediate writes); the ``build_*`` jobs write the layers as tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.functions.money import as_double, line_total
from lakeloom.jobs.common import GOLD_CTE_SQL, SILVER_CTE_SQL, product_dim, sales
from lakeloom.operators.joins import enrich, unmatched_keys
from lakeloom.plans import medallion as M
from lakeloom.plans import ingest as I
from lakeloom.plans.versioned import VersionedTable
from lakeloom.sources import delivery as D
from lakeloom.sources.tables import read_table
from lakeloom.session import work_dir


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.silver_frame(sales(spark, data_dir), product_dim(spark, data_dir))


def _gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.gold_frame(_silver(spark, data_dir))


def gold_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit, transactions and units per region, summed from Gold."""
    return M.gold_by_region(_gold(spark, data_dir))


GOLD_BY_REGION_SQL = f"""
WITH {SILVER_CTE_SQL}, {GOLD_CTE_SQL}
SELECT region, CAST(SUM(revenue_exact) AS DOUBLE) AS revenue, CAST(SUM(profit_exact) AS DOUBLE) AS profit,
       CAST(SUM(transactions) AS BIGINT) AS transactions, CAST(SUM(units) AS BIGINT) AS units
FROM gold GROUP BY region ORDER BY revenue DESC
"""


def gold_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and profit per category, summed from Gold."""
    return M.gold_by_category(_gold(spark, data_dir))


GOLD_BY_CATEGORY_SQL = f"""
WITH {SILVER_CTE_SQL}, {GOLD_CTE_SQL}
SELECT category, CAST(SUM(revenue_exact) AS DOUBLE) AS revenue, CAST(SUM(profit_exact) AS DOUBLE) AS profit
FROM gold GROUP BY category ORDER BY revenue DESC
"""


def gold_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total Gold revenue per year-month, oldest first."""
    return M.gold_monthly_trend(_gold(spark, data_dir))


GOLD_MONTHLY_TREND_SQL = f"""
WITH {SILVER_CTE_SQL}, {GOLD_CTE_SQL}
SELECT year_month, CAST(SUM(revenue_exact) AS DOUBLE) AS revenue FROM gold GROUP BY year_month ORDER BY year_month
"""


def gold_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Gold row's region, revenue and transactions, largest revenue first."""
    return M.gold_ranking(_gold(spark, data_dir))


GOLD_RANKING_SQL = f"""
WITH {SILVER_CTE_SQL}, {GOLD_CTE_SQL}
SELECT region, revenue, transactions FROM gold ORDER BY revenue DESC
"""


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales count, revenue and profit per product of Silver."""
    return M.product_performance(_silver(spark, data_dir))


PRODUCT_PERFORMANCE_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT product, COUNT(*) AS sales, CAST(SUM(total_exact) AS DOUBLE) AS revenue,
       CAST(SUM(profit_exact) AS DOUBLE) AS profit
FROM silver GROUP BY product
"""


def top_products_by_revenue(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n products with the largest Silver revenue."""
    return M.top_products(_silver(spark, data_dir), n)


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH {SILVER_CTE_SQL},
perf AS (
    SELECT product, COUNT(*) AS sales, SUM(total_exact) AS rev, SUM(profit_exact) AS prof FROM silver GROUP BY product
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rev DESC, product COLLATE "binary") AS INTEGER) AS rank,
       product, sales, CAST(rev AS DOUBLE) AS revenue, CAST(prof AS DOUBLE) AS profit
FROM perf ORDER BY rev DESC, product LIMIT 5
"""


def revenue_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver revenue for the first two quarters of 2024 and for all other dates."""
    return M.revenue_by_period(_silver(spark, data_dir))


REVENUE_BY_PERIOD_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT period, CAST(SUM(total_exact) AS DOUBLE) AS revenue FROM (
    SELECT CASE WHEN sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' THEN 'Q1'
                WHEN sale_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30' THEN 'Q2' END AS period,
           total_exact
    FROM silver
) GROUP BY period ORDER BY period NULLS LAST
"""


def silver_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue to the cent and transaction count per region, straight from Silver."""
    return M.silver_by_region(_silver(spark, data_dir))


SILVER_BY_REGION_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT region, CAST(ROUND(SUM(total_exact), 2) AS DOUBLE) AS revenue, COUNT(*) AS transactions
FROM silver GROUP BY region ORDER BY revenue DESC
"""


def region_view_top_sales(spark: SparkSession, data_dir: str, region: str = "Centro", view: str = "region_sales") -> DataFrame:
    """Create a named view of one region's Silver sales and query its ten largest."""
    silver = _silver(spark, data_dir)
    silver.where(F.col("region") == F.lit(region)).select(
        "id", "sale_date", "product", "quantity", "total", "profit"
    ).createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT CAST(rank AS INT) AS rank, id, sale_date, product, quantity, total, profit FROM (
            SELECT *, ROW_NUMBER() OVER (
                ORDER BY total DESC, id ASC, sale_date ASC, product ASC, profit DESC NULLS LAST) AS rank
            FROM `{view}`)
        WHERE rank <= 10
        """
    )


REGION_VIEW_TOP_SALES_SQL = f"""
WITH {SILVER_CTE_SQL},
v AS (SELECT id, sale_date, product, quantity, total_exact, CAST(total_exact AS DOUBLE) AS total,
             CAST(profit_exact AS DOUBLE) AS profit FROM silver WHERE region = 'Centro')
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_exact DESC, id, sale_date, product COLLATE "binary", profit DESC NULLS LAST) AS INTEGER) AS rank,
       id, sale_date, product, quantity, total, profit
FROM v ORDER BY total_exact DESC, id, sale_date, product COLLATE "binary", profit DESC NULLS LAST LIMIT 10
"""


def layer_schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and types of the columns Silver adds to Bronze, by name."""
    bronze = sales(spark, data_dir)
    return M.added_columns(bronze, M.silver_frame(bronze, product_dim(spark, data_dir)))


LAYER_SCHEMA_DIFF_SQL = """
SELECT * FROM (VALUES ('margin_pct', 'double'), ('profit', 'double'), ('silver_ts', 'timestamp'),
                      ('supplier', 'string'), ('total', 'double')) AS t(column_name, data_type)
ORDER BY column_name
"""


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the Silver table from Bronze and the dimension, with its row counts beside it; return the stored table."""
    path = work_dir(spark, "silver") + "/silver"
    built = M.build_silver(spark, sales(spark, data_dir), product_dim(spark, data_dir), path)
    spark.createDataFrame([built.report]).coalesce(1).write.parquet(path + "_report")
    return spark.read.parquet(path)


BUILD_SILVER_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT product, id, sale_date, category, quantity, unit_price, region, source_file, ingestion_ts,
       supplier, margin_pct, CAST(total_exact AS DOUBLE) AS total, CAST(profit_exact AS DOUBLE) AS profit,
       CAST(NULL AS TIMESTAMP) AS silver_ts
FROM silver
"""


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace Silver and then the Gold table; return the stored Gold table."""
    root = work_dir(spark, "gold")
    M.build_silver(spark, sales(spark, data_dir), product_dim(spark, data_dir), root + "/silver")
    M.build_gold(spark, spark.read.parquet(root + "/silver"), root + "/gold")
    return spark.read.parquet(root + "/gold")


BUILD_GOLD_SQL = f"""
WITH {SILVER_CTE_SQL}, {GOLD_CTE_SQL}
SELECT region, category, year, month, year_month, revenue, profit, transactions, avg_ticket, units,
       CAST(NULL AS TIMESTAMP) AS gold_ts
FROM gold ORDER BY region, year, month, category
"""


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, valid and dropped Bronze row counts."""
    return M.cleaning_report(sales(spark, data_dir))


CLEANING_REPORT_SQL = """
SELECT COUNT(*) AS raw_rows, COUNT(*) FILTER (WHERE ok) AS valid_rows, COUNT(*) FILTER (WHERE NOT ok) AS dropped_rows
FROM (SELECT COALESCE(id IS NOT NULL AND sale_date IS NOT NULL AND product IS NOT NULL AND quantity IS NOT NULL
                      AND unit_price IS NOT NULL AND region IS NOT NULL AND quantity > 0 AND unit_price > 0, FALSE) AS ok
      FROM sale_rows)
"""


def unmatched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of valid Bronze rows with no dimension row, with their row counts."""
    return unmatched_keys(M.valid_sales(sales(spark, data_dir)), product_dim(spark, data_dir), on="product")


UNMATCHED_PRODUCTS_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT product, COUNT(*) AS row_count FROM silver
WHERE product NOT IN (SELECT product FROM product_dim WHERE product IS NOT NULL)
GROUP BY product
"""


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, whether Gold's revenue and count equal Silver's."""
    silver = _silver(spark, data_dir)
    return M.reconcile_layers(silver, M.gold_frame(silver))


RECONCILE_LAYERS_SQL = f"""
WITH {SILVER_CTE_SQL}, {GOLD_CTE_SQL},
g AS (SELECT region, SUM(revenue_exact) AS rev, CAST(SUM(transactions) AS BIGINT) AS n FROM gold GROUP BY region),
s AS (SELECT region, ROUND(SUM(total_exact), 2) AS rev, COUNT(*) AS n FROM silver GROUP BY region)
SELECT COALESCE(g.region, s.region) AS region, CAST(g.rev AS DOUBLE) AS gold_revenue, CAST(s.rev AS DOUBLE) AS silver_revenue,
       g.n AS gold_transactions, s.n AS silver_rows, COALESCE(g.rev = s.rev AND g.n = s.n, FALSE) AS matches
FROM g FULL OUTER JOIN s ON g.region IS NOT DISTINCT FROM s.region
"""


def batch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue each Bronze load adds to Gold, in load order.

    Gold revenue is the exact sum of Silver totals, so the Gold total after a
    load is the running sum of per-load Silver revenue; no Gold is rebuilt per load.
    """
    # Rows that Silver drops stay in, uncounted, so that a load of such rows is listed too.
    rows = enrich(sales(spark, data_dir), product_dim(spark, data_dir), on="product", columns=("supplier",))
    joined = rows.groupBy("source_file", "ingestion_ts").agg(
        F.count_if(M.is_valid_sale()).alias("silver_rows_added"),
        F.coalesce(F.sum(F.when(M.is_valid_sale(), line_total())), F.lit(0).cast("decimal(38,2)")).alias("_added"),
    )
    # One row per load: the running window covers the (small) load list only.
    w = Window.orderBy("ingestion_ts", "source_file").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "source_file", "ingestion_ts", F.col("silver_rows_added").cast("long").alias("silver_rows_added"),
        as_double("_added").alias("revenue_added"),
        as_double(F.sum("_added").over(w)).alias("revenue_after"),
    )


BATCH_IMPACT_SQL = f"""
WITH {SILVER_CTE_SQL},
loads AS (SELECT DISTINCT source_file, ingestion_ts FROM sale_rows),
per AS (SELECT source_file, ingestion_ts, COUNT(*) AS n, SUM(total_exact) AS added FROM silver GROUP BY 1, 2),
j AS (SELECT l.source_file, l.ingestion_ts, COALESCE(p.n, 0) AS n, COALESCE(p.added, 0) AS added
      FROM loads l LEFT JOIN per p ON l.source_file = p.source_file AND l.ingestion_ts = p.ingestion_ts)
SELECT source_file, ingestion_ts, CAST(n AS BIGINT) AS silver_rows_added, CAST(added AS DOUBLE) AS revenue_added,
       CAST(SUM(added) OVER (ORDER BY ingestion_ts, source_file ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS revenue_after
FROM j
"""


# ------------------------------------------------------------------ raw CSV deliveries

# DuckDB reference for parsing delivery lines into typed sale values.
_DELIVERY_PARSE_SQL = r"""
cls AS (
    SELECT file_name, line_no, arrived_at, text,
           regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields
    FROM (SELECT *, regexp_replace(line, '\r$', '') AS text FROM delivery_lines)
),
k AS (
    SELECT *, CASE WHEN text = '' THEN 'blank'
                   WHEN text = 'id,sale_date,product,category,quantity,unit_price,region'
                     OR text = chr(65279) || 'id,sale_date,product,category,quantity,unit_price,region' THEN 'header'
                   WHEN len(fields) <> 7 THEN 'quarantined' ELSE 'parsed' END AS kind
    FROM cls
),
f AS (
    SELECT *, list_transform(fields, lambda x: CASE WHEN length(x) >= 2 AND x LIKE '"%"'
                                               THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS uf
    FROM k
),
p AS (
    SELECT file_name, line_no, arrived_at, kind,
           CASE WHEN regexp_full_match(trim(uf[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(uf[1]) AS BIGINT) END AS id,
           CASE WHEN regexp_full_match(trim(uf[2]), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(uf[2]) AS DATE) END AS sale_date,
           NULLIF(uf[3], '') AS product,
           NULLIF(uf[4], '') AS category,
           CASE WHEN regexp_full_match(trim(uf[5]), '[+-]?[0-9]+') THEN TRY_CAST(trim(uf[5]) AS BIGINT) END AS quantity,
           CASE WHEN regexp_full_match(trim(uf[6]), '[+-]?[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(trim(uf[6]) AS DECIMAL(12,2)) END AS unit_price,
           NULLIF(uf[7], '') AS region
    FROM f
)"""


def ingest_bronze_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw CSV delivery into Bronze (malformed lines quarantined, rows per delivery reported); return Bronze."""
    root = work_dir(spark, "ingest_bronze")
    loaded = I.ingest_deliveries(spark, read_table(spark, data_dir, "delivery_lines"), root + "/bronze", root + "/quarantine")
    loaded.report.write.parquet(root + "/report")
    return I.read_bronze(spark, root + "/bronze")


INGEST_BRONZE_BATCHES_SQL = f"""
WITH {_DELIVERY_PARSE_SQL}
SELECT id, sale_date, product, category, quantity, unit_price, region, file_name AS source_file,
       CAST(NULL AS TIMESTAMP) AS ingestion_ts
FROM p WHERE kind = 'parsed'
"""


def delivery_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV delivery: blank, header, parsed and quarantined lines, and parsed rows with missing values."""
    return D.validation_report(read_table(spark, data_dir, "delivery_lines"))


DELIVERY_VALIDATION_REPORT_SQL = f"""
WITH {_DELIVERY_PARSE_SQL}
SELECT file_name, arrived_at, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE kind = 'blank') AS blank_lines,
       COUNT(*) FILTER (WHERE kind = 'header') AS header_lines,
       COUNT(*) FILTER (WHERE kind = 'quarantined') AS quarantined_lines,
       COUNT(*) FILTER (WHERE kind = 'parsed') AS parsed_rows,
       COUNT(*) FILTER (WHERE kind = 'parsed' AND (id IS NULL OR sale_date IS NULL OR product IS NULL OR category IS NULL
                        OR quantity IS NULL OR unit_price IS NULL OR region IS NULL)) AS rows_with_nulls
FROM p GROUP BY file_name, arrived_at
"""


def run_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every CSV delivery to Bronze, then build Silver and Gold; return Gold."""
    root = work_dir(spark, "medallion")
    I.run_medallion(spark, read_table(spark, data_dir, "delivery_lines"), product_dim(spark, data_dir), root)
    return spark.read.parquet(I.MedallionPaths(root).gold)


RUN_MEDALLION_SQL = f"""
WITH {_DELIVERY_PARSE_SQL},
sale_rows AS (SELECT id, sale_date, product, category, quantity, unit_price, region, file_name AS source_file,
                     arrived_at AS ingestion_ts FROM p WHERE kind = 'parsed'),
{SILVER_CTE_SQL.strip()}, {GOLD_CTE_SQL.strip()}
SELECT region, category, year, month, year_month, revenue, profit, transactions, avg_ticket, units,
       CAST(NULL AS TIMESTAMP) AS gold_ts
FROM gold
"""


def idempotent_batch_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to Bronze only deliveries not loaded yet; run twice, the second run adds nothing."""
    root = work_dir(spark, "bronze_append")
    I.seed_bronze(sales(spark, data_dir), root + "/bronze")
    lines = read_table(spark, data_dir, "delivery_lines")
    for _ in range(2):
        I.append_new_deliveries(spark, lines, root + "/bronze", root + "/ledger", root + "/quarantine")
    return I.read_bronze(spark, root + "/bronze")


IDEMPOTENT_BATCH_APPEND_SQL = f"""
WITH {_DELIVERY_PARSE_SQL}
SELECT id, sale_date, product, category, quantity, unit_price, region, source_file, ingestion_ts FROM sale_rows
UNION ALL
SELECT id, sale_date, product, category, quantity, unit_price, region, file_name, CAST(NULL AS TIMESTAMP) FROM p WHERE kind = 'parsed'
"""


def replace_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first deliveries and then the later ones into Bronze; a file sent again replaces its earlier rows."""
    root = work_dir(spark, "replace_resent")
    bronze = VersionedTable(spark, root + "/bronze")
    for feed in ("delivery_lines", "resent_lines"):
        I.replace_resent_files(bronze, read_table(spark, data_dir, feed), root + "/ledger", root + "/quarantine")
    return bronze.read()


REPLACE_RESENT_FILES_SQL = f"""
WITH feed AS (SELECT * FROM main.delivery_lines UNION ALL SELECT * FROM resent_lines),
delivery_lines AS (SELECT * FROM feed QUALIFY arrived_at = MAX(arrived_at) OVER (PARTITION BY file_name)),
{_DELIVERY_PARSE_SQL.strip()}
SELECT id, sale_date, product, category, quantity, unit_price, region, file_name AS source_file,
       CAST(NULL AS TIMESTAMP) AS ingestion_ts
FROM p WHERE kind = 'parsed'
"""


def redelivery_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For files delivered more than once, the lines that differ: tells double uploads from corrected ones."""
    return D.redelivery_differences(read_table(spark, data_dir, "delivery_lines").unionByName(read_table(spark, data_dir, "resent_lines")))


REDELIVERY_DIFFERENCES_SQL = r"""
WITH feed AS (SELECT file_name, arrived_at, regexp_replace(line, '\r$', '') AS line
              FROM (SELECT file_name, arrived_at, line FROM delivery_lines
                    UNION ALL SELECT file_name, arrived_at, line FROM resent_lines)),
d AS (SELECT file_name, arrived_at, LAG(arrived_at) OVER (PARTITION BY file_name ORDER BY arrived_at) AS before
      FROM (SELECT DISTINCT file_name, arrived_at FROM feed)),
c AS (SELECT file_name, arrived_at, line, COUNT(*) AS n FROM feed
      WHERE line <> '' AND ltrim(line, chr(65279)) <> 'id,sale_date,product,category,quantity,unit_price,region' GROUP BY ALL),
later AS (SELECT d.*, c.line, c.n FROM d JOIN c USING (file_name, arrived_at) WHERE before IS NOT NULL),
earlier AS (SELECT d.*, c.line, c.n FROM d JOIN c ON c.file_name = d.file_name AND c.arrived_at = d.before),
diff AS (SELECT file_name, before, arrived_at, line, COALESCE(l.n, 0) - COALESCE(e.n, 0) AS n
         FROM later l FULL JOIN earlier e USING (file_name, before, arrived_at, line))
SELECT file_name, before AS previous_arrived_at, arrived_at, CASE WHEN n > 0 THEN 'added' ELSE 'removed' END AS change,
       line, abs(n) AS copies FROM diff WHERE n <> 0
UNION ALL
SELECT file_name, before, arrived_at, 'repeat', NULL, 0 FROM d
WHERE before IS NOT NULL AND (file_name, arrived_at) NOT IN (SELECT (file_name, arrived_at) FROM diff WHERE n <> 0)
"""
