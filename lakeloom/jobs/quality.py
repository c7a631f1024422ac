"""Data-quality and supplier queries around the medallion pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.calendar import utc_date, year_month
from lakeloom.functions.money import as_double, line_profit, line_total
from lakeloom.jobs.common import SILVER_CTE_SQL, product_dim, sales
from lakeloom.jobs.medallion import _DELIVERY_PARSE_SQL, UNMATCHED_PRODUCTS_SQL, unmatched_products
from lakeloom.operators.joins import enrich
from lakeloom.operators.matching import comparable, most_similar
from lakeloom.operators.summaries import add_summaries, estimate_period
from lakeloom.plans import medallion as M
from lakeloom.plans.versioned import latest_change_per_key
from lakeloom.session import session_time_zone, work_dir
from lakeloom.sources import delivery as D
from lakeloom.sources.tables import read_table


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery line set aside by ingestion, with its field count and the reason."""
    c = D.classify(read_table(spark, data_dir, "delivery_lines")).where(F.col("kind") == D.KIND_QUARANTINED)
    return c.select(
        "file_name", "arrived_at", "line_no", "line", F.size("fields").alias("field_count"),
        F.concat(F.lit("expected 7 fields, found "), F.size("fields").cast("string")).alias("reason"),
    )


QUARANTINED_LINES_SQL = f"""
WITH {_DELIVERY_PARSE_SQL}
SELECT k.file_name, k.arrived_at, k.line_no, d.line, CAST(len(k.fields) AS INTEGER) AS field_count,
       'expected 7 fields, found ' || CAST(len(k.fields) AS VARCHAR) AS reason
FROM k JOIN delivery_lines d ON d.file_name = k.file_name AND d.arrived_at = k.arrived_at AND d.line_no = k.line_no
WHERE k.kind = 'quarantined'
"""


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products listed more than once in the dimension, how their rows differ, and the Silver rows they add."""
    dim = product_dim(spark, data_dir)
    dup = dim.groupBy("product").agg(
        F.count(F.lit(1)).alias("dim_rows"),
        F.count_distinct(F.struct("category", "supplier", "margin_pct")).alias("versions"),
    ).where(F.col("dim_rows") > 1)
    valid = M.valid_sales(sales(spark, data_dir)).join(dup.select("product"), "product", "left_semi")
    counts = valid.groupBy("product").agg(F.count(F.lit(1)).alias("sales_rows"))
    return dup.join(counts, "product", "left").select(
        "product", "dim_rows", "versions",
        F.coalesce("sales_rows", F.lit(0)).alias("sales_rows"),
        (F.coalesce("sales_rows", F.lit(0)) * (F.col("dim_rows") - 1)).alias("extra_silver_rows"),
    )


DIMENSION_CONFLICTS_SQL = f"""
WITH {SILVER_CTE_SQL},
dup AS (SELECT product, COUNT(*) AS dim_rows, COUNT(DISTINCT (category, supplier, margin_pct)) AS versions
        FROM product_dim GROUP BY product HAVING COUNT(*) > 1),
v AS (SELECT product, COUNT(*) AS n FROM sale_rows
      WHERE id IS NOT NULL AND sale_date IS NOT NULL AND product IS NOT NULL AND quantity IS NOT NULL
        AND unit_price IS NOT NULL AND region IS NOT NULL AND quantity > 0 AND unit_price > 0 GROUP BY product)
SELECT dup.product, dup.dim_rows, dup.versions, COALESCE(v.n, 0) AS sales_rows,
       COALESCE(v.n, 0) * (dup.dim_rows - 1) AS extra_silver_rows
FROM dup LEFT JOIN v ON v.product = dup.product
"""


def supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver sales, revenue and profit per supplier and month; ``in_dimension`` tells unmatched products from a null supplier."""
    dim = product_dim(spark, data_dir).withColumn("in_dimension", F.lit(True))
    silver = enrich(M.valid_sales(sales(spark, data_dir)), dim, columns=("supplier", "margin_pct", "in_dimension"))
    known = F.coalesce("in_dimension", F.lit(False)).alias("in_dimension")
    t = line_total()
    return silver.groupBy("supplier", known, year_month("sale_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("sales"),
        as_double(F.sum(t)).alias("revenue"),
        as_double(F.sum(line_profit(t, "margin_pct"))).alias("profit"),
    )


SUPPLIER_PERFORMANCE_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT supplier, EXISTS (SELECT 1 FROM product_dim d WHERE d.product = silver.product) AS in_dimension,
       strftime(sale_date, '%Y-%m') AS year_month, COUNT(*) AS sales,
       CAST(SUM(total_exact) AS DOUBLE) AS revenue, CAST(SUM(profit_exact) AS DOUBLE) AS profit
FROM silver GROUP BY 1, 2, 3
"""


def region_text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region values grouped under their trimmed, lower-cased form, with row counts per variant."""
    key = F.lower(F.trim(F.col("region")))
    per_variant = sales(spark, data_dir).where(F.col("region").isNotNull()).groupBy(
        key.alias("region_key"), F.col("region").alias("variant")
    ).agg(F.count(F.lit(1)).alias("row_count"))
    variants = per_variant.groupBy("region_key").agg(F.count(F.lit(1)).alias("variants"))
    return per_variant.join(variants, "region_key").select("region_key", "variant", "row_count", "variants")


REGION_TEXT_VARIANTS_SQL = """
WITH v AS (SELECT lower(trim(region)) AS region_key, region AS variant, COUNT(*) AS row_count
           FROM sale_rows WHERE region IS NOT NULL GROUP BY 1, 2)
SELECT region_key, variant, row_count, COUNT(*) OVER (PARTITION BY region_key) AS variants FROM v
"""


def margin_unit_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension margins above 1 (entered as percents) and the Silver profit they give as stored
    and as fractions (divided by 100)."""
    dim = product_dim(spark, data_dir).where(F.col("margin_pct") > 1)
    silver = M.silver_frame(sales(spark, data_dir), product_dim(spark, data_dir)).where(F.col("margin_pct") > 1)
    t = line_total()
    as_fraction = F.round(t.cast("decimal(23,2)") * (F.col("margin_pct").cast("decimal(14,8)") * F.lit(0.01).cast("decimal(2,2)")), 2)
    impact = silver.groupBy("product", "supplier", "margin_pct").agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.sum(line_profit(t, "margin_pct")).alias("_stored"),
        F.sum(as_fraction).alias("_fraction"),
    )
    d, i = dim.select("product", "supplier", "margin_pct").distinct().alias("d"), impact.alias("i")
    on = (
        (F.col("d.product") == F.col("i.product")) & F.col("d.supplier").eqNullSafe(F.col("i.supplier"))
        & (F.col("d.margin_pct") == F.col("i.margin_pct"))
    )
    return d.join(i, on, "left").select(
        F.col("d.product").alias("product"), F.col("d.supplier").alias("supplier"), F.col("d.margin_pct").alias("margin_pct"),
        F.coalesce(F.col("i.sales_rows"), F.lit(0)).alias("sales_rows"),
        as_double(F.col("i._stored")).alias("profit_as_stored"), as_double(F.col("i._fraction")).alias("profit_as_fraction"),
    )


MARGIN_UNIT_ANOMALIES_SQL = f"""
WITH {SILVER_CTE_SQL},
imp AS (
    SELECT product, supplier, margin_pct, COUNT(*) AS n, SUM(profit_exact) AS stored,
           SUM(ROUND(CAST(total_exact AS DECIMAL(23,2))
                     * (CAST(CAST(margin_pct AS VARCHAR) AS DECIMAL(14,8)) * CAST(0.01 AS DECIMAL(2,2))), 2)) AS fraction
    FROM silver WHERE margin_pct > 1 GROUP BY 1, 2, 3
)
SELECT d.product, d.supplier, d.margin_pct, COALESCE(imp.n, 0) AS sales_rows,
       CAST(imp.stored AS DOUBLE) AS profit_as_stored, CAST(imp.fraction AS DOUBLE) AS profit_as_fraction
FROM (SELECT DISTINCT product, supplier, margin_pct FROM product_dim) d LEFT JOIN imp ON imp.product = d.product AND imp.supplier IS NOT DISTINCT FROM d.supplier
                               AND imp.margin_pct = d.margin_pct
WHERE d.margin_pct > 1
"""


def superseded_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of change: corrections, those overridden by a newer change for the same id, and those without an id."""
    feed = read_table(spark, data_dir, "sale_corrections")
    winners = latest_change_per_key(feed.select("id", "changed_at", "correction_id"), "id", ["changed_at", "correction_id"])
    tagged = feed.join(winners.select("id", F.col("correction_id").alias("_winner")), "id", "left")
    day = utc_date("changed_at", session_time_zone(spark))
    return tagged.groupBy(day.alias("change_date")).agg(
        F.count(F.lit(1)).alias("corrections"),
        F.count_if(F.col("id").isNotNull() & (F.col("correction_id") != F.col("_winner"))).alias("superseded"),
        F.count_if(F.col("id").isNull()).alias("without_id"),
    )


SUPERSEDED_CORRECTIONS_SQL = """
WITH w AS (SELECT id, arg_max(correction_id, (changed_at, correction_id)) AS winner FROM sale_corrections
           WHERE id IS NOT NULL GROUP BY id)
SELECT CAST(timezone('UTC', c.changed_at) AS DATE) AS change_date, COUNT(*) AS corrections,
       COUNT(*) FILTER (WHERE c.id IS NOT NULL AND c.correction_id <> w.winner) AS superseded,
       COUNT(*) FILTER (WHERE c.id IS NULL) AS without_id
FROM sale_corrections c LEFT JOIN w ON w.id = c.id GROUP BY 1
"""


def rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Bronze row that Silver drops, with the names of the columns at fault, written next to Silver."""
    out = work_dir(spark, "rejected_sales") + "/rejected"
    M.rejected_sales(sales(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


REJECTED_SALES_SQL = """
SELECT * FROM (
    SELECT *, list_filter([
        CASE WHEN id IS NULL THEN 'id' END, CASE WHEN sale_date IS NULL THEN 'sale_date' END,
        CASE WHEN product IS NULL THEN 'product' END, CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity' END,
        CASE WHEN unit_price IS NULL OR unit_price <= 0 THEN 'unit_price' END, CASE WHEN region IS NULL THEN 'region' END
    ], lambda x: x IS NOT NULL) AS faults FROM sale_rows
) WHERE len(faults) > 0
"""


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load, the months already reported that it changes, and by how much revenue."""
    return M.gold_restatements(sales(spark, data_dir), product_dim(spark, data_dir), session_time_zone(spark))


GOLD_RESTATEMENTS_SQL = f"""
WITH {SILVER_CTE_SQL},
first_load AS (SELECT source_file, MIN(ingestion_ts) AS first_ts FROM sale_rows GROUP BY 1)
SELECT s.source_file, s.ingestion_ts, strftime(s.sale_date, '%Y-%m') AS year_month, COUNT(*) AS restated_rows,
       CAST(SUM(s.total_exact) AS DOUBLE) AS revenue_change
FROM silver s JOIN first_load f USING (source_file)
WHERE s.sale_date < date_trunc('week', timezone('UTC', s.ingestion_ts)) - INTERVAL 7 DAY OR f.first_ts < s.ingestion_ts
GROUP BY 1, 2, 3
"""


def match_unmatched_products(spark: SparkSession, data_dir: str, min_similarity: float = 0.7) -> DataFrame:
    """Each sold product that the dimension lacks, with the most similar products that it has."""
    root = work_dir(spark, "product_matches")
    unmatched_products(spark, data_dir).withColumn("text", comparable("product")).write.parquet(root)
    missing = spark.read.parquet(root)
    listed = product_dim(spark, data_dir).where("product is not null").select(F.col("product").alias("dim_product"), comparable("product").alias("match")).distinct()
    found = most_similar(missing.select("text").distinct(), listed.select(F.col("match").alias("text")).distinct(), min_similarity)
    return missing.join(found.join(listed, "match"), "text", "left").select("product", "row_count", "dim_product", "similarity")


_SPACES_SQL = r"[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _pieces_sql(table: str) -> str:
    return f"""
SELECT product, list_distinct([t[i:i + 2] FOR i IN range(1, greatest(length(t) - 2, 1) + 1)]) AS pieces
FROM (SELECT product, trim(regexp_replace(lower(product), '{_SPACES_SQL}', ' ', 'g'), ' ') AS t FROM {table})"""


MATCH_UNMATCHED_PRODUCTS_SQL = f"""
WITH missing AS ({UNMATCHED_PRODUCTS_SQL}), m AS ({_pieces_sql("missing")}),
d AS ({_pieces_sql("(SELECT DISTINCT product FROM product_dim WHERE product IS NOT NULL)")}),
pairs AS (SELECT m.product, d.product AS dim_product, len(list_intersect(m.pieces, d.pieces)) AS common, len(m.pieces) + len(d.pieces) AS either FROM m, d),
best AS (SELECT product, dim_product, CAST(common AS DOUBLE) / (either - common) AS similarity FROM pairs
         WHERE CAST(common AS DOUBLE) / (either - common) >= 0.7
         QUALIFY RANK() OVER (PARTITION BY product ORDER BY CAST(common AS DOUBLE) / (either - common) DESC) = 1)
SELECT missing.product, missing.row_count, dim_product, similarity FROM missing LEFT JOIN best ON missing.product = best.product
"""


def estimates_for_any_period(spark: SparkSession, data_dir: str, first_month: str = "2023-01", last_month: str = "2023-12") -> DataFrame:
    """Distinct products and price quantiles per region for a run of months, estimated from stored summaries."""
    path = work_dir(spark, "sales_summaries")
    add_summaries(spark, sales(spark, data_dir), path)
    return estimate_period(spark.read.parquet(path), first_month, last_month)
