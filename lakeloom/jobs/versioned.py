"""Queries over a versioned sales table built from the sales loads.

History H: each load (source_file, ingestion_ts) of the sales table, in
ingestion order, is one version; version 1 creates the table and each later
load is appended.  Stored rows are the sales columns plus the exact line total.
All versions are committed by a single data write (one partition per version).
"""

from __future__ import annotations

import datetime as _dt
import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.money import as_double, line_total
from lakeloom.jobs.common import GOLD_CTE_SQL, SILVER_CTE_SQL, product_dim, sales
from lakeloom.operators.transforms import set_where
from lakeloom.plans import medallion as M
from lakeloom.plans.current_gold import current_gold, refresh_gold
from lakeloom.plans.erasure import erase_sales
from lakeloom.plans.versioned import VersionedTable, VersionNotReadable, latest_change_per_key
from lakeloom.session import work_dir
from lakeloom.sources import sinks
from lakeloom.sources.tables import BRONZE_SCHEMA, read_table

STORED_COLUMNS = ["id", "sale_date", "product", "category", "quantity", "unit_price", "region", "source_file", "ingestion_ts", "total"]
LOAD_KEYS = ["source_file", "ingestion_ts"]
PRICE_PRODUCT = "Cable HDMI Basico 2m"
NEW_PRICE = Decimal("15.00")


def sales_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows with the exact line total as a double, as stored in the versioned table."""
    return sales(spark, data_dir).withColumn("total", as_double(line_total()))


def load_history(spark: SparkSession, data_dir: str, name: str) -> tuple[VersionedTable, DataFrame]:
    """Create a versioned table with one version per sales load; returns it and the version list."""
    table = VersionedTable(spark, work_dir(spark, name) + "/table")
    loads = table.append_batches(
        sales_with_total(spark, data_dir), LOAD_KEYS, ["ingestion_ts", "source_file"], commit_time_col="ingestion_ts", create=True
    )
    return table, loads


# DuckDB reference: the loads in order and the stored rows tagged with their version.
_HISTORY_SQL = """
loads AS (
    SELECT source_file, ingestion_ts, ROW_NUMBER() OVER (ORDER BY ingestion_ts, source_file) AS v
    FROM (SELECT DISTINCT source_file, ingestion_ts FROM sale_rows)
),
h AS (
    SELECT s.id, s.sale_date, s.product, s.category, s.quantity, s.unit_price, s.region, s.source_file, s.ingestion_ts,
           CAST(s.quantity * s.unit_price AS DOUBLE) AS total, l.v
    FROM sale_rows s JOIN loads l ON s.source_file = l.source_file AND s.ingestion_ts = l.ingestion_ts
)"""
_COLS = ", ".join(STORED_COLUMNS)


def versioned_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the table from the first load, append each later load; list the versions."""
    table, loads = load_history(spark, data_dir, "load_history")
    versions = table.list_versions().select("version", "operation")
    return loads.join(versions, "version").select(
        "version", "operation", "source_file", "ingestion_ts", "added_records", "total_records"
    )


VERSIONED_LOAD_HISTORY_SQL = f"""
WITH {_HISTORY_SQL}
SELECT CAST(v AS INTEGER) AS version, 'append' AS operation, source_file, ingestion_ts, COUNT(*) AS added_records,
       CAST(SUM(COUNT(*)) OVER (ORDER BY v) AS BIGINT) AS total_records
FROM h GROUP BY v, source_file, ingestion_ts
"""


def read_version(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """The table as it was at version k (default: half the loads, rounded up)."""
    table, loads = load_history(spark, data_dir, "read_version")
    if k is None:
        k = math.ceil(table.current_version() / 2)
    return table.read(k)


READ_VERSION_SQL = f"""
WITH {_HISTORY_SQL}
SELECT {_COLS} FROM h WHERE v <= (SELECT CEIL(MAX(v) / 2.0) FROM loads)
"""


def read_as_of_time(spark: SparkSession, data_dir: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """The table as it was at ``as_of`` (default 2023-01-01 00:00 UTC); empty before creation."""
    as_of = as_of or _dt.datetime(2023, 1, 1, tzinfo=_dt.timezone.utc)
    table, _ = load_history(spark, data_dir, "read_as_of")
    try:
        return table.read_as_of(as_of)
    except VersionNotReadable:
        return table.read(1).limit(0)


READ_AS_OF_TIME_SQL = f"""
WITH {_HISTORY_SQL}
SELECT {_COLS} FROM h WHERE ingestion_ts <= TIMESTAMPTZ '2023-01-01 00:00:00+00'
"""


def _price_update(table: VersionedTable) -> int:
    return table.update_where(F.col("product") == F.lit(PRICE_PRODUCT), {"unit_price": F.lit(NEW_PRICE).cast("decimal(12,2)")})


def update_prices_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set one product's unit price as a new version; stored totals stay as they were."""
    table, _ = load_history(spark, data_dir, "update_prices")
    _price_update(table)
    return table.read()


_UPDATED_SQL = f"""
u AS (
    SELECT id, sale_date, product, category, quantity,
           CASE WHEN product = '{PRICE_PRODUCT}' THEN CAST(15.00 AS DECIMAL(12,2)) ELSE unit_price END AS unit_price,
           region, source_file, ingestion_ts, total FROM h
)"""

UPDATE_PRICES_WHERE_SQL = f"""
WITH {_HISTORY_SQL}, {_UPDATED_SQL}
SELECT * FROM u
"""


def delete_where_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete region 'Centro' rows of category 'Accesorios' as a new version."""
    table, _ = load_history(spark, data_dir, "delete_where")
    table.delete_where((F.col("region") == "Centro") & (F.col("category") == "Accesorios"))
    return table.read()


DELETE_WHERE_VERSION_SQL = f"""
WITH {_HISTORY_SQL}
SELECT {_COLS} FROM h WHERE NOT COALESCE(region = 'Centro' AND category = 'Accesorios', FALSE)
"""


MERGED_COLUMNS = ["id", "sale_date", "product", "category", "quantity", "unit_price", "region", "discount"]


def _merge_feed(spark: SparkSession, data_dir: str, table: VersionedTable) -> None:
    """Merges the correction feed as one version; corrections without an id are set aside."""
    feed = read_table(spark, data_dir, "sale_corrections")
    feed.where(F.col("id").isNull()).write.mode("overwrite").parquet(table.root + "_set_aside")
    table.add_column("discount", T.DecimalType(5, 4))
    table.merge(latest_change_per_key(feed, "id", ["changed_at", "correction_id"]), key="id")


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the correction feed by sale id: latest change wins, deletes remove, upserts replace or insert."""
    table, _ = load_history(spark, data_dir, "merge_corrections")
    _merge_feed(spark, data_dir, table)
    return table.read().select(*MERGED_COLUMNS)


MERGE_CORRECTIONS_SQL = """
WITH latest AS (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY changed_at DESC, correction_id DESC) AS rn
                   FROM sale_corrections WHERE id IS NOT NULL) WHERE rn = 1
)
SELECT id, sale_date, product, category, quantity, unit_price, region, CAST(NULL AS DECIMAL(5,4)) AS discount
FROM sale_rows WHERE id IS NULL OR id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT id, sale_date, product, category, quantity, unit_price, region, discount FROM latest WHERE action = 'upsert'
"""


def gold_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the correction feed into the sales table, then replace Silver and Gold from it; return Gold."""
    root, dim = work_dir(spark, "corrected_gold"), product_dim(spark, data_dir)
    table = VersionedTable(spark, root + "/sales")
    table.create(sales(spark, data_dir))
    _merge_feed(spark, data_dir, table)
    M.build_silver(spark, table.read().select(*BRONZE_SCHEMA.fieldNames()), dim, root + "/silver")
    M.build_gold(spark, spark.read.parquet(root + "/silver"), root + "/gold")
    return spark.read.parquet(root + "/gold")


GOLD_AFTER_CORRECTIONS_SQL = f"""
WITH merged AS ({MERGE_CORRECTIONS_SQL.replace("FROM sale_rows", "FROM main.sale_rows")}),
sale_rows AS (SELECT *, NULL AS source_file, NULL AS ingestion_ts FROM merged),
{SILVER_CTE_SQL.strip()}, {GOLD_CTE_SQL.strip()}
SELECT region, category, year, month, year_month, revenue, profit, transactions, avg_ticket, units, CAST(NULL AS TIMESTAMP) AS gold_ts
FROM gold
"""


def _first_loads(rows: DataFrame, k: int | None = None) -> Column:
    """Whether a row belongs to the first ``k`` loads (default: half of them, rounded up)."""
    loads = rows.select("ingestion_ts", "source_file").distinct()
    k = k or math.ceil(loads.count() / 2)
    last = loads.orderBy("ingestion_ts", "source_file").offset(max(k - 1, 0)).first()
    at = F.col("ingestion_ts")
    return (at < last[0]) | ((at == last[0]) & (F.col("source_file") <= last[1])) if last else F.lit(True)


def rebuild_versioned_gold(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Gold of the first k loads (default: half, rounded up), replaced by Gold of all loads; each metric in both versions."""
    rows, dim = sales(spark, data_dir), product_dim(spark, data_dir)
    early = rows.where(_first_loads(rows, k))
    table = VersionedTable(spark, work_dir(spark, "versioned_gold") + "/gold")
    versions = {
        "before": table.create(M.gold_frame(M.silver_frame(early, dim))),
        "after": table.replace(M.gold_frame(M.silver_frame(rows, dim))),
    }
    both = reduce(DataFrame.unionByName, [table.read(v).withColumn("side", F.lit(side)) for side, v in versions.items()])
    metrics = [
        F.max(F.when(F.col("side") == side, F.col(metric))).alias(f"{metric}_{side}")
        for metric in ("revenue", "profit", "transactions") for side in versions
    ]
    return both.groupBy("region", "category", "year_month").agg(*metrics)


_EARLY_GOLD_SQL = f"""
WITH l AS (SELECT *, ROW_NUMBER() OVER (ORDER BY ingestion_ts, source_file) AS v, COUNT(*) OVER () AS n
           FROM (SELECT DISTINCT ingestion_ts, source_file FROM main.sale_rows)),
sale_rows AS (SELECT s.* FROM main.sale_rows s JOIN l USING (ingestion_ts, source_file) WHERE v <= CEIL(n / 2.0)),
{SILVER_CTE_SQL.strip()}, {GOLD_CTE_SQL.strip()} SELECT * FROM gold"""
REBUILD_VERSIONED_GOLD_SQL = f"""
WITH b AS ({_EARLY_GOLD_SQL}), a AS (WITH {SILVER_CTE_SQL}, {GOLD_CTE_SQL} SELECT * FROM gold)
SELECT a.region, a.category, a.year_month, b.revenue AS revenue_before, a.revenue AS revenue_after, b.profit AS profit_before,
       a.profit AS profit_after, b.transactions AS transactions_before, a.transactions AS transactions_after
FROM a LEFT JOIN b ON a.region = b.region AND a.category IS NOT DISTINCT FROM b.category AND a.year_month = b.year_month
"""


def keep_gold_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold after late loads, corrections and a delete, updated after each of them from the changed sales only."""
    root, dim, rows = work_dir(spark, "current_gold"), product_dim(spark, data_dir), sales(spark, data_dir)
    table, sums = VersionedTable(spark, root + "/sales"), VersionedTable(spark, root + "/gold_sums")
    early = _first_loads(rows)
    steps = [
        lambda: table.create(rows.where(early)),
        lambda: table.append(rows.where(~early)),
        lambda: _merge_feed(spark, data_dir, table),
        lambda: table.delete_where(F.col("product") == PRICE_PRODUCT),
    ]
    for change in steps:
        change()
        refresh_gold(table, dim, sums)
    return current_gold(sums.read())


def _gold_of_sql(rows: str) -> str:
    return f"WITH sale_rows AS ({rows}), {SILVER_CTE_SQL}, {GOLD_CTE_SQL} SELECT * FROM gold"


_LATEST_SQL = """SELECT * FROM sale_corrections WHERE id IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY changed_at DESC, correction_id DESC) = 1"""
_CORRECTED_ROWS_SQL = f"""
SELECT * FROM main.sale_rows WHERE id IS NULL OR id NOT IN (SELECT id FROM ({_LATEST_SQL}))
UNION ALL SELECT id, sale_date, product, category, quantity, unit_price, region, NULL, NULL FROM ({_LATEST_SQL}) WHERE action = 'upsert'"""
_SAME_GROUP_SQL = "{0}.region = {1}.region AND {0}.category IS NOT DISTINCT FROM {1}.category AND {0}.year_month = {1}.year_month"
_SAME_METRICS_SQL = " AND ".join(f"{{0}}.{metric} IS NOT DISTINCT FROM {{1}}.{metric}" for metric in ("revenue", "profit", "transactions", "avg_ticket", "units"))
KEEP_GOLD_CURRENT_SQL = f"""
WITH g1 AS ({_EARLY_GOLD_SQL}), g2 AS ({_gold_of_sql("SELECT * FROM main.sale_rows")}), g3 AS ({_gold_of_sql(_CORRECTED_ROWS_SQL)}),
g4 AS ({_gold_of_sql(f"SELECT * FROM ({_CORRECTED_ROWS_SQL}) WHERE product IS DISTINCT FROM '{PRICE_PRODUCT}'")})
SELECT g4.region, g4.category, g4.year, g4.month, g4.year_month, g4.revenue, g4.profit, g4.transactions, g4.avg_ticket, g4.units,
       CASE WHEN g3.region IS NULL OR NOT ({_SAME_METRICS_SQL.format("g4", "g3")}) THEN 4
            WHEN g2.region IS NULL OR NOT ({_SAME_METRICS_SQL.format("g3", "g2")}) THEN 3
            WHEN g1.region IS NULL OR NOT ({_SAME_METRICS_SQL.format("g2", "g1")}) THEN 2 ELSE 1 END AS last_changed,
       CAST(NULL AS TIMESTAMP) AS gold_ts
FROM g4 LEFT JOIN g3 ON {_SAME_GROUP_SQL.format("g4", "g3")} LEFT JOIN g2 ON {_SAME_GROUP_SQL.format("g4", "g2")}
LEFT JOIN g1 ON {_SAME_GROUP_SQL.format("g4", "g1")}
"""


def compare_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that differ between the latest load version and the price update after it."""
    table, _ = load_history(spark, data_dir, "compare_versions")
    old = table.current_version()
    new = _price_update(table)
    return table.diff(old, new)


COMPARE_VERSIONS_SQL = f"""
WITH {_HISTORY_SQL}, {_UPDATED_SQL},
o AS (SELECT {_COLS} FROM h)
SELECT 'removed' AS side, * FROM (SELECT * FROM o EXCEPT ALL SELECT * FROM u)
UNION ALL
SELECT 'added' AS side, * FROM (SELECT * FROM u EXCEPT ALL SELECT * FROM o)
"""


def restore_after_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete region 'Centro', then re-append the version before the delete."""
    table, _ = load_history(spark, data_dir, "restore_after_delete")
    before = table.current_version()
    table.delete_where(F.col("region") == "Centro")
    table.append(table.read(before))
    return table.read()


RESTORE_AFTER_DELETE_SQL = f"""
WITH {_HISTORY_SQL}
SELECT {_COLS} FROM h WHERE region = 'Centro'
UNION ALL SELECT {_COLS} FROM h WHERE region IS DISTINCT FROM 'Centro'
UNION ALL SELECT {_COLS} FROM h WHERE region IS DISTINCT FROM 'Centro'
"""


def rollback_then_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back to version 1, then append the last load again on top of it."""
    table, loads = load_history(spark, data_dir, "rollback_then_append")
    last = loads.orderBy(F.desc("version")).first()
    table.rollback(1)
    again = sales_with_total(spark, data_dir).where(
        (F.col("source_file") == F.lit(last["source_file"])) & (F.col("ingestion_ts") == F.lit(last["ingestion_ts"]))
    )
    table.append(again)
    return table.read()


ROLLBACK_THEN_APPEND_SQL = f"""
WITH {_HISTORY_SQL}
SELECT {_COLS} FROM h WHERE v = 1
UNION ALL SELECT {_COLS} FROM h WHERE v = (SELECT MAX(v) FROM loads)
"""


def expire_old_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows with no region, expire every older version and erase those rows from storage."""
    table, _ = load_history(spark, data_dir, "expire_versions")
    table.delete_where(F.col("region").isNull())
    table.expire(retain_last=1)
    return table.readability()


EXPIRE_OLD_VERSIONS_SQL = f"""
WITH {_HISTORY_SQL}
SELECT CAST(v AS INTEGER) AS version, FALSE AS readable, CAST(NULL AS BIGINT) AS row_count FROM loads
UNION ALL
SELECT CAST(MAX(v) + 1 AS INTEGER), TRUE, (SELECT COUNT(*) FROM h WHERE region IS NOT NULL) FROM loads
"""


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the table into fewer files, close in date and region, as a new version with the same rows."""
    table, _ = load_history(spark, data_dir, "compact")
    table.compact(near=("sale_date", "region"))
    return table.read()


COMPACT_TABLE_SQL = f"""
WITH {_HISTORY_SQL}
SELECT {_COLS} FROM h
"""


def add_column_then_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a discount column without rewriting data, then append the corrections that carry one."""
    table, _ = load_history(spark, data_dir, "add_column")
    table.add_column("discount", T.DecimalType(5, 4))
    feed = read_table(spark, data_dir, "sale_corrections")
    rows = feed.where((F.col("action") == "upsert") & F.col("discount").isNotNull()).select(
        "id", "sale_date", "product", "category", "quantity", "unit_price", "region", "discount",
        as_double(line_total()).alias("total"),
    )
    table.append(rows)
    return table.read()


ADD_COLUMN_THEN_APPEND_SQL = f"""
WITH {_HISTORY_SQL}
SELECT {_COLS}, CAST(NULL AS DECIMAL(5,4)) AS discount FROM h
UNION ALL
SELECT id, sale_date, product, category, quantity, unit_price, region, NULL, NULL,
       CAST(quantity * unit_price AS DOUBLE), discount
FROM sale_corrections WHERE action = 'upsert' AND discount IS NOT NULL
"""


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename region to sales_region without rewriting data, then filter on the new name."""
    table, _ = load_history(spark, data_dir, "rename_column")
    table.rename_column("region", "sales_region")
    return table.read().where(F.col("sales_region") == "Norte").select("id", "product", "sales_region", "total")


RENAME_COLUMN_SQL = f"""
WITH {_HISTORY_SQL}
SELECT id, product, region AS sales_region, total FROM h WHERE region = 'Norte'
"""


def drop_and_readd_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop category and add a new category column; old values never reappear under it."""
    table, _ = load_history(spark, data_dir, "drop_readd")
    table.drop_column("category")
    table.add_column("category", T.StringType())
    return table.read().select("id", "product", "category")


DROP_AND_READD_COLUMN_SQL = f"""
WITH {_HISTORY_SQL}
SELECT id, product, CAST(NULL AS VARCHAR) AS category FROM h
"""


def rewrite_dataset_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update prices in a plain Parquet copy of the sales by rewriting it whole, then swapping."""
    path = work_dir(spark, "plain_sales") + "/sales"
    sinks.write_parquet(sales(spark, data_dir), path)
    price = {"unit_price": F.lit(NEW_PRICE).cast("decimal(12,2)")}
    sinks.rewrite_dataset(spark, path, lambda df: set_where(df, F.col("product") == PRICE_PRODUCT, price))
    return spark.read.parquet(path)


REWRITE_DATASET_IN_PLACE_SQL = f"""
SELECT id, sale_date, product, category, quantity,
       CASE WHEN product = '{PRICE_PRODUCT}' THEN CAST(15.00 AS DECIMAL(12,2)) ELSE unit_price END AS unit_price,
       region, source_file, ingestion_ts
FROM sale_rows
"""


def table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path, size and record count of every data file behind the table's current version."""
    table, _ = load_history(spark, data_dir, "table_files")
    return table.files()


def erase_sales_everywhere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the sales whose latest correction is a delete from all layers and their history; rows and revenue lost."""
    root = work_dir(spark, "erase_sales")
    dim = product_dim(spark, data_dir)
    bronze, silver, gold = (VersionedTable(spark, f"{root}/{layer}") for layer in ("bronze", "silver", "gold"))
    bronze.create(sales(spark, data_dir))
    silver.create(M.silver_frame(bronze.read(), dim))
    gold.create(M.gold_frame(silver.read()))
    latest = latest_change_per_key(read_table(spark, data_dir, "sale_corrections"), "id", ["changed_at", "correction_id"])
    return erase_sales(bronze, silver, gold, dim, latest.where("action = 'delete'"))


_LAYER_SIZES_SQL = f"""
WITH {SILVER_CTE_SQL}, {GOLD_CTE_SQL}
SELECT 'bronze' AS layer, COUNT(*) AS n, CAST(NULL AS DOUBLE) AS revenue FROM sale_rows
UNION ALL SELECT 'silver', COUNT(*), CAST(COALESCE(SUM(total_exact), 0) AS DOUBLE) FROM silver
UNION ALL SELECT 'gold', COUNT(*), CAST(COALESCE(SUM(revenue_exact), 0) AS DOUBLE) FROM gold"""
ERASE_SALES_EVERYWHERE_SQL = f"""
WITH withdrawn AS (SELECT id FROM sale_corrections WHERE id IS NOT NULL GROUP BY id
                   HAVING arg_max(action, (changed_at, correction_id)) = 'delete'),
b AS ({_LAYER_SIZES_SQL}),
a AS (WITH sale_rows AS (SELECT * FROM main.sale_rows WHERE id IS NULL OR id NOT IN (SELECT id FROM withdrawn))
      SELECT * FROM ({_LAYER_SIZES_SQL}))
SELECT layer, b.n AS rows_before, a.n AS rows_after, b.revenue AS revenue_before, a.revenue AS revenue_after FROM b JOIN a USING (layer)
"""
