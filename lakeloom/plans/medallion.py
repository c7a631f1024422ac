"""The Bronze -> Silver -> Gold pipeline.

Bronze holds raw sales as loaded, with ``source_file`` and ``ingestion_ts``.
Silver keeps valid rows, enriched with supplier and margin, priced with total and
profit.  Gold is the monthly business summary per region and category.

Each layer is a pure DataFrame function; the ``build_*`` jobs write them as
tables, so a run can restart at any layer from the stored one before it.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.functions.calendar import utc_date, year_month, year_month_of
from lakeloom.functions.money import as_double, cents, line_profit, line_total, mean_half_up
from lakeloom.operators.joins import broadcast_if_small, enrich

REQUIRED = ("id", "sale_date", "product", "quantity", "unit_price", "region")

SILVER_COLUMNS = [
    "product", "id", "sale_date", "category", "quantity", "unit_price", "region",
    "source_file", "ingestion_ts", "supplier", "margin_pct", "total", "profit", "silver_ts",
]

GOLD_KEYS = ["region", "category", "year", "month"]
GOLD_COLUMNS = [
    "region", "category", "year", "month", "year_month", "revenue", "profit",
    "transactions", "avg_ticket", "units", "gold_ts",
]


def processing_time(now: _dt.datetime | None = None) -> Column:
    """Processing-time stamp; ``now`` pins the clock (tests, reruns that must agree)."""
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def is_valid_sale() -> Column:
    """Required fields present and positive amounts; category may be null."""
    cond = F.col("quantity") > 0
    cond = cond & (F.col("unit_price") > 0)
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def valid_sales(bronze: DataFrame) -> DataFrame:
    """Bronze rows that pass the Silver cleaning rules."""
    return bronze.where(is_valid_sale())


def rejected_sales(bronze: DataFrame) -> DataFrame:
    """Bronze rows that fail the Silver cleaning rules, with ``faults``: the columns that are null or not positive."""
    order = ("id", "sale_date", "product", "quantity", "unit_price", "region")
    wrong = lambda c: F.col(c).isNull() | (F.col(c) <= 0) if c in ("quantity", "unit_price") else F.col(c).isNull()
    faults = F.array_compact(F.array(*[F.when(wrong(c), F.lit(c)) for c in order]))
    return bronze.withColumn("faults", faults).where(F.size("faults") > 0)


def gold_restatements(bronze: DataFrame, dim: DataFrame, session_tz: str = "UTC") -> DataFrame:
    """Per load and month: the Silver rows that change a month already reported, and their revenue.

    A row does so if it is dated before the last full week before its load, or if
    its file was loaded before.
    """
    first = bronze.groupBy("source_file").agg(F.min("ingestion_ts").alias("_first"))
    rows = valid_sales(bronze).join(broadcast_if_small(first), "source_file")
    week = F.date_sub(F.trunc(utc_date("ingestion_ts", session_tz), "week"), 7)
    rows = enrich(rows.where((F.col("sale_date") < week) | (F.col("_first") < F.col("ingestion_ts"))), dim, on="product", columns=("supplier",))
    return rows.groupBy("source_file", "ingestion_ts", year_month("sale_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("restated_rows"), as_double(F.sum(line_total())).alias("revenue_change")
    )


def silver_frame(bronze: DataFrame, dim: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """Silver rows: valid Bronze rows, left-joined to the dimension, priced.

    Repeats are kept; a product with k dimension rows yields k rows.  The
    dimension's own category is ignored.
    """
    enriched = enrich(valid_sales(bronze), dim, on="product", columns=("supplier", "margin_pct"))
    total = line_total()
    return enriched.select(
        "product", "id", "sale_date", "category", "quantity", "unit_price", "region",
        "source_file", "ingestion_ts", "supplier", "margin_pct",
        as_double(total).alias("total"),
        as_double(line_profit(total, "margin_pct")).alias("profit"),
        processing_time(now).alias("silver_ts"),
    )


def gold_frame(silver: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """Gold: one row per region, category, year and month of Silver.

    Money is recomputed exactly from quantity, unit_price and margin, summed as
    decimals and rounded half up once, so Gold never inherits double rounding.
    """
    total = line_total()
    priced = silver.select(
        "region", "category",
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
        total.alias("_total"), line_profit(total, "margin_pct").alias("_profit"), "quantity",
    )
    agg = priced.groupBy(*GOLD_KEYS).agg(
        F.sum("_total").alias("_revenue"),
        F.sum("_profit").alias("_profit_sum"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").alias("units"),
    )
    return agg.select(
        "region", "category", "year", "month",
        year_month_of("year", "month").alias("year_month"),
        as_double("_revenue").alias("revenue"),
        as_double("_profit_sum").alias("profit"),
        "transactions",
        mean_half_up(F.col("_revenue"), F.col("transactions")).alias("avg_ticket"),
        "units",
        processing_time(now).alias("gold_ts"),
    )


def gold_by_region(gold: DataFrame) -> DataFrame:
    """Closing query: Gold's revenue, profit, transactions and units per region."""
    return (
        gold.groupBy("region")
        .agg(
            F.sum(cents("revenue")).alias("revenue"),
            F.sum(cents("profit")).alias("profit"),
            F.sum("transactions").alias("transactions"),
            F.sum("units").alias("units"),
        )
        .select("region", as_double("revenue").alias("revenue"), as_double("profit").alias("profit"),
                F.col("transactions").cast("long").alias("transactions"), F.col("units").cast("long").alias("units"))
        .orderBy(F.desc("revenue"), "region")
    )


def gold_by_category(gold: DataFrame) -> DataFrame:
    """Gold's revenue and profit per category, summed exactly."""
    return (
        gold.groupBy("category")
        .agg(F.sum(cents("revenue")).alias("revenue"), F.sum(cents("profit")).alias("profit"))
        .select("category", as_double("revenue").alias("revenue"), as_double("profit").alias("profit"))
        .orderBy(F.desc("revenue"), "category")
    )


def gold_monthly_trend(gold: DataFrame) -> DataFrame:
    """Gold's revenue per year-month, oldest first."""
    return (
        gold.groupBy("year_month")
        .agg(F.sum(cents("revenue")).alias("revenue"))
        .select("year_month", as_double("revenue").alias("revenue"))
        .orderBy("year_month")
    )


def gold_ranking(gold: DataFrame) -> DataFrame:
    """Every Gold row's region, revenue and transactions, largest revenue first; no regrouping."""
    return gold.select("region", "revenue", "transactions").orderBy(F.desc("revenue"), "region")


def product_performance(silver: DataFrame) -> DataFrame:
    """Sales count, revenue and profit per product of Silver."""
    total = line_total()
    return (
        silver.groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum(total).alias("revenue"),
            F.sum(line_profit(total, "margin_pct")).alias("profit"),
        )
        .select("product", "sales", as_double("revenue").alias("revenue"), as_double("profit").alias("profit"))
    )


def top_products(silver: DataFrame, n: int = 5) -> DataFrame:
    """The n products with the largest Silver revenue, ranked 1..n (ties by product text)."""
    perf = product_performance(silver)
    ranked = perf.orderBy(F.desc("revenue"), F.asc("product")).limit(n)
    w = Window.orderBy(F.desc("revenue"), F.asc("product"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "product", "sales", "revenue", "profit")


def revenue_by_period(silver: DataFrame, periods: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Revenue per labelled inclusive date range; first match wins, other dates form a null group."""
    periods = periods or [("Q1", "2024-01-01", "2024-03-31"), ("Q2", "2024-04-01", "2024-06-30")]
    label = None
    for name, start, end in periods:
        cond = F.col("sale_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return (
        silver.select(label.alias("period"), line_total().alias("_total"))
        .groupBy("period")
        .agg(F.sum("_total").alias("revenue"))
        .select("period", as_double("revenue").alias("revenue"))
        .orderBy(F.asc_nulls_last("period"))
    )


def silver_by_region(silver: DataFrame) -> DataFrame:
    """Silver revenue to the cent and row count per region."""
    return (
        silver.groupBy("region")
        .agg(F.round(F.sum(line_total()), 2).alias("revenue"), F.count(F.lit(1)).alias("transactions"))
        .select("region", as_double("revenue").alias("revenue"), "transactions")
        .orderBy(F.desc("revenue"), "region")
    )


def reconcile_layers(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Per region, Gold's revenue and count against Silver's; null-safe full outer join."""
    g = gold.groupBy(F.col("region").alias("g_region")).agg(
        F.sum(cents("revenue")).alias("gold_rev"), F.sum("transactions").cast("long").alias("gold_transactions")
    )
    s = silver.groupBy(F.col("region").alias("s_region")).agg(
        F.round(F.sum(line_total()), 2).alias("silver_rev"), F.count(F.lit(1)).alias("silver_rows")
    )
    joined = g.join(s, F.col("g_region").eqNullSafe(F.col("s_region")), "full_outer").select(
        F.coalesce("g_region", "s_region").alias("region"), "gold_rev", "silver_rev", "gold_transactions", "silver_rows"
    )
    matches = F.coalesce(
        (F.col("gold_rev") == F.col("silver_rev")) & (F.col("gold_transactions") == F.col("silver_rows")), F.lit(False)
    )
    return joined.select(
        "region",
        as_double("gold_rev").alias("gold_revenue"),
        as_double("silver_rev").alias("silver_revenue"),
        "gold_transactions",
        "silver_rows",
        matches.alias("matches"),
    )


def cleaning_report(bronze: DataFrame) -> DataFrame:
    """Raw, valid and dropped row counts in one pass."""
    return bronze.agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(is_valid_sale()).alias("valid_rows")
    ).select("raw_rows", "valid_rows", (F.col("raw_rows") - F.col("valid_rows")).alias("dropped_rows"))


def added_columns(before: DataFrame, after: DataFrame) -> DataFrame:
    """Names and lower-case types of the columns ``after`` has and ``before`` lacks, by name."""
    known = set(before.columns)
    rows = sorted((f.name, f.dataType.simpleString()) for f in after.schema.fields if f.name not in known)
    spark = after.sparkSession
    return spark.createDataFrame(rows, "column_name string, data_type string")


# ----------------------------------------------------------------------------- jobs


@dataclass
class LayerResult:
    """Where a layer was written and what its job reported."""
    path: str
    report: dict


def build_silver(spark: SparkSession, bronze: DataFrame, dim: DataFrame, silver_path: str,
                 now: _dt.datetime | None = None) -> LayerResult:
    """Replace the Silver table at ``silver_path``; report raw, valid and dropped counts.

    The counts are observed during the single write pass, not by extra scans.
    """
    obs = Observation("silver_cleaning")
    observed = bronze.observe(obs, F.count(F.lit(1)).alias("raw_rows"), F.count_if(is_valid_sale()).alias("valid_rows"))
    silver_frame(observed, dim, now).write.mode("overwrite").parquet(silver_path)
    metrics = obs.get
    report = {
        "raw_rows": int(metrics.get("raw_rows", 0)),
        "valid_rows": int(metrics.get("valid_rows", 0)),
    }
    report["dropped_rows"] = report["raw_rows"] - report["valid_rows"]
    return LayerResult(silver_path, report)


def build_gold(spark: SparkSession, silver: DataFrame, gold_path: str, now: _dt.datetime | None = None) -> LayerResult:
    """Replace the Gold table, stored ordered by region, year, month, category."""
    gold = gold_frame(silver, now).orderBy("region", "year", "month", "category")
    gold.write.mode("overwrite").parquet(gold_path)
    return LayerResult(gold_path, {})
