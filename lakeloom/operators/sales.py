"""Sales aggregates over raw or clean sales rows.

All amounts are exact decimals until the final projection.  ``total`` is
quantity x unit_price, null when either is null.  Group keys are compared exactly
as stored; a null key is a group of its own.  Every aggregate here is a
partial/final hash aggregate, so a hot key (a region with a third of the rows)
is pre-aggregated on each task before the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.calendar import year_month
from lakeloom.functions.money import as_double, line_total, mean_half_up
from lakeloom.operators.joins import hashed_side


def with_total(sales: DataFrame, name: str = "total") -> DataFrame:
    """Adds the exact line total as a decimal column."""
    return sales.withColumn(name, line_total())


def _mean(sum_col: Column, count_col: Column) -> Column:
    return F.when(count_col > 0, as_double(sum_col) / count_col)


def sales_summary(sales: DataFrame) -> DataFrame:
    """One row: transactions (non-null ids), units, revenue and average total."""
    t = line_total()
    return sales.agg(
        F.count("id").alias("transactions"),
        F.sum("quantity").alias("units"),
        F.sum(t).alias("_rev"),
        F.count(t).alias("_n"),
    ).select("transactions", "units", as_double("_rev").alias("revenue"), _mean(F.col("_rev"), F.col("_n")).alias("avg_total"))


def _group_stats(sales: DataFrame, key: str) -> DataFrame:
    t = line_total()
    return sales.groupBy(key).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("quantity").alias("units"),
        F.sum(t).alias("_rev"),
        F.count(t).alias("_n"),
        F.sum("unit_price").alias("_price_sum"),
        F.count("unit_price").alias("_price_n"),
    )


def sales_by(sales: DataFrame, key: str) -> DataFrame:
    """Sales, units, revenue, mean total and plain mean unit price per ``key``, by revenue."""
    return (
        _group_stats(sales, key)
        .select(
            key, "sales", "units", as_double("_rev").alias("revenue"),
            _mean(F.col("_rev"), F.col("_n")).alias("avg_total"),
            _mean(F.col("_price_sum"), F.col("_price_n")).alias("avg_price"),
        )
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last(key))
    )


def sales_by_region(sales: DataFrame) -> DataFrame:
    """Sales statistics per region, largest revenue first."""
    return sales_by(sales, "region")


def sales_by_category(sales: DataFrame) -> DataFrame:
    """Sales statistics per category, largest revenue first."""
    return sales_by(sales, "category")


def region_report(sales: DataFrame) -> DataFrame:
    """Per region: sales, units, revenue and the mean total rounded half up to cents."""
    return _group_stats(sales, "region").select(
        "region", "sales", "units", as_double("_rev").alias("revenue"),
        mean_half_up(F.col("_rev"), F.col("_n")).alias("avg_total"),
    ).orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("region"))


def categories_over(sales: DataFrame, threshold: Decimal | float | None = None) -> DataFrame:
    """Categories whose revenue is strictly above ``threshold``.

    The default threshold is one twelfth of all revenue, compared exactly as
    12 x revenue > total revenue.  The total is the sum of the per-category
    revenues (a window over the small aggregate), so the table is scanned once.
    """
    t = line_total()
    grouped = sales.groupBy("category").agg(F.count(F.lit(1)).alias("sales"), F.sum(t).alias("_rev"))
    if threshold is None:
        grouped = grouped.withColumn("_grand", F.sum("_rev").over(Window.partitionBy()))
        keep = (F.col("_rev") * F.lit(12)) > F.col("_grand")
    else:
        keep = F.col("_rev") > F.lit(Decimal(str(threshold)))
    return grouped.where(keep).select("category", "sales", as_double("_rev").alias("revenue"))


def price_stats(sales: DataFrame) -> DataFrame:
    """Min, plain mean and max unit price per category, highest mean first."""
    return (
        sales.groupBy("category")
        .agg(
            F.min("unit_price").alias("_min"), F.max("unit_price").alias("_max"),
            F.sum("unit_price").alias("_sum"), F.count("unit_price").alias("_n"),
        )
        .select(
            "category", as_double("_min").alias("min_price"),
            _mean(F.col("_sum"), F.col("_n")).alias("avg_price"), as_double("_max").alias("max_price"),
        )
        .orderBy(F.desc_nulls_last("avg_price"), F.asc_nulls_last("category"))
    )


def product_revenue(sales: DataFrame, region: str | None = None) -> DataFrame:
    """Revenue per product, optionally within one region (exact text); unsorted."""
    rows = sales if region is None else sales.where(F.col("region") == F.lit(region))
    return rows.groupBy("product").agg(as_double(F.sum(line_total())).alias("revenue"))


def revenue_by_category_month(sales: DataFrame) -> DataFrame:
    """Revenue per category and month number (years merge); by month, then revenue."""
    return (
        sales.groupBy("category", F.month("sale_date").alias("month"))
        .agg(F.sum(line_total()).alias("_rev"))
        .select("category", "month", as_double("_rev").alias("revenue"))
        .orderBy(F.asc_nulls_last("month"), F.desc_nulls_last("revenue"), F.asc_nulls_last("category"))
    )


def revenue_by_category_month_region(sales: DataFrame) -> DataFrame:
    """Transactions and revenue per category, month number and region."""
    return (
        sales.groupBy("category", F.month("sale_date").alias("month"), "region")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum(line_total()).alias("_rev"))
        .select("category", "month", "region", "transactions", as_double("_rev").alias("revenue"))
    )


def quantity_price_ratio(sales: DataFrame, scale: int = 8) -> DataFrame:
    """Per region, the mean of quantity / unit_price rounded half up; zero or null prices skipped."""
    ratio = F.when(F.col("unit_price") != 0, F.col("quantity") / F.col("unit_price"))
    return (
        sales.groupBy("region")
        .agg(F.round(F.avg(ratio), scale).alias("_r"))
        .select("region", as_double("_r").alias("avg_ratio"))
        .orderBy(F.desc_nulls_last("avg_ratio"), F.asc_nulls_last("region"))
    )


def flag_high_value(sales: DataFrame, threshold: Decimal | float = Decimal("5000.00"), labels: tuple[str, str] = ("Si", "No")) -> DataFrame:
    """First label when total >= threshold, the second otherwise (null totals included)."""
    t = line_total()
    flag = F.when(t >= F.lit(Decimal(str(threshold))), F.lit(labels[0])).otherwise(F.lit(labels[1]))
    return sales.select("id", "product", "region", as_double(t).alias("total"), flag.alias("high_value"))


def high_value_in_region(sales: DataFrame, region: str = "Centro", threshold: Decimal | float = Decimal("2000.00")) -> DataFrame:
    """Rows of one region whose total is strictly above the threshold."""
    t = line_total()
    return sales.where((F.col("region") == F.lit(region)) & (t > F.lit(Decimal(str(threshold))))).select(
        "id", "sale_date", "product", "category", "quantity", "unit_price", "region", as_double(t).alias("total")
    )


def final_price(corrections: DataFrame) -> DataFrame:
    """unit_price x (1 - discount) rounded half up to whole units, for upserts; null discount is 0."""
    disc = F.coalesce(F.col("discount"), F.lit(Decimal("0")).cast("decimal(5,4)"))
    price = F.round(F.col("unit_price") * (F.lit(1).cast("decimal(1,0)") - disc), 0)
    return corrections.where(F.col("action") == "upsert").select(
        "correction_id", "id", "unit_price", "discount", as_double(price).alias("final_price")
    )


def rows_by_source(bronze: DataFrame) -> DataFrame:
    """Rows per ingested file, the number of loads (distinct ingestion times) and the first."""
    per_load = bronze.groupBy("source_file", "ingestion_ts").agg(F.count(F.lit(1)).alias("_n"))
    return per_load.groupBy("source_file").agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("loads"),
        F.min("ingestion_ts").alias("first_loaded_at"),
    )


SALE_VALUE_COLUMNS = ["sale_date", "product", "category", "quantity", "unit_price", "region"]


def duplicate_ids(bronze: DataFrame) -> DataFrame:
    """Ids held by more than one row: repeats (one version of the values) or conflicts.

    Ids are first counted alone; only the few repeated ids are joined back, so the
    distinct counts never touch the bulk of the table.
    """
    keyed = bronze.where(F.col("id").isNotNull())
    repeated = keyed.groupBy("id").agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
    rows = keyed.join(hashed_side(repeated.select("id")), "id", "left_semi")
    per = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct("source_file", "ingestion_ts")).alias("loads"),
        F.count_distinct(F.struct(*SALE_VALUE_COLUMNS)).alias("versions"),
    )
    return per.select(
        "id", "row_count", "loads", "versions",
        F.when(F.col("versions") == 1, F.lit("repeat")).otherwise(F.lit("conflict")).alias("kind"),
    )


def monthly_change(sales: DataFrame) -> DataFrame:
    """Revenue per year_month with the change from the previous month present.

    The window runs over the monthly aggregate (one row per calendar month), never
    over sales rows.
    """
    monthly = (
        sales.where(F.col("sale_date").isNotNull())
        .groupBy(year_month("sale_date").alias("year_month"))
        .agg(F.sum(line_total()).alias("_rev"))
    )
    w = Window.orderBy("year_month")
    prev = F.lag("_rev").over(w)
    with_prev = monthly.select("year_month", "_rev", prev.alias("_prev"))
    change = F.col("_rev") - F.col("_prev")
    pct = F.when(
        F.col("_prev").isNotNull() & (F.col("_prev") != 0) & change.isNotNull(),
        F.lit(100.0) * as_double(change) / as_double("_prev"),
    )
    return with_prev.select(
        "year_month", as_double("_rev").alias("revenue"), as_double("_prev").alias("prev_revenue"),
        as_double(change).alias("change"), pct.alias("change_pct"),
    ).orderBy("year_month")


def fastest_growing_region(sales: DataFrame, year: int = 2023) -> DataFrame:
    """Region(s) with the largest percent growth from January to their own best month."""
    t = line_total()
    in_year = F.col("sale_date").between(F.lit(f"{year:04d}-01-01").cast("date"), F.lit(f"{year:04d}-12-31").cast("date"))  # reaches the scan
    monthly = (
        sales.where(in_year & t.isNotNull() & F.col("region").isNotNull())
        .groupBy("region", F.month("sale_date").alias("month"))
        .agg(F.sum(t).alias("_rev"))
    )
    per_region = monthly.groupBy("region").agg(
        F.sum(F.when(F.col("month") == 1, F.col("_rev"))).alias("_base"),
        F.max(F.struct(F.col("_rev"), (-F.col("month")).alias("_neg_month"))).alias("_best"),
    )
    growth = F.lit(100.0) * as_double(F.col("_best._rev") - F.col("_base")) / as_double("_base")
    scored = per_region.where(F.col("_base").isNotNull() & (F.col("_base") > 0)).select(
        "region", as_double("_base").alias("base_revenue"), (-F.col("_best._neg_month")).cast("int").alias("best_month"),
        as_double("_best._rev").alias("best_revenue"), growth.alias("growth_pct"),
    )
    w = Window.orderBy(F.desc("growth_pct"))
    return scored.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1).drop("_r")


def best_seller_per_month(sales: DataFrame) -> DataFrame:
    """Per year_month, every product whose units equal the month's maximum."""
    monthly = (
        sales.where(F.col("sale_date").isNotNull() & F.col("product").isNotNull() & F.col("quantity").isNotNull())
        .groupBy(year_month("sale_date").alias("year_month"), "product")
        .agg(F.sum("quantity").alias("units"))
    )
    w = Window.partitionBy("year_month").orderBy(F.desc("units"))
    return monthly.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1).select("year_month", "product", "units")
