"""Gold kept current by applying the changes of the sales table to the groups they touch.

Gold's sums are linear, so a sale that was added counts once more in its group and one
that was removed counts once less.  Each version of the sales table therefore needs only
the rows that it added or retired.  Gold is a versioned table itself: each refresh is a
version tagged with the sales version it reflects, so a stopped job resumes behind the
last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.calendar import year_month_of
from lakeloom.functions.money import as_double, line_profit, line_total, mean_half_up
from lakeloom.operators.joins import enrich
from lakeloom.plans import medallion as M
from lakeloom.plans.versioned import VersionedTable

SALES_TAG = "sales-version"
#: Exact sums of a group; ``margins`` counts the sales whose profit is known.
SUMS = ["revenue", "profit", "margins", "transactions", "units"]


def group_changes(changes: DataFrame, dim: DataFrame) -> DataFrame:
    """By how much each Gold group's sums change, from sales rows with ``_change`` 1 or -1."""
    silver = enrich(M.valid_sales(changes), dim, on="product", columns=("supplier", "margin_pct"))
    total = line_total()
    profit = line_profit(total, "margin_pct")
    signed = lambda value: F.when(F.col("_change") > 0, value).otherwise(-value)
    return silver.groupBy("region", "category", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.sum(signed(total)).alias("revenue"),
        F.coalesce(F.sum(signed(profit)), F.lit(0)).alias("profit"),
        F.coalesce(F.sum(F.when(profit.isNotNull(), F.col("_change"))), F.lit(0)).alias("margins"),
        F.sum("_change").cast("bigint").alias("transactions"),
        F.sum(signed(F.col("quantity"))).alias("units"),
    )


def apply_changes(sums: DataFrame | None, changes: DataFrame, version: int) -> DataFrame:
    """``sums`` after ``changes``: emptied groups are gone, and ``last_changed`` is ``version`` where a metric changed."""
    both = changes.withColumn("last_changed", F.lit(None).cast("int"))
    if sums is not None:
        both = sums.unionByName(both)
    before = lambda name: F.sum(F.when(F.col("last_changed").isNotNull(), F.col(name)))
    summed = both.groupBy(*M.GOLD_KEYS).agg(
        *[F.sum(name).alias(name) for name in SUMS], F.struct(*[before(name).alias(name) for name in SUMS]).alias("_old"), F.max("last_changed").alias("_last")
    )
    metrics = lambda row: F.struct(row("revenue"), _profit(row), row("transactions"), row("units"))
    same = metrics(F.col).eqNullSafe(metrics(lambda name: F.col(f"_old.{name}")))
    kinds = {"revenue": "decimal(38,2)", "profit": "decimal(38,2)"}
    return summed.where("transactions > 0").select(
        *M.GOLD_KEYS, *[F.col(name).cast(kinds.get(name, "bigint")).alias(name) for name in SUMS],
        F.when(same, F.col("_last")).otherwise(F.lit(version)).cast("int").alias("last_changed"),
    )


def _profit(row) -> Column:
    return F.when(row("margins") > 0, row("profit"))


def refresh_gold(sales: VersionedTable, dim: DataFrame, sums: VersionedTable) -> None:
    """Bring the group sums up to the current version of ``sales``, one sales version after another."""
    done = max((int(v) for v in sums.commit_tags(SALES_TAG)), default=None) if sums.exists() else None
    for version in sales.versions_since(done):
        rows = sales.read(version).withColumn("_change", F.lit(1)) if done is None else sales.changes(done, version)
        tag = {SALES_TAG: str(version)}
        if done is None:
            sums.create(apply_changes(None, group_changes(rows, dim), version), tag=tag)
        else:
            sums.replace(apply_changes(sums.read(), group_changes(rows, dim), version), tag=tag)
        done = version


def current_gold(sums: DataFrame) -> DataFrame:
    """Gold as ``medallion.gold_frame`` gives it, with ``last_changed``: the sales version that last altered a group."""
    return sums.select(
        *M.GOLD_KEYS, year_month_of("year", "month").alias("year_month"), as_double("revenue").alias("revenue"),
        as_double(_profit(F.col)).alias("profit"), "transactions", mean_half_up(F.col("revenue"), F.col("transactions")).alias("avg_ticket"),
        "units", "last_changed", F.current_timestamp().alias("gold_ts"),
    )
