"""The five-section sales report as one long table (section, item, metric, value).

The summary, region, category and price sections come from one aggregate over
grouping sets ((), (region), (category)), partially aggregated on every task before
the shuffle; each group turns into the rows of its sections.  The top-sales section
is a top-k with a scan of its own, so the sales table is read twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.money import as_double, line_total
from lakeloom.operators import ranking

# grouping_id over (region, category): a bit is set for each column grouped away.
_TOTAL, _BY_REGION, _BY_CATEGORY = 3, 1, 2


def _mean(total: str, count: str) -> Column:
    return F.when(F.col(count) > 0, as_double(total) / F.col(count))


def _section(section: str, item: Column, metrics: dict[str, Column]) -> list[Column]:
    return [
        F.struct(F.lit(section).alias("section"), item.cast("string").alias("item"), F.lit(m).alias("metric"), c.cast("double").alias("value"))
        for m, c in metrics.items()
    ]


def sales_report(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """The five report sections as (section, item, metric, value) rows."""
    t = line_total()
    stats = sales.groupingSets([[], ["region"], ["category"]], "region", "category").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("sales"),
        F.count("id").alias("transactions"),
        F.sum("quantity").alias("units"),
        F.sum(t).alias("_rev"),
        F.count(t).alias("_n"),
        F.sum("unit_price").alias("_psum"),
        F.count("unit_price").alias("_pn"),
        F.min("unit_price").alias("_pmin"),
        F.max("unit_price").alias("_pmax"),
    )
    group_stats = {
        "sales": F.col("sales"), "units": F.col("units"), "revenue": as_double("_rev"),
        "avg_total": _mean("_rev", "_n"), "avg_price": _mean("_psum", "_pn"),
    }
    summary = _section("summary", F.lit(None), {
        "transactions": F.col("transactions"), "units": F.col("units"), "revenue": as_double("_rev"), "avg_total": _mean("_rev", "_n"),
    })
    prices = _section("prices", F.col("category"), {
        "min_price": as_double("_pmin"), "avg_price": _mean("_psum", "_pn"), "max_price": as_double("_pmax"),
    })
    rows = (
        F.when(F.col("_gid") == _TOTAL, F.array(*summary))
        .when(F.col("_gid") == _BY_REGION, F.array(*_section("region", F.col("region"), group_stats)))
        .when(F.col("_gid") == _BY_CATEGORY, F.array(*_section("category", F.col("category"), group_stats), *prices))
    )
    top = F.array(*_section("top_sales", F.col("rank"), {"id": F.col("id"), "total": F.col("total")}))
    return stats.select(F.inline(rows)).unionByName(ranking.top_sales(sales, top_n).select(F.inline(top)))
