"""Erasing withdrawn sales from every layer and from all earlier versions of the layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lakeloom.plans import medallion as M
from lakeloom.plans.versioned import VersionedTable

REVENUE_COLUMN = {"bronze": None, "silver": "total", "gold": "revenue"}
REPORT_SCHEMA = "layer string, rows_before bigint, rows_after bigint, revenue_before double, revenue_after double"


def _revenue(column: str) -> Column:
    """The sum of a revenue column to the cent; 0 over no rows."""
    return F.coalesce(F.sum(F.col(column).cast("decimal(28,2)")), F.lit(0)).cast("double").alias("revenue")


def layer_size(table: VersionedTable, revenue: str | None) -> tuple[int, float | None]:
    """Rows of a layer, and the sum of its revenue column to the cent (None without such a column)."""
    total = table.read().agg(_revenue(revenue)).first()["revenue"] if revenue else None
    return table.row_count(), total


def _rebuild(table: VersionedTable, rows: DataFrame, revenue: str) -> tuple[int, float]:
    """Replace a layer by ``rows``; returns its new ``layer_size``, summed while the rows are written."""
    seen = Observation()
    table.replace(rows.observe(seen, _revenue(revenue)))
    return table.row_count(), float(seen.get.get("revenue", 0))


def erase_sales(
    bronze: VersionedTable, silver: VersionedTable, gold: VersionedTable, dim: DataFrame, withdrawn: DataFrame
) -> DataFrame:
    """Erase the sales whose ids ``withdrawn`` lists, and report what each layer lost.

    Every Bronze row with such an id goes; rows without an id stay.  Silver and Gold
    are rebuilt from the rest, and then all earlier versions expire, so no readable
    version shows an erased sale.  Data folders that these table objects wrote are
    deleted.  Those of earlier runs still hold the erased sales: the storage's owner
    must delete the folders that each layer's ``unused_folders`` lists.  Erasing again
    changes nothing.
    """
    layers = {"bronze": bronze, "silver": silver, "gold": gold}
    before = {name: layer_size(table, REVENUE_COLUMN[name]) for name, table in layers.items()}
    bronze.replace_matching(withdrawn.select("id"))
    after = {"bronze": (bronze.row_count(), None)}
    after["silver"] = _rebuild(silver, M.silver_frame(bronze.read(), dim), REVENUE_COLUMN["silver"])
    after["gold"] = _rebuild(gold, M.gold_frame(silver.read()), REVENUE_COLUMN["gold"])
    for table in layers.values():
        table.expire(retain_last=1)
    rows = [(name, before[name][0], after[name][0], before[name][1], after[name][1]) for name in layers]
    return bronze.spark.createDataFrame(rows, REPORT_SCHEMA)
