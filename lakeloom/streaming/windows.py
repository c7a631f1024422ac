"""Weekly Silver revenue by sale date over arriving loads; old weeks close for good.

A sale counts in the Monday-to-Sunday week of its date, unless that week ended more
than ``delay`` days before the day of the sale's own load.  So neither the order of
rows nor how loads are split into batches matters, and a mistyped future date only
counts in its own, later week.

Running totals per week live in the checkpointed state store.  The watermark follows
the load times, not the sale dates.  Once it passes the end of a week every later sale
of that week would be too late, so a timer reports the week as closed and removes its
state.  Loads have to arrive in the order of their load times; one that is more than
``delay`` days behind the newest is dropped.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from lakeloom.functions.calendar import utc_date
from lakeloom.functions.money import as_double, line_total
from lakeloom.operators.joins import enrich
from lakeloom.plans import medallion as M
from lakeloom.session import session_time_zone
from lakeloom.sources.tables import BRONZE_SCHEMA
from lakeloom.streaming.sources import read_landing, run_available

PARTS_SCHEMA = "week_start date, revenue decimal(38,2), transactions bigint, loaded_at timestamp"
TOTALS_SCHEMA = "week_start date, revenue decimal(38,2), transactions bigint, closed boolean"
#: The store that supports timers, and few state partitions, as there is only one key for each week.
_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.shuffle.partitions": "4",
}


def on_time(silver: DataFrame, delay: int, session_tz: str) -> DataFrame:
    """Week, exact total and load time of the rows whose week had not ended ``delay`` days before their load."""
    rows = silver.select(F.trunc("sale_date", "week").alias("week_start"), line_total().cast("decimal(38,2)").alias("revenue"), F.col("ingestion_ts").alias("loaded_at"))
    return rows.where(F.date_add("week_start", 6 + delay) >= utc_date("loaded_at", session_tz))


def sum_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per week of each Arrow batch, so that a busy week reaches its state as a few rows."""
    for batch in batches:
        sums = pa.table(batch.columns, batch.schema).group_by("week_start").aggregate([("revenue", "sum"), ("revenue", "count"), ("loaded_at", "max")])
        sums = sums.select(["week_start", "revenue_sum", "revenue_count", "loaded_at_max"]).rename_columns(["week_start", "revenue", "transactions", "loaded_at"])
        yield from sums.to_batches()


class WeekTotals(StatefulProcessor):
    """Keeps the totals of a week until its last sale can have arrived."""

    def init(self, handle) -> None:
        self.handle = handle
        self.totals = handle.getValueState("totals", "revenue decimal(38,2), transactions bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        revenue, transactions = self.totals.get() if self.totals.exists() else (0, 0)
        for row in rows:
            revenue, transactions = revenue + row.revenue, transactions + row.transactions
        self.totals.update((revenue, transactions))
        end = (key[0] - _dt.date(1970, 1, 1)).days + 7
        self.handle.registerTimer(end * 86_400_000)
        yield Row(week_start=key[0], revenue=revenue, transactions=transactions, closed=False)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        revenue, transactions = self.totals.get()
        self.totals.clear()
        yield Row(week_start=key[0], revenue=revenue, transactions=transactions, closed=True)

    def close(self) -> None:
        pass


def weekly_stream(
    spark: SparkSession, landing: str, dim: DataFrame, out_path: str, checkpoint: str, delay: int = 14,
    max_files_per_trigger: int | None = None,
):
    """Add the loads available in ``landing`` to the weekly totals in ``out_path``, resuming from ``checkpoint``."""
    loads = read_landing(spark, landing, BRONZE_SCHEMA, max_files_per_trigger).select(*BRONZE_SCHEMA.fieldNames())
    silver = enrich(M.valid_sales(loads), dim, on="product", columns=("supplier", "margin_pct"))
    parts = on_time(silver, delay, session_time_zone(spark)).mapInArrow(sum_parts, PARTS_SCHEMA)
    totals = parts.withWatermark("loaded_at", f"{delay} days").groupBy("week_start").transformWithState(WeekTotals(), TOTALS_SCHEMA, "Append", "EventTime")
    before = {name: spark.conf.get(name) for name in _SETTINGS}
    for name, value in _SETTINGS.items():  # a query keeps the settings it started with
        spark.conf.set(name, value)
    try:
        return run_available(totals.writeStream.format("parquet").outputMode("append").option("path", out_path), checkpoint)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def read_weeks(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest totals of every week, and whether it is closed.

    Each micro-batch appends the new totals of the weeks it changed.  The number of
    transactions only grows, so the largest is the latest.
    """
    reported = spark.read.schema(TOTALS_SCHEMA).parquet(out_path)
    latest = reported.groupBy("week_start").agg(F.max(F.struct("transactions", "revenue")).alias("t"), F.max("closed").alias("closed"))
    return latest.select("week_start", as_double("t.revenue").alias("revenue"), F.col("t.transactions").alias("transactions"), "closed")
