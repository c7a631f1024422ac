"""Edge cases in which data must neither be lost nor doubled, on hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeloom.plans import catalog, ingest
from lakeloom.session import work_dir
from lakeloom.sources.tables import DELIVERY_SCHEMA

ROWS = "id bigint, region string"
HEADER = "id,sale_date,product,category,quantity,unit_price,region"


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_reset_leaves_tables_it_was_not_given(spark):
    catalog.create_namespace(spark, "shared_ns", work_dir(spark, "shared_ns"))
    spark.sql("CREATE TABLE shared_ns.other USING parquet AS SELECT 1 AS x")
    with pytest.raises(Exception, match="(?i)not.empty|exist"):
        catalog.reset_namespace(spark, "shared_ns", ["mine"])
    assert spark.table("shared_ns.other").count() == 1
    catalog.drop_tables(spark, "shared_ns", ["other"])
    catalog.reset_namespace(spark, "shared_ns", work_dir(spark, "shared_ns")[:0])


def test_deliveries_without_data_rows_and_repeated_runs(spark):
    at = dt.datetime(2024, 1, 1)
    root = work_dir(spark, "recovery")
    dim = spark.createDataFrame([], "product string, category string, supplier string, margin_pct double")
    ingest.run_medallion(spark, spark.createDataFrame([("a.csv", 1, HEADER, at)], DELIVERY_SCHEMA), dim, root)
    assert [spark.read.parquet(f"{root}/{layer}").count() for layer in ("silver", "gold")] == [0, 0]
    bad = spark.createDataFrame([("b.csv", 1, HEADER, at), ("b.csv", 2, "only,two", at)], DELIVERY_SCHEMA)
    for ledger in ("first", "second"):  # the first run stopped before its ledger counted
        ingest.append_new_deliveries(spark, bad, f"{root}/b", f"{root}/{ledger}", f"{root}/q")
    assert spark.read.parquet(f"{root}/q").count() == 1
