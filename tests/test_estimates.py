"""Queries without an exact SQL statement, checked against brute-force answers."""

from __future__ import annotations

import math
import os
from collections import Counter

from pyspark.sql import functions as F

from lakeloom.jobs import sales, text, versioned


def test_approx_top_words_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    est = {r["word"]: r["est_occurrences"] for r in text.approx_top_words(spark, d).collect()}
    exact = {r["word"]: r["occurrences"] for r in text.word_count_job(spark, d).collect()}
    n = sum(exact.values())
    assert all(w in est for w, c in exact.items() if c >= 0.001 * n)
    assert all(exact.get(w, 0) >= 0.0005 * n for w in est)
    assert all(abs(e - exact.get(w, 0)) <= 0.0001 * n for w, e in est.items())


def test_approx_distinct_products_within_ten_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    raw = spark.read.parquet(f"{d}/sale_rows.parquet")
    exact = {r["region"]: r["n"] for r in raw.groupBy("region").agg(F.count_distinct("product").alias("n")).collect()}
    got = {r["region"]: r["est_products"] for r in sales.approx_distinct_products_by_region(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[r] - exact[r]) <= 0.1 * exact[r] for r in exact)


def test_approx_price_quantiles_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    raw = spark.read.parquet(f"{d}/sale_rows.parquet").where(F.col("unit_price").isNotNull())
    prices: dict = {}
    for r in raw.select("category", "unit_price").collect():
        prices.setdefault(r["category"], []).append(float(r["unit_price"]))
    got = sales.approx_price_quantiles_by_category(spark, d).collect()
    assert {r["category"] for r in got} == set(prices)
    for r in got:
        ps = sorted(prices[r["category"]])
        n = len(ps)
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            positions = [i + 1 for i, x in enumerate(ps) if x == v]
            assert positions and min(abs(i - math.ceil(p * n)) for i in positions) <= 0.01 * n


def test_stratified_sample_bounds_and_repeatability(spark, data_root):
    d = f"{data_root}/sf0.01"
    n = Counter(r["region"] for r in spark.read.parquet(f"{d}/sale_rows.parquet").select("region").collect())
    sample = sales.stratified_sample_sales(spark, d, fraction=0.05)
    got = Counter(r["region"] for r in sample.select("region").collect())
    for region, c in n.items():
        mean = 0.05 * c
        assert mean - 4 * math.sqrt(mean) - 1 <= got.get(region, 0) <= mean + 4 * math.sqrt(mean) + 1
    assert sales.stratified_sample_sales(spark, d, fraction=0.05).count() == sum(got.values())


def test_table_files_cover_the_current_rows(spark, data_root):
    d = f"{data_root}/sf0.001"
    files = versioned.table_files(spark, d).collect()
    assert sum(r["record_count"] for r in files) == spark.read.parquet(f"{d}/sale_rows.parquet").count()
    assert all(r["file_size_in_bytes"] > 0 and os.path.exists(r["file_path"].replace("file:", "")) for r in files)
