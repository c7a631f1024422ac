"""Plan shapes that matter at scale: pushdown, pruning, broadcast, per-task top-k, no Python per row."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeloom.jobs import medallion, sales, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_projection_reach_the_scan(spark, data_root, tmp_path):
    path = str(tmp_path / "sales")
    spark.read.parquet(f"{data_root}/sf0.001/sale_rows.parquet").write.parquet(path)
    df = spark.read.parquet(path).where(F.col("region") == "Centro").select("region", "quantity")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(region), EqualTo(region,Centro)]" in plan
    assert "ReadSchema: struct<quantity:bigint,region:string>" in plan


def test_silver_join_broadcasts_the_checked_dimension(spark, data_root):
    plan = _plan(medallion.gold_by_region(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_top_k_per_region_limits_before_the_shuffle(spark, data_root):
    df = sales.top_sales_per_region(spark, f"{data_root}/sf0.001")
    df._jdf.queryExecution().optimizedPlan()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_word_count_runs_without_python(spark, data_root):
    for df in (text.top_words(spark, f"{data_root}/sf0.001"), sales.sales_by_region(spark, f"{data_root}/sf0.001")):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_aggregates_combine_before_the_shuffle(spark, data_root):
    plan = _plan(sales.sales_by_region(spark, f"{data_root}/sf0.001"))
    assert plan.count("HashAggregate") >= 2 and "partial_sum" in plan


def test_global_top_k_is_a_per_task_top_k(spark, data_root):
    df = sales.top_sales(spark, f"{data_root}/sf0.001")
    df.collect()
    assert "TakeOrderedAndProject" in _plan(df)


def test_sales_dataset_serves_pruned_and_filtered_reads(spark, data_root):
    from lakeloom.sources.sinks import read_parquet

    df = sales.sales_to_parquet_with_total(spark, f"{data_root}/sf0.001")
    path = df.inputFiles()[0].rsplit("/", 1)[0]
    pruned = read_parquet(spark, path, columns=["region", "total"], where=F.col("total") > 100.0)
    plan = _plan(pruned)
    assert "ReadSchema: struct<region:string,total:double>" in plan
    assert "GreaterThan(total,100.0)" in plan
    assert pruned.count() == df.where(F.col("total") > 100.0).count()


def test_frequent_words_take_one_scan_without_python(spark, data_root):
    plan = _plan(text.approx_top_words(spark, f"{data_root}/sf0.001"))
    assert plan.count("FileScan") == 1 and "Python" not in plan and "Arrow" not in plan


def test_sales_report_reads_the_sales_twice(spark, data_root):
    assert _plan(sales.sales_report(spark, f"{data_root}/sf0.001")).count("FileScan") == 2
