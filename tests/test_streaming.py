"""Streaming jobs on small landing folders: restarts and a brute-force check of closed weeks.

All deliveries, sales and text lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as _dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from lakeloom.operators.words import word_count
from lakeloom.plans import ingest as I
from lakeloom.plans import medallion as M
from lakeloom.sources import delivery as D
from lakeloom.sources.tables import BRONZE_SCHEMA, CORPUS_SCHEMA, DELIVERY_SCHEMA, PRODUCT_DIM_SCHEMA
from lakeloom.streaming import audit, bronze, gold, windows, words


def _land(df, landing, unit):
    df.repartition(unit).write.mode("append").partitionBy(unit).parquet(landing)


def test_bronze_stream_restart_loads_each_delivery_once(spark, tmp_path):
    t0 = _dt.datetime(2024, 1, 8, tzinfo=_dt.timezone.utc)
    rows = [
        ("a.csv", 1, D.HEADER, t0), ("a.csv", 2, "1,2024-01-02,A,B,1,1.00,C", t0),
        ("b.csv", 1, "2,2024-01-03,A,B,2,2.00,C", t0 + _dt.timedelta(hours=1)), ("b.csv", 2, "x,y", t0 + _dt.timedelta(hours=1)),
        ("a.csv", 1, D.HEADER, t0 + _dt.timedelta(days=1)), ("a.csv", 2, "1,2024-01-02,A,B,1,1.00,C", t0 + _dt.timedelta(days=1)),
    ]
    lines = spark.createDataFrame(rows, DELIVERY_SCHEMA).withColumn("unit", F.col("arrived_at").cast("long"))
    root = str(tmp_path)
    units = sorted({r["unit"] for r in lines.select("unit").collect()})
    for phase in (units[:2], units[2:]):
        _land(lines.where(F.col("unit").isin(phase)), root + "/landing", "unit")
        bronze.bronze_stream(spark, root + "/landing", root + "/bronze", root + "/quarantine", root + "/cp", 1)
    # A replay of the whole landing folder from a fresh checkpoint rewrites the same partitions.
    bronze.bronze_stream(spark, root + "/landing", root + "/bronze", root + "/quarantine", root + "/cp2", 1)
    got = Counter((r["id"], r["source_file"]) for r in I.read_bronze(spark, root + "/bronze").collect())
    assert got == Counter({(1, "a.csv"): 2, (2, "b.csv"): 1})
    assert spark.read.parquet(root + "/quarantine").count() == 1


def test_word_count_stream_restart_equals_batch(spark, tmp_path):
    text = [("f1.txt", 1, "Hola, mundo hola"), ("f1.txt", 2, ""), ("f2.txt", 1, "¿Qué? mundo MUNDO"), ("f3.txt", 1, "fin.")]
    lines = spark.createDataFrame(text, CORPUS_SCHEMA)
    root = str(tmp_path)
    for phase in (["f1.txt"], ["f2.txt", "f3.txt"]):
        _land(lines.where(F.col("file_name").isin(phase)).withColumn("unit", F.col("file_name")), root + "/landing", "unit")
        words.word_count_stream(spark, root + "/landing", root + "/counts", root + "/cp", 1)
    got = {r["word"]: r["occurrences"] for r in spark.read.parquet(root + "/counts").collect()}
    want = {r["word"]: r["occurrences"] for r in word_count(lines).collect()}
    assert got == want == {"hola": 2, "mundo": 3, "¿qué": 1, "fin": 1}


def test_word_count_state_does_not_grow_with_the_shuffle_partitions(spark, tmp_path):
    spark.createDataFrame([("f1.txt", 1, "hola mundo hola")], CORPUS_SCHEMA).write.parquet(f"{tmp_path}/landing")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        words.word_count_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/counts", f"{tmp_path}/cp")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([p for p in (tmp_path / "cp/state/0").iterdir() if p.name.isdigit()]) == words.STATE_PARTITIONS < 40
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/counts").collect()} == {("hola", 2), ("mundo", 1)}


def _sale(i, day, load, quantity=1):
    at = _dt.datetime(2024, 3, load, tzinfo=_dt.timezone.utc)
    return (i, day, "A", "c", quantity, Decimal("2.50"), "N", f"load{load}.csv", at)


def test_gold_and_audit_streams_resume_and_replay(spark, tmp_path):
    jan, feb, later = _dt.date(2024, 1, 5), _dt.date(2024, 2, 28), _dt.date(2024, 5, 1)
    phases = [[_sale(1, jan, 1), _sale(2, feb, 1)], [_sale(3, jan, 2, 4), _sale(4, None, 2), _sale(5, later, 2)]]
    dim = spark.createDataFrame([("A", "c", "s", 0.2)], PRODUCT_DIM_SCHEMA)
    root = str(tmp_path)
    for n, rows in enumerate(phases):
        _land(spark.createDataFrame(rows, BRONZE_SCHEMA).withColumn("unit", F.lit(f"u{n}")), root + "/landing", "unit")
        gold.gold_stream(spark, root + "/landing", dim, root + "/gold", root + "/cp_gold", 1)
        audit.audit_stream(spark, root + "/landing", root + "/audit", root + "/cp_audit", 1)
    everything = spark.createDataFrame(phases[0] + phases[1], BRONZE_SCHEMA)
    want = M.gold_frame(M.silver_frame(everything, dim)).drop("gold_ts")
    assert Counter(spark.read.parquet(root + "/gold").drop("gold_ts").collect()) == Counter(want.collect())
    counts = {"load1.csv": (2, 1, 0, 0), "load2.csv": (3, 1, 1, 1)}
    audit.audit_batch(spark.createDataFrame(phases[1], BRONZE_SCHEMA), 1, root + "/audit", "UTC")  # the second batch once more
    assert {r["source_file"]: tuple(r)[2:] for r in audit.read_audit(spark, root + "/audit").collect()} == counts


def test_gold_state_does_not_grow_with_the_shuffle_partitions(spark, tmp_path):
    spark.createDataFrame([_sale(1, _dt.date(2024, 1, 5), 1)], BRONZE_SCHEMA).write.parquet(f"{tmp_path}/landing")
    dim = spark.createDataFrame([("A", "c", "s", 0.2)], PRODUCT_DIM_SCHEMA)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        gold.gold_stream(spark, f"{tmp_path}/landing", dim, f"{tmp_path}/gold", f"{tmp_path}/cp")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([p for p in (tmp_path / "cp/state/0").iterdir() if p.name.isdigit()]) == gold.STATE_PARTITIONS < 20
    assert spark.read.parquet(f"{tmp_path}/gold").count() == 1


def test_weeks_close_by_load_date_and_survive_a_restart(spark, tmp_path):
    monday = _dt.date(2024, 1, 1)

    def sale(i, days, loaded, quantity=1):
        at = _dt.datetime(2024, 1, 1, 9, tzinfo=_dt.timezone.utc) + _dt.timedelta(days=loaded)
        return (i, None if days is None else monday + _dt.timedelta(days=days), "A", "c", quantity, Decimal("2.50"), "N", f"load{loaded}.csv", at)

    # Sale day and load day, counted from a Monday: on time, a year too early, just in time, one day too late, undated.
    loads = [[sale(1, 0, 3), sale(2, 2, 3, 4), sale(3, 365, 3)], [sale(4, 6, 20), sale(5, 15, 20), sale(6, -1, 20)], [sale(7, 0, 21), sale(8, 15, 21), sale(9, None, 21)],
             [sale(10, 70, 90)], [sale(11, 88, 91, 3), sale(12, 365, 91)]]
    dim = spark.createDataFrame([("A", "c", "s", 0.2), ("A", "c", "t", 0.3)], PRODUCT_DIM_SCHEMA)  # listed twice: each sale counts twice
    want = {}
    for _, day, _, _, quantity, price, _, _, at in (row for load in loads for row in load):
        start = day and day - _dt.timedelta(days=day.weekday())
        if day and start + _dt.timedelta(days=6 + 14) >= at.date():
            revenue, count = want.get(start, (0, 0))
            want[start] = (revenue + 2 * quantity * float(price), count + 2)
    root = str(tmp_path)
    for n, rows in enumerate(loads):
        _land(spark.createDataFrame(rows, BRONZE_SCHEMA).withColumn("unit", F.lit(f"u{n}")), root + "/landing", "unit")
        if n != 1:  # the second and third load arrive together
            windows.weekly_stream(spark, root + "/landing", dim, root + "/weeks", root + "/cp")
    found = windows.read_weeks(spark, root + "/weeks").collect()
    assert {r.week_start: (r.revenue, r.transactions) for r in found} == want
    assert len(want) == 5 and want[monday] == (2 * 6 * 2.5, 6)
    still_open = {r.week_start for r in found if not r.closed}
    assert still_open == {start for start in want if start + _dt.timedelta(days=21) > _dt.date(2024, 4, 1)}
    state = spark.read.format("statestore").option("stateVarName", "totals").load(root + "/cp")
    assert {r.key.week_start for r in state.select("key").collect()} == still_open
