"""Sources and sinks on hand-built rows: CSV delivery lines, count files, datasets."""

from __future__ import annotations

import datetime as _dt
import os
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from lakeloom.plans import ingest as I
from lakeloom.sources import delivery as D
from lakeloom.sources import sinks
from lakeloom.sources import text as TX
from lakeloom.sources.tables import DELIVERY_SCHEMA
from lakeloom.streaming.bronze import csv_folder_stream

T0 = _dt.datetime(2024, 1, 8, 10, 0, tzinfo=_dt.timezone.utc)
T1 = _dt.datetime(2024, 1, 9, 10, 0, tzinfo=_dt.timezone.utc)


def _lines(spark, rows):
    return spark.createDataFrame(rows, DELIVERY_SCHEMA)


def test_classify_and_parse_delivery_lines(spark):
    # Made-up delivery lines, dirty on purpose.
    lines = [
        ("f.csv", 1, D.BOM + D.HEADER, T0),
        ("f.csv", 2, "1,2024-01-02,Mouse X,Accesorios,2,10.50,Centro\r", T0),
        ("f.csv", 3, "", T0),
        ("f.csv", 4, '2,2024-01-03,"Cable, HDMI",Video, 4 ,"1,234.00",Norte', T0),
        ("f.csv", 5, "3,2024-02-30,mouse x ,,x,12.,centro", T0),
        ("f.csv", 6, "4,2024-01-05,A,B,1,2", T0),
        ("f.csv", 7, "5,2024-01-05,A,B,1,2.00,Sur,extra", T0),
        ("f.csv", 8, D.HEADER, T0),
        ("f.csv", 9, '6,02/01/2024,"Say ""hi""",C,-3,-4.5,Sur', T0),
        ("f.csv", 10, "7,2024-01-06,A,B,1,2.005,Sur", T0),
    ]
    df = D.parsed_values(D.classify(_lines(spark, lines))).orderBy("line_no")
    got = {r["line_no"]: r for r in df.collect()}
    kinds = {n: got[n]["kind"] for n in got}
    assert kinds == {1: "header", 2: "parsed", 3: "blank", 4: "parsed", 5: "parsed", 6: "quarantined",
                     7: "quarantined", 8: "header", 9: "parsed", 10: "parsed"}
    r2 = got[2]
    assert (r2["id"], r2["sale_date"], r2["product"], r2["quantity"], r2["unit_price"], r2["region"]) == (
        1, _dt.date(2024, 1, 2), "Mouse X", 2, Decimal("10.50"), "Centro")
    r4 = got[4]
    assert (r4["product"], r4["quantity"], r4["unit_price"]) == ("Cable, HDMI", 4, None)
    r5 = got[5]
    assert (r5["sale_date"], r5["product"], r5["category"], r5["quantity"], r5["unit_price"], r5["region"]) == (
        None, "mouse x ", None, None, Decimal("12.00"), "centro")
    r9 = got[9]
    assert (r9["sale_date"], r9["product"], r9["quantity"], r9["unit_price"]) == (None, 'Say "hi"', -3, Decimal("-4.50"))
    assert got[10]["unit_price"] is None


def test_validation_report_counts_each_kind(spark):
    # Made-up delivery lines.
    lines = [
        ("a.csv", 1, D.HEADER, T0), ("a.csv", 2, "1,2024-01-02,A,B,1,1.00,C", T0), ("a.csv", 3, "", T0),
        ("a.csv", 4, "2,2024-01-02,A,,1,1.00,C", T0), ("a.csv", 5, "x", T0),
        ("a.csv", 1, D.HEADER, T1), ("a.csv", 2, "1,2024-01-02,A,B,1,1.00,C", T1),
    ]
    rep = {(r["arrived_at"].date(), r["file_name"]): r.asDict() for r in D.validation_report(_lines(spark, lines)).collect()}
    first = rep[(T0.date(), "a.csv")]
    assert (first["lines"], first["blank_lines"], first["header_lines"], first["quarantined_lines"],
            first["parsed_rows"], first["rows_with_nulls"]) == (5, 1, 1, 1, 2, 1)
    assert rep[(T1.date(), "a.csv")]["parsed_rows"] == 1


def test_bronze_loads_are_idempotent_per_delivery(spark, tmp_path):
    # Made-up delivery lines: one file delivered twice.
    lines = _lines(spark, [
        ("a.csv", 1, D.HEADER, T0), ("a.csv", 2, "1,2024-01-02,A,B,1,1.00,C", T0),
        ("a.csv", 1, D.HEADER, T1), ("a.csv", 2, "1,2024-01-02,A,B,1,1.00,C", T1),
        ("b.csv", 1, "2,2024-01-02,A,B,1,1.00,C", T1), ("b.csv", 2, "bad", T1),
    ])
    root = str(tmp_path)
    I.seed_bronze(spark.createDataFrame([], I.BRONZE_SCHEMA), root + "/bronze")
    for _ in range(3):
        I.append_new_deliveries(spark, lines, root + "/bronze", root + "/ledger", root + "/quarantine")
    bronze = I.read_bronze(spark, root + "/bronze")
    assert bronze.count() == 3
    assert bronze.where(F.col("source_file") == "a.csv").count() == 2
    assert spark.read.parquet(root + "/quarantine").count() == 1
    # A run written again, as after a stop before it was recorded, replaces its rows instead of adding some.
    I.write_run(D.bronze_rows(lines, F.current_timestamp()), root + "/bronze", "load-0")
    assert I.read_bronze(spark, root + "/bronze").count() == 3
    # A later delivery gets a folder of its own.
    late = _lines(spark, [("c.csv", 1, "3,2024-01-02,A,B,1,1.00,C", T1)])
    assert I.append_new_deliveries(spark, lines.unionByName(late), root + "/bronze", root + "/ledger", root + "/quarantine") == 1
    assert I.read_bronze(spark, root + "/bronze").count() == 4


def test_folder_of_csv_files_loads_each_file_once(spark, tmp_path):
    # Made-up uploads: the same name in two folders, an empty file, a quoted comma, carriage returns.
    root, uploads = str(tmp_path), tmp_path / "uploads"
    files = {
        "mon/a+b %1.csv": f"{D.BOM}{D.HEADER}\r\n1,2024-01-02,A,B,1,1.00,C\r\n", "tue/a+b %1.csv": f"{D.HEADER}\n1,2024-01-02,A,B,1,1.00,C",
        "mon/empty.csv": "", "mon/header.csv": D.HEADER + "\n", "wed/deep/c.csv": '2,2024-01-02,"A, x",B,1,1.00,C\nbad\n',
    }
    for names in (["mon/a+b %1.csv", "mon/empty.csv", "mon/header.csv"], ["tue/a+b %1.csv", "wed/deep/c.csv"], []):
        for name in names:
            (uploads / name).parent.mkdir(parents=True, exist_ok=True)
            (uploads / name).write_bytes(files[name].encode())
            os.utime(uploads / name, (1_600_000_000 - 10**7 * len(name),) * 2)  # old files count as well
        csv_folder_stream(spark, str(uploads), root + "/bronze", root + "/quarantine", root + "/checkpoint", 2)
    want = [(1, "A", "a+b %1.csv"), (1, "A", "a+b %1.csv"), (2, "A, x", "c.csv")]
    streamed = I.read_bronze(spark, root + "/bronze").collect()
    assert sorted((r["id"], r["product"], r["source_file"]) for r in streamed) == want
    assert [r["file_name"] for r in spark.read.parquet(root + "/quarantine").collect()] == ["c.csv"]
    I.ingest_deliveries(spark, D.read_csv_folder(spark.read, str(uploads)), root + "/at_once", root + "/set_aside")
    at_once = I.read_bronze(spark, root + "/at_once").collect()
    assert sorted((r["id"], r["product"], r["source_file"]) for r in at_once) == want


def test_count_files_round_trip_losslessly(spark, tmp_path):
    # Made-up words with awkward characters.
    words = [('say "hi", ok', 3), ("a b", 2), ("é", 1), ("tab sep", 7), ("x\\y", 1)]
    df = spark.createDataFrame(words, "word string, occurrences long")
    out = str(tmp_path / "counts")
    TX.write_counts_text(df, out)
    back = sorted((r["word"], r["occurrences"]) for r in TX.read_counts_text(spark, out).collect())
    assert back == sorted(words)
    try:
        TX.write_counts_text(df, out)
        raise AssertionError("writing over an existing output must fail")
    except Exception as e:
        assert "already exists" in str(e) or "PATH_ALREADY_EXISTS" in str(e)


def test_glob_to_regex_and_staging(spark, tmp_path):
    names = spark.createDataFrame([("notes_1.txt",), ("notes.txt.bak",), ("a[1].txt",), ("b?.csv",)], "n string")
    matched = lambda g: sorted(r["n"] for r in names.where(F.col("n").rlike(TX.glob_to_regex(g))).collect())
    assert matched("*.txt") == ["a[1].txt", "notes_1.txt"]
    assert matched("notes_?.txt") == ["notes_1.txt"]
    assert matched("b[?].csv") == ["b?.csv"]
    lines = spark.createDataFrame([("a.txt", 1, ""), ("a.txt", 2, "x"), ("b.md", 1, "y")], "file_name string, line_no long, line string")
    dest = str(tmp_path / "staged")
    TX.stage_lines(lines, dest)
    TX.stage_lines(lines, dest)
    assert spark.read.parquet(dest).count() == 2


def test_rewrite_dataset_keeps_input_until_swap(spark, tmp_path):
    path = str(tmp_path / "plain")
    spark.createDataFrame([(1, Decimal("1.00")), (2, Decimal("2.00"))], "id long, p decimal(12,2)").write.parquet(path)
    backup = sinks.rewrite_dataset(spark, path, lambda df: df.withColumn("p", F.when(F.col("id") == 1, F.lit(Decimal("9.00"))).otherwise(F.col("p"))))
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, Decimal("9.00")), (2, Decimal("2.00"))]
    assert spark.read.parquet(backup).count() == 2

    def boom(df):
        raise RuntimeError("transform failed")

    try:
        sinks.rewrite_dataset(spark, path, boom)
    except RuntimeError:
        pass
    assert spark.read.parquet(path).count() == 2


def test_text_files_staging_and_stats(spark, tmp_path):
    src = tmp_path / "texts"
    src.mkdir()
    # Made-up text files.
    (src / "a.txt").write_text("uno dos\n\ntres\n", encoding="utf-8")
    (src / "b.txt").write_text("cuatro\n", encoding="utf-8")
    (src / "c.md").write_text("no\n", encoding="utf-8")
    dest = str(tmp_path / "staged")
    TX.stage_text_files(spark, str(src), dest)
    TX.stage_text_files(spark, str(src), dest)
    assert spark.read.parquet(dest).count() == 4
    stats = {r["file_name"]: (r["lines"], r["bytes"]) for r in TX.file_stats(spark, str(src), "*.txt").collect()}
    assert stats == {"a.txt": (3, 14), "b.txt": (1, 7)}


def test_ingest_handles_header_only_and_empty_inputs(spark, tmp_path):
    root = str(tmp_path)
    # Made-up delivery: a file holding only its header.
    only_header = _lines(spark, [("h.csv", 1, D.HEADER, T0)])
    I.ingest_deliveries(spark, only_header, root + "/b1", root + "/q1")
    assert spark.read.schema(I.BRONZE_SCHEMA).parquet(root + "/b1").count() == 0
    I.ingest_deliveries(spark, _lines(spark, []), root + "/b2", root + "/q2")
    assert spark.read.schema(I.BRONZE_SCHEMA).parquet(root + "/b2").count() == 0


def test_medallion_reruns_and_restarts_give_the_same_gold(spark, data_root, tmp_path):
    from lakeloom.sources.tables import read_table

    d = f"{data_root}/sf0.001"
    lines, dim = read_table(spark, d, "delivery_lines"), read_table(spark, d, "product_dim")
    root = str(tmp_path / "lake")

    def gold_rows():
        return Counter(tuple(r) for r in spark.read.parquet(root + "/gold").drop("gold_ts").collect())

    report = I.run_medallion(spark, lines, dim, root)
    first = gold_rows()
    assert first and report["raw_rows"] == report["valid_rows"] + report["dropped_rows"]
    bronze_rows = I.read_bronze(spark, root + "/bronze").count()
    for start in ("bronze", "silver", "gold"):
        I.run_medallion(spark, lines, dim, root, start=start)
        assert gold_rows() == first
    assert I.read_bronze(spark, root + "/bronze").count() == bronze_rows
