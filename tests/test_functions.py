"""Column functions on hand-built rows: exact money, tokenizers, calendars."""

from __future__ import annotations

import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeloom.functions import money, text

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def test_mean_half_up_is_exact(spark):
    rows = [("a", Decimal("0.01")), ("a", Decimal("0.02")), ("b", Decimal("-0.01")), ("b", Decimal("-0.02")),
            ("c", Decimal("10.00")), ("c", Decimal("10.00")), ("c", Decimal("10.01")), ("d", None)]
    df = spark.createDataFrame(rows, "k string, v decimal(12,2)")
    got = {
        r["k"]: r["m"]
        for r in df.groupBy("k").agg(money.mean_half_up(F.sum("v"), F.count("v")).alias("m")).collect()
    }
    assert got == {"a": 0.02, "b": -0.02, "c": 10.0, "d": None}


def test_profit_uses_printed_margin_and_rounds_half_up(spark):
    rows = [(Decimal("1.25"), 0.1), (Decimal("100.05"), 0.41), (Decimal("12.50"), 0.5), (Decimal("3.00"), None), (Decimal("2.00"), 14.0)]
    df = spark.createDataFrame(rows, "t decimal(33,2), m double")
    got = [r["p"] for r in df.select(money.line_profit(F.col("t"), "m").alias("p")).collect()]
    assert got == [Decimal("0.13"), Decimal("41.02"), Decimal("6.25"), None, Decimal("28.00")]


def test_line_total_is_exact_and_wide(spark):
    df = spark.createDataFrame([(3_000_000_000, Decimal("9999999999.99")), (None, Decimal("1.00"))], "q bigint, p decimal(12,2)")
    got = [r["t"] for r in df.select(money.line_total("q", "p").alias("t")).collect()]
    assert got == [Decimal("29999999999970000000.00"), None]


def _normalized_model(line: str) -> list[str]:
    parts = re.split("[" + re.escape(WS) + "]+", line.lower())
    out = [p.strip(text.STRIP_CHARS) for p in parts]
    return [p for p in out if p]


def _raw_model(line: str) -> list[str]:
    return [p for p in re.split(r"[ \t\n\r\f]+", line) if p]


ALPHABET = st.sampled_from(list("abcXYZ\u00e1\u00e9\u00f1\u00d1\u00fc\u00bf\u00a1.,;:!?\"'()[]-_0123 \t\u00a0\u2009\u3000\x0b\x85") + ["e\u0301"])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(ALPHABET, max_size=40).map("".join), min_size=1, max_size=8))
def test_tokenizers_match_python_models(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = df.select(text.normalized_tokens("line").alias("n"), text.raw_tokens("line").alias("r")).collect()
    for line, row in zip(lines, got):
        assert row["n"] == _normalized_model(line)
        assert row["r"] == _raw_model(line)


def test_tokenizer_edge_cases(spark):
    # Made-up text for the test.
    lines = ["¿Qué? ¡Hola!  'el' (dato) [x]", "a b\tc", "...", "L'été d'hiver'", ""]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r["n"] for r in df.select(text.normalized_tokens("line").alias("n")).collect()]
    assert got == [["¿qué", "¡hola", "el", "dato", "x"], ["a", "b", "c"], [], ["l'été", "d'hiver"], []]
    raw = [r["r"] for r in df.select(text.raw_tokens("line").alias("r")).collect()]
    assert raw[1] == ["a b", "c"]
