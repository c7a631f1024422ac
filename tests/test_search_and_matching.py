"""Phrase search, similar texts, period estimates and current Gold against plain Python.

All lines, products and sales here are made up for the tests.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeloom.operators import matching, phrases
from lakeloom.operators.matching import most_similar
from lakeloom.operators.summaries import add_summaries, estimate_period
from lakeloom.sources.tables import BRONZE_SCHEMA, CORPUS_SCHEMA


def test_phrases_are_found_wherever_a_scan_finds_them(spark, tmp_path):
    lines = [
        ("a.txt", 1, "la casa de la casa"), ("a.txt", 2, "de"), ("a.txt", 3, "la casa, (de) --- LA 'casa' de . la"), ("b.txt", 1, ""),
        ("b.txt", 2, "de de de la de de"), ("b.txt", 3, "casa " * 5000 + "de la"), ("c.txt", 1, "nada"),
    ]
    path = str(tmp_path / "index")
    phrases.store_positions(spark.createDataFrame(lines, CORPUS_SCHEMA), path)
    for phrase in ("de la", "De", "de de", "la casa de la", "casa casa casa", "de la de de", "no está"):
        wanted = phrase.lower().split()
        expected = {}
        for file, n, line in lines:
            words = [w for w in (t.strip(".,;:!?\"'()[]") for t in line.lower().split()) if w]
            if count := sum(words[i : i + len(wanted)] == wanted for i in range(len(words))):
                expected[file, n] = (count, line)
        found = phrases.find_phrase(spark, path, phrase).collect()
        assert {(r.file_name, r.line_no): (r.occurrences, r.line) for r in found} == expected, phrase
    with pytest.raises(ValueError, match="no words"):
        phrases.find_phrase(spark, path, " ... ")
    plan = phrases.phrase_lines(spark, path, "de la")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(word" in plan


def test_a_phrase_index_is_sorted_in_segments_of_limited_text(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(phrases, "SEGMENT_CHARS", 500, raising=False)
    # Line 5 comes twice, and one line has no file name.
    lines = [("a.txt", n, f"la casa {n} de la casa de") for n in [*range(100), 5]] + [(None, 1, "casa de")]
    path = str(tmp_path / "index")
    phrases.store_positions(spark.createDataFrame(lines, "file_name string, line_no long, line string"), path)
    segments = [[r["word"] for r in spark.read.parquet(str(f)).collect()] for f in (tmp_path / "index" / "index").glob("*.parquet")]
    assert len(segments) == math.ceil(sum(len(line) for *_, line in lines) / 500)
    assert all(words == sorted(words) for words in segments)
    for phrase, times in (("casa de", {n: 1 for n in range(100)}), ("la casa", {n: 2 for n in range(100)})):
        found = phrases.find_phrase(spark, path, phrase).collect()
        assert Counter((r.line_no, r.occurrences) for r in found) == {(n, k): 1 + (n == 5) for n, k in times.items()}


def test_similar_texts_equal_those_of_all_pairs(spark):
    left = ["cable hdmi basico", "cable hdmi", "raton", "ab", "a", "", "teclado mecanico rgb", "monitor 24", "aaaaaa", "xyz"]
    right = ["cable hdmi basico 2m", "cable hdmi basica", "cable hdmi basicos", "ratón", "ratones", "ab", "", "teclado mecanico", "monitor 27", "monitor 25", "aaa"]
    parts = lambda text: {text[i : i + 3] for i in range(max(len(text) - 2, 1))}
    for least in (0.5, 0.7, 1.0):
        expected = set()
        for one in left:
            scores = {two: len(parts(one) & parts(two)) / len(parts(one) | parts(two)) for two in right}
            best = max(scores.values())
            expected |= {(one, two, score) for two, score in scores.items() if score == best >= least}
        texts = [spark.createDataFrame([(text,) for text in side], "text string") for side in (left, right)]
        assert set(map(tuple, most_similar(*texts, least).collect())) == expected


def test_texts_too_long_to_match_are_left_out_early(spark, monkeypatch):
    compared, rarest = [], matching._rarest
    monkeypatch.setattr(matching, "_rarest", lambda texts, *rest: compared.append({r["text"] for r in texts.collect()}) or rarest(texts, *rest))
    long = "cable hdmi " + " ".join(map(str, range(500)))
    left, right = (spark.createDataFrame([(text,) for text in side], "text string") for side in (["cable hdmi", long], ["cable hdmi 2m"]))
    assert [tuple(r)[:2] for r in most_similar(left, right).collect()] == [("cable hdmi", "cable hdmi 2m")]
    assert compared == [{"cable hdmi"}, {"cable hdmi 2m"}]


def _sale(i, day, load, product="A", price="2.50", region="N", quantity=1):
    at = _dt.datetime(2024, 3, load, tzinfo=_dt.timezone.utc)
    return (i, day, product, "c", quantity, None if price is None else Decimal(price), region, f"load{load}.csv", at)


def test_period_estimates_stay_within_their_bounds(spark, tmp_path):
    day = _dt.date(2023, 1, 15)
    rows = [
        _sale(i, day + _dt.timedelta(days=i % 300), 1 + i % 3, f"p{i * 7 % 900}", f"{i * 37 % 5000}.25", ["N", None][i % 2]) for i in range(6000)
    ] + [_sale(1, day, 1, None, None, "X"), _sale(2, None, 1)]
    table, path = spark.createDataFrame(rows, BRONZE_SCHEMA), str(tmp_path / "summaries")
    for loads in (["load1.csv"], ["load1.csv", "load2.csv", "load3.csv"]):  # the first load comes again and counts once
        add_summaries(spark, table.where(F.col("source_file").isin(loads)), path)
    for first, last in (("2023-02", "2023-05"), ("2023-01", "2023-01")):
        kept = [r for r in rows if r[1] and first <= r[1].isoformat()[:7] <= last]
        found = {r.region: r for r in estimate_period(spark.read.parquet(path), first, last).collect()}
        assert {region: r.sales for region, r in found.items()} == Counter(r[6] for r in kept)
        for region, r in found.items():
            products = {x[2] for x in kept if x[6] == region} - {None}
            prices = sorted(float(x[5]) for x in kept if x[6] == region and x[5] is not None)
            assert abs(r.est_products - len(products)) <= 0.1 * len(products)
            for share, value in ((0.5, r.p50), (0.9, r.p90)):
                places = [i for i, price in enumerate(prices, 1) if price == value]
                assert (value is None and not prices) or min(abs(i - math.ceil(share * len(prices))) for i in places) <= 0.02 * len(prices)
