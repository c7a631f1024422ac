"""Operators on hand-built rows: cleaning, enrichment, Gold, rankings, commit logs, sketches.

All sales, dimension and commit-log rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as _dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from lakeloom.operators import ranking, snapshots
from lakeloom.operators.joins import unmatched_keys
from lakeloom.operators.transforms import set_where
from lakeloom.operators.words import approx_top_words, look_up_word
from lakeloom.jobs.text import word_index
from lakeloom.operators import sales as S
from lakeloom.plans import medallion as M
from lakeloom.sources.tables import BRONZE_SCHEMA, PRODUCT_DIM_SCHEMA, SNAPSHOT_LOG_SCHEMA

D1 = _dt.date(2024, 1, 5)
TS = _dt.datetime(2024, 1, 8, tzinfo=_dt.timezone.utc)


def _sale(i, product, qty, price, region="Centro", category="Audio", day=D1):
    return (i, day, product, category, qty, None if price is None else Decimal(price), region, "f.csv", TS)


def test_silver_and_gold_rules(spark):
    bronze = spark.createDataFrame(
        [
            _sale(1, "A", 2, "10.00"), _sale(1, "A", 2, "10.00"),  # repeats stay
            _sale(2, "B", 1, "5.55", category=None),  # null category kept
            _sale(3, "Z", 1, "1.00"),  # unmatched product
            _sale(4, "A", 0, "3.00"), _sale(5, "A", -1, "3.00"), _sale(6, "A", 1, "0.00"),
            _sale(None, "A", 1, "3.00"), _sale(7, None, 1, "3.00"), _sale(8, "A", 1, None), _sale(9, "A", 1, "3.00", region=None),
            _sale(10, "a ", 1, "2.00"),  # dirty variant is its own, unmatched product
        ],
        BRONZE_SCHEMA,
    )
    dim = spark.createDataFrame(
        [("A", "X", "s1", 0.41), ("B", "Y", "s2", 0.5), ("B", "Y", "s3", None)], PRODUCT_DIM_SCHEMA
    )
    report = M.cleaning_report(bronze).first()
    assert (report["raw_rows"], report["valid_rows"], report["dropped_rows"]) == (12, 5, 7)
    silver = M.silver_frame(bronze, dim)
    rows = Counter((r["product"], r["supplier"], r["total"], r["profit"]) for r in silver.collect())
    assert rows == Counter({("A", "s1", 20.0, 8.2): 2, ("B", "s2", 5.55, 2.78): 1, ("B", "s3", 5.55, None): 1,
                            ("Z", None, 1.0, None): 1, ("a ", None, 2.0, None): 1})
    gold = {(r["category"]): r for r in M.gold_frame(silver).collect()}
    assert gold["Audio"]["revenue"] == 43.0 and gold["Audio"]["transactions"] == 4 and gold["Audio"]["profit"] == 16.4
    assert gold[None]["revenue"] == 11.1 and gold[None]["avg_ticket"] == 5.55 and gold[None]["profit"] == 2.78
    unmatched = {r["product"]: r["row_count"] for r in unmatched_keys(M.valid_sales(bronze), dim).collect()}
    assert unmatched == {"Z": 1, "a ": 1}


def test_rankings_cut_or_keep_ties(spark):
    bronze = spark.createDataFrame(
        [_sale(1, "A", 1, "10.00"), _sale(2, "B", 1, "10.00"), _sale(3, "C", 1, "10.00"), _sale(4, "D", 1, "10.00"),
         _sale(5, "E", 1, "1.00", region="Sur"), _sale(6, "F", 1, None, region="Sur")],
        BRONZE_SCHEMA,
    )
    per_sale = ranking.top_sales_per_region(bronze, 3).collect()
    assert sorted((r["region"], r["rank"], r["id"]) for r in per_sale) == [
        ("Centro", 1, 1), ("Centro", 2, 2), ("Centro", 3, 3), ("Sur", 1, 5)]
    per_product = ranking.top_products_per_region(bronze, 3).collect()
    assert Counter(r["region"] for r in per_product) == Counter({"Centro": 4, "Sur": 2})
    assert {r["product"]: r["rank"] for r in per_product if r["region"] == "Sur"} == {"E": 1, "F": 2}


def test_threshold_is_strict_and_exact(spark):
    bronze = spark.createDataFrame(
        [_sale(1, "A", 1, "11.00", category="x")] + [_sale(i, "B", 1, "1.00", category=f"c{i}") for i in range(2, 13)],
        BRONZE_SCHEMA,
    )
    # Total revenue 22.00: a twelfth is 1.8333..., so only 'x' is strictly above it.
    assert [r["category"] for r in S.categories_over(bronze).collect()] == ["x"]
    assert S.categories_over(bronze, Decimal("11.00")).count() == 0


def test_ancestry_follows_parents_through_rollbacks_and_expiry(spark):
    t = lambda h: _dt.datetime(2024, 1, 1, h)
    log = spark.createDataFrame(
        [(11, "db.t", 99, t(1), "append", {"total-records": "5"}),  # parent 99 expired from the log
         (12, "db.t", 11, t(2), "append", {"total-records": "7"}),
         (13, "db.t", 12, t(3), "delete", {"total-records": "6"}),
         (14, "db.t", 12, t(5), "append", {"total-records": "9"})],
        SNAPSHOT_LOG_SCHEMA,
    )
    refs = spark.createDataFrame(
        [("db.t", 11, t(1)), ("db.t", 12, t(2)), ("db.t", 13, t(3)), ("db.t", 12, t(4)), ("db.t", 14, t(5)), ("db.t", 14, t(5))],
        "table_name string, snapshot_id long, made_current_at timestamp",
    )
    anc = {(r["snapshot_id"], r["made_current_at"].hour): r["is_current_ancestor"] for r in snapshots.history_ancestry(log, refs).collect()}
    assert anc == {(11, 1): True, (12, 2): True, (13, 3): False, (12, 4): True, (14, 5): True}
    state = snapshots.current_state(log, refs).first()
    assert (state["current_snapshot_id"], state["chain_length"], state["total_records"]) == (14, 3, 9)
    rb = snapshots.rollback_events(log, refs).collect()
    assert [(r["snapshot_id"], r["replaced_snapshot_id"]) for r in rb] == [(12, 13)]


def test_frequent_words_bound_the_error(spark):
    words = ["a"] * 500 + ["b"] * 300 + ["c"] * 150 + [f"w{i}" for i in range(2000)]
    df = spark.createDataFrame([(w,) for w in words], "line string").repartition(4)
    found = {r["word"]: r["est_occurrences"] for r in approx_top_words(df, 0.05, 0.02, 0.01).collect()}
    exact = Counter(words)
    assert set(found) == {"a", "b", "c"}
    assert all(abs(c - exact[w]) <= 0.01 * len(words) for w, c in found.items())


def test_conditional_updates(spark):
    df = spark.createDataFrame([(1, "N", 10), (2, None, 20)], "id long, region string, price int")
    out = set_where(df, F.col("region") == "N", {"price": F.lit(0)}).orderBy("id").collect()
    assert [r["price"] for r in out] == [0, 20]


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeloom.sources.tables import BRONZE_SCHEMA as _BRONZE

SALE_ROWS = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 50)),
        st.sampled_from([_dt.date(2023, 12, 31), _dt.date(2024, 1, 1), _dt.date(2024, 2, 29), None]),
        st.sampled_from(["A", "B", "a ", None]),
        st.sampled_from(["c1", None]),
        st.one_of(st.none(), st.integers(-1, 5)),
        st.one_of(st.none(), st.decimals(min_value=-1, max_value=999, places=2, allow_nan=False)),
        st.sampled_from(["N", "S", None]),
    ),
    max_size=25,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=SALE_ROWS)
def test_gold_always_reconciles_with_silver(spark, rows):
    # Made-up sales rows, generated for the test.
    bronze = spark.createDataFrame([(*r, "f.csv", TS) for r in rows], _BRONZE)
    dim = spark.createDataFrame([("A", "X", "s1", 0.33), ("B", "Y", "s2", 14.0), ("B", "Y", "s3", None)], PRODUCT_DIM_SCHEMA)
    silver = M.silver_frame(bronze, dim)
    result = M.reconcile_layers(silver, M.gold_frame(silver)).collect()
    assert all(r["matches"] for r in result)


def test_word_lookup_filters_in_the_scan(spark, tmp_path):
    lines = [("a.txt", 1, "The end"), ("a.txt", 2, "of the, the day"), ("b.txt", 7, "the"), ("b.txt", 8, "then")]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(f"{tmp_path}/corpus_lines.parquet")
    found = look_up_word(word_index(spark, str(tmp_path)), "the")
    assert sorted((r.file_name, r.occurrences, r.line_nos) for r in found.collect()) == [("a.txt", 3, [1, 2]), ("b.txt", 1, [7])]
    assert "EqualTo(word,the)" in found._jdf.queryExecution().executedPlan().toString().partition("PushedFilters")[2]
