import random

import pytest
from pyspark.sql import functions as F

from lakeloom.llm import url_filter
from lakeloom.llm.url_filter import build_cascade, judge_urls


@pytest.mark.parametrize("most", [4_000_000, 40])
def test_verdicts_equal_those_of_the_rule_list(spark, monkeypatch, most):
    monkeypatch.setattr(url_filter, "FILTER_KEYS", most)
    rng = random.Random(6)
    name = lambda: rng.choice("abcdefgh") + rng.choice("xyz")
    rules = {(".".join(name() for _ in range(rng.randint(1, 3))), rng.choice(["/", "/a", "/b/c"])): rng.choice(["allow", "block"]) for _ in range(120)}
    urls = [f"http://{'.'.join(name() for _ in range(rng.randint(1, 5)))}{rng.choice(['', '/', '/a?x', '/b/c#d', '/b/d', '?/a'])}" for _ in range(1500)]
    urls += [None, "", "no scheme", "://", "HTTP://AX.É/A", "a://b://c/d", "x://a\nb/c"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id bigint, url string, verdict string")
    listed = spark.createDataFrame([(*k, v) for k, v in rules.items()] + [(None, "/", "block"), ("ax", None, "block")], "host string, path string, verdict string")
    for r in judge_urls(pages, listed).collect():
        rest = (urls[r.page_id] or "").partition("://")[2]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = "".join(c.lower() if c < "\x80" else c for c in rest[:cut]), rest[cut:].partition("?")[0].partition("#")[0]
        fits = [(len(h + p), h + p, v) for (h, p), v in rules.items() if f".{host}".endswith(f".{h}") and path.startswith(p)]
        longest = [f[1:] for f in fits if f[0] == max(fits)[0]] or [(None, "allow")]
        assert (r.host, r.path) == (host, path) and (r.rule, r.verdict) in longest


def test_without_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x")], "page_id bigint, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert judge_urls(pages, none, otherwise="block").first().verdict == "block"
    rule = spark.createDataFrame([("com", "/", "block")], none.schema)
    assert judge_urls(pages.limit(0), rule).count() == 0


def test_later_filters_do_not_grow_with_the_corpus(spark):
    sizes = []
    for count in (20_000, 400_000):
        keys = spark.range(count).select(F.xxhash64("id").alias("one"), F.xxhash64("id", F.lit(1)).alias("two"))
        cascade = build_cascade(keys.where("one % 97 = 0").limit(100), keys)
        sizes.append([64 * len(words) for words, _ in cascade.levels[1:]])
    assert all(sum(later) < 100 * 2 * 4 * 8 for later in sizes)
