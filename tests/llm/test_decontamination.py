import random
import re

from pyspark.sql import functions as F

from lakeloom.llm import decontamination
from lakeloom.llm.decontamination import find_leaks, words_hit


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window=10):
    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        own = words(passage)
        size = min(window, len(own))
        for pattern in {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else ():
            for i in range(len(doc) - size + 1):
                if tuple(doc[i : i + size]) == pattern:
                    hit |= set(range(i, i + size))
                    found |= {str(item)} - {"None"}
    return len(doc), len(hit), sorted(found)


def test_hits_equal_those_of_a_plain_search(spark, monkeypatch):
    rng = random.Random(3)
    draw = lambda n: " ".join(rng.choices(["a", "b", "Ä", "9", "ab"], k=n))
    items = [(i, draw(rng.choice([1, 2, 3, 9, 10, 11, 25]) if i > 3 else 14)) for i in range(12)] + [(5, "a b a"), (None, "b b b b"), (50, None), (51, "?!")]
    texts = [draw(rng.randrange(0, 60)) for _ in range(60)] + [None, "", "...", items[0][1].upper().replace(" ", "--"), "x " + items[1][1] + "\n" + items[2][1]]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id bigint, text string, n_words string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for most in (decontamination.SLICE_WORDS, 20):  # in one pass and in several
        monkeypatch.setattr(decontamination, "SLICE_WORDS", most)
        rows = find_leaks(docs, benchmark).withColumn("hit", words_hit()).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert (r.leaks.n_words, r.hit, sorted(set(r.leaks["items"]))) == expected(texts[r.doc_id], items)
            assert r.n_words == "kept"


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert find_leaks(docs, none).select(F.size("leaks.ranges")).first()[0] == 0
    assert find_leaks(docs.limit(0), none).count() == 0
