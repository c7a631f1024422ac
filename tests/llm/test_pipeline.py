import random

import corpus_pipeline

KIND = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(rng: random.Random, n: int) -> str:
    words = [" ".join("".join(rng.choice("aeiourstnl") for _ in range(rng.randrange(2, 9))) for _ in range(9)) for _ in range(n // 9 + 1)]
    return ". ".join(words) + "."


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(3)
    texts = {i: prose(rng, 120) for i in range(240)}
    junk = {i: "".join(rng.choice("#|{}<>$%0123 ") for _ in range(700)) for i in range(240, 400)}
    leak = prose(rng, 30)
    texts[200] = texts[7] + " once more"
    texts[201] = f"{prose(rng, 60)} {leak} {prose(rng, 60)}"
    texts[202] += " password = made_up_for_this_test"
    rows = [(i, t, "en", ("web", "web", "books", None)[i % 4], len(t)) for i, t in (texts | junk).items()]
    rows += [rows[9], (9, None, None, None, None), (None, "", "en", "web", 0), (None, None, None, None, None)]
    spark.createDataFrame(rows, KIND).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 240), 0) for i in range(400)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", leak), ("q2", None), ("q3", "")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.createDataFrame(rows, KIND), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = [r for r in docs.collect() if r.text]
    good = {r.doc_id for r in kept["quality"]}
    assert len(good & set(texts)) >= 230 and len(good & set(junk)) <= 5
    single = [r.doc_id for r in kept["near_duplicates"] if r.doc_id < 240]
    assert len({7, 200} & set(single)) == 1 and sorted({*single, 7, 200}) == sorted(good - set(junk)) and len(single) == len(set(single))
    assert {r.doc_id for r in kept["near_duplicates"]} - {r.doc_id for r in kept["benchmark_leaks"]} == {201}
    final = {r.doc_id: r for r in kept["secrets"]}
    assert final[202].text.endswith(" <assign>") and final[202].n_chars == len(final[202].text)
    assert final[9].text == texts[9]

    mix = corpus_pipeline.mix_sources(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in mix} <= {r.doc_id for r in docs.collect()}
    size = lambda rows: sum(len((r.text or "").split()) for r in rows)
    assert abs(size(mix) - 1.5 * size(final.values())) < 200


def test_rows_that_share_an_id_count_by_their_text(spark, tmp_path):
    one, two = (prose(random.Random(i), 500) for i in (1, 2))
    docs = [(3, one), (5, one + " more"), (5, two), (5, two), (None, one), (8, None), (8, None), (9, "")]
    rows = spark.createDataFrame([(i, t, "", "", 0) for i, t in docs], KIND)
    kept = corpus_pipeline.drop_near_duplicates(spark, rows, str(tmp_path)).collect()
    texts = sorted((r.text or "")[:20] for r in kept)
    assert texts == sorted(["", "", one[:20], two[:20]])


def test_a_short_benchmark_item_costs_only_texts_made_of_it(spark, tmp_path):
    spark.createDataFrame([("q1", "Yes"), ("q2", " ".join(f"w{i}" for i in range(12)))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["yes, that is a long answer", "Yes", "so w0 w1 w2 w3 w4 w5 w6 w7 w8 w9 " + "and " * 90, None, "", "w0 w1 w2 w3 w4 w5 w6 w7 w8 but not more"]
    docs = spark.createDataFrame([(i, t, "", "", 0) for i, t in enumerate(texts)], KIND)
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()} == {0, 3, 4, 5}


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], KIND).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
