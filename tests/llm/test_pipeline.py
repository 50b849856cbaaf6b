"""Stages of the corpus pipeline. All texts are made up for the tests."""

import random

import corpus_pipeline


def test_different_texts_stay_whatever_their_ids(spark):
    rng = random.Random(8)
    a, b, c, d, e, f = (" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(60)) for _ in range(6))
    rows = [(None, a), (None, b), (None, b), (None, c), (7, c + " more"), (9, c),
            (3, d), (3, e), (3, e), (4, d + " more"), (5, f), (None, f + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == sorted(
        [(0, a), (0, b), (7, c + " more"), (3, d), (3, e), (5, f)])


def test_unknown_languages_go_and_long_texts_stay(spark):
    rng = random.Random(5)
    letters = {"xa": "abcde", "xb": "mnopq", "xc": "rstuv"}
    text = lambda lang, n: " ".join("".join(rng.choices(letters[lang], k=4)) for _ in range(n))
    rows = [(i, text(lang, 60), lang) for i, lang in enumerate([*letters] * 40)]
    odd = [(200, text("xa", 40_000), None), (201, "щуки жили в пруду и ели карасей", None), (202, None, "xa"),
           (203, "12 34", "xb"), (204, "kwyjibo hizzy wizzy fizzy kwizzy", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, _text string, _letters string").selectExpr(
        "*", "_text as text", "_letters as lang")
    left = corpus_pipeline.tell_language(spark, docs, "")
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {*range(120), 200}


def test_quality_and_benchmark_stages_keep_clean_rows(spark, tmp_path):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(500)]
    prose = lambda n: ". ".join(" ".join(rng.choices(words, k=9)) for _ in range(n // 9))
    item = " ".join(rng.choices(words, k=14))
    texts = [prose(rng.randrange(90, 300)) for _ in range(60)] + ["buy now " * 80, "a b", None]
    docs = spark.createDataFrame([(i, t, "xa", "web") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    good = corpus_pipeline.keep_quality(spark, docs, "")
    kept = {r.doc_id for r in good.collect()}
    assert good.columns == docs.columns and not kept & {60, 61, 62} and len(kept) >= 54
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(
        f"file://{tmp_path}/benchmark.parquet")
    leaked = docs.limit(3).selectExpr("doc_id + 100 as doc_id", f"concat(text, ' {item} ', text) as text", "lang", "source")
    left = corpus_pipeline.drop_benchmarks(spark, docs.unionByName(leaked), f"file://{tmp_path}")
    assert {r.doc_id for r in left.collect()} == {*range(63)}
