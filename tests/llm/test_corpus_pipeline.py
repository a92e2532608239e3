"""The whole pipeline on small invented documents."""

import random

import corpus_pipeline


def test_rows_with_null_and_repeated_ids_stand_alone(spark, tmp_path):
    rng = random.Random(6)
    say = lambda: " ".join(f"w{rng.randrange(5000)}" for _ in range(60))
    item, copied = say(), say()
    clean = [(i, say()) for i in [None] * 8 + [7] * 4 + [1, 2, (1 << 63) - 1, -5]]
    rows = [*clean, (None, item), (7, item), (None, copied), (None, copied), (7, copied), (7, copied), (3, copied)]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 0, 0), (7, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "position"]
    got = [(r.doc_id, r.text) for r in out.collect()]
    assert {t for _, t in got if len(t.split()) == 60} == {copied, *(t for _, t in clean)}
    assert set(clean) <= set(got) and (3, copied) in got
    # The mix takes one and a half times all words, so half of the 17 documents come twice.
    assert sum(len(t.split()) for _, t in got) == 17 * 60 * 3 // 2 and len(got) == 26
