"""The whole pipeline over a few made-up documents."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(11)

    def text(n):
        return " ".join("".join(rng.choices(["ka", "ro", "mi", "the", "ing"], k=4)) for _ in range(n))

    clean = {i: text(300) for i in range(40)}
    item, copy = text(30), clean[0].replace(" ", "  ")
    near = clean[1] + " more"
    rows = [*clean.items(), (50, "1234 ---"), (51, None), (52, copy), (53, near), (54, f"{text(80)} {item} {text(9)}"), (None, text(200)), (None, text(200)), (3, text(200)), (2, clean[2])]
    # Other names that the stages use inside must not get in the way.
    docs = spark.createDataFrame([(i, t, "aa", "s", len(t or ""), "x", 1.0) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, row_key string, score double")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Of equal texts the longest stays; different texts under one id, or none, all do.
    assert sorted(r.doc_id or 0 for r in got) == [0, 0, *range(1, 4), *range(3, 40), 52]
    assert all(r.ids for r in got)


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
