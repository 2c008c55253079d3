"""The corpus pipeline on a small table with nulls and repeated rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from meteoform.llm.personal_data import match_patterns


def test_stages_keep_the_columns_and_do_their_work(spark, odd, scratch):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        stage(spark, docs, odd).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        if name == "packing":
            assert {r.doc_id for r in docs.select("doc_id").collect()} == {r.doc_id for r in before.select("doc_id").collect()}
            continue
        assert docs.columns == columns
        assert 0 < docs.count() <= before.count()
        assert docs.where(F.length("text") != F.col("n_chars")).count() == 0
        if name == "personal_data":
            assert not any(match_patterns(r.text or "") for r in docs.collect())


def test_near_copies_share_four_fifths_of_their_five_word_runs(spark):
    words = [f"w{i}" for i in range(104)]
    # 100 runs each.  Six changed words in a row touch ten of them, which leaves 90 of 110; eight leave 88 of 112.
    close = [word if i not in range(30, 36) else f"changed{i}" for i, word in enumerate(words)]
    far = [word if i not in range(60, 68) else f"other{i}" for i, word in enumerate(words)]
    rows = [(1, " ".join(words)), (2, " ".join(close)), (3, " ".join(far))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert {r.doc_id for r in left.collect()} == {1, 3}


def test_rows_without_an_id_stay_and_repeated_rows_go(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcde"]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[2]), (3, texts[0]), (None, texts[3]), (None, texts[4]), (None, texts[4]), (None, texts[1]), (4, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    expected = [(1, texts[0]), (2, texts[1]), (2, texts[2]), (None, texts[3]), (None, texts[4]), (4, None), (None, None)]
    assert sorted(left, key=str) == sorted(expected, key=str)
