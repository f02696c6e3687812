"""The corpus stages, one after the other, on the smallest tables."""

import os

import pytest

import corpus_pipeline as pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_what_they_should(spark, data_root, scratch, folder):
    tables = os.path.join(data_root, folder)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = docs.columns
    kept = {}
    for name, stage in pipeline.STAGES:
        stage(spark, docs, tables).write.parquet(f"{scratch}/{name}")
        kept[name] = docs = spark.read.parquet(f"{scratch}/{name}")
        if name != pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    n = {name: df.count() for name, df in kept.items()}
    assert 0 < n["near_duplicates"] < n["toxicity"]
    assert n["secrets"] == n["near_duplicates"] <= n["mixing"] == n["encoding"]
    assert kept["mixing"].select("doc_id").distinct().count() == kept["secrets"].select("doc_id").distinct().count()


def test_texts_that_share_an_id_are_judged_apart(spark):
    texts = {n: " ".join(f"{n}{i}" for i in range(60)) for n in ("red", "blue", "green")}
    rows = [(1, "red"), (2, "red"), (2, "blue"), (2, "green"), (2, "green"), (3, "blue"), (None, "red")]
    docs = spark.createDataFrame([(i, texts[n], "en", n, 1) for i, n in rows], "doc_id long, text string, lang string, source string, n_chars long")
    got = [(r["doc_id"], r["source"]) for r in pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=str) == [(1, "red"), (2, "blue"), (2, "green"), (None, "red")]


def test_stages_take_an_empty_table(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, tables).collect() == []
