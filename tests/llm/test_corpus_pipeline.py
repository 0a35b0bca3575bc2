import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_each_stage_does_its_work(spark, sf):
    docs = first = spark.read.parquet(f"{sf}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf)
        if name != "tokens":
            assert docs.columns == first.columns
        docs = docs.cache()
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name == "personal_data":
            assert docs.where("text rlike '[a-z]@mail[0-9]'").count() == 0
    total = first.count()
    assert total * 0.98 < len(kept["language"]) and kept["tokens"] == kept["personal_data"] == kept["benchmark"]
    assert kept["benchmark"] < kept["near_copies"] < kept["language"]
    texts = {r.doc_id: r.text for r in first.collect()}
    by_text = {}
    for k in kept["language"]:
        by_text.setdefault(texts[k], []).append(k)
    assert all(len(set(same) & kept["near_copies"]) <= 1 for same in by_text.values())


def test_odd_rows(spark, sf):
    """Made-up rows: nulls in every column, an empty and a repeated text, repeated ids, more columns."""
    text = "the and of this with from that are was for not you have " * 3
    rows = [(1, text, "en", None, 3, "a"), (1, text, "en", None, 3, "a"), (2, text, "en", "s", None, "b"), (None, text, None, "s", 1, None), (3, None, "en", "s", 0, "c"), (4, "", "en", "s", 0, "c"), (5, "el la de que los por con una para", "es", "s", 0, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, Score string")
    for data in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            data = stage(spark, data, sf)
        found = sorted((r.doc_id for r in data.collect()), key=str)
    assert found == []
    data = docs
    for _, stage in corpus_pipeline.STAGES:
        data = stage(spark, data, sf)
    assert sorted((r.doc_id for r in data.collect()), key=str) == [1, 5, None]
