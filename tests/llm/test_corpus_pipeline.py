"""The corpus pipeline: every stage takes effect and hands the documents' columns on."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import documents, prose, stored


def test_pipeline(spark, tmp_path):
    item = prose(9000, 30)
    texts = [prose(i, 40 + i % 50) for i in range(120)]
    texts += [texts[0], texts[1] + " more", None, "123", f"{prose(5, 9)} {item} {prose(6, 9)}"]
    source = ["a", "b", "c", None, "e"] * 25
    docs = documents(spark, texts, source=source).withColumnRenamed("n_chars", "size")
    base = stored(docs, tmp_path)
    stored(spark.createDataFrame([(1, item)], "item_id bigint, text string"), tmp_path, "benchmark")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base)
        assert docs.columns == ["doc_id", "text", "lang", "source", "size"]
        kept.append([r.doc_id for r in docs.collect()])
    assert [sorted(set(range(125)) - set(k)) for k in kept[:3]] == [[122, 123], [120, 121, 122, 123], [120, 121, 122, 123, 124]]
    assert set(kept[3]) <= set(range(120)) and len(kept[3]) > 120
    rows = corpus_pipeline.run(spark, base).collect()
    assert sorted(r.doc_id for r in rows) == sorted(kept[3])
    assert all(r["size"] == len(r.text) + 1 for r in rows)
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)


def test_empty_table(spark, tmp_path):
    base = stored(documents(spark, []), tmp_path)
    stored(spark.createDataFrame([], "item_id bigint, text string"), tmp_path, "benchmark")
    assert corpus_pipeline.run(spark, base).count() == 0
