"""Mixing: targets as dealt out by hand, sources near their targets, odd rows."""

from __future__ import annotations

from collections import Counter

import pytest

from shoplake.llm import mixing
from tests.llm.rows import documents, prose, stored


def test_targets_are_reshared():
    # 1.5 * 110 = 165 by 3:1:2 would be 82.5, 27.5, 55; "a" stops at 20, the other 145 go 1:2, "b" stops at 40.
    assert mixing.source_targets([("b", 20), ("a", 10), (None, 80)]) == pytest.approx({"a": 20, "b": 40, None: 105})
    assert mixing.source_targets([]) == {}


def test_report(spark, tmp_path):
    texts = [prose(i, i % 60) for i in range(600)] + [None, "", " \t\n", "one\x0btwo three"]
    source = ["big"] * 400 + ["mid"] * 150 + [None] * 50 + ["tiny", "tiny", "mid", "big"]
    base = stored(documents(spark, texts, source=source), tmp_path)
    rows = mixing.mix_report(spark, base).collect()
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").encode().split())
        assert r.taken in {0, r["size"], 2 * r["size"]}
        size[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert target == pytest.approx(mixing.source_targets(list(size.items())))
    assert all(abs(taken[s] - target[s]) <= 30 for s in target)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_report(spark, base).collect()))


def test_smaller_target_takes_a_subset(spark, monkeypatch):
    rows = mixing.mix_rows(documents(spark, [prose(i, 20) for i in range(300)])).cache()
    taken = []
    for want in (700.0, 2500.0):
        monkeypatch.setattr(mixing, "source_targets", lambda sizes, want=want: {"a": want})
        taken.append({r.doc_id for r in mixing.copies(mixing.mix_plan(rows), rows).where("copies > 0").collect()})
    assert taken[0] < taken[1]
    assert [len(t) * 20 for t in taken] == [700, 2500]


def test_mixed_repeats_rows_and_keeps_columns(spark):
    rows = documents(spark, [prose(i, 20) for i in range(100)], source=["a"] * 50 + ["b"] * 50).withColumnRenamed("n_chars", "target")
    found = mixing.mixed(rows)
    assert found.columns == rows.columns
    # 1.5 * 2000 words by 3:1 are 2250 and 750; "a" stops at 2000, so "b" gets 1000.
    assert [r["count"] for r in found.groupBy("source").count().orderBy("source").collect()] == [100, 50]


def test_empty_table(spark, tmp_path):
    assert mixing.mix_report(spark, stored(documents(spark, []), tmp_path)).count() == 0
