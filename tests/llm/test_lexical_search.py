"""Ranked search against scores of all documents, computed plainly. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from shoplake.llm import lexical_search
from shoplake.llm.lexical_search import build_index, search
from tests.llm.rows import documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id int, text string, doc_id string, score double"


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def ranked(texts: list[str | None], items: dict[int, str | None], most: int = 10) -> set[tuple]:
    found = {i: terms(t) for i, t in enumerate(texts) if terms(t)}
    total, result = sum(sum(c.values()) for c in found.values()), set()
    frequency = Counter(t for c in found.values() for t in c)
    for item, text in items.items():
        scores = []
        for doc, counts in found.items():
            norm = 100 - 75 + (75 * sum(counts.values()) * len(found)) // total
            score = sum(
                times * math.floor(1000 * math.log((2 * len(found) + 2) / (2 * frequency[t] + 1))) * ((10**9 * counts[t]) // (1000 * counts[t] + 8 * norm))
                for t, times in terms(text).items() if t in counts
            )
            if score > 0:
                scores.append((-score, doc))
        result |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)}
    return result


def test_equals_plain_scores(spark):
    texts = [prose(i % 350, 5 + i % 60) for i in range(400)]
    texts += [None, "", " .,;\n", "ÉTÉ été Été", "naïve-naïve_x 42", "a\x00b", "w" * 2_000_000, prose(3, 150_000), "amber1 " * 50]
    items = {i: prose(i, 12) for i in range(0, 400, 13)} | {1000: None, 1001: "?!", 1002: "nowhere", 1003: "été; X 42 42", 1004: "amber1 amber1 birch2"}
    asked = spark.createDataFrame([(i, t, "x", 0.5) for i, t in items.items()] * 2, ITEMS)
    rows = search(build_index(documents(spark, texts).repartition(3)), asked).collect()
    assert {tuple(r) for r in rows} == ranked(texts, items)
    assert len(rows) == len(set(rows))


@pytest.mark.parametrize("small", [0, 7])
def test_intervals_of_any_size(small, monkeypatch):
    monkeypatch.setattr(lexical_search, "SMALL", small)
    monkeypatch.setattr(lexical_search, "TOGETHER", 3)
    rng = random.Random(small)
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 9))) for _ in range(120)]
    hashes, lengths = lexical_search.word_hashes([t.encode() for t in texts], lexical_search.BREAKS)
    batch = lexical_search._segment(lexical_search.np.arange(120), hashes, lengths)
    known = lexical_search.np.unique(hashes)
    weights = lexical_search.np.arange(len(known)) % 3 * 100 + 7
    postings = lexical_search.Postings(batch.to_pylist()[0], known, weights, (120, len(hashes)))
    asked, times = lexical_search.np.array([0, 2, 5]), lexical_search.np.array([1, 3, 2])
    scores = Counter()
    for term, count in zip(asked, times, strict=True):
        for at in range(postings.begin[term], postings.begin[term + 1]):
            scores[int(postings.ids[postings.docs[at]])] += int(postings.impact[at] * count)
    best = sorted(((-s, d) for d, s in scores.items()))[:5]
    docs, found = postings.search(asked, times, 5)
    assert [(-int(s), int(d)) for d, s in zip(docs, found, strict=True)] == best


def test_empty_tables(spark):
    nothing, item = documents(spark, []), spark.createDataFrame([(1, "amber1", None, None)], ITEMS)
    assert search(build_index(nothing), item).collect() == []
    assert search(build_index(documents(spark, ["amber1"])), item.limit(0)).collect() == []
