"""The Jaccard join finds the same groups as comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shoplake.llm import ngram_join
from tests.llm.rows import documents, prose, stored


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts: list[str | None]) -> list[tuple[int, int, int]]:
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(i, len(s), root[i]) for i, s in enumerate(sets)]


def edited(text: str, rng: random.Random, edits: int) -> str:
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def near_copies(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    passage = prose(77, 60)
    texts: list[str | None] = [prose(i, rng.randrange(5, 90)) for i in range(60)]
    for i in range(12):  # copies with more and more edits, and chains in which neighbours link
        text = prose(500 + i, rng.choice([20, 60, 200]))
        for _ in range(rng.randrange(2, 14)):
            texts.append(edited(text, rng, rng.randrange(5)))
            if i % 2:
                text = edited(text, rng, 1)
    texts += [f"{prose(700 + i, 20)} {passage}" for i in range(25)]
    texts += [None, "", " \n", "a b", "A b", "a b c d e", "a b c d", texts[3], texts[3], (texts[5] or "").upper()]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("seed", "region_points"), [(1, 4096), (2, 4096), (3, 6), (4, 20)])
def test_groups_equal_all_pairs(spark, tmp_path, monkeypatch, seed, region_points):
    monkeypatch.setattr(ngram_join, "REGION_POINTS", region_points)
    texts = near_copies(seed)
    base = stored(documents(spark, texts).repartition(3), tmp_path)
    assert sorted(map(tuple, ngram_join.near_duplicate_report(spark, base).collect())) == brute_force(texts)


def test_empty_table_and_missing_ids(spark, tmp_path):
    assert ngram_join.near_duplicate_report(spark, stored(documents(spark, []), tmp_path)).count() == 0
    rows = spark.createDataFrame([(None, prose(1, 30)), (4, prose(1, 30)), (4, prose(2, 30))], "doc_id bigint, text string")
    found = sorted((r.doc_id or 0, r.component_id) for r in ngram_join.linked_documents(rows).collect())
    assert found == [(0, 4), (4, 4), (4, 4)]


def test_phrases_shared_by_chance_join_no_region(spark):
    # Each text has a phrase of its own neighbour on either side and nothing else in common with any other.
    texts = [" ".join([*(f"p{i}x{j}" for j in range(8)), *(f"w{i}x{j}" for j in range(150)), *(f"p{i + 1}x{j}" for j in range(8))]) for i in range(60)]
    rows = documents(spark, [*texts, texts[0] + " more"])
    found = ngram_join.points(rows)
    regions = ngram_join.regions_of(ngram_join.region_keys(rows, 8), found, 8)
    assert regions.count() == 2 and regions.select("root").distinct().count() == 1


def test_near_copies_have_about_one_edge_each(spark, monkeypatch):
    original = prose(1, 300)
    rows = documents(spark, [f"{original} end{i} of{i} copy{i}" for i in range(120)])
    edges, connect = [], ngram_join.connected_components

    def count(found):
        edges.append(found.count())
        return connect(found)

    monkeypatch.setattr(ngram_join, "connected_components", count)
    regions = ngram_join.regions_of(ngram_join.region_keys(rows, 8), ngram_join.points(rows), 8)
    assert regions.count() == 120 and regions.select("root").distinct().count() == 1
    assert edges[0] < 2 * 120


def test_rows_whose_profiles_allow_a_link_stay_connected():
    rng = np.random.default_rng(3)
    sets = []
    for _ in range(6):
        row = rng.integers(1, 1 << 62, 60).astype(np.uint64)
        for _ in range(40):  # a chain that drifts away from its start
            row = np.concatenate([row[4:], rng.integers(1, 1 << 62, 4).astype(np.uint64)])
            sets.append(np.unique(row))
    sizes = np.array([len(s) for s in sets])
    order = rng.permutation(len(sets))
    profile = ngram_join.profiles(np.concatenate(sets), sizes)[order]
    root = np.arange(len(sets))
    for a, b in zip(*ngram_join.likely_links(np.zeros(len(sets)), sizes[order], profile), strict=True):
        root[root == root[b]] = root[a]
    for i, a in enumerate(order):
        for j, b in enumerate(order):
            shared = len(np.intersect1d(sets[a], sets[b]))
            assert 100 * shared < 75 * (sizes[a] + sizes[b] - shared) or root[i] == root[j]
