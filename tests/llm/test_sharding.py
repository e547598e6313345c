"""Sharding: the largest shard is as small as a brute-force search finds, and slots have no gaps."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from shoplake.llm import sharding
from tests.llm.rows import documents, prose, stored


def best_capacity(sizes: list[int], shards: int) -> int:
    """Smallest possible largest sum over all ways to cut ``sizes`` into at most ``shards`` runs."""

    @cache
    def best(at: int, left: int) -> int:
        if left == 1:
            return sum(sizes[at:])
        return min((max(sum(sizes[at:end]), best(end, left - 1)) for end in range(at + 1, len(sizes) + 1)), default=0)

    return best(0, shards)


@pytest.mark.parametrize("seed", range(4))
def test_capacity_is_the_smallest(spark, seed):
    rng = random.Random(seed)
    keys = sorted(rng.randrange(-(1 << 63), 1 << 63) for _ in range(40))
    rows = [(k, rng.choice([1, 5, 50, 400 if seed % 2 else 60])) for k in keys for _ in range(rng.choice([1, 1, 3]))]
    groups = Counter()
    for key, size in rows:
        groups[key] += size
    shards = rng.choice([3, 5])
    cuts = sharding.shard_cuts(spark.createDataFrame(rows, "key bigint, size bigint"), shards, first_bits=2)
    sums = Counter()
    for key, size in groups.items():
        sums[sum(key >= c for c in cuts)] += size
    assert len(cuts) < shards
    assert max(sums.values()) == best_capacity([groups[k] for k in keys], shards)


def test_report(spark, tmp_path):
    texts = [prose(i, i % 30) for i in range(200)] + ["same text"] * 30 + [None, "", "é"]
    rows = sharding.shard_report(spark, stored(documents(spark, texts), tmp_path)).collect()
    assert len(rows) == len(texts)
    shards, slots = defaultdict(set), defaultdict(list)
    for r in rows:
        shards[texts[r.doc_id] or ""].add(r.shard)
        slots[r.shard].append(r.slot)
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 1
    assert all(len(s) == 1 for s in shards.values())
    assert set(slots) <= set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_table(spark, tmp_path):
    assert sharding.shard_report(spark, stored(documents(spark, []), tmp_path)).count() == 0
