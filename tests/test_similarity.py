"""Recommendation scores, worked out block by block, against plain sums over pairs of products."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from shoplake.operators import similarity
from shoplake.operators.similarity import best_of_range, by_user, similar_to_wanted


def plain_best(wanted: set[tuple[int, int]], most: int) -> set[tuple[int, int, int]]:
    users, skus = defaultdict(set), defaultdict(set)
    for user, sku in wanted:
        users[sku].add(user)
        skus[user].add(sku)
    found = set()
    for user, own in skus.items():
        scores = {}
        for other in users.keys() - own:
            pairs = [(len(users[s] & users[other]), len(users[s] | users[other])) for s in own if users[s] & users[other]]
            if pairs:
                scores[other] = sum((2_000_000 * both + either) // (2 * either) for both, either in pairs)
        found |= {(user, sku, scores[sku]) for sku in sorted(scores, key=lambda sku: (-scores[sku], sku))[:most]}
    return found


def some_interests(seed: int) -> set[tuple[int, int]]:
    """Made-up interests: one user wants nearly all products, two share theirs with nobody else."""
    rng = random.Random(seed)
    wanted = {(rng.randrange(60), int(90 * rng.random() ** 2)) for _ in range(500)} | {(-7, sku) for sku in range(5, 90)}
    return wanted | {(70, 1000), (71, 1001), (71, 1002)}


def test_blocks_give_the_best_products_of_every_user(spark, monkeypatch):
    monkeypatch.setattr(similarity, "RANGE", 20)
    monkeypatch.setattr(similarity, "GROUP", 200)
    wanted = some_interests(1)
    rows = spark.createDataFrame(sorted(wanted), "user_id bigint, sku_id bigint")
    candidates = defaultdict(list)
    for user, sku, score in similar_to_wanted(rows, by_user(rows), 4).collect():
        candidates[user].append((-score, sku))
    found = {(user, sku, -score) for user, rows in candidates.items() for score, sku in sorted(rows)[:4]}
    assert found == plain_best(wanted, 4)


@pytest.mark.parametrize("cells, scores, addends", [(1 << 24, 1 << 20, 2000), (700, 30, 3), (1, 1, 1)])
def test_strips_of_any_size_give_the_same_products(monkeypatch, cells, scores, addends):
    for name, value in (("CELLS", cells), ("SCORES", scores), ("ADDENDS", addends)):
        monkeypatch.setattr(similarity, name, value)
    wanted = some_interests(2)
    users = defaultdict(list)
    for user, sku in sorted(wanted):
        users[user].append(sku)
    sizes = defaultdict(int)
    for _, sku in wanted:
        sizes[sku] += 1
    baskets = pa.table({"user_id": list(users), "skus": list(users.values()), "own": list(users.values()), "wanted": list(users.values()),
                        "users": [[sizes[sku] for sku in skus] for skus in users.values()]})
    found = best_of_range(baskets, baskets, 5)
    assert set(zip(*(found[c].to_pylist() for c in ("user_id", "sku_id", "millionths")), strict=True)) == plain_best(wanted, 5)


def test_a_similarity_that_rounds_to_zero_still_relates_products():
    sharing = pa.table({"skus": [[1, 2]], "users": [[3_000_000, 3_000_000]], "own": [[1, 2]]})
    scored = pa.table({"user_id": [5, 6], "wanted": [[1], [3]]})
    assert best_of_range(sharing, scored, 3).to_pylist() == [{"user_id": 5, "sku_id": 2, "millionths": 0}]


def test_busy_users_give_no_row_for_each_pair_of_products(spark):
    # One user wants 3000 products, 2000 others want one each: 6 million pairs of an interest and a similar product.
    wanted = spark.range(3000).selectExpr("-1L as user_id", "id as sku_id").union(spark.range(2000).selectExpr("id as user_id", "id as sku_id"))
    found = similar_to_wanted(wanted, by_user(wanted), 10)
    assert 10 * 2000 <= found.count() <= 10 * 2000 * 7
