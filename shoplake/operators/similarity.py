"""Recommendations by shared interest: the products most similar to all that a user wants.

Nearly every two products share a user once a few users want most of them, so the scores are a product of
two matrices, interests by users and similarities by products. Each task works out one block of it: the
similarities of a range of products to all others, and with them the scores for a group of users. Only a
strip of similarities and the best products so far are held; no pair of products becomes a row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Products in a range, as long as there are not more ranges than MOST_RANGES, and interests in a group of users.
RANGE = 500
MOST_RANGES = 24
GROUP = 4_000_000
# Similarities held at once, and scores of one pass.
CELLS = 1 << 24
SCORES = 1 << 20
# So many similarities of a million millionths fit a 32-bit sum.
ADDENDS = 2000


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and where each list begins (and the last one ends)."""
    lengths = pc.list_value_length(column).to_numpy()
    return pc.list_flatten(column).to_numpy(), np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _similarities(both: np.ndarray, users: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Replaces counts of shared users by millionths of all users of either product; returns where that rounds to 0."""
    faint = np.zeros(both.shape, dtype=bool)
    step = max(1, SCORES // both.shape[1])
    for i in range(0, len(both), step):
        shared = both[i : i + step].astype(np.int64)
        either = users[i : i + step, None] + others - shared
        both[i : i + step] = (2_000_000 * shared + either) // (2 * either)
        faint[i : i + step] = (shared > 0) & (both[i : i + step] == 0)
    return faint


def _sums(strip: np.ndarray, rows: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each list of row numbers, the sum of these rows."""
    sums = np.zeros((len(begins) - 1, strip.shape[1]), dtype=np.int64)
    for i, (begin, end) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True)):
        for at in range(begin, end, ADDENDS):
            sums[i] += np.add.reduce(strip.take(rows[at : min(at + ADDENDS, end)], 0), 0, dtype=np.int32)
    return sums


def best_of_range(sharing: pa.Table, scored: pa.Table, most: int) -> pa.Table:
    """The ``most`` best new products of one range for each user of ``scored`` (user_id, ``wanted`` products):
    user_id, sku_id, millionths.

    ``sharing`` has all users who want a product of the range: the products they want (``skus``), how many users
    want each (``users``), and those of the range (``own``).
    """
    skus, sharing_begins = _lists(sharing["skus"])
    own, own_begins = _lists(sharing["own"])
    products, first, rows = np.unique(skus, return_index=True, return_inverse=True)
    users = _lists(sharing["users"])[0][first]
    columns, column = np.unique(own, return_inverse=True)
    others, width = users[np.searchsorted(products, columns)], len(columns)

    wanted, begins = _lists(scored["wanted"])
    # Products that share no user with the range add nothing.
    place = np.searchsorted(products, wanted)
    near = np.append(products, -1)[place] == wanted if len(products) else np.zeros(len(wanted), dtype=bool)
    place, near_begins = place[near], np.concatenate([[0], np.cumsum(near)])[begins]
    person = np.repeat(np.arange(len(scored)), np.diff(begins))
    known = np.isin(wanted, columns)
    person, known = person[known], np.searchsorted(columns, wanted[known])

    # One number for each score and product: a higher score first, then the lower sku_id; 0 for none.
    best = np.zeros((len(scored), most), dtype=np.int64)
    held = max(1, CELLS // max(1, len(products)))
    for left in range(0, width, held):
        right = min(left + held, width)
        strip = np.zeros((len(products), right - left), dtype=np.int32)
        inside = (column >= left) & (column < right)
        counts = np.concatenate([[0], np.cumsum(inside)])[own_begins]
        mine = column[inside] - left
        for i in np.flatnonzero(np.diff(counts)).tolist():
            strip[np.ix_(rows[sharing_begins[i] : sharing_begins[i + 1]], mine[counts[i] : counts[i + 1]])] += 1
        faint = _similarities(strip, users, others[left:right])
        any_faint = faint.any()
        step = max(1, SCORES // (right - left))
        for top in range(0, len(scored), step):
            ends = near_begins[top : top + step + 1]
            sums = _sums(strip, place, ends)
            related = sums > 0
            if any_faint:
                related |= _sums(faint.view(np.int8), place, ends) > 0
            keys = np.where(related, sums * width + (width - np.arange(left, right)), 0)
            a, b = np.searchsorted(person, [top, top + step])
            here = (known[a:b] >= left) & (known[a:b] < right)
            keys[person[a:b][here] - top, known[a:b][here] - left] = 0
            best[top : top + step] = np.partition(np.hstack([best[top : top + step], keys]), -most, axis=1)[:, -most:]
    who, _ = found = np.nonzero(best)
    millionths, back = np.divmod(best[found] - 1, max(1, width))
    ids = scored["user_id"].to_numpy()[who]
    return pa.table({"user_id": ids, "sku_id": columns[width - 1 - back] if width else ids, "millionths": millionths})


def similar_to_wanted(wanted: DataFrame, baskets: DataFrame, most: int) -> DataFrame:
    """Candidates for the ``most`` best new products of each user: user_id, sku_id and the score in millionths.

    ``wanted`` has distinct (user_id, sku_id), ``baskets`` the same by user (see ``by_user``). Each user's best
    products are among the candidates, which are at most ``most`` for each range of products.
    """
    size = wanted.agg(F.count("*").alias("interests"), F.count_distinct("sku_id").alias("products")).first()
    ranges = min(MOST_RANGES, 1 + size["products"] // RANGE)
    groups = 1 + size["interests"] // GROUP

    def range_of(sku):
        return F.pmod(F.xxhash64(sku), F.lit(ranges)).cast("int")

    in_ranges = baskets.withColumn("range", F.explode(F.array_distinct(F.transform("skus", range_of))))
    sharing = in_ranges.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).select(
        (F.col("range") * groups + F.col("group")).alias("task"), "skus", "users",
        F.filter("skus", lambda sku: range_of(sku) == F.col("range")).alias("own"),
    )
    group = F.pmod(F.xxhash64("user_id"), F.lit(groups)).cast("int")
    scored = baskets.withColumn("range", F.explode(F.sequence(F.lit(0), F.lit(ranges - 1)))).select(
        (F.col("range") * groups + group).alias("task"), "user_id", F.col("skus").alias("wanted")
    )

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        return best_of_range(left, right, most)

    tasks = ranges * groups
    return sharing.repartition(tasks, "task").groupBy("task").cogroup(scored.repartition(tasks, "task").groupBy("task")).applyInArrow(
        best, "user_id bigint, sku_id bigint, millionths bigint"
    )


def by_user(wanted: DataFrame) -> DataFrame:
    """One row for each user: the products that they want (``skus``) and how many users want each (``users``)."""
    users = wanted.groupBy("sku_id").agg(F.count("*").alias("users"))
    items = wanted.join(users, "sku_id").groupBy("user_id").agg(F.collect_list(F.struct("sku_id", "users")).alias("items"))
    return items.select("user_id", F.col("items.sku_id").alias("skus"), F.col("items.users").alias("users"))
