"""Exact Jaccard join of documents on word shingles, as groups of linked documents.

Documents whose shingles are the same are one point of the Jaccard metric space. A linked pair shares
many shingles, so points are first divided into regions that no link leaves: only points that share one
of their rarest shingles meet, and only those stay together whose profiles, short digests that tell how
many shingles two points differ in at least, allow a link. Without the profiles, phrases shared by chance
would join most points of a large corpus into one region. Within a region, a pivot links every point within the distance at once.
By the triangle inequality a point outside can only link to points near the border of the pivot's ball;
these are kept with the outsiders, and what is left is joined again in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.substring_dedup import _runs, _steps, _table, from_planes, to_planes
from shoplake.llm.words import bound_batches, bucket_of, packs, scramble, sequence_hashes, word_hashes
from shoplake.operators.components import connected_components
from shoplake.session import materialise
from shoplake.sources.tables import read_table

SHINGLE = 5
PERCENT = 75  # shared shingles that link two documents, in percent of their union
REGION_POINTS = 4096  # points that one task joins
PROFILE_WORDS = 8  # 64-bit words of a point's profile
PACK_BYTES = 3 << 20  # text whose shingles one task sorts together


def _overlap(sizes: np.ndarray) -> np.ndarray:
    """Shingles that a linked partner shares at least."""
    return -(-sizes * PERCENT // 100)


def _spare(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(sizes // 4, 1)


def prefix_sizes(sizes: np.ndarray) -> np.ndarray:
    """How many of a point's shingles, lowest hashes first, must be compared."""
    return sizes - _overlap(sizes) + _spare(sizes)


def shared_in_prefix(sizes: np.ndarray) -> np.ndarray:
    """How many of those a linked partner has among its own; partners may be smaller by the threshold."""
    return _spare(_overlap(sizes))


def shingle_sets(pack: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, all in a row, with their numbers and a digest of each set.

    A text with fewer than SHINGLE words has its whole sequence as one; a text without words has none.
    """
    words, lengths = word_hashes(pack)
    begins = np.cumsum(lengths) - lengths
    doc = np.repeat(np.arange(len(pack)), lengths)
    keys = sequence_hashes(words, SHINGLE)
    whole = doc[: len(keys)] == doc[SHINGLE - 1 :]
    keys, owner = [keys[whole]], [doc[: len(whole)][whole]]
    for length in range(1, SHINGLE):
        short = np.flatnonzero(lengths == length)
        if len(short):
            keys.append(scramble(sequence_hashes(words, length)[begins[short]] + np.uint64(length)))
            owner.append(short)
    keys, owner = np.concatenate(keys), np.concatenate(owner)
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])])[: len(keys)]
    keys, owner = keys[new], owner[new]
    sizes = np.bincount(owner, minlength=len(pack))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(scramble(keys + np.uint64(1)), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return keys, sizes, scramble(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))


def profiles(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each set, which of its PROFILE_WORDS * 64 equal shares of all shingles hold an odd number of its own.

    A shingle that only one of two sets has changes one bit, so profiles differ in at most as many bits as
    the sets differ in shingles.
    """
    result = np.zeros((len(sizes), PROFILE_WORDS), dtype=np.uint64)
    there = np.flatnonzero(sizes)
    if len(there):
        mixed = scramble(keys)
        word, bit = (mixed >> np.uint64(6)) % np.uint64(PROFILE_WORDS), np.uint64(1) << (mixed & np.uint64(63))
        begins = (np.cumsum(sizes) - sizes)[there]
        for i in range(PROFILE_WORDS):
            result[there, i] = np.bitwise_xor.reduceat(bit * (word == i), begins)
    return result


def points(documents: DataFrame) -> DataFrame:
    """For each row (doc_id, text): doc_id, n_shingles, and the digest (null without any) and profile of its shingles."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, pack in packs(batch.column(1), lower=True):
                keys, sizes, digest = shingle_sets(pack)
                found = pa.array(digest.view(np.int64), mask=sizes == 0)
                profile = pa.array([row.tobytes() for row in profiles(keys, sizes)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(pack)), pa.array(sizes), found, profile],
                    ["doc_id", "n_shingles", "digest", "profile"],
                )

    return documents.select("doc_id", "text").mapInArrow(digests, "doc_id bigint, n_shingles bigint, digest bigint, profile binary")


def region_keys(documents: DataFrame, buckets: int) -> DataFrame:
    """Rows (key, digest): linked points have at least one key in common; points that can have no link have none."""
    posting_schema = pa.schema([("bucket", pa.int32()), *((n, pa.binary()) for n in ("keys", "owners", "digests", "sizes"))])
    shared_schema = pa.schema([("bucket", pa.int32()), *((n, pa.binary()) for n in ("keys", "digests", "sizes", "points"))])

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, pack in packs(batch.column(0), lower=True, most=PACK_BYTES):
                keys, sizes, digests = shingle_sets(pack)
                rank = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                once = np.zeros(len(pack), dtype=bool)
                once[np.unique(digests, return_index=True)[1]] = True
                chosen = (rank < np.repeat(prefix_sizes(sizes), sizes)) & np.repeat(once, sizes)
                owners, keys = np.repeat(np.arange(len(pack)), sizes)[chosen], scramble(keys[chosen])
                bucket = bucket_of(keys, buckets).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                rows = []
                for b, s in _runs(bucket[order]):
                    # A bucket gets the texts that have keys in it, so what is sent doesn't grow with the number of buckets.
                    own = owners[order[s]]
                    step = np.diff(own, prepend=own[:1]) > 0
                    there = own[np.concatenate([[True], step[1:]])]
                    columns = (keys[order[s]], 7), (step, 1), (digests[there], 8), (sizes[there], 4)
                    rows.append((b, *(to_planes(values, width) for values, width in columns)))
                yield _table(rows, posting_schema)

    def shared(table: pa.Table) -> pa.Table:
        keys, digests, sizes = [], [], []
        for key, owners, own, size in zip(*(table[n].to_pylist() for n in ("keys", "owners", "digests", "sizes")), strict=True):
            at = np.cumsum(from_planes(owners, 1)).astype(np.int64)
            keys.append(from_planes(key, 7))
            digests.append(from_planes(own, 8)[at])
            sizes.append(from_planes(size, 4)[at])
        keys, digests, sizes = np.concatenate(keys), np.concatenate(digests), np.concatenate(sizes)
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        order = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
        order = order[np.lexsort((digests[order], keys[order]))]
        keys, digests, sizes = keys[order], digests[order], sizes[order]
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (digests[1:] != digests[:-1])])[: len(keys)]
        keys, digests, sizes = keys[new], digests[new], sizes[new]
        _, back, count = np.unique(keys, return_inverse=True, return_counts=True)
        count = count[back] if len(keys) else count
        order = np.flatnonzero(count > 1)
        order = order[np.argsort(digests[order], kind="stable")]
        rows = []
        for b, s in _runs(bucket_of(digests[order], buckets).astype(np.int64)):
            at = order[s]
            rows.append((b, to_planes(keys[at], 7), to_planes(_steps(digests[at]), 8), to_planes(sizes[at], 4), to_planes(count[at], 4)))
        return pa.Table.from_batches([_table(rows, shared_schema)])

    def rarest(table: pa.Table) -> pa.Table:
        columns = [table[n].to_pylist() for n in ("keys", "digests", "sizes", "points")]
        keys = np.concatenate([from_planes(k, 7) for k in columns[0]])
        digests = np.concatenate([np.cumsum(from_planes(d, 8), dtype=np.uint64) for d in columns[1]])
        sizes, count = (np.concatenate([from_planes(v, 4) for v in c]).astype(np.int64) for c in columns[2:])
        order = np.lexsort((keys, count, digests))
        keys, digests, sizes = keys[order], digests[order], sizes[order]
        first = np.flatnonzero(np.concatenate([[True], digests[1:] != digests[:-1]]))
        held = np.diff(np.append(first, len(keys)))
        rank = np.arange(len(keys)) - np.repeat(first, held)
        held = np.repeat(held, held)
        # Shingles that nobody shares come first in the order from rare to common and use up places.
        places = held - shared_in_prefix(sizes) + 1
        chosen = rank < places
        return pa.table({"key": keys[chosen].view(np.int64), "digest": digests[chosen].view(np.int64)})

    posted = documents.select("text").mapInArrow(postings, "bucket int, keys binary, owners binary, digests binary, sizes binary")
    common = posted.groupBy("bucket").applyInArrow(shared, "bucket int, keys binary, digests binary, sizes binary, points binary")
    return common.groupBy("bucket").applyInArrow(rarest, "key bigint, digest bigint")


def likely_links(keys: np.ndarray, sizes: np.ndarray, profile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that connect all rows with the same key whose profiles allow a link; ``keys`` are sorted.

    The first row of each key is compared with the others. Those it may link to need no comparison of their own:
    whatever links to them is near enough to the first row to be paired with it as well. The rest goes on in the same
    way, rows without a pair first, until all that is left of a key is connected.
    """
    # Linked sets differ in at most this share of their sizes' sum.
    share = (100 - PERCENT) / (100 + PERCENT)
    active, found = np.arange(len(keys)), []
    partner = np.arange(len(keys))  # rows with the same one are connected
    while len(active):
        begins = np.flatnonzero(np.concatenate([[True], keys[active[1:]] != keys[active[:-1]]]))
        held = np.diff(np.append(begins, len(active)))
        apart = np.minimum.reduceat(partner[active], begins) < np.maximum.reduceat(partner[active], begins)
        active, held = active[np.repeat(apart, held)], held[apart]
        if not len(active):
            break
        begins = np.cumsum(held) - held
        first = np.repeat(active[begins], held)
        apart = np.bitwise_count(profile[active] ^ profile[first]).sum(axis=1, dtype=np.int64)
        near = apart <= share * (sizes[active] + sizes[first]) + 1e-9
        others = near & (active != first)
        reach = np.maximum.reduceat(np.where(others, apart + share * sizes[active], -np.inf), begins)
        paired = others | (~near & (apart <= np.repeat(reach, held) + share * sizes[active] + 1e-9))
        found.append((first[paired], active[paired]))
        partner[active[paired]] = first[paired]
        active = active[~near]
        active = active[np.lexsort((partner[active] != active, keys[active]))]
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def smallest_reached(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` nodes the smallest one that the edges (a, b) lead to."""
    root = np.arange(count)
    while True:
        before, low = root.copy(), np.minimum(root[a], root[b])
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        root = root[root]
        if (root == before).all():
            return root


def nearest_roots(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with a < b that connect the same nodes, about one for each node.

    Near copies share many keys, and each task names a root of its own for them. A node keeps the edge to its
    smallest root. Its other roots are tied to that one instead, which mostly gives the same few edges for all copies.
    """
    least = F.min("a").over(Window.partitionBy("b"))
    tied = edges.select("a", "b", least.alias("least"))
    return tied.select(F.col("least").alias("a"), F.when(F.col("a") == F.col("least"), F.col("b")).otherwise(F.col("a")).alias("b")).distinct()


def regions_of(keys: DataFrame, found: DataFrame, buckets: int) -> DataFrame:
    """Rows (node, root): digests that links may connect have the same root. ``found`` are the points."""

    def meet(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("digest", "ascending")])
        digests = table["digest"].to_numpy()
        profile = np.frombuffer(b"".join(table["profile"].to_pylist()), dtype=np.uint64).reshape(-1, PROFILE_WORDS)
        a, b = likely_links(table["key"].to_numpy(), table["n_shingles"].to_numpy(), profile)
        # One edge for each point, mostly the same from all tasks: near copies have many keys in common.
        nodes, at = np.unique(digests, return_inverse=True)
        root = smallest_reached(at[a], at[b], len(nodes))
        inner = root != np.arange(len(nodes))
        return pa.table({"a": nodes[root[inner]], "b": nodes[inner]})

    known = found.where("digest IS NOT NULL").groupBy("digest").agg(F.first("n_shingles").alias("n_shingles"), F.first("profile").alias("profile"))
    part = F.pmod(F.xxhash64("key"), F.lit(4 * buckets)).alias("part")
    edges = keys.join(known, "digest").select("*", part).groupBy("part").applyInArrow(meet, "a bigint, b bigint")
    return connected_components(nearest_roots(edges))


def _similar(shared: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    return 100 * shared >= PERCENT * (size + sizes - shared)


def join_region(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between the given sets, as many as connect all that are connected."""
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    common = np.bincount(flat)
    sizes = np.array([len(s) for s in sets])
    active, links = np.arange(len(sets)), []
    begins = np.cumsum(sizes) - sizes
    centre = int(np.argmax(np.add.reduceat(common[flat], begins) / sizes))
    group = np.arange(len(sets))  # component of each point so far

    def compare(pivot: int) -> np.ndarray:
        """Shared shingles of the pivot with each active point."""
        inside = np.zeros(len(common), dtype=np.int64)
        inside[flat[begins[pivot] : begins[pivot] + sizes[pivot]]] = 1
        return np.add.reduceat(inside[flat], begins)

    def link(pivot: int, near: np.ndarray) -> None:
        links.extend((int(active[pivot]), int(active[i])) for i in near if group[active[i]] != group[active[pivot]])
        joined = np.isin(group, group[active[near]])
        group[joined] = group[active[pivot]]

    overlap = compare(centre)
    near = _similar(overlap, sizes[centre], sizes)
    link(centre, np.flatnonzero(near))
    if near.all():
        return links
    distance = 1 - overlap / (sizes[centre] + sizes - overlap)
    # Points deep inside the ball of the pivot are out of reach for all points outside it.
    border = distance >= distance[~near].min() - (1 - PERCENT / 100) - 1e-9
    kept = np.flatnonzero(border | ~near)
    flat = np.concatenate([flat[begins[i] : begins[i] + sizes[i]] for i in kept])
    active, sizes, outside = active[kept], sizes[kept], np.flatnonzero(~near[kept])
    begins = np.cumsum(sizes) - sizes
    for pivot in outside:
        if (group[active] == group[active[0]]).all():
            break
        link(pivot, np.flatnonzero(_similar(compare(pivot), sizes[pivot], sizes)))
    return links


def _settle(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One pivot for each large region, joined with all its points: the links found, and the rows still to be joined."""
    # At most one row for each REGION_POINTS points.
    pivots = rows.groupBy("region").agg(F.min_by(F.struct("digest", "shingles"), "digest").alias("pivot"))
    near = F.size(F.array_intersect("shingles", "pivot.shingles"))
    union = F.size("shingles") + F.size("pivot.shingles") - near
    judged = materialise(
        rows.join(F.broadcast(pivots), "region")
        .select("region", "digest", "shingles", F.col("pivot.digest").alias("pivot"), near.alias("near"), union.alias("union"))
        .selectExpr("*", f"100 * near >= {PERCENT} * union AS linked", "1 - near / union AS distance"),
        "pivot-distances",
    )
    border = judged.where("NOT linked").groupBy("region").agg((F.min("distance") - (1 - PERCENT / 100) - 1e-9).alias("border"))
    left = judged.join(F.broadcast(border), "region").where("digest <> pivot AND (NOT linked OR distance >= border)")
    return judged.where("linked").selectExpr("pivot AS a", "digest AS b"), left.select("region", "digest", "shingles")


def region_links(rows: DataFrame, buckets: int) -> DataFrame:
    """Links (a, b) between digests within each region, for rows (region, digest, shingles)."""
    found = []
    large = rows.groupBy("region").count().where(F.col("count") > REGION_POINTS)
    sizes = {r["region"]: r["count"] for r in large.collect()}
    small = rows
    if sizes:
        names = rows.sparkSession.createDataFrame([(r,) for r in sizes], "region bigint")
        small = rows.join(F.broadcast(names), "region", "left_anti")
        left, before = rows.join(F.broadcast(names), "region", "left_semi"), sum(sizes.values())
        while True:
            links, left = _settle(left)
            found.append(links)
            left = materialise(left, "unsettled")
            after = left.count()
            if after <= REGION_POINTS or after > before / 2:
                break
            before = after
        # What no pivot settles is joined block by block, each pair of blocks in a task of its own.
        blocks = max(1, -(-2 * after // REGION_POINTS))
        own = F.pmod(F.xxhash64("digest"), F.lit(blocks))
        paired = left.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("own", own)
        part = F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other"))
        small = small.unionByName(paired.select(part.alias("region"), "digest", "shingles"))

    def join(table: pa.Table) -> pa.Table:
        links = []
        frame = table.select(["region", "digest", "shingles"]).to_pandas().drop_duplicates(["region", "digest"])
        frame = frame.sort_values(["region", "digest"])  # the same links whatever order the rows arrive in
        for _, region in frame.groupby("region"):
            digests = region["digest"].to_numpy()
            links += [(digests[a], digests[b]) for a, b in join_region(region["shingles"].tolist())]
        return pa.Table.from_pandas(pd.DataFrame(links, columns=["a", "b"], dtype="int64"), preserve_index=False)

    part = F.pmod(F.xxhash64("region"), F.lit(4 * buckets)).alias("part")
    found.append(small.select("*", part).groupBy("part").applyInArrow(join, "a bigint, b bigint"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def linked_documents(documents: DataFrame) -> DataFrame:
    """Groups of documents linked by shared shingles: doc_id, n_shingles and component_id.

    Two documents link when they share at least PERCENT percent of their joint distinct shingles, in
    lower case. component_id is the smallest doc_id that links lead to. Null and wordless texts have no
    shingles and are linked with nothing; rows that repeat a text are linked. Every row gives one row.
    """
    bound_batches(documents.sparkSession)
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    found = materialise(points(documents), "points")
    keys = materialise(region_keys(documents, buckets), "region-keys")
    regions = regions_of(keys, found, buckets)
    wanted = found.join(regions, found["digest"] == regions["node"]).groupBy("digest", "root").agg(F.min("doc_id").alias("first"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(1).to_numpy()
            for first, pack in packs(batch.column(2), lower=True):
                keys, sizes, digests = shingle_sets(pack)
                rows = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), keys.view(np.int64))
                part = slice(first, first + len(pack))
                columns = [batch.column(0)[part], batch.column(1)[part], rows]
                chosen = pa.array(digests.view(np.int64) == wanted[part])
                yield pa.RecordBatch.from_arrays(columns, ["region", "digest", "shingles"]).filter(chosen)

    texts = documents.join(wanted, documents["doc_id"].eqNullSafe(wanted["first"])).select("root", "digest", "text")
    rows = materialise(texts.mapInArrow(sets, "region bigint, digest bigint, shingles array<bigint>"), "regions")
    groups = connected_components(region_links(rows, buckets))
    named = found.join(groups, found["digest"] == groups["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "digest").alias("root")
    )
    named = materialise(named, "grouped")
    smallest = named.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("n"))
    return named.join(smallest.where("n > 1"), "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its number of shingles and the group of near duplicates that it is in."""
    return linked_documents(read_table(spark, base_dir, "documents"))
