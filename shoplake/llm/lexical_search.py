"""Ranked search for texts by their words, with exact integer scores.

The index is a table of segments, each holding the posting lists of some neighbouring documents. A search
gives every posting its impact on the score and builds a sparse table of range maxima over each list. The
documents of a segment are then taken as intervals, best first: the maxima of an item's terms bound what any
document of an interval can score, and an interval is split at the document with its largest impact. Intervals
that cannot reach the best scores found so far are never read. Documents that share their most frequent term
stand side by side, so texts in other languages or on other topics drop out as whole intervals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.words import packs, word_hashes
from shoplake.session import materialise
from shoplake.sources.tables import read_table

# Bytes that part terms: all of ASCII but digits and letters.
BREAKS = np.arange(256) < 0x80
BREAKS[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = False
# Bytes of text in a segment, and distinct terms of items that are searched at once.
SEGMENT_BYTES = 16 << 20
BLOCK_TERMS = 1 << 20
# Intervals with fewer documents are scored whole; so many of the best intervals are looked at together.
SMALL, TOGETHER = 128, 32
SEGMENT = "n_docs bigint, n_terms bigint, doc_ids binary, lengths binary, terms binary, starts binary, docs binary, counts binary"
FOUND = "item bigint, doc_id bigint, score bigint"


def _segment(ids: np.ndarray, hashes: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
    """Posting lists of documents whose term hashes follow each other; documents without terms are left out."""
    ids, lengths = ids[lengths > 0], lengths[lengths > 0]
    count = max(len(ids), 1)
    terms, found = np.unique(hashes, return_inverse=True)
    postings, counts = np.unique(found * count + np.repeat(np.arange(len(ids)), lengths), return_counts=True)
    usual = np.zeros(len(ids), dtype=np.int64)
    np.maximum.at(usual, postings % count, counts * (len(terms) + 1) + postings // count)
    order = np.lexsort((ids, usual % (len(terms) + 1)))
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    postings = postings // count * count + place[postings % count] if len(ids) else postings
    sort = np.argsort(postings)
    starts = np.searchsorted(postings[sort], np.arange(len(terms) + 1) * count)
    arrays = [ids[order], lengths[order], terms, starts, (postings[sort] % count).astype(np.uint32), counts[sort].astype(np.uint32)]
    columns = [pa.array([len(ids)]), pa.array([int(lengths.sum())]), *(pa.array([a.tobytes()], pa.binary()) for a in arrays)]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SEGMENT.split(", ")])


def build_index(documents: DataFrame) -> DataFrame:
    """Posting lists of the whole texts of (doc_id, text), one row for each segment; null texts have no terms.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in lower case.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, pack in packs(batch.column(1), lower=True):
                parts.append((ids[first : first + len(pack)], *word_hashes(pack, BREAKS)))
                size += sum(map(len, pack))
                if size >= SEGMENT_BYTES:
                    yield _segment(*(np.concatenate(a) for a in zip(*parts, strict=True)))
                    parts, size = [], 0
        if parts:
            yield _segment(*(np.concatenate(a) for a in zip(*parts, strict=True)))

    return documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(segments, SEGMENT)


class Postings:
    """The posting lists of one segment for some terms, with the impact of every posting and range maxima."""

    def __init__(self, segment: dict, terms: np.ndarray, weights: np.ndarray, corpus: tuple[int, int]) -> None:
        known, starts, docs, counts = (np.frombuffer(segment[c], t) for c, t in (("terms", "u8"), ("starts", "i8"), ("docs", "u4"), ("counts", "u4")))
        self.ids, lengths = (np.frombuffer(segment[c], np.int64) for c in ("doc_ids", "lengths"))
        at = np.minimum(np.searchsorted(known, terms), max(len(known) - 1, 0))
        here = known[at] == terms if len(known) else np.zeros(len(terms), dtype=bool)
        sizes = np.where(here, starts[at + 1] - starts[at], 0) if len(known) else np.zeros(len(terms), dtype=np.int64)
        self.begin = np.concatenate([[0], np.cumsum(sizes)])
        taken = np.repeat(starts[at] - self.begin[:-1], sizes) + np.arange(self.begin[-1])
        self.docs, tf = docs[taken].astype(np.int64), counts[taken].astype(np.int64)
        texts, total = corpus
        norms = 25 + 75 * lengths * texts // max(total, 1)
        self.impact = np.repeat(weights, sizes) * (1_000_000_000 * tf // (1000 * tf + 8 * norms[self.docs]))
        # Term and document as one ascending key.
        self.keys = np.repeat(np.arange(len(terms)), sizes) * len(self.ids) + self.docs
        # best[k][i]: the place of the largest impact among the 2 ** k postings from i on.
        self.best = [np.arange(len(self.docs))]
        while 2 << (len(self.best) - 1) <= max(sizes, default=0):
            last, step = self.best[-1], 1 << (len(self.best) - 1)
            one, other = last[:-step], last[step:]
            self.best.append(np.where(self.impact[one] >= self.impact[other], one, other))

    def largest(self, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and value of the largest impact in each range of postings; an empty range has the value 0."""
        place, value = np.zeros_like(begin), np.zeros_like(begin)
        level = np.frexp(np.maximum(end - begin, 1))[1] - 1
        for k in np.unique(level):
            some = (level == k) & (end > begin)
            one, other = self.best[k][begin[some]], self.best[k][end[some] - (1 << int(k))]
            place[some] = np.where(self.impact[one] >= self.impact[other], one, other)
            value[some] = self.impact[place[some]]
        return place, value

    def search(self, terms: np.ndarray, times: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents with the ``most`` highest scores above 0, equal ones by id, and their scores."""
        own = self.begin[terms + 1] > self.begin[terms]
        terms, times = terms[own], times[own][:, None]
        docs, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        if not len(terms):
            return docs, scores

        def bounded(low: np.ndarray, high: np.ndarray, begin: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
            place, value = self.largest(begin, end)
            value *= times
            split = self.docs[place[value.argmax(axis=0), np.arange(value.shape[1])]]
            return [low, high, split, value.sum(axis=0), begin, end]

        # Intervals: first document, end, document to split at, bound, and the range of postings of each term.
        waiting = bounded(np.array([0]), np.array([len(self.ids)]), self.begin[terms][:, None], self.begin[terms + 1][:, None])
        while True:
            least = scores.min() if len(scores) == most else 1
            waiting = [a[..., waiting[3] >= least] for a in waiting]
            if not len(waiting[0]):
                return self.ids[docs], scores
            best = np.argsort(-waiting[3], kind="stable")
            low, high, split, _, begin, end = (a[..., best[:TOGETHER]] for a in waiting)
            waiting = [a[..., best[TOGETHER:]] for a in waiting]

            small = high - low <= SMALL
            sizes = (end - begin)[:, small].ravel()
            taken = np.repeat(begin[:, small].ravel() - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            weight = np.repeat(np.repeat(times, small.sum(), axis=1).ravel(), sizes)
            whole = np.zeros(len(self.ids), dtype=np.int64)
            np.add.at(whole, self.docs[taken], self.impact[taken] * weight)

            low, high, split, begin, end = (a[..., ~small] for a in (low, high, split, begin, end))
            keys = terms[:, None] * len(self.ids) + split
            middle = np.searchsorted(self.keys, keys)
            there = self.keys[np.minimum(middle, len(self.keys) - 1)] == keys
            whole[split] = (self.impact[np.minimum(middle, len(self.keys) - 1)] * there * times).sum(axis=0)

            found = np.flatnonzero(whole >= least)
            docs, scores = np.concatenate([docs, found]), np.concatenate([scores, whole[found]])
            first = np.lexsort((self.ids[docs], -scores))[:most]
            docs, scores = docs[first], scores[first]
            halves = bounded(
                np.concatenate([low, split + 1]), np.concatenate([split, high]),
                np.concatenate([begin, middle + there], axis=1), np.concatenate([middle, end], axis=1),
            )
            waiting = [np.concatenate(pair, axis=-1) for pair in zip(waiting, halves, strict=True)]


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct terms of each text and how often it has them."""
    for batch in batches:
        for i, text in enumerate(batch.column(1)):
            terms, times = np.unique(word_hashes([(text.as_py() or "").encode("utf-8", "surrogatepass").lower()], BREAKS)[0], return_counts=True)
            columns = [batch.column(0).slice(i, 1), pa.array([terms.tobytes()], pa.binary()), pa.array([times.astype(np.int64).tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "terms", "times"])


def _blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """The items in blocks of about BLOCK_TERMS terms; the driver holds one block at a time."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row["item_id"], np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["times"], np.int64)))
        size += len(block[-1][1])
        if size >= BLOCK_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search_block(index: DataFrame, corpus: tuple[int, int], block: list[tuple], most: int) -> DataFrame:
    spark = index.sparkSession
    terms = np.unique(np.concatenate([t for _, t, _ in block]))
    shared = spark.sparkContext.broadcast(terms)

    def documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, totals = shared.value, np.zeros(len(shared.value), dtype=np.int64)
        for batch in batches:
            for known, starts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                _, here, there = np.intersect1d(wanted, np.frombuffer(known, np.uint64), assume_unique=True, return_indices=True)
                totals[here] += np.diff(np.frombuffer(starts, np.int64))[there]
        met = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(totals[met])], ["term", "df"])

    # At most one row for each term of the block.
    counted = index.select("terms", "starts").mapInArrow(documents_with, "term bigint, df bigint").groupBy("term").agg(F.sum("df").alias("df"))
    frequencies = {row["term"]: row["df"] for row in counted.collect()}
    ratio = 2 * corpus[0] + 2
    weights = np.array([math.floor(1000 * math.log(ratio / (2 * frequencies.get(i, 0) + 1))) for i in range(len(terms))], dtype=np.int64)
    queries = [(np.searchsorted(terms, own), times) for _, own, times in block]
    search = spark.sparkContext.broadcast((terms, weights, queries))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, queries = search.value
        for batch in batches:
            for i in range(len(batch)):
                postings = Postings(batch.slice(i, 1).to_pylist()[0], terms, weights, corpus)
                results = [postings.search(*query, most) for query in queries]
                items = np.repeat(np.arange(len(queries)), [len(docs) for docs, _ in results])
                columns = [items, *(np.concatenate(a) for a in zip(*results, strict=True))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "doc_id", "score"])

    found = index.drop("n_docs", "n_terms").mapInArrow(best, FOUND)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame([(i, item) for i, (item, _, _) in enumerate(block)], "item bigint, item_id bigint")
    return found.withColumn("rank", rank).where(F.col("rank") <= most).join(names, "item").select("item_id", "rank", "doc_id", "score")


def search(index: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best documents of each row of ``items`` (item_id, text): item_id, rank from 1, doc_id, score.

    A term that occurs in df of N documents weighs the more the rarer it is; within a document it counts the
    more the oftener it occurs and the shorter the document is. Equal scores rank by doc_id, scores of 0 never.
    Repeated rows of ``items`` count once; null and empty texts find nothing. Repeated documents rank each.
    """
    rows = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").distinct()
    asked = rows.mapInArrow(_items, "item_id bigint, terms binary, times binary").where(F.length("terms") > 0)
    texts, total = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    results = [materialise(_search_block(index, (texts or 0, total or 0), block, most), "search-block") for block in _blocks(asked)]
    nothing = index.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.union, results, nothing)


def search_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents closest to each item of the table ``benchmark``."""
    index = materialise(build_index(read_table(spark, base_dir, "documents")), "posting-lists")
    return search(index, read_table(spark, base_dir, "benchmark"))
