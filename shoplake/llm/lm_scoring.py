"""Perplexity of documents under a word bigram model with interpolated modified Kneser-Ney smoothing.

Tasks count the words and word pairs of their documents in sorted arrays of 64-bit hashes and send each
hash range to one task, which merges it and stores it in the shared folder. Scoring tasks map these files
into memory, so a worker holds only the pages that it reads, whatever the size of the model.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.words import bucket_of, packs, word_hashes
from shoplake.session import materialise, work_folder
from shoplake.sources.tables import read_table

# Hashes that stand for the beginning and the end of a text.
START = np.uint64(0x0123456789ABCDEF)
END = np.uint64(0xFEDCBA9876543210)
# Bytes of text that are counted in one sorted array.
COUNT_BYTES = 8 << 20
HIGH = np.uint64(0xFFFFFFFF00000000)
WORDS, PAIRS = 0, 1
COUNTED = "kind int, bucket int, keys binary, counts binary"
MERGED = "bucket int, keys binary, counts binary, stats array<bigint>"


def tokens(pack: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens (words, then an end) of the texts, of the token before each, and where each text starts."""
    words, lengths = word_hashes(pack)
    ends = np.cumsum(lengths)
    found = np.insert(words, ends, END)
    starts = np.concatenate([[0], (ends + np.arange(1, len(pack) + 1))[:-1]])
    before = np.roll(found, 1)
    before[starts] = START
    return found, before, starts


def pair_keys(before: np.ndarray, found: np.ndarray) -> np.ndarray:
    """A pair as one key: the upper half of the first word's hash, then that of the second."""
    return (before & HIGH) | (found >> np.uint64(32))


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their summed counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first], np.add.reduceat(counts.astype(np.int64), first) if len(keys) else counts.astype(np.int64)


def _by_bucket(kind: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> Iterator[tuple]:
    bounds = np.searchsorted(bucket_of(keys, buckets), np.arange(buckets + 1, dtype=np.uint64))
    for b, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if end > begin:
            yield kind, b, keys[begin:end].tobytes(), counts[begin:end].astype(np.uint32).tobytes()


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _save(path: str, arrays: list[np.ndarray]) -> None:
    """Writes arrays one after the other behind their lengths; a repeated task replaces the file as a whole."""
    own = f"{path}.{uuid.uuid4().hex}"
    with open(own, "wb") as file:
        file.write(np.array([len(a) for a in arrays], dtype=np.int64).tobytes())
        for a in arrays:
            file.write(a.tobytes())
    os.replace(own, path)


@lru_cache(maxsize=512)
def _mapped(path: str, types: tuple[str, ...]) -> list[np.ndarray]:
    """The arrays of a file, mapped into memory."""
    data = np.memmap(path, dtype=np.uint8, mode="r")
    arrays, at = [], 8 * len(types)
    for length, kind in zip(data[:at].view(np.int64), types, strict=True):
        end = at + int(length) * np.dtype(kind).itemsize
        arrays.append(data[at:end].view(kind))
        at = end
    return arrays


COUNT_FILE = ("u8", "u8", "u4", "u4", "u4", "u4", "u4", "u4", "u4")
FOLLOW_FILE = ("u4", "u4")


def _class_sizes(counts: np.ndarray) -> list[int]:
    return [int((counts == n).sum()) for n in (1, 2, 3, 4)]


def discounts(sizes: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = np.maximum(np.asarray(sizes, dtype=float), 1)
    y = n1 / (n1 + 2 * n2)
    return np.array([0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.1, [0.9, 1.8, 2.7])])


@dataclass
class BigramModel:
    """Where the arrays of a model are and the few numbers that hold for all of it."""

    folder: str
    buckets: int
    tokens: int = 0
    vocabulary: int = 0
    pairs: int = 0
    pair_discounts: np.ndarray | None = None
    word_discounts: np.ndarray | None = None
    word_classes: np.ndarray | None = None

    def path(self, kind: str, bucket: int) -> str:
        return os.path.join(self.folder, f"{kind}-{bucket:05d}")

    def _find(self, kind: str, types: tuple[str, ...], wanted: np.ndarray, full: np.ndarray, keys: int, values: list[int]) -> np.ndarray:
        """Rows of ``values`` for the sorted keys ``wanted``; ``full`` holds them as 64-bit keys. Absent keys give zeros."""
        result = np.zeros((len(values), len(wanted)), dtype=np.float64)
        bounds = np.searchsorted(bucket_of(full, self.buckets), np.arange(self.buckets + 1, dtype=np.uint64))
        for b in np.flatnonzero(np.diff(bounds)):
            path, part = self.path(kind, int(b)), slice(bounds[b], bounds[b + 1])
            if not os.path.exists(path):
                continue
            arrays = _mapped(path, types)
            if len(arrays[keys]):
                at = np.minimum(np.searchsorted(arrays[keys], wanted[part]), len(arrays[keys]) - 1)
                there = arrays[keys][at] == wanted[part]
                for row, value in zip(result, values, strict=True):
                    row[part] = np.where(there, arrays[value][at], 0)
        return result

    def score(self, pack: list[bytes]) -> tuple[np.ndarray, ...]:
        """For each text: tokens, known tokens, add-one unigram score and model score, both in log10."""
        found, before, starts = tokens(pack)
        words, back = np.unique(found, return_inverse=True)
        (count,) = self._find("counts", COUNT_FILE, words, words, 0, [2])
        short = (words >> np.uint64(32)).astype(np.uint32)
        (follows,) = self._find("follows", FOLLOW_FILE, short, words, 0, [1])
        p1 = np.maximum(follows - self.word_discounts[np.minimum(follows, 3).astype(int)], 0) / max(self.pairs, 1)
        rest = float(self.word_discounts[1:] @ self.word_classes) / self.pairs if self.pairs else 1.0
        p1 = (p1 + rest / (self.vocabulary + 1))[back]

        contexts, context_back = np.unique(before & HIGH, return_inverse=True)
        short = (contexts >> np.uint64(32)).astype(np.uint32)
        total, *kinds = self._find("counts", COUNT_FILE, short, contexts, 4, [5, 6, 7, 8])
        backoff = np.where(total > 0, self.pair_discounts[1:] @ np.array(kinds) / np.maximum(total, 1), 1.0)
        pairs, pair_back = np.unique(pair_keys(before, found), return_inverse=True)
        (n,) = self._find("counts", COUNT_FILE, pairs, pairs, 1, [3])
        n = np.maximum(n - self.pair_discounts[np.minimum(n, 3).astype(int)], 0)[pair_back]
        p2 = n / np.maximum(total, 1)[context_back] + backoff[context_back] * p1

        base = np.log10((count + 1) / (self.tokens + self.vocabulary + 1))[back]
        lengths = np.diff(np.append(starts, len(found)))
        return lengths, np.add.reduceat((count > 0)[back].astype(np.int64), starts), np.add.reduceat(base, starts), np.add.reduceat(np.log10(p2), starts)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder under spark.checkpoint.dir as a path that every worker can open."""
    base = work_folder(spark, name)
    where = urlparse(base or "")
    if base is None or where.scheme not in ("", "file"):
        raise RuntimeError("spark.checkpoint.dir must name a folder that is mounted on every machine")
    os.makedirs(where.path, exist_ok=True)
    return where.path


def train(texts: DataFrame, buckets: int | None = None) -> BigramModel:
    """Counts the column ``text`` and stores the model in the shared folder; null counts as the empty text.

    ``buckets`` is the number of hash ranges, by default spark.sql.shuffle.partitions; one task merges
    one range, so it should grow with the corpus. Every range is even however often a word occurs,
    since each task sends a word or pair once.
    """
    spark = texts.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    model = BigramModel(shared_folder(spark, "bigrams"), buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        for batch in batches:
            for _, pack in packs(batch.column(0), lower=True, most=COUNT_BYTES):
                found, before, _ = tokens(pack)
                for kind, keys in ((WORDS, found), (PAIRS, pair_keys(before, found))):
                    keys, n = np.unique(keys, return_counts=True)
                    yield _batch(list(_by_bucket(kind, keys, n, buckets)), ["kind", "bucket", "keys", "counts"], types)

    types = [pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
    names = ["bucket", "keys", "counts", "stats"]

    def gathered(table: pa.Table, kind: int | None, dtype: type) -> tuple[np.ndarray, np.ndarray]:
        rows = [(k, c) for q, k, c in zip(*(table[n].to_pylist() for n in ("kind", "keys", "counts")), strict=True) if kind in (None, q)]
        return _merge(np.frombuffer(b"".join(k for k, _ in rows), dtype), np.frombuffer(b"".join(c for _, c in rows), np.uint32))

    def merge_counts(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        words, n = gathered(table, WORDS, np.uint64)
        pairs, m = gathered(table, PAIRS, np.uint64)
        contexts, total = _merge(pairs >> np.uint64(32), m)
        first = np.searchsorted(pairs >> np.uint64(32), contexts)
        kinds = [np.add.reduceat(c.astype(np.int64), first) if len(first) else first for c in (m == 1, m == 2, m > 2)]
        _save(model.path("counts", bucket), [words, pairs, *(a.astype(np.uint32) for a in (n, m, contexts, total, *kinds))])
        seconds, follows = np.unique(pairs << np.uint64(32), return_counts=True)
        rows = [(b, k, c, None) for _, b, k, c in _by_bucket(0, seconds, follows, buckets)]
        rows.append((-1, None, None, [int(n.sum()), len(words), len(pairs), *_class_sizes(m)]))
        return pa.Table.from_batches([_batch(rows, names, types)])

    def merge_follows(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        words, follows = gathered(table.append_column("kind", pa.nulls(len(table))), None, np.uint64)
        _save(model.path("follows", bucket), [(words >> np.uint64(32)).astype(np.uint32), follows.astype(np.uint32)])
        stats = [*_class_sizes(follows), int((follows > 2).sum())]
        return pa.Table.from_batches([_batch([(bucket, None, None, stats)], names, types)])

    counted = texts.select("text").mapInArrow(count, COUNTED)
    merged = materialise(counted.groupBy("bucket").applyInArrow(merge_counts, MERGED), "bigram-follows")
    # One row for each hash range.
    sums = np.array([r["stats"] for r in merged.where("bucket < 0").select("stats").collect()] or [[0] * 7]).sum(axis=0)
    follows = merged.where("bucket >= 0").groupBy("bucket").applyInArrow(merge_follows, MERGED).select("stats").collect()
    kinds = np.array([r["stats"] for r in follows] or [[0] * 5]).sum(axis=0)
    model.tokens, model.vocabulary, model.pairs = (int(n) for n in sums[:3])
    model.pair_discounts, model.word_discounts = discounts(sums[3:]), discounts(kinds[:4])
    model.word_classes = np.array([kinds[0], kinds[1], kinds[4]], dtype=float)
    return model


def score(documents: DataFrame, model: BigramModel) -> DataFrame:
    """Scores of every row of (doc_id, text): doc_id, n_tokens, n_known, base_score, score; null counts as the empty text."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, pack in packs(batch.column(1), lower=True):
                columns = [ids.slice(first, len(pack)), *(pa.array(c) for c in model.score(pack))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    result = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    return documents.select("doc_id", "text").mapInArrow(scored, result)


def held_out(doc_id: str = "doc_id") -> Column:
    """A seventh of the documents, chosen by id, that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))


def score_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of those that are not held out."""
    documents = read_table(spark, base_dir, "documents")
    model = train(documents.where(~held_out()))
    return score(documents, model).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
