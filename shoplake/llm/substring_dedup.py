"""Removes passages that repeat anywhere in a corpus, keeping their first occurrence.

Every word begins a suffix of its text. In the suffix tree of the corpus, suffixes that share their
first ``WINDOW`` words meet in an internal node at that depth or below, and such a node is a repeat.
Suffixes are dealt out by the hash of that prefix into ranges that fit one task; a subtree is kept as a
sorted array, of which only runs of equal prefixes matter. Tasks first settle the repeats among
their own texts, so a passage found in a third of all documents reaches its range once for each pack of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.words import bucket_of, packs, sequence_hashes, word_hashes
from shoplake.sources.tables import read_table

WINDOW = 20
# Bytes of text whose suffixes one task sorts together.
PACK_BYTES = 8 << 20
SUFFIXES = "bucket int, keys binary, places binary, docs binary, lengths binary, targets binary, marks boolean"
MARKS = "target int, docs binary, starts binary"


def to_planes(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of 64-bit values, byte by byte: first all lowest bytes, and so on. It compresses well."""
    return np.ascontiguousarray(values.astype(np.uint64)).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def from_planes(data: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(width, -1)
    values = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    values[:, :width] = planes.T
    return values.view(np.uint64).reshape(-1)


def _steps(values: np.ndarray) -> np.ndarray:
    """Differences of 64-bit values, modulo 2 ** 64; ``np.cumsum`` restores them."""
    return np.diff(values.astype(np.int64).view(np.uint64), prepend=np.uint64(0))


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each distinct value of a sorted array with the slice it fills."""
    if len(values):
        begins = np.flatnonzero(np.diff(values, prepend=values[:1] - 1))
        for begin, end in zip(begins, np.append(begins[1:], len(values)), strict=True):
            yield int(values[begin]), slice(int(begin), int(end))


def _marked(docs: np.ndarray, starts: np.ndarray, targets: np.ndarray) -> list[tuple]:
    """Packed rows (target, docs, starts) of repeated windows."""
    order = np.lexsort((starts, docs, targets))
    docs, starts, targets = docs[order], starts[order], targets[order]
    return [(t, to_planes(_steps(docs[s]), 8), to_planes(starts[s], 4)) for t, s in _runs(targets)]


def repeats(documents: DataFrame, window: int, buckets: int) -> DataFrame:
    """Windows that also start earlier, as packed rows (target, docs, starts), for rows (doc_id, text, target)."""
    suffix_schema = pa.schema(
        [("bucket", pa.int32()), *((n, pa.binary()) for n in ("keys", "places", "docs", "lengths", "targets")), ("marks", pa.bool_())]
    )
    mark_schema = pa.schema([("target", pa.int32()), ("docs", pa.binary()), ("starts", pa.binary())])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.compute.array_sort_indices(batch.column(0)))
            ids, where = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for first, pack in packs(batch.column(1), lower=False, most=PACK_BYTES):
                words, lengths = word_hashes(pack)
                docs, targets = ids[first : first + len(pack)], where[first : first + len(pack)]
                doc = np.repeat(np.arange(len(pack)), lengths)
                begins = np.cumsum(lengths) - lengths
                keys = sequence_hashes(words, window)
                places = np.flatnonzero(doc[: len(keys)] == doc[window - 1 :])
                _, own, back = np.unique(keys[places], return_index=True, return_inverse=True)
                rows = []
                # Places follow doc_id and start, so the first of equal windows is the earliest.
                again, earliest = places, places[own][back]
                starts = again - begins[doc[again]]
                late = (docs[doc[again]] != docs[doc[earliest]]) | (starts != earliest - begins[doc[earliest]])
                again, starts = again[late], starts[late]
                for target, marked, at in _marked(docs[doc[again]], starts, targets[doc[again]]):
                    rows.append((target % buckets, None, at, marked, None, to_planes(np.array([target]), 4), True))
                places = np.sort(places[own])
                bucket = bucket_of(keys[places], buckets)
                order = np.argsort(bucket, kind="stable")
                table = to_planes(_steps(docs), 8), to_planes(lengths, 4), to_planes(targets, 4)
                for b, s in _runs(bucket[order].astype(np.int64)):
                    at = places[order[s]]
                    rows.append((b, to_planes(keys[at], 7), to_planes(_steps(at), 4), *table, False))
                yield _table(rows, suffix_schema)

    def nodes(table: pa.Table) -> pa.Table:
        found, keys, sources = [], [], []
        for row in table.to_batches():
            for key, places, docs, lengths, targets, marks in zip(*(c.to_pylist() for c in row.columns[1:]), strict=True):
                if marks:
                    found.append((int(from_planes(targets, 4)[0]), docs, places))
                else:
                    keys.append(from_planes(key, 7))
                    sources.append((places, docs, lengths, targets))
        if keys:
            sizes = np.cumsum([0] + [len(k) for k in keys])
            keys = np.concatenate(keys)
            order = np.argsort(keys, kind="stable")
            same = keys[order[1:]] == keys[order[:-1]]
            shared = np.sort(order[np.concatenate([same, [False]]) | np.concatenate([[False], same])])
            docs, starts, targets = (np.zeros(len(shared), dtype=np.int64) for _ in range(3))
            bounds = np.searchsorted(shared, sizes)
            for i, (places, ids, lengths, where) in enumerate(sources):
                part = slice(bounds[i], bounds[i + 1])
                place = np.cumsum(from_planes(places, 4))[shared[part] - sizes[i]].astype(np.int64)
                ends = np.cumsum(from_planes(lengths, 4)).astype(np.int64)
                doc = np.searchsorted(ends, place, side="right")
                docs[part] = np.cumsum(from_planes(ids, 8)).view(np.int64)[doc]
                starts[part] = place - np.concatenate([[0], ends])[doc]
                targets[part] = from_planes(where, 4).astype(np.int64)[doc]
            order = np.lexsort((starts, docs, keys[shared]))
            docs, starts, targets, keys = docs[order], starts[order], targets[order], keys[shared][order]
            head = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)))
            head = np.repeat(head, np.diff(np.append(head, len(keys))))
            late = (docs != docs[head]) | (starts != starts[head])
            found += _marked(docs[late], starts[late], targets[late])
        return pa.Table.from_batches([_table(found, mark_schema)])

    return documents.mapInArrow(suffixes, SUFFIXES).groupBy("bucket").applyInArrow(nodes, MARKS)


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Removes each word inside a run of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or before it in the same document. Takes rows
    (doc_id, text) and returns doc_id, text (the words left, joined by one space), n_words and n_removed.
    Null counts as the empty text. Rows that repeat a doc_id and text are one document and are treated
    alike. Texts without a doc_id, or with a doc_id that another text has too, are returned whole.
    """
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target = F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int").alias("target")
    documents = documents.select(F.col("doc_id").cast("long"), "text", target)
    marks = repeats(documents.where("doc_id IS NOT NULL"), window, buckets)

    def cut(rows: pa.Table) -> pa.Table:
        marked = rows["docs"].is_valid()
        marks, texts = rows.filter(marked), rows.filter(pa.compute.invert(marked))
        docs = [np.cumsum(from_planes(d, 8)).view(np.int64) for d in marks["docs"].to_pylist()]
        starts = [from_planes(s, 4).astype(np.int64) for s in marks["starts"].to_pylist()]
        docs, starts = (np.concatenate(a) if a else np.zeros(0, dtype=np.int64) for a in (docs, starts))
        order = np.argsort(docs, kind="stable")
        repeated = {doc: starts[order[s]] for doc, s in _runs(docs[order])}
        ids, bodies = texts["doc_id"].to_pylist(), texts["text"].to_pylist()
        seen: dict[int | None, str | None] = {None: None}
        clashing = {i for i, body in zip(ids, bodies, strict=True) if seen.setdefault(i, body) != body} | {None}
        result = []
        for i, body in zip(ids, bodies, strict=True):
            words = (body or "").encode("utf-8", "surrogatepass").split()
            kept = words
            if i in repeated and i not in clashing:
                depth = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(depth, repeated[i], 1)
                np.add.at(depth, repeated[i] + window, -1)
                kept = list(compress(words, np.cumsum(depth)[:-1] == 0))
            result.append((i, b" ".join(kept).decode("utf-8", "surrogatepass"), len(words), len(words) - len(kept)))
        schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])
        return pa.Table.from_batches([_table(result, schema)])

    together = documents.unionByName(marks, allowMissingColumns=True)
    return together.groupBy("target").applyInArrow(cut, "doc_id bigint, text string, n_words bigint, n_removed bigint")


def repeat_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document, how many were removed as repeats, and the SHA-256 of what is left."""
    return remove_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
