"""Quality of documents: plain text rules, then likeness to trusted documents rather than to the whole corpus.

Words and pairs of neighbouring words fall into a fixed number of hash buckets. Two multinomials over the
buckets are counted, one of trusted documents and one of all. A document's score is the mean, over its words
and pairs, of the logarithm of how much likelier the trusted multinomial makes them. The limit is the score
that nearly all trusted documents reach, each scored as if it were not among the trusted ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.words import IS_SPACE, bucket_of, packs, sequence_hashes, word_hashes
from shoplake.session import materialise
from shoplake.sources.tables import read_table

BUCKETS = 1 << 16
# Trusted documents that are counted at most; the ones with the smallest hashes of their ids are taken.
TRUSTED_MOST = 100_000
# How many trusted words and pairs weigh as much as the assumption that trusted documents are like all others.
PRIOR = 20_000.0
# Of 1000 trusted documents, how many may fall below the limit.
LOST = 10
# Scores are sums of whole millionths, so that they do not depend on the order of adding.
UNIT = 1_000_000
WINDOW = 5
IS_SYMBOL = np.zeros(256, dtype=bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True
SCORED = (
    "doc_id bigint, trusted boolean, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, score double"
)


def _within(lengths: np.ndarray, size: int) -> np.ndarray:
    """For texts one after the other: whether the sequence of ``size`` words that starts at each word ends in its text."""
    ends = np.repeat(np.cumsum(lengths), lengths)
    return (np.arange(len(ends)) + size <= ends)[: max(0, len(ends) - size + 1)]


def grams(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and pairs of the texts, and the place of each one's text."""
    text = np.repeat(np.arange(len(lengths)), lengths)
    inside = _within(lengths, 2)
    keys = np.concatenate([words, sequence_hashes(words, 2)[inside]])
    return bucket_of(keys, BUCKETS).astype(np.int64), np.concatenate([text, text[: len(inside)][inside]])


def text_measures(pack: list[bytes], words: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """For each text: code points in words, symbols, repeated lines and words in repeated windows."""
    letters = np.frombuffer(b"\n".join(pack) + b"\n", dtype=np.uint8)
    starts = np.cumsum([0] + [len(text) + 1 for text in pack[:-1]])
    first_bytes = ~IS_SPACE[letters] & ((letters & 0xC0) != 0x80)
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in pack]

    inside = np.flatnonzero(_within(lengths, WINDOW))
    text = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
    windows = sequence_hashes(words, WINDOW)[inside] + text[inside] * np.uint64(0x9E3779B97F4A7C15)
    _, same, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = inside[times[same] > 1]
    edges = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + WINDOW, minlength=len(words) + 1)
    covered = np.cumsum(edges)[: len(words)] > 0
    return [
        np.add.reduceat(first_bytes, starts, dtype=np.int64),
        np.add.reduceat(IS_SYMBOL[letters], starts, dtype=np.int64),
        np.array([len(found) - len(set(found)) for found in lines], dtype=np.int64),
        np.bincount(text[covered].astype(np.int64), minlength=len(pack)),
    ]


@dataclass
class LikenessModel:
    """How often each bucket occurs in all documents and in trusted ones."""

    everywhere: np.ndarray
    trusted: np.ndarray

    def __post_init__(self) -> None:
        self.totals = int(self.everywhere.sum()), int(self.trusted.sum())

    def ratios(self, buckets: np.ndarray | slice = slice(None), own: np.ndarray | int = 0) -> np.ndarray:
        """Log ratio of each of ``buckets`` in millionths, with its counts ``own`` in one document not trusted."""
        share = (self.everywhere[buckets] + 1) / (self.totals[0] + BUCKETS)
        target = (self.trusted[buckets] - own + PRIOR * share) / (self.totals[1] - np.sum(own) + PRIOR)
        return np.rint(UNIT * np.log(target / share)).astype(np.int64)


def trusted_documents(labels: DataFrame, most: int = TRUSTED_MOST) -> DataFrame:
    """Ids of at most ``most`` documents labelled good and not toxic."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def _marked(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """(doc_id, text, trusted); the bounded ``trusted`` ids go to every task."""
    ids = F.broadcast(trusted.select("doc_id", F.lit(True).alias("trusted")))
    return documents.select("doc_id", "text").join(ids, "doc_id", "left").select("doc_id", "text", F.coalesce("trusted", F.lit(False)).alias("trusted"))


def train(documents: DataFrame, trusted: DataFrame) -> LikenessModel:
    """Counts all documents, and of ``trusted`` ids also apart; each task sends one row for each bucket it met."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            marks = batch.column(1).to_numpy(zero_copy_only=False)
            for first, pack in packs(batch.column(0), lower=False):
                found, text = grams(*word_hashes(pack))
                counts[0] += np.bincount(found, minlength=BUCKETS)
                counts[1] += np.bincount(found[marks[first : first + len(pack)][text].astype(bool)], minlength=BUCKETS)
        met = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (met, counts[0][met], counts[1][met])], ["bucket", "everywhere", "trusted"])

    parts = _marked(documents, trusted).select("text", "trusted").mapInArrow(count, "bucket bigint, everywhere bigint, trusted bigint")
    # At most one row for each bucket.
    rows = parts.groupBy("bucket").agg(F.sum("everywhere").alias("everywhere"), F.sum("trusted").alias("trusted")).collect()
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    for row in rows:
        counts[:, row["bucket"]] = row["everywhere"], row["trusted"]
    return LikenessModel(*counts)


def measured(documents: DataFrame, trusted: DataFrame, model: LikenessModel) -> DataFrame:
    """The text measures and the score of every row; null counts as the empty text, which scores 0."""
    shared = documents.sparkSession.sparkContext.broadcast((model.everywhere, model.trusted))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = LikenessModel(*shared.value)
        ratios = counts.ratios()
        for batch in batches:
            marks = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for first, pack in packs(batch.column(1), lower=False):
                words, lengths = word_hashes(pack)
                found, text = grams(words, lengths)
                totals = np.zeros(len(pack), dtype=np.int64)
                np.add.at(totals, text, ratios[found])
                by_text = np.split(found[np.argsort(text, kind="stable")], np.cumsum(np.bincount(text, minlength=len(pack)))[:-1])
                for i in np.flatnonzero(marks[first : first + len(pack)]):
                    own, times = np.unique(by_text[i], return_counts=True)
                    totals[i] = (counts.ratios(own, times) * times).sum()
                scores = totals / np.maximum(np.bincount(text, minlength=len(pack)), 1) / UNIT
                ids = [batch.column(c).slice(first, len(pack)) for c in (0, 2)]
                columns = [*ids, *(pa.array(c) for c in (lengths, *text_measures(pack, words, lengths), scores))]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SCORED.split(", ")])

    return _marked(documents, trusted).mapInArrow(score, SCORED)


def lowest_score(scored: DataFrame, lost: int = LOST) -> float:
    """The score in thousandths below which at most ``lost`` of 1000 trusted documents lie; every score passes without any."""
    bins = scored.where("trusted and not base_failed").groupBy(F.floor(F.col("score") * 1000).alias("bin")).count()
    below, rows = 0, sorted(bins.collect())  # a score has at most some 20,000 different thousandths
    allowed = sum(row["count"] for row in rows) * lost // 1000
    for row in rows:
        below += row["count"]
        if below > allowed:
            return row["bin"] / 1000
    return float("-inf")


def judged(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures, score and verdict of every row of (doc_id, text), under labels (doc_id, quality, toxic).

    ``base_failed`` marks texts of under 10 words and those with over a fifth of their words in repeated windows
    of five words. ``kept`` holds for the others whose score reaches the limit. Repeated rows are judged each;
    an empty table gives no rows; without labels all scores are 0 and only the text rules decide.
    """
    trusted = materialise(trusted_documents(labels), "trusted-documents")
    found = measured(documents, trusted, train(documents, trusted))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    scored = materialise(found.withColumn("base_failed", failed), "quality-scores")
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= lowest_score(scored)))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every document of the table ``documents``, taught by the table ``labels``."""
    found = judged(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
