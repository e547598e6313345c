"""Splits a corpus into shards of near equal bytes without separating equal texts.

Equal texts form atomic groups, put in order by a hash of the text. The operator finds the smallest
capacity for which cutting that order greedily needs no more than the wanted number of shards. The
binary search runs on histograms of hash ranges: only ranges in which a cut can still fall are split
further, so the result is exact while the driver sees a bounded number of ranges.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import materialise
from shoplake.sources.tables import read_table

SHARDS = 16
# Hash bits of the first histogram, and the most ranges that one refinement may return.
FIRST_BITS = 14
MOST_RANGES = 1 << 17
# Rows numbered by one task.
NUMBERED_ROWS = 20_000


@dataclass
class Ranges:
    """Contiguous hash ranges in order: first hash, hash bits fixed, bytes, and whether one group fills the range."""

    start: np.ndarray
    bits: np.ndarray
    size: np.ndarray
    atomic: np.ndarray

    def __post_init__(self) -> None:
        self.ends = np.concatenate([[0], np.cumsum(self.size)])


def _whole_cuts(ranges: Ranges, capacity: int, shards: int) -> list[int]:
    """Greedy cuts (as range numbers) when no range may be divided; the last is the number of ranges if all fit."""
    cuts, at = [], 0
    for _ in range(shards):
        at = int(np.searchsorted(ranges.ends, ranges.ends[at] + capacity, side="right")) - 1
        cuts.append(at)
    return cuts


def _free_cuts(ranges: Ranges, capacity: int, shards: int) -> list[int]:
    """Greedy cuts (as byte positions) when all but atomic ranges may be divided anywhere."""
    cuts, at, total = [], 0, int(ranges.ends[-1])
    for _ in range(shards):
        at = min(at + capacity, total)
        inside = int(np.searchsorted(ranges.ends, at, side="right")) - 1
        if at < total and ranges.atomic[inside]:
            at = int(ranges.ends[inside])
        cuts.append(at)
    return cuts


def _smallest(fits, low: int, high: int) -> int:
    """The smallest capacity in [low, high] that fits; ``high`` must fit."""
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def _search(ranges: Ranges, shards: int) -> tuple[int, np.ndarray]:
    """The best capacity when ranges stay whole, and which ranges must be split before it is exact."""
    total, count = int(ranges.ends[-1]), len(ranges.size)
    least = -(-total // shards)
    high = _smallest(lambda c: _whole_cuts(ranges, c, shards)[-1] == count, least, total)
    low = _smallest(lambda c: _free_cuts(ranges, c, shards)[-1] == total, least, high)
    unsure = np.zeros(count, dtype=bool)
    for first, last in zip(_whole_cuts(ranges, low, shards)[:-1], _free_cuts(ranges, high, shards)[:-1], strict=True):
        end = int(np.searchsorted(ranges.ends, last, side="left"))
        unsure[first:end] = True
    return high, unsure & ~ranges.atomic if low < high else np.zeros(count, dtype=bool)


def _histogram(groups: DataFrame, bits: int) -> Ranges:
    """Bytes by range of the leading ``bits`` of the signed 64-bit hash ``key``."""
    found = (
        groups.groupBy(F.shiftright("key", 64 - bits).alias("range"))
        .agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high"))
        .orderBy("range")
        .toPandas()
    )
    start = found["range"].to_numpy(np.int64) << np.int64(64 - bits)
    return Ranges(
        start, np.full(len(found), bits), found["size"].to_numpy(np.int64), (found["low"] == found["high"]).to_numpy(bool)
    )


def shard_cuts(groups: DataFrame, shards: int = SHARDS, first_bits: int = FIRST_BITS) -> list[int]:
    """First hashes of the shards after the first, for rows (key, size); rows with one key stay together.

    The largest shard is as small as any contiguous partition in key order allows. Fewer cuts than
    ``shards`` - 1 come back when fewer shards suffice at that capacity, and none for an empty table.
    """
    ranges = _histogram(groups, first_bits)
    if not len(ranges.size):
        return []
    while True:
        capacity, unsure = _search(ranges, shards)
        if not unsure.any():
            break
        parts = [Ranges(*(a[~unsure] for a in (ranges.start, ranges.bits, ranges.size, ranges.atomic)))]
        for bits in np.unique(ranges.bits[unsure]):
            starts = ranges.start[unsure & (ranges.bits == bits)]
            more = max(1, int(np.log2(MOST_RANGES / len(starts))))
            shift = 64 - int(bits)
            chosen = groups.sparkSession.createDataFrame([(int(s) >> shift,) for s in starts], "wanted bigint")
            inside = groups.join(F.broadcast(chosen), F.shiftright("key", shift) == F.col("wanted"), "left_semi")
            parts.append(_histogram(inside, min(64, int(bits) + more)))
        order = np.argsort(np.concatenate([p.start for p in parts]), kind="stable")
        ranges = Ranges(*(np.concatenate([getattr(p, a) for p in parts])[order] for a in ("start", "bits", "size", "atomic")))
    cuts = _whole_cuts(ranges, capacity, shards)
    return [int(ranges.start[c]) for c in cuts if c < len(ranges.size)]


def text_key(text: str = "text") -> Column:
    """Hash by which equal texts stay together; null counts as the empty text."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def text_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of the text plus one, so that empty documents count too."""
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + 1


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard) to every row of ``documents``.

    Rows need doc_id, size and key; other columns pass through. Rows with equal keys share a shard.
    Slots follow a hash of doc_id, which mixes the order of documents inside a shard; repeated rows
    get slots of their own. An empty table gives an empty result.
    """
    cuts = shard_cuts(documents.select("key", "size"), shards)
    shard = sum((F.when(F.col("key") >= F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0))
    rows = documents.withColumn("shard", shard.cast("int"))
    parts = max(1, rows.count() // (shards * NUMBERED_ROWS))
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    # One row for each NUMBERED_ROWS documents, so it can be broadcast.
    counts = rows.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.selectExpr(
        "shard", "_part", "sum(_rows) OVER (PARTITION BY shard ORDER BY _part) - _rows AS _before"
    )
    numbered = rows.selectExpr("*", "row_number() OVER (PARTITION BY shard, _part ORDER BY doc_id, key) - 1 AS _at")
    return (
        numbered.join(F.broadcast(offsets), ["shard", "_part"])
        .withColumn("slot", F.col("_before") + F.col("_at"))
        .drop("_part", "_before", "_at")
    )


def shard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of every document; the law is ``bytes``: shards have near equal sizes."""
    documents = read_table(spark, base_dir, "documents")
    rows = materialise(
        documents.select(
            "doc_id",
            text_bytes().alias("size"),
            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
            text_key().alias("key"),
        ),
        "shard-rows",
    )
    return assign_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
