"""Words of whole texts as arrays of 64-bit hashes, computed without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Bytes hashed at once; longer texts are cut at white space.
BLOCK_BYTES = 1 << 19
BATCH_BYTES = 4 << 20
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
BASE = 0x9E3779B97F4A7C15 | 1
_LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def bound_batches(spark: SparkSession) -> None:
    """Makes the session hand texts to Python in batches of about BATCH_BYTES.

    By default a batch has 10,000 rows, however long; the JVM and the Python worker of every task each hold one.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def scramble(keys: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit keys that spreads them evenly."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and its inverse modulo 2 ** 64 for i below ``length``."""
    size = 1 << max(16, int(length - 1).bit_length())
    if size not in _powers:
        _powers.clear()
        inverse = pow(BASE, -1, 1 << 64)
        _powers[size] = tuple(
            np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, b, dtype=np.uint64)]), dtype=np.uint64)
            for b in (BASE, inverse)
        )
    return _powers[size]


def _hash_block(data: bytes, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word in ``data``."""
    letters = np.frombuffer(data, dtype=np.uint8)
    inside = np.concatenate([[False], ~breaks[letters], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _power_tables(len(letters))
    sums = np.zeros(len(letters) + 1, dtype=np.uint64)
    np.cumsum(_LETTERS[letters] * powers[: len(letters)], out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64)), starts


def word_hashes(texts: list[bytes], breaks: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words ``[^\\x20\\x09-\\x0D]+`` of all texts in a row, and the number of words of each text.

    ``breaks`` tells for each byte whether it parts words; a line feed must.
    """
    data = b"\n".join(texts)
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = at + BLOCK_BYTES
        if end < len(data):
            letters = np.frombuffer(data, dtype=np.uint8, count=BLOCK_BYTES, offset=at)
            spaces = np.flatnonzero(breaks[letters])
            while not len(spaces):  # a word longer than a block
                rest = np.frombuffer(data, dtype=np.uint8, count=min(BLOCK_BYTES, len(data) - end), offset=end)
                spaces = np.flatnonzero(breaks[rest]) + end - at if len(rest) else np.array([len(data) - at])
                end += len(rest)
            end = at + int(spaces[-1])
        found, begin = _hash_block(data[at:end], breaks)
        hashes.append(found)
        starts.append(begin + at)
        at = max(end, at + 1)
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts), dtype=np.int64)
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    return np.concatenate(hashes), np.diff(np.searchsorted(np.concatenate(starts), bounds))


def packs(texts: pa.Array, lower: bool, most: int = 1 << 21) -> Iterator[tuple[int, list[bytes]]]:
    """Groups neighbouring texts into lists of about ``most`` bytes, each with the place of its first text.

    Null counts as the empty text; ``lower`` turns A-Z into lower case. Texts become Python objects only
    as they are needed.
    """
    pack, size, first = [], 0, 0
    for i in range(len(texts)):
        data = (texts[i].as_py() or "").encode("utf-8", "surrogatepass")
        pack.append(data.lower() if lower else data)
        size += len(data)
        if size >= most:
            yield first, pack
            pack, size, first = [], 0, i + 1
    if pack:
        yield first, pack


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words that start at each position; the last ``length`` - 1 positions have none."""
    count = max(0, len(words) - length + 1)
    keys = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        keys = keys * np.uint64(BASE) + words[i : i + count]
    return scramble(keys)


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Which of ``buckets`` even ranges of the 64-bit key space each key is in."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
