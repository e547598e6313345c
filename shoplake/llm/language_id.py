"""Language identification with character n-gram models.

One interpolated Kneser-Ney model per language is counted in Spark from labelled documents. The
models share sorted arrays of n-gram keys, with one column of log probabilities for each language,
so that one binary search scores a character in all languages. A text gets the language with the
lowest cross-entropy per character, and is rejected when even that is far above what labelled texts
of the language show.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.words import bound_batches
from shoplake.sources.tables import read_table

ORDER = 4
# Limits for rejection come from all labelled documents, scored in so many parts, each by models that have not counted it.
PARTS = 5
# Texts turned into codes at once, and characters scored at once.
TEXTS_AT_ONCE = 256
BLOCK_CHARS = 1 << 19
EDGE, SPACE = 1, 32
# Bits by which a text may exceed the worst labelled text before it is rejected.
MARGIN_BITS = 1.0
UNKNOWN = "und"
RESULT = "lang_pred string, score double, bits double, rejected boolean"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """16-bit code of every character below 65536: itself for letters, a space for the rest."""
    return np.array([c if chr(c).isalpha() else SPACE for c in range(1 << 16)], dtype=np.uint16)


def text_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the lower-cased letters of all texts in a row, and the position where each text starts.

    Runs of other characters become one space. Each text begins with ORDER - 1 edge marks, so no
    n-gram spans two texts.
    """
    lower = [t.lower() for t in texts]
    pad = ORDER - 1
    points = np.frombuffer(("\0" * pad + ("\0" * pad).join(lower)).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    starts = np.cumsum([0] + [len(t) + pad for t in lower[:-1]])
    codes = _letters()[np.minimum(points, 0xFFFF)]
    for high in np.unique(points[points > 0xFFFF]):
        codes[points == high] = 0xF000 | (int(high) & 0xFFF) if chr(high).isalpha() else SPACE
    for i in range(pad):
        codes[starts + i] = EDGE
    keep = codes != SPACE
    keep[1:] |= codes[:-1] > SPACE
    return codes[keep], np.concatenate([[0], np.cumsum(keep)])[starts]


def ngram_keys(codes: np.ndarray, order: int) -> np.ndarray:
    """The n-gram that ends at each position, packed into 64 bits with the last character lowest."""
    keys = codes.astype(np.uint64)
    for back in range(1, order):
        keys[back:] |= codes[:-back].astype(np.uint64) << np.uint64(16 * back)
    return keys


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``wanted`` in the sorted ``keys``, and which of them are there."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Level:
    """N-grams of one length: sorted keys with log2 probabilities, sorted contexts with log2 back-off weights."""

    keys: np.ndarray
    logp: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


@dataclass
class LanguageModels:
    """Models of all languages over shared arrays; columns follow ``languages``."""

    languages: list[str]
    levels: list[Level] = field(default_factory=list)
    floor: float = -16.0
    limits: np.ndarray | None = None

    def log2(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """log2 probability of the last character of each n-gram, for every language."""
        if not order:
            return np.full((len(keys), len(self.languages)), self.floor, dtype=np.float32)
        level = self.levels[order - 1]
        at, found = _find(level.keys, keys)
        result = level.logp[at] if len(level.keys) else np.zeros((len(keys), len(self.languages)), dtype=np.float32)
        if not found.all():
            missing = keys[~found]
            shorter = self.log2(missing & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
            at, known = _find(level.contexts, missing >> np.uint64(16))
            if known.any():
                shorter[known] += level.backoff[at[known]]
            result[~found] = shorter
        return result

    def bits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text in every language, and the number of characters; 0 without letters."""
        codes, starts = text_codes(texts)
        keys = ngram_keys(codes, ORDER)
        sums = np.zeros((len(texts), len(self.languages)))
        for begin in range(0, len(codes), BLOCK_CHARS):
            end = min(begin + BLOCK_CHARS, len(codes))
            scores = self.log2(keys[begin:end])
            scores[codes[begin:end] == EDGE] = 0
            first, last = np.searchsorted(starts, [begin, end - 1], side="right") - 1
            cuts = np.maximum(starts[first : last + 1] - begin, 0)
            sums[first : last + 1] -= np.add.reduceat(scores, cuts, axis=0, dtype=np.float64)
        lengths = np.diff(np.append(starts, len(codes))) - (ORDER - 1)
        letters = np.add.reduceat(codes > SPACE, starts)
        lengths = np.where(letters > 0, lengths, 0)
        return sums / np.maximum(lengths, 1)[:, None], lengths

    def identify(self, texts: list[str | None]) -> pd.DataFrame:
        """Language, confidence, bits per character and rejection of each text."""
        texts = [t or "" for t in texts]
        if not texts or not self.languages:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0, "bits": 0.0, "rejected": True})
        bits, lengths = self.bits(texts)
        best = bits.argmin(axis=1)
        lowest = bits[np.arange(len(texts)), best]
        # Characters of a text are not independent; the square root keeps long texts from being all certain.
        score = 1 / np.exp2((lowest[:, None] - bits) * np.sqrt(lengths)[:, None] * 2).sum(axis=1)
        rejected = lengths == 0
        if self.limits is not None:
            rejected |= lowest > self.limits[best] + self.floor / -np.sqrt(np.maximum(lengths, 1))
        names = np.where(lengths > 0, np.array(self.languages, dtype=object)[best], UNKNOWN)
        return pd.DataFrame(
            {"lang_pred": names, "score": np.where(lengths > 0, score, 0.0), "bits": np.where(lengths > 0, lowest, 0.0), "rejected": rejected}
        )


def _kneser_ney(counts: list[pd.DataFrame], languages: list[str]) -> LanguageModels:
    """Interpolated Kneser-Ney probabilities from counts (lang, key, n) of the longest n-grams."""
    models = LanguageModels(languages)
    width = len(languages)
    top = np.unique(np.concatenate([c["key"].to_numpy(np.uint64) for c in counts]))
    table = np.zeros((len(top), width))
    for i, c in enumerate(counts):
        table[np.searchsorted(top, c["key"].to_numpy(np.uint64)), i] = c["n"]
    tables = [(top, table)]
    for order in range(ORDER - 1, 0, -1):  # how many characters come before each shorter n-gram
        keys, table = tables[0]
        shorter, back = np.unique(keys & np.uint64((1 << 16 * order) - 1), return_inverse=True)
        continued = np.zeros((len(shorter), width))
        np.add.at(continued, back, table > 0)
        tables.insert(0, (shorter, continued))
    lower = None
    for order, (keys, table) in enumerate(tables, start=1):
        once, twice = (table == 1).sum(axis=0), (table == 2).sum(axis=0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        contexts, back = np.unique(keys >> np.uint64(16), return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), width))
        np.add.at(total, back, table)
        np.add.at(kinds, back, table > 0)
        backoff = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        if lower is None:
            shorter = np.full((len(keys), width), 2.0**models.floor)
        else:
            shorter = lower[np.searchsorted(tables[order - 2][0], keys & np.uint64((1 << 16 * (order - 1)) - 1))]
        lower = np.maximum(table - discount, 0) / np.maximum(total[back], 1) + backoff[back] * shorter
        models.levels.append(Level(keys, np.log2(lower).astype(np.float32), contexts, np.log2(backoff).astype(np.float32)))
    return models


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        frame = batch.to_pandas()
        for (lang, part, _), texts in frame.groupby(["lang", "part", frame.index // TEXTS_AT_ONCE])["text"]:
            codes, _ = text_codes(texts.tolist())
            keys, n = np.unique(ngram_keys(codes, ORDER)[codes != EDGE], return_counts=True)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(keys), "part": pa.array([part] * len(keys), pa.int32()), "key": keys.view(np.int64), "n": n})


def train(labelled: DataFrame) -> LanguageModels:
    """Fits models to all rows (doc_id, text, lang).

    Rows without text or lang are skipped; without any labelled row the result knows no language and rejects
    every text. The driver gets one row for each n-gram of a language and part, not the documents.
    """
    bound_batches(labelled.sparkSession)
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)).cast("int")
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", part.alias("part"), "text")
    languages = sorted(r["lang"] for r in labelled.select("lang").distinct().collect())
    if not languages:
        return LanguageModels([])
    counted = (
        labelled.mapInArrow(_count, "lang string, part int, key bigint, n bigint")
        .groupBy("lang", "part", "key").agg(F.sum("n").alias("n")).toArrow()
    )
    # As columns of numbers the counts take a fraction of the memory of rows.
    counts = counted.set_column(0, "lang", counted["lang"].dictionary_encode()).to_pandas()
    del counted
    counts["key"] = counts["key"].to_numpy(np.int64).view(np.uint64)

    def fit(without: int | None = None) -> LanguageModels:
        used = counts[counts["part"] != without]
        return _kneser_ney([used[used["lang"] == lang].groupby("key", as_index=False)["n"].sum() for lang in languages], languages)

    def bits(k: int) -> DataFrame:
        found = identify(fit(k))("text").alias("found")
        return labelled.where(F.col("part") == k).select("lang", found).where("lang = found.lang_pred").select("lang", "found.bits")

    # Rounded, so that Spark keeps few different values for the exact percentile.
    unseen = reduce(DataFrame.unionByName, [bits(int(k)) for k in sorted(set(counts["part"]))]) if len(counts) else None
    worst = F.expr("percentile(round(bits, 3), 0.999)").alias("bits")
    limits = {r["lang"]: r["bits"] for r in unseen.groupBy("lang").agg(worst).collect()} if unseen is not None else {}
    models = fit()
    models.limits = np.array([limits.get(lang, -models.floor) + MARGIN_BITS for lang in languages])
    return models


def identify(models: LanguageModels):
    """A column function: struct (lang_pred, score, bits, rejected) of a text column.

    Null and texts without letters give ``und`` with score 0 and are rejected. A tie goes to the
    language whose name comes first.
    """

    @F.pandas_udf(RESULT)
    def found(texts: pd.Series) -> pd.DataFrame:
        cuts = range(0, len(texts), TEXTS_AT_ONCE)
        parts = [models.identify(texts.iloc[i : i + TEXTS_AT_ONCE].tolist()) for i in cuts]
        return pd.concat(parts, ignore_index=True) if parts else models.identify([])

    return found


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, chosen by id, that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, with models learnt from the labelled ones that are not held out."""
    documents = read_table(spark, base_dir, "documents")
    models = train(documents.where(~held_out()))
    return documents.select("doc_id", held_out().alias("held_out"), identify(models)("text").alias("found")).select(
        "doc_id", "held_out", "found.*"
    )
