"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A tokenizer needs memory in proportion to what it encodes at once. Long texts are therefore encoded
chunk by chunk. Neighbouring chunks overlap and are spliced where both start the same pre-token:
from such a point on, what the tokenizer does depends only on the text that follows. If an overlap
holds no such point it is widened, at worst until both chunks are encoded together.

For vocabularies that drop white space no pre-token spans a space, so the tokens of a shorter text are
the sum over its words, and each distinct word is encoded once.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.sources.tables import read_table

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256
TOKEN_LIMIT = 2048
# Words that a worker remembers, and texts that it splits into words at once.
REMEMBERED_WORDS = 400_000
TEXTS_AT_ONCE = 256
VOCABULARY = "word_bpe_49k.json"


@lru_cache(maxsize=2)
def load_tokenizer(spec: str) -> Tokenizer:
    """The tokenizer described by a JSON text, without truncation or padding."""
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _starts(tokenizer: Tokenizer, text: str, begin: int, end: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Encodes text[begin:end]: where each pre-token starts, how many tokens precede it, and all tokens."""
    encoded = tokenizer.encode(text[begin:end], add_special_tokens=False)
    words = np.array(encoded.word_ids, dtype=np.int64)
    first = np.flatnonzero(np.diff(words, prepend=-1))
    offsets = np.array([o[0] for o in encoded.offsets], dtype=np.int64)[first]
    return offsets + begin, first, len(words)


def count_in_chunks(tokenizer: Tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """The number of tokens of ``text``, never encoding much more than ``chunk`` characters at once."""
    # The end of a chunk may cut a special token in two, so splices keep clear of it.
    margin = max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0) + 1
    begin, end, total, counted = 0, chunk, 0, 0
    starts, before, tokens = _starts(tokenizer, text, begin, end)
    while end < len(text):
        width = overlap
        while True:
            again = max(begin, end - width)
            next_starts, next_before, next_tokens = _starts(tokenizer, text, again, end + chunk)
            # The first pre-token of the next chunk may be the rest of a longer one.
            sure = next_starts if again == begin else next_starts[1:]
            common = np.intersect1d(sure, starts[(starts < end - margin) & (before >= counted)])
            if len(common) or again == begin:
                break
            width *= 4
        if again == begin:  # the next chunk holds all of this one
            at_next = counted
        else:
            total += int(before[np.searchsorted(starts, common[-1])]) - counted
            at_next = int(next_before[np.searchsorted(next_starts, common[-1])])
        begin, end, counted = again, end + chunk, at_next
        starts, before, tokens = next_starts, next_before, next_tokens
    return total + tokens - counted


class ShortTexts:
    """Counts the tokens of texts that are short enough to encode whole."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.words: dict[bytes, int] = {}
        pieces = tokenizer.pre_tokenizer and tokenizer.pre_tokenizer.pre_tokenize_str("a  b \n")
        self.drops_space = bool(pieces) and [span for _, span in pieces] == [(0, 1), (3, 4)]

    def _encode(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        if not self.drops_space:
            return self._encode(texts)
        split = [t.encode().split() for t in texts]
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        new = list(set().union(*split) - self.words.keys())
        self.words.update(zip(new, self._encode([w.decode() for w in new]), strict=True))
        return [sum(map(self.words.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def short_texts(spec: str) -> ShortTexts:
    return ShortTexts(load_tokenizer(spec))


def token_counter(spark: SparkSession, spec: str):
    """A column function: tokens of a text column by the tokenizer in ``spec``; null counts as empty."""
    shared = spark.sparkContext.broadcast(spec)

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task for each core
        tokenizer = load_tokenizer(shared.value)
        texts = texts.fillna("")
        long = texts.str.len() > CHUNK_CHARS
        counts = pd.Series(0, index=texts.index, dtype="int64")
        for part in np.array_split(np.flatnonzero(~long), max(1, len(texts) // TEXTS_AT_ONCE)):
            counts.iloc[part] = short_texts(shared.value).count(texts.iloc[part].tolist())
        counts[long] = [count_in_chunks(tokenizer, t) for t in texts[long]]
        return counts

    return count


def token_report(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``TOKEN_LIMIT`` tokens.

    ``tokenizer_dir`` holds the vocabulary and defaults to the environment variable TOKENIZER_DIR.
    Null and empty texts have no tokens; repeated rows are counted each.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        count = token_counter(spark, file.read())
    documents = read_table(spark, base_dir, "documents")
    counted = documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count("text").alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
