"""Small documents for the tests, odd rows included. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = ["amber", "birch", "cedar", "delta", "ember", "fjord", "grove", "heath", "inlet", "jetty", "knoll", "ledge"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None], **columns: list) -> DataFrame:
    """Documents numbered from 0 with the given texts; lang and source may be given by row."""
    lang = columns.get("lang", ["en"] * len(texts))
    source = columns.get("source", ["a"] * len(texts))
    rows = [(i, t, lang[i], source[i], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def stored(df: DataFrame, folder, table: str = "documents") -> str:
    """Writes a table and returns the folder that holds it."""
    df.write.mode("overwrite").parquet(str(folder / f"{table}.parquet"))
    return str(folder)
