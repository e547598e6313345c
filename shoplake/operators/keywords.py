"""Search phrases -> keywords -> keyword statistics.

Tokenisation of a lower-cased phrase:

* every maximal run of letters and digits outside the Han script is a word;
* inside every maximal run of Han characters, every occurrence of a dictionary
  term is a token (overlaps included), and each Han character covered by no
  occurrence is a token on its own;
* all other characters only separate.

Everything runs as JVM expressions and joins: runs come from
``regexp_extract_all`` with their offsets recovered by a left-to-right
``locate`` fold; dictionary matching explodes each Han run's substrings up to
the longest term and equi-joins them with the dictionary (broadcast when its
size is checked to be bounded); coverage is a running maximum over a phrase's
matches, partitioned by the phrase's unique log_offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.joins import broadcast_if_bounded

WORD_RUN = r"([\p{L}\p{N}&&[^\p{IsHan}]]+)"
HAN_RUN = r"(\p{IsHan}+)"
HAN_TERM = r"^\p{IsHan}+$"
MAX_BROADCAST_TERMS = 2_000_000
KEYWORD_WINDOW = "10 seconds"
SEARCH_SOURCE = "search"


def search_phrases(pages: DataFrame) -> DataFrame:
    """(log_offset, ts, phrase): lower-cased items of pages reached from the search page.

    Works on streaming DataFrames.
    """
    hits = pages.filter((F.col("last_page_id") == "search") & F.col("item").isNotNull())
    return hits.select("log_offset", "ts", F.lower("item").alias("phrase"))


def _runs_with_offsets(text: Column, pattern: str) -> Column:
    """ARRAY<STRUCT<pos INT (0-based), run STRING>> of the regex's maximal runs, left to right."""
    runs = F.regexp_extract_all(text, F.lit(pattern), 1)
    init = F.struct(
        F.array().cast("array<struct<pos:int,run:string>>").alias("out"), F.lit(1).cast("int").alias("start")
    )

    def fold(acc: Column, run: Column) -> Column:
        at = F.call_function("locate", run, text, acc["start"])
        return F.struct(
            F.array_append(acc["out"], F.struct((at - 1).cast("int").alias("pos"), run.alias("run"))).alias("out"),
            (at + F.length(run)).cast("int").alias("start"),
        )

    return F.aggregate(runs, init, fold, lambda acc: acc["out"])


def han_terms(term_dict: DataFrame) -> DataFrame:
    """Distinct lower-cased dictionary terms made only of Han characters (others never match inside a Han run)."""
    return (
        term_dict.select(F.lower("term").alias("term"))
        .filter(F.col("term").rlike(HAN_TERM))
        .distinct()
    )


def longest_term(terms: DataFrame) -> int:
    """Length of the longest term (one tiny aggregate over the dictionary)."""
    n = terms.agg(F.max(F.length("term"))).first()[0]
    return int(n or 0)


def search_tokens(phrases: DataFrame, term_dict: DataFrame) -> DataFrame:
    """One row per token occurrence: (log_offset, pos, token, ts)."""
    words = phrases.select(
        "log_offset", "ts", F.explode(_runs_with_offsets(F.col("phrase"), WORD_RUN)).alias("r")
    ).select("log_offset", F.col("r.pos").alias("pos"), F.col("r.run").alias("token"), "ts")

    runs = phrases.select(
        "log_offset", "ts", F.explode(_runs_with_offsets(F.col("phrase"), HAN_RUN)).alias("r")
    ).select("log_offset", "ts", F.col("r.pos").alias("run_pos"), F.col("r.run").alias("run"))

    chars = runs.select(
        "log_offset", "ts", "run_pos", F.posexplode(F.regexp_extract_all("run", F.lit(r"(\p{IsHan})"), 1)).alias("i", "ch")
    ).select(
        "log_offset", "ts", (F.col("run_pos") + F.col("i")).cast("int").alias("pos"),
        F.lit(1).alias("kind"), F.lit(None).cast("int").alias("last_pos"), F.col("ch").alias("token"),
    )

    terms = han_terms(term_dict)
    longest = longest_term(terms)
    if longest > 0:
        n = F.length("run")
        candidates = (
            runs.withColumn("i", F.explode(F.sequence(F.lit(0), n - 1)))
            .withColumn("l", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), n - F.col("i")))))
            .select("log_offset", "ts", (F.col("run_pos") + F.col("i")).cast("int").alias("pos"), "l",
                    F.substring("run", F.col("i") + 1, F.col("l")).alias("sub"))
        )
        dictionary = broadcast_if_bounded(terms, MAX_BROADCAST_TERMS)
        matches = candidates.join(dictionary, candidates["sub"] == dictionary["term"], "inner").select(
            "log_offset", "ts", "pos", F.lit(0).alias("kind"), (F.col("pos") + F.col("l") - 1).cast("int").alias("last_pos"),
            F.col("term").alias("token"),
        )
        marks = matches.unionByName(chars)
    else:
        marks = chars
    w = Window.partitionBy("log_offset").orderBy("pos", "kind").rowsBetween(Window.unboundedPreceding, 0)
    covered_to = F.max("last_pos").over(w)
    judged = marks.withColumn("_covered_to", covered_to)
    han_tokens = judged.filter(
        (F.col("kind") == 0) | F.col("_covered_to").isNull() | (F.col("_covered_to") < F.col("pos"))
    ).select("log_offset", "pos", "token", "ts")
    return words.unionByName(han_tokens)


def keyword_stats(tokens: DataFrame, window: str = KEYWORD_WINDOW) -> DataFrame:
    """Token counts per tumbling window and keyword; ts is the earliest phrase time.

    Works on streaming DataFrames (watermark on ts, append mode).
    """
    w = F.window("ts", window)
    agg = tokens.groupBy(w.alias("w"), F.col("token").alias("keyword")).agg(
        F.count(F.lit(1)).alias("ct"), F.min("ts").alias("ts")
    )
    return agg.select(
        "keyword", "ct", F.lit(SEARCH_SOURCE).alias("source"), F.col("w.start").alias("stt"),
        F.col("w.end").alias("edt"), "ts",
    )


def running_keyword_counts(tokens: DataFrame) -> DataFrame:
    """Unwindowed count per keyword. Works on streaming DataFrames (update or complete mode)."""
    return tokens.groupBy(F.col("token").alias("keyword")).agg(F.count(F.lit(1)).alias("ct"))
