"""Mixes sources to target weights by hash thresholds, without sorting documents.

Words are summed by source and hash range. For each source the range in which its target falls is
found from the running sum, and only that range is summed again in finer steps. A document is taken
when its hash lies below its source's threshold, so a smaller target always takes a subset of a larger one.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import materialise
from shoplake.sources.tables import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
STEP_BITS = 12
FIRST_HASH = -(1 << 63)


def source_targets(
    sizes: list[tuple[str | None, int]], weights=WEIGHTS, share: float = SHARE, repeats: int = MOST_REPEATS
) -> dict[str | None, float]:
    """Words wanted of each source.

    ``share`` times all words are dealt out by weight (weights repeat over the sources in code-point
    order, null last). A target stops at ``repeats`` times its source; what it leaves goes to the
    others by weight until none is above.
    """
    ordered = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = dict(zip((s for s, _ in ordered), cycle(weights), strict=False))
    limit = {s: float(repeats * size) for s, size in ordered}
    left, full, still = share * sum(size for _, size in ordered), {}, set(weight)
    while still:
        unit = left / sum(weight[s] for s in still)
        over = {s for s in still if unit * weight[s] > limit[s]}
        if not over:
            return full | {s: unit * weight[s] for s in still}
        full |= {s: limit[s] for s in over}
        left -= sum(limit[s] for s in over)
        still -= over
    return full


def _thresholds(rows: DataFrame, wanted: dict[str | None, float]) -> dict[str | None, tuple[int, bool]]:
    """For each source the hash below which documents hold ``wanted`` words, and whether the document at it is taken too."""
    spark, found = rows.sparkSession, {s: (FIRST_HASH, False) for s in wanted}
    open_ranges = [(s, 0, float(w)) for s, w in wanted.items() if w > 0]
    bits = 0
    while open_ranges:
        # One row for each source.
        edges = F.broadcast(spark.createDataFrame(open_ranges, "edge_source string, edge bigint, wanted double"))
        inside = F.col("source").eqNullSafe(F.col("edge_source"))
        if bits:
            inside &= F.shiftright("hash", 64 - bits) == F.col("edge")
        bits = min(64, bits + STEP_BITS)
        step = F.shiftright("hash", 64 - bits) if bits < 64 else F.col("hash")
        sums = (
            rows.join(edges, inside)
            .groupBy("source", "wanted", step.alias("range"))
            .agg(F.sum("size").alias("size"), F.min("hash").alias("low"), F.max("hash").alias("high"))
            .selectExpr("*", "sum(size) OVER (PARTITION BY source ORDER BY range) - size AS before")
            .where("before <= wanted AND before + size > wanted")
            .collect()
        )
        open_ranges = []
        for r in sums:
            rest = r["wanted"] - r["before"]
            if r["low"] == r["high"]:
                found[r["source"]] = (r["low"], rest > r["size"] / 2)
            else:
                open_ranges.append((r["source"], r["range"], rest))
    return found


def mix_plan(rows: DataFrame) -> DataFrame:
    """What the mix takes of each source of (source, size, hash): one row for each, small enough to broadcast.

    Columns: _source, source_size, target, _whole (times that every document is taken) and the hash up to
    which documents are taken once more. Every source comes within half a document of its target. Null is a
    source of its own.
    """
    sizes = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(list(sizes.items()))
    whole = {s: int(targets[s] // sizes[s]) if sizes[s] else 0 for s in targets}
    edges = _thresholds(rows, {s: targets[s] - whole[s] * sizes[s] for s in targets})
    return rows.sparkSession.createDataFrame(
        [(s, int(sizes[s]), float(targets[s]), whole[s], *edges[s]) for s in targets],
        "_source string, source_size bigint, target double, _whole int, _edge bigint, _take_edge boolean",
    )


def copies(plan: DataFrame, rows: DataFrame) -> DataFrame:
    """Joins rows (source, hash) with the plan and adds ``copies``, how often each is taken; other columns pass through.

    Documents without words may be taken or not; rows that repeat a doc_id are taken alike.
    """
    taken = (F.col("hash") < F.col("_edge")) | (F.col("_take_edge") & (F.col("hash") == F.col("_edge")))
    return (
        rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", F.col("_whole") + taken.cast("int"))
        .drop("_source", "_whole", "_edge", "_take_edge")
    )


def word_count(text: str = "text") -> F.Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_rows(documents: DataFrame) -> DataFrame:
    """The narrow rows that a plan is made from; the hash of the id decides, so copies of a text spread evenly."""
    return documents.select("doc_id", "source", word_count().alias("size"), F.xxhash64("doc_id").alias("hash"))


def mixed(documents: DataFrame) -> DataFrame:
    """The documents that the mix takes, with all their columns; one taken twice gives two rows."""
    plan = mix_plan(materialise(mix_rows(documents), "mix-rows"))
    rows = documents.select(F.struct("*").alias("document"), "source", F.xxhash64("doc_id").alias("hash"))
    repeated = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return copies(plan, rows).where("copies > 0").select("document", repeated).select("document.*")


def mix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with the size and target of its source."""
    rows = materialise(mix_rows(read_table(spark, base_dir, "documents")), "mix-rows")
    return copies(mix_plan(rows), rows).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
