"""Exact de-duplication against a persistent index of text digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest. A new batch of documents is
reduced to one row per digest, anti-joined with the index bucket by bucket, and what is new is
appended. The index side of these joins is never shuffled again, however large it grows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import materialise, work_folder
from shoplake.sources.tables import read_table

# A digest that at least this share of a batch has is joined by broadcast; at most 1 / HOT_SHARE digests can be.
HOT_SHARE = 0.001

# What ``duplicate_report`` returns, as DuckDB SQL over the table ``documents``.
DUPLICATE_REPORT_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


class DigestIndex:
    """Digests of every text seen so far, with the id of the document that was kept for each.

    ``path`` is a folder on shared storage; an existing one is continued. ``buckets`` must stay the
    same for the life of an index: choose it so that a bucket of 40-byte rows fits one task.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int) -> None:
        self.spark = spark
        self.table = f"digest_index_{uuid.uuid4().hex}"
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        self.buckets = buckets
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, groups: DataFrame) -> None:
        """Adds the (digest, keep_id) rows whose digest the index lacks; adding a batch again changes nothing."""
        fresh = groups.select("digest", "keep_id").join(self.read(), "digest", "left_anti")
        fresh.repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def deduplicate(rows: DataFrame, index: DigestIndex) -> DataFrame:
    """Decides for each row (doc_id, digest) whether it stays, and records new digests in ``index``.

    Returns doc_id, digest, keep_id (the document that stays for this digest), group_size (rows of
    this batch with the digest) and kept. Of equal texts within a batch the largest doc_id stays;
    a text already in the index keeps the document recorded there. Rows that repeat a doc_id and a
    text are the same document and are marked alike; a null doc_id stays only if no other row has
    its text. An empty batch gives an empty result.
    """
    rows = materialise(rows.select("doc_id", "digest"), "digests")
    groups = materialise(
        rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "digest-groups",
    )
    index.append(groups)
    verdicts = index.read().join(groups.select("digest", "group_size"), "digest")
    # One text may fill a large part of the batch: such digests are few by definition and are broadcast.
    least = max(2, int(rows.count() * HOT_SHARE))
    hot = F.broadcast(materialise(verdicts.where(F.col("group_size") >= least), "hot-digests"))
    decided = rows.join(hot, "digest").unionByName(
        rows.join(hot.select("digest"), "digest", "left_anti").join(verdicts, "digest")
    )
    return decided.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def digest(text: str) -> F.Column:
    """SHA-256 of a text column in UTF-8, as 32 bytes; null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the id of the equal document that stays, starting from an empty index."""
    documents = read_table(spark, base_dir, "documents")
    rows = documents.select("doc_id", digest("text").alias("digest"))
    path = work_folder(spark, "digest-index")
    if path is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster; the index is stored there")
    index = DigestIndex(spark, path, buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))
    return deduplicate(rows, index).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
