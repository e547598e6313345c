"""Exact de-duplication: equals plain SQL, remembers earlier batches, and survives odd rows."""

from __future__ import annotations

import duckdb

from shoplake.llm import exact_dedup
from tests.llm.rows import documents, stored


def test_report_equals_sql(spark, tmp_path):
    texts = ["x y", "x y", None, "", "X y", "x y ", "long " * 5000, "long " * 5000] + ["hot"] * 40
    base = stored(documents(spark, texts), tmp_path)
    got = sorted(tuple(r) for r in exact_dedup.duplicate_report(spark, base).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{base}/documents.parquet/*.parquet')")
    assert got == sorted(con.execute(exact_dedup.DUPLICATE_REPORT_SQL).fetchall())


def test_second_batch_meets_the_first(spark, tmp_path):
    index = exact_dedup.DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    first = documents(spark, ["a", "b", "b"]).withColumn("digest", exact_dedup.digest("text"))
    assert {r.doc_id for r in exact_dedup.deduplicate(first, index).where("kept").collect()} == {0, 2}
    second = (
        documents(spark, ["b", "c", None, ""]).selectExpr("doc_id + 10 AS doc_id", "text")
        .withColumn("digest", exact_dedup.digest("text"))
    )
    got = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.deduplicate(second, index).collect()}
    assert got == {10: (2, False), 11: (11, True), 12: (13, False), 13: (13, True)}
    reopened = exact_dedup.DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    assert reopened.read().count() == 4


def test_empty_table(spark, tmp_path):
    base = stored(documents(spark, []), tmp_path)
    assert exact_dedup.duplicate_report(spark, base).count() == 0
