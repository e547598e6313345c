"""The table mirror over made-up changes: any order of reading and delivery leaves the newest rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shoplake.sources.tables import DB_CHANGES
from shoplake.streaming.table_mirror import TableMirror, id_ranges

AT = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def change(seq: int, op: str, key: int | str, value: int, table: str = "a") -> tuple:
    image = json.dumps({"id": key, "v": value})
    return seq, AT, f"s.shop.{table}", op, image if op == "DELETE" else None, None if op == "DELETE" else image


# Before the mirror starts, rows 1 to 4 and a row with a text id exist.
DELIVERED = [change(11, "UPDATE", 1, 11), change(12, "DELETE", 2, 0), change(13, "CREATE", 9, 13), change(14, "UPDATE", 3, 14), change(15, "DELETE", 9, 0), change(16, "UPDATE", 1, 16, "b")]
LIVE = {
    10: {("a", "1"): 1, ("a", "2"): 2, ("a", "3"): 3, ("a", "4"): 4, ("a", "x"): 5, ("b", "1"): 6},
    14: {("a", "1"): 11, ("a", "3"): 14, ("a", "4"): 4, ("a", "9"): 13, ("a", "x"): 5, ("b", "1"): 6},
}
NEWEST = {("a", "1"): 11, ("a", "3"): 14, ("a", "4"): 4, ("a", "x"): 5, ("b", "1"): 16}


@pytest.mark.parametrize(("moment", "read_first"), [(10, True), (10, False), (14, True), (14, False)])
def test_newest_rows_win(spark, tmp_path, moment, read_first):
    asked = []

    def live(condition):
        asked.append(condition)
        rows = [(t, i, {"id": i, "v": str(v)}) for (t, i), v in LIVE[moment].items()]
        return spark.createDataFrame(rows, "table_name string, id string, row map<string,string>").where(condition), moment

    def deliver(part):
        spark.createDataFrame(part, DB_CHANGES).write.mode("append").parquet(f"{tmp_path}/feed")
        stream = spark.readStream.schema(DB_CHANGES).parquet(f"{tmp_path}/feed")
        TableMirror(spark, f"{tmp_path}/mirror").follow(stream).awaitTermination()

    mirror, ranges = TableMirror(spark, f"{tmp_path}/mirror"), id_ranges(spark.createDataFrame([("1",), ("2",), ("3",), ("4",), ("x",)], "id string"), 2)
    assert len(ranges) == 2
    if read_first:
        mirror.read_range(0, ranges[0], live)
    deliver(DELIVERED[:3])
    deliver(DELIVERED[2:])
    resumed = TableMirror(spark, f"{tmp_path}/mirror")
    assert resumed.read_ranges(ranges, live) == 2 - read_first
    assert resumed.read_ranges(ranges, live) == 0 and len(asked) == 2
    found = resumed.rows().select("table_name", "id", F.col("row")["v"].cast("int").alias("v")).collect()
    assert {(r["table_name"], r["id"]): r["v"] for r in found} == NEWEST and len(found) == len(NEWEST)
