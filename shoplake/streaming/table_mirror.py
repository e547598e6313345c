"""Mirrors the tables of a running database: existing rows are read range by range while changes stream in.

Every stored row carries the position in the change feed that it reflects: a change its own, a row read from a
live table the position at which its range was read. The newest position of each row wins, so a range that is
read late never undoes a newer change, whatever comes first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.operators import changes as ch
from shoplake.sources.tables import read_if_written

ROW = "table_name string, id string, position bigint, exists boolean, row map<string,string>"
# Reads the live rows (table_name, id, row) that meet a condition on id, with the position of the feed at that moment.
ReadRange = Callable[[Column], tuple[DataFrame, int]]


def id_ranges(ids: DataFrame, ranges: int) -> list[Column]:
    """Conditions that split the column ``id`` into ranges of about equal size; together they hold for every row."""
    number = F.col("id").try_cast("bigint")
    shares = [i / ranges for i in range(1, ranges)]
    numbers = ids.select(number.cast("double").alias("id")).where("id is not null")
    cuts = sorted({int(cut) for cut in numbers.approxQuantile("id", shares, 0.01)}) if shares else []
    if not cuts:
        return [F.lit(True)]
    inner = [(number >= low) & (number < high) for low, high in pairwise(cuts)]
    return [number.isNull() | (number < cuts[0]), *inner, number >= cuts[-1]]


class TableMirror:
    """The mirror under ``root``, a folder that the whole cluster can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def follow(self, changes: DataFrame) -> StreamingQuery:
        """Takes in the changes that have arrived on a stream, then stops; call it again at any time."""
        writer = ch.change_envelopes(changes).writeStream.foreachBatch(self._apply)
        return writer.option("checkpointLocation", f"{self.root}/checkpoint").trigger(availableNow=True).start()

    def _apply(self, envelopes: DataFrame, batch_id: int) -> None:
        rows = envelopes.select("table_name", ch.image_key().alias("id"), F.col("seq").alias("position"), (F.col("type") != "delete").alias("exists"), F.col("after").alias("row"))
        self._newest(rows).write.mode("overwrite").parquet(f"{self.root}/changes/batch_id={batch_id}")

    def read_range(self, number: int, condition: Column, read: ReadRange) -> bool:
        """Copies one range of the live tables; False if an earlier run has already finished it.

        A range counts as finished once its number is stored; one that was broken off is read again.
        """
        finished = read_if_written(self.spark, f"{self.root}/finished")
        if finished is not None and not finished.where(F.col("number") == number).isEmpty():
            return False
        rows, position = read(condition)
        copied = rows.select("table_name", "id", F.lit(position).cast("bigint").alias("position"), F.lit(True).alias("exists"), "row")
        copied.write.mode("overwrite").parquet(f"{self.root}/ranges/number={number}")
        self.spark.range(number, number + 1).toDF("number").write.mode("append").parquet(f"{self.root}/finished")
        return True

    def read_ranges(self, conditions: Sequence[Column], read: ReadRange) -> int:
        """Copies all ranges that are not finished yet and returns how many those were."""
        return sum(self.read_range(number, condition, read) for number, condition in enumerate(conditions))

    @staticmethod
    def _newest(rows: DataFrame) -> DataFrame:
        newest = rows.groupBy("table_name", "id").agg(F.max_by(F.struct("position", "exists", "row"), "position").alias("r"))
        return newest.select("table_name", "id", "r.*")

    def rows(self) -> DataFrame:
        """The mirrored rows of all tables: table_name, id, row."""
        stored = self.spark.createDataFrame([], ROW)
        for part in ("ranges", "changes"):
            found = read_if_written(self.spark, f"{self.root}/{part}")
            stored = stored if found is None else stored.unionByName(found.select(stored.columns))
        return self._newest(stored).where("exists").select("table_name", "id", "row")
