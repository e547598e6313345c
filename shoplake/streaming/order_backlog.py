"""Orders and money standing in each status at the end of every hour, kept as a stream.

The state of an order is its last image of each hour in which it changed. When changes arrive, the stream takes
back what the order counted for until then and adds what it counts for now, so that an order always stands in one
status with its latest amount. A change that is delivered again changes nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from decimal import Decimal

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from shoplake.functions.numbers import MONEY, MONEY_SUM
from shoplake.operators import changes as ch
from shoplake.session import work_folder
from shoplake.sources.tables import follow_table, read_if_written
from shoplake.streaming.bounce_timers import use_keyed_state

# Hours are counted from 1970 (UTC).
IMAGE = f"hour bigint, seq bigint, stands boolean, order_status string, amount {MONEY}"
MOVE = "hour bigint, order_status string, orders bigint, amount decimal(38,2)"


def moves(images: list[tuple]) -> Counter:
    """What an order adds to (hour, status, field) when it enters a status, and takes away when it leaves it."""
    found, newest, standing = Counter(), -1, None
    for hour, seq, stands, status, amount in sorted(images, key=lambda image: image[:2]):
        found[hour, None, "orders"] += 0  # the hour counts even if nothing moves
        if seq > newest:
            now = (status, amount or Decimal(0)) if stands else None
            for place, sign in ((standing, -1), (now, 1)):
                if place:
                    found[hour, place[0], "orders"] += sign
                    found[hour, place[0], "amount"] += sign * place[1]
            newest, standing = seq, now
    return found


class OrderMoves(StatefulProcessor):
    """Turns the changes of one order into moves between statuses."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.images = handle.getListState("images", IMAGE)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        known = [tuple(image) for image in self.images.get()]
        newest = {image[0]: image for image in known}
        for row in rows:
            image = tuple(row[c.split()[0]] for c in IMAGE.split(", "))
            if image[0] not in newest or image[1] > newest[image[0]][1]:
                newest[image[0]] = image
        self.images.put(list(newest.values()))
        before, now = moves(known), moves(list(newest.values()))
        for hour, status in dict.fromkeys(place[:2] for place in [*now, *before]):
            orders, amount = (now[hour, status, field] - before[hour, status, field] for field in ("orders", "amount"))
            if orders or amount or (status is None and (hour, None, "orders") not in before):
                yield Row(hour=hour, order_status=status, orders=orders, amount=Decimal(amount))

    def close(self) -> None:
        pass


class OrderBacklog:
    """The backlog under ``root``, a folder that the whole cluster can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def follow(self, changes: DataFrame, table: str = "order_info") -> StreamingQuery:
        """Takes in what has arrived on a stream of database changes, then stops; call it again at any time.

        Changes whose images give no order id count as changes of one order.
        """
        use_keyed_state(self.spark)
        rows = ch.table_changes(ch.change_envelopes(changes), table).select(
            ch.image_key().try_cast("bigint").alias("id"), F.floor(F.unix_seconds("commit_time") / 3600).alias("hour"), "seq", (F.col("type") != "delete").alias("stands"),
            F.col("after")["order_status"].alias("order_status"), F.col("after")["total_amount"].try_cast(MONEY).alias("amount"),
        )
        moved = rows.groupBy("id").transformWithState(OrderMoves(), MOVE, "Append", "None")
        writer = moved.writeStream.foreachBatch(self._write).option("checkpointLocation", f"{self.root}/checkpoint")
        return writer.trigger(availableNow=True).start()

    def _write(self, moved: DataFrame, batch_id: int) -> None:
        """Stores a batch's moves, then the totals of the hours and statuses that they change; a repeated batch replaces itself."""
        sums = moved.groupBy("hour", "order_status").agg(F.sum("orders").alias("orders"), F.sum("amount").cast(MONEY_SUM).alias("amount"))
        sums.write.mode("overwrite").parquet(f"{self.root}/moves/batch_id={batch_id}")
        changed = self.spark.read.parquet(f"{self.root}/moves/batch_id={batch_id}").groupBy("order_status").agg(F.timestamp_seconds(F.min("hour") * 3600).alias("since"))
        totals, same = self.totals(zeros=True), F.col("t.order_status").eqNullSafe(F.col("c.order_status"))
        totals.alias("t").join(changed.alias("c"), same & (F.col("t.hour") >= F.col("c.since"))).select("t.*").write.mode("overwrite").parquet(
            f"{self.root}/changed_totals/batch_id={batch_id}"
        )

    def totals(self, zeros: bool = False) -> DataFrame:
        """Orders and amount in each status at every hour's end: hour (its start), order_status, orders, amount."""
        stored = read_if_written(self.spark, f"{self.root}/moves")
        stored = self.spark.createDataFrame([], MOVE) if stored is None else stored
        moved = stored.groupBy("hour", "order_status").agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
        last = moved.agg(F.max("hour")).first()[0]
        by_status = Window.partitionBy("order_status").orderBy("hour")
        # Each total holds until the hour of the status's next move.
        until = F.coalesce(F.lead("hour").over(by_status) - 1, F.lit(last).cast("bigint"))
        standing = moved.select(
            F.sequence("hour", until).alias("hours"), "order_status",
            *[F.sum(c).over(by_status).cast(t).alias(c) for c, t in (("orders", "bigint"), ("amount", MONEY_SUM))],
        )
        running = standing.withColumn("hour", F.explode("hours"))
        running = running.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "order_status", "orders", "amount")
        return running if zeros else running.where("orders > 0")


def order_backlog(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Streams all database changes of a table folder and returns the backlog of every hour."""
    root = root or work_folder(spark, "order-backlog")
    if root is None:
        raise RuntimeError("name a folder for the backlog, or set spark.checkpoint.dir")
    backlog = OrderBacklog(spark, root)
    backlog.follow(follow_table(spark, base_dir, "db_changes")).awaitTermination()
    return backlog.totals()
