"""The order backlog over made-up changes against a plain replay, in batches with a restart and repeated deliveries."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal

from shoplake.sources.tables import DB_CHANGES
from shoplake.streaming.order_backlog import OrderBacklog

START = dt.datetime(2024, 3, 1, 22, tzinfo=dt.timezone.utc)


def change(seq: int, minute: float, op: str, order: int, status: str | None, amount: float | None, table: str = "order_info") -> tuple:
    image = json.dumps({"id": order, "order_status": status, "total_amount": amount})
    before, after = (image, None) if op == "DELETE" else (None if op == "CREATE" else image, image)
    return seq, START + dt.timedelta(minutes=minute), f"s.shop.{table}", op, before, after


def replay(rows: list[tuple]) -> set[tuple]:
    hours = [r[1].replace(minute=0, second=0) for r in rows if r[2].endswith("order_info")]
    found, hour = set(), min(hours)
    while hour <= max(hours):
        orders = {}
        for seq, at, topic, op, before, after in sorted(rows, key=lambda r: r[0]):
            if topic.endswith("order_info") and at < hour + dt.timedelta(hours=1):
                image = json.loads(after or before)
                orders[image["id"]] = None if op == "DELETE" else image
        sums = defaultdict(lambda: [0, Decimal(0)])
        for image in filter(None, orders.values()):
            sums[image["order_status"]][0] += 1
            sums[image["order_status"]][1] += Decimal(str(image["total_amount"] or 0))
        found |= {(hour.replace(tzinfo=None), status, n, amount.quantize(Decimal("0.01"))) for status, (n, amount) in sums.items()}
        hour += dt.timedelta(hours=1)
    return found


def test_equals_replay(spark, tmp_path):
    rng = random.Random(5)
    rows = [change(0, 1, "READ", 99, "1001", 7.5), change(400, 900, "UPDATE", 99, "1001", 7.5), change(401, 1000, "CREATE", 1, None, None, "cart_info")]
    for seq in range(1, 120):
        op = rng.choice(["CREATE", "UPDATE", "UPDATE", "DELETE"])
        rows.append(change(seq, seq * 4, op, rng.randrange(12), rng.choice(["1001", "1002", "1004", None]), rng.choice([None, 10.25, 3])))
    rows.sort()
    backlog, source = OrderBacklog(spark, f"{tmp_path}/backlog"), f"{tmp_path}/changes"
    for part in (rows[:30], rows[20:31] + rows[60:90], rows[25:60] + rows[90:]):
        spark.createDataFrame(part, DB_CHANGES).coalesce(1).write.mode("append").parquet(source)
        backlog.follow(spark.readStream.schema(DB_CHANGES).parquet(source)).awaitTermination()
    found = [(r["hour"], r["order_status"], r["orders"], r["amount"]) for r in backlog.totals().selectExpr("cast(hour AS timestamp_ntz) AS hour", "order_status", "orders", "amount").collect()]
    assert len(found) == len(set(found)) and set(found) == replay(rows)
    changed = spark.read.parquet(f"{tmp_path}/backlog/changed_totals")
    assert {r["batch_id"] for r in changed.select("batch_id").distinct().collect()} == {0, 1, 2}
