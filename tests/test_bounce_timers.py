"""Bounces found by timers equal those of the batch job. All pages are made up."""

from __future__ import annotations

import datetime as dt
import random

from shoplake.operators.visitors import bounces
from shoplake.streaming.bounce_timers import bounces_by_timer

PAGES = "log_offset bigint, mid string, ts timestamp, last_page_id string, ar string, ch string, vc string, is_new string, page_id string"
START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def page(offset: int, mid: str, seconds: float, last: str | None) -> tuple:
    return offset, mid, START + dt.timedelta(seconds=seconds), last, "1", "web", "v1", "0", f"p{offset}"


def test_equals_batch_after_restart(spark, tmp_path):
    rng = random.Random(3)
    pages = [page(i, f"d{rng.randrange(6)}", i + rng.choice([0, 0, 4, -7]), rng.choice([None, "", "home", "home"])) for i in range(240)]
    pages += [page(300, "lone", 1, None), page(301, "ten", 1, None), page(302, "ten", 11, "home"), page(303, "nine", 1, ""), page(304, "nine", 10.999, "home")]
    pages.sort(key=lambda p: p[0] % 300)
    source, out, checkpoint = (f"{tmp_path}/{name}" for name in ("pages", "bounces", "checkpoint"))
    ends = [page(1000 + i, "end", 10_000 + i * 100, "home") for i in range(2)]
    parts = [pages[:80], pages[80:170], pages[170:], ends[:1], ends[1:]]
    found = []
    for part in parts:
        spark.createDataFrame(part, PAGES).coalesce(1).write.mode("append").parquet(source)
        stream = bounces_by_timer(spark.readStream.schema(PAGES).parquet(source), "20 seconds")
        stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out).awaitTermination()
        found.append({r["log_offset"] for r in spark.read.schema(stream.schema).parquet(out).collect()})
    expected = bounces(spark.createDataFrame(pages, PAGES))
    assert sorted(spark.read.parquet(out).select(expected.columns).collect()) == sorted(expected.collect())
    assert 300 in found[2] and {301} <= found[-1] and 303 not in found[-1]
