"""Rows the statistics streams drop because they arrive behind the watermark.

Spark's micro-batch semantics: rows are grouped into micro-batches by arrival
time (one batch per ``trigger`` of arrival). Each input of a job has its own
watermark, the greatest event time seen in earlier batches minus the job's
delay, and the job uses the smallest of them; an input without rows so far
holds every window open. A row is dropped when the end of its window is at or
before that watermark. The per-batch maxima form a small table (one row per
trigger interval of arrival time), whose running maxima are joined back to the
rows.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.json import integral_text, variant_string
from shoplake.operators import orders as od
from shoplake.operators.joins import broadcast_if_bounded, interval_condition
from shoplake.plans.warehouse import Warehouse

# job -> watermark delay, as the statistics streams are configured
JOB_DELAYS = {
    "visitor_stats": _dt.timedelta(seconds=11),
    "product_stats": _dt.timedelta(seconds=2),
    "province_stats": _dt.timedelta(seconds=1),
    "keyword_stats": _dt.timedelta(seconds=1),
}
WINDOW_MS = 10_000
TRIGGER_MS = 10_000
MAX_BROADCAST_BATCHES = 1_000_000


def late_rows(inputs: list[DataFrame], delay: _dt.timedelta, window_ms: int = WINDOW_MS,
              trigger_ms: int = TRIGGER_MS) -> DataFrame:
    """(stt, edt, dropped) for rows (event_ts, arrival_ts) of a job's inputs behind the watermark of their micro-batch."""
    tagged = [df.select(F.lit(i).alias("input"), "event_ts", "arrival_ts") for i, df in enumerate(inputs)]
    ev = reduce(DataFrame.unionByName, tagged).filter(F.col("event_ts").isNotNull() & F.col("arrival_ts").isNotNull()).select(
        "input",
        F.unix_millis("event_ts").alias("event_ms"),
        F.floor(F.unix_millis("arrival_ts") / trigger_ms).alias("batch"),
    )
    names = [f"max_{i}" for i in range(len(inputs))]
    per_batch = ev.groupBy("batch").agg(
        *[F.max(F.when(F.col("input") == i, F.col("event_ms"))).alias(name) for i, name in enumerate(names)]
    )
    before = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    seen = per_batch.select("batch", F.array(*[F.max(name).over(before) for name in names]).alias("seen"))
    marks = seen.filter(~F.exists("seen", lambda t: t.isNull())).select(
        "batch", (F.array_min("seen") - int(delay.total_seconds() * 1000)).alias("watermark_ms")
    )
    marks = broadcast_if_bounded(marks, MAX_BROADCAST_BATCHES)
    stt = F.floor(F.col("event_ms") / window_ms) * window_ms
    judged = ev.join(marks, "batch").withColumn("stt_ms", stt)
    dropped = judged.filter(F.col("stt_ms") + window_ms <= F.col("watermark_ms"))
    return dropped.groupBy("stt_ms").agg(F.count(F.lit(1)).alias("dropped")).select(
        F.timestamp_millis("stt_ms").alias("stt"), F.timestamp_millis(F.col("stt_ms") + window_ms).alias("edt"), "dropped"
    )


def job_inputs(w: Warehouse) -> dict[str, list[DataFrame]]:
    """Per statistics job, the rows (event_ts, arrival_ts) of each of its inputs.

    A joined row arrives with the later of its parts.
    """

    def timed(df: DataFrame, event: str, arrival: str) -> DataFrame:
        return df.select(F.col(event).alias("event_ts"), F.col(arrival).alias("arrival_ts"))

    pages = w.pages
    of_sku = (F.col("item_type") == "sku_id") & integral_text(F.col("item")).isNotNull()
    displays = pages.select("ts", "received_at", F.explode("displays").alias("d")).select(
        "ts", "received_at", variant_string(F.col("d"), "$.item_type").alias("item_type"),
        variant_string(F.col("d"), "$.item").alias("item"),
    )
    searches = pages.filter((F.col("last_page_id") == "search") & F.col("item").isNotNull())
    lines = w.order_lines_joined
    payments = w.fact("payments").alias("p").join(
        lines.filter("sku_id IS NOT NULL").alias("o"),
        (F.col("p.order_id") == F.col("o.order_id"))
        & interval_condition(F.col("p.create_time"), F.col("o.create_time"), od.PAYMENT_LOWER, od.PAYMENT_UPPER),
    ).select(F.col("p.create_time").alias("event_ts"), F.greatest("p.change_time", "o.line_commit_time").alias("arrival_ts"))
    product = [
        timed(displays.filter(of_sku), "ts", "received_at"),
        timed(pages.filter((F.col("page_id") == "good_detail") & of_sku), "ts", "received_at"),
        timed(lines.filter("sku_id IS NOT NULL"), "create_time", "line_commit_time"),
        payments,
    ]
    for name in ("favors", "carts", "refunds", "comments"):
        product.append(timed(w.fact(name).filter("sku_id IS NOT NULL"), "create_time", "change_time"))
    return {
        "visitor_stats": [timed(pages, "ts", "received_at")],
        "product_stats": product,
        "province_stats": [timed(lines, "create_time", "line_commit_time")],
        "keyword_stats": [timed(searches, "ts", "received_at")],
    }


def late_rows_dropped(spark: SparkSession, base_dir: str, trigger_ms: int = TRIGGER_MS) -> DataFrame:
    """Per statistics job and window: input rows dropped for arriving behind the job's watermark."""
    jobs = [
        late_rows(inputs, JOB_DELAYS[job], trigger_ms=trigger_ms).select(F.lit(job).alias("job"), "*")
        for job, inputs in job_inputs(Warehouse(spark, base_dir)).items()
    ]
    return reduce(DataFrame.unionByName, jobs)
