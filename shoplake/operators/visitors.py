"""Visitor analytics over page records: unique visits, bounces, visits and statistics.

An entry page (last_page_id null or empty) starts a visit. Per-device ordering
uses (ts, log_offset). Everything that needs the device's *next* page or its
*latest entry* goes through ``operators.sequence`` so a device with a tenth of
all traffic is still spread over many tasks; everything else is a partial
aggregation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.time import utc_date
from shoplake.operators.logs import is_entry_page
from shoplake.operators.sequence import DEFAULT_BUCKET_MS, carry_forward, time_bucket, with_next

BOUNCE_TIMEOUT = _dt.timedelta(seconds=10)
STATS_WINDOW = "10 seconds"

VISIT_FIELDS = ["log_offset", "ts", "ar", "ch", "vc", "is_new", "page_id"]


def unique_visits(pages: DataFrame) -> DataFrame:
    """Each device's earliest entry page (by ts, log_offset) of each UTC day."""
    entries = pages.filter(is_entry_page()).withColumn("visit_date", utc_date(F.col("ts")))
    # Earliest by (ts, log_offset): the struct compares its fields in this order.
    ordered = ["ts", "log_offset", *[c for c in VISIT_FIELDS if c not in ("ts", "log_offset")]]
    first = entries.groupBy("mid", "visit_date").agg(F.min(F.struct(*ordered)).alias("f"))
    return first.select("mid", "visit_date", *[F.col(f"f.{c}").alias(c) for c in VISIT_FIELDS])


def pages_with_next(pages: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Page records with ``next`` = (ts, log_offset, page_id, last_page_id) of the device's next page."""
    return with_next(
        pages,
        key=["mid"],
        order=["ts", "log_offset"],
        carry=["ts", "log_offset", "page_id", "last_page_id"],
        bucket=time_bucket(F.col("ts"), bucket_ms),
    )


def bounces(pages: DataFrame, timeout: _dt.timedelta = BOUNCE_TIMEOUT, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Entry pages with no next page, a next page at least ``timeout`` later, or a next entry page."""
    nxt = pages_with_next(pages, bucket_ms)
    n = F.col("next")
    bounce = is_entry_page() & (
        n.isNull() | (n["ts"] >= F.col("ts") + F.lit(timeout)) | is_entry_page(n["last_page_id"])
    )
    return nxt.filter(bounce).select("log_offset", "mid", "ts", "ar", "ch", "vc", "is_new", "page_id")


MEASURES = ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]
VISITOR_KEYS = ["vc", "ch", "ar", "is_new"]


def visitor_measures(pages: DataFrame, uniques: DataFrame, bounce_rows: DataFrame) -> DataFrame:
    """Sparse measure rows at their own ts: pages give pv/sv/dur, unique visits uv, bounces uj."""
    zero = F.lit(0).cast("bigint")
    pv = pages.select(
        "ts", *VISITOR_KEYS, zero.alias("uv_ct"), F.lit(1).cast("bigint").alias("pv_ct"),
        F.when(is_entry_page(), 1).otherwise(0).cast("bigint").alias("sv_ct"), zero.alias("uj_ct"),
        F.coalesce(F.col("during_time"), zero).alias("dur_sum"),
    )
    uv = uniques.select("ts", *VISITOR_KEYS, F.lit(1).cast("bigint").alias("uv_ct"), zero.alias("pv_ct"),
                        zero.alias("sv_ct"), zero.alias("uj_ct"), zero.alias("dur_sum"))
    uj = bounce_rows.select("ts", *VISITOR_KEYS, zero.alias("uv_ct"), zero.alias("pv_ct"), zero.alias("sv_ct"),
                            F.lit(1).cast("bigint").alias("uj_ct"), zero.alias("dur_sum"))
    return pv.unionByName(uv).unionByName(uj)


def visitor_stats(measures: DataFrame, window: str = STATS_WINDOW) -> DataFrame:
    """Sums of the five measures per tumbling window and (vc, ch, ar, is_new); ts is the earliest measure.

    Works on streaming DataFrames (with a watermark on ts, in append mode).
    """
    w = F.window("ts", window)
    agg = measures.groupBy(w.alias("w"), *VISITOR_KEYS).agg(
        *[F.sum(m).alias(m) for m in MEASURES], F.min("ts").alias("ts")
    )
    return agg.select(F.col("w.start").alias("stt"), F.col("w.end").alias("edt"), *VISITOR_KEYS, *MEASURES, "ts")


def visits(pages: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """One row per visit: an entry page and every following page of the device up to the next entry.

    Pages before a device's first entry belong to no visit.
    """
    tagged = pages.withColumn("_entry", F.when(is_entry_page(), F.col("log_offset")))
    owned = carry_forward(
        tagged, ["mid"], ["ts", "log_offset"], "_entry", time_bucket(F.col("ts"), bucket_ms), name="visit_id"
    ).filter(F.col("visit_id").isNotNull())
    agg = owned.groupBy("visit_id", "mid").agg(
        F.min(F.struct("ts", "log_offset", "page_id")).alias("first"),
        F.max(F.struct("ts", "log_offset", "page_id")).alias("last"),
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.coalesce(F.col("during_time"), F.lit(0))).cast("bigint").alias("dur_ms"),
    )
    return agg.select(
        F.col("visit_id").alias("entry_log_offset"),
        "mid",
        F.col("first.ts").alias("visit_start"),
        F.col("first.page_id").alias("entry_page"),
        "pages",
        "dur_ms",
        F.col("last.page_id").alias("exit_page"),
        F.col("last.ts").alias("visit_end"),
    )
