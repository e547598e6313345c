"""Writes every layer table of the warehouse once, for reports and analytics to read.

Layout under ``out_dir`` (Parquet):

* ``dwd/page_log``, ``dwd/start_log``, ``dwd/display_log``, ``dwd/dirty_log``   cleaned behaviour log
* ``dwd/facts`` partitioned by ``sink_table``                                    routed fact payloads
* ``dim/state``                                                                  final dimension state
* ``dwm/unique_visit``, ``dwm/user_jump_detail``, ``dwm/order_wide``, ``dwm/payment_wide``
* ``dws/visitor_stats``, ``dws/product_stats``, ``dws/province_stats``, ``dws/keyword_stats``
  partitioned by ``dt`` (UTC day of the window start), so a daily report reads one partition.

Each layer is computed from the one before it inside a single ``Warehouse``,
so the raw log and change feed are parsed once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.time import utc_date
from shoplake.plans.warehouse import Warehouse


def _write(df: DataFrame, path: str, partition: str | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)


def build_layers(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Builds all layer tables from the raw tables in ``base_dir``; returns their paths by name."""
    w = Warehouse(spark, base_dir)
    paths: dict[str, str] = {}

    def put(name: str, df: DataFrame, partition: str | None = None) -> None:
        path = os.path.join(out_dir, name)
        _write(df, path, partition)
        paths[name] = path

    put("dwd/page_log", w.logs.page_log)
    put("dwd/start_log", w.logs.start_log)
    put("dwd/display_log", w.logs.display_log)
    put("dwd/dirty_log", w.logs.dirty)
    put("dwd/facts", w.changes.routed.filter(F.col("sink_type") == "kafka"), "sink_table")
    put("dim/state", w.dimension_state)
    put("dwm/unique_visit", w.unique_visits)
    put("dwm/user_jump_detail", w.bounces)
    put("dwm/order_wide", w.order_wide)
    put("dwm/payment_wide", w.payment_wide)
    for name, stats in (
        ("visitor_stats", w.visitor_stats()),
        ("product_stats", w.product_stats()),
        ("province_stats", w.province_stats()),
        ("keyword_stats", w.keyword_stats()),
    ):
        put(f"dws/{name}", stats.withColumn("dt", utc_date(F.col("stt"))), "dt")
    return paths


def read_stats(spark: SparkSession, out_dir: str, name: str, day: str | None = None) -> DataFrame:
    """A statistics table written by ``build_layers``; with ``day``, only that ``dt`` partition is read."""
    df = spark.read.parquet(os.path.join(out_dir, "dws", name))
    if day is not None:
        df = df.filter(F.col("dt") == F.lit(day).cast("date"))
    return df.drop("dt")
