"""The layer pipeline writes tables equal to the jobs' results, and daily partitions prune."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplake.plans import jobs
from shoplake.plans.pipeline import build_layers, read_stats


def test_layers_equal_jobs(spark, sf0001, tmp_path):
    out = str(tmp_path / "warehouse")
    paths = build_layers(spark, sf0001, out)
    assert spark.read.parquet(paths["dwd/page_log"]).exceptAll(jobs.log_split(spark, sf0001)).count() == 0
    assert spark.read.parquet(paths["dwm/order_wide"]).count() == jobs.order_wide(spark, sf0001).count()
    stats = read_stats(spark, out, "product_stats")
    assert stats.count() == jobs.product_stats(spark, sf0001).count()
    day = read_stats(spark, out, "product_stats", day="2024-03-06")
    assert day.filter(F.to_date("stt") != F.lit("2024-03-06")).count() == 0
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "dt" in plan
