"""Dashboard reports: exact rounding, ranking, zero-filled series and empty days."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplake.functions.numbers import half_up_ratio
from shoplake.plans import jobs, reports, traffic
from shoplake.plans.warehouse import Warehouse


def test_half_up_rounding(spark):
    df = spark.createDataFrame([(2899, 2), (1, 3), (5, 0), (-5, 2), (2, 3)], "a long, b long")
    got = df.select(
        half_up_ratio(half_up_ratio(F.col("a"), F.col("b"), 0), F.lit(1000), 1).alias("spv"),
        half_up_ratio(F.col("a"), F.col("b"), 2).alias("r"),
    ).collect()
    assert [str(r.spv) for r in got][0] == "1.5"
    assert [str(r.r) for r in got] == ["1449.50", "0.33", "0.00", "-2.50", "0.67"]


def test_hourly_series_has_24_rows(spark, sf001):
    got = reports.hourly_series(spark, sf001).toPandas().sort_values("hr")
    assert got.hr.tolist() == [f"{h:02d}" for h in range(24)]
    empty = reports.hourly_series(spark, sf001, day="2030-01-01").toPandas()
    assert len(empty) == 24 and empty.uv.sum() == 0


def test_empty_day_reports(spark, sf001):
    assert reports.gmv(spark, sf001, day="2030-01-01").first().gmv == 0
    assert reports.sales_by_province(spark, sf001, day="2030-01-01").count() == 0
    row = reports.total_pv(spark, sf001, day="2030-01-01").first()
    assert (row.pv_ct, row.stats_rows) == (0, 0)


def test_day_filter_equals_filtering_full_stats(spark, sf001):
    w = Warehouse(spark, sf001)
    day_stats = w.product_stats("2024-03-06")
    full = w.product_stats().filter(F.to_date("stt") == F.lit("2024-03-06"))
    assert day_stats.exceptAll(full).count() == 0 and full.exceptAll(day_stats).count() == 0


def test_gmv_equals_order_wide_sum_for_day(spark, sf001):
    ow = jobs.order_wide(spark, sf001).filter(F.to_date("create_time") == F.lit("2024-03-06"))
    assert reports.gmv(spark, sf001).first().gmv == ow.agg(F.sum("split_total_amount")).first()[0]


def test_top_brands_ranked(spark, sf001):
    got = reports.top_brands(spark, sf001).toPandas()
    assert got["rank"].tolist() == list(range(1, len(got) + 1))
    assert got.order_amount.is_monotonic_decreasing


def test_visitor_scorecard_matches_ratios(spark, sf001):
    card = reports.visitor_scorecard(spark, sf001).toPandas().set_index("metric")
    ratios = reports.visit_ratios(spark, sf001).toPandas().set_index("is_new")
    if "1" in ratios.index:
        assert float(card.loc["bounce_rate", "new_value"]) == float(ratios.loc["1", "bounce_rate"])


def test_daily_active_devices_sketch_within_bound(spark, sf001):
    exact = traffic.daily_active_devices(spark, sf001).toPandas().set_index("day").sort_index()
    approx = traffic.approx_daily_active_devices(spark, sf001).toPandas().set_index("day").sort_index()
    assert list(approx.index) == list(exact.index)
    assert (approx.records == exact.records).all()
    assert ((approx.devices - exact.devices).abs() <= 0.03 * exact.devices).all()
    merged = traffic.merged_devices(traffic.daily_device_sketches(spark, sf001)).first().devices
    valid = Warehouse(spark, sf001).logs.valid
    distinct = valid.select("mid").distinct().count()
    assert abs(merged - distinct) <= 0.03 * distinct


def test_duration_quantiles_rank_bound(spark, sf001):
    pages = Warehouse(spark, sf001).pages.filter("page_id is not null and during_time is not null").toPandas()
    got = traffic.page_duration_quantiles(spark, sf001).toPandas()
    for r in got.itertuples():
        vals = pages[pages.page_id == r.page_id].during_time
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = (vals <= v).sum()
            assert abs(rank - q * n) <= 0.01 * n + 1


def test_page_rank_sums_to_one(spark, sf001):
    got = traffic.page_flow_rank(spark, sf001).toPandas()
    assert abs(got["rank"].sum() - 1.0) < 1e-9
