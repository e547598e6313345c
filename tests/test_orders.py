"""Order-line and payment wide tables: interval bounds, lookups and reconciliation."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplake.operators import orders as od
from shoplake.plans import jobs, sales
from shoplake.plans.warehouse import Warehouse

T0 = dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc)


def secs(n: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=n)


def test_order_line_bounds(spark):
    headers = spark.createDataFrame(
        [(1, 9, secs(10))], "id bigint, user_id bigint, create_time timestamp"
    ).selectExpr("*", *[f"cast(null as {t}) as {c}" for c, t in [
        ("order_status", "string"), ("total_amount", "decimal(16,2)"), ("activity_reduce_amount", "decimal(16,2)"),
        ("coupon_reduce_amount", "decimal(16,2)"), ("original_total_amount", "decimal(16,2)"),
        ("feight_fee", "decimal(16,2)"), ("expire_time", "timestamp"), ("operate_time", "timestamp"),
        ("province_id", "bigint")]])
    lines = spark.createDataFrame(
        [(i, 1, 3, secs(t)) for i, t in enumerate([4, 5, 15, 16])],
        "id bigint, order_id bigint, sku_id bigint, create_time timestamp",
    ).selectExpr("*", *[f"cast(null as {t}) as {c}" for c, t in [
        ("sku_name", "string"), ("order_price", "decimal(16,2)"), ("sku_num", "bigint"),
        ("split_total_amount", "decimal(16,2)"), ("split_activity_amount", "decimal(16,2)"),
        ("split_coupon_amount", "decimal(16,2)"), ("change_seq", "bigint"), ("change_time", "timestamp")]])
    got = od.join_order_lines(headers, lines).collect()
    assert sorted(r.detail_id for r in got) == [1, 2]
    assert {r.create_time for r in got} == {secs(10).replace(tzinfo=None)}


def test_order_wide_matches_facts(spark, sf001):
    w = Warehouse(spark, sf001)
    ow = w.order_wide.toPandas()
    headers = w.fact("orders").toPandas().set_index("id")
    lines = w.fact("order_lines").toPandas()
    expected = set()
    for r in lines.itertuples():
        if r.order_id in headers.index:
            h = headers.loc[r.order_id]
            if abs((r.create_time - h.create_time).total_seconds()) <= 5:
                expected.add(r.id)
    assert set(ow.detail_id) == expected
    assert ow.detail_id.is_unique
    assert ow.split_feight_fee.isna().all()


def test_payment_bounds_and_reconciliation(spark, sf001):
    w = Warehouse(spark, sf001)
    pw = w.payment_wide.toPandas()
    delta = (pw.order_create_time - pw.payment_create_time).dt.total_seconds()
    assert ((delta >= -900) & (delta <= 5)).all()
    missing = sales.payments_without_order(spark, sf001).toPandas()
    assert set(missing.payment_id).isdisjoint(set(pw.payment_id))
    assert pw.payment_id.nunique() + len(missing) == w.fact("payments").count()


def test_lines_outside_window_complete_the_lines(spark, sf001):
    outside = sales.order_lines_outside_window(spark, sf001).count()
    total = Warehouse(spark, sf001).fact("order_lines").count()
    assert jobs.order_wide(spark, sf001).count() + outside == total


def test_partial_rows_merge_back(spark, sf001):
    w = Warehouse(spark, sf001)
    ow = w.order_wide
    line_side = ow.select("detail_id", "order_id", "sku_num", "split_total_amount")
    other = ow.select("detail_id", "order_id", "province_name", "tm_name")
    merged = od.fill_partial_rows(line_side, other)
    assert merged.exceptAll(ow.select("detail_id", "order_id", "sku_num", "split_total_amount", "province_name", "tm_name")).count() == 0
    assert merged.count() == ow.count()


@pytest.mark.parametrize("name", ["province_stats", "product_stats"])
def test_stats_amounts_reconcile(spark, sf001, name):
    ow_total = jobs.order_wide(spark, sf001).agg({"split_total_amount": "sum"}).first()[0]
    stats_total = getattr(jobs, name)(spark, sf001).agg({"order_amount": "sum"}).first()[0]
    assert ow_total == stats_total


def test_as_of_dims_match_final_state_when_dims_do_not_change(spark, sf001):
    asof = sales.order_wide_as_of_dims(spark, sf001).toPandas().set_index("detail_id").sort_index()
    final = jobs.order_wide(spark, sf001).toPandas().set_index("detail_id").sort_index()
    assert list(asof.index) == list(final.index)
    # Province names never change in the feed, so both lookups agree on them.
    assert (asof.province_name.fillna("") == final.province_name.fillna("")).all()


def test_generic_interval_join_bounds(spark):
    left = spark.createDataFrame([("a", secs(1000))], "id string, t timestamp")
    right = spark.createDataFrame([("a", secs(s)) for s in (994, 995, 1900, 1901)] + [("b", secs(1000))],
                                  "id string, t timestamp")
    from shoplake.operators.joins import interval_join

    # Payments-style range: the right side from 5 s before to 15 min after the left.
    got = interval_join(left, right, ["id"], "t", "t", dt.timedelta(seconds=-5), dt.timedelta(minutes=15))
    assert sorted(r[3] for r in got.collect()) == [secs(995).replace(tzinfo=None), secs(1900).replace(tzinfo=None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cart_conversion_matches_pair_scan(spark, data_root, folder):
    import os

    base = os.path.join(data_root, folder)
    w = Warehouse(spark, base)
    carts = w.fact("carts").filter("create_time is not null").toPandas()
    orders = w.order_wide.select("user_id", "sku_id", "create_time").toPandas()
    by_key = {}
    for o in orders.itertuples():
        by_key.setdefault((o.user_id, o.sku_id), []).append(o.create_time)
    expected = {}
    for c in carts.itertuples():
        times = by_key.get((c.user_id, c.sku_id), []) if c.user_id == c.user_id and c.sku_id == c.sku_id else []
        conv = any(c.create_time <= t <= c.create_time + dt.timedelta(hours=24) for t in times)
        day = c.create_time.date()
        n, k = expected.get(day, (0, 0))
        expected[day] = (n + 1, k + int(conv))
    got = {r.day: (r.carts, r.converted) for r in sales.cart_abandonment(spark, base).collect()}
    assert got == expected


def test_channel_attribution_matches_as_of_scan(spark, sf001):
    w = Warehouse(spark, sf001)
    pages = w.pages.select("uid", "ts", "log_offset", "ch").toPandas().sort_values(["ts", "log_offset"])
    orders = w.fact("orders").select("id", "user_id", "create_time", "total_amount").toPandas()
    by_user = {}
    for p in pages.itertuples():
        by_user.setdefault(p.uid, []).append((p.ts, p.ch))
    expected = {}
    for o in orders.itertuples():
        ch = None
        if o.user_id == o.user_id and o.create_time is not None:
            for ts, c in by_user.get(str(int(o.user_id)), []):
                if ts <= o.create_time:
                    ch = c
        n, amount = expected.get(ch, (0, 0))
        expected[ch] = (n + 1, amount + (o.total_amount or 0))
    got = {r.ch: (r.orders, r.amount) for r in sales.channel_attribution(spark, sf001).collect()}
    assert got == expected
