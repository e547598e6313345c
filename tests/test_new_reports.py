"""Actions, errors, people, product pairs and placements on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from shoplake.operators import logs
from shoplake.plans import sales, traffic

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
MS = 1_709_510_400_000


def write_lines(spark, folder, rows):
    """A table folder with the given (log_offset, seconds received after T0, text) lines."""
    frame = spark.createDataFrame(
        [(o, T0 + dt.timedelta(seconds=s), t) for o, s, t in rows], "log_offset bigint, received_at timestamp, line string"
    )
    frame.write.parquet(str(folder / "log_lines.parquet"))
    return str(folder)


def record(mid, seconds, uid=None, **rest):
    common = {"mid": mid, "md": "m1", "vc": "v1"} | ({} if uid is None else {"uid": uid})
    return json.dumps({"common": common, "ts": MS + seconds * 1000} | (rest or {"page": {"page_id": "home"}}))


def parsed(spark, texts):
    lines = spark.createDataFrame([(i, T0, t) for i, t in enumerate(texts)], "log_offset bigint, received_at timestamp, line string")
    return logs.valid_records(logs.parse_records(lines))


def test_actions_keep_every_element(spark):
    page = {"page_id": "good_detail"}
    actions = [{"action_id": "cart_add", "item": 5, "ts": MS}, 7, {"action_id": "a", "ts": str(MS)}, {"ts": 5.0}, {"ts": "5\n"}]
    rows = parsed(spark, [
        record("d", 0, page=page, actions=actions),
        record("d", 1, page=page, actions=[]),
        record("d", 2, page=page, actions={"action_id": "x"}),
        record("d", 3, start={"entry": "icon"}, actions=actions),
    ])
    got = logs.action_log(logs.page_records(rows)).orderBy("log_offset", "idx").collect()
    assert [(r.log_offset, r.idx, r.action_id, r.item, r.ts is not None) for r in got] == [
        (0, 1, "cart_add", "5", True), (0, 2, None, None, False), (0, 3, "a", None, True), (0, 4, None, None, False),
        (0, 5, None, None, False),
    ]


def test_errors_need_an_object(spark):
    rows = parsed(spark, [
        record("d", 0, page={"page_id": "home"}, err={"error_code": "12", "msg": " m "}),
        record("d", 1, start={"entry": "icon"}, err={}),
        record("d", 2, page={"page_id": "home"}, err="text"),
        record("d", 3, page={"page_id": "home"}, err={"error_code": 1.5}),
        record("d", 4),
    ])
    got = {r.log_offset: (r.record, r.page_id, r.md, r.os, r.error_code, r.msg) for r in logs.error_log(rows).collect()}
    assert got == {
        0: ("page", "home", "m1", None, 12, " m "), 1: ("start", None, "m1", None, None, None),
        3: ("page", "home", "m1", None, None, None),
    }


def test_dirty_rate_counts_repeats_on_any_day(spark, tmp_path):
    day = 86_400
    good = record("d", 0)
    folder = write_lines(spark, tmp_path, [(1, 0, good), (2, 1, "junk"), (3, 2, "junk"), (4, day, good), (5, day, "junk"), (6, day, "{}")])
    got = {str(r.day): (r.lines, r.repeats, r.dirty, r.malformed, r.no_mid, r.dirty_rate) for r in traffic.dirty_rate(spark, folder).collect()}
    assert got == {"2024-03-04": (3, 1, 2, 2, 0, 2 / 3), "2024-03-05": (3, 2, 2, 1, 1, 2 / 3)}


def test_retention_by_first_day(spark, tmp_path):
    day = 86_400
    seen = [("a", 0), ("a", 1), ("a", 2 * day), ("b", 5), ("c", day), ("c", 2 * day)]
    folder = write_lines(spark, tmp_path, [(i, 0, record(m, s)) for i, (m, s) in enumerate(seen)])
    got = {(r.first_day.day, r.day.day): (r.days_since, r.cohort, r.active, r.retention) for r in traffic.device_retention(spark, folder).collect()}
    assert got == {(4, 4): (0, 2, 2, 1.0), (4, 6): (2, 2, 1, 0.5), (5, 5): (0, 1, 1, 1.0), (5, 6): (1, 1, 1, 1.0)}


def test_people_are_chains_of_shared_accounts(spark):
    chain = [(f"d{i}", f"u{j}") for i in range(10, 30) for j in (i, i + 1)]
    logins = [*chain, ("z", None), ("z", ""), ("u10", "x"), ("U10", "x "), ("d10", "u10")]
    got = {r.mid: (r.person, r.devices, r.accounts) for r in traffic.people(spark.createDataFrame(logins, "mid string, uid string")).collect()}
    assert got == {f"d{i}": ("d10", 20, 21) for i in range(10, 30)} | {"z": ("z", 1, 0), "u10": ("u10", 1, 1), "U10": ("U10", 1, 1)}


def test_pairs_count_orders_once(spark):
    lines = [(1, 1), (1, 2), (1, 2), (2, 2), (2, 1), (3, 3), (4, 1), (None, 3), (4, None)]
    got = sales.sku_pairs(spark.createDataFrame(lines, "order_id bigint, sku_id bigint")).collect()
    assert [tuple(r) for r in got] == [(1, 2, 2, 3, 2, 2 * 4 / 6)]


def test_sales_follow_the_latest_click(spark):
    def shown(items):
        return [{"item": i, "item_type": "sku_id", "display_type": "query", "pos_id": p} for i, p in items]

    detail = {"page_id": "good_detail", "last_page_id": "home", "item": "7", "item_type": "sku_id"}
    pages = parsed(spark, [
        record("d", 0, "1", page={"page_id": "home"}, displays=shown([("8", 1), ("7", 2), ("7", 3)])),
        record("d", 10, "1", page=detail),
        record("d", 20, "1", page={"page_id": "home"}, displays=shown([("7", 1)])),
        record("d", 30, "1", page=detail | {"last_page_id": "cart"}),
    ])
    orders = spark.createDataFrame(
        [(1, 1, 7, 10, "5.00"), (2, 1, 7, 10 + 86_400, "6.00"), (3, 1, 7, 11 + 86_400, "7.00"), (4, 1, 7, 9, "8.00"), (5, 2, 7, 12, "9.00")],
        "detail_id bigint, user_id bigint, sku_id bigint, s bigint, amount string",
    ).selectExpr("detail_id", "user_id", "sku_id", f"timestamp_seconds({MS // 1000} + s) AS create_time",
                 "CAST(amount AS decimal(16,2)) AS split_total_amount")
    got = {r.pos_id: (r.impressions, r.clicks, r.order_lines, str(r.amount)) for r in sales.placement_results(pages, orders).collect()}
    assert got == {1: (2, 0, 0, "0.00"), 2: (1, 1, 2, "11.00"), 3: (1, 0, 0, "0.00")}


def test_displays_are_taken_from_their_pages_once(spark):
    pages = parsed(spark, [record("d", 0, "1", page={"page_id": "home"}, displays=[{"item": "8", "item_type": "sku_id"}])])
    orders = spark.range(0).selectExpr("id AS detail_id", "id AS user_id", "id AS sku_id", "timestamp_seconds(id) AS create_time",
                                       "CAST(id AS decimal(16,2)) AS split_total_amount")
    results = sales.placement_results(pages, orders)
    assert results.count() == 1
    assert "Generate" not in results._jdf.queryExecution().optimizedPlan().toString()
