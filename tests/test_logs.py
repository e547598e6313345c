"""Log cleaning against a plain-Python reading of the rules, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from shoplake.operators import logs
from shoplake.operators.logs import LogTables
from shoplake.plans import jobs
from tests import plain_reference as ref

LOG_SCHEMA = "log_offset bigint, received_at timestamp, line string"
T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def lines_df(spark, lines):
    rows = [(i, T0 + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def page(mid, ts, is_new="0", last=None, page_id="home", **extra):
    p = {"page_id": page_id, "during_time": 1000}
    if last is not None:
        p["last_page_id"] = last
    p.update(extra)
    import json

    return json.dumps({"common": {"mid": mid, "is_new": is_new, "ar": "1", "ch": "web", "vc": "v1"}, "page": p, "ts": ts})


@pytest.fixture(scope="module")
def sf_reference(sf001):
    lines = pd.read_parquet(os.path.join(sf001, "log_lines.parquet"))
    return ref.parse_log(lines)


def test_page_log_matches_reference(spark, sf001, sf_reference):
    recs, _ = sf_reference
    expected = ref.page_rows(recs).set_index("log_offset")
    got = jobs.log_split(spark, sf001).toPandas().set_index("log_offset")
    assert set(got.index) == set(expected.index)
    cols = ["mid", "uid", "ar", "ch", "vc", "is_new", "page_id", "last_page_id", "item", "item_type"]
    joined = got[cols].join(expected[cols], rsuffix="_ref")
    for c in cols:
        a, b = joined[c].fillna("<null>"), joined[f"{c}_ref"].fillna("<null>")
        assert (a == b).all(), c
    dur = got["during_time"].astype("Int64").reindex(expected.index)
    assert dur.fillna(-1).tolist() == expected["during_time"].astype("Int64").fillna(-1).tolist()


def test_start_and_dirty_match_reference(spark, sf001, sf_reference):
    recs, dirty = sf_reference
    starts = {r["log_offset"] for r in recs if r["kind"] == "start"}
    assert set(jobs.start_log(spark, sf001).toPandas().log_offset) == starts
    got_dirty = jobs.dirty_log_lines(spark, sf001).toPandas()
    assert dict(zip(got_dirty.log_offset, got_dirty.reason)) == dirty


def test_every_distinct_line_lands_once(spark, sf001):
    raw = pd.read_parquet(os.path.join(sf001, "log_lines.parquet"))
    total = len(jobs.log_split(spark, sf001).toPandas()) + len(jobs.start_log(spark, sf001).toPandas()) + len(
        jobs.dirty_log_lines(spark, sf001).toPandas()
    )
    assert total == raw.line.nunique()


def test_display_rows_match_reference(spark, sf001, sf_reference):
    recs, _ = sf_reference
    expected = sum(
        len(r["doc"]["displays"]) for r in recs if r["kind"] == "page" and isinstance(r["doc"].get("displays"), list)
    )
    got = jobs.display_log(spark, sf001)
    assert got.count() == expected
    assert got.filter("idx < 1").count() == 0


def test_quarantine_reasons_in_order(spark):
    # Made-up log lines for the test, one per failing check.
    lines = [
        "{bad", "", "null", "[1]", "﻿" + page("m", 1), "plain words",
        '{"common": {"mid": ""}, "ts": 1, "page": {}}',
        '{"common": {"mid": 5}, "ts": 1, "page": {}}',
        '{"common": "x", "ts": 1, "page": {}}',
        '{"common": {"mid": "m"}, "ts": 1.5, "page": {}}',
        '{"common": {"mid": "m"}, "ts": "12a", "page": {}}',
        '{"common": {"mid": "m"}, "ts": 1, "start": ""}',
        '{"common": {"mid": "m"}, "ts": 1, "page": []}',
        '{"common": {"mid": "m"}, "ts": "7", "page": {}}',
        '{"common": {"mid": "m"}, "ts": 8, "start": {}}',
    ]
    recs = LogTables(lines_df(spark, lines)).records.toPandas().set_index("log_offset").sort_index()
    reasons = recs["reason"].tolist()
    assert reasons[:6] == ["malformed"] * 6
    assert reasons[6:9] == ["no_mid"] * 3
    assert reasons[9:11] == ["no_ts"] * 2
    assert reasons[11:13] == ["no_content"] * 2
    assert recs["kind"].tolist()[13:] == ["page", "start"]


def test_new_flag_repair_per_device(spark):
    lines = [
        page("a", 10, "1"), page("a", 20, "1"), page("a", 30, "0"),
        page("b", 10, "0"), page("b", 20, "1"), page("b", 30, "1"),
        page("c", 50, "1"), page("c", 40, "1"),  # out of order: the earlier ts keeps the claim
    ]
    got = LogTables(lines_df(spark, lines)).page_log.toPandas().sort_values("log_offset")
    assert got.is_new.tolist() == ["1", "0", "0", "0", "1", "0", "0", "1"]


def test_resent_line_kept_at_lowest_offset(spark):
    line = page("a", 10)
    got = LogTables(lines_df(spark, [page("b", 5), line, page("c", 7), line])).page_log.toPandas()
    assert sorted(got.log_offset) == [0, 1, 2]


def test_start_record_with_displays_gives_no_page_rows(spark):
    import json

    doc = {"common": {"mid": "m"}, "ts": 5, "start": {"entry": "icon"},
           "page": {"page_id": "home"}, "displays": [{"item": "1", "item_type": "sku_id"}]}
    t = LogTables(lines_df(spark, [json.dumps(doc)]))
    assert t.start_log.count() == 1
    assert t.page_log.count() == 0
    assert t.display_log.count() == 0


def test_out_of_range_times_do_not_fail(spark):
    import json

    # A made-up record whose integral ts lies beyond the TIMESTAMP range.
    doc = {"common": {"mid": "m"}, "ts": 9223372036854775807, "page": {"page_id": "home"}}
    got = LogTables(lines_df(spark, [json.dumps(doc)])).page_log.collect()
    assert len(got) == 1 and got[0].ts is None


def test_extreme_and_fractional_times(spark):
    # Made-up lines: the smallest BIGINT as a time, a fraction, and an ordinary time as text.
    times = ["-9223372036854775808", "5.0", '"1709600000000"']
    lines = [(i, '{"common":{"mid":"m"},"page":{"page_id":"home"},"ts":%s}' % t) for i, t in enumerate(times)]
    rows = spark.createDataFrame(lines, "log_offset bigint, line string").selectExpr(
        "log_offset", "timestamp '2024-03-05 00:00:00' AS received_at", "line"
    )
    reasons = {r.log_offset: r.reason for r in logs.parse_records(rows).select("log_offset", "reason").collect()}
    assert reasons[1] == "no_ts" and reasons[2] is None
