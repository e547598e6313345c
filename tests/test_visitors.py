"""Unique visits, bounces, visits and visitor statistics."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from shoplake.operators import visitors as vs
from shoplake.operators.logs import LogTables
from shoplake.plans import jobs
from tests import plain_reference as ref
from tests.test_logs import lines_df, page


@pytest.fixture(scope="module")
def ref_pages(sf001):
    recs, _ = ref.parse_log(pd.read_parquet(os.path.join(sf001, "log_lines.parquet")))
    return ref.page_rows(recs)


def test_bounces_match_reference(spark, sf001, ref_pages):
    got = set(jobs.bounces(spark, sf001).toPandas().log_offset)
    assert got == ref.bounces(ref_pages)


def test_unique_visits_match_reference(spark, sf001, ref_pages):
    got = jobs.unique_visits(spark, sf001).toPandas()
    expected = ref.unique_visits(ref_pages)
    assert {(r.mid, r.visit_date): r.log_offset for r in got.itertuples()} == expected


def test_bounce_edge_cases(spark):
    # Sequences per device (seconds): E0 N9 / E0 N10 / E0 / E0 E3 N5 / E0 E3 E6
    s = 1000
    lines = [
        page("a", 0), page("a", 9 * s, last="home"),
        page("b", 0), page("b", 10 * s, last="home"),
        page("c", 0),
        page("d", 0), page("d", 3 * s, last=""), page("d", 5 * s, last="home"),
        page("e", 0), page("e", 3 * s), page("e", 6 * s),
    ]
    pages = LogTables(lines_df(spark, lines)).pages_full
    got = vs.bounces(pages).toPandas()
    assert sorted(zip(got.mid, got.ts.map(lambda t: int(t.timestamp())))) == [
        ("b", 0), ("c", 0), ("d", 0), ("e", 0), ("e", 3), ("e", 6)
    ]


def test_bucketing_does_not_change_results(spark, sf001):
    pages = LogTables(jobs.Warehouse(spark, sf001).table("log_lines")).pages_full
    a = set(vs.bounces(pages, bucket_ms=1_000).toPandas().log_offset)
    b = set(vs.bounces(pages, bucket_ms=86_400_000).toPandas().log_offset)
    assert a == b


def test_unique_visit_first_entry_of_each_day(spark):
    day = 86_400_000
    lines = [page("a", 0, last="home"), page("a", 1000), page("a", 2000), page("a", day + 5), page("a", 2 * day + 1, last="x")]
    got = vs.unique_visits(LogTables(lines_df(spark, lines)).pages_full).toPandas()
    assert sorted(got.log_offset) == [1, 3]


def test_visits_cover_pages_after_first_entry(spark, sf001, ref_pages):
    got = jobs.visit_summary(spark, sf001).toPandas()
    owned = 0
    for _, g in ref_pages.sort_values(["mid", "ts_ms", "log_offset"]).groupby("mid"):
        started = False
        for r in g.itertuples():
            started = started or ref.is_entry(r.last_page_id)
            owned += started
    assert got.pages.sum() == owned
    assert len(got) == sum(ref.is_entry(x) for x in ref_pages.last_page_id)


def test_visitor_stats_totals(spark, sf001, ref_pages):
    stats = jobs.visitor_stats(spark, sf001).toPandas()
    assert stats.pv_ct.sum() == len(ref_pages)
    assert stats.sv_ct.sum() == sum(ref.is_entry(x) for x in ref_pages.last_page_id)
    assert stats.uv_ct.sum() == len(ref.unique_visits(ref_pages))
    assert stats.uj_ct.sum() == len(ref.bounces(ref_pages))
    assert stats.dur_sum.sum() == ref_pages.during_time.fillna(0).sum()
    assert (stats.edt - stats.stt == pd.Timedelta(seconds=10)).all()
    assert ((stats.stt.astype("int64") // 10**6) % 10_000 == 0).all()

