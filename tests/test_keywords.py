"""Search tokenisation against a plain-Python tokenizer, and keyword statistics."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

from shoplake.operators import keywords as kw
from shoplake.plans import jobs, traffic
from tests import plain_reference as ref

T0 = dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc)


def phrases_df(spark, phrases):
    return spark.createDataFrame(
        [(i, T0, p.lower()) for i, p in enumerate(phrases)], "log_offset bigint, ts timestamp, phrase string"
    )


def dictionary(spark, terms):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(terms)], "term_id bigint, term string, weight bigint")


def test_overlapping_terms_and_leftover_characters(spark):
    got = kw.search_tokens(phrases_df(spark, ["红色手机壳"]), dictionary(spark, ["红色", "手机", "手机壳"])).collect()
    assert sorted((r.pos, r.token) for r in got) == [(0, "红色"), (2, "手机"), (2, "手机壳")]
    got = kw.search_tokens(phrases_df(spark, ["大红色x"]), dictionary(spark, ["红色"])).collect()
    assert sorted((r.pos, r.token) for r in got) == [(0, "大"), (1, "红色"), (3, "x")]


def test_case_space_and_symbols_only_separate(spark):
    # A made-up phrase mixing scripts, emoji and punctuation.
    phrase = "  Blue-Déjà 😀 vu  蓝色2x "
    got = kw.search_tokens(phrases_df(spark, [phrase]), dictionary(spark, ["蓝色"])).collect()
    assert sorted((r.pos, r.token) for r in got) == ref.tokens(phrase, {"蓝色"})


def test_tokens_match_plain_reference(spark, sf001):
    recs, _ = ref.parse_log(pd.read_parquet(os.path.join(sf001, "log_lines.parquet")))
    pages = ref.page_rows(recs)
    terms = {t.lower() for t in pd.read_parquet(os.path.join(sf001, "term_dict.parquet")).term}
    han_terms = {t for t in terms if all("一" <= c <= "鿿" for c in t)}
    expected = set()
    for r in pages.itertuples():
        if r.last_page_id == "search" and r.item is not None:
            expected |= {(r.log_offset, p, t) for p, t in ref.tokens(r.item, han_terms)}
    got = jobs.search_tokens(spark, sf001).toPandas()
    assert set(zip(got.log_offset, got.pos, got.token)) == expected
    assert len(got) == len(expected)


def test_keyword_stats_and_running_counts_agree(spark, sf001):
    stats = jobs.keyword_stats(spark, sf001).toPandas()
    running = jobs.running_keyword_counts(spark, sf001).toPandas()
    per_kw = stats.groupby("keyword").ct.sum()
    assert per_kw.sort_index().to_dict() == running.set_index("keyword").ct.sort_index().to_dict()
    assert (stats.source == "search").all()


def test_approx_top_keywords_within_bounds(spark, sf001):
    exact = jobs.running_keyword_counts(spark, sf001).toPandas().set_index("keyword").ct
    total = exact.sum()
    got = traffic.approx_top_keywords(spark, sf001).toPandas()
    assert len(got) <= 20
    for r in got.itertuples():
        assert abs(r.ct - exact[r.keyword]) <= 0.001 * total
    kth = exact.sort_values(ascending=False).iloc[19]
    must = set(exact[exact > kth + 0.002 * total].index)
    assert must <= set(got.keyword)
