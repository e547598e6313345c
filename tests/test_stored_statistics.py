"""Stored statistics and daily figures against the same jobs over all input at once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.functions.time import utc_date
from shoplake.operators import visitors as vs
from shoplake.plans import reports
from shoplake.plans.daily_figures import AMOUNTS, FIGURES, DailyFigures, daily_refresh
from shoplake.plans.stats_store import StatsStore
from shoplake.plans.warehouse import Warehouse
from shoplake.sources.tables import read_table


def known_by(spark, base: str, day: str, folder) -> str:
    """A table folder with only what had arrived by the end of a day."""
    for table, time in (("log_lines", "received_at"), ("db_changes", "commit_time"), ("route_rules", None), ("term_dict", None)):
        rows = read_table(spark, base, table)
        rows.where(utc_date(F.col(time)) <= F.lit(day).cast("date") if time else F.lit(True)).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def whole_input(w: Warehouse) -> dict:
    sums = {}
    for rows, time, aggregates in (
        (w.visitor_stats(), "stt", [F.sum(c) for c in vs.MEASURES]),
        (w.product_stats(), "stt", [F.sum(c) for c in AMOUNTS]),
        (w.order_wide, "create_time", [F.count_distinct("order_id")]),
    ):
        sums[len(sums)] = {r[0]: tuple(r)[1:] for r in rows.groupBy(utc_date(F.col(time))).agg(*aggregates).collect()}
    found = {day: sums[0].get(day, (0,) * 5) + sums[1].get(day, (0,) * 3) + sums[2].get(day, (0,)) for day in {*sums[0], *sums[1], *sums[2]}}
    return {day: figures for day, figures in found.items() if any(figures)}


def test_restated_figures(spark, sf0001, tmp_path):
    rows = daily_refresh(spark, sf0001, f"{tmp_path}/figures").collect()
    assert len({(r["run_date"], r["day"]) for r in rows}) == len(rows)
    assert any(r["run_date"] > r["day"] for r in rows)
    for until in ("2024-03-09", "2024-12-31"):
        newest = {r["day"]: tuple(r[c] for c in FIGURES) for r in sorted(rows) if str(r["run_date"]) <= until}
        assert newest == whole_input(Warehouse(spark, known_by(spark, sf0001, until, tmp_path / until)))
    store, day = DailyFigures(spark, f"{tmp_path}/figures"), dt.date(2024, 3, 8)
    assert [tuple(r)[1:] for r in store.of_day(day).collect()] == [newest[day]]
    assert "PartitionFilters: [isnotnull(day" in store.of_day(day)._jdf.queryExecution().toString()


def test_repeated_run_changes_nothing(spark, tmp_path):
    store, day, run = DailyFigures(spark, str(tmp_path / "figures")), dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    changes = spark.createDataFrame([(day, 1)], "day date, n bigint").select("day", *[F.col("n").alias(c) for c in FIGURES])
    for date in (day, run, run):
        store.restate(date, [day], changes)
    assert sorted((r["run_date"], r["pv_ct"]) for r in store.restatements().collect()) == [(day, 1), (run, 2)]


@pytest.fixture(scope="module")
def store(spark, sf0001, tmp_path_factory) -> StatsStore:
    source = Warehouse(spark, sf0001)
    store = StatsStore(spark, str(tmp_path_factory.mktemp("store")), source.dimension_state)
    store.refresh(source, dt.date(2024, 2, 1), dt.date(2024, 3, 9))
    before = {(r["dt"], r["file"]) for r in files(store)}
    days = store.refresh(source, dt.date(2024, 3, 10), dt.date(2024, 12, 31))
    assert dt.date(2024, 3, 8) in days
    kept = {(day, file) for day, file in before if day not in days}
    assert kept and kept <= {(r["dt"], r["file"]) for r in files(store)}
    return store


def files(store: StatsStore) -> list:
    rows = store.spark.read.parquet(f"{store.root}/visitor_stats")
    return rows.select("dt", F.input_file_name().alias("file")).distinct().collect()


@pytest.mark.parametrize("report", ["gmv", "sales_by_province", "traffic_by_visitor_type", "top_brands", "top_keywords"])
def test_reports_read_the_store(spark, sf0001, store, report):
    for day in ("2024-03-08", "2024-03-10"):
        stored, whole = (getattr(reports, report)(spark, source, day=day).collect() for source in (store, sf0001))
        assert sorted(map(str, stored)) == sorted(map(str, whole))
