"""Headline figures of every day, stored by day and restated when late rows change them.

A row changes the figures of its day from the date on which it is known: a page when its line is received, an
order line when both it and its order are committed, a payment when its order line is known too. ``figure_changes``
sums up these effects for every date of arrival. A daily run then adds its date's changes to the stored figures of
the days concerned and leaves all other days alone.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.numbers import MONEY_SUM
from shoplake.functions.time import utc_date
from shoplake.operators import logs as lg
from shoplake.operators import orders as od
from shoplake.operators import visitors as vs
from shoplake.plans.warehouse import Warehouse
from shoplake.session import materialise, work_folder
from shoplake.sources.tables import read_if_written

AMOUNTS = ["order_amount", "payment_amount", "refund_amount"]
FIGURES = [*vs.MEASURES, *AMOUNTS, "orders"]
TYPES = {c: MONEY_SUM if c in AMOUNTS else "bigint" for c in FIGURES}


def _changes(rows: DataFrame, known: Column, time: Column, **figures: Column) -> DataFrame:
    """Sums of some figures by the date on which rows are known and the day on which they count."""
    sums = [F.coalesce(F.sum(figures[c]), F.lit(0)) if c in figures else F.lit(0) for c in FIGURES]
    grouped = rows.groupBy(known.alias("run_date"), time.alias("day"))
    return grouped.agg(*[s.cast(TYPES[c]).alias(c) for c, s in zip(FIGURES, sums, strict=True)]).where("day is not null")


def _bounce_changes(pages: DataFrame) -> DataFrame:
    """How many bounces each date of arrival adds to a day or takes from it.

    A page that arrives late can follow an entry page that had counted as a bounce. Every device's day is
    therefore judged once for each date on which any of its pages arrived, with the pages known by then.
    """
    near = F.array_distinct(F.array(utc_date("ts"), utc_date(F.col("ts") - F.lit(vs.BOUNCE_TIMEOUT))))
    rows = pages.withColumn("day", F.explode(near))
    dates = rows.select("mid", "day", F.col("known").alias("run_date")).distinct()
    # The judged device is a device's day as known on one date.
    device = F.struct("mid", "day", "run_date")
    seen = rows.join(dates, ["mid", "day"]).where("known <= run_date").withColumn("mid", device)
    counts = vs.bounces(seen).where(utc_date("ts") == F.col("mid.day")).groupBy("mid").agg(F.count("*").alias("uj_ct"))
    judged = dates.withColumn("mid", device).select("mid").join(counts, "mid", "left").select("mid.*", F.coalesce("uj_ct", F.lit(0)).alias("uj_ct"))
    before = F.lag("uj_ct", 1, 0).over(Window.partitionBy("mid", "day").orderBy("run_date"))
    changed = judged.withColumn("uj_ct", F.col("uj_ct") - before)
    return _changes(changed, F.col("run_date"), F.col("day"), uj_ct=F.col("uj_ct"))


def figure_changes(source: Warehouse) -> DataFrame:
    """What each date of arrival adds to each day's figures: run_date, day and all figures."""
    valid = source.logs.valid.withColumn("known", utc_date("received_at"))
    pages = lg.page_records(valid).withColumn("is_new", F.col("is_new_claim")).withColumn("day", utc_date("ts"))
    known, day = F.col("known"), F.col("day")
    entry = F.when(lg.is_entry_page(), 1).otherwise(0)
    visitors = pages.where(lg.is_entry_page()).groupBy("mid", "day").agg(F.min("known").alias("known"))

    nothing = {c: F.lit(None).cast("string") for c in od.ORDER_WIDE_COLUMNS if c not in source.order_lines_joined.columns}
    lines = source.order_lines_joined.withColumns(nothing)
    payments = od.join_payments(source.fact("payments"), lines, keep_internal=True)
    amount, committed = F.col("split_total_amount"), utc_date("known_at")
    orders = lines.groupBy(utc_date("create_time").alias("day"), "order_id").agg(utc_date(F.min("known_at")).alias("known"))
    parts = [
        _changes(pages, known, day, pv_ct=F.lit(1), sv_ct=entry, dur_sum=F.col("during_time")),
        _changes(visitors, known, day, uv_ct=F.lit(1)),
        _bounce_changes(pages.drop("day")),
        _changes(lines.where("sku_id is not null"), committed, utc_date("create_time"), order_amount=amount),
        _changes(payments.where("sku_id is not null"), committed, utc_date("payment_create_time"), payment_amount=amount),
        _changes(source.fact("refunds").where("sku_id is not null"), utc_date("change_time"), utc_date("create_time"), refund_amount=F.col("refund_amount")),
        _changes(orders, known, day, orders=F.lit(1)),
    ]
    sums = reduce(DataFrame.unionByName, parts).groupBy("run_date", "day").agg(*[F.sum(c).cast(TYPES[c]).alias(c) for c in FIGURES])
    return sums.where(reduce(Column.__or__, [F.col(c) != 0 for c in FIGURES]))


class DailyFigures:
    """Figures under ``root``, partitioned by day; a day holds one row for each run that changed it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _stored(self) -> DataFrame:
        rows = read_if_written(self.spark, self.root)
        columns = ", ".join(f"{c} {t}" for c, t in TYPES.items()) + ", day date, run_date date"
        return self.spark.createDataFrame([], columns) if rows is None else rows

    def restate(self, run_date: _dt.date, days: list[_dt.date], changes: DataFrame) -> None:
        """Adds the changes (day and figures) of one run to the figures that earlier runs stored for these days.

        Runs follow each other by date. A repeated run replaces its own rows by equal ones.
        """
        before = self._newest(self._stored().where(F.col("day").isin(days) & (F.col("run_date") < F.lit(run_date))))
        sums = before.unionByName(changes).groupBy("day").agg(*[F.sum(c).cast(TYPES[c]).alias(c) for c in FIGURES])
        writer = sums.withColumn("run_date", F.lit(run_date)).coalesce(1).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("day", "run_date").parquet(self.root)

    @staticmethod
    def _newest(rows: DataFrame) -> DataFrame:
        newest = rows.groupBy("day").agg(F.max(F.struct("run_date", *FIGURES)).alias("f"))
        return newest.select("day", *[F.col(f"f.{c}").alias(c) for c in FIGURES])

    def of_day(self, day: _dt.date) -> DataFrame:
        """The newest figures of one day, read from its partition alone."""
        return self._newest(self._stored().where(F.col("day") == F.lit(day)))

    def restatements(self) -> DataFrame:
        """Every day's figures after each run that changed them."""
        return self._stored().select("run_date", "day", *FIGURES)


def daily_refresh(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Makes one run for each UTC date on which figures changed, and returns the restated days of all runs.

    ``root`` is the folder of the figures, by default a new one under spark.checkpoint.dir.
    """
    root = root or work_folder(spark, "daily-figures")
    if root is None:
        raise RuntimeError("name a folder for the figures, or set spark.checkpoint.dir")
    store = DailyFigures(spark, root)
    changes = materialise(figure_changes(Warehouse(spark, base_dir)), "figure-changes")
    # One row for each date and day at most.
    runs = changes.groupBy("run_date").agg(F.collect_set("day").alias("days")).orderBy("run_date").collect()
    for run in runs:
        store.restate(run["run_date"], run["days"], changes.where(F.col("run_date") == F.lit(run["run_date"])).drop("run_date"))
    return store.restatements()
