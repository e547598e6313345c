"""Statistics tables that are kept up to date day by day, for reports to read.

``StatsStore.refresh`` takes in what has arrived in a period. It finds the days whose statistics the new rows can
change, late rows included, and writes only the partitions of those days again. A store can stand in for the
table folder in every report of ``shoplake.plans.reports``, which then reads one day's partition. Names of
products and provinces are looked up when a report reads, so a new name rewrites nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.time import utc_date
from shoplake.operators import facts as fx
from shoplake.operators import logs as lg
from shoplake.operators import orders as od
from shoplake.operators import products as pr
from shoplake.operators import visitors as vs
from shoplake.plans.warehouse import Warehouse
from shoplake.sources.tables import read_if_written

TABLES = ("visitor_stats", "product_stats", "province_stats", "keyword_stats")
# How far apart two rows can be that count together: a page and the next one, an order and its lines and payments.
PAGE_REACH = vs.BOUNCE_TIMEOUT
ORDER_REACH = _dt.timedelta(minutes=16)


def _midnight(day: _dt.date) -> Column:
    return F.lit(_dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc))


def _on_days(time: Column, days: list[_dt.date], reach: _dt.timedelta = _dt.timedelta(0)) -> Column:
    """Whether a time falls on one of the days, or within ``reach`` of it."""
    near = F.lit(False)
    for shift in {_dt.timedelta(0), reach, -reach}:
        near = near | utc_date(time + F.lit(shift)).isin(days)
    return near


class KnownRows(Warehouse):
    """The warehouse as it stood when all had arrived that was received before ``until``, for some days only."""

    def __init__(self, source: Warehouse, days: list[_dt.date], until: Column):
        super().__init__(source.spark, source.base_dir, materialise=False)
        self.source, self.days, self.until = source, days, until

    @cached_property
    def pages(self) -> DataFrame:
        known = self.source.logs.valid.where(F.col("received_at") < self.until)
        return lg.page_records(lg.repair_new_flag(known)).where(_on_days(F.col("ts"), self.days, PAGE_REACH))

    @property
    def displays(self) -> DataFrame:
        return lg.display_log(self.pages)

    def facts(self, sink_table: str) -> DataFrame:
        rows = self.source.facts(sink_table).where(F.col("change_time") < self.until)
        return rows.where(_on_days(F.col("create_time"), self.days, ORDER_REACH))

    @cached_property
    def order_wide(self) -> DataFrame:
        """Order lines without what dimensions add to them."""
        names = {c: F.lit(None).cast("string") for c in od.ORDER_WIDE_COLUMNS if c not in self.order_lines_joined.columns}
        return self.order_lines_joined.withColumns(names).select(*od.ORDER_WIDE_COLUMNS)

    def statistics(self, table: str) -> DataFrame:
        if table == "product_stats":
            rows = pr.product_stats(self.product_measures(), None).drop(*pr.PRODUCT_ATTRIBUTES)
        elif table == "province_stats":
            rows = pr.province_stats(self.order_wide).drop(*pr.PROVINCE_KEYS[1:])
        else:
            rows = getattr(self, table)()
        return rows.withColumn("dt", utc_date(F.col("stt"))).where(F.col("dt").isin(self.days))


def changed_days(source: Warehouse, since: Column, until: Column) -> list[_dt.date]:
    """The UTC days whose statistics can differ through rows that arrived from ``since`` to before ``until``."""

    def arrived(time: str) -> Column:
        return (F.col(time) >= since) & (F.col(time) < until)

    def around(time: Column, reach: _dt.timedelta, after: _dt.timedelta) -> Column:
        return F.explode(F.array(utc_date(time - F.lit(reach)), utc_date(time), utc_date(time + F.lit(after)))).alias("day")

    valid, none = source.logs.valid, _dt.timedelta(0)
    pages = valid.where(arrived("received_at")).select(around(F.col("ts"), PAGE_REACH, none))
    # An earlier claim to be new takes the flag from the record that had it.
    claim = F.struct("ts_ms", "log_offset", "ts")
    claims = valid.where((F.col("is_new_claim") == "1") & (F.col("received_at") < until)).groupBy("mid").agg(
        F.min(F.when(F.col("received_at") < since, claim)).alias("before"), F.min(claim).alias("now")
    )
    flags = claims.where("before <> now").select(utc_date(F.col("before.ts")).alias("day"))
    time = fx.typed_value(F.col("data")["create_time"], fx.TIME)
    facts = source.changes.routed.where(arrived("commit_time") & (F.col("sink_type") == "kafka"))
    days = pages.unionByName(flags).unionByName(facts.select(around(time, ORDER_REACH, ORDER_REACH)))
    return sorted(row["day"] for row in days.where("day is not null").distinct().collect())


class StatsStore:
    """Statistics tables under ``root``, each partitioned by ``dt``, the UTC day on which its windows start."""

    def __init__(self, spark: SparkSession, root: str, dimension_state: DataFrame):
        self.spark, self.root = spark, root
        self.dimension_state = dimension_state

    # ------------------------------------------------------------ writing
    def refresh(self, source: Warehouse, first: _dt.date, last: _dt.date | None = None, tables: Iterable[str] = TABLES) -> list[_dt.date]:
        """Takes in all that arrived from UTC day ``first`` to ``last`` and returns the days written again.

        Arrivals must be taken in by day, none left out. A repeated call writes the same rows once more.
        """
        since, until = _midnight(first), _midnight((last or first) + _dt.timedelta(days=1))
        days = changed_days(source, since, until)
        if days:
            known = KnownRows(source, days, until)
            for table in tables:
                self._replace(known.statistics(table), table)
        return days

    def _replace(self, rows: DataFrame, table: str) -> None:
        """Writes whole partitions; all others stay as they are."""
        if read_if_written(self.spark, f"{self.root}/columns/{table}") is None:
            rows.limit(0).write.parquet(f"{self.root}/columns/{table}")
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("dt").parquet(f"{self.root}/{table}")

    # ------------------------------------------------------------ reading
    def _stored(self, table: str) -> DataFrame:
        rows = read_if_written(self.spark, f"{self.root}/{table}")
        return self.spark.read.parquet(f"{self.root}/columns/{table}") if rows is None else rows

    def _read(self, table: str, day: str | _dt.date | None) -> DataFrame:
        rows = self._stored(table)
        return (rows if day is None else rows.where(F.col("dt") == F.lit(day).cast("date"))).drop("dt")

    def visitor_stats(self, day: str | _dt.date | None = None) -> DataFrame:
        return self._read("visitor_stats", day)

    def keyword_stats(self, day: str | _dt.date | None = None) -> DataFrame:
        return self._read("keyword_stats", day)

    def product_stats(self, day: str | _dt.date | None = None) -> DataFrame:
        products = fx.product_dimension(self.dimension_state).withColumnRenamed("id", "sku_id")
        return self._read("product_stats", day).join(products, "sku_id", "left").select(*pr.PRODUCT_STATS_COLUMNS)

    def province_stats(self, day: str | _dt.date | None = None) -> DataFrame:
        provinces = fx.province_dimension(self.dimension_state).withColumnRenamed("id", "province_id")
        return self._read("province_stats", day).join(provinces, "province_id", "left")

    def sku_sales(self, day: str | _dt.date | None = None) -> DataFrame:
        return pr.sku_sales(self._read("product_stats", day), fx.product_dimension(self.dimension_state))

    def ordered_amounts(self, day: str | _dt.date | None = None) -> DataFrame:
        return self._read("province_stats", day).select(F.col("order_amount").alias("split_total_amount"))
