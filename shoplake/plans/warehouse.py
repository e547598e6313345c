"""The warehouse's layer tables, built lazily from one folder of raw tables.

``Warehouse(spark, base_dir)`` exposes each layer as a DataFrame. Nothing is
computed until an action runs; each property builds its plan once per
instance, so a job that uses, say, page records twice shares one plan (and
Spark reuses the identical exchanges).
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.time import day_bounds
from shoplake.operators import facts as fx
from shoplake.operators import keywords as kw
from shoplake.operators import orders as od
from shoplake.operators import products as pr
from shoplake.operators import visitors as vs
from shoplake.operators.changes import ChangeTables
from shoplake.operators.logs import LogTables
from shoplake.session import checkpoint_dir, materialise
from shoplake.sources.tables import read_table

FACT_TABLES = {
    "orders": "dwd_order_info",
    "order_lines": "dwd_order_detail",
    "payments": "dwd_payment_info",
    "carts": "dwd_cart_info",
    "favors": "dwd_favor_info",
    "refunds": "dwd_order_refund_info",
    "comments": "dwd_comment_info",
}


def _in_day(df: DataFrame, ts_col: str, day: str | _dt.date | None) -> DataFrame:
    if day is None:
        return df
    start, end = day_bounds(day)
    return df.filter((F.col(ts_col) >= start) & (F.col(ts_col) < end))


class Warehouse:
    """Layer tables over the raw tables in ``base_dir``.

    With ``materialise`` (default: when the session names a shared
    ``spark.checkpoint.dir``), the parsed log records and the change envelopes
    are written once as Parquet there and every branch of a job reads them, the
    way the layered warehouse stores its detail layer; otherwise each branch
    recomputes them from the raw tables.
    """

    def __init__(self, spark: SparkSession, base_dir: str, materialise: bool | None = None):
        self.spark = spark
        self.base_dir = base_dir
        # A JSON object may repeat a key; its last value counts.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        self.materialise = checkpoint_dir(spark, required=False) is not None if materialise is None else materialise

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    # ------------------------------------------------------------ raw-derived layers
    @cached_property
    def logs(self) -> LogTables:
        return LogTables(self.table("log_lines"), store=materialise if self.materialise else None)

    @cached_property
    def changes(self) -> ChangeTables:
        return ChangeTables(
            self.table("db_changes"), self.table("route_rules"), store=materialise if self.materialise else None
        )

    @cached_property
    def dimension_state(self) -> DataFrame:
        return self.changes.dimension_state

    def facts(self, sink_table: str) -> DataFrame:
        return fx.fact_rows(self.changes.routed, sink_table)

    def fact(self, short_name: str) -> DataFrame:
        return self.facts(FACT_TABLES[short_name])

    # ------------------------------------------------------------ dimensions
    @cached_property
    def products(self) -> DataFrame:
        return fx.product_dimension(self.dimension_state)

    @cached_property
    def provinces(self) -> DataFrame:
        return fx.province_dimension(self.dimension_state)

    @cached_property
    def users(self) -> DataFrame:
        return fx.user_dimension(self.dimension_state)

    # ------------------------------------------------------------ wide tables
    @cached_property
    def order_lines_joined(self) -> DataFrame:
        return od.join_order_lines(self.fact("orders"), self.fact("order_lines"))

    @cached_property
    def order_wide(self) -> DataFrame:
        wide = od.enrich_order_lines(self.order_lines_joined, self.provinces, self.users, self.products)
        return materialise(wide, "order_wide") if self.materialise else wide

    @cached_property
    def payment_wide(self) -> DataFrame:
        return od.join_payments(self.fact("payments"), self.order_wide)

    # ------------------------------------------------------------ visitor layer
    @cached_property
    def pages(self) -> DataFrame:
        return self.logs.pages_full

    @property
    def displays(self) -> DataFrame:
        return self.logs.display_log

    @cached_property
    def unique_visits(self) -> DataFrame:
        return vs.unique_visits(self.pages)

    @cached_property
    def bounces(self) -> DataFrame:
        return vs.bounces(self.pages)

    def visitor_stats(self, day: str | _dt.date | None = None) -> DataFrame:
        """Visitor statistics; with ``day``, only windows starting that UTC day are built."""
        measures = vs.visitor_measures(self.pages, self.unique_visits, self.bounces)
        return vs.visitor_stats(_in_day(measures, "ts", day))

    # ------------------------------------------------------------ keyword layer
    @cached_property
    def search_tokens(self) -> DataFrame:
        return kw.search_tokens(kw.search_phrases(self.pages), self.table("term_dict"))

    def keyword_stats(self, day: str | _dt.date | None = None) -> DataFrame:
        return kw.keyword_stats(_in_day(self.search_tokens, "ts", day))

    # ------------------------------------------------------------ product / province layer
    def product_measures(self) -> DataFrame:
        return pr.product_measures(
            self.displays, self.pages, self.fact("favors"), self.fact("carts"), self.order_wide,
            self.payment_wide, self.fact("refunds"), self.fact("comments"),
        )

    def product_stats(self, day: str | _dt.date | None = None) -> DataFrame:
        """Product statistics; with ``day``, only windows starting that UTC day are built.

        Windows are 10 s and aligned to the epoch, so a window starts on a day
        exactly when its rows' times fall on that day: the day filter is applied
        to measure rows before the aggregation.
        """
        return pr.product_stats(_in_day(self.product_measures(), "ts", day), self.products)

    def sku_sales(self, day: str | _dt.date | None = None) -> DataFrame:
        """Ordered amount per SKU, without the windows and order counts of the product statistics."""
        return pr.sku_sales(_in_day(self.product_measures(), "ts", day), self.products)

    def ordered_amounts(self, day: str | _dt.date | None = None) -> DataFrame:
        """``split_total_amount`` of every order line."""
        return _in_day(self.order_lines_joined, "create_time", day).select("split_total_amount")

    def province_stats(self, day: str | _dt.date | None = None) -> DataFrame:
        return pr.province_stats(_in_day(self.order_wide, "create_time", day))
