"""Daily dashboard reports over the statistics tables.

Every report takes a folder of raw tables or a ``StatsStore``, of which it reads one day's partition.

Every report filters on the UTC day of the window start. Because windows are
10 s and epoch-aligned, that is the same as the day of each measure's own time,
so the statistics are built only for the requested day (the filter runs on
measure rows, before the windowed aggregation).

Ranked reports order by the measure, then by the group key (nulls last), and
return an explicit 1-based ``rank``; they are genuine top-k queries, planned as
``TakeOrderedAndProject`` (bounded memory per task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.numbers import MONEY_SUM, half_up_ratio
from shoplake.functions.time import utc_hour
from shoplake.plans.stats_store import StatsStore
from shoplake.plans.warehouse import Warehouse

DEFAULT_DAY = "2024-03-06"
VISITOR_MEASURES = ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]


def _statistics(spark: SparkSession, source: str | StatsStore) -> Warehouse | StatsStore:
    return source if isinstance(source, StatsStore) else Warehouse(spark, source)


def _ranked(df: DataFrame, order: list[Column], limit: int) -> DataFrame:
    top = df.orderBy(*order).limit(limit)
    # Row numbers over the already-limited top rows (at most ``limit`` rows in one partition).
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def gmv(spark: SparkSession, base_dir: str | StatsStore, day: str = DEFAULT_DAY) -> DataFrame:
    """Gross merchandise value of one day: all ordered amounts, paid or not, no refunds deducted."""
    lines = _statistics(spark, base_dir).ordered_amounts(day)
    return lines.agg(F.coalesce(F.sum("split_total_amount"), F.lit(0)).cast(MONEY_SUM).alias("gmv"))


def sales_by_province(spark: SparkSession, base_dir: str | StatsStore, day: str = DEFAULT_DAY) -> DataFrame:
    """Order amount per province for one day (no placeholder row when empty)."""
    stats = _statistics(spark, base_dir).province_stats(day)
    return stats.groupBy("province_id", "province_name").agg(
        F.sum("order_amount").cast(MONEY_SUM).alias("order_amount")
    )


def traffic_by_visitor_type(spark: SparkSession, base_dir: str | StatsStore, day: str = DEFAULT_DAY) -> DataFrame:
    """Visitor measures of one day per is_new value."""
    stats = _statistics(spark, base_dir).visitor_stats(day)
    return stats.groupBy("is_new").agg(*[F.sum(m).cast("bigint").alias(m) for m in VISITOR_MEASURES])


def traffic_by_hour(spark: SparkSession, base_dir: str | StatsStore, day: str = DEFAULT_DAY) -> DataFrame:
    """Per UTC hour of one day: uv, pv, bounces and new-visitor uv."""
    stats = _statistics(spark, base_dir).visitor_stats(day)
    return stats.groupBy(utc_hour(F.col("stt")).alias("hr")).agg(
        F.sum("uv_ct").cast("bigint").alias("uv_ct"),
        F.sum("pv_ct").cast("bigint").alias("pv_ct"),
        F.sum("uj_ct").cast("bigint").alias("uj_ct"),
        F.sum(F.when(F.col("is_new") == "1", F.col("uv_ct")).otherwise(0)).cast("bigint").alias("new_uv"),
    )


def hourly_series(spark: SparkSession, base_dir: str | StatsStore, day: str = DEFAULT_DAY) -> DataFrame:
    """Exactly 24 rows, hour '00' to '23', with uv, pv and new uv; empty hours are zero."""
    hours = spark.range(24).select(F.col("id").cast("int").alias("hr"))
    traffic = traffic_by_hour(spark, base_dir, day)
    joined = hours.join(traffic, "hr", "left")
    return joined.select(
        F.lpad(F.col("hr").cast("string"), 2, "0").alias("hr"),
        F.coalesce(F.col("uv_ct"), F.lit(0)).cast("bigint").alias("uv"),
        F.coalesce(F.col("pv_ct"), F.lit(0)).cast("bigint").alias("pv"),
        F.coalesce(F.col("new_uv"), F.lit(0)).cast("bigint").alias("new_uv"),
    )


def total_pv(spark: SparkSession, base_dir: str | StatsStore, day: str = DEFAULT_DAY) -> DataFrame:
    """Total page views of one day and the number of statistics rows behind it."""
    stats = _statistics(spark, base_dir).visitor_stats(day)
    return stats.agg(
        F.coalesce(F.sum("pv_ct"), F.lit(0)).cast("bigint").alias("pv_ct"),
        F.count(F.lit(1)).cast("bigint").alias("stats_rows"),
    )


def total_uv(spark: SparkSession, base_dir: str | StatsStore, day: str = DEFAULT_DAY) -> DataFrame:
    """Total unique visitors of one day and the number of statistics rows behind it."""
    stats = _statistics(spark, base_dir).visitor_stats(day)
    return stats.agg(
        F.coalesce(F.sum("uv_ct"), F.lit(0)).cast("bigint").alias("uv_ct"),
        F.count(F.lit(1)).cast("bigint").alias("stats_rows"),
    )


def _bounce_rate(uj: Column, sv: Column) -> Column:
    return half_up_ratio(uj * 100, sv, 2)


def _seconds_per_visit(dur: Column, sv: Column) -> Column:
    # Rounded to whole milliseconds first, then to tenths of a second (both half-up).
    ms = half_up_ratio(dur, sv, 0)
    return F.when(sv == 0, F.lit(0)).otherwise(half_up_ratio(ms, F.lit(1000), 1))


def _pages_per_visit(pv: Column, sv: Column) -> Column:
    return half_up_ratio(pv, sv, 2)


def visit_ratios(spark: SparkSession, base_dir: str | StatsStore, day: str = DEFAULT_DAY) -> DataFrame:
    """Bounce rate, seconds per visit and pages per visit of one day per is_new value."""
    t = traffic_by_visitor_type(spark, base_dir, day)
    sv = F.col("sv_ct")
    return t.select(
        "is_new",
        _bounce_rate(F.col("uj_ct"), sv).cast("decimal(10,2)").alias("bounce_rate"),
        _seconds_per_visit(F.col("dur_sum"), sv).cast("decimal(10,1)").alias("seconds_per_visit"),
        _pages_per_visit(F.col("pv_ct"), sv).cast("decimal(10,2)").alias("pages_per_visit"),
    )


def visitor_scorecard(spark: SparkSession, base_dir: str | StatsStore, day: str = DEFAULT_DAY) -> DataFrame:
    """Five metrics of one day side by side for new ('1') and returning (any other flag) visitors."""
    stats = _statistics(spark, base_dir).visitor_stats(day)
    is_new = F.coalesce(F.col("is_new") == "1", F.lit(False))

    def total(m: str, new: bool) -> Column:
        cond = is_new if new else ~is_new
        return F.coalesce(F.sum(F.when(cond, F.col(m))), F.lit(0)).cast("bigint")

    sums = stats.agg(*[total(m, n).alias(f"{m}_{'n' if n else 'r'}") for m in VISITOR_MEASURES for n in (True, False)])

    def metrics(sfx: str) -> list[Column]:
        def c(m: str) -> Column:
            return F.col(f"{m}_{sfx}")

        sv = c("sv_ct")
        return [
            c("uv_ct").cast("decimal(20,2)"),
            c("pv_ct").cast("decimal(20,2)"),
            _bounce_rate(c("uj_ct"), sv).cast("decimal(20,2)"),
            _seconds_per_visit(c("dur_sum"), sv).cast("decimal(20,2)"),
            _pages_per_visit(c("pv_ct"), sv).cast("decimal(20,2)"),
        ]

    names = ["uv", "pv", "bounce_rate", "seconds_per_visit", "pages_per_visit"]
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("metric"), n.alias("new_value"), r.alias("returning_value"))
            for name, n, r in zip(names, metrics("n"), metrics("r"))
        ]
    )
    return sums.select(F.inline(rows))


def _top_products(base_dir_stats: DataFrame, keys: list[str], measures: dict[str, Column], order_key: str,
                  limit: int) -> DataFrame:
    grouped = base_dir_stats.groupBy(*keys).agg(*[c.alias(n) for n, c in measures.items()])
    first_measure = next(iter(measures))
    order = [F.col(first_measure).desc(), F.col(order_key).asc_nulls_last()]
    return _ranked(grouped, order, limit)


def top_brands(spark: SparkSession, base_dir: str | StatsStore, day: str = DEFAULT_DAY, limit: int = 5) -> DataFrame:
    """The brands (by name) with the largest ordered amount on one day."""
    stats = _statistics(spark, base_dir).sku_sales(day)
    top = _top_products(stats, ["tm_name"], {"order_amount": F.sum("order_amount").cast(MONEY_SUM)}, "tm_name", limit)
    return top.select("rank", "tm_name", "order_amount")


def top_categories(spark: SparkSession, base_dir: str | StatsStore, day: str = DEFAULT_DAY, limit: int = 5) -> DataFrame:
    """The third-level categories with the largest ordered amount on one day."""
    stats = _statistics(spark, base_dir).sku_sales(day)
    top = _top_products(
        stats, ["category3_name"], {"order_amount": F.sum("order_amount").cast(MONEY_SUM)}, "category3_name", limit
    )
    return top.select("rank", "category3_name", "order_amount")


def top_spus(spark: SparkSession, base_dir: str | StatsStore, day: str = DEFAULT_DAY, limit: int = 10) -> DataFrame:
    """The product families with the largest ordered amount on one day, with summed per-SKU order counts.

    An order with two SKUs of one family counts twice, as the per-SKU counts are added.
    """
    stats = _statistics(spark, base_dir).product_stats(day)
    top = _top_products(
        stats, ["spu_id", "spu_name"],
        {"order_amount": F.sum("order_amount").cast(MONEY_SUM), "order_ct": F.sum("order_ct").cast("bigint")},
        "spu_id", limit,
    )
    return top.select("rank", "spu_id", "spu_name", "order_amount", "order_ct")


# Weight of a keyword count by the source that produced it.
SOURCE_WEIGHTS = {"SEARCH": 10, "ORDER": 3, "CART": 2, "CLICK": 1}


def source_weight(source: Column) -> Column:
    s = F.upper(source)
    out = F.lit(0)
    for name, weight in reversed(list(SOURCE_WEIGHTS.items())):
        out = F.when(s == name, F.lit(weight)).otherwise(out)
    return out


def top_keywords(spark: SparkSession, base_dir: str | StatsStore, day: str = DEFAULT_DAY, limit: int = 20) -> DataFrame:
    """The most searched keywords of one day (ranked by count), with a source-weighted score."""
    stats = _statistics(spark, base_dir).keyword_stats(day)
    grouped = stats.groupBy("keyword").agg(
        F.sum("ct").cast("bigint").alias("ct"),
        F.sum(F.col("ct") * source_weight(F.col("source"))).cast("bigint").alias("score"),
    )
    top = _ranked(grouped, [F.col("ct").desc(), F.col("keyword").asc()], limit)
    return top.select("rank", "keyword", "ct", "score")


__all__ = [
    "gmv", "hourly_series", "sales_by_province", "top_brands", "top_categories", "top_keywords", "top_spus",
    "total_pv", "total_uv", "traffic_by_hour", "traffic_by_visitor_type", "visit_ratios", "visitor_scorecard",
]
