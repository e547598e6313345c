"""Order, payment and product analytics over the fact streams, wide tables and dimensions."""

from __future__ import annotations

import datetime as _dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.numbers import MONEY_SUM, ratio
from shoplake.functions.time import age_in_years, as_utc_datetime, utc_date
from shoplake.operators import changes as ch
from shoplake.operators import facts as fx
from shoplake.operators.logs import display_log
from shoplake.operators.orders import AGE_AS_OF
from shoplake.operators.products import distinct_count
from shoplake.operators.sequence import DEFAULT_BUCKET_MS, carry_forward, time_bucket, with_next
from shoplake.plans.warehouse import Warehouse
from shoplake.session import materialise

DEFAULT_AS_OF = "2024-03-11 00:00:00"


def good_comment_rate_by_spu(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments and the share of good ones per product family (SPU of the comment's SKU)."""
    w = Warehouse(spark, base_dir)
    sku = fx.sku_dimension(w.dimension_state).select(F.col("id").alias("sku_id"), "spu_id")
    spu = fx.spu_dimension(w.dimension_state).select(F.col("id").alias("spu_id"), "spu_name")
    comments = w.fact("comments").select("sku_id", "appraise").join(sku, "sku_id", "left")
    agg = comments.groupBy("spu_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.sum((F.col("appraise") == "1201").cast("int")).cast("bigint").alias("good_comments"),
    )
    return agg.join(spu, "spu_id", "left").select(
        "spu_id", "spu_name", "comments", F.coalesce("good_comments", F.lit(0)).cast("bigint").alias("good_comments"),
        ratio(F.coalesce("good_comments", F.lit(0)), F.col("comments")).alias("good_rate"),
    )


def sales_by_age_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered amount, orders and buyers per user gender and ten-year age band."""
    ow = Warehouse(spark, base_dir).order_wide.withColumn(
        "age_band", (F.floor(F.col("user_age") / 10) * 10).cast("int")
    )
    return ow.groupBy("user_gender", "age_band").agg(
        F.sum("split_total_amount").cast(MONEY_SUM).alias("amount"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("user_id").alias("buyers"),
    )


def gmv_by_minute(order_wide: DataFrame) -> DataFrame:
    """Gross sales per tumbling minute. Works on streaming DataFrames in update mode."""
    w = F.window("create_time", "1 minute")
    agg = order_wide.groupBy(w.alias("w")).agg(
        F.sum("split_total_amount").cast(MONEY_SUM).alias("amount"),
        F.count(F.lit(1)).alias("lines"),
        distinct_count("order_id", order_wide.isStreaming).cast("bigint").alias("orders"),
    )
    return agg.select(F.col("w.start").alias("stt"), F.col("w.end").alias("edt"), "amount", "lines", "orders")


def live_gmv_by_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross sales per minute (the final state of the live, per-micro-batch updated table)."""
    return gmv_by_minute(Warehouse(spark, base_dir).order_wide.filter(F.col("create_time").isNotNull()))


def _orders_by_user(w: Warehouse) -> DataFrame:
    return w.fact("orders").filter(F.col("user_id").isNotNull())


def new_buyers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: buyers, buyers whose first order day it is, and their share."""
    orders = _orders_by_user(Warehouse(spark, base_dir)).select("user_id", utc_date(F.col("create_time")).alias("day"))
    per_user_day = orders.filter(F.col("day").isNotNull()).groupBy("user_id", "day").agg(F.lit(1).alias("one"))
    first = F.min("day").over(Window.partitionBy("user_id"))
    flagged = per_user_day.withColumn("is_new", (F.col("day") == first).cast("int"))
    agg = flagged.groupBy("day").agg(F.count(F.lit(1)).alias("buyers"), F.sum("is_new").cast("bigint").alias("new_buyers"))
    return agg.withColumn("new_share", ratio(F.col("new_buyers"), F.col("buyers")))


def order_payment_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per paid order: time from creation to its first payment (any time apart) and number of payments."""
    w = Warehouse(spark, base_dir)
    pays = w.fact("payments").groupBy("order_id").agg(
        F.min("create_time").alias("payment_time"), F.count(F.lit(1)).alias("payments")
    )
    orders = w.fact("orders").select(F.col("id").alias("order_id"), F.col("create_time").alias("order_time"))
    joined = orders.join(pays, "order_id", "inner")
    return joined.select(
        "order_id", "order_time", "payment_time",
        (F.unix_millis("payment_time") - F.unix_millis("order_time")).alias("latency_ms"), "payments",
    )


def unpaid_order_expiry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with no payment at or before their expiry time, with their latest known status."""
    w = Warehouse(spark, base_dir)
    orders = w.fact("orders").alias("o")
    pays = w.fact("payments").select("order_id", F.col("create_time").alias("paid_at")).alias("p")
    paid_in_time = (F.col("p.order_id") == F.col("o.id")) & (F.col("p.paid_at") <= F.col("o.expire_time"))
    unpaid = orders.filter(F.col("expire_time").isNotNull()).join(pays, paid_in_time, "left_anti")
    current = ch.current_source_rows(w.changes.envelopes, "order_info").select(
        F.col("id"), F.col("row")["order_status"].alias("last_status")
    )
    return unpaid.join(current, "id", "left").select(
        F.col("id").alias("order_id"), "user_id", "create_time", "expire_time", "total_amount", "last_status"
    )


def payments_without_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments the payment-wide join leaves out: no order, an order without wide lines, or out of range."""
    w = Warehouse(spark, base_dir)
    pays = w.fact("payments")
    missing = pays.join(w.payment_wide.select(F.col("payment_id").alias("id")).distinct(), "id", "left_anti")
    has_order = w.fact("orders").select(F.col("id").alias("order_id")).distinct().withColumn("_has_order", F.lit(True))
    has_lines = w.order_wide.select("order_id").distinct().withColumn("_has_lines", F.lit(True))
    out = missing.join(has_order, "order_id", "left").join(has_lines, "order_id", "left")
    reason = (
        F.when(F.col("_has_order").isNull(), F.lit("no_order"))
        .when(F.col("_has_lines").isNull(), F.lit("no_order_lines"))
        .otherwise(F.lit("out_of_range"))
    )
    return out.select(F.col("id").alias("payment_id"), "order_id", F.col("create_time").alias("payment_time"),
                      reason.alias("reason"))


def order_lines_outside_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines the order-wide join leaves out, with their distance from the header."""
    w = Warehouse(spark, base_dir)
    lines = w.fact("order_lines")
    missing = lines.join(w.order_wide.select(F.col("detail_id").alias("id")).distinct(), "id", "left_anti")
    headers = w.fact("orders").groupBy(F.col("id").alias("order_id")).agg(F.min("create_time").alias("header_time"))
    out = missing.join(headers, "order_id", "left")
    return out.select(
        F.col("id").alias("detail_id"), "order_id", F.col("create_time").alias("line_time"), "header_time",
        (F.unix_millis("create_time") - F.unix_millis("header_time")).alias("offset_ms"),
    )


def order_amount_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order headers whose amounts disagree with their lines (or that have no lines)."""
    w = Warehouse(spark, base_dir)
    lines = w.fact("order_lines").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("order_price") * F.col("sku_num")).cast(MONEY_SUM).alias("lines_gross"),
        F.sum("split_total_amount").cast(MONEY_SUM).alias("lines_split"),
    )
    headers = w.fact("orders").select(
        F.col("id").alias("order_id"), "original_total_amount",
        (F.col("total_amount") - F.col("feight_fee")).cast("decimal(17,2)").alias("expected_split"),
    )
    joined = headers.join(lines, "order_id", "left").withColumn("line_count", F.coalesce("line_count", F.lit(0)))
    bad = (
        (F.col("line_count") == 0)
        | ~F.col("lines_gross").eqNullSafe(F.col("original_total_amount"))
        | ~F.col("lines_split").eqNullSafe(F.col("expected_split"))
    )
    return joined.filter(bad).select(
        "order_id", F.col("line_count").cast("bigint").alias("line_count"), "original_total_amount", "lines_gross",
        "expected_split", "lines_split",
    )


def dimension_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension keys referenced by order-wide rows but absent from the dimension tables."""
    w = Warehouse(spark, base_dir)
    ow = w.order_wide
    state = w.dimension_state
    lookups = [("user", "user_id", "dim_user_info"), ("province", "province_id", "dim_base_province"),
               ("sku", "sku_id", "dim_sku_info")]
    out = None
    for dim, key, table in lookups:
        keys = ow.filter(F.col(key).isNotNull()).groupBy(F.col(key).cast("string").alias("key_value")).agg(
            F.count(F.lit(1)).alias("fact_rows")
        )
        present = state.filter(F.col("sink_table") == table).select(F.col("id").alias("key_value"))
        missing = keys.join(present, "key_value", "left_anti").select(F.lit(dim).alias("dimension"), "key_value",
                                                                        "fact_rows")
        out = missing if out is None else out.unionByName(missing)
    return out


def refund_rate_by_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per brand: ordered amount (order-wide lines) against refunded amount (refunds by the SKU's brand)."""
    w = Warehouse(spark, base_dir)
    sku = fx.sku_dimension(w.dimension_state).select(F.col("id").alias("sku_id"), "tm_id")
    ordered = w.order_wide.select("tm_id", F.col("split_total_amount").alias("ordered"), F.lit(None).alias("refunded"))
    refunded = w.fact("refunds").join(sku, "sku_id", "left").select(
        "tm_id", F.lit(None).alias("ordered"), F.col("refund_amount").alias("refunded")
    )
    both = ordered.unionByName(refunded)
    agg = both.groupBy("tm_id").agg(
        F.coalesce(F.sum("ordered"), F.lit(0)).cast(MONEY_SUM).alias("ordered"),
        F.coalesce(F.sum("refunded"), F.lit(0)).cast(MONEY_SUM).alias("refunded"),
    )
    tm = fx.trademark_dimension(w.dimension_state).select(F.col("id").alias("tm_id"), "tm_name")
    return agg.join(tm, "tm_id", "left").select(
        "tm_id", "tm_name", "ordered", "refunded", ratio(F.col("refunded"), F.col("ordered")).alias("refund_rate")
    )


CART_CONVERSION_WINDOW = _dt.timedelta(hours=24)


def cart_abandonment(spark: SparkSession, base_dir: str, within: _dt.timedelta = CART_CONVERSION_WINDOW,
                     bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Per UTC day of cart adds: carts, and those followed by an order of the same SKU by the same user within a day.

    For each cart, the user's first order line of that SKU at or after the cart
    is found by walking the (user, SKU) sequence backwards in time and carrying
    the latest order seen; the cart converted when that order is within the
    window. No cart is paired with more than one order, and hot (user, SKU)
    keys are spread by time buckets.
    """
    w = Warehouse(spark, base_dir)
    carts = w.fact("carts").filter(F.col("create_time").isNotNull()).select(
        "user_id", "sku_id", F.col("create_time").alias("t"), F.lit(1).alias("kind"), F.col("id").alias("cart_id"),
        F.lit(None).cast("timestamp").alias("order_time"),
    )
    orders = w.order_wide.filter(
        F.col("create_time").isNotNull() & F.col("user_id").isNotNull() & F.col("sku_id").isNotNull()
    ).select(
        "user_id", "sku_id", F.col("create_time").alias("t"), F.lit(0).alias("kind"),
        F.lit(None).cast("bigint").alias("cart_id"), F.col("create_time").alias("order_time"),
    )
    # Descending time; at equal times orders come first, so an order at the cart's instant counts.
    seq = carts.unionByName(orders).withColumn("_back", -F.unix_millis("t"))
    walked = carry_forward(
        seq, ["user_id", "sku_id"], ["_back", "kind"], "order_time", F.floor(F.col("_back") / bucket_ms),
        name="next_order",
    )
    keyed = F.col("user_id").isNotNull() & F.col("sku_id").isNotNull()
    in_time = F.col("next_order").isNotNull() & (F.col("next_order") <= F.col("t") + F.lit(within))
    rows = walked.filter(F.col("kind") == 1).select("cart_id", "t", (keyed & in_time).cast("int").alias("conv"))
    agg = rows.groupBy(utc_date(F.col("t")).alias("day")).agg(
        F.count(F.lit(1)).alias("carts"), F.sum("conv").cast("bigint").alias("converted")
    )
    return agg.select("day", "carts", "converted", (F.col("carts") - F.col("converted")).alias("abandoned"),
                      ratio(F.col("converted"), F.col("carts")).alias("conversion"))


def user_rfm(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per buyer: last order time, whole days since it, distinct orders and summed order amounts."""
    at = as_utc_datetime(as_of)
    orders = Warehouse(spark, base_dir).fact("orders").filter(F.col("user_id").isNotNull())
    agg = orders.groupBy("user_id").agg(
        F.max("create_time").alias("last_order_time"),
        F.count_distinct("id").alias("frequency"),
        F.sum("total_amount").cast(MONEY_SUM).alias("monetary"),
    )
    recency = F.floor((F.lit(int(at.timestamp() * 1000)) - F.unix_millis("last_order_time")) / 86_400_000).cast("int")
    return agg.select("user_id", "last_order_time", recency.alias("recency_days"), "frequency", "monetary")


def repeat_purchase_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers, buyers with two or more distinct orders, and their share."""
    orders = Warehouse(spark, base_dir).fact("orders").filter(F.col("user_id").isNotNull())
    per_user = orders.groupBy("user_id").agg(F.count_distinct("id").alias("n"))
    agg = per_user.agg(
        F.count(F.lit(1)).alias("buyers"), F.coalesce(F.sum((F.col("n") >= 2).cast("int")), F.lit(0)).cast("bigint").alias("repeat_buyers")
    )
    return agg.withColumn("rate", ratio(F.col("repeat_buyers"), F.col("buyers")))


def sku_daily_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (UTC day, SKU): impressions, detail clicks, cart adds, ordered units, orders and click-through rate."""
    m = Warehouse(spark, base_dir).product_measures()
    agg = m.groupBy(utc_date(F.col("ts")).alias("day"), "sku_id").agg(
        F.coalesce(F.sum("display_ct"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.sum("click_ct"), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.sum("cart_ct"), F.lit(0)).cast("bigint").alias("carts"),
        F.coalesce(F.sum("order_sku_num"), F.lit(0)).cast("bigint").alias("units"),
        F.count_distinct("order_oid").alias("orders"),
    )
    nonzero = (F.col("impressions") != 0) | (F.col("clicks") != 0) | (F.col("carts") != 0) | (F.col("units") != 0) | (
        F.col("orders") != 0
    )
    return agg.filter(nonzero).withColumn("click_rate", ratio(F.col("clicks"), F.col("impressions")))


def channel_attribution(spark: SparkSession, base_dir: str, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Orders, amount and buyers by the channel of the buyer's latest page record at or before the order.

    An as-of lookup written as a sequence per user: page records and orders are
    merged in time order (a page at the order's instant comes first), and each
    order takes the channel carried forward from the user's latest page.
    """
    w = Warehouse(spark, base_dir)
    pages = w.pages.filter(F.col("uid").isNotNull()).select(
        F.col("uid").alias("user"), "ts", F.lit(0).alias("kind"), F.col("log_offset").alias("tie"),
        F.struct("ch").alias("page_ch"), F.lit(None).cast("bigint").alias("order_id"),
        F.lit(None).cast("decimal(16,2)").alias("total_amount"), F.lit(None).cast("bigint").alias("user_id"),
    )
    orders = w.fact("orders").filter(F.col("create_time").isNotNull()).select(
        F.col("user_id").cast("string").alias("user"), F.col("create_time").alias("ts"), F.lit(1).alias("kind"),
        F.col("id").alias("tie"), F.lit(None).cast("struct<ch:string>").alias("page_ch"), F.col("id").alias("order_id"),
        "total_amount", "user_id",
    )
    merged = carry_forward(
        pages.unionByName(orders), ["user"], ["ts", "kind", "tie"], "page_ch", time_bucket(F.col("ts"), bucket_ms),
        name="last_page",
    )
    attributed = merged.filter(F.col("kind") == 1).select(
        F.col("last_page.ch").alias("ch"), "order_id", "total_amount", "user_id"
    )
    no_time = w.fact("orders").filter(F.col("create_time").isNull()).select(
        F.lit(None).cast("string").alias("ch"), F.col("id").alias("order_id"), "total_amount", "user_id"
    )
    return attributed.unionByName(no_time).groupBy("ch").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast(MONEY_SUM).alias("amount"),
        F.count_distinct("user_id").alias("buyers"),
    )


def sku_pairs(lines: DataFrame) -> DataFrame:
    """Pairs of SKUs ordered together, from order lines (order_id, sku_id): shared orders, own orders and lift."""
    baskets = lines.select("order_id", "sku_id").dropna().distinct()
    n = baskets.select("order_id").distinct().count()
    sold = baskets.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"))
    a = baskets.select("order_id", F.col("sku_id").alias("sku_a"))
    b = baskets.select("order_id", F.col("sku_id").alias("sku_b"))
    pairs = a.join(b, "order_id").where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders"))
    counted = pairs.join(sold.toDF("sku_a", "orders_a"), "sku_a").join(sold.toDF("sku_b", "orders_b"), "sku_b")
    lift = F.col("orders").cast("double") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("sku_a", "sku_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products that customers buy together, with how much more often than by chance."""
    return sku_pairs(Warehouse(spark, base_dir).fact("order_lines"))


PLACEMENT = ["page_id", "display_type", "pos_id"]
CLICK_TO_ORDER = _dt.timedelta(hours=24)


def placement_results(pages: DataFrame, order_wide: DataFrame, within: _dt.timedelta = CLICK_TO_ORDER,
                      bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Impressions, clicks and ordered amount per placement (page, display type, position) of products.

    A display is clicked when the device's next page is the detail page of its product, reached from the
    showing page. An order line belongs to its buyer's latest click on the product, if that is recent enough:
    clicks and lines are merged in time order per buyer and product, so nothing is paired up.
    ``pages`` are page records with their ``displays``.
    """
    after = ["ts", "log_offset", "page_id", "last_page_id", "item", "item_type", "uid"]
    shown = with_next(pages, ["mid"], ["ts", "log_offset"], after, time_bucket(F.col("ts"), bucket_ms))
    n = F.col("next")
    opened = (n["last_page_id"] == F.col("page_id")) & (n["page_id"] == "good_detail") & (n["item_type"] == "sku_id")
    detail = shown.select("log_offset", F.when(opened, n).alias("detail"))
    displays = materialise(
        display_log(pages).filter(F.col("item_type") == "sku_id").select("log_offset", "idx", "item", *PLACEMENT), "product_displays"
    )
    clicks = (
        displays.join(detail.filter(F.col("detail").isNotNull()), "log_offset")
        .filter(F.col("item") == F.col("detail.item"))
        .groupBy("log_offset").agg(F.min(F.struct("idx", *PLACEMENT, "detail")).alias("c"))
        .select("c.*")
    )
    amount = "decimal(16,2)"
    clicked = clicks.select(
        F.col("detail.uid").alias("buyer"), F.col("detail.item").alias("item"), F.col("detail.ts").alias("ts"),
        F.lit(0).alias("kind"), F.col("detail.log_offset").alias("tie"),
        F.struct(F.col("detail.ts").alias("ts"), *PLACEMENT).alias("click"), F.lit(None).cast(amount).alias("amount"),
    )
    bought = order_wide.select(
        F.col("user_id").cast("string").alias("buyer"), F.col("sku_id").cast("string").alias("item"),
        F.col("create_time").alias("ts"), F.lit(1).alias("kind"), F.col("detail_id").alias("tie"),
        F.lit(None).cast(clicked.schema["click"].dataType).alias("click"), F.col("split_total_amount").alias("amount"),
    )
    merged = carry_forward(
        clicked.unionByName(bought).dropna(subset=["buyer", "item", "ts"]), ["buyer", "item"], ["ts", "kind", "tie"],
        "click", time_bucket(F.col("ts"), bucket_ms), name="last_click",
    )
    credited = merged.filter((F.col("kind") == 1) & (F.col("last_click.ts") >= F.col("ts") - F.lit(within)))
    one, none = F.lit(1), F.lit(0)

    def measures(df: DataFrame, source: str, impressions: Column, clicks: Column, lines: Column, value: Column) -> DataFrame:
        return df.select(*[F.col(f"{source}{c}").alias(c) for c in PLACEMENT], impressions.alias("i"), clicks.alias("c"),
                         lines.alias("l"), value.cast(amount).alias("a"))

    rows = measures(displays, "", one, none, none, none).unionByName(measures(clicks, "", none, one, none, none)).unionByName(
        measures(credited, "last_click.", none, none, one, F.coalesce("amount", none))
    )
    return rows.groupBy(*PLACEMENT).agg(
        F.sum("i").alias("impressions"), F.sum("c").alias("clicks"), F.sum("l").alias("order_lines"),
        F.sum("a").cast("decimal(38,2)").alias("amount"),
    ).select(*PLACEMENT, "impressions", "clicks", ratio(F.col("clicks"), F.col("impressions")).alias("click_rate"),
             "order_lines", "amount")


def placement_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which product placements sell: impressions, clicks and ordered amount per page, display type and position."""
    w = Warehouse(spark, base_dir)
    return placement_results(w.pages, w.order_wide)


# ---------------------------------------------------------------- point-in-time dimensions

# Dimension columns carried by the point-in-time lookup: output name -> (dimension table, source column).
AS_OF_COLUMNS = {
    "sku_name": ("dim_sku_info", "sku_name"),
    "spu_id": ("dim_sku_info", "spu_id"),
    "tm_id": ("dim_sku_info", "tm_id"),
    "category3_id": ("dim_sku_info", "category3_id"),
    "spu_name": ("dim_spu_info", "spu_name"),
    "tm_name": ("dim_base_trademark", "tm_name"),
    "category3_name": ("dim_base_category3", "name"),
    "province_name": ("dim_base_province", "name"),
    "user_gender": ("dim_user_info", "gender"),
    "birthday": ("dim_user_info", "birthday"),
}


def dimensions_as_of(writes: DataFrame, requests: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Point-in-time lookups: each request (req, role, sink_table, id, at_time, at_seq) gets every
    dimension column as it stood after the last write at or before (at_time, at_seq).

    Writes and requests of one (table, id) are merged in (time, seq, writes first)
    order and each column's last supplied value (a supplied null included) is
    carried forward; bucketing by time keeps a hot key spread over many tasks.
    """
    cols = list(AS_OF_COLUMNS)

    def supplied(out: str) -> Column:
        table, src = AS_OF_COLUMNS[out]
        return F.when(
            (F.col("sink_table") == table) & F.map_contains_key("data", src), F.struct(F.col("data")[src].alias("v"))
        )

    w_rows = writes.select(
        F.lit(None).cast("bigint").alias("req"), F.lit(None).cast("string").alias("role"), "sink_table", "id",
        F.col("commit_time").alias("at_time"), F.col("seq").alias("at_seq"), F.lit(0).alias("kind"),
        *[supplied(c).alias(c) for c in cols],
    )
    r_rows = requests.select(
        "req", "role", "sink_table", "id", "at_time", "at_seq", F.lit(1).alias("kind"),
        *[F.lit(None).cast("struct<v:string>").alias(c) for c in cols],
    )
    merged = carry_forward(
        w_rows.unionByName(r_rows), ["sink_table", "id"], ["at_time", "at_seq", "kind"], cols,
        time_bucket(F.col("at_time"), bucket_ms), name=[f"{c}_at" for c in cols],
    )
    return merged.filter(F.col("kind") == 1).select(
        "req", "role", *[F.col(f"{c}_at.v").alias(c) for c in cols]
    )


def order_wide_as_of_dims(spark: SparkSession, base_dir: str, age_as_of: _dt.date = AGE_AS_OF) -> DataFrame:
    """Order-wide rows with dimension values as they stood when each order line was committed."""
    w = Warehouse(spark, base_dir)
    lines = w.order_lines_joined
    writes = ch.dimension_writes(w.changes.routed)
    base = lines.select("detail_id", "order_id", "line_sku_name", "sku_id", "province_id", "user_id", "line_seq", "line_commit_time")

    def request(role: str, table: str, key: Column, frame: DataFrame) -> DataFrame:
        return frame.select(
            F.col("detail_id").alias("req"), F.lit(role).alias("role"), F.lit(table).alias("sink_table"),
            key.cast("string").alias("id"), F.col("line_commit_time").alias("at_time"), F.col("line_seq").alias("at_seq"),
        ).filter(F.col("id").isNotNull())

    first = (
        request("sku", "dim_sku_info", F.col("sku_id"), base)
        .unionByName(request("province", "dim_base_province", F.col("province_id"), base))
        .unionByName(request("user", "dim_user_info", F.col("user_id"), base))
    )
    got = dimensions_as_of(writes, first)
    pivot1 = got.groupBy(F.col("req").alias("detail_id")).agg(
        *[F.max(F.when(F.col("role") == "sku", F.col(c))).alias(c) for c in ("sku_name", "spu_id", "tm_id", "category3_id")],
        F.max(F.when(F.col("role") == "province", F.col("province_name"))).alias("province_name"),
        F.max(F.when(F.col("role") == "user", F.col("user_gender"))).alias("user_gender"),
        F.max(F.when(F.col("role") == "user", F.col("birthday"))).alias("birthday"),
    )
    stage = base.join(pivot1, "detail_id", "left")
    second = (
        request("spu", "dim_spu_info", F.col("spu_id").try_cast("bigint"), stage)
        .unionByName(request("tm", "dim_base_trademark", F.col("tm_id").try_cast("bigint"), stage))
        .unionByName(request("category", "dim_base_category3", F.col("category3_id").try_cast("bigint"), stage))
    )
    got2 = dimensions_as_of(writes, second)
    pivot2 = got2.groupBy(F.col("req").alias("detail_id")).agg(
        F.max(F.when(F.col("role") == "spu", F.col("spu_name"))).alias("spu_name"),
        F.max(F.when(F.col("role") == "tm", F.col("tm_name"))).alias("tm_name"),
        F.max(F.when(F.col("role") == "category", F.col("category3_name"))).alias("category3_name"),
    )
    out = stage.join(pivot2, "detail_id", "left")
    return out.select(
        "detail_id", "order_id", "sku_id",
        F.coalesce(F.col("sku_name"), F.col("line_sku_name")).alias("sku_name"),
        "spu_name", "tm_name", "category3_name", "province_name", "user_gender",
        age_in_years(F.col("birthday").try_cast("bigint"), age_as_of).alias("user_age"),
    )


# ---------------------------------------------------------------- demand forecast


def daily_sku_activity(w: Warehouse) -> DataFrame:
    """Per (SKU, UTC day): ordered units (order-wide lines), detail page views and cart adds."""
    m = w.product_measures()
    return m.groupBy("sku_id", utc_date(F.col("ts")).alias("day")).agg(
        F.coalesce(F.sum("order_sku_num"), F.lit(0)).cast("double").alias("units"),
        F.coalesce(F.sum("click_ct"), F.lit(0)).cast("double").alias("views"),
        F.coalesce(F.sum("cart_ct"), F.lit(0)).cast("double").alias("carts"),
    )


FEATURES = ["units", "views", "carts"]


def fit_next_day_model(activity: DataFrame) -> np.ndarray:
    """Least-squares coefficients of next-day units on (1, units, views, carts) of the day before.

    The design is reduced on the cluster to its 4x4 normal equations (sums of
    products), so only 20 numbers reach the driver whatever the data size.
    """
    # The last day has no next day yet, so its rows teach nothing.
    last = activity.agg(F.max("day")).first()[0]
    nxt = activity.select("sku_id", F.date_sub("day", 1).alias("day"), F.col("units").alias("target"))
    pairs = activity.join(nxt, ["sku_id", "day"], "left").where(F.col("day") < F.lit(last)).fillna(0.0, ["target"])
    xs = [F.lit(1.0)] + [F.col(c) for c in FEATURES]
    sums = [F.sum(a * b) for i, a in enumerate(xs) for b in xs[i:]] + [F.sum(a * F.col("target")) for a in xs]
    row = pairs.agg(*sums).first()
    k = len(xs)
    xtx = np.zeros((k, k))
    it = iter(row[: k * (k + 1) // 2])
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = next(it) or 0.0
    xty = np.array([v or 0.0 for v in row[k * (k + 1) // 2:]])
    coef, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
    return coef


def forecast_next_day(activity: DataFrame, coef: np.ndarray, day: _dt.date) -> DataFrame:
    """Forecast units for ``day`` for every SKU with any history, from its activity on the day before
    (zero when it had none); forecasts are never negative."""
    prev = activity.filter(F.col("day") == F.lit(day - _dt.timedelta(days=1))).select("sku_id", *FEATURES)
    skus = activity.select("sku_id").distinct()
    base = skus.join(prev, "sku_id", "left").fillna(0.0, FEATURES)
    pred = F.lit(float(coef[0]))
    for c, b in zip(FEATURES, coef[1:]):
        pred = pred + F.lit(float(b)) * F.col(c)
    return base.select(
        "sku_id", F.lit(day).alias("forecast_day"), F.greatest(pred, F.lit(0.0)).alias("forecast_units"),
        F.col("units").alias("units_last_day"), F.col("views").alias("views_last_day"),
        F.col("carts").alias("carts_last_day"),
    )


def sku_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-day ordered units per SKU from the last day's orders, detail views and cart adds (linear model).

    The forecast day follows the last day with any order or detail view.
    """
    activity = daily_sku_activity(Warehouse(spark, base_dir))
    last_day = activity.filter((F.col("units") > 0) | (F.col("views") > 0)).agg(F.max("day")).first()[0]
    if last_day is None:
        return spark.createDataFrame(
            [], "sku_id bigint, forecast_day date, forecast_units double, units_last_day double, "
                "views_last_day double, carts_last_day double")
    coef = fit_next_day_model(activity.filter(F.col("day") <= F.lit(last_day)))
    return forecast_next_day(activity, coef, last_day + _dt.timedelta(days=1))
