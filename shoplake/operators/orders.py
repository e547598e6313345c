"""Order-line and payment wide tables.

``order_wide``: each order line joined to its header when the line's time lies
within 5 s of the header's, then enriched by left lookups of province, user
and product (SKU + SPU + brand + category, pre-joined into one product
dimension). ``payment_wide``: each payment joined to the order-wide lines of
its order created from 15 minutes before to 5 seconds after it.

Both interval joins are equi-joins on the order id with a range predicate, so
Spark plans them as a sort-merge (or broadcast) join on the id; orders hold a
handful of lines, so the id is never a hot key. Dimension lookups are left
joins; AQE broadcasts the small dimensions at runtime when their measured size
allows it, and falls back to a shuffle join for large ones (users, SKUs).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.time import age_in_years, utc_day_text, utc_hour_text
from shoplake.operators.joins import interval_condition

ORDER_LINE_LOWER = _dt.timedelta(seconds=-5)
ORDER_LINE_UPPER = _dt.timedelta(seconds=5)
PAYMENT_LOWER = _dt.timedelta(minutes=-15)
PAYMENT_UPPER = _dt.timedelta(seconds=5)
AGE_AS_OF = _dt.date(2024, 3, 11)

ORDER_WIDE_COLUMNS = [
    "detail_id", "order_id", "user_id", "sku_id", "sku_name", "order_price", "sku_num",
    "split_total_amount", "split_activity_amount", "split_coupon_amount", "split_feight_fee",
    "order_status", "total_amount", "activity_reduce_amount", "coupon_reduce_amount",
    "original_total_amount", "feight_fee", "expire_time", "operate_time", "create_time",
    "create_date", "create_hour", "province_id", "province_name", "province_area_code",
    "province_iso_code", "province_3166_2_code", "user_age", "user_gender", "spu_id", "spu_name",
    "tm_id", "tm_name", "category3_id", "category3_name",
]

PAYMENT_WIDE_COLUMNS = [
    "payment_id", "subject", "payment_type", "payment_create_time", "callback_time",
    "order_create_time", "detail_id", "order_id", "user_id", "total_amount", "sku_id", "sku_name",
    "order_price", "sku_num", "split_total_amount", "split_activity_amount", "split_coupon_amount",
    "province_id", "province_name", "user_age", "user_gender", "spu_id", "spu_name", "tm_id",
    "tm_name", "category3_id", "category3_name",
]


def join_order_lines(
    headers: DataFrame,
    lines: DataFrame,
    lower: _dt.timedelta = ORDER_LINE_LOWER,
    upper: _dt.timedelta = ORDER_LINE_UPPER,
) -> DataFrame:
    """Order lines joined to their header within [header time + lower, header time + upper].

    One row per joined pair, carrying the header's create_time (and the line's
    change seq/time as ``line_seq``/``line_commit_time``). ``known_at`` is when the
    later of the two was committed, or the line if headers do not say. Works on
    streaming DataFrames with watermarks on both create_time columns.
    """
    known = F.greatest("h.change_time", "l.change_time") if "change_time" in headers.columns else F.col("l.change_time")
    h = headers.alias("h")
    line = lines.alias("l")
    cond = (F.col("l.order_id") == F.col("h.id")) & interval_condition(
        F.col("h.create_time"), F.col("l.create_time"), lower, upper
    )
    return h.join(line, cond, "inner").select(
        F.col("l.id").alias("detail_id"),
        F.col("l.order_id").alias("order_id"),
        F.col("h.user_id").alias("user_id"),
        F.col("l.sku_id").alias("sku_id"),
        F.col("l.sku_name").alias("line_sku_name"),
        F.col("l.order_price").alias("order_price"),
        F.col("l.sku_num").alias("sku_num"),
        F.col("l.split_total_amount").alias("split_total_amount"),
        F.col("l.split_activity_amount").alias("split_activity_amount"),
        F.col("l.split_coupon_amount").alias("split_coupon_amount"),
        F.lit(None).cast("decimal(16,2)").alias("split_feight_fee"),
        F.col("h.order_status").alias("order_status"),
        F.col("h.total_amount").alias("total_amount"),
        F.col("h.activity_reduce_amount").alias("activity_reduce_amount"),
        F.col("h.coupon_reduce_amount").alias("coupon_reduce_amount"),
        F.col("h.original_total_amount").alias("original_total_amount"),
        F.col("h.feight_fee").alias("feight_fee"),
        F.col("h.expire_time").alias("expire_time"),
        F.col("h.operate_time").alias("operate_time"),
        F.col("h.create_time").alias("create_time"),
        utc_day_text(F.col("h.create_time")).alias("create_date"),
        utc_hour_text(F.col("h.create_time")).alias("create_hour"),
        F.col("h.province_id").alias("province_id"),
        F.col("l.change_seq").alias("line_seq"),
        F.col("l.change_time").alias("line_commit_time"),
        known.alias("known_at"),
    )


def enrich_order_lines(
    joined: DataFrame,
    provinces: DataFrame,
    users: DataFrame,
    products: DataFrame,
    age_as_of: _dt.date = AGE_AS_OF,
    keep_internal: bool = False,
) -> DataFrame:
    """Left lookups of province, user and product attributes; a missing dimension gives nulls.

    The dimension's sku_name replaces the line's when it is not null.
    """
    p = provinces.withColumnRenamed("id", "province_id")
    u = users.select(
        F.col("id").alias("user_id"), "user_gender", age_in_years(F.col("birthday"), age_as_of).alias("user_age")
    )
    prod = products.select(
        F.col("id").alias("sku_id"), F.col("sku_name").alias("dim_sku_name"), "spu_id", "spu_name", "tm_id",
        "tm_name", "category3_id", "category3_name",
    )
    out = (
        joined.join(p, "province_id", "left")
        .join(u, "user_id", "left")
        .join(prod, "sku_id", "left")
        .withColumn("sku_name", F.coalesce(F.col("dim_sku_name"), F.col("line_sku_name")))
    )
    extra = ["line_seq", "line_commit_time"] if keep_internal else []
    return out.select(*ORDER_WIDE_COLUMNS, *extra)


def join_payments(
    payments: DataFrame,
    order_wide: DataFrame,
    lower: _dt.timedelta = PAYMENT_LOWER,
    upper: _dt.timedelta = PAYMENT_UPPER,
    keep_internal: bool = False,
) -> DataFrame:
    """Payments joined to order-wide lines of their order created within [payment + lower, payment + upper].

    The payment's user_id and total_amount replace the order's. Works on
    streaming DataFrames with watermarks on both time columns. ``keep_internal``
    adds ``known_at``, when the last of the joined rows was committed.
    """
    known = [F.greatest("p.change_time", "o.known_at").alias("known_at")] if keep_internal else []
    pay = payments.alias("p")
    ow = order_wide.alias("o")
    cond = (F.col("o.order_id") == F.col("p.order_id")) & interval_condition(
        F.col("p.create_time"), F.col("o.create_time"), lower, upper
    )
    return pay.join(ow, cond, "inner").select(
        F.col("p.id").alias("payment_id"),
        F.col("p.subject").alias("subject"),
        F.col("p.payment_type").alias("payment_type"),
        F.col("p.create_time").alias("payment_create_time"),
        F.col("p.callback_time").alias("callback_time"),
        F.col("o.create_time").alias("order_create_time"),
        F.col("o.detail_id").alias("detail_id"),
        F.col("o.order_id").alias("order_id"),
        F.col("p.user_id").alias("user_id"),
        F.col("p.total_amount").alias("total_amount"),
        *[F.col(f"o.{c}").alias(c) for c in PAYMENT_WIDE_COLUMNS[10:]],
        *known,
    )


def fill_partial_rows(first: DataFrame, second: DataFrame, key: str = "detail_id") -> DataFrame:
    """Merges two partial rows of the same line: per column, the first non-null value wins.

    A full outer join on the key; columns missing from one side count as null there.
    """
    columns = [c for c in first.columns if c != key] + [c for c in second.columns if c != key and c not in first.columns]
    a, b = first.alias("a"), second.alias("b")
    merged = a.join(b, F.col(f"a.{key}") == F.col(f"b.{key}"), "full_outer")

    def pick(c: str):
        left = F.col(f"a.{c}") if c in first.columns else None
        right = F.col(f"b.{c}") if c in second.columns else None
        if left is None:
            return right.alias(c)
        if right is None:
            return left.alias(c)
        return F.coalesce(left, right).alias(c)

    return merged.select(F.coalesce(F.col(f"a.{key}"), F.col(f"b.{key}")).alias(key), *[pick(c) for c in columns])
