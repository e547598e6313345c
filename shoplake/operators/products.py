"""Product and province statistics per tumbling window.

Product measures come from seven inputs (impressions, clicks, favourites,
carts, order lines, payments, refunds and comments) as sparse rows of one
schema, each at its own time; a union feeds one windowed aggregation, whose
partial (map-side) phase collapses hot SKUs before the shuffle. Product
attributes are joined **after** aggregation, so the lookup touches one row per
SKU and window instead of one per event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.json import integral_text
from shoplake.functions.numbers import MONEY_SUM

STATS_WINDOW = "10 seconds"
GOOD_APPRAISE = "1201"

COUNT_MEASURES = ["display_ct", "click_ct", "favor_ct", "cart_ct", "order_sku_num", "comment_ct", "good_comment_ct"]
AMOUNT_MEASURES = ["order_amount", "payment_amount", "refund_amount"]
ORDER_SETS = {"order_ct": "order_oid", "paid_order_ct": "paid_oid", "refund_order_ct": "refund_oid"}
PRODUCT_ATTRIBUTES = ["sku_name", "sku_price", "spu_id", "spu_name", "tm_id", "tm_name", "category3_id", "category3_name"]
PRODUCT_STATS_COLUMNS = [
    "stt", "edt", "sku_id", *PRODUCT_ATTRIBUTES, "display_ct", "click_ct", "favor_ct", "cart_ct",
    "order_sku_num", "order_amount", "order_ct", "payment_amount", "paid_order_ct", "refund_order_ct",
    "refund_amount", "comment_ct", "good_comment_ct", "ts",
]


def _measure_row(df: DataFrame, sku: Column, ts: Column, **values: Column) -> DataFrame:
    cols = [sku.alias("sku_id"), ts.alias("ts")]
    for m in COUNT_MEASURES:
        cols.append((values.get(m, F.lit(None))).cast("bigint").alias(m))
    for m in AMOUNT_MEASURES:
        cols.append((values.get(m, F.lit(None))).cast("decimal(16,2)").alias(m))
    for oid in ORDER_SETS.values():
        cols.append((values.get(oid, F.lit(None))).cast("bigint").alias(oid))
    return df.select(*cols).filter(F.col("sku_id").isNotNull() & F.col("ts").isNotNull())


def product_measures(
    displays: DataFrame,
    pages: DataFrame,
    favors: DataFrame,
    carts: DataFrame,
    order_wide: DataFrame,
    payment_wide: DataFrame,
    refunds: DataFrame,
    comments: DataFrame,
) -> DataFrame:
    """Sparse product measure rows (sku_id, ts, measures...), one input per branch of a union.

    SKU ids from log text must be integer text, else the row is ignored. Works on streaming DataFrames.
    """
    one = F.lit(1)
    impressions = _measure_row(
        displays.filter(F.col("item_type") == "sku_id"), integral_text(F.col("item")), F.col("ts"), display_ct=one
    )
    clicks = _measure_row(
        pages.filter((F.col("page_id") == "good_detail") & (F.col("item_type") == "sku_id")),
        integral_text(F.col("item")), F.col("ts"), click_ct=one,
    )
    favor = _measure_row(favors, F.col("sku_id"), F.col("create_time"), favor_ct=one)
    cart = _measure_row(carts, F.col("sku_id"), F.col("create_time"), cart_ct=one)
    order = _measure_row(
        order_wide, F.col("sku_id"), F.col("create_time"), order_sku_num=F.col("sku_num"),
        order_amount=F.col("split_total_amount"), order_oid=F.col("order_id"),
    )
    payment = _measure_row(
        payment_wide, F.col("sku_id"), F.col("payment_create_time"), payment_amount=F.col("split_total_amount"),
        paid_oid=F.col("order_id"),
    )
    refund = _measure_row(
        refunds, F.col("sku_id"), F.col("create_time"), refund_amount=F.col("refund_amount"),
        refund_oid=F.col("order_id"),
    )
    comment = _measure_row(
        comments, F.col("sku_id"), F.col("create_time"), comment_ct=one,
        good_comment_ct=F.when(F.col("appraise") == GOOD_APPRAISE, 1).otherwise(0),
    )
    out = impressions
    for part in (clicks, favor, cart, order, payment, refund, comment):
        out = out.unionByName(part)
    return out


def distinct_count(col: str, streaming: bool) -> Column:
    """Exact distinct count; streams keep the per-group set instead (count_distinct is batch-only)."""
    return F.size(F.collect_set(col)) if streaming else F.count_distinct(col)


def _distinct_orders(measures: DataFrame, w: Column) -> DataFrame:
    """Per window and SKU, distinct order ids of order, payment and refund rows (batch).

    Only rows carrying an order id enter this branch; ids are de-duplicated per
    (window, SKU, kind) by a partial aggregation, then counted per kind. This
    replaces the Expand that several exact distinct counts would apply to every
    measure row.
    """
    kinds = list(ORDER_SETS.items())
    # The filter also removes the inputs that never carry an order id from the plan.
    tagged = measures.filter(F.coalesce(*ORDER_SETS.values()).isNotNull()).select(
        w.alias("w"),
        "sku_id",
        F.explode(
            F.filter(
                F.array(*[F.struct(F.lit(i).alias("k"), F.col(oid).alias("oid")) for i, (_, oid) in enumerate(kinds)]),
                lambda x: x["oid"].isNotNull(),
            )
        ).alias("x"),
    )
    distinct = tagged.select("w", "sku_id", F.col("x.k").alias("k"), F.col("x.oid").alias("oid")).distinct()
    return distinct.groupBy("w", "sku_id").agg(
        *[F.sum(F.when(F.col("k") == i, 1).otherwise(0)).cast("bigint").alias(name) for i, (name, _) in enumerate(kinds)]
    )


def product_stats(measures: DataFrame, products: DataFrame | None, window: str = STATS_WINDOW) -> DataFrame:
    """Per tumbling window and SKU: sums of the measures (absent = 0), distinct order counts, earliest ts,
    then product attributes by a left lookup after aggregation."""
    streaming = measures.isStreaming
    w = F.window("ts", window)
    aggs = [F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in COUNT_MEASURES]
    aggs += [F.coalesce(F.sum(m), F.lit(0)).cast(MONEY_SUM).alias(m) for m in AMOUNT_MEASURES]
    aggs.append(F.min("ts").alias("ts"))
    if streaming:
        aggs += [distinct_count(oid, True).cast("bigint").alias(name) for name, oid in ORDER_SETS.items()]
        grouped = measures.groupBy(w.alias("w"), "sku_id").agg(*aggs)
    else:
        sums = measures.groupBy(w.alias("w"), "sku_id").agg(*aggs)
        counts = _distinct_orders(measures, w)
        grouped = sums.join(counts, ["w", "sku_id"], "left").fillna(0, list(ORDER_SETS))
    stats = grouped.select(
        F.col("w.start").alias("stt"), F.col("w.end").alias("edt"), "sku_id",
        *COUNT_MEASURES, *AMOUNT_MEASURES, *ORDER_SETS.keys(), "ts",
    )
    if products is None:
        for a in PRODUCT_ATTRIBUTES:
            stats = stats.withColumn(a, F.lit(None))
        return stats.select(*PRODUCT_STATS_COLUMNS)
    return stats.join(products.withColumnRenamed("id", "sku_id"), "sku_id", "left").select(*PRODUCT_STATS_COLUMNS)


def sku_sales(measures: DataFrame, products: DataFrame) -> DataFrame:
    """Ordered amount of every SKU with any measure row (0 without orders), and its product attributes (batch)."""
    sums = measures.groupBy("sku_id").agg(F.coalesce(F.sum("order_amount"), F.lit(0)).cast(MONEY_SUM).alias("order_amount"))
    return sums.join(products.withColumnRenamed("id", "sku_id"), "sku_id", "left")


PROVINCE_KEYS = ["province_id", "province_name", "province_area_code", "province_iso_code", "province_3166_2_code"]


def province_stats(order_wide: DataFrame, window: str = STATS_WINDOW) -> DataFrame:
    """Per tumbling window and province: exact amount, distinct orders, earliest create_time.

    Works on streaming DataFrames (watermark on create_time, append mode).
    """
    streaming = order_wide.isStreaming
    w = F.window("create_time", window)
    agg = order_wide.filter(F.col("create_time").isNotNull()).groupBy(w.alias("w"), *PROVINCE_KEYS).agg(
        F.sum("split_total_amount").cast(MONEY_SUM).alias("order_amount"),
        distinct_count("order_id", streaming).cast("bigint").alias("order_count"),
        F.min("create_time").alias("ts"),
    )
    return agg.select(F.col("w.start").alias("stt"), F.col("w.end").alias("edt"), *PROVINCE_KEYS,
                      "order_amount", "order_count", "ts")
