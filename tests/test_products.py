"""Every measure of the product statistics, on rows made up for the test."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.operators.products import product_measures, product_stats, sku_sales


def rows(spark, schema: str, *values, time: str = "ts"):
    """Rows whose column ``time`` is given in seconds."""
    frame = spark.createDataFrame([tuple(v) for v in values], schema)
    return frame.withColumn(time, F.timestamp_seconds(time))


def measures(spark):
    fact = "sku_id long, create_time long"
    return product_measures(
        rows(spark, "item_type string, item string, ts long", ("sku_id", "1", 3), ("sku_id", "1", 9), ("sku_id", "x", 3), ("activity_id", "1", 3)),
        rows(spark, "page_id string, item_type string, item string, ts long", ("good_detail", "sku_id", "1", 2), ("home", "sku_id", "1", 1)),
        rows(spark, fact, (1, 4), (1, 12), time="create_time"),
        rows(spark, fact, (1, 4), (1, 5), (1, 6), (None, 6), time="create_time"),
        rows(
            spark, f"{fact}, sku_num long, split_total_amount double, order_id long",
            (1, 5, 2, 10.5, 7), (1, 6, 1, 5.25, 7), (1, 6, 4, 1.0, 8), (2, 6, 1, 3.0, 8), time="create_time",
        ),
        rows(
            spark, "sku_id long, payment_create_time long, split_total_amount double, order_id long",
            (1, 8, 10.5, 7), (1, 8, 5.25, 7), time="payment_create_time",
        ),
        rows(spark, f"{fact}, refund_amount double, order_id long", (1, 9, 2.5, 7), (1, 9, 1.0, 8), time="create_time"),
        rows(spark, f"{fact}, appraise string", (1, 9, "1201"), (1, 9, "1204"), (1, 9, None), time="create_time"),
    )


def products(spark):
    schema = "id long, sku_name string, sku_price double, spu_id long, spu_name string, tm_id long, tm_name string, category3_id long, category3_name string"
    return spark.createDataFrame([(1, "phone", 9.5, 11, "phones", 21, "brand", 31, "mobile")], schema)


def test_every_measure(spark):
    stats = product_stats(measures(spark), products(spark)).withColumn("start", F.unix_seconds("stt")).withColumn("first", F.unix_seconds("ts"))
    got = {(r.sku_id, r.start): r.asDict() for r in stats.collect()}
    assert set(got) == {(1, 0), (1, 10), (2, 0)}
    expected = {
        "display_ct": 2, "click_ct": 1, "favor_ct": 1, "cart_ct": 3, "order_sku_num": 7, "order_amount": Decimal("16.75"), "order_ct": 2,
        "payment_amount": Decimal("15.75"), "paid_order_ct": 1, "refund_amount": Decimal("3.50"), "refund_order_ct": 2,
        "comment_ct": 3, "good_comment_ct": 1, "first": 2, "sku_name": "phone", "tm_name": "brand", "category3_name": "mobile",
    }
    assert {k: got[1, 0][k] for k in expected} == expected
    zeros = {k: got[1, 10][k] for k in expected if k.endswith(("_ct", "_num", "_amount"))}
    assert zeros.pop("favor_ct") == 1 and not any(zeros.values()) and None not in zeros.values()
    assert (got[2, 0]["order_ct"], got[2, 0]["sku_name"]) == (1, None)


def test_sku_sales_keep_products_without_orders(spark):
    unsold = measures(spark).filter("order_oid IS NULL")
    assert [(r.sku_id, r.order_amount, r.tm_name) for r in sku_sales(unsold, products(spark)).collect()] == [(1, 0, "brand")]
