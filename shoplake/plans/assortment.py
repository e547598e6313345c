"""What customers buy and want: sales by every combination of dimensions, and product recommendations."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.json import integral_text
from shoplake.functions.numbers import MONEY_SUM
from shoplake.functions.time import utc_date
from shoplake.operators.logs import page_records
from shoplake.operators.similarity import by_user, similar_to_wanted
from shoplake.plans.warehouse import Warehouse
from shoplake.session import materialise

CUBE = ["day", "province_id", "tm_id", "category3_id"]


def sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount, units, orders and buyers for every subset of day, province, brand and category.

    ``dims`` names the dimensions of a row's subset; the others are null. An order or buyer counts once in each
    row. Lines are first summed up per order, so that a subset multiplies orders, not lines.
    """
    lines = Warehouse(spark, base_dir).order_wide.withColumn("day", utc_date(F.col("create_time")))
    orders = lines.groupBy(*CUBE, "order_id", "user_id").agg(
        F.coalesce(F.sum("split_total_amount"), F.lit(0)).cast(MONEY_SUM).alias("amount"), F.coalesce(F.sum("sku_num"), F.lit(0)).alias("units")
    )
    cells = orders.cube(*CUBE).agg(
        F.grouping_id().alias("left_out"), F.sum("amount").cast(MONEY_SUM).alias("amount"), F.sum("units").cast("bigint").alias("units"),
        F.count_distinct("order_id").alias("orders"), F.count_distinct("user_id").alias("buyers"),
    )
    names = [F.when(F.col("left_out").bitwiseAND(1 << (len(CUBE) - 1 - i)) == 0, name) for i, name in enumerate(CUBE)]
    rows = cells.select(F.concat_ws(",", *names).alias("dims"), *CUBE, "amount", "units", "orders", "buyers")
    return rows.where("orders > 0 OR dims <> ''")


def interests(w: Warehouse) -> DataFrame:
    """Distinct (user_id, sku_id) of all detail pages that users viewed and products that they ordered."""
    views = page_records(w.logs.valid).where("page_id = 'good_detail' AND item_type = 'sku_id'")
    viewed = views.select(integral_text(F.col("uid")).alias("user_id"), integral_text(F.col("item")).alias("sku_id"))
    found = viewed.unionByName(w.order_lines_joined.select("user_id", "sku_id"))
    return found.dropna().distinct()


def recommendations(spark: SparkSession, base_dir: str, most: int = 10) -> DataFrame:
    """The ``most`` products for each user that are most similar to those that they viewed or ordered.

    A product's score is the sum of its similarities to all products that interest the user. Equal scores
    rank by sku_id.
    """
    wanted = materialise(interests(Warehouse(spark, base_dir)), "interests")
    found = similar_to_wanted(wanted, materialise(by_user(wanted), "interests-by-user"), most)
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("millionths"), "sku_id"))
    score = (F.col("millionths").cast("decimal(20,0)") * F.lit(Decimal("0.000001"))).cast("decimal(20,6)")
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("user_id", "rank", "sku_id", score.alias("score"))
