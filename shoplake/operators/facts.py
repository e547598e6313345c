"""Typed fact rows and dimension views over routed changes.

Routed rows carry their payload as MAP<STRING,STRING>. Facts are read as typed
values: ids and counts BIGINT, money DECIMAL(16,2), times TIMESTAMP from epoch
milliseconds (a JSON number or numeric text). Dimension state is kept as text
(every dimension column is a string) and typed on read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.numbers import MONEY
from shoplake.functions.time import millis_to_ts

ID, COUNT, MONEY_T, TIME, TEXT = "id", "count", "money", "time", "text"

# Column kinds of each fact stream, in output order.
FACT_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "dwd_order_info": [
        ("id", ID), ("consignee", TEXT), ("consignee_tel", TEXT), ("total_amount", MONEY_T),
        ("order_status", TEXT), ("user_id", ID), ("payment_way", TEXT), ("out_trade_no", TEXT),
        ("trade_body", TEXT), ("create_time", TIME), ("operate_time", TIME), ("expire_time", TIME),
        ("province_id", ID), ("activity_reduce_amount", MONEY_T), ("coupon_reduce_amount", MONEY_T),
        ("original_total_amount", MONEY_T), ("feight_fee", MONEY_T),
    ],
    "dwd_order_detail": [
        ("id", ID), ("order_id", ID), ("sku_id", ID), ("sku_name", TEXT), ("order_price", MONEY_T),
        ("sku_num", COUNT), ("create_time", TIME), ("split_total_amount", MONEY_T),
        ("split_activity_amount", MONEY_T), ("split_coupon_amount", MONEY_T), ("source_type", TEXT),
        ("source_id", ID),
    ],
    "dwd_payment_info": [
        ("id", ID), ("out_trade_no", TEXT), ("order_id", ID), ("user_id", ID), ("payment_type", TEXT),
        ("trade_no", TEXT), ("total_amount", MONEY_T), ("subject", TEXT), ("payment_status", TEXT),
        ("create_time", TIME), ("callback_time", TIME),
    ],
    "dwd_cart_info": [
        ("id", ID), ("user_id", ID), ("sku_id", ID), ("cart_price", MONEY_T), ("sku_num", COUNT),
        ("sku_name", TEXT), ("create_time", TIME), ("operate_time", TIME), ("is_ordered", TEXT),
        ("order_time", TIME), ("source_type", TEXT),
    ],
    "dwd_favor_info": [
        ("id", ID), ("user_id", ID), ("sku_id", ID), ("spu_id", ID), ("is_cancel", TEXT),
        ("create_time", TIME), ("cancel_time", TIME),
    ],
    "dwd_order_refund_info": [
        ("id", ID), ("user_id", ID), ("order_id", ID), ("sku_id", ID), ("refund_type", TEXT),
        ("refund_num", COUNT), ("refund_amount", MONEY_T), ("refund_reason_type", TEXT),
        ("refund_status", TEXT), ("create_time", TIME),
    ],
    "dwd_comment_info": [
        ("id", ID), ("user_id", ID), ("nick_name", TEXT), ("sku_id", ID), ("spu_id", ID),
        ("order_id", ID), ("appraise", TEXT), ("comment_txt", TEXT), ("create_time", TIME),
    ],
}


def typed_value(text: Column, kind: str) -> Column:
    """A payload value of the given kind."""
    if kind in (ID, COUNT):
        return text.try_cast("bigint")
    if kind == MONEY_T:
        return text.try_cast(MONEY)
    if kind == TIME:
        return millis_to_ts(text.try_cast("bigint"))
    return text


def fact_rows(routed: DataFrame, sink_table: str, columns: list[tuple[str, str]] | None = None) -> DataFrame:
    """Typed rows of one fact stream, with the change's seq and commit_time.

    Works on streaming DataFrames.
    """
    cols = columns if columns is not None else FACT_COLUMNS[sink_table]
    facts = routed.filter((F.col("sink_type") == "kafka") & (F.col("sink_table") == sink_table))
    data = F.col("data")
    return facts.select(
        *[typed_value(data[name], kind).alias(name) for name, kind in cols],
        F.col("seq").alias("change_seq"),
        F.col("commit_time").alias("change_time"),
    )


def dimension(state: DataFrame, sink_table: str, columns: dict[str, str]) -> DataFrame:
    """A typed view of one dimension table: ``id`` BIGINT plus the given columns.

    ``columns`` maps an output name to ``"source_column:kind"`` or ``"source_column"`` (text).
    """
    data = F.col("data")
    out = [F.col("id").try_cast("bigint").alias("id")]
    for name, spec in columns.items():
        source, _, kind = spec.partition(":")
        out.append(typed_value(data[source], kind or TEXT).alias(name))
    return state.filter(F.col("sink_table") == sink_table).select(*out)


def sku_dimension(state: DataFrame) -> DataFrame:
    return dimension(
        state,
        "dim_sku_info",
        {"sku_name": "sku_name", "sku_price": "price:money", "spu_id": "spu_id:id", "tm_id": "tm_id:id",
         "category3_id": "category3_id:id"},
    )


def spu_dimension(state: DataFrame) -> DataFrame:
    return dimension(state, "dim_spu_info", {"spu_name": "spu_name"})


def trademark_dimension(state: DataFrame) -> DataFrame:
    return dimension(state, "dim_base_trademark", {"tm_name": "tm_name"})


def category_dimension(state: DataFrame) -> DataFrame:
    return dimension(state, "dim_base_category3", {"category3_name": "name"})


def province_dimension(state: DataFrame) -> DataFrame:
    return dimension(
        state,
        "dim_base_province",
        {"province_name": "name", "province_area_code": "area_code", "province_iso_code": "iso_code",
         "province_3166_2_code": "iso_3166_2"},
    )


def user_dimension(state: DataFrame) -> DataFrame:
    return dimension(state, "dim_user_info", {"user_gender": "gender", "birthday": "birthday:count"})


def product_dimension(state: DataFrame) -> DataFrame:
    """SKU rows pre-joined with their SPU, brand and category names (one lookup instead of four)."""
    sku = sku_dimension(state)
    spu = spu_dimension(state).withColumnRenamed("id", "spu_id")
    tm = trademark_dimension(state).withColumnRenamed("id", "tm_id")
    cat = category_dimension(state).withColumnRenamed("id", "category3_id")
    return (
        sku.join(spu, "spu_id", "left")
        .join(tm, "tm_id", "left")
        .join(cat, "category3_id", "left")
        .select("id", "sku_name", "sku_price", "spu_id", "spu_name", "tm_id", "tm_name", "category3_id",
                "category3_name")
    )
