"""Join helpers: size-checked broadcast and interval-join predicates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Marks ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap however
    large the table is; beyond the bound the join falls back to a shuffle join
    (and AQE may still broadcast it if its runtime size turns out small).
    """
    if df.isStreaming:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def interval_condition(left_time: Column, right_time: Column, lower: _dt.timedelta, upper: _dt.timedelta) -> Column:
    """left_time + lower <= right_time <= left_time + upper (both bounds included)."""
    return (right_time >= left_time + F.lit(lower)) & (right_time <= left_time + F.lit(upper))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_time: str,
    right_time: str,
    lower: _dt.timedelta,
    upper: _dt.timedelta,
) -> DataFrame:
    """Inner join on equal ``keys`` emitting every pair with left.t + lower <= right.t <= left.t + upper.

    The key equality lets Spark hash-partition (or broadcast) the join; the time
    range is a filter on each key's pairs. Works on streaming DataFrames with
    watermarks on both time columns (state is then bounded by the range).
    """
    lt, rt = left.alias("l"), right.alias("r")
    cond = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in keys]
    on = cond[0]
    for c in cond[1:]:
        on = on & c
    on = on & interval_condition(F.col(f"l.{left_time}"), F.col(f"r.{right_time}"), lower, upper)
    return lt.join(rt, on, "inner")
