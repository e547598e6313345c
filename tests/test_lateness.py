"""Rows behind the watermark, on made-up event and arrival times in seconds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplake.plans.lateness import late_rows

DELAY = dt.timedelta(seconds=2)
FAST = [(0, 0), (100, 10), (5, 20), (None, 20), (5, None)]
SLOW = [(0, 0), (30, 10), (25, 20), (19, 20), (19, 21)]


def dropped(spark, *inputs):
    frames = [
        spark.createDataFrame(rows, "e long, a long").select(
            F.timestamp_seconds("e").alias("event_ts"), F.timestamp_seconds("a").alias("arrival_ts")
        )
        for rows in inputs
    ]
    return {r.start: r.dropped for r in late_rows(frames, DELAY).select(F.unix_seconds("stt").alias("start"), "dropped").collect()}


def test_slowest_input_sets_the_watermark(spark):
    # At 20 s the inputs have seen 100 and 30, so windows that end by 28 are closed.
    assert dropped(spark, FAST, SLOW) == {0: 1, 10: 2}


def test_one_input_alone(spark):
    assert dropped(spark, [*FAST, (85, 25), (95, 25)]) == {0: 1, 80: 1}


def test_input_without_rows_holds_windows_open(spark):
    assert dropped(spark, FAST, SLOW, []) == {}
