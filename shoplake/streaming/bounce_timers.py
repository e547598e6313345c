"""Bounces of a live page stream, found with keyed state and event-time timers.

A device's state is the entry page that nothing has followed yet, and the pages that are still newer than the
watermark. A timer wakes the device when the watermark passes a page; pages are then judged in the order of
their time, whatever order they came in. Another timer, one timeout after a waiting entry page, reports it as
a bounce even if the device never sends anything again.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from shoplake.operators.visitors import BOUNCE_TIMEOUT

TIMEOUT_MS = int(BOUNCE_TIMEOUT.total_seconds() * 1000)
PAGE = "log_offset bigint, ts timestamp, ts_ms bigint, is_entry boolean, ar string, ch string, vc string, is_new string, page_id string"
BOUNCE = "log_offset bigint, mid string, ts timestamp, ar string, ch string, vc string, is_new string, page_id string"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class BounceFinder(StatefulProcessor):
    """Judges one device's pages as the watermark passes them."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # The entry page that nothing has followed yet.
        self.entry = handle.getValueState("entry", PAGE)
        # Pages newer than the watermark, and those that it has just passed.
        self.waiting = handle.getListState("waiting", PAGE)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        pages = [tuple(row[c.split()[0]] for c in PAGE.split(", ")) for row in rows]
        self.waiting.appendList(pages)
        self.handle.registerTimer(min(page[2] for page in pages))
        return iter(())

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        passed = timerValues.getCurrentWatermarkInMs()
        pages = sorted((tuple(page) for page in self.waiting.get()), key=lambda page: (page[2], page[0]))
        due = [page for page in pages if page[2] <= passed]
        last = tuple(self.entry.get()) if self.entry.exists() else None
        found = []
        for page in due:
            if last and (page[3] or page[2] >= last[2] + TIMEOUT_MS):
                found.append(last)
            last = page if page[3] else None
        if last and last[2] + TIMEOUT_MS <= passed:
            found.append(last)
            last = None
        if due:
            self.waiting.put(pages[len(due):]) if len(due) < len(pages) else self.waiting.clear()
            if len(due) < len(pages):
                self.handle.registerTimer(pages[len(due)][2])
        if last:
            self.entry.update(last)
            self.handle.registerTimer(last[2] + TIMEOUT_MS)
        else:
            self.entry.clear()
        for offset, ts, _, _, *rest in found:
            yield Row(log_offset=offset, mid=key[0], ts=ts, **dict(zip(("ar", "ch", "vc", "is_new", "page_id"), rest, strict=True)))

    def close(self) -> None:
        pass


def use_keyed_state(spark: SparkSession) -> None:
    """Keyed state with timers needs the RocksDB state store; streams started before keep theirs."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def bounces_by_timer(pages: DataFrame, delay: str = "1 second") -> DataFrame:
    """Bounces of a stream of page records, which may arrive up to ``delay`` out of order.

    Equal to ``shoplake.operators.visitors.bounces`` over the same pages once the watermark has passed them all.
    """
    use_keyed_state(pages.sparkSession)
    rows = pages.withWatermark("ts", delay).selectExpr(
        "mid", "log_offset", "ts", "unix_millis(ts) AS ts_ms", "coalesce(last_page_id, '') = '' AS is_entry", "ar", "ch", "vc", "is_new", "page_id"
    )
    return rows.groupBy("mid").transformWithState(BounceFinder(), BOUNCE, "Append", "EventTime")
