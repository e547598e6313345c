"""Jobs of the warehouse: each takes (spark, base_dir) and returns the job's result DataFrame.

``base_dir`` is a folder holding the raw tables (see ``shoplake.sources.tables``).
Optional keyword parameters (days, limits, as-of times) have the defaults a
daily dashboard uses.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.time import as_utc_datetime, utc_date
from shoplake.operators import changes as ch
from shoplake.operators import keywords as kw
from shoplake.operators import logs as lg
from shoplake.operators import visitors as vs
from shoplake.plans.warehouse import Warehouse

DEFAULT_AS_OF = "2024-03-11 00:00:00"


# ---------------------------------------------------------------- behaviour log


def log_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page log: parsed, de-duplicated page records with the repaired new-visitor flag."""
    return Warehouse(spark, base_dir).logs.page_log


def start_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start log: app start records with the repaired new-visitor flag."""
    return Warehouse(spark, base_dir).logs.start_log


def display_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display log: one row per display element of each page record."""
    return Warehouse(spark, base_dir).logs.display_log


def action_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Action log: one row per action (add to cart, favourite, ...) of each page record."""
    return lg.action_log(lg.page_records(Warehouse(spark, base_dir).logs.valid))


def error_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error log: start and page records that report an app error, with app version and device model."""
    return lg.error_log(Warehouse(spark, base_dir).logs.valid)


def dirty_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined log lines with the first failing check."""
    return Warehouse(spark, base_dir).logs.dirty


def raw_log_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every received line unchanged, with the UTC day it was received (the archive's partition)."""
    lines = Warehouse(spark, base_dir).table("log_lines")
    return lines.select("log_offset", utc_date(F.col("received_at")).alias("ingest_date"), "line")


def unique_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's first entry page of each UTC day."""
    return Warehouse(spark, base_dir).unique_visits


def bounces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entry pages not followed by another page of the same visit within 10 seconds."""
    return Warehouse(spark, base_dir).bounces


def visitor_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitor statistics per 10-second window and (vc, ch, ar, is_new)."""
    return Warehouse(spark, base_dir).visitor_stats()


def visit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per visit: entry page, length, time on pages and exit page."""
    return vs.visits(Warehouse(spark, base_dir).pages)


def search_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keywords of search phrases, with their offset in the phrase."""
    return Warehouse(spark, base_dir).search_tokens


def keyword_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search keyword counts per 10-second window."""
    return Warehouse(spark, base_dir).keyword_stats()


def running_keyword_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count per search keyword over the whole input (the final state of the running count)."""
    return kw.running_keyword_counts(Warehouse(spark, base_dir).search_tokens)


# ---------------------------------------------------------------- change feed


def change_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change envelopes: one per distinct seq, with typed operation and JSON images as maps."""
    return Warehouse(spark, base_dir).changes.envelopes.select(*ch.ENVELOPE_COLUMNS)


def change_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes routed by the live rule to fact streams ('kafka') and dimensions ('hbase')."""
    return Warehouse(spark, base_dir).changes.routed.drop("sink_pk")


def unrouted_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-delete changes that no live rule covers."""
    return Warehouse(spark, base_dir).changes.unrouted


def dim_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final dimension state: last write wins per key and column."""
    return Warehouse(spark, base_dir).dimension_state


def dim_schemas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension table definitions from the earliest live rule naming each table."""
    return ch.dimension_schemas(Warehouse(spark, base_dir).table("route_rules"))


def current_route_rules(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The routing rules in force at ``as_of`` (UTC)."""
    return ch.current_rules(Warehouse(spark, base_dir).table("route_rules"), as_utc_datetime(as_of))


def sku_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity periods of every SKU's price."""
    return ch.price_history(Warehouse(spark, base_dir).changes.envelopes, "sku_info")


def order_status_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each order first reached each status."""
    return ch.status_timeline(Warehouse(spark, base_dir).changes.envelopes, "order_info")


TRADEMARK_COLUMNS = ["id", "tm_name", "logo_url"]


def changelog_retractions(
    spark: SparkSession, base_dir: str, table: str = "base_trademark", columns: list[str] | None = None
) -> DataFrame:
    """A table's change history as a retract stream."""
    cols = columns or TRADEMARK_COLUMNS
    return ch.changelog_retractions(Warehouse(spark, base_dir).changes.envelopes, table, cols)


def current_source_rows(spark: SparkSession, base_dir: str, table: str = "order_info") -> DataFrame:
    """Current rows of a source table rebuilt from its initial read and later changes."""
    return ch.current_source_rows(Warehouse(spark, base_dir).changes.envelopes, table)


# ---------------------------------------------------------------- wide tables and statistics


def order_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines joined to their header within 5 s, enriched with dimensions."""
    return Warehouse(spark, base_dir).order_wide


def payment_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments joined to their order's lines created from 15 min before to 5 s after."""
    return Warehouse(spark, base_dir).payment_wide


def product_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product statistics per 10-second window and SKU."""
    return Warehouse(spark, base_dir).product_stats()


def province_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order amount and distinct orders per 10-second window and province."""
    return Warehouse(spark, base_dir).province_stats()
