"""Database change feed: envelopes, routing rules, routing, dimension state and history.

Every change record carries ``seq`` (its commit-order position); a redelivered
record repeats its seq and every value, so envelopes are distinct by seq.

Rules change over time. A change is routed by the rule version for its
(table, operation) in force at its commit time: the rule row with the greatest
(commit_time, seq) at or before it. Rule versions are turned into validity
intervals ``[valid_from, valid_to)`` so that routing is one equi-join on the
rule key plus a range predicate that matches at most one version, never a
fan-out over all older versions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.json import json_map
from shoplake.operators.joins import broadcast_if_bounded

ENVELOPE_COLUMNS = ["seq", "commit_time", "database", "table_name", "type", "before", "after"]
FACT_SINK, DIM_SINK = "kafka", "hbase"
# Routing rules are configuration; above this many rows the rule table is not broadcast.
MAX_BROADCAST_RULES = 100_000


def _empty_map() -> Column:
    return F.create_map().cast("map<string,string>")


def change_envelopes(db_changes: DataFrame) -> DataFrame:
    """Normalises raw change records into envelopes, one per distinct seq.

    database and table_name are the 2nd and 3rd dotted parts of topic; type is
    the lower-cased op with 'create' and 'read' given as 'insert'; before and
    after are the JSON images as MAP<STRING,STRING>, a missing image being empty.
    Works on streaming DataFrames (use a watermark-bounded dedup there).
    """
    parts = F.split("topic", r"\.")
    op = F.lower("op")
    # Parsed before de-duplication, so consumers reuse one shuffled, parsed copy of the feed.
    envelopes = db_changes.select(
        "seq",
        "commit_time",
        F.element_at(parts, 2).alias("database"),
        F.element_at(parts, 3).alias("table_name"),
        F.when(op.isin("create", "read"), F.lit("insert")).otherwise(op).alias("type"),
        F.coalesce(json_map(F.col("before")), _empty_map()).alias("before"),
        F.coalesce(json_map(F.col("after")), _empty_map()).alias("after"),
    )
    return envelopes if envelopes.isStreaming else envelopes.dropDuplicates(["seq"])


def table_changes(envelopes: DataFrame, table: str) -> DataFrame:
    """Envelopes of one source table (projection pushed before any shuffle)."""
    return envelopes.filter(F.col("table_name") == table)


def image_key(column: str = "id") -> Column:
    """The row key of a change: from the after image, or the before image for deletes."""
    return F.when(F.col("type") == "delete", F.col("before")[column]).otherwise(F.col("after")[column])


# ---------------------------------------------------------------- routing rules

RULE_FIELDS = ["sink_type", "sink_table", "sink_columns", "sink_pk", "sink_extend"]


def rule_versions(route_rules: DataFrame) -> DataFrame:
    """Each rule row with the interval [valid_from, valid_to) during which it is the live version.

    The window is per rule key over the (small, fixed-size) configuration table.
    """
    w = Window.partitionBy("source_table", "operate_type").orderBy("commit_time", "seq")
    return route_rules.select(
        "source_table",
        "operate_type",
        F.col("op").alias("rule_op"),
        F.col("seq").alias("rule_seq"),
        F.col("commit_time").alias("valid_from"),
        F.lead("commit_time").over(w).alias("valid_to"),
        *RULE_FIELDS,
    )


def current_rules(route_rules: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """The rule in force at ``as_of`` per (source_table, operate_type); deleted rules are dropped."""
    latest = (
        route_rules.filter(F.col("commit_time") <= F.lit(as_of))
        .groupBy("source_table", "operate_type")
        .agg(F.max(F.struct("commit_time", "seq", "op", *RULE_FIELDS)).alias("r"))
    )
    return latest.filter(F.col("r.op") != "DELETE").select(
        "source_table", "operate_type", *[F.col(f"r.{c}").alias(c) for c in RULE_FIELDS], F.col("r.seq").alias("seq")
    )


def match_rules(envelopes: DataFrame, route_rules: DataFrame) -> DataFrame:
    """Non-delete envelopes with the fields of their live rule version (null when none)."""
    versions = broadcast_if_bounded(rule_versions(route_rules), MAX_BROADCAST_RULES)
    e = envelopes.filter(~F.col("type").eqNullSafe("delete")).alias("e")
    v = versions.alias("v")
    cond = (
        (F.col("e.table_name") == F.col("v.source_table"))
        & (F.col("e.type") == F.col("v.operate_type"))
        & (F.col("v.valid_from") <= F.col("e.commit_time"))
        & (F.col("v.valid_to").isNull() | (F.col("e.commit_time") < F.col("v.valid_to")))
    )
    return e.join(v, cond, "left").select("e.*", "v.rule_op", "v.rule_seq", *[f"v.{c}" for c in RULE_FIELDS])


def _is_live(rule_op: Column) -> Column:
    return rule_op.isNotNull() & (rule_op != "DELETE")


def keep_columns(image: Column, sink_columns: Column) -> Column:
    """The image keeping only keys listed in a comma list (exact, case-sensitive, untrimmed)."""
    listed = F.split(sink_columns, ",")
    return F.map_filter(image, lambda k, v: F.array_contains(listed, k))


def routed_changes(matched: DataFrame) -> DataFrame:
    """Changes with a live rule whose sink is a fact stream ('kafka') or a dimension ('hbase')."""
    live = matched.filter(_is_live(F.col("rule_op")) & F.col("sink_type").isin(FACT_SINK, DIM_SINK))
    return live.select(
        "seq",
        "commit_time",
        "table_name",
        "type",
        "sink_type",
        "sink_table",
        keep_columns(F.col("after"), F.col("sink_columns")).alias("data"),
        "sink_pk",
    )


def unrouted_changes(matched: DataFrame) -> DataFrame:
    """Non-delete changes with no live rule (none yet, or the latest version is a DELETE)."""
    return matched.filter(~_is_live(F.col("rule_op"))).select("seq", "commit_time", "table_name", "type")


# ---------------------------------------------------------------- dimensions


def dimension_writes(routed: DataFrame) -> DataFrame:
    """Routed dimension changes as (sink_table, id, seq, commit_time, data); rows without a key are skipped."""
    pk = F.coalesce(F.col("sink_pk"), F.lit("id"))
    return (
        routed.filter(F.col("sink_type") == DIM_SINK)
        .withColumn("id", F.col("data")[pk])
        .filter(F.col("id").isNotNull())
        .select("sink_table", "id", "seq", "commit_time", "data")
    )


def upsert_dimensions(writes: DataFrame) -> DataFrame:
    """Final dimension state: per (sink_table, id) and column, the value of the greatest seq supplying it.

    A supplied null counts as a value. Two partial aggregations (per column, then
    per row); no per-key data is ever collected in one task beyond one row's columns.
    """
    return dimension_rows(latest_cells(dimension_cells(writes)))


def dimension_cells(writes: DataFrame) -> DataFrame:
    """One row (sink_table, id, k, v, seq) for each column that a dimension write supplies."""
    return writes.select("sink_table", "id", F.explode("data").alias("k", "v"), "seq")


def latest_cells(cells: DataFrame) -> DataFrame:
    """Per (sink_table, id) and column ``k`` the value of the greatest seq, with that seq."""
    latest = cells.groupBy("sink_table", "id", "k").agg(F.max(F.struct("seq", "v")).alias("c"))
    return latest.select("sink_table", "id", "k", "c.v", "c.seq")


def dimension_rows(cells: DataFrame) -> DataFrame:
    """Dimension rows (sink_table, id, data, last_seq) put together from their latest cells."""
    return cells.groupBy("sink_table", "id").agg(
        F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("data"), F.max("seq").alias("last_seq")
    )


def dimension_schemas(route_rules: DataFrame) -> DataFrame:
    """Dimension table definitions: from the earliest live 'hbase' rule naming each table, one row per column."""
    first = (
        route_rules.filter((F.col("sink_type") == DIM_SINK) & (F.col("op") != "DELETE"))
        .groupBy("sink_table")
        .agg(F.min(F.struct("commit_time", "seq", "sink_columns", "sink_pk", "sink_extend")).alias("r"))
    )
    return first.select(
        "sink_table",
        F.posexplode(F.split("r.sink_columns", ",")).alias("_pos", "column_name"),
        F.col("r.sink_pk").alias("_pk"),
        F.col("r.sink_extend").alias("table_options"),
    ).select(
        "sink_table",
        "column_name",
        (F.col("_pos") + 1).cast("int").alias("position"),
        (F.col("column_name") == F.coalesce(F.col("_pk"), F.lit("id"))).alias("is_pk"),
        "table_options",
    )


# ---------------------------------------------------------------- change history


def current_source_rows(envelopes: DataFrame, table: str) -> DataFrame:
    """A source table rebuilt from its initial read and later changes: latest image per id, deletes removed."""
    changes = table_changes(envelopes, table).withColumn("_id", image_key().try_cast("bigint"))
    latest = changes.groupBy("_id").agg(F.max_by(F.struct("seq", "commit_time", "type", "after"), "seq").alias("c"))
    return latest.filter(F.col("c.type") != "delete").select(
        F.col("_id").alias("id"),
        F.col("c.seq").alias("last_seq"),
        F.col("c.commit_time").alias("last_commit_time"),
        F.col("c.after").alias("row"),
    )


def changelog_retractions(envelopes: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """The table's history as a retract stream: (seq, ord, is_add, image columns...).

    insert -> (+after); update -> (-before, +after); delete -> (-before). Works on streaming DataFrames.
    """
    t = F.col("type")
    elements = F.filter(
        F.array(
            F.struct(F.lit(1).alias("ord"), F.lit(False).alias("is_add"), F.col("before").alias("img"),
                     t.isin("update", "delete").alias("keep")),
            F.struct(F.when(t == "update", 2).otherwise(1).alias("ord"), F.lit(True).alias("is_add"),
                     F.col("after").alias("img"), t.isin("insert", "update").alias("keep")),
        ),
        lambda s: s["keep"],
    )
    rows = table_changes(envelopes, table).select("seq", F.inline(elements))
    return rows.select(
        "seq", F.col("ord").cast("int").alias("ord"), "is_add", *[F.col("img")[c].alias(c) for c in columns]
    )


def price_history(envelopes: DataFrame, table: str = "sku_info") -> DataFrame:
    """Validity periods of each row's price: (sku_id, price, valid_from, valid_to).

    Changes are ordered by seq per id. A period starts at an insert or update that
    changes the price (numerically) or follows a delete or nothing; it ends at the
    next change that alters the price or deletes the row. Partitioned by id, so
    the per-key window holds only one SKU's price changes.
    """
    c = table_changes(envelopes, table).select(
        image_key().try_cast("bigint").alias("sku_id"),
        "seq",
        "commit_time",
        F.col("type"),
        F.when(F.col("type") != "delete", F.col("after")["price"].try_cast("decimal(16,2)")).alias("price"),
    )
    w = Window.partitionBy("sku_id").orderBy("seq")
    prev_type = F.lag("type").over(w)
    prev_price = F.lag("price").over(w)
    starts_period = (F.col("type") != "delete") & (
        prev_type.isNull() | (prev_type == "delete") | ~prev_price.eqNullSafe(F.col("price"))
    )
    boundaries = c.withColumn("_start", starts_period).filter(F.col("_start") | (F.col("type") == "delete"))
    nxt = F.lead("commit_time").over(w)
    return (
        boundaries.withColumn("valid_to", nxt)
        .filter(F.col("_start"))
        .select("sku_id", "price", F.col("commit_time").alias("valid_from"), "valid_to")
    )


def status_timeline(envelopes: DataFrame, table: str = "order_info") -> DataFrame:
    """When each order first reached each status: (order_id, order_status, first_at, seq)."""
    c = table_changes(envelopes, table).filter(F.col("type").isin("insert", "update"))
    rows = c.select(
        F.col("after")["id"].try_cast("bigint").alias("order_id"),
        F.col("after")["order_status"].alias("order_status"),
        "commit_time",
        "seq",
    ).filter(F.col("order_status").isNotNull())
    first = rows.groupBy("order_id", "order_status").agg(F.min(F.struct("commit_time", "seq")).alias("f"))
    return first.select("order_id", "order_status", F.col("f.commit_time").alias("first_at"), F.col("f.seq").alias("seq"))


class ChangeTables:
    """Envelopes, routing and final dimension state derived from the raw change feed (batch)."""

    def __init__(
        self,
        db_changes: DataFrame,
        route_rules: DataFrame,
        store: Callable[[DataFrame, str], DataFrame] | None = None,
    ):
        self.db_changes = db_changes
        self.route_rules = route_rules
        envelopes = change_envelopes(db_changes)
        self.envelopes = store(envelopes, "change_envelopes") if store is not None else envelopes
        self.matched = match_rules(self.envelopes, route_rules)
        routed = routed_changes(self.matched)
        self.routed = store(routed, "routed_changes") if store is not None else routed
        self._store = store

    @property
    def unrouted(self) -> DataFrame:
        return unrouted_changes(self.matched)

    @cached_property
    def dimension_state(self) -> DataFrame:
        state = upsert_dimensions(dimension_writes(self.routed))
        return self._store(state, "dimension_state") if self._store is not None else state
