"""Behaviour-log cleaning: parse, quarantine, repair the new-visitor flag and split.

A log line is one JSON document sent by the app. Identical line texts are one
record (the collector may re-send a line), kept at its lowest ``log_offset``.
A record is valid when it is a JSON object with a non-empty string
``common.mid``, an integral ``ts`` (epoch ms, number or numeric text) and either
a non-empty ``start`` or an object ``page``. Valid records with a start are
start records; every other valid record is a page record.

Plan shape: one shuffle on the line text to drop re-sent copies (map-side
partial aggregation collapses hot junk texts such as ``""`` before the
exchange), then narrow projections; the flag repair shuffles only the records
that claim a new visitor, keyed by ``log_offset`` so a hot device cannot skew it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.json import variant_integral, variant_string, variant_whole
from shoplake.functions.time import millis_to_ts

# Reasons a line is quarantined, in the order they are checked.
MALFORMED, NO_MID, NO_TS, NO_CONTENT = "malformed", "no_mid", "no_ts", "no_content"

PAGE_LOG_COLUMNS = [
    "log_offset", "mid", "uid", "ar", "ch", "vc", "is_new", "ts",
    "page_id", "last_page_id", "item", "item_type", "during_time",
]
START_LOG_COLUMNS = [
    "log_offset", "mid", "uid", "ar", "ch", "vc", "is_new", "ts",
    "entry", "loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms",
]
DISPLAY_LOG_COLUMNS = [
    "log_offset", "idx", "page_id", "mid", "ts",
    "display_type", "item", "item_type", "display_order", "pos_id",
]


def first_of_each_line(lines: DataFrame) -> DataFrame:
    """Raw lines reduced to one per distinct text, the one with the lowest log_offset.

    Only fixed-width values are aggregated next to the text, so Spark hashes the log instead of sorting it.
    """
    return lines.groupBy("line").agg(
        F.min_by("received_at", "log_offset").alias("received_at"), F.min("log_offset").alias("log_offset")
    ).select("log_offset", "received_at", "line")


INTEGRAL_JSON = r'^(-?[0-9]+|"-?[0-9]+")$'


def _integral_json(raw: Column) -> Column:
    """BIGINT of a JSON integer or a JSON string holding one, given the value's raw JSON text."""
    return F.when(raw.rlike(INTEGRAL_JSON), F.regexp_replace(raw, '"', "").try_cast("bigint"))


PAGE_TEXT = ["page_id", "last_page_id", "item", "item_type"]
START_LONGS = ["loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms"]
COMMON_TEXT = ["mid", "uid", "ar", "ch", "vc"]


def parse_records(lines: DataFrame) -> DataFrame:
    """Parses log lines (log_offset, received_at, line) once into typed record columns.

    Adds ``reason`` (null for valid records), ``kind`` ('start' or 'page' for valid
    records), the common fields as text, ``is_new_claim`` (the unrepaired flag),
    ``ts_ms``/``ts``, page and start fields, and ``displays`` as ARRAY<VARIANT>.
    The work is staged so that each value is extracted from the binary variant
    once and every later test reads the extracted column. Works on streaming DataFrames.
    """
    keep = ["log_offset", "received_at", "line"]
    parsed = lines.select(*keep, F.try_parse_json("line").alias("_doc"))
    d = F.col("_doc")

    def variants(names: list[str]) -> str:
        return "struct<" + ", ".join(f"{n}: variant" for n in names) + ">"

    # One walk of the document per sub-object: non-objects come back as null structs.
    objects = parsed.select(
        *keep,
        (d.isNotNull() & F.col("line").rlike(r"^[ \t\r\n]*\{")).alias("_is_object"),
        F.try_variant_get(d, "$.common", variants([*COMMON_TEXT, "is_new"])).alias("_common"),
        F.try_variant_get(d, "$.page", variants([*PAGE_TEXT, "during_time"])).alias("_page"),
        F.try_variant_get(d, "$.start", variants(["entry", *START_LONGS])).alias("_start_fields"),
        # The variant keeps 5.0 apart from 5; only integers and integer texts are times.
        F.when(
            F.schema_of_variant(F.try_variant_get(d, "$.ts", "variant")).isin("BIGINT", "STRING"),
            F.to_json(F.try_variant_get(d, "$.ts", "variant")),
        ).alias("_ts_json"),
        F.to_json(F.try_variant_get(d, "$.start", "variant")).alias("_start_json"),
        F.try_variant_get(d, "$.displays", "array<variant>").alias("displays"),
    )

    def text(v: Column) -> Column:
        return F.try_variant_get(v, "$", "string")

    fields = objects.select(
        *keep,
        "_is_object",
        "_ts_json",
        "_start_json",
        "displays",
        F.schema_of_variant(F.col("_common.mid")).alias("_mid_type"),
        F.col("_page").isNotNull().alias("_has_page"),
        *[text(F.col(f"_common.{c}")).alias(c) for c in COMMON_TEXT],
        text(F.col("_common.is_new")).alias("is_new_claim"),
        *[text(F.col(f"_page.{c}")).alias(c) for c in PAGE_TEXT],
        F.to_json(F.col("_page.during_time")).alias("_during_json"),
        text(F.col("_start_fields.entry")).alias("entry"),
        *[F.to_json(F.col(f"_start_fields.{c}")).alias(f"_{c}_json") for c in START_LONGS],
    )
    checks = fields.select(
        "*",
        (F.coalesce(F.col("_mid_type") == "STRING", F.lit(False)) & (F.col("mid") != "")).alias("_mid_ok"),
        _integral_json(F.col("_ts_json")).alias("ts_ms"),
        (F.col("_start_json").isNotNull() & ~F.col("_start_json").isin("null", '""')).alias("_has_start"),
        _integral_json(F.col("_during_json")).alias("during_time"),
        *[_integral_json(F.col(f"_{c}_json")).alias(c) for c in START_LONGS],
    )
    reason = (
        F.when(~F.col("_is_object"), F.lit(MALFORMED))
        .when(~F.coalesce(F.col("_mid_ok"), F.lit(False)), F.lit(NO_MID))
        .when(F.col("ts_ms").isNull(), F.lit(NO_TS))
        .when(~(F.col("_has_start") | F.col("_has_page")), F.lit(NO_CONTENT))
    )
    judged = checks.withColumn("reason", reason)
    out = judged.select(
        *keep,
        "reason",
        F.when(F.col("reason").isNull(), F.when(F.col("_has_start"), F.lit("start")).otherwise(F.lit("page"))).alias(
            "kind"
        ),
        *COMMON_TEXT,
        "is_new_claim",
        "ts_ms",
        millis_to_ts(F.col("ts_ms")).alias("ts"),
        *PAGE_TEXT,
        "during_time",
        "entry",
        *START_LONGS,
        "displays",
    )
    return out


def dirty_lines(records: DataFrame) -> DataFrame:
    """Quarantined records with the first failing check. Works on streaming DataFrames."""
    return records.filter(F.col("reason").isNotNull()).select("log_offset", "received_at", "line", "reason")


def valid_records(records: DataFrame) -> DataFrame:
    """Start and page records. Works on streaming DataFrames."""
    return records.filter(F.col("reason").isNull())


def repair_new_flag(valid: DataFrame) -> DataFrame:
    """Adds ``is_new``: per device, only the first record (by ts, log_offset) claiming '1' keeps it.

    Later claims become '0'; other values pass unchanged. The first claim per
    device is a partial aggregate (hot devices collapse map-side); the claims are
    then matched back by ``log_offset``, which is unique and evenly spread.
    """
    claim = F.col("is_new_claim") == "1"
    claims = valid.filter(claim)
    firsts = (
        claims.groupBy("mid")
        .agg(F.min(F.struct("ts_ms", "log_offset")).alias("first"))
        .select(F.col("first.log_offset").alias("log_offset"), F.lit(True).alias("_first_claim"))
    )
    fixed = (
        claims.join(firsts, "log_offset", "left")
        .withColumn("is_new", F.when(F.col("_first_claim"), F.lit("1")).otherwise(F.lit("0")))
        .drop("_first_claim")
    )
    others = valid.filter(~F.coalesce(claim, F.lit(False))).withColumn("is_new", F.col("is_new_claim"))
    return others.unionByName(fixed)


def page_records(repaired: DataFrame) -> DataFrame:
    """Valid records that are not start records (all parsed columns kept)."""
    return repaired.filter(F.col("kind") == "page")


def page_log(repaired: DataFrame) -> DataFrame:
    """The page log: one row per page record."""
    return page_records(repaired).select(*PAGE_LOG_COLUMNS)


def start_log(repaired: DataFrame) -> DataFrame:
    """The start log: one row per start record (a start record never yields page or display rows)."""
    return repaired.filter(F.col("kind") == "start").select(*START_LOG_COLUMNS)


def display_log(pages: DataFrame) -> DataFrame:
    """One row per element of a page record's displays array, in array order (idx is 1-based).

    ``pages`` are page records with their ``displays`` column. Works on streaming DataFrames.
    """
    e = F.col("_display")
    return pages.select(
        "log_offset", "page_id", "mid", "ts", F.posexplode("displays").alias("_pos", "_display")
    ).select(
        "log_offset",
        (F.col("_pos") + 1).cast("int").alias("idx"),
        "page_id",
        "mid",
        "ts",
        variant_string(e, "$.display_type").alias("display_type"),
        variant_string(e, "$.item").alias("item"),
        variant_string(e, "$.item_type").alias("item_type"),
        variant_integral(e, "$.order").alias("display_order"),
        variant_integral(e, "$.pos_id").alias("pos_id"),
    )


def action_log(pages: DataFrame) -> DataFrame:
    """One row per element of a page record's actions array, in array order (idx is 1-based).

    ``pages`` are page records with their ``line``, which is read again here: few jobs need
    actions, so the shared records do not carry them. An element that is not an object keeps
    its row without values. Works on streaming DataFrames.
    """
    actions = F.try_variant_get(F.try_parse_json("line"), "$.actions", "array<variant>")
    a = F.col("_action")
    return pages.select(
        "log_offset", "mid", "uid", "page_id", F.col("ts").alias("page_ts"), F.posexplode(actions).alias("_pos", "_action")
    ).select(
        "log_offset",
        (F.col("_pos") + 1).cast("int").alias("idx"),
        "mid",
        "uid",
        "page_id",
        "page_ts",
        *[variant_string(a, f"$.{c}").alias(c) for c in ("action_id", "item", "item_type")],
        millis_to_ts(variant_whole(a, "$.ts")).alias("ts"),
    )


def error_log(valid: DataFrame) -> DataFrame:
    """One row per start or page record whose ``err`` is a JSON object, read from its ``line``.

    Works on streaming DataFrames.
    """
    doc = F.col("_doc")
    err = F.try_variant_get(doc, "$.err", "variant")
    return valid.select("*", F.try_parse_json("line").alias("_doc")).filter(
        F.schema_of_variant(err).startswith("OBJECT")
    ).select(
        "log_offset",
        F.col("kind").alias("record"),
        F.when(F.col("kind") == "page", F.col("page_id")).alias("page_id"),
        "mid",
        "vc",
        variant_string(doc, "$.common.md").alias("md"),
        variant_string(doc, "$.common.os").alias("os"),
        "ts",
        variant_whole(doc, "$.err.error_code").alias("error_code"),
        variant_string(doc, "$.err.msg").alias("msg"),
    )


def is_entry_page(last_page_id: Column | None = None) -> Column:
    """A visit starts on a page whose last_page_id is null or empty."""
    c = F.col("last_page_id") if last_page_id is None else last_page_id
    return F.coalesce(c, F.lit("")) == ""


class LogTables:
    """The cleaned behaviour-log tables derived from raw log lines (batch).

    ``store`` writes a layer when a table that needs it is first asked for.
    """

    def __init__(self, log_lines: DataFrame, store: Callable[[DataFrame, str], DataFrame] | None = None):
        self.log_lines = log_lines
        self._store = store or (lambda df, name: df)

    @cached_property
    def records(self) -> DataFrame:
        return self._store(parse_records(first_of_each_line(self.log_lines)), "log_records")

    @property
    def valid(self) -> DataFrame:
        return valid_records(self.records)

    @cached_property
    def repaired(self) -> DataFrame:
        return self._store(repair_new_flag(self.valid), "log_repaired")

    @property
    def pages_full(self) -> DataFrame:
        return page_records(self.repaired)

    @property
    def dirty(self) -> DataFrame:
        return dirty_lines(self.records)

    @property
    def page_log(self) -> DataFrame:
        return self.pages_full.select(*PAGE_LOG_COLUMNS)

    @property
    def start_log(self) -> DataFrame:
        return start_log(self.repaired)

    @property
    def display_log(self) -> DataFrame:
        return display_log(self.pages_full)
