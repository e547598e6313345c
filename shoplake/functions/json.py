"""JSON helpers built on Spark's VARIANT type.

Lines are parsed once with ``try_parse_json``; fields are then read from the
binary variant, which is much cheaper than re-parsing text per field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+\z"


def integral_text(text: Column) -> Column:
    """BIGINT of a canonical integer text ("-12", "0042"), null for anything else."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def json_map(text: Column) -> Column:
    """MAP<STRING,STRING> of a JSON object text; null for anything that is not an object.

    Strings lose their quotes, JSON null stays null, numbers keep their value and
    nested values become JSON text.
    """
    return F.try_variant_get(F.try_parse_json(text), "$", "map<string,string>")


def json_text(value: Column) -> Column:
    """Raw JSON text of a VARIANT value ('null' for JSON null, SQL null when absent)."""
    return F.to_json(value)


def variant_string(value: Column, path: str = "$") -> Column:
    """A field as text: strings without quotes, other values as their JSON text."""
    return F.try_variant_get(value, path, "string")


def variant_integral(value: Column, path: str = "$") -> Column:
    """BIGINT of a JSON integer or of a string holding one; null otherwise (12.5, "x", true)."""
    v = F.try_variant_get(value, path, "variant")
    raw = F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string")).otherwise(
        F.to_json(v)
    )
    return integral_text(raw)


def variant_whole(value: Column, path: str = "$") -> Column:
    """BIGINT of a JSON whole number written in plain digits, quoted or not; null for 5.0, 1e3 or too many digits."""
    v = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(v).isin("BIGINT", "STRING"), integral_text(F.try_variant_get(v, "$", "string")))
