"""Column-expression helpers shared by all operators (pure JVM-side expressions)."""

from shoplake.functions.json import (
    integral_text,
    json_map,
    json_text,
    variant_integral,
    variant_string,
)
from shoplake.functions.numbers import half_up_ratio, money, ratio
from shoplake.functions.time import (
    age_in_years,
    millis_to_ts,
    utc_date,
    utc_day_text,
    utc_hour,
    utc_hour_text,
)

__all__ = [
    "age_in_years",
    "half_up_ratio",
    "integral_text",
    "json_map",
    "json_text",
    "millis_to_ts",
    "money",
    "ratio",
    "utc_date",
    "utc_day_text",
    "utc_hour",
    "utc_hour_text",
    "variant_integral",
    "variant_string",
]
