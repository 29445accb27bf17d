"""Column expressions shared by batch and streaming jobs."""

from rentflow.functions.geo import distance_km
from rentflow.functions.lines import (
    HEADER_MARKER,
    NUMBER_PATTERN,
    field_at,
    field_count,
    first_field,
    is_header,
    is_header_line,
    is_number,
    quote_record,
    split_fields,
    strip_trailing_commas,
    to_number,
)
from rentflow.functions.text import city_key, jvm_double_text, strip_ws
from rentflow.functions.time import days_between, floor_micros, utc_date, utc_instant, utc_month

__all__ = [
    "HEADER_MARKER",
    "NUMBER_PATTERN",
    "city_key",
    "days_between",
    "distance_km",
    "field_at",
    "field_count",
    "first_field",
    "floor_micros",
    "is_header",
    "is_header_line",
    "is_number",
    "jvm_double_text",
    "quote_record",
    "split_fields",
    "strip_trailing_commas",
    "strip_ws",
    "to_number",
    "utc_date",
    "utc_instant",
    "utc_month",
]
