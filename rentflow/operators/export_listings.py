"""Typed listings from wide CSV export lines whose fields may be quoted.

Unlike the plain comma split of ``export_lines``, a comma inside double quotes does not cut.  A line is split at its
quotes, commas are turned into cuts in the pieces outside them, and the line is put together again: a fixed number of
passes over the text, where a pattern that looks ahead for an even number of quotes would pass the rest at every comma.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentflow.functions import HEADER_MARKER, is_number, to_number
from rentflow.operators.snapshots import AMENITIES

# Zero-based positions in a wide export line.
PRICE, FIRST_AMENITY, DESCRIPTION = 4, 9, 22
TEXT_FIELDS = {"housing_type": 5, "laundry": 15, "parking": 16, "city": 20, "state": 21}
NUMBER_FIELDS = {"sqfeet": 6, "beds": 7, "baths": 8, "lat": 18, "lon": 19}
MIN_FIELDS = 21
ID_PATTERN = "^[0-9]{1,18}$"

GOOD, HEADER = "good", "header"
_CUT = "\n"  # no line has a line break inside
_LISTING_COLUMNS = (
    "price", "housing_type", "sqfeet", "beds", "baths", "amenities", "laundry", "parking", "lat", "lon", "city", "state", "description",
)


def quoted_fields(line: Column, limit: int = -1) -> Column:
    """Fields of ``line``, cut at every comma with an even number of double quotes before it; quotes stay.

    With ``limit`` the last field holds the rest of the line unchanged.
    """
    pieces = F.transform(F.split(line, '"', -1), lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(","), F.lit(_CUT))).otherwise(piece))
    fields = F.split(F.array_join(pieces, '"'), _CUT, limit)
    if limit < 0:
        return fields
    return F.transform(fields, lambda field, i: F.when(i == limit - 1, F.replace(field, F.lit(_CUT), F.lit(","))).otherwise(field))


def unquoted(field: Column) -> Column:
    """``field`` without the double quotes that enclose it, if any."""
    enclosed = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    return F.when(enclosed, F.substring(field, F.lit(2), F.length(field) - 2)).otherwise(field)


def _parsed(lines: DataFrame) -> DataFrame:
    """Every line with ``kind`` (good, header, or what is wrong) and ``r``, its typed fields."""
    cut = lines.select("file_name", "line_no", "value", quoted_fields(F.col("value"), DESCRIPTION + 1).alias("_raw"))
    raw = F.col("_raw")

    def field(i: int) -> Column:
        return unquoted(F.get(raw, i))

    def text(value: Column) -> Column:
        return F.when(value != "", value)

    kind = (
        F.when(F.coalesce(field(0) == HEADER_MARKER, F.lit(False)), HEADER)
        .when(F.size(raw) < MIN_FIELDS, "too_few_fields")
        .when(~field(0).rlike(ID_PATTERN), "bad_id")
        .when(~is_number(field(PRICE)), "bad_price")
        .otherwise(GOOD)
    )
    amenities = F.filter(F.array(*[F.when(field(FIRST_AMENITY + i) == "1", name) for i, name in enumerate(AMENITIES)]), lambda a: a.isNotNull())
    columns = {c: text(field(i)) for c, i in TEXT_FIELDS.items()} | {c: to_number(field(i)) for c, i in NUMBER_FIELDS.items()}
    columns |= {"price": to_number(field(PRICE)), "amenities": amenities, "description": text(F.get(raw, DESCRIPTION))}
    listing_id = F.when(kind == GOOD, field(0).try_cast("long")).alias("listing_id")
    row = F.struct(kind.alias("kind"), listing_id, "file_name", "line_no", *[columns[c].alias(c) for c in _LISTING_COLUMNS], "value")
    # One row from an array: the optimizer cannot copy the parsing into a filter and run it twice.
    return cut.select(F.inline(F.array(row)))


def export_listings(lines: DataFrame) -> DataFrame:
    """One row per listing of ``lines`` (file_name, line_no, value): its last good line by file and line.

    Numbers that are none become null, as do empty texts.  Of very many lines of one listing, each task keeps one.
    """
    good = _parsed(lines).where(F.col("kind") == GOOD)
    last = good.groupBy("listing_id").agg(F.max(F.struct("file_name", "line_no", *_LISTING_COLUMNS)).alias("r"))
    return last.select("listing_id", *[F.col(f"r.{c}").alias(c) for c in (*_LISTING_COLUMNS, "file_name", "line_no")])


def unfit_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither headers nor good, unchanged, each with its ``reason``."""
    bad = _parsed(lines).where(~F.col("kind").isin(GOOD, HEADER))
    return bad.select("file_name", "line_no", F.col("kind").alias("reason"), "value")
