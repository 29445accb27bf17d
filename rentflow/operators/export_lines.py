"""Parsing of raw CSV export lines into listing rows, with headers removed and bad lines set aside.

Two layouts exist: wide exports (23 columns; id at 0, price at 4, city at 20; at least 21 fields needed)
and narrow ``id,price,city`` files.  A line is classified once, as ``header``, ``too_few_fields``,
``bad_price`` or ``good``, and every report here is a projection or aggregation of that classification,
so a single scan feeds each of them and all work stays in JVM expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentflow.functions import city_key, is_header, is_header_line, is_number, split_fields

HEADER = "header"
TOO_FEW_FIELDS = "too_few_fields"
BAD_PRICE = "bad_price"
GOOD = "good"


@dataclass(frozen=True)
class LineLayout:
    """Zero-based positions of id, price and city, and the fewest fields a data line must have."""

    min_fields: int
    id_pos: int
    price_pos: int
    city_pos: int


# Wide export files: id 0, price 4, city 20, at least 21 fields.
WIDE = LineLayout(min_fields=21, id_pos=0, price_pos=4, city_pos=20)
# Narrow files ``id,price,city``.
NARROW = LineLayout(min_fields=3, id_pos=0, price_pos=1, city_pos=2)


def with_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``fields`` (the comma split of ``value``) and ``n_fields``."""
    fields = split_fields(F.col(value))
    return lines.withColumn("fields", fields).withColumn("n_fields", F.size("fields"))


def line_kind(fields: Column, layout: LineLayout) -> Column:
    """``header``, ``too_few_fields``, ``bad_price`` or ``good`` for a line's field list, the first that applies."""
    return (
        F.when(is_header(fields), F.lit(HEADER))
        .when(F.size(fields) < layout.min_fields, F.lit(TOO_FEW_FIELDS))
        .when(~is_number(F.get(fields, layout.price_pos)), F.lit(BAD_PRICE))
        .otherwise(F.lit(GOOD))
    )


def _parsed_rows(lines: DataFrame, layout: LineLayout, kinds: Sequence[str], value: str, on_bad: str = "drop") -> DataFrame:
    """Lines of the given kinds with ``kind``, ``id``, ``price`` (parsed), ``price_text``, ``city``.

    Each line is split once into a struct, and rows are kept by exploding a one-element array filtered
    on the struct, so the optimizer cannot copy the split into a pushed-down filter and run it again.
    """
    keep = [c for c in lines.columns if c != value]
    staged = lines.select(*keep, F.col(value), split_fields(F.col(value)).alias("_fields"))
    fields = F.col("_fields")
    kind = line_kind(fields, layout)
    price_text = F.get(fields, layout.price_pos)
    # ``kind`` already checked the literal; only good rows keep this value
    price = F.trim(price_text, F.lit(" \t\n\r\f\u000b")).try_cast("double")
    if on_bad == "fail":
        failure = F.raise_error(F.concat(F.lit("bad line ("), kind, F.lit("): "), F.col(value)))
        price = F.when(kind.isin(GOOD, HEADER), price).otherwise(failure)
    parsed = F.struct(
        kind.alias("kind"),
        F.get(fields, layout.id_pos).alias("id"),
        price.cast("double").alias("price"),
        price_text.alias("price_text"),
        F.get(fields, layout.city_pos).alias("city"),
        F.col(value).alias(value),
    )
    wanted = F.filter(F.array(parsed), lambda r: r["kind"].isin(*kinds))
    return staged.select(*keep, F.inline(wanted))


def classify(lines: DataFrame, layout: LineLayout, value: str = "value") -> DataFrame:
    """Adds ``fields`` and ``kind`` to every line."""
    fields = split_fields(F.col(value))
    return lines.withColumn("fields", fields).withColumn("kind", line_kind(F.col("fields"), layout))


def drop_headers(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every line whose first field is not exactly the header marker, unchanged."""
    return lines.where(~is_header_line(F.col(value)))


def parse_listings(lines: DataFrame, layout: LineLayout, on_bad: str = "drop", value: str = "value") -> DataFrame:
    """Good data lines as ``id, price, city`` next to the other input columns (except ``value``).

    ``on_bad="drop"`` leaves headers and bad lines out.  ``on_bad="fail"`` makes the job fail on the first
    bad line it meets, reporting that line; headers are still dropped.
    """
    if on_bad not in ("drop", "fail"):
        raise ValueError("on_bad must be 'drop' or 'fail'")
    kinds = (GOOD,) if on_bad == "drop" else (GOOD, TOO_FEW_FIELDS, BAD_PRICE)
    keep = [c for c in lines.columns if c != value]
    return _parsed_rows(lines, layout, kinds, value, on_bad).select(*keep, "id", "price", "city")


def bad_lines(lines: DataFrame, layout: LineLayout, value: str = "value") -> DataFrame:
    """Non-header lines that cannot be parsed, with ``reason`` and the line unchanged."""
    keep = [c for c in lines.columns if c != value]
    rows = _parsed_rows(lines, layout, (TOO_FEW_FIELDS, BAD_PRICE), value)
    return rows.select(*keep, F.col("kind").alias("reason"), F.col(value))


def line_quality(lines: DataFrame, layout: LineLayout, value: str = "value") -> DataFrame:
    """Per ``file_name``: line counts by kind and the number of lines repeating an earlier one.

    Identical lines are combined first (per file and text), so a file full of copies shrinks map-side
    before the shuffle; the second aggregation then works on distinct texts only.
    """
    per_text = lines.groupBy("file_name", value).agg(F.count(F.lit(1)).alias("n"))
    per_text = per_text.withColumn("kind", line_kind(split_fields(F.col(value)), layout))

    def count_of(k: str) -> Column:
        return F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).cast("long")

    return per_text.groupBy("file_name").agg(
        F.sum("n").cast("long").alias("n_lines"),
        count_of(HEADER).alias("n_headers"),
        count_of(TOO_FEW_FIELDS).alias("n_too_few_fields"),
        count_of(BAD_PRICE).alias("n_bad_price"),
        count_of(GOOD).alias("n_good"),
        F.sum(F.when(F.col("kind") != HEADER, F.col("n") - 1).otherwise(0)).cast("long").alias("n_repeats"),
    )


def preview_rows(lines: DataFrame, layout: LineLayout = WIDE, n: int = 4, value: str = "value") -> DataFrame:
    """Price and city text of the first ``n`` data lines by ``(file_name, line_no)``.

    Candidates are non-header lines with enough fields; prices are not parsed.  The top ``n`` is taken
    per partition and merged, so only ``n`` rows ever meet in one place.
    """
    rows = _parsed_rows(lines, layout, (GOOD, BAD_PRICE), value)
    first = rows.orderBy("file_name", "line_no").limit(n)
    position = F.row_number().over(Window.orderBy("file_name", "line_no")).cast("int")
    return first.select(
        position.alias("position"), "file_name", "line_no", F.col("price_text").alias("price"), "city"
    )


def repeated_ids(listings: DataFrame) -> DataFrame:
    """Ids on more than one parsed line: line count, distinct prices, minimum and maximum price."""
    per_price = listings.groupBy("id", "price").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_price.groupBy("id").agg(
        F.sum("n").cast("long").alias("n_lines"),
        F.count(F.lit(1)).cast("long").alias("n_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return per_id.where(F.col("n_lines") > 1)


def mean_price_by_key(listings: DataFrame, key: Column, name: str) -> DataFrame:
    """Plain mean and count of ``price`` per ``key``; a partial average runs before the shuffle."""
    return listings.groupBy(key.alias(name)).agg(
        F.avg("price").alias("avg_price"), F.count("price").alias("n_prices")
    )


def normalized_city_means(listings: DataFrame) -> DataFrame:
    """Mean price per trimmed, lower-cased city; empty keys are left out."""
    keyed = listings.select(city_key(F.col("city")).alias("city_key"), "price").where(F.col("city_key").isNotNull())
    return mean_price_by_key(keyed, F.col("city_key"), "city_key")
