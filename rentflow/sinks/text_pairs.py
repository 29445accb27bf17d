"""``(key,value)`` text part files, with numbers printed as the JVM prints doubles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.functions import jvm_double_text

_PAIR = r"^\((.*),([^,]*)\)$"


def write_pairs_text(df: DataFrame, path: str, key: str = "city", value: str = "avg_price") -> None:
    """One ``(key,value)`` line per row; fails when ``path`` already exists."""
    line = F.format_string("(%s,%s)", F.col(key), jvm_double_text(F.col(value)))
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_pairs_text(spark: SparkSession, path: str, key: str = "city", value: str = "avg_price") -> DataFrame:
    """Reads ``(key,value)`` lines back; the value is the text after the last comma, as a double."""
    lines = spark.read.text(path)
    return lines.select(
        F.regexp_extract("value", _PAIR, 1).alias(key),
        F.regexp_extract("value", _PAIR, 2).cast("double").alias(value),
    )
