"""Raw text inputs: export files read as lines, and header CSV files with inferred types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every text file under ``path``: ``file_name``, ``value``.

    Line breaks are removed; nothing else is changed.  The text source splits large files across
    tasks, so a single huge export file is still read in parallel.
    """
    return spark.read.text(path).select(F.input_file_name().alias("file_name"), F.col("value"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``read_lines`` with ``line_no``, a number that rises with the lines of each file but leaves gaps.

    The text source reads a file's pieces in order and numbers rows increasingly within a task.
    """
    return read_lines(spark, path).select("file_name", F.monotonically_increasing_id().alias("line_no"), "value")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV file with column names from the header and inferred types."""
    return spark.read.csv(path, header=True, inferSchema=True)
