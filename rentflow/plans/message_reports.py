"""Publishing narrow files to a topic, and checks of the message log ``feed_messages``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.operators import message_log as ml
from rentflow.plans.workspace import fresh_dir
from rentflow.sinks.topic_log import TOPIC_LOG_SCHEMA, publish
from rentflow.sources import read_numbered_lines, read_table


def publish_lines(lines: DataFrame, target: str, topic: str = "housing", fmt: str = "parquet") -> None:
    """Publishes every line (headers and malformed lines included) keyed by its first field.

    ``lines`` needs ``file_name``, ``line_no`` and ``value``; offsets follow file and line order,
    after those that the topic already has.
    """
    messages = ml.key_lines(ml.line_offsets(lines))
    publish(messages.select("offset", "key", "value"), target, topic, fmt)


def publish_file(spark: SparkSession, input_path: str, target: str, topic: str = "housing", fmt: str = "parquet") -> None:
    """Job: publishes every line of the text files under ``input_path`` to ``topic``, in file order.

    Offsets follow the file name and the order of lines.
    """
    publish_lines(read_numbered_lines(spark, input_path), target, topic, fmt)


def publish_listing_file(spark: SparkSession, tables_dir: str, topic: str = "housing") -> DataFrame:
    """Publishes every narrow line, in file and line order, to a new topic log and reads it back."""
    lines = read_table(spark, tables_dir, "price_lines").select("file_name", "line_no", "value")
    target = fresh_dir(spark, f"topic-{topic}")
    publish_lines(lines, target, topic)
    return spark.read.schema(TOPIC_LOG_SCHEMA).parquet(target).select("topic", "offset", "key", "value")


def feed_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing offsets per topic partition."""
    return ml.offset_gaps(read_table(spark, tables_dir, "feed_messages"))


def message_key_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose key is missing or is not the first field of the payload."""
    return ml.key_mismatches(read_table(spark, tables_dir, "feed_messages"))


def topic_price_audit(spark: SparkSession, tables_dir: str, topics: Sequence[str] = ("housing", "housing_rt")) -> DataFrame:
    """Every price message of the topics against what its listing asked at that moment, by the change feed."""
    messages = read_table(spark, tables_dir, "feed_messages").where(F.col("topic").isin(*topics))
    return ml.audit_prices(messages, read_table(spark, tables_dir, "listing_events"))
