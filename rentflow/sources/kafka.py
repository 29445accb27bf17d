"""Messages of Kafka topics as a stream (needs Spark's Kafka connector on the cluster)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_kafka(spark: SparkSession, servers: str, topics: Sequence[str], options: dict | None = None) -> DataFrame:
    """Subscribes to ``topics`` at the bootstrap ``servers``; the columns are those of a topic log's messages."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", ",".join(topics))
    messages = reader.options(**(options or {})).load()
    return messages.select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("published_at"),
    )
