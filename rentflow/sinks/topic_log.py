"""Publishing messages to a topic.

The default topic is a parquet log ``(topic, partition, offset, key, value)`` that the file stream source
can subscribe to.  ``fmt="kafka"`` hands the same rows to Spark's Kafka sink with ``acks=all``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_LOG_SCHEMA = "topic STRING, partition INT, offset BIGINT, key STRING, value STRING"


def next_offset(spark: SparkSession, target: str, topic: str, fmt: str = "parquet") -> int:
    """The offset after the last one of ``topic`` in the log at ``target``; 0 for a new log or topic."""
    try:
        log = spark.read.schema(TOPIC_LOG_SCHEMA).format(fmt).load(target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    last = log.where(F.col("topic") == topic).agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def in_key_order(messages: DataFrame) -> DataFrame:
    """``messages`` with all rows of a key in one task, in the order of their offsets.

    A Kafka topic keeps the order of each key's messages as they are sent, so they are sent by one task.
    """
    return messages.repartition("key").sortWithinPartitions("offset")


def publish(messages: DataFrame, target: str, topic: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Appends ``messages`` (``key``, ``value`` and ``offset``, their order from 0) to ``topic``.

    In the log, offsets continue after the topic's last one; only one job may publish to a topic at a time.
    Every row is written; a failing write raises and Spark retries its tasks, so no message is skipped.
    For Kafka, ``target`` is the bootstrap server list, and the broker gives the offsets.
    """
    rows = messages.withColumn("topic", F.lit(topic))
    if fmt == "kafka":
        (
            in_key_order(rows).select("topic", "key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target)
            .option("kafka.acks", "all")
            .options(**(options or {}))
            .save()
        )
        return
    offset = F.col("offset") + next_offset(messages.sparkSession, target, topic, fmt)
    cols = ["topic", F.lit(0).alias("partition"), offset.alias("offset"), "key", "value"]
    rows.select(*cols).write.mode("append").format(fmt).options(**(options or {})).save(target)
