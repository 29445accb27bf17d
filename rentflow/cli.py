"""Command line: ``python -m rentflow <job> ...`` (run with ``spark-submit`` on a cluster).

Jobs:

* ``city-means-text INPUT OUTPUT [--on-bad fail|drop] [--quarantine FOLDER]`` - wide export files to
  ``(city,mean)`` text.
* ``city-means-keyed INPUT STORE [--table housing]`` - narrow files upserted into the keyed store.
* ``city-means-docs INPUT COLLECTION`` - wide export files appended as JSON documents.
* ``publish INPUT TOPIC_LOG [--topic housing] [--format parquet|kafka]`` - every line to a topic.
* ``monitor SOURCE ARCHIVE CHECKPOINT [--topics housing,...] [--format parquet|kafka] [--drain]`` - archive
  topics; SOURCE is a topic log or, for Kafka, the bootstrap server list.
* ``latest-prices SERVERS TOPICS TABLE CHECKPOINT [--quarantine FOLDER] [--format kafka|parquet] [--drain]`` - keep a table of
  the latest price message per listing; SERVERS is the bootstrap server list (or a topic log), TOPICS a list with commas.
* ``load-listings INPUT TABLE [--quarantine FOLDER]`` - wide export files to a typed listings table.
* ``train INPUT MODEL [--key COLUMN]`` - fit the rent model to wide export files and save it; with ``--key``, to
  any CSV file whose header names price, sqfeet, beds, baths and that id column.
* ``report NAME TABLES OUTPUT`` - any report over a folder of tables, written as parquet.

The master, memory and ``spark.checkpoint.dir`` come from ``spark-submit`` or the Spark defaults.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

REPORT_MODULES = (
    "snapshot_reports", "change_reports", "trend_reports", "export_reports", "store_reports",
    "message_reports", "model_reports", "live_reports",
)


def _session() -> SparkSession:
    return (
        SparkSession.builder.appName("rentflow")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def _report(name: str):
    import importlib

    for module in REPORT_MODULES:
        mod = importlib.import_module(f"rentflow.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rentflow")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("city-means-text")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--on-bad", default="fail", choices=["fail", "drop"])
    p.add_argument("--quarantine", help="new folder for bad lines (default: OUTPUT-quarantine)")
    p = sub.add_parser("city-means-keyed")
    p.add_argument("input")
    p.add_argument("store")
    p.add_argument("--table", default="housing")
    p = sub.add_parser("city-means-docs")
    p.add_argument("input")
    p.add_argument("collection")
    p = sub.add_parser("publish")
    p.add_argument("input")
    p.add_argument("target")
    p.add_argument("--topic", default="housing")
    p.add_argument("--format", default="parquet")
    p = sub.add_parser("monitor")
    p.add_argument("source")
    p.add_argument("archive")
    p.add_argument("checkpoint")
    p.add_argument("--topics", default="housing")
    p.add_argument("--format", default="parquet", choices=["parquet", "kafka"])
    p.add_argument("--drain", action="store_true", help="process what is there and stop")
    p = sub.add_parser("latest-prices")
    p.add_argument("source")
    p.add_argument("topics")
    p.add_argument("table")
    p.add_argument("checkpoint")
    p.add_argument("--quarantine", help="folder for bad messages (default: TABLE-quarantine)")
    p.add_argument("--format", default="kafka", choices=["parquet", "kafka"])
    p.add_argument("--drain", action="store_true", help="process what is there and stop")
    p = sub.add_parser("load-listings")
    p.add_argument("input")
    p.add_argument("table")
    p.add_argument("--quarantine", help="new folder for bad lines (default: TABLE-quarantine)")
    p = sub.add_parser("train")
    p.add_argument("input")
    p.add_argument("model")
    p.add_argument("--key", help="id column of a CSV file with its own header")
    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("tables")
    p.add_argument("output")
    args = parser.parse_args(argv)

    spark = _session()
    from rentflow.plans import export_reports, message_reports

    if args.job == "city-means-text":
        export_reports.city_means_to_text(spark, args.input, args.output, args.on_bad, args.quarantine)
    elif args.job == "city-means-keyed":
        export_reports.city_means_to_keyed_store(spark, args.input, args.store, args.table)
    elif args.job == "city-means-docs":
        export_reports.city_means_to_documents(spark, args.input, args.collection)
    elif args.job == "load-listings":
        export_reports.load_listings(spark, args.input, args.table, args.quarantine)
    elif args.job == "publish":
        message_reports.publish_file(spark, args.input, args.target, args.topic, args.format)
    elif args.job in ("monitor", "latest-prices"):
        from rentflow.sources.kafka import stream_kafka
        from rentflow.sources.tables import FEED_MESSAGES_SCHEMA
        from rentflow.streaming import DRAIN_TRIGGER, latest_prices, monitor

        topics = args.topics.split(",")
        if args.format == "kafka":
            stream = stream_kafka(spark, args.source, topics)
        else:
            stream = spark.readStream.schema(FEED_MESSAGES_SCHEMA).parquet(args.source)
        trigger = DRAIN_TRIGGER if args.drain else None
        if args.job == "monitor":
            query = monitor.monitor(stream, topics, args.archive, args.checkpoint, trigger=trigger)
        else:
            quarantine = args.quarantine or f"{args.table.rstrip('/')}-quarantine"
            query = latest_prices.start_latest_prices(stream, topics, args.table, quarantine, args.checkpoint, trigger)
        query.awaitTermination()
    elif args.job == "train":
        from rentflow.plans.model_reports import train_from_csv, train_from_export

        result = train_from_csv(spark, args.input, args.model, key=args.key) if args.key else train_from_export(spark, args.input, args.model)
        result.show()
    elif args.job == "report":
        _report(args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main(sys.argv[1:])
