"""Batch jobs over text files: (city,mean) text, JSON documents, keyed-store upserts, topic publishing."""

from __future__ import annotations

import os

import pytest

from rentflow.plans import export_reports, message_reports
from rentflow.sinks.documents import read_documents
from rentflow.sinks.text_pairs import read_pairs_text
from rentflow.sources.keyed_store import read_puts, scan_table

NARROW = ["id,price,city", "1,1000,reno", "2,1500,reno", "id,price,city", "3,900,Reno", "2,1500,reno", "4,0,austin", "5,2000,austin"]


def wide(line: str) -> str:
    f = line.split(",")
    row = ["x"] * 23
    row[0], row[4], row[20] = f[0], f[1], f[2]
    return ",".join(row)


def write_files(folder, files: dict[str, list[str]]) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    return str(folder)


def test_city_means_to_text_writes_jvm_doubles_and_refuses_existing_output(spark, tmp_path):
    src = write_files(tmp_path / "in", {"a.csv": [wide(v) for v in NARROW[:4]], "b.csv": [wide(v) for v in NARROW[4:]]})
    out = str(tmp_path / "out")
    export_reports.city_means_to_text(spark, src, out)
    text = sorted(r[0] for r in spark.read.text(out).collect())
    assert text == ["(Reno,900.0)", "(austin,1000.0)", "(reno,1333.3333333333333)"]
    assert sorted(tuple(r) for r in read_pairs_text(spark, out).collect())[0] == ("Reno", 900.0)
    with pytest.raises(Exception):
        export_reports.city_means_to_text(spark, src, out)


def test_city_means_to_text_fails_on_a_bad_line(spark, tmp_path):
    src = write_files(tmp_path / "in", {"a.csv": [wide(v) for v in NARROW] + ["short,line"]})
    with pytest.raises(Exception):
        export_reports.city_means_to_text(spark, src, str(tmp_path / "out"))


def test_city_means_to_text_quarantines_each_bad_line_once(spark, tmp_path):
    bad = [("short,line", "too_few_fields"), (wide("9,call,reno"), "bad_price"), (wide("9,call,reno"), "bad_price")]
    src = write_files(tmp_path / "in", {"a.csv": [wide(v) for v in NARROW] + [bad[0][0]], "b.csv": [b[0] for b in bad[1:]]})
    out = str(tmp_path / "out")
    export_reports.city_means_to_text(spark, src, out, "drop")
    rows = spark.read.parquet(f"{out}-quarantine").collect()
    assert sorted((r["value"], r["reason"]) for r in rows) == sorted(bad)
    assert sorted(os.path.basename(r["file_name"]) for r in rows) == ["a.csv", "b.csv", "b.csv"]
    assert read_pairs_text(spark, out).count() == 3


def test_documents_append_and_rerun_duplicates(spark, tmp_path):
    src = write_files(tmp_path / "in", {"a.csv": [wide(v) for v in NARROW]})
    coll = str(tmp_path / "coll")
    export_reports.city_means_to_documents(spark, src, coll)
    export_reports.city_means_to_documents(spark, src, coll)
    docs = read_documents(spark, coll)
    assert docs.count() == 6
    assert dict(tuple(r) for r in docs.distinct().collect())["austin"] == 1000.0


def test_keyed_store_upsert_honours_table_name_and_reruns_idempotently(spark, tmp_path):
    src = write_files(tmp_path / "in", {"a.csv": NARROW})
    store = str(tmp_path / "store")
    export_reports.city_means_to_keyed_store(spark, src, store, "prices_by_city", version=7)
    export_reports.city_means_to_keyed_store(spark, src, store, "prices_by_city", version=7)
    puts = read_puts(spark, [store])
    assert puts.count() == 3 and {r[0] for r in puts.select("table_name").distinct().collect()} == {"prices_by_city"}
    got = {r["row_key"]: r["avg_price"] for r in scan_table(puts, "prices_by_city").collect()}
    assert got == {"Reno": "900.0", "austin": "1000.0", "reno": "1333.3333333333333"}


def test_publish_file_keys_every_line_in_order(spark, tmp_path):
    lines = ["id,price,city", "1,10,reno", ",5,x", "nocomma", ",,"]
    src = write_files(tmp_path / "in", {"a.csv": lines[:3], "b.csv": lines[3:]})
    target = str(tmp_path / "topic")
    message_reports.publish_file(spark, src, target, "housing")
    got = spark.read.parquet(target).orderBy("offset").select("topic", "offset", "key", "value").collect()
    assert [tuple(r) for r in got] == [
        ("housing", 0, "id", "id,price,city"), ("housing", 1, "1", "1,10,reno"), ("housing", 2, "", ",5,x"),
        ("housing", 3, "nocomma", "nocomma"), ("housing", 4, "", ",,"),
    ]


def test_a_second_publish_continues_the_offsets(spark, tmp_path):
    src = write_files(tmp_path / "in", {"a.csv": ["1,10,reno", "2,20,reno"]})
    target = str(tmp_path / "topic")
    for topic in ("housing", "housing", "other"):
        message_reports.publish_file(spark, src, target, topic)
    got = sorted((r["topic"], r["offset"], r["key"]) for r in spark.read.parquet(target).collect())
    assert got == [("housing", 0, "1"), ("housing", 1, "2"), ("housing", 2, "1"), ("housing", 3, "2"), ("other", 0, "1"), ("other", 1, "2")]


def test_messages_of_a_key_reach_the_sink_in_order_from_one_task(spark):
    from rentflow.sinks.topic_log import in_key_order

    messages = spark.range(1000, numPartitions=5).selectExpr("999 - id AS offset", "CAST(id % 7 AS STRING) AS key", "'x' AS value")
    rows = in_key_order(messages).selectExpr("*", "spark_partition_id() AS task").collect()
    for key in range(7):
        own = [r for r in rows if r["key"] == str(key)]
        assert len({r["task"] for r in own}) == 1 and [r["offset"] for r in own] == sorted(r["offset"] for r in own)


def test_kafka_stream_subscribes_to_all_topics(spark):
    from unittest.mock import MagicMock

    from rentflow.sources.kafka import stream_kafka

    session = MagicMock()  # stands for a session with the Kafka connector
    reader = session.readStream.format.return_value
    reader.option.return_value = reader
    stream_kafka(session, "a:9092,b:9092", ["housing", "housing_rt"], {"startingOffsets": "earliest"})
    session.readStream.format.assert_called_once_with("kafka")
    assert [c.args for c in reader.option.call_args_list] == [("kafka.bootstrap.servers", "a:9092,b:9092"), ("subscribe", "housing,housing_rt")]
    reader.options.assert_called_once_with(startingOffsets="earliest")


def test_line_offsets_handle_holes_in_line_numbers(spark):
    from rentflow.operators.message_log import line_offsets

    rows = [("b", 1, "x"), ("a", 5, "y"), ("a", 2, "z"), ("c", 3, "w"), ("c", 4, "v")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    got = sorted((r["file_name"], r["line_no"], r["offset"]) for r in line_offsets(df).collect())
    assert got == [("a", 2, 0), ("a", 5, 1), ("b", 1, 2), ("c", 3, 3), ("c", 4, 4)]


def test_offset_gaps_with_split_partitions_and_copies(spark):
    from rentflow.operators.message_log import offset_gaps

    offsets = [0, 1, 2, 5, 6, 6, 9, 10, 11, 30]
    df = spark.createDataFrame([("t", 0, o) for o in offsets] + [("t", 1, 3), ("t", 1, 4)], "topic string, partition int, offset long")
    for hot_rows, range_rows in ((2, 2), (1_000_000, 250_000)):
        got = sorted(tuple(r) for r in offset_gaps(df, hot_rows, range_rows).collect())
        assert got == [("t", 0, 3, 4, 2), ("t", 0, 7, 8, 2), ("t", 0, 12, 29, 18)]


def test_event_validation_writes_clean_table_and_quarantine_in_one_folder(spark, tmp_path):
    from rentflow.plans import change_reports
    from tests.conftest import data_dir

    tables = data_dir("odd")
    out = str(tmp_path / "checked")
    result = change_reports.validate_listing_events(spark, tables, out)
    clean = spark.read.parquet(os.path.join(out, "valid=true"))
    quarantine = spark.read.parquet(os.path.join(out, "valid=false"))
    assert clean.where("reason IS NOT NULL").count() == 0
    assert quarantine.count() > 0 and quarantine.where("reason IS NULL").count() == 0
    events = spark.read.parquet(os.path.join(tables, "listing_events.parquet"))
    assert clean.count() + quarantine.count() == result.count() == events.select("seq").distinct().count()
    assert clean.select("seq").intersect(quarantine.select("seq")).count() == 0
