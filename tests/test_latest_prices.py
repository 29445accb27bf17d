"""The table of latest price messages: cut into batches, restarted, replayed and compacted."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from rentflow import cli
from rentflow.plans.reference_sql import reference_sql
from rentflow.sinks.batch_log import read_log
from rentflow.sources import stream_table
from rentflow.streaming import DRAIN_TRIGGER
from rentflow.streaming import latest_prices as lp
from rentflow.streaming.monitor import read_archive_records
from tests.conftest import data_dir
from tests.frames import assert_same_rows, duckdb_rows, spark_rows
from tests.staging import stage

SQL = reference_sql()["topic_latest_prices"]


def test_batches_in_any_order_and_a_restart_give_the_same_table(spark, tmp_path):
    src, staged = data_dir("odd"), str(tmp_path / "in")
    table, bad, ckpt = (str(tmp_path / name) for name in ("table", "bad", "ckpt"))

    def run():
        messages = stream_table(spark, staged, "feed_messages", max_files_per_trigger=1)
        query = lp.start_latest_prices(messages, lp.TOPICS, table, bad, ckpt, DRAIN_TRIGGER, compact_every=2)
        query.awaitTermination()
        assert query.exception() is None

    # Sorted by text, the messages arrive in no order of time.
    stage(src, "feed_messages", staged, 5, 3, 5, order_by="value")
    run()
    stage(src, "feed_messages", staged, 5, 0, 3, order_by="value")
    run()
    assert_same_rows(spark_rows(lp.read_latest_prices(spark, table)), duckdb_rows(src, SQL))
    messages = spark.read.parquet(os.path.join(src, "feed_messages.parquet")).where(F.col("topic").isin(*lp.TOPICS))
    kinds = lp.classified_messages(messages).groupBy("kind").count().collect()
    expected = {r["kind"]: r["count"] for r in kinds if r["kind"] not in ("good", "header")}
    assert {r["reason"]: r["count"] for r in read_log(spark, bad).groupBy("reason").count().collect()} == expected


def test_the_command_keeps_good_messages_and_sets_bad_ones_aside(spark, tmp_path, monkeypatch):
    # Made-up messages: ties in time, a late older one, and lines that are no price line.
    noon = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
    values = [
        ("housing", 0, 1, "7, 900 ,Reno", noon), ("housing_rt", 0, 0, "7,950,Reno", noon), ("housing", 0, 2, "7,1,Reno", noon - dt.timedelta(hours=1)),
        ("housing", 0, 3, "id,price,city", noon), ("housing", 0, 4, "8,n/a,Reno", noon), ("housing", 0, 5, ",5,Reno", noon),
        ("housing", 0, 6, "9,5,,", noon), ("housing", 0, 7, ",,,", noon), ("other", 0, 0, "10,5,Reno", noon), ("housing", 0, 8, "11,1e2, Elko ,x", noon),
    ]
    log = str(tmp_path / "log")
    rows = [(t, p, o, None, v, at) for t, p, o, v, at in values]
    spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, key STRING, value STRING, published_at TIMESTAMP").write.parquet(log)
    monkeypatch.setattr(cli, "_session", lambda: spark)
    table = str(tmp_path / "table")
    cli.main(["latest-prices", log, "housing,housing_rt", table, str(tmp_path / "ckpt"), "--format", "parquet", "--drain"])
    got = {r.id: (r.price, r.city, r.topic, r.offset) for r in lp.read_latest_prices(spark, table).collect()}
    assert got == {"7": (950.0, "Reno", "housing_rt", 0), "11": (100.0, " Elko ", "housing", 8)}
    reasons = {r.offset: r.reason for r in read_log(spark, f"{table}-quarantine").collect()}
    assert reasons == {4: "bad_price", 5: "no_id", 6: "too_few_fields", 7: "too_few_fields"}


def test_the_monitor_command_archives_the_same_log(spark, tmp_path, monkeypatch):
    log, archive = str(tmp_path / "log"), str(tmp_path / "archive")
    rows = [("housing", 0, 0, "7", "7,900,Reno", None), ("other", 0, 0, "8", "8,900,Reno", None)]
    spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, key STRING, value STRING, published_at TIMESTAMP").write.parquet(log)
    monkeypatch.setattr(cli, "_session", lambda: spark)
    cli.main(["monitor", log, archive, str(tmp_path / "ckpt"), "--drain", "--format", "parquet"])
    assert [r.value for r in read_archive_records(spark, archive).collect()] == ['"7","900","Reno"']
