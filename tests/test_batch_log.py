"""The log of micro-batch outputs: latest rows per key, replays, and compaction."""

from __future__ import annotations

from rentflow.sinks.batch_log import batch_writer, read_latest, read_log, write_batch


def test_compaction_keeps_the_rows_and_later_reads_skip_old_batches(spark, tmp_path):
    plain, compacted = str(tmp_path / "plain"), str(tmp_path / "compacted")
    batches = [[("reno", 1), ("austin", 1)], [("reno", 2)], [("boise", 3)], [("austin", 4), (None, 4)], [("reno", 5)]]
    write, write_compacted = batch_writer(plain, ["city"]), batch_writer(compacted, ["city"], compact_every=2)
    for number, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "city string, n long")
        write(df, number)
        write_compacted(df, number)
        if number == 3:
            write_compacted(df, number)  # replayed after its base was complete
        rows_of = [sorted(map(tuple, read_latest(spark, log, ["city"]).collect()), key=repr) for log in (plain, compacted)]
        assert rows_of[0] == rows_of[1]
    assert rows_of[0] == [("austin", 4), ("boise", 3), ("reno", 5), (None, 4)]
    folders = {f.split("/")[-2] for f in read_log(spark, compacted).inputFiles()}
    assert folders == {"base-000000000003", "batch-000000000004"}


def test_batches_with_negative_numbers_stay_outside_the_base(spark, tmp_path):
    log = str(tmp_path / "log")
    df = spark.createDataFrame([("reno", 1)], "city string, n long")
    write_batch(df, log, -1)
    write = batch_writer(log, ["city"], compact_every=1)
    write(df, 0)
    write(df, 1)
    assert sorted(r.batch_id for r in read_log(spark, log).collect()) == [-1, 1]
