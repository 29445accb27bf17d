"""Comma split, header removal, number literals and the batch mean over literal export lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rentflow.functions import is_number, quote_record, split_fields, to_number
from rentflow.operators import export_lines as ex


def lines_df(spark, values):
    rows = [("f.csv", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no long, value string")


def test_split_keeps_inner_empties_and_drops_trailing_ones(spark):
    df = spark.createDataFrame([(v,) for v in ["6,5,,x", "9,,x,,", ",,", "", ",5,reno", "a"]], "value string")
    got = [r[0] for r in df.select(split_fields(F.col("value"))).collect()]
    assert got == [["6", "5", "", "x"], ["9", "", "x"], [], [""], ["", "5", "reno"], ["a"]]


def test_quoted_comma_shifts_fields_and_records_double_quotes(spark):
    df = spark.createDataFrame([('8,700,"reno, nv"',), ('7, 50 ,say "hi"',), ("9,,x,,",), (",,,",)], "value string")
    got = [r[0] for r in df.select(quote_record(split_fields(F.col("value")))).collect()]
    assert got == ['"8","700","""reno"," nv"""', '"7"," 50 ","say ""hi"""', '"9","","x"', ""]


@pytest.mark.parametrize(
    "text,ok,value",
    [(" 12 ", True, 12.0), ("1e3", True, 1000.0), ("1.234e+03", True, 1234.0), (".5", True, 0.5),
     ("-3", True, -3.0), ("", False, None), ("n/a", False, None), ("call", False, None),
     ('"$1', False, None), ("NaN", False, None), ("Infinity", False, None), (None, False, None)],
)
def test_number_literals(spark, text, ok, value):
    row = spark.createDataFrame([(text,)], "t string").select(is_number(F.col("t")), to_number(F.col("t"))).first()
    assert row[0] is ok and row[1] == value


def test_narrow_awkward_rows_drop(spark):
    values = ["6, 12 ,reno", "6,1e3,reno", ",5,reno", "6,5,,x", '8,700,"reno, nv"', "6,5,", "6,,reno", "ID,price,city", "", "id,price,city"]
    got = ex.parse_listings(lines_df(spark, values), ex.NARROW, "drop").select("line_no", "id", "price", "city").collect()
    assert [tuple(r) for r in got] == [
        (1, "6", 12.0, "reno"), (2, "6", 1000.0, "reno"), (3, "", 5.0, "reno"), (4, "6", 5.0, ""), (5, "8", 700.0, '"reno'),
    ]
    bad = ex.bad_lines(lines_df(spark, values), ex.NARROW).select("line_no", "reason").collect()
    assert [tuple(r) for r in bad] == [(6, "too_few_fields"), (7, "bad_price"), (8, "bad_price"), (9, "too_few_fields")]


def test_on_bad_fail_stops_the_job(spark):
    df = ex.parse_listings(lines_df(spark, ["id,price,city", "1,10,reno", "6,,reno"]), ex.NARROW, "fail")
    with pytest.raises(Exception, match="bad line"):
        df.collect()
    ok = ex.parse_listings(lines_df(spark, ["id,price,city", "1,10,reno"]), ex.NARROW, "fail")
    assert [tuple(r) for r in ok.select("id", "price").collect()] == [("1", 10.0)]


MEAN_CASE = ["id,price,city", "1,1000,reno", "2,1500,reno", "id,price,city", "3,900,Reno", "2,1500,reno", "4,0,austin", "5,2000,austin"]


def test_mean_by_city_counts_repeats_and_zero_prices(spark):
    listings = ex.parse_listings(lines_df(spark, MEAN_CASE), ex.NARROW, "fail")
    got = dict(tuple(r) for r in listings.groupBy("city").agg(F.avg("price")).collect())
    assert got == {"Reno": 900.0, "austin": 1000.0, "reno": 4000.0 / 3}


def test_wide_twin_gives_the_same_means(spark):
    def wide(line):
        f = line.split(",")
        row = ["x"] * 23
        row[0], row[4], row[20] = f[0], f[1], f[2]
        return ",".join(row)

    listings = ex.parse_listings(lines_df(spark, [wide(v) for v in MEAN_CASE]), ex.WIDE, "fail")
    got = dict(tuple(r) for r in listings.groupBy("city").agg(F.avg("price")).collect())
    assert got == {"Reno": 900.0, "austin": 1000.0, "reno": 4000.0 / 3}


def test_line_quality_counts_add_up(spark):
    values = MEAN_CASE + ["1,1000,reno", ",,", ""]
    q = ex.line_quality(lines_df(spark, values), ex.NARROW).first().asDict()
    assert q["n_lines"] == 11 and q["n_headers"] == 2 and q["n_good"] == 7 and q["n_too_few_fields"] == 2
    assert q["n_headers"] + q["n_too_few_fields"] + q["n_bad_price"] + q["n_good"] == q["n_lines"]
    assert q["n_repeats"] == 2


def test_preview_takes_first_rows_in_file_and_line_order(spark):
    rows = [("b.csv", 1, "1," * 20 + "b1"), ("a.csv", 2, "2," * 20 + "a2"), ("a.csv", 1, "id,x"), ("a.csv", 3, "3,")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    got = [tuple(r) for r in ex.preview_rows(df, ex.WIDE, 4).collect()]
    assert got == [(1, "a.csv", 2, "2", "a2"), (2, "b.csv", 1, "1", "b1")]
