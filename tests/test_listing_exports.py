"""Typed listings from quoted export lines, and their cities, against plain Python over whole tables."""

from __future__ import annotations

import math
import os
import re

import pytest

from rentflow.operators.city_matching import resolve_cities
from rentflow.operators.export_listings import unfit_lines
from rentflow.plans import export_reports, model_reports
from tests.conftest import data_dir

NUMBER = re.compile(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)
AMENITIES = ["cats", "dogs", "smoking", "wheelchair", "ev_charge", "furnished"]


def number(text):
    return float(text) if text is not None and NUMBER.fullmatch(text) else None


def parse(line):
    """The reason why a line is bad, or its listing."""
    fields, start, quotes, rest = [], 0, 0, ""
    for i, ch in enumerate(line):
        quotes += ch == '"'
        if ch == "," and quotes % 2 == 0:
            fields.append(line[start:i])
            start = i + 1
            if len(fields) == 22:
                rest = line[start:]
    fields = [f[1:-1] if len(f) > 1 and f[0] == f[-1] == '"' else f for f in [*fields, line[start:]]]
    if fields[0] == "id":
        return "header"
    if len(fields) < 21:
        return "too_few_fields"
    if not re.fullmatch("[0-9]{1,18}", fields[0]):
        return "bad_id"
    if number(fields[4]) is None:
        return "bad_price"
    f = [*fields, None]
    amenities = [a for a, v in zip(AMENITIES, f[9:15], strict=True) if v == "1"]
    return (
        int(f[0]), number(f[4]), f[5] or None, *map(number, f[6:9]), amenities, f[15] or None, f[16] or None,
        number(f[18]), number(f[19]), f[20] or None, f[21] or None, rest or None,
    )


def expected_listings(lines):
    found = {}
    for r in sorted(lines, key=lambda r: (r.file_name.encode(), r.line_no)):
        row = parse(r.value)
        if isinstance(row, tuple):
            found[row[0]] = (*row, r.file_name, r.line_no)
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_listing_has_its_last_good_line(spark, scale):
    lines = spark.read.parquet(os.path.join(data_dir(scale), "listing_lines.parquet"))
    rows = lines.collect()
    got = {r[0]: tuple(r) for r in export_reports.load_export_listings(spark, data_dir(scale)).collect()}
    assert got == expected_listings(rows) and len(got) > 500
    bad = {(r.file_name, r.line_no): parse(r.value) for r in rows if isinstance(parse(r.value), str) and parse(r.value) != "header"}
    assert {(r.file_name, r.line_no): r.reason for r in unfit_lines(lines).collect()} == bad


def test_commas_in_quotes_do_not_cut(spark):
    # Made-up lines: quotes around fields, inside them, and left open.
    values = [
        '7,u,"A, B",u,"1200.5",flat,1,2,1,1,0,1,0,0,0,w,"p",i,1.5,2.5,"X, Y",ny,"say ""hi"", then, go"',
        '"8",u,r,u, 1e3 ,flat,x,,1,0,0,0,0,0,1,,,i,,,Z,NY,a,b,,',
        '9,u,"open,u,5,flat,1,2,1,1,0,1,0,0,0,w,p,i,1,2,X,ny,d',
        '"id",a', "", ",,,,", "x" + "," * 22, "10,,,,call" + "," * 18, "1" * 19 + ",,,,5" + "," * 18,
    ]
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "file_name STRING, line_no BIGINT, value STRING")
    rows = {r.listing_id: tuple(r) for r in export_reports.export_listings(lines).collect()}
    assert rows == expected_listings(lines.collect()) and set(rows) == {7, 8}
    assert rows[7][11] == "X, Y" and rows[7][13] == '"say ""hi"", then, go"' and rows[8][13] == "a,b,,"
    assert {r.line_no: r.reason for r in unfit_lines(lines).collect()} == {
        2: "too_few_fields", 4: "too_few_fields", 5: "too_few_fields", 6: "bad_id", 7: "bad_price", 8: "bad_id",
    }


def kilometres(lat1, lon1, lat2, lon2):
    a, b = math.radians(lat1), math.radians(lat2)
    h = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]


def resolve(city, lat, lon, cities, max_km):
    key = (city or "").strip().lower()
    if key:
        for method, fits in (("name", lambda k: k == key), ("spelling", lambda k: one_edit(k, key))):
            ids = [c.city_id for c in cities if fits(c.city.strip().lower())]
            if ids:
                return min(ids), method
    if lat is not None and lon is not None:
        near = min((kilometres(lat, lon, c.lat, c.lon), c.city_id) for c in cities)
        if near[0] <= max_km:
            return near[1], "location"
    return None, "none"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_listing_gets_the_city_of_the_first_rule_that_fits(spark, scale):
    cities = spark.read.parquet(os.path.join(data_dir(scale), "cities.parquet")).collect()
    lines = spark.read.parquet(os.path.join(data_dir(scale), "listing_lines.parquet")).collect()
    got = {r.listing_id: (r.city_id, r.method) for r in export_reports.resolve_export_cities(spark, data_dir(scale)).collect()}
    cache = {}
    expected = {k: cache.setdefault((r[11], r[9], r[10]), resolve(r[11], r[9], r[10], cities, 50.0)) for k, r in expected_listings(lines).items()}
    assert got == expected
    assert {"name", "spelling", "location"} <= {m for _, m in got.values()}


def test_places_match_across_the_date_line_and_at_the_poles(spark):
    cities = [(1, "East", 10.0, 179.9), (2, "West", 10.0, -179.95), (3, "Pole", 89.9, 0.0), (4, "Equator", 0.01, 0.0), (5, "Twin", 0.01, 0.0)]
    points = [(1, " EAST ", None, None), (2, None, 10.0, -179.99), (3, "x", 89.8, 180.0), (4, "", -0.01, 0.01), (5, "q", 45.0, 45.0), (6, "Esat", 1.0, 90.0), (7, "Eastt", 0.0, 0.0)]
    known = spark.createDataFrame(cities, "city_id BIGINT, city STRING, lat DOUBLE, lon DOUBLE")
    rows = spark.createDataFrame(points, "listing_id BIGINT, city STRING, lat DOUBLE, lon DOUBLE")
    got = {r.listing_id: (r.city_id, r.method) for r in resolve_cities(rows, known).collect()}
    assert got == {i: resolve(c, lat, lon, known.collect(), 50.0) for i, c, lat, lon in points}
    assert got[2] == (2, "location") and got[3] == (3, "location") and got[4] == (4, "location") and got[7] == (1, "spelling")


def test_the_model_trains_on_export_files_as_they_are(spark, tmp_path):
    lines = spark.read.parquet(os.path.join(data_dir("sf0.01"), "listing_lines.parquet"))
    files = tmp_path / "exports"
    lines.repartition(3, "file_name").sortWithinPartitions("file_name", "line_no").select("value").write.text(str(files))
    result = model_reports.train_from_export(spark, str(files), str(tmp_path / "model")).first()
    same = model_reports.train_price_model_from_export(spark, data_dir("sf0.01")).first()
    usable = [r for r in expected_listings(lines.collect()).values() if None not in r[3:6]]
    assert result.n_train + result.n_test == same.n_train + same.n_test == len(usable)
    assert same.rmse > 0
