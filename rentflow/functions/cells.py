"""A grid of cells on the globe, to join points that lie near each other.

Cells are about ``size_km`` high and at most as wide; rows nearer to a pole have fewer of them.  A point is in one cell
and looks for others in all cells that touch the circle around it, across the date line and the poles too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentflow.functions.geo import EARTH_RADIUS_KM

KM_PER_DEGREE = EARTH_RADIUS_KM * 3.141592653589793 / 180
# Circles are drawn a little larger, for rounding.
_SLACK = 1.000001


def _columns(row: Column, size_km: Column) -> Column:
    """Number of cells in a row."""
    south = row * size_km / KM_PER_DEGREE - 90
    north = south + size_km / KM_PER_DEGREE
    widest = F.when((south <= 0) & (north >= 0), F.lit(0.0)).otherwise(F.least(F.abs(south), F.abs(north)))
    return F.greatest(F.ceil(360 * KM_PER_DEGREE * F.cos(F.radians(F.least(widest, F.lit(90.0)))) / size_km), F.lit(1))


def _row(lat: Column, size_km: Column) -> Column:
    return F.floor((lat + 90) * KM_PER_DEGREE / size_km)


def cell(lat: Column, lon: Column, size_km: Column) -> Column:
    """The cell ``(row, column)`` that holds a point; null without coordinates."""
    row = _row(lat, size_km)
    n = _columns(row, size_km)
    found = F.struct(row.alias("row"), F.pmod(F.floor((lon + 180) * n / 360), n).alias("column"))
    return F.when(lat.isNotNull() & lon.isNotNull(), found)


def cells_within(lat: Column, lon: Column, radius_km: Column, size_km: Column) -> Column:
    """All cells that can hold points within ``radius_km`` of a point."""
    reach = radius_km * _SLACK / KM_PER_DEGREE
    ratio = F.sin(F.radians(reach)) / F.cos(F.radians(lat))
    wide = F.when((F.abs(lat) + reach < 90) & (ratio < 1), F.degrees(F.asin(ratio)) * _SLACK).otherwise(F.lit(180.0))
    rows = F.sequence(_row(F.greatest(lat - reach, F.lit(-90.0)), size_km), _row(F.least(lat + reach, F.lit(90.0)), size_km))

    def in_row(row: Column) -> Column:
        n = _columns(row, size_km)
        first, last = F.floor((lon + 180 - wide) * n / 360), F.floor((lon + 180 + wide) * n / 360)
        columns = F.sequence(first, F.least(last, first + n - 1))
        return F.transform(columns, lambda c: F.struct(row.alias("row"), F.pmod(c, n).alias("column")))

    return F.when(lat.isNotNull() & lon.isNotNull(), F.flatten(F.transform(rows, in_row)))
