"""Points, grid cells, WKT text and great-circle distance as Spark expressions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius (IUGG), metres.
EARTH_RADIUS_M = 6_371_008.8
# Grid steps in degrees: 10 m optical/radar pixels and 30 m elevation cells.
PIXEL_STEP = 2.0 ** -13
DEM_STEP = 2.0 ** -12


def grid_x(lon: Column, step: float) -> Column:
    """Column index of a longitude on a global grid of ``step`` degrees."""
    return F.floor((lon + F.lit(180.0)) / F.lit(step)).cast("bigint")


def grid_y(lat: Column, step: float) -> Column:
    """Row index of a latitude; rows grow northwards."""
    return F.floor((lat + F.lit(90.0)) / F.lit(step)).cast("bigint")


def plain_number(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, never in exponent form.

    Spark prints ``0.0005`` as ``5.0E-4``; WKT readers expect ``0.0005``.  The
    shortest digits come from the double-to-string cast and the exponent is
    expanded here, then trailing zeros and a bare point are dropped.
    """
    s = F.abs(x).cast("string")
    mant = F.regexp_extract(s, r"^([0-9.]+)E(-?[0-9]+)$", 1)
    exp = F.regexp_extract(s, r"^([0-9.]+)E(-?[0-9]+)$", 2)
    int_part = F.substring_index(mant, ".", 1)
    frac_part = F.when(F.instr(mant, ".") > 0, F.substring_index(mant, ".", -1)).otherwise(F.lit(""))
    digits = F.concat(int_part, frac_part)
    point = F.length(int_part) + exp.try_cast("int")
    expanded = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= F.length(digits), F.concat(digits, F.repeat(F.lit("0"), point - F.length(digits))))
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.lit(1 << 20))))
    )
    text = F.when(F.length(mant) > 0, expanded).otherwise(s)
    # Strip trailing zeros of a fraction, then a trailing point; keep leading zeros of integers.
    text = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    text = F.regexp_replace(text, r"\.$", "")
    text = F.regexp_replace(text, r"^0+([0-9])", "$1")
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(x.isNotNull(), F.concat(sign, text))


def wkt_point(lon: Column, lat: Column) -> Column:
    """``POINT (lon lat)`` in WGS 84 degrees; NULL when a coordinate is NULL."""
    return F.concat(F.lit("POINT ("), plain_number(lon), F.lit(" "), plain_number(lat), F.lit(")"))


def clamp(c: Column, lo: float, hi: float) -> Column:
    """``c`` limited to ``[lo, hi]``; NULL stays NULL (``least``/``greatest`` alone skip NULLs)."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius ``EARTH_RADIUS_M``."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = clamp(a, 0.0, 1.0)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a zone-less timestamp read as UTC (session zone ignored)."""
    return F.timestamp_diff("MICROSECOND", F.lit(datetime(1970, 1, 1)).cast("timestamp_ntz"), ts)


def day_key(d: Column) -> Column:
    """A date as its ``yyyy-MM-dd`` column name."""
    return F.date_format(d, "yyyy-MM-dd")
