"""Coordinate recovery from free text, as Spark expressions over one line at a time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loam.functions.numbers import NUM, PLAIN_DECIMAL


def valid_pair(lat: Column, lon: Column) -> Column:
    """A plausible (lat, lon): in range, both at least 0.001 from zero, and unequal."""
    return (
        lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
        & (F.abs(lat) >= 0.001)
        & (F.abs(lon) >= 0.001)
        & (lat != lon)
    )


def numbers_in(text: Column, pattern: str = NUM) -> Column:
    """All numbers of ``text`` in order, as doubles."""
    return F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), lambda x: x.cast("double"))


def first_valid_pair(text: Column) -> Column:
    """First adjacent pair of numbers forming a valid (lat, lon), trying each as written then swapped.

    Returns ``struct(lat, lon)`` or NULL.
    """
    nums = numbers_in(text)
    n = F.size(nums)
    cands = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))),
            lambda i: F.array(
                F.struct(F.get(nums, i).alias("lat"), F.get(nums, i + 1).alias("lon")),
                F.struct(F.get(nums, i + 1).alias("lat"), F.get(nums, i).alias("lon")),
            ),
        )
    )
    ok = F.filter(cands, lambda p: valid_pair(p["lat"], p["lon"]))
    return F.when(n >= 2, F.get(ok, 0))


def labelled_value(text: Column, label: str) -> Column:
    """The number after ``label`` followed by ``:`` or ``=``, any case; NULL when absent."""
    hit = F.regexp_extract(text, rf"(?i){label}\s*[=:]\s*({NUM})", 1)
    return F.when(hit != "", hit.try_cast("double"))


def first_two_plain_numbers(text: Column) -> Column:
    """``struct(lat, lon)`` from the first two comma/space separated tokens when both are plain decimals."""
    tokens = F.filter(F.split(text, r"[,\s]+"), lambda t: t != "")
    a, b = F.get(tokens, 0), F.get(tokens, 1)
    both = a.rlike(PLAIN_DECIMAL) & b.rlike(PLAIN_DECIMAL)
    return F.when(F.coalesce(both, F.lit(False)), F.struct(a.cast("double").alias("lat"), b.cast("double").alias("lon")))


def pair_in_name(name: Column) -> Column:
    """First ``NUM_NUM`` in a base name as ``struct(lat, lon)`` if valid; later matches are not tried."""
    pattern = rf"({NUM})_({NUM})"
    a = F.regexp_extract(name, pattern, 1)
    b = F.regexp_extract(name, pattern, 2)
    pair = F.struct(a.try_cast("double").alias("lat"), b.try_cast("double").alias("lon"))
    return F.when((a != "") & valid_pair(pair["lat"], pair["lon"]), pair)
