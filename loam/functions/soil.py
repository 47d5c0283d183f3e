"""Soil-moisture value rules: variable names, NaN handling and the validity mask."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SOIL_MOISTURE = "soil_moisture"
# Missing-value sentinels written by station loggers.
SENTINELS = (-9999.0, -999.0)
# Volumetric soil moisture is a fraction: valid values lie in [0, 1].
VALID_MIN, VALID_MAX = 0.0, 1.0


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (tabs, CR and Unicode spaces included)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


# White space trimmed from variable names (no regex: this runs on every reading).
_TRIM_CHARS = " \t\n\r\f\v"


def normalized_variable(variable: Column) -> Column:
    """``'Soil Moisture'`` and ``' soil moisture'`` both become ``'soil_moisture'``."""
    return F.translate(F.lower(F.btrim(variable, F.lit(_TRIM_CHARS))), " ", "_")


def is_soil_moisture(variable: Column) -> Column:
    return normalized_variable(variable) == F.lit(SOIL_MOISTURE)


def nan_to_null(c: Column) -> Column:
    """NaN poisons averages and sorts above every number in Spark; treat it as missing."""
    return F.nanvl(c, F.lit(None).cast("double"))


def is_valid(
    value: Column,
    lo: float = VALID_MIN,
    hi: float = VALID_MAX,
    sentinels: tuple[float, ...] = SENTINELS,
) -> Column:
    """True when ``value`` is in ``[lo, hi]`` and not a sentinel; NULL for NULL input."""
    return value.between(lo, hi) & ~value.isin(*sentinels)


def mask_invalid(
    value: Column,
    lo: float = VALID_MIN,
    hi: float = VALID_MAX,
    sentinels: tuple[float, ...] = SENTINELS,
) -> Column:
    """Keep a value only when it is valid; otherwise NULL.  The row stays."""
    return F.when(is_valid(value, lo, hi, sentinels), value)
