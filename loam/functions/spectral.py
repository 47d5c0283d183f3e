"""Optical band arithmetic: cloud mask and spectral indices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surface reflectance bands of the optical pixels table.
OPTICAL_BANDS = ("B2", "B3", "B4", "B5", "B6", "B7", "B8", "B11", "B12")
# QA60 bit 10 flags opaque cloud and bit 11 cirrus.
CLOUD_BITS = (1 << 10) | (1 << 11)
INDICES = ("NDVI", "NDWI", "NBR", "MSI")


def is_cloudy(qa: Column) -> Column:
    """True when the QA band flags cloud or cirrus; a NULL QA band masks nothing."""
    return F.coalesce((qa.bitwiseAND(F.lit(CLOUD_BITS))) != 0, F.lit(False))


def _nonneg(*cols: Column) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull() & (c >= 0)
    return cond


def normalized_difference(a: Column, b: Column) -> Column:
    """(a - b) / (a + b); NULL for a NULL or negative input or a zero sum."""
    a, b = a.cast("double"), b.cast("double")
    return F.when(_nonneg(a, b), F.try_divide(a - b, a + b))


def ratio(a: Column, b: Column) -> Column:
    """a / b; NULL for a NULL or negative input or a zero divisor."""
    a, b = a.cast("double"), b.cast("double")
    return F.when(_nonneg(a, b), F.try_divide(a, b))


def ndvi(b8: Column, b4: Column) -> Column:
    return normalized_difference(b8, b4)


def ndwi(b3: Column, b8: Column) -> Column:
    return normalized_difference(b3, b8)


def nbr(b8: Column, b12: Column) -> Column:
    return normalized_difference(b8, b12)


def msi(b11: Column, b8: Column) -> Column:
    return ratio(b11, b8)
