"""Slope and aspect from central differences, and the radar terrain-correction formulas."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from loam.functions.geometry import clamp

# Reference incidence angle (degrees) of the normalised backscatter.
REFERENCE_ANGLE_DEG = 35.0


def slope_deg(gx: Column, gy: Column) -> Column:
    return F.degrees(F.atan(F.sqrt(gx * gx + gy * gy)))


def aspect_deg(gx: Column, gy: Column) -> Column:
    """Downslope direction clockwise from north in ``[0, 360)``; 0 on flat ground."""
    raw = F.degrees(F.atan2(-gx, -gy))
    wrapped = F.when(raw < 0, raw + F.lit(360.0)).otherwise(raw)
    wrapped = F.when(wrapped >= 360.0, wrapped - F.lit(360.0)).otherwise(wrapped)
    return F.when((gx == 0) & (gy == 0), F.lit(0.0)).otherwise(wrapped)


def db_to_linear(db: Column) -> Column:
    """Backscatter in dB to linear power, 10^(dB/10)."""
    return F.pow(F.lit(10.0), db / F.lit(10.0))


def to_db(x: Column) -> Column:
    """10 log10(x); NULL for x <= 0."""
    return F.when(x > 0, F.lit(10.0) * F.log10(x))


def local_incidence_angle(theta: Column, slope: Column, aspect: Column, look: Column) -> Column:
    """Local incidence angle (degrees) on a tilted surface.

    ``r`` = look direction minus terrain aspect; the slope is projected on the
    range (``ar``) and azimuth (``az``) directions; the ``acos`` input is
    clamped to [-1, 1].
    """
    r = F.radians(look - aspect)
    s = F.radians(slope)
    ar = F.atan(F.tan(s) * F.cos(r))
    az = F.atan(F.tan(s) * F.sin(r))
    c = F.cos(az) * F.cos(F.radians(theta) - ar)
    return F.degrees(F.acos(clamp(c, -1.0, 1.0)))


def cos_deg(x: Column) -> Column:
    return F.cos(F.radians(x))


def gamma0(sigma0: Column, lia: Column) -> Column:
    return F.try_divide(sigma0, cos_deg(lia))


def gamma0_norm(g0: Column, lia: Column, ref_deg: float = REFERENCE_ANGLE_DEG) -> Column:
    ref2 = math.cos(math.radians(ref_deg)) ** 2
    return F.try_divide(g0 * F.lit(ref2), F.pow(cos_deg(lia), 2))


def cross_ratio_db(vh_sigma0: Column, vv_sigma0: Column, lia: Column, ref_deg: float = REFERENCE_ANGLE_DEG) -> Column:
    ref2 = math.cos(math.radians(ref_deg)) ** 2
    arg = F.try_divide(F.try_divide(vh_sigma0, vv_sigma0) * F.lit(ref2), F.pow(cos_deg(lia), 2))
    return to_db(arg)
