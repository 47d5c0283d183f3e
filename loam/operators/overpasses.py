"""Radar overpasses beside the soil-moisture reading nearest in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.functions.geometry import PIXEL_STEP, grid_x, grid_y, utc_micros
from loam.functions.soil import is_soil_moisture, is_valid
from loam.operators.scenes import filter_radar_scenes

MICROS_PER_MINUTE = 60_000_000


def sensor_overpasses(sensors: DataFrame, scenes: DataFrame, pixels: DataFrame) -> DataFrame:
    """Each sensor with the dual-polarised wide-mode scenes that have a VV value at its pixel."""
    cells = sensors.select("sensor_id", grid_x(F.col("longitude"), PIXEL_STEP).alias("px"), grid_y(F.col("latitude"), PIXEL_STEP).alias("py")).distinct()
    seen = pixels.where("VV is not null").join(cells, ["px", "py"]).dropDuplicates(["sensor_id", "scene_id"])
    return seen.join(filter_radar_scenes(scenes).select("scene_id", "time_start"), "scene_id").select(
        "sensor_id", "scene_id", "time_start", "VV", "VH")


def overpass_matchup(readings: DataFrame, sensors: DataFrame, scenes: DataFrame, pixels: DataFrame, minutes: int = 60) -> DataFrame:
    """Per sensor and radar scene, the valid reading nearest to the overpass, at most ``minutes`` before or after it.

    Of readings equally near the earlier one counts, then the smaller value.  Logger times are read as UTC.  Readings
    and overpasses meet in periods of that length, an overpass in up to three of them, so the search is an
    equality join on sensor and period.
    """
    if minutes <= 0:
        raise ValueError("minutes must be positive")
    reach = minutes * MICROS_PER_MINUTE
    at = F.unix_micros("time_start")
    periods = F.sequence(F.floor((at - reach) / reach), F.floor((at + reach) / reach))
    passes = sensor_overpasses(sensors, scenes, pixels).select("*", at.alias("start"), F.explode(periods).alias("period"))
    taken = utc_micros(F.col("ts"))
    valid = readings.where(is_soil_moisture(F.col("variable")) & is_valid(F.col("value"))).select(
        "sensor_id", "ts", "value", taken.alias("taken"), F.floor(taken / reach).alias("period"))
    gap = F.col("taken") - F.col("start")
    near = passes.join(valid, ["sensor_id", "period"]).where(F.abs(gap) <= reach)
    nearest = near.groupBy("sensor_id", "scene_id", "time_start", "VV", "VH").agg(
        F.min_by(F.struct("ts", "value", gap.alias("gap")), F.struct(F.abs(gap), "taken", "value")).alias("r"))
    return nearest.select("sensor_id", "scene_id", "time_start", "r.ts", (F.col("r.gap") / 1_000_000).alias("gap_seconds"), "r.value", "VV", "VH")
