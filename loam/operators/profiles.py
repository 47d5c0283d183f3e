"""Soil moisture over depth: the average of a station's top metre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.functions.soil import nan_to_null

#: Depth of the root zone in millimetres.
ROOT_ZONE_MM = 1000


def sensor_depths(sensors: DataFrame) -> DataFrame:
    """Station and depth (middle of its range, in whole millimetres) of every sensor in the ground that has both depths."""
    middle = (nan_to_null(F.col("depth_from")) + nan_to_null(F.col("depth_to"))) / 2
    return sensors.select("sensor_id", "continent", "network", "station", F.round(middle * 1000).cast("long").alias("mm")).where("mm >= 0")


def root_zone_moisture(daily: DataFrame, sensors: DataFrame, bottom_mm: int = ROOT_ZONE_MM) -> DataFrame:
    """Average soil moisture from the surface down to ``bottom_mm`` for every station and date with a value.

    ``daily`` has one value per sensor and date.  Sensors at one depth are averaged.  The profile runs straight between
    neighbouring depths and stays constant above the shallowest and below the deepest; depths beyond the
    bottom shape it, but only the part above counts.
    """
    station = ["continent", "network", "station", "date"]
    levels = daily.where("value is not null").join(sensor_depths(sensors), "sensor_id").groupBy(*station, "mm").agg(F.avg("value").alias("value"))
    days = levels.groupBy(*station).agg(
        F.sort_array(F.collect_list(F.struct("mm", "value"))).alias("points"), F.count("*").alias("depths"),
        F.min("mm").alias("top"), F.max("mm").alias("deepest"), F.min("value").alias("driest"), F.max("value").alias("wettest"))

    def end(mm, point):
        return F.array(F.struct(mm.cast("long").alias("mm"), point["value"].alias("value")))

    upper = F.concat(end(F.lit(0), F.col("points")[0]), F.col("points"))
    lower = F.concat(F.col("points"), end(F.greatest("deepest", F.lit(bottom_mm)), F.element_at("points", -1)))

    def share(a, b):
        """Value times thickness of the layer between two points, as far as it lies above the bottom."""
        low = F.least(b["mm"], F.lit(bottom_mm))
        at_middle = a["value"] + (b["value"] - a["value"]) * ((a["mm"] + low) / 2 - a["mm"]) / (b["mm"] - a["mm"])
        return F.when(low > a["mm"], at_middle * (low - a["mm"])).otherwise(0.0)

    average = F.aggregate(F.zip_with(upper, lower, share), F.lit(0.0), lambda total, x: total + x) / bottom_mm
    return days.select(
        *station, F.least(F.greatest(average, "driest"), "wettest").alias("root_zone"), "depths",
        (F.col("top") / 1000).alias("min_depth"), (F.col("deepest") / 1000).alias("max_depth"))
