"""Soil-moisture products: clean readings, estimates for silent days, the root zone, and readings at radar overpasses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.operators import cleaning, estimation, optical, overpasses, profiles, radar, sites
from loam.operators.daily import daily_statistic
from loam.operators.sites import SITE_KEY
from loam.plans.ground import spine_values
from loam.plans.jobs import new_run_dir
from loam.session import scratch_path, stored
from loam.sources.tables import Tables


def run_cleaning(readings: DataFrame, out_path: str) -> str:
    """Write the clean readings and, with its reason, every dropped line; returns the run's folder.

    The folder holds ``readings``, ``quarantine`` (partitioned by reason) and ``units``, which says which sensors report in percent.
    """
    spark = readings.sparkSession
    out = new_run_dir(out_path, "clean_readings")
    lines = cleaning.soil_lines(readings)
    cleaning.percent_sensors(lines).write.parquet(f"{out}/units")
    judged = cleaning.judged_lines(lines, spark.read.parquet(f"{out}/units"))
    cleaning.clean_values(judged).write.parquet(f"{out}/readings")
    cleaning.dropped_lines(judged, spark.read.parquet(f"{out}/readings")).write.partitionBy("reason").parquet(f"{out}/quarantine")
    return out


def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """One trustworthy value per sensor and time."""
    out = run_cleaning(Tables(spark, root).readings, scratch_path(spark, "cleaning"))
    return spark.read.parquet(f"{out}/readings")


def satellite_days(t: Tables) -> DataFrame:
    """Every site and date with an NDVI or a VV gamma0 value, and the ground's mean soil moisture where there is one."""
    site_table = sites.site_list(t.sensors)
    ndvi = optical.optical_series(site_table, t.optical_scenes, t.optical_pixels, ("NDVI",))
    gamma0 = radar.radar_series(site_table, t.radar_scenes, t.radar_pixels, t.angle_grid, t.dem, ("VV_gamma0",))
    seen = ndvi.unionByName(gamma0).groupBy(*SITE_KEY, "date").agg(
        *[F.max(F.when(F.col("variable") == v, F.col("value"))).alias(v.lower()) for v in ("NDVI", "VV_gamma0")])
    ground = sites.site_rollup(spine_values(t.readings, t.sensors, ("mean",)), t.sensors, ("mean",), ("mean",))
    return seen.join(ground.select(*SITE_KEY, "date", F.col("value").alias("ground")), [*SITE_KEY, "date"], "left")


def run_estimation(t: Tables, out_path: str) -> str:
    """Learn soil moisture, write the ``estimates`` and their ``error`` on held-out days; returns the run's folder."""
    out = new_run_dir(out_path, "soil_moisture_estimates")
    estimation.estimate_soil_moisture(stored(satellite_days(t), "satellite_days")).write.parquet(f"{out}/estimates")
    estimation.estimation_error(t.spark.read.parquet(f"{out}/estimates")).write.parquet(f"{out}/error")
    return out


def estimate_soil_moisture(spark: SparkSession, root: str) -> DataFrame:
    """Estimated soil moisture of each site on every day with satellite data."""
    return spark.read.parquet(f"{run_estimation(Tables(spark, root), scratch_path(spark, 'estimation'))}/estimates")


def root_zone_moisture(spark: SparkSession, root: str) -> DataFrame:
    """Daily soil moisture of each station over the top metre."""
    t = Tables(spark, root)
    return profiles.root_zone_moisture(daily_statistic(t.readings), t.sensors)


def overpass_matchup(spark: SparkSession, root: str, minutes: int = 60) -> DataFrame:
    """Each radar overpass with each sensor's reading nearest in time."""
    t = Tables(spark, root)
    return overpasses.overpass_matchup(t.readings, t.sensors, t.radar_scenes, t.radar_pixels, minutes)
