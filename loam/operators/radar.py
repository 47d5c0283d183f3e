"""Radar backscatter at sites: terrain correction and per-date series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.functions.terrain import (
    cross_ratio_db,
    db_to_linear,
    gamma0,
    gamma0_norm,
    local_incidence_angle,
    to_db,
)
from loam.operators.optical import last_per_date, sample_sites, scene_footprints
from loam.operators.scenes import filter_radar_descending, filter_radar_scenes, scenes_near_sites
from loam.operators.sites import SITE_KEY
from loam.operators.terrain import scene_look_direction, station_terrain

BACKSCATTER_COLUMNS = (
    "VV_sigma0", "VH_sigma0", "local_incidence_angle", "VV_gamma0", "VH_gamma0",
    "VV_gamma0_norm", "VH_gamma0_norm", "VH_VV_ratio_norm_dB",
)
RADAR_VARIABLES = (
    "VV", "VH", "VV_sigma0_dB", "VH_sigma0_dB", "VV_sigma0", "VH_sigma0", "VV_gamma0", "VH_gamma0",
    "VV_gamma0_norm", "VH_gamma0_norm", "VH_VV_ratio_norm_dB", "local_incidence_angle",
)


def radar_pixel_values(pixels: DataFrame) -> DataFrame:
    return pixels.dropDuplicates(["scene_id", "px", "py"]).select("scene_id", "px", "py", "VV", "VH", "angle")


def radar_samples(sites: DataFrame, scenes: DataFrame, pixels: DataFrame, dem: DataFrame) -> DataFrame:
    """Radar pixel under each site for each given scene, with the site's slope and aspect."""
    with_terrain = station_terrain(sites, dem)
    return sample_sites(with_terrain, scenes, pixels, radar_pixel_values)


def radar_backscatter(
    sites: DataFrame, scenes: DataFrame, pixels: DataFrame, angle_grid: DataFrame, dem: DataFrame
) -> DataFrame:
    """Terrain-corrected backscatter per site and dual-polarised wide-swath scene."""
    filtered = filter_radar_scenes(scenes)
    samples = radar_samples(sites, filtered, pixels, dem)
    # Only scenes near some site need a look direction: prune the angle grid with the cheap
    # catalog-level pairing (not the pixel samples, which would be computed twice).
    near = scenes_near_sites(sites.select("longitude", "latitude").distinct(), scene_footprints(filtered))
    used = angle_grid.join(near.select("scene_id").distinct(), "scene_id", "left_semi")
    look = scene_look_direction(used).select("scene_id", "look_direction")
    df = samples.join(look, "scene_id", "left")
    vv0 = db_to_linear(F.col("VV"))
    vh0 = db_to_linear(F.col("VH"))
    lia = local_incidence_angle(F.col("angle"), F.col("slope"), F.col("aspect"), F.col("look_direction"))
    df = df.select("*", vv0.alias("VV_sigma0"), vh0.alias("VH_sigma0"), lia.alias("local_incidence_angle"))
    lia_c = F.col("local_incidence_angle")
    df = df.withColumn("VV_gamma0", gamma0(F.col("VV_sigma0"), lia_c)).withColumn(
        "VH_gamma0", gamma0(F.col("VH_sigma0"), lia_c)
    )
    df = df.select(
        "*",
        gamma0_norm(F.col("VV_gamma0"), lia_c).alias("VV_gamma0_norm"),
        gamma0_norm(F.col("VH_gamma0"), lia_c).alias("VH_gamma0_norm"),
        cross_ratio_db(F.col("VH_sigma0"), F.col("VV_sigma0"), lia_c).alias("VH_VV_ratio_norm_dB"),
    )
    return df


def radar_series(
    sites: DataFrame, scenes: DataFrame, pixels: DataFrame, angle_grid: DataFrame, dem: DataFrame,
    variables=RADAR_VARIABLES,
) -> DataFrame:
    """Per site, variable and date, the value of the last nearby dual-polarised scene."""
    unknown = set(variables) - set(RADAR_VARIABLES)
    if unknown:
        raise ValueError(f"unknown radar variables: {sorted(unknown)}")
    bs = radar_backscatter(sites.select(*SITE_KEY, "station"), scenes, pixels, angle_grid, dem)
    bs = bs.withColumn("VV_sigma0_dB", F.col("VV")).withColumn("VH_sigma0_dB", F.col("VH"))
    bs = bs.select(*SITE_KEY, "station", "date", "time_start", "scene_id", *variables)
    return last_per_date(bs, [*SITE_KEY, "station"], variables).select(
        *SITE_KEY[:2], "station", *SITE_KEY[2:], "variable", "date", "value"
    )


def radar_series_legacy(sites: DataFrame, scenes: DataFrame, pixels: DataFrame, dem: DataFrame) -> DataFrame:
    """The earlier variant: descending 10 m scenes, layover/shadow masked, a dB conversion applied.

    A sample survives only where the terrain is neither in layover
    (``|aspect - theta| < 90`` and ``slope >= theta``) nor in shadow
    (``slope <= theta``); the stored dB value is passed through ``10 log10``.
    """
    samples = radar_samples(sites.select(*SITE_KEY), filter_radar_descending(scenes), pixels, dem)
    s, a, theta = F.col("slope"), F.col("aspect"), F.col("angle")
    layover = (F.abs(a - theta) < 90) & (s >= theta)
    shadow = s <= theta
    keep = s.isNotNull() & a.isNotNull() & theta.isNotNull() & ~layover & ~shadow
    kept = samples.where(keep).select(
        *SITE_KEY, "date", "time_start", "scene_id",
        to_db(F.col("VV")).alias("VV"), to_db(F.col("VH")).alias("VH"),
    )
    out = last_per_date(kept, list(SITE_KEY), ("VV", "VH"))
    return out.select(*SITE_KEY, F.col("variable").alias("band"), "date", "value")
