"""Optical imagery at sites: masked pixel values, point samples and per-date series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.functions.geometry import PIXEL_STEP, grid_x, grid_y, utc_date
from loam.functions.spectral import INDICES, OPTICAL_BANDS, is_cloudy, msi, nbr, ndvi, ndwi
from loam.operators.scenes import filter_optical_scenes, scenes_near_sites
from loam.operators.sites import SITE_KEY

OPTICAL_VARIABLES = ("NDVI", "NDWI", "NBR", "MSI", "B2", "B3", "B4", "B5", "B6", "B7", "B8", "B11", "B12")


def optical_pixel_values(pixels: DataFrame) -> DataFrame:
    """Cloud-masked bands and indices per distinct ``(scene_id, px, py)``."""
    masked = is_cloudy(F.col("QA60"))
    bands = [F.when(~masked, F.col(b)).alias(b) for b in OPTICAL_BANDS]
    df = pixels.dropDuplicates(["scene_id", "px", "py"]).select(
        "scene_id", "px", "py", masked.alias("masked"), *bands
    )
    return df.select(
        "*",
        ndvi(F.col("B8"), F.col("B4")).alias("NDVI"),
        ndwi(F.col("B3"), F.col("B8")).alias("NDWI"),
        nbr(F.col("B8"), F.col("B12")).alias("NBR"),
        msi(F.col("B11"), F.col("B8")).alias("MSI"),
    )


def site_cells(sites: DataFrame, step: float = PIXEL_STEP) -> DataFrame:
    """Attach the pixel cell ``(px, py)`` under each site point."""
    return sites.withColumn("px", grid_x(F.col("longitude"), step)).withColumn("py", grid_y(F.col("latitude"), step))


def scene_footprints(scenes: DataFrame) -> DataFrame:
    return scenes.select("scene_id", "time_start", "min_lon", "min_lat", "max_lon", "max_lat")


def sample_sites(sites: DataFrame, scenes: DataFrame, pixels: DataFrame, values) -> DataFrame:
    """Values of each nearby scene at the pixel under each site, with the UTC date.

    ``values`` turns pixel rows into values.  It gets only the pixels under sites, so repeated rows
    are looked for among those and not in the whole pixel table.

    Pairs come from the grid join; pixels are then matched on the equi-key
    ``(scene_id, px, py)``, so the large pixel table is never scanned per site.
    """
    pairs = scenes_near_sites(site_cells(sites), scene_footprints(scenes))
    pairs = pairs.drop("min_lon", "min_lat", "max_lon", "max_lat")
    cell = ["scene_id", "px", "py"]
    sampled = values(pixels.join(pairs.select(*cell).distinct(), cell, "left_semi"))
    return pairs.join(sampled, cell).withColumn("date", utc_date(F.col("time_start")))


def sample_at_points(sites: DataFrame, scenes: DataFrame, pixels: DataFrame) -> DataFrame:
    """Optical values at every site for every scene near it (no cloud-cover filter)."""
    sampled = sample_sites(sites.select(*SITE_KEY), scenes.dropDuplicates(["scene_id"]), pixels, optical_pixel_values)
    return sampled.select(
        *SITE_KEY, "scene_id", "time_start", "date", *INDICES, "B4", "B8",
    )


def last_per_date(samples: DataFrame, keys, variables) -> DataFrame:
    """One value per key, variable and date: the scene last in ``(time_start, scene_id)`` order.

    Samples are unpivoted to long form, NULL samples dropped, and ``max_by``
    picks the winner inside one aggregation - scenes are never averaged.
    """
    long = samples.unpivot([*keys, "date", "time_start", "scene_id"], list(variables), "variable", "value")
    long = long.where(F.col("value").isNotNull())
    return long.groupBy(*keys, "variable", "date").agg(
        F.max_by(F.col("value"), F.struct("time_start", "scene_id")).alias("value")
    )


def optical_series(sites: DataFrame, scenes: DataFrame, pixels: DataFrame, variables=OPTICAL_VARIABLES) -> DataFrame:
    """Per site, variable and date, the value of the last clear nearby scene."""
    unknown = set(variables) - set(OPTICAL_VARIABLES)
    if unknown:
        raise ValueError(f"unknown optical variables: {sorted(unknown)}")
    sampled = sample_sites(sites.select(*SITE_KEY, "station"), filter_optical_scenes(scenes), pixels, optical_pixel_values)
    sampled = sampled.select(*SITE_KEY, "station", "date", "time_start", "scene_id",
                             *[F.col(v).cast("double").alias(v) for v in variables])
    return last_per_date(sampled, [*SITE_KEY, "station"], variables).select(
        *SITE_KEY[:2], "station", *SITE_KEY[2:], "variable", "date", "value"
    )
