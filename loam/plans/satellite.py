"""Satellite queries: scene filters, site sampling, terrain, radar and aligned series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.operators import optical, places, radar, scenes, series, sites, terrain
from loam.operators.sites import SITE_KEY
from loam.plans.ground import spine_values
from loam.session import stored
from loam.sources.tables import Tables

# All series variables of the satellite job, optical first, in the job's order.
SERIES_VARIABLES = (
    "NDVI", "NDWI", "NBR", "MSI", "B5", "B6", "B7", "B8", "B2", "B3", "B4", "B11", "B12",
    "VV_sigma0", "VH_sigma0", "VV_sigma0_dB", "VH_sigma0_dB", "VV_gamma0", "VH_gamma0",
    "VV_gamma0_norm", "VH_gamma0_norm", "VH_VV_ratio_norm_dB", "local_incidence_angle",
)
TERRAIN_VARIABLES = ("slope", "aspect")
SATELLITE_VARIABLES = SERIES_VARIABLES + TERRAIN_VARIABLES
# Series variables that ``union_dates``/``align_dates`` cover: every optical and radar variable.
ALIGNED_VARIABLES = optical.OPTICAL_VARIABLES + radar.RADAR_VARIABLES


def site_list(spark: SparkSession, root: str) -> DataFrame:
    return sites.site_list(Tables(spark, root).sensors)


def site_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Per site, first non-NULL attributes over its sensors in sensor order."""
    return sites.site_attributes(Tables(spark, root).sensors)


def bounding_box(spark: SparkSession, root: str) -> DataFrame:
    """Coordinate box of each network's sites."""
    return sites.bounding_box(site_list(spark, root))


def filter_optical_scenes(spark: SparkSession, root: str) -> DataFrame:
    """Optical scenes in the imagery window with less than 20 % cloud."""
    return scenes.filter_optical_scenes(Tables(spark, root).optical_scenes).select(
        "scene_id", "time_start", "cloudy_pixel_percentage", "tile"
    )


def filter_radar_scenes(spark: SparkSession, root: str) -> DataFrame:
    """Dual-polarised interferometric wide swath radar scenes in the window."""
    return scenes.filter_radar_scenes(Tables(spark, root).radar_scenes).select(
        "scene_id", "time_start", "orbit_pass", "relative_orbit"
    )


def filter_radar_descending(spark: SparkSession, root: str) -> DataFrame:
    """The earlier radar filter: IW, descending, 10 m."""
    return scenes.filter_radar_descending(Tables(spark, root).radar_scenes).select("scene_id", "time_start")


def scenes_in_bbox(spark: SparkSession, root: str) -> DataFrame:
    """Networks paired with the filtered optical scenes overlapping their box."""
    t = Tables(spark, root)
    boxes = sites.bounding_box(sites.site_list(t.sensors))
    return scenes.scenes_in_boxes(boxes, scenes.filter_optical_scenes(t.optical_scenes))


def first_scene(spark: SparkSession, root: str) -> DataFrame:
    """Per network, the first filtered optical scene overlapping its box."""
    return scenes.first_scene(scenes_in_bbox(spark, root))


def scenes_near_station(spark: SparkSession, root: str) -> DataFrame:
    """Sites paired with every optical and radar scene within 250 m."""
    t = Tables(spark, root)
    cols = ["scene_id", "min_lon", "min_lat", "max_lon", "max_lat"]
    catalogue = (
        scenes.distinct_scenes(t.optical_scenes).select(*cols, F.lit("optical").alias("collection"))
        .unionByName(scenes.distinct_scenes(t.radar_scenes).select(*cols, F.lit("radar").alias("collection")))
    )
    pairs = scenes.scenes_near_sites(sites.site_list(t.sensors).select(*SITE_KEY), catalogue)
    return pairs.select(*SITE_KEY, "collection", "scene_id")


def optical_indices(spark: SparkSession, root: str) -> DataFrame:
    """Cloud-masked optical pixels with NDVI, NDWI, NBR and MSI."""
    return optical.optical_pixel_values(Tables(spark, root).optical_pixels).select(
        "scene_id", "px", "py", "masked", "B2", "B3", "B4", "B8", "B11", "B12", "NDVI", "NDWI", "NBR", "MSI"
    )


def sample_at_points(spark: SparkSession, root: str) -> DataFrame:
    """Optical values under each site for every nearby scene."""
    t = Tables(spark, root)
    return optical.sample_at_points(sites.site_list(t.sensors), t.optical_scenes, t.optical_pixels)


def optical_series(spark: SparkSession, root: str) -> DataFrame:
    """Per site, optical variable and date, the last clear nearby scene's value."""
    t = Tables(spark, root)
    return optical.optical_series(sites.site_list(t.sensors), t.optical_scenes, t.optical_pixels)


def slope_aspect(spark: SparkSession, root: str) -> DataFrame:
    """Slope and aspect of every elevation cell."""
    return terrain.slope_aspect(Tables(spark, root).dem)


def station_terrain(spark: SparkSession, root: str) -> DataFrame:
    """Slope and aspect of the elevation cell under each site."""
    t = Tables(spark, root)
    return terrain.station_terrain(sites.site_list(t.sensors), t.dem).select(
        *SITE_KEY[:2], "station", *SITE_KEY[2:], "slope", "aspect"
    )


def scene_look_direction(spark: SparkSession, root: str) -> DataFrame:
    """Per radar scene, the mean aspect of its incidence-angle field."""
    return terrain.scene_look_direction(Tables(spark, root).angle_grid)


def radar_backscatter(spark: SparkSession, root: str) -> DataFrame:
    """Terrain-corrected radar quantities at each site pixel."""
    t = Tables(spark, root)
    bs = radar.radar_backscatter(sites.site_list(t.sensors).select(*SITE_KEY), t.radar_scenes, t.radar_pixels,
                                 t.angle_grid, t.dem)
    return bs.select(*SITE_KEY, "scene_id", "date", *radar.BACKSCATTER_COLUMNS)


def radar_series(spark: SparkSession, root: str) -> DataFrame:
    """Per site, radar variable and date, the last nearby scene's value."""
    t = Tables(spark, root)
    return radar.radar_series(sites.site_list(t.sensors), t.radar_scenes, t.radar_pixels, t.angle_grid, t.dem)


def radar_series_legacy(spark: SparkSession, root: str) -> DataFrame:
    """The earlier radar variant with layover/shadow masking and a dB conversion."""
    t = Tables(spark, root)
    return radar.radar_series_legacy(sites.site_list(t.sensors), t.radar_scenes, t.radar_pixels, t.dem)


def all_series(t: Tables, site_table: DataFrame) -> DataFrame:
    """Optical and radar series of every site, stacked by name."""
    opt = optical.optical_series(site_table, t.optical_scenes, t.optical_pixels)
    rad = radar.radar_series(site_table, t.radar_scenes, t.radar_pixels, t.angle_grid, t.dem)
    return opt.unionByName(rad)


def aligned_series(t: Tables, site_table: DataFrame, variables) -> DataFrame:
    """Every site on every date of its network's union.

    The series are stored first: both the dates and the values come from them, and the pixels are read once.
    """
    return series.align_dates(site_table, stored(all_series(t, site_table), "satellite_series"), variables)


def union_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct dates per network and variable with any site value."""
    t = Tables(spark, root)
    return series.union_dates(all_series(t, sites.site_list(t.sensors)))


def align_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every site on every date of its network's union, per variable."""
    t = Tables(spark, root)
    return aligned_series(t, sites.site_list(t.sensors), ALIGNED_VARIABLES)


def interpolate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Aligned series with gaps filled linearly over row positions."""
    return series.interpolate_gaps(align_dates(spark, root))


def ground_satellite_matchup(spark: SparkSession, root: str) -> DataFrame:
    """Site-day table of ground soil moisture beside same-day NDVI and radar gamma0."""
    t = Tables(spark, root)
    site_table = sites.site_list(t.sensors)
    daily_wide = spine_values(t.readings, t.sensors, ("mean",))
    ground = sites.site_rollup(daily_wide, t.sensors, ("mean",), ("mean",)).where(F.col("value").isNotNull())
    ground = ground.select(*SITE_KEY, "date", F.col("value").alias("ground"))
    ndvi = optical.optical_series(site_table, t.optical_scenes, t.optical_pixels, ("NDVI",)).select(
        *SITE_KEY, "date", F.col("value").alias("ndvi")
    )
    vv = radar.radar_series(site_table, t.radar_scenes, t.radar_pixels, t.angle_grid, t.dem, ("VV_gamma0",)).select(
        *SITE_KEY, "date", F.col("value").alias("vv_gamma0")
    )
    slope = terrain.station_terrain(site_table.select(*SITE_KEY), t.dem).select(*SITE_KEY, "slope")
    out = ground.join(ndvi, [*SITE_KEY, "date"], "left").join(vv, [*SITE_KEY, "date"], "left")
    out = out.where(F.col("ndvi").isNotNull() | F.col("vv_gamma0").isNotNull())
    return out.join(slope, list(SITE_KEY), "left").select(*SITE_KEY, "date", "ground", "ndvi", "vv_gamma0", "slope")


def satellite_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per site, how closely each satellite variable follows the ground's mean soil moisture."""
    t = Tables(spark, root)
    rolled = sites.site_rollup(spine_values(t.readings, t.sensors, ("mean",)), t.sensors, ("mean",), ("mean",))
    return series.correlation(all_series(t, sites.site_list(t.sensors)), rolled.select(*SITE_KEY, "date", F.col("value").alias("ground")))


def monthly_site_matchup(spark: SparkSession, root: str) -> DataFrame:
    """Ground soil moisture, NDVI and radar backscatter by month, for comparison over seasons."""
    return series.monthly_matchup(ground_satellite_matchup(spark, root))


def representative_sites(spark: SparkSession, root: str) -> DataFrame:
    """Each network's sites by how closely they follow its average."""
    t = Tables(spark, root)
    return sites.representative_sites(sites.site_rollup(spine_values(t.readings, t.sensors, ("mean",)), t.sensors, ("mean",), ("mean",)))


def site_clusters(spark: SparkSession, root: str, distance_m: float = 250.0) -> DataFrame:
    """Sites of a network within a short walk of each other, as one place."""
    return places.site_clusters(Tables(spark, root).sensors, distance_m)


def site_satellite_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per site and variable, the share of the network's satellite dates that carry a value."""
    return series.site_coverage(align_dates(spark, root))
