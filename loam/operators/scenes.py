"""Scene catalogues: date, cloud and mode filters and spatial pairing with sites.

Spatial pairing is a range join, which Spark would run as a nested loop.  It is
turned into an equi-join on coarse grid cells instead: each scene footprint
(grown by the search distance) is exploded into the cells it touches, each
site falls into exactly one cell, and the exact distance test refines the
candidates.  A site and a scene meet in at most one cell, so no de-duplication
is needed afterwards.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loam.functions.geometry import EARTH_RADIUS_M, haversine_m, utc_date

# Imagery window of the satellite jobs (UTC dates, end exclusive).
WINDOW_START = date(2016, 6, 1)
WINDOW_END = date(2025, 6, 14)
# Scenes at or above this cloud percentage are skipped.
CLOUD_THRESHOLD = 20.0
# Scenes are searched within this distance of a site; values are read at the point.
SEARCH_RADIUS_M = 250.0
# Cell size of the pairing grid, in degrees; about one scene tile.
PAIRING_CELL_DEG = 0.5
# Cell size for pairing network boxes, which may span a continent.
BOX_CELL_DEG = 5.0


def utc_instant(d: date) -> Column:
    return F.lit(datetime(d.year, d.month, d.day, tzinfo=timezone.utc))


def in_window(ts: Column, start: date = WINDOW_START, end: date = WINDOW_END) -> Column:
    return (ts >= utc_instant(start)) & (ts < utc_instant(end))


def distinct_scenes(scenes: DataFrame) -> DataFrame:
    """Catalogue rows equal in ``scene_id`` are copies; keep one."""
    return scenes.dropDuplicates(["scene_id"])


def filter_optical_scenes(
    scenes: DataFrame,
    start: date = WINDOW_START,
    end: date = WINDOW_END,
    threshold: float = CLOUD_THRESHOLD,
) -> DataFrame:
    """Scenes in ``[start, end)`` with a cloud percentage strictly below ``threshold``."""
    kept = scenes.where(in_window(F.col("time_start"), start, end) & (F.col("cloudy_pixel_percentage") < threshold))
    return distinct_scenes(kept)


def filter_radar_scenes(scenes: DataFrame, start: date = WINDOW_START, end: date = WINDOW_END) -> DataFrame:
    """Interferometric wide swath scenes carrying both VV and VH, any orbit direction."""
    pol = F.col("polarisations")
    kept = scenes.where(
        in_window(F.col("time_start"), start, end)
        & (F.col("instrument_mode") == "IW")
        & F.array_contains(pol, "VV")
        & F.array_contains(pol, "VH")
    )
    return distinct_scenes(kept)


def filter_radar_descending(scenes: DataFrame, start: date = WINDOW_START, end: date = WINDOW_END) -> DataFrame:
    """The earlier radar filter: IW mode, descending pass, 10 m resolution."""
    kept = scenes.where(
        in_window(F.col("time_start"), start, end)
        & (F.col("instrument_mode") == "IW")
        & (F.col("orbit_pass") == "DESCENDING")
        & (F.col("resolution_meters") == 10)
    )
    return distinct_scenes(kept)


def scenes_in_boxes(boxes: DataFrame, scenes: DataFrame, cell_deg: float = BOX_CELL_DEG) -> DataFrame:
    """Pair each network box with the scenes whose closed footprint overlaps it.

    Both are laid on a coarse grid and meet in the cells they share; the pair
    belongs to the cell of their overlap's south-west corner, so it comes once.
    """
    def cells(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "_cx", F.explode(F.sequence(_cell(F.col("min_lon"), 180.0, cell_deg), _cell(F.col("max_lon"), 180.0, cell_deg)))
        ).withColumn(
            "_cy", F.explode(F.sequence(_cell(F.col("min_lat"), 90.0, cell_deg), _cell(F.col("max_lat"), 90.0, cell_deg))))

    b = cells(boxes).select(
        "continent", "network", "_cx", "_cy",
        F.col("min_lat").alias("b_min_lat"), F.col("max_lat").alias("b_max_lat"),
        F.col("min_lon").alias("b_min_lon"), F.col("max_lon").alias("b_max_lon"),
    )
    overlap = (
        (F.col("min_lon") <= F.col("b_max_lon")) & (F.col("max_lon") >= F.col("b_min_lon"))
        & (F.col("min_lat") <= F.col("b_max_lat")) & (F.col("max_lat") >= F.col("b_min_lat"))
        & (F.col("_cx") == _cell(F.greatest("min_lon", "b_min_lon"), 180.0, cell_deg))
        & (F.col("_cy") == _cell(F.greatest("min_lat", "b_min_lat"), 90.0, cell_deg))
    )
    return cells(scenes).join(b, ["_cx", "_cy"]).where(overlap).select("continent", "network", "scene_id", "time_start")


def first_scene(pairs: DataFrame) -> DataFrame:
    """Per network, the scene first in ``(time_start, scene_id)`` order."""
    first = pairs.groupBy("continent", "network").agg(
        F.min_by(F.struct("scene_id", "time_start"), F.struct("time_start", "scene_id")).alias("s")
    )
    return first.select(
        "continent", "network", F.col("s.scene_id").alias("scene_id"), F.col("s.time_start").alias("time_start"),
        utc_date(F.col("s.time_start")).alias("date"),
    )


def _cell(v: Column, offset: float, cell: float) -> Column:
    return F.floor((v + F.lit(offset)) / F.lit(cell)).cast("bigint")


def scenes_near_sites(
    sites: DataFrame,
    scenes: DataFrame,
    radius_m: float = SEARCH_RADIUS_M,
    cell_deg: float = PAIRING_CELL_DEG,
) -> DataFrame:
    """Pairs of site and scene whose footprint lies within ``radius_m`` of the site.

    ``sites`` needs ``longitude, latitude``; ``scenes`` needs ``scene_id`` and
    the footprint.  All other columns of both sides are kept.
    """
    dlat = radius_m / (EARTH_RADIUS_M * math.pi / 180.0)
    reach = F.least(F.greatest(F.abs("min_lat"), F.abs("max_lat")) + F.lit(dlat), F.lit(90.0))
    cos_reach = F.cos(F.radians(reach))
    dlon = F.when(cos_reach > F.lit(1e-9), F.least(F.lit(dlat) / cos_reach, F.lit(360.0))).otherwise(F.lit(360.0))
    around = round(360 / cell_deg)  # cells in a circle of latitude: the last one is the first one's neighbour
    columns = F.sequence(_cell(F.col("min_lon") - dlon, 180.0, cell_deg), _cell(F.col("max_lon") + dlon, 180.0, cell_deg))
    cells = scenes.withColumn(
        "_cx", F.explode(F.array_distinct(F.transform(columns, lambda x: F.pmod(x, F.lit(around)))))
    ).withColumn(
        "_cy", F.explode(F.sequence(_cell(F.col("min_lat") - F.lit(dlat), 90.0, cell_deg),
                                    _cell(F.col("max_lat") + F.lit(dlat), 90.0, cell_deg)))
    )
    located = sites.withColumn("_cx", F.pmod(_cell(F.col("longitude"), 180.0, cell_deg), F.lit(around))).withColumn(
        "_cy", _cell(F.col("latitude"), 90.0, cell_deg)
    )
    # The site's longitude as seen from the footprint, so that 179.99 is next to -180.
    middle = (F.col("min_lon") + F.col("max_lon")) / 2
    turn = F.when(F.abs(F.col("longitude") - middle) > 180, F.lit(360.0) * F.signum(middle - F.col("longitude"))).otherwise(0.0)
    lat, lon = F.col("latitude"), F.col("longitude") + turn
    near_lat = F.least(F.greatest(lat, F.col("min_lat")), F.col("max_lat"))
    near_lon = F.least(F.greatest(lon, F.col("min_lon")), F.col("max_lon"))
    inside = lat.between(F.col("min_lat"), F.col("max_lat")) & lon.between(F.col("min_lon"), F.col("max_lon"))
    close = inside | (haversine_m(lat, lon, near_lat, near_lon) <= F.lit(radius_m))
    return located.join(cells, ["_cx", "_cy"]).where(close).drop("_cx", "_cy")
