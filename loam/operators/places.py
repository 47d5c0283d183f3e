"""Places: sites of a network that lie so close together that their sensors can be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.functions.geometry import EARTH_RADIUS_M, haversine_m
from loam.operators.components import connected_components
from loam.operators.sites import SITE_KEY, site_attributes

#: A cell's side as a share of the distance: everything in a cell is then within the distance of everything else there.
CELL_SHARE = 0.57
#: Cells up to so many steps away, along each axis, can hold neighbours.
REACH = 2


def site_clusters(sensors: DataFrame, distance_m: float = 250.0) -> DataFrame:
    """Each site with its place: all sites of its network that it is linked with by steps of ``distance_m`` at most.

    Sites are points of the globe in space, cut into cubes so small that the sites of one are all neighbours.
    Only whole cubes need linking then: those at most two steps apart, if any of their sites are neighbours.
    Neither the date line nor the poles need care, and coordinates out of range count as they stand.
    ``place_id`` is the smallest sensor_id of the place.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    side = distance_m * CELL_SHARE
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    sites = site_attributes(sensors).select(
        *SITE_KEY, "first_sensor_id", "n_sensors", *[F.floor(p * (EARTH_RADIUS_M / side)).alias(a) for a, p in axes.items()])
    network, cell = ["continent", "network"], ["continent", "network", *axes]
    cells = sites.groupBy(*cell).agg(F.min("first_sensor_id").alias("node")).checkpoint()
    sites = sites.join(cells, cell)
    steps = [(x, y, z) for x in range(REACH + 1) for y in range(-REACH, REACH + 1) for z in range(-REACH, REACH + 1) if (x, y, z) > (0, 0, 0)]
    near = F.explode(F.array(*[F.struct(*[(F.col(a) + s).alias(a) for a, s in zip(axes, step)]) for step in steps]))
    around = cells.select(*network, F.col("node").alias("other"), near.alias("c")).select(*network, "other", "c.*")
    pairs = cells.join(around, cell).select("node", "other")
    point = ["node", "latitude", "longitude"]
    ends = sites.select(F.col("node").alias("other"), F.col("latitude").alias("lat_2"), F.col("longitude").alias("lon_2"))
    links = pairs.join(sites.select(*point), "node").join(ends, "other").where(
        haversine_m(F.col("latitude"), F.col("longitude"), F.col("lat_2"), F.col("lon_2")) <= distance_m).select("node", "other").distinct()
    placed = sites.join(connected_components(links).withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left").select(
        *SITE_KEY, "n_sensors", F.coalesce("component", "node").alias("place_id"))
    sizes = placed.groupBy("place_id").agg(F.count("*").alias("n_sites"), F.sum("n_sensors").alias("_sensors"))
    return placed.join(sizes, "place_id").select(*SITE_KEY, "place_id", "n_sites", F.col("_sensors").alias("n_sensors"))


