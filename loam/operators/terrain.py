"""Terrain derivatives on gridded fields: slope and aspect of the DEM and of radar angle grids.

Neighbour lookups are done without self-joins: cells are dealt out by square
tiles, to which only the cells along a tile's border are copied, and windows
along rows and columns find the neighbours inside a tile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loam.functions.geometry import DEM_STEP, grid_x, grid_y
from loam.functions.terrain import aspect_deg, slope_deg

# Cell size of the elevation grid in metres, on both axes.
DEM_CELL_M = 30.0
# Cells along the side of a tile.
TILE_CELLS = 128


def neighbour_values(cells: DataFrame, value: str, keys=()) -> DataFrame:
    """For each cell: its east, west, north and south neighbours' values.

    Output columns: ``*keys, px, py, v_e, v_w, v_n, v_s``; only cells present
    in the input are returned, each once.  A missing neighbour and a NULL value
    both give NULL; of repeated cells the largest value counts.
    """
    px, py = F.col("px"), F.col("py")

    def tile(x, y):
        return F.struct(F.floor(x / TILE_CELLS).alias("_tx"), F.floor(y / TILE_CELLS).alias("_ty"))

    own = tile(px, py)
    tiles = F.array_distinct(F.array(own, tile(px - 1, py), tile(px + 1, py), tile(px, py - 1), tile(px, py + 1)))
    group = [*keys, "_tx", "_ty"]
    dealt = cells.where(px.isNotNull() & py.isNotNull()).select(
        *keys, px.cast("long").alias("px"), py.cast("long").alias("py"), px.alias("_px"), py.alias("_py"),
        F.col(value).alias("_v"), F.inline(tiles))
    once = dealt.repartition(*group).groupBy(*group, "px", "py", "_px", "_py").agg(F.max("_v").alias("_v"))
    row = Window.partitionBy(*group, "py").orderBy("px")
    column = Window.partitionBy(*group, "px").orderBy("py")
    near = once.select(
        *group, "px", "py", "_px", "_py",
        F.max("_v").over(row.rangeBetween(1, 1)).alias("v_e"), F.max("_v").over(row.rangeBetween(-1, -1)).alias("v_w"),
        F.max("_v").over(column.rangeBetween(1, 1)).alias("v_n"), F.max("_v").over(column.rangeBetween(-1, -1)).alias("v_s"))
    return near.where(F.struct("_tx", "_ty") == own).select(
        *keys, F.col("_px").alias("px"), F.col("_py").alias("py"), "v_e", "v_w", "v_n", "v_s")


def slope_aspect(dem: DataFrame, cell_m: float = DEM_CELL_M) -> DataFrame:
    """Slope and aspect (degrees) of every DEM cell from its four adjacent cells."""
    nb = neighbour_values(dem, "elevation")
    gx = (F.col("v_e") - F.col("v_w")) / F.lit(2 * cell_m)
    gy = (F.col("v_n") - F.col("v_s")) / F.lit(2 * cell_m)
    return nb.select("px", "py", slope_deg(gx, gy).alias("slope"), aspect_deg(gx, gy).alias("aspect"))


def station_terrain(sites: DataFrame, dem: DataFrame, cell_m: float = DEM_CELL_M, step: float = DEM_STEP) -> DataFrame:
    """Slope and aspect of the elevation cell under each site (NULL when unavailable).

    Only the cells under the sites and their four neighbours are read from the
    DEM (a semi-join), so a global elevation model costs one filtered scan.
    """
    located = sites.withColumn("px", grid_x(F.col("longitude"), step)).withColumn("py", grid_y(F.col("latitude"), step))
    needed = located.select(
        F.inline(F.array(
            F.struct(F.col("px").alias("px"), F.col("py").alias("py")),
            F.struct((F.col("px") + 1).alias("px"), F.col("py").alias("py")),
            F.struct((F.col("px") - 1).alias("px"), F.col("py").alias("py")),
            F.struct(F.col("px").alias("px"), (F.col("py") + 1).alias("py")),
            F.struct(F.col("px").alias("px"), (F.col("py") - 1).alias("py")),
        ))
    ).distinct()
    local_dem = dem.join(needed, ["px", "py"], "left_semi")
    terrain = slope_aspect(local_dem, cell_m)
    return located.join(terrain, ["px", "py"], "left").drop("px", "py")


def scene_look_direction(angle_grid: DataFrame) -> DataFrame:
    """Per radar scene, the arithmetic mean of the aspect of its incidence-angle field."""
    nb = neighbour_values(angle_grid, "angle", keys=("scene_id",))
    gx = F.col("v_e") - F.col("v_w")
    gy = F.col("v_n") - F.col("v_s")
    aspects = nb.select("scene_id", aspect_deg(gx, gy).alias("aspect"))
    return aspects.groupBy("scene_id").agg(
        F.avg("aspect").alias("look_direction"), F.count("aspect").alias("n_cells")
    )
