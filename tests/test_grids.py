"""Neighbours across tile borders and boxes over several grid cells, against plain loops."""

from __future__ import annotations

from loam.operators.scenes import scenes_in_boxes
from loam.operators.terrain import TILE_CELLS, neighbour_values


def test_neighbours_across_tile_borders_gaps_and_repeated_cells(spark):
    side = range(-2, 3)
    cells = [(TILE_CELLS + x, y, float(10 * x + y)) for x in side for y in side if (x, y) != (1, 1)]
    values = {(x, y): v for x, y, v in cells}
    df = spark.createDataFrame([*cells, cells[0]], "px int, py int, elevation double")
    found = [tuple(r) for r in neighbour_values(df, "elevation").collect()]
    assert sorted(found, key=lambda r: r[:2]) == [
        (x, y, *(values.get(k) for k in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)))) for x, y in sorted(values)]


def test_boxes_meet_each_overlapping_scene_once(spark):
    boxes = [("a", -20.0, 20.0, -30.0, 30.0), ("b", 5.0, 5.0, 10.0, 10.0), ("c", 60.0, 61.0, 179.0, 180.0)]
    scenes = [(f"s{x}_{y}", float(x), float(x + 7), float(y), float(y + 7)) for x in range(-40, 40, 5) for y in range(-40, 40, 5)]
    scenes.append(("east", 59.0, 60.0, 175.0, 179.0))
    sides = "min_lat double, max_lat double, min_lon double, max_lon double"
    pairs = scenes_in_boxes(
        spark.createDataFrame([("x", *b) for b in boxes], f"continent string, network string, {sides}"),
        spark.createDataFrame(scenes, f"scene_id string, {sides}").selectExpr("*", "timestamp '2020-01-01' as time_start"))
    assert sorted((r["network"], r["scene_id"]) for r in pairs.collect()) == sorted(
        (b[0], s[0]) for b in boxes for s in scenes if s[1] <= b[2] and s[2] >= b[1] and s[3] <= b[4] and s[4] >= b[3])
