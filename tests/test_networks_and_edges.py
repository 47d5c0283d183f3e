"""Small made-up cases: one network per sensor, edges of grids and texts, and plans that stay cheap."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from loam.operators import attributes, catalog, optical, quality, scenes, series
from loam.operators.daily import daily_all_statistics
from loam.plans.ground import spine_values
from loam.plans.incremental import DailyTable
from loam.sources.tables import read_table

READINGS = ("sensor_id long, continent string, network string, variable string, ts timestamp_ntz, value double, "
            "received_at timestamp")


@pytest.fixture(scope="module")
def moved(spark):
    """A made-up sensor whose readings name two networks, and one reading of an unknown sensor."""
    def line(sensor, network, day, value):
        return sensor, "Europe", network, "soil_moisture", datetime(2020, 1, day), value, datetime(2020, 1, day, 1)

    readings = spark.createDataFrame(
        [line(1, "A", 1, 0.1), line(1, "B", 3, 0.3), line(2, "B", 4, 0.2), line(9, "A", 30, 0.5)], READINGS)
    sensors = spark.createDataFrame(
        [(1, "Europe", "A", "s", "n1", 1.0, 2.0), (2, "Europe", "B", "s", "n2", 1.0, 2.0)],
        "sensor_id long, continent string, network string, station string, sensor_name string, latitude double, longitude double")
    return readings, sensors


def test_a_sensor_belongs_to_the_network_of_its_own_row(moved):
    readings, sensors = moved
    rows = spine_values(readings, sensors, ("mean",)).collect()
    assert sorted((r["sensor_id"], r["network"], r["date"].day, r["mean"]) for r in rows) == [
        (1, "A", 1, 0.1), (1, "A", 2, None), (1, "A", 3, 0.3), (2, "B", 4, 0.2)]
    summary = {r["sensor_id"]: r for r in quality.sensor_summary(readings, sensors).collect()}
    assert set(summary) == {1, 2}
    assert (summary[1]["data_count"], summary[1]["invalid_count"]) == (2, 1)


def test_default_station_names_count_within_a_network(spark, moved):
    sensors = moved[1].drop("station").withColumn("file_path", F.lit("f"))
    assert [r["station"] for r in attributes.static_attributes(sensors).collect()] == ["Station_0", "Station_0"]


def test_footprints_reach_across_the_date_line(spark):
    sites = spark.createDataFrame([(179.9999, 0.0), (-179.9999, 0.0), (0.0, 0.0)], "longitude double, latitude double")
    footprints = spark.createDataFrame([("east", -180.0, -1.0, -179.0, 1.0), ("west", 179.0, -1.0, 180.0, 1.0)],
                                       "scene_id string, min_lon double, min_lat double, max_lon double, max_lat double")
    pairs = {(r["longitude"], r["scene_id"]) for r in scenes.scenes_near_sites(sites, footprints).collect()}
    assert pairs == {(x, s) for x in (179.9999, -179.9999) for s in ("east", "west")}


def test_simple_coordinates_after_many_lines(spark):
    lines = ["# made up"] * 150 + ["Latitude: 12.5", "Longitude: 7.25"]
    table = spark.createDataFrame([("a.zip", "n/s/x_sm.stm", 0, i, False, x) for i, x in enumerate(lines)],
                                  "archive string, file_path string, member_no int, line_no int, is_dir boolean, line string")
    found = catalog.coords_simple(table).collect()
    assert [(r["latitude"], r["longitude"]) for r in found] == [(12.5, 7.25)]


@pytest.mark.parametrize("year", [1990, 2021, 2100])
def test_merge_equals_the_batch_for_any_cutoff(spark, sf0001, tmp_path, year):
    readings = read_table(spark, sf0001, "readings")
    table = DailyTable(spark, str(tmp_path / "t"))
    table.initialize(readings, datetime(year, 1, 1))
    table.merge(readings)
    whole = daily_all_statistics(readings)
    columns = ["sensor_id", "date", "statistic", F.round("value", 9)]
    assert table.read().count() == whole.count()
    assert table.read().select(*columns).exceptAll(whole.select(*columns)).count() == 0


def test_only_pixels_under_sites_are_searched_for_copies(spark, sf0001):
    sites = read_table(spark, sf0001, "sensors").select("continent", "network", "longitude", "latitude", "station").distinct()
    plan = optical.optical_series(sites, read_table(spark, sf0001, "optical_scenes"), read_table(spark, sf0001, "optical_pixels"))
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    below = text[text.index("LeftSemi"):]
    assert "first(B8" not in below  # copies are removed above the semi-join


def test_gap_filling_has_no_shrinking_frame(spark):
    aligned = spark.createDataFrame(
        [(date(2020, 1, d), v) for d, v in ((1, None), (2, 1.0), (3, None), (4, None), (9, 4.0), (10, None))], "date date, value double"
    ).withColumn("variable", F.lit("x"))
    filled = series.interpolate_gaps(aligned, keys=("variable",))
    assert [r["filled"] for r in filled.orderBy("date").collect()] == [None, 1.0, 2.0, 3.0, 4.0, 4.0]
    assert "unboundedfollowing" not in filled._jdf.queryExecution().optimizedPlan().toString().lower()
