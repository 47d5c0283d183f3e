"""Worked examples: small tables built in the test, checked against hand-computed results.

All rows below are made up for the tests.
"""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from loam.functions.geometry import plain_number, wkt_point
from loam.functions.spectral import msi, nbr, ndvi, ndwi
from loam.functions.terrain import cross_ratio_db, db_to_linear, gamma0, gamma0_norm, local_incidence_angle
from loam.operators import daily, quality, series, sites, terrain
from loam.sources.tables import SCHEMAS

NAN = float("nan")


def readings_df(spark, rows):
    """rows: (sensor_id, variable, ts, value); other columns filled with fixed made-up values."""
    full = [
        (sid, "europe", "NET", var, ts, val, None, None, datetime(2030, 1, 1))
        for sid, var, ts, val in rows
    ]
    return spark.createDataFrame(full, SCHEMAS["readings"])


def day(d, h=0):
    return datetime(2020, 1, d, h)


@pytest.fixture(scope="module")
def day_cases(spark):
    # One sensor-day per case of the daily-statistics table, plus odd rows.
    return readings_df(spark, [
        (1, "soil_moisture", day(1, 1), 0.2), (1, "soil_moisture", day(1, 2), 0.4),
        (2, "soil_moisture", day(1, 1), 0.2), (2, "soil_moisture", day(1, 2), 0.4),
        (2, "soil_moisture", day(1, 3), -9999.0),
        (3, "Soil Moisture", day(1, 1), 0.6), (3, " soil moisture ", day(1, 2), 1.2),
        (4, "soil_moisture", day(1, 1), 0.5), (4, "soil_moisture", day(1, 2), NAN),
        # a line delivered twice counts once
        (5, "soil_moisture", day(1, 1), 0.2), (5, "soil_moisture", day(1, 1), 0.2),
        (5, "soil_moisture", day(1, 2), 0.4),
        # only missing values: the day exists, every statistic is NULL
        (6, "soil_moisture", day(1, 1), None),
        # not soil moisture
        (7, "soil_temperature", day(1, 1), 12.0),
    ])


def stats_by_sensor(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["sensor_id"], {})[r["statistic"]] = r["value"]
    return out


def approx(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_daily_statistics_mask_after_aggregation(day_cases):
    got = stats_by_sensor(daily.daily_all_statistics(day_cases))
    expected = {
        1: dict(mean=0.3, median=0.3, min=0.2, max=0.4, sum=0.6, std=0.1),
        2: dict(mean=None, median=0.2, min=None, max=0.4, sum=None, std=None),
        3: dict(mean=0.9, median=0.9, min=0.6, max=None, sum=None, std=0.3),
        4: dict(mean=0.5, median=0.5, min=0.5, max=0.5, sum=0.5, std=0.0),
        5: dict(mean=0.3, median=0.3, min=0.2, max=0.4, sum=0.6, std=0.1),
        6: dict(mean=None, median=None, min=None, max=None, sum=None, std=None),
    }
    assert set(got) == set(expected)
    for sid, stats in expected.items():
        for stat, want in stats.items():
            assert approx(got[sid][stat], want), (sid, stat, got[sid][stat], want)


def test_daily_statistic_rejects_unknown_name(day_cases):
    with pytest.raises(ValueError):
        daily.daily_statistic(day_cases, "mode")


def test_mask_before_counts_valid_and_total(day_cases):
    rows = {(r["sensor_id"], r["statistic"]): r for r in daily.daily_statistics_mask_before(day_cases).collect()}
    r = rows[(2, "mean")]
    assert approx(r["value"], 0.3) and r["n_valid"] == 2 and r["n_rows"] == 3
    r = rows[(3, "max")]
    assert approx(r["value"], 0.6) and r["n_valid"] == 1
    assert rows[(6, "mean")]["value"] is None and rows[(6, "mean")]["n_rows"] == 1


def test_min_median_max_order_law(spark, sf001):
    from loam.sources.tables import read_table

    wide = daily.masked_daily(daily.daily_aggregates(daily.soil_moisture_rows(read_table(spark, sf001, "readings"))))
    bad = wide.where(
        F.col("mean").isNotNull() & F.col("min").isNotNull() & F.col("median").isNotNull() & F.col("max").isNotNull()
        & ~((F.col("min") <= F.col("median")) & (F.col("median") <= F.col("max"))
            & (F.col("min") <= F.col("mean")) & (F.col("mean") <= F.col("max")))
    )
    assert bad.count() == 0


def test_calendar_spine_fills_empty_days(spark):
    df = readings_df(spark, [
        (1, "soil_moisture", day(1), 0.2), (1, "soil_moisture", day(4), 0.4),
        (2, "soil_moisture", day(2), -999.0),
    ])
    rows = sorted((r["sensor_id"], r["date"], r["mean"]) for r in daily.calendar_spine_mean(df).collect())
    assert len(rows) == 8  # two sensors x four days of the network's span
    assert rows[0] == (1, date(2020, 1, 1), 0.2)
    assert rows[1][2] is None and rows[5][2] is None  # empty day, sentinel day


def test_sensor_summary_coverage(spark):
    # daily means 0.2, (empty), 1.5, 0.4 over a four-day span
    df = readings_df(spark, [
        (1, "soil_moisture", day(1), 0.2), (1, "soil_moisture", day(3), 1.5), (1, "soil_moisture", day(4), 0.4),
    ])
    sensors = spark.createDataFrame(
        [(1, "europe", "NET", "ST", "S1", "soil_moisture", "NET/ST/s1.stm", 1.0, 2.0) + (None,) * 7],
        SCHEMAS["sensors"],
    )
    r = quality.sensor_summary(df, sensors).first()
    assert approx(r["sm_mean"], 0.3) and approx(r["sm_std"], 0.1)
    assert r["data_count"] == 2 and r["invalid_count"] == 2 and approx(r["data_coverage"], 50.0)
    assert approx(r["original_range_min"], 0.2) and approx(r["original_range_max"], 1.5)
    report = quality.quality_report(quality.sensor_summary(df, sensors)).first()
    assert report["sensors_above_50"] == 0 and report["valid_days"] + report["total_invalid"] == report["total_days"]


def test_site_rollup_and_first_non_null(spark):
    sensors = spark.createDataFrame([
        (1, "europe", "NET", "A", "s1", "sm", "p1", 10.0, 20.0, None, 0.1, 0.1, None, None, None, None),
        (2, "europe", "NET", "A", "s2", "sm", "p2", 10.0, 20.0, None, 0.2, 0.2, 12.0, None, None, None),
        (3, "europe", "NET", "A", "s3", "sm", "p3", 10.0, 20.0, None, 0.3, 0.3, 30.0, None, None, None),
        (4, "europe", "NET", "B", "s4", "sm", "p4", None, 21.0, None, 0.3, 0.3, 30.0, None, None, None),
    ], SCHEMAS["sensors"])
    attrs = sites.site_attributes(sensors).collect()
    assert len(attrs) == 1  # the NULL-latitude sensor has no site
    assert attrs[0]["clay_fraction"] == 12.0 and attrs[0]["first_sensor_id"] == 1 and attrs[0]["n_sensors"] == 3
    assert attrs[0]["geometry"] == "POINT (20 10)"
    daily_wide = spark.createDataFrame(
        [("europe", "NET", 1, date(2020, 1, 1), 0.2), ("europe", "NET", 2, date(2020, 1, 1), 0.4),
         ("europe", "NET", 3, date(2020, 1, 1), None), ("europe", "NET", 1, date(2020, 1, 2), 0.5)],
        "continent string, network string, sensor_id bigint, date date, mean double",
    )
    out = {(r["aggregate"], r["date"]): r for r in sites.site_rollup(daily_wide, sensors, ("mean",)).collect()}
    assert approx(out[("mean", date(2020, 1, 1))]["value"], 0.3)
    assert approx(out[("std", date(2020, 1, 1))]["value"], 0.1414213562373095)
    assert out[("std", date(2020, 1, 2))]["value"] is None  # one value: sample std is NULL
    assert out[("mean", date(2020, 1, 1))]["n_sensors"] == 3


def test_site_days_without_readings_stay(spark):
    def reading(sensor, day, value):
        return (sensor, "europe", "NET", "soil_moisture", datetime(2020, 1, day), value, None, None, datetime(2020, 2, 1))

    readings = spark.createDataFrame([reading(1, 1, 0.2), reading(2, 1, 0.4), reading(3, 3, 0.5)], SCHEMAS["readings"])
    sensors = spark.createDataFrame(
        [(i, "europe", "NET", f"S{i}", f"s{i}", "sm", f"p{i}", 10.0, lon) + (None,) * 7 for i, lon in ((1, 20.0), (2, 20.0), (3, 21.0))],
        SCHEMAS["sensors"])
    rows = sites.calendar_rollup(readings, sensors, ("mean",), ("median",), ("station",)).collect()
    assert sorted((r["longitude"], r["date"].day, r["n_sensors"], r["station"]) for r in rows) == [
        (lon, day, n, station) for lon, n, station in ((20.0, 2, "S1"), (21.0, 1, "S3")) for day in (1, 2, 3)]
    values = {(r["longitude"], r["date"].day): r["value"] for r in rows if r["value"] is not None}
    assert set(values) == {(20.0, 1), (21.0, 3)} and approx(values[20.0, 1], 0.3) and approx(values[21.0, 3], 0.5)


def test_interpolation_over_row_positions(spark):
    vals = [None, 1.0, None, None, 4.0, None]
    dates = [date(2020, 1, 1), date(2020, 1, 2), date(2020, 1, 9), date(2020, 2, 1), date(2020, 2, 2), date(2021, 1, 1)]
    df = spark.createDataFrame(
        [("c", "n", 1.0, 2.0, "NDVI", d, v) for d, v in zip(dates, vals)],
        "continent string, network string, longitude double, latitude double, variable string, date date, value double",
    )
    got = [r["filled"] for r in series.interpolate_gaps(df).orderBy("date").collect()]
    assert got == [None, 1.0, 2.0, 3.0, 4.0, 4.0]


def test_optical_indices_example(spark):
    df = spark.createDataFrame([(1500, 1000, 3000, 1800, 2000)], "B3 int, B4 int, B8 int, B11 int, B12 int")
    r = df.select(
        ndvi(F.col("B8"), F.col("B4")).alias("ndvi"), ndwi(F.col("B3"), F.col("B8")).alias("ndwi"),
        nbr(F.col("B8"), F.col("B12")).alias("nbr"), msi(F.col("B11"), F.col("B8")).alias("msi"),
    ).first()
    assert approx(r["ndvi"], 0.5) and approx(r["ndwi"], -1 / 3) and approx(r["nbr"], 0.2) and approx(r["msi"], 0.6)
    odd = spark.createDataFrame([(-5, 10, 0, 0)], "a int, b int, z1 int, z2 int")
    r = odd.select(ndvi(F.col("a"), F.col("b")).alias("neg"), ndvi(F.col("z1"), F.col("z2")).alias("zero")).first()
    assert r["neg"] is None and r["zero"] is None


def test_cloud_mask_bits(spark):
    from loam.operators.optical import optical_pixel_values

    rows = [("s", i, 0) + (100,) * 9 + (qa,) for i, qa in enumerate([0, 512, 1024, 2048, 3072, None])]
    df = spark.createDataFrame(rows, SCHEMAS["optical_pixels"])
    got = {r["px"]: r["masked"] for r in optical_pixel_values(df).collect()}
    assert got == {0: False, 1: False, 2: True, 3: True, 4: True, 5: False}


def test_terrain_planes(spark):
    # a plane rising 30 m per 30 m cell to the east, and one rising to the north
    east = spark.createDataFrame([(x, y, 30.0 * x) for x in range(3) for y in range(3)], "px long, py long, elevation double")
    north = spark.createDataFrame([(x, y, 30.0 * y) for x in range(3) for y in range(3)], "px long, py long, elevation double")
    e = {(r["px"], r["py"]): r for r in terrain.slope_aspect(east).collect()}
    n = {(r["px"], r["py"]): r for r in terrain.slope_aspect(north).collect()}
    assert approx(e[(1, 1)]["slope"], 45.0) and approx(e[(1, 1)]["aspect"], 270.0)
    assert approx(n[(1, 1)]["aspect"], 180.0)
    assert e[(0, 0)]["slope"] is None  # an edge cell lacks a neighbour
    flat = spark.createDataFrame([(x, y, 5.0) for x in range(3) for y in range(3)], "px long, py long, elevation double")
    assert {r["aspect"] for r in terrain.slope_aspect(flat).collect() if r["slope"] is not None} == {0.0}


@pytest.mark.parametrize("theta,slope,lia,g0,g0n,ratio", [
    (35.0, 0.0, 35.0, 0.122077, 0.122077, -10.0),
    (40.0, 10.0, 30.0, 0.115470, 0.103309, -10.483322),
])
def test_radar_terrain_correction(spark, theta, slope, lia, g0, g0n, ratio):
    df = spark.createDataFrame([(-10.0, -20.0, theta, slope, 0.0, 0.0)],
                               "VV double, VH double, theta double, s double, a double, look double")
    li = local_incidence_angle(F.col("theta"), F.col("s"), F.col("a"), F.col("look"))
    r = df.select(
        li.alias("lia"),
        gamma0(db_to_linear(F.col("VV")), li).alias("g0"),
        gamma0_norm(gamma0(db_to_linear(F.col("VV")), li), li).alias("g0n"),
        cross_ratio_db(db_to_linear(F.col("VH")), db_to_linear(F.col("VV")), li).alias("ratio"),
    ).first()
    assert math.isclose(r["lia"], lia, abs_tol=1e-9)
    assert math.isclose(r["g0"], g0, abs_tol=1e-6) and math.isclose(r["g0n"], g0n, abs_tol=1e-6)
    assert math.isclose(r["ratio"], ratio, abs_tol=1e-6)


def test_incidence_angle_keeps_null(spark):
    df = spark.createDataFrame([(None, 10.0, 0.0, 0.0)], "theta double, s double, a double, look double")
    assert df.select(local_incidence_angle(F.col("theta"), F.col("s"), F.col("a"), F.col("look"))).first()[0] is None


@pytest.mark.parametrize("value,text", [
    (40.77629, "40.77629"), (0.0005, "0.0005"), (-12.5, "-12.5"), (40.0, "40"), (0.0, "0"),
    (1e-7, "0.0000001"), (12345678.9, "12345678.9"), (1.5e20, "150000000000000000000"),
])
def test_plain_number_has_no_exponent(spark, value, text):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(plain_number(F.col("x"))).first()[0] == text
    assert float(text) == value


def test_wkt_point_null(spark):
    df = spark.createDataFrame([(None, 1.0)], "lon double, lat double")
    assert df.select(wkt_point(F.col("lon"), F.col("lat"))).first()[0] is None


def test_static_attribute_defaults_apply_to_absent_columns_only(spark):
    from loam.operators.attributes import static_attributes

    # made-up sensor table without network, station and sensor_name columns
    df = spark.createDataFrame(
        [(7, "europe", "N/b.stm", 1.0, 2.0, None), (5, "europe", "N/a.stm", 3.0, 4.0, 0.1)],
        "sensor_id long, continent string, file_path string, latitude double, longitude double, depth_from double",
    )
    got = {r["sensor_id"]: r for r in static_attributes(df).collect()}
    assert got[5]["network"] == "AMMA-CATCH" and got[5]["station"] == "Station_0" and got[7]["sensor_name"] == "Sensor_1"
    assert got[7]["depth_from"] is None and got[5]["depth_from"] == 0.1 and got[5]["clay_fraction"] is None
    with pytest.raises(ValueError):
        static_attributes(df.drop("latitude"))


def test_legacy_radar_masks_layover_and_shadow(spark):
    from datetime import timezone

    from loam.functions.geometry import DEM_STEP, PIXEL_STEP
    from loam.operators.radar import radar_series_legacy

    # made-up site, one descending 10 m scene over it, its pixel, and a steep DEM plane under it
    lon, lat = 10.0 + PIXEL_STEP / 2, 45.0 + PIXEL_STEP / 2
    sites_df = spark.createDataFrame([("europe", "N", lon, lat)],
                                     "continent string, network string, longitude double, latitude double")
    t0 = datetime(2020, 5, 1, 10, tzinfo=timezone.utc)
    scenes_df = spark.createDataFrame(
        [("S1", t0, 9.0, 44.0, 11.0, 46.0, "IW", "DESCENDING", 10, ["VV", "VH"], 1, "p")],
        SCHEMAS["radar_scenes"],
    )
    px, py = int((lon + 180) / PIXEL_STEP), int((lat + 90) / PIXEL_STEP)
    # stored values are positive here so the decibel conversion has something to keep
    pixels_df = spark.createDataFrame([("S1", px, py, 100.0, 10.0, 30.0)], SCHEMAS["radar_pixels"])
    dx, dy = int((lon + 180) / DEM_STEP), int((lat + 90) / DEM_STEP)

    def dem_with(rise_per_cell):
        rows = [(dx + i, dy + j, rise_per_cell * i) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        return spark.createDataFrame(rows, "px long, py long, elevation double")

    # slope 45 > theta 30 with aspect 270: |270 - 30| >= 90 so no layover, and slope > theta so no shadow
    kept = {r["band"]: r["value"] for r in radar_series_legacy(sites_df, scenes_df, pixels_df, dem_with(30.0)).collect()}
    assert kept == {"VV": 20.0, "VH": 10.0}
    # a gentle slope (about 5.7 degrees) is in shadow (slope <= theta): nothing survives
    assert radar_series_legacy(sites_df, scenes_df, pixels_df, dem_with(3.0)).count() == 0


def test_metadata_map_first_line_wins(spark):
    from loam.operators.attributes import metadata_map

    # made-up metadata lines, one key repeated
    md = spark.createDataFrame([(1, 2, "instrument", "B"), (1, 1, "instrument", "A"), (1, 3, "lc_2010", "x")],
                               SCHEMAS["sensor_metadata"])
    meta = metadata_map(md).first()["meta"]
    assert meta == {"instrument": "A", "lc_2010": "x"}
