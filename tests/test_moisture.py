"""Clean readings, root zone, overpasses and estimates on small rows made for the test."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from loam.functions.geometry import PIXEL_STEP
from loam.operators.estimation import estimate_soil_moisture, estimation_error
from loam.operators.overpasses import overpass_matchup
from loam.operators.profiles import root_zone_moisture
from loam.plans.moisture import run_cleaning
from loam.session import scratch_path
from loam.sources.tables import SCHEMAS

NOON = datetime(2020, 5, 1, 12)


def table(spark, name, rows):
    """A table of made-up rows, given as dicts; absent columns are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def reading(sensor, minute, value, flag=None, received=0, variable="soil_moisture"):
    return {"sensor_id": sensor, "continent": "c", "network": "n", "variable": variable, "ts": NOON + timedelta(minutes=minute), "value": value,
            "quality_flag": flag, "received_at": datetime(2020, 6, 1, tzinfo=timezone.utc) + timedelta(hours=received)}


def test_percent_sensors_are_converted_and_every_dropped_line_has_a_reason(spark):
    rows = [reading(1, k, v) for k, v in enumerate((21.5, 22.0, 150.0))] + [reading(2, k, v, "g, G,") for k, v in enumerate((0.2, 0.21, 1.5))]
    rows += [reading(3, 0, 0.5), reading(3, 1, 1.5), reading(3, 1, 1.5)]  # the median is exactly 1: no percent
    rows += [reading(4, 0, 0.3, received=1), reading(4, 0, 0.2, received=2), reading(4, 0, 0.25, received=2), reading(4, 0, 0.25)]
    rows += [reading(5, 0, v) for v in (None, math.nan, -9999.0, -999.0)] + [reading(5, 1, 0.1, "D01"), reading(5, 2, 0.1, "G,D01"), reading(5, 3, 0.1, "  ")]
    rows += [reading(6, 0, 0.4, variable="soil_temperature")]
    out = run_cleaning(table(spark, "readings", rows), scratch_path(spark, "cleaning-test"))
    clean = {(r.sensor_id, (r.ts - NOON).seconds // 60): (r.value, r.in_percent) for r in spark.read.parquet(f"{out}/readings").collect()}
    assert clean == {(1, 0): (0.215, True), (1, 1): (0.22, True), (2, 0): (0.2, False), (2, 1): (0.21, False),
                     (3, 0): (0.5, False), (4, 0): (0.25, False), (5, 3): (0.1, False)}
    dropped = spark.read.parquet(f"{out}/quarantine").groupBy("sensor_id", "reason").count().collect()
    assert {(r.sensor_id, r.reason): r["count"] for r in dropped} == {
        (1, "out_of_range"): 1, (2, "out_of_range"): 1, (3, "out_of_range"): 2, (4, "replaced"): 2, (5, "missing"): 4, (5, "flagged"): 2}


def test_whether_a_sensor_reports_in_percent_follows_from_its_median(spark):
    from loam.operators.cleaning import percent_sensors, soil_lines

    rng = random.Random(3)
    values = {s: [rng.choice((0.2, 0.9, 1.0, 1.05, 1.2, 30.0)) for _ in range(rng.randint(1, 7))] for s in range(60)}
    rows = [reading(s, k, v) for s, of in values.items() for k, v in enumerate(of)]
    found = {r.sensor_id: r.in_percent for r in percent_sensors(soil_lines(table(spark, "readings", rows * 2))).collect()}
    middle = {s: (sorted(of)[(len(of) - 1) // 2] + sorted(of)[len(of) // 2]) / 2 for s, of in values.items()}
    assert found == {s: m > 1 for s, m in middle.items()} and len(set(found.values())) == 2


def test_root_zone_equals_a_fine_sum_over_depth(spark):
    day, rng = date(2020, 5, 1), random.Random(5)
    stations = {"example": {200: 0.1, 600: 0.3}, "deep": {1500: 0.4}, "over": {500: 0.1, 1500: 0.3}, "surface": {0: 0.2, 1000: 0.4}}
    stations |= {f"s{k}": {mm: rng.random() for mm in rng.sample(range(0, 2000, 10), rng.randint(1, 6))} for k in range(20)}
    sensors, daily = [], []
    for name, profile in stations.items():
        for mm, value in profile.items():
            for change in (-0.01, 0.01):  # two sensors at each depth
                sensors.append({"sensor_id": len(sensors), "continent": "c", "network": "n", "station": name, "depth_from": mm / 1000, "depth_to": mm / 1000})
                daily.append((len(daily), day, value + change))
    for depths in ((-2.0, -2.0), (None, 0.1), (math.nan, 0.1)):  # above ground, or without a depth
        sensors.append({"sensor_id": len(sensors), "continent": "c", "network": "n", "station": "example", "depth_from": depths[0], "depth_to": depths[1]})
        daily.append((len(daily), day, 0.9))
    found = {r.station: r for r in root_zone_moisture(
        spark.createDataFrame(daily, "sensor_id long, date date, value double"), table(spark, "sensors", sensors)).collect()}

    def at(profile, mm):
        known = sorted(profile)
        if mm <= known[0] or mm >= known[-1]:
            return profile[known[0] if mm <= known[0] else known[-1]]
        a, b = max(k for k in known if k <= mm), min(k for k in known if k > mm)
        return profile[a] + (profile[b] - profile[a]) * (mm - a) / (b - a)

    assert found["example"].root_zone == pytest.approx(0.22) and (found["example"].min_depth, found["example"].max_depth) == (0.2, 0.6)
    for name, profile in stations.items():
        assert found[name].root_zone == pytest.approx(sum(at(profile, mm + 0.5) for mm in range(1000)) / 1000, abs=1e-9), name
        assert found[name].depths == len(profile)


def test_overpasses_take_the_nearest_reading_over_midnight(spark):
    start = datetime(2020, 5, 2, 0, 5, tzinfo=timezone.utc)
    scenes = [{"scene_id": s, "time_start": start + timedelta(minutes=m), "instrument_mode": mode, "polarisations": ["VV", "VH"]}
              for s, m, mode in (("a", 0, "IW"), ("late", 85, "IW"), ("none", 86, "IW"), ("other", 0, "EW"), ("dark", 0, "IW"))]
    x, y = int((10.5 + 180) / PIXEL_STEP), int((50.25 + 90) / PIXEL_STEP)
    pixels = [{"scene_id": s["scene_id"], "px": x, "py": y, "VV": None if s["scene_id"] == "dark" else -9.5} for s in scenes]
    sensors = [{"sensor_id": k, "longitude": 10.5, "latitude": 50.25} for k in (1, 2)] + [{"sensor_id": 3, "longitude": 11.5, "latitude": 50.25}]
    first = 710  # minutes from noon to 23:50
    rows = [reading(1, first, 0.2), reading(1, first + 40, 0.3), reading(1, first + 16, 7.0), reading(2, first, 0.5), reading(2, first + 30, 0.4), reading(3, first, 0.1)]
    found = overpass_matchup(table(spark, "readings", rows * 2), table(spark, "sensors", sensors), table(spark, "radar_scenes", scenes * 2),
                             table(spark, "radar_pixels", pixels * 2)).collect()
    assert {(r.sensor_id, r.scene_id, r.gap_seconds, r.value, r.VV, r.VH) for r in found} == {
        (1, "a", -900.0, 0.2, -9.5, None), (1, "late", -3600.0, 0.3, -9.5, None), (2, "a", -900.0, 0.5, -9.5, None)} and len(found) == 3


def site_days(spark, change=0.0):
    """Made-up sites whose soil follows season and NDVI; ``change`` is added to the ground of held-out days."""
    rng, rows = random.Random(7), []
    for site in range(4):
        for k in range(0, 900, 4):
            day = date(2020, 1, 1) + timedelta(days=k)
            ndvi = 0.4 + 0.2 * math.sin(k / 58) + rng.gauss(0, 0.02)
            ground = 0.1 + site / 10 + 0.3 * (ndvi - 0.4) + rng.gauss(0, 0.005)
            ground = None if site == 3 or k % 5 == 0 else ground + (change if day.day <= 6 else 0)
            rows.append(("c", "n", float(site), 40.0, day, ndvi if k % 3 else None, 0.05 if k % 2 else None, ground))
    return spark.createDataFrame(rows, "continent string, network string, longitude double, latitude double, date date, ndvi double, vv_gamma0 double, ground double")


def test_estimates_beat_a_plain_guess_and_ignore_held_out_days(spark):
    rows = site_days(spark)
    found = estimate_soil_moisture(rows)
    error = estimation_error(found).first()
    assert error.rows > 50 and error.error < 0.6 * error.guess_error
    assert found.where("estimate is null or estimate < 0 or estimate > 1").count() == 0 and found.count() == rows.count()
    key = ["longitude", "date"]
    moved = estimate_soil_moisture(site_days(spark, change=0.3)).select(*key, F.col("estimate").alias("other"))
    assert found.join(moved, key).where("abs(estimate - other) > 1e-9").count() == 0


def test_estimates_with_little_or_no_ground(spark):
    rows = site_days(spark)
    assert estimate_soil_moisture(rows.withColumn("ground", F.lit(None).cast("double"))).where("estimate is not null").count() == 0
    one = rows.withColumn("ground", F.when((F.col("longitude") == 0) & (F.col("date") == "2020-01-09"), 0.25))
    assert estimate_soil_moisture(one).where("abs(estimate - 0.25) < 1e-6").count() == rows.count()
    assert estimate_soil_moisture(rows.where("false")).count() == 0
