"""Coordinate recovery strategies on small archives built in the test (all lines made up)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loam.operators import catalog
from loam.sources.tables import SCHEMAS


def lines_df(spark, members):
    """members: list of (file_path, [lines]); directories are paths ending in '/'."""
    rows = []
    for no, (path, lines) in enumerate(members):
        if path.endswith("/"):
            rows.append(("europe/a.zip", path, no, 0, True, None))
            continue
        for i, line in enumerate(lines):
            rows.append(("europe/a.zip", path, no, i, False, line))
    return spark.createDataFrame(rows, SCHEMAS["file_lines"])


@pytest.fixture(scope="module")
def archive(spark):
    return lines_df(spark, [
        ("Readme.txt", ["Synthetic export", "nothing here"]),
        ("NET/", []),
        ("NET/ST1/a_sm_x.stm", ["Latitude: 13.5", "Longitude = 2.6", "latitude: 14", "2020/01/01 00:00 0.1 G M"]),
        ("NET/ST2/b_sm_y.stm", ["latitude: 0", "longitude: 0"]),
        ("NET/ST3/c_sm_z.stm", ["# station at 120.5 45.25"]),
        ("NET/Site7/d_sm_w.stm", ["NET Site7 13.53110 2.66130"]),
        ("NET/ST5/e_sm_v.stm", ["x,y", "9.5,1.25"]),
        ("NET\\ST6\\sm_9.5_1.25.stm", ["no digits here"]),
        ("NET/ST7/f_sm_u.stm", ["no digits", "at all\r"]),
        ("NET/ST8/g.txt", ["Latitude: 1.5", "Longitude: 2.5"]),
    ])


def test_members_filter(archive):
    paths = {r["file_path"] for r in catalog.archive_members(archive).collect()}
    assert "Readme.txt" not in paths and "NET/" not in paths and "NET/ST8/g.txt" not in paths
    assert len(paths) == 7


def test_resolution_order_and_sources(archive):
    got = {r["station"]: (r["latitude"], r["longitude"], r["source"])
           for r in catalog.resolve_coordinates(archive).collect()}
    assert got["ST1"] == (14.0, 2.6, "header")
    assert got["ST2"] == (0.0, 0.0, "header")
    assert got["ST3"] == (45.25, 120.5, "metadata")
    assert got["Site7"] == (7.0, 13.5311, "metadata")  # the digit in the name is taken, as the heuristic does
    assert got["ST5"] == (9.5, 1.25, "pattern_match")
    assert got["ST6"] == (9.5, 1.25, "filename")
    assert "ST7" not in got


def test_rejects_keep_first_lines(archive):
    rejects = catalog.coordinate_rejects(archive).collect()
    assert [r["file_path"] for r in rejects] == ["NET/ST7/f_sm_u.stm"]
    assert rejects[0]["first_lines"] == ["no digits", "at all\r"]
    assert rejects[0]["issue"] == "no_coordinates_found"


def test_quality_filter_and_dedupe(archive, spark):
    resolved = catalog.resolve_coordinates(archive)
    kept = catalog.coordinate_quality_filter(resolved)
    assert resolved.count() - kept.count() == 1  # (0, 0) from a header is dropped
    doubled = kept.unionByName(kept.withColumn("member_no", F.col("member_no") + 100))
    deduped = catalog.dedupe_sensors(doubled)
    assert deduped.count() == kept.count()
    assert deduped.agg(F.max("member_no")).first()[0] < 100


def test_clean_names(spark):
    ids = spark.createDataFrame(
        [("a", 1, "MY_NET", " Station_One ", "x" * 30 + "_" + "y" * 30)],
        "archive string, member_no int, network string, station string, sensor string",
    )
    r = catalog.clean_names(ids).first()
    assert (r["network"], r["station"], r["sensor"]) == ("MY NET", "Station One", "x" * 30)


def test_simple_heuristic_runs_and_prefers_labels(archive):
    got = {r["station"]: (r["latitude"], r["longitude"]) for r in catalog.coords_simple(archive).collect()}
    # 'Latitude: 13.5' fills latitude, 'Longitude = 2.6' then fills longitude; the walk stops there.
    assert got["ST1"] == (13.5, 2.6)
    assert "ST7" not in got


def test_audit_distance_and_swap(spark):
    resolved = spark.createDataFrame(
        [("z", 1, "NET/S/a.stm", "N", "S", "a", 10.0, 20.0, "header"),
         ("z", 2, "NET\\S\\b.stm", "N", "S", "b", 20.0, 10.0, "header")],
        "archive string, member_no int, file_path string, network string, station string, sensor string, "
        "latitude double, longitude double, source string",
    )
    sensors = spark.createDataFrame(
        [(1, "e", "N", "S", "a", "sm", "NET\\S\\a.stm", 10.0, 20.0) + (None,) * 7,
         (2, "e", "N", "S", "b", "sm", "NET/S/b.stm", 10.0, 20.0) + (None,) * 7],
        SCHEMAS["sensors"],
    )
    got = {r["sensor_id"]: r for r in catalog.coordinate_audit(resolved, sensors).collect()}
    assert got[1]["distance_m"] == 0.0 and not got[1]["swapped"]
    assert got[2]["swapped"] and got[2]["distance_m"] > 1e6
