"""Plan shape: spatial pairing uses equi-joins, hot paths stay in the JVM, scans are pruned."""

from __future__ import annotations

import pytest

from loam.plans import catalog, ground, jobs, satellite


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    satellite.scenes_near_station, satellite.sample_at_points, satellite.optical_series, satellite.radar_series,
])
def test_spatial_pairing_has_no_nested_loop(spark, sf001, query):
    plan = physical(query(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("query", [
    ground.daily_all_statistics, ground.sensor_summary, jobs.daily_extract, jobs.site_rollup,
    satellite.optical_series, satellite.radar_backscatter, catalog.resolve_coordinates,
])
def test_no_python_evaluation(spark, sf001, query):
    plan = physical(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_daily_statistics_remove_copies_before_the_shuffle(spark, sf001):
    plan = physical(ground.daily_all_statistics(spark, sf001))
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    # Each exchange sits on a partial aggregate (map-side combine), never on the raw scan.
    for i in exchanges:
        assert "Aggregate" in lines[i + 1]


def test_readings_scan_is_pruned(spark, sf001):
    plan = physical(ground.daily_statistic(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "variable" in line][0]
    for unused in ("quality_flag", "provider_flag", "received_at", "continent"):
        assert unused not in scan.split("Batched")[0]


def test_no_nested_loop_joins(spark, sf001):
    for query in (satellite.scenes_in_bbox, ground.daily_all_statistics, jobs.daily_extract, jobs.site_rollup, ground.readings_validation):
        assert "NestedLoopJoin" not in physical(query(spark, sf001))


@pytest.mark.parametrize("query", [catalog.resolve_coordinates, catalog.coordinate_rejects, catalog.coords_simple])
def test_archive_lines_are_read_once(spark, sf001, query):
    assert physical(query(spark, sf001)).split("== Initial Plan ==")[0].count("FileScan parquet") == 1


def test_terrain_cells_are_dealt_out_once(spark, sf001):
    assert physical(satellite.slope_aspect(spark, sf001)).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("query", [jobs.site_rollup, jobs.site_aggregate])
def test_sites_combine_observed_days_only(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    lines = [line for line in plan.splitlines() if line.strip()]
    depth = [next(i for i, c in enumerate(line) if c.isalpha()) for line in lines]
    calendar = next(i for i, line in enumerate(lines) if "Generate explode(sequence" in line)
    above = [i for i in range(calendar) if all(depth[i] < d for d in depth[i + 1:calendar + 1])]
    assert above and not any("Aggregate" in lines[i] for i in above)


@pytest.mark.parametrize("query", [catalog.scan_observations, catalog.scan_rejects])
def test_station_lines_are_split_once(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1 and plan.count("regexp_replace(") == 1
