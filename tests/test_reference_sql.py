"""Each query with reference SQL returns the same rows as the SQL over the same tables."""

from __future__ import annotations

import pytest

from loam.plans import catalog, ground, jobs, moisture, satellite
from loam.plans.sql import reference_sql
from tests.conftest import assert_same_rows

QUERIES = {
    "daily_statistic": ground.daily_statistic,
    "daily_all_statistics": ground.daily_all_statistics,
    "daily_statistic_mask_before": ground.daily_statistic_mask_before,
    "calendar_spine": ground.calendar_spine,
    "dataset_overview": ground.dataset_overview,
    "list_networks": ground.list_networks,
    "long_series": ground.long_series,
    "sensor_summary": ground.sensor_summary,
    "quality_report": ground.quality_report,
    "pending_work": jobs.pending_work,
    "number_sensors": ground.number_sensors,
    "static_attributes": ground.static_attributes,
    "extended_attributes": ground.extended_attributes,
    "point_geometry": ground.point_geometry,
    "network_summary": ground.network_summary,
    "longitude_histogram": ground.longitude_histogram,
    "site_attributes": satellite.site_attributes,
    "bounding_box": satellite.bounding_box,
    "filter_optical_scenes": satellite.filter_optical_scenes,
    "filter_radar_scenes": satellite.filter_radar_scenes,
    "filter_radar_descending": satellite.filter_radar_descending,
    "optical_indices": satellite.optical_indices,
    "slope_aspect": satellite.slope_aspect,
    "scene_look_direction": satellite.scene_look_direction,
    "archive_members": catalog.archive_members,
    "path_identifiers": catalog.path_identifiers,
    "coords_from_filename": catalog.coords_from_filename,
    "coords_from_labels": catalog.coords_from_labels,
    "scenes_near_station": satellite.scenes_near_station,
    "sample_at_points": satellite.sample_at_points,
    "scenes_in_bbox": satellite.scenes_in_bbox,
    "first_scene": satellite.first_scene,
    "station_terrain": satellite.station_terrain,
    "optical_series": satellite.optical_series,
    "radar_backscatter": satellite.radar_backscatter,
    "site_rollup": jobs.site_rollup,
    "daily_extract": jobs.daily_extract,
    "readings_validation": ground.readings_validation,
    "clean_names": catalog.clean_names,
    "coords_from_data": catalog.coords_from_data,
    "coords_from_metadata": catalog.coords_from_metadata,
    "resolve_coordinates": catalog.resolve_coordinates,
    "coordinate_quality_filter": catalog.coordinate_quality_filter,
    "dedupe_sensors": catalog.dedupe_sensors,
    "sensor_catalog": catalog.sensor_catalog,
    "catalog_summary": catalog.catalog_summary,
    "top_networks": catalog.top_networks,
    "repeated_coordinates": catalog.repeated_coordinates,
    "longitude_artifacts": catalog.longitude_artifacts,
    "coordinate_source_counts": catalog.coordinate_source_counts,
    "coordinate_rejects": catalog.coordinate_rejects,
    "coordinate_audit": catalog.coordinate_audit,
    "gis_attribute_table": ground.gis_attribute_table,
    "summary_distribution": ground.summary_distribution,
    "daily_stats_long": ground.daily_stats_long,
    "run_summary": jobs.run_summary,
    "scan_observations": catalog.scan_observations,
    "radar_series": satellite.radar_series,
    "union_dates": satellite.union_dates,
    "align_dates": satellite.align_dates,
    "interpolate_gaps": satellite.interpolate_gaps,
    "site_aggregate": jobs.site_aggregate,
    "unpivot_wide": jobs.unpivot_wide,
    "satellite_extract": jobs.satellite_extract,
    "ground_satellite_matchup": satellite.ground_satellite_matchup,
    "coordinate_audit_summary": catalog.coordinate_audit_summary,
    "site_satellite_coverage": satellite.site_satellite_coverage,
    "sensor_outages": ground.sensor_outages,
    "period_statistics": ground.period_statistics,
    "monthly_anomalies": ground.monthly_anomalies,
    "multi_variable_extract": jobs.multi_variable_extract,
    "clean_readings": moisture.clean_readings,
    "root_zone_moisture": moisture.root_zone_moisture,
    "overpass_matchup": moisture.overpass_matchup,
}
ORDERED = {"station_series": ground.station_series}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_query_matches_reference_sql(spark, duck, sf001, name):
    assert assert_same_rows(ORDERED[name](spark, sf001), duck, reference_sql(name), ordered=True) > 0


@pytest.mark.parametrize("name", ["scan_observations", "first_scene", "optical_series", "readings_validation"])
def test_results_do_not_depend_on_the_session_time_zone(spark, duck, sf001, name):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_rows(QUERIES[name](spark, sf001), duck, reference_sql(name))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
