"""Sensor catalog queries over archive text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loam.operators import catalog
from loam.sources import archives
from loam.sources.tables import Tables


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).file_lines


def archive_members(spark: SparkSession, root: str) -> DataFrame:
    """Station members of every archive with their line counts."""
    return catalog.archive_members(_lines(spark, root))


def scan_observations(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings parsed from the data lines of station files."""
    observations, _ = archives.scan_observations(_lines(spark, root))
    return observations


def scan_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines of station files that are neither data, blank nor comments."""
    _, rejects = archives.scan_observations(_lines(spark, root))
    return rejects


def path_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Network, station and sensor names from member paths."""
    return catalog.path_identifiers(catalog.archive_members(_lines(spark, root)))


def clean_names(spark: SparkSession, root: str) -> DataFrame:
    """Tidied network, station and sensor names."""
    return catalog.clean_names(path_identifiers(spark, root))


def _strategy(spark: SparkSession, root: str, source: str) -> DataFrame:
    return catalog.strategy_result(catalog.coordinate_candidates(_lines(spark, root)), source)


def coords_from_labels(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates from labelled header lines."""
    return _strategy(spark, root, "header")


def coords_from_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates from the first metadata-like line with a valid pair."""
    return _strategy(spark, root, "metadata")


def coords_from_data(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates from the first early data line forming a valid pair."""
    return _strategy(spark, root, "pattern_match")


def coords_from_filename(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates from the first NUM_NUM of the base name."""
    return _strategy(spark, root, "filename")


def resolve_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Each member's coordinates from the first strategy that finds them."""
    return catalog.resolve_coordinates(_lines(spark, root))


def coordinate_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Members without coordinates, with their first ten lines."""
    return catalog.coordinate_rejects(_lines(spark, root))


def coords_simple(spark: SparkSession, root: str) -> DataFrame:
    """The earlier, looser coordinate heuristic."""
    return catalog.coords_simple(_lines(spark, root))


def coordinate_quality_filter(spark: SparkSession, root: str) -> DataFrame:
    """Recovered coordinates without zero or equal values."""
    return catalog.coordinate_quality_filter(resolve_coordinates(spark, root)).select(
        "archive", "member_no", "network", "station", "sensor", "latitude", "longitude", "source"
    )


def dedupe_sensors(spark: SparkSession, root: str) -> DataFrame:
    """One catalog row per sensor, station, network and exact coordinate."""
    return catalog.dedupe_sensors(coordinate_quality_filter(spark, root))


def repeated_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Exact coordinates shared by more than ten rows, first five."""
    return catalog.repeated_coordinates(resolve_coordinates(spark, root))


def longitude_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Rounded longitudes shared by more than twenty rows, top five."""
    return catalog.longitude_artifacts(resolve_coordinates(spark, root))


def coordinate_source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows supplied by each recovery strategy."""
    return catalog.coordinate_source_counts(resolve_coordinates(spark, root))


def catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    """Final catalog counts and coordinate ranges."""
    return catalog.catalog_summary(dedupe_sensors(spark, root))


def top_networks(spark: SparkSession, root: str) -> DataFrame:
    """The five networks with the most catalog sensors."""
    return catalog.top_networks(dedupe_sensors(spark, root))


def sensor_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated sensor points with WKT geometry."""
    return catalog.sensor_points(dedupe_sensors(spark, root))


def coordinate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Recovered against tabulated coordinates: distance and swap check."""
    return catalog.coordinate_audit(resolve_coordinates(spark, root), Tables(spark, root).sensors)


def coordinate_audit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per network: how far recovered coordinates are from the sensor table, and how many are swapped."""
    t = Tables(spark, root)
    return catalog.coordinate_audit_summary(catalog.coordinate_audit(resolve_coordinates(spark, root), t.sensors), t.sensors)
