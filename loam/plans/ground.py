"""Ground-station queries: daily statistics, coverage and quality summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loam.operators import attributes, daily, periods, quality
from loam.sources.tables import Tables


def daily_statistic(spark: SparkSession, root: str, statistic: str = "mean") -> DataFrame:
    """One masked daily statistic per soil-moisture sensor and observed day."""
    return daily.daily_statistic(Tables(spark, root).readings, statistic)


def sensor_outages(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days without a valid daily mean between two valid days."""
    return periods.sensor_outages(daily_statistic(spark, root))


def period_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Weekly and monthly statistics of each sensor's daily means, percentiles included."""
    return periods.period_statistics(daily_statistic(spark, root))


def monthly_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """How unusually wet or dry each month was at each sensor."""
    return periods.monthly_anomalies(daily_statistic(spark, root))


def daily_all_statistics(spark: SparkSession, root: str) -> DataFrame:
    """All six masked daily statistics per sensor-day, computed in one pass."""
    return daily.daily_all_statistics(Tables(spark, root).readings)


def daily_statistic_mask_before(spark: SparkSession, root: str) -> DataFrame:
    """Daily statistics over valid readings only, with valid and total row counts."""
    return daily.daily_statistics_mask_before(Tables(spark, root).readings)


def approx_daily_median(spark: SparkSession, root: str) -> DataFrame:
    """Bounded-memory daily median for large, skewed sensors."""
    return daily.approx_daily_median(Tables(spark, root).readings)


def calendar_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every sensor on every day of its network's span, with the masked daily mean."""
    return daily.calendar_spine_mean(Tables(spark, root).readings)


def daily_stats_long(spark: SparkSession, root: str) -> DataFrame:
    """Unmasked daily mean/max/min/sample std with metadata attributes."""
    t = Tables(spark, root)
    return quality.daily_stats_long(t.readings, t.sensor_metadata, t.sensors)


def long_series(spark: SparkSession, root: str) -> DataFrame:
    """Every non-missing unmasked daily mean with sensor identity and location."""
    t = Tables(spark, root)
    return quality.long_series(t.readings, t.sensors)


def station_series(spark: SparkSession, root: str, sensor_id: int = 1000000, n: int | None = None) -> DataFrame:
    """One sensor's daily mean series in date order."""
    t = Tables(spark, root)
    return quality.station_series(quality.long_series(t.readings, t.sensors), sensor_id, n)


def sensor_summary_full(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.sensor_summary(t.readings, t.sensors)


def sensor_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: statistics of valid daily means and coverage of the network span."""
    return sensor_summary_full(spark, root).select(*quality.SENSOR_SUMMARY_COLUMNS)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per network totals of the sensor summary."""
    return quality.quality_report(sensor_summary_full(spark, root))


def network_summary(spark: SparkSession, root: str) -> DataFrame:
    """One overview row across all networks."""
    return quality.network_summary(sensor_summary_full(spark, root), Tables(spark, root).sensors)


def gis_attribute_table(spark: SparkSession, root: str) -> DataFrame:
    """Sensor summary with ten-character column names and a WKT point."""
    return quality.gis_attribute_table(sensor_summary_full(spark, root), Tables(spark, root).sensors)


def summary_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot figures of per-sensor mean and standard deviation."""
    return quality.summary_distribution(sensor_summary_full(spark, root))


def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per network: sensors, time extent and distinct time points of soil-moisture rows."""
    return quality.dataset_overview(Tables(spark, root).readings)


def list_networks(spark: SparkSession, root: str) -> DataFrame:
    """Distinct networks per continent with sensor and row counts."""
    return quality.list_networks(Tables(spark, root).readings)


def longitude_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Sensor longitudes in 100 equal bins."""
    return quality.longitude_histogram(Tables(spark, root).sensors)


def number_sensors(spark: SparkSession, root: str) -> DataFrame:
    """0-based position of each sensor within its network by file path."""
    return attributes.number_sensors(Tables(spark, root).sensors)


def static_attributes(spark: SparkSession, root: str) -> DataFrame:
    """The thirteen static columns per sensor."""
    return attributes.static_attributes(Tables(spark, root).sensors)


def extended_attributes(spark: SparkSession, root: str) -> DataFrame:
    """The sixteen metadata attributes per sensor."""
    t = Tables(spark, root)
    return attributes.extended_attributes(t.sensors, t.sensor_metadata)


def point_geometry(spark: SparkSession, root: str) -> DataFrame:
    """A WKT point per located sensor."""
    return attributes.point_geometry(Tables(spark, root).sensors)


def readings_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every reading line classified as ok or as its first problem."""
    from loam.operators.validation import readings_validation as validate

    t = Tables(spark, root)
    return validate(t.readings, t.sensors).select(
        "sensor_id", "ts", "value", "received_at", "occurrence", "issue", "late"
    )


def spine_values(readings: DataFrame, sensors: DataFrame, statistics=daily.EXTRACT_STATISTICS) -> DataFrame:
    """Masked daily statistics (wide) on the network calendar, for sensors known to the sensor table."""
    return daily.daily_on_spine(readings, statistics, masked=True, sensors=sensors)
