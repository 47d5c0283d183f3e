"""Per-sensor and per-network quality summaries, long series and overviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.functions.geometry import wkt_point
from loam.functions.soil import is_valid
from loam.operators.attributes import UNKNOWN, extended_attributes
from loam.operators.daily import (
    daily_aggregates,
    members_with_spans,
    network_members,
    soil_moisture_rows,
)


def dataset_overview(readings: DataFrame) -> DataFrame:
    """Size and time extent of each network's soil-moisture observations.

    Rows are counted per time point first, so the distinct time points are plain rows afterwards; the sensors
    come from a pass that leaves one row for each of them.
    """
    rows = soil_moisture_rows(readings)
    network = ["continent", "network"]
    points = rows.select(*network, "sensor_id", "ts", "value").distinct().groupBy(*network, "ts").agg(F.count("*").alias("n"))
    per_network = points.groupBy(*network).agg(
        F.sum("n").alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("time_points"))
    sensors = rows.select(*network, "sensor_id").distinct().groupBy(*network).agg(F.count("sensor_id").alias("sensors"))
    return per_network.join(sensors, network).select(
        *network, "sensors", "rows", "first_ts", "last_ts", "time_points",
        F.to_date("first_ts").alias("first_date"),
        F.to_date("last_ts").alias("last_date"),
        (F.datediff(F.to_date("last_ts"), F.to_date("first_ts")) + 1).cast("int").alias("span_days"),
    )


def list_networks(readings: DataFrame) -> DataFrame:
    """Distinct networks per continent with their sensor and row counts, any variable."""
    return readings.groupBy("continent", "network").agg(
        F.countDistinct("sensor_id").alias("sensors"), F.count(F.lit(1)).alias("rows")
    )


def sensor_summary(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Statistics of each sensor's valid daily means and its coverage of the network span.

    The spine never needs to be materialised: empty days are the span length
    minus the days with a valid mean.  One aggregation per sensor follows the
    daily aggregation; the network spans are a small table joined by key.
    """
    rows = soil_moisture_rows(readings)
    daily = daily_aggregates(rows)
    members = members_with_spans(network_members(rows, sensors))
    # Each (network, sensor) of the spine sees the sensor's daily means inside the network's span.
    per_day = members.join(daily.select("sensor_id", "date", "mean"), "sensor_id").where(
        F.col("date").between(F.col("net_first"), F.col("net_last"))
    )
    valid = F.when(is_valid(F.col("mean")), F.col("mean"))
    per_sensor = per_day.groupBy("continent", "network", "sensor_id", "span_days").agg(
        F.avg(valid).alias("sm_mean"),
        F.stddev_pop(valid).alias("sm_std"),
        F.min(valid).alias("sm_min"),
        F.max(valid).alias("sm_max"),
        F.median(valid).alias("sm_median"),
        F.count(valid).alias("data_count"),
        F.min("mean").alias("original_range_min"),
        F.max("mean").alias("original_range_max"),
    )
    attrs = sensors.select("sensor_id", "station", "sensor_name", "latitude", "longitude")
    out = per_sensor.join(attrs, "sensor_id")
    return out.select(
        "sensor_id", "continent", "network", "station", "sensor_name", "latitude", "longitude",
        "sm_mean", "sm_std", "sm_min", "sm_max", "sm_median", "data_count",
        (F.lit(100.0) * F.col("data_count") / F.col("span_days")).alias("data_coverage"),
        (F.col("span_days") - F.col("data_count")).alias("invalid_count"),
        "original_range_min", "original_range_max", "span_days",
    )


SENSOR_SUMMARY_COLUMNS = (
    "sensor_id", "network", "station", "sensor_name", "latitude", "longitude", "sm_mean", "sm_std",
    "sm_min", "sm_max", "sm_median", "data_count", "data_coverage", "invalid_count",
    "original_range_min", "original_range_max",
)


def quality_report(summary: DataFrame, coverage_threshold: float = 50.0) -> DataFrame:
    """Per-network totals of the sensor summary."""
    return summary.groupBy("continent", "network").agg(
        F.count(F.lit(1)).alias("sensors"),
        F.sum("invalid_count").alias("total_invalid"),
        F.avg("data_coverage").alias("mean_coverage"),
        F.count_if(F.col("data_coverage") > coverage_threshold).alias("sensors_above_50"),
        F.min("original_range_min").alias("original_min"),
        F.max("original_range_max").alias("original_max"),
        F.min("sm_min").alias("cleaned_min"),
        F.max("sm_max").alias("cleaned_max"),
        F.sum("data_count").alias("valid_days"),
        F.sum(F.col("data_count") + F.col("invalid_count")).alias("total_days"),
    )


def network_summary(summary: DataFrame, sensors: DataFrame) -> DataFrame:
    """One overview row across all networks."""
    extra = sensors.select("sensor_id", "continent", "network", "elevation", "depth_from", "depth_to")
    df = summary.join(extra, ["sensor_id", "continent", "network"], "left")
    return df.agg(
        F.count_distinct("continent", "network").alias("networks"),
        F.count_distinct("continent", "network", "station").alias("stations"),
        F.count(F.lit(1)).alias("sensors"),
        F.min("latitude").alias("lat_min"), F.max("latitude").alias("lat_max"),
        F.min("longitude").alias("lon_min"), F.max("longitude").alias("lon_max"),
        F.min("elevation").alias("elev_min"), F.max("elevation").alias("elev_max"),
        F.min("depth_from").alias("depth_min"), F.max("depth_to").alias("depth_max"),
        F.min("sm_mean").alias("sm_mean_min"), F.max("sm_mean").alias("sm_mean_max"),
    )


# Column names shortened to ten characters for GIS attribute tables.
GIS_RENAMES = {
    "sensor_name": "sensor_nm",
    "latitude": "lat",
    "longitude": "lon",
    "clay_fraction": "clay_frac",
    "sand_fraction": "sand_frac",
    "silt_fraction": "silt_frac",
    "organic_carbon": "org_carbon",
    "data_coverage": "data_cov",
    "invalid_count": "invalid_ct",
    "original_range_min": "orig_min",
    "original_range_max": "orig_max",
}
GIS_COLUMNS = (
    "sensor_id", "network", "station", "sensor_name", "latitude", "longitude", "elevation",
    "depth_from", "depth_to", "clay_fraction", "sand_fraction", "silt_fraction", "organic_carbon",
    "sm_mean", "sm_std", "sm_min", "sm_max", "sm_median", "data_count", "data_coverage",
    "invalid_count", "original_range_min", "original_range_max",
)


def gis_attribute_table(summary: DataFrame, sensors: DataFrame) -> DataFrame:
    """The sensor summary with GIS-safe column names and a WKT point."""
    extra = sensors.select(
        "sensor_id", "continent", "network", "elevation", "depth_from", "depth_to",
        "clay_fraction", "sand_fraction", "silt_fraction", "organic_carbon",
    )
    df = summary.join(extra, ["sensor_id", "continent", "network"], "left").select(*GIS_COLUMNS)
    names = [GIS_RENAMES.get(c, c) for c in GIS_COLUMNS]
    too_long = [n for n in names if len(n) > 10]
    if len(set(names)) != len(names) or too_long:
        raise ValueError(f"GIS column names collide or exceed ten characters: {names}")
    df = df.withColumnsRenamed(GIS_RENAMES)
    return df.withColumn("geometry", wkt_point(F.col("lon"), F.col("lat")))


def long_series(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Every non-missing unmasked daily mean with the sensor's identity and location."""
    daily = daily_aggregates(soil_moisture_rows(readings)).where(F.col("mean").isNotNull())
    attrs = sensors.select("sensor_id", "network", "station", "latitude", "longitude")
    return daily.join(attrs, "sensor_id").select(
        "sensor_id", "network", "station", "date",
        F.col("mean").alias("soil_moisture"), "latitude", "longitude",
    )


def station_series(series: DataFrame, sensor_id: int, n: int | None = None) -> DataFrame:
    """One sensor's series in date order, optionally only its first ``n`` rows."""
    out = series.where(F.col("sensor_id") == F.lit(sensor_id)).select("sensor_id", "date", "soil_moisture")
    out = out.orderBy("date")
    return out.limit(n) if n is not None else out


def daily_stats_long(readings: DataFrame, metadata: DataFrame, sensors: DataFrame) -> DataFrame:
    """Unmasked daily mean, max, min and sample std with extended metadata attributes."""
    daily = daily_aggregates(soil_moisture_rows(readings)).where(F.col("n_values") > 0)
    texts = ("climate_KG", "lc_2010", "instrument")
    meta = extended_attributes(metadata.select("sensor_id").distinct(), metadata).select(
        "sensor_id", *texts, "clay_fraction", "sand_fraction"
    )
    attrs = sensors.select("sensor_id", "network", "station", "latitude", "longitude")
    return daily.join(attrs, "sensor_id", "left").join(meta, "sensor_id", "left").select(
        "sensor_id", "date", "mean", "max", "min", F.col("std_sample").alias("std"),
        "network", "station", "latitude", "longitude",
        *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) for c in texts], "clay_fraction", "sand_fraction",
    )


def longitude_histogram(sensors: DataFrame, bins: int = 100) -> DataFrame:
    """Counts of non-NULL longitudes in ``bins`` equal bins; the last bin is closed.

    The range is a scalar subquery, so every row sees ``lo``/``hi`` without a
    join; the bin list is generated from the one-row range and left-joined to
    the counts so that empty bins appear.
    """
    lon = sensors.where(F.col("longitude").isNotNull()).select("longitude")
    lo = lon.select(F.min("longitude")).scalar()
    hi = lon.select(F.max("longitude")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    raw_bin = F.floor((F.col("longitude") - lo) / width)
    bin_col = F.when(hi == lo, F.lit(0)).otherwise(F.least(raw_bin, F.lit(bins - 1))).cast("int")
    counts = lon.select(bin_col.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    edges = (
        lon.agg(F.min("longitude").alias("lo"), F.max("longitude").alias("hi"))
        .select("lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
        .select(
            "bin",
            (F.col("lo") + F.col("bin") * ((F.col("hi") - F.col("lo")) / F.lit(float(bins)))).alias("bin_lo"),
            (F.col("lo") + (F.col("bin") + 1) * ((F.col("hi") - F.col("lo")) / F.lit(float(bins)))).alias("bin_hi"),
        )
    )
    return edges.join(counts, "bin", "left").select(
        F.col("bin").cast("int"), "bin_lo", "bin_hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def summary_distribution(summary: DataFrame, measures=("sm_mean", "sm_std")) -> DataFrame:
    """Box-plot figures per measure: quartiles, 1.5 IQR whiskers and outlier count."""
    long = summary.unpivot([], list(measures), "measure", "value").where(F.col("value").isNotNull())
    quart = long.groupBy("measure").agg(
        F.percentile(F.col("value"), [0.25, 0.5, 0.75]).alias("q"), F.count(F.lit(1)).alias("n")
    ).select(
        "measure", "n",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi_fence = F.col("q3") + F.lit(1.5) * F.col("iqr")
    v = F.col("value")
    # A value lies outside the whiskers exactly when it lies outside the fences.
    whiskers = long.join(quart, "measure").groupBy("measure").agg(
        F.min(F.when(v >= lo_fence, v)).alias("whisker_lo"),
        F.max(F.when(v <= hi_fence, v)).alias("whisker_hi"),
        F.count_if((v < lo_fence) | (v > hi_fence)).alias("outliers"),
    )
    return quart.join(whiskers, "measure").select(
        "measure", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "outliers"
    )
