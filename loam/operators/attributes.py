"""Sensor attributes: static columns, key/value metadata, numbering and points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loam.functions.geometry import wkt_point
from loam.functions.numbers import parse_plain_decimal
from loam.functions.soil import strip_ws

# The thirteen static columns placed beside every daily table, in export order.
STATIC_COLUMNS = (
    "sensor_id", "network", "station", "sensor_name", "latitude", "longitude",
    "elevation", "depth_from", "depth_to", "clay_fraction", "sand_fraction",
    "silt_fraction", "organic_carbon",
)
STATIC_NUMERIC = (
    "elevation", "depth_from", "depth_to", "clay_fraction", "sand_fraction",
    "silt_fraction", "organic_carbon",
)
# Network name used when a sensor table has no network column at all.
DEFAULT_NETWORK = "AMMA-CATCH"

# Metadata keys kept as text ('Unknown' when missing) and as numbers (NULL when missing).
TEXT_METADATA_KEYS = (
    "climate_KG", "climate_insitu", "instrument", "lc_2000", "lc_2005", "lc_2010",
    "lc_insitu", "variable", "timerange_from", "timerange_to",
)
NUMERIC_METADATA_KEYS = (
    "clay_fraction", "sand_fraction", "silt_fraction", "organic_carbon", "saturation", "elevation",
)
UNKNOWN = "Unknown"


def normalized_path(path):
    """File path with backslashes turned into slashes."""
    return F.translate(path, "\\", "/")


def number_sensors(sensors: DataFrame) -> DataFrame:
    """0-based position of each sensor within its ``(continent, network)``.

    Ordered by the slash-normalised file path in binary order, ties by
    ``sensor_id``.  The window is partitioned by network over the sensor
    dimension table, whose size is bounded by the station inventory.
    """
    w = Window.partitionBy("continent", "network").orderBy(normalized_path(F.col("file_path")), "sensor_id")
    return sensors.select(
        "sensor_id", "continent", "network", (F.row_number().over(w) - 1).cast("int").alias("position")
    )


def static_attributes(sensors: DataFrame, default_network: str = DEFAULT_NETWORK) -> DataFrame:
    """The thirteen static columns, with defaults only for columns that are absent altogether."""
    cols = set(sensors.columns)
    for required in ("latitude", "longitude"):
        if required not in cols:
            raise ValueError(f"sensor table has no {required} column")
    df = sensors
    if "station" not in cols or "sensor_name" not in cols:
        part = [c for c in ("continent", "network") if c in cols]
        order = [normalized_path(F.col("file_path"))] if "file_path" in cols else []
        w = Window.partitionBy(*part).orderBy(*order, "sensor_id")
        df = df.withColumn("_position", F.row_number().over(w) - 1)
    out = []
    for c in STATIC_COLUMNS:
        if c in cols:
            out.append(F.col(c))
        elif c == "network":
            out.append(F.lit(default_network).alias(c))
        elif c == "station":
            out.append(F.concat(F.lit("Station_"), F.col("_position").cast("string")).alias(c))
        elif c == "sensor_name":
            out.append(F.concat(F.lit("Sensor_"), F.col("_position").cast("string")).alias(c))
        else:
            out.append(F.lit(None).cast("double").alias(c))
    return df.select(*out)


def extended_attributes(sensors: DataFrame, metadata: DataFrame) -> DataFrame:
    """One row per sensor with the sixteen metadata attributes.

    Each key takes the value of its line with the smallest ``seq``
    (``min_by`` ignores rows whose ordering is NULL, so one conditional
    aggregate per key does the pivot in a single pass).
    """
    keys = TEXT_METADATA_KEYS + NUMERIC_METADATA_KEYS
    per_key = [
        F.min_by(F.col("val"), F.when(F.col("key") == k, F.col("seq"))).alias(f"_{k}") for k in keys
    ]
    meta = metadata.where(F.col("key").isin(*keys)).groupBy("sensor_id").agg(*per_key)
    out = [F.coalesce(F.col(f"_{k}"), F.lit(UNKNOWN)).alias(k) for k in TEXT_METADATA_KEYS]
    out += [parse_plain_decimal(strip_ws(F.col(f"_{k}"))).alias(k) for k in NUMERIC_METADATA_KEYS]
    return sensors.select("sensor_id").join(meta, "sensor_id", "left").select("sensor_id", *out)


def metadata_map(metadata: DataFrame) -> DataFrame:
    """Each sensor's metadata as one ``map<key, val>`` (first line by ``seq`` per key).

    Look values up with ``try_element_at(meta, lit(key))``; repeated lines and
    keys collapse to their first occurrence.
    """
    firsts = metadata.groupBy("sensor_id", "key").agg(F.min_by("val", "seq").alias("val"))
    return firsts.groupBy("sensor_id").agg(F.map_from_entries(F.collect_list(F.struct("key", "val"))).alias("meta"))


def point_geometry(sensors: DataFrame) -> DataFrame:
    """A WKT point per sensor with both coordinates; x = longitude, y = latitude."""
    return sensors.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "sensor_id",
        F.col("longitude").alias("x"),
        F.col("latitude").alias("y"),
        wkt_point(F.col("longitude"), F.col("latitude")).alias("wkt"),
    )

