"""Sites: sensors merged by exact coordinate, their attributes, boxes and daily roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loam.functions.geometry import wkt_point
from loam.operators.daily import (
    daily_aggregates, masked_daily, members_with_spans, network_members, soil_moisture_rows, spread,
)

SITE_KEY = ("continent", "network", "longitude", "latitude")
# Per-site aggregates across the sensors of a site (std is the sample deviation).
SITE_AGGREGATES = ("mean", "min", "max", "median", "std")
SITE_ATTRIBUTE_COLUMNS = (
    "station", "sensor_name", "elevation", "depth_from", "depth_to", "clay_fraction",
    "sand_fraction", "silt_fraction", "organic_carbon",
)


def located_sensors(sensors: DataFrame) -> DataFrame:
    """Sensors with both coordinates; a NULL coordinate cannot define a site."""
    return sensors.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def site_attributes(sensors: DataFrame) -> DataFrame:
    """Per site, the first non-NULL value of each attribute in ``sensor_id`` order.

    ``min_by(c, when(c IS NOT NULL, sensor_id))`` skips NULLs column by column,
    so a site row may mix sensors - deliberately, as the exports do.
    """
    sid = F.col("sensor_id")
    firsts = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), sid)).alias(c) for c in SITE_ATTRIBUTE_COLUMNS]
    out = located_sensors(sensors).groupBy(*SITE_KEY).agg(
        F.min(sid).alias("first_sensor_id"), F.count(F.lit(1)).alias("n_sensors"), *firsts
    )
    return out.select(
        *SITE_KEY, "first_sensor_id", "n_sensors", *SITE_ATTRIBUTE_COLUMNS,
        wkt_point(F.col("longitude"), F.col("latitude")).alias("geometry"),
    )


def site_list(sensors: DataFrame) -> DataFrame:
    """Distinct sites with their station name, the input of the satellite jobs."""
    return site_attributes(sensors).select(*SITE_KEY, "station")


def bounding_box(sites: DataFrame) -> DataFrame:
    """Coordinate box of each network's sites (placeholders included, as stored)."""
    return sites.groupBy("continent", "network").agg(
        F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"),
        F.count(F.lit(1)).alias("n_sites"),
    )


def _combined(rows: DataFrame, key, statistics, aggregates, *more) -> DataFrame:
    """Every statistic x site aggregate of ``rows`` by ``key``, in columns named ``statistic|aggregate``."""
    funcs = {
        "mean": F.avg, "min": F.min, "max": F.max, "median": F.median, "std": F.stddev_samp,
    }
    return rows.groupBy(*key).agg(*more, *[funcs[a](F.col(s)).alias(f"{s}|{a}") for s in statistics for a in aggregates])


def _by_unit(wide: DataFrame, statistics, aggregates, *keep: str) -> DataFrame:
    """One row for each statistic and site aggregate of a site and day."""
    long = wide.unpivot([*SITE_KEY, *keep, "date", "n_sensors"], [f"{s}|{a}" for s in statistics for a in aggregates],
                        "unit", "value")
    return long.select(
        F.substring_index("unit", "|", 1).alias("statistic"),
        F.substring_index("unit", "|", -1).alias("aggregate"),
        *SITE_KEY, *keep, "date", "value", "n_sensors",
    )


def site_rollup(daily: DataFrame, sensors: DataFrame, statistics, aggregates=SITE_AGGREGATES) -> DataFrame:
    """Combine the daily values of the sensors sharing a site.

    ``daily`` holds one row per ``(continent, network, sensor_id, date)`` with
    one column per statistic (NULL where the day has no valid value).  All
    statistic x aggregate combinations are computed in a single aggregation
    keyed by site and day, then unpivoted.  No range mask is applied again.
    """
    coords = located_sensors(sensors).select("sensor_id", "longitude", "latitude")
    wide = _combined(daily.join(coords, "sensor_id"), [*SITE_KEY, "date"], statistics, aggregates,
                     F.count(F.lit(1)).alias("n_sensors"))
    return _by_unit(wide, statistics, aggregates)


def calendar_rollup(readings: DataFrame, sensors: DataFrame, statistics, aggregates=SITE_AGGREGATES, attributes=()) -> DataFrame:
    """:func:`site_rollup` of the masked daily statistics on every day of the network's calendar.

    Only observed days are combined.  The calendar is laid out by site, not by sensor, and as each sensor
    of a site has every day of it, ``n_sensors`` is the same on all.  ``attributes`` are columns of
    :func:`site_attributes` to add.
    """
    rows = soil_moisture_rows(readings)
    coords = located_sensors(sensors).select("sensor_id", "longitude", "latitude")
    members = members_with_spans(network_members(rows, sensors)).join(coords, "sensor_id")
    # Fields of a struct are equal when both are NULL, as in a grouping.
    site = F.struct(*SITE_KEY)
    # Every sensor with daily values is a member, so its site comes from the sensor table without another pass over the readings.
    observed = masked_daily(daily_aggregates(rows), statistics).join(
        sensors.select("sensor_id", "continent", "network"), "sensor_id").join(coords, "sensor_id").withColumn("site", site)
    places = members.groupBy(*SITE_KEY).agg(
        F.count(F.lit(1)).alias("n_sensors"), F.min("net_first").alias("net_first"), F.max("net_last").alias("net_last"))
    if attributes:
        places = places.join(site_attributes(sensors).select(*SITE_KEY, *attributes), list(SITE_KEY))
    calendar = spread(places, *SITE_KEY).select(
        site.alias("site"), "n_sensors", *attributes, F.explode(F.sequence("net_first", "net_last")).alias("date"))
    wide = calendar.join(_combined(observed, ["site", "date"], statistics, aggregates), ["site", "date"], "left")
    return _by_unit(wide.select("site.*", *[c for c in wide.columns if c != "site"]), statistics, aggregates, *attributes)


#: Days need so many sites and so wet an average to compare sites; ranked sites need so many days.
LEAST_SITES, LEAST_AVERAGE, LEAST_DAYS = 3, 0.001, 30


def representative_sites(rolled: DataFrame) -> DataFrame:
    """How closely each site follows its network's average: mean and spread of its relative difference, and its position.

    ``rolled`` has one ``value`` for each site and date.  The site with the smallest root of both squares comes first.
    """
    same_day = Window.partitionBy("continent", "network", "date")
    compared = rolled.where("value is not null").select(
        *SITE_KEY, "value", F.avg("value").over(same_day).alias("average"), F.count("*").over(same_day).alias("sites")).where(
        (F.col("sites") >= LEAST_SITES) & (F.col("average") >= LEAST_AVERAGE))
    difference = (F.col("value") - F.col("average")) / F.col("average")
    scored = compared.groupBy(*SITE_KEY).agg(
        F.count("*").alias("days"), F.avg(difference).alias("bias"), F.stddev_pop(difference).alias("spread")).withColumn(
        "score", F.hypot("bias", "spread"))
    ranked = F.col("days") >= LEAST_DAYS
    order = Window.partitionBy("continent", "network", ranked).orderBy("score", "longitude", "latitude")
    return scored.withColumn("position", F.when(ranked, F.row_number().over(order)))
