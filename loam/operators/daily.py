"""Daily statistics of soil-moisture sensors.

Two aggregations, each with map-side partial aggregation: the first removes
repeated deliveries (copies collapse before the shuffle, however many there
are), the second computes every statistic of a sensor-day in one ``groupBy``.
A hot sensor spreads over its days, so no task holds more than one sensor-day
group, whose size is bounded by the logger cadence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loam.functions.soil import is_soil_moisture, mask_invalid, nan_to_null

# Daily statistics offered, in the order used for unpivoted output.
STATISTICS = ("mean", "median", "min", "max", "sum", "std")
# The five statistics the extraction jobs write (sum is excluded there).
EXTRACT_STATISTICS = ("mean", "max", "min", "std", "median")


def check_statistic(statistic: str) -> str:
    if statistic not in STATISTICS:
        raise ValueError(f"unknown statistic {statistic!r}; expected one of {', '.join(STATISTICS)}")
    return statistic


def soil_moisture_rows(readings: DataFrame) -> DataFrame:
    """Soil-moisture readings with NaN as NULL and the logger-clock calendar date."""
    return readings.where(is_soil_moisture(F.col("variable"))).select(
        "sensor_id", "continent", "network", "ts",
        nan_to_null(F.col("value")).alias("value"),
        F.to_date("ts").alias("date"),
    )


def distinct_readings(rows: DataFrame) -> DataFrame:
    """Rows equal in ``sensor_id, ts, value`` count once: ``(sensor_id, date, ts, value)``.

    Written as an aggregation so Spark removes copies on the map side before
    the shuffle: a line delivered a million times costs one row of shuffle
    per task, and the distinct keys spread over all partitions.
    """
    return rows.select("sensor_id", "date", "ts", "value").distinct()


def daily_aggregates(rows: DataFrame) -> DataFrame:
    """Unmasked statistics per ``(sensor_id, date)`` over non-NULL values.

    ``std`` is the population deviation (0 for one value); ``std_sample`` is the
    sample deviation (NULL for one value); ``median`` interpolates between the
    middle two values of an even count.
    """
    v = F.col("value")
    aggs = [
        F.avg(v).alias("mean"),
        F.median(v).alias("median"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.sum(v).alias("sum"),
        F.stddev_pop(v).alias("std"),
        F.stddev_samp(v).alias("std_sample"),
        F.count(v).alias("n_values"),
        F.count(F.lit(1)).alias("n_rows"),
    ]
    return distinct_readings(rows).groupBy("sensor_id", "date").agg(*aggs)


def masked_daily(daily: DataFrame, statistics=STATISTICS) -> DataFrame:
    """Mask each statistic on its own after aggregation (one -9999 nulls that day's mean)."""
    return daily.select("sensor_id", "date", *[mask_invalid(F.col(s)).alias(s) for s in statistics])


def unpivot_statistics(wide: DataFrame, statistics=STATISTICS, ids=("sensor_id", "date")) -> DataFrame:
    return wide.unpivot(list(ids), list(statistics), "statistic", "value")


def daily_statistic(readings: DataFrame, statistic: str = "mean") -> DataFrame:
    """One masked daily statistic per soil-moisture sensor and observed day."""
    check_statistic(statistic)
    daily = daily_aggregates(soil_moisture_rows(readings))
    return masked_daily(daily, [statistic]).select("sensor_id", "date", F.col(statistic).alias("value"))


def daily_all_statistics(readings: DataFrame) -> DataFrame:
    """All six masked daily statistics in one pass, as ``(sensor_id, date, statistic, value)``."""
    daily = daily_aggregates(soil_moisture_rows(readings))
    return unpivot_statistics(masked_daily(daily))


def daily_statistics_mask_before(readings: DataFrame) -> DataFrame:
    """Statistics over valid readings only; the day's counts of valid and all rows beside them."""
    rows = soil_moisture_rows(readings)
    valid = mask_invalid(F.col("value"))
    wide = distinct_readings(rows).groupBy("sensor_id", "date").agg(
        F.avg(valid).alias("mean"),
        F.median(valid).alias("median"),
        F.min(valid).alias("min"),
        F.max(valid).alias("max"),
        F.sum(valid).alias("sum"),
        F.stddev_pop(valid).alias("std"),
        F.count(valid).alias("n_valid"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return unpivot_statistics(wide, ids=("sensor_id", "date", "n_valid", "n_rows")).select(
        "sensor_id", "date", "statistic", "value", "n_valid", "n_rows"
    )


def approx_daily_median(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily median with bounded memory per group.

    ``percentile_approx`` keeps a fixed-size sketch per sensor-day instead of
    buffering every value, and returns one of the observed values whose rank is
    within ``n / accuracy`` of the true median rank.  The result is masked like
    the exact statistics; ``n`` is the exact count of values.
    """
    rows = soil_moisture_rows(readings).where(F.col("value").isNotNull())
    v = F.col("value")
    daily = distinct_readings(rows).groupBy("sensor_id", "date").agg(
        F.percentile_approx(v, 0.5, accuracy).alias("median_raw"),
        F.count(v).alias("n"),
    )
    return daily.select("sensor_id", "date", mask_invalid(F.col("median_raw")).alias("median_approx"), "n")


def network_members(rows: DataFrame, sensors: DataFrame | None = None) -> DataFrame:
    """``(continent, network, sensor_id)`` with the sensor's first and last date in that network.

    With ``sensors``, a sensor belongs to the one network of its row there, whatever its readings
    name, and sensors without a row are left out.  Without, the readings' networks count.

    A cheap pass: partial aggregation on the map side leaves one row per
    sensor and task before the (tiny) shuffle, so spans and membership never
    move the readings themselves.
    """
    key = ["continent", "network", "sensor_id"] if sensors is None else ["sensor_id"]
    members = rows.groupBy(*key).agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return members if sensors is None else members.join(sensors.select("sensor_id", "continent", "network"), "sensor_id")


def network_spans(members: DataFrame) -> DataFrame:
    """First and last calendar date of each ``(continent, network)`` and the span length."""
    return members.groupBy("continent", "network").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")
    ).withColumn("span_days", F.datediff("last_date", "first_date") + 1)


def members_with_spans(members: DataFrame) -> DataFrame:
    """Each network member with its network's span (``net_first``, ``net_last``, ``span_days``).

    The span is a window over the member table - one row per sensor and
    network, a dimension-sized table - so membership and spans come from a
    single cheap pass over the readings, without a join back.
    """
    w = Window.partitionBy("continent", "network")
    return members.select(
        "continent", "network", "sensor_id",
        F.min("first_date").over(w).alias("net_first"),
        F.max("last_date").over(w).alias("net_last"),
    ).withColumn("span_days", F.datediff("net_last", "net_first") + 1)


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition a small table over the session's shuffle partitions before it is exploded.

    A generator multiplies each row thousands of times; AQE sizes partitions by
    the bytes *before* the explosion and would put a whole dimension table in
    one task.  An explicit partition count is kept as given.
    """
    setting = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    n = int(setting) if str(setting).isdigit() else df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(n, 1), *cols)


def calendar_spine(rows: DataFrame, sensors: DataFrame | None = None) -> DataFrame:
    """Every sensor on every day of its network's observed span (``sequence`` + ``explode``)."""
    members = spread(members_with_spans(network_members(rows, sensors)), "sensor_id")
    return members.select(
        "continent", "network", "sensor_id", F.explode(F.sequence("net_first", "net_last")).alias("date")
    )


def daily_on_spine(readings: DataFrame, statistics=("mean",), masked: bool = True,
                   sensors: DataFrame | None = None) -> DataFrame:
    """Daily statistics on every day of each sensor's network span (NULL on empty days).

    One full shuffle of the readings (the daily aggregation) plus one cheap
    pre-aggregated pass for network membership; the spine is generated, not
    joined from the readings.
    """
    rows = soil_moisture_rows(readings)
    daily = daily_aggregates(rows)
    values = masked_daily(daily, statistics) if masked else daily.select("sensor_id", "date", *statistics)
    return calendar_spine(rows, sensors).join(values, ["sensor_id", "date"], "left").select(
        "continent", "network", "sensor_id", "date", *statistics
    )


def calendar_spine_mean(readings: DataFrame) -> DataFrame:
    """Masked daily mean on each sensor's network calendar."""
    return daily_on_spine(readings, ("mean",), masked=True)
