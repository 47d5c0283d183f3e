"""One trustworthy soil-moisture value per sensor and time from raw lines, sensors that report in percent included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loam.functions.soil import SENTINELS, VALID_MAX, VALID_MIN, is_soil_moisture, nan_to_null

#: The quality code of a good line.
GOOD = "G"


def doubted(flag: Column) -> Column:
    """Whether a comma-separated quality flag holds a code other than that of a good line; blanks are no codes."""
    return F.coalesce(F.exists(F.split(flag, ","), lambda code: ~F.upper(F.btrim(code, F.lit(" \t\n\r\f\v"))).isin("", GOOD)), F.lit(False))


def soil_lines(readings: DataFrame) -> DataFrame:
    """Soil-moisture lines with the ``reason`` for which a line cannot be used whatever its sensor's unit, or NULL."""
    value = nan_to_null(F.col("value"))
    reason = F.when(value.isNull() | value.isin(*SENTINELS), "missing").when(doubted(F.col("quality_flag")), "flagged")
    return readings.where(is_soil_moisture(F.col("variable"))).select(
        "sensor_id", "ts", value.alias("value"), "quality_flag", "received_at", reason.alias("reason"))


def percent_sensors(lines: DataFrame) -> DataFrame:
    """Whether each sensor reports in percent: ``in_percent`` is true if the median of its usable values is above 1.

    Repeated lines count once.  Whether a median is above a limit follows from the counts on both sides of it and the
    two values next to it, so a sensor of any size needs four figures and no sorting.
    """
    value, high = F.col("value"), F.col("value") > VALID_MAX
    sides = lines.where("reason is null").select("sensor_id", "ts", "value").distinct().groupBy("sensor_id").agg(
        F.count("*").alias("n"), F.count_if(high).alias("above"), F.max(F.when(~high, value)).alias("below_limit"),
        F.min(F.when(high, value)).alias("over_limit"))
    middle = (F.col("below_limit") + F.col("over_limit")) / 2
    return sides.select("sensor_id", F.when(2 * F.col("above") == F.col("n"), middle > VALID_MAX).otherwise(
        2 * F.col("above") > F.col("n")).alias("in_percent"))


def judged_lines(lines: DataFrame, units: DataFrame) -> DataFrame:
    """Lines with their value as a fraction (``fraction``) and values out of range marked too."""
    fraction = F.when(F.col("in_percent"), F.col("value") / 100).otherwise(F.col("value"))
    return lines.join(units, "sensor_id", "left").withColumn("fraction", fraction).withColumn(
        "reason", F.coalesce("reason", F.when(~F.col("fraction").between(VALID_MIN, VALID_MAX), "out_of_range")))


def clean_values(judged: DataFrame) -> DataFrame:
    """One row per sensor and time with a usable value: that of the line received last, then the larger one."""
    return judged.where("reason is null").groupBy("sensor_id", "ts").agg(
        F.max_by("fraction", F.struct("received_at", "fraction")).alias("value"), F.max("in_percent").alias("in_percent"))


def dropped_lines(judged: DataFrame, clean: DataFrame) -> DataFrame:
    """Every line that gave no clean value, as delivered, with its reason.

    A usable line is ``replaced`` if another value was kept for its sensor and time.  A repeat of the kept value is not dropped.
    """
    kept = clean.select("sensor_id", "ts", F.col("value").alias("kept"))
    replaced = judged.where("reason is null").join(kept, ["sensor_id", "ts"]).where("fraction <> kept").withColumn("reason", F.lit("replaced"))
    columns = ["sensor_id", "ts", "value", "quality_flag", "received_at", "reason"]
    return judged.where("reason is not null").select(*columns).unionByName(replaced.select(*columns))
