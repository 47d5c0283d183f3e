"""What the daily means of soil-moisture sensors say over longer times: outages, weeks and months, unusual months.

Each function takes the masked daily means ``(sensor_id, date, value)``, with NULL for days without a valid one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERCENTILES = (10, 25, 50, 75, 90)
#: Months that differ by less than this from year to year have no score.
LEAST_DEVIATION = 1e-9


def sensor_outages(daily: DataFrame) -> DataFrame:
    """Runs of days without a valid mean between two valid days of a sensor.

    Valid days further apart than a day enclose an outage.  How many days inside had lines nevertheless
    follows from a running count of such days, so no calendar is made.
    """
    by_day = Window.partitionBy("sensor_id").orderBy("date")
    counted = daily.withColumn("_invalid", F.count_if(F.col("value").isNull()).over(by_day)).where("value is not null")
    pairs = counted.select(
        "sensor_id", "date", "value", "_invalid", F.lag("date").over(by_day).alias("_before"),
        F.lag("value").over(by_day).alias("mean_before"), F.lag("_invalid").over(by_day).alias("_invalid_before"))
    return pairs.where(F.datediff("date", "_before") > 1).select(
        "sensor_id", F.date_add("_before", 1).alias("start_date"), F.date_sub("date", 1).alias("end_date"),
        (F.datediff("date", "_before") - 1).cast("long").alias("days"),
        (F.col("_invalid") - F.col("_invalid_before")).alias("days_with_lines"), "mean_before", F.col("value").alias("mean_after"))


def period_statistics(daily: DataFrame) -> DataFrame:
    """Statistics of each sensor's daily means over weeks (Monday to Sunday) and calendar months, in one aggregation.

    A group holds a month's days at most, so the percentiles are exact; between two values they are linear.
    """
    week, month = F.date_trunc("week", "date").cast("date"), F.trunc("date", "month")
    periods = F.array(
        F.struct(F.lit("week").alias("period"), week.alias("period_start"), F.lit(7).alias("length")),
        F.struct(F.lit("month").alias("period"), month.alias("period_start"), F.dayofmonth(F.last_day("date")).alias("length")))
    rows = daily.where("value is not null").select("sensor_id", "value", F.inline(periods))
    value = F.col("value")
    summary = rows.groupBy("sensor_id", "period", "period_start", "length").agg(
        F.count("*").alias("days"), F.avg(value).alias("mean"), F.min(value).alias("min"), F.max(value).alias("max"),
        F.stddev_pop(value).alias("std"), F.percentile(value, F.array(*[F.lit(p / 100) for p in PERCENTILES])).alias("_p"))
    return summary.select(
        "sensor_id", "period", "period_start", "days", (F.lit(100.0) * F.col("days") / F.col("length")).alias("coverage"),
        "mean", "min", "max", "std", *[F.get("_p", k).alias(f"p{p}") for k, p in enumerate(PERCENTILES)])


def monthly_anomalies(daily: DataFrame) -> DataFrame:
    """Each month's mean against the plain average of the same month in all years of the sensor."""
    months = daily.where("value is not null").groupBy("sensor_id", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("days"), F.avg("value").alias("month_mean"))
    same_month = Window.partitionBy("sensor_id", F.month("month"))
    compared = months.select(
        "*", F.count("*").over(same_month).alias("years"), F.avg("month_mean").over(same_month).alias("normal"),
        F.stddev_pop("month_mean").over(same_month).alias("_deviation"))
    anomaly = F.col("month_mean") - F.col("normal")
    return compared.select("sensor_id", "month", "days", "month_mean", "years", "normal", anomaly.alias("anomaly"),
                           F.when(F.col("_deviation") >= LEAST_DEVIATION, anomaly / F.col("_deviation")).alias("score"))
