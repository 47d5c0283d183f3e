"""Several measured parameters side by side, each with its own rules, per station and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.functions.soil import SENTINELS, SOIL_MOISTURE, VALID_MAX, VALID_MIN, nan_to_null, normalized_variable

PARAMETERS = (SOIL_MOISTURE, "soil_temperature", "air_temperature", "precipitation")
#: Parameters whose day is the sum of its values, not their mean.
SUMMED = ("precipitation",)


def station_parameters(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Daily soil moisture, soil and air temperature and precipitation of every station.

    A sensor's day is the mean of its values (for precipitation their sum), a station's day the plain average of
    its sensors' days, so the number of lines that a sensor sends gives it no weight.  Repeated lines count
    once; missing values and soil moisture out of range are skipped.  ``n_sensors`` counts the sensors with a value.
    """
    variable, value = normalized_variable(F.col("variable")), nan_to_null(F.col("value"))
    lines = readings.select("sensor_id", variable.alias("variable"), "ts", value.alias("value")).where(
        F.col("variable").isin(*PARAMETERS) & ~F.col("value").isin(*SENTINELS)
        & ((F.col("variable") != SOIL_MOISTURE) | F.col("value").between(VALID_MIN, VALID_MAX))).distinct()

    def of(parameter: str):
        own = F.when(F.col("variable") == parameter, F.col("value"))
        return (F.sum(own) if parameter in SUMMED else F.avg(own)).alias(parameter)

    by_sensor = lines.groupBy("sensor_id", F.to_date("ts").alias("date")).agg(*map(of, PARAMETERS))
    stations = sensors.select("sensor_id", "continent", "network", "station")
    return by_sensor.join(stations, "sensor_id").groupBy("continent", "network", "station", "date").agg(
        *[F.avg(p).alias(p) for p in PARAMETERS], F.count("*").alias("n_sensors"))
