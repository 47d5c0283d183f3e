"""Soil moisture on days without ground readings, learned from satellite values, the season and a site's known days."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loam.functions.geometry import clamp
from loam.functions.soil import VALID_MAX, VALID_MIN
from loam.operators.sites import SITE_KEY

#: The first days of each month are held out of learning, to measure the error.
HELD_OUT_DAYS = 6
#: Known days up to so many days away tell how wet a site is at a time.
NEAR_DAYS = 30
#: Satellite values that the model uses, each as the difference from the site's average.
SATELLITE = ("ndvi", "vv_gamma0")
FEATURES = ("usual", "lately", *SATELLITE, "sin_1", "cos_1", "sin_2", "cos_2")


def _features(rows: DataFrame, average: float) -> DataFrame:
    """What the model sees of each site and date; a row's own ground value is never among it."""
    known = F.col("known")
    site = Window.partitionBy(*SITE_KEY)
    near = site.orderBy("day").rangeBetween(-NEAR_DAYS, NEAR_DAYS)

    def of_others(window, fallback):
        """Average of the other known values in a window, with the fallback as one more value."""
        total = F.coalesce(F.sum(known).over(window), F.lit(0.0)) - F.coalesce(known, F.lit(0.0))
        return (total + fallback) / (F.count(known).over(window) - known.isNotNull().cast("int") + 1)

    half_year = F.when(F.col("latitude") < 0, math.pi).otherwise(0.0)  # seasons of the southern half
    angle = F.dayofyear("date") * (2 * math.pi / 365.25) + half_year
    usual = rows.withColumn("day", F.unix_date("date")).withColumn("usual", of_others(site, F.lit(average)))
    return usual.select(
        *SITE_KEY, "date", "ground", "held_out", "known", "usual", (of_others(near, F.col("usual")) - F.col("usual")).alias("lately"),
        *[F.coalesce(F.col(c) - F.avg(c).over(site), F.lit(0.0)).alias(c) for c in SATELLITE],
        *[f(angle * k).alias(f"{name}_{k}") for k in (1, 2) for name, f in (("sin", F.sin), ("cos", F.cos))])


def estimate_soil_moisture(rows: DataFrame) -> DataFrame:
    """Estimated soil moisture for every row of ``rows``: one per site and date, with ndvi, vv_gamma0 and ground or NULL.

    Returns the site, date, ground, held_out and estimate, which lies between 0 and 1.  It is NULL only if no row has
    ground to learn from.  Ground values of held-out days are passed through but never used.
    ``rows`` is read several times, so it should be a stored table.
    """
    marked = rows.withColumn("held_out", F.dayofmonth("date") <= HELD_OUT_DAYS).withColumn("known", F.when(~F.col("held_out"), F.col("ground")))
    average = marked.agg(F.avg("known")).first()[0]
    columns = [*SITE_KEY, "date", "ground", "held_out"]
    if average is None:
        return marked.select(*columns, F.lit(None).cast("double").alias("estimate"))
    seen = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(_features(marked, average))
    model = LinearRegression(labelCol="known", solver="normal", regParam=1e-6).fit(seen.where("known is not null"))
    return model.transform(seen).select(*columns, clamp(F.col("prediction"), VALID_MIN, VALID_MAX).alias("estimate"))


def estimation_error(estimates: DataFrame) -> DataFrame:
    """Root mean square error over the held-out days with ground, beside that of a plain guess.

    The guess is the average of the site's other days or, for a site without any, that of all sites.
    """
    known = F.when(~F.col("held_out"), F.col("ground"))
    overall = F.lit(estimates.agg(F.avg(known)).first()[0]).cast("double")
    guesses = estimates.groupBy(*SITE_KEY).agg(F.avg(known).alias("guess"))
    tested = estimates.where("held_out and ground is not null").join(guesses, list(SITE_KEY))

    def error(of):
        return F.sqrt(F.avg(F.pow(of - F.col("ground"), 2)))

    return tested.agg(F.count("*").alias("rows"), error(F.col("estimate")).alias("error"),
                      error(F.coalesce("guess", overall)).alias("guess_error"))
