"""Date alignment and gap filling of per-site satellite series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loam.functions.geometry import clamp
from loam.operators.daily import spread
from loam.operators.sites import SITE_KEY


def union_dates(series: DataFrame) -> DataFrame:
    """Distinct dates on which any site of a network has a value of a variable."""
    return series.select("continent", "network", "variable", "date").distinct()


def align_dates(sites: DataFrame, series: DataFrame, variables) -> DataFrame:
    """Every site on every date of its network's union for each variable.

    Each network's dates for a variable are gathered into one sorted array -
    bounded by the days of the imagery window - and joined to the sites by key,
    so the join side per key is a single row.  The sites are spread over the
    shuffle partitions before the arrays are exploded, so a network holding a
    large share of the sites does not expand inside one task.  A site whose
    network has no date for a variable keeps one row with a NULL date.
    """
    dates = union_dates(series).groupBy("continent", "network", "variable").agg(
        F.sort_array(F.collect_list("date")).alias("_dates")
    )
    per_var = sites.select(*SITE_KEY, "station", F.explode(F.array(*[F.lit(v) for v in variables])).alias("variable"))
    keyed = spread(per_var.join(dates, ["continent", "network", "variable"], "left"), *SITE_KEY)
    spine = keyed.select(*SITE_KEY, "station", "variable", F.explode_outer("_dates").alias("date"))
    values = series.select(*SITE_KEY, "variable", "date", "value")
    out = spine.join(values, [*SITE_KEY, "variable", "date"], "left")
    return out.select(*SITE_KEY[:2], "station", *SITE_KEY[2:], "variable", "date", "value")


def interpolate_gaps(aligned: DataFrame, keys=(*SITE_KEY, "variable")) -> DataFrame:
    """Linear fill over row positions of each date-ordered series, raw value kept.

    Between two present values the fill is linear in the row number, whatever
    the spacing of dates; before the first present value it stays NULL and
    after the last it repeats the last value.  Each window holds one site's
    series for one variable, bounded by the number of dates.
    """
    rows = aligned.where(F.col("date").isNotNull())
    w = Window.partitionBy(*keys).orderBy("date")
    rows = rows.withColumn("_rn", F.row_number().over(w))
    present_rn = F.when(F.col("value").isNotNull(), F.col("_rn"))
    back = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The next present value is the last one seen in descending order, so both frames only ever grow.
    ahead = Window.partitionBy(*keys).orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select(
        "*",
        F.last("value", ignorenulls=True).over(back).alias("_pv"),
        F.last(present_rn, ignorenulls=True).over(back).alias("_pr"),
        F.last("value", ignorenulls=True).over(ahead).alias("_nv"),
        F.last(present_rn, ignorenulls=True).over(ahead).alias("_nr"),
    )
    frac = (F.col("_rn") - F.col("_pr")) / (F.col("_nr") - F.col("_pr"))
    filled = (
        F.when(F.col("value").isNotNull(), F.col("value"))
        .when(F.col("_pv").isNull(), F.lit(None))
        .when(F.col("_nv").isNull(), F.col("_pv"))
        .otherwise(F.col("_pv") + (F.col("_nv") - F.col("_pv")) * frac)
    )
    return rows.select(*keys, "date", "value", filled.cast("double").alias("filled"))


def site_coverage(aligned: DataFrame) -> DataFrame:
    """Per site and variable: dates in the network's union, dates with a value, and their share (%)."""
    dated = aligned.where(F.col("date").isNotNull())
    return dated.groupBy(*SITE_KEY, "variable").agg(
        F.count(F.lit(1)).alias("union_dates"),
        F.count("value").alias("valued_dates"),
    ).withColumn("coverage", F.lit(100.0) * F.col("valued_dates") / F.col("union_dates"))


#: Pairs that a correlation needs, and the range below which values count as equal.
LEAST_PAIRS, LEAST_RANGE = 3, 1e-12


def correlation(series: DataFrame, ground: DataFrame) -> DataFrame:
    """Per site and variable: pairs with the ground value of the same day, their correlation and least-squares line.

    ``ground`` has the site's daily values as ``ground``.  The line gives the ground value from the satellite's.
    All three figures are NULL with too few pairs, or if either side hardly varies.
    """
    x, y = F.col("value"), F.col("ground")
    pairs = series.where(x.isNotNull()).join(ground.where(y.isNotNull()), [*SITE_KEY, "date"])
    figures = pairs.groupBy(*SITE_KEY, "variable").agg(
        F.count("*").alias("n"), F.covar_pop(x, y).alias("_xy"), F.regr_slope(y, x).alias("_slope"), F.regr_intercept(y, x).alias("_intercept"),
        F.stddev_pop(x).alias("_x"), F.stddev_pop(y).alias("_y"),
        F.least(F.max(x) - F.min(x), F.max(y) - F.min(y)).alias("_range"))
    varied = (F.col("n") >= LEAST_PAIRS) & (F.col("_range") >= LEAST_RANGE)
    return figures.select(
        *SITE_KEY, "variable", "n", F.when(varied, clamp(F.col("_xy") / (F.col("_x") * F.col("_y")), -1.0, 1.0)).alias("correlation"),
        F.when(varied, F.col("_slope")).alias("slope"), F.when(varied, F.col("_intercept")).alias("intercept"))


def monthly_matchup(daily: DataFrame) -> DataFrame:
    """Per site and month, ground soil moisture beside NDVI and radar gamma0, each over the days that have both."""
    def paired(column: str, name: str):
        some = F.col(column).isNotNull()
        return F.count(column).alias(f"{name}_days"), F.avg(column).alias(column), F.avg(F.when(some, F.col("ground"))).alias(f"ground_{name}")

    return daily.groupBy(*SITE_KEY, F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("days"), F.avg("ground").alias("ground"), *paired("ndvi", "ndvi"), *paired("vv_gamma0", "gamma0"))
