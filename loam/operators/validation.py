"""Line-level validation of readings, so bad lines can be quarantined before aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loam.functions.geometry import utc_micros
from loam.functions.soil import SENTINELS, VALID_MAX, VALID_MIN, is_soil_moisture
from loam.operators.daily import spread

# Issues in the order they are tested; the first that applies labels the line.
ISSUES = ("duplicate", "unknown_sensor", "missing", "sentinel", "out_of_range", "ok")
MICROS_PER_DAY = 86_400_000_000


# Largest run of identical lines expanded by one generator row; longer runs are split first.
EXPAND_CHUNK = 100_000


def readings_validation(readings: DataFrame, sensors: DataFrame, late_after_days: float = 1.0) -> DataFrame:
    """Classify every reading line, repeats included.

    Identical lines are counted first (a map-side aggregation, so a line
    delivered a million times is one row before the shuffle).  Occurrence
    numbers are assigned as ranges by windows over the distinct lines, and the
    ranges are expanded back into one row per delivered line - in chunks spread
    over the partitions, so a hot group of copies does not land in one task.
    """
    cols = readings.columns
    counted = readings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    known = sensors.select("sensor_id").distinct().withColumn("_known", F.lit(True))
    counted = counted.join(known, "sensor_id", "left").repartition("sensor_id", "ts", "value")
    others = [c for c in cols if c not in ("sensor_id", "ts", "value", "received_at")]
    occ_w = Window.partitionBy("sensor_id", "ts", "value", "received_at").orderBy(*others)
    counted = counted.withColumn(
        "_start", F.coalesce(F.sum("_n").over(occ_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    dup_w = Window.partitionBy("sensor_id", "variable", "ts", "value").orderBy("received_at", "_start")
    counted = counted.withColumn("_first", F.row_number().over(dup_w) == 1)
    chunks = counted.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / EXPAND_CHUNK).cast("long")))
    )
    chunks = spread(chunks, "sensor_id", "ts", "_chunk")
    lo = F.col("_start") + F.col("_chunk") * EXPAND_CHUNK + 1
    hi = F.least(F.col("_start") + F.col("_n"), lo + (EXPAND_CHUNK - 1))
    rows = chunks.withColumn("occurrence", F.explode(F.sequence(lo, hi)))
    v = F.col("value")
    missing = v.isNull() | F.isnan(v)
    sentinel = v.isin(*SENTINELS)
    out_of_range = is_soil_moisture(F.col("variable")) & ~v.between(VALID_MIN, VALID_MAX)
    first_copy = F.col("_first") & (F.col("occurrence") == F.col("_start") + 1)
    issue = (
        F.when(~first_copy, "duplicate")
        .when(F.col("_known").isNull(), "unknown_sensor")
        .when(missing, "missing")
        .when(sentinel, "sentinel")
        .when(out_of_range, "out_of_range")
        .otherwise("ok")
    )
    late = (F.unix_micros("received_at") - utc_micros(F.col("ts"))) > F.lit(int(late_after_days * MICROS_PER_DAY))
    return rows.select(
        "sensor_id", "ts", "value", "received_at", F.col("occurrence").cast("int").alias("occurrence"),
        issue.alias("issue"), late.alias("late"), "continent", "network", "variable",
    )


def quarantine(validated: DataFrame) -> DataFrame:
    """Lines whose issue is not ``ok``."""
    return validated.where(F.col("issue") != "ok")


def issue_counts(validated: DataFrame) -> DataFrame:
    """Line counts per issue and network."""
    return validated.groupBy("continent", "network", "issue").agg(F.count(F.lit(1)).alias("n"))


def run_validation(validated: DataFrame, out_path: str) -> dict:
    """Write the quarantine table (partitioned by issue) and the counts per issue and network.

    Returns the two output paths.  Clean lines are not copied: the readings
    table stays the source, and the quarantine is what aggregation jobs
    anti-join against when they want clean input.
    """
    quarantine_path = f"{out_path}/quarantine"
    counts_path = f"{out_path}/issue_counts"
    quarantine(validated).write.partitionBy("issue").parquet(quarantine_path)
    issue_counts(validated).coalesce(1).write.parquet(counts_path)
    return {"quarantine": quarantine_path, "issue_counts": counts_path}
