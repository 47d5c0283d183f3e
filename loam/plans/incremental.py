"""Incremental upsert of the daily statistics table.

The table lives in a folder of versions plus a small state table.  A version holds only the months that its
merge touched; a month's rows are those of the latest version that has it.  A merge takes the lines received
after the ``received_at`` high-water mark, finds the sensor-days they touch, recomputes those days from all
their lines, and writes their months anew.  The state row, which names the version, its months and the new
mark, is written only after the version has committed, so a failed merge leaves the table as it was, and
rerunning a finished merge finds no new lines and changes nothing.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from loam.operators import daily
from loam.session import scratch_path
from loam.sources.tables import Tables

KEY = ("sensor_id", "date")
STATE_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("high_water", T.TimestampType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("months", T.ArrayType(T.IntegerType())),
])
ROWS = "sensor_id long, date date, statistic string, value double"


def month_number(date: str = "date") -> Column:
    """Calendar month as a number such as 202012, the name of its folder."""
    return (F.year(date) * 100 + F.month(date)).alias("month")


class DailyTable:
    """A versioned daily statistics table rooted at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _states(self) -> list:
        """One row for each merge so far, the latest last."""
        try:
            return self.spark.read.schema(STATE_SCHEMA).parquet(f"{self.path}/_state").orderBy("written_at").collect()
        except AnalysisException:  # no state yet: the table has never been written
            return []

    def read(self, months: list[int] | None = None) -> DataFrame:
        """The current rows, of all months or only of some."""
        states = self._states()
        if not states:
            raise RuntimeError(f"no committed version under {self.path}")
        version = {month: state["version"] for state in states for month in state["months"]}
        paths = [f"{self.path}/{v}/month={m}" for m, v in version.items() if months is None or m in months]
        return self.spark.read.schema(ROWS).parquet(*paths) if paths else self.spark.createDataFrame([], ROWS)

    def _commit(self, df: DataFrame, high_water) -> None:
        version = f"v-{uuid.uuid4().hex[:12]}"
        # A month of many sensors is written by several tasks.
        df.withColumn("month", month_number()).repartitionByRange("month", "sensor_id").write.partitionBy("month").parquet(f"{self.path}/{version}")
        try:
            months = [r[0] for r in self.spark.read.parquet(f"{self.path}/{version}").select("month").distinct().collect()]
        except AnalysisException:  # no rows, no files
            months = []
        state = self.spark.createDataFrame([(version, high_water, datetime.now(), months)], STATE_SCHEMA)
        state.write.mode("append").parquet(f"{self.path}/_state")

    def initialize(self, readings: DataFrame, cutoff: datetime) -> None:
        """Write the first version from the lines received before ``cutoff``, where the next merge starts."""
        self._commit(daily.daily_all_statistics(readings.where(F.col("received_at") < F.lit(cutoff))), cutoff)

    def merge(self, all_readings: DataFrame) -> int:
        """Fold in lines received at or after the mark; returns their number.  The mark moves past the latest of them."""
        states = self._states()
        if not states:
            raise RuntimeError("initialize the table before merging")
        new = all_readings.where(F.col("received_at") >= F.lit(states[-1]["high_water"]))
        stats = new.agg(F.count(F.lit(1)).alias("n"), F.max("received_at").alias("hw")).first()
        if stats["n"] == 0:
            return 0
        touched = daily.soil_moisture_rows(new).select(*KEY).distinct()
        # Every line of a touched sensor-day up to the new mark, whenever it arrived.
        mark = stats["hw"] + timedelta(microseconds=1)
        upto = all_readings.where(F.col("received_at") < F.lit(mark))
        lines = upto.withColumn("date", F.to_date("ts")).join(touched, list(KEY), "left_semi").drop("date")
        recomputed = daily.daily_all_statistics(lines)
        months = [r[0] for r in touched.select(month_number()).distinct().collect()]
        kept = self.read(months).join(touched, list(KEY), "left_anti")
        self._commit(kept.unionByName(recomputed), mark)
        return int(stats["n"])


def incremental_daily_merge(spark: SparkSession, root: str, cutoff: datetime | None = None) -> DataFrame:
    """Build the daily table from lines received before ``cutoff``, merge the rest, return the result.

    The table is written below the session's checkpoint folder.
    """
    from datetime import timezone

    cutoff = cutoff or datetime(2021, 1, 1, tzinfo=timezone.utc)
    readings = Tables(spark, root).readings
    table = DailyTable(spark, scratch_path(spark, "incremental_daily"))
    table.initialize(readings, cutoff)
    table.merge(readings)
    return table.read()
