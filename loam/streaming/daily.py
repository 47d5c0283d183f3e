"""Daily soil-moisture statistics maintained from a stream of readings.

Readings arrive in delivery order, late by up to weeks.  The stream
deduplicates lines within the watermark, groups them into one-day event-time
windows per sensor and emits each day once the watermark has passed it
(append mode), so every output row is final.  Lines that arrive after their
day was closed are dropped by Spark and counted in the query progress
(``numRowsDroppedByWatermark``); as in Spark generally, a batch filters late
lines with the watermark reached by the previous batch.  Progress and state live in the checkpoint
folder, so a restarted query resumes without counting a line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loam.functions.soil import is_soil_moisture, mask_invalid, nan_to_null
from loam.sources.tables import SCHEMAS

STREAM_STATISTICS = ("mean", "median", "std")
#: How much is read in one batch when no line can be late, so that the cost of a batch is paid rarely.
BATCH_BYTES = 1 << 30
#: Open days and their lines are kept on disk, within a fixed share of memory, however many there are.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def event_time(ts_ntz):
    """The logger's wall-clock time as an instant in UTC, so day windows follow its calendar."""
    return F.make_timestamp(
        F.year(ts_ntz), F.month(ts_ntz), F.dayofmonth(ts_ntz), F.hour(ts_ntz), F.minute(ts_ntz),
        F.date_part(F.lit("SECOND"), ts_ntz), F.lit("UTC"),
    )


def greatest_lateness(deliveries: DataFrame) -> int:
    """Days by which a line can lag behind earlier files of a Parquet source, for a watermark that loses none.

    One row a file is enough: its earliest line against the latest one of all files before it.
    """
    seconds = F.unix_seconds(event_time(F.col("ts")))
    files = deliveries.groupBy("_metadata.file_modification_time", "_metadata.file_path").agg(F.min(seconds).alias("first"), F.max(seconds).alias("last"))
    before = Window.orderBy("file_modification_time", "file_path").rowsBetween(Window.unboundedPreceding, -1)
    late = files.select((F.max("last").over(before) - F.col("first")).alias("late")).agg(F.max("late")).first()[0]
    return max(late or 0, 0) // 86_400 + 1


def _mean(values):
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x) / F.size(values)


def daily_statistics_stream(readings: DataFrame, watermark: str, by_line: bool = True) -> DataFrame:
    """Streaming daily mean, median and population std per sensor (masked after aggregation).

    The watermark is taken over every delivered line, whatever its variable,
    so stream time advances with the whole delivery; duplicates of a line
    within the watermark count once.  ``by_line`` keeps each line in the state,
    so that late ones are counted one by one.  Otherwise the state has one row
    for each open day of a sensor, with its distinct lines.
    """
    timed = readings.select(
        "sensor_id", "variable", "ts", nan_to_null(F.col("value")).alias("value"),
        event_time(F.col("ts")).alias("event_time"),
    ).withWatermark("event_time", watermark)
    # The predicate names the event time so the optimizer keeps it above the watermark node;
    # otherwise it would be pushed below and only soil-moisture lines would move stream time.
    keep = F.when(F.col("event_time").isNotNull(), is_soil_moisture(F.col("variable")) & F.col("value").isNotNull())
    rows = timed.where(keep)
    day = ["sensor_id", F.window("event_time", "1 day").alias("w")]
    v = F.col("value")
    if by_line:
        agg = rows.dropDuplicatesWithinWatermark(["sensor_id", "ts", "value"]).groupBy(*day).agg(
            F.avg(v).alias("mean"), F.median(v).alias("median"), F.stddev_pop(v).alias("std"),
        )
    else:
        lines = F.collect_set(F.struct("ts", (v + 0.0).alias("value")))  # adding zero makes both zeros one
        agg = rows.groupBy(*day).agg(lines.alias("lines")).select(
            "sensor_id", "w", F.array_sort("lines")["value"].alias("v")).select(  # summed in the order of time
            "*", _mean(F.col("v")).alias("mean"), F.array_sort("v").alias("s")).select(
            "sensor_id", "w", "mean", F.expr("0.5 * s[(size(s) - 1) div 2] + 0.5 * s[size(s) div 2]").alias("median"),
            F.sqrt(_mean(F.transform("v", lambda x: (x - F.col("mean")) * (x - F.col("mean"))))).alias("std"))
    # Windows are aligned to UTC days; their start instant names the logger date.
    return agg.select(
        "sensor_id",
        F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int")).alias("date"),
        *[mask_invalid(F.col(s)).alias(s) for s in STREAM_STATISTICS],
    )


def start_daily_stream(spark: SparkSession, source_path: str, output_path: str, checkpoint_path: str,
                       watermark: str | None = None, max_files_per_trigger: int | None = None):
    """Run the daily statistics over Parquet files arriving in ``source_path`` until they are all processed.

    Closed days are appended to the Parquet table at ``output_path``.  Without a
    ``watermark`` it is long enough for every line of the files present, and
    files are read together up to ``BATCH_BYTES``.  With one, which lines come
    too late depends on the batches, so each file is a batch unless
    ``max_files_per_trigger`` says otherwise.  The query processes every file present (including the no-data batch that
    emits days closed by the final watermark) and then stops, so it can be
    scheduled like a batch job and resumed from its checkpoint.  Returns the
    stopped ``StreamingQuery``; its ``recentProgress`` holds the per-batch
    counts of late lines dropped.
    """
    limit, by_line = ("maxFilesPerTrigger", max_files_per_trigger or 1), watermark is not None
    if watermark is None:
        if max_files_per_trigger is None:
            limit = ("maxBytesPerTrigger", BATCH_BYTES)
        watermark = f"{greatest_lateness(spark.read.schema(SCHEMAS['readings']).parquet(source_path))} days"
    source = spark.readStream.schema(SCHEMAS["readings"]).option(*limit).parquet(source_path)
    writer = (
        daily_statistics_stream(source, watermark, by_line).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint_path).trigger(processingTime="0 seconds")
    )
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = writer.start(output_path)  # a stream keeps the settings it starts with
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    try:
        query.processAllAvailable()
        # One more pass lets the last watermark advance close the remaining days.
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def late_lines_dropped(query) -> int:
    """Lines excluded because the watermark had already closed their day."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else progress.stateOperators:
            n = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else op.numRowsDroppedByWatermark
            total += int(n or 0)
    return total
