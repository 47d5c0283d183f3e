"""End-to-end jobs: daily extraction, site aggregation, satellite extraction and the catalog.

Each job has two faces:

* a query, ``f(spark, root)``, returning the rows the job would write given
  the ledger in ``root`` (units already completed produce no rows);
* a runner, ``run_*``, that writes one output per unit in a single Spark job,
  appends the committed units to its own ledger and returns a status row per
  unit (``success``, ``skipped`` or ``failed`` with a message).
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.functions.geometry import wkt_point
from loam.functions.soil import is_soil_moisture
from loam.operators import catalog, daily, ledger, parameters, reshape, sites, terrain
from loam.operators.sites import SITE_AGGREGATES, SITE_KEY
from loam.plans.ground import spine_values
from loam.plans.satellite import SATELLITE_VARIABLES, SERIES_VARIABLES, TERRAIN_VARIABLES, aligned_series
from loam.sources import export
from loam.sources.tables import SCHEMAS, Tables

DAILY_JOB = "daily_extract"
SITE_JOB = "site_aggregate"
SATELLITE_JOB = "satellite_extract"
PARAMETER_JOB = "multi_variable_extract"
DAILY_COLUMNS = (
    "statistic", "continent", "network", "sensor_id", "station", "sensor_name", "latitude", "longitude", "date", "value",
)


# ---------------------------------------------------------------- units and ledger

def soil_networks(readings: DataFrame) -> DataFrame:
    """``(continent, network)`` with soil-moisture readings."""
    return readings.where(is_soil_moisture(F.col("variable"))).select("continent", "network").distinct()


def daily_units(networks: DataFrame, statistics=daily.EXTRACT_STATISTICS) -> DataFrame:
    return networks.select("continent", "network", F.explode(F.array(*[F.lit(s) for s in statistics])).alias("unit"))


def pending_work(spark: SparkSession, root: str, overwrite: bool = False) -> DataFrame:
    """Daily-extraction units still to do: wanted units minus the ledger."""
    t = Tables(spark, root)
    return ledger.pending_units(daily_units(soil_networks(t.readings)), t.completed_units, DAILY_JOB, overwrite)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Status of every daily-extraction unit with totals per continent and overall.

    A unit of a network without soil-moisture rows fails with ``no data``.
    """
    t = Tables(spark, root)
    wanted = daily_units(t.readings.select("continent", "network").distinct())
    status = ledger.unit_status(wanted, t.completed_units, daily_units(soil_networks(t.readings)), DAILY_JOB)
    return ledger.status_totals(status)


# ---------------------------------------------------------------- daily extraction

def daily_rows(readings: DataFrame, sensors: DataFrame, completed: DataFrame | None = None,
               overwrite: bool = False, statistics=daily.EXTRACT_STATISTICS) -> DataFrame:
    """Masked daily statistics of every sensor on its network's calendar, with attributes.

    All statistics come from one aggregation; the spine join and the
    attribute join (the sensor dimension, broadcast when small) follow, then
    the statistics are unpivoted and completed units dropped.
    """
    wide = spine_values(readings, sensors, statistics)
    attrs = sensors.select("sensor_id", "station", "sensor_name", "latitude", "longitude")
    long = wide.join(attrs, "sensor_id").unpivot(
        ["continent", "network", "sensor_id", "station", "sensor_name", "latitude", "longitude", "date"],
        list(statistics), "statistic", "value",
    )
    long = ledger.drop_completed(long, completed, DAILY_JOB, F.col("statistic"), overwrite)
    return long.select(*DAILY_COLUMNS)


def daily_extract(spark: SparkSession, root: str, overwrite: bool = False) -> DataFrame:
    """Rows the daily extraction writes: every pending (continent, network, statistic) unit."""
    t = Tables(spark, root)
    return daily_rows(t.readings, t.sensors, t.completed_units, overwrite)


def new_run_dir(out_path: str, job: str) -> str:
    """A fresh folder for one run of ``job``; earlier runs' outputs are never touched."""
    return f"{out_path.rstrip('/')}/{job}-run-{uuid.uuid4().hex[:12]}"


def _record(spark: SparkSession, status: DataFrame, out_path: str, ledger_path: str) -> DataFrame:
    """Store the run's status table, then append its committed units to the ledger.

    The status is written before the ledger changes, so reading it back cannot
    see this run's own completions as earlier ones.
    """
    status_path = f"{out_path}/_status"
    status.withColumn("output", F.lit(out_path)).write.parquet(status_path)
    status = spark.read.parquet(status_path)
    ledger.ledger_rows(status).write.mode("append").parquet(ledger_path)
    return status


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame | None:
    try:
        return spark.read.schema(SCHEMAS["completed_units"]).parquet(ledger_path)
    except AnalysisException:  # a first run has no ledger yet
        return None


def _write_units(rows: DataFrame, out_path: str, file_format: str, unit_cols, order_cols) -> DataFrame:
    """Write all units in one job; if that fails, each on its own, so that only faulty ones are lost.

    Returns the units that failed, with the reason as ``message``.
    """
    spark, failed = rows.sparkSession, []
    try:
        export.export(rows, out_path, file_format, unit_cols, order_cols)
    except PySparkException:
        for unit in rows.select(*unit_cols).distinct().collect():
            own = reduce(Column.__and__, [F.col(c).eqNullSafe(F.lit(unit[c])) for c in unit_cols])
            try:
                export.export(rows.where(own), out_path, file_format, unit_cols, order_cols, mode="append")
            except PySparkException as e:
                failed.append((*unit, str(e).strip().split("\n")[0][:500]))
    return spark.createDataFrame(failed, ", ".join(f"{c} string" for c in (*unit_cols, "message")))


def run_daily_extract(spark: SparkSession, readings: DataFrame, sensors: DataFrame, out_path: str,
                      ledger_path: str, file_format: str = "csv", overwrite: bool = False,
                      statistics=daily.EXTRACT_STATISTICS) -> DataFrame:
    """Write one output per (statistic, continent, network), record completions, return statuses."""
    done = read_ledger(spark, ledger_path)
    out_path = new_run_dir(out_path, DAILY_JOB)
    rows = daily_rows(readings, sensors, done, overwrite, statistics)
    unit_cols = ("statistic", "continent", "network")
    if file_format.lower() == "csv":
        rows = rows.withColumn("geometry", wkt_point(F.col("longitude"), F.col("latitude")))
    failed = _write_units(rows, out_path, file_format, unit_cols, ("sensor_id", "date")).withColumnRenamed("statistic", "unit")
    written = _written_units(spark, out_path, file_format, unit_cols).withColumnRenamed("statistic", "unit")
    wanted = daily_units(sensors.select("continent", "network").distinct(), statistics)
    status = ledger.unit_status(wanted, done, written, DAILY_JOB, overwrite, failed=failed)
    return _record(spark, status, out_path, ledger_path)


def _written_units(spark: SparkSession, path: str, file_format: str, unit_cols) -> DataFrame:
    """Units present in a written output, read from its partition folders."""
    try:
        df = export.read_output(spark, path, file_format)
    except AnalysisException:
        # Nothing was written (every unit skipped or empty): no data files to read.
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in unit_cols))
    return df.select(*[F.col(c).cast("string").alias(c) for c in unit_cols]).distinct()


# ---------------------------------------------------------------- site aggregation

def site_rows(readings: DataFrame, sensors: DataFrame, completed: DataFrame | None = None,
              overwrite: bool = False, stats=daily.EXTRACT_STATISTICS) -> DataFrame:
    """Every statistic x site aggregate per site and day, with the site's station."""
    rolled = sites.calendar_rollup(readings, sensors, stats, SITE_AGGREGATES, ("station", "first_sensor_id"))
    unit = F.concat(F.col("statistic"), F.lit("/agg_"), F.col("aggregate"))
    return ledger.drop_completed(rolled, completed, SITE_JOB, unit, overwrite).select(
        "statistic", "aggregate", *SITE_KEY, "station", "first_sensor_id", "date", "value", "n_sensors"
    )


def site_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Sensors merged by exact coordinate: every statistic x aggregate per site and day."""
    t = Tables(spark, root)
    return sites.calendar_rollup(t.readings, t.sensors, daily.EXTRACT_STATISTICS, SITE_AGGREGATES)


def site_aggregate(spark: SparkSession, root: str, overwrite: bool = False) -> DataFrame:
    """Rows the site job writes: 25 tables per network minus completed units."""
    t = Tables(spark, root)
    return site_rows(t.readings, t.sensors, t.completed_units, overwrite)


def run_site_aggregate(spark: SparkSession, readings: DataFrame, sensors: DataFrame, out_path: str,
                       ledger_path: str, file_format: str = "csv", overwrite: bool = False) -> DataFrame:
    """Write one output per (statistic, aggregate, continent, network), sorted by site key."""
    done = read_ledger(spark, ledger_path)
    out_path = new_run_dir(out_path, SITE_JOB)
    rows = site_rows(readings, sensors, done, overwrite)
    unit_cols = ("statistic", "aggregate", "continent", "network")
    unit = F.concat(F.col("statistic"), F.lit("/agg_"), F.col("aggregate")).alias("unit")
    failed = _write_units(rows, out_path, file_format, unit_cols, ("longitude", "latitude", "date")).select("continent", "network", unit, "message")
    written = _written_units(spark, out_path, file_format, unit_cols).select("continent", "network", unit)
    stats = daily.EXTRACT_STATISTICS
    units = [f"{s}/agg_{a}" for s in stats for a in SITE_AGGREGATES]
    nets = sensors.select("continent", "network").distinct()
    wanted = nets.select("continent", "network", F.explode(F.array(*[F.lit(u) for u in units])).alias("unit"))
    status = ledger.unit_status(wanted, done, written, SITE_JOB, overwrite, failed=failed)
    return _record(spark, status, out_path, ledger_path)


def read_site_tables(spark: SparkSession, path: str, file_format: str = "csv") -> DataFrame:
    """The site list (site key and station) from the written site tables of statistic mean, aggregate mean.

    Only their folder is read, so other tables may lie beside them.  Names stay the text that they are.
    """
    df = export.read_output(spark, f"{path.rstrip('/')}/statistic=mean/aggregate=mean", file_format, base=path)
    return df.select(
        "continent", "network", F.col("longitude").cast("double"), F.col("latitude").cast("double"), "station"
    ).distinct()


# ---------------------------------------------------------------- satellite extraction

def check_variables(variables) -> tuple:
    unknown = [v for v in variables if v not in SATELLITE_VARIABLES]
    if unknown:
        raise ValueError(f"unknown satellite variables: {unknown}")
    return tuple(variables)


def satellite_rows(t: Tables, site_table: DataFrame, completed: DataFrame | None = None, overwrite: bool = False,
                   variables=SATELLITE_VARIABLES) -> DataFrame:
    """All requested variables per site: date-aligned series, and terrain as one undated row."""
    variables = check_variables(variables)
    series_vars = [v for v in variables if v in SERIES_VARIABLES]
    terrain_vars = [v for v in variables if v in TERRAIN_VARIABLES]
    parts = []
    if series_vars:
        parts.append(aligned_series(t, site_table, series_vars))
    if terrain_vars:
        ter = terrain.station_terrain(site_table, t.dem)
        parts.append(ter.unpivot([*SITE_KEY, "station"], terrain_vars, "variable", "value").select(
            *SITE_KEY[:2], "station", *SITE_KEY[2:], "variable", F.lit(None).cast("date").alias("date"), "value"
        ))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return ledger.drop_completed(rows, completed, SATELLITE_JOB, F.col("variable"), overwrite)


def satellite_extract(spark: SparkSession, root: str, overwrite: bool = False) -> DataFrame:
    """Rows the satellite job writes for every site and the 25 variables."""
    t = Tables(spark, root)
    return satellite_rows(t, sites.site_list(t.sensors), t.completed_units, overwrite)


def run_satellite_extract(spark: SparkSession, t: Tables, site_table: DataFrame, out_path: str, ledger_path: str,
                          file_format: str = "csv", overwrite: bool = False,
                          variables=SATELLITE_VARIABLES) -> DataFrame:
    """Write one output per (continent, variable, network), record completions, return statuses."""
    done = read_ledger(spark, ledger_path)
    out_path = new_run_dir(out_path, SATELLITE_JOB)
    rows = satellite_rows(t, site_table, done, overwrite, variables)
    unit_cols = ("continent", "variable", "network")
    failed = _write_units(rows, out_path, file_format, unit_cols, ("longitude", "latitude", "date")).withColumnRenamed("variable", "unit")
    written = _written_units(spark, out_path, file_format, unit_cols).withColumnRenamed("variable", "unit")
    nets = site_table.select("continent", "network").distinct()
    wanted = nets.select("continent", "network", F.explode(F.array(*[F.lit(v) for v in variables])).alias("unit"))
    status = ledger.unit_status(wanted, done, written, SATELLITE_JOB, overwrite, empty_message="no sites", failed=failed)
    return _record(spark, status, out_path, ledger_path)


# ---------------------------------------------------------------- several parameters

def multi_variable_extract(spark: SparkSession, root: str) -> DataFrame:
    """Soil moisture, temperatures and precipitation side by side per station and day."""
    t = Tables(spark, root)
    return parameters.station_parameters(t.readings, t.sensors)


def run_multi_variable_extract(spark: SparkSession, readings: DataFrame, sensors: DataFrame, out_path: str, ledger_path: str,
                               overwrite: bool = False) -> DataFrame:
    """Write one CSV table of all parameters per (continent, network), record completions, return statuses."""
    done = read_ledger(spark, ledger_path)
    out_path = new_run_dir(out_path, PARAMETER_JOB)
    unit = F.lit("parameters")
    rows = ledger.drop_completed(parameters.station_parameters(readings, sensors), done, PARAMETER_JOB, unit, overwrite)
    failed = _write_units(rows, out_path, "csv", ("continent", "network"), ("station", "date")).withColumn("unit", unit)
    written = _written_units(spark, out_path, "csv", ("continent", "network")).withColumn("unit", unit)
    wanted = sensors.select("continent", "network", unit.alias("unit"))
    status = ledger.unit_status(wanted, done, written, PARAMETER_JOB, overwrite, failed=failed)
    return _record(spark, status, out_path, ledger_path)


# ---------------------------------------------------------------- wide daily export

def daily_wide_lines(readings: DataFrame, sensors: DataFrame, statistics=daily.EXTRACT_STATISTICS) -> DataFrame:
    """The wide daily tables as CSV lines per (statistic, continent, network)."""
    rows = daily_rows(readings, sensors, None, True, statistics)
    members = rows.groupBy("continent", "network", "sensor_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    spans = daily.network_spans(members)
    return reshape.wide_csv_lines(rows, sensors, spans)


def daily_wide_export(spark: SparkSession, root: str) -> DataFrame:
    """Each statistic and network as the wide table (static columns, one column per day, WKT)."""
    t = Tables(spark, root)
    return daily_wide_lines(t.readings, t.sensors)


def write_wide_csv(lines: DataFrame, path: str, unit_cols=("statistic", "continent", "network")) -> None:
    """Write rendered wide lines, one CSV file per unit with its own header first."""
    ordered = lines.repartition(*unit_cols).sortWithinPartitions(*unit_cols, "line_no")
    ordered.select(*unit_cols, "line").write.partitionBy(*unit_cols).text(path)


def unpivot_wide(spark: SparkSession, root: str) -> DataFrame:
    """Round trip of the wide layout: pivot the calendar means, then read them back as rows."""
    t = Tables(spark, root)
    spine = daily.calendar_spine_mean(t.readings)
    per_sensor = spine.groupBy("sensor_id", "date").agg(F.max("mean").alias("mean"))
    wide = reshape.pivot_dates(per_sensor, ["sensor_id"], "date", "mean")
    located = t.sensors.select("sensor_id", wkt_point(F.col("longitude"), F.col("latitude")).alias("geometry"))
    wide = wide.join(located, "sensor_id", "left")
    return reshape.unpivot_dates(wide, ["sensor_id"], "date", "mean")


# ---------------------------------------------------------------- sensor catalog

def run_sensor_catalog(spark: SparkSession, file_lines: DataFrame, out_path: str,
                       file_format: str = "geojson") -> dict:
    """Archive lines -> deduplicated sensor points, diagnostics, rejects and counts.

    The resolved coordinates are written first and read back, so the
    diagnostics, the filter and the rejects all start from one committed
    table instead of recomputing the parsing.  Returns the summary, the
    number of rows dropped by the coordinate filter and the reject count.
    """
    out_path = new_run_dir(out_path, "sensor_catalog")
    resolved_path = f"{out_path}/resolved"
    catalog.resolve_coordinates(file_lines).write.parquet(resolved_path)
    resolved = spark.read.parquet(resolved_path)
    for name, diag in (
        ("repeated_coordinates", catalog.repeated_coordinates(resolved)),
        ("longitude_artifacts", catalog.longitude_artifacts(resolved)),
        ("coordinate_source_counts", catalog.coordinate_source_counts(resolved)),
    ):
        diag.coalesce(1).write.parquet(f"{out_path}/diagnostics/{name}")
    catalog.coordinate_rejects(file_lines).write.parquet(f"{out_path}/rejects")
    from pyspark.sql import Observation

    obs = Observation("coordinate_filter")
    observed = resolved.observe(
        obs, F.count_if(~((F.col("latitude") != 0) & (F.col("longitude") != 0) & (F.col("latitude") != F.col("longitude")))).alias("dropped")
    )
    points = catalog.sensor_points(catalog.dedupe_sensors(catalog.coordinate_quality_filter(observed)))
    export.export(points.drop("geometry"), f"{out_path}/sensors", file_format, (), ("network", "station", "sensor"))
    written = spark.read.parquet(resolved_path)
    summary = catalog.catalog_summary(catalog.dedupe_sensors(catalog.coordinate_quality_filter(written))).first()
    return {
        "output": out_path,
        "summary": summary.asDict(),
        "dropped_by_filter": obs.get.get("dropped", 0),
        "rejects": spark.read.parquet(f"{out_path}/rejects").count(),
    }
