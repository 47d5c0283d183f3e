"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema (instead of inference) keeps plans stable, lets
Parquet prune columns and push filters, and fails fast when a delivery drifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_TS, _NTZ, _B = T.TimestampType(), T.TimestampNTZType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Raw timestamped readings: logger-clock ts, UTC arrival time.
    "readings": _schema(
        ("sensor_id", _L), ("continent", _S), ("network", _S), ("variable", _S),
        ("ts", _NTZ), ("value", _D), ("quality_flag", _S), ("provider_flag", _S),
        ("received_at", _TS),
    ),
    # One row per sensor with its static attributes.
    "sensors": _schema(
        ("sensor_id", _L), ("continent", _S), ("network", _S), ("station", _S),
        ("sensor_name", _S), ("variable", _S), ("file_path", _S), ("latitude", _D),
        ("longitude", _D), ("elevation", _D), ("depth_from", _D), ("depth_to", _D),
        ("clay_fraction", _D), ("sand_fraction", _D), ("silt_fraction", _D),
        ("organic_carbon", _D),
    ),
    # Key/value metadata lines per sensor.
    "sensor_metadata": _schema(("sensor_id", _L), ("seq", _I), ("key", _S), ("val", _S)),
    # Text lines of every archive member, as read.
    "file_lines": _schema(
        ("archive", _S), ("file_path", _S), ("member_no", _I), ("line_no", _I),
        ("is_dir", _B), ("line", _S),
    ),
    # Zip archives of station files as delivered.
    "archive_files": _schema(("archive", _S), ("delivered_at", _TS), ("content", T.BinaryType())),
    "optical_scenes": _schema(
        ("scene_id", _S), ("time_start", _TS), ("cloudy_pixel_percentage", _D),
        ("min_lon", _D), ("min_lat", _D), ("max_lon", _D), ("max_lat", _D),
        ("tile", _S), ("platform", _S),
    ),
    "optical_pixels": _schema(
        ("scene_id", _S), ("px", _L), ("py", _L), ("B2", _I), ("B3", _I), ("B4", _I),
        ("B5", _I), ("B6", _I), ("B7", _I), ("B8", _I), ("B11", _I), ("B12", _I), ("QA60", _I),
    ),
    "radar_scenes": _schema(
        ("scene_id", _S), ("time_start", _TS), ("min_lon", _D), ("min_lat", _D),
        ("max_lon", _D), ("max_lat", _D), ("instrument_mode", _S), ("orbit_pass", _S),
        ("resolution_meters", _I), ("polarisations", T.ArrayType(_S)),
        ("relative_orbit", _I), ("platform", _S),
    ),
    "radar_pixels": _schema(
        ("scene_id", _S), ("px", _L), ("py", _L), ("VV", _D), ("VH", _D), ("angle", _D),
    ),
    "angle_grid": _schema(("scene_id", _S), ("px", _L), ("py", _L), ("angle", _D)),
    "dem": _schema(("px", _L), ("py", _L), ("elevation", _D)),
    # Ledger of units finished by earlier runs.
    "completed_units": _schema(
        ("job", _S), ("continent", _S), ("network", _S), ("unit", _S), ("completed_at", _TS),
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table below ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the input tables of one data folder.

    ``Tables(spark, root).readings`` returns the readings DataFrame; nothing is
    read until an action runs, and each plan only scans the columns it uses.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
