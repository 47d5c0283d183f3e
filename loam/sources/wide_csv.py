"""Reading wide daily CSV files whose date columns differ from file to file.

A single multi-file ``read.csv`` would align columns by position across
files and mix up the calendars of different networks.  Instead every file is
read as text, its header line is kept aside, and each data line is paired with
its own file's header: the first fourteen fields (an index and the thirteen
static columns) are parsed as CSV, the remaining fields are the daily values
and the last one is the WKT geometry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.functions.soil import nan_to_null
from loam.operators.attributes import STATIC_COLUMNS, STATIC_NUMERIC

# The leading fields: an index and the thirteen static columns, quoted or not.
_FIELD = r'(?:"(?:[^"]|"")*"|[^,"]*)'
_HEAD = rf"^({_FIELD}(?:,{_FIELD}){{{len(STATIC_COLUMNS)}}}),(.*)$"
_STATIC_SCHEMA = ", ".join(["idx STRING"] + [f"`{c}` STRING" for c in STATIC_COLUMNS])


def coerce_numeric(text):
    """Unparseable cells (empty, blank, text) become NULL, as does NaN."""
    return nan_to_null(F.regexp_replace(text, r"^\s+|\s+$", "").try_cast("double"))


def scan_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Long ``(file, static columns..., date, value)`` rows from wide daily CSV files below ``path``.

    Partition folders (``statistic=...``) become columns as usual.  Cells that
    do not parse as numbers are missing; columns whose name is not a date are
    ignored.
    """
    raw = spark.read.text(path).withColumn("file", F.col("_metadata.file_path"))
    parts = raw.select(
        "*",
        F.regexp_extract("value", _HEAD, 1).alias("_head"),
        F.regexp_extract("value", _HEAD, 2).alias("_rest"),
    )
    cells = F.split(F.col("_rest"), ",")
    body_cells = F.slice(cells, 1, F.size(cells) - 1)
    is_header = F.col("value").startswith(",sensor_id,")
    headers = parts.where(is_header).select("file", body_cells.alias("_names"))
    # Static columns come from the file itself; partition folders of the same name are dropped.
    keep = [c for c in raw.columns if c != "value" and c not in STATIC_COLUMNS]
    data = parts.where(~is_header & (F.col("_head") != "")).select(
        *keep,
        F.from_csv(F.col("_head"), _STATIC_SCHEMA).alias("_s"),
        body_cells.alias("_cells"),
        F.element_at(cells, -1).alias("geometry"),
    )
    joined = data.join(headers, "file")
    exploded = joined.select(
        *[c for c in data.columns if c not in ("_s", "_cells")],
        *[F.col(f"_s.`{c}`").alias(c) for c in STATIC_COLUMNS],
        F.explode(F.arrays_zip(F.col("_names").alias("name"), F.col("_cells").alias("cell"))).alias("_z"),
    )
    out = exploded.select(
        *[c for c in exploded.columns if c != "_z"],
        F.try_to_date(F.col("_z.name"), "yyyy-MM-dd").alias("date"),
        coerce_numeric(F.col("_z.cell")).alias("value"),
    ).where(F.col("date").isNotNull())
    typed = [
        coerce_numeric(F.col(c)).alias(c) if c in STATIC_NUMERIC or c in ("latitude", "longitude")
        else (F.col(c).try_cast("bigint").alias(c) if c == "sensor_id" else F.col(c))
        for c in out.columns
    ]
    return out.select(*typed)
