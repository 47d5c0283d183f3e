"""Long <-> wide reshaping of daily tables.

Data stays long inside the library.  The wide layout (one column per day) is
produced only at the sink, as rendered CSV lines: each network has its own
calendar, so one shared DataFrame schema cannot hold all of them, and
rendering per row avoids a driver-side pivot over thousands of dates.
"""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loam.functions.geometry import plain_number, wkt_point
from loam.operators.attributes import STATIC_COLUMNS, normalized_path
from loam.sources.export import csv_field

#: Cells of a wide table that are turned into rows at a time.
MOST_CELLS = 1 << 20


def pivot_dates(long: DataFrame, keys, date_col: str = "date", value_col: str = "value") -> DataFrame:
    """Long -> wide DataFrame with one ``yyyy-MM-dd`` column per date, sorted.

    Only the distinct date list (bounded by the calendar) is collected to the
    driver to name the columns; the pivot itself is one aggregation.
    """
    keyed = long.withColumn("_d", F.date_format(date_col, "yyyy-MM-dd"))
    dates = sorted(r[0] for r in keyed.select("_d").where(F.col("_d").isNotNull()).distinct().collect())
    return keyed.groupBy(*keys).pivot("_d", dates).agg(F.first(value_col))


def _as_date(name: str) -> date | None:
    try:
        return date.fromisoformat(name) if len(name) == 10 else None
    except ValueError:
        return None


def unpivot_dates(wide: DataFrame, ids, name_col: str = "date", value_col: str = "value") -> DataFrame:
    """Wide -> long: numeric columns named ``yyyy-MM-dd`` become rows, empty cells are dropped.

    Columns with other names or types cannot hold daily values and are not even read.  The cells are
    turned in Arrow batches: an expression over thousands of columns takes far longer to plan and compile
    than to run.
    """
    numeric = (T.DoubleType, T.FloatType, T.LongType, T.IntegerType)
    days = {f.name: day for f in wide.schema.fields
            if f.name not in set(ids) and isinstance(f.dataType, numeric) and (day := _as_date(f.name))}
    keys = wide.select(*ids)
    schema = T.StructType([*keys.schema.fields, T.StructField(name_col, T.DateType()), T.StructField(value_col, T.DoubleType())])
    calendar, n_keys = list(days.values()), len(keys.schema)

    def turned(batches):
        for batch in batches:
            step = max(1, MOST_CELLS // max(batch.num_rows, 1))
            for first in range(0, len(calendar), step):
                columns = batch.columns[n_keys + first : n_keys + first + step]
                cells = pa.chunked_array([c.cast(pa.float64()) for c in columns], pa.float64()).combine_chunks()
                filled = pc.indices_nonzero(cells.is_valid()).to_numpy()
                row, column = filled % batch.num_rows, filled // batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).take(pa.array(row)) for k in range(n_keys)),
                     pa.array(calendar[first : first + step], pa.date32()).take(pa.array(column)), cells.take(pa.array(filled))],
                    schema.names)

    return wide.select(*ids, *days).mapInArrow(turned, schema)


def wide_csv_lines(daily_long: DataFrame, sensors: DataFrame, spans: DataFrame, unit_cols=("statistic",)) -> DataFrame:
    """The wide daily export rendered as CSV text lines, one header per unit.

    ``daily_long`` holds ``(*unit_cols, continent, network, sensor_id, date,
    value)`` on the network calendar; ``spans`` gives each network's
    ``first_date``/``last_date``.  Line 0 of a unit is the header: an unnamed
    index column, the thirteen static columns, one column per day and
    ``geometry``.  Each sensor line joins its values in date order, which
    lines up with the header because every sensor covers its network's span.
    """
    units = [*unit_cols, "continent", "network"]
    static = sensors.select("continent", *STATIC_COLUMNS, "file_path")
    per_sensor = daily_long.groupBy(*units, "sensor_id").agg(
        F.sort_array(F.collect_list(F.struct("date", "value"))).alias("_vals")
    )
    rows = per_sensor.join(static.drop("network"), ["continent", "sensor_id"]).withColumn(
        "_pos", F.row_number().over(
            Window.partitionBy(*units).orderBy(normalized_path(F.col("file_path")), "sensor_id")
        ) - 1
    )
    schema = {f.name: f.dataType for f in sensors.schema.fields}
    static_cells = [csv_field(F.col(c), schema.get(c, T.StringType())) for c in STATIC_COLUMNS]
    values = F.array_join(F.transform("_vals", lambda x: F.coalesce(plain_number(x["value"]), F.lit(""))), ",", "")
    geometry = csv_field(wkt_point(F.col("longitude"), F.col("latitude")), T.StringType())
    body = rows.select(
        *units, (F.col("_pos") + 1).alias("line_no"),
        F.concat_ws(",", F.col("_pos").cast("string"), *static_cells, values, geometry).alias("line"),
    )
    unit_keys = daily_long.select(*units).distinct().join(spans, ["continent", "network"])
    days = F.array_join(F.transform(F.sequence("first_date", "last_date"), lambda d: F.date_format(d, "yyyy-MM-dd")), ",")
    header = unit_keys.select(
        *units, F.lit(0).alias("line_no"),
        F.concat_ws(",", F.lit(""), *[F.lit(c) for c in STATIC_COLUMNS], days, F.lit("geometry")).alias("line"),
    )
    return header.unionByName(body)
