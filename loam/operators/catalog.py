"""Sensor catalog from archive text: member listing, names and coordinate recovery.

All recovery strategies run as one Spark job over ``(archive, member_no,
line_no, line)`` rows.  Per-line features are plain column expressions; a
single aggregation keyed by member then picks, per strategy, the winning line
with ``min_by``/``max_by`` on ``line_no``.  Only the first 100 lines of a member
matter, so every group is bounded whatever the archive size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.functions.coordinates import (
    first_two_plain_numbers,
    first_valid_pair,
    labelled_value,
    pair_in_name,
    valid_pair,
)
from loam.functions.geometry import haversine_m, wkt_point
from loam.functions.soil import strip_ws

MEMBER_KEY = ("archive", "member_no")
# Recovery strategies in priority order, with the label each writes to ``source``.
SOURCES = ("header", "metadata", "pattern_match", "filename")
# Lines examined by each strategy (line_no ranges, inclusive).
LABEL_LINES = (0, 49)
METADATA_LINES = (0, 99)
DATA_LINES = (1, 19)
MAX_NAME_LENGTH = 50


def is_member_path(path, is_dir):
    """Station files: not a directory, and ending in .stm or .csv or containing sm_ (any case)."""
    p = F.lower(path)
    return (~is_dir) & (p.endswith(".stm") | p.endswith(".csv") | p.contains("sm_"))


def member_lines(file_lines: DataFrame) -> DataFrame:
    """Lines of station members only (the filter is on each row's own path, no join needed)."""
    return file_lines.where(is_member_path(F.col("file_path"), F.col("is_dir")))


def archive_members(file_lines: DataFrame) -> DataFrame:
    """One row per station member with its line count and continent folder."""
    return member_lines(file_lines).groupBy(*MEMBER_KEY, "file_path").agg(
        F.count(F.lit(1)).alias("n_lines")
    ).select(*MEMBER_KEY, "file_path", F.substring_index("archive", "/", 1).alias("continent"), "n_lines")


def path_parts(path):
    return F.filter(F.split(F.translate(path, "\\", "/"), "/"), lambda p: p != "")


def path_identifiers(members: DataFrame, *keep: str) -> DataFrame:
    """Network, station and sensor from ``network/station/.../file.ext`` member paths, after the columns to ``keep``."""
    parts = path_parts(F.col("file_path"))
    last = F.element_at(parts, -1)
    sensor = F.when(F.instr(last, ".") > 0, F.regexp_replace(last, r"\.[^.]*$", "")).otherwise(last)
    return members.where(F.size(parts) >= 2).select(
        *MEMBER_KEY, *keep, F.get(parts, 0).alias("network"), F.get(parts, 1).alias("station"), sensor.alias("sensor")
    )


def clean_name(name):
    """Underscores to spaces, trimmed; names over 50 characters keep their first word."""
    s = strip_ws(F.regexp_replace(name, "_", " "))
    return F.when(F.length(s) > MAX_NAME_LENGTH, F.substring_index(s, " ", 1)).otherwise(s)


def clean_names(ids: DataFrame, *keep: str) -> DataFrame:
    return ids.select(*MEMBER_KEY, *keep, *[clean_name(F.col(c)).alias(c) for c in ("network", "station", "sensor")])


def _pair(lat, lon):
    return F.struct(lat.alias("latitude"), lon.alias("longitude"))


def coordinate_candidates(file_lines: DataFrame, first_n: int = 0) -> DataFrame:
    """Per member, the result of every recovery strategy (NULL when it finds nothing).

    Columns: ``archive, member_no, file_path, header, metadata, pattern_match,
    filename``, each strategy a ``struct(latitude, longitude)``, and with
    ``first_n`` also ``first_lines``, the member's first lines.  Every member
    has a line 0 (an empty file reads as one empty line), so the grouping of
    its lines covers every member.
    """
    no = F.col("line_no")
    text = strip_ws(F.col("line"))
    lines = member_lines(file_lines).where(no <= METADATA_LINES[1]).select(
        *MEMBER_KEY, "file_path", "line_no", "line", text.alias("text")
    )
    t, low = F.col("text"), F.lower(F.col("text"))
    in_labels = no.between(*LABEL_LINES)
    lat = labelled_value(t, "latitude")
    lon = labelled_value(t, "longitude")
    lat_hit = F.when(in_labels & lat.between(-90.0, 90.0), lat)
    lon_hit = F.when(in_labels & lon.between(-180.0, 180.0), lon)

    candidate = (
        (t.startswith("#") & low.contains("station"))
        | low.contains("location") | low.contains("coordinates") | low.contains("position")
        | t.rlike(r"[-+]?\d+\.\d{4,}")
    )
    meta_pair = F.when(no.between(*METADATA_LINES) & candidate, first_valid_pair(t))

    data_line = no.between(*DATA_LINES) & (t != "") & ~t.startswith("#")
    tok = first_two_plain_numbers(t)
    data_pair = F.when(data_line & valid_pair(tok["lat"], tok["lon"]), tok)

    feats = lines.select(
        *MEMBER_KEY, "file_path", "line_no",
        lat_hit.alias("lat_hit"), lon_hit.alias("lon_hit"),
        meta_pair.alias("meta_pair"), data_pair.alias("data_pair"), "line",
    )
    head = [F.sort_array(F.collect_list(F.when(no < first_n, F.struct("line_no", "line"))))["line"].alias("first_lines")] if first_n else []
    base_name = F.regexp_extract(F.col("file_path"), r"([^/\\]*)$", 1)
    # Every strategy's result is an output of this one aggregation, so later
    # expressions refer to plain columns instead of re-inlining the parsing.
    by_member = feats.groupBy(*MEMBER_KEY, "file_path").agg(
        F.max_by("lat_hit", F.when(F.col("lat_hit").isNotNull(), no)).alias("h_lat"),
        F.max_by("lon_hit", F.when(F.col("lon_hit").isNotNull(), no)).alias("h_lon"),
        F.min_by("meta_pair", F.when(F.col("meta_pair").isNotNull(), no)).alias("m"),
        F.min_by("data_pair", F.when(F.col("data_pair").isNotNull(), no)).alias("d"),
        F.any_value(pair_in_name(base_name)).alias("f"),
        *head,
    )
    return by_member.select(
        *MEMBER_KEY, "file_path",
        F.when(F.col("h_lat").isNotNull() & F.col("h_lon").isNotNull(), _pair(F.col("h_lat"), F.col("h_lon"))).alias("header"),
        F.when(F.col("m").isNotNull(), _pair(F.col("m.lat"), F.col("m.lon"))).alias("metadata"),
        F.when(F.col("d").isNotNull(), _pair(F.col("d.lat"), F.col("d.lon"))).alias("pattern_match"),
        F.when(F.col("f").isNotNull(), _pair(F.col("f.lat"), F.col("f.lon"))).alias("filename"),
        *(["first_lines"] if first_n else []),
    )


def strategy_result(candidates: DataFrame, source: str) -> DataFrame:
    """Members where one strategy finds coordinates, as ``(archive, member_no, latitude, longitude)``."""
    c = F.col(source)
    return candidates.where(c.isNotNull()).select(
        *MEMBER_KEY, c["latitude"].alias("latitude"), c["longitude"].alias("longitude")
    )


def resolve_coordinates(file_lines: DataFrame) -> DataFrame:
    """Each member's coordinates from the first strategy that finds them, with names and source."""
    chosen = F.coalesce(*[
        F.when(F.col(s).isNotNull(), F.struct(F.col(s)["latitude"].alias("latitude"),
                                             F.col(s)["longitude"].alias("longitude"),
                                             F.lit(s).alias("source")))
        for s in SOURCES
    ])
    hits = coordinate_candidates(file_lines).select(*MEMBER_KEY, "file_path", chosen.alias("c")).where(F.col("c").isNotNull())
    return clean_names(path_identifiers(hits, "file_path", "c"), "file_path", "c").select(
        *MEMBER_KEY, "file_path", "network", "station", "sensor",
        F.col("c.latitude").alias("latitude"), F.col("c.longitude").alias("longitude"),
        F.col("c.source").alias("source"),
    )


def coordinate_rejects(file_lines: DataFrame, first_n: int = 10) -> DataFrame:
    """Members with names but no recovered coordinates, with their first lines for diagnosis."""
    missing = coordinate_candidates(file_lines, first_n).where(F.coalesce(*SOURCES).isNull())
    return path_identifiers(missing, "file_path", "first_lines").select(
        *MEMBER_KEY, "file_path", "first_lines", F.lit("no_coordinates_found").alias("issue")
    )


def coordinate_quality_filter(resolved: DataFrame) -> DataFrame:
    """Drop recovered coordinates that are zero or equal."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return resolved.where((lat != 0) & (lon != 0) & (lat != lon))


def dedupe_sensors(filtered: DataFrame) -> DataFrame:
    """One row per network, station, sensor and exact coordinate: the first by archive and member."""
    key = ["network", "station", "sensor", "latitude", "longitude"]
    first = filtered.groupBy(*key).agg(
        F.min_by(F.struct("archive", "member_no", "source"), F.struct("archive", "member_no")).alias("r")
    )
    return first.select(
        F.col("r.archive").alias("archive"), F.col("r.member_no").alias("member_no"),
        "network", "station", "sensor", "latitude", "longitude", F.col("r.source").alias("source"),
    )


def repeated_coordinates(resolved: DataFrame, min_count: int = 10, top: int = 5) -> DataFrame:
    """Exact coordinates shared by more than ``min_count`` rows, first ``top`` by coordinate."""
    counts = resolved.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > min_count).orderBy("latitude", "longitude").limit(top)


def longitude_artifacts(resolved: DataFrame, min_count: int = 20, top: int = 5) -> DataFrame:
    """Longitudes rounded to 3 places (half to even) shared by more than ``min_count`` rows."""
    counts = resolved.groupBy(F.bround("longitude", 3).alias("lon3")).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > min_count).orderBy(F.desc("n"), "lon3").limit(top)


def coordinate_source_counts(resolved: DataFrame) -> DataFrame:
    return resolved.groupBy("source").agg(F.count(F.lit(1)).alias("n"))


def catalog_summary(catalog: DataFrame) -> DataFrame:
    """Counts and coordinate ranges of the final catalog (one row, also when empty)."""
    return catalog.agg(
        F.count(F.lit(1)).alias("sensors"),
        F.countDistinct("station").alias("stations"),
        F.countDistinct("network").alias("networks"),
        F.min("latitude").alias("lat_min"), F.max("latitude").alias("lat_max"),
        F.min("longitude").alias("lon_min"), F.max("longitude").alias("lon_max"),
    )


def top_networks(catalog: DataFrame, top: int = 5) -> DataFrame:
    counts = catalog.groupBy("network").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), "network").limit(top)


def sensor_points(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("geometry", wkt_point(F.col("longitude"), F.col("latitude")))


def coordinate_audit(resolved: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compare recovered coordinates with the sensor table's, matched on the normalised file path."""
    rec = resolved.select(
        *MEMBER_KEY, "source", F.translate("file_path", "\\", "/").alias("_path"),
        F.col("latitude").alias("cat_latitude"), F.col("longitude").alias("cat_longitude"),
    )
    tab = sensors.select("sensor_id", F.translate("file_path", "\\", "/").alias("_path"), "latitude", "longitude")
    j = rec.join(tab, "_path")
    swapped = F.coalesce(
        (F.col("cat_latitude") == F.col("longitude")) & (F.col("cat_longitude") == F.col("latitude")), F.lit(False)
    )
    return j.select(
        "sensor_id", *MEMBER_KEY, "source", "cat_latitude", "cat_longitude", "latitude", "longitude",
        haversine_m(F.col("cat_latitude"), F.col("cat_longitude"), F.col("latitude"), F.col("longitude")).alias("distance_m"),
        swapped.alias("swapped"),
    )


# Number patterns of the earlier heuristic: labelled values, adjacent pairs, and '#' station lines.
SIMPLE_LABEL_NUM = r"[-+]?\d*\.?\d+"
SIMPLE_PAIR_NUM = r"[-+]?\d+\.?\d*"
SIMPLE_FALLBACK_NUM = r"[-+]?\d+\.?\d+"


def _first_in_range_pair(nums):
    pairs = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(nums) - 2, F.lit(0))),
        lambda i: F.struct(F.get(nums, i).alias("lat"), F.get(nums, i + 1).alias("lon")),
    )
    ok = F.filter(pairs, lambda p: p["lat"].between(-90.0, 90.0) & p["lon"].between(-180.0, 180.0))
    return F.when(F.size(nums) >= 2, F.get(ok, 0))


def coords_simple(file_lines: DataFrame) -> DataFrame:
    """The earlier, looser coordinate heuristic, kept as an option beside ``resolve_coordinates``.

    It walks all of a member's lines in order with a ``(lat, lon)`` state: on a line naming
    lat/lon each number fills the first free slot it fits; otherwise the first
    in-range adjacent pair fills both slots when both are free.  If the walk
    ends incomplete, the last ``#`` line mentioning a station or location with
    an in-range pair decides.  It is known to return false longitudes.
    """
    from loam.functions.coordinates import numbers_in

    lines = member_lines(file_lines)
    raw = F.coalesce(F.col("line"), F.lit(""))
    low_raw = F.lower(raw)
    fallback_line = raw.startswith("#") & (low_raw.contains("station") | low_raw.contains("location"))
    fb_pair = F.when(fallback_line, _first_in_range_pair(numbers_in(raw, SIMPLE_FALLBACK_NUM)))
    # Only lines that name lat/lon can change the state more than once; of all other lines the first
    # with an in-range pair decides.  So a data file of any length leaves a few lines to walk.
    text = strip_ws(raw)
    named = (F.lower(text).contains("lat") | F.lower(text).contains("lon")) & ~text.startswith("#")
    paired = ~named & ~text.startswith("#") & _first_in_range_pair(numbers_in(text, SIMPLE_PAIR_NUM)).isNotNull()
    line = F.struct("line_no", "raw")
    grouped = lines.select(
        *MEMBER_KEY, "file_path", "line_no", raw.alias("raw"), fb_pair.alias("fb"), named.alias("named"), paired.alias("paired")
    ).groupBy(*MEMBER_KEY, "file_path").agg(
        F.sort_array(F.concat(
            F.collect_list(F.when(F.col("named"), line)),
            F.array_compact(F.array(F.min(F.when(F.col("paired"), line)))))).alias("ls"),
        F.max_by("fb", F.when(F.col("fb").isNotNull(), F.col("line_no"))).alias("fallback"),
    )
    null_d = F.lit(None).cast("double")
    init = F.struct(null_d.alias("lat"), null_d.alias("lon"))

    def fill_slot(a, v):
        return (
            F.when(a["lat"].isNull() & v.between(-90.0, 90.0), F.struct(v.alias("lat"), a["lon"].alias("lon")))
            .when(a["lon"].isNull() & v.between(-180.0, 180.0), F.struct(a["lat"].alias("lat"), v.alias("lon")))
            .otherwise(a)
        )

    def step(acc, item):
        t = strip_ws(item["raw"])
        low = F.lower(t)
        skip = (acc["lat"].isNotNull() & acc["lon"].isNotNull()) | (t == "") | t.startswith("#")
        labelled = F.aggregate(numbers_in(t, SIMPLE_LABEL_NUM), acc, fill_slot)
        s1 = F.when(low.contains("lat") | low.contains("lon"), labelled).otherwise(acc)
        p = _first_in_range_pair(numbers_in(t, SIMPLE_PAIR_NUM))
        s2 = F.when(s1["lat"].isNull() & s1["lon"].isNull() & p.isNotNull(),
                    F.struct(p["lat"].alias("lat"), p["lon"].alias("lon"))).otherwise(s1)
        return F.when(skip, acc).otherwise(s2)

    state = F.aggregate("ls", init, step)
    complete = state["lat"].isNotNull() & state["lon"].isNotNull()
    result = F.when(complete, state).otherwise(F.col("fallback"))
    out = grouped.select(*MEMBER_KEY, "file_path", result.alias("r")).where(
        F.col("r").isNotNull() & F.col("r.lat").isNotNull() & F.col("r.lon").isNotNull()
    )
    return clean_names(path_identifiers(out, "file_path", "r"), "file_path", "r").select(
        *MEMBER_KEY, "file_path", "network", "station", "sensor",
        F.col("r.lat").alias("latitude"), F.col("r.lon").alias("longitude"),
        F.lit("simple").alias("source"),
    )


def coordinate_audit_summary(audit: DataFrame, sensors: DataFrame, far_m: float = 1000.0) -> DataFrame:
    """Per network: matched members, how many disagree beyond ``far_m`` metres, swaps, median distance."""
    nets = sensors.select("sensor_id", "continent", "network")
    d = F.col("distance_m")
    return audit.join(nets, "sensor_id").groupBy("continent", "network").agg(
        F.count(F.lit(1)).alias("matched"),
        F.count_if(d > far_m).alias("far"),
        F.count_if(F.col("swapped")).alias("swapped"),
        F.median(d).alias("median_distance_m"),
        F.max(d).alias("max_distance_m"),
    )
