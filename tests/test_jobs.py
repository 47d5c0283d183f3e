"""Jobs end to end: outputs per unit, resuming from the ledger, round trips through the sinks."""

from __future__ import annotations

import io
import struct
import zipfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from loam.operators import daily, reshape
from loam.plans import jobs
from loam.plans.incremental import DailyTable
from loam.sources.tables import Tables, read_table
from loam.sources.wide_csv import scan_wide_csv
from loam.streaming.daily import late_lines_dropped, start_daily_stream


def test_daily_extract_writes_units_and_resumes(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    out, ledger = str(tmp_path / "daily"), str(tmp_path / "ledger")
    status = jobs.run_daily_extract(spark, t.readings, t.sensors, out, ledger).collect()
    first = {(r["continent"], r["network"], r["unit"]): r["status"] for r in status}
    assert first and set(first.values()) <= {"success", "failed"}
    written = spark.read.option("header", "true").csv(status[0]["output"])
    assert written.count() == jobs.daily_rows(t.readings, t.sensors).count()
    assert "geometry" in written.columns
    again = jobs.run_daily_extract(spark, t.readings, t.sensors, out, ledger).collect()
    assert all(r["status"] in ("skipped", "failed") for r in again)
    for r in again:
        if first[(r["continent"], r["network"], r["unit"])] == "success":
            assert r["status"] == "skipped"
    forced = jobs.run_daily_extract(spark, t.readings, t.sensors, out, ledger, overwrite=True).collect()
    assert {r["status"] for r in forced} <= {"success", "failed"}


def test_pending_work_respects_ledger(spark, sf0001):
    pending = jobs.pending_work(spark, sf0001)
    everything = jobs.pending_work(spark, sf0001, overwrite=True)
    done = read_table(spark, sf0001, "completed_units").where("job = 'daily_extract'")
    overlap = everything.join(done.select("continent", "network", "unit"), ["continent", "network", "unit"], "left_semi")
    assert pending.count() == everything.count() - overlap.count()


def test_wide_csv_round_trip(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    path = str(tmp_path / "wide")
    jobs.write_wide_csv(jobs.daily_wide_lines(t.readings, t.sensors, ("mean",)), path)
    back = scan_wide_csv(spark, path).where(F.col("value").isNotNull()).select(
        "sensor_id", "date", F.col("value").alias("back"))
    want = jobs.daily_rows(t.readings, t.sensors, statistics=("mean",)).where(F.col("value").isNotNull())
    joined = want.join(back, ["sensor_id", "date"], "full_outer")
    assert joined.where(F.col("value").isNull() | F.col("back").isNull()).count() == 0
    assert joined.where(F.abs(F.col("value") - F.col("back")) > 0).count() == 0


def test_pivot_unpivot_round_trip(spark):
    long = spark.createDataFrame(
        [(1, "2020-01-01", 0.5), (1, "2020-01-03", None), (2, "2020-01-02", 0.25)],
        "sensor_id long, d string, mean double",
    ).withColumn("date", F.to_date("d")).drop("d")
    wide = reshape.pivot_dates(long, ["sensor_id"], "date", "mean").withColumn("geometry", F.lit("POINT (1 2)"))
    assert "2020-01-02" in wide.columns
    back = sorted(tuple(r) for r in reshape.unpivot_dates(wide, ["sensor_id"], "date", "mean").collect())
    assert [(a, str(b), c) for a, b, c in back] == [(1, "2020-01-01", 0.5), (2, "2020-01-02", 0.25)]


def test_streaming_matches_batch_and_counts_late_lines(spark, sf0001, tmp_path):
    readings = read_table(spark, sf0001, "readings")
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    years = sorted(r[0] for r in readings.select(F.year("received_at")).distinct().collect())
    for y in years:
        readings.where(F.year("received_at") == y).coalesce(1).write.parquet(f"{src}/y={y}")
    # made-up closing line a year later, so the watermark closes every day
    closing = readings.limit(1).select(
        F.lit(-1).cast("long").alias("sensor_id"), "continent", "network", F.lit("heartbeat").alias("variable"),
        F.lit(datetime(2030, 1, 1)).cast("timestamp_ntz").alias("ts"), F.lit(None).cast("double").alias("value"),
        "quality_flag", "provider_flag", "received_at")
    closing.write.parquet(f"{src}/y=9999")
    query = start_daily_stream(spark, f"{src}/*", out, ck)
    got = spark.read.parquet(out)
    batch = daily.daily_aggregates(daily.soil_moisture_rows(readings)).where("n_values > 0")
    assert got.count() == batch.count()
    assert late_lines_dropped(query) == 0
    masked = daily.masked_daily(batch, ("mean", "median", "std")).select(
        "sensor_id", "date", *[F.col(c).alias(f"b_{c}") for c in ("mean", "median", "std")])
    joined = got.join(masked, ["sensor_id", "date"])
    for c in ("mean", "median", "std"):
        same = F.equal_null(F.round(F.col(c), 12), F.round(F.col(f"b_{c}"), 12))
        assert joined.where(~same).count() == 0, c


def test_incremental_merge_equals_batch(spark, sf0001, tmp_path):
    readings = read_table(spark, sf0001, "readings")
    cutoff = datetime(2021, 1, 1, tzinfo=timezone.utc)
    table = DailyTable(spark, str(tmp_path / "inc"))
    table.initialize(readings, cutoff)
    assert table.merge(readings) > 0
    assert table.merge(readings) == 0  # rerun: nothing new, nothing changes
    merged = table.read()
    full = daily.daily_all_statistics(readings)
    cmp = merged.alias("m").join(full.alias("f"), ["sensor_id", "date", "statistic"], "full_outer")
    assert cmp.where(F.col("m.value").isNull() != F.col("f.value").isNull()).count() == 0
    assert cmp.where(F.abs(F.col("m.value") - F.col("f.value")) > 1e-12).count() == 0
    assert merged.count() == full.count()


def test_sensor_catalog_job(spark, sf0001, tmp_path):
    result = jobs.run_sensor_catalog(spark, read_table(spark, sf0001, "file_lines"), str(tmp_path / "cat"), "csv")
    assert result["summary"]["sensors"] > 0
    assert result["dropped_by_filter"] >= 0 and result["rejects"] >= 0
    assert spark.read.option("header", "true").csv(f"{result['output']}/sensors").count() == result["summary"]["sensors"]


def test_validation_quarantine(spark, sf0001, tmp_path):
    from loam.operators.validation import readings_validation, run_validation

    t = Tables(spark, sf0001)
    validated = readings_validation(t.readings, t.sensors)
    paths = run_validation(validated, str(tmp_path / "validation"))
    quarantined = spark.read.parquet(paths["quarantine"])
    counts = spark.read.parquet(paths["issue_counts"])
    assert quarantined.count() == validated.where("issue <> 'ok'").count()
    assert counts.agg(F.sum("n")).first()[0] == t.readings.count()


def test_satellite_job_reads_site_tables(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    site_status = jobs.run_site_aggregate(spark, t.readings, t.sensors, str(tmp_path / "sites"),
                                          str(tmp_path / "ledger"), overwrite=True).collect()
    site_table = jobs.read_site_tables(spark, site_status[0]["output"])
    assert site_table.count() > 0
    status = jobs.run_satellite_extract(spark, t, site_table, str(tmp_path / "sat"), str(tmp_path / "ledger"),
                                        variables=("NDVI", "slope")).collect()
    assert {r["unit"] for r in status} == {"NDVI", "slope"}
    assert {r["status"] for r in status} <= {"success", "failed"}
    again = jobs.run_satellite_extract(spark, t, site_table, str(tmp_path / "sat"), str(tmp_path / "ledger"),
                                       variables=("NDVI", "slope")).collect()
    assert all(r["status"] in ("skipped", "failed") for r in again)
    try:
        jobs.run_satellite_extract(spark, t, site_table, str(tmp_path / "sat"), str(tmp_path / "ledger"),
                                   variables=("NDVX",))
        raise AssertionError("unknown variable accepted")
    except ValueError:
        pass


def test_stream_counts_lines_after_their_day_closed(spark, tmp_path):
    from loam.sources.tables import SCHEMAS

    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    arrival = datetime(2030, 1, 1)

    def deliver(name, rows):
        # made-up readings: (sensor_id, ts, value)
        full = [(s, "e", "n", "soil_moisture", ts, v, None, None, arrival) for s, ts, v in rows]
        spark.createDataFrame(full, SCHEMAS["readings"]).coalesce(1).write.parquet(f"{src}/{name}")

    deliver("a", [(1, datetime(2020, 1, 1, 1), 0.2), (1, datetime(2020, 1, 1, 2), 0.4)])
    deliver("b", [(1, datetime(2020, 1, 20, 1), 0.3)])
    # Spark drops a line once the watermark that passed its day has been in force for one batch.
    deliver("c", [(1, datetime(2020, 1, 21, 1), 0.3)])
    deliver("d", [(1, datetime(2020, 1, 1, 3), 0.9), (1, datetime(2020, 3, 1, 1), 0.5)])
    query = start_daily_stream(spark, f"{src}/*", out, ck, watermark="2 days")
    days = {r["date"].isoformat(): r for r in spark.read.parquet(out).collect()}
    assert abs(days["2020-01-01"]["mean"] - 0.3) < 1e-12  # the late 0.9 is not folded in
    assert late_lines_dropped(query) >= 1


def test_stream_takes_many_files_together_and_holds_one_row_a_day(spark, tmp_path):
    from loam.sources.tables import SCHEMAS

    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    arrival = datetime(2030, 1, 1)
    # made-up readings, one file each: copies in other files, both zeros, an even count, and a closing line years later
    lines = [(1, datetime(2020, 1, 1, 1), 0.1), (1, datetime(2020, 1, 1, 1), 0.1), (1, datetime(2020, 1, 1, 2), 0.2), (1, datetime(2020, 1, 1, 3), 0.6),
             (1, datetime(2020, 1, 1, 4), 0.3), (2, datetime(2020, 1, 1, 4), 0.0), (2, datetime(2020, 1, 1, 4), -0.0), (2, datetime(2020, 1, 1, 5), 0.3)]
    for i, (sensor, ts, value) in enumerate([*lines, (-1, datetime(2025, 1, 1), None)]):
        spark.createDataFrame([(sensor, "e", "n", "soil_moisture", ts, value, None, None, arrival)], SCHEMAS["readings"]).coalesce(1).write.parquet(f"{src}/{i}")
    query = start_daily_stream(spark, f"{src}/*", out, ck)
    batches = [p for p in query.recentProgress if p["numInputRows"]]
    assert len(batches) == 1
    assert sum(op["numRowsTotal"] for op in batches[0]["stateOperators"]) == 2
    got = {r["sensor_id"]: (r["mean"], r["median"], r["std"]) for r in spark.read.parquet(out).collect()}
    assert got == {1: pytest.approx((0.3, 0.25, 0.035**0.5)), 2: pytest.approx((0.15, 0.15, 0.15))}


def test_a_failed_unit_leaves_the_others_alone(spark, sf0001, tmp_path):
    """One network's rows cannot be computed (a made-up fault); it alone fails, and a later run completes it."""
    t = Tables(spark, sf0001)
    bad = t.sensors.join(jobs.soil_networks(t.readings), ["continent", "network"]).agg(F.min("network")).first()[0]
    faulty = t.sensors.withColumn("station", F.when(F.col("network") == bad, F.raise_error(F.lit("made-up fault")).cast("string")).otherwise(F.col("station")))

    def run(sensors):
        done = jobs.run_multi_variable_extract(spark, t.readings, sensors, str(tmp_path / "out"), str(tmp_path / "ledger")).collect()
        return {r["network"]: (r["status"], r["message"]) for r in done}

    first = run(faulty)
    assert first[bad][0] == "failed" and "made-up fault" in first[bad][1]
    assert {status for network, (status, _) in first.items() if network != bad} == {"success"}
    second = run(t.sensors)
    assert second[bad] == ("success", None) and {s for n, (s, _) in second.items() if n != bad} == {"skipped"}


def test_a_merge_writes_only_the_months_it_touches(spark, tmp_path):
    from loam.sources.tables import SCHEMAS

    def lines(*rows):
        # made-up readings: (ts, value, received_at)
        return spark.createDataFrame([(1, "e", "n", "soil_moisture", ts, v, None, None, at) for ts, v, at in rows], SCHEMAS["readings"])

    old = [(datetime(2020, m, 5), 0.1 * m, datetime(2020, m, 6)) for m in (1, 2, 3)]
    table = DailyTable(spark, str(tmp_path / "t"))
    table.initialize(lines(*old), datetime(2020, 4, 1))
    assert table.merge(lines(*old, (datetime(2020, 2, 5, 1), 0.4, datetime(2020, 4, 2)))) == 1
    versions = sorted(sorted(p.name for p in v.glob("month=*")) for v in (tmp_path / "t").glob("v-*"))
    assert versions == [["month=202001", "month=202002", "month=202003"], ["month=202002"]]
    means = {r["date"].month: r["value"] for r in table.read().where("statistic = 'mean'").collect()}
    assert [round(means[m], 9) for m in (1, 2, 3)] == [0.1, 0.3, 0.3]
