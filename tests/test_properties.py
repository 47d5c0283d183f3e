"""Laws and brute-force checks over the sample tables."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from loam.plans import ground, jobs, satellite
from loam.sources.tables import read_table


def test_approx_median_is_an_observed_value_near_the_middle_rank(spark, sf001):
    got = {(r["sensor_id"], r["date"]): r for r in ground.approx_daily_median(spark, sf001).collect()}
    rows = read_table(spark, sf001, "readings").where(
        F.translate(F.lower(F.btrim("variable")), " ", "_") == "soil_moisture"
    ).select("sensor_id", "ts", "value").distinct().collect()
    values = defaultdict(list)
    for r in rows:
        if r["value"] is not None and not math.isnan(r["value"]):
            values[(r["sensor_id"], r["ts"].date())].append(r["value"])
    assert set(values) == set(got)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[key]
        assert row["n"] == n
        if row["median_approx"] is None:
            continue
        allowed = max(1, math.ceil(0.01 * n))
        mid = (n - 1) / 2
        ranks = [i for i, v in enumerate(vals) if v == row["median_approx"]]
        assert ranks and min(abs(i - mid) for i in ranks) <= allowed, key


def test_valid_plus_invalid_is_span(spark, sf001):
    df = ground.sensor_summary_full(spark, sf001)
    assert df.where(F.col("data_count") + F.col("invalid_count") != F.col("span_days")).count() == 0


def test_histogram_counts_every_longitude(spark, sf001):
    total = ground.longitude_histogram(spark, sf001).agg(F.sum("n")).first()[0]
    assert total == read_table(spark, sf001, "sensors").where("longitude IS NOT NULL").count()


def test_validation_keeps_every_line(spark, sf001):
    v = ground.readings_validation(spark, sf001)
    assert v.count() == read_table(spark, sf001, "readings").count()
    assert v.select("issue").distinct().count() >= 3


def test_align_rows_per_site_and_variable(spark, sf001):
    aligned = satellite.align_dates(spark, sf001)
    per = aligned.groupBy("continent", "network", "longitude", "latitude", "variable").agg(
        F.count(F.lit(1)).alias("rows"), F.count("date").alias("dated"))
    union = satellite.union_dates(spark, sf001).groupBy("continent", "network", "variable").agg(
        F.count(F.lit(1)).alias("u"))
    joined = per.join(union, ["continent", "network", "variable"], "left")
    bad = joined.where(F.col("rows") != F.greatest(F.lit(1), F.coalesce(F.col("u"), F.lit(0))))
    assert bad.count() == 0


def test_result_ignores_partitioning(spark, sf001):
    a = ground.daily_all_statistics(spark, sf001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = ground.daily_all_statistics(spark, sf001)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_site_aggregate_skips_completed_units(spark, sf001):
    rows = jobs.site_aggregate(spark, sf001).select(
        "continent", "network", F.concat("statistic", F.lit("/agg_"), "aggregate").alias("unit")).distinct()
    done = read_table(spark, sf001, "completed_units").where("job = 'site_aggregate'").select(
        "continent", "network", "unit")
    assert rows.join(done, ["continent", "network", "unit"], "left_semi").count() == 0


def test_validation_numbers_a_hot_group_of_copies(spark, monkeypatch):
    from datetime import datetime

    from loam.operators import validation
    from loam.sources.tables import SCHEMAS

    monkeypatch.setattr(validation, "EXPAND_CHUNK", 1000)
    # made-up deliveries: one line repeated 3,500 times, plus one other line and an unknown sensor
    hot = spark.range(3500).select(
        F.lit(1).cast("long").alias("sensor_id"), F.lit("e").alias("continent"), F.lit("n").alias("network"),
        F.lit("soil_moisture").alias("variable"), F.lit(datetime(2020, 1, 1)).cast("timestamp_ntz").alias("ts"),
        F.lit(0.25).alias("value"), F.lit(None).cast("string").alias("quality_flag"),
        F.lit(None).cast("string").alias("provider_flag"), F.lit(datetime(2020, 1, 5)).alias("received_at"),
    )
    other = spark.createDataFrame(
        [(1, "e", "n", "soil_moisture", datetime(2020, 1, 2), 1.5, None, None, datetime(2020, 1, 2)),
         (9, "e", "n", "soil_moisture", datetime(2020, 1, 2), 0.5, None, None, datetime(2020, 1, 2))],
        SCHEMAS["readings"],
    )
    sensors = spark.createDataFrame([(1, "e", "n", "s", "x", "sm", "p", 1.0, 2.0) + (None,) * 7], SCHEMAS["sensors"])
    out = validation.readings_validation(hot.unionByName(other), sensors)
    rows = out.where("value = 0.25").collect()
    assert sorted(r["occurrence"] for r in rows) == list(range(1, 3501))
    issues = [r["issue"] for r in rows]
    assert issues.count("ok") == 1 and issues.count("duplicate") == 3499
    assert all(r["late"] for r in rows)
    rest = {r["sensor_id"]: r["issue"] for r in out.where("value <> 0.25").collect()}
    assert rest == {1: "out_of_range", 9: "unknown_sensor"}
