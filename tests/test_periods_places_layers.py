"""Outages, periods, places, correlations, point layers and site lists on small rows made for the test."""

from __future__ import annotations

import math
import random
from datetime import date

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from loam.operators import periods, reshape
from loam.operators.parameters import station_parameters
from loam.operators.places import site_clusters
from loam.operators.series import correlation, monthly_matchup
from loam.operators.sites import representative_sites
from loam.plans import satellite
from loam.sources.tables import SCHEMAS, Tables

DAILY = "sensor_id long, date date, value double"


def test_outages_lie_between_valid_days(spark):
    rows = [(1, date(2020, 5, d), v) for d, v in ((1, 0.1), (2, 0.2), (4, None), (6, 0.3))]
    rows += [(2, date(2020, 5, 1), None), (2, date(2020, 5, 9), 0.5), (2, date(2020, 5, 20), None)]
    found = periods.sensor_outages(spark.createDataFrame(rows, DAILY)).collect()
    assert [tuple(r) for r in found] == [(1, date(2020, 5, 3), date(2020, 5, 5), 3, 1, 0.2, 0.3)]


def test_outages_and_valid_days_fill_the_span(spark, sf0001):
    from loam.operators.daily import daily_statistic

    daily = daily_statistic(Tables(spark, sf0001).readings)
    lost = periods.sensor_outages(daily).groupBy("sensor_id").agg(F.sum("days").alias("lost"))
    spans = daily.where("value is not null").groupBy("sensor_id").agg(
        F.count("*").alias("valid"), (F.datediff(F.max("date"), F.min("date")) + 1).alias("span")).join(lost, "sensor_id", "left")
    rows = spans.collect()
    assert rows and all(r.valid + (r.lost or 0) == r.span for r in rows)


def test_weeks_run_over_the_end_of_a_year(spark):
    rows = [(1, date(2020, 12, 30), 0.1), (1, date(2021, 1, 1), 0.2), (1, date(2021, 1, 3), 0.4), (1, date(2021, 1, 4), None)]
    found = {(r.period, r.period_start): r for r in periods.period_statistics(spark.createDataFrame(rows, DAILY)).collect()}
    assert set(found) == {("week", date(2020, 12, 28)), ("month", date(2020, 12, 1)), ("month", date(2021, 1, 1))}
    week = found["week", date(2020, 12, 28)]
    assert week.days == 3 and week.coverage == pytest.approx(300 / 7) and week.p25 == pytest.approx(0.15)
    assert found["month", date(2020, 12, 1)].std == 0


def test_anomalies_of_three_years(spark):
    rows = [(1, date(2019 + k, 5, d), (k + 1) / 10) for k in range(3) for d in (1, 9)] + [(1, date(2020, 6, 1), 0.5)]
    found = {r.month: r for r in periods.monthly_anomalies(spark.createDataFrame(rows, DAILY)).collect()}
    assert [found[date(2019 + k, 5, 1)].anomaly for k in range(3)] == pytest.approx([-0.1, 0, 0.1])
    assert [found[date(2019 + k, 5, 1)].score for k in range(3)] == pytest.approx([-1.224745, 0, 1.224745], abs=1e-6)
    assert found[date(2020, 6, 1)].score is None and found[date(2020, 6, 1)].years == 1


def sensor_rows(spark, places, network="N"):
    """Sensors (made up) at (longitude, latitude), numbered from 0."""
    columns = SCHEMAS["sensors"].fieldNames()
    rows = [{"sensor_id": i, "continent": "c", "network": n if isinstance(n := network, str) else n[i], "station": f"s{i}",
             "longitude": x, "latitude": y} for i, (x, y) in enumerate(places)]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS["sensors"])


def metres(a, b):
    (x1, y1), (x2, y2) = ((math.radians(v) for v in p) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(math.sqrt(min(max(h, 0), 1)))


def test_places_equal_all_pairs(spark):
    rng = random.Random(3)
    chain = [(10.0, 50.0 + k * 0.0018) for k in range(5)]  # 200 m apart each
    places = chain + [(180.0, 10.0), (-180.0, 10.0005), (179.9995, 10.0), (50.0, 120.0), (50.0, 120.001), (0.0, 90.0), (77.0, 89.9999)]
    places += [(20 + rng.random() * 0.02, 40 + rng.random() * 0.02) for _ in range(90)]
    places += [places[20], places[21]]  # two more sensors at known sites
    network = ["A" if i != 2 else "B" for i in range(len(places))]
    found = {(r.network, r.longitude, r.latitude): r for r in site_clusters(sensor_rows(spark, places, network)).collect()}
    own = list(range(len(places)))
    for _ in places:
        for i, a in enumerate(places):
            for j, b in enumerate(places):
                if network[i] == network[j] and own[j] < own[i] and metres(a, b) <= 250:
                    own[i] = own[j]
    for i, (x, y) in enumerate(places):
        row = found[network[i], x, y]
        members = [k for k in range(len(places)) if own[k] == own[i]]
        assert (row.place_id, row.n_sensors, row.n_sites) == (own[i], len(members), len({places[k] for k in members}))
    assert len(found) == len({*zip(network, places)})


def test_two_probes_count_the_same(spark):
    """Made-up lines: one probe sends many, the other one."""
    lines = [(0, f"2020-01-01 {h:02}:00:00", 0.1, " Soil Moisture") for h in range(20)] + [(1, "2020-01-01 05:00:00", 0.3, "soil_moisture")]
    lines += [(0, "2020-01-01 01:00:00", v, "precipitation") for v in (1.5, 1.5, 2.0, -9999.0, float("nan"), None)]
    lines += [(1, "2020-01-01 02:00:00", 7.0, "soil moisture"), (1, "2020-01-02 02:00:00", 7.0, "soil moisture"), (0, "2020-01-01 01:00:00", 1.0, "wind")]
    readings = spark.createDataFrame(lines, "sensor_id long, ts string, value double, variable string").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    sensors = sensor_rows(spark, [(1.0, 1.0), (1.0, 1.0)]).withColumn("station", F.lit("007"))
    row, = station_parameters(readings, sensors).collect()
    assert row.asDict() == {"continent": "c", "network": "N", "station": "007", "date": date(2020, 1, 1), "soil_moisture": pytest.approx(0.2),
                            "soil_temperature": None, "air_temperature": None, "precipitation": 3.5, "n_sensors": 2}


def test_correlation_of_three_days(spark):
    site = ("c", "n", 1.0, 2.0)
    days = [date(2020, 1, d) for d in (1, 2, 3, 4)]
    key = "continent string, network string, longitude double, latitude double"
    values = {"up": (1, 2, 3), "down": (3, 2, 1), "flat": (5, 5, 5), "short": (1, 2)}
    series = spark.createDataFrame([(*site, v, d, float(x)) for v, xs in values.items() for d, x in zip(days, xs)],
                                   f"{key}, variable string, date date, value double")
    ground = spark.createDataFrame([(*site, d, y) for d, y in zip(days, (0.1, 0.2, 0.3, None))], f"{key}, date date, ground double")
    found = {r.variable: r for r in correlation(series, ground).collect()}
    assert (found["up"].correlation, found["up"].slope) == pytest.approx((1, 0.1)) and found["up"].intercept == pytest.approx(0, abs=1e-12)
    assert (found["down"].correlation, found["down"].slope) == pytest.approx((-1, -0.1))
    assert [found[v][c] for v in ("flat", "short") for c in ("correlation", "slope", "intercept")] == [None] * 6
    assert found["short"].n == 2


def test_correlations_of_a_band_and_its_copy_agree(spark, sf0001):
    rows = satellite.satellite_correlation(spark, sf0001).collect()
    by_variable = {v: {r[:4]: r[5:] for r in rows if r.variable == v} for v in ("VV", "VV_sigma0_dB")}
    assert by_variable["VV"] == by_variable["VV_sigma0_dB"] != {}
    assert all(r.correlation is None or (abs(r.correlation) <= 1 and r.correlation * r.slope >= 0) for r in rows)


ODD_NAMES = ["007", "NA", "1e5", " blanks ", "a/b=c%d", "Éé 东", 'quoted "x", y', "two\nlines", "back\\slash"]


def test_aligned_series_read_the_pixels_once(spark, sf0001):
    t = Tables(spark, sf0001)
    plan = satellite.all_series(t, satellite.site_list(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"{band}#") > 0 for band in ("QA60", "VV")] == [True, True]
    aligned = satellite.align_dates(spark, sf0001)
    assert not [f for f in aligned.inputFiles() if "_pixels" in f]


def test_sites_that_follow_their_network(spark):
    key = "continent string, network string, longitude double, latitude double, date date, value double"
    days = [date(2020, 1, 1 + d) for d in range(30)]
    rows = [("c", "n", float(x), 0.0, d, v) for d in days for x, v in ((1, 0.1), (2, 0.2), (3, 0.3))]
    rows += [("c", "n", 4.0, 0.0, days[0], None), ("c", "two sites", 1.0, 0.0, days[0], 0.1), ("c", "two sites", 2.0, 0.0, days[0], 0.1)]
    rows += [("c", "short", float(x), 0.0, days[0], 0.1) for x in (1, 2, 3)]
    found = {(r.network, r.longitude): r for r in representative_sites(spark.createDataFrame(rows, key)).collect()}
    assert set(found) == {(n, x) for n in ("n", "short") for x in (1.0, 2.0, 3.0)}
    assert [found["n", x].bias for x in (1.0, 2.0, 3.0)] == pytest.approx([-0.5, 0, 0.5])
    assert found["n", 2.0].position == 1 and {found["n", x].position for x in (1.0, 3.0)} == {2, 3} and found["short", 1.0].position is None


def test_months_pair_the_days_that_have_both(spark):
    columns = "continent string, network string, longitude double, latitude double, date date, ground double, ndvi double, vv_gamma0 double"
    rows = [("c", "n", 1.0, 2.0, date(2020, 5, 3), 0.1, 0.5, None), ("c", "n", 1.0, 2.0, date(2020, 5, 9), 0.3, None, 0.02)]
    row, = monthly_matchup(spark.createDataFrame(rows, columns)).collect()
    assert row.month == date(2020, 5, 1) and tuple(row)[5:] == pytest.approx((2, 0.2, 1, 0.5, 0.1, 1, 0.02, 0.3))


def test_wide_cells_become_rows(spark):
    """Empty cells, text, and numbers under other names give no rows; repeated rows stay."""
    wide = spark.sql("""SELECT * FROM VALUES (1, 0.5D, CAST(NULL AS INT), 'POINT (1 2)', 7D), (1, 0.5D, NULL, NULL, 7D), (NULL, double('NaN'), 3, '', NULL)
                        AS t(sensor_id, `2024-02-29`, `2024-03-01`, geometry, `2024-02-30`)""")
    rows = reshape.unpivot_dates(wide, ["sensor_id"]).collect()
    assert sorted(map(str, rows)) == sorted(str(Row(sensor_id=i, date=date(*day), value=v)) for i, day, v in [
        (1, (2024, 2, 29), 0.5), (1, (2024, 2, 29), 0.5), (None, (2024, 2, 29), float("nan")), (None, (2024, 3, 1), 3.0)])
    assert reshape.unpivot_dates(wide.where("false"), ["sensor_id"]).count() == 0
    assert reshape.unpivot_dates(wide.select("sensor_id", "geometry"), ["sensor_id"]).count() == 0
