"""Climate products against their reference SQL, and their rules on small made-up series."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same
from meteoform.plans import climate

JOBS = {
    "monthly_station_anomalies": (climate.monthly_station_anomalies, climate.MONTHLY_STATION_ANOMALIES_SQL),
    "global_temperature_series": (climate.global_temperature_series, climate.GLOBAL_TEMPERATURE_SERIES_SQL),
    "station_trends": (climate.station_trends, climate.STATION_TRENDS_SQL),
    "neighbour_check": (climate.neighbour_check, climate.NEIGHBOUR_CHECK_SQL),
    "warm_spells": (climate.warm_spells, climate.WARM_SPELLS_SQL),
    "climate_indices": (climate.climate_indices, climate.CLIMATE_INDICES_SQL),
    "station_network_summary": (climate.station_network_summary, climate.STATION_NETWORK_SUMMARY_SQL),
}


@pytest.mark.parametrize("name", JOBS)
def test_jobs_match_sql(spark, data_root, name):
    job, sql = JOBS[name]
    assert_same(job(spark, f"{data_root}/sf0.01"), f"{data_root}/sf0.01", sql)


def test_network_summary_of_the_odd_archive(spark, odd):
    assert_same(climate.station_network_summary(spark, odd), odd, climate.STATION_NETWORK_SUMMARY_SQL)


def test_grid_edges(spark):
    places = [(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0), (-0.1, -0.1), (5.0, 175.0), (4.99, 179.9)]
    df = spark.createDataFrame(places, "latitude double, longitude double")
    cells = df.select(climate.grid_row(df.latitude), climate.grid_column(df.longitude)).collect()
    assert [tuple(c) for c in cells] == [(17, -36), (-18, -36), (0, 0), (-1, -1), (1, 35), (0, 35)]


def test_one_wrong_station_is_suspect(spark):
    rows = [(f"S{i}", dt.date(2020, 1, day), 10.0, 20.0, 50 + day + (300 if (i, day) == (3, 9) else 0)) for i in range(5) for day in range(1, 31)]
    rows += [("FAR", dt.date(2020, 1, 9), 60.0, 20.0, 900)]
    view = spark.createDataFrame(rows + rows[:7], "station_id string, date date, latitude double, longitude double, tavg int")
    found = climate.doubtful_days(view).collect()
    assert len(found) == 150 and {r.neighbours for r in found} == {4}
    assert [(r.station_id, r.date.day) for r in found if r.suspect] == [("S3", 9)]


def test_trend_ignores_a_wrong_year(spark):
    rows = [("up", year, 0.3 * (year - 1950) + (500 if year == 1971 else 0)) for year in range(1950, 1990) if year % 7] + [("one", 1950, 1.0)]
    found = climate.theil_sen(spark.createDataFrame(rows, "station_id string, year int, value double")).collect()
    assert [(r.station_id, r.years, r.first_year, r.last_year) for r in found] == [("up", 34, 1950, 1989)]
    assert abs(found[0].trend - 3) < 1e-9


def test_growing_seasons(spark):
    def year(station, latitude, first, temperature):
        return [(station, first + dt.timedelta(days=i), latitude, float(temperature(i))) for i in range(365)]

    # Warm from day 100 on; the cold of days 120 to 139 comes too early to end it, that of day 300 does, but for the station that stays warm.
    rows = year("N", 50.0, dt.date(2021, 1, 1), lambda i: 60 if 100 <= i < 120 or 140 <= i < 300 else 40)
    rows += year("S", -50.0, dt.date(2020, 7, 1), lambda i: 60 if i >= 100 else 50)
    rows += year("cold", 50.0, dt.date(2021, 1, 1), lambda i: 60 if i % 6 else 40)
    found = climate.growing_seasons(spark.createDataFrame(rows, "station_id string, date date, latitude double, tavg double")).collect()
    assert sorted(map(tuple, found)) == [("N", 2021, 200), ("S", 2020, 265)]
