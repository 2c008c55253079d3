"""Each constraint of the load, applied to the golden archive on its own.

Every row added here is made up for the test.
"""

from __future__ import annotations

import pytest

from meteoform.plans import warehouse as wh
from meteoform.plans.assembly import Sources, Warehouse
from meteoform.plans.loading import Loader
from test_golden import STATIONS, Y2021, golden, write_archive


def test_station_without_country_fails(spark, scratch):
    w = golden(spark, scratch, {"ghcnd-stations.csv": STATIONS + "QQW00000009,1.0,1.0,1.0,,NOWHERE,,,\n"})
    with pytest.raises(Exception, match="matches no country"):
        w.dim_stations.collect()


def test_station_day_without_temperature_fails(spark, scratch):
    w = golden(spark, scratch, {"2021.csv": Y2021 + "AAW00000001,20210110,TMIN,,,,S,\n"})
    with pytest.raises(Exception, match="no temperature"):
        w.fact.collect()
    for unrelated in (w.view.select("country"), w.view.groupBy("year").count()):
        with pytest.raises(Exception, match="no temperature"):
            unrelated.collect()


def test_unknown_station_without_temperature_is_dropped(spark, scratch):
    w = golden(spark, scratch, {"2021.csv": Y2021 + "AAW99999999,20210110,TMIN,,,,S,\n"})
    assert w.view.count() == w.fact.count() == 12


@pytest.mark.parametrize("date", ["20210230", "20231018"])
def test_date_outside_calendar_fails(spark, scratch, date):
    w = golden(spark, scratch, {"2021.csv": Y2021 + f"AAW00000001,{date},TMIN,3,,,S,\n"})
    with pytest.raises(Exception, match="not in the calendar"):
        w.fact.collect()


def test_text_in_a_number_fails(spark, scratch):
    w = golden(spark, scratch, {"2021.csv": Y2021 + "AAW00000001,20210111,TMIN,warm,,,S,\n"})
    with pytest.raises(Exception):
        w.readings.collect()


def test_missing_field_fails(spark, scratch):
    w = golden(spark, scratch, {"2021.csv": Y2021 + "AAW00000001,20210111,TMIN\n"})
    with pytest.raises(Exception):
        w.readings.collect()


def test_wide_station_code_fails(spark, scratch):
    w = golden(spark, scratch, {"2021.csv": Y2021 + "AAW000000011,20210111,TMIN,3,,,S,\n"})
    with pytest.raises(Exception, match="wider than 11"):
        w.readings.collect()


def test_listed_year_without_file_fails(spark, scratch):
    write_archive(scratch)
    with pytest.raises(Exception):
        Sources.from_csv(spark, scratch, ["1750", "1999", "2021"]).raw("readings").collect()


def test_listed_year_without_rows_fails(spark, scratch):
    w = golden(spark, scratch)
    loader = Loader(w, f"{scratch}/wh")
    with pytest.raises(ValueError, match="without readings: 1999"):
        loader.backfill(w.sources.raw("readings"), ["1750", "1999", "2021"])
    assert loader.fact.years() == []


def test_repeated_station_doubles_its_rows(spark, scratch):
    w = golden(spark, scratch, {"ghcnd-stations.csv": STATIONS + STATIONS.splitlines(True)[1]})
    assert w.dim_stations.count() == 5
    assert w.fact.count() == 14


def test_blank_flag_rejects_the_reading(spark, scratch):
    w = golden(spark, scratch, {"2021.csv": Y2021 + "AAW00000001,20210120,TMIN,3,, ,S,\n"})
    assert w.fact.where("date = 20210120").count() == 0


def test_out_of_range_temperature_passes_fact_but_fails_mart(spark, scratch):
    w = golden(spark, scratch, {"2021.csv": Y2021 + "AAW00000001,20210120,TMAX,40000,,,S,\n"})
    assert w.fact.where("tmax = 40000").count() == 1
    with pytest.raises(Exception, match="smallint"):
        wh.build_mart(w.view).collect()


def test_repeated_surrogate_key_is_reported(spark):
    from meteoform.operators.checks import key_violations

    df = spark.createDataFrame([(1,), (2,), (2,)], "id int")
    rows = key_violations(df, "dim_stations", ["id"]).collect()
    assert [(r.key_value, r.occurrences) for r in rows] == [("2", 2)]


def test_warehouse_from_given_frames(spark, scratch):
    """Sources can also wrap DataFrames already in memory."""
    w = golden(spark, scratch)
    frames = {n: w.sources.raw(n) for n in ("stations", "inventory", "states", "countries", "readings")}
    assert Warehouse(Sources(spark, frames=frames)).fact.count() == 12


def test_staging_checks_every_column_and_records_nothing(spark, scratch):
    """obs_time is never read by the fact, yet a five-character time still fails staging."""
    w = golden(spark, scratch, {"2021.csv": Y2021 + "AAW00000001,20210111,PRCP,3,,,S,07000\n"})
    loader = Loader(w, f"{scratch}/wh")
    with pytest.raises(Exception, match="obs_time is wider than 4"):
        loader.stage(w.sources.raw("readings"), ["1750", "2021"])
    assert loader.staged.years() == []


def test_check_reports_count_seeded_violations(spark, scratch):
    from meteoform.plans import quality

    write_archive(scratch, {
        "ghcnd-stations.csv": STATIONS + "QQW00000009,1.0,1.0,1.0,,NOWHERE,,,\n",
        "2021.csv": Y2021 + "AAW00000001,20210110,TMIN,,,,S,\nAAW00000001,20231018,TMAX,4,,,S,\n",
    })
    c = quality.Candidates(Sources.from_csv(spark, scratch, ["1750", "2021"]))
    nulls = {(r.table_name, r.column_name): r.nulls for r in quality.not_null_report(c).collect()}
    assert len(nulls) == 40
    assert nulls[("dim_stations", "country_id")] == 1
    assert nulls[("fact_temperatures", "tmin")] == nulls[("fact_temperatures", "tavg")] == 1
    assert sum(nulls.values()) == 4
    orphans = {r.relationship: (r.orphans, r.sample_key) for r in quality.foreign_key_report(c).collect()}
    assert orphans["fact_temperatures.date -> dim_calendar.id"] == (1, "20231018")
    assert orphans["fact_temperatures.station_id -> dim_stations.id"] == (0, None)
    assert quality.station_country_violations(c).first().violations == 1
