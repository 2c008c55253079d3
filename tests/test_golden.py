"""A small hand-computed warehouse loaded from headerless CSV files.

The stations, countries and readings below are made up for the test.
"""

from __future__ import annotations

import os

import pytest

from meteoform.plans import warehouse as wh
from meteoform.plans.assembly import Sources, Warehouse

COUNTRIES = 'AA,Alphaland\nBB,"Beta, Republic of"\nCC,Gammastan\n'
STATES = "N1,North\nS1,South\n"
STATIONS = (
    "AAW00000001,40.7789,-73.9692,39.6,N1,CENTRAL,GSN,HCN,02506\n"
    "AAW00000002,-33.5,151.25,,,HARBOUR,,,\n"
    "BBW00000003,0.0,0.0,-12.5,,,,,\n"
)
INVENTORY = (
    "AAW00000001,40.7789,-73.9692,TMAX,1750,2021\n"
    "AAW00000001,40.7789,-73.9692,TMIN,1763,2021\n"
    "AAW00000002,-33.5,151.25,PRCP,2000,2021\n"
    "ZZW99999999,1.0,1.0,TMAX,2000,2001\n"
)
Y1750 = "AAW00000001,17500101,TAVG,-5,,,S,\n"
Y2021 = """AAW00000001,20210101,TMIN,10,,,S,0700
AAW00000001,20210101,TMAX,50,,,S,0700
AAW00000001,20210101,TAVG,35,,,S,
AAW00000001,20210102,TMIN,-20,,,S,
AAW00000001,20210102,TMAX,5,,,S,
AAW00000001,20210103,TMIN,10,,,S,
AAW00000001,20210103,TAVG,30,,,S,
AAW00000001,20210104,TMAX,50,,,S,
AAW00000001,20210104,TAVG,30,,,S,
AAW00000001,20210105,TMIN,-11,,,S,
AAW00000001,20210106,TMAX,51,,,S,
AAW00000001,20210107,TAVG,30,,,S,
AAW00000002,20210101,TMIN,10,,,S,
AAW00000002,20210101,TMIN,14,,,S,
AAW00000002,20210101,TMAX,999,,X,S,
AAW00000002,20210102,PRCP,7,,,S,
AAW00000002,20210103,TMAX,20,,"",S,
AAW00000002,20210104,TMIN,,,,S,
AAW00000002,20210104,TMAX,8,,,S,
BBW00000003,20210101,TMIN,60,,,S,
BBW00000003,20210101,TMAX,41,,,S,
BBW00000003,20201231,TAVG,5,,,S,
ZZW99999999,20210101,TMAX,1,,,S,
"""

EXPECTED_FACT = [
    (1, 1, "1750", 17500101, -5, -5, -5),
    (2, 1, "2021", 20210101, 10, 50, 35),
    (3, 1, "2021", 20210102, -20, 5, -7),
    (4, 1, "2021", 20210103, 10, 30, 30),
    (5, 1, "2021", 20210104, 30, 50, 30),
    (6, 1, "2021", 20210105, -11, -11, -11),
    (7, 1, "2021", 20210106, 51, 51, 51),
    (8, 1, "2021", 20210107, 30, 30, 30),
    (9, 2, "2021", 20210101, 14, 14, 14),
    (10, 2, "2021", 20210104, 8, 8, 8),
    (11, 3, "2021", 20201231, 5, 5, 5),
    (12, 3, "2021", 20210101, 60, 41, 50),
]


def write_archive(folder: str, extra: dict[str, str] | None = None) -> None:
    files = {
        "ghcnd-countries.txt.csv": COUNTRIES,
        "ghcnd-states.txt.csv": STATES,
        "ghcnd-stations.csv": STATIONS,
        "ghcnd-inventory.txt.csv": INVENTORY,
        "1750.csv": Y1750,
        "2021.csv": Y2021,
    }
    files.update(extra or {})
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)


def golden(spark, folder: str, extra: dict[str, str] | None = None) -> Warehouse:
    write_archive(folder, extra)
    return Warehouse(Sources.from_csv(spark, folder, ["1750", "2021"]))


def test_fact(spark, scratch):
    w = golden(spark, scratch)
    rows = sorted(tuple(r) for r in w.fact.collect())
    assert rows == EXPECTED_FACT


def test_dimensions(spark, scratch):
    w = golden(spark, scratch)
    assert sorted(r.id for r in w.dim_countries.collect()) == [0, 1, 2, 3]
    assert sorted(r.id for r in w.dim_states.collect()) == [0, 1, 2]
    stations = sorted((r.id, r.country_id) for r in w.dim_stations.collect())
    assert stations == [(0, 0), (1, 1), (2, 1), (3, 2)]
    inventory = sorted(((r.id, r.element) for r in w.dim_inventory.collect()),
                       key=lambda t: (t[0], t[1] or ""))
    assert inventory == [(0, None), (1, "TMAX"), (1, "TMIN"), (2, "PRCP"), (3, None)]
    row0 = [r for r in w.dim_inventory.collect() if r.id == 0][0]
    assert row0.is_current is True and row0.version == 1 and row0.start_ts is not None
    beta = [r for r in w.dim_countries.collect() if r.code == "BB"][0]
    assert beta.name == "Beta, Republic of"


def test_view_and_mart(spark, scratch):
    w = golden(spark, scratch)
    assert w.view.count() == 12
    mart = w.mart.collect()
    assert len(mart) == 12
    by_station = {r.station_id: r for r in mart}
    assert by_station["AAW00000002"].elevation == 0.0
    assert by_station["BBW00000003"].name == ""
    assert by_station["AAW00000001"].latitude == pytest.approx(40.778900146484375)
    late = [r for r in w.view.collect() if r.station_id == "BBW00000003" and r.year_actual == 2020]
    assert len(late) == 1 and late[0].year == "2021"


def test_calendar_edge_days(spark):
    cal = {r.id: r for r in wh.build_calendar(spark).where(
        "id in (17500101, 19000228, 20000229, 20210103, 20231017)").collect()}
    expected = {
        17500101: (-6942499200, "1st", 4, 1, 1, 1, "1749-12-29", "1750-01-31", False),
        19000228: (-2203977600, "28th", 3, 59, 4, 9, "1900-02-26", "1900-02-28", False),
        20000229: (951782400, "29th", 2, 60, 5, 9, "2000-02-28", "2000-02-29", False),
        20210103: (1609632000, "3rd", 7, 3, 1, 53, "2020-12-28", "2021-01-31", True),
        20231017: (1697500800, "17th", 2, 17, 3, 42, "2023-10-16", "2023-10-31", False),
    }
    for key, want in expected.items():
        r = cal[key]
        got = (r.epoch, r.day_suffix, r.day_of_week, r.day_of_quarter, r.week_of_month, r.week_of_year,
               r.first_day_of_week.isoformat(), r.last_day_of_month.isoformat(), r.weekend)
        assert got == want, key
    first = cal[17500101]
    assert (first.mmyyyy, first.mmddyyyy, first.day_name, first.month_name_short) == (
        "011750", "01011750  ", "Thursday", "Jan")
    assert wh.build_calendar(spark).count() == 100_001
