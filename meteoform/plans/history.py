"""Station history: what a re-issued station lookup changes, and temperatures at the station as it was that day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoform.functions import calendar as cal
from meteoform.functions.text import guarded
from meteoform.operators.measures import station_day_measures
from meteoform.operators.versions import merge_versions, version_of_day
from meteoform.plans import warehouse as wh
from meteoform.plans.assembly import Warehouse, warehouse
from meteoform.plans.warehouse_sql import with_warehouse
from meteoform.session import run_folder
from meteoform.sources import sinks
from meteoform.sources.loads import load_stations
from meteoform.spec import DIM_STATIONS

# The day from which the re-issued station lookup holds.
CHANGED_ON = dt.date(2021, 1, 1)
# What makes a new version of a station when it differs.
TRACKED = ["latitude", "longitude", "elevation", "state", "name", "gsn_flag", "hcn_crn_flag", "wmo_id"]


def revised_stations(w: Warehouse, stored: DataFrame | None = None, changed_on: dt.date = CHANGED_ON) -> DataFrame:
    """The station dimension (as built, or a ``stored`` one) after the archive's re-issued station lookup.

    A listed station without a country raises.
    """
    listed = wh.placed_stations(load_stations(w.sources.raw("station_revisions")), w.dim_countries)
    stored = w.dim_stations if stored is None else stored
    return merge_versions(stored, listed, "station_id", TRACKED, changed_on, wh.STATION_ORDER)


def scd2_station_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored station dimension with changed and withdrawn stations closed and new versions opened."""
    path = f"{run_folder(spark, 'scd2_station_changes')}/dim_stations"
    sinks.write_table(revised_stations(warehouse(spark, source_dir)), path)
    return sinks.read_table(spark, path, DIM_STATIONS)


def versioned_days(days: DataFrame, dim_stations: DataFrame) -> DataFrame:
    """Filled station-days (year, id, date, tmin, tmax, tavg) with the station's version of that day.

    A returned row without temperature, or with a date outside the calendar, raises.
    """
    first, last = wh.calendar_keys_range()
    rows = version_of_day(days, dim_stations.select("station_id", *TRACKED, "start_ts", "end_ts", "version"), "id", "date")
    # Naming the version keeps the checks above the join that drops days without one.
    valid = F.col("version") > 0
    dated = guarded(F.lit(True), valid & ~cal.is_calendar_key(F.col("date"), first, last), "versioned_temperatures: a date is not in the calendar")
    rows = rows.where(guarded(dated, valid & F.col("tmin").isNull(), "versioned_temperatures: a station-day has no temperature"))
    day = F.make_date(F.floor(F.col("date") / 10000).cast("int"), (F.floor(F.col("date") / 100) % 100).cast("int"), F.col("date") % 100)
    return rows.select("year", day.alias("date"), "station_id", "version", "latitude", "longitude", "elevation", "name", "tmin", "tmax", "tavg")


def versioned_temperatures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every daily temperature with the place and name its station had on that day."""
    w = warehouse(spark, source_dir)
    return versioned_days(station_day_measures(w.fact_readings), revised_stations(w))


# ---------------------------------------------------------------- reference SQL

_TRACKED = ", ".join(TRACKED)
_REVISED = f"""
listed AS (
    SELECT DISTINCT rtrim(r.id, ' ') AS station_id, c.id AS country_id, r.latitude, r.longitude, r.elevation,
           rtrim(r.state, ' ') AS state, r.name, rtrim(r.gsn_flag, ' ') AS gsn_flag,
           rtrim(r.hcn_crn_flag, ' ') AS hcn_crn_flag, rtrim(r.wmo_id, ' ') AS wmo_id
    FROM station_revisions r JOIN dim_countries c ON substr(r.id, 1, 2) = c.code
),
unchanged AS (
    SELECT station_id FROM (
        SELECT station_id, {_TRACKED} FROM listed
        INTERSECT SELECT station_id, {_TRACKED} FROM dim_stations)
),
opened AS (
    SELECT l.*, l.station_id IN (SELECT station_id FROM dim_stations WHERE id > 0) AS known
    FROM listed l WHERE station_id NOT IN (SELECT station_id FROM unchanged)
),
revised_stations AS (
    SELECT id, station_id, country_id, {_TRACKED}, start_ts,
           CASE WHEN id = 0 OR station_id IN (SELECT station_id FROM unchanged) THEN end_ts ELSE DATE '2020-12-31' END AS end_ts,
           CASE WHEN id = 0 OR station_id IN (SELECT station_id FROM unchanged) THEN is_current ELSE FALSE END AS is_current, version
    FROM dim_stations
    UNION ALL
    SELECT CAST((SELECT max(id) FROM dim_stations) + row_number() OVER (ORDER BY station_id) AS INTEGER), station_id, country_id, {_TRACKED},
           CASE WHEN known THEN DATE '2021-01-01' ELSE DATE '1700-01-01' END, DATE '2199-12-31', TRUE, CASE WHEN known THEN 2 ELSE 1 END
    FROM opened
)"""

SCD2_STATION_CHANGES_SQL = with_warehouse("SELECT * FROM revised_stations", _REVISED)

VERSIONED_TEMPERATURES_SQL = with_warehouse(
    "SELECT p.year, c.date, s.station_id, s.version, s.latitude, s.longitude, s.elevation, s.name, p.tmin, p.tmax, p.tavg "
    "FROM projected p JOIN dim_calendar c ON c.id = p.date "
    "JOIN revised_stations s ON s.station_id = p.id AND c.date BETWEEN s.start_ts AND s.end_ts", _REVISED)
