"""Jobs for the warehouse's building blocks and tables, each a function of (spark, source folder).

Every job reads the archive's tables from ``source_dir`` (``<name>.parquet``)
and returns a DataFrame; jobs named for a dimension or the fact store it and
return what was stored.  Each ``*_SQL`` constant beside a job is an independent
DuckDB statement of what that job returns, over the raw input tables, used by
the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoform.functions import calendar as cal
from meteoform.operators import measures as m
from meteoform.operators.dimensions import attach_country, attach_inventory, swap_station_key, with_validity
from meteoform.operators.keys import with_sequence
from meteoform.plans import warehouse as wh
from meteoform.plans.assembly import Sources, warehouse
from meteoform.plans.stored import write_fact_partitioned
from meteoform.plans.warehouse_sql import with_warehouse
from meteoform.session import run_folder
from meteoform.sources import loads, sinks
from meteoform.spec import DIM_CALENDAR, DIM_COUNTRIES, DIM_INVENTORY, DIM_STATES, DIM_STATIONS, STATIONS, TableSpec


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return Sources(spark, source_dir).raw(name)


def _stored(table: DataFrame, name: str, spec: TableSpec) -> DataFrame:
    """Write a table into a new folder and read it back."""
    path = f"{run_folder(table.sparkSession, name)}/{name}"
    sinks.write_table(table, path)
    return sinks.read_table(table.sparkSession, path, spec)


# ---------------------------------------------------------------------- loads

LOAD_STATIONS_SQL = with_warehouse("SELECT * FROM l_stations")
LOAD_INVENTORY_SQL = with_warehouse("SELECT * FROM l_inventory")
LOAD_STATES_SQL = with_warehouse("SELECT * FROM l_states")
LOAD_COUNTRIES_SQL = with_warehouse("SELECT * FROM l_countries")
LOAD_READINGS_SQL = with_warehouse("SELECT * FROM l_readings")


def load_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station lookup: nine typed columns, codes trimmed, widths enforced."""
    return loads.load_stations(_raw(spark, source_dir, "stations"))


def load_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-station element coverage: six columns, codes trimmed, widths enforced."""
    return loads.load_inventory(_raw(spark, source_dir, "inventory"))


def load_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """State lookup: code (trimmed) and name (kept exactly)."""
    return loads.load_states(_raw(spark, source_dir, "states"))


def load_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country lookup: code (trimmed) and name (kept exactly)."""
    return loads.load_countries(_raw(spark, source_dir, "countries"))


def load_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All yearly reading files as one long table tagged with the file year."""
    return loads.load_readings(_raw(spark, source_dir, "readings"))


# ------------------------------------------------------------------- measures

FILTER_QUALITY_SQL = "SELECT * FROM readings WHERE q_flag IS NULL"
FILTER_ELEMENTS_SQL = "SELECT * FROM readings WHERE rtrim(element, ' ') IN ('TMAX', 'TMIN', 'TAVG')"
PIVOT_ELEMENTS_SQL = with_warehouse("SELECT * FROM station_days")
FILL_EXTREMES_SQL = with_warehouse("SELECT * FROM filled_extremes")
FILL_MEAN_SQL = with_warehouse("SELECT * FROM filled_mean")
PROJECT_FACT_SQL = with_warehouse("SELECT * FROM projected")


def filter_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings without any quality flag; the nine reading columns unchanged."""
    return m.drop_flagged(_raw(spark, source_dir, "readings"))


def filter_elements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings of the three daily temperature elements; the nine reading columns unchanged."""
    return m.keep_elements(_raw(spark, source_dir, "readings"))


def pivot_elements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept readings long to wide: the largest value of each element per file year, station and day."""
    return m.readings_to_station_days(warehouse(spark, source_dir).fact_readings)


def fill_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivoted station-days plus minimum and maximum filled from the mean or the other extreme."""
    return m.fill_extremes(pivot_elements(spark, source_dir))


def fill_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filled extremes plus the mean: reported, else the truncated midpoint."""
    return m.fill_mean(fill_extremes(spark, source_dir))


def project_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filled station-days as the fact's measures: year, id, date, tmin, tmax, tavg."""
    return m.project_fact(fill_mean(spark, source_dir))


# ---------------------------------------------------------------------- joins

JOIN_COUNTRY_PREFIX_SQL = with_warehouse(
    "SELECT s.id AS station_id, c.code AS country_code, c.name AS country_name "
    "FROM l_stations s LEFT JOIN l_countries c ON substr(s.id, 1, 2) = c.code")
JOIN_STATION_INVENTORY_SQL = with_warehouse(
    "SELECT s.id AS station_id, i.element, i.firstyear, i.lastyear "
    "FROM l_stations s LEFT JOIN l_inventory i ON s.id = i.id")
JOIN_STATION_KEY_SQL = with_warehouse("SELECT * FROM keyed")
JOIN_STAR_SQL = with_warehouse("SELECT * FROM view_temperatures")


def join_country_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations left-joined to countries on the first two characters of the station code."""
    joined = attach_country(load_stations(spark, source_dir), load_countries(spark, source_dir))
    return joined.select(F.col("id").alias("station_id"), "country_code", "country_name")


def join_station_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations left-joined one-to-many to their inventory rows."""
    stations = load_stations(spark, source_dir).select(F.col("id").alias("station_id"))
    return attach_inventory(stations, load_inventory(spark, source_dir)).select(
        "station_id", "element", "firstyear", "lastyear")


def join_station_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filled station-days with the station code swapped for its dimension key (inner join)."""
    w = warehouse(spark, source_dir)
    return swap_station_key(m.station_day_measures(w.fact_readings), w.dim_stations)


def join_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact joined to stations, calendar and (through stations) countries: the view's columns."""
    return warehouse(spark, source_dir).view


# ----------------------------------------------------------- keys and members

SURROGATE_KEYS_SQL = with_warehouse(
    "SELECT *, CAST(row_number() OVER (ORDER BY id NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, "
    "elevation NULLS FIRST, state NULLS FIRST, name NULLS FIRST, gsn_flag NULLS FIRST, "
    "hcn_crn_flag NULLS FIRST, wmo_id NULLS FIRST) AS INTEGER) AS key FROM l_stations")
FACT_ROW_IDS_SQL = with_warehouse("SELECT id, station_id, code, year, date, tmin, tmax, tavg FROM numbered")
UNKNOWN_MEMBER_SQL = with_warehouse(
    "SELECT 'dim_countries' AS dimension, id, code, CAST(NULL AS INTEGER) AS country_id, start_ts, end_ts, "
    "is_current, version FROM dim_countries WHERE id = 0 "
    "UNION ALL SELECT 'dim_states', id, code, CAST(NULL AS INTEGER), start_ts, end_ts, is_current, version "
    "FROM dim_states WHERE id = 0 "
    "UNION ALL SELECT 'dim_stations', id, station_id, country_id, start_ts, end_ts, is_current, version "
    "FROM dim_stations WHERE id = 0")
SCD2_INITIAL_SQL = with_warehouse(
    "SELECT code, name, DATE '1700-01-01' AS start_ts, DATE '2199-12-31' AS end_ts, TRUE AS is_current, "
    "1 AS version FROM l_countries")


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded stations numbered densely 1..N (0 stays free for the unknown member)."""
    return with_sequence(load_stations(spark, source_dir), STATIONS.names, "key")


def fact_row_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed station-days numbered 1..N, every id of a file year below those of later years."""
    keyed = join_station_key(spark, source_dir)
    return wh.number_fact_rows(keyed).select("id", "station_id", "code", "year", "date", "tmin", "tmax", "tavg")


def unknown_member(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row 0 of the country, state and station dimensions, as built from the lookups."""
    w = warehouse(spark, source_dir)

    def row0(dim: DataFrame, label: str, code: str, country) -> DataFrame:
        return dim.where(F.col("id") == 0).select(
            F.lit(label).alias("dimension"), "id", F.col(code).alias("code"),
            country.cast("int").alias("country_id"), "start_ts", "end_ts", "is_current", "version")

    return (row0(w.dim_countries, "dim_countries", "code", F.lit(None))
            .unionByName(row0(w.dim_states, "dim_states", "code", F.lit(None)))
            .unionByName(row0(w.dim_stations, "dim_stations", "station_id", F.col("country_id"))))


def scd2_initial(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded countries stamped with the first type-2 version."""
    return with_validity(load_countries(spark, source_dir))


# ------------------------------------------------------------------- calendar

def check_calendar_serves(spark: SparkSession, source_dir: str) -> None:
    """Raise unless every reading's date key is a day of the calendar.

    The calendar is built from its parameters, but it exists to resolve the
    readings' date keys; a date outside it means the parameters do not fit
    this archive.  One pass over the (pruned) date column.
    """
    first, last = wh.calendar_keys_range()
    dates = _raw(spark, source_dir, "readings").select("date")
    outside = dates.where(~cal.is_calendar_key(F.col("date"), first, last)).limit(1).count()
    if outside:
        raise ValueError("a reading's date is not a day of the calendar")


DATE_SPINE_SQL = with_warehouse("SELECT d AS date FROM spine")
DISTINCT_DAYS_SQL = (
    "SELECT CAST(k AS INTEGER) AS day, CAST(DATE '1750-01-01' + CAST(k AS INTEGER) AS DATE) AS date "
    "FROM range(0, 100001) t(k) GROUP BY k")
CALENDAR_KEYS_SQL = with_warehouse("SELECT id, date, epoch, mmyyyy, mmddyyyy FROM dim_calendar")
CALENDAR_LABELS_SQL = with_warehouse(
    "SELECT id, day_suffix, day_name, month_name, month_name_short, quarter_name FROM dim_calendar")
CALENDAR_PARTS_SQL = with_warehouse(
    "SELECT id, day_of_week, day_of_month, day_of_quarter, day_of_year, week_of_month, week_of_year, "
    "month_actual, quarter_actual, year_actual, weekend FROM dim_calendar")
CALENDAR_BOUNDS_SQL = with_warehouse(
    "SELECT id, first_day_of_week, last_day_of_week, first_day_of_month, last_day_of_month, "
    "first_day_of_quarter, last_day_of_quarter, first_day_of_year, last_day_of_year FROM dim_calendar")
DIM_CALENDAR_SQL = with_warehouse("SELECT * FROM dim_calendar")
SORT_CALENDAR_SQL = with_warehouse("SELECT * FROM dim_calendar ORDER BY id")


def date_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per day from 1750-01-01 through 100,000 days later."""
    check_calendar_serves(spark, source_dir)
    return wh.date_spine(spark)


def distinct_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """The spine's day numbers grouped with no aggregate: nothing is removed."""
    check_calendar_serves(spark, source_dir)
    return wh.distinct_days(spark)


def calendar_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """yyyymmdd key, date, epoch seconds and the two month-based codes of each day."""
    check_calendar_serves(spark, source_dir)
    parts = cal.key_columns(F.col("date"))
    parts.pop("id")
    return wh.calendar_subset(spark, parts)


def calendar_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """English labels of each day: ordinal day, weekday, month names, quarter name."""
    check_calendar_serves(spark, source_dir)
    return wh.calendar_subset(spark, cal.label_columns(F.col("date")))


def calendar_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric parts of each day: weekday, positions, week numbers, weekend flag."""
    check_calendar_serves(spark, source_dir)
    return wh.calendar_subset(spark, cal.part_columns(F.col("date")))


def calendar_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last days of each day's week, month, quarter and year."""
    check_calendar_serves(spark, source_dir)
    return wh.calendar_subset(spark, cal.bound_columns(F.col("date")))


def dim_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored calendar dimension: 100,001 days x 28 attributes, written in key order."""
    check_calendar_serves(spark, source_dir)
    return _stored(wh.build_calendar(spark).orderBy("id"), "dim_calendar", DIM_CALENDAR)


def sort_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored calendar rows in ascending key order."""
    return dim_calendar(spark, source_dir).orderBy("id")


# ----------------------------------------------------------------- dimensions

DIM_COUNTRIES_SQL = with_warehouse("SELECT * FROM dim_countries")
DIM_STATES_SQL = with_warehouse("SELECT * FROM dim_states")
DIM_STATIONS_SQL = with_warehouse("SELECT * FROM dim_stations")
DIM_INVENTORY_SQL = with_warehouse("SELECT * FROM dim_inventory")


def dim_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed, versioned countries plus the unknown member 0."""
    return _stored(warehouse(spark, source_dir).dim_countries, "dim_countries", DIM_COUNTRIES)


def dim_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed, versioned states plus the unknown member 0."""
    return _stored(warehouse(spark, source_dir).dim_states, "dim_states", DIM_STATES)


def dim_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed, versioned stations with their country key, plus the unknown member 0."""
    return _stored(warehouse(spark, source_dir).dim_stations, "dim_stations", DIM_STATIONS)


def dim_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every station dimension row left-joined to its inventory rows, stamped."""
    return _stored(warehouse(spark, source_dir).dim_inventory, "dim_inventory", DIM_INVENTORY)


# ------------------------------------------------------- fact, view and mart

FACT_TEMPERATURES_SQL = with_warehouse("SELECT * FROM fact_temperatures")
VIEW_TEMPERATURES_SQL = with_warehouse("SELECT * FROM view_temperatures")
NARROW_TYPES_SQL = with_warehouse("SELECT * FROM narrowed")
NULL_TO_DEFAULT_SQL = with_warehouse("SELECT * FROM flat_temperatures")
UNION_BATCHES_SQL = (
    "SELECT *, 'original' AS batch FROM readings UNION ALL SELECT *, 'revision' AS batch FROM reading_revisions")


def fact_temperatures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean daily minimum, maximum and mean per station key, day and file year, stored by year."""
    return write_fact_partitioned(spark, source_dir)


def view_temperatures(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flat view, one 16-column row per fact row, which the session then knows as ``view_temperatures``."""
    warehouse(spark, source_dir).view.createOrReplaceTempView("view_temperatures")
    return spark.table("view_temperatures")


def narrow_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The view cast to the mart's compact types; out-of-range values raise."""
    return wh.narrow_types(warehouse(spark, source_dir).view)


def null_to_default(spark: SparkSession, source_dir: str) -> DataFrame:
    """Narrowed view rows with NULL numbers as 0 and NULL text as ''."""
    return wh.null_to_default(narrow_types(spark, source_dir))


def union_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Original yearly files and their re-issues in one table, repeats kept, labelled by batch."""
    original = _raw(spark, source_dir, "readings").withColumn("batch", F.lit("original"))
    revision = _raw(spark, source_dir, "reading_revisions").withColumn("batch", F.lit("revision"))
    return original.unionByName(revision)
