"""The station-temperature warehouse: calendar, dimensions, fact, flat view and mart.

Builders take loaded DataFrames (see :mod:`meteoform.sources.loads`) and return
lazy DataFrames; only surrogate-key assignment materialises (a checkpoint of
the dimension rows, so every later join sees the same keys).

Plan shape for the fact, per file year, station and day:
scan (5 of 9 columns, both filters pushed into Parquet) -> partial aggregate ->
shuffle on (year, station, day) -> final aggregate -> fills (same stage) ->
broadcast lookup of the station key -> window per (year, station key) for ids.
The flat view adds two broadcast joins: the station dimension already joined
to its countries, and the calendar.  The dimensions are bounded lookups (their
row counts are checked before broadcasting); the calendar's size is fixed by
its day count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoform.functions import calendar as cal
from meteoform.functions.casts import checked_int, date_text, to_float
from meteoform.functions.text import guarded
from meteoform.operators.dimensions import (
    attach_country,
    attach_inventory,
    swap_station_key,
    unknown_member,
    with_validity,
)
from meteoform.operators.keys import bounded_broadcast, with_ordered_ids, with_sequence
from meteoform.operators.measures import station_day_measures
from meteoform.session import checkpoint_root
from meteoform.spec import (
    DIM_CALENDAR,
    DIM_INVENTORY,
    DIM_STATIONS,
    FACT_TEMPERATURES,
    FLAT_TEMPERATURES,
    VIEW_TEMPERATURES,
    TableSpec,
)

# The calendar spans this first day plus this many days (1750-01-01 .. 2023-10-17).
CALENDAR_START = dt.date(1750, 1, 1)
CALENDAR_DAYS = 100_000

STATION_ORDER = ["station_id", "latitude", "longitude", "elevation", "state", "name",
                 "gsn_flag", "hcn_crn_flag", "wmo_id", "country_id"]


def calendar_keys_range(start: dt.date = CALENDAR_START, n_days: int = CALENDAR_DAYS) -> tuple[int, int]:
    last = start + dt.timedelta(days=n_days)
    return (int(start.strftime("%Y%m%d")), int(last.strftime("%Y%m%d")))


# ------------------------------------------------------------------- calendar

def date_spine(spark: SparkSession, start: dt.date = CALENDAR_START, n_days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day: ``start`` plus 0 .. ``n_days`` days, both ends included."""
    return spark.range(0, n_days + 1).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def distinct_days(spark: SparkSession, start: dt.date = CALENDAR_START, n_days: int = CALENDAR_DAYS) -> DataFrame:
    """Group the day numbers of the spine with no aggregate: one row per day number."""
    days = spark.range(0, n_days + 1).select(F.col("id").cast("int").alias("day")).distinct()
    return days.select("day", F.date_add(F.lit(start), F.col("day")).alias("date"))


def build_calendar(spark: SparkSession, start: dt.date = CALENDAR_START, n_days: int = CALENDAR_DAYS) -> DataFrame:
    """The 28-column calendar dimension, keyed by the yyyymmdd integer."""
    d = F.col("date")
    attrs = cal.all_columns(d)
    return date_spine(spark, start, n_days).select(*[attrs[n].alias(n) for n in DIM_CALENDAR.names])


def calendar_subset(spark: SparkSession, parts: dict, start: dt.date = CALENDAR_START,
                    n_days: int = CALENDAR_DAYS) -> DataFrame:
    """``id`` plus one group of calendar attributes (keys, labels, parts or bounds)."""
    d = F.col("date")
    cols = {"id": cal.date_key(d), **parts}
    return date_spine(spark, start, n_days).select(*[c.alias(n) for n, c in cols.items()])


# ----------------------------------------------------------------- dimensions

def build_lookup_dim(spark: SparkSession, loaded: DataFrame, spec: TableSpec) -> DataFrame:
    """Keyed, versioned code-and-name dimension (countries, states) with row 0.

    Members are numbered 1..N by (code, name); copies get their own keys.
    """
    keyed = with_sequence(loaded.select("code", "name"), ["code", "name"], "id")
    members = with_validity(keyed).select(*spec.names)
    return unknown_member(spark, spec).unionByName(members)


def station_candidates(stations: DataFrame, dim_countries: DataFrame) -> DataFrame:
    """Stations with the key of their country, NULL where the code prefix matches none."""
    members = dim_countries.where(F.col("id") != 0).select("id", "code")
    joined = attach_country(stations, members)
    return joined.select(
        F.col("id").alias("station_id"),
        F.col("country_id").alias("country_id"),
        "latitude", "longitude", "elevation", "state", "name", "gsn_flag", "hcn_crn_flag", "wmo_id",
    )


def placed_stations(stations: DataFrame, dim_countries: DataFrame) -> DataFrame:
    """Stations with the key of their country; one whose code prefix matches no country raises.

    Row 0 of the countries is never used as a fallback.
    """
    rows = station_candidates(stations, dim_countries)
    return rows.withColumn("country_id", guarded(
        F.col("country_id"), F.col("country_id").isNull(), "dim_stations: a station code matches no country"))


def build_dim_stations(spark: SparkSession, stations: DataFrame, dim_countries: DataFrame,
                       strict: bool = True) -> DataFrame:
    """Keyed, versioned stations carrying their country key, with row 0.

    With ``strict``, a station without a country raises.
    """
    rows = (placed_stations if strict else station_candidates)(stations, dim_countries)
    keyed = with_sequence(rows, STATION_ORDER, "id")
    members = with_validity(keyed).select(*DIM_STATIONS.names)
    return unknown_member(spark, DIM_STATIONS, {"country_id": 0}).unionByName(members)


def build_dim_inventory(dim_stations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every station dimension row (row 0 included) left-joined to its inventory rows."""
    joined = attach_inventory(dim_stations.select("id", "station_id"), inventory)
    return with_validity(joined).select(*DIM_INVENTORY.names)


# ----------------------------------------------------------------------- fact

def keyed_station_days(readings: DataFrame, dim_stations: DataFrame) -> DataFrame:
    """Filled station-days with the station key: station_id, code, year, date, tmin, tmax, tavg."""
    return swap_station_key(station_day_measures(readings), dim_stations)


def number_fact_rows(keyed: DataFrame, start: int = 1) -> DataFrame:
    """Ids start.. over keyed station-days in (year, station key, date) order."""
    return with_ordered_ids(keyed, "year", "station_id", "date", "id", start)


def guard_fact(fact: DataFrame, start: dt.date = CALENDAR_START, n_days: int = CALENDAR_DAYS) -> DataFrame:
    """Raise on a NULL measure or a date key the calendar does not hold.

    The check selects rows, so it runs whichever columns are read.  The
    calendar is a contiguous day spine, so membership is the arithmetic test
    of :func:`is_calendar_key` rather than a join.
    """
    first, last = calendar_keys_range(start, n_days)
    # Naming the station key keeps the check above the join that drops unknown stations.
    known = F.col("station_id") >= 0
    missing = F.col("tmin").isNull() | F.col("tmax").isNull() | F.col("tavg").isNull()
    outside = ~cal.is_calendar_key(F.col("date"), first, last)
    dated = guarded(F.lit(True), known & outside, "fact_temperatures: a date is not in the calendar")
    return fact.where(guarded(dated, known & missing, "fact_temperatures: a station-day has no temperature"))


def materialized(df: DataFrame) -> DataFrame:
    """``df`` checkpointed into the shared checkpoint folder, so later reads scan a stored copy."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def number_fact(keyed: DataFrame, start_id: int = 1, strict: bool = True) -> DataFrame:
    """Fact rows from (materialized) keyed station-days: ids, then the NULL and calendar guards."""
    fact = with_ordered_ids(keyed, "year", "station_id", "date", "id", start_id, materialize=False)
    if strict:
        fact = guard_fact(fact)
    return fact.select(*FACT_TEMPERATURES.names)


def build_fact(readings: DataFrame, dim_stations: DataFrame, start_id: int = 1, strict: bool = True) -> DataFrame:
    """Clean daily minimum, maximum and mean per station key, day and file year.

    The keyed station-days are materialized once: numbering reads them three
    times (rows, group sizes, year totals), each needing different columns.
    """
    return number_fact(materialized(keyed_station_days(readings, dim_stations)), start_id, strict)


# ----------------------------------------------------------------- view, mart

# The flat view, over DataFrames here and over catalog tables once published.
PLACES_SQL = """
SELECT station.id AS place, station_id, latitude, longitude, elevation, station.name, country.name AS country
FROM {stations} AS station JOIN {countries} AS country ON country_id = country.id"""
VIEW_SQL = f"""
SELECT {", ".join({"date": "day.date", "station_id": "at.station_id"}.get(c, c) for c in VIEW_TEMPERATURES.names)}
FROM {{facts}} AS measured
JOIN {{places}} AS at ON measured.station_id = place
JOIN {{days}} AS day ON measured.date = day.id"""


def build_view(fact: DataFrame, dim_stations: DataFrame, dim_calendar: DataFrame,
               dim_countries: DataFrame) -> DataFrame:
    """The 16-column flat view: fact x stations x calendar, and stations x countries.

    Stations meet their countries first, a join of two small tables, so the
    fact meets one broadcast side of places and one of days.
    """
    spark = fact.sparkSession
    places = spark.sql(PLACES_SQL, stations=dim_stations, countries=dim_countries)
    return spark.sql(VIEW_SQL, facts=fact, places=bounded_broadcast(places), days=bounded_broadcast(dim_calendar))


def narrow_types(view: DataFrame) -> DataFrame:
    """The view in mart types; a value that does not fit raises, NULL stays NULL."""
    return view.select(
        checked_int(F.col("year"), "smallint", "year").alias("year"),
        date_text(F.col("date")).alias("date"),
        F.col("epoch").cast("bigint").alias("epoch"),
        checked_int(F.col("year_actual"), "smallint", "year_actual").alias("year_actual"),
        checked_int(F.col("day_of_year"), "smallint", "day_of_year").alias("day_of_year"),
        checked_int(F.col("month_actual"), "tinyint", "month_actual").alias("month_actual"),
        checked_int(F.col("quarter_actual"), "tinyint", "quarter_actual").alias("quarter_actual"),
        F.col("station_id"),
        to_float(F.col("latitude")).alias("latitude"),
        to_float(F.col("longitude")).alias("longitude"),
        to_float(F.col("elevation")).alias("elevation"),
        F.col("name"),
        F.col("country"),
        checked_int(F.col("tmin"), "smallint", "tmin").alias("tmin"),
        checked_int(F.col("tmax"), "smallint", "tmax").alias("tmax"),
        checked_int(F.col("tavg"), "smallint", "tavg").alias("tavg"),
    )


def null_to_default(narrowed: DataFrame) -> DataFrame:
    """NULL numbers become 0 and NULL text ''; other values are unchanged."""
    cols = []
    for field in narrowed.schema.fields:
        default = F.lit("") if field.dataType.simpleString() == "string" else F.lit(0).cast(field.dataType)
        cols.append(F.coalesce(F.col(field.name), default).alias(field.name))
    return narrowed.select(*cols)


def build_mart(view: DataFrame) -> DataFrame:
    return null_to_default(narrow_types(view)).select(*FLAT_TEMPERATURES.names)
