"""Declared layouts of the input files and the warehouse tables.

One spec per table drives reading (names, types and positions), cleaning
(which text columns are fixed-width codes whose trailing blanks are dropped)
and checking (width limits and required columns).  Widths count characters
after trailing blanks are removed, the way a blank-padded ``char(n)`` column
compares.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    width: int | None = None  # most characters allowed, trailing blanks not counted
    code: bool = False  # fixed-width code: trailing blanks are removed on load
    required: bool = False  # NULL rejects the load


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def widths(self) -> dict[str, int]:
        return {c.name: c.width for c in self.columns if c.width is not None}

    @property
    def codes(self) -> list[str]:
        return [c.name for c in self.columns if c.code]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]


S, D, I, L, B, DT = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.DateType()

# ---------------------------------------------------------------- input files

STATIONS = TableSpec("stations", (
    Col("id", S, 11, code=True),
    Col("latitude", D),
    Col("longitude", D),
    Col("elevation", D),
    Col("state", S, 2, code=True),
    Col("name", S, 255),
    Col("gsn_flag", S, 3, code=True),
    Col("hcn_crn_flag", S, 3, code=True),
    Col("wmo_id", S, 5, code=True),
))

INVENTORY = TableSpec("inventory", (
    Col("id", S, 11, code=True),
    Col("latitude", D),
    Col("longitude", D),
    Col("element", S, 4, code=True),
    Col("firstyear", I),
    Col("lastyear", I),
))

STATES = TableSpec("states", (Col("code", S, 2, code=True), Col("name", S, 50)))

COUNTRIES = TableSpec("countries", (Col("code", S, 2, code=True), Col("name", S, 50)))

# One yearly file's row; the file year is added from the file name.
READING_FILE = TableSpec("readings", (
    Col("id", S, 11, code=True),
    Col("date", I),
    Col("element", S, 4, code=True),
    Col("value", I),
    Col("m_flag", S, 1, code=True),
    Col("q_flag", S, 1, code=True),
    Col("s_flag", S, 1, code=True),
    Col("obs_time", S, 4, code=True),
))

# Staged readings: the eight file columns plus the file year as text.
STAGED_READINGS = TableSpec("readings", READING_FILE.columns + (Col("year", S, 4),))

# ------------------------------------------------------------ warehouse tables

VALIDITY = (Col("start_ts", DT), Col("end_ts", DT), Col("is_current", B), Col("version", I))

DIM_CALENDAR = TableSpec("dim_calendar", tuple(Col(n, t, required=True) for n, t in (
    ("id", I), ("date", DT), ("epoch", L), ("day_suffix", S), ("day_name", S),
    ("day_of_week", I), ("day_of_month", I), ("day_of_quarter", I), ("day_of_year", I),
    ("week_of_month", I), ("week_of_year", I), ("month_actual", I), ("month_name", S),
    ("month_name_short", S), ("quarter_actual", I), ("quarter_name", S), ("year_actual", I),
    ("first_day_of_week", DT), ("last_day_of_week", DT), ("first_day_of_month", DT),
    ("last_day_of_month", DT), ("first_day_of_quarter", DT), ("last_day_of_quarter", DT),
    ("first_day_of_year", DT), ("last_day_of_year", DT), ("mmyyyy", S), ("mmddyyyy", S),
    ("weekend", B),
)))

DIM_COUNTRIES = TableSpec("dim_countries", (
    Col("id", I, required=True), Col("code", S, 2), Col("name", S, 50)) + VALIDITY)

DIM_STATES = TableSpec("dim_states", (
    Col("id", I, required=True), Col("code", S, 2), Col("name", S, 50)) + VALIDITY)

DIM_STATIONS = TableSpec("dim_stations", (
    Col("id", I, required=True),
    Col("station_id", S, 11),
    Col("country_id", I, required=True),
    Col("latitude", D),
    Col("longitude", D),
    Col("elevation", D),
    Col("state", S, 2),
    Col("name", S, 255),
    Col("gsn_flag", S, 3),
    Col("hcn_crn_flag", S, 3),
    Col("wmo_id", S, 5),
) + VALIDITY)

DIM_INVENTORY = TableSpec("dim_inventory", (
    Col("id", I, required=True), Col("element", S, 4), Col("firstyear", I), Col("lastyear", I),
) + VALIDITY)

FACT_TEMPERATURES = TableSpec("fact_temperatures", (
    Col("id", L, required=True),
    Col("station_id", I, required=True),
    Col("year", S, 4, required=True),
    Col("date", I, required=True),
    Col("tmin", I, required=True),
    Col("tmax", I, required=True),
    Col("tavg", I, required=True),
))

VIEW_TEMPERATURES = TableSpec("view_temperatures", (
    Col("year", S), Col("date", DT), Col("epoch", L), Col("year_actual", I),
    Col("day_of_year", I), Col("month_actual", I), Col("quarter_actual", I),
    Col("station_id", S), Col("latitude", D), Col("longitude", D), Col("elevation", D),
    Col("name", S), Col("country", S), Col("tmin", I), Col("tmax", I), Col("tavg", I),
))

# The serving mart: the view's columns in the same order, in compact types.
FLAT_TEMPERATURES = TableSpec("flat_temperatures", (
    Col("year", T.ShortType()), Col("date", S), Col("epoch", L), Col("year_actual", T.ShortType()),
    Col("day_of_year", T.ShortType()), Col("month_actual", T.ByteType()),
    Col("quarter_actual", T.ByteType()), Col("station_id", S), Col("latitude", T.FloatType()),
    Col("longitude", T.FloatType()), Col("elevation", T.FloatType()), Col("name", S),
    Col("country", S), Col("tmin", T.ShortType()), Col("tmax", T.ShortType()),
    Col("tavg", T.ShortType()),
))

# The monthly summary per station, and what each yearly file adds to it.
MONTHLY_SUMMARY = TableSpec("monthly_summary", (
    Col("station_id", S, 11), Col("year_actual", I), Col("month_actual", I), Col("rows", L),
    Col("lowest_tmin", I), Col("highest_tmax", I), Col("mean_tavg", D),
))
MONTHLY_PARTS = TableSpec("monthly_parts", (
    Col("year", S, 4), Col("station_id", S, 11), Col("year_actual", I), Col("month_actual", I), Col("rows", L),
    Col("lowest_tmin", I), Col("highest_tmax", I), Col("total_tavg", L),
))

INPUTS = {s.name: s for s in (STATIONS, INVENTORY, STATES, COUNTRIES)}
