"""Constraint checks and pre-load profiles of a build, each a job of (spark, source folder).

The checks run over the *candidate* rows of each table, i.e. what a load
would write if nothing were checked: the station dimension with a NULL
country key where a station's code matches no country, and the numbered fact
rows including any station-day left without a temperature.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoform.functions import calendar as cal
from meteoform.functions.text import file_year, too_wide, trimmed
from meteoform.operators import checks
from meteoform.operators.keys import bounded_broadcast
from meteoform.operators.measures import temperature_candidates
from meteoform.sources.loads import conform, load_readings
from meteoform.plans import warehouse as wh
from meteoform.plans.assembly import Sources, Warehouse
from meteoform.plans.warehouse_sql import with_warehouse
from meteoform.spec import (
    COUNTRIES,
    DIM_CALENDAR,
    FACT_TEMPERATURES,
    INVENTORY,
    READING_FILE,
    STATES,
    STATIONS,
)

NOT_NULL_COLUMNS = {
    "dim_calendar": DIM_CALENDAR.names,
    "dim_countries": ["id"],
    "dim_states": ["id"],
    "dim_stations": ["id", "country_id"],
    "dim_inventory": ["id"],
    "fact_temperatures": FACT_TEMPERATURES.names,
}

WIDTH_LIMITS = {
    "stations": STATIONS.widths,
    "inventory": INVENTORY.widths,
    "states": STATES.widths,
    "countries": COUNTRIES.widths,
    "readings": READING_FILE.widths,
}

FOREIGN_KEYS = [
    ("dim_stations", "country_id", "dim_countries", "id"),
    ("dim_inventory", "id", "dim_stations", "id"),
    ("fact_temperatures", "station_id", "dim_stations", "id"),
    ("fact_temperatures", "date", "dim_calendar", "id"),
]

SURROGATE_KEYS = [("dim_calendar", ["id"]), ("dim_countries", ["id"]), ("dim_states", ["id"]),
                  ("dim_stations", ["id"])]
NATURAL_KEYS = [("countries", ["code"]), ("states", ["code"]), ("stations", ["id"]),
                ("inventory", ["id", "element"])]


class Candidates(Warehouse):
    """Warehouse tables as a load would write them with no check applied, also by name."""

    def __getitem__(self, name: str) -> DataFrame:
        return _tables(self)[name]

    @cached_property
    def stations(self) -> DataFrame:
        return self.sources.raw("stations").transform(_loaded(STATIONS))

    @cached_property
    def inventory(self) -> DataFrame:
        return self.sources.raw("inventory").transform(_loaded(INVENTORY))

    @cached_property
    def states(self) -> DataFrame:
        return self.sources.raw("states").transform(_loaded(STATES))

    @cached_property
    def countries(self) -> DataFrame:
        return self.sources.raw("countries").transform(_loaded(COUNTRIES))

    @cached_property
    def readings(self) -> DataFrame:
        return load_readings(self.sources.raw("readings"), check_widths=False)

    @cached_property
    def fact_readings(self) -> DataFrame:
        return load_readings(temperature_candidates(self.sources.raw("readings")), check_widths=False)

    @cached_property
    def dim_stations(self) -> DataFrame:
        return wh.build_dim_stations(self.spark, self.stations, self.dim_countries, strict=False)

    @cached_property
    def fact(self) -> DataFrame:
        return wh.number_fact(self.keyed_days, strict=False)


def _loaded(spec):
    return lambda df: conform(df, spec, check_widths=False)


def candidates(spark: SparkSession, source_dir: str) -> Candidates:
    return Candidates(Sources(spark, source_dir))


def _tables(c: Candidates) -> dict[str, DataFrame]:
    return {"dim_calendar": c.dim_calendar, "dim_countries": c.dim_countries, "dim_states": c.dim_states,
            "dim_stations": c.dim_stations, "dim_inventory": c.dim_inventory, "fact_temperatures": c.fact,
            "countries": c.countries, "states": c.states, "stations": c.stations, "inventory": c.inventory}


# ------------------------------------------------------------------ the checks

def not_null_report(t: Mapping[str, DataFrame]) -> DataFrame:
    return checks.union_all([checks.null_violations(t[name], name, cols) for name, cols in NOT_NULL_COLUMNS.items()])


def unique_report(t: Mapping[str, DataFrame], keys: Sequence[tuple[str, list[str]]]) -> DataFrame:
    return checks.union_all([checks.key_violations(t[name], name, cols) for name, cols in keys])


def foreign_key_report(t: Mapping[str, DataFrame]) -> DataFrame:
    return checks.union_all([
        checks.orphans(t[child], ck, t[parent], pk, f"{child}.{ck} -> {parent}.{pk}")
        for child, ck, parent, pk in FOREIGN_KEYS])


def width_report(inputs: Mapping[str, DataFrame]) -> DataFrame:
    return checks.union_all([checks.width_violations(df, name, WIDTH_LIMITS[name]) for name, df in inputs.items()])


def _inputs(sources: Sources) -> dict[str, DataFrame]:
    return {name: sources.raw(name) for name in WIDTH_LIMITS}


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts in every required column of the candidate warehouse tables (40 rows)."""
    return not_null_report(_tables(candidates(spark, source_dir)))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated surrogate ids of the dimensions and repeated natural codes of the lookups."""
    return unique_report(_tables(candidates(spark, source_dir)), SURROGATE_KEYS + NATURAL_KEYS)


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan counts and the smallest orphan key for the four references of the warehouse."""
    return foreign_key_report(_tables(candidates(spark, source_dir)))


def check_text_width(spark: SparkSession, source_dir: str) -> DataFrame:
    """Over-wide value counts for every width-limited input column (18 rows)."""
    return width_report(_inputs(Sources(spark, source_dir)))


def _without_country(stations: DataFrame, countries: DataFrame) -> DataFrame:
    codes = countries.select(F.col("code").alias("_code")).where(F.col("_code").isNotNull()).distinct()
    prefix = F.substring(trimmed(F.col("id")), 1, 2)
    return stations.join(bounded_broadcast(codes), prefix == F.col("_code"), "left_anti")


def station_country_violations(t: Mapping[str, DataFrame]) -> DataFrame:
    """How many stations have a code that begins with no country's."""
    return _without_country(t["stations"], t["countries"]).agg(F.count("*").alias("violations"))


def gate(tables: Mapping[str, DataFrame], inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Six rows, one per check of a build: check_name, violations and passed.

    ``tables`` holds the warehouse tables and the loaded lookups by name,
    ``inputs`` the inputs whose text widths no load has checked yet.  A build
    may be published only if every row has passed.
    """
    counts = {
        "check_not_null": not_null_report(tables).agg(F.sum("nulls")),
        "check_unique": unique_report(tables, SURROGATE_KEYS).agg(F.sum("occurrences")),
        "check_foreign_key": foreign_key_report(tables).agg(F.sum("orphans")),
        "check_text_width": width_report(inputs).agg(F.sum("too_wide")),
        "station_country": station_country_violations(tables),
        "fact_measures": tables["fact_temperatures"].agg(F.count_if(F.col("tmin").isNull())),
    }
    report = checks.union_all([count.toDF("violations").withColumn("check_name", F.lit(name)) for name, count in counts.items()])
    violations = F.coalesce("violations", F.lit(0)).cast("bigint")
    return report.select("check_name", violations.alias("violations"), (violations == 0).alias("passed"))


def validate_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The publishing gate over the candidate rows of a build: violations per check and whether it passed."""
    c = candidates(spark, source_dir)
    # Several checks read the fact, so its rows are numbered once and kept.
    tables = _tables(c) | {"fact_temperatures": wh.materialized(c.fact)}
    return gate(tables, _inputs(c.sources))


# ------------------------------------------------------------------ profiles

def validate_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per yearly file: rows, flagged, other elements, unknown stations, NULL values,
    bad dates, over-wide text and late rows."""
    sources = Sources(spark, source_dir)
    readings = sources.raw("readings")
    known = sources.raw("stations").select(trimmed("id").alias("_known")).where(
        F.col("_known").isNotNull()).distinct()
    first, last = wh.calendar_keys_range()
    year = file_year("source_file")
    wide = F.lit(False)
    for col, n in READING_FILE.widths.items():
        wide = wide | too_wide(F.col(col), n)
    flagged = readings.join(bounded_broadcast(known), trimmed("id") == F.col("_known"), "left")
    return flagged.groupBy(year.alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("q_flag").isNotNull()).alias("flagged"),
        F.count_if(~F.coalesce(trimmed("element").isin("TMAX", "TMIN", "TAVG"), F.lit(False))).alias("other_elements"),
        F.count_if(F.col("_known").isNull()).alias("unknown_station"),
        F.count_if(F.col("value").isNull()).alias("null_value"),
        F.count_if(~cal.is_calendar_key(F.col("date"), first, last)).alias("bad_date"),
        F.count_if(wide).alias("too_wide"),
        F.count_if(F.floor(F.col("date") / 10000) != year.cast("int")).alias("late"),
    )


def orphan_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station codes in the readings that the station lookup lacks, with what they carry."""
    sources = Sources(spark, source_dir)
    known = sources.raw("stations").select(trimmed("id").alias("_known")).where(
        F.col("_known").isNotNull()).distinct()
    readings = sources.raw("readings").withColumn("_id", trimmed("id"))
    unknown = readings.join(bounded_broadcast(known), F.col("_id") == F.col("_known"), "left_anti")
    kept = F.col("q_flag").isNull() & trimmed("element").isin("TMAX", "TMIN", "TAVG")
    return unknown.groupBy(F.col("_id").alias("id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(kept).alias("temperature_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.countDistinct(file_year("source_file")).alias("files"),
    )


def flag_rejections_from(readings: DataFrame) -> DataFrame:
    """Flagged readings counted per file year, element and flag (trimmed)."""
    flagged = readings.where(F.col("q_flag").isNotNull())
    return flagged.groupBy(
        file_year("source_file").alias("year"), trimmed("element").alias("element"),
        trimmed("q_flag").alias("q_flag"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def flag_rejections(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the quality filter removes: flagged readings per file year, element and flag."""
    return flag_rejections_from(Sources(spark, source_dir).raw("readings"))


def derive_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-station element coverage rebuilt from the readings: first and last year of the dates."""
    sources = Sources(spark, source_dir)
    years = F.floor(F.col("date") / 10000).cast("int")
    coverage = sources.raw("readings").groupBy(trimmed("id").alias("id"), trimmed("element").alias("element")).agg(
        F.min(years).alias("firstyear"), F.max(years).alias("lastyear"), F.count(F.lit(1)).alias("readings"))
    places = sources.raw("stations").select(
        trimmed("id").alias("_sid"), "latitude", "longitude").distinct()
    located = coverage.join(bounded_broadcast(places), F.col("id") == F.col("_sid"), "left")
    return located.select("id", "latitude", "longitude", "element", "firstyear", "lastyear", "readings")


def inventory_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared element coverage (inventory) against the coverage the readings show.

    One row per (station code, element) in either: the declared first and last
    year, the observed ones (years of the dates, any flag), the number of
    readings, and ``status``: 'both', 'declared_only' (the element never
    occurs in the readings) or 'observed_only' (not in the inventory).  A
    station-element listed twice in the inventory keeps its earliest first and
    latest last year.
    """
    sources = Sources(spark, source_dir)
    declared = load_inventory_rows(sources).groupBy("id", "element").agg(
        F.min("firstyear").alias("declared_first"), F.max("lastyear").alias("declared_last"),
        F.lit(True).alias("_declared"))
    years = F.floor(F.col("date") / 10000).cast("int")
    observed = sources.raw("readings").groupBy(trimmed("id").alias("id"), trimmed("element").alias("element")).agg(
        F.min(years).alias("observed_first"), F.max(years).alias("observed_last"),
        F.count(F.lit(1)).alias("readings"))
    both = declared.join(observed, ["id", "element"], "full_outer")
    status = (F.when(F.col("_declared").isNull(), F.lit("observed_only"))
              .when(F.col("readings").isNull(), F.lit("declared_only"))
              .otherwise(F.lit("both")))
    return both.select("id", "element", "declared_first", "declared_last", "observed_first", "observed_last",
                       F.coalesce(F.col("readings"), F.lit(0)).alias("readings"), status.alias("status"))


def load_inventory_rows(sources: Sources) -> DataFrame:
    return conform(sources.raw("inventory"), INVENTORY)


def duplicate_element_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station-days where one temperature element was reported more than once."""
    readings = Sources(spark, source_dir).raw("readings")
    kept = readings.where(F.col("q_flag").isNull() & trimmed("element").isin("TMAX", "TMIN", "TAVG")
                          & F.col("value").isNotNull())
    grouped = kept.groupBy(file_year("source_file").alias("year"), trimmed("id").alias("id"), "date",
                           trimmed("element").alias("element")).agg(
        F.count(F.lit(1)).alias("readings"), F.max("value").alias("max_value"), F.min("value").alias("min_value"))
    return grouped.where(F.col("readings") >= 2)


# ----------------------------------------------------------------- reference SQL

def _not_null_sql() -> str:
    parts = []
    for table, cols in NOT_NULL_COLUMNS.items():
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                         f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls FROM {table}")
    return with_warehouse(" UNION ALL ".join(parts))


def _unique_sql() -> str:
    parts = []
    sources = {"countries": "l_countries", "states": "l_states", "stations": "l_stations",
               "inventory": "l_inventory"}
    for table, cols in SURROGATE_KEYS + NATURAL_KEYS:
        src = sources.get(table, table)
        keys = ", ".join(f"rtrim(CAST({c} AS VARCHAR), ' ')" for c in cols)
        present = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        parts.append(
            f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS key_columns, "
            f"concat_ws(',', {keys}) AS key_value, CAST(count(*) AS BIGINT) AS occurrences "
            f"FROM {src} WHERE {present} GROUP BY {keys} HAVING count(*) > 1")
    return with_warehouse(" UNION ALL ".join(parts))


def _foreign_key_sql() -> str:
    parts = []
    for child, ck, parent, pk in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{child}.{ck} -> {parent}.{pk}' AS relationship, CAST(count(*) AS BIGINT) AS orphans, "
            f"CAST(min({ck}) AS VARCHAR) AS sample_key FROM {child} "
            f"WHERE {ck} IS NOT NULL AND {ck} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)")
    return with_warehouse(" UNION ALL ".join(parts))


def _width_sql() -> str:
    parts = []
    for table, widths in WIDTH_LIMITS.items():
        for c, n in widths.items():
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, {n} AS width, "
                f"CAST(count(*) FILTER (WHERE length(rtrim({c}, ' ')) > {n}) AS BIGINT) AS too_wide FROM {table}")
    return " UNION ALL ".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_UNIQUE_SQL = _unique_sql()
CHECK_FOREIGN_KEY_SQL = _foreign_key_sql()
CHECK_TEXT_WIDTH_SQL = _width_sql()

VALIDATE_WAREHOUSE_SQL = (
    "WITH nn AS (" + CHECK_NOT_NULL_SQL + "), uq AS (" + CHECK_UNIQUE_SQL + "), fk AS ("
    + CHECK_FOREIGN_KEY_SQL + "), tw AS (" + CHECK_TEXT_WIDTH_SQL + "), "
    + "sc AS (" + with_warehouse(
        "SELECT CAST(count(*) AS BIGINT) AS v FROM l_stations s "
        "WHERE NOT EXISTS (SELECT 1 FROM l_countries c WHERE c.code = substr(s.id, 1, 2))") + "), "
    + "fm AS (" + with_warehouse(
        "SELECT CAST(count(*) FILTER (WHERE tmin IS NULL) AS BIGINT) AS v FROM fact_temperatures") + "), "
    + "r AS ("
    "SELECT 'check_not_null' AS check_name, CAST(coalesce(sum(nulls), 0) AS BIGINT) AS violations FROM nn "
    "UNION ALL SELECT 'check_unique', CAST(coalesce(sum(occurrences) FILTER (WHERE table_name LIKE 'dim_%'), 0) AS BIGINT) FROM uq "
    "UNION ALL SELECT 'check_foreign_key', CAST(coalesce(sum(orphans), 0) AS BIGINT) FROM fk "
    "UNION ALL SELECT 'check_text_width', CAST(coalesce(sum(too_wide), 0) AS BIGINT) FROM tw "
    "UNION ALL SELECT 'station_country', v FROM sc "
    "UNION ALL SELECT 'fact_measures', v FROM fm) "
    "SELECT check_name, violations, violations = 0 AS passed FROM r")

VALIDATE_READINGS_SQL = r"""
SELECT regexp_extract(source_file, '(\d{4})\.csv$', 1) AS year,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE q_flag IS NOT NULL) AS BIGINT) AS flagged,
       CAST(count(*) FILTER (WHERE coalesce(rtrim(element, ' ') NOT IN ('TMAX', 'TMIN', 'TAVG'), TRUE)) AS BIGINT) AS other_elements,
       CAST(count(*) FILTER (WHERE rtrim(id, ' ') NOT IN (SELECT rtrim(id, ' ') FROM stations WHERE id IS NOT NULL)
                                   OR id IS NULL) AS BIGINT) AS unknown_station,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_value,
       CAST(count(*) FILTER (WHERE date IS NULL OR try_strptime(CAST(date AS VARCHAR), '%Y%m%d') IS NULL
                                   OR date < 17500101 OR date > 20231017) AS BIGINT) AS bad_date,
       CAST(count(*) FILTER (WHERE length(rtrim(id, ' ')) > 11 OR length(rtrim(element, ' ')) > 4
                                   OR length(rtrim(m_flag, ' ')) > 1 OR length(rtrim(q_flag, ' ')) > 1
                                   OR length(rtrim(s_flag, ' ')) > 1 OR length(rtrim(obs_time, ' ')) > 4) AS BIGINT) AS too_wide,
       CAST(count(*) FILTER (WHERE date // 10000 <> CAST(regexp_extract(source_file, '(\d{4})\.csv$', 1) AS INTEGER)) AS BIGINT) AS late
FROM readings GROUP BY 1"""

ORPHAN_READINGS_SQL = r"""
SELECT rtrim(id, ' ') AS id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE q_flag IS NULL AND rtrim(element, ' ') IN ('TMAX', 'TMIN', 'TAVG')) AS BIGINT) AS temperature_rows,
       min(date) AS first_date, max(date) AS last_date,
       CAST(count(DISTINCT regexp_extract(source_file, '(\d{4})\.csv$', 1)) AS BIGINT) AS files
FROM readings
WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE rtrim(s.id, ' ') = rtrim(readings.id, ' '))
GROUP BY 1"""

FLAG_REJECTIONS_SQL = r"""
SELECT regexp_extract(source_file, '(\d{4})\.csv$', 1) AS year, rtrim(element, ' ') AS element,
       rtrim(q_flag, ' ') AS q_flag, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_values,
       min(value) AS min_value, max(value) AS max_value
FROM readings WHERE q_flag IS NOT NULL GROUP BY 1, 2, 3"""

DERIVE_INVENTORY_SQL = r"""
WITH cov AS (
    SELECT rtrim(id, ' ') AS id, rtrim(element, ' ') AS element, CAST(min(date // 10000) AS INTEGER) AS firstyear,
           CAST(max(date // 10000) AS INTEGER) AS lastyear, CAST(count(*) AS BIGINT) AS readings
    FROM readings GROUP BY 1, 2),
places AS (SELECT DISTINCT rtrim(id, ' ') AS id, latitude, longitude FROM stations)
SELECT cov.id, p.latitude, p.longitude, cov.element, cov.firstyear, cov.lastyear, cov.readings
FROM cov LEFT JOIN places p ON p.id = cov.id"""

DUPLICATE_ELEMENT_DAYS_SQL = r"""
SELECT regexp_extract(source_file, '(\d{4})\.csv$', 1) AS year, rtrim(id, ' ') AS id, date,
       rtrim(element, ' ') AS element, CAST(count(*) AS BIGINT) AS readings, max(value) AS max_value,
       min(value) AS min_value
FROM readings
WHERE q_flag IS NULL AND rtrim(element, ' ') IN ('TMAX', 'TMIN', 'TAVG') AND value IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2"""

INVENTORY_DRIFT_SQL = r"""
WITH declared AS (
    SELECT rtrim(id, ' ') AS id, rtrim(element, ' ') AS element, min(firstyear) AS declared_first,
           max(lastyear) AS declared_last
    FROM inventory GROUP BY 1, 2),
observed AS (
    SELECT rtrim(id, ' ') AS id, rtrim(element, ' ') AS element,
           CAST(min(date // 10000) AS INTEGER) AS observed_first, CAST(max(date // 10000) AS INTEGER) AS observed_last,
           CAST(count(*) AS BIGINT) AS readings
    FROM readings GROUP BY 1, 2)
SELECT coalesce(d.id, o.id) AS id, coalesce(d.element, o.element) AS element, d.declared_first, d.declared_last,
       o.observed_first, o.observed_last, coalesce(o.readings, 0) AS readings,
       CASE WHEN d.id IS NULL THEN 'observed_only' WHEN o.id IS NULL THEN 'declared_only' ELSE 'both' END AS status
FROM declared d FULL OUTER JOIN observed o ON d.id = o.id AND d.element = o.element"""
