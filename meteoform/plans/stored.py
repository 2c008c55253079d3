"""Jobs that write the warehouse and return what they stored, each a function of (spark, source folder).

Each run writes below a new folder of its own (see
:func:`meteoform.session.run_folder`) and returns the stored data read back,
so the result shows what a reader of the stored tables sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoform.operators.keys import with_sequence
from meteoform.operators.dimensions import with_validity
from meteoform.plans.assembly import Sources, Warehouse
from meteoform.plans.loading import DEFAULT_YEARS, FACT_LAYOUT, Build, Loader, file_years
from meteoform.plans.warehouse_sql import measures_sql, star_sql, with_warehouse
from meteoform.session import run_folder
from meteoform.sources import files, sinks
from meteoform.sources.loads import load_readings
from meteoform.spec import DIM_COUNTRIES, VIEW_TEMPERATURES

# The years a registered append run loads last, on top of the others.
APPENDED_YEARS = ["2019", "2020", "2021"]
# The file year served by the registered year-slice run.
SLICE_YEAR = "2021"


def _loader(spark: SparkSession, source_dir: str, job: str) -> Loader:
    return Loader(Warehouse(Sources(spark, source_dir)), run_folder(spark, job))


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return Sources(spark, source_dir).raw(name)


# --------------------------------------------------------------------- staging

def stage_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw reading, width-checked, stored as zstd Parquet partitioned by file year; read back."""
    loader = _loader(spark, source_dir, "stage_readings")
    loader.staged.write(load_readings(_raw(spark, source_dir, "readings")), "stage")
    return loader.staged.read()


def restage_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged readings after the re-issued years were replaced by their new files."""
    loader = _loader(spark, source_dir, "restage_year")
    loader.staged.write(load_readings(_raw(spark, source_dir, "readings")), "stage")
    loader.restage(_raw(spark, source_dir, "reading_revisions"))
    return loader.staged.read()


# --------------------------------------------------------------- fact loads

def write_fact_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact stored with one partition per file year, read back with year as text."""
    loader = _loader(spark, source_dir, "write_fact_partitioned")
    loader.fact.write(loader.w.fact, "fact", id_col="id", sort_by=FACT_LAYOUT, ranged=True)
    return loader.fact.read()


def backfill_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and load every yearly file (1750, 1763-2021) into the partitioned fact."""
    loader = _loader(spark, source_dir, "backfill_years")
    return loader.backfill(_raw(spark, source_dir, "readings"), DEFAULT_YEARS)


def append_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill all years but the last three, then append those three above the current ids."""
    raw = _raw(spark, source_dir, "readings")
    loader = _loader(spark, source_dir, "append_years")
    loader.backfill(raw, [y for y in DEFAULT_YEARS if y not in APPENDED_YEARS])
    return loader.append(raw, APPENDED_YEARS)


def reload_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill, then rebuild the re-issued years from their new files with fresh ids."""
    loader = _loader(spark, source_dir, "reload_years")
    loader.backfill(_raw(spark, source_dir, "readings"), DEFAULT_YEARS)
    return loader.reload(_raw(spark, source_dir, "reading_revisions"))


# --------------------------------------------------------------------- mart

def write_mart_sorted(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart stored by year with rows sorted by date in every file; read back."""
    loader = _loader(spark, source_dir, "write_mart_sorted")
    loader.write_mart(view=loader.w.view)
    return loader.mart.read()


def flat_temperatures(spark: SparkSession, source_dir: str) -> DataFrame:
    """The serving mart: compact types, NULLs defaulted, partitioned by year, sorted by date."""
    loader = _loader(spark, source_dir, "flat_temperatures")
    loader.write_mart(view=loader.w.view)
    return loader.mart.read()


def refresh_mart_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart after the re-issued years' partitions were rewritten from the reloaded fact."""
    loader = _loader(spark, source_dir, "refresh_mart_years")
    loader.backfill(_raw(spark, source_dir, "readings"), DEFAULT_YEARS)
    loader.write_mart()
    revisions = _raw(spark, source_dir, "reading_revisions")
    loader.reload(revisions)
    return loader.refresh_mart(file_years(revisions))


# ------------------------------------------------------------------ serving

def view_year_slice(spark: SparkSession, source_dir: str, year: str = SLICE_YEAR) -> DataFrame:
    """The flat view of one file year, read from that year's stored fact partition only."""
    loader = _loader(spark, source_dir, "view_year_slice")
    loader.fact.write(loader.w.fact, "fact", id_col="id", sort_by=FACT_LAYOUT, ranged=True)
    return loader.view([year])


def reconcile_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts per file year of the stored fact, the view over it and the stored mart."""
    loader = _loader(spark, source_dir, "reconcile_counts")
    loader.fact.write(loader.w.fact, "fact", id_col="id", sort_by=FACT_LAYOUT, ranged=True)
    loader.write_mart()
    fact = loader.fact.read().groupBy("year").agg(F.count(F.lit(1)).alias("fact_rows"))
    view = loader.view().groupBy("year").agg(F.count(F.lit(1)).alias("view_rows"))
    mart = loader.mart.read().groupBy(F.lpad(F.col("year").cast("string"), 4, "0").alias("year")).agg(
        F.count(F.lit(1)).alias("mart_rows"))
    out = fact.join(view, "year", "full_outer").join(mart, "year", "full_outer")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("fact_rows", "view_rows", "mart_rows")}
    return out.select("year", *[v.alias(k) for k, v in counts.items()]).withColumn(
        "matched", (F.col("fact_rows") == F.col("view_rows")) & (F.col("view_rows") == F.col("mart_rows")))


def export_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flat view handed off as headerless CSV files, read back with the view's schema."""
    folder = f"{run_folder(spark, 'export_csv')}/view_temperatures"
    view = Warehouse(Sources(spark, source_dir)).view
    files.write_csv(view, folder)
    return files.read_written_csv(spark, folder, VIEW_TEMPERATURES.schema)


def insert_select(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the countries once more to the stored country dimension, ids continuing the sequence."""
    w = Warehouse(Sources(spark, source_dir))
    path = f"{run_folder(spark, 'insert_select')}/dim_countries"
    sinks.write_table(w.dim_countries, path)
    stored = sinks.read_table(spark, path, DIM_COUNTRIES)
    start = stored.agg(F.max("id")).first()[0] + 1
    rows = with_validity(w.countries.select("code", "name"))
    keyed = with_sequence(rows, ["code", "name"], "_next", start)
    columns = ["code", "name", "start_ts", "end_ts", "is_current", "version"]
    sinks.append_rows(keyed.select(*columns, "_next"), path, DIM_COUNTRIES, columns + ["id"])
    return sinks.read_table(spark, path, DIM_COUNTRIES)


# ------------------------------------------------------------- the full build

def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load everything, check it, publish it; one row per published table with its row count."""
    build = Build(Sources(spark, source_dir), run_folder(spark, "build_warehouse"))
    build.run()
    build.publish()
    return build.counts()


def publish_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, then register stage.* and dwh.* for SQL access; one row per registered object."""
    build = Build(Sources(spark, source_dir), run_folder(spark, "publish_warehouse"))
    build.run()
    return build.publish()


# ----------------------------------------------------------------- reference SQL

REVISED_CTES = r"""
l_revisions AS (
    SELECT rtrim(id, ' ') AS id, date, rtrim(element, ' ') AS element, value,
           rtrim(m_flag, ' ') AS m_flag, rtrim(q_flag, ' ') AS q_flag, rtrim(s_flag, ' ') AS s_flag,
           rtrim(obs_time, ' ') AS obs_time, regexp_extract(source_file, '(\d{4})\.csv$', 1) AS year
    FROM reading_revisions
),
revised_years AS (SELECT DISTINCT year FROM l_revisions),
restaged AS (
    SELECT * FROM l_readings WHERE year NOT IN (SELECT year FROM revised_years)
    UNION ALL SELECT * FROM l_revisions
),""" + measures_sql("l_revisions", "rev_") + """,
rev_keyed AS (
    SELECT s.id AS station_id, p.year, p.date, p.tmin, p.tmax, p.tavg
    FROM rev_projected p JOIN dim_stations s ON s.station_id = p.id
),
reload_fact AS (
    SELECT * FROM fact_temperatures WHERE year NOT IN (SELECT year FROM revised_years)
    UNION ALL
    SELECT CAST((SELECT max(id) FROM fact_temperatures) + row_number() OVER (ORDER BY year, station_id, date) AS BIGINT),
           station_id, year, date, tmin, tmax, tavg
    FROM rev_keyed
),""" + star_sql("reload_fact", "reload_")

STAGE_READINGS_SQL = with_warehouse("SELECT * FROM l_readings")
RESTAGE_YEAR_SQL = with_warehouse("SELECT * FROM restaged", REVISED_CTES)
WRITE_FACT_PARTITIONED_SQL = with_warehouse("SELECT * FROM fact_temperatures")
BACKFILL_YEARS_SQL = WRITE_FACT_PARTITIONED_SQL
APPEND_YEARS_SQL = WRITE_FACT_PARTITIONED_SQL
RELOAD_YEARS_SQL = with_warehouse("SELECT * FROM reload_fact", REVISED_CTES)
WRITE_MART_SORTED_SQL = with_warehouse("SELECT * FROM flat_temperatures")
FLAT_TEMPERATURES_SQL = WRITE_MART_SORTED_SQL
REFRESH_MART_YEARS_SQL = with_warehouse("SELECT * FROM reload_flat_temperatures", REVISED_CTES)
VIEW_YEAR_SLICE_SQL = with_warehouse(f"SELECT * FROM view_temperatures WHERE year = '{SLICE_YEAR}'")
RECONCILE_COUNTS_SQL = with_warehouse(
    "SELECT year, CAST(count(*) AS BIGINT) AS fact_rows, CAST(count(*) AS BIGINT) AS view_rows, "
    "CAST(count(*) AS BIGINT) AS mart_rows, TRUE AS matched FROM view_temperatures GROUP BY year")
EXPORT_CSV_SQL = with_warehouse("SELECT * FROM view_temperatures")
INSERT_SELECT_SQL = with_warehouse(
    "SELECT * FROM dim_countries UNION ALL "
    "SELECT CAST((SELECT max(id) FROM dim_countries) + row_number() OVER (ORDER BY code NULLS FIRST, name NULLS FIRST) "
    "AS INTEGER), code, name, DATE '1700-01-01', DATE '2199-12-31', TRUE, 1 FROM l_countries")
BUILD_WAREHOUSE_SQL = with_warehouse(
    "SELECT 'dim_calendar' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_calendar "
    "UNION ALL SELECT 'dim_countries', count(*) FROM dim_countries "
    "UNION ALL SELECT 'dim_states', count(*) FROM dim_states "
    "UNION ALL SELECT 'dim_stations', count(*) FROM dim_stations "
    "UNION ALL SELECT 'dim_inventory', count(*) FROM dim_inventory "
    "UNION ALL SELECT 'fact_temperatures', count(*) FROM fact_temperatures "
    "UNION ALL SELECT 'view_temperatures', count(*) FROM view_temperatures "
    "UNION ALL SELECT 'flat_temperatures', count(*) FROM flat_temperatures")
PUBLISH_WAREHOUSE_SQL = with_warehouse(
    "SELECT 'stage' AS namespace, 'stations' AS name, 'table' AS kind, CAST(count(*) AS BIGINT) AS row_count FROM l_stations "
    "UNION ALL SELECT 'stage', 'inventory', 'table', count(*) FROM l_inventory "
    "UNION ALL SELECT 'stage', 'states', 'table', count(*) FROM l_states "
    "UNION ALL SELECT 'stage', 'countries', 'table', count(*) FROM l_countries "
    "UNION ALL SELECT 'stage', 'readings', 'table', count(*) FROM l_readings "
    "UNION ALL SELECT 'dwh', 'dim_calendar', 'table', count(*) FROM dim_calendar "
    "UNION ALL SELECT 'dwh', 'dim_countries', 'table', count(*) FROM dim_countries "
    "UNION ALL SELECT 'dwh', 'dim_states', 'table', count(*) FROM dim_states "
    "UNION ALL SELECT 'dwh', 'dim_stations', 'table', count(*) FROM dim_stations "
    "UNION ALL SELECT 'dwh', 'dim_inventory', 'table', count(*) FROM dim_inventory "
    "UNION ALL SELECT 'dwh', 'fact_temperatures', 'table', count(*) FROM fact_temperatures "
    "UNION ALL SELECT 'dwh', 'view_temperatures', 'view', count(*) FROM view_temperatures")

