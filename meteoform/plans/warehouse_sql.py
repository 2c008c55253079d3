"""Reference SQL (DuckDB dialect) for the warehouse tables, used to test the Spark jobs.

The input tables are views named ``countries``, ``states``, ``stations``,
``inventory``, ``readings`` and ``reading_revisions``.  ``WAREHOUSE_CTES`` is
the body of a WITH clause that defines every warehouse table from them; query
SQL elsewhere starts with ``WITH`` + it.  Surrogate keys follow the same
orders as the Spark jobs: (code, name) for countries and states, every station
column for stations, and (year, station key, date) for fact rows.
"""

CALENDAR_SQL = """
spine AS (
    SELECT CAST(DATE '1750-01-01' + CAST(k AS INTEGER) AS DATE) AS d FROM range(0, 100001) t(k)
),
dim_calendar AS (
    SELECT
        CAST(strftime(d, '%Y%m%d') AS INTEGER) AS id,
        d AS date,
        CAST(d - DATE '1970-01-01' AS BIGINT) * 86400 AS epoch,
        CAST(day(d) AS VARCHAR) || CASE
            WHEN day(d) IN (11, 12, 13) THEN 'th'
            WHEN day(d) % 10 = 1 THEN 'st'
            WHEN day(d) % 10 = 2 THEN 'nd'
            WHEN day(d) % 10 = 3 THEN 'rd'
            ELSE 'th' END AS day_suffix,
        dayname(d) AS day_name,
        CAST(isodow(d) AS INTEGER) AS day_of_week,
        CAST(day(d) AS INTEGER) AS day_of_month,
        CAST(d - CAST(date_trunc('quarter', d) AS DATE) + 1 AS INTEGER) AS day_of_quarter,
        CAST(dayofyear(d) AS INTEGER) AS day_of_year,
        CAST((day(d) - 1) // 7 + 1 AS INTEGER) AS week_of_month,
        CAST(week(d) AS INTEGER) AS week_of_year,
        CAST(month(d) AS INTEGER) AS month_actual,
        monthname(d) AS month_name,
        substr(monthname(d), 1, 3) AS month_name_short,
        CAST(quarter(d) AS INTEGER) AS quarter_actual,
        CASE quarter(d) WHEN 1 THEN 'First' WHEN 2 THEN 'Second' WHEN 3 THEN 'Third' ELSE 'Fourth' END AS quarter_name,
        CAST(year(d) AS INTEGER) AS year_actual,
        CAST(d - CAST(isodow(d) - 1 AS INTEGER) AS DATE) AS first_day_of_week,
        CAST(d + CAST(7 - isodow(d) AS INTEGER) AS DATE) AS last_day_of_week,
        CAST(date_trunc('month', d) AS DATE) AS first_day_of_month,
        CAST(last_day(d) AS DATE) AS last_day_of_month,
        CAST(date_trunc('quarter', d) AS DATE) AS first_day_of_quarter,
        CAST(last_day(CAST(date_trunc('quarter', d) + INTERVAL 2 MONTH AS DATE)) AS DATE) AS last_day_of_quarter,
        make_date(CAST(year(d) AS INTEGER), 1, 1) AS first_day_of_year,
        make_date(CAST(year(d) AS INTEGER), 12, 31) AS last_day_of_year,
        strftime(d, '%m%Y') AS mmyyyy,
        strftime(d, '%m%d%Y') || '  ' AS mmddyyyy,
        isodow(d) IN (6, 7) AS weekend
    FROM spine
)"""

LOADED_INPUTS_SQL = r"""
l_countries AS (SELECT rtrim(code, ' ') AS code, name FROM countries),
l_states AS (SELECT rtrim(code, ' ') AS code, name FROM states),
l_stations AS (
    SELECT rtrim(id, ' ') AS id, latitude, longitude, elevation, rtrim(state, ' ') AS state, name,
           rtrim(gsn_flag, ' ') AS gsn_flag, rtrim(hcn_crn_flag, ' ') AS hcn_crn_flag,
           rtrim(wmo_id, ' ') AS wmo_id
    FROM stations
),
l_inventory AS (
    SELECT rtrim(id, ' ') AS id, latitude, longitude, rtrim(element, ' ') AS element, firstyear, lastyear
    FROM inventory
),
l_readings AS (
    SELECT rtrim(id, ' ') AS id, date, rtrim(element, ' ') AS element, value,
           rtrim(m_flag, ' ') AS m_flag, rtrim(q_flag, ' ') AS q_flag, rtrim(s_flag, ' ') AS s_flag,
           rtrim(obs_time, ' ') AS obs_time, regexp_extract(source_file, '(\d{4})\.csv$', 1) AS year
    FROM readings
)"""

def measures_sql(readings: str = "l_readings", prefix: str = "") -> str:
    """CTEs ``<prefix>station_days``, ``filled_extremes``, ``filled_mean`` and ``projected`` over loaded readings."""
    return f"""
{prefix}station_days AS (
    SELECT year, id, date,
           max(value) FILTER (WHERE element = 'TMIN') AS tmin,
           max(value) FILTER (WHERE element = 'TMAX') AS tmax,
           max(value) FILTER (WHERE element = 'TAVG') AS tavg
    FROM {readings}
    WHERE q_flag IS NULL AND element IN ('TMAX', 'TMIN', 'TAVG')
    GROUP BY year, id, date
),
{prefix}filled_extremes AS (
    SELECT *, coalesce(tmin, tavg, tmax) AS tmin_filled, coalesce(tmax, tavg, tmin) AS tmax_filled
    FROM {prefix}station_days
),
{prefix}filled_mean AS (
    SELECT *, coalesce(tavg, CAST(trunc((CAST(tmax_filled AS BIGINT) + tmin_filled) / 2.0) AS INTEGER)) AS tavg_filled
    FROM {prefix}filled_extremes
),
{prefix}projected AS (
    SELECT year, id, date, tmin_filled AS tmin, tmax_filled AS tmax, tavg_filled AS tavg FROM {prefix}filled_mean
)"""


MEASURES_SQL = measures_sql()

DIMENSIONS_SQL = """
dim_countries AS (
    SELECT 0 AS id, CAST(NULL AS VARCHAR) AS code, CAST(NULL AS VARCHAR) AS name, CAST(NULL AS DATE) AS start_ts,
           CAST(NULL AS DATE) AS end_ts, CAST(NULL AS BOOLEAN) AS is_current, 1 AS version
    UNION ALL
    SELECT CAST(row_number() OVER (ORDER BY code NULLS FIRST, name NULLS FIRST) AS INTEGER), code, name,
           DATE '1700-01-01', DATE '2199-12-31', TRUE, 1
    FROM l_countries
),
dim_states AS (
    SELECT 0 AS id, CAST(NULL AS VARCHAR) AS code, CAST(NULL AS VARCHAR) AS name, CAST(NULL AS DATE) AS start_ts,
           CAST(NULL AS DATE) AS end_ts, CAST(NULL AS BOOLEAN) AS is_current, 1 AS version
    UNION ALL
    SELECT CAST(row_number() OVER (ORDER BY code NULLS FIRST, name NULLS FIRST) AS INTEGER), code, name,
           DATE '1700-01-01', DATE '2199-12-31', TRUE, 1
    FROM l_states
),
station_candidates AS (
    SELECT s.id AS station_id, c.id AS country_id, s.latitude, s.longitude, s.elevation, s.state, s.name,
           s.gsn_flag, s.hcn_crn_flag, s.wmo_id
    FROM l_stations s LEFT JOIN dim_countries c ON c.id > 0 AND substr(s.id, 1, 2) = c.code
),
dim_stations AS (
    SELECT 0 AS id, CAST(NULL AS VARCHAR) AS station_id, 0 AS country_id, CAST(NULL AS DOUBLE) AS latitude,
           CAST(NULL AS DOUBLE) AS longitude, CAST(NULL AS DOUBLE) AS elevation, CAST(NULL AS VARCHAR) AS state,
           CAST(NULL AS VARCHAR) AS name, CAST(NULL AS VARCHAR) AS gsn_flag, CAST(NULL AS VARCHAR) AS hcn_crn_flag,
           CAST(NULL AS VARCHAR) AS wmo_id, CAST(NULL AS DATE) AS start_ts, CAST(NULL AS DATE) AS end_ts,
           CAST(NULL AS BOOLEAN) AS is_current, 1 AS version
    UNION ALL
    SELECT CAST(row_number() OVER (ORDER BY station_id NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
               elevation NULLS FIRST, state NULLS FIRST, name NULLS FIRST, gsn_flag NULLS FIRST,
               hcn_crn_flag NULLS FIRST, wmo_id NULLS FIRST, country_id NULLS FIRST) AS INTEGER),
           station_id, country_id, latitude, longitude, elevation, state, name, gsn_flag, hcn_crn_flag, wmo_id,
           DATE '1700-01-01', DATE '2199-12-31', TRUE, 1
    FROM station_candidates
),
dim_inventory AS (
    SELECT s.id, i.element, i.firstyear, i.lastyear, DATE '1700-01-01' AS start_ts, DATE '2199-12-31' AS end_ts,
           TRUE AS is_current, 1 AS version
    FROM dim_stations s LEFT JOIN l_inventory i ON s.station_id = i.id
)"""

FACT_SQL = """
keyed AS (
    SELECT s.id AS station_id, p.id AS code, p.year, p.date, p.tmin, p.tmax, p.tavg
    FROM projected p JOIN dim_stations s ON s.station_id = p.id
),
numbered AS (
    SELECT CAST(row_number() OVER (ORDER BY year, station_id, date) AS BIGINT) AS id, * FROM keyed
),
fact_temperatures AS (
    SELECT id, station_id, year, date, tmin, tmax, tavg FROM numbered
)"""


def star_sql(fact: str = "fact_temperatures", prefix: str = "") -> str:
    """CTEs ``<prefix>view_temperatures``, ``<prefix>narrowed`` and ``<prefix>flat_temperatures`` over a fact CTE."""
    return f"""
{prefix}view_temperatures AS (
    SELECT f.year, c.date, c.epoch, c.year_actual, c.day_of_year, c.month_actual, c.quarter_actual,
           s.station_id, s.latitude, s.longitude, s.elevation, s.name, co.name AS country,
           f.tmin, f.tmax, f.tavg
    FROM {fact} f
    JOIN dim_stations s ON f.station_id = s.id
    JOIN dim_calendar c ON f.date = c.id
    JOIN dim_countries co ON s.country_id = co.id
),
{prefix}narrowed AS (
    SELECT CAST(year AS SMALLINT) AS year, strftime(date, '%Y-%m-%d') AS date, epoch,
           CAST(year_actual AS SMALLINT) AS year_actual, CAST(day_of_year AS SMALLINT) AS day_of_year,
           CAST(month_actual AS TINYINT) AS month_actual, CAST(quarter_actual AS TINYINT) AS quarter_actual,
           station_id, CAST(latitude AS FLOAT) AS latitude, CAST(longitude AS FLOAT) AS longitude,
           CAST(elevation AS FLOAT) AS elevation, name, country,
           CAST(tmin AS SMALLINT) AS tmin, CAST(tmax AS SMALLINT) AS tmax, CAST(tavg AS SMALLINT) AS tavg
    FROM {prefix}view_temperatures
),
{prefix}flat_temperatures AS (
    SELECT coalesce(year, 0) AS year, coalesce(date, '') AS date, coalesce(epoch, 0) AS epoch,
           coalesce(year_actual, 0) AS year_actual, coalesce(day_of_year, 0) AS day_of_year,
           coalesce(month_actual, 0) AS month_actual, coalesce(quarter_actual, 0) AS quarter_actual,
           coalesce(station_id, '') AS station_id, coalesce(latitude, 0) AS latitude,
           coalesce(longitude, 0) AS longitude, coalesce(elevation, 0) AS elevation,
           coalesce(name, '') AS name, coalesce(country, '') AS country, coalesce(tmin, 0) AS tmin,
           coalesce(tmax, 0) AS tmax, coalesce(tavg, 0) AS tavg
    FROM {prefix}narrowed
)"""


WAREHOUSE_CTES = ",".join([CALENDAR_SQL, LOADED_INPUTS_SQL, MEASURES_SQL, DIMENSIONS_SQL, FACT_SQL, star_sql()])


def with_warehouse(select: str, extra_ctes: str = "") -> str:
    """A complete query: the warehouse CTEs, then ``extra_ctes`` (if any), then ``select``."""
    more = ",\n" + extra_ctes if extra_ctes else ""
    return "WITH " + WAREHOUSE_CTES + more + "\n" + select
