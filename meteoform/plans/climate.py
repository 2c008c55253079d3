"""Climate products over the flat temperature view: anomalies, the global series, trends and doubtful days.

All of them start from one row per station and month or per station and day, an
aggregate that Spark combines before the shuffle, so repeated readings and the
busiest station shrink first.  The windows hold one station's values of one
calendar month, or the stations of one grid cell on one day.  Values are in
tenths of a degree Celsius.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoform.operators.keys import bounded_broadcast
from meteoform.plans.assembly import Sources, warehouse
from meteoform.plans.warehouse_sql import with_warehouse
from meteoform.sources.loads import load_countries, load_stations

# First and last year of the climate normal that anomalies of the global series refer to.
NORMAL_YEARS = (1991, 2020)
# Edge of a grid cell in degrees.
CELL_DEGREES = 5
# A day is doubtful when its departure differs this much from its neighbours'.
DOUBTFUL = 100
# A warm spell: at least so many days in a row, each this much above the month's average.
SPELL_DAYS = 6
SPELL_EXCESS = 50
# The growing season begins with so many days in a row above this temperature, and ends with as many below it.
SEASON_DAYS = 6
SEASON_LIMIT = 50


# ------------------------------------------------------------------ grid cells

def grid_row(latitude: Column) -> Column:
    """Number of the cell's row, counted from the equator; the north pole belongs to the last row."""
    return F.least(F.floor(latitude / CELL_DEGREES), F.lit(90 // CELL_DEGREES - 1)).cast("int")


def grid_column(longitude: Column) -> Column:
    """Number of the cell's column, counted from Greenwich; longitude 180 is that of -180."""
    return F.floor(F.when(longitude == 180, -180.0).otherwise(longitude) / CELL_DEGREES).cast("int")


# ------------------------------------------------------------- monthly products

def monthly_means(view: DataFrame) -> DataFrame:
    """(station_id, year_actual, month_actual, mean_tavg) with the station's grid_row and grid_column."""
    return view.groupBy("station_id", "year_actual", "month_actual").agg(
        F.avg("tavg").alias("mean_tavg"), F.min(grid_row(F.col("latitude"))).alias("grid_row"), F.min(grid_column(F.col("longitude"))).alias("grid_column"))


def with_anomalies(monthly: DataFrame) -> DataFrame:
    """Add long_term_mean, the average over all years of a station's calendar month, and the anomaly from it."""
    years = Window.partitionBy("station_id", "month_actual")
    mean = F.avg("mean_tavg").over(years)
    return monthly.withColumn("long_term_mean", mean).withColumn("anomaly", F.col("mean_tavg") - F.col("long_term_mean"))


def monthly_station_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and month: the mean temperature and how far it lies from the station's usual one."""
    return with_anomalies(monthly_means(warehouse(spark, source_dir).view)).select(
        "station_id", "year_actual", "month_actual", "mean_tavg", "long_term_mean", "anomaly")


def gridded_anomalies(monthly: DataFrame, normal_years: tuple[int, int] = NORMAL_YEARS) -> DataFrame:
    """Per month: the mean anomaly of all grid cells, weighted by their area, with the stations and cells behind it.

    An anomaly is taken against the station's own normal, so stations may come
    and go without shifting the series; those without a normal are left out.
    """
    years = Window.partitionBy("station_id", "month_actual")
    normal = F.avg(F.when(F.col("year_actual").between(*normal_years), F.col("mean_tavg"))).over(years)
    known = monthly.withColumn("normal", normal).where("normal is not null")
    cells = known.groupBy("year_actual", "month_actual", "grid_row", "grid_column").agg(
        F.avg(F.col("mean_tavg") - F.col("normal")).alias("value"), F.count("*").alias("stations"))
    weight = F.cos(F.radians((F.col("grid_row") + 0.5) * CELL_DEGREES))
    return cells.groupBy("year_actual", "month_actual").agg(
        F.sum("stations").alias("stations"), F.count("*").alias("cells"), (F.sum(F.col("value") * weight) / F.sum(weight)).alias("anomaly"))


def global_temperature_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly temperature anomaly over all stations against the 1991-2020 normal."""
    return gridded_anomalies(monthly_means(warehouse(spark, source_dir).view))


def theil_sen(yearly: DataFrame) -> DataFrame:
    """Per station: the median slope over all pairs of its years, per decade; needs two years.

    ``yearly`` holds (station_id, year, value).  A station has one value a year,
    so its whole record is a short array.
    """
    records = yearly.groupBy("station_id").agg(F.sort_array(F.collect_list(F.struct("year", "value"))).alias("record")).where(F.size("record") > 1)
    slopes = F.flatten(F.transform("record", lambda late, at: F.transform(
        F.slice("record", F.lit(1), at), lambda early: (late["value"] - early["value"]) / (late["year"] - early["year"]))))
    ordered = records.withColumn("slopes", F.sort_array(slopes))
    middle = F.floor((F.size("slopes") + 1) / 2).cast("int")
    other = F.floor(F.size("slopes") / 2).cast("int") + 1
    median = (F.element_at("slopes", middle) + F.element_at("slopes", other)) / 2
    return ordered.select("station_id", F.size("record").cast("bigint").alias("years"), F.element_at("record", 1)["year"].alias("first_year"),
                          F.element_at("record", -1)["year"].alias("last_year"), (median * 10).alias("trend"))


def station_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """How fast each station warms or cools per decade, from its complete years."""
    months = with_anomalies(monthly_means(warehouse(spark, source_dir).view))
    years = months.groupBy("station_id", F.col("year_actual").alias("year")).agg(F.avg("anomaly").alias("value"), F.count("*").alias("months"))
    return theil_sen(years.where("months = 12"))


# --------------------------------------------------------------- daily products

def doubtful_days(view: DataFrame, doubtful: float = DOUBTFUL) -> DataFrame:
    """Per station and day with neighbours: its departure from normal and theirs, and whether they disagree.

    Neighbours are the other stations with a value that day in the same grid
    cell.  Their average comes from the cell's sum and count for the day, less
    the station's own share, so stations never meet in pairs.
    """
    days = view.groupBy("station_id", "date").agg(
        F.avg("tavg").alias("value"), F.min(grid_row(F.col("latitude"))).alias("grid_row"), F.min(grid_column(F.col("longitude"))).alias("grid_column"))
    usual = F.avg("value").over(Window.partitionBy("station_id", F.month("date")))
    days = days.withColumn("departure", F.col("value") - usual)
    cell = Window.partitionBy("grid_row", "grid_column", "date")
    days = days.withColumns({"neighbours": F.count("*").over(cell) - 1, "total": F.sum("departure").over(cell)}).where("neighbours > 0")
    others = (F.col("total") - F.col("departure")) / F.col("neighbours")
    return days.select("station_id", "date", "neighbours", "departure", others.alias("neighbour_departure"),
                       (F.abs(F.col("departure") - others) > doubtful).alias("suspect"))


def neighbour_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station-days against their neighbours, to find wrong temperatures that no flag marks."""
    return doubtful_days(warehouse(spark, source_dir).view)


def warm_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each station's runs of six or more days well above the month's average maximum."""
    view = warehouse(spark, source_dir).view
    days = view.groupBy("station_id", "date").agg(F.max("tmax").alias("value"))
    usual = F.avg("value").over(Window.partitionBy("station_id", F.month("date")))
    warm = days.withColumn("excess", F.col("value") - usual).where(F.col("excess") > SPELL_EXCESS)
    # Within an unbroken run, date and row number grow together.
    run = F.date_sub("date", F.row_number().over(Window.partitionBy("station_id").orderBy("date")))
    spells = warm.withColumn("run", run).groupBy("station_id", "run").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("days"),
        F.max("value").alias("peak_tmax"), F.avg("excess").alias("mean_excess"))
    return spells.where(F.col("days") >= SPELL_DAYS).drop("run")


def growing_seasons(days: DataFrame) -> DataFrame:
    """(station_id, year_actual, growing_season): the length of each season that has a start.

    ``days`` holds (station_id, date, latitude, tavg).  Seasons follow the
    calendar year, south of the equator the year from July to June.  Runs of
    warm and cold days are found within a season, which bounds every group.
    """
    south = F.col("latitude") < 0
    year = F.when(south & (F.month("date") < 7), F.year("date") - 1).otherwise(F.year("date"))
    days = days.where(F.col("tavg") != SEASON_LIMIT).select("station_id", "date", south.alias("south"), year.alias("year_actual"), (F.col("tavg") > SEASON_LIMIT).alias("warm"))
    run = F.date_sub("date", F.row_number().over(Window.partitionBy("station_id", "year_actual", "warm").orderBy("date")))
    runs = days.withColumn("run", run).groupBy("station_id", "south", "year_actual", "warm", "run").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    middle = F.when(F.col("south"), F.make_date(F.col("year_actual") + 1, F.lit(1), F.lit(1))).otherwise(F.make_date("year_actual", F.lit(7), F.lit(1)))
    # A cold run counts from the middle of the season on.
    runs = runs.withColumn("first", F.when(F.col("warm"), F.col("first")).otherwise(F.greatest("first", middle)))
    runs = runs.where(F.datediff("last", "first") >= SEASON_DAYS - 1)
    seasons = runs.groupBy("station_id", "south", "year_actual").agg(
        F.min(F.when(F.col("warm"), F.col("first"))).alias("start"), F.sort_array(F.collect_list(F.when(~F.col("warm"), F.col("first")))).alias("cold")).where("start is not null")
    end = F.coalesce(F.get(F.filter("cold", lambda first: first > F.col("start")), F.lit(0)), F.add_months(middle, 6))
    return seasons.select("station_id", "year_actual", F.datediff(end, "start").alias("growing_season"))


def climate_indices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and year: frost, ice and summer days, tropical nights and the length of the growing season."""
    view = warehouse(spark, source_dir).view
    days = view.groupBy("station_id", "date").agg(
        F.min("tmin").alias("tmin"), F.max("tmax").alias("tmax"), F.avg("tavg").alias("tavg"), F.min("latitude").alias("latitude"))
    counts = days.groupBy("station_id", F.year("date").alias("year_actual")).agg(
        F.count("*").alias("days"), F.count_if(F.col("tmin") < 0).alias("frost_days"), F.count_if(F.col("tmax") < 0).alias("ice_days"),
        F.count_if(F.col("tmax") > 250).alias("summer_days"), F.count_if(F.col("tmin") > 200).alias("tropical_nights"))
    return counts.join(growing_seasons(days), ["station_id", "year_actual"], "left").fillna(0, ["growing_season"])


# ---------------------------------------------------------------------- network

def station_network_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country and observing network: stations listed, stations reporting, and the years they cover."""
    sources = Sources(spark, source_dir)
    listed = load_stations(sources.raw("stations")).select(F.col("id").alias("station_id")).distinct()
    # One row per reporting station, combined before the shuffle.
    reporting = sources.raw("readings").groupBy(F.rtrim("id").alias("station_id")).agg(
        F.floor(F.min("date") / 10000).cast("int").alias("first"), F.floor(F.max("date") / 10000).cast("int").alias("last"))
    networks = listed.join(reporting, "station_id", "left").groupBy(
        F.substring("station_id", 1, 2).alias("country_code"), F.substring("station_id", 3, 1).alias("network")).agg(
        F.count("*").alias("stations_listed"), F.count("first").alias("stations_reporting"), F.min("first").alias("first_year"), F.max("last").alias("last_year"))
    countries = load_countries(sources.raw("countries")).select(F.col("code").alias("country_code"), F.col("name").alias("country"))
    return networks.join(bounded_broadcast(countries), "country_code", "left").select(
        "country_code", "network", "country", "stations_listed", "stations_reporting", "first_year", "last_year")


# ---------------------------------------------------------------- reference SQL

MONTHLY_CTES = """
monthly AS (
    SELECT station_id, year_actual, month_actual, avg(tavg) AS mean_tavg, min(latitude) AS latitude, min(longitude) AS longitude
    FROM view_temperatures GROUP BY ALL
),
anomalies AS (
    SELECT m.station_id, year_actual, month_actual, mean_tavg, usual AS long_term_mean, mean_tavg - usual AS anomaly
    FROM monthly m JOIN (SELECT station_id, month_actual, avg(mean_tavg) AS usual FROM monthly GROUP BY ALL) u USING (station_id, month_actual)
)"""

_CELL = ("CAST(CASE WHEN latitude = 90 THEN 17 ELSE floor(latitude / 5) END AS INTEGER) AS y, "
         "CAST(CASE WHEN longitude = 180 THEN -36 ELSE floor(longitude / 5) END AS INTEGER) AS x")

MONTHLY_STATION_ANOMALIES_SQL = with_warehouse("SELECT * FROM anomalies", MONTHLY_CTES)

GLOBAL_TEMPERATURE_SERIES_SQL = with_warehouse(
    "SELECT year_actual, month_actual, CAST(sum(n) AS BIGINT) AS stations, CAST(count(*) AS BIGINT) AS cells, "
    "sum(value * cos(radians(y * 5 + 2.5))) / sum(cos(radians(y * 5 + 2.5))) AS anomaly FROM gridded GROUP BY ALL",
    MONTHLY_CTES + f""",
normals AS (SELECT station_id, month_actual, avg(mean_tavg) AS normal FROM monthly WHERE year_actual BETWEEN 1991 AND 2020 GROUP BY ALL),
gridded AS (
    SELECT year_actual, month_actual, y, x, count(*) AS n, avg(mean_tavg - normal) AS value
    FROM (SELECT *, {_CELL} FROM monthly JOIN normals USING (station_id, month_actual)) GROUP BY ALL
)""")

STATION_TRENDS_SQL = with_warehouse(
    "SELECT a.station_id, any_value(n) AS years, any_value(first) AS first_year, any_value(last) AS last_year, "
    "median((b.value - a.value) / (b.year - a.year)) * 10 AS trend "
    "FROM yearly a JOIN yearly b ON a.station_id = b.station_id AND a.year < b.year "
    "JOIN (SELECT station_id, count(*) AS n, min(year) AS first, max(year) AS last FROM yearly GROUP BY ALL) s ON s.station_id = a.station_id GROUP BY ALL",
    MONTHLY_CTES + """,
yearly AS (SELECT station_id, year_actual AS year, avg(anomaly) AS value FROM anomalies GROUP BY ALL HAVING count(*) = 12)""")

NEIGHBOUR_CHECK_SQL = with_warehouse(
    "SELECT a.station_id, a.date, count(*) AS neighbours, any_value(a.departure) AS departure, avg(b.departure) AS neighbour_departure, "
    "abs(any_value(a.departure) - avg(b.departure)) > 100 AS suspect "
    "FROM departures a JOIN departures b ON a.date = b.date AND a.y = b.y AND a.x = b.x AND a.station_id <> b.station_id GROUP BY a.station_id, a.date",
    f"""
daily AS (SELECT station_id, date, month(date) AS m, avg(tavg) AS value, min(latitude) AS latitude, min(longitude) AS longitude FROM view_temperatures GROUP BY ALL),
departures AS (
    SELECT d.station_id, date, value - usual AS departure, {_CELL}
    FROM daily d JOIN (SELECT station_id, m, avg(value) AS usual FROM daily GROUP BY ALL) u USING (station_id, m)
)""")

WARM_SPELLS_SQL = with_warehouse(
    "SELECT station_id, min(date) AS first_date, max(date) AS last_date, count(*) AS days, max(value) AS peak_tmax, avg(excess) AS mean_excess "
    "FROM runs GROUP BY station_id, run HAVING count(*) >= 6",
    """
daily AS (SELECT station_id, date, month(date) AS m, max(tmax) AS value FROM view_temperatures GROUP BY ALL),
warm AS (
    SELECT station_id, date, value, value - usual AS excess
    FROM daily JOIN (SELECT station_id, m, avg(value) AS usual FROM daily GROUP BY ALL) USING (station_id, m) WHERE value - usual > 50
),
runs AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY date) AS INTEGER) AS run FROM warm)""")

CLIMATE_INDICES_SQL = with_warehouse(
    "SELECT station_id, CAST(year(date) AS INTEGER) AS year_actual, count(*) AS days, count(*) FILTER (WHERE tmin < 0) AS frost_days, "
    "count(*) FILTER (WHERE tmax < 0) AS ice_days, count(*) FILTER (WHERE tmax > 250) AS summer_days, count(*) FILTER (WHERE tmin > 200) AS tropical_nights, "
    "CAST(coalesce(any_value(length), 0) AS INTEGER) AS growing_season "
    "FROM daily d LEFT JOIN lengths l ON l.id = d.station_id AND l.season = year(d.date) GROUP BY 1, 2",
    """
daily AS (SELECT station_id, date, min(tmin) AS tmin, max(tmax) AS tmax, avg(tavg) AS tavg, min(latitude) < 0 AS south FROM view_temperatures GROUP BY ALL),
seasonal AS (SELECT station_id AS id, date, tavg, year(CASE WHEN south THEN date - INTERVAL 6 MONTH ELSE date END) AS season,
                    CASE WHEN south THEN make_date(year(date - INTERVAL 6 MONTH) + 1, 1, 1) ELSE make_date(year(date), 7, 1) END AS middle FROM daily),
-- Six days in a row, seen from the first of them.
sixes AS (
    SELECT id, date, season, middle, min(tavg) OVER w > 50 AS warm, max(tavg) OVER w < 50 AS cold
    FROM seasonal WINDOW w AS (PARTITION BY id, season ORDER BY date RANGE BETWEEN CURRENT ROW AND INTERVAL 5 DAY FOLLOWING)
    QUALIFY count(*) OVER w = 6
),
starts AS (SELECT id, season, middle, min(date) AS start FROM sixes WHERE warm GROUP BY ALL),
lengths AS (
    SELECT s.id, s.season, coalesce(min(c.date), CAST(any_value(s.middle) + INTERVAL 6 MONTH AS DATE)) - any_value(s.start) AS length
    FROM starts s LEFT JOIN sixes c ON c.id = s.id AND c.season = s.season AND c.cold AND c.date > s.start AND c.date >= c.middle GROUP BY ALL
)""")

STATION_NETWORK_SUMMARY_SQL = """
WITH listed AS (SELECT DISTINCT rtrim(id, ' ') AS id FROM stations),
seen AS (SELECT rtrim(id, ' ') AS id, min(date) // 10000 AS a, max(date) // 10000 AS b FROM readings GROUP BY 1)
SELECT substr(l.id, 1, 2) AS country_code, substr(l.id, 3, 1) AS network, any_value(c.name) AS country, count(*) AS stations_listed,
       count(s.id) AS stations_reporting, CAST(min(a) AS INTEGER) AS first_year, CAST(max(b) AS INTEGER) AS last_year
FROM listed l LEFT JOIN seen s ON s.id = l.id LEFT JOIN countries c ON rtrim(c.code, ' ') = substr(l.id, 1, 2) GROUP BY 1, 2"""
