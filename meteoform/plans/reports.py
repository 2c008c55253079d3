"""Reports over the warehouse: fill diagnostics, climate summaries and revision impact.

All summaries group by keys that spread a busy station or country over many
groups (station and day, station and year, country and month) and use
aggregates Spark combines map-side (min, max, sum, count, HyperLogLog and
quantile sketches), so no single group's rows are gathered in one place.
Exact distinct counts are planned by Spark as a two-step aggregate.  The one
window (per station, in :func:`station_coverage`) holds at most one row per
calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoform.functions.text import file_year
from meteoform.operators import measures as m
from meteoform.operators.dimensions import swap_station_key
from meteoform.operators.keys import bounded_broadcast
from meteoform.plans.assembly import Sources, warehouse
from meteoform.plans.warehouse_sql import with_warehouse
from meteoform.sources.loads import load_readings

# Size of the distinct-station sketch (binary logarithm): its error stays far below 5% in small groups too.
DISTINCT_SKETCH_SIZE = 14
# Quantile sketch accuracy: rank error at most 1/10000 of the group size.
QUANTILE_ACCURACY = 10_000


def _filled_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.fill_mean(m.fill_extremes(m.readings_to_station_days(warehouse(spark, source_dir).fact_readings)))


# ------------------------------------------------------------ fill diagnostics

def inverted_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station-days of known stations whose final minimum is above their final maximum."""
    w = warehouse(spark, source_dir)
    known = w.stations.select(F.col("id").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    days = _filled_days(spark, source_dir)
    kept = days.join(bounded_broadcast(known), F.col("id") == F.col("_known"), "left_semi")
    inverted = kept.where(F.col("tmin_filled") > F.col("tmax_filled"))
    reported = F.when(F.col("tmin").isNotNull() & F.col("tmax").isNotNull(), F.lit("both")).otherwise(F.lit("filled"))
    return inverted.select("year", "id", "date", F.col("tmin_filled").alias("tmin"),
                           F.col("tmax_filled").alias("tmax"), F.col("tavg_filled").alias("tavg"),
                           reported.alias("reported"))


def fill_pattern_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows counted by which of minimum, maximum and mean were reported."""
    w = warehouse(spark, source_dir)
    keyed = swap_station_key(_filled_days(spark, source_dir), w.dim_stations)
    return keyed.groupBy(
        F.col("tmin").isNotNull().alias("has_tmin"),
        F.col("tmax").isNotNull().alias("has_tmax"),
        F.col("tavg").isNotNull().alias("has_tavg"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("tavg").isNull() & F.col("tavg_filled").isNotNull()).alias("midpoint_rows"),
        F.count_if(F.col("tmin_filled") > F.col("tmax_filled")).alias("inverted_rows"),
    )


# ---------------------------------------------------------- climate summaries

def yearly_station_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and calendar year: days with data, rows, extremes and mean temperature."""
    view = warehouse(spark, source_dir).view
    return view.groupBy("station_id", "year_actual").agg(
        F.countDistinct("date").alias("days"),
        F.count(F.lit(1)).alias("rows"),
        F.min("tmin").alias("lowest_tmin"),
        F.max("tmax").alias("highest_tmax"),
        F.avg("tavg").alias("mean_tavg"),
    )


def monthly_country_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country and calendar month: reporting stations and mean daily temperatures."""
    view = warehouse(spark, source_dir).view
    return view.groupBy("country", "year_actual", "month_actual").agg(
        F.countDistinct("station_id").alias("stations"),
        F.count(F.lit(1)).alias("rows"),
        F.avg("tmin").alias("mean_tmin"),
        F.avg("tmax").alias("mean_tmax"),
        F.avg("tavg").alias("mean_tavg"),
    )


def daily_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and day of the year: record high and low, with the earliest year each was set."""
    view = warehouse(spark, source_dir).view
    grouped = view.groupBy("station_id", "month_actual", F.dayofmonth("date").alias("day_of_month")).agg(
        F.max(F.struct(F.col("tmax"), (-F.col("year_actual")).alias("y"))).alias("_high"),
        F.min(F.struct(F.col("tmin"), F.col("year_actual").alias("y"))).alias("_low"),
        F.countDistinct("year_actual").alias("years"),
    )
    return grouped.select(
        "station_id", "month_actual", "day_of_month",
        F.col("_high.tmax").alias("record_high"), (-F.col("_high.y")).cast("int").alias("high_year"),
        F.col("_low.tmin").alias("record_low"), F.col("_low.y").alias("low_year"), "years",
    )


def station_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station: span of the record, days covered, longest unbroken run and longest gap."""
    view = warehouse(spark, source_dir).view
    days = view.select("station_id", "date").distinct()
    by_date = Window.partitionBy("station_id").orderBy("date")
    marked = days.select(
        "station_id", "date",
        F.date_sub(F.col("date"), F.row_number().over(by_date)).alias("_island"),
        (F.datediff(F.col("date"), F.lag("date").over(by_date)) - 1).alias("_gap"),
    )
    runs = marked.groupBy("station_id", "_island").agg(F.count(F.lit(1)).alias("_run"))
    longest = runs.groupBy("station_id").agg(F.max("_run").alias("longest_run"))
    spans = marked.groupBy("station_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days"), F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("longest_gap"))
    out = spans.join(longest, "station_id")
    span_days = (F.datediff("last_date", "first_date") + 1).cast("bigint")
    return out.select("station_id", "first_date", "last_date", "days", span_days.alias("span_days"),
                      F.col("longest_run").cast("bigint"), "longest_gap",
                      (F.col("days") / span_days).alias("coverage"))


def approx_station_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country and calendar year: exact view rows and a sketch estimate of distinct stations."""
    view = warehouse(spark, source_dir).view
    return view.groupBy("country", "year_actual").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("station_id", DISTINCT_SKETCH_SIZE)).cast("double").alias("estimated_stations"),
    )


def approx_tmax_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country and calendar month (all years): 10th, 50th and 90th percentile of tmax."""
    view = warehouse(spark, source_dir).view
    q = F.percentile_approx("tmax", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    grouped = view.groupBy("country", "month_actual").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return grouped.select("country", "month_actual", "rows", F.col("_q")[0].alias("p10"),
                          F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


# ------------------------------------------------------------ revision impact

def revised_years(revisions: DataFrame) -> DataFrame:
    """Distinct file years of re-issued files: one row per year, bounded by the year list."""
    return revisions.select(file_year("source_file").alias("_year")).distinct()


def revision_changes(original: DataFrame, revisions: DataFrame) -> DataFrame:
    """Filled station-days that a re-issue adds, removes or changes, per revised year.

    ``original`` and ``revisions`` are raw reading tables.  Only the revised
    years of ``original`` are read (a semi-join against the revised years).
    """
    years = bounded_broadcast(revised_years(revisions))
    old_raw = original.join(years, file_year("source_file") == F.col("_year"), "left_semi")
    old = m.station_day_measures(load_readings(m.temperature_candidates(old_raw))).select(
        "year", "id", "date", *[F.col(c).alias(f"old_{c}") for c in ("tmin", "tmax", "tavg")],
        F.lit(True).alias("_in_old"))
    new = m.station_day_measures(load_readings(m.temperature_candidates(revisions))).select(
        "year", "id", "date", *[F.col(c).alias(f"new_{c}") for c in ("tmin", "tmax", "tavg")],
        F.lit(True).alias("_in_new"))
    both = old.join(new, ["year", "id", "date"], "full_outer")
    same = (F.col("old_tmin").eqNullSafe(F.col("new_tmin")) & F.col("old_tmax").eqNullSafe(F.col("new_tmax"))
            & F.col("old_tavg").eqNullSafe(F.col("new_tavg")))
    change = (F.when(F.col("_in_old").isNull(), F.lit("added"))
              .when(F.col("_in_new").isNull(), F.lit("removed"))
              .when(~same, F.lit("changed")))
    return both.select("year", "id", "date", change.alias("change"), "old_tmin", "old_tmax", "old_tavg",
                       "new_tmin", "new_tmax", "new_tavg").where(F.col("change").isNotNull())


def revision_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each re-issued yearly file changes the filled station-day temperatures."""
    sources = Sources(spark, source_dir)
    return revision_changes(sources.raw("readings"), sources.raw("reading_revisions"))


# ---------------------------------------------------------------- reference SQL

INVERTED_EXTREMES_SQL = with_warehouse(
    "SELECT year, id, date, tmin_filled AS tmin, tmax_filled AS tmax, tavg_filled AS tavg, "
    "CASE WHEN tmin IS NOT NULL AND tmax IS NOT NULL THEN 'both' ELSE 'filled' END AS reported "
    "FROM filled_mean WHERE tmin_filled > tmax_filled AND id IN (SELECT id FROM l_stations WHERE id IS NOT NULL)")

FILL_PATTERN_COUNTS_SQL = with_warehouse(
    "SELECT f.tmin IS NOT NULL AS has_tmin, f.tmax IS NOT NULL AS has_tmax, f.tavg IS NOT NULL AS has_tavg, "
    "CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count(*) FILTER (WHERE f.tavg IS NULL AND f.tavg_filled IS NOT NULL) AS BIGINT) AS midpoint_rows, "
    "CAST(count(*) FILTER (WHERE f.tmin_filled > f.tmax_filled) AS BIGINT) AS inverted_rows "
    "FROM filled_mean f JOIN dim_stations s ON s.station_id = f.id GROUP BY 1, 2, 3")

YEARLY_STATION_SUMMARY_SQL = with_warehouse(
    "SELECT station_id, year_actual, CAST(count(DISTINCT date) AS BIGINT) AS days, CAST(count(*) AS BIGINT) AS rows, "
    "min(tmin) AS lowest_tmin, max(tmax) AS highest_tmax, avg(tavg) AS mean_tavg "
    "FROM view_temperatures GROUP BY 1, 2")

MONTHLY_COUNTRY_MEANS_SQL = with_warehouse(
    "SELECT country, year_actual, month_actual, CAST(count(DISTINCT station_id) AS BIGINT) AS stations, "
    "CAST(count(*) AS BIGINT) AS rows, avg(tmin) AS mean_tmin, avg(tmax) AS mean_tmax, avg(tavg) AS mean_tavg "
    "FROM view_temperatures GROUP BY 1, 2, 3")

DAILY_RECORDS_SQL = with_warehouse(
    "SELECT station_id, month_actual, CAST(day(date) AS INTEGER) AS day_of_month, "
    "max(tmax) AS record_high, CAST(arg_min(year_actual, (-tmax, year_actual)) AS INTEGER) AS high_year, "
    "min(tmin) AS record_low, CAST(arg_min(year_actual, (tmin, year_actual)) AS INTEGER) AS low_year, "
    "CAST(count(DISTINCT year_actual) AS BIGINT) AS years "
    "FROM view_temperatures GROUP BY 1, 2, 3")

STATION_COVERAGE_SQL = with_warehouse(
    "SELECT m.station_id, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS BIGINT) AS days, "
    "CAST(max(date) - min(date) + 1 AS BIGINT) AS span_days, CAST(any_value(r.longest_run) AS BIGINT) AS longest_run, "
    "CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap, count(*) / (max(date) - min(date) + 1) AS coverage "
    "FROM cov_marked m JOIN cov_runs r ON r.station_id = m.station_id GROUP BY m.station_id",
    extra_ctes=(
        "cov_days AS (SELECT DISTINCT station_id, date FROM view_temperatures), "
        "cov_marked AS (SELECT station_id, date, "
        "date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY date) AS INTEGER) AS island, "
        "date - lag(date) OVER (PARTITION BY station_id ORDER BY date) - 1 AS gap FROM cov_days), "
        "cov_runs AS (SELECT station_id, max(n) AS longest_run FROM "
        "(SELECT station_id, island, count(*) AS n FROM cov_marked GROUP BY 1, 2) GROUP BY 1)"))

REVISION_IMPACT_SQL = r"""
WITH proj AS (
    SELECT year, id, date,
           coalesce(n, a, x) AS tmin, coalesce(x, a, n) AS tmax,
           coalesce(a, CAST(trunc((CAST(coalesce(x, a, n) AS BIGINT) + coalesce(n, a, x)) / 2.0) AS INTEGER)) AS tavg,
           batch
    FROM (
        SELECT regexp_extract(source_file, '(\d{4})\.csv$', 1) AS year, rtrim(id, ' ') AS id, date, batch,
               max(value) FILTER (WHERE rtrim(element, ' ') = 'TMIN') AS n,
               max(value) FILTER (WHERE rtrim(element, ' ') = 'TMAX') AS x,
               max(value) FILTER (WHERE rtrim(element, ' ') = 'TAVG') AS a
        FROM (SELECT *, 'old' AS batch FROM readings
                WHERE regexp_extract(source_file, '(\d{4})\.csv$', 1) IN
                      (SELECT regexp_extract(source_file, '(\d{4})\.csv$', 1) FROM reading_revisions)
              UNION ALL SELECT *, 'new' AS batch FROM reading_revisions)
        WHERE q_flag IS NULL AND rtrim(element, ' ') IN ('TMAX', 'TMIN', 'TAVG')
        GROUP BY 1, 2, 3, 4)),
o AS (SELECT * FROM proj WHERE batch = 'old'),
n AS (SELECT * FROM proj WHERE batch = 'new')
SELECT coalesce(o.year, n.year) AS year, coalesce(o.id, n.id) AS id, coalesce(o.date, n.date) AS date,
       CASE WHEN o.year IS NULL THEN 'added' WHEN n.year IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.tmin AS old_tmin, o.tmax AS old_tmax, o.tavg AS old_tavg, n.tmin AS new_tmin, n.tmax AS new_tmax,
       n.tavg AS new_tavg
FROM o FULL OUTER JOIN n ON o.year = n.year AND o.id = n.id AND o.date = n.date
WHERE o.year IS NULL OR n.year IS NULL OR o.tmin IS DISTINCT FROM n.tmin OR o.tmax IS DISTINCT FROM n.tmax
      OR o.tavg IS DISTINCT FROM n.tavg"""

APPROX_STATION_COUNTS_EXACT_SQL = with_warehouse(
    "SELECT country, year_actual, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count(DISTINCT station_id) AS DOUBLE) AS estimated_stations FROM view_temperatures GROUP BY 1, 2")
