"""Summaries kept up to date, and what was last known at given dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoform.functions.calendar import date_key
from meteoform.operators.keys import bounded_broadcast
from meteoform.operators.measures import drop_flagged
from meteoform.plans.assembly import Sources, Warehouse
from meteoform.plans.loading import file_years
from meteoform.plans.stored import REVISED_CTES
from meteoform.plans.warehouse import CALENDAR_START, materialized
from meteoform.plans.warehouse_sql import with_warehouse
from meteoform.session import run_folder
from meteoform.sources import sinks
from meteoform.sources.loads import load_readings, load_stations
from meteoform.spec import MONTHLY_PARTS, MONTHLY_SUMMARY

# The last days of these years' months are the dates asked about.
AS_OF_YEARS = range(1750, 2022)


# ------------------------------------------------------------- monthly summaries

MONTH = ["station_id", "year_actual", "month_actual"]


def monthly_parts(view: DataFrame) -> DataFrame:
    """What each yearly file adds to each station's months."""
    return view.groupBy("year", *MONTH).agg(
        F.count("*").alias("rows"), F.min("tmin").alias("lowest_tmin"), F.max("tmax").alias("highest_tmax"), F.sum("tavg").alias("total_tavg"))


def merge_parts(parts: DataFrame) -> DataFrame:
    """The summary of each station's months from what the files add to them."""
    return parts.groupBy(*MONTH).agg(
        F.sum("rows").alias("rows"), F.min("lowest_tmin").alias("lowest_tmin"), F.max("highest_tmax").alias("highest_tmax"),
        (F.sum("total_tavg") / F.sum("rows")).alias("mean_tavg")).select(*MONTHLY_SUMMARY.names)


class MonthlySummary:
    """A stored monthly summary per station that follows re-issued yearly files.

    Beside the summary lie its parts, one per yearly file and station-month.  A
    re-issued file replaces its own parts, so an extreme that it withdraws
    gives way to the next one, which no running minimum could do.  Only months
    whose parts changed are summarised again.
    """

    def __init__(self, sources: Sources, root: str):
        self.sources = sources
        self.parts = sinks.YearStore(sources.spark, f"{root}/parts", MONTHLY_PARTS)
        self.summary = sinks.YearStore(sources.spark, f"{root}/summary", MONTHLY_SUMMARY, "year_actual")

    def build(self) -> DataFrame:
        """Summarise all readings."""
        self.parts.write(monthly_parts(Warehouse(self.sources).view), "build")
        self.summary.write(merge_parts(self.parts.read()), "build")
        return self.summary.read()

    def update(self, revisions: DataFrame) -> DataFrame:
        """Follow re-issued files; those that change nothing write nothing.

        The parts are recorded last, so an update that stops half way is
        repeated in full by the next one.
        """
        years = file_years(revisions)
        new = materialized(monthly_parts(Warehouse(self.sources, load_readings(revisions)).view).select(*MONTHLY_PARTS.names))
        old = self.parts.read(years)
        changed = materialized(new.exceptAll(old).unionAll(old.exceptAll(new)).select(*MONTH).distinct())
        touched = sorted(r.year_actual for r in changed.select("year_actual").distinct().collect())  # at most one row per year
        if touched:
            others = self.parts.read(set(self.parts.years()) - set(years))
            fresh = merge_parts(others.unionByName(new).join(changed, MONTH, "left_semi"))
            kept = self.summary.read(map(str, touched)).join(changed, MONTH, "left_anti")
            self.summary.write(kept.unionByName(fresh), "update", years=map(str, touched))
            self.parts.write(new, "update", years=years)
        return self.summary.read()


def maintained_monthly_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored monthly summary of all readings after the re-issued files took their places."""
    sources = Sources(spark, source_dir)
    summary = MonthlySummary(sources, run_folder(spark, "maintained_monthly_means"))
    summary.build()
    return summary.update(sources.raw("reading_revisions"))


# -------------------------------------------------------------- last known values

def month_ends(years: Sequence[int] = AS_OF_YEARS) -> list[dt.date]:
    """The last day of every month of these years."""
    return [dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1) for year in years for month in range(1, 13)]


def last_known(readings: DataFrame, keys: Sequence[str], as_of: Sequence[dt.date], date: str = "date", value: str = "value") -> DataFrame:
    """Per key and as-of date: the latest day with a value on or before it, and that day's largest value.

    ``date`` is a yyyymmdd integer.  Readings first shrink to the latest day
    before each as-of date, which Spark combines before the shuffle, so the
    busiest key arrives as one row per as-of date.  Each of these then answers
    the as-of dates up to the next one; no reading is compared with a date.
    """
    spark = readings.sparkSession
    ordered = sorted(set(as_of))
    since = [CALENDAR_START, *[day + dt.timedelta(days=1) for day in ordered]]
    asked = spark.createDataFrame(list(zip(range(len(ordered)), since, ordered)), "slot int, since date, as_of date")
    days = asked.select("slot", F.explode(F.sequence("since", "as_of")).alias("day")).select("slot", date_key(F.col("day")).alias(date))
    latest = readings.join(bounded_broadcast(days), date).groupBy(*keys, "slot").agg(F.max(F.struct(date, value)).alias("last"))
    until = F.lead("slot", 1, len(ordered)).over(Window.partitionBy(*keys).orderBy("slot")) - 1
    carried = latest.withColumn("until", until).select(*keys, "last", F.explode(F.sequence("slot", "until")).alias("slot"))
    return carried.join(bounded_broadcast(asked), "slot").select(*keys, "as_of", F.col("last")[date].alias(date), F.col("last")[value].alias(value))


def reading_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last known value of every element at every listed station at each month's end."""
    sources = Sources(spark, source_dir)
    raw = drop_flagged(sources.raw("readings")).where("value is not null")
    readings = raw.select(F.rtrim("id").alias("station_id"), F.rtrim("element").alias("element"), "date", "value")
    listed = load_stations(sources.raw("stations")).select(F.col("id").alias("station_id")).distinct()
    known = last_known(readings.join(bounded_broadcast(listed), "station_id", "left_semi"), ["station_id", "element"], month_ends())
    day = F.make_date(F.floor(F.col("date") / 10000).cast("int"), (F.floor(F.col("date") / 100) % 100).cast("int"), F.col("date") % 100)
    return known.select("station_id", "element", "as_of", day.alias("reading_date"), "value", F.datediff("as_of", day).alias("age_days"))


# ---------------------------------------------------------------- reference SQL

MAINTAINED_MONTHLY_MEANS_SQL = with_warehouse(
    "SELECT station_id, year_actual, month_actual, count(*) AS rows, min(tmin) AS lowest_tmin, max(tmax) AS highest_tmax, avg(tavg) AS mean_tavg "
    "FROM reload_view_temperatures GROUP BY ALL", REVISED_CTES)

READING_AS_OF_SQL = """
WITH known AS (
    SELECT rtrim(id, ' ') AS station_id, rtrim(element, ' ') AS element, CAST(strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS reading_date, max(value) AS value
    FROM readings WHERE q_flag IS NULL AND value IS NOT NULL AND rtrim(id, ' ') IN (SELECT rtrim(id, ' ') FROM stations) GROUP BY ALL
),
ends AS (SELECT CAST(unnest(generate_series(DATE '1750-02-01', DATE '2022-01-01', INTERVAL 1 MONTH)) AS DATE) - 1 AS as_of),
asked AS (SELECT station_id, element, as_of FROM (SELECT DISTINCT station_id, element FROM known) CROSS JOIN ends)
SELECT a.station_id, a.element, a.as_of, k.reading_date, k.value, CAST(a.as_of - k.reading_date AS INTEGER) AS age_days
FROM asked a ASOF JOIN known k ON k.station_id = a.station_id AND k.element = a.element AND a.as_of >= k.reading_date"""
