"""Streaming jobs over an archive folder, each a function of (spark, source folder).

The archive's ``readings`` table is read as a file stream and processed to
its end (``availableNow``); each job returns the table its stream maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoform.plans.assembly import Sources, Warehouse
from meteoform.plans.quality import FLAG_REJECTIONS_SQL
from meteoform.plans.star import PROJECT_FACT_SQL
from meteoform.plans.warehouse_sql import with_warehouse
from meteoform.session import run_folder
from meteoform.streaming import station_days as sd


def _stream(spark: SparkSession, source_dir: str) -> DataFrame:
    schema = Sources(spark, source_dir).raw("readings").schema
    return sd.reading_stream(spark, f"{source_dir.rstrip('/')}/readings.parquet*", schema)


def stream_station_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filled station-days maintained from a stream of readings."""
    return sd.stream_station_days(_stream(spark, source_dir), run_folder(spark, "stream_station_days"))


def stream_flag_rejections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running counts of quality-flag rejections from a stream of readings."""
    return sd.stream_flag_rejections(_stream(spark, source_dir), run_folder(spark, "stream_flag_rejections"))


def stream_fact_temperatures(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact loaded incrementally from a stream of readings, station-days upserted."""
    w = Warehouse(Sources(spark, source_dir))
    return sd.stream_fact(_stream(spark, source_dir), w, run_folder(spark, "stream_fact_temperatures"))


STREAM_STATION_DAYS_SQL = PROJECT_FACT_SQL
STREAM_FLAG_REJECTIONS_SQL = FLAG_REJECTIONS_SQL
STREAM_FACT_TEMPERATURES_SQL = with_warehouse(
    "SELECT CAST(station_id AS BIGINT) * 67108864 + (CAST(year AS BIGINT) - 1700) * 131072 "
    "+ (strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE - DATE '1750-01-01') AS id, "
    "station_id, year, date, tmin, tmax, tavg FROM keyed")
