"""Structured Streaming versions of the station-day load and the flag report.

Readings arrive as files; each query keeps per-key state in Spark's state
store (streaming aggregation in ``update`` mode), so a late reading for a
station-day that was already emitted updates it, whatever its date.  Updated
rows go to a :class:`ChangeLog` through ``foreachBatch``: every micro-batch is
stored in a new folder and recorded once, so a batch replayed after a restart
is skipped and the current table is the latest row of every key.  Progress
(source offsets and state) lives in the query's checkpoint folder, so a
restarted query neither recounts nor misses a reading.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from meteoform.functions import calendar as cal
from meteoform.functions.text import file_year, trimmed
from meteoform.operators import checks
from meteoform.operators import measures as m
from meteoform.operators.dimensions import swap_station_key
from meteoform.plans import warehouse as wh
from meteoform.plans.assembly import Warehouse
from meteoform.sources.loads import load_readings

_LOG_SCHEMA = T.StructType([T.StructField("batch", T.LongType()), T.StructField("folder", T.StringType())])


class ChangeLog:
    """Keyed upserts stored as one folder per micro-batch plus a list of committed batches."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)

    @property
    def log_path(self) -> str:
        return f"{self.root}/_batches"

    def batches(self) -> dict[int, str]:
        try:
            rows = self.spark.read.schema(_LOG_SCHEMA).json(self.log_path).collect()
        except AnalysisException:
            return {}
        return {r["batch"]: r["folder"] for r in rows}

    def append(self, changes: DataFrame, batch: int) -> None:
        """Store one micro-batch's changed rows; a batch already recorded is skipped."""
        if batch in self.batches():
            return
        folder = f"{self.root}/batch-{batch}-{uuid.uuid4().hex[:12]}"
        changes.withColumn("_batch", F.lit(batch).cast("bigint")).write.mode("errorifexists").parquet(folder)
        entry = self.spark.createDataFrame([(batch, folder)], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").json(self.log_path)

    def current(self, schema: T.StructType) -> DataFrame:
        """The latest stored row of every key."""
        folders = sorted(self.batches().values())
        if not folders:
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.parquet(*folders)
        values = [c for c in schema.names if c not in self.keys]
        latest = stored.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("_batch")).alias("_row"))
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*schema.names)


def reading_stream(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw reading rows as a stream of files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_end(aggregated: DataFrame, log: ChangeLog, checkpoint: str,
               transform: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Process everything available now, upserting each micro-batch into ``log``.

    ``transform`` runs on each micro-batch's updated rows (an ordinary
    DataFrame), e.g. to join a static dimension.
    """
    shape = transform or (lambda df: df)
    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch: log.append(shape(df), batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --------------------------------------------------------------- station days

DAY_SCHEMA = T.StructType([
    T.StructField("year", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("date", T.IntegerType()), T.StructField("tmin", T.IntegerType()),
    T.StructField("tmax", T.IntegerType()), T.StructField("tavg", T.IntegerType()),
])


def station_day_updates(raw_stream: DataFrame) -> DataFrame:
    """Filled station-days, re-emitted whenever a reading of that day arrives."""
    kept = load_readings(m.temperature_candidates(raw_stream))
    return m.station_day_measures(kept)


def stream_station_days(raw_stream: DataFrame, root: str) -> DataFrame:
    """Run the stream to the end of its input; return the current filled station-days."""
    log = ChangeLog(raw_stream.sparkSession, f"{root}/station_days", ["year", "id", "date"])
    run_to_end(station_day_updates(raw_stream), log, f"{root}/_checkpoint/station_days")
    return log.current(DAY_SCHEMA)


# ------------------------------------------------------------ flag rejections

FLAG_SCHEMA = T.StructType([
    T.StructField("year", T.StringType()), T.StructField("element", T.StringType()),
    T.StructField("q_flag", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("null_values", T.LongType()), T.StructField("min_value", T.IntegerType()),
    T.StructField("max_value", T.IntegerType()),
])


def flag_updates(raw_stream: DataFrame) -> DataFrame:
    flagged = raw_stream.where(F.col("q_flag").isNotNull())
    return flagged.groupBy(
        file_year("source_file").alias("year"), trimmed("element").alias("element"),
        trimmed("q_flag").alias("q_flag"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def stream_flag_rejections(raw_stream: DataFrame, root: str) -> DataFrame:
    log = ChangeLog(raw_stream.sparkSession, f"{root}/flag_rejections", ["year", "element", "q_flag"])
    run_to_end(flag_updates(raw_stream), log, f"{root}/_checkpoint/flag_rejections")
    return log.current(FLAG_SCHEMA)


# --------------------------------------------------------------------- fact

FACT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("station_id", T.IntegerType()),
    T.StructField("year", T.StringType()), T.StructField("date", T.IntegerType()),
    T.StructField("tmin", T.IntegerType()), T.StructField("tmax", T.IntegerType()),
    T.StructField("tavg", T.IntegerType()),
])


def stable_fact_id(station_id, year, date) -> F.Column:
    """A positive 64-bit id that depends only on the key, so an update keeps it.

    Bits: station key (31) | file year - 1700 (9) | day number of the date in
    the calendar (17).  Distinct keys give distinct ids for every station key,
    file year 1700-2211 and calendar day.
    """
    first, last = wh.calendar_keys_range()
    real = F.when(cal.is_calendar_key(date, first, last), F.to_date(date.cast("string"), "yyyyMMdd"))
    day = F.datediff(real, F.lit(wh.CALENDAR_START))
    return (station_id.cast("bigint") * F.lit(1 << 26)
            + (year.cast("bigint") - F.lit(1700)) * F.lit(1 << 17)
            + day.cast("bigint"))


def keyed_fact_rows(days: DataFrame, dim_stations: DataFrame) -> DataFrame:
    """Updated station-days keyed to the station dimension, with their stable ids."""
    keyed = swap_station_key(days, dim_stations)
    return keyed.select(
        stable_fact_id(F.col("station_id"), F.col("year"), F.col("date")).alias("id"),
        "station_id", "year", "date", "tmin", "tmax", "tavg")


def stream_fact(raw_stream: DataFrame, warehouse: Warehouse, root: str) -> DataFrame:
    """Load the fact from a stream; raises at the end on a NULL measure or a date outside the calendar."""
    first, last = wh.calendar_keys_range()
    dates_ok = cal.is_calendar_key(F.col("date"), first, last)
    log = ChangeLog(raw_stream.sparkSession, f"{root}/fact_temperatures", ["year", "station_id", "date"])
    dims = warehouse.dim_stations
    run_to_end(station_day_updates(raw_stream), log, f"{root}/_checkpoint/fact_temperatures",
               lambda days: keyed_fact_rows(days, dims))
    fact = log.current(FACT_SCHEMA)
    report = fact.agg(
        F.count_if(F.col("tmin").isNull()).alias("null_measures"),
        F.count_if(~dates_ok).alias("dates_outside_calendar"),
    ).unpivot([], ["null_measures", "dates_outside_calendar"], "rule", "rows")
    checks.enforce(report, "rows", ["rule"])
    return fact
