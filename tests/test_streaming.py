"""Streams end with the batch results, also across a stop and a restart.

The reading rows below are made up for the test.
"""

from __future__ import annotations

import os

from compare import assert_same
from meteoform.plans.quality import flag_rejections_from
from meteoform.streaming import jobs
from meteoform.streaming import station_days as sd


def test_stream_jobs_match_the_batch_results(spark, small):
    assert_same(jobs.stream_station_days(spark, small), small, jobs.STREAM_STATION_DAYS_SQL)
    assert_same(jobs.stream_flag_rejections(spark, small), small, jobs.STREAM_FLAG_REJECTIONS_SQL)
    assert_same(jobs.stream_fact_temperatures(spark, small), small, jobs.STREAM_FACT_TEMPERATURES_SQL)


def test_restart_counts_nothing_twice(spark, scratch):
    schema = ("id string, date int, element string, value int, m_flag string, q_flag string, "
              "s_flag string, obs_time string, source_file string")
    first = [("AAW00000001", 20210101, "TMIN", 10, None, None, "S", None, "2021.csv"),
             ("AAW00000001", 20210101, "TMAX", 50, None, "X", "S", None, "2021.csv"),
             ("AAW00000001", 20201231, "TMAX", 7, None, None, "S", None, "2021.csv")]
    second = [("AAW00000001", 20210101, "TMIN", 12, None, None, "S", None, "2021.csv"),
              ("AAW00000001", 20210101, "TAVG", 30, None, " ", "S", None, "2021.csv"),
              ("AAW00000002", 17500101, "TAVG", -5, None, None, "S", None, "1750.csv")]
    inbox = os.path.join(scratch, "inbox")
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{inbox}/part-1")
    stream = sd.reading_stream(spark, f"{inbox}/*", spark.createDataFrame(first, schema).schema)
    root = os.path.join(scratch, "state")
    days = sd.stream_station_days(stream, root)
    assert sorted(map(tuple, days.collect())) == [("2021", "AAW00000001", 20201231, 7, 7, 7),
                                                  ("2021", "AAW00000001", 20210101, 10, 10, 10)]
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(f"{inbox}/part-2")
    restarted = sd.reading_stream(spark, f"{inbox}/*", spark.createDataFrame(first, schema).schema)
    days = sorted(map(tuple, sd.stream_station_days(restarted, root).collect()))
    assert days == [("1750", "AAW00000002", 17500101, -5, -5, -5),
                    ("2021", "AAW00000001", 20201231, 7, 7, 7),
                    ("2021", "AAW00000001", 20210101, 12, 12, 12)]
    flags = sd.stream_flag_rejections(
        sd.reading_stream(spark, f"{inbox}/*", spark.createDataFrame(first, schema).schema), root)
    batch = flag_rejections_from(spark.createDataFrame(first + second, schema))
    assert sorted(map(tuple, flags.collect())) == sorted(map(tuple, batch.collect()))


def test_many_small_batches_update_emitted_days(spark, scratch):
    """One file per micro-batch: later readings raise an emitted day's values, as in the batch job."""
    schema = ("id string, date int, element string, value int, m_flag string, q_flag string, "
              "s_flag string, obs_time string, source_file string")
    files = [
        [("BBW00000003", 20210101, "TMIN", 60, None, None, "S", None, "2021.csv")],
        [("BBW00000003", 20210101, "TMAX", 41, None, None, "S", None, "2021.csv"),
         ("BBW00000003", 20210101, "TMIN", 55, None, None, "S", None, "2021.csv")],
        [("BBW00000003", 20210101, "TAVG", None, None, None, "S", None, "2021.csv"),
         ("BBW00000003", 17500101, "TMAX", 3, None, None, "S", None, "2021.csv")],
    ]
    inbox = os.path.join(scratch, "inbox")
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{inbox}/part-{i}")
    stream = sd.reading_stream(spark, f"{inbox}/*", spark.createDataFrame(files[0], schema).schema,
                               max_files_per_trigger=1)
    days = sorted(map(tuple, sd.stream_station_days(stream, os.path.join(scratch, "state")).collect()))
    assert days == [("2021", "BBW00000003", 17500101, 3, 3, 3),
                    ("2021", "BBW00000003", 20210101, 60, 41, 50)]
