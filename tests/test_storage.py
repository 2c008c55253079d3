"""Stored tables: resumable backfill, append, reload, sorted mart files, CSV round trip.

Rows below are made up for the test.
"""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meteoform.plans import loading
from meteoform.plans.assembly import Sources, Warehouse
from meteoform.plans.loading import DEFAULT_YEARS, Loader
from meteoform.sources import files, sinks
from meteoform.spec import VIEW_TEMPERATURES
from test_golden import EXPECTED_FACT, Y2021, golden, write_archive

YEARS = ["1750", "2021"]


def _fact(df):
    return sorted(tuple(r) for r in df.select("id", "station_id", "year", "date", "tmin", "tmax", "tavg").collect())


def test_backfill_resumes_after_a_stop(spark, scratch):
    w = golden(spark, scratch)
    raw = w.sources.raw("readings")
    stopped = Loader(w, f"{scratch}/wh")
    stopped.backfill(raw, YEARS, batch_years=1, max_batches=1)
    assert stopped.fact.years() == ["1750"]
    resumed = Loader(w, f"{scratch}/wh").backfill(raw, YEARS, batch_years=1)
    assert _fact(resumed) == EXPECTED_FACT
    again = Loader(w, f"{scratch}/wh").backfill(raw, YEARS, batch_years=1)
    assert _fact(again) == EXPECTED_FACT


@pytest.mark.parametrize("first", [["1750"], ["2021"]])
def test_backfill_resumes_with_other_batches(spark, scratch, first):
    """Ids are 1 to N in year order, whichever year was there before and however large the batches are."""
    w = golden(spark, scratch)
    raw = w.sources.raw("readings")
    Loader(w, f"{scratch}/wh").backfill(raw, first, batch_years=1)
    resumed = Loader(w, f"{scratch}/wh")
    assert _fact(resumed.backfill(raw, YEARS)) == EXPECTED_FACT
    assert _fact(resumed.fact.read()) == EXPECTED_FACT
    writes = len(resumed.fact.entries())
    resumed.backfill(raw, YEARS, batch_years=1)
    assert len(resumed.fact.entries()) == writes


def test_a_yearly_file_is_read_by_several_tasks(spark, scratch):
    with open(f"{scratch}/2020.csv", "w") as file:
        file.writelines(f"AAW00000001,20200101,TMAX,{i},,,S,\n" for i in range(40_000))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        readings = files.read_yearly_csv(spark, scratch, ["2020"])
        assert readings.rdd.getNumPartitions() > 2
        assert readings.select("value").distinct().count() == 40_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_staging_keeps_a_file_open_for_each_year(spark, scratch, monkeypatch):
    """Tasks then write readings as they come, instead of sorting all of them by year on disk."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before, seen, write_table = spark.conf.get(setting), [], sinks.write_table

    def write(*args):
        seen.append(int(spark.conf.get(setting)))
        write_table(*args)

    monkeypatch.setattr(sinks, "write_table", write)
    w = golden(spark, scratch)
    loader = Loader(w, f"{scratch}/wh")
    loader.staged.write(w.readings.repartition(3), "stage")
    assert len(seen) == 1 and seen[0] >= len(DEFAULT_YEARS)
    assert spark.conf.get(setting) == before
    assert sorted(map(tuple, loader.staged.read().collect()), key=str) == sorted(map(tuple, w.readings.collect()), key=str)


def test_years_are_taken_once_from_each_file_name(spark, monkeypatch):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def year(name):
        calls.add(1)
        return name[:4]

    monkeypatch.setattr(loading, "file_year", year)
    raw = spark.range(1000).select(F.concat((2020 + F.col("id") % 2).cast("string"), F.lit(".csv")).alias("source_file"))
    assert loading.file_years(raw) == ["2020", "2021"]
    assert calls.value == 2


def test_append_numbers_above_the_maximum_and_refuses_loaded_years(spark, scratch):
    w = golden(spark, scratch)
    raw = w.sources.raw("readings")
    loader = Loader(w, f"{scratch}/wh")
    loader.backfill(raw, ["1750"])
    assert _fact(loader.append(raw, ["2021"])) == EXPECTED_FACT
    before = loader.fact.entries()
    with pytest.raises(ValueError, match="already loaded"):
        loader.append(raw, ["2021"])
    assert loader.fact.entries() == before


def test_reload_replaces_only_revised_years(spark, scratch):
    write_archive(scratch)
    revised = os.path.join(scratch, "revised")
    os.makedirs(revised)
    with open(os.path.join(revised, "2021.csv"), "w") as fh:
        fh.write(Y2021.replace("AAW00000001,20210105,TMIN,-11", "AAW00000001,20210105,TMIN,-12"))
    sources = Sources.from_csv(spark, scratch, YEARS, revised, ["2021"])
    w = Warehouse(sources)
    loader = Loader(w, f"{scratch}/wh")
    loader.backfill(sources.raw("readings"), YEARS)
    fact = _fact(loader.reload(sources.raw("reading_revisions")))
    assert fact[0] == EXPECTED_FACT[0]
    assert min(r[0] for r in fact if r[2] == "2021") == 13
    assert [r[4:] for r in fact if r[3] == 20210105] == [(-12, -12, -12)]
    assert len(fact) == 12


def test_mart_files_are_sorted_by_date(spark, scratch):
    w = golden(spark, scratch)
    loader = Loader(w, f"{scratch}/wh")
    loader.backfill(w.sources.raw("readings"), YEARS)
    loader.write_mart()
    mart_files = glob.glob(f"{scratch}/wh/mart/flat_temperatures/parts/*/year=*/*.parquet")
    assert mart_files
    for path in mart_files:
        dates = pq.read_table(path, columns=["date"]).column("date").to_pylist()
        assert dates == sorted(dates), path
    assert loader.mart.read().count() == 12


def test_csv_round_trip_keeps_null_and_empty_apart(spark, scratch):
    rows = [("2021", None, None, None, None, None, None, "AAW00000001", 1.5, None, -999.9,
             'NAME, WITH "QUOTES" ', "", 1, 2, 3),
            ("2021", None, None, None, None, None, None, "AAW00000002", None, None, None, None, None, 4, 5, 6)]
    df = spark.createDataFrame(rows, VIEW_TEMPERATURES.schema)
    path = f"{scratch}/csv"
    files.write_csv(df, path)
    back = files.read_written_csv(spark, path, VIEW_TEMPERATURES.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_append_by_position_and_by_column_list(spark, scratch):
    from meteoform.sources import sinks
    from meteoform.spec import DIM_COUNTRIES

    path = f"{scratch}/dim"
    first = spark.createDataFrame([(0, None, None, None, None, None, 1)], DIM_COUNTRIES.schema)
    sinks.write_table(first, path)
    positional = spark.createDataFrame([(1, "AA", "Alphaland", None, None, True, 1)], DIM_COUNTRIES.schema)
    sinks.append_rows(positional, path, DIM_COUNTRIES)
    listed = spark.createDataFrame([("BB", 2)], "c string, k int")
    sinks.append_rows(listed, path, DIM_COUNTRIES, ["code", "id"], {"version": 1})
    rows = sorted((r.id, r.code, r.version) for r in sinks.read_table(spark, path, DIM_COUNTRIES).collect())
    assert rows == [(0, None, 1), (1, "AA", 1), (2, "BB", 1)]


def test_reloading_an_unchanged_year_adds_no_rows(spark, scratch):
    write_archive(scratch)
    revised = os.path.join(scratch, "same")
    os.makedirs(revised)
    with open(os.path.join(revised, "2021.csv"), "w") as fh:
        fh.write(Y2021)
    sources = Sources.from_csv(spark, scratch, YEARS, revised, ["2021"])
    loader = Loader(Warehouse(sources), f"{scratch}/wh")
    before = _fact(loader.backfill(sources.raw("readings"), YEARS))
    after = _fact(loader.reload(sources.raw("reading_revisions")))
    twice = _fact(loader.reload(sources.raw("reading_revisions")))
    assert len(after) == len(before) == len(twice) == 12
    assert sorted(r[1:] for r in after) == sorted(r[1:] for r in before) == sorted(r[1:] for r in twice)
    assert sorted(r[0] for r in twice if r[2] == "2021") == list(range(24, 35))


def test_csv_writes_plain_decimals(spark, scratch):
    from meteoform.sources.files import read_written_csv, write_csv

    df = spark.createDataFrame([(1, 0.0005), (2, 12345678.5), (3, -999.9), (4, None), (5, 1e-12)], "id int, x double")
    write_csv(df.coalesce(1), f"{scratch}/csv")
    lines = [r.value for r in spark.read.text(f"{scratch}/csv").collect()]
    assert lines == ["1,0.0005", "2,12345678.5", "3,-999.9", "4,", "5,0.000000000001"]
    assert sorted(map(tuple, read_written_csv(spark, f"{scratch}/csv", df.schema).collect())) == sorted(map(tuple, df.collect()))


def test_a_year_whose_readings_are_all_flagged_counts_as_loaded(spark, scratch):
    write_archive(scratch)
    revised = os.path.join(scratch, "flagged")
    os.makedirs(revised)
    with open(os.path.join(revised, "2021.csv"), "w") as fh:
        fh.write("AAW00000001,20210101,TMIN,10,,X,S,0700\n")
    sources = Sources.from_csv(spark, scratch, YEARS, revised, ["2021"])
    loader = Loader(Warehouse(sources), f"{scratch}/wh")
    loader.backfill(sources.raw("readings"), YEARS)
    loader.write_mart()
    assert {r.year for r in loader.reload(sources.raw("reading_revisions")).collect()} == {"1750"}
    assert {r.year for r in loader.refresh_mart(["2021"]).collect()} == {1750}

    only_flagged = Loader(Warehouse(sources), f"{scratch}/other")
    raw = sources.raw("readings").where("source_file like '%1750.csv'").union(sources.raw("reading_revisions"))
    first = _fact(only_flagged.backfill(raw, YEARS))
    assert _fact(only_flagged.backfill(raw, YEARS)) == first
    assert [r[0] for r in first] == list(range(1, len(first) + 1))
    with pytest.raises(ValueError, match="already loaded"):
        only_flagged.append(raw, ["2021"])


def test_mart_rows_are_dealt_before_they_meet_the_lookups(spark, scratch, monkeypatch):
    """The shuffle then carries the fact's few numbers instead of names, places and texts."""
    w = golden(spark, scratch)
    loader = Loader(w, f"{scratch}/wh")
    loader.backfill(w.sources.raw("readings"), YEARS)
    plans, write_table = [], sinks.write_table

    def write(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write_table(df, *args)

    monkeypatch.setattr(sinks, "write_table", write)
    loader.write_mart()
    assert len(plans) == 1
    assert plans[0].index("Join") < plans[0].index("RepartitionByExpression")
    assert loader.mart.read().count() == 12


def test_restaged_years_are_written_without_a_sort(spark, scratch, monkeypatch):
    w = golden(spark, scratch)
    loader = Loader(w, f"{scratch}/wh")
    seen, write_table = [], sinks.write_table

    def write(*args):
        seen.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        write_table(*args)

    monkeypatch.setattr(sinks, "write_table", write)
    assert loader.restage(w.sources.raw("readings")) == YEARS
    assert len(seen) == 1 and seen[0] >= len(YEARS)
