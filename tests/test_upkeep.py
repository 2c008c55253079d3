"""Maintained summaries and last known values."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from meteoform.plans import upkeep
from meteoform.plans.assembly import Sources


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_maintained_means_match_sql(spark, data_root, folder):
    assert_same(upkeep.maintained_monthly_means(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", upkeep.MAINTAINED_MONTHLY_MEANS_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_last_known_readings_match_sql(spark, data_root, folder):
    assert_same(upkeep.reading_as_of(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", upkeep.READING_AS_OF_SQL)


def test_repeated_and_withdrawn_updates(spark, small, scratch):
    sources = Sources(spark, small)
    summary = upkeep.MonthlySummary(sources, scratch)
    first = summary.build().checkpoint()
    revisions = sources.raw("reading_revisions")
    once = summary.update(revisions).checkpoint()
    writes = len(summary.summary.entries()), len(summary.parts.entries())
    summary.update(revisions)
    assert (len(summary.summary.entries()), len(summary.parts.entries())) == writes
    # Going back to the original files restores the first summary.
    years = revisions.select("source_file").distinct()
    back = summary.update(sources.raw("readings").join(years, "source_file", "left_semi"))
    assert not once.exceptAll(first).isEmpty()
    assert back.exceptAll(first).isEmpty() and first.exceptAll(back).isEmpty()


def test_last_known_equals_a_search(spark):
    rng = random.Random(9)
    start = dt.date(2000, 1, 1)
    rows = [(rng.choice("ab"), int((start + dt.timedelta(days=rng.randrange(900))).strftime("%Y%m%d")), rng.randrange(9)) for _ in range(60)]
    as_of = [start + dt.timedelta(days=x) for x in (0, 1, 30, 400, 401, 880, 2000)]
    found = upkeep.last_known(spark.createDataFrame(rows, "k string, date int, value int"), ["k"], as_of[::-1]).collect()
    want = []
    for key in "ab":
        for day in as_of:
            before = [(date, value) for k, date, value in rows if k == key and date <= int(day.strftime("%Y%m%d"))]
            want += [(key, day, *max(before))] if before else []
    assert sorted(map(tuple, found)) == sorted(want)


def test_no_readings(spark):
    empty = spark.createDataFrame([], "k string, date int, value int")
    assert upkeep.last_known(empty, ["k"], [dt.date(2000, 1, 1)]).agg(F.count("*")).head()[0] == 0
