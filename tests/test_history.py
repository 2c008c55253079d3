"""Station versions: the merge of a new lookup, and the join to the version of a day."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same
from meteoform.operators.versions import merge_versions
from meteoform.plans import history
from meteoform.plans.assembly import Sources, Warehouse, warehouse

NEW_YEAR = dt.date(2021, 1, 1)
FIRST, LAST = dt.date(1700, 1, 1), dt.date(2199, 12, 31)
SCHEMA = "id int, code string, name string, height double, start_ts date, end_ts date, is_current boolean, version int"


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_changes_match_sql(spark, data_root, folder):
    assert_same(history.scd2_station_changes(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", history.SCD2_STATION_CHANGES_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_versioned_temperatures_match_sql(spark, data_root, folder):
    assert_same(history.versioned_temperatures(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", history.VERSIONED_TEMPERATURES_SQL)


def test_a_rerun_changes_nothing(spark, small):
    w = warehouse(spark, small)
    once = history.revised_stations(w).checkpoint()
    again = history.revised_stations(w, once)
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()


def test_versions_over_three_lookups(spark):
    def listing(*rows):
        return spark.createDataFrame(list(rows), "code string, name string, height double")

    def merged(stored, rows, day):
        return merge_versions(stored, listing(*rows), "code", ["name", "height"], day, ["code"]).checkpoint()

    first = spark.createDataFrame([
        (0, None, None, None, None, None, None, 1), (1, "A", "a", 1.0, FIRST, LAST, True, 1), (2, "A", "a", 1.0, FIRST, LAST, True, 1),
        (3, "B", None, None, FIRST, LAST, True, 1), (4, "C", "c", 3.0, FIRST, LAST, True, 1)], SCHEMA)
    # A moves (listed twice), B stays with its NULLs, C is gone, D is new.
    second = merged(first, [("A", "a", 1.5), ("A", "a", 1.5), ("B", None, None), ("D", "", None)], NEW_YEAR)
    old = dt.date(2020, 12, 31)
    assert sorted(map(tuple, second.collect())) == [
        (0, None, None, None, None, None, None, 1), (1, "A", "a", 1.0, FIRST, old, False, 1), (2, "A", "a", 1.0, FIRST, old, False, 1),
        (3, "B", None, None, FIRST, LAST, True, 1), (4, "C", "c", 3.0, FIRST, old, False, 1),
        (5, "A", "a", 1.5, NEW_YEAR, LAST, True, 2), (6, "D", "", None, FIRST, LAST, True, 1)]
    # A moves back, C returns, D's empty name becomes NULL.
    later = dt.date(2022, 7, 1)
    third = merged(second, [("A", "a", 1.0), ("B", None, None), ("C", "c", 3.0), ("D", None, None)], later)
    closed = dt.date(2022, 6, 30)
    assert sorted(map(tuple, third.where("id > 4").collect())) == [
        (5, "A", "a", 1.5, NEW_YEAR, closed, False, 2), (6, "D", "", None, FIRST, closed, False, 1),
        (7, "A", "a", 1.0, later, LAST, True, 3), (8, "C", "c", 3.0, later, LAST, True, 2), (9, "D", None, None, later, LAST, True, 2)]
    assert third.where("id <= 4").exceptAll(second).isEmpty()


def test_a_station_without_country_fails(spark, small):
    sources = Sources(spark, small)
    listed = sources.raw("station_revisions")
    stray = listed.limit(1).withColumn("id", listed["id"].substr(3, 9))
    broken = Sources(spark, small, {"station_revisions": listed.unionByName(stray)})
    with pytest.raises(Exception, match="matches no country"):
        history.revised_stations(Warehouse(broken)).collect()


def test_days_meet_versions_without_a_cross_join(spark, small):
    plan = history.versioned_temperatures(spark, small)._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
