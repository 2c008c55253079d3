"""Dense numbering without a single-task window."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from meteoform.operators.keys import with_ordered_ids, with_sequence


def test_sequence_is_dense_and_ordered(spark):
    rows = [("b", 2), ("a", 1), ("c", None), ("a", 1), ("a", 1)]
    df = spark.createDataFrame(rows, "code string, n int").repartition(3)
    out = sorted((r.id, r.code, r.n) for r in with_sequence(df, ["code", "n"], "id").collect())
    assert [r[0] for r in out] == [1, 2, 3, 4, 5]
    assert [r[1] for r in out] == ["a", "a", "a", "b", "c"]


def test_sequence_splits_a_hot_group_of_copies(spark):
    """A third of the rows are copies of one row; they still get distinct keys."""
    hot = [("x", 1)] * 300
    rest = [(f"k{i:04d}", i) for i in range(600)]
    df = spark.createDataFrame(hot + rest, "code string, n int").repartition(8)
    keyed = with_sequence(df, ["code", "n"], "id", start=1)
    ids = sorted(r.id for r in keyed.collect())
    assert ids == list(range(1, 901))
    parts = keyed.where("code = 'x'").select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 1


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["1750", "1763", "2020", "2021"]), st.integers(1, 6),
                          st.integers(17500101, 17500131)), min_size=0, max_size=60, unique=True),
       st.integers(1, 50))
def test_ordered_ids_match_a_sort(spark, rows, start):
    df = spark.createDataFrame(rows, "year string, station_id int, date int")
    got = sorted((r.year, r.station_id, r.date, r.id) for r in with_ordered_ids(
        df, "year", "station_id", "date", "id", start).collect())
    want = [(*r, start + i) for i, r in enumerate(sorted(rows))]
    assert got == want


def test_broadcast_only_within_the_byte_budget(spark):
    from meteoform.operators.keys import bounded_broadcast, row_bytes

    small = spark.range(10).selectExpr("id", "cast(id as string) as code")
    assert row_bytes(small) == 8 + 48 + 8
    hinted = bounded_broadcast(small)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in hinted.lower()
    unhinted = bounded_broadcast(small, max_bytes=100)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in unhinted.lower()


def test_sequence_matches_a_sort(spark):
    rows = [(f"k{i % 37:03d}", i % 5) for i in range(500)] + [("hot", 0)] * 200
    df = spark.createDataFrame(rows, "code string, n int").repartition(6)
    keyed = sorted((r.id, r.code, r.n) for r in with_sequence(df, ["code", "n"], "id").collect())
    assert keyed == [(i, *row) for i, row in enumerate(sorted(rows), 1)]


def test_ordered_ids_without_broadcast(spark):
    rows = [(y, s, d) for y in ("1750", "2021") for s in (3, 1, 2) for d in (20210102, 20210101)]
    df = spark.createDataFrame(rows, "year string, station_id int, date int")
    got = sorted((r.year, r.station_id, r.date, r.id) for r in with_ordered_ids(
        df, "year", "station_id", "date", "id", 5, broadcast_bytes=0).collect())
    assert got == [(*r, 5 + i) for i, r in enumerate(sorted(rows))]


def test_ranges_follow_the_rows(spark):
    from meteoform.operators.keys import RANGE_BYTES, range_count, row_bytes

    df = spark.range(1)
    assert range_count(df, 1000) == 8
    assert range_count(df, 100 * RANGE_BYTES // row_bytes(df)) == 100


def test_numbering_shuffles_the_rows_once(spark):
    df = spark.range(100).selectExpr("cast(id % 3 as string) as year", "cast(id % 5 as int) as station_id", "cast(id as int) as date")
    plan = with_ordered_ids(df, "year", "station_id", "date")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning(year") == 1
