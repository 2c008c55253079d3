"""Plan shape: no Python UDFs, broadcast dimension joins, pushed filters, pruned partitions."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from meteoform.plans import stored
from meteoform.plans import warehouse as wh
from meteoform.plans.assembly import warehouse
from meteoform.plans.loading import Loader


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_view_has_no_python_and_broadcasts_dimensions(spark, small):
    text = plan(warehouse(spark, small).view)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert text.count("BroadcastHashJoin") >= 3
    # The only shuffle join is the fact-id offsets join on (year, station key).
    for line in text.splitlines():
        if "SortMergeJoin" in line:
            assert "[year" in line and "station_id" in line, line


def test_a_year_of_the_view_is_chosen_before_the_pivot(spark, small):
    view = warehouse(spark, small).view.where("year = '2021'").select("tmax")
    text = view._jdf.queryExecution().optimizedPlan().toString()
    below_pivot = text[text.index("Aggregate"):]
    assert "2021" in below_pivot and "source_file" in below_pivot


def test_quality_filter_reaches_the_scan(spark, small):
    w = warehouse(spark, small)
    text = plan(wh.keyed_station_days(w.fact_readings, w.dim_stations))
    assert "IsNull(q_flag)" in text and "StringStartsWith(element,T)" in text
    assert "ReadSchema: struct<id:string,date:int,element:string,value:int,q_flag:string,source_file:string>" in text


def test_year_slice_reads_one_partition(spark, small):
    loader = Loader(warehouse(spark, small), f"{spark.sparkContext.getCheckpointDir()}/slice-test")
    loader.fact.write(loader.w.fact, "fact", id_col="id")
    text = plan(loader.view(["2021"]))
    assert re.search(r"PartitionFilters: \[isnotnull\(year#\d+\), \(year#\d+ = 2021\)\]", text)
    read = loader.fact.read(["2021"]).select(F.input_file_name().alias("f")).distinct().collect()
    assert read and all("/year=2021/" in r.f for r in read)
    assert stored.SLICE_YEAR == "2021"


def test_fact_ids_use_no_single_task_window_over_rows(spark, small):
    text = plan(warehouse(spark, small).fact)
    assert re.search(r"Exchange rangepartitioning\(year#\d+ ASC NULLS FIRST, station_id#\d+ ASC NULLS FIRST", text)
    assert re.search(r"row_number\(\) windowspecdefinition\(year#\d+, station_id#\d+, date#\d+ ASC", text)
    # At most one single-partition exchange: it orders the per-year totals, one row per file year.
    assert text.count("Exchange SinglePartition") <= 1
