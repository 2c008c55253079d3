"""The full build publishes only after every check passes, and republishing replaces.

The archive rows come from the golden test and are made up.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meteoform.plans.assembly import Sources
from meteoform.plans.loading import Build
from test_golden import STATIONS, write_archive

YEARS = ["1750", "2021"]


def counts(df) -> dict[str, int]:
    return {r[0]: r[-1] for r in df.collect()}


def test_build_and_publish(spark, scratch):
    write_archive(scratch)
    build = Build(Sources.from_csv(spark, scratch, YEARS), f"{scratch}/wh")
    build.run(YEARS)
    got = counts(build.counts())
    assert got == {"dim_calendar": 100_001, "dim_countries": 4, "dim_states": 3, "dim_stations": 4,
                   "dim_inventory": 5, "fact_temperatures": 12, "view_temperatures": 12,
                   "flat_temperatures": 12}
    published = {(r.namespace, r.name): (r.kind, r.row_count) for r in build.publish().collect()}
    assert published[("dwh", "view_temperatures")] == ("view", 12)
    assert published[("stage", "readings")] == ("table", 24)
    assert spark.table("dwh.fact_temperatures").where("year = '2021'").count() == 11
    again = Build(Sources.from_csv(spark, scratch, YEARS), f"{scratch}/wh2")
    again.run(YEARS)
    again.publish()
    assert spark.table("dwh.view_temperatures").count() == 12


def test_stored_tables_pass_the_same_gate_as_candidates(spark, scratch):
    """Faults put into the stored tables on purpose are named by the check that finds them."""
    write_archive(scratch)
    build = Build(Sources.from_csv(spark, scratch, YEARS), f"{scratch}/wh")
    w = build.run(YEARS).w
    good = dict(w.__dict__)
    twice = w.dim_countries.union(w.dim_countries)
    keyless = w.dim_stations.withColumn("country_id", F.lit(None).cast("int"))
    unknown = w.countries.where("code is null")
    for name, table, failed in (("dim_countries", twice, "check_unique 8"), ("dim_stations", keyless, "check_not_null 4"),
                                ("countries", unknown, "station_country"), ("dim_calendar", w.dim_calendar.limit(0), "check_foreign_key 12")):
        w.__dict__.update(good | {name: table})
        with pytest.raises(ValueError, match=failed):
            build.validate()
    w.__dict__.update(good)
    build.validate()


def test_failed_build_publishes_nothing(spark, scratch):
    write_archive(scratch, {"ghcnd-stations.csv": STATIONS + "QQW00000009,1.0,1.0,1.0,,NOWHERE,,,\n"})
    build = Build(Sources.from_csv(spark, scratch, YEARS), f"{scratch}/wh")
    before = spark.catalog.tableExists("dwh.dim_stations") and spark.table("dwh.dim_stations").inputFiles()
    with pytest.raises(Exception, match="matches no country"):
        build.run(YEARS)
    with pytest.raises(RuntimeError, match="not passed"):
        build.publish()
    after = spark.catalog.tableExists("dwh.dim_stations") and spark.table("dwh.dim_stations").inputFiles()
    assert before == after
