"""Loads that store data: staging, backfill, append, reload, mart refresh, the full build.

A :class:`Loader` owns one warehouse folder.  Staged readings, the fact and the
mart are :class:`~meteoform.sources.sinks.YearStore` tables, so every load is
resumable and replacing years never deletes the earlier version:

* **backfill** stages the listed years' raw readings (every column
  width-checked by the write) and builds the fact, in batches of years (one
  batch, i.e. one Spark job per step, by default).  A batch is recorded only
  once its fact partitions are written; a restart skips recorded years and
  loads the rest, and ids continue from the recorded maximum, so a resumed
  run ends with exactly the rows and ids of an uninterrupted one.
* **append** loads new years with ids above the current maximum.
* **reload** restages re-issued years and rebuilds their fact partitions with
  new ids above the previous maximum.
* **refresh_mart** rewrites the mart partitions of given years.

The Spark driver only handles bounded lists: the listed years, the years present
(one row per year) and the manifests (one row per write).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoform.functions.text import file_year
from meteoform.operators import checks
from meteoform.operators.keys import range_count
from meteoform.operators.measures import temperature_candidates
from meteoform.plans import quality
from meteoform.plans import warehouse as wh
from meteoform.plans.assembly import Sources, Warehouse
from meteoform.sources import sinks
from meteoform.sources.loads import load_readings
from meteoform.spec import (
    COUNTRIES,
    DIM_CALENDAR,
    DIM_COUNTRIES,
    DIM_INVENTORY,
    DIM_STATES,
    DIM_STATIONS,
    FACT_TEMPERATURES,
    FLAT_TEMPERATURES,
    INVENTORY,
    STAGED_READINGS,
    STATES,
    STATIONS,
)

# Stored fact files hold contiguous (station key, date) ranges of one year each.
FACT_LAYOUT = ["station_id", "date"]

# The yearly files of the archive: 1750, then 1763 through 2021.
DEFAULT_YEARS = ["1750"] + [str(y) for y in range(1763, 2022)]


def file_years(raw_readings: DataFrame) -> list[str]:
    """The distinct file years of a reading table (one row per year reaches the Spark driver).

    Years are taken from the distinct file names, a few for very many readings.
    """
    # Without a use for the count, Spark would drop this step and take the year of every reading.
    names = raw_readings.groupBy("source_file").count().where("count > 0")
    rows = names.select(file_year("source_file").alias("y")).distinct().collect()
    return sorted(r["y"] for r in rows if r["y"] is not None)


def _require_rows(raw_readings: DataFrame, years: Sequence[str]) -> None:
    missing = sorted(set(years) - set(file_years(raw_readings)))
    if missing:
        raise ValueError(f"listed years without readings: {', '.join(missing)}")


class Loader:
    """Stores and loads of one warehouse folder, over the lookups of one archive."""

    def __init__(self, warehouse: Warehouse, root: str):
        self.w = warehouse
        self.spark: SparkSession = warehouse.spark
        self.root = root.rstrip("/")
        self.staged = sinks.YearStore(self.spark, f"{self.root}/stage/readings", STAGED_READINGS)
        self.fact = sinks.YearStore(self.spark, f"{self.root}/dwh/fact_temperatures", FACT_TEMPERATURES)
        self.mart = sinks.YearStore(self.spark, f"{self.root}/mart/flat_temperatures", FLAT_TEMPERATURES)

    # ------------------------------------------------------------- readings
    def stage(self, raw_readings: DataFrame, years: Sequence[str], label: str = "stage") -> None:
        """Stage the raw readings of ``years`` with every column checked; one write."""
        y = file_year("source_file")
        self.staged.write(load_readings(raw_readings.where(y.isin(*years))), label, years=years)

    def restage(self, raw_revisions: DataFrame) -> list[str]:
        """Stage re-issued files; their years now read from the new files. Returns those years."""
        revised = file_years(raw_revisions)
        if revised:
            self.staged.write(load_readings(raw_revisions), "restage")
        return revised

    # ----------------------------------------------------------------- fact
    def _load_fact(self, years: Sequence[str], label: str, start_id: int | None = None) -> dict:
        start = self.fact.max_id() + 1 if start_id is None else start_id
        kept = temperature_candidates(self.staged.read(years))
        fact = wh.build_fact(kept, self.w.dim_stations, start_id=start)
        return self.fact.write(fact, label, id_col="id", sort_by=FACT_LAYOUT, ranged=True, years=years)

    def backfill(self, raw_readings: DataFrame, years: Sequence[str] = DEFAULT_YEARS,
                 batch_years: int | None = None, max_batches: int | None = None) -> DataFrame:
        """Stage and load ``years`` (ascending), resuming after a stop; returns the loaded fact.

        Only years that are not loaded yet are read, whatever the batches of the
        stopped run were.  If one of them lies before a loaded year, the later
        years are numbered again with it in one write, so ids always follow the
        years without a gap.  ``max_batches`` stops after that many batches,
        leaving a resumable state.
        """
        years = sorted(set(str(y) for y in years))
        _require_rows(raw_readings, years)
        loaded = self.fact.years()
        missing = [y for y in years if y not in loaded]
        size = batch_years or len(years)
        batches = [missing[i:i + size] for i in range(0, len(missing), size)]
        start = None
        if missing and loaded and missing[0] < loaded[-1]:
            batches = [sorted({*missing, *(y for y in loaded if y > missing[0])})]
            before = self.fact.read([y for y in loaded if y < missing[0]])
            start = (before.agg(F.max("id")).head()[0] or 0) + 1
        for batch in batches[:max_batches]:
            staged = set(self.staged.years())
            todo = [y for y in batch if y not in staged]
            if todo:
                self.stage(raw_readings, todo)
            self._load_fact(batch, "backfill", start)
        return self.fact.read(years)

    def append(self, raw_readings: DataFrame, years: Sequence[str]) -> DataFrame:
        """Load new years above the current maximum id; fails, changing nothing, on a loaded year."""
        years = sorted(set(str(y) for y in years))
        already = sorted(set(years) & set(self.fact.years()))
        if already:
            raise ValueError(f"years already loaded: {', '.join(already)}")
        _require_rows(raw_readings, years)
        self.stage(raw_readings, years, "append-stage")
        self._load_fact(years, "append")
        return self.fact.read()

    def reload(self, raw_revisions: DataFrame) -> DataFrame:
        """Restage re-issued years and rebuild their fact partitions with new ids."""
        revised = self.restage(raw_revisions)
        if revised:
            self._load_fact(revised, "reload")
        return self.fact.read()

    # ----------------------------------------------------------------- mart
    def view(self, years: Sequence[str] | None = None) -> DataFrame:
        return self._view_of(self.fact.read(years))

    def _view_of(self, fact: DataFrame) -> DataFrame:
        return wh.build_view(fact, self.w.dim_stations, self.w.dim_calendar, self.w.dim_countries)

    def write_mart(self, years: Sequence[str] | None = None, label: str = "mart",
                   view: DataFrame | None = None) -> dict:
        """Write the mart's ``years`` from the stored fact's view (or from a given view).

        Without ``years`` the whole mart is replaced, years that have no rows any more included.
        """
        replaced = self.mart.years() if years is None else years
        if view is not None:
            # A view has at most one row per reading and listed station.
            return self.mart.write(wh.build_mart(view), label, sort_by=["date"], spread_by=["station_id"],
                                   years=replaced, rows=self.w.readings.count())
        # Fact rows are much narrower than the mart's, so they are dealt into ranges before they meet the lookups.
        fact = self.fact.read(years)
        ranges = range_count(self.mart.read([]), fact.count())
        mart = wh.build_mart(self._view_of(fact.repartitionByRange(ranges, "year", "date", "station_id")))
        return self.mart.write(mart, label, sort_by=["date", "station_id"], ranged=True, years=replaced)

    def refresh_mart(self, years: Sequence[str]) -> DataFrame:
        """Rewrite the mart partitions of ``years`` from the current fact."""
        if years:
            self.write_mart(years, "refresh")
        return self.mart.read()


# ------------------------------------------------------------------ full build

class Build:
    """The whole warehouse: staged lookups, dimensions, fact, view and mart, then publication.

    Dimensions are written first and read back, so the fact and the view join
    the stored keys.  Nothing is registered in the catalog until every table
    is written and every check has passed.
    """

    def __init__(self, sources: Sources, root: str):
        self.sources = sources
        self.spark = sources.spark
        self.root = root.rstrip("/")
        self.w = Warehouse(sources)
        self.passed = False

    def _store(self, df: DataFrame, name: str, spec, sort_by: str | None = None) -> DataFrame:
        path = f"{self.root}/{name}"
        if sort_by:
            df = df.orderBy(sort_by)
        sinks.write_table(df, path)
        return sinks.read_table(self.spark, path, spec)

    def run(self, years: Sequence[str] = DEFAULT_YEARS) -> Loader:
        w = self.w
        stage = {name: self._store(getattr(w, name), f"stage/{name}", spec)
                 for name, spec in (("stations", STATIONS), ("inventory", INVENTORY),
                                    ("states", STATES), ("countries", COUNTRIES))}
        stored = Warehouse(self.sources)
        stored.__dict__.update(stage)
        stored.__dict__["dim_calendar"] = self._store(w.dim_calendar, "dwh/dim_calendar", DIM_CALENDAR, "id")
        stored.__dict__["dim_countries"] = self._store(stored.dim_countries, "dwh/dim_countries", DIM_COUNTRIES)
        stored.__dict__["dim_states"] = self._store(stored.dim_states, "dwh/dim_states", DIM_STATES)
        stored.__dict__["dim_stations"] = self._store(stored.dim_stations, "dwh/dim_stations", DIM_STATIONS)
        stored.__dict__["dim_inventory"] = self._store(stored.dim_inventory, "dwh/dim_inventory", DIM_INVENTORY)
        loader = Loader(stored, self.root)
        loader.backfill(self.sources.raw("readings"), years)
        loader.write_mart()
        self.loader = loader
        self.validate()
        self.passed = True
        return loader

    def tables(self) -> dict[str, DataFrame]:
        s = self.loader.w
        return {"dim_calendar": s.dim_calendar, "dim_countries": s.dim_countries, "dim_states": s.dim_states,
                "dim_stations": s.dim_stations, "dim_inventory": s.dim_inventory,
                "fact_temperatures": self.loader.fact.read(), "view_temperatures": self.loader.view(),
                "flat_temperatures": self.loader.mart.read()}

    def validate(self) -> None:
        """Run the publishing gate over the stored tables; raises naming each check that fails."""
        lookups = {"stations": self.loader.w.stations, "inventory": self.loader.w.inventory,
                   "states": self.loader.w.states, "countries": self.loader.w.countries}
        # Staging has checked the width of every reading while writing it.
        report = quality.gate(self.tables() | lookups, lookups)
        checks.enforce(report, "violations", ["check_name"])

    def publish(self) -> DataFrame:
        """Register stage.* and dwh.* tables and the dwh.view_temperatures view; returns their counts.

        Raises when the build has not passed its checks.
        """
        if not self.passed:
            raise RuntimeError("the warehouse has not passed its checks; nothing was published")
        spark = self.spark
        for db in ("stage", "dwh"):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/{db}.db'")
        for name, spec in (("stations", STATIONS), ("inventory", INVENTORY), ("states", STATES),
                           ("countries", COUNTRIES)):
            sinks.register_table(spark, f"stage.{name}", spec, f"{self.root}/stage/{name}")
        staged = self.loader.staged
        sinks.register_table(spark, "stage.readings", STAGED_READINGS, staged.root, "year",
                             staged.partition_locations())
        for name, spec in (("dim_calendar", DIM_CALENDAR), ("dim_countries", DIM_COUNTRIES),
                           ("dim_states", DIM_STATES), ("dim_stations", DIM_STATIONS),
                           ("dim_inventory", DIM_INVENTORY)):
            sinks.register_table(spark, f"dwh.{name}", spec, f"{self.root}/dwh/{name}")
        fact = self.loader.fact
        sinks.register_table(spark, "dwh.fact_temperatures", FACT_TEMPERATURES, fact.root, "year",
                             fact.partition_locations())
        sinks.register_view(spark, "dwh.view_temperatures", wh.VIEW_SQL.format(
            facts="dwh.fact_temperatures", days="dwh.dim_calendar",
            places=f"({wh.PLACES_SQL.format(stations='dwh.dim_stations', countries='dwh.dim_countries')})"))
        objects = [("stage", n, "table") for n in ("stations", "inventory", "states", "countries", "readings")]
        objects += [("dwh", n, "table") for n in ("dim_calendar", "dim_countries", "dim_states", "dim_stations",
                                                   "dim_inventory", "fact_temperatures")]
        objects += [("dwh", "view_temperatures", "view")]
        counts = [spark.table(f"{ns}.{n}").groupBy().count().select(
            F.lit(ns).alias("namespace"), F.lit(n).alias("name"), F.lit(k).alias("kind"),
            F.col("count").alias("row_count")) for ns, n, k in objects]
        return checks.union_all(counts)

    def counts(self) -> DataFrame:
        t = self.tables()
        return checks.union_all([df.groupBy().count().select(F.lit(n).alias("table_name"),
                                                             F.col("count").alias("row_count"))
                                 for n, df in t.items()])
