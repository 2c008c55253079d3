"""Reading the inputs from a folder and assembling the warehouse from them.

``Sources`` reads the input tables, stored as ``<folder>/<name>.parquet``.
``Warehouse`` builds every table lazily from them and remembers what it built,
so one job that needs the dimensions, the fact and the view assigns the
surrogate keys once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from meteoform.operators.measures import temperature_candidates
from meteoform.plans import warehouse as wh
from meteoform.sources import files, loads
from meteoform.spec import DIM_COUNTRIES, DIM_STATES, INPUTS


# Headerless CSV file names of the lookup inputs in an archive folder.
CSV_LOOKUP_FILES = {
    "stations": "ghcnd-stations.csv",
    "inventory": "ghcnd-inventory.txt.csv",
    "states": "ghcnd-states.txt.csv",
    "countries": "ghcnd-countries.txt.csv",
}


class Sources:
    """Raw input tables of one archive: Parquet files in a folder, or given DataFrames."""

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self.frames = dict(frames or {})

    def raw(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if self.folder is None:
            raise KeyError(f"no input table {name}")
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @classmethod
    def from_csv(cls, spark: SparkSession, folder: str, years: list[str],
                 revision_folder: str | None = None, revised_years: list[str] | None = None) -> Sources:
        """An archive kept as headerless CSV: four lookup files and ``<year>.csv`` reading files."""
        base = folder.rstrip("/")
        frames = {name: files.read_csv(spark, f"{base}/{file}", INPUTS[name])
                  for name, file in CSV_LOOKUP_FILES.items()}
        frames["readings"] = files.read_yearly_csv(spark, base, years)
        if revision_folder and revised_years:
            frames["reading_revisions"] = files.read_yearly_csv(spark, revision_folder, revised_years)
        return cls(spark, frames=frames)


class Warehouse:
    """Lazily built, memoised warehouse tables over one set of inputs.

    ``readings`` may be replaced (e.g. by staged or restaged readings); all
    other tables come from the lookup inputs.
    """

    def __init__(self, sources: Sources, readings: DataFrame | None = None):
        self.sources = sources
        self.spark = sources.spark
        self._readings = readings

    # loaded inputs
    @cached_property
    def stations(self) -> DataFrame:
        return loads.load_stations(self.sources.raw("stations"))

    @cached_property
    def inventory(self) -> DataFrame:
        return loads.load_inventory(self.sources.raw("inventory"))

    @cached_property
    def states(self) -> DataFrame:
        return loads.load_states(self.sources.raw("states"))

    @cached_property
    def countries(self) -> DataFrame:
        return loads.load_countries(self.sources.raw("countries"))

    @cached_property
    def readings(self) -> DataFrame:
        if self._readings is not None:
            return self._readings
        return loads.load_readings(self.sources.raw("readings"))

    @cached_property
    def fact_readings(self) -> DataFrame:
        """Loaded readings that can reach the fact, pre-filtered where the scan can apply it."""
        if self._readings is not None:
            return temperature_candidates(self._readings)
        return loads.load_readings(temperature_candidates(self.sources.raw("readings")))

    # dimensions
    @cached_property
    def dim_calendar(self) -> DataFrame:
        return wh.build_calendar(self.spark)

    @cached_property
    def dim_countries(self) -> DataFrame:
        return wh.build_lookup_dim(self.spark, self.countries, DIM_COUNTRIES)

    @cached_property
    def dim_states(self) -> DataFrame:
        return wh.build_lookup_dim(self.spark, self.states, DIM_STATES)

    @cached_property
    def dim_stations(self) -> DataFrame:
        return wh.build_dim_stations(self.spark, self.stations, self.dim_countries)

    @cached_property
    def dim_inventory(self) -> DataFrame:
        return wh.build_dim_inventory(self.dim_stations, self.inventory)

    # fact, view, mart
    @cached_property
    def keyed_days(self) -> DataFrame:
        """Filled station-days with their station key, materialized once for numbering the fact."""
        return wh.materialized(wh.keyed_station_days(self.fact_readings, self.dim_stations))

    @cached_property
    def fact(self) -> DataFrame:
        return wh.number_fact(self.keyed_days)

    @cached_property
    def view(self) -> DataFrame:
        """The flat view over the guarded station-days: lazy, and without fact ids, so filters reach the scan."""
        days = wh.keyed_station_days(self.fact_readings, self.dim_stations)
        return wh.build_view(wh.guard_fact(days), self.dim_stations, self.dim_calendar,
                             self.dim_countries)

    @cached_property
    def mart(self) -> DataFrame:
        return wh.build_mart(self.view)


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(Sources(spark, folder))
