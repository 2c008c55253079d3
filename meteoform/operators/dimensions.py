"""Dimension building blocks: validity stamps, the unknown member, lookups and attachments."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoform.functions.text import trimmed
from meteoform.operators.keys import bounded_broadcast
from meteoform.spec import TableSpec

# First type-2 version of every member: valid over this span, current, version 1.
VALID_FROM = dt.date(1700, 1, 1)
VALID_TO = dt.date(2199, 12, 31)


def with_validity(df: DataFrame, start: dt.date = VALID_FROM, end: dt.date = VALID_TO) -> DataFrame:
    """Stamp the first type-2 version on every row."""
    return df.withColumns({
        "start_ts": F.lit(start),
        "end_ts": F.lit(end),
        "is_current": F.lit(True),
        "version": F.lit(1),
    })


def unknown_member(spark: SparkSession, spec: TableSpec, overrides: Mapping[str, object] | None = None) -> DataFrame:
    """Row 0 of a dimension: id 0, version 1, the overrides, NULL everywhere else."""
    values = {"id": 0, "version": 1, **(overrides or {})}
    cols = [F.lit(values.get(c.name)).cast(c.dtype).alias(c.name) for c in spec.columns]
    return spark.range(1).select(*cols)


def attach_country(stations: DataFrame, countries: DataFrame, code_col: str = "code") -> DataFrame:
    """Left join on a computed key: the first two characters of the station code.

    ``countries`` is a lookup of bounded size and is broadcast behind a row check.
    Stations without a match keep one row with NULL country columns.
    """
    prefix = F.substring(trimmed(F.col("id")), 1, 2)
    c = countries.select(*[F.col(n).alias(f"country_{n}") for n in countries.columns])
    return stations.join(bounded_broadcast(c), prefix == F.col(f"country_{code_col}"), "left")


def attach_inventory(stations: DataFrame, inventory: DataFrame, station_code: str = "station_id") -> DataFrame:
    """One-to-many left join of stations to inventory rows of the same code (trailing blanks ignored)."""
    inv = inventory.select(trimmed("id").alias("_inv_id"), trimmed("element").alias("element"),
                           "firstyear", "lastyear")
    return stations.join(inv, trimmed(station_code) == F.col("_inv_id"), "left").drop("_inv_id")


def swap_station_key(measures: DataFrame, dim_stations: DataFrame, code: str = "id") -> DataFrame:
    """Inner join that swaps the station code for its dimension key.

    Unknown codes drop silently; a code present in two dimension rows yields two
    rows.  Row 0 (NULL code) never matches.  Output: station_id (the key),
    code, then the remaining measure columns.
    """
    dim = dim_stations.where(F.col("station_id").isNotNull()).select(
        F.col("id").alias("_key"), F.col("station_id").alias("_code"))
    rest = [c for c in measures.columns if c != code]
    joined = measures.join(bounded_broadcast(dim), trimmed(code) == F.col("_code"), "inner")
    return joined.select(F.col("_key").alias("station_id"), F.col(code).alias("code"), *rest)
