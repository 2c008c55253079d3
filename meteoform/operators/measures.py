"""Quality filter, element filter, long-to-wide pivot and the fill rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoform.functions.text import trimmed

# The three daily temperature elements and the fact column each one feeds.
TEMPERATURE_ELEMENTS = {"TMIN": "tmin", "TMAX": "tmax", "TAVG": "tavg"}


def drop_flagged(df: DataFrame, flag: str = "q_flag") -> DataFrame:
    """Keep rows whose flag is NULL; any flag, even '' or a blank, rejects the row."""
    return df.where(F.col(flag).isNull())


def keep_elements(df: DataFrame, column: str = "element",
                  values: Sequence[str] = tuple(TEMPERATURE_ELEMENTS)) -> DataFrame:
    """Keep rows whose code, trailing blanks removed, is one of ``values`` (case-sensitive)."""
    return df.where(trimmed(column).isin(*values))


def temperature_candidates(raw: DataFrame, flag: str = "q_flag", column: str = "element") -> DataFrame:
    """A superset of the kept readings, stated on the stored columns so Parquet can apply it.

    Unflagged rows whose element starts with ``T`` (trailing blanks do not
    change the first letter).  The exact filters still run afterwards; this one
    only lets the scan skip data (``PushedFilters: IsNull, StringStartsWith``).
    """
    return raw.where(F.col(flag).isNull() & F.col(column).startswith("T"))


def pivot_max(df: DataFrame, keys: Sequence[str | Column], name: str, value: str,
              names: Mapping[str, str]) -> DataFrame:
    """Long to wide: per key, the largest non-NULL ``value`` of each listed ``name``.

    One conditional ``max`` per output column in a single aggregate, so Spark
    runs one partial (map-side) aggregate, one shuffle on the keys and one final
    aggregate.  Repeats resolve to the largest value; a key whose rows are all
    NULL still gives a row, with NULLs.
    """
    element = trimmed(name)
    aggs = [F.max(F.when(element == F.lit(code), F.col(value))).alias(out) for code, out in names.items()]
    return df.groupBy(*keys).agg(*aggs)


def fill_from(df: DataFrame, fallbacks: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add ``<col>`` = first non-NULL of the listed columns, all read from the input.

    Every fallback reads the original columns, never another filled result.
    """
    return df.withColumns({out: F.coalesce(*[F.col(c) for c in chain]) for out, chain in fallbacks.items()})


def midpoint(lo: str | Column, hi: str | Column) -> Column:
    """Integer midpoint truncated toward zero: -20 and 5 give -7, 5 and 6 give 5."""
    lo_c = F.col(lo) if isinstance(lo, str) else lo
    hi_c = F.col(hi) if isinstance(hi, str) else hi
    total = lo_c.cast("bigint") + hi_c.cast("bigint")
    return F.when(total >= 0, F.floor(total / 2)).otherwise(-F.floor(-total / 2)).cast("int")


def fill_midpoint(df: DataFrame, target: str, lo: str, hi: str, out: str) -> DataFrame:
    """``out`` = ``target`` when reported, else the truncated midpoint of ``lo`` and ``hi``."""
    return df.withColumn(out, F.coalesce(F.col(target), midpoint(lo, hi)))


def readings_to_station_days(readings: DataFrame) -> DataFrame:
    """Kept readings (no quality flag, temperature elements) pivoted per file year, station and day.

    Input: loaded readings (trimmed codes, ``year`` from the file name).
    Output: year, id, date, tmin, tmax, tavg as reported (largest value wins).
    """
    kept = keep_elements(drop_flagged(readings))
    return pivot_max(kept, ["year", "id", "date"], "element", "value", TEMPERATURE_ELEMENTS)


def fill_extremes(days: DataFrame) -> DataFrame:
    """Add tmin_filled (tmin, tavg, tmax) and tmax_filled (tmax, tavg, tmin)."""
    return fill_from(days, {"tmin_filled": ["tmin", "tavg", "tmax"],
                            "tmax_filled": ["tmax", "tavg", "tmin"]})


def fill_mean(filled: DataFrame) -> DataFrame:
    """Add tavg_filled: the reported mean, else the midpoint of the filled extremes."""
    return fill_midpoint(filled, "tavg", "tmin_filled", "tmax_filled", "tavg_filled")


def project_fact(filled: DataFrame) -> DataFrame:
    """Shape filled station-days into the fact's measures: year, id, date, tmin, tmax, tavg."""
    return filled.select(
        "year", "id", "date",
        F.col("tmin_filled").alias("tmin"),
        F.col("tmax_filled").alias("tmax"),
        F.col("tavg_filled").alias("tavg"),
    )


def station_day_measures(readings: DataFrame) -> DataFrame:
    """Loaded readings -> filled station-day measures (pivot, fill extremes, fill mean, project)."""
    return project_fact(fill_mean(fill_extremes(readings_to_station_days(readings))))
