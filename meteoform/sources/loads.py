"""Loading inputs into their declared shape: trimmed codes, width limits enforced.

A loaded table has exactly the spec's columns in the spec's order.  Codes lose
trailing blanks (a one-blank flag becomes '', NULL stays NULL); free text such
as names is kept exactly.  A value wider than its declared width raises when
the loaded rows are computed, so nothing built from them is returned or
written.  The check rides in the same projection as the values, so it costs no
extra pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoform.functions.text import file_year, guarded, too_wide, trimmed
from meteoform.spec import COUNTRIES, INVENTORY, READING_FILE, STATES, STATIONS, Col, TableSpec


def _field(table: str, c: Col, check_widths: bool) -> Column:
    value = F.col(c.name).cast(c.dtype)
    if c.code:
        value = trimmed(value)
    if check_widths and c.width is not None:
        value = guarded(value, too_wide(F.col(c.name), c.width),
                        f"{table}.{c.name} is wider than {c.width} characters")
    return value.alias(c.name)


def conform(df: DataFrame, spec: TableSpec, check_widths: bool = True) -> DataFrame:
    """Select ``spec``'s columns in order, cast, trim codes and guard widths."""
    return df.select(*[_field(spec.name, c, check_widths) for c in spec.columns])


def load_stations(df: DataFrame, check_widths: bool = True) -> DataFrame:
    return conform(df, STATIONS, check_widths)


def load_inventory(df: DataFrame, check_widths: bool = True) -> DataFrame:
    return conform(df, INVENTORY, check_widths)


def load_states(df: DataFrame, check_widths: bool = True) -> DataFrame:
    return conform(df, STATES, check_widths)


def load_countries(df: DataFrame, check_widths: bool = True) -> DataFrame:
    return conform(df, COUNTRIES, check_widths)


def load_readings(df: DataFrame, check_widths: bool = True) -> DataFrame:
    """Readings with trimmed codes plus ``year``, the file year of ``source_file``.

    The year comes from the file, not from the date: a late-December reading
    in the next year's file carries the later year.
    """
    year = file_year("source_file")
    year = guarded(year, year.isNull(), "readings: source file name has no four-digit year")
    return df.select(
        *[_field("readings", c, check_widths) for c in READING_FILE.columns], year.alias("year")
    )
