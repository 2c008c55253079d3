"""Fixed-width text: trimming, width rules and file-name years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed(col: str | Column) -> Column:
    """Drop trailing blanks, as a blank-padded code compares; '' stays '', NULL stays NULL."""
    return F.rtrim(F.col(col) if isinstance(col, str) else col)


def width(col: str | Column) -> Column:
    """Characters in the value once trailing blanks are removed (leading blanks count)."""
    return F.char_length(trimmed(col))


def too_wide(col: str | Column, limit: int) -> Column:
    """True when the value is wider than ``limit``; NULL is never too wide."""
    return F.coalesce(width(col) > F.lit(limit), F.lit(False))


def file_year(col: str | Column) -> Column:
    """The four digits before a trailing ``.csv`` (``1987.csv`` gives ``'1987'``), else NULL.

    Plain substring and character tests rather than a regular expression: this
    runs once per reading, and the names repeat (one per yearly file).
    """
    c = F.col(col) if isinstance(col, str) else col
    digits = F.substring(c, -8, 4)
    valid = (
        c.endswith(".csv")
        & (F.char_length(c) >= 8)
        & (F.char_length(digits) == 4)
        & (F.translate(digits, "0123456789", "") == F.lit(""))
    )
    return F.when(valid, digits)


def guarded(value: Column, failure: Column, message: str) -> Column:
    """``value``, except that a row where ``failure`` holds raises ``message``.

    The check rides along in the projection that produces ``value``, so it costs
    no separate pass over the data; it fires whenever that column is computed.
    """
    return F.when(F.coalesce(failure, F.lit(False)), F.raise_error(F.lit(message))).otherwise(value)
