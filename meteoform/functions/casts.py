"""Checked narrowing casts: a value that does not fit raises, it never wraps or clips."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoform.functions.text import guarded

_RANGES = {
    "tinyint": (-(2**7), 2**7 - 1),
    "smallint": (-(2**15), 2**15 - 1),
    "int": (-(2**31), 2**31 - 1),
}


def checked_int(value: Column, target: str, name: str) -> Column:
    """Cast an integral or integer-text column to ``target``, raising when it does not fit.

    The range test runs on a 64-bit value, so the outcome does not depend on
    whether the session runs in ANSI mode.
    """
    lo, hi = _RANGES[target]
    wide = value.cast(T.LongType())
    bad = (value.isNotNull() & wide.isNull()) | ~wide.between(lo, hi)
    return guarded(wide, bad, f"value out of {target} range in column {name}").cast(target)


def to_float(value: Column) -> Column:
    """Double to single precision, the nearest representable value."""
    return value.cast(T.FloatType())


def date_text(value: Column) -> Column:
    """A date as yyyy-mm-dd text."""
    return F.date_format(value, "yyyy-MM-dd")
