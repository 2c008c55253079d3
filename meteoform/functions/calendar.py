"""Calendar attributes of a date column, all built from Spark's date functions.

Every function takes a ``date`` column and returns one attribute.  Labels are
English and come from fixed lists, so no session locale or format pattern can
change them; numbers come from date arithmetic, never from text patterns
(where lower-case ``mm`` would silently mean minutes).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first (ISO order).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# English month names, January first.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]
# Quarter names, first quarter first.
QUARTER_NAMES = ["First", "Second", "Third", "Fourth"]


def _pick(names: list[str], one_based: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), one_based)


def date_key(d: Column) -> Column:
    """yyyymmdd as an int: 2021-03-09 gives 20210309."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def epoch_seconds(d: Column) -> Column:
    """Seconds from 1970-01-01 to the day's midnight UTC; negative before 1970."""
    return F.unix_date(d).cast("bigint") * F.lit(86400)


def iso_weekday(d: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def day_suffix(d: Column) -> Column:
    """Day of month with its English ordinal suffix: 1st, 2nd, 3rd, 4th, 11th, 21st."""
    day = F.dayofmonth(d)
    suffix = (
        F.when(day.between(11, 13), F.lit("th"))
        .when(day % 10 == 1, F.lit("st"))
        .when(day % 10 == 2, F.lit("nd"))
        .when(day % 10 == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )
    return F.concat(day.cast("string"), suffix)


def day_name(d: Column) -> Column:
    return _pick(DAY_NAMES, iso_weekday(d))


def month_name(d: Column) -> Column:
    return _pick(MONTH_NAMES, F.month(d))


def month_name_short(d: Column) -> Column:
    return F.substring(month_name(d), 1, 3)


def quarter_name(d: Column) -> Column:
    return _pick(QUARTER_NAMES, F.quarter(d))


def day_of_quarter(d: Column) -> Column:
    return (F.datediff(d, F.trunc(d, "quarter")) + 1).cast("int")


def week_of_month(d: Column) -> Column:
    """Seven-day blocks counted from the 1st: days 1-7 are week 1."""
    return (F.floor((F.dayofmonth(d) - 1) / 7) + 1).cast("int")


def first_day_of_week(d: Column) -> Column:
    """The Monday on or before the day."""
    return F.date_sub(d, F.weekday(d))


def last_day_of_week(d: Column) -> Column:
    """The Sunday six days after that Monday."""
    return F.date_add(d, 6 - F.weekday(d))


def last_day_of_quarter(d: Column) -> Column:
    return F.last_day(F.add_months(F.trunc(d, "quarter"), 2))


def last_day_of_year(d: Column) -> Column:
    return F.make_date(F.year(d), F.lit(12), F.lit(31))


def mmyyyy(d: Column) -> Column:
    return F.concat(F.lpad(F.month(d).cast("string"), 2, "0"), F.lpad(F.year(d).cast("string"), 4, "0"))


def mmddyyyy(d: Column) -> Column:
    """Eight digits kept blank-padded to ten characters, as the stored code is."""
    digits = F.concat(
        F.lpad(F.month(d).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
        F.lpad(F.year(d).cast("string"), 4, "0"),
    )
    return F.rpad(digits, 10, " ")


def weekend(d: Column) -> Column:
    return F.weekday(d) >= 5


def key_columns(d: Column) -> dict[str, Column]:
    return {"id": date_key(d), "date": d, "epoch": epoch_seconds(d),
            "mmyyyy": mmyyyy(d), "mmddyyyy": mmddyyyy(d)}


def label_columns(d: Column) -> dict[str, Column]:
    return {"day_suffix": day_suffix(d), "day_name": day_name(d), "month_name": month_name(d),
            "month_name_short": month_name_short(d), "quarter_name": quarter_name(d)}


def part_columns(d: Column) -> dict[str, Column]:
    return {
        "day_of_week": iso_weekday(d),
        "day_of_month": F.dayofmonth(d),
        "day_of_quarter": day_of_quarter(d),
        "day_of_year": F.dayofyear(d),
        "week_of_month": week_of_month(d),
        "week_of_year": F.weekofyear(d),
        "month_actual": F.month(d),
        "quarter_actual": F.quarter(d),
        "year_actual": F.year(d),
        "weekend": weekend(d),
    }


def bound_columns(d: Column) -> dict[str, Column]:
    return {
        "first_day_of_week": first_day_of_week(d),
        "last_day_of_week": last_day_of_week(d),
        "first_day_of_month": F.trunc(d, "month"),
        "last_day_of_month": F.last_day(d),
        "first_day_of_quarter": F.trunc(d, "quarter"),
        "last_day_of_quarter": last_day_of_quarter(d),
        "first_day_of_year": F.trunc(d, "year"),
        "last_day_of_year": last_day_of_year(d),
    }


def all_columns(d: Column) -> dict[str, Column]:
    out: dict[str, Column] = {}
    for part in (key_columns(d), label_columns(d), part_columns(d), bound_columns(d)):
        out.update(part)
    return out


def is_calendar_key(key: Column, first: int, last: int) -> Column:
    """True when an int ``key`` is a real yyyymmdd day between ``first`` and ``last``.

    Pure arithmetic: no text is parsed, so an impossible day such as 20210230
    gives false instead of an error.
    """
    y = F.floor(key / 10000)
    m = F.floor(key / 100) % 100
    day = key % 100
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    month_len = (
        F.when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(m.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )
    return (
        key.isNotNull()
        & m.between(1, 12)
        & (day >= 1)
        & (day <= month_len)
        & key.between(first, last)
    )
