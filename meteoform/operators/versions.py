"""Type-2 history: merge a re-issued lookup into a versioned dimension, and join facts to the version of their day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoform.functions.calendar import date_key
from meteoform.operators.dimensions import VALID_FROM, VALID_TO
from meteoform.operators.keys import bounded_broadcast, with_sequence
from meteoform.session import checkpoint_root


def merge_versions(stored: DataFrame, listed: DataFrame, key: str, tracked: Sequence[str], changed_on: dt.date,
                   order_by: Sequence[str]) -> DataFrame:
    """The dimension after ``listed``, a complete new lookup, takes effect on ``changed_on``.

    Codes are compared by ``key``, their attributes by ``tracked`` (NULL equals
    NULL).  The current rows of a code whose attributes changed, or that is no
    longer listed, end the day before.  A changed code, or one listed again
    after a break, also gets a row from ``changed_on`` with the next version; an
    unknown code gets a first version.  Every other row, and every stored id,
    stays as it is; new rows, in ``order_by`` order, take the next ids.

    Equal rows of ``listed`` count once, and merging the same lookup again
    changes nothing.  Rows of ``stored`` without a code are left alone.
    """
    checkpoint_root(stored.sparkSession)
    current = F.when(F.col("is_current"), F.struct(*tracked))
    # Copies of a current row agree; if they don't, at least one of them differs from the new row.
    known = stored.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max("version").alias("_version"), F.min(current).alias("_least"), F.max(current).alias("_most"))
    listing = listed.distinct().withColumn("_new", F.struct(*tracked))
    both = listing.join(known, key, "full_outer")
    is_listed, is_open = F.col("_new").isNotNull(), F.col("_most").isNotNull()
    same = F.col("_least").eqNullSafe(F.col("_new")) & F.col("_most").eqNullSafe(F.col("_new"))
    changes = both.where(~same | ~is_open).withColumns({"_closes": is_open, "_opens": is_listed}).checkpoint()

    closing = changes.where("_closes").select(key, F.lit(True).alias("_ends"))
    ends = F.coalesce(F.col("_ends") & F.col("is_current"), F.lit(False))
    kept = stored.join(bounded_broadcast(closing), key, "left").withColumns({
        "end_ts": F.when(ends, F.lit(changed_on - dt.timedelta(days=1))).otherwise(F.col("end_ts")),
        "is_current": F.when(ends, F.lit(False)).otherwise(F.col("is_current")),
    })
    opened = changes.where("_opens").withColumns({
        "start_ts": F.when(F.col("_version").isNull(), F.lit(VALID_FROM)).otherwise(F.lit(changed_on)),
        "end_ts": F.lit(VALID_TO),
        "is_current": F.lit(True),
        "version": (F.coalesce("_version", F.lit(0)) + 1).cast("int"),
    })
    last_id = stored.agg(F.max("id")).head()[0] or 0
    numbered = with_sequence(opened, order_by, "id", start=last_id + 1)
    return kept.select(*stored.columns).unionByName(numbered.select(*stored.columns))


def version_of_day(facts: DataFrame, dimension: DataFrame, code: str | Column, day: str, key: str = "station_id") -> DataFrame:
    """Facts joined to the rows of their code whose validity holds their day (a yyyymmdd integer), ends included.

    The codes are an equality, so the spans only filter what already matches.
    Both sides' columns are returned; facts without a valid version are dropped.
    """
    spans = dimension.where(F.col(key).isNotNull()).withColumns({"_from": date_key(F.col("start_ts")), "_to": date_key(F.col("end_ts"))})
    code = F.col(code) if isinstance(code, str) else code
    valid = (code == F.col(key)) & F.col(day).between(F.col("_from"), F.col("_to"))
    return facts.join(bounded_broadcast(spans), valid).drop("_from", "_to")
