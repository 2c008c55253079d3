"""Dense surrogate keys and row ids without a single-task window, and checked broadcasts.

A ``row_number()`` over a window with no partition moves every row into one
task.  The two numberings here avoid that:

* :func:`with_sequence` range-partitions the rows on the ordering, checkpoints
  them so the partition contents stay fixed, counts each partition, and adds
  the running count of the earlier partitions to each row's position within its
  own partition.  Only one row per partition (a bounded table) is ever
  gathered.  A tie-breaker spreads identical rows over partitions, so even a
  group of copies holding a third of all rows is split across tasks.
* :func:`with_ordered_ids` numbers rows that are unique on (major, minor,
  order), such as fact rows on (year, station key, date): a window per
  (major, minor) group gives the position, and prefix sums over per-group
  counts give each group's offset.  Every window partition is bounded: one
  station-year holds at most a few hundred days, one year's counts hold one
  row per station, and the year totals hold one row per year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoform.session import checkpoint_root, shuffle_partitions

# Estimated bytes allowed in a broadcast side; larger sides are joined with a shuffle.
BROADCAST_MAX_BYTES = 256 << 20
# Estimated bytes of one range of sorted rows, at most about; a task sorts and writes one range.
RANGE_BYTES = 512 << 20
# Width assumed for a text (or other variable-width) value when estimating a broadcast side.
TEXT_BYTES = 48
_FIXED_BYTES = {"boolean": 1, "byte": 1, "short": 2, "integer": 4, "long": 8, "float": 4, "double": 8,
                "date": 4, "timestamp": 8, "timestamp_ntz": 8, "decimal": 16}

_POSITION_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row position in its low 33 bits


def _ordering(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def with_sequence(df: DataFrame, order_by: Sequence[str | Column], column: str = "id",
                  start: int = 1, dtype: str = "int") -> DataFrame:
    """Add ``column`` numbering the rows ``start`` .. ``start + N - 1`` in ``order_by`` order.

    Rows equal in every ``order_by`` column are interchangeable, so include
    every column that should decide the order.  Identical rows still get
    different numbers.  Returns the input columns followed by ``column``.
    """
    spark = df.sparkSession
    names = df.columns
    checkpoint_root(spark)
    ordering = _ordering(order_by) + [F.col("_tie")]
    staged = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(shuffle_partitions(spark), *ordering)
        .sortWithinPartitions(*ordering)
        .checkpoint(eager=True)
    )
    tagged = staged.withColumns({
        "_part": F.spark_partition_id(),
        "_pos": F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_BITS)),
    })
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    # One row per partition: bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), "_part")
    key = (F.lit(start) + F.col("_off") + F.col("_pos")).cast(dtype)
    return numbered.select(*names, key.alias(column))


def with_ordered_ids(df: DataFrame, major: str, minor: str, order: str, column: str = "id",
                     start: int = 1, materialize: bool = True,
                     broadcast_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Add 64-bit ``column`` = ``start`` .. in (major, minor, order) order.

    Requires (major, minor, order) to be unique.  Every id of a ``major`` value
    (such as a file year) is below every id of a later one.

    The input is read twice: for the group sizes, which are aggregated before
    they are shuffled and stored, and for the rows, which are shuffled once.
    With ``materialize`` it is checkpointed first, so both reads scan one
    stored copy instead of recomputing the input (e.g. a pivot over raw
    readings); Spark cannot share that work itself because each read needs
    different columns.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if materialize:
        df = df.checkpoint(eager=True)
    names = df.columns
    counts = df.groupBy(major, minor).agg(F.count(F.lit(1)).alias("_n"))
    in_major = Window.partitionBy(major).orderBy(minor).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before_minor", F.coalesce(F.sum("_n").over(in_major), F.lit(0))).checkpoint(eager=True)
    totals = counts.groupBy(major).agg(F.sum("_n").alias("_total"))
    earlier = Window.orderBy(major).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(major, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before_major"))
    # One row per major value (a file year): bounded by the list of years.
    offsets = counts.join(F.broadcast(totals), major).select(
        major, minor, (F.col("_before_major") + F.col("_before_minor")).alias("_base"))
    # Range partitions on (major, minor) cluster every group for the window, and
    # the numbered rows leave in contiguous (major, minor) ranges, ready for a
    # partitioned write.
    rows = counts.agg(F.sum("_n")).head()[0] or 0
    ranged = df.repartitionByRange(range_count(df, rows), major, minor)
    ranked = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy(major, minor).orderBy(order)))
    ids = (F.lit(start - 1) + F.col("_base") + F.col("_rn")).cast("bigint")
    # One offset per (major, minor) group: broadcast only behind a row check.
    return ranked.join(bounded_broadcast(offsets, broadcast_bytes), [major, minor]).select(
        *names, ids.alias(column))


def range_count(df: DataFrame, rows: int) -> int:
    """How many ranges to sort ``rows`` rows in: the session's shuffle partitions, or more if these would grow too large."""
    return max(shuffle_partitions(df.sparkSession), -(-rows * row_bytes(df) // RANGE_BYTES))


def row_bytes(df: DataFrame) -> int:
    """Estimated bytes per row: fixed widths for numbers and dates, ``TEXT_BYTES`` per text."""
    total = 0
    for field in df.schema.fields:
        total += _FIXED_BYTES.get(field.dataType.typeName(), TEXT_BYTES)
    return total + 8


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when rows x estimated row width fit ``max_bytes``.

    The count runs once, on the (small, usually persisted) dimension side.  A
    larger side is returned unmarked, and the join falls back to a shuffle join
    that adaptive execution may still convert at run time.
    """
    return F.broadcast(df) if df.count() * row_bytes(df) <= max_bytes else df
