"""Constraint checks as set-based queries: each returns its violations as rows.

Parquet tables do not enforce NOT NULL, keys or references, so a load runs
these over its candidate rows before publishing.  Each check is one aggregate
(NULL and width counts), one grouped count (repeated keys) or one anti-join
against a broadcast parent key column (orphans); :func:`enforce` turns a
nonzero report into an error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoform.functions.text import too_wide, trimmed
from meteoform.operators.keys import bounded_broadcast


def null_violations(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: table_name, column_name, nulls (zero included)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.unpivot([], list(columns), "column_name", "nulls")
    return long.select(F.lit(table).alias("table_name"), "column_name", F.col("nulls").cast("bigint"))


def key_violations(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per key value found more than once (NULL key parts not counted)."""
    keys = [trimmed(F.col(c).cast("string")).alias(c) for c in columns]
    present = F.lit(True)
    for c in columns:
        present = present & F.col(c).isNotNull()
    repeated = (df.select(*keys).where(present).groupBy(*columns).count().where(F.col("count") > 1))
    return repeated.select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(columns)).alias("key_columns"),
        F.concat_ws(",", *[F.col(c) for c in columns]).alias("key_value"),
        F.col("count").cast("bigint").alias("occurrences"),
    )


def orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, relationship: str) -> DataFrame:
    """One row: relationship, orphans (non-NULL keys without a parent), sample_key (smallest, as text)."""
    parents = parent.select(F.col(parent_key).alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    keys = child.select(F.col(child_key).alias("_key")).where(F.col("_key").isNotNull())
    missing = keys.join(bounded_broadcast(parents), F.col("_key") == F.col("_parent"), "left_anti")
    return missing.agg(
        F.count(F.lit(1)).alias("orphans"),
        F.min("_key").cast("string").alias("sample_key"),
    ).select(F.lit(relationship).alias("relationship"), "orphans", "sample_key")


def width_violations(df: DataFrame, table: str, widths: Mapping[str, int]) -> DataFrame:
    """One row per width-limited column: table_name, column_name, width, too_wide."""
    counts = df.agg(*[F.count_if(too_wide(F.col(c), n)).alias(c) for c, n in widths.items()])
    long = counts.unpivot([], list(widths), "column_name", "too_wide")
    limit = F.element_at(F.create_map(*[x for c, n in widths.items() for x in (F.lit(c), F.lit(n))]),
                         F.col("column_name"))
    return long.select(F.lit(table).alias("table_name"), "column_name", limit.cast("int").alias("width"),
                       F.col("too_wide").cast("bigint"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def enforce(report: DataFrame, count_col: str, label_cols: Sequence[str]) -> None:
    """Raise listing every report row whose ``count_col`` is nonzero.

    Reports are small: one row per checked column, key relationship or rule.
    """
    bad = report.where(F.col(count_col) > 0).select(*label_cols, count_col).collect()
    if bad:
        raise ValueError("load rejected: " + "; ".join(
            " ".join(str(v) for v in row) for row in bad))
