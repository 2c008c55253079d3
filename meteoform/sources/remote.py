"""Reading a table or view of another database over JDBC.

The read can be split across tasks by a numeric column.  Spark's own split
already keeps every row: the first range also takes rows below the lower
bound and NULL split values, and the last range takes rows above the upper
bound, so each row is read exactly once whatever the bounds.  Credentials are
passed in by the caller and never stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meteoform.spec import TableSpec


@dataclass(frozen=True)
class Split:
    column: str
    lower: int
    upper: int
    tasks: int


def read_remote(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                split: Split | None = None, spec: TableSpec | None = None) -> DataFrame:
    """Every row of ``table`` at ``url``, optionally read in ``split.tasks`` ranges."""
    if split:
        df = spark.read.jdbc(url, table, column=split.column, lowerBound=split.lower,
                             upperBound=split.upper, numPartitions=split.tasks, properties=properties)
    else:
        df = spark.read.jdbc(url, table, properties=properties)
    if spec is not None:
        df = df.select(*[df[c.name].cast(c.dtype).alias(c.name) for c in spec.columns])
    return df
