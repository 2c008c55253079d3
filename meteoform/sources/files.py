"""Typed readers of the lookup files and the yearly reading files.

The inputs are headerless comma-separated files bound to columns by position.
Every field is read as text and cast afterwards, so a blank-padded number such
as ``" 12"`` is accepted, while text in a number column still fails the load.
An unquoted empty field is NULL and a quoted ``""`` is the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoform.functions.text import guarded
from meteoform.spec import READING_FILE, TableSpec

# Reader options that keep NULL ('' unquoted) apart from the empty string ('""').
CSV_READ_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0001",
    "emptyValue": "",
    "mode": "FAILFAST",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Writer options: NULL as an empty unquoted field, '' as "", blanks kept.
CSV_WRITE_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# As many places as the number needs, without an exponent.
PLAIN_DECIMAL = "0." + "#" * 340


def _text_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def _typed(df: DataFrame, spec: TableSpec, extra: list[str] | None = None) -> DataFrame:
    """Cast text fields to the spec's types; text that is no number fails the load."""
    cols = []
    for c in spec.columns:
        raw = F.col(c.name)
        if isinstance(c.dtype, T.StringType):
            cols.append(raw.alias(c.name))
            continue
        cast = F.trim(raw).cast(c.dtype) if isinstance(c.dtype, T.NumericType) else raw.cast(c.dtype)
        cast = guarded(cast, raw.isNotNull() & cast.isNull(),
                       f"{spec.name}.{c.name}: value is not a {c.dtype.simpleString()}")
        cols.append(cast.alias(c.name))
    return df.select(*cols, *(extra or []))


def read_csv(spark: SparkSession, path: str | list[str], spec: TableSpec) -> DataFrame:
    """Read headerless CSV file(s) laid out as ``spec``; a missing field fails the load."""
    text = (
        spark.read.options(**CSV_READ_OPTIONS)
        .schema(_text_schema(spec.names))
        .csv(path)
    )
    return _typed(text, spec)


def read_yearly_csv(spark: SparkSession, folder: str, years: list[str]) -> DataFrame:
    """Read ``<folder>/<year>.csv`` for every listed year in one scan.

    No field of a reading holds a line feed, so Spark may split a large file
    between tasks.  Returns the eight reading columns plus ``source_file``, the name of the file
    each row came from.  A listed year without a file fails the read.
    """
    paths = [f"{folder.rstrip('/')}/{y}.csv" for y in years]
    text = (
        spark.read.options(**{**CSV_READ_OPTIONS, "multiLine": "false"})
        .schema(_text_schema(READING_FILE.names))
        .csv(paths)
        .withColumn("source_file", F.col("_metadata.file_name"))
    )
    return _typed(text, READING_FILE, extra=["source_file"])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headerless CSV files; the folder must not exist yet.

    Fractional numbers are written as plain decimals that read back the same.
    """
    plain = {f.name: F.call_function("format_number", F.col(f.name), F.lit(PLAIN_DECIMAL)) for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)}
    df.withColumns(plain).write.options(**CSV_WRITE_OPTIONS).mode("errorifexists").csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by :func:`write_csv` back with their schema."""
    text = spark.read.options(**CSV_READ_OPTIONS).schema(_text_schema(schema.names)).csv(path)
    spec = TableSpec("csv", tuple(_as_col(f) for f in schema.fields))
    return _typed(text, spec)


def _as_col(field: T.StructField):
    from meteoform.spec import Col

    return Col(field.name, field.dataType)
