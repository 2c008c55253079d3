"""Writers and readers of stored tables.

Nothing here deletes or overwrites data.  Every write goes to a folder that
must not exist yet (Spark's ``errorifexists``), so a stop part way leaves at
most an unreferenced folder behind.  Replacing partitions (re-issued years, a
reload, a refresh) is done by :class:`YearStore`: new partitions go to a new
folder and an append-only manifest records which folder now holds each year.
Readers follow the manifest, so the previous version stays readable until the
new one is recorded, and a failed load leaves the old one in place.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from meteoform.operators.keys import range_count
from meteoform.session import open_files
from meteoform.spec import TableSpec

# Yearly files that a task writes at once; rows of further years are sorted first.
OPEN_YEARS = 300


def write_table(df: DataFrame, path: str, partition_by: str | None = None, compression: str = "zstd") -> None:
    """Write Parquet into a new folder, one sub-folder per ``partition_by`` value."""
    writer = df.write.mode("errorifexists").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_sorted(df: DataFrame, path: str, partition_by: str, order_by: Sequence[str],
                 spread_by: Sequence[str] = (), rows: int = 0) -> None:
    """Write one folder per ``partition_by`` value with rows sorted by ``order_by`` in every file.

    Rows are range-partitioned on (partition_by, order_by, spread_by), so a
    year (or a single day) holding a large share of the rows is split across
    tasks by its later sort columns; each task sorts its range and writes it.
    The writer's own requirement (rows grouped by the partition column) is met
    by that sort, so Spark adds no other sort that could break the order.
    The number of ranges follows ``rows``, the most rows that ``df`` may have.
    """
    keys = [partition_by, *order_by, *spread_by]
    ranged = df.repartitionByRange(range_count(df, rows), *keys).sortWithinPartitions(*keys)
    write_table(ranged, path, partition_by)


def append_rows(df: DataFrame, path: str, spec: TableSpec, columns: Sequence[str] | None = None,
                defaults: dict | None = None) -> None:
    """Append ``df`` to the stored table at ``path``, never removing what is there.

    With ``columns`` the i-th column of ``df`` fills the named target column
    and the others take ``defaults`` (NULL otherwise); without, the i-th
    column fills the i-th column of ``spec``.  Values are cast to the target types.
    """
    targets = list(columns) if columns is not None else spec.names
    if len(targets) != len(df.columns):
        raise ValueError(f"{len(df.columns)} values for {len(targets)} target columns")
    given = dict(zip(targets, df.columns))
    filled = {**(defaults or {})}
    cols = []
    for c in spec.columns:
        value = F.col(given[c.name]) if c.name in given else F.lit(filled.get(c.name))
        cols.append(value.cast(c.dtype).alias(c.name))
    df.select(*cols).write.mode("append").parquet(path)


def read_table(spark: SparkSession, path: str | Sequence[str], spec: TableSpec) -> DataFrame:
    """Read stored Parquet with the spec's schema (so a text ``year`` stays text), in spec order."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(spec.schema).parquet(*paths).select(*spec.names)


# ------------------------------------------------------------------ year store

_MANIFEST_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("years", T.ArrayType(T.StringType())),
    T.StructField("empty_years", T.ArrayType(T.StringType())),
    T.StructField("rows", T.LongType()),
    T.StructField("max_id", T.LongType()),
    T.StructField("written_at", T.StringType()),
])


class YearStore:
    """A table partitioned by file year whose partitions can be replaced without deleting.

    Layout under ``root``: ``parts/<label>-<uuid>/year=YYYY/...`` data folders
    and ``_manifest/`` (JSON rows, appended once per committed write).  The
    current table is, for every year, the folder of the latest manifest row
    that lists it.  The manifest holds one small row per write, so reading it
    on the Spark driver is bounded by the number of writes.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec, year_col: str = "year"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec
        self.year_col = year_col
        self._entries: list[dict] | None = None

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def entries(self) -> list[dict]:
        """Recorded writes, oldest first (read once per store object, then kept up to date)."""
        if self._entries is None:
            try:
                rows = self.spark.read.schema(_MANIFEST_SCHEMA).json(self.manifest_path).collect()
            except AnalysisException:
                rows = []
            self._entries = sorted((r.asDict() for r in rows), key=lambda r: r["seq"])
        return list(self._entries)

    def current(self) -> dict[str, str | None]:
        """Year -> folder currently holding it; None for a loaded year that has no rows."""
        owned: dict[str, str | None] = {}
        for e in self.entries():
            owned.update(dict.fromkeys(e["years"], e["folder"]))
            owned.update(dict.fromkeys(e["empty_years"] or []))
        return owned

    def years(self) -> list[str]:
        return sorted(self.current())

    def max_id(self) -> int:
        """Largest id ever recorded (ids are never reused, even after a replacement)."""
        return max((e["max_id"] or 0 for e in self.entries()), default=0)

    def write(self, df: DataFrame, label: str, id_col: str | None = None, sort_by: Sequence[str] | None = None,
              spread_by: Sequence[str] = (), ranged: bool = False, years: Iterable[str] = (), rows: int = 0) -> dict:
        """Write ``df`` (all its years) to a new folder and record it; returns the manifest row.

        ``years`` are those that the write stands for.  One without rows in
        ``df`` is recorded as empty, so it counts as loaded and replaces what
        an earlier write held for it.
        ``ranged`` says ``df`` already arrives range-partitioned on the year and
        ``sort_by``, so each task only sorts its own rows; otherwise ``rows``,
        the most that ``df`` may have, sets the number of ranges.  The rows are
        validated by the write itself (guards raise inside it); only a
        completed write is recorded, so a failure leaves the table as it was.
        """
        folder = f"{self.root}/parts/{label}-{uuid.uuid4().hex[:12]}"
        if sort_by and ranged:
            write_table(df.sortWithinPartitions(self.year_col, *sort_by), folder, self.year_col)
        elif sort_by:
            write_sorted(df, folder, self.year_col, sort_by, spread_by, rows)
        else:
            with open_files(self.spark, OPEN_YEARS):
                write_table(df, folder, self.year_col)
        written = read_table(self.spark, folder, self.spec)
        aggs = [F.count(F.lit(1)).alias("rows")]
        if id_col:
            aggs.append(F.max(id_col).alias("max_id"))
        per_year = written.groupBy(self.year_col).agg(*aggs).collect()  # one row per year
        filled = {str(r[self.year_col]) for r in per_year}
        entry = {
            "seq": len(self.entries()) + 1,
            "label": label,
            "folder": folder,
            "years": sorted(filled),
            "empty_years": sorted(set(years) - filled),
            "rows": int(sum(r["rows"] for r in per_year)),
            "max_id": int(max((r["max_id"] or 0 for r in per_year), default=0)) if id_col else None,
            "written_at": dt.datetime.now(dt.timezone.utc).isoformat(),
        }
        record = self.spark.createDataFrame([entry], _MANIFEST_SCHEMA)
        record.coalesce(1).write.mode("append").json(self.manifest_path)
        self._entries = self.entries() + [entry]
        return entry

    def read(self, years: Iterable[str] | None = None) -> DataFrame:
        """The current table (or only ``years``), each year read from the folder holding it."""
        wanted = set(years) if years is not None else None
        by_folder: dict[str, list[str]] = {}
        for y, folder in sorted(self.current().items()):
            if folder and (wanted is None or y in wanted):
                by_folder.setdefault(folder, []).append(y)
        parts = [
            read_table(self.spark, folder, self.spec).where(self._year_in(ys))
            for folder, ys in by_folder.items()
        ]
        if not parts:
            return self.spark.createDataFrame([], self.spec.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _year_in(self, years: list[str]):
        col = F.col(self.year_col)
        values = [int(y) if not isinstance(self.spec.schema[self.year_col].dataType, T.StringType) else y
                  for y in years]
        return col.isin(*values)

    def partition_locations(self) -> dict[str, str]:
        """Year -> the partition folder holding it (for registering in a catalog)."""
        return {y: f"{folder}/{self.year_col}={y}" for y, folder in self.current().items() if folder}


# ------------------------------------------------------------------- catalog

def register_table(spark: SparkSession, name: str, spec: TableSpec, location: str,
                   partition_by: str | None = None,
                   partition_locations: dict[str, str] | None = None) -> None:
    """Register stored Parquet as an external catalog table, replacing an earlier registration.

    Only external registrations are replaced (dropping one removes metadata,
    never files); a managed table of the same name is refused.
    """
    if spark.catalog.tableExists(name):
        kind = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Type'").collect()
        if kind and kind[0]["data_type"].strip().upper() != "EXTERNAL":
            raise ValueError(f"{name} is a managed table; refusing to replace it")
        spark.sql(f"DROP TABLE {name}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
    part = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{part} LOCATION '{location}'")
    if partition_by and partition_locations:
        for value, path in sorted(partition_locations.items()):
            spark.sql(f"ALTER TABLE {name} ADD PARTITION (`{partition_by}`='{value}') LOCATION '{path}'")
    elif partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def register_view(spark: SparkSession, name: str, select_sql: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")
