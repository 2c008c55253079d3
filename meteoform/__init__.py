"""meteoform: a Spark-native dimensional-ETL library for long-format station
measurements, with a daily station-temperature warehouse built from it.

Subpackages:

* ``sources``   - typed readers of the lookup and yearly reading files, staging
                  and the sinks (partitioned Parquet, sorted mart, CSV, catalog).
* ``functions`` - column expressions: fixed-width text, calendar attributes,
                  checked narrowing casts.
* ``operators`` - DataFrame -> DataFrame building blocks: filters, pivot, fills,
                  dense keys, dimension helpers, joins, constraint checks.
* ``plans``     - the warehouse itself (dimensions, fact, view, mart), the
                  incremental loads and the reports over the flat view.
* ``streaming`` - Structured Streaming versions of the station-day load.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "spec", "session"]
