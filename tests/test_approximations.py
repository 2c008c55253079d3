"""Sketch-based reports against exact answers computed with DuckDB."""

from __future__ import annotations

import math

from compare import duckdb_rows
from meteoform.plans import reports
from meteoform.plans.warehouse_sql import with_warehouse


def test_station_counts_within_five_percent(spark, small):
    got = {(r.country, r.year_actual): (r.rows, r.estimated_stations)
           for r in reports.approx_station_counts(spark, small).collect()}
    _, exact = duckdb_rows(small, reports.APPROX_STATION_COUNTS_EXACT_SQL)
    assert set(got) == {(c, y) for c, y, _, _ in exact}
    for country, year, rows, stations in exact:
        n, estimate = got[(country, year)]
        assert n == rows
        assert abs(estimate - stations) <= 0.05 * stations


def test_tmax_quantiles_within_rank_error(spark, small):
    got = {(r.country, r.month_actual): r for r in reports.approx_tmax_quantiles(spark, small).collect()}
    _, values = duckdb_rows(small, with_warehouse(
        "SELECT country, month_actual, list(tmax ORDER BY tmax) FROM view_temperatures GROUP BY 1, 2"))
    assert len(got) == len(values)
    for country, month, tmax in values:
        r = got[(country, month)]
        n = len(tmax)
        assert r.rows == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(tmax) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= max(0.01 * n, 1)
