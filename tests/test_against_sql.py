"""Jobs against their reference SQL (DuckDB) on the small archive and on the odd one.

The odd archive holds NULLs, repeated rows and repeated keys, and station-days
whose only temperature readings are NULL, so loads that build the fact must
raise there while everything upstream of the fact must still agree.
"""

from __future__ import annotations

import pytest

from compare import assert_same
from meteoform.plans import quality, reports, star, stored

UPSTREAM = {
    "load_stations": (star.load_stations, star.LOAD_STATIONS_SQL),
    "load_inventory": (star.load_inventory, star.LOAD_INVENTORY_SQL),
    "load_states": (star.load_states, star.LOAD_STATES_SQL),
    "load_countries": (star.load_countries, star.LOAD_COUNTRIES_SQL),
    "load_readings": (star.load_readings, star.LOAD_READINGS_SQL),
    "filter_quality": (star.filter_quality, star.FILTER_QUALITY_SQL),
    "filter_elements": (star.filter_elements, star.FILTER_ELEMENTS_SQL),
    "pivot_elements": (star.pivot_elements, star.PIVOT_ELEMENTS_SQL),
    "fill_extremes": (star.fill_extremes, star.FILL_EXTREMES_SQL),
    "fill_mean": (star.fill_mean, star.FILL_MEAN_SQL),
    "project_fact": (star.project_fact, star.PROJECT_FACT_SQL),
    "join_country_prefix": (star.join_country_prefix, star.JOIN_COUNTRY_PREFIX_SQL),
    "join_station_inventory": (star.join_station_inventory, star.JOIN_STATION_INVENTORY_SQL),
    "join_station_key": (star.join_station_key, star.JOIN_STATION_KEY_SQL),
    "surrogate_keys": (star.surrogate_keys, star.SURROGATE_KEYS_SQL),
    "fact_row_ids": (star.fact_row_ids, star.FACT_ROW_IDS_SQL),
    "unknown_member": (star.unknown_member, star.UNKNOWN_MEMBER_SQL),
    "scd2_initial": (star.scd2_initial, star.SCD2_INITIAL_SQL),
    "dim_countries": (star.dim_countries, star.DIM_COUNTRIES_SQL),
    "dim_states": (star.dim_states, star.DIM_STATES_SQL),
    "dim_stations": (star.dim_stations, star.DIM_STATIONS_SQL),
    "dim_inventory": (star.dim_inventory, star.DIM_INVENTORY_SQL),
    "union_batches": (star.union_batches, star.UNION_BATCHES_SQL),
    "check_not_null": (quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    "check_unique": (quality.check_unique, quality.CHECK_UNIQUE_SQL),
    "check_foreign_key": (quality.check_foreign_key, quality.CHECK_FOREIGN_KEY_SQL),
    "check_text_width": (quality.check_text_width, quality.CHECK_TEXT_WIDTH_SQL),
    "validate_readings": (quality.validate_readings, quality.VALIDATE_READINGS_SQL),
    "validate_warehouse": (quality.validate_warehouse, quality.VALIDATE_WAREHOUSE_SQL),
    "orphan_readings": (quality.orphan_readings, quality.ORPHAN_READINGS_SQL),
    "flag_rejections": (quality.flag_rejections, quality.FLAG_REJECTIONS_SQL),
    "derive_inventory": (quality.derive_inventory, quality.DERIVE_INVENTORY_SQL),
    "duplicate_element_days": (quality.duplicate_element_days, quality.DUPLICATE_ELEMENT_DAYS_SQL),
    "inventory_drift": (quality.inventory_drift, quality.INVENTORY_DRIFT_SQL),
    "inverted_extremes": (reports.inverted_extremes, reports.INVERTED_EXTREMES_SQL),
    "fill_pattern_counts": (reports.fill_pattern_counts, reports.FILL_PATTERN_COUNTS_SQL),
    "revision_impact": (reports.revision_impact, reports.REVISION_IMPACT_SQL),
}

DOWNSTREAM = {
    "fact_temperatures": (star.fact_temperatures, star.FACT_TEMPERATURES_SQL),
    "view_temperatures": (star.view_temperatures, star.VIEW_TEMPERATURES_SQL),
    "join_star": (star.join_star, star.JOIN_STAR_SQL),
    "narrow_types": (star.narrow_types, star.NARROW_TYPES_SQL),
    "null_to_default": (star.null_to_default, star.NULL_TO_DEFAULT_SQL),
    "yearly_station_summary": (reports.yearly_station_summary, reports.YEARLY_STATION_SUMMARY_SQL),
    "monthly_country_means": (reports.monthly_country_means, reports.MONTHLY_COUNTRY_MEANS_SQL),
    "daily_records": (reports.daily_records, reports.DAILY_RECORDS_SQL),
    "station_coverage": (reports.station_coverage, reports.STATION_COVERAGE_SQL),
    "view_year_slice": (stored.view_year_slice, stored.VIEW_YEAR_SLICE_SQL),
    "export_csv": (stored.export_csv, stored.EXPORT_CSV_SQL),
    "insert_select": (stored.insert_select, stored.INSERT_SELECT_SQL),
    "reload_years": (stored.reload_years, stored.RELOAD_YEARS_SQL),
    "restage_year": (stored.restage_year, stored.RESTAGE_YEAR_SQL),
    "flat_temperatures": (stored.flat_temperatures, stored.FLAT_TEMPERATURES_SQL),
}

CALENDAR = {
    "date_spine": (star.date_spine, star.DATE_SPINE_SQL),
    "distinct_days": (star.distinct_days, star.DISTINCT_DAYS_SQL),
    "dim_calendar": (star.dim_calendar, star.DIM_CALENDAR_SQL),
}


@pytest.mark.parametrize("name", sorted(UPSTREAM))
def test_upstream_small(spark, small, name):
    job, sql = UPSTREAM[name]
    assert_same(job(spark, small), small, sql)


@pytest.mark.parametrize("name", sorted(UPSTREAM))
def test_upstream_odd(spark, odd, name):
    job, sql = UPSTREAM[name]
    assert_same(job(spark, odd), odd, sql)


@pytest.mark.parametrize("name", sorted(DOWNSTREAM))
def test_downstream_small(spark, small, name):
    job, sql = DOWNSTREAM[name]
    assert_same(job(spark, small), small, sql)


@pytest.mark.parametrize("name", sorted(CALENDAR))
def test_calendar(spark, small, name):
    job, sql = CALENDAR[name]
    assert_same(job(spark, small), small, sql)


def test_calendar_comes_in_key_order(spark, small):
    keys = [r.id for r in star.sort_calendar(spark, small).select("id").collect()]
    assert len(keys) == 100_001 and keys == sorted(keys)


def test_stored_layers_hold_the_same_rows(spark, small):
    assert_same(stored.reconcile_counts(spark, small), small, stored.RECONCILE_COUNTS_SQL)


def test_fact_refuses_station_day_without_temperature(spark, odd):
    """The odd archive has known station-days whose temperature values are all NULL."""
    with pytest.raises(Exception, match="no temperature"):
        star.fact_temperatures(spark, odd).collect()
