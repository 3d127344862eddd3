"""Each query against its plain SQL statement, run on DuckDB over the same tables."""

from __future__ import annotations

import pytest

from fareline.plans import api_loads, elt, lake, trip_reports as R
from tests.conftest import assert_same_rows

CASES = [
    (R.day_trip_count, R.DAY_TRIP_COUNT_SQL),
    (R.longest_trips, R.LONGEST_TRIPS_SQL),
    (R.trips_per_zone, R.TRIPS_PER_ZONE_SQL),
    (R.quietest_pickup_zones, R.QUIETEST_ZONES_SQL),
    (R.zone_enriched_trips, R.ZONE_ENRICHED_TRIPS_SQL),
    (R.hourly_zone_revenue_batch, R.HOURLY_ZONE_REVENUE_SQL),
    (R.green_five_minute_counts, R.GREEN_FIVE_MINUTE_COUNTS_SQL),
    (R.green_hourly_tips, R.GREEN_HOURLY_TIPS_SQL),
    (R.green_sessions_global, R.GREEN_SESSIONS_GLOBAL_SQL),
    (R.green_sessions_by_zone, R.GREEN_SESSIONS_BY_ZONE_SQL),
    (R.first_trips_preview, R.FIRST_TRIPS_SQL),
    (R.out_of_month_rows, R.OUT_OF_MONTH_ROWS_SQL),
    (R.raw_trip_value_checks, R.RAW_TRIP_VALUE_CHECKS_SQL),
    (R.clean_green_trips, R.CLEAN_GREEN_TRIPS_SQL),
    (R.dedupe_trips, R.DEDUPE_TRIPS_SQL),
    (R.trips_in_closed_date_range, R.TRIPS_IN_CLOSED_RANGE_SQL),
    (lake.zone_lookup_load, lake.ZONE_LOOKUP_SQL),
    (lake.payment_lookup_seed, lake.PAYMENT_LOOKUP_SQL),
    (elt.stage_trips_window, elt.STAGE_TRIPS_WINDOW_SQL),
    (elt.staging_row_balance, elt.STAGING_ROW_BALANCE_SQL),
    (elt.stage_trips_full_refresh, elt.STAGE_TRIPS_ALL_SQL),
    (elt.daily_trips_report, elt.DAILY_REPORT_WINDOW_SQL),
    (elt.elt_window_run, elt.DAILY_REPORT_WINDOW_SQL),
    (elt.daily_report_full_refresh, elt.DAILY_REPORT_ALL_SQL),
    (elt.daily_report_vendor_label, elt.DAILY_REPORT_VENDOR_LABEL_SQL),
    (elt.staged_trips_checks, elt.STAGED_TRIPS_CHECKS_SQL),
    (elt.report_checks, elt.REPORT_CHECKS_SQL),
    (elt.primary_key_audit, elt.PRIMARY_KEY_AUDIT_SQL),
    (elt.trips_upsert_merge, elt.TRIPS_UPSERT_MERGE_SQL),
    (elt.trips_delete_insert, elt.TRIPS_DELETE_INSERT_SQL),
    (R.trip_schema_union, R.TRIP_SCHEMA_UNION_SQL),
    (R.month_range_scan, R.MONTH_RANGE_SCAN_SQL),
    (R.normalize_trip_columns, R.NORMALIZE_TRIP_COLUMNS_SQL),
    (R.table_profile, R.TABLE_PROFILE_SQL),
    (lake.ingest_trips_append, R.INGEST_TRIPS_APPEND_SQL),
    (lake.land_monthly_files, lake.LAND_MONTHLY_FILES_SQL),
    (lake.month_repartition_rewrite, lake.MONTH_REWRITE_SQL),
    (api_loads.book_docs_flat, api_loads.BOOK_DOCS_FLAT_SQL),
    (api_loads.book_edition_rows, api_loads.BOOK_EDITION_ROWS_SQL),
    (api_loads.book_child_lists, api_loads.BOOK_CHILD_LISTS_SQL),
    (api_loads.trip_api_replace_load, api_loads.TRIP_API_RECORDS_SQL),
    (api_loads.trip_api_fare_extras, api_loads.TRIP_API_FARE_EXTRAS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_statement(spark, root, duck, query, sql):
    df = query(spark, root)
    assert_same_rows(df, duck.execute(sql).fetchall())
