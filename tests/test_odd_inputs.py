"""Bad and missing values are set aside or skipped; they end no job and lose no link.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from fareline.plans import api_loads, trip_reports
from fareline.session import scratch_path
from fareline.sources import api_pages as A
from fareline.sources.tables import read_csv_positional
from fareline.streaming import jobs
from fareline.streaming import messages as M

LINE = "{vendor},2021-01-05 10:00:00,2021-01-05 10:10:00,1,2.5,1,N,161,162,1,10,0,0.5,1,0,0.3,12,2.5"
AT = dt.datetime(2024, 3, 5, 12)


def _export(spark, *vendors):
    name = "yellow_tripdata_2021-01-000.csv.gz"
    lines = ["header", *(LINE.format(vendor=v) for v in vendors)]
    root = scratch_path(spark, "made-up-lines")
    (spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(lines)],
                           "source_file string, line_number bigint, line string")
     .write.parquet(f"{root}/trip_csv_lines.parquet"))
    return root


def _messages(spark, *values):
    return spark.createDataFrame(
        [(M.RIDES, 0, i, AT, bytearray(v.encode())) for i, v in enumerate(values)],
        "topic string, kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp, value binary")


def _ride(**changes):
    return json.dumps({"PULocationID": 1, "DOLocationID": 2, "trip_distance": 1.5, "total_amount": 10.0,
                       "tpep_pickup_datetime": 1_709_640_000_000} | changes)


def test_only_one_whole_json_object_is_a_message(spark):
    good = _ride()
    values = [good, good + " tail", good + good, f"{good}, {good}", good.replace('"', "'"), "﻿" + good,
              good[:-1], f"[{good}]", "null", "", f" {good}\n", _ride(total_amount=float("nan"))]
    status = [r["status"] for r in M.classify(_messages(spark, *values)).orderBy("kafka_offset").collect()]
    assert status == ["ok"] + ["not_json"] * 9 + ["ok", "ok"]


def test_huge_values_end_no_stream(spark):
    values = _messages(spark, _ride(), _ride(tpep_pickup_datetime=9 * 10**18), _ride(total_amount=1e300))
    decoded = M.decode(values, M.RIDES).withColumn("_event_us", F.unix_micros("event_time"))
    assert decoded.count() == 2
    table = jobs.tumbling_table(jobs.tumbling_state(decoded, jobs.HOURLY_REVENUE), jobs.HOURLY_REVENUE)
    assert [r["total_revenue"] for r in table.collect()] == [1e300]


PAGES = ("request_id bigint, run_id string, endpoint string, query string, page_number int, page_offset int, "
         "page_limit int, http_status int, fetched_at timestamp, body string")


def _api(spark, *rows):
    root = scratch_path(spark, "made-up-pages")
    spark.createDataFrame(list(rows), PAGES).write.parquet(f"{root}/api_pages.parquet")
    return root


def test_empty_api_results_are_loaded_runs(spark):
    none = json.dumps({"numFound": 0, "start": 0, "docs": []})
    root = _api(spark, (1, "books", A.BOOKS_ENDPOINT, "q", None, 0, 100, 200, AT, none),
                (2, "trips", A.TRIPS_ENDPOINT, None, 1, None, 1000, 200, AT, "[]"),
                (3, "failed", A.BOOKS_ENDPOINT, "q", None, 0, 100, 500, AT, "error"))
    log = {r["load_id"]: (r["status"], r["pages"], r["records"]) for r in api_loads.api_load_log(spark, root).collect()}
    assert log == {"books": ("loaded", 0, 0), "trips": ("loaded", 0, 0), "failed": ("failed", 0, 0)}
    assert [r["row_count"] for r in api_loads.book_api_to_tables(spark, root).collect()] == [0] * 7
    assert api_loads.trip_api_replace_load(spark, root).count() == 0


def test_child_rows_join_to_one_parent(spark, root):
    warehouse = scratch_path(spark, "linked-tables")
    api_loads.book_api_to_tables(spark, root, warehouse=warehouse)
    api_loads.trip_api_replace_load(spark, root, warehouse=warehouse)
    for parent, child, key, link in [
            ("books", "books__author_key", "row_id", "parent_row_id"),
            ("books", "books__editions__docs", "row_id", "parent_row_id"),
            ("books__editions__docs", "books__editions__docs__language", "row_id", "parent_row_id"),
            ("trips", "trips__fare_breakdown__extras", "record_index", "record_index")]:
        parents = spark.read.parquet(f"{warehouse}/{parent}").select(F.col(key).alias("_key"))
        children = spark.read.parquet(f"{warehouse}/{child}")
        assert children.join(parents, F.col(link) == F.col("_key")).count() == children.count() > 0


def test_window_backfill_updates_its_table(spark, root):
    table = scratch_path(spark, "window-table")
    first = trip_reports.green_five_minute_counts(spark, root, table)
    rows = {tuple(r) for r in first.collect()}
    start, zone, trips = min((r for r in rows if r[1] is not None), key=lambda r: r[:2])
    made_up = spark.createDataFrame([(start, zone, trips + 5), (start, 9999, 1)], first.schema)
    changed = {tuple(r) for r in trip_reports.upsert_windows(made_up, table).collect()}
    assert changed == rows - {(start, zone, trips)} | {(start, zone, trips + 5), (start, 9999, 1)}
    again = {tuple(r) for r in trip_reports.green_five_minute_counts(spark, root, table).collect()}
    assert again == rows | {(start, 9999, 1)}


def test_positional_csv_reads_every_null_token(spark):
    path = scratch_path(spark, "made-up-csv")
    spark.createDataFrame([("a,b",), ("1,x",), ("N/A,",), ("-,y",)], "value string").coalesce(1).write.text(path)
    rows = read_csv_positional(spark, path, "a int, b string", ("", "N/A", "-")).collect()
    assert [tuple(r) for r in rows] == [(1, "x"), (None, None), (None, "y")]
