"""Gaps of API loads, SQL checks and the history of the staged table."""

from __future__ import annotations

import collections
import json

import pyarrow.parquet as pq

from fareline.plans import api_loads, elt


def test_load_gaps_match_a_reading_of_each_run(spark, root):
    runs = collections.defaultdict(list)
    for r in pq.read_table(f"{root}/partial_api_pages.parquet").to_pylist():
        runs[r["run_id"], r["endpoint"]].append(r)
    want = set()
    for (run, endpoint), requests in runs.items():
        trips = endpoint == "/v1/trips"
        pages = collections.defaultdict(list)
        for r in sorted(requests, key=lambda r: r["request_id"]):
            pages[r["page_number"] if trips else r["page_offset"]].append(r)
        bodies = {p: json.loads(next(r["body"] for r in rs if r["http_status"] == 200))
                  for p, rs in pages.items() if any(r["http_status"] == 200 for r in rs)}
        if trips:
            needed = range(1, min((p for p, b in bodies.items() if not b), default=max(pages) + 1))
        else:
            hits = max((b["numFound"] for b in bodies.values()), default=0)
            needed = range(0, max(hits, 1), requests[0]["page_limit"])
        want |= {(run, endpoint, p, len(pages.get(p, [])), pages[p][-1]["http_status"] if p in pages else None)
                 for p in needed if p not in bodies}
    assert {tuple(r) for r in api_loads.api_load_gaps(spark, root).collect()} == want and want


def test_sql_checks_report_values(spark, root, duck):
    staged = f"({elt.STAGE_TRIPS_ALL_SQL})"
    unlabelled, reversed_trips = duck.sql(
        f"SELECT COUNT(*) FILTER (payment_type_description IS NULL), "
        f"COUNT(*) FILTER (dropoff_datetime < pickup_datetime) FROM {staged}").fetchall()[0]
    got = {r.check: (r.value, r.passed) for r in elt.custom_sql_checks(spark, root).collect()}
    assert got == {"row_count_positive": (1, True), "unreported_trips": (0, True),
                   "unlabelled_trips": (unlabelled, unlabelled == 0),
                   "reversed_trips": (reversed_trips, reversed_trips == 0)}


def test_history_follows_each_window(spark, root, duck):
    windows = [("2024-03-01", "2024-03-03"), ("2024-03-02", "2024-03-04"), ("2024-03-02", "2024-03-04")]
    counts = dict(duck.sql(f"SELECT CAST(pickup_datetime AS DATE), COUNT(*) FROM ({elt.STAGE_TRIPS_ALL_SQL}) "
                           "WHERE pickup_datetime >= '2024-03-01' AND pickup_datetime < '2024-03-04' "
                           "GROUP BY 1").fetchall())
    got = collections.defaultdict(dict)
    for r in elt.staged_trips_history(spark, root, windows).collect():
        got[r.run_number][r.pickup_date] = r.row_count
    assert got[2] == got[3] == counts
    assert got[1] == {day: n for day, n in counts.items() if day.day < 3}
