"""API loads against a page-by-page Python reading of the recorded requests."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from fareline.plans import api_loads
from fareline.sources import api_pages as A


@pytest.fixture(scope="module")
def pages(root):
    return pq.read_table(f"{root}/api_pages.parquet").to_pylist()


def _first_run(pages, endpoint):
    return min((p for p in pages if p["endpoint"] == endpoint), key=lambda p: p["request_id"])["run_id"]


def _best(pages, run, endpoint, page_key):
    best = {}
    for p in pages:
        if p["run_id"] == run and p["endpoint"] == endpoint and p["http_status"] == 200:
            k = p[page_key]
            if k not in best or p["request_id"] < best[k]["request_id"]:
                best[k] = p
    return best


def book_docs(pages):
    run = _first_run(pages, A.BOOKS_ENDPOINT)
    best = _best(pages, run, A.BOOKS_ENDPOINT, "page_offset")
    docs, seen = [], set()
    for offset in sorted(best):
        page = json.loads(best[offset]["body"])
        if offset >= page["numFound"]:
            continue
        for d in page["docs"]:
            if d["key"] not in seen:
                seen.add(d["key"])
                docs.append(d)
    return run, docs


def trip_records(pages):
    run = _first_run(pages, A.TRIPS_ENDPOINT)
    best = _best(pages, run, A.TRIPS_ENDPOINT, "page_number")
    records = []
    for number in sorted(best):
        batch = json.loads(best[number]["body"])
        if not batch:
            break
        records.extend(batch)
    return records


def test_books_parent_and_children(spark, root, pages):
    run, docs = book_docs(pages)
    flat = api_loads.book_docs_flat(spark, root, run)
    rows = {r.key: r for r in flat.collect()}
    assert set(rows) == {d["key"] for d in docs}
    for d in docs:
        r = rows[d["key"]]
        assert (r.title, r.first_publish_year) == (d.get("title"), d.get("first_publish_year"))
        assert r.editions__num_found == (d.get("editions") or {}).get("numFound")
        assert r.load_id == run and r.row_id
    want = set()
    for d in docs:
        for field in ("author_key", "author_name", "language", "ia"):
            for i, v in enumerate(d.get(field) or []):
                want.add((f"books__{field}", d["key"], i, v))
        for e in (d.get("editions") or {}).get("docs") or []:
            for i, v in enumerate(e.get("language") or []):
                want.add(("books__editions__docs__language", e.get("key"), i, v))
    got = {tuple(r) for r in api_loads.book_child_lists(spark, root, run).collect()}
    assert got == want
    editions = {(d["key"], i, e.get("key"), e.get("title"))
                for d in docs for i, e in enumerate((d.get("editions") or {}).get("docs") or [])}
    assert {tuple(r) for r in api_loads.book_edition_rows(spark, root, run).collect()} == editions


def test_trip_load_and_extras(spark, root, pages, tmp_path_factory):
    records = trip_records(pages)
    warehouse = str(tmp_path_factory.mktemp("api"))
    table = api_loads.trip_api_replace_load(spark, root, None, warehouse)
    assert table.count() == len(records)
    assert sorted(r.payment_type for r in table.collect()) == sorted(
        r.get("Payment_Type") for r in records)
    extras = {(i, j, v) for i, r in enumerate(records)
              for j, v in enumerate((r.get("fare_breakdown") or {}).get("extras") or [])}
    got = {tuple(r) for r in api_loads.trip_api_fare_extras(spark, root, None, warehouse).collect()}
    assert got == extras
    again = api_loads.trip_api_replace_load(spark, root, None, warehouse)
    assert again.count() == len(records)


def test_book_tables_counts_and_reload(spark, root, pages, tmp_path_factory):
    _, docs = book_docs(pages)
    warehouse = str(tmp_path_factory.mktemp("books"))
    first = dict(api_loads.book_api_to_tables(spark, root, None, warehouse).collect())
    assert first["books"] == len(docs)
    assert set(first) == set(api_loads.BOOK_TABLES)
    second = dict(api_loads.book_api_to_tables(spark, root, None, warehouse).collect())
    assert first == second
    assert first == {name: spark.read.parquet(f"{warehouse}/{name}").count() for name in api_loads.BOOK_TABLES}
    log = spark.read.parquet(f"{warehouse}/_load_log").collect()
    assert len(log) == 2 and {r.status for r in log} == {"loaded"} and log[0].records >= len(docs)


def test_load_log(spark, root, pages):
    log = {r.load_id: r for r in api_loads.api_load_log(spark, root).collect()}
    runs = {p["run_id"] for p in pages}
    assert set(log) == runs
    for run in runs:
        rows = [p for p in pages if p["run_id"] == run]
        assert log[run].failed_requests == sum(p["http_status"] != 200 for p in rows)
        assert log[run].status == "loaded"


def test_missing_page_fails_the_load(spark, tmp_path_factory):
    # Made-up run whose page 1 only ever failed before an empty page 2.
    root = str(tmp_path_factory.mktemp("pages"))
    spark.createDataFrame(
        [(1, "r1", "/v1/trips", "page=1", 1, None, 1000, 500, None, '{"error": "x"}'),
         (2, "r1", "/v1/trips", "page=2", 2, None, 1000, 200, None, "[]")],
        "request_id bigint, run_id string, endpoint string, query string, page_number int, "
        "page_offset int, page_limit int, http_status int, fetched_at timestamp, body string",
    ).write.parquet(f"{root}/api_pages.parquet")
    with pytest.raises(api_loads.PageMissing):
        api_loads.trip_api_replace_load(spark, root, "r1", str(tmp_path_factory.mktemp("w")))
