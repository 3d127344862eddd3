"""API loads: recorded API pages to linked tables, with a load log.

Two APIs: numbered trip pages (1, 2, ... until an empty page) and offset
pages of book search results (offsets below ``numFound``). A load reads one
run's pages, fails if a page it needs has no 200 response, normalises the
records into a parent table plus one child table per list, replaces the
tables, and appends the run to the load log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.nested import child_tables, flatten_structs
from fareline.session import job, scratch_path
from fareline.sinks import tables as T
from fareline.sources import api_pages as A
from fareline.sources.tables import read_table

LOG_COLUMNS = ["load_id", "endpoint", "pages", "records", "failed_requests", "status",
               "started_at", "finished_at"]


class PageMissing(RuntimeError):
    """A page the load needs has no successful response."""


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_pages")


@job
def api_load_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Pages that a run needs but never got, so that a repair fetches just those again."""
    return A.missing_pages(read_table(spark, root, "partial_api_pages"))


def default_run(pages: DataFrame, endpoint: str) -> str:
    """The earliest run of an endpoint (one value)."""
    row = (pages.where(F.col("endpoint") == endpoint)
           .orderBy("request_id").select("run_id").limit(1).collect())
    if not row:
        raise ValueError(f"no pages for {endpoint}")
    return row[0][0]


def load_log(pages: DataFrame) -> DataFrame:
    """One row per run: pages used, records in them, failed requests, status and times.

    A run that found nothing needs no pages and counts as loaded, with 0 records.
    """
    per_run = pages.groupBy("run_id").agg(
        F.first("endpoint").alias("endpoint"),
        F.count_if(F.col("http_status") != 200).alias("failed_requests"),
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("finished_at"))

    trips = A.trip_pages(pages.where(F.col("endpoint") == A.TRIPS_ENDPOINT))
    trip_runs = trips.groupBy("run_id").agg(
        F.count_if("used").alias("pages"),
        F.sum(F.when(F.col("used"), F.col("n_records"))).cast("bigint").alias("records"),
        F.max(F.col("first_empty") - 1).alias("_needed"))

    books = A.book_pages(pages.where(F.col("endpoint") == A.BOOKS_ENDPOINT))
    book_runs = books.groupBy("run_id").agg(
        F.count_if("used").alias("pages"),
        F.sum(F.when(F.col("used"), F.size("page.docs"))).cast("bigint").alias("records"),
        F.max(F.ceil(F.col("page.numFound") / F.col("page_limit"))).alias("_needed"))

    used = trip_runs.unionByName(book_runs)
    log = per_run.join(used, ["run_id"], "left").fillna(0, ["pages", "records"])
    status = F.when(F.col("_needed").isNotNull() & (F.col("pages") == F.col("_needed")),
                    F.lit("loaded")).otherwise(F.lit("failed"))
    return log.select(F.col("run_id").alias("load_id"), "endpoint",
                      F.col("pages").cast("bigint").alias("pages"),
                      F.col("records").cast("bigint").alias("records"),
                      F.col("failed_requests").cast("bigint").alias("failed_requests"),
                      status.alias("status"), "started_at", "finished_at")


@job
def api_load_log(spark: SparkSession, root: str) -> DataFrame:
    """The load log of every recorded run."""
    return load_log(_pages(spark, root))


def _complete_run(run: DataFrame, what: str) -> DataFrame:
    """The run's row of the load log, computed once; fails if a needed page is missing."""
    log_row = load_log(run)
    rows = log_row.collect()
    if not rows or rows[0]["status"] != "loaded":
        raise PageMissing(f"{what}: a page before the end has no successful response")
    return run.sparkSession.createDataFrame(rows, log_row.schema)


# ------------------------------------------------------------------ trips API

def trip_tables(pages: DataFrame) -> dict[str, DataFrame]:
    """Trips API records as a flat parent table and the fare-extras child table, linked by ``record_index``."""
    records = A.trip_records(pages)
    flat = flatten_structs(records.select("record_index", "record.*"))
    extras = child_tables(records.select("record_index", "record.*"), "trips", "record_index")
    child = extras["trips__fare_breakdown__extras"].select(
        F.col("parent_key").alias("record_index"), "position", "value")
    return {"trips": flat, "trips__fare_breakdown__extras": child}


@job
def load_trip_api(spark: SparkSession, root: str, run_id: str | None,
                  warehouse: str | None) -> tuple[str, str]:
    warehouse = (warehouse or scratch_path(spark, "api-warehouse")).rstrip("/")
    pages = _pages(spark, root)
    run_id = run_id or default_run(pages, A.TRIPS_ENDPOINT)
    run = A.run_pages(pages, A.TRIPS_ENDPOINT, run_id)
    log_row = _complete_run(run, f"trips run {run_id}")
    for name, df in trip_tables(run).items():
        T.replace_table(df.withColumn("_load_id", F.lit(run_id)), f"{warehouse}/{name}")
    T.append_rows(log_row.coalesce(1), f"{warehouse}/_load_log")
    return warehouse, run_id


@job
def trip_api_replace_load(spark: SparkSession, root: str, run_id: str | None = None,
                          warehouse: str | None = None) -> DataFrame:
    """Load one run of the trips API into a table, replacing the previous load."""
    warehouse, _ = load_trip_api(spark, root, run_id, warehouse)
    return spark.read.parquet(f"{warehouse}/trips").drop("record_index", "_load_id")


@job
def trip_api_fare_extras(spark: SparkSession, root: str, run_id: str | None = None,
                         warehouse: str | None = None) -> DataFrame:
    """Child table of the trips API: one row per fare_breakdown extras item."""
    warehouse, _ = load_trip_api(spark, root, run_id, warehouse)
    return spark.read.parquet(f"{warehouse}/trips__fare_breakdown__extras").drop("_load_id")


# ------------------------------------------------------------------ books API

BOOK_TABLES = ["books", "books__author_key", "books__author_name", "books__language",
               "books__ia", "books__editions__docs", "books__editions__docs__language"]
BOOK_LIST_TABLES = ["books__author_key", "books__author_name", "books__language", "books__ia",
                    "books__editions__docs__language"]


def book_tables(pages: DataFrame, load_id: str) -> dict[str, DataFrame]:
    """Book docs as the parent ``books`` table and one child table per list.

    Rows that can be parents have a ``row_id``; child rows hold it as ``parent_row_id``.
    """
    def row_id(key: str) -> Column:
        return F.sha2(F.concat_ws("\u0001", F.lit(load_id), F.col(key)), 256)

    docs = T.materialize(A.book_docs(pages).drop("run_id"), "book-docs")
    parent = flatten_structs(docs).select(
        "*", row_id("key").alias("row_id"), F.lit(load_id).alias("load_id"))
    out = {"books": parent}
    for name, rows in child_tables(docs, "books", "key").items():
        own = [row_id("key").alias("row_id")] if "key" in rows.columns else []
        out[name] = rows.select("*", *own, row_id("parent_key").alias("parent_row_id"),
                                F.lit(load_id).alias("load_id"))
    return out


@job
def book_docs_flat(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """The parent books table: one row per distinct work key, objects flattened."""
    pages = _pages(spark, root)
    run_id = run_id or default_run(pages, A.BOOKS_ENDPOINT)
    return book_tables(A.run_pages(pages, A.BOOKS_ENDPOINT, run_id), run_id)["books"]


@job
def book_child_lists(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Every scalar-list child table of the book docs, one row per list item."""
    pages = _pages(spark, root)
    run_id = run_id or default_run(pages, A.BOOKS_ENDPOINT)
    tables = book_tables(A.run_pages(pages, A.BOOKS_ENDPOINT, run_id), run_id)
    parts = [tables[name].select(F.lit(name).alias("table_name"), "parent_key", "position",
                                 F.col("value").cast("string").alias("value"))
             for name in BOOK_LIST_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@job
def book_edition_rows(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """The nested editions child table: one row per edition document of each book."""
    pages = _pages(spark, root)
    run_id = run_id or default_run(pages, A.BOOKS_ENDPOINT)
    tables = book_tables(A.run_pages(pages, A.BOOKS_ENDPOINT, run_id), run_id)
    return tables["books__editions__docs"].select("parent_key", "position", "key", "title")


@job
def book_api_to_tables(spark: SparkSession, root: str, run_id: str | None = None,
                       warehouse: str | None = None) -> DataFrame:
    """Load one book-search run as linked tables (replacing earlier loads); row counts."""
    warehouse = (warehouse or scratch_path(spark, "api-warehouse")).rstrip("/")
    pages = _pages(spark, root)
    run_id = run_id or default_run(pages, A.BOOKS_ENDPOINT)
    run = A.run_pages(pages, A.BOOKS_ENDPOINT, run_id)
    log_row = _complete_run(run, f"books run {run_id}")
    tables = book_tables(run, run_id)
    rows = F.count(F.lit(1)).alias("rows")
    counts = [(name, T.replace_table(tables[name], f"{warehouse}/{name}", measures=[rows])["rows"])
              for name in BOOK_TABLES]
    T.append_rows(log_row.coalesce(1), f"{warehouse}/_load_log")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# ---------------------------------------------------------------- SQL statements
# Plain SQL statements of the API tables for the earliest run of each endpoint,
# over the recorded requests; the test suite runs them on DuckDB.

BOOK_DOCS_SQL = """
WITH run AS (SELECT run_id FROM api_pages WHERE endpoint = '/search.json'
             ORDER BY request_id LIMIT 1),
best AS (SELECT p.* FROM api_pages p JOIN run USING (run_id)
         WHERE p.endpoint = '/search.json' AND p.http_status = 200
         QUALIFY row_number() OVER (PARTITION BY p.page_offset ORDER BY p.request_id) = 1),
pages AS (SELECT run_id, page_offset, CAST(json_extract(body, '$.numFound') AS BIGINT) AS nf,
                 CAST(json_extract(body, '$.docs') AS JSON[]) AS docs FROM best),
d AS (SELECT run_id, page_offset, unnest(docs) AS doc, unnest(range(len(docs))) AS pos
      FROM pages WHERE page_offset < nf)
SELECT run_id, json_extract_string(doc, '$.key') AS key, doc FROM d
WHERE json_extract_string(doc, '$.key') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY json_extract_string(doc, '$.key')
                           ORDER BY page_offset, pos) = 1
"""

BOOK_DOCS_FLAT_SQL = f"""
SELECT key, json_extract_string(doc, '$.title') AS title,
       CAST(json_extract(doc, '$.first_publish_year') AS BIGINT) AS first_publish_year,
       CAST(json_extract(doc, '$.editions.numFound') AS BIGINT) AS editions__num_found,
       CAST(json_extract(doc, '$.editions.start') AS BIGINT) AS editions__start,
       CAST(json_extract(doc, '$.editions.numFoundExact') AS BOOLEAN) AS editions__num_found_exact,
       sha256(run_id || chr(1) || key) AS row_id, run_id AS load_id
FROM ({BOOK_DOCS_SQL})
"""

_EDITIONS = f"""
SELECT parent_key, pos AS position, ed
FROM (SELECT parent_key, unnest(eds) AS ed, unnest(range(len(eds))) AS pos
      FROM (SELECT key AS parent_key, CAST(json_extract(doc, '$.editions.docs') AS JSON[]) AS eds
            FROM ({BOOK_DOCS_SQL}))
      WHERE eds IS NOT NULL)
"""

BOOK_EDITION_ROWS_SQL = f"""
SELECT parent_key, position, json_extract_string(ed, '$.key') AS key,
       json_extract_string(ed, '$.title') AS title
FROM ({_EDITIONS})
"""


def _list_items(table: str, parent: str, items: str, source: str) -> str:
    return f"""
SELECT '{table}' AS table_name, parent_key, pos AS position, value
FROM (SELECT parent_key, unnest(vals) AS value, unnest(range(len(vals))) AS pos
      FROM (SELECT {parent} AS parent_key, CAST(json_extract({items}) AS VARCHAR[]) AS vals
            FROM ({source}))
      WHERE vals IS NOT NULL)"""


BOOK_CHILD_LISTS_SQL = "\nUNION ALL\n".join(
    [_list_items(f"books__{f}", "key", f"doc, '$.{f}'", BOOK_DOCS_SQL)
     for f in ("author_key", "author_name", "language", "ia")]
    + [_list_items("books__editions__docs__language", "json_extract_string(ed, '$.key')",
                   "ed, '$.language'", _EDITIONS)])

_TRIP_RECORDS = """
WITH run AS (SELECT run_id FROM api_pages WHERE endpoint = '/v1/trips'
             ORDER BY request_id LIMIT 1),
best AS (SELECT p.* FROM api_pages p JOIN run USING (run_id)
         WHERE p.endpoint = '/v1/trips' AND p.http_status = 200
         QUALIFY row_number() OVER (PARTITION BY p.page_number ORDER BY p.request_id) = 1),
ends AS (SELECT MIN(page_number) AS first_empty FROM best WHERE json_array_length(body) = 0),
used AS (SELECT page_number, CAST(body AS JSON[]) AS recs,
                COALESCE(SUM(json_array_length(body)) OVER (
                  ORDER BY page_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
         FROM best, ends WHERE first_empty IS NULL OR page_number < first_empty)
SELECT off + pos AS record_index, rec
FROM (SELECT off, unnest(recs) AS rec, unnest(range(len(recs))) AS pos FROM used)
"""

TRIP_API_RECORDS_SQL = f"""
SELECT json_extract_string(rec, '$.vendor_name') AS vendor_name,
       json_extract_string(rec, '$.Trip_Pickup_DateTime') AS trip_pickup_date_time,
       json_extract_string(rec, '$.Trip_Dropoff_DateTime') AS trip_dropoff_date_time,
       CAST(json_extract(rec, '$.Passenger_Count') AS BIGINT) AS passenger_count,
       CAST(json_extract(rec, '$.Trip_Distance') AS DOUBLE) AS trip_distance,
       CAST(json_extract(rec, '$.Start_Lon') AS DOUBLE) AS start_lon,
       CAST(json_extract(rec, '$.Start_Lat') AS DOUBLE) AS start_lat,
       json_extract_string(rec, '$.Rate_Code') AS rate_code,
       json_extract_string(rec, '$.store_and_forward') AS store_and_forward,
       CAST(json_extract(rec, '$.End_Lon') AS DOUBLE) AS end_lon,
       CAST(json_extract(rec, '$.End_Lat') AS DOUBLE) AS end_lat,
       json_extract_string(rec, '$.Payment_Type') AS payment_type,
       CAST(json_extract(rec, '$.Fare_Amt') AS DOUBLE) AS fare_amt,
       CAST(json_extract(rec, '$.surcharge') AS DOUBLE) AS surcharge,
       CAST(json_extract(rec, '$.mta_tax') AS DOUBLE) AS mta_tax,
       CAST(json_extract(rec, '$.Tip_Amt') AS DOUBLE) AS tip_amt,
       CAST(json_extract(rec, '$.Tolls_Amt') AS DOUBLE) AS tolls_amt,
       CAST(json_extract(rec, '$.Total_Amt') AS DOUBLE) AS total_amt,
       CAST(json_extract(rec, '$.fare_breakdown.base') AS DOUBLE) AS fare_breakdown__base
FROM ({_TRIP_RECORDS})
"""

TRIP_API_FARE_EXTRAS_SQL = f"""
SELECT record_index, pos AS position, value
FROM (SELECT record_index, unnest(vals) AS value, unnest(range(len(vals))) AS pos
      FROM (SELECT record_index,
                   CAST(json_extract(rec, '$.fare_breakdown.extras') AS DOUBLE[]) AS vals
            FROM ({_TRIP_RECORDS}))
      WHERE vals IS NOT NULL)
"""
