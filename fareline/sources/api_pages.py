"""Pages fetched from two HTTP APIs, as recorded per request.

Each request is a row of ``api_pages``: run, endpoint, page number or offset,
HTTP status, fetch time and body. Retried and repeated requests appear as
extra rows. For each page a load uses the 200 response with the smallest
request id; the others are ignored. Bodies are parsed with ``from_json`` on
the executors against declared record schemas (field names match exactly).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRIPS_ENDPOINT = "/v1/trips"
BOOKS_ENDPOINT = "/search.json"

# Record fields of the numbered-page trips API, in field order.
TRIP_RECORD_FIELDS = (
    "vendor_name: string, Trip_Pickup_DateTime: string, Trip_Dropoff_DateTime: string, "
    "Passenger_Count: bigint, Trip_Distance: double, Start_Lon: double, Start_Lat: double, "
    "Rate_Code: string, store_and_forward: string, End_Lon: double, End_Lat: double, "
    "Payment_Type: string, Fare_Amt: double, surcharge: double, mta_tax: double, Tip_Amt: double, "
    "Tolls_Amt: double, Total_Amt: double, fare_breakdown: struct<base: double, extras: array<double>>")

# Page schema of the offset-paginated book search API.
BOOK_PAGE_SCHEMA = (
    "numFound bigint, start bigint, numFoundExact boolean, q string, docs array<struct<"
    "key: string, title: string, author_key: array<string>, author_name: array<string>, "
    "first_publish_year: bigint, language: array<string>, ia: array<string>, "
    "editions: struct<numFound: bigint, start: bigint, numFoundExact: boolean, "
    "docs: array<struct<key: string, title: string, language: array<string>>>>>>")


def run_pages(pages: DataFrame, endpoint: str, run_id: str | None = None) -> DataFrame:
    df = pages.where(F.col("endpoint") == endpoint)
    return df.where(F.col("run_id") == run_id) if run_id is not None else df


def first_success(pages: DataFrame, page_col: str) -> DataFrame:
    """Per run and page, the 200 response with the smallest request id.

    One row per (run, page); grouped by page, so the work splits over many
    tasks however many retries a page had.
    """
    ok = pages.where(F.col("http_status") == 200)
    best = ok.groupBy("run_id", page_col).agg(F.min("request_id").alias("request_id"))
    return ok.join(best, ["run_id", page_col, "request_id"], "left_semi")


def trip_pages(pages: DataFrame) -> DataFrame:
    """Trips pages with a 200 response; ``used`` are those before the first empty page.

    Adds ``n_records`` and ``first_empty`` (per run). Pages without a 200
    response are absent; callers compare the count with ``first_empty - 1``.
    """
    ok = first_success(pages, "page_number").withColumn("n_records", F.json_array_length("body"))
    empties = (ok.where("n_records = 0").groupBy("run_id")
               .agg(F.min("page_number").alias("first_empty")))
    return ok.join(empties, ["run_id"], "left").withColumn(
        "used", F.col("first_empty").isNull() | (F.col("page_number") < F.col("first_empty")))


def trip_records(pages: DataFrame) -> DataFrame:
    """Records of the used trip pages with their 0-based index across pages, in page order.

    The page offsets come from a running sum over page numbers and record counts
    only; bodies stay spread over the tasks.
    """
    used = trip_pages(pages).where("used")
    w = (Window.partitionBy("run_id").orderBy("page_number")
         .rowsBetween(Window.unboundedPreceding, -1))
    offsets = used.select("run_id", "page_number",
                          F.coalesce(F.sum("n_records").over(w), F.lit(0)).alias("_offset"))
    parsed = used.join(offsets, ["run_id", "page_number"]).select("run_id", "page_number", "_offset",
                         F.posexplode(F.from_json("body", f"array<struct<{TRIP_RECORD_FIELDS}>>"))
                         .alias("_pos", "record"))
    return parsed.select("run_id", "page_number",
                         (F.col("_offset") + F.col("_pos")).cast("bigint").alias("record_index"),
                         "record")


def book_pages(pages: DataFrame) -> DataFrame:
    """Per offset the first 200 response, parsed; ``used`` are the offsets below numFound."""
    ok = first_success(pages, "page_offset").withColumn(
        "page", F.from_json("body", BOOK_PAGE_SCHEMA))
    return ok.withColumn("used", F.col("page_offset") < F.col("page.numFound"))


def book_docs(pages: DataFrame) -> DataFrame:
    """Distinct book docs of the used pages: a repeated key keeps its first
    occurrence by page offset and position in the page."""
    used = book_pages(pages).where("used")
    docs = used.select("run_id", "page_offset", F.posexplode("page.docs").alias("_pos", "doc"))
    # (page_offset, position) is unique within a run, so the minimum struct picks
    # the first occurrence; one aggregate, no join back.
    first = docs.groupBy("run_id", F.col("doc.key").alias("_key")).agg(
        F.min(F.struct("page_offset", "_pos", "doc")).alias("_first"))
    return first.where(F.col("_key").isNotNull()).select("run_id", "_first.doc.*")


def missing_pages(pages: DataFrame) -> DataFrame:
    """Pages that a run needs but has no 200 response for, with the requests made for them.

    A trips run needs its pages before the first empty one, or up to the last requested
    when none is empty; a search needs the offsets below its number of hits, and always 0.
    Responses shrink to their record count before the shuffle, so bodies do not travel.
    """
    trips = F.col("endpoint") == TRIPS_ENDPOINT
    ok = F.col("http_status") == 200
    size = F.when(trips, F.json_array_length("body")).otherwise(
        F.get_json_object("body", "$.numFound").try_cast("bigint"))
    requested = (pages.where(F.col("endpoint").isin(TRIPS_ENDPOINT, BOOKS_ENDPOINT))
                 .select("run_id", "endpoint", "request_id", "http_status", "page_limit", ok.alias("ok"),
                         F.when(trips, F.col("page_number")).otherwise(F.col("page_offset")).alias("page"),
                         F.when(ok, size).alias("size"))
                 .groupBy("run_id", "endpoint", "page")
                 .agg(F.count(F.lit(1)).alias("attempts"), F.max("ok").alias("ok"),
                      F.max_by("http_status", "request_id").alias("last_status"),
                      F.min_by("size", F.when(F.col("ok"), F.col("request_id"))).alias("size"),
                      F.max("page_limit").alias("page_limit")))
    runs = requested.groupBy("run_id", "endpoint").agg(
        F.min(F.when(F.col("size") == 0, F.col("page"))).alias("first_empty"), F.max("page").alias("last_page"),
        F.max("size").alias("hits"), F.max("page_limit").alias("page_limit"))
    last = F.coalesce(F.col("first_empty") - 1, F.col("last_page"))
    last_offset = F.greatest(F.coalesce("hits", F.lit(0)) - 1, F.lit(0)).cast("int")
    needed = F.when(trips, F.when(last >= 1, F.sequence(F.lit(1), last))).otherwise(
        F.sequence(F.lit(0), last_offset, F.col("page_limit")))
    return (runs.select("run_id", "endpoint", F.explode(needed).alias("page"))
            .join(requested.drop("page_limit", "size"), ["run_id", "endpoint", "page"], "left")
            .where(~F.coalesce("ok", F.lit(False)))
            .select("run_id", "endpoint", "page", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                    "last_status"))
