"""Batch reports over the raw trip tables.

Each job takes the session and the folder holding the input tables and returns
a lazy DataFrame. Lookups are broadcast after a size check; aggregates run
with partial (map-side) aggregation, so hot pickup zones collapse before the
shuffle; top-k reports use ``orderBy(...).limit(k)``, which Spark plans as a
bounded per-task top-k rather than a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.session import job, scratch_path
from fareline.sinks import tables as T
from fareline.functions.columns import duration_hours, ntz_literal
from fareline.operators import checks as C
from fareline.operators.trips import (
    canonical_trips, clean_green_fields, dedupe, enrich_zones, staging_trips,
)
from fareline.operators.windows import gap_sessions, tumbling_counts
from fareline.sources.tables import (
    PICKUP, read_table, report_missing, scan_month_range, union_by_name,
)


def _yellow(spark, root):
    return read_table(spark, root, "yellow_trips")


def _green(spark, root):
    return read_table(spark, root, "green_trips")


def _ranked(df: DataFrame, order, k: int, name: str, cast: str = "int") -> DataFrame:
    """First k rows in a total order, numbered from 1 (top-k, then a k-row window)."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(name, F.row_number().over(w).cast(cast))


@job
def day_trip_count(spark: SparkSession, root: str, day: str | None = "2024-06-15") -> DataFrame:
    """Yellow trips picked up on one calendar day (all trips when ``day`` is None); one row."""
    trips = _yellow(spark, root)
    if day is not None:
        start = ntz_literal(day)
        trips = trips.where((F.col("tpep_pickup_datetime") >= start)
                            & (F.col("tpep_pickup_datetime") < start + F.expr("INTERVAL 1 DAY")))
    return trips.agg(F.count(F.lit(1)).alias("trip_count"))


@job
def longest_trips(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k yellow trips with the longest duration in hours (whole epoch seconds)."""
    cols = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
            "trip_distance", "total_amount"]
    trips = _yellow(spark, root).select(
        *cols, duration_hours("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("duration_hours"))
    order = [F.col("duration_hours").desc(), "tpep_pickup_datetime", "PULocationID",
             "DOLocationID", "trip_distance", "total_amount"]
    return _ranked(trips, order, k, "rank").select("rank", *cols, "duration_hours")


@job
def trips_per_zone(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips per pickup zone name; unmatched ids and null names form one null group."""
    zones = read_table(spark, root, "taxi_zones")
    trips = _yellow(spark, root).select("PULocationID")
    return (enrich_zones(trips, zones).groupBy("Zone")
            .agg(F.count(F.lit(1)).alias("total_trips")))


@job
def quietest_pickup_zones(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k pickup zones with the fewest trips; ties by name, null name last."""
    counts = trips_per_zone(spark, root)
    order = [F.col("total_trips").asc(), F.col("Zone").asc_nulls_last()]
    return _ranked(counts, order, k, "rank").select("rank", "Zone", "total_trips")


@job
def zone_enriched_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every yellow trip with its pickup zone, borough and service zone (null when unknown)."""
    return enrich_zones(_yellow(spark, root), read_table(spark, root, "taxi_zones"))


@job
def hourly_zone_revenue_batch(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per pickup zone per clock hour over all yellow trips."""
    return tumbling_counts(_yellow(spark, root), "tpep_pickup_datetime", 3600, "PULocationID",
                           sums={"total_revenue": "total_amount"})


def upsert_windows(windows: DataFrame, path: str) -> DataFrame:
    """Upsert windows by start and pickup zone into the table at ``path``; returns the table.

    The table is partitioned by month, so only the months of ``windows`` are rewritten.
    """
    rows = windows.withColumn("month", F.date_format("window_start", "yyyy-MM"))
    T.merge_upsert(rows, path, ["window_start", "PULocationID"], "month")
    return windows.sparkSession.read.schema(rows.schema).parquet(path).select(*windows.columns)


@job
def green_five_minute_counts(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Trips per pickup zone per epoch-aligned five-minute window of green pickups, as a table."""
    counts = tumbling_counts(_green(spark, root), "lpep_pickup_datetime", 300, "PULocationID")
    return upsert_windows(counts, table or scratch_path(spark, "green-five-minute-counts"))


@job
def green_hourly_tips(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Tip totals per pickup zone per clock hour of green pickups, as a table."""
    tips = tumbling_counts(_green(spark, root), "lpep_pickup_datetime", 3600, "PULocationID",
                           sums={"total_tip": "tip_amount"}, count_as=None)
    return upsert_windows(tips, table or scratch_path(spark, "green-hourly-tips"))


@job
def green_sessions_global(spark: SparkSession, root: str, gap_seconds: int = 300) -> DataFrame:
    """Gap sessions over all green pickups regardless of zone; trips per zone in each."""
    return gap_sessions(_green(spark, root), "lpep_pickup_datetime", "PULocationID",
                        gap_seconds, per_key=False)


@job
def green_sessions_by_zone(spark: SparkSession, root: str, gap_seconds: int = 300) -> DataFrame:
    """Gap sessions of green pickups computed separately per pickup zone."""
    return gap_sessions(_green(spark, root), "lpep_pickup_datetime", "PULocationID",
                        gap_seconds, per_key=True)


@job
def first_trips_preview(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The first n yellow trips in a stated total order, numbered from 1."""
    cols = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
            "trip_distance", "total_amount"]
    trips = _yellow(spark, root).select(*cols)
    return _ranked(trips, cols, n, "row_num", cast="bigint").select("row_num", *cols)


@job
def clean_green_trips(spark: SparkSession, root: str) -> DataFrame:
    """Green trips with publish-safe values (see ``clean_green_fields``)."""
    return clean_green_fields(_green(spark, root))


@job
def table_profile(spark: SparkSession, root: str,
                  tables: tuple[str, ...] = ("yellow_trips", "green_trips")) -> DataFrame:
    """Per table and column: Spark SQL type, row count and non-null count (NaN counts)."""
    parts = []
    for name in tables:
        df = read_table(spark, root, name)
        fields = df.schema.fields
        wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
        rows = F.array(*[
            F.struct(F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                     F.col(f"_nn{i}").alias("non_null_count"))
            for i, f in enumerate(fields)])
        parts.append(wide.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"),
                                 F.inline(rows)))
    out = union_by_name(parts)
    return out.select("table_name", "column_name", "data_type", "row_count", "non_null_count")


@job
def out_of_month_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly file: rows, and rows picked up before or after the file's month."""
    parts = []
    for taxi_type, table in (("yellow", "yellow_trips"), ("green", "green_trips")):
        df = read_table(spark, root, table).select("source_file",
                                                   F.col(PICKUP[taxi_type]).alias("pickup"))
        parts.append(df)
    rows = union_by_name(parts)
    month_start = F.to_date(F.concat(F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1),
                                     F.lit("-01")))
    rows = rows.withColumn("_ms", month_start.cast("timestamp_ntz")).withColumn(
        "_next", F.add_months(month_start, 1).cast("timestamp_ntz"))
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("pickup") < F.col("_ms")).alias("early_rows"),
        F.count_if(F.col("pickup") >= F.col("_next")).alias("late_rows"))


@job
def raw_trip_value_checks(spark: SparkSession, root: str) -> DataFrame:
    """Column checks over raw yellow trips in one aggregate pass."""
    checks = [
        C.not_null("VendorID"), C.not_null("passenger_count"),
        C.non_negative("fare_amount"), C.non_negative("total_amount"),
        C.positive("trip_distance"),
        C.accepted_values("payment_type", range(0, 7)),
        C.accepted_values("store_and_fwd_flag", ["Y", "N"]),
    ]
    return C.run_checks(_yellow(spark, root), checks)


@job
def trip_schema_union(spark: SparkSession, root: str) -> DataFrame:
    """All rows of both layouts unioned by name, tagged with taxi type."""
    parts = [df.select(F.lit(t).alias("taxi_type"), *df.columns)
             for t, df in (("yellow", _yellow(spark, root)), ("green", _green(spark, root)))]
    return union_by_name(parts)


@job
def month_range_scan(spark: SparkSession, root: str, start: str = "2024-11-15",
                     end: str = "2025-02-10") -> DataFrame:
    """Rows of every monthly file of both types in a month range; missing months are logged."""
    scan = scan_month_range(spark, root, start, end)
    report_missing(scan.missing_months, "month_range_scan")
    return scan.rows


@job
def normalize_trip_columns(spark: SparkSession, root: str) -> DataFrame:
    """Both layouts on the canonical snake_case schema, repeats kept."""
    return canonical_trips(_yellow(spark, root), "yellow").unionByName(
        canonical_trips(_green(spark, root), "green"))


@job
def dedupe_trips(spark: SparkSession, root: str) -> DataFrame:
    """One deterministic survivor per pickup, dropoff, vendor and distance across both types."""
    survivors = dedupe(staging_trips(_yellow(spark, root), _green(spark, root)))
    return survivors.select("pickup_datetime", "dropoff_datetime", "vendor_id", "trip_distance",
                            "taxi_type", "fare_amount", "passenger_count", "payment_type")


@job
def trips_in_closed_date_range(spark: SparkSession, root: str, start: str = "2024-03-01",
                               end: str = "2024-03-31") -> DataFrame:
    """Normalised trips with start 00:00 <= pickup <= end 00:00 (the original closed bound)."""
    trips = staging_trips(_yellow(spark, root), _green(spark, root))
    return trips.where(F.col("pickup_datetime").between(ntz_literal(start), ntz_literal(end)))


# ---------------------------------------------------------------- SQL statements
# Plain SQL statements of the reports above, over tables named as the inputs;
# the test suite runs them on DuckDB and compares results.

DAY_TRIP_COUNT_SQL = """
SELECT COUNT(*) AS trip_count FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-06-15 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2024-06-16 00:00:00'
"""

LONGEST_TRIPS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY duration_hours DESC, tpep_pickup_datetime, PULocationID,
                                 DOLocationID, trip_distance, total_amount) AS INTEGER) AS rank,
         tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance,
         total_amount, duration_hours
  FROM (SELECT *, (floor(epoch_us(tpep_dropoff_datetime) / 1000000.0)
                   - floor(epoch_us(tpep_pickup_datetime) / 1000000.0)) / 3600.0 AS duration_hours
        FROM yellow_trips))
WHERE rank <= 20
"""

TRIPS_PER_ZONE_SQL = """
SELECT z.Zone AS Zone, COUNT(*) AS total_trips
FROM yellow_trips t LEFT JOIN taxi_zones z ON CAST(t.PULocationID AS BIGINT) = z.LocationID
GROUP BY z.Zone
"""

QUIETEST_ZONES_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_trips, Zone NULLS LAST) AS INTEGER) AS rank,
         Zone, total_trips
  FROM (""" + TRIPS_PER_ZONE_SQL + """))
WHERE rank <= 5
"""

ZONE_ENRICHED_TRIPS_SQL = """
SELECT t.*, z.Borough, z.Zone, z.service_zone
FROM yellow_trips t LEFT JOIN taxi_zones z ON CAST(t.PULocationID AS BIGINT) = z.LocationID
"""

HOURLY_ZONE_REVENUE_SQL = f"""
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, PULocationID,
       COUNT(*) AS num_trips, SUM(total_amount) AS total_revenue
FROM yellow_trips GROUP BY 1, 2
"""

GREEN_FIVE_MINUTE_COUNTS_SQL = """
SELECT make_timestamp(CAST(floor(epoch_us(lpep_pickup_datetime) / 300000000.0) AS BIGINT)
                      * 300000000) AS window_start,
       PULocationID, COUNT(*) AS num_trips
FROM green_trips GROUP BY 1, 2
"""

GREEN_HOURLY_TIPS_SQL = f"""
SELECT date_trunc('hour', lpep_pickup_datetime) AS window_start, PULocationID,
       SUM(tip_amount) AS total_tip
FROM green_trips GROUP BY 1, 2
"""

GREEN_SESSIONS_GLOBAL_SQL = """
WITH o AS (
  SELECT lpep_pickup_datetime AS t, PULocationID,
         CASE WHEN lag(lpep_pickup_datetime) OVER w IS NULL
                OR lpep_pickup_datetime - lag(lpep_pickup_datetime) OVER w > INTERVAL 5 MINUTE
              THEN 1 ELSE 0 END AS starts
  FROM green_trips WINDOW w AS (ORDER BY lpep_pickup_datetime)),
g AS (SELECT t, PULocationID,
             SUM(starts) OVER (ORDER BY t, starts DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM o),
b AS (SELECT sid, MIN(t) AS ws, MAX(t) + INTERVAL 5 MINUTE AS we FROM g GROUP BY sid)
SELECT b.ws AS window_start, b.we AS window_end, g.PULocationID, COUNT(*) AS num_trips
FROM g JOIN b ON g.sid = b.sid GROUP BY 1, 2, 3
"""

GREEN_SESSIONS_BY_ZONE_SQL = """
WITH o AS (
  SELECT lpep_pickup_datetime AS t, PULocationID,
         CASE WHEN lag(lpep_pickup_datetime) OVER w IS NULL
                OR lpep_pickup_datetime - lag(lpep_pickup_datetime) OVER w > INTERVAL 5 MINUTE
              THEN 1 ELSE 0 END AS starts
  FROM green_trips WINDOW w AS (PARTITION BY PULocationID ORDER BY lpep_pickup_datetime)),
g AS (SELECT t, PULocationID,
             SUM(starts) OVER (PARTITION BY PULocationID ORDER BY t, starts DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM o),
b AS (SELECT PULocationID, sid, MIN(t) AS ws, MAX(t) + INTERVAL 5 MINUTE AS we, COUNT(*) AS n
      FROM g GROUP BY PULocationID, sid)
SELECT ws AS window_start, we AS window_end, PULocationID, n AS num_trips FROM b
"""

FIRST_TRIPS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID,
                                 DOLocationID, trip_distance, total_amount) AS BIGINT) AS row_num,
         tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance,
         total_amount
  FROM yellow_trips)
WHERE row_num <= 1000
"""

OUT_OF_MONTH_ROWS_SQL = """
SELECT source_file, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE pickup < ms) AS early_rows,
       COUNT(*) FILTER (WHERE pickup >= ms + INTERVAL 1 MONTH) AS late_rows
FROM (SELECT source_file, tpep_pickup_datetime AS pickup,
             CAST(regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) || '-01' AS TIMESTAMP) AS ms
      FROM yellow_trips
      UNION ALL
      SELECT source_file, lpep_pickup_datetime,
             CAST(regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) || '-01' AS TIMESTAMP)
      FROM green_trips)
GROUP BY source_file
"""

RAW_TRIP_VALUE_CHECKS_SQL = """
WITH a AS (
  SELECT COUNT(*) FILTER (WHERE VendorID IS NULL) AS v1,
         COUNT(*) FILTER (WHERE passenger_count IS NULL) AS v2,
         COUNT(*) FILTER (WHERE fare_amount < 0) AS v3,
         COUNT(*) FILTER (WHERE total_amount < 0) AS v4,
         COUNT(*) FILTER (WHERE trip_distance <= 0) AS v5,
         COUNT(*) FILTER (WHERE payment_type NOT IN (0, 1, 2, 3, 4, 5, 6)) AS v6,
         COUNT(*) FILTER (WHERE store_and_fwd_flag NOT IN ('Y', 'N')) AS v7
  FROM yellow_trips)
SELECT 'not_null' AS "check", 'VendorID' AS "column", v1 AS violations, v1 = 0 AS passed FROM a
UNION ALL SELECT 'not_null', 'passenger_count', v2, v2 = 0 FROM a
UNION ALL SELECT 'non_negative', 'fare_amount', v3, v3 = 0 FROM a
UNION ALL SELECT 'non_negative', 'total_amount', v4, v4 = 0 FROM a
UNION ALL SELECT 'positive', 'trip_distance', v5, v5 = 0 FROM a
UNION ALL SELECT 'accepted_values', 'payment_type', v6, v6 = 0 FROM a
UNION ALL SELECT 'accepted_values', 'store_and_fwd_flag', v7, v7 = 0 FROM a
"""


def _clean_int(col: str, default: int) -> str:
    return (f"CASE WHEN {col} IS NULL OR isnan({col}) OR isinf({col}) THEN {default} "
            f"ELSE CAST(trunc({col}) AS INTEGER) END")


def _clean_double(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR isnan({col}) OR isinf({col}) THEN 0.0 ELSE {col} END"


CLEAN_GREEN_TRIPS_SQL = f"""
SELECT strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_pickup_datetime,
       strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_dropoff_datetime,
       {_clean_int('CAST(PULocationID AS DOUBLE)', 0)} AS PULocationID,
       {_clean_int('CAST(DOLocationID AS DOUBLE)', 0)} AS DOLocationID,
       {_clean_int('passenger_count', 1)} AS passenger_count,
       {_clean_double('trip_distance')} AS trip_distance,
       {_clean_double('tip_amount')} AS tip_amount,
       {_clean_double('total_amount')} AS total_amount
FROM green_trips
"""

# Both layouts as staging rows (no filter), shared by the staging statements.
STAGING_ROWS_SQL = """
SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       VendorID AS vendor_id, CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance,
       fare_amount, CAST(payment_type AS INTEGER) AS payment_type, 'yellow' AS taxi_type
FROM yellow_trips
UNION ALL
SELECT lpep_pickup_datetime, lpep_dropoff_datetime, VendorID,
       CASE WHEN isnan(passenger_count) THEN NULL ELSE CAST(trunc(passenger_count) AS INTEGER) END,
       trip_distance, fare_amount,
       CASE WHEN isnan(payment_type) THEN NULL ELSE CAST(trunc(payment_type) AS INTEGER) END,
       'green'
FROM green_trips
"""

DEDUPE_TRIPS_SQL = """
SELECT pickup_datetime, dropoff_datetime, vendor_id, trip_distance, taxi_type, fare_amount,
       passenger_count, payment_type
FROM (""" + STAGING_ROWS_SQL + """)
QUALIFY row_number() OVER (PARTITION BY pickup_datetime, dropoff_datetime, vendor_id, trip_distance
                           ORDER BY taxi_type NULLS LAST, fare_amount NULLS LAST,
                                    passenger_count NULLS LAST, payment_type NULLS LAST) = 1
"""

TRIPS_IN_CLOSED_RANGE_SQL = """
SELECT * FROM (""" + STAGING_ROWS_SQL + """)
WHERE pickup_datetime BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-31 00:00:00'
"""

# Yellow and green rows unioned by name, as the month-range scan returns them.
_YELLOW_AS_UNION = """
SELECT 'yellow' AS taxi_type, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
       CAST(RatecodeID AS DOUBLE) AS RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
       CAST(payment_type AS DOUBLE) AS payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, source_file,
       CAST(NULL AS TIMESTAMP) AS lpep_pickup_datetime, CAST(NULL AS TIMESTAMP) AS lpep_dropoff_datetime,
       CAST(NULL AS DOUBLE) AS ehail_fee, CAST(NULL AS DOUBLE) AS trip_type
FROM yellow_trips"""
_GREEN_AS_UNION = """
SELECT 'green', VendorID, NULL, NULL, passenger_count, trip_distance, RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       source_file, lpep_pickup_datetime, lpep_dropoff_datetime, ehail_fee, trip_type
FROM green_trips"""

TRIP_SCHEMA_UNION_SQL = _YELLOW_AS_UNION + "\nUNION ALL\n" + _GREEN_AS_UNION

MONTH_RANGE_SCAN_SQL = f"""
SELECT * FROM ({TRIP_SCHEMA_UNION_SQL})
WHERE regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) IN ('2024-11', '2024-12', '2025-01', '2025-02')
"""


def _int_code(col: str) -> str:
    return (f"CASE WHEN isnan(CAST({col} AS DOUBLE)) OR isinf(CAST({col} AS DOUBLE)) THEN NULL "
            f"ELSE TRY_CAST(trunc(CAST({col} AS DOUBLE)) AS INTEGER) END")


NORMALIZE_TRIP_COLUMNS_SQL = f"""
SELECT 'yellow' AS taxi_type, source_file, VendorID AS vendor_id,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       {_int_code('passenger_count')} AS passenger_count, trip_distance,
       {_int_code('RatecodeID')} AS ratecode_id, store_and_fwd_flag,
       PULocationID AS pu_location_id, DOLocationID AS do_location_id,
       {_int_code('payment_type')} AS payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, CAST(NULL AS DOUBLE) AS ehail_fee, improvement_surcharge, total_amount,
       CAST(NULL AS INTEGER) AS trip_type, congestion_surcharge
FROM yellow_trips
UNION ALL
SELECT 'green', source_file, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
       {_int_code('passenger_count')}, trip_distance, {_int_code('RatecodeID')},
       store_and_fwd_flag, PULocationID, DOLocationID, {_int_code('payment_type')}, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
       {_int_code('trip_type')}, congestion_surcharge
FROM green_trips
"""

# Column names and Spark type names of the two raw layouts, in file order.
YELLOW_COLUMN_TYPES = [
    ("VendorID", "int"), ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"), ("passenger_count", "bigint"),
    ("trip_distance", "double"), ("RatecodeID", "bigint"), ("store_and_fwd_flag", "string"),
    ("PULocationID", "int"), ("DOLocationID", "int"), ("payment_type", "bigint"),
    ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"), ("tip_amount", "double"),
    ("tolls_amount", "double"), ("improvement_surcharge", "double"), ("total_amount", "double"),
    ("congestion_surcharge", "double"), ("source_file", "string"),
]
GREEN_COLUMN_TYPES = [
    ("VendorID", "int"), ("lpep_pickup_datetime", "timestamp_ntz"),
    ("lpep_dropoff_datetime", "timestamp_ntz"), ("store_and_fwd_flag", "string"),
    ("RatecodeID", "double"), ("PULocationID", "int"), ("DOLocationID", "int"),
    ("passenger_count", "double"), ("trip_distance", "double"), ("fare_amount", "double"),
    ("extra", "double"), ("mta_tax", "double"), ("tip_amount", "double"),
    ("tolls_amount", "double"), ("ehail_fee", "double"), ("improvement_surcharge", "double"),
    ("total_amount", "double"), ("payment_type", "double"), ("trip_type", "double"),
    ("congestion_surcharge", "double"), ("source_file", "string"),
]


def _profile_sql(table: str, columns) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, '{dtype}' AS data_type, "
        f"COUNT(*) AS row_count, COUNT({name}) AS non_null_count FROM {table}"
        for name, dtype in columns)


TABLE_PROFILE_SQL = (_profile_sql("yellow_trips", YELLOW_COLUMN_TYPES) + "\nUNION ALL\n"
                     + _profile_sql("green_trips", GREEN_COLUMN_TYPES))

INGEST_TRIPS_APPEND_SQL = f"""
SELECT * FROM ({TRIP_SCHEMA_UNION_SQL})
WHERE regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) = '2024-03'
"""
