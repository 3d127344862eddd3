"""Incremental ELT: raw trips -> staged trips -> daily report, with checks.

Layers are Parquet tables below a warehouse folder:

* ``ingestion`` - raw monthly rows of both layouts, appended per run;
* ``staged_trips`` - clean, deduplicated, payment-labelled trips,
  partitioned by pickup date so a run window replaces only its days;
* ``trips_report`` - trips, fare total and average distance per pickup date,
  taxi type and payment description; it grows with days, not trips, so it is
  one small table rewritten as a whole;
* ``check_results`` - every check outcome, appended per run.

Run windows are half-open ``[start, end)`` on pickup time. Staging and report
replace exactly the window's days, so rerunning a window changes nothing and
adjacent windows equal one run over their union.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.columns import ntz_literal
from fareline.operators import checks as C
from fareline.operators.trips import dedupe, label_payment, staging_trips
from fareline.plans.trip_reports import STAGING_ROWS_SQL
from fareline.session import job, scratch_path
from fareline.sinks import tables as T
from fareline.sources.tables import (TAXI_TYPES, no_trips, read_monthly_files, read_table, report_missing,
                                     scan_month_range)

log = logging.getLogger(__name__)

STAGED_COLUMNS = ["pickup_datetime", "dropoff_datetime", "vendor_id", "passenger_count",
                  "trip_distance", "fare_amount", "payment_type_description", "taxi_type"]
STAGED_KEY = ["pickup_datetime", "dropoff_datetime", "vendor_id", "trip_distance"]
DECLARED_STAGED_KEY = ["pickup_datetime", "dropoff_datetime", "vendor_id"]
REPORT_COLUMNS = ["pickup_date", "taxi_type", "payment_type_description", "total_trips",
                  "total_fare_amount", "avg_trip_distance"]
REPORT_KEY = ["pickup_date", "taxi_type", "payment_type_description"]
STAGED_SCHEMA = ("pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, vendor_id int, "
                 "passenger_count int, trip_distance double, fare_amount double, "
                 "payment_type_description string, taxi_type string, pickup_date date")
REPORT_SCHEMA = ("pickup_date date, taxi_type string, payment_type_description string, "
                 "total_trips bigint, total_fare_amount double, avg_trip_distance double")


class Warehouse:
    """Table locations of one warehouse folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (path or scratch_path(spark, "warehouse")).rstrip("/")

    def table(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def staged(self) -> str:
        return self.table("staged_trips")

    @property
    def report(self) -> str:
        return self.table("trips_report")

    @property
    def ingestion(self) -> str:
        return self.table("ingestion")

    def record_checks(self, results: DataFrame, table: str) -> list[tuple]:
        """Run the checks (one aggregate pass) and log their outcomes."""
        return self.record_outcomes([tuple(r) for r in results.collect()], table)

    def record_outcomes(self, outcomes: list[tuple], table: str) -> list[tuple]:
        """Append check outcomes to the warehouse's check log and return them.
        Failures are logged, not raised: a failed check never removes rows."""
        stamped = (self.spark.createDataFrame(outcomes, C.RESULT_SCHEMA)
                   .select(F.lit(table).alias("table_name"), "*",
                           F.current_timestamp().alias("checked_at")))
        T.append_rows(stamped.coalesce(1), self.table("check_results"))
        for row in outcomes:
            if not row[3]:
                log.warning("check failed on %s: %s", table, row)
        return outcomes


def _day(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def _whole_day(value) -> bool:
    text = str(value)
    return len(text) <= 10 or text[10:].strip() in ("", "00:00:00", "T00:00:00")


def window_days(start, end) -> tuple[_dt.date, _dt.date]:
    """First and last calendar day that the half-open window [start, end) touches."""
    last = _day(end)
    return _day(start), last - _dt.timedelta(days=1) if _whole_day(end) else last


def in_window(col: str, start, end):
    return (F.col(col) >= ntz_literal(start)) & (F.col(col) < ntz_literal(end))


# ---------------------------------------------------------------- staging

def staged_rows(yellow: DataFrame, green: DataFrame, payment_types: DataFrame,
                start=None, end=None, label_on: str = "payment_type") -> DataFrame:
    """Clean, deduplicated, labelled trips, optionally for a half-open pickup window.

    Keeps rows with a vendor id (negative values stay), keeps one row per
    pickup, dropoff, vendor and distance, then labels the payment type.
    """
    trips = staging_trips(yellow, green).where(F.col("vendor_id").isNotNull())
    if start is not None:
        trips = trips.where(in_window("pickup_datetime", start, end))
    survivors = dedupe(trips)
    labelled = label_payment(survivors, payment_types, on=label_on)
    return labelled.select(*STAGED_COLUMNS)


@job
def read_sources(spark: SparkSession, root: str):
    return (read_table(spark, root, "yellow_trips"), read_table(spark, root, "green_trips"),
            read_table(spark, root, "payment_types"))


STAGED_CHECKS = [C.not_null("pickup_datetime"), C.not_empty()]
REPORT_CHECKS = [C.non_negative("total_trips"), C.non_negative("total_fare_amount")]


def staged_checks(staged: DataFrame) -> DataFrame:
    return C.run_checks(staged, STAGED_CHECKS)


@job
def stage_window(spark: SparkSession, root: str, start, end, wh: Warehouse,
                 label_on: str = "payment_type") -> DataFrame:
    """Rebuild the staged table's window; returns the staged rows of the window."""
    return stage_sources(*read_sources(spark, root), start, end, wh, label_on)


def stage_sources(yellow: DataFrame, green: DataFrame, payment_types: DataFrame, start, end,
                  wh: Warehouse, label_on: str = "payment_type") -> DataFrame:
    """Rebuild the staged table's window from the given trips."""
    rows = staged_rows(yellow, green, payment_types, start=start, end=end, label_on=label_on)
    rows = rows.withColumn("pickup_date", F.to_date("pickup_datetime"))
    days = window_days(start, end)
    if not (_whole_day(start) and _whole_day(end)):
        # Partial days: keep the target's rows of those days that lie outside the
        # window, written elsewhere before their partitions are replaced.
        outside = (T.read_or_empty(wh.spark, wh.staged, STAGED_SCHEMA)
                   .where(F.col("pickup_date").between(*days))
                   .where(~in_window("pickup_datetime", start, end)))
        rows = T.materialize(outside.unionByName(rows), "partial-days")
    T.replace_partitions(rows, wh.staged, "pickup_date", *days)
    staged = (T.read_or_empty(wh.spark, wh.staged, STAGED_SCHEMA)
              .where(F.col("pickup_date").between(*days))
              .where(in_window("pickup_datetime", start, end)))
    wh.record_checks(staged_checks(staged), "staged_trips")
    return staged.select(*STAGED_COLUMNS)


@job
def stage_all(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    """Full refresh of the staged table from every raw trip."""
    rows = staged_rows(*read_sources(spark, root))
    counts = T.replace_table(rows.withColumn("pickup_date", F.to_date("pickup_datetime")), wh.staged,
                             partition_by=["pickup_date"], measures=C.violation_counts(STAGED_CHECKS))
    wh.record_outcomes(C.outcomes(STAGED_CHECKS, counts), "staged_trips")
    return spark.read.schema(STAGED_SCHEMA).parquet(wh.staged).select(*STAGED_COLUMNS)


# ---------------------------------------------------------------- report

def daily_report(staged: DataFrame) -> DataFrame:
    """Per pickup date, taxi type and payment description (null is a group):
    row count, fare total and average distance (nulls skipped), rounded so that
    a rerun that adds in another order gives the same report."""
    return (staged.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "taxi_type",
                           "payment_type_description")
            .agg(F.count(F.lit(1)).alias("total_trips"),
                 F.round(F.sum("fare_amount"), 6).alias("total_fare_amount"),
                 F.round(F.avg("trip_distance"), 9).alias("avg_trip_distance"))
            .select(*REPORT_COLUMNS))


def report_checks_of(report: DataFrame) -> DataFrame:
    return C.run_checks(report, REPORT_CHECKS)


def report_window(spark: SparkSession, wh: Warehouse, start, end) -> DataFrame:
    """Rebuild the report rows of the window's days from the staged table.

    The report keeps its rows of other days; the window's days get exactly the
    new rows, so a day that lost its input loses its report rows.
    """
    if not (_whole_day(start) and _whole_day(end)):
        raise ValueError("report windows must be whole days")
    in_days = F.coalesce(F.col("pickup_date").between(*window_days(start, end)), F.lit(False))
    staged = T.read_or_empty(spark, wh.staged, STAGED_SCHEMA).where(in_days)
    kept = T.read_or_empty(spark, wh.report, REPORT_SCHEMA).where(~in_days)
    merged = T.materialize(kept.unionByName(daily_report(staged)), "report")
    T.replace_table(merged, wh.report)
    report = spark.read.schema(REPORT_SCHEMA).parquet(wh.report).where(in_days)
    wh.record_checks(report_checks_of(report), "trips_report")
    return report


def report_all(spark: SparkSession, wh: Warehouse) -> DataFrame:
    staged = spark.read.schema(STAGED_SCHEMA).parquet(wh.staged)
    counts = T.replace_table(daily_report(staged), wh.report, measures=C.violation_counts(REPORT_CHECKS))
    wh.record_outcomes(C.outcomes(REPORT_CHECKS, counts), "trips_report")
    return spark.read.schema(REPORT_SCHEMA).parquet(wh.report)


# ---------------------------------------------------------------- ingestion

@job
def ingest_window(spark: SparkSession, root: str, start, end, wh: Warehouse) -> DataFrame:
    """Append the raw monthly rows of the window's months to the ingestion table.

    The end is exclusive: a run up to the first of a month leaves that month out.
    """
    last = _dt.datetime.fromisoformat(str(end)) - _dt.timedelta(microseconds=1)
    scan = scan_month_range(spark, root, start, last)
    report_missing(scan.missing_months, "ingestion")
    T.append_rows(scan.rows, wh.ingestion)
    return spark.read.parquet(wh.ingestion)


@job
def run_window(spark: SparkSession, root: str, start, end, wh: Warehouse) -> DataFrame:
    """The whole incremental run for one window: ingest, stage, report, check."""
    ingest_window(spark, root, start, end, wh)
    stage_window(spark, root, start, end, wh)
    return report_window(spark, wh, start, end)


# ---------------------------------------------------------------- jobs
# Default run window of the jobs below: one month of pickups.
DEFAULT_START = "2024-03-01"
DEFAULT_END = "2024-04-01"


@job
def stage_trips_window(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END,
                       warehouse: str | None = None) -> DataFrame:
    """Staged trips of a half-open pickup window, replacing that window in the staged table."""
    return stage_window(spark, root, start, end, Warehouse(spark, warehouse))


@job
def daily_trips_report(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END,
                       warehouse: str | None = None) -> DataFrame:
    """Daily report rows for the window's days, refreshed from the window's staged trips."""
    wh = Warehouse(spark, warehouse)
    stage_window(spark, root, start, end, wh)
    return report_window(spark, wh, start, end)


@job
def elt_window_run(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END,
                   warehouse: str | None = None) -> DataFrame:
    """Ingest, stage, report and check one run window; returns the window's report rows."""
    return run_window(spark, root, start, end, Warehouse(spark, warehouse))


@job
def stage_trips_full_refresh(spark: SparkSession, root: str,
                             warehouse: str | None = None) -> DataFrame:
    """Rebuild the whole staged table from every raw trip of both types."""
    return stage_all(spark, root, Warehouse(spark, warehouse))


@job
def daily_report_full_refresh(spark: SparkSession, root: str,
                              warehouse: str | None = None) -> DataFrame:
    """Rebuild the whole daily report from all trips in one run.

    The staged rows feed the aggregate directly (one plan: scan, dedupe
    shuffle, aggregate) and only the small report table is written.
    """
    wh = Warehouse(spark, warehouse)
    T.replace_table(daily_report(staged_rows(*read_sources(spark, root))), wh.report)
    report = spark.read.schema(REPORT_SCHEMA).parquet(wh.report)
    wh.record_checks(report_checks_of(report), "trips_report")
    return report


@job
def daily_report_vendor_label(spark: SparkSession, root: str, start=DEFAULT_START,
                              end=DEFAULT_END) -> DataFrame:
    """Daily report whose payment label is joined on the vendor id (the original staging join)."""
    staged = staged_rows(*read_sources(spark, root), start=start, end=end, label_on="vendor_id")
    return daily_report(staged)


@job
def staged_trips_checks(spark: SparkSession, root: str, start=DEFAULT_START,
                        end=DEFAULT_END) -> DataFrame:
    """Staged-trips checks of a window: pickup not null, window not empty."""
    return staged_checks(staged_rows(*read_sources(spark, root), start=start, end=end))


@job
def report_checks(spark: SparkSession, root: str) -> DataFrame:
    """Full daily report checks: trip counts and fare totals not negative."""
    return report_checks_of(daily_report(staged_rows(*read_sources(spark, root))))


@job
def staging_row_balance(spark: SparkSession, root: str) -> DataFrame:
    """What staging does with the raw trips of each day and taxi type.

    Each raw trip is staged, lacks a vendor or gave way to another row with its key.
    """
    day = ["taxi_type", F.to_date("pickup_datetime").alias("pickup_date")]
    yellow, green, _ = read_sources(spark, root)
    trips = staging_trips(yellow, green)
    raw = trips.groupBy(*day).agg(F.count(F.lit(1)).alias("raw_trips"),
                                  F.count_if(F.col("vendor_id").isNull()).alias("without_vendor"))
    staged = dedupe(trips.where(F.col("vendor_id").isNotNull())).groupBy(*day).agg(F.count(F.lit(1)).alias("staged_trips"))
    counts = raw.unionByName(staged, allowMissingColumns=True).groupBy("taxi_type", "pickup_date").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("raw_trips", "without_vendor", "staged_trips")])
    return counts.select("taxi_type", "pickup_date", "raw_trips", "without_vendor",
                         F.expr("raw_trips - without_vendor - staged_trips").alias("duplicates"), "staged_trips")


def _key_text(cols: list[str]):
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


@job
def primary_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Declared keys of the staged trips and the report that occur more than once."""
    staged = T.materialize(staged_rows(*read_sources(spark, root)), "staged")
    report = daily_report(staged)
    parts = []
    for name, df, key in (("staged_trips", staged, DECLARED_STAGED_KEY),
                          ("trips_report", report, REPORT_KEY)):
        dup = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences"))
               .where(F.col("occurrences") > 1))
        parts.append(dup.select(F.lit(name).alias("table_name"), _key_text(key).alias("key_text"),
                                "occurrences"))
    return parts[0].unionByName(parts[1])


@job
def trips_upsert_merge(spark: SparkSession, root: str, warehouse: str | None = None,
                       target_window=("2024-01-01", "2024-02-01"),
                       batch_window=("2024-01-15", "2024-02-15"),
                       fare_increase: float = 1.0) -> DataFrame:
    """Upsert a batch of staged trips (fares raised) into the staged table by the staged key."""
    wh = Warehouse(spark, warehouse)
    stage_window(spark, root, *target_window, wh)
    batch = staged_rows(*read_sources(spark, root), start=batch_window[0], end=batch_window[1])
    batch = (batch.withColumn("fare_amount", F.col("fare_amount") + F.lit(fare_increase))
             .withColumn("pickup_date", F.to_date("pickup_datetime")))
    T.merge_upsert(batch, wh.staged, STAGED_KEY, "pickup_date")
    return spark.read.schema(STAGED_SCHEMA).parquet(wh.staged).select(*STAGED_COLUMNS)


@job
def trips_delete_insert(spark: SparkSession, root: str, warehouse: str | None = None,
                        target_window=("2024-01-01", "2024-02-01"),
                        batch_window=("2024-01-10", "2024-01-13"),
                        batch_taxi_type: str = "green") -> DataFrame:
    """Replace staged trips by pickup date: drop every target row on the batch's dates, add the batch."""
    wh = Warehouse(spark, warehouse)
    stage_window(spark, root, *target_window, wh)
    batch = (staged_rows(*read_sources(spark, root), start=batch_window[0], end=batch_window[1])
             .where(F.col("taxi_type") == batch_taxi_type)
             .withColumn("pickup_date", F.to_date("pickup_datetime")))
    T.delete_insert(batch, wh.staged, "pickup_date")
    return spark.read.schema(STAGED_SCHEMA).parquet(wh.staged).select(*STAGED_COLUMNS)


def run_folder_window(spark: SparkSession, folder: str, payment_types: DataFrame, start=DEFAULT_START,
                      end=DEFAULT_END, taxi_types=TAXI_TYPES, warehouse: str | None = None) -> DataFrame:
    """The whole incremental run from a folder of monthly Parquet files, found by name.

    Only files of months with a day in the window are read, so a trip filed under another
    month is not seen. A month without a file is reported. Returns the window's report rows.
    """
    wh = Warehouse(spark, warehouse)
    first, last = window_days(start, end)
    months = read_monthly_files(spark, folder, first, last, taxi_types)
    report_missing(months.missing_months, "ingestion")
    for taxi_type, trips in months.trips.items():
        T.append_rows(trips, f"{wh.ingestion}/taxi_type={taxi_type}")
    yellow, green = (months.trips.get(t, no_trips(spark, t)) for t in ("yellow", "green"))
    stage_sources(yellow, green, payment_types, start, end, wh)
    return report_window(spark, wh, start, end)


def year_windows(spark: SparkSession, root: str, year: int = 2024) -> list[tuple[str, str]]:
    """The months of a year as run windows; the first and last reach out to all other pickups."""
    yellow, green, _ = read_sources(spark, root)
    pickups = staging_trips(yellow, green).agg(F.to_date(F.min("pickup_datetime")),
                                               F.date_add(F.max("pickup_datetime"), 1)).collect()[0]
    bounds = [_dt.date(year, month, 1) for month in range(1, 13)] + [_dt.date(year + 1, 1, 1)]
    bounds[0] = min(bounds[0], pickups[0] or bounds[0])
    bounds[-1] = max(bounds[-1], pickups[1] or bounds[-1])
    return [(str(start), str(end)) for start, end in zip(bounds, bounds[1:])]


@job
def staged_trips_history(spark: SparkSession, root: str, windows: list[tuple[str, str]] | None = None,
                         warehouse: str | None = None) -> DataFrame:
    """Rows of the staged table per pickup date after each run window, to audit refreshes."""
    wh = Warehouse(spark, warehouse)
    history = wh.table("staged_history")
    for number, (start, end) in enumerate(windows or year_windows(spark, root), 1):
        stage_window(spark, root, start, end, wh)
        counts = (T.read_or_empty(spark, wh.staged, STAGED_SCHEMA).groupBy("pickup_date")
                  .agg(F.count(F.lit(1)).alias("row_count")))
        T.append_rows(counts.select(F.lit(number).alias("run_number"), ntz_literal(start).alias("window_start"),
                                    ntz_literal(end).alias("window_end"), "pickup_date", "row_count"), history)
    return spark.read.parquet(history)


# Checks of the staged trips and their report: name, SQL text with one value, expected number.
TABLE_CHECKS = [
    ("row_count_positive", "SELECT COUNT(*) > 0 FROM staged_trips", 1),
    ("unreported_trips", "SELECT (SELECT COUNT(*) FROM staged_trips) - "
                         "(SELECT COALESCE(SUM(total_trips), 0) FROM trips_report)", 0),
    ("unlabelled_trips", "SELECT COUNT(*) FROM staged_trips WHERE payment_type_description IS NULL", 0),
    ("reversed_trips", "SELECT COUNT(*) FROM staged_trips WHERE dropoff_datetime < pickup_datetime", 0),
]


@job
def custom_sql_checks(spark: SparkSession, root: str, checks: list[tuple[str, str, int]] = TABLE_CHECKS,
                      warehouse: str | None = None) -> DataFrame:
    """Checks written as SQL over the views ``staged_trips`` and ``trips_report`` of all trips."""
    wh = Warehouse(spark, warehouse)
    T.register_view(stage_all(spark, root, wh), "staged_trips")
    T.register_view(report_all(spark, wh), "trips_report")
    results = C.check_values(spark, checks)
    for row in results.where("NOT passed").collect():
        log.warning("check failed: %s", row)
    return results


# ---------------------------------------------------------------- SQL statements
# Plain SQL statements of the staging and report jobs with their default
# windows, over tables named as the inputs; the test suite runs them on DuckDB.

def _staged_sql(where: str = "", label_on: str = "payment_type") -> str:
    return f"""
WITH s AS (SELECT * FROM ({STAGING_ROWS_SQL}) WHERE vendor_id IS NOT NULL {where}),
d AS (SELECT * FROM s
      QUALIFY row_number() OVER (PARTITION BY pickup_datetime, dropoff_datetime, vendor_id,
                                              trip_distance
                                 ORDER BY taxi_type NULLS LAST, fare_amount NULLS LAST,
                                          passenger_count NULLS LAST, payment_type NULLS LAST) = 1)
SELECT d.pickup_datetime, d.dropoff_datetime, d.vendor_id, d.passenger_count, d.trip_distance,
       d.fare_amount, p.payment_type_name AS payment_type_description, d.taxi_type
FROM d LEFT JOIN payment_types p ON p.payment_type_id = CAST(d.{label_on} AS BIGINT)
"""


def _window(start: str, end: str) -> str:
    return (f"AND pickup_datetime >= TIMESTAMP '{start} 00:00:00' "
            f"AND pickup_datetime < TIMESTAMP '{end} 00:00:00'")


def _report_sql(staged: str) -> str:
    return f"""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, taxi_type, payment_type_description,
       COUNT(*) AS total_trips,
       ROUND(SUM(fare_amount), 6) AS total_fare_amount, ROUND(AVG(trip_distance), 9) AS avg_trip_distance
FROM ({staged}) GROUP BY 1, 2, 3
"""


STAGE_TRIPS_WINDOW_SQL = _staged_sql(_window(DEFAULT_START, DEFAULT_END))
STAGE_TRIPS_ALL_SQL = _staged_sql()
DAILY_REPORT_WINDOW_SQL = _report_sql(STAGE_TRIPS_WINDOW_SQL)
DAILY_REPORT_ALL_SQL = _report_sql(STAGE_TRIPS_ALL_SQL)
DAILY_REPORT_VENDOR_LABEL_SQL = _report_sql(
    _staged_sql(_window(DEFAULT_START, DEFAULT_END), label_on="vendor_id"))

STAGING_ROW_BALANCE_SQL = f"""
WITH s AS ({STAGING_ROWS_SQL}),
k AS (SELECT taxi_type, pickup_datetime,
             row_number() OVER (PARTITION BY pickup_datetime, dropoff_datetime, vendor_id, trip_distance
                                ORDER BY taxi_type NULLS LAST) AS place
      FROM s WHERE vendor_id IS NOT NULL)
SELECT taxi_type, CAST(pickup_datetime AS DATE) AS pickup_date, CAST(SUM(raw) AS BIGINT) AS raw_trips,
       CAST(SUM(without_vendor) AS BIGINT) AS without_vendor, CAST(SUM(duplicate) AS BIGINT) AS duplicates,
       CAST(SUM(staged) AS BIGINT) AS staged_trips
FROM (SELECT taxi_type, pickup_datetime, 1 AS raw, 1 AS without_vendor, 0 AS duplicate, 0 AS staged
      FROM s WHERE vendor_id IS NULL
      UNION ALL
      SELECT taxi_type, pickup_datetime, 1, 0, CAST(place > 1 AS INT), CAST(place = 1 AS INT) FROM k)
GROUP BY 1, 2
"""

STAGED_TRIPS_CHECKS_SQL = f"""
WITH s AS ({STAGE_TRIPS_WINDOW_SQL})
SELECT 'not_null' AS "check", 'pickup_datetime' AS "column",
       COUNT(*) FILTER (WHERE pickup_datetime IS NULL) AS violations,
       COUNT(*) FILTER (WHERE pickup_datetime IS NULL) = 0 AS passed FROM s
UNION ALL
SELECT 'not_empty', '*', CASE WHEN COUNT(*) = 0 THEN 1 ELSE 0 END, COUNT(*) > 0 FROM s
"""

REPORT_CHECKS_SQL = f"""
WITH r AS ({DAILY_REPORT_ALL_SQL})
SELECT 'non_negative' AS "check", 'total_trips' AS "column",
       COUNT(*) FILTER (WHERE total_trips < 0) AS violations,
       COUNT(*) FILTER (WHERE total_trips < 0) = 0 AS passed FROM r
UNION ALL
SELECT 'non_negative', 'total_fare_amount', COUNT(*) FILTER (WHERE total_fare_amount < 0),
       COUNT(*) FILTER (WHERE total_fare_amount < 0) = 0 FROM r
"""

PRIMARY_KEY_AUDIT_SQL = f"""
WITH s AS ({STAGE_TRIPS_ALL_SQL}), r AS ({DAILY_REPORT_ALL_SQL})
SELECT 'staged_trips' AS table_name,
       concat_ws('|', coalesce(CAST(pickup_datetime AS VARCHAR), ''),
                      coalesce(CAST(dropoff_datetime AS VARCHAR), ''),
                      coalesce(CAST(vendor_id AS VARCHAR), '')) AS key_text,
       COUNT(*) AS occurrences
FROM s GROUP BY pickup_datetime, dropoff_datetime, vendor_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'trips_report',
       concat_ws('|', coalesce(CAST(pickup_date AS VARCHAR), ''), coalesce(taxi_type, ''),
                      coalesce(payment_type_description, '')),
       COUNT(*)
FROM r GROUP BY pickup_date, taxi_type, payment_type_description HAVING COUNT(*) > 1
"""

TRIPS_UPSERT_MERGE_SQL = f"""
WITH t AS ({_staged_sql(_window('2024-01-01', '2024-02-01'))}),
b AS (SELECT pickup_datetime, dropoff_datetime, vendor_id, passenger_count, trip_distance,
             fare_amount + 1.0 AS fare_amount, payment_type_description, taxi_type
      FROM ({_staged_sql(_window('2024-01-15', '2024-02-15'))}))
SELECT * FROM t WHERE NOT EXISTS (
  SELECT 1 FROM b WHERE b.pickup_datetime = t.pickup_datetime
    AND b.dropoff_datetime = t.dropoff_datetime AND b.vendor_id = t.vendor_id
    AND b.trip_distance = t.trip_distance)
UNION ALL SELECT * FROM b
"""

TRIPS_DELETE_INSERT_SQL = f"""
WITH t AS ({_staged_sql(_window('2024-01-01', '2024-02-01'))}),
b AS (SELECT * FROM ({_staged_sql(_window('2024-01-10', '2024-01-13'))}) WHERE taxi_type = 'green')
SELECT * FROM t
WHERE CAST(pickup_datetime AS DATE) NOT IN (SELECT DISTINCT CAST(pickup_datetime AS DATE) FROM b)
UNION ALL SELECT * FROM b
"""
