"""Readers for the Parquet tables the jobs start from.

Each table lives at ``<root>/<name>.parquet``. Readers return lazy
DataFrames; filters and column selections applied later reach the Parquet
scan through Catalyst (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

import datetime as _dt
import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.session import list_files

log = logging.getLogger(__name__)

TAXI_TYPES = ("yellow", "green")
TRIP_TABLE = {"yellow": "yellow_trips", "green": "green_trips"}
PICKUP = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}
DROPOFF = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_trips(spark: SparkSession, root: str, taxi_type: str) -> DataFrame:
    return read_table(spark, root, TRIP_TABLE[taxi_type])


def month_list(start: str | _dt.date, end: str | _dt.date) -> list[str]:
    """Months ``YYYY-MM`` from the start date's month through the end date's month.

    Both ends are truncated to month starts first, so 15 January to 10 February
    covers January and February.
    """
    s = _as_date(start).replace(day=1)
    e = _as_date(end).replace(day=1)
    months = []
    while s <= e:
        months.append(s.strftime("%Y-%m"))
        s = (s.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    return months


def monthly_file_name(taxi_type: str, month: str, suffix: str = ".parquet") -> str:
    return f"{taxi_type}_tripdata_{month}{suffix}"


def _as_date(value: str | _dt.date) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


@dataclass
class MonthScan:
    """Rows of a month-range scan and the (taxi_type, month) pairs with no file."""
    rows: DataFrame
    missing_months: DataFrame


def scan_month_range(spark: SparkSession, root: str, start, end,
                     taxi_types=TAXI_TYPES) -> MonthScan:
    """Read every monthly file of the given taxi types in a month range.

    Files are selected by name (``source_file``), whatever the pickup time
    inside. Layouts are unioned by column name: integer codes widen to double
    and columns absent from one layout are null there. ``taxi_type`` leads.
    """
    months = month_list(start, end)
    parts = []
    for taxi_type in taxi_types:
        names = [monthly_file_name(taxi_type, m) for m in months]
        df = read_trips(spark, root, taxi_type).where(F.col("source_file").isin(names))
        parts.append(df.select(F.lit(taxi_type).alias("taxi_type"), *df.columns))
    rows = union_by_name(parts)
    expected = spark.createDataFrame(
        [(t, m) for t in taxi_types for m in months], "taxi_type string, month string")
    present = (rows.select("taxi_type", F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1).alias("month"))
               .distinct())
    missing = expected.join(present, ["taxi_type", "month"], "left_anti")
    return MonthScan(rows, missing)


@dataclass
class MonthlyFiles:
    """Trips per taxi type with a readable file, months without a file, and names of damaged files."""
    trips: dict[str, DataFrame]
    missing_months: DataFrame
    unreadable: list[str]


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Column names and types of each Parquet file, null if its footer cannot be read."""
    for batch in batches:
        layouts = []
        for path in batch.column("path").to_pylist():
            store, inner = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
            try:
                with store.open_input_file(inner) as file:
                    layouts.append(str(pq.read_schema(file).remove_metadata()))
            except (pa.ArrowInvalid, OSError):
                layouts.append(None)
        yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(layouts, pa.string())], names=["path", "layout"])


def read_monthly_files(spark: SparkSession, folder: str, start=None, end=None, taxi_types=TAXI_TYPES) -> MonthlyFiles:
    """Monthly Parquet files of a folder, found by name; without start and end, all months.

    Column types may differ from file to file. The executors read the footers, then all files of
    one layout are one scan, so the plan does not grow with the months; layouts are unioned by
    column name. A damaged file is named and skipped. ``source_file`` names the file of each trip.
    """
    paths = list_files(spark, f"{folder.rstrip('/')}/*_tripdata_*.parquet")
    found = (spark.createDataFrame([(path,) for path in paths], "path string").repartition("path")
             .mapInArrow(_footers, "path string, layout string"))
    files = {row.path.rsplit("/", 1)[-1]: row for row in found.collect()}
    wanted = {name: name.split("_")[0] for name in files if name.split("_")[0] in taxi_types}
    missing = []
    if start is not None:
        asked = {monthly_file_name(t, m): (t, m) for t in taxi_types for m in month_list(start, end)}
        wanted = {name: taxi_type for name, (taxi_type, _) in asked.items() if name in files}
        missing = [month for name, month in asked.items() if name not in files]
    scans: dict[tuple[str, str], list[str]] = {}
    for name, taxi_type in sorted(wanted.items()):
        if files[name].layout is not None:
            scans.setdefault((taxi_type, files[name].layout), []).append(files[name].path)
    trips: dict[str, DataFrame] = {}
    for (taxi_type, _), paths in scans.items():
        rows = spark.read.parquet(*paths).withColumn("source_file", F.col("_metadata.file_name"))
        trips[taxi_type] = union_by_name([trips[taxi_type], rows]) if taxi_type in trips else rows
    unreadable = sorted(name for name in wanted if files[name].layout is None)
    for name in unreadable:
        log.warning("%s: damaged file skipped", name)
    return MonthlyFiles(trips, spark.createDataFrame(missing, "taxi_type string, month string"), unreadable)


def no_trips(spark: SparkSession, taxi_type: str) -> DataFrame:
    """An empty trip table with the columns that staging reads."""
    return spark.createDataFrame([], f"VendorID int, {PICKUP[taxi_type]} timestamp_ntz, "
                                 f"{DROPOFF[taxi_type]} timestamp_ntz, passenger_count double, "
                                 "trip_distance double, fare_amount double, payment_type double")


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; absent columns become null, numbers widen."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def report_missing(missing: DataFrame, what: str) -> list[tuple]:
    """Log the (small, bounded by the month range) list of months without a file."""
    rows = [tuple(r) for r in missing.orderBy(*missing.columns).collect()]
    for r in rows:
        log.warning("%s: no file for %s", what, r)
    return rows


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV file with every column type inferred (small lookup files)."""
    return spark.read.csv(path, header=True, inferSchema=True)


def read_csv_positional(spark: SparkSession, path: str, schema: str,
                        null_values: tuple[str, ...] = ("",)) -> DataFrame:
    """Headed (optionally gzip) CSV files bound by position to ``schema``; a
    malformed line fails the read, and each of ``null_values`` reads as null. Gzip files are not splittable, so each file is
    read by one task; many monthly files still spread over the cluster."""
    fields = spark.createDataFrame([], schema).schema.fields
    texts = (spark.read.schema(", ".join(f"`{f.name}` string" for f in fields))
             .option("header", True).option("mode", "FAILFAST").csv(path))
    return texts.select(*[F.when(~F.col(f"`{f.name}`").isin(*null_values), F.col(f"`{f.name}`"))
                          .cast(f.dataType).alias(f.name) for f in fields])
