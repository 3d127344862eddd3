"""Lake maintenance: lookup loads, monthly landing, rewrites and raw ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators import checks as C
from fareline.session import job, scratch_path
from fareline.sinks import tables as T
from fareline.sources.tables import (
    TAXI_TYPES, read_monthly_files, read_table, report_missing, scan_month_range, union_by_name,
)


def _folder(spark, folder, label):
    return (folder or scratch_path(spark, label)).rstrip("/")


@job
def zone_lookup_load(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replace the zone table with the zone lookup, every row as given."""
    target = f"{_folder(spark, warehouse, 'lookups')}/taxi_zones"
    T.replace_table(read_table(spark, root, "taxi_zones"), target)
    return spark.read.parquet(target)


@job
def payment_lookup_seed(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replace the payment lookup with the seed, then fail the load if a check fails:
    id not null, id unique, name not null."""
    target = f"{_folder(spark, warehouse, 'lookups')}/payment_types"
    T.replace_table(read_table(spark, root, "payment_types"), target)
    table = spark.read.parquet(target)
    C.enforce(C.run_checks(table, [C.not_null("payment_type_id"), C.unique("payment_type_id"),
                                   C.not_null("payment_type_name")]), "payment lookup")
    return table


@job
def land_monthly_files(spark: SparkSession, root: str, taxi_type: str | None = None,
                       year: int = 2024, lake: str | None = None) -> DataFrame:
    """Land a year of monthly trip files under taxi type and file month; manifest per month.

    The month comes from the file name, not the pickup. Months landed earlier stay
    unless they are landed again. Landed partitions are
    read back and their row counts compared with the source counts.
    """
    lake = _folder(spark, lake, "lake")
    types = [taxi_type] if taxi_type else list(TAXI_TYPES)
    months = [f"{year}-{m:02d}" for m in range(1, 13)]
    manifests = []
    for t in types:
        rows = (read_table(spark, root, f"{t}_trips")
                .withColumn("_month", F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1))
                .where(F.col("_month").isin(months)))
        target = f"{lake}/{t}"
        table = T.land_partitions(rows.withColumnRenamed("_month", "month"), target, ["month"])
        source = rows.groupBy(F.col("_month").alias("month")).agg(
            F.count(F.lit(1)).alias("source_rows"))
        landed = (table
                  .groupBy(F.col("month").cast("string").alias("month"))
                  .agg(F.count(F.lit(1)).alias("landed_rows")))
        expected = spark.createDataFrame([(t, m) for m in months], "taxi_type string, month string")
        manifests.append(expected.join(source, ["month"], "left").join(landed, ["month"], "left"))
    manifest = manifests[0]
    for m in manifests[1:]:
        manifest = manifest.unionByName(m)
    manifest = manifest.fillna(0, ["source_rows", "landed_rows"])
    status = (F.when(F.col("source_rows") == 0, F.lit("missing"))
              .when(F.col("source_rows") == F.col("landed_rows"), F.lit("ok"))
              .otherwise(F.lit("mismatch")))
    return manifest.select("taxi_type", "month", "source_rows", "landed_rows",
                           status.alias("status"))


@job
def month_repartition_rewrite(spark: SparkSession, root: str, month: str = "2024-01",
                              files: int = 4, destination: str | None = None) -> DataFrame:
    """Rewrite one month of yellow trips as ``files`` Parquet files; fails if the
    destination exists. Returns the rows read back."""
    destination = destination or scratch_path(spark, "yellow-month")
    rows = read_table(spark, root, "yellow_trips").where(
        F.col("source_file") == f"yellow_tripdata_{month}.parquet")
    T.write_new(rows, destination, files=files)
    return spark.read.parquet(destination)


@job
def ingest_trips_append(spark: SparkSession, root: str, start: str = "2024-03-01",
                        end: str = "2024-03-31", warehouse: str | None = None) -> DataFrame:
    """Append the raw monthly rows of both taxi types for a run window to the
    ingestion table; nothing is deduplicated. Returns the ingestion table."""
    target = f"{_folder(spark, warehouse, 'ingestion')}/ingestion"
    scan = scan_month_range(spark, root, start, end)
    report_missing(scan.missing_months, "ingestion")
    T.append_rows(scan.rows, target)
    return spark.read.parquet(target)


NUMBERS = ("int", "bigint", "float", "double")


def ingest_folder(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Append every readable monthly Parquet file of a folder to an ingestion table.

    Rows are tagged with ``taxi_type``; numbers become doubles, so files of all layouts and
    later runs fit one table. Returns one row per file: ``source_file``, ``taxi_type``, ``status``
    (``loaded`` or ``unreadable``) and ``row_count``. A damaged file adds no row and never stops the run.
    """
    months = read_monthly_files(spark, folder)
    report = spark.createDataFrame([(name, name.split("_")[0], "unreadable", 0) for name in months.unreadable],
                                   "source_file string, taxi_type string, status string, row_count bigint")
    if not months.trips:
        return report
    rows = T.materialize(union_by_name([
        trips.select(F.lit(taxi_type).alias("taxi_type"),
                     *[F.col(name).cast("double").alias(name) if kind in NUMBERS else name for name, kind in trips.dtypes])
        for taxi_type, trips in months.trips.items()]), "readable-files")
    T.append_rows(rows, table)
    counts = rows.groupBy("source_file", "taxi_type").agg(F.count(F.lit(1)).alias("row_count"))
    files = spark.createDataFrame([(name,) for trips in months.trips.values() for name in file_names(trips)], "source_file string")
    loaded = files.join(counts.drop("taxi_type"), "source_file", "left").select(
        "source_file", F.split_part("source_file", F.lit("_"), F.lit(1)).alias("taxi_type"), F.lit("loaded").alias("status"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"))
    return loaded.unionByName(report)


def file_names(rows: DataFrame) -> list[str]:
    """Names of the files that a DataFrame reads."""
    return sorted(path.rsplit("/", 1)[-1] for path in rows.inputFiles())


# SQL statements of the lookup loads (the loaded table equals its input).
ZONE_LOOKUP_SQL = "SELECT * FROM taxi_zones"
PAYMENT_LOOKUP_SQL = "SELECT * FROM payment_types"

# SQL statements of the landing and rewrite jobs with their default parameters.
MONTH_REWRITE_SQL = ("SELECT * FROM yellow_trips "
                     "WHERE source_file = 'yellow_tripdata_2024-01.parquet'")


def _landing_sql() -> str:
    months = ", ".join(f"('{t}', '2024-{m:02d}')" for t in ("yellow", "green") for m in range(1, 13))
    return f"""
WITH expected(taxi_type, month) AS (VALUES {months}),
src AS (
  SELECT 'yellow' AS taxi_type, regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) AS month,
         COUNT(*) AS n FROM yellow_trips GROUP BY 1, 2
  UNION ALL
  SELECT 'green', regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1), COUNT(*)
  FROM green_trips GROUP BY 1, 2)
SELECT e.taxi_type, e.month, COALESCE(s.n, 0) AS source_rows, COALESCE(s.n, 0) AS landed_rows,
       CASE WHEN s.n IS NULL THEN 'missing' ELSE 'ok' END AS status
FROM expected e LEFT JOIN src s ON s.taxi_type = e.taxi_type AND s.month = e.month
"""


LAND_MONTHLY_FILES_SQL = _landing_sql()
