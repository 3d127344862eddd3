"""Folders with damaged files, conflicting inferred types and messages published twice."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from fareline.plans import elt, lake
from fareline.plans.late_messages import hourly_revenue_replay_repair
from fareline.sources.tables import read_monthly_files, read_table
from fareline.streaming import jobs as J
from tests.conftest import rows_of


def _write_month(spark, folder, name, rows, schema):
    """One made-up monthly file."""
    spark.createDataFrame(rows, schema).toPandas().to_parquet(folder / name)


def test_damaged_files_are_named_and_skipped(spark, tmp_path):
    folder = tmp_path / "trips"
    folder.mkdir()
    for month in range(1, 7):  # the vendor's type changes in April
        kind = "long" if month < 4 else "double"
        vendor = 1 if month < 4 else 1.0
        _write_month(spark, folder, f"yellow_tripdata_2024-{month:02d}.parquet", [(vendor, month * 1.5)] * month,
                     f"VendorID {kind}, fare_amount double")
    _write_month(spark, folder, "green_tripdata_2024-01.parquet", [(2, None)], "VendorID int, ehail_fee double")
    broken = folder / "yellow_tripdata_2024-02.parquet"
    broken.write_bytes(broken.read_bytes()[:100])
    (folder / "green_tripdata_2024-02.parquet").write_bytes(b"")

    table = str(tmp_path / "ingestion")
    got = rows_of(lake.ingest_folder(spark, str(folder), table).collect())
    assert got == rows_of([("green_tripdata_2024-01.parquet", "green", "loaded", 1),
                           ("green_tripdata_2024-02.parquet", "green", "unreadable", 0),
                           ("yellow_tripdata_2024-02.parquet", "yellow", "unreadable", 0),
                           *[(f"yellow_tripdata_2024-{m:02d}.parquet", "yellow", "loaded", m) for m in (1, 3, 4, 5, 6)]])
    stored = spark.read.parquet(table)
    assert stored.count() == sum(row[3] for row in got)
    assert rows_of(stored.groupBy("taxi_type").count().collect()) == [("green", 1), ("yellow", 19)]

    months = read_monthly_files(spark, str(folder), "2024-01-01", "2024-07-01", ("yellow",))
    assert [tuple(r) for r in months.missing_months.collect()] == [("yellow", "2024-07")]
    assert months.unreadable == [broken.name]
    plan = months.trips["yellow"]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2  # one for each layout, not for each month


def test_a_folder_without_readable_files_is_reported(spark, tmp_path):
    (tmp_path / "yellow_tripdata_2024-01.parquet").write_bytes(b"no parquet")
    got = lake.ingest_folder(spark, str(tmp_path), str(tmp_path / "ingestion")).collect()
    assert [tuple(r) for r in got] == [("yellow_tripdata_2024-01.parquet", "yellow", "unreadable", 0)]


def test_replays_leave_the_hourly_revenue(spark, root, tmp_path):
    kept = J.mark_late(J.read_messages(spark, root), J.HOURLY_REVENUE).where("NOT late")
    place = ["kafka_partition", "kafka_offset"]
    rows = kept.join(J.read_messages(spark, root).where("topic = 'rides'").select(*place, "value"), place).select(
        "kafka_timestamp", *place, "value", F.date_trunc("HOUR", "event_time"), "PULocationID", "total_amount").collect()
    windows, seen = defaultdict(lambda: [0, 0, []]), set()
    for *_, value, hour, zone, amount in sorted(rows, key=lambda r: r[:3]):
        window = windows[hour.replace(tzinfo=None), zone]
        window[0] += 1
        if bytes(value) in seen:
            window[1] += 1
        else:
            window[2].append(amount)
        seen.add(bytes(value))
    want = [(hour, zone, n, again, n - again, sum(a for a in amounts if a is not None) if any(a is not None for a in amounts) else None)
            for (hour, zone), (n, again, amounts) in windows.items() if again]
    folder = str(tmp_path)
    repaired = rows_of(hourly_revenue_replay_repair(spark, root, folder).collect())
    assert repaired == rows_of(want) and want
    table = rows_of(spark.read.parquet(f"{folder}/repaired").drop("month").collect())
    assert rows_of(hourly_revenue_replay_repair(spark, root, folder).collect()) == repaired
    assert rows_of(spark.read.parquet(f"{folder}/repaired").drop("month").collect()) == table
    assert len(table) == len(windows)


def test_balance_adds_up_to_the_daily_report(spark, root):
    balance = elt.staging_row_balance(spark, root)
    assert balance.where("raw_trips != without_vendor + duplicates + staged_trips").isEmpty()
    report = elt.daily_report_full_refresh(spark, root).groupBy("taxi_type", "pickup_date").agg(F.sum("total_trips"))
    assert rows_of(balance.where("staged_trips > 0").select("taxi_type", "pickup_date", "staged_trips").collect()) \
        == rows_of(report.collect())
