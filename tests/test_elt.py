"""Incremental ELT properties and trip-operator edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fareline.operators import checks as C
from fareline.operators.trips import dedupe, label_payment
from fareline.plans import elt
from fareline.sinks import tables as T
from fareline.sources.tables import month_list


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _tables(spark, wh):
    staged = spark.read.schema(elt.STAGED_SCHEMA).parquet(wh.staged).select(*elt.STAGED_COLUMNS)
    report = spark.read.schema(elt.REPORT_SCHEMA).parquet(wh.report)
    return staged, report


def test_rerun_changes_nothing_and_adjacent_windows_equal_union(spark, root, tmp_path_factory):
    split = elt.Warehouse(spark, str(tmp_path_factory.mktemp("split")))
    elt.run_window(spark, root, "2024-03-01", "2024-03-15", split)
    elt.run_window(spark, root, "2024-03-15", "2024-04-01", split)
    elt.run_window(spark, root, "2024-03-15", "2024-04-01", split)
    whole = elt.Warehouse(spark, str(tmp_path_factory.mktemp("whole")))
    elt.run_window(spark, root, "2024-03-01", "2024-04-01", whole)
    for a, b in zip(_tables(spark, split), _tables(spark, whole)):
        assert _same(a, b)


def test_emptied_window_clears_its_days_only(spark, root, tmp_path_factory):
    wh = elt.Warehouse(spark, str(tmp_path_factory.mktemp("wh")))
    elt.run_window(spark, root, "2024-03-01", "2024-03-04", wh)
    # Made-up input: the same tables with every pickup of 2 March removed.
    reduced = str(tmp_path_factory.mktemp("reduced"))
    day = F.lit("2024-03-02").cast("date")
    for name, col in (("yellow_trips", "tpep_pickup_datetime"), ("green_trips", "lpep_pickup_datetime")):
        (spark.read.parquet(f"{root}/{name}.parquet").where(F.to_date(col) != day)
         .write.parquet(f"{reduced}/{name}.parquet"))
    spark.read.parquet(f"{root}/payment_types.parquet").write.parquet(f"{reduced}/payment_types.parquet")
    elt.run_window(spark, reduced, "2024-03-02", "2024-03-03", wh)
    staged, report = _tables(spark, wh)
    days = {r.pickup_date for r in report.select("pickup_date").distinct().collect()}
    assert days == {dt.date(2024, 3, 1), dt.date(2024, 3, 3)}
    assert staged.where(F.to_date("pickup_datetime") == day).count() == 0


def test_dedupe_survivor_is_first_by_order_with_nulls_last(spark):
    # Made-up trips sharing one key: fares 12, 10 and null; the 10 survives.
    rows = [(1, 12.0, 2), (1, 10.0, None), (1, None, 1)]
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 10), v, 1.5, "yellow", fare, 1, pt)
         for v, fare, pt in rows],
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, vendor_id int, "
        "trip_distance double, taxi_type string, fare_amount double, passenger_count int, "
        "payment_type int")
    for n in (1, 3):
        out = dedupe(df.repartition(n)).collect()
        assert len(out) == 1 and out[0].fare_amount == 10.0 and out[0].payment_type is None


def test_null_vendor_keys_group_together(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 5), None, 1.0, "green", 5.0, 1, 1)] * 2,
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, vendor_id int, "
        "trip_distance double, taxi_type string, fare_amount double, passenger_count int, "
        "payment_type int")
    assert dedupe(df).count() == 1


def test_vendor_label_reproduces_original_join(spark, root):
    lookup = spark.read.parquet(f"{root}/payment_types.parquet")
    trips = spark.createDataFrame([(2, 1)], "vendor_id int, payment_type int")
    by_type = label_payment(trips, lookup).collect()[0].payment_type_description
    by_vendor = label_payment(trips, lookup, on="vendor_id").collect()[0].payment_type_description
    names = {r.payment_type_id: r.payment_type_name for r in lookup.collect()}
    assert by_type == names[1] and by_vendor == names[2]


def test_negative_fares_stay_and_fail_the_check(spark):
    # Made-up refund day: fares sum below zero.
    staged = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 8), "yellow", None, -20.0, 1.0),
         (dt.datetime(2024, 1, 1, 9), "yellow", None, 5.0, 2.0)],
        "pickup_datetime timestamp_ntz, taxi_type string, payment_type_description string, "
        "fare_amount double, trip_distance double")
    report = elt.daily_report(staged)
    row = report.collect()[0]
    assert row.total_trips == 2 and row.total_fare_amount == -15.0 and row.avg_trip_distance == 1.5
    failed = C.failed_checks(elt.report_checks_of(report))
    assert failed == [("non_negative", "total_fare_amount", 1, False)]


def test_window_bounds_closed_and_half_open(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1),), (dt.datetime(2024, 1, 31),), (dt.datetime(2024, 1, 31, 0, 0, 1),)],
        "pickup_datetime timestamp_ntz")
    half_open = df.where(elt.in_window("pickup_datetime", "2024-01-01", "2024-01-31")).count()
    assert half_open == 1
    from fareline.functions.columns import ntz_literal
    closed = df.where(F.col("pickup_datetime").between(ntz_literal("2024-01-01"),
                                                       ntz_literal("2024-01-31"))).count()
    assert closed == 2


def test_month_list_covers_partial_months():
    assert month_list("2024-01-15", "2024-02-10") == ["2024-01", "2024-02"]
    assert month_list("2023-12-31", "2024-01-01") == ["2023-12", "2024-01"]


def test_checks_taken_while_writing_equal_those_of_the_stored_tables(spark, root, tmp_path):
    wh = elt.Warehouse(spark, str(tmp_path / "warehouse"))
    elt.stage_all(spark, root, wh)
    elt.report_all(spark, wh)
    logged = {(r.table_name, r.check, r.column): (r.violations, r.passed)
              for r in spark.read.parquet(wh.table("check_results")).collect()}
    stored = {"staged_trips": elt.staged_checks(spark.read.parquet(wh.staged)),
              "trips_report": elt.report_checks_of(spark.read.parquet(wh.report))}
    assert logged == {(table, r.check, r.column): (r.violations, r.passed)
                      for table, results in stored.items() for r in results.collect()}


def test_checks_taken_while_writing_an_empty_table(spark, tmp_path):
    checks = elt.STAGED_CHECKS
    empty = spark.createDataFrame([], elt.STAGED_SCHEMA)
    counts = T.replace_table(empty, str(tmp_path / "empty"), measures=C.violation_counts(checks))
    assert C.outcomes(checks, counts) == [("not_null", "pickup_datetime", 0, True), ("not_empty", "*", 1, False)]
