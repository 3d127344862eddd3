"""Landings keep what was landed before; streams read folders; fingerprints see every decimal."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from fareline.functions.columns import shortest_decimal_text
from fareline.plans import elt, lake
from fareline.session import scratch_path
from fareline.sources.tables import read_table
from fareline.streaming import jobs


def test_landing_keeps_other_years(spark, root):
    target = scratch_path(spark, "lake-test")
    first = lake.land_monthly_files(spark, root, "green", 2024, target).collect()
    landed = spark.read.parquet(f"{target}/green").count()
    assert landed == sum(r["landed_rows"] for r in first) > 0
    empty = lake.land_monthly_files(spark, root, "green", 1990, target).collect()
    assert [r["status"] for r in empty] == ["missing"] * 12
    assert spark.read.parquet(f"{target}/green").count() == landed


def test_stream_reads_a_table_of_part_files(spark, root):
    folder = scratch_path(spark, "messages-test")
    messages = read_table(spark, root, "ride_messages")
    messages.repartition(3).write.parquet(f"{folder}/ride_messages.parquet")
    name = f"seen_{uuid.uuid4().hex}"
    query = (jobs.message_stream(spark, folder).writeStream.format("memory").queryName(name)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table(name).count() == messages.count()


def test_fingerprint_text_keeps_all_decimals(spark):
    rows = spark.createDataFrame([(1.00000000001,), (1.00000000002,), (10.0,), (2.5,)], "x double")
    texts = [r[0] for r in rows.select(shortest_decimal_text("x")).collect()]
    assert texts == ["1.00000000001", "1.00000000002", "10", "2.5"]


def test_window_run_ingests_only_its_months(spark, root):
    rows = elt.ingest_window(spark, root, "2024-03-01", "2024-04-01", elt.Warehouse(spark))
    months = {r[0] for r in rows.select(F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1)).distinct().collect()}
    assert months == {"2024-03"}
