"""Copy jobs, published messages and streams on Spark's own watermark and sinks."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from fareline.sources.tables import read_table
from fareline.streaming import jobs as J
from tests.conftest import assert_same_rows, rows_of


def test_copies_hold_each_message_once_after_a_restart(spark, root, tmp_path):
    jobs = [(J.stream_rides_copy, "rides", J.ride_copy_columns()), (J.stream_green_rides_copy, "green-trips", J.green_copy_columns())]
    for job, topic, columns in jobs:
        copied = job(spark, root, folder=str(tmp_path / topic))
        want = [tuple(r) for r in J.M.decode(J.read_messages(spark, root), topic).select(*columns).collect()]
        assert_same_rows(copied, want)
        assert_same_rows(job(spark, root, folder=str(tmp_path / topic)), want)


def test_green_copy_equals_reading_the_json_by_hand(spark, root):
    want = []
    for row in J.read_messages(spark, root).where("topic = 'green-trips'").select("value").collect():
        try:
            record = json.loads(bytes(row.value).decode())
        except ValueError:
            continue
        if record.get("lpep_pickup_datetime"):
            want.append((record["lpep_pickup_datetime"], record.get("lpep_dropoff_datetime")))
    got = J.stream_green_rides_copy(spark, root).select(
        *[F.date_format(c, "yyyy-MM-dd HH:mm:ss") for c in ("lpep_pickup_datetime", "lpep_dropoff_datetime")])
    assert_same_rows(got, want)


def test_late_tips_are_also_late_for_shorter_windows(spark, root):
    tips, counts = J.stream_tips_late_audit(spark, root), J.stream_late_event_audit(spark, root)
    assert tips.columns == counts.columns
    assert not tips.isEmpty() and tips.where("window_start + INTERVAL 1 HOUR > watermark").isEmpty()
    name = ["kafka_partition", "kafka_offset", "event_time", "watermark"]
    hourly = counts.where("date_trunc('HOUR', event_time) + INTERVAL 1 HOUR <= watermark").select(*name)
    assert rows_of(tips.select(*name).collect()) == rows_of(hourly.collect())
