"""Windows, sessions, cleaning and the lateness rule on rows the tests build."""

from __future__ import annotations

import datetime as dt
import json

from fareline.operators.trips import clean_green_fields
from fareline.operators.windows import gap_sessions, tumbling_counts
from fareline.streaming import jobs as J
from fareline.streaming import messages as M

T0 = dt.datetime(2024, 3, 4)


def _events(spark, rows):
    return spark.createDataFrame([(T0 + dt.timedelta(minutes=m), z) for m, z in rows],
                                 "t timestamp_ntz, zone int")


def test_global_and_per_zone_sessions(spark):
    # Zone 1 at 00:00 and 00:08, zone 2 at 00:04.
    df = _events(spark, [(0, 1), (8, 1), (4, 2)])
    glob = sorted(tuple(r) for r in gap_sessions(df, "t", "zone", 300).collect())
    assert glob == [(T0, T0 + dt.timedelta(minutes=13), 1, 2),
                    (T0, T0 + dt.timedelta(minutes=13), 2, 1)]
    per_zone = gap_sessions(df, "t", "zone", 300, per_key=True).collect()
    assert len(per_zone) == 3


def test_exact_gap_joins_the_session_and_null_zone_is_a_group(spark):
    df = _events(spark, [(0, None), (5, None), (11, None)])
    rows = sorted(tuple(r) for r in gap_sessions(df, "t", "zone", 300, per_key=True).collect())
    assert rows == [(T0, T0 + dt.timedelta(minutes=10), None, 2),
                    (T0 + dt.timedelta(minutes=11), T0 + dt.timedelta(minutes=16), None, 1)]


def test_tumbling_windows_are_epoch_aligned(spark):
    df = _events(spark, [(0, 1), (4, 1), (5, 1), (61, 1)])
    counts = sorted(tuple(r) for r in tumbling_counts(df, "t", 300, "zone").collect())
    assert [c[2] for c in counts] == [2, 1, 1]
    assert counts[1][0] == T0 + dt.timedelta(minutes=5)


def test_cleaning_defaults(spark):
    df = spark.createDataFrame(
        [(T0, T0, None, None, None, None, None, None),
         (T0, T0, 5, 6, float("nan"), float("nan"), 1.5, float("inf")),
         (T0, T0, 5, 6, 2.9, 1.0, -2.0, 3.0)],
        "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
        "PULocationID int, DOLocationID int, passenger_count double, trip_distance double, "
        "tip_amount double, total_amount double")
    rows = [tuple(r)[2:] for r in clean_green_fields(df).collect()]
    assert rows == [(0, 0, 1, 0.0, 0.0, 0.0), (5, 6, 1, 0.0, 1.5, 0.0), (5, 6, 2, 1.0, -2.0, 3.0)]


def _message(offset, minute, second=0):
    # Made-up green-trip message; one per offset, arriving in offset order.
    pickup = T0 + dt.timedelta(minutes=minute, seconds=second)
    value = {"lpep_pickup_datetime": pickup.strftime("%Y-%m-%d %H:%M:%S"),
             "lpep_dropoff_datetime": pickup.strftime("%Y-%m-%d %H:%M:%S"),
             "PULocationID": 7, "DOLocationID": 8, "passenger_count": 1,
             "trip_distance": 1.0, "tip_amount": 0.0, "total_amount": 5.0}
    return ("green-trips", 0, offset, T0 + dt.timedelta(seconds=offset),
            None, json.dumps(value).encode())


def test_late_messages_follow_the_per_message_rule(spark):
    messages = spark.createDataFrame(
        [_message(0, 1), _message(1, 5, 6), _message(2, 2), _message(3, 3), _message(4, 5)],
        J.MESSAGE_SCHEMA)
    counts = {r.window_start.replace(tzinfo=None): r.num_trips
              for r in J.window_result(messages, J.FIVE_MINUTE_COUNTS).collect()}
    assert counts == {T0: 1, T0 + dt.timedelta(minutes=5): 2}
    late = sorted(r.kafka_offset for r in J.late_rows(messages, J.FIVE_MINUTE_COUNTS).collect())
    assert late == [2, 3]


def test_nan_and_string_numbers_decode(spark):
    # Made-up ride messages; the second is the same text behind a byte-order mark.
    value = ('{"PULocationID": "42", "DOLocationID": 3, "trip_distance": NaN, '
             '"total_amount": 1.5, "tpep_pickup_datetime": 1709510429362}')
    bom = "﻿" + value
    messages = spark.createDataFrame(
        [("rides", 0, 0, T0, None, value.encode()), ("rides", 0, 1, T0, None, bom.encode())],
        J.MESSAGE_SCHEMA)
    rows = M.decode(messages, M.RIDES).collect()
    assert len(rows) == 1
    assert rows[0].PULocationID == 42 and rows[0].trip_distance is None


def test_repeated_json_key_does_not_fail_decoding(spark):
    # Made-up ride message that repeats a key.
    value = ('{"PULocationID": 1, "PULocationID": 2, "DOLocationID": 3, "trip_distance": 1.0, '
             '"total_amount": 1.5, "tpep_pickup_datetime": 1709510429362}')
    messages = spark.createDataFrame([("rides", 0, 0, T0, None, value.encode())], J.MESSAGE_SCHEMA)
    from fareline.session import apply_settings
    apply_settings(spark)
    assert [r.status for r in M.classify(messages).collect()] == ["ok"]
    assert M.decode(messages, M.RIDES).count() == 1
