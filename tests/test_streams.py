"""Message jobs against a message-by-message Python reading of the same table."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math

import pyarrow.parquet as pq
import pytest

from fareline.streaming import jobs as J
from fareline.streaming import messages as M

RIDE_KEYS = ["PULocationID", "DOLocationID", "trip_distance", "total_amount", "tpep_pickup_datetime"]
GREEN_KEYS = ["lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
              "passenger_count", "trip_distance", "tip_amount", "total_amount"]
EPOCH = dt.datetime(1970, 1, 1)


def _load(value: bytes):
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    return obj if isinstance(obj, dict) else None


def _num(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        x = float(v)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(x) or math.isinf(x) else x


def _int(v):
    x = _num(v)
    return int(x) if x is not None and x == math.floor(x) else None


def decoded_events(rows, topic):
    """(arrival key, event microseconds, record) of decodable messages of a topic."""
    out = []
    for r in rows:
        if r["topic"] != topic:
            continue
        obj = _load(r["value"])
        if obj is None:
            continue
        if topic == M.RIDES:
            ms = _int(obj.get("tpep_pickup_datetime"))
            if ms is None:
                continue
            t = ms * 1000
        else:
            try:
                when = dt.datetime.strptime(str(obj.get("lpep_pickup_datetime")), "%Y-%m-%d %H:%M:%S")
            except ValueError:
                continue
            t = (when - EPOCH) // dt.timedelta(microseconds=1)
        ts = r["kafka_timestamp"].replace(tzinfo=None)
        out.append(((ts, r["kafka_partition"], r["kafka_offset"]), t, obj, r))
    return sorted(out, key=lambda e: e[0])


def split_by_lateness(events, end_of):
    kept, late, high = [], [], None
    for e in events:
        wm = None if high is None else high - 5_000_000
        (late if wm is not None and end_of(e[1]) <= wm else kept).append((e, wm))
        high = e[1] if high is None else max(high, e[1])
    return kept, late


@pytest.fixture(scope="module")
def messages(root):
    return pq.read_table(f"{root}/ride_messages.parquet").to_pylist()


def _hour_end(t):
    return (t // 3_600_000_000 + 1) * 3_600_000_000


def _five_end(t):
    return (t // 300_000_000 + 1) * 300_000_000


def test_hourly_revenue_matches_message_by_message(spark, root, messages):
    kept, _ = split_by_lateness(decoded_events(messages, M.RIDES), _hour_end)
    amounts = collections.defaultdict(list)
    for (key, t, obj, _), _wm in kept:
        amounts[(t // 3_600_000_000, _int(obj.get("PULocationID")))].append(_num(obj.get("total_amount")))
    got = {}
    for r in J.stream_hourly_revenue(spark, root).collect():
        start = (r.window_start.replace(tzinfo=None) - EPOCH) // dt.timedelta(hours=1)
        got[(start, r.PULocationID)] = (r.num_trips, r.total_revenue)
    assert {k: trips for k, (trips, _) in got.items()} == {k: len(v) for k, v in amounts.items()}
    for k, (_, revenue) in got.items():
        known = [a for a in amounts[k] if a is not None]
        assert revenue == (pytest.approx(math.fsum(known), rel=1e-12, abs=1e-9) if known else None)


def test_late_audit_matches_message_by_message(spark, root, messages):
    _, late = split_by_lateness(decoded_events(messages, M.GREEN), _five_end)
    want = {(e[3]["kafka_partition"], e[3]["kafka_offset"]): wm for e, wm in late}
    got = {(r.kafka_partition, r.kafka_offset):
           (r.watermark.replace(tzinfo=None) - EPOCH) // dt.timedelta(microseconds=1)
           for r in J.stream_late_event_audit(spark, root).collect()}
    assert got == want


def test_global_sessions_match_message_by_message(spark, root, messages):
    kept, _ = split_by_lateness(decoded_events(messages, M.GREEN), lambda t: t + 300_000_000)
    events = sorted((e[1], _int(e[2].get("PULocationID"))) for e, _ in kept)
    want = collections.Counter()
    start = last = None
    members = []
    for t, zone in events + [(None, None)]:
        if t is None or (last is not None and t - last > 300_000_000):
            for z in members:
                want[(start, last + 300_000_000, z)] += 1
            members, start = [], t
        if t is None:
            break
        if start is None:
            start = t
        members.append(zone)
        last = t
    got = {((r.window_start.replace(tzinfo=None) - EPOCH) // dt.timedelta(microseconds=1),
            (r.window_end.replace(tzinfo=None) - EPOCH) // dt.timedelta(microseconds=1),
            r.PULocationID): r.num_trips
           for r in J.stream_green_sessions_global(spark, root).collect()}
    assert got == dict(want)


def test_message_status_matches_json_reading(spark, root, messages):
    want = {}
    for r in messages:
        obj = _load(r["value"])
        expected = RIDE_KEYS if r["topic"] == M.RIDES else GREEN_KEYS
        if obj is None:
            status = "not_json"
        elif set(expected) - set(obj):
            status = "missing_key"
        elif set(obj) - set(expected):
            status = "extra_key"
        else:
            status = "ok"
        want[(r["topic"], r["kafka_partition"], r["kafka_offset"])] = status
    got = {(r.topic, r.kafka_partition, r.kafka_offset): r.status
           for r in J.ride_message_decode(spark, root).collect()}
    assert got == want


def test_stream_equals_static_and_survives_restart(spark, root, tmp_path_factory):
    messages = J.read_messages(spark, root)
    static = J.window_result(messages, J.FIVE_MINUTE_COUNTS)
    folder = str(tmp_path_factory.mktemp("five-minute"))
    first = J.stream_green_five_minute_counts(spark, root, folder)
    assert first.exceptAll(static).count() == 0 and static.exceptAll(first).count() == 0
    restarted = J.stream_green_five_minute_counts(spark, root, folder)
    assert restarted.exceptAll(static).count() == 0 and static.exceptAll(restarted).count() == 0


def test_replayed_batch_leaves_table_unchanged(spark, root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("replay"))
    handler = J.WindowBatchHandler(J.HOURLY_REVENUE, folder)
    batch = J.read_messages(spark, root)
    handler(batch, 0)
    once = J.window_table(spark, folder).collect()
    handler(batch, 0)
    twice = J.window_table(spark, folder).collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, twice))


def test_batches_in_arrival_order_equal_one_batch(spark, root, tmp_path_factory):
    from pyspark.sql import functions as F
    messages = J.read_messages(spark, root).where(F.col("topic") == M.RIDES)
    folder = str(tmp_path_factory.mktemp("two-batches"))
    handler = J.WindowBatchHandler(J.HOURLY_REVENUE, folder)
    ordered = messages.withColumn("_t", F.unix_micros("kafka_timestamp"))
    median_t = ordered.approxQuantile("_t", [0.5], 0.0)[0]
    handler(ordered.where(F.col("_t") <= median_t).drop("_t"), 0)
    handler(ordered.where(F.col("_t") > median_t).drop("_t"), 1)
    split = J.window_table(spark, folder)
    whole = J.window_result(messages, J.HOURLY_REVENUE)
    assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0


def test_lateness_profile_matches_message_by_message(spark, root, messages):
    want = {}
    for topic in (M.RIDES, M.GREEN):
        events = decoded_events(messages, topic)
        by_partition = collections.defaultdict(list)
        for key, t, _obj, r in events:
            by_partition[r["kafka_partition"]].append((r["kafka_offset"], t, r["kafka_timestamp"]))
        totals = collections.Counter(r["kafka_partition"] for r in messages if r["topic"] == topic)
        for part, total in totals.items():
            rows = sorted(by_partition.get(part, []))
            high, late, delay = None, 0, None
            for _off, t, arrival in rows:
                if high is not None and t < high - 5_000_000:
                    late += 1
                high = t if high is None else max(high, t)
                arrived = (arrival.replace(tzinfo=None) - EPOCH) // dt.timedelta(microseconds=1)
                d = (arrived - t) / 1e6
                delay = d if delay is None else max(delay, d)
            want[(topic, part)] = (total, total - len(rows), late, round(delay, 6))
    got = {(r.topic, r.kafka_partition): (r.messages, r.undecoded, r.out_of_order,
                                          round(r.max_delay_seconds, 6))
           for r in J.message_lateness_profile(spark, root).collect()}
    assert got == want
