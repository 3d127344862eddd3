"""Late messages, open windows and start positions against a message-by-message reading."""

from __future__ import annotations

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fareline.plans import late_messages as L
from fareline.streaming import jobs as J
from fareline.streaming import messages as M
from tests.test_streams import EPOCH, _five_end, _int, decoded_events, split_by_lateness


def _micros(t):
    return (t.replace(tzinfo=None) - EPOCH) // dt.timedelta(microseconds=1)


def test_losses_per_partition(spark, root):
    rows = pq.read_table(f"{root}/spread_green_messages.parquet").to_pylist()
    kept, late = split_by_lateness(decoded_events(rows, M.GREEN), _five_end)
    counts = [collections.Counter(e[3]["kafka_partition"] for e, _ in part) for part in (late, kept)]
    want = {p: (n, n - counts[0][p] - counts[1][p], counts[0][p], counts[1][p])
            for p, n in collections.Counter(r["kafka_partition"] for r in rows).items()}
    got = {r[0]: tuple(r)[1:] for r in L.green_partition_losses(spark, root).collect()}
    assert got == want and any(late for _, _, late, _ in want.values())


def test_repair_counts_every_message_once(spark, root, tmp_path):
    events = decoded_events(pq.read_table(f"{root}/ride_messages.parquet").to_pylist(), M.GREEN)
    want = collections.Counter((e[1] // 300_000_000 * 300_000_000, _int(e[2].get("PULocationID"))) for e in events)
    for _ in range(2):
        repaired = L.five_minute_late_repair(spark, root, str(tmp_path)).collect()
        assert repaired and all(r.num_trips == r.streamed_trips + r.late_trips for r in repaired)
        stored = spark.read.parquet(f"{tmp_path}/repaired").collect()
        assert {(_micros(r.window_start), r.PULocationID): r.num_trips for r in stored} == dict(want)


def test_session_late_audit(spark, root):
    events = decoded_events(pq.read_table(f"{root}/ride_messages.parquet").to_pylist(), M.GREEN)
    _, late = split_by_lateness(events, lambda t: t + 300_000_000)
    got = {(r.kafka_partition, r.kafka_offset): (_micros(r.event_time), _micros(r.watermark))
           for r in J.stream_session_late_audit(spark, root).collect()}
    assert got == {(e[3]["kafka_partition"], e[3]["kafka_offset"]): (e[1], wm) for e, wm in late}


@pytest.mark.parametrize("spec", [J.FIVE_MINUTE_COUNTS, J.SESSIONS_GLOBAL, J.SESSIONS_BY_ZONE])
def test_state_keeps_only_open_windows(spark, root, tmp_path, spec):
    arrival = F.unix_micros("kafka_timestamp")
    messages = J.read_messages(spark, root).where(F.col("topic") == spec.topic).withColumn("_t", arrival)
    bounds = [0, *messages.approxQuantile("_t", [0.3, 0.6], 0.0), 2**62]
    handler = J.WindowBatchHandler(spec, str(tmp_path))
    for batch, (low, high) in enumerate(zip(bounds, bounds[1:])):
        handler(messages.where(F.col("_t").between(int(low) + 1, int(high))).drop("_t"), batch)
        assert spark.read.parquet(f"{tmp_path}/state/batch={batch}").count() < 20
    split, whole = J.window_table(spark, str(tmp_path)), J.window_result(messages.drop("_t"), spec)
    assert sorted(map(str, split.collect())) == sorted(map(str, whole.collect()))


def test_only_the_first_start_sets_the_position(spark, root, tmp_path):
    everything = J.stream_rides_copy(spark, root).count()
    since = "2024-03-07 00:00:00"
    arrived = M.decode(J.read_messages(spark, root).where(F.col("kafka_timestamp") >= since), M.RIDES).count()
    folder = str(tmp_path)
    assert J.stream_rides_from_latest(spark, root, since, folder).count() == arrived < everything
    assert J.stream_rides_from_latest(spark, root, "2024-03-09 00:00:00", folder).count() == arrived
    assert J.stream_rides_from_latest(spark, root, "2000-01-01 00:00:00").count() == everything
