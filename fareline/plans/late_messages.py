"""Repairs of stored windows: messages lost to lateness, and messages published twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.columns import tumbling_start_micros
from fareline.operators.scans import join_null_safe
from fareline.plans.trip_reports import upsert_windows
from fareline.session import job, scratch_path
from fareline.sinks.tables import materialize
from fareline.sources.tables import read_table
from fareline.streaming import jobs as J
from fareline.streaming import messages as M


@job
def green_partition_losses(spark: SparkSession, root: str) -> DataFrame:
    """Messages that the five-minute job keeps, skips and drops as late, per topic partition.

    One watermark serves the whole topic, so a partition that stalls loses messages to the others.
    """
    messages = read_table(spark, root, "spread_green_messages").where(F.col("topic") == M.GREEN)
    decoded = J.mark_late(messages, J.FIVE_MINUTE_COUNTS).groupBy("kafka_partition").agg(
        F.count_if("late").alias("late"), F.count_if(~F.col("late")).alias("kept"))
    counts = (messages.groupBy("kafka_partition").agg(F.count(F.lit(1)).alias("messages"))
              .join(decoded, "kafka_partition", "left").fillna(0, ["late", "kept"]))
    return counts.select("kafka_partition", "messages",
                         (F.col("messages") - F.col("late") - F.col("kept")).alias("skipped"), "late", "kept")


@job
def five_minute_late_repair(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Add messages dropped as late to the stored five-minute counts; returns the repaired windows.

    Counts are always taken from the stream's own tables, so repeating the repair changes nothing.
    """
    folder = (folder or scratch_path(spark, "five-minute-counts")).rstrip("/")
    J.start_window_job(spark, root, J.FIVE_MINUTE_COUNTS, folder)
    key = ["window_start", "PULocationID"]
    streamed = J.window_table(spark, folder).select(*key, F.col("num_trips").alias("streamed_trips"),
                                                    F.lit(0).alias("late_trips"))
    late = J.late_table(spark, folder).select(*key, F.lit(0).alias("streamed_trips"), F.lit(1).alias("late_trips"))
    counts = streamed.unionByName(late).groupBy(*key).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("streamed_trips", "late_trips")])
    counts = counts.withColumn("num_trips", F.col("streamed_trips") + F.col("late_trips"))
    return upsert_windows(counts, f"{folder}/repaired").where("late_trips > 0")


@job
def hourly_revenue_replay_repair(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Take rides that were published twice out of the stored hourly revenue; returns the repaired windows.

    A message is a replay if an earlier one of the topic has the same value. The repaired table
    lies beside the stream's own, from which counts are taken, so repeating the repair changes nothing.
    """
    folder = (folder or scratch_path(spark, "hourly-revenue")).rstrip("/")
    spec, key = J.HOURLY_REVENUE, ["window_start", "PULocationID"]
    J.start_window_job(spark, root, spec, folder)
    stored = J.window_table(spark, folder)
    messages = J.read_messages(spark, root)
    place = ["kafka_partition", "kafka_offset"]
    # Named by partition and offset, so the many copies of one value do not meet in one task.
    first = (messages.where(F.col("topic") == spec.topic).groupBy("value")
             .agg(F.min(F.struct(*M.ARRIVAL_ORDER)).alias("first")).select("first.kafka_partition", "first.kafka_offset")
             .withColumn("original", F.lit(True)))
    counted = J.mark_late(messages, spec).where("NOT late").join(first, place, "left")
    original = F.col("original").isNotNull()
    start = F.timestamp_micros(tumbling_start_micros(F.col("_event_us"), spec.seconds))
    windows = counted.groupBy(start.alias("window_start"), "PULocationID").agg(
        F.count_if(~original).alias("replayed_trips"), F.count_if(original).alias("num_trips"),
        F.sum(F.when(original, F.col("total_amount"))).alias("total_revenue")).where("replayed_trips > 0")
    repaired = join_null_safe(windows, stored.select(*key, F.col("num_trips").alias("streamed_trips")), key)
    repaired = materialize(repaired.select(*key, "streamed_trips", "replayed_trips", "num_trips", "total_revenue"), "repaired")
    upsert_windows(stored, f"{folder}/repaired")
    upsert_windows(repaired.select(*stored.columns), f"{folder}/repaired")
    return repaired
