"""Structured Streaming jobs over broker messages, and their batch equivalents.

Every job reads a message source with ``readStream``. Copy jobs append to Spark's file sink.
Windowed jobs process each micro-batch in ``foreachBatch``:

* the lateness rule is applied per message in arrival order, starting from
  the largest event time of earlier batches (kept in the job's state), so the
  result does not depend on how messages were cut into batches;
* windowed jobs keep only open windows in their state: per (window, zone) counts
  and sums for tumbling windows, per (gap bucket, zone) summaries for sessions.
  A window that no later message can change is written once and leaves the state;
* every output of batch ``k`` is written under ``batch=k`` and then recorded
  in a commit log. A replayed batch rewrites the same folders, and readers
  take finished windows of committed batches and open ones of the latest, so
  restarts never count a window twice. Passing copies are removed after each batch.

Offsets live in the query's checkpoint folder; each job has its own.
The ``*_result`` functions compute the same tables from a static message
table, for backfills and for checking the stream.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.columns import parse_event_time, tumbling_start_micros
from fareline.operators.scans import join_null_safe, running_max
from fareline.operators.windows import merge_buckets, session_buckets, sessions_from_buckets
from fareline.session import job, passing_scratch, path_exists, scratch_path
from fareline.sinks import tables as T
from fareline.sources.tables import table_path
from fareline.streaming import messages as M

log = logging.getLogger(__name__)

_US = 1_000_000
SEGMENT_OFFSETS = 1_000_000  # messages of a topic partition that are put in order together
COMMIT_SCHEMA = "batch_id bigint, max_event_us bigint, late_messages bigint"
MESSAGE_SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, "
                  "kafka_timestamp timestamp, key binary, value binary")


@dataclass(frozen=True)
class WindowSpec:
    """A windowed job: topic, window kind and size, key and measures."""
    topic: str
    kind: str                      # "tumbling" or "session"
    seconds: int                   # window width or session gap
    key: str = "PULocationID"
    per_key: bool = False          # sessions: per key (True) or across keys
    count_as: str | None = "num_trips"
    sums: dict = field(default_factory=dict)   # output name -> summed field

    def window_end_us(self):
        if self.kind == "tumbling":
            return M.tumbling_end_us(self.seconds)
        return M.session_end_us(self.seconds)


HOURLY_REVENUE = WindowSpec(M.RIDES, "tumbling", 3600, sums={"total_revenue": "total_amount"})
FIVE_MINUTE_COUNTS = WindowSpec(M.GREEN, "tumbling", 300)
HOURLY_TIPS = WindowSpec(M.GREEN, "tumbling", 3600, count_as=None, sums={"total_tip": "tip_amount"})
SESSIONS_GLOBAL = WindowSpec(M.GREEN, "session", 300, per_key=False)
SESSIONS_BY_ZONE = WindowSpec(M.GREEN, "session", 300, per_key=True)


# ------------------------------------------------------------------ per-batch logic

def mark_late(messages: DataFrame, spec: WindowSpec, prior_max_us: int | None = None) -> DataFrame:
    """Decoded messages of the spec's topic with ``watermark_us`` and ``late``.

    Decoded messages are written once (a few typed columns), so the JSON is
    parsed once although the ordered scan reads them in several branches.
    """
    decoded = T.materialize(M.decode(messages, spec.topic), "decoded-messages")
    prior = F.lit(prior_max_us).cast("bigint") if prior_max_us is not None else None
    return M.split_late(M.with_watermark(decoded, prior), spec.window_end_us())


def tumbling_state(kept: DataFrame, spec: WindowSpec) -> DataFrame:
    """Per (window start, key): row count and sums, which later batches add to."""
    start = tumbling_start_micros(F.col("_event_us"), spec.seconds)
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, column in spec.sums.items():
        aggs.append(F.sum(column).alias(name))
    return kept.groupBy(start.alias("window_us"), spec.key).agg(*aggs)


def merge_tumbling(a: DataFrame, b: DataFrame, spec: WindowSpec) -> DataFrame:
    return (a.unionByName(b).groupBy("window_us", spec.key)
            .agg(*[F.sum(c).alias(c) for c in ("n", *spec.sums)]))


def tumbling_table(state: DataFrame, spec: WindowSpec, out_type: str = "timestamp") -> DataFrame:
    cols = [F.timestamp_micros("window_us").cast(out_type).alias("window_start"), F.col(spec.key)]
    if spec.count_as:
        cols.append(F.col("n").cast("bigint").alias(spec.count_as))
    return state.select(*cols, *spec.sums)


def window_state(kept: DataFrame, spec: WindowSpec) -> DataFrame:
    if spec.kind == "tumbling":
        return tumbling_state(kept, spec)
    return session_buckets(kept, "event_time", spec.key, spec.seconds)


def merge_state(a: DataFrame, b: DataFrame, spec: WindowSpec) -> DataFrame:
    return merge_tumbling(a, b, spec) if spec.kind == "tumbling" else merge_buckets(a, b)


def finished_windows(state: DataFrame, spec: WindowSpec,
                     watermark_us: int | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Result rows of finished and of open windows, and the state of the open ones.

    A tumbling window is finished when it ends at or before the watermark. A session is
    finished one gap after its end, as a kept message may still join it until then.
    ``state`` is a stored table.
    """
    if spec.kind == "tumbling":
        done = (F.col("window_us") + spec.seconds * _US <= F.lit(watermark_us)) if watermark_us is not None else F.lit(False)
        return tumbling_table(state.where(done), spec), tumbling_table(state.where(~done), spec), state.where(~done)
    sessions = T.materialize(result_table(state, spec, written=True), "sessions")
    if watermark_us is None:
        return sessions.where(F.lit(False)), sessions, state
    done = F.unix_micros("window_end") + spec.seconds * _US <= F.lit(watermark_us)
    still_open = sessions.where(~done)
    start = F.min(F.unix_micros("window_start")).alias("_open_from")
    if spec.per_key:
        starts = still_open.groupBy(spec.key).agg(start)
        kept = join_null_safe(state, starts, [spec.key]).where(F.col("last_us") >= F.col("_open_from"))
    else:
        kept = state.where(F.col("last_us") >= F.lit(still_open.agg(start).collect()[0][0]))
    return sessions.where(done), still_open, kept.select(*state.columns)


def result_table(state: DataFrame, spec: WindowSpec, written: bool = False) -> DataFrame:
    if spec.kind == "tumbling":
        return tumbling_table(state, spec)
    return sessions_from_buckets(state, spec.key, spec.seconds, per_key=spec.per_key,
                                 out_type="timestamp", written=written)


# ------------------------------------------------------------------ static equivalents

@job
def read_messages(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "ride_messages"))


def window_result(messages: DataFrame, spec: WindowSpec) -> DataFrame:
    """The keyed table the stream holds after all messages, open windows included."""
    kept = mark_late(messages, spec).where(~F.col("late"))
    return result_table(window_state(kept, spec), spec)


def late_rows(messages: DataFrame, spec: WindowSpec) -> DataFrame:
    """Messages dropped as late, with their event time, window start and watermark."""
    late = mark_late(messages, spec).where(F.col("late"))
    start = tumbling_start_micros(F.col("_event_us"), spec.seconds)
    return late.select("kafka_partition", "kafka_offset", "event_time",
                       F.timestamp_micros(start).alias("window_start"),
                       F.timestamp_micros("watermark_us").alias("watermark"))


# ------------------------------------------------------------------ streaming runners

def message_stream(spark: SparkSession, folder: str, file_glob: str | None = "ride_messages.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of message rows from Parquet files in ``folder``.

    ``file_glob`` names the files to read, or a table in ``folder`` that is itself a folder
    of part files.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob and "*" not in file_glob:
        table = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_glob}")
        if table.getFileSystem(spark._jsc.hadoopConfiguration()).isDirectory(table):
            folder, file_glob = table.toString(), None
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


class CommitLog:
    """Committed micro-batches of one job, with the job's carried watermark input."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> DataFrame:
        return T.read_or_empty(self.spark, self.path, COMMIT_SCHEMA)

    def last_before(self, batch_id: int):
        rows = (self.read().where(F.col("batch_id") < batch_id)
                .orderBy(F.col("batch_id").desc()).limit(1).collect())
        return rows[0] if rows else None

    def last(self):
        rows = self.read().orderBy(F.col("batch_id").desc()).limit(1).collect()
        return rows[0] if rows else None

    def record(self, batch_id: int, max_event_us, late: int) -> None:
        row = self.spark.createDataFrame([(batch_id, max_event_us, late)], COMMIT_SCHEMA)
        T.append_rows(row.coalesce(1), self.path)


class WindowBatchHandler:
    """``foreachBatch`` body of a windowed job (see the module docstring)."""

    def __init__(self, spec: WindowSpec, folder: str):
        self.spec, self.folder = spec, folder.rstrip("/")

    def _part(self, name: str, batch_id: int) -> str:
        return f"{self.folder}/{name}/batch={batch_id}"

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(self._part(name, batch_id))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with passing_scratch(batch.sparkSession, "stream-batch"):
            self.process(batch, batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark, spec = batch.sparkSession, self.spec
        log = CommitLog(spark, f"{self.folder}/_commits")
        previous = log.last_before(batch_id)
        prior_max = previous["max_event_us"] if previous else None
        marked = T.materialize(mark_late(batch, spec, prior_max), "marked")
        stats = marked.agg(F.max("_event_us").alias("latest"), F.count_if("late").alias("late")).collect()[0]
        latest = max((t for t in (prior_max, stats["latest"]) if t is not None), default=None)
        watermark = None if latest is None else latest - M.WATERMARK_DELAY_SECONDS * _US

        state = window_state(marked.where(~F.col("late")), spec)
        if previous is not None:
            state = merge_state(spark.read.parquet(self._part("state", previous["batch_id"])), state, spec)
        finished, still_open, kept = finished_windows(T.materialize(state, "state"), spec, watermark)
        self._write(finished, "finished", batch_id)
        self._write(still_open, "open", batch_id)
        self._write(kept, "state", batch_id)

        start = tumbling_start_micros(F.col("_event_us"), spec.seconds)
        self._write(marked.where("late").select(
            "kafka_partition", "kafka_offset", "event_time", spec.key,
            F.timestamp_micros(start).alias("window_start"),
            F.timestamp_micros("watermark_us").alias("watermark")), "late", batch_id)
        self.commit(log, batch_id, latest, stats["late"])

    def commit(self, batches: CommitLog, batch_id: int, latest: int | None, late: int) -> None:
        """Make the batch's outputs count; until then readers ignore them."""
        batches.record(batch_id, latest, late)
        log.info("%s: batch %d dropped %d late messages", self.folder, batch_id, late)


def run_stream(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
               interval: str = "10 seconds"):
    """Run ``handler`` for each micro-batch; ``available_now`` drains the input and stops."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _committed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Rows that committed batches wrote to one output of a job."""
    last = CommitLog(spark, f"{folder}/_commits").last()
    if last is None:
        raise RuntimeError(f"{folder}: no committed batch")
    return spark.read.parquet(f"{folder}/{name}").where(F.col("batch") <= last["batch_id"])


def window_table(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table of a windowed job: finished windows and those open after the last batch."""
    last = CommitLog(spark, f"{folder}/_commits").last()
    finished = _committed(spark, folder, "finished").drop("batch")
    return finished.unionByName(spark.read.parquet(f"{folder}/open/batch={last['batch_id']}"))


def late_table(spark: SparkSession, folder: str) -> DataFrame:
    """All late messages of committed batches."""
    return _committed(spark, folder, "late").drop("batch")


def start_window_job(spark: SparkSession, source: str, spec: WindowSpec, folder: str,
                     available_now: bool = True, file_glob: str | None = "ride_messages.parquet"):
    stream = message_stream(spark, source, file_glob).where(F.col("topic") == spec.topic)
    return run_stream(stream, WindowBatchHandler(spec, folder), f"{folder}/_checkpoint",
                      available_now)


def _job_folder(spark, folder, label):
    return (folder or scratch_path(spark, label)).rstrip("/")


# ------------------------------------------------------------------ registered jobs

@job
def stream_hourly_revenue(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Hourly trips and revenue per pickup zone over ride messages, kept in a keyed table."""
    folder = _job_folder(spark, folder, "hourly-revenue")
    start_window_job(spark, root, HOURLY_REVENUE, folder)
    return window_table(spark, folder)


@job
def stream_green_five_minute_counts(spark: SparkSession, root: str,
                                    folder: str | None = None) -> DataFrame:
    """Five-minute trip counts per pickup zone over green-trip messages."""
    folder = _job_folder(spark, folder, "five-minute-counts")
    start_window_job(spark, root, FIVE_MINUTE_COUNTS, folder)
    return window_table(spark, folder)


@job
def stream_green_hourly_tips(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Hourly tip totals per pickup zone over green-trip messages, in their own table."""
    folder = _job_folder(spark, folder, "hourly-tips")
    start_window_job(spark, root, HOURLY_TIPS, folder)
    return window_table(spark, folder)


@job
def stream_green_sessions_global(spark: SparkSession, root: str,
                                 folder: str | None = None) -> DataFrame:
    """Gap sessions over all green-trip messages; trips per zone in each session."""
    folder = _job_folder(spark, folder, "sessions-global")
    start_window_job(spark, root, SESSIONS_GLOBAL, folder)
    return window_table(spark, folder)


@job
def stream_green_sessions_by_zone(spark: SparkSession, root: str,
                                  folder: str | None = None) -> DataFrame:
    """Gap sessions of green-trip messages per pickup zone."""
    folder = _job_folder(spark, folder, "sessions-by-zone")
    start_window_job(spark, root, SESSIONS_BY_ZONE, folder)
    return window_table(spark, folder)


@job
def stream_late_event_audit(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Messages the five-minute green count dropped as late, with the watermark that dropped them."""
    folder = _job_folder(spark, folder, "five-minute-counts")
    start_window_job(spark, root, FIVE_MINUTE_COUNTS, folder)
    return late_table(spark, folder).drop(FIVE_MINUTE_COUNTS.key)


@job
def stream_tips_late_audit(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Messages the hourly tips job dropped as late, with the watermark that dropped them."""
    folder = _job_folder(spark, folder, "hourly-tips")
    start_window_job(spark, root, HOURLY_TIPS, folder)
    return late_table(spark, folder).drop(HOURLY_TIPS.key)


@job
def stream_session_late_audit(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Messages the green session jobs dropped as late, with the watermark that dropped them."""
    folder = _job_folder(spark, folder, "sessions-global")
    start_window_job(spark, root, SESSIONS_GLOBAL, folder)
    return late_table(spark, folder).select("kafka_partition", "kafka_offset", "event_time", "watermark")


def ride_copy_columns():
    return ["PULocationID", "DOLocationID", "trip_distance", "total_amount",
            F.col("event_time").alias("pickup_datetime")]


def green_copy_columns():
    return [F.col("event_time").alias("lpep_pickup_datetime"),
            parse_event_time(F.col("lpep_dropoff_datetime")).alias("lpep_dropoff_datetime"),
            "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
            "tip_amount", "total_amount"]


def start_position(spark: SparkSession, folder: str, started_at: str) -> Column:
    """Condition for messages that arrived since the job's first start.

    The first start stores its instant; later starts use the stored one, so messages that
    arrived while the job was down are read.
    """
    path = f"{folder}/_first_start"
    if not path_exists(spark, path):
        T.write_new(spark.range(1).select(F.lit(started_at).cast("timestamp").alias("started_at")), path)
    return F.col("kafka_timestamp") >= F.lit(spark.read.parquet(path).collect()[0][0])


def copy_stream(rows: DataFrame, folder: str):
    """Append a stream's rows to the Parquet table ``<folder>/table``; drains the input and stops.

    The file sink logs the files of each finished batch in the table, and readers take only
    those, so neither a restart nor a lost executor adds a row twice.
    """
    query = (rows.writeStream.format("parquet").outputMode("append").trigger(availableNow=True)
             .option("checkpointLocation", f"{folder}/_checkpoint").start(f"{folder}/table"))
    query.awaitTermination()
    return query


def _copy_job(spark, root, topic, columns, folder, label, started_at=None):
    folder = _job_folder(spark, folder, label)
    stream = message_stream(spark, root)
    if started_at is not None:
        stream = stream.where(start_position(spark, folder, started_at))
    rows = M.decode(stream, topic).select(*columns)
    copy_stream(rows, folder)
    return spark.read.schema(rows.schema).parquet(f"{folder}/table")


@job
def stream_rides_copy(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Ride messages copied into a table with the epoch pickup converted to a timestamp."""
    return _copy_job(spark, root, M.RIDES, ride_copy_columns(), folder, "rides-copy")


@job
def stream_rides_from_latest(spark: SparkSession, root: str, started_at: str = "2024-03-07 00:00:00",
                             folder: str | None = None) -> DataFrame:
    """Ride messages that arrived since the job's first start, copied as ``stream_rides_copy`` does."""
    return _copy_job(spark, root, M.RIDES, ride_copy_columns(), folder, "rides-from-latest", started_at)


@job
def stream_green_rides_copy(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Green-trip messages copied into a table with their eight fields."""
    return _copy_job(spark, root, M.GREEN, green_copy_columns(), folder, "green-copy")


# ------------------------------------------------------------------ message audits

@job
def ride_message_decode(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Strict status of every message; non-ok messages are written to a quarantine."""
    folder = _job_folder(spark, folder, "message-quarantine")
    judged = T.materialize(read_messages(spark, root).withColumn("status", M.status())
                           .withColumn("value", F.when(F.col("status") != "ok", F.col("value"))), "judged-messages")
    T.replace_table(judged.where(F.col("status") != "ok"), f"{folder}/quarantine")
    return judged.select("topic", "kafka_partition", "kafka_offset", "status")


@job
def message_lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: messages, undecoded ones, out-of-order arrivals and the
    largest arrival delay beyond event time (seconds)."""
    messages, partition = read_messages(spark, root), ["topic", "kafka_partition"]
    decoded = [M.decode(messages, topic).select(*partition, "kafka_offset", F.unix_micros("kafka_timestamp").alias("arrived"),
                                                F.unix_micros("event_time").alias("happened")) for topic in (M.RIDES, M.GREEN)]
    # Offsets only grow within a topic partition, so blocks of offsets cut it in arrival order.
    segment = F.coalesce(F.floor(F.col("kafka_offset") / SEGMENT_OFFSETS), F.lit(-1))
    times = T.materialize(decoded[0].union(decoded[1]).withColumn("segment", segment), "event-times")
    scanned = running_max(times, "happened", ["kafka_offset"], "segment", partition, exclusive=True, output="earlier")
    late = F.col("happened") < F.col("earlier") - F.lit(M.WATERMARK_DELAY_SECONDS * _US)
    stats = scanned.groupBy(*partition).agg(
        F.count(F.lit(1)).alias("decoded"), F.count_if(late).alias("out_of_order"),
        F.max((F.col("arrived") - F.col("happened")) / F.lit(float(_US))).alias("max_delay_seconds"))
    counts = (messages.where(F.col("topic").isin(M.RIDES, M.GREEN)).groupBy(*partition)
              .agg(F.count(F.lit(1)).alias("messages")))
    return join_null_safe(counts, stats, partition, "left").select(
        *partition, "messages", (F.col("messages") - F.coalesce("decoded", F.lit(0))).alias("undecoded"),
        F.coalesce("out_of_order", F.lit(0)).cast("bigint").alias("out_of_order"), "max_delay_seconds")
