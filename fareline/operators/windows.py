"""Event-time windows: epoch-aligned tumbling windows and gap sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.columns import micros, tumbling_start_micros
from fareline.operators.scans import join_null_safe, running_max
from fareline.sinks.tables import materialize

_US = 1_000_000
_DAY_US = 86_400 * _US


def tumbling_counts(df: DataFrame, time_col: str, width_seconds: int, key: str,
                    sums: dict[str, str] | None = None, count_as: str | None = "num_trips",
                    out_type: str = "timestamp_ntz") -> DataFrame:
    """Per epoch-aligned window [t, t + width) and key: row count and exact sums.

    ``sums`` maps an output name to the column summed (nulls skipped).
    """
    start = tumbling_start_micros(micros(time_col), width_seconds)
    aggs = []
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    for name, column in (sums or {}).items():
        aggs.append(F.sum(column).alias(name))
    grouped = df.groupBy(start.alias("_w"), F.col(key).alias(key)).agg(*aggs)
    return grouped.select(F.timestamp_micros("_w").cast(out_type).alias("window_start"),
                          key, *[a for a in grouped.columns if a not in ("_w", key)])


def session_buckets(df: DataFrame, time_col: str, key: str, gap_seconds: int = 300) -> DataFrame:
    """Per gap-wide bucket and key: event count, first and last event time (microseconds).

    Two events in one bucket are less than a gap apart, so a bucket never holds
    a session break; sessions can be built from these summaries alone. The
    aggregate runs map-side first, so a hot key collapses before the shuffle.
    """
    gap = gap_seconds * _US
    t = micros(time_col)
    events = df.select(t.alias("_t"), F.col(key).alias(key)).where(F.col("_t").isNotNull())
    return (events.groupBy(F.floor(F.col("_t") / F.lit(gap)).alias("bucket"), key)
            .agg(F.count(F.lit(1)).alias("n"), F.min("_t").alias("first_us"),
                 F.max("_t").alias("last_us")))


def merge_buckets(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two bucket summaries of the same key column."""
    key = [c for c in a.columns if c not in ("bucket", "n", "first_us", "last_us")]
    return (a.unionByName(b).groupBy("bucket", *key)
            .agg(F.sum("n").alias("n"), F.min("first_us").alias("first_us"),
                 F.max("last_us").alias("last_us")))


def sessions_from_buckets(per_bucket_key: DataFrame, key: str, gap_seconds: int = 300,
                          per_key: bool = False, out_type: str = "timestamp_ntz",
                          count_as: str = "num_trips", written: bool = False) -> DataFrame:
    """Gap sessions from bucket summaries (see :func:`gap_sessions`).

    The summaries feed several branches of the plan, so they are written once
    to the shared checkpoint folder; their size is bounded by the time span
    and the number of keys, not by the number of events. ``written`` says the
    summaries already are a stored table.
    """
    gap = gap_seconds * _US
    scope = [key] if per_key else []
    if not written:
        per_bucket_key = materialize(per_bucket_key, "session-buckets")
    buckets = (per_bucket_key.groupBy(*scope, "bucket")
               .agg(F.min("first_us").alias("_first"), F.max("last_us").alias("_last"))
               .withColumn("_day", F.floor(F.col("bucket") * F.lit(gap) / F.lit(_DAY_US))))
    # Last event time before each bucket; a session starts where the gap is exceeded.
    linked = running_max(buckets, "_last", ["bucket"], "_day", scope, exclusive=True,
                         output="_prev_last")
    linked = linked.withColumn(
        "_start_b",
        F.when(F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") > F.lit(gap)),
               F.col("bucket")))
    linked = running_max(linked, "_start_b", ["bucket"], "_day", scope, exclusive=False,
                         output="_session")
    bounds = (linked.groupBy(*scope, "_session")
              .agg(F.min("_first").alias("_s_first"), F.max("_last").alias("_s_last")))
    bucket_session = linked.select(*scope, "bucket", "_session")
    counts = (join_null_safe(per_bucket_key, bucket_session, [*scope, "bucket"])
              .groupBy(key, "_session").agg(F.sum("n").alias(count_as)))
    out = join_null_safe(counts, bounds, [*scope, "_session"])
    return out.select(
        F.timestamp_micros("_s_first").cast(out_type).alias("window_start"),
        F.timestamp_micros(F.col("_s_last") + F.lit(gap)).cast(out_type).alias("window_end"),
        F.col(key), F.col(count_as).cast("bigint").alias(count_as))


def gap_sessions(df: DataFrame, time_col: str, key: str, gap_seconds: int = 300,
                 per_key: bool = False, out_type: str = "timestamp_ntz",
                 count_as: str = "num_trips") -> DataFrame:
    """Gap sessions: maximal runs of events each at most ``gap`` after the previous.

    A session spans [first event, last event + gap]; an event exactly one gap
    after the previous one still joins. With ``per_key`` sessions are built per
    ``key``; otherwise they span all keys and rows are counted per key within
    each session.

    Events are summarised per gap-wide bucket first, so the ordered work runs
    on bucket summaries whose number is bounded by the time span, not by the
    number of events. Linking buckets uses the two-level running maximum with
    one segment per day, so no task orders more than a day of buckets.
    """
    return sessions_from_buckets(session_buckets(df, time_col, key, gap_seconds), key,
                                 gap_seconds, per_key, out_type, count_as)
