"""Broker messages: strict classification, lenient decoding and the lateness rule.

Messages carry ``topic``, ``kafka_partition``, ``kafka_offset``,
``kafka_timestamp`` and a UTF-8 JSON ``value``. Two topics exist:

* ``rides`` - PULocationID, DOLocationID, trip_distance, total_amount and
  tpep_pickup_datetime (epoch milliseconds);
* ``green-trips`` - lpep_pickup_datetime and lpep_dropoff_datetime as
  ``yyyy-MM-dd HH:mm:ss`` text, PULocationID, DOLocationID, passenger_count,
  trip_distance, tip_amount and total_amount.

Lenient decoding keeps a message when its value is a JSON object (a leading
byte-order mark or truncated text is not) and it has an event time. Fields
match by exact name; missing fields are null; numbers sent as JSON strings are
converted; NaN and values that cannot take the field's type are null.

The lateness rule is evaluated per message in arrival order (kafka_timestamp,
kafka_partition, kafka_offset): the watermark at a message is the largest
event time of the topic's earlier messages minus the allowed delay, and a
message is dropped when the end of its window is at or before that watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.columns import micros, parse_event_time
from fareline.operators.scans import range_segments, running_max

RIDES = "rides"
GREEN = "green-trips"
ARRIVAL_ORDER = ["kafka_timestamp", "kafka_partition", "kafka_offset"]
WATERMARK_DELAY_SECONDS = 5

# Field names and types of each topic's record, in wire order.
TOPIC_FIELDS = {
    RIDES: [("PULocationID", "int"), ("DOLocationID", "int"), ("trip_distance", "double"),
            ("total_amount", "double"), ("tpep_pickup_datetime", "bigint")],
    GREEN: [("lpep_pickup_datetime", "string"), ("lpep_dropoff_datetime", "string"),
            ("PULocationID", "int"), ("DOLocationID", "int"), ("passenger_count", "int"),
            ("trip_distance", "double"), ("tip_amount", "double"), ("total_amount", "double")],
}
_US = 1_000_000
# Epoch milliseconds of the years 1 to 9999; other event times count as missing.
EVENT_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)


def value_text(value: str = "value") -> Column:
    return F.col(value).cast("string")


def _list_items(text: Column) -> Column:
    """The text and an empty object as items of a JSON list, each a map; null when this is not JSON.

    Parsed as maps so that objects holding ``NaN`` (as Python producers write
    it) still count as objects; a byte-order mark, truncated text, single quotes
    or text after the object do not. The parser stops at the end of a value, so
    the text is read as the first of two list items, which shows what follows it.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), "array<map<string,string>>",
                       {"allowSingleQuotes": "false"})


def _only_item(items: Column) -> Column:
    return F.when(F.size(items) == 2, F.get(items, F.lit(0)))


def object_keys(text: Column) -> Column:
    """Keys of a JSON object, null when the text is not a JSON object."""
    return F.map_keys(_only_item(_list_items(text)))


def status() -> Column:
    """Strict status of a message, first rule that applies: ``not_json`` (not a
    JSON object), ``missing_key``, ``extra_key`` (names are case-sensitive) or ``ok``."""
    keys = object_keys(value_text())
    found = F.lit("ok")
    for topic, fields in TOPIC_FIELDS.items():
        expected = F.array(*[F.lit(name) for name, _ in fields])
        topic_status = (
            F.when(keys.isNull(), F.lit("not_json"))
            .when(F.size(F.array_except(expected, keys)) > 0, F.lit("missing_key"))
            .when(F.size(F.array_except(keys, expected)) > 0, F.lit("extra_key"))
            .otherwise(F.lit("ok")))
        found = F.when(F.col("topic") == topic, topic_status).otherwise(found)
    return found


def classify(messages: DataFrame) -> DataFrame:
    """The status of each message, under its topic, partition and offset."""
    return messages.select("topic", "kafka_partition", "kafka_offset", status().alias("status"))


def _number(text: Column) -> Column:
    x = text.try_cast("double")
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None)).otherwise(x)


def _typed(text: Column, dtype: str) -> Column:
    if dtype == "string":
        return text
    x = _number(text)
    if dtype == "double":
        return x
    return F.when(x == F.floor(x), x.try_cast(dtype))


def decode(messages: DataFrame, topic: str, keep_meta: bool = True) -> DataFrame:
    """Leniently decode one topic's messages; adds ``event_time`` (UTC timestamp).

    Messages that are not JSON objects or have no event time are skipped.
    """
    meta = ["topic", "kafka_partition", "kafka_offset", "kafka_timestamp"] if keep_meta else []
    # A generated column keeps Spark from parsing the text again for each filter on a field.
    df = (messages.where(F.col("topic") == topic)
          .select(*meta, F.explode(F.transform(F.array(_list_items(value_text())), _only_item)).alias("_record"))
          .where(F.col("_record").isNotNull())
          .select(*meta, *[_typed(F.col("_record").getItem(name), dtype).alias(name) for name, dtype in TOPIC_FIELDS[topic]]))
    if topic == RIDES:
        pickup = F.col("tpep_pickup_datetime")
        event = F.when(pickup.between(*EVENT_MILLIS), F.timestamp_millis(pickup))
    else:
        event = parse_event_time(F.col("lpep_pickup_datetime"))
    return df.withColumn("event_time", event).where(F.col("event_time").isNotNull())


def with_watermark(decoded: DataFrame, prior_max_us: Column | None = None,
                   delay_seconds: int = WATERMARK_DELAY_SECONDS,
                   order: list[str] = ARRIVAL_ORDER) -> DataFrame:
    """Add ``watermark_us``: (largest event time of earlier messages of the topic) - delay.

    ``prior_max_us`` carries the largest event time seen before these messages
    (for example by earlier micro-batches). The running maximum is the
    two-level scan over range-partitioned segments, so no task holds a whole
    topic however many messages it has.
    """
    df = decoded.withColumn("_event_us", micros("event_time"))
    df = range_segments(df, order, ["topic"], output="_segment")
    df = running_max(df, "_event_us", order, "_segment", ["topic"], exclusive=True,
                     output="_earlier_max")
    earlier = F.col("_earlier_max")
    if prior_max_us is not None:
        earlier = F.greatest(earlier, prior_max_us)
    return (df.withColumn("watermark_us", earlier - F.lit(delay_seconds * _US))
            .drop("_segment", "_earlier_max"))


def split_late(with_wm: DataFrame, window_end_us: Column) -> DataFrame:
    """Add ``late``: the message's window ended at or before its watermark."""
    late = F.col("watermark_us").isNotNull() & (window_end_us <= F.col("watermark_us"))
    return with_wm.withColumn("late", late)


def tumbling_end_us(width_seconds: int) -> Column:
    width = width_seconds * _US
    return (F.floor(F.col("_event_us") / F.lit(width)) + 1) * F.lit(width)


def session_end_us(gap_seconds: int) -> Column:
    return F.col("_event_us") + F.lit(gap_seconds * _US)
