"""Scalar column expressions shared by the jobs.

All helpers build JVM-side Column expressions, so they stay inside
whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire format of zone-less event times in messages and CSV exports.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_MICRO = 1_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: str | _dt.date | _dt.datetime) -> Column:
    """A zone-less timestamp literal (folded at planning, so it reaches scans)."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value if len(value) > 10 else f"{value} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def to_int(c: str | Column) -> Column:
    """Integer code: doubles truncate toward zero; NaN, infinity and overflow become null."""
    return col_(c).try_cast("int")


def to_int_or(c: str | Column, default: int) -> Column:
    """Integer with a default for null, NaN, infinite or out-of-range values."""
    return F.coalesce(to_int(c), F.lit(default))


def to_double_or(c: str | Column, default: float = 0.0) -> Column:
    """Double with a default for null, NaN or infinite values."""
    x = col_(c).cast("double")
    bad = x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.when(bad, F.lit(default)).otherwise(x)


def nan_to_null(c: str | Column) -> Column:
    x = col_(c)
    return F.when(F.isnan(x), F.lit(None)).otherwise(x)


def micros(c: str | Column) -> Column:
    """Epoch microseconds of a timestamp; zone-less values are read as UTC."""
    return F.unix_micros(col_(c).cast("timestamp"))


def ntz_from_micros(c: str | Column) -> Column:
    return F.timestamp_micros(col_(c)).cast("timestamp_ntz")


def duration_hours(start: str | Column, end: str | Column) -> Column:
    """(whole epoch seconds of end - whole epoch seconds of start) / 3600; may be negative."""
    return (F.unix_seconds(col_(end).cast("timestamp"))
            - F.unix_seconds(col_(start).cast("timestamp"))) / F.lit(3600.0)


def to_day(c: str | Column) -> Column:
    return F.to_date(col_(c))


def to_epoch_millis(c: str | Column) -> Column:
    """Zone-less timestamp to epoch milliseconds, read as UTC."""
    return F.unix_millis(col_(c).cast("timestamp"))


def from_epoch_millis(c: str | Column) -> Column:
    return F.timestamp_millis(col_(c))


def format_event_time(c: str | Column) -> Column:
    """Timestamp to ``yyyy-MM-dd HH:mm:ss`` text; fractions are dropped."""
    return F.date_format(col_(c), EVENT_TIME_FORMAT)


def parse_event_time(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a UTC timestamp; null when it does not parse."""
    return F.try_to_timestamp(col_(c), F.lit(EVENT_TIME_FORMAT)).cast("timestamp")


def tumbling_start_micros(t_micros: str | Column, width_seconds: int) -> Column:
    """Epoch-aligned start of the half-open window [t, t + width) holding the time."""
    width = width_seconds * _MICRO
    return F.floor(col_(t_micros) / F.lit(width)) * F.lit(width)


def file_month(source_file: str | Column) -> Column:
    """``YYYY-MM`` taken from a monthly file name such as ``yellow_tripdata_2024-01.parquet``."""
    return F.regexp_extract(col_(source_file), r"(\d{4}-\d{2})", 1)


def file_taxi_type(source_file: str | Column) -> Column:
    return F.regexp_extract(col_(source_file), r"^(yellow|green)_", 1)


def shortest_decimal_text(c: str | Column) -> Column:
    """Plain decimal text of a double without exponent or trailing zeros (``10.0`` -> ``10``).

    Values of 10**20 and more, which a decimal cannot hold here, keep their exponent.
    """
    text = F.coalesce(col_(c).try_cast("decimal(38,18)").cast("string"), col_(c).cast("string"))
    return F.regexp_replace(text, r"(\.[0-9]*[1-9])0+$|\.0+$", "$1")


def row_fingerprint(*parts: Column, separator: str = "") -> Column:
    """Lowercase hex MD5 of the parts' texts, null as empty.

    With the default empty separator, adjacent fields can run together, so
    (1, 23) and (12, 3) collide; pass a separator to avoid that.
    """
    texts = [F.coalesce(p.cast("string"), F.lit("")) for p in parts]
    return F.md5(F.concat_ws(separator, *texts)) if separator else F.md5(F.concat(*texts))
