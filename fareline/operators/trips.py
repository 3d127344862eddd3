"""Row-level trip operators: layout normalisation, cleaning, deduplication and lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.columns import (
    format_event_time, to_double_or, to_int, to_int_or,
)
from fareline.sources.tables import DROPOFF, PICKUP

# Staging key that deduplication runs on, and the survivor order (ascending,
# nulls last) that picks one row per key.
DEDUPE_KEY = ["pickup_datetime", "dropoff_datetime", "vendor_id", "trip_distance"]
SURVIVOR_ORDER = ["taxi_type", "fare_amount", "passenger_count", "payment_type"]


def staging_columns(df: DataFrame, taxi_type: str) -> DataFrame:
    """Map one raw layout to the staging columns used by deduplication and reports."""
    return df.select(
        F.col(PICKUP[taxi_type]).alias("pickup_datetime"),
        F.col(DROPOFF[taxi_type]).alias("dropoff_datetime"),
        to_int("VendorID").alias("vendor_id"),
        to_int("passenger_count").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        to_int("payment_type").alias("payment_type"),
        F.lit(taxi_type).alias("taxi_type"),
    )


def staging_trips(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Both layouts as one bag of staging rows (no filter, repeats kept)."""
    return staging_columns(yellow, "yellow").unionByName(staging_columns(green, "green"))


# Canonical snake_case trip schema, in column order.
CANONICAL_COLUMNS = [
    "taxi_type", "source_file", "vendor_id", "pickup_datetime", "dropoff_datetime",
    "passenger_count", "trip_distance", "ratecode_id", "store_and_fwd_flag",
    "pu_location_id", "do_location_id", "payment_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "trip_type", "congestion_surcharge",
]
_RENAMES = {
    "VendorID": "vendor_id", "RatecodeID": "ratecode_id",
    "PULocationID": "pu_location_id", "DOLocationID": "do_location_id",
}
_INT_CODES = {"vendor_id", "passenger_count", "ratecode_id", "pu_location_id",
              "do_location_id", "payment_type", "trip_type"}


def snake_case(name: str) -> str:
    """``VendorID`` -> ``vendor_id``, ``Trip_Pickup_DateTime`` -> ``trip_pickup_date_time``."""
    if name in _RENAMES:
        return _RENAMES[name]
    out = []
    for i, ch in enumerate(name):
        if ch.isupper() and i > 0 and (name[i - 1].islower() or name[i - 1].isdigit()):
            out.append("_")
        out.append(ch.lower())
    return "".join(out).replace("__", "_")


def canonical_trips(df: DataFrame, taxi_type: str) -> DataFrame:
    """One raw layout onto the canonical schema: snake_case names, one pickup/dropoff pair,
    integer codes as int (doubles truncate, NaN is null); absent columns are null."""
    present = {}
    for name in df.columns:
        if name == PICKUP[taxi_type]:
            present["pickup_datetime"] = F.col(name)
        elif name == DROPOFF[taxi_type]:
            present["dropoff_datetime"] = F.col(name)
        else:
            present[snake_case(name)] = F.col(name)
    cols = []
    for name in CANONICAL_COLUMNS:
        if name == "taxi_type":
            c = F.lit(taxi_type)
        elif name in present:
            c = present[name]
            if name in _INT_CODES:
                c = to_int(c)
        else:
            c = F.lit(None)
        cols.append(c.cast(_CANONICAL_TYPES[name]).alias(name))
    return df.select(*cols)


_CANONICAL_TYPES = {
    **{c: "double" for c in CANONICAL_COLUMNS},
    **{c: "int" for c in _INT_CODES},
    "taxi_type": "string", "source_file": "string", "store_and_fwd_flag": "string",
    "pickup_datetime": "timestamp_ntz", "dropoff_datetime": "timestamp_ntz",
}


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull().alias(f"{c}__is_null"), F.col(c).alias(c)]


def dedupe(df: DataFrame, keys: list[str] = DEDUPE_KEY,
           order: list[str] = SURVIVOR_ORDER, carry: list[str] | None = None) -> DataFrame:
    """Keep one row per key: the first by ``order`` ascending with nulls last.

    Null key values group together. Implemented as an aggregate of the minimum
    ordered struct, so duplicates collapse map-side (partial aggregation) and a
    hot key never lands whole in one task; the survivor does not depend on
    partitioning. Remaining ties are exact copies in the output columns.
    """
    carry = [c for c in (carry or []) if c not in order]
    ranked = F.struct(*[x for c in order for x in _nulls_last(c)], *[F.col(c) for c in carry])
    best = df.groupBy(*keys).agg(F.min(ranked).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + carry])


def label_payment(trips: DataFrame, payment_types: DataFrame, on: str = "payment_type") -> DataFrame:
    """Add ``payment_type_description`` by a left join of ``on`` to ``payment_type_id``.

    ``on="vendor_id"`` reproduces the original staging join, which labels the
    vendor id instead of the payment type.
    """
    lookup = payment_types.select(
        F.col("payment_type_id").cast("bigint").alias("_pt_id"),
        F.col("payment_type_name").alias("payment_type_description"))
    joined = trips.join(lookup, F.col(on).cast("bigint") == F.col("_pt_id"), "left")
    return joined.drop("_pt_id")


def enrich_zones(trips: DataFrame, zones: DataFrame, on: str = "PULocationID") -> DataFrame:
    """Left join of trips to the zone lookup; unmatched trips keep null zone fields."""
    lookup = zones.select(F.col("LocationID").alias("_zone_id"), "Borough", "Zone", "service_zone")
    joined = trips.join(lookup, F.col(on).cast("bigint") == F.col("_zone_id"), "left")
    return joined.drop("_zone_id")


def clean_green_fields(green: DataFrame) -> DataFrame:
    """Green trips made safe for publishing: defaults for null, NaN, infinite or
    out-of-range values (0; 1 passenger), integers truncated, text timestamps."""
    return green.select(
        format_event_time("lpep_pickup_datetime").alias("lpep_pickup_datetime"),
        format_event_time("lpep_dropoff_datetime").alias("lpep_dropoff_datetime"),
        to_int_or("PULocationID", 0).alias("PULocationID"),
        to_int_or("DOLocationID", 0).alias("DOLocationID"),
        to_int_or("passenger_count", 1).alias("passenger_count"),
        to_double_or("trip_distance").alias("trip_distance"),
        to_double_or("tip_amount").alias("tip_amount"),
        to_double_or("total_amount").alias("total_amount"),
    )
