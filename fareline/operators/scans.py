"""Ordered prefix computations without a single-partition window.

A running maximum over an ordered sequence is computed in two levels. Rows are
first cut into segments: a column that never decreases along the order (for
example a day number, or the partition index after a range repartition). A
window partitioned by segment gives the maximum within the segment; a small
table of per-segment maxima, scanned in segment order, gives the maximum of all
earlier segments. Each task holds at most one segment, and only the segment
table (one row per segment) is ordered as a whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, cols: list[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where null matches null (``<=>``), keeping one copy of ``cols``.

    Spark plans ``<=>`` keys as ordinary hash or sort-merge join keys.
    """
    if not cols:
        raise ValueError("join_null_safe needs at least one column")
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c)
                             for c in right.columns])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def running_max(df: DataFrame, value: str | Column, order: list[str], segment: str,
                partition: list[str] | None = None, exclusive: bool = True,
                output: str = "running_max") -> DataFrame:
    """Add ``output``: the maximum of ``value`` over earlier rows (``exclusive``)
    or earlier rows and the row itself, in ``order`` within ``partition``.

    ``segment`` must be non-decreasing along ``order`` within ``partition``.
    Nulls in ``value`` are skipped; the result is null when nothing precedes.
    """
    partition = list(partition or [])
    value_col = value if isinstance(value, Column) else F.col(value)
    df = df.withColumn("_scan_value", value_col)
    upper = -1 if exclusive else Window.currentRow
    within = (Window.partitionBy(*partition, segment).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, upper))
    local = df.withColumn("_scan_local", F.max("_scan_value").over(within))

    seg = df.groupBy(*partition, segment).agg(F.max("_scan_value").alias("_scan_segmax"))
    earlier = (Window.partitionBy(*partition).orderBy(segment)
               .rowsBetween(Window.unboundedPreceding, -1))
    seg = (seg.withColumn("_scan_before", F.max("_scan_segmax").over(earlier))
           .drop("_scan_segmax"))
    # One row per segment: adaptive execution sees its real size after the
    # aggregate and broadcasts it, without an extra job to count it first.
    out = join_null_safe(local, seg, [*partition, segment], "left")
    return (out.withColumn(output, F.greatest("_scan_local", "_scan_before"))
            .drop("_scan_value", "_scan_local", "_scan_before"))


def range_segments(df: DataFrame, order: list[str], partition: list[str] | None = None,
                   segments: int | None = None, output: str = "_segment") -> DataFrame:
    """Cut rows into balanced, order-preserving segments.

    Boundaries are approximate quantiles of the leading order column, computed
    once (a bounded list of ``segments - 1`` values) and applied as literals,
    so every use of the segment column agrees and a hot stretch of the order
    is split across segments. The segment never decreases along the order.
    ``partition`` is accepted for symmetry; segments are shared by partitions.
    """
    n = segments or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lead = F.col(order[0])
    dtype = dict(df.dtypes)[order[0]]
    key = F.unix_micros(lead.cast("timestamp")) if dtype.startswith("timestamp") else lead
    df = df.withColumn("_segment_key", key.cast("double"))
    probabilities = [i / n for i in range(1, n)]
    bounds = sorted(set(df.approxQuantile("_segment_key", probabilities, 0.1 / n))) if n > 1 else []
    if not bounds:
        return df.withColumn(output, F.lit(0)).drop("_segment_key")
    # Bounds are searched in two steps: first every step-th one, then those up to the next of them.
    step = math.isqrt(len(bounds))

    def passed(edges: Column) -> Column:
        return F.size(F.filter(edges, lambda b: b <= F.col("_segment_key")))

    df = df.withColumn("_passed", passed(F.lit(bounds[step - 1::step])) * step)
    segment = F.col("_passed") + passed(F.slice(F.lit(bounds), F.col("_passed") + 1, step))
    return df.withColumn(output, segment).drop("_segment_key", "_passed")
