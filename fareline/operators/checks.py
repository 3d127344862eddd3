"""Data-quality checks, fused into a single aggregate pass over the table.

Every check yields one row ``(check, column, violations, passed)``. Value
checks ignore nulls. Checks report failures; they never drop rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT_SCHEMA = "check string, column string, violations bigint, passed boolean"


@dataclass(frozen=True)
class Check:
    kind: str
    column: str
    values: tuple = field(default_factory=tuple)

    def violation(self) -> Column:
        c = F.col(self.column) if self.column != "*" else None
        if self.kind == "not_null":
            return F.count_if(c.isNull())
        if self.kind == "non_negative":
            return F.count_if(c < 0)
        if self.kind == "positive":
            return F.count_if(c <= 0)
        if self.kind == "accepted_values":
            return F.count_if(c.isNotNull() & ~c.isin(list(self.values)))
        if self.kind == "unique":
            return F.count(c) - F.count_distinct(c)
        if self.kind == "not_empty":
            return F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0))
        raise ValueError(f"unknown check {self.kind}")


def not_null(column: str) -> Check:
    return Check("not_null", column)


def non_negative(column: str) -> Check:
    return Check("non_negative", column)


def positive(column: str) -> Check:
    return Check("positive", column)


def accepted_values(column: str, values) -> Check:
    return Check("accepted_values", column, tuple(values))


def unique(column: str) -> Check:
    return Check("unique", column)


def not_empty() -> Check:
    return Check("not_empty", "*")


def violation_counts(checks: list[Check]) -> list[Column]:
    """One named aggregate per check, to take from a table or, but for ``unique``, while writing it."""
    return [chk.violation().cast("bigint").alias(f"c{i}") for i, chk in enumerate(checks)]


def outcomes(checks: list[Check], counts: dict) -> list[tuple]:
    """Result rows of checks whose ``violation_counts`` were taken while writing a table."""
    return [(chk.kind, chk.column, counts[f"c{i}"], counts[f"c{i}"] == 0) for i, chk in enumerate(checks)]


def run_checks(df: DataFrame, checks: list[Check]) -> DataFrame:
    """All checks in one aggregate (one scan, partial aggregation), unpivoted to rows."""
    wide = df.agg(*violation_counts(checks))
    rows = F.array(*[
        F.struct(F.lit(chk.kind).alias("check"), F.lit(chk.column).alias("column"),
                 F.col(f"c{i}").alias("violations"))
        for i, chk in enumerate(checks)])
    long = wide.select(F.inline(rows))
    return long.select("check", "column", "violations",
                       (F.col("violations") == 0).alias("passed"))


def failed_checks(results: DataFrame) -> list[tuple]:
    """The (few) failed check rows, brought to the driver for reporting."""
    return [tuple(r) for r in results.where(~F.col("passed")).collect()]


class CheckFailed(RuntimeError):
    pass


def enforce(results: DataFrame, what: str) -> None:
    failed = failed_checks(results)
    if failed:
        raise CheckFailed(f"{what}: failed checks {failed}")


def check_values(spark, checks: list[tuple[str, str, int]]) -> DataFrame:
    """Compare the single value of each SQL text with an expected whole number.

    ``checks`` holds (name, SQL text, expected). True counts as 1 and false as 0; a null
    value never passes. The texts run on Spark and only their values reach the driver.
    """
    results = []
    for name, sql, expected in checks:
        rows = spark.sql(sql).limit(2).collect()
        if len(rows) != 1 or len(rows[0]) != 1:
            raise ValueError(f"{name}: a custom check must return exactly one value")
        value = rows[0][0]
        results.append((name, expected, None if value is None else int(value), value == expected))
    return spark.createDataFrame(results, "check string, expected bigint, value bigint, passed boolean")
