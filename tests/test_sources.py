"""File readers, views and small operators on rows the tests write themselves."""

from __future__ import annotations

import gzip
import os

from fareline.functions.columns import row_fingerprint, shortest_decimal_text
from fareline.operators.nested import child_tables, flatten_structs
from fareline.sinks.tables import register_view, write_new
from fareline.sources.tables import read_csv_inferred, read_csv_positional


def test_csv_readers(spark, tmp_path):
    # Made-up lookup and trip files.
    lookup = tmp_path / "zones.csv"
    lookup.write_text("LocationID,Borough,Zone\n1,EWR,Newark Airport\n2,Queens,Jamaica Bay\n")
    zones = read_csv_inferred(spark, str(lookup))
    assert dict(zones.dtypes)["LocationID"] == "int" and zones.count() == 2
    trips = tmp_path / "trips.csv.gz"
    with gzip.open(trips, "wt") as f:
        f.write("VendorID,fare\n1,10.5\n2,\n")
    df = read_csv_positional(spark, str(trips), "vendor_id int, fare double")
    assert sorted(tuple(r) for r in df.collect()) == [(1, 10.5), (2, None)]


def test_view_sees_current_data(spark):
    register_view(spark.range(3), "three_rows")
    assert spark.sql("SELECT COUNT(*) FROM three_rows").collect()[0][0] == 3


def test_write_new_refuses_existing_destination(spark, tmp_path):
    dest = str(tmp_path / "out")
    write_new(spark.range(10), dest, files=4)
    assert len([f for f in os.listdir(dest) if f.endswith(".parquet")]) == 4
    try:
        write_new(spark.range(5), dest, files=4)
        raised = False
    except Exception:
        raised = True
    assert raised and spark.read.parquet(dest).count() == 10


def test_shortest_decimal_text(spark):
    df = spark.createDataFrame([(10.0,), (2.5,), (0.1,), (1e7,), (None,)], "x double")
    got = [r[0] for r in df.select(shortest_decimal_text("x")).collect()]
    assert got == ["10", "2.5", "0.1", "10000000", None]


def test_fingerprint_separator_avoids_collision(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3")], "a string, b string")
    from pyspark.sql import functions as F
    plain = {r[0] for r in df.select(row_fingerprint(F.col("a"), F.col("b"))).collect()}
    separated = {r[0] for r in df.select(row_fingerprint(F.col("a"), F.col("b"), separator="|")).collect()}
    assert len(plain) == 1 and len(separated) == 2


def test_nested_lists_become_child_tables(spark):
    # Made-up documents: an empty list, a null list and a repeated item.
    docs = spark.createDataFrame(
        [("k1", ["a", "a"], {"n": 1, "docs": [{"key": "e1", "tags": ["x"]}]}),
         ("k2", [], None), ("k3", None, {"n": 2, "docs": []})],
        "key string, tags array<string>, ed struct<n: bigint, docs: array<struct<key: string, tags: array<string>>>>")
    flat = flatten_structs(docs)
    assert flat.columns == ["key", "ed__n"]
    tables = child_tables(docs, "t", "key")
    assert sorted(tables) == ["t__ed__docs", "t__ed__docs__tags", "t__tags"]
    assert sorted(tuple(r) for r in tables["t__tags"].collect()) == [("k1", 0, "a"), ("k1", 1, "a")]
    assert [tuple(r) for r in tables["t__ed__docs__tags"].collect()] == [("e1", 0, "x")]


def test_custom_and_fused_checks(spark):
    from fareline.operators import checks as C
    df = spark.createDataFrame([(1, "Y"), (None, "N"), (3, "x"), (3, None)], "v int, flag string")
    register_view(df, "checked_rows")
    assert C.check_values(spark, [("filled", "SELECT COUNT(*) > 0 FROM checked_rows", 1)]).collect()[0].passed
    assert not C.check_values(spark, [("five", "SELECT COUNT(*) FROM checked_rows", 5)]).collect()[0].passed
    out = {(r.check, r.column): r.violations for r in C.run_checks(df, [
        C.not_null("v"), C.unique("v"), C.positive("v"), C.accepted_values("flag", ["Y", "N"]),
        C.not_empty()]).collect()}
    assert out == {("not_null", "v"): 1, ("unique", "v"): 1, ("positive", "v"): 0,
                   ("accepted_values", "flag"): 1, ("not_empty", "*"): 0}
