"""Nested-document normalisation: one parent table plus one child table per list.

Nested objects are flattened into columns whose names join the path with
``__`` (``editions__num_found``); every list, at any depth, becomes a child
table ``<parent>__<path>`` with one row per item, linked to its parent by the
parent's key and carrying the item's 0-based position. Scalar items go in a
``value`` column. Each list is exploded with ``posexplode`` on the executors;
nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from fareline.operators.trips import snake_case


def _leaves(schema: StructType, prefix: list[str]):
    """(path, is_array) for every non-struct field, depth first, in field order."""
    for field in schema.fields:
        path = prefix + [field.name]
        if isinstance(field.dataType, StructType):
            yield from _leaves(field.dataType, path)
        else:
            yield path, isinstance(field.dataType, ArrayType)


def _ref(base: Column | None, path: list[str]) -> Column:
    c = base if base is not None else F.col(f"`{path[0]}`")
    rest = path if base is not None else path[1:]
    for name in rest:
        c = c.getField(name)
    return c


def column_name(path: list[str]) -> str:
    return "__".join(snake_case(p) for p in path)


def flatten_structs(df: DataFrame, keep_lists: bool = False) -> DataFrame:
    """Flatten nested objects into ``a__b`` columns; lists are dropped unless ``keep_lists``."""
    cols = [_ref(None, path).alias(column_name(path))
            for path, is_array in _leaves(df.schema, []) if keep_lists or not is_array]
    return df.select(*cols)


def child_tables(df: DataFrame, table: str, parent_key: str,
                 item_key: str = "key") -> dict[str, DataFrame]:
    """Child tables of every list in ``df``, keyed by ``<table>__<path>``.

    Rows carry ``parent_key`` (the value of ``parent_key`` in the parent row),
    ``position`` and either ``value`` (scalar items) or the item's flattened
    fields. Lists of objects recurse, linking grandchildren through the item's
    ``item_key`` field. Missing, null and empty lists give no rows.
    """
    out: dict[str, DataFrame] = {}
    for path, is_array in _leaves(df.schema, []):
        if not is_array:
            continue
        name = f"{table}__{column_name(path)}"
        exploded = df.select(F.col(parent_key).alias("parent_key"),
                             F.posexplode(_ref(None, path)).alias("_pos", "_item"))
        element = exploded.schema["_item"].dataType
        if isinstance(element, StructType):
            items = exploded.select(
                "parent_key", F.col("_pos").cast("bigint").alias("position"),
                *[_ref(F.col("_item"), p).alias(column_name(p))
                  for p, arr in _leaves(element, []) if not arr],
                F.col("_item").alias("_item"))
            out[name] = items.drop("_item")
            if item_key in element.fieldNames():
                nested = items.select(F.col(f"_item.{item_key}").alias("_item_key"), "_item")
                nested = nested.select("_item_key", "_item.*")
                grand = child_tables(nested, name, "_item_key", item_key)
                out.update(grand)
        else:
            out[name] = exploded.select("parent_key", F.col("_pos").cast("bigint").alias("position"),
                                        F.col("_item").alias("value"))
    return out
