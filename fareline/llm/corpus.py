"""Reading corpus tables and small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.session import scratch_path
from fareline.sinks.tables import materialize
from fareline.sources.tables import table_path


def read_corpus(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Chosen columns of ``<root>/<name>.parquet``; the scan reads no others."""
    return spark.read.parquet(table_path(root, name)).select(*columns)


def text_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` only, whatever else the table holds; a null text counts as empty."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None],
                schema: str) -> DataFrame:
    """Apply a function to each Arrow batch of a DataFrame; ``None`` emits nothing."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = function(batch)
            if out is not None and out.num_rows:
                yield out
    return df.mapInArrow(run, schema)


# A key is frequent if more than this share of the rows has it, so there are at most 1,000 such keys.
FREQUENT_SHARE = 0.001


def join_counted(rows: DataFrame, table: DataFrame, key: str, count: str) -> DataFrame:
    """Join ``rows`` with a table that has one row per ``key`` and says in ``count`` how many rows have it.

    The entries of frequent keys go to every task, so their rows need not meet in one; all
    others are shuffled. ``count`` is dropped.
    """
    table = materialize(table, "counted-keys")
    total = table.agg(F.sum(count)).first()[0] or 0
    frequent = F.col(count) > F.lit(total * FREQUENT_SHARE)
    hot, rest = table.where(frequent).drop(count), table.where(~frequent).drop(count)
    return (rows.join(F.broadcast(hot), key)
            .unionByName(rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(rest, key)))


class Scratch:
    """Tables that a job writes in the shared folder and removes once nothing reads them any more."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[str, str] = {}

    def write(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` to a new table and read it back; labels name one table at a time."""
        self.paths[label] = scratch_path(self.spark, label)
        df.write.parquet(self.paths[label])
        return self.spark.read.schema(df.schema).parquet(self.paths[label])

    def remove(self, label: str) -> None:
        """Delete the table that ``write`` made under this label."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(label))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
