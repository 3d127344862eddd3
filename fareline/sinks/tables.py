"""Write strategies for Parquet tables stored as directories.

Plain Parquet has no MERGE, UPDATE or DELETE, and a path cannot be overwritten
while it is being read. Strategies that derive new content from the target
first materialise it in the shared checkpoint folder (cutting the lineage to
the target files), then let Spark's writer replace whole partitions with
dynamic partition overwrite. Only the partitions a change can touch are
rewritten. One writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from fareline.session import scratch_path

# Rows per output file when a load asks for chunked writes.
CHUNK_ROWS = 100_000


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table at ``path``, or an empty table of ``schema`` when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def materialize(df: DataFrame, label: str = "materialized") -> DataFrame:
    """Write ``df`` to a fresh table in the shared checkpoint folder and read it back.

    Cuts lineage (so the result survives executor loss and no longer reads the
    inputs it came from) without holding anything in executor memory.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def clustered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Deal rows by the output partition columns before a partitioned write.

    Adaptive execution then splits a hot partition value over several tasks and joins small
    ones, from the sizes it has seen: nothing is sampled, so nothing is computed twice.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  chunk_rows: int | None = None, measures: list[Column] | None = None) -> dict:
    """Rebuild the whole table (also the full-refresh mode).

    ``measures`` are named aggregates over the rows, taken while they are written, so that
    the table need not be read again for them. Their values are returned by name.
    """
    if partition_by:
        df = clustered(df, partition_by)
    written = Observation()
    if measures:
        # Observed after the last shuffle: a repeated task then counts once.
        df = df.observe(written, *measures)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if chunk_rows:
        writer = writer.option("maxRecordsPerFile", chunk_rows)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return written.get if measures else {}


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add rows; duplicates are left for later layers."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_new(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write a new table; fails, leaving the destination unchanged, if it exists."""
    out = df.repartition(files) if files else df
    out.write.mode("errorifexists").parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_col: str, first, last) -> None:
    """Replace the partitions from ``first`` to ``last``, both included, by the rows of ``df``.

    All of ``df`` lies in that range. A stored partition that ``df`` lacks is emptied, so a
    rerun over a window that lost its input leaves no stale rows. Only when the range already
    holds partitions are the new rows written to a passing copy first, to know their values.
    """
    spark = df.sparkSession
    stored = (read_or_empty(spark, path, df.schema).where(F.col(partition_col).between(first, last))
              .select(partition_col).distinct())
    stored = {str(r[0]) for r in stored.collect()}
    if stored:
        df = materialize(df, "window-rows")
    (clustered(df, [partition_col]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))
    if stored:
        stale = stored - {str(r[0]) for r in df.select(partition_col).distinct().collect()}
        body = StructType([f for f in df.schema.fields if f.name != partition_col])
        for value in sorted(stale):
            spark.createDataFrame([], body).write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")


def land_partitions(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Replace the partitions that ``df`` holds, leave all others, and read the table back."""
    (clustered(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return read_or_empty(df.sparkSession, path, df.schema)


def merge_upsert(batch: DataFrame, path: str, key: list[str], partition_col: str) -> None:
    """Update target rows whose key is in the batch and insert the rest.

    ``partition_col`` must be a function of the key (as the pickup date is of
    the pickup time), so matching rows share partitions: only partitions that
    the batch touches are rewritten. Batch keys must be unique; null counts as a value.
    """
    spark = batch.sparkSession
    batch = materialize(batch, "upsert-batch")
    repeated = batch.groupBy(*key).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise ValueError("merge_upsert: batch keys repeat")
    target = read_or_empty(spark, path, batch.schema)
    touched = batch.select(F.col(partition_col).alias("_touched")).distinct()
    new = batch.select(*[F.col(k).alias(f"_new_{k}") for k in key])
    kept = (target.join(touched, F.col(partition_col).eqNullSafe(F.col("_touched")), "left_semi")
            .join(new, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in key], "left_anti"))
    merged = materialize(kept.unionByName(batch), "upsert")
    (clustered(merged, [partition_col]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def delete_insert(batch: DataFrame, path: str, partition_col: str) -> None:
    """Delete every target row sharing an incremental-key value with the batch, then insert it.

    The incremental key is the partition column, so this is a dynamic overwrite
    of exactly the batch's partitions with the batch rows.
    """
    (clustered(batch, [partition_col]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))


def merge_insert_only(source: DataFrame, path: str, *key: str) -> DataFrame:
    """Insert source rows whose key is not yet in the target; never update.

    Rows sharing a key within one source are all inserted. Returns the rows
    that were appended.
    """
    spark = source.sparkSession
    target_keys = read_or_empty(spark, path, source.schema).select(*key).distinct()
    new_rows = materialize(source.join(target_keys, list(key), "left_anti"), "insert-only")
    new_rows.write.mode("append").parquet(path)
    return new_rows


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query so that later SQL reads its current data."""
    df.createOrReplaceTempView(name)
    return df


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_rows: int = CHUNK_ROWS) -> None:
    """Replace a database table with ``df``, inserting rows in batches of ``batch_rows``.

    Each task writes its partition over its own connection; the database
    driver must be on the cluster's classpath.
    """
    (df.write.mode("overwrite").option("batchsize", batch_rows)
     .jdbc(url, table, properties=properties or {}))
