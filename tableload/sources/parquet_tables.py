"""Parquet sinks: plain, key-partitioned, per-partition replace or append.

Writes go to a folder *path*, never through ``insertInto``: with a path,
``partitionOverwriteMode=dynamic`` replaces exactly the partitions present in
the data and leaves every other partition alone.  Spark's commit protocol
stages new files and moves them into place only when every task succeeded,
so a failed write (a required-field guard firing, a lost executor) leaves the
previous partitions untouched.

Layouts for a partitioned write:

* ``"balanced"`` (default): rows are redistributed with a ``rebalance`` hint on
  the partition column, so Spark's adaptive execution splits a large key over
  several tasks and files while small keys share tasks.
* ``"as_is"``: no redistribution; each task writes one file per key it holds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

LAYOUTS = ("balanced", "as_is")


def with_partition_column(df: DataFrame, partition_column: str, source_column: str) -> DataFrame:
    """Append ``partition_column`` as a text copy of ``source_column`` (the source stays in the files)."""
    return df.withColumn(partition_column, F.col(f"`{source_column}`").cast("string"))


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "snappy") -> None:
    """Write ``df`` as Parquet files under ``path``."""
    df.write.mode(mode).option("compression", compression).parquet(path)


def _distribute(df: DataFrame, partition_column: str, layout: str) -> DataFrame:
    if layout == "balanced":
        return df.hint("rebalance", partition_column)
    if layout == "as_is":
        return df
    raise ValueError(f"layout must be one of {LAYOUTS}, got {layout!r}")


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_column: str,
    mode: str = "overwrite",
    layout: str = "balanced",
    max_records_per_file: int | None = None,
    compression: str = "snappy",
    collect_keys: bool = True,
) -> list[str] | None:
    """Write ``df`` under ``path`` as ``<partition_column>=<value>`` folders.

    ``mode="overwrite"`` replaces only the partitions present in ``df``;
    ``mode="append"`` adds new files beside the existing ones.  Returns the
    distinct partition values written (gathered during the write itself, so
    the data is not scanned twice), or None when ``collect_keys`` is false.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    observation = Observation(f"written_keys_{uuid.uuid4().hex}") if collect_keys else None
    data = _distribute(df, partition_column, layout)
    if observation is not None:
        data = data.observe(observation, F.collect_set(F.col(f"`{partition_column}`")).alias("keys"))
    writer = (
        data.write.mode(mode)
        .option("compression", compression)
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file or 0)
        .partitionBy(partition_column)
    )
    writer.parquet(path)
    if observation is None:
        return None
    return sorted(observation.get["keys"])


def read_partitioned(spark, path: str, schema) -> DataFrame:
    """Read a partitioned folder with an explicit schema, so key text is never re-typed ('007' stays '007')."""
    return spark.read.schema(schema).parquet(path)


def file_layout(df_read: DataFrame, partition_column: str, small_rows: int | None = None) -> DataFrame:
    """Per partition: stored rows, number of data files and the largest file's row count.

    With ``small_rows`` also how many files hold fewer rows than that.
    """
    per_file = df_read.groupBy(F.col(f"`{partition_column}`"), F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("file_rows")
    )
    return per_file.groupBy(partition_column).agg(
        F.sum("file_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.max("file_rows").cast("bigint").alias("max_file_rows"),
        *([F.count_if(F.col("file_rows") < small_rows).alias("small_files")] if small_rows else []),
    )
