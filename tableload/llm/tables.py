"""Work tables and column names shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.workspace import new_folder


def stored(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a re-run, and
    values that depend on row order stay as they were written.  Callers that
    delete the rows once they are used up pass a new folder as ``path``.
    """
    path = path or new_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark deletes the shuffle files of each query as soon as the query has ended.

    Otherwise they stay until the driver next collects garbage, which may be after the job.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, row: str) -> DataFrame:
    """Store ``df`` with a unique number per row in column ``row``.

    Ids in the data may be null or repeated; this number is neither.
    """
    return stored(df.withColumn(row, F.monotonically_increasing_id()), "numbered")
