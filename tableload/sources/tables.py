"""Named input tables and catalog reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.plans.catalog import quote_ident


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scan_partitions(spark: SparkSession, table: str, column: str, values) -> DataFrame:
    """Rows of ``table`` whose partition ``column`` is exactly one of ``values``.

    The filter is on the partition column itself, so Spark reads only those
    partitions' folders (``PartitionFilters`` in the plan).
    """
    return spark.table(quote_ident(table)).where(F.col(f"`{column}`").isin(list(values)))
