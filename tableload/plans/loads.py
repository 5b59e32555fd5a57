"""Loading records into a partitioned, catalogued Parquet table.

A :class:`LoadTable` is a catalog table over a folder.  :func:`load_rows`
is the one write path every load goes through:

1. guard every field with the required-fields rule, so a bad row fails the
   whole job, names the field and stores nothing (columns are written as
   required in the Parquet schema);
2. write Snappy Parquet under ``<partition>=<value>`` folders, replacing only
   the partitions present (``overwrite``) or adding files beside the existing
   ones (``append``);
3. register the written partitions (idempotent), refresh the table's file
   listing, and compute each written partition's row count and size.

Steps 2 and 3 are not one transaction.  Rerunning an overwrite repairs any
stop between them; an append is best rerun through the exactly-once stream
(:mod:`tableload.streaming.feed_stream`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tableload.functions.records import completeness, require_fields, to_stored
from tableload.plans import catalog
from tableload.schemas import RecordSpec
from tableload.sources.parquet_tables import with_partition_column, write_parquet, write_partitioned


@dataclass(frozen=True)
class LoadTable:
    """A catalog table (qualified name) over ``location``, holding ``spec`` records."""

    name: str
    location: str
    spec: RecordSpec

    @property
    def partition_column(self) -> str | None:
        return self.spec.partition_column


def define_table(spark: SparkSession, spec: RecordSpec, table: str, location: str) -> LoadTable:
    """Create the database and the external table for ``spec`` at ``location`` if missing."""
    if "." in table:
        catalog.ensure_database(spark, table.split(".")[0])
    catalog.create_table(spark, table, spec.stored_schema, spec.partition_column, location)
    return LoadTable(table, location, spec)


def split_complete(df: DataFrame, spec: RecordSpec, stored: bool = False) -> tuple[DataFrame, DataFrame]:
    """(rows that satisfy the required-fields rule, every other row unchanged)."""
    ok = completeness(spec, stored=stored)
    return df.where(ok), df.where(~ok)


def load_rows(
    spark: SparkSession,
    table: LoadTable,
    rows: DataFrame,
    mode: str = "overwrite",
    layout: str = "balanced",
    max_records_per_file: int | None = None,
    analyze: bool = True,
) -> list[str]:
    """Write stored-layout ``rows`` into ``table`` and publish the written partitions.

    Returns the partition values written.  For an unpartitioned table the
    whole table is replaced (``overwrite``) or extended (``append``).
    """
    spec = table.spec
    guarded = require_fields(rows.select(*spec.stored_names), spec, stored=True)
    if not spec.partition_column:
        write_parquet(guarded, table.location, mode=mode)
        catalog.refresh(spark, table.name)
        if analyze:
            spark.sql(f"ANALYZE TABLE {catalog.quote_ident(table.name)} COMPUTE STATISTICS")
        return []
    data = with_partition_column(guarded, spec.partition_column, spec.stored_name(spec.partition_source))
    keys = write_partitioned(
        data,
        table.location,
        spec.partition_column,
        mode=mode,
        layout=layout,
        max_records_per_file=max_records_per_file,
    )
    publish_partitions(spark, table, keys, analyze=analyze)
    return keys


def publish_partitions(spark: SparkSession, table: LoadTable, keys, analyze: bool = True) -> None:
    """Register ``keys`` as partitions (idempotently), refresh the listing, analyse them."""
    keys = list(keys)
    catalog.add_partitions(spark, table.name, table.partition_column, keys)
    catalog.refresh(spark, table.name)
    if analyze and keys:
        catalog.analyze_partitions(spark, table.name, table.partition_column, keys)


def load_feed_rows(
    spark: SparkSession,
    table: LoadTable,
    feed_rows: DataFrame,
    quarantine: str | None = None,
    mode: str = "overwrite",
    layout: str = "balanced",
) -> list[str]:
    """Load already-parsed feed rows: complete ones into ``table``, the rest to ``quarantine``.

    ``quarantine`` is a folder path; the incomplete rows are added there
    unchanged as Parquet, beside those of earlier loads.
    """
    spec = table.spec
    complete, incomplete = split_complete(feed_rows, spec)
    if quarantine:
        write_parquet(incomplete, quarantine, mode="append")
    return load_rows(spark, table, to_stored(complete, spec), mode=mode, layout=layout)
