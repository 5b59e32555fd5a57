"""Changes to rows that a partitioned table already holds: corrections and compaction.

Both replace whole partitions.  The new content is first written to a work
folder and only then put into the table.  What a stopped run left undone is
repaired by the next one that is given the same work folder: no row is lost or
doubled, nor one that was added in between.  Loads and rewrites of one table take
turns; for writers that may clash see :mod:`tableload.plans.versions`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableload.functions.records import to_stored
from tableload.plans import catalog
from tableload.plans.ingest import file_key_counts, file_status, ingest_report
from tableload.plans.loads import LoadTable, publish_partitions
from tableload.schemas import RecordSpec
from tableload.sources.feed import POSITION, parse_feed, read_feed_lines
from tableload.sources.parquet_tables import read_partitioned, with_partition_column, write_partitioned
from tableload.sources.storage import Folder

FILE = "file_number"


def partition_files(spark: SparkSession, table: LoadTable) -> DataFrame:
    """The data files that ``table`` holds now, with their partition value and row count."""
    if not Folder(spark, table.location).exists():
        return spark.createDataFrame([], "key string, path string, rows bigint")
    stored = read_partitioned(spark, table.location, table.spec.table_schema)
    return stored.groupBy(F.col(table.partition_column).alias("key"), F.col("_metadata.file_path").alias("path")).agg(
        F.count("*").alias("rows")
    )


def _publish(spark: SparkSession, table: LoadTable, rows: DataFrame, emptied: list[str]) -> None:
    """Put staged rows into the table: their partitions, then those that are left empty."""
    column = table.partition_column
    files = rows.agg(F.max(FILE)).first()[0]
    if files is None:
        keys = write_partitioned(rows.drop(FILE), table.location, column)
    else:
        keys = write_partitioned(rows.repartitionById(files + 1, FILE).drop(FILE), table.location, column, layout="as_is")
    if emptied:
        catalog.empty_partitions(spark, table.name, column, table.spec.stored_schema, emptied)
    publish_partitions(spark, table, [*keys, *emptied])


def _stage(table: LoadTable, rows: DataFrame, files: DataFrame, staged: str) -> None:
    """Store the new rows of some partitions, then the names of the files that they replace, which completes them."""
    rows.write.parquet(f"{staged}/rows")
    files.join(rows.select(F.col(table.partition_column).alias("key")).distinct(), "key", "left_semi").write.parquet(
        f"{staged}/replaced"
    )


def finish_stopped_rewrites(spark: SparkSession, table: LoadTable, work_dir: str) -> None:
    """Repair what rewrites in ``work_dir`` left behind that were stopped after they had been staged.

    The table may have changed since, so staged rows only come back where a
    partition has lost all its files, which a stop in the middle of its
    replacement can cause.  Corrections are applied once more to the table as it
    is now, which changes nothing where they are in place already.
    """
    folder = Folder(spark, work_dir)
    if not folder.exists():
        return
    complete = {name.split("/")[0] for name in folder.files() if name.endswith("/replaced/_SUCCESS")}
    for name in sorted(complete):
        staged = f"{folder.address}/{name}"
        if folder.exists(f"{name}/done/_SUCCESS"):
            continue
        present = partition_files(spark, table).select("key")
        lost = spark.read.parquet(f"{staged}/replaced").join(present, "key", "left_anti").select("key").distinct()
        rows = spark.read.parquet(f"{staged}/rows")
        restored = rows.join(lost.withColumnRenamed("key", table.partition_column), table.partition_column, "left_semi")
        if not restored.isEmpty():
            _publish(spark, table, restored, [])
        if folder.exists(f"{name}/corrections/_SUCCESS"):
            _correct(spark, table, spark.read.parquet(f"{staged}/corrections"), work_dir)
        spark.range(1).write.mode("overwrite").parquet(f"{staged}/done")


def numbered_files(rows: DataFrame, column: str, max_rows: int) -> DataFrame:
    """Deal the rows of stored files out evenly to new files of at most ``max_rows`` rows per partition value.

    ``file_number`` counts from 0 over all partitions.  A row's place in its
    partition is its place in its present file plus the sizes of the files
    before it, so rows need not be shuffled to be counted.
    """
    places = rows.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_row"))
    sizes = places.groupBy(column, "_path").agg(F.count("*").alias("_n"))
    totals = sizes.groupBy(column).agg(F.sum("_n").alias("_total")).withColumn("_files", F.ceil(F.col("_total") / max_rows))
    earlier = F.sum("_files").over(Window.orderBy(column)) - F.col("_files")  # one row per partition value
    before = F.sum("_n").over(Window.partitionBy(column).orderBy("_path")) - F.col("_n")
    offsets = sizes.join(totals.withColumn("_first", earlier), column).withColumn("_before", before)
    number = F.expr("CAST(_first + (_before + _row) * _files DIV _total AS INT)")
    return places.join(offsets.drop(column), "_path").select(*rows.columns, number.alias(FILE))


def compact_table(spark: SparkSession, table: LoadTable, work_dir: str, max_rows: int = 1_000_000) -> None:
    """Rewrite partitions into as few, evenly filled files of at most ``max_rows`` rows as hold them.

    Partitions that are stored like that already stay as they are.
    """
    finish_stopped_rewrites(spark, table, work_dir)
    column = table.partition_column
    staged = Folder(spark, f"{work_dir.rstrip('/')}/rewrite-{uuid.uuid4().hex}")
    files = partition_files(spark, table)
    needed = F.ceil(F.sum("rows") / max_rows)
    loose = files.groupBy("key").agg(((F.count("*") > needed) | (F.max("rows") > max_rows)).alias("loose"))
    chosen = loose.where("loose").select(F.col("key").alias(column))
    keys = [row[0] for row in chosen.collect()]  # partition values, as the catalog also lists them
    if not keys:
        return
    stored = read_partitioned(spark, table.location, table.spec.table_schema).where(F.col(column).isin(keys))
    _stage(table, numbered_files(stored, column, max_rows), files, staged.address)
    _publish(spark, table, spark.read.parquet(f"{staged.address}/rows"), [])
    staged.delete()


def _correct(spark: SparkSession, table: LoadTable, corrections: DataFrame, work_dir: str) -> None:
    """Put ``corrections`` into the table in place of the rows with the same first column, whichever partition has them."""
    column, key = table.partition_column, corrections.columns[0]
    staged = Folder(spark, f"{work_dir.rstrip('/')}/rewrite-{uuid.uuid4().hex}")
    corrections.write.parquet(f"{staged.address}/corrections")
    corrections = spark.read.parquet(f"{staged.address}/corrections")
    emptied = []
    merged = corrections
    if Folder(spark, table.location).exists():
        stored = read_partitioned(spark, table.location, table.spec.table_schema)
        replaced = stored.join(corrections.select(key), key, "left_semi")
        changed = replaced.select(column).union(corrections.select(column)).distinct()
        kept = stored.join(changed, column, "left_semi").join(corrections.select(key), key, "left_anti")
        merged = kept.select(corrections.columns).union(corrections)
        emptied = [row[0] for row in changed.join(merged.select(column).distinct(), column, "left_anti").collect()]
    files = partition_files(spark, table)
    _stage(table, merged.select(*table.spec.stored_names, column, F.lit(None).cast("int").alias(FILE)), files, staged.address)
    _publish(spark, table, spark.read.parquet(f"{staged.address}/rows"), emptied)
    staged.delete()


def latest_records(
    spark: SparkSession, uri: str, spec: RecordSpec, work_dir: str, key: str = "_id", only: Column | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(the last record per ``key`` in the valid feed files, in the stored layout; counts per file and key; file status)."""
    lines = read_feed_lines(spark, uri, skip_blank=True, positions=True)
    parsed = parse_feed(lines if only is None else lines.where(only), spec)
    counts = file_key_counts(spark, parsed, spec.partition_source, work_dir)
    status = file_status(counts)
    record = F.struct(*[F.col(f"`{n}`") for n in spec.feed_names])
    latest = (
        parsed.join(status.where(~F.col("valid")), "file_name", "left_anti")
        .groupBy(F.col(f"`{key}`").alias("_key"))
        .agg(F.max_by(record, F.struct("file_name", POSITION)).alias("_record"))
        .select("_record.*")
    )
    return to_stored(latest, spec), counts, status


def merge_feed(
    spark: SparkSession, uri: str, table: LoadTable, work_dir: str, key: str = "_id", only: Column | None = None
) -> DataFrame:
    """Apply the feed files at ``uri`` to ``table`` as corrections; return the per-file report.

    Each record replaces the stored record with the same ``key`` whole, in
    whichever partition that is.  Later lines win over earlier ones, and files
    count in ascending order of their paths.  Files with an invalid line change
    nothing.  Only partitions that gain or lose a record are rewritten.  ``only``
    restricts a run to some files by a condition on ``file_name``.
    """
    finish_stopped_rewrites(spark, table, work_dir)
    latest, counts, status = latest_records(spark, uri, table.spec, work_dir, key, only)
    stored_key = table.spec.stored_name(key)
    corrections = with_partition_column(latest, table.partition_column, table.spec.stored_name(table.spec.partition_source))
    _correct(spark, table, corrections.select(stored_key, *[c for c in corrections.columns if c != stored_key]), work_dir)
    return ingest_report(counts, status, table.spec.partition_source)
