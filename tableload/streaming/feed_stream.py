"""Continuous feed ingestion: JSON-lines files appended to a partitioned table as they arrive.

A Structured Streaming file source picks up new files; Spark's offset log
fixes which files form each micro-batch, so a restarted query replays an
unfinished batch with exactly the same files.  Each micro-batch is handled in
``foreachBatch``:

1. lines are parsed with the declared schema; a file with any invalid line is
   rejected whole and reported (files never straddle micro-batches);
2. the valid files' records are written, guarded by the required-fields
   rule, to a new staging folder for this attempt at the batch,
   hash-distributed into a number of tasks fixed by the batch's size, so a
   replay produces the same files;
3. each staged file is renamed into its ``<partition>=<value>`` folder under a
   name made of the stream's id, the batch id and the task number, replacing
   any copy a previous attempt left.  A replayed batch neither loses nor doubles
   rows, and streams with checkpoints of their own never touch each other's files;
4. new partitions are registered (idempotently), and analysed when asked
   (statistics after every micro-batch cost one job per touched partition;
   :func:`tableload.plans.catalog.analyze_partitions` can run them on a
   schedule instead); rejected files are recorded under the batch id,
   replacing an earlier attempt's record.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableload.functions.records import require_fields, to_stored
from tableload.plans.loads import LoadTable, publish_partitions
from tableload.sources.feed import FAILED_FIELD, parse_feed
from tableload.sources.files import relative_file_path
from tableload.sources.parquet_tables import with_partition_column
from tableload.sources.storage import Folder
from tableload.streaming.progress import stream_id

_PART = re.compile(r"^part-(\d+)-.*?\.(c\d+)(\..*)?$")


def feed_line_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Streaming lines (``file_name``, ``line``) of files arriving under ``source_dir``."""
    lines = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(source_dir)
    )
    path = relative_file_path(F.col("_metadata.file_path"), source_dir)
    return lines.select(path.alias("file_name"), F.regexp_replace("value", "\r$", "").alias("line"))


class FeedBatchWriter:
    """The ``foreachBatch`` function of the feed stream (see the module notes).

    A micro-batch holds at most ``maxFilesPerTrigger`` files, so its per-file
    status (one small row per file) is brought to the driver: it decides which
    files load, whether a rejection report is written, and how many write
    tasks the batch needs (one per ``rows_per_task`` valid rows).  All three
    depend only on the batch's input, so a replayed batch makes the same
    decisions and the same files.  ``stream`` is the id in the files' names; by
    default the one that Spark keeps in ``checkpoint_dir``.
    """

    def __init__(
        self,
        table: LoadTable,
        checkpoint_dir: str,
        rejected_dir: str,
        rows_per_task: int = 500_000,
        analyze: bool = False,
        stream: str | None = None,
    ):
        self.table = table
        self.analyze = analyze
        self.checkpoint_dir = checkpoint_dir.rstrip("/")
        self.rejected_dir = rejected_dir.rstrip("/")
        self.rows_per_task = rows_per_task
        self.stream = stream

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.stream = self.stream or stream_id(spark, self.checkpoint_dir)
        spec = self.table.spec
        pcol = spec.partition_column
        parsed = parse_feed(batch, spec).persist()
        try:
            status = parsed.groupBy("file_name").agg(
                F.count(F.lit(1)).alias("lines"),
                F.count(F.col(FAILED_FIELD)).alias("bad_lines"),
                F.array_sort(F.collect_set(F.col(FAILED_FIELD))).alias("failed_fields"),
            ).collect()
            rejected = [(r.file_name, r.failed_fields) for r in status if r.bad_lines > 0]
            if rejected:
                spark.createDataFrame(
                    rejected, "file_name string, failed_fields array<string>"
                ).write.mode("overwrite").parquet(f"{self.rejected_dir}/stream={self.stream}/batch={batch_id}")
            valid_files = sorted(r.file_name for r in status if r.bad_lines == 0)
            valid_rows = sum(r.lines for r in status if r.bad_lines == 0)
            if not valid_files:
                return
            tasks = -(-valid_rows // self.rows_per_task)
            records = parsed.where(F.col(FAILED_FIELD).isNull() & F.col("file_name").isin(valid_files))
            stored = require_fields(to_stored(records, spec), spec, stored=True)
            data = with_partition_column(stored, pcol, spec.stored_name(spec.partition_source))
            salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in data.columns]), F.lit(tasks))
            staged = f"{self.checkpoint_dir}/staging/batch-{batch_id}-{uuid.uuid4().hex}"
            (
                data.repartition(tasks, F.col(pcol), salt)
                .write.option("compression", "snappy")
                .partitionBy(pcol)
                .parquet(staged)
            )
        finally:
            parsed.unpersist()
        folder = Folder(spark, staged)
        keys = self._publish_files(folder, Folder(spark, self.table.location), batch_id)
        if keys:
            publish_partitions(spark, self.table, keys, analyze=self.analyze)
        folder.delete()

    def _publish_files(self, staged: Folder, table: Folder, batch_id: int) -> list[str]:
        keys = set()
        for path in list(staged.files()):
            folder, name = posixpath.split(path)
            match = _PART.match(name)
            if not folder or not match:
                continue
            task, chunk, suffix = match.group(1), match.group(2), match.group(3) or ""
            table.create(folder)
            staged.move_out(path, table, f"{folder}/stream-{self.stream}-{batch_id:012d}-{task}-{chunk}{suffix}")
            keys.add(unquote(folder.split("=", 1)[1]))
        return sorted(keys)


def start_feed_stream(
    spark: SparkSession,
    source_dir: str,
    table: LoadTable,
    checkpoint_dir: str,
    rejected_dir: str,
    max_files_per_trigger: int = 64,
    available_now: bool = True,
    processing_time: str | None = None,
    analyze: bool = False,
) -> StreamingQuery:
    """Start appending files arriving under ``source_dir`` to ``table``.

    ``checkpoint_dir`` keeps the stream's progress; restarting with the same
    folder resumes where it stopped.  ``available_now`` processes what is there
    and stops; otherwise the query runs until stopped, polling every
    ``processing_time``.
    """
    writer = FeedBatchWriter(table, checkpoint_dir, rejected_dir, analyze=analyze)
    stream = feed_line_stream(spark, source_dir, max_files_per_trigger)
    query = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint_dir)
    if available_now:
        query = query.trigger(availableNow=True)
    elif processing_time:
        query = query.trigger(processingTime=processing_time)
    return query.start()
