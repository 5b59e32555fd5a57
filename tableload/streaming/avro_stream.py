"""Continuous Avro decoding: datums arriving on a bus decoded into a table, exactly once.

The bus is read as a Structured Streaming source of ``(datum_id, schema_name,
payload)`` rows (Parquet files landing in a folder here; any streaming source
with those columns works).  Each micro-batch decodes the datums of one schema
and writes two outputs under the stream's and the batch's id: decoded records,
and a quarantine of undecodable datums with their bytes.  Both writes replace
that batch's folder only, and Spark's offset log replays an unfinished batch with
the same input, so after any number of restarts every datum appears exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tableload.functions.avro import PROBLEM, AvroRecord, decode_column
from tableload.streaming.progress import stream_id

RAW = "_raw"
BUS_SCHEMA = T.StructType(
    [
        T.StructField("datum_id", T.LongType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("payload", T.BinaryType()),
    ]
)


class DecodeBatchWriter:
    """The ``foreachBatch`` function: decode, then replace this batch's output and quarantine folders."""

    def __init__(self, record: AvroRecord, schema_name: str, output_dir: str, quarantine_dir: str, checkpoint_dir: str, renames=None):
        self.record = record
        self.schema_name = schema_name
        self.output_dir = output_dir.rstrip("/")
        self.quarantine_dir = quarantine_dir.rstrip("/")
        self.checkpoint_dir = checkpoint_dir
        self.renames = renames or {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("schema_name") == F.lit(self.schema_name))
        folder = f"stream={stream_id(batch.sparkSession, self.checkpoint_dir)}/batch={batch_id}"
        copied = rows.select("datum_id", F.col("payload").alias(RAW), "payload")
        decoded = decode_column(copied, self.record, keep=["datum_id", RAW], renames=self.renames).persist()
        try:
            names = [self.renames.get(f.name, f.name) for f in self.record.fields]
            decoded.where(F.col(PROBLEM).isNull()).select("datum_id", *names).write.mode("overwrite").parquet(
                f"{self.output_dir}/{folder}"
            )
            decoded.where(F.col(PROBLEM).isNotNull()).select("datum_id", F.col(RAW).alias("payload"), PROBLEM).write.mode("overwrite").parquet(
                f"{self.quarantine_dir}/{folder}"
            )
        finally:
            decoded.unpersist()


def start_decode_stream(
    spark: SparkSession,
    bus_dir: str,
    record: AvroRecord,
    schema_name: str,
    output_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    renames=None,
    max_files_per_trigger: int = 16,
    available_now: bool = True,
) -> StreamingQuery:
    """Start decoding datums landing under ``bus_dir``; resume from ``checkpoint_dir`` on restart."""
    bus = spark.readStream.schema(BUS_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(bus_dir)
    writer = DecodeBatchWriter(record, schema_name, output_dir, quarantine_dir, checkpoint_dir, renames)
    query = bus.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint_dir)
    if available_now:
        query = query.trigger(availableNow=True)
    return query.start()


def read_decoded(spark: SparkSession, output_dir: str, record: AvroRecord, renames=None) -> DataFrame:
    """Every decoded record written so far (the batch folders read as one table)."""
    renames = renames or {}
    names = [renames.get(f.name, f.name) for f in record.fields]
    schema = T.StructType(
        [T.StructField("datum_id", T.LongType())]
        + [T.StructField(renames.get(f.name, f.name), f.spark_type) for f in record.fields]
        + [T.StructField("stream", T.StringType()), T.StructField("batch", T.LongType())]
    )
    return spark.read.schema(schema).parquet(output_dir).select("datum_id", *names)
