"""Grouping: counts per key, records gathered in chunks, and a per-group function on the workers.

None of these ever holds a whole group in one place, so a key with a third of
all rows is as easy as any other.  Counts use Spark's partial aggregation.  The
other two split each key by the input partition its rows come from: the number
of pieces follows the size of the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECE = "_piece"


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per distinct key (null is a group of its own), repeats counted."""
    return df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.count(F.lit(1)).alias(name))


def record_chunks(df: DataFrame, key: str, columns: list[str], max_rows: int = 1000) -> DataFrame:
    """Every row as a struct, gathered per key in arrays of at most ``max_rows``: ``key``, ``chunk``, ``records``.

    ``chunk`` tells apart the arrays of a key.  Each row is in exactly one of
    them, repeats kept; records are sorted within their chunk.
    """
    record = F.struct(*[F.col(f"`{c}`") for c in columns])
    rows = df.select(F.col(f"`{key}`"), record.alias("record"), F.spark_partition_id().alias(PIECE))
    place = F.row_number().over(Window.partitionBy(key, PIECE).orderBy("record")) - 1
    # Rows that are together by key and piece stay together with the number added: one shuffle serves both steps.
    numbered = rows.withColumn("_number", F.floor(place / F.lit(max_rows))).groupBy(key, PIECE, "_number")
    chunk = F.col(PIECE).cast("bigint") * F.lit(1 << 32) + F.col("_number")
    return numbered.agg(F.sort_array(F.collect_list("record")).alias("records")).select(key, chunk.alias("chunk"), "records")


PartialFn = Callable[[Iterator[pa.RecordBatch]], pa.RecordBatch]
MergeFn = Callable[[pa.Table], pa.RecordBatch]


def group_apply(
    df: DataFrame,
    key: str,
    columns: list[str],
    partial: PartialFn,
    partial_schema: T.StructType,
    merge: MergeFn,
    result_schema: T.StructType,
) -> DataFrame:
    """Run ``partial`` over the pieces of each key's rows on the workers, then ``merge`` per key.

    ``partial`` receives an iterator of Arrow record batches with ``columns``
    (every row of one piece exactly once) and returns one record batch of
    ``partial_schema`` columns.  ``merge`` receives the Arrow table of all
    partial rows of one key and returns one record batch of ``result_schema``
    columns (without the key, which is added in front).

    Rows are shuffled once, and only ``columns`` and the key.
    """
    key_field = df.schema[key]
    needed = dict.fromkeys([key, *columns])
    pieces = df.select(*[F.col(f"`{c}`") for c in needed], F.spark_partition_id().alias(PIECE))

    def with_key(value: object, out: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([value] * out.num_rows, _arrow_type(key_field.dataType)), *out.columns]

    partial_out = T.StructType([key_field, *partial_schema.fields])

    def run_partial(keys: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays(with_key(keys[0].as_py(), partial(batches)), names=partial_out.fieldNames())

    partials = pieces.groupBy(F.col(f"`{key}`"), PIECE).applyInArrow(run_partial, schema=partial_out)
    result_out = T.StructType([key_field, *result_schema.fields])

    def run_merge(keys: tuple, table: pa.Table) -> pa.Table:
        merged = merge(table.drop_columns([key]))
        return pa.Table.from_arrays(with_key(keys[0].as_py(), merged), names=result_out.fieldNames())

    return partials.groupBy(F.col(f"`{key}`")).applyInArrow(run_merge, schema=result_out)


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    mapping = {
        T.StringType: pa.string(),
        T.IntegerType: pa.int32(),
        T.LongType: pa.int64(),
        T.DoubleType: pa.float64(),
        T.BooleanType: pa.bool_(),
    }
    return mapping[type(dtype)]


def count_and_max(column: str) -> tuple[PartialFn, T.StructType, MergeFn, T.StructType]:
    """A ready-made partial/merge pair: rows in the group and the largest non-null ``column``."""
    import pyarrow.compute as pc

    partial_schema = T.StructType([T.StructField("rows", T.LongType()), T.StructField("max_value", T.DoubleType())])
    result_schema = T.StructType([T.StructField("rows", T.LongType()), T.StructField(f"max_{column}", T.DoubleType())])

    def partial(batches):
        rows = 0
        best = None
        for batch in batches:
            rows += batch.num_rows
            m = pc.max(batch.column(column)).as_py()
            if m is not None and (best is None or m > best):
                best = m
        return pa.RecordBatch.from_arrays(
            [pa.array([rows], pa.int64()), pa.array([best], pa.float64())], names=["rows", "max_value"]
        )

    def merge(table):
        rows = pc.sum(table.column("rows")).as_py() or 0
        best = pc.max(table.column("max_value")).as_py()
        return pa.RecordBatch.from_arrays(
            [pa.array([rows], pa.int64()), pa.array([best], pa.float64())], names=["rows", f"max_{column}"]
        )

    return partial, partial_schema, merge, result_schema
