"""Shards of bounded size by extendible hashing.

Each document has an address of 128 bits: the hash of its id, then the hash of
its row number, which tells apart documents with equal ids.  A shard holds all
documents whose address begins with the shard's bits.  Starting from one shard
for everything, only shards over the byte limit are split on another bit.

The directory is found from byte totals per address prefix, many bits at a time;
documents themselves are only read to sum their sizes and to look up their shard.

Defined results: null and empty texts have size zero; a single document larger
than the limit gets a shard of its own; no documents give no shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableload.llm.tables import free_name, numbered, stored

ADDRESS_BITS = 128
EXTRA_BITS = 4
SHARD_BYTES = 64 * 1024 * 1024


def address(id_col: str, row_col: str) -> Column:
    """The 128 address bits of a document, as text."""
    return F.concat(*(F.lpad(F.bin(F.xxhash64(c)), 64, "0") for c in (id_col, row_col)))


def _prefix(bits: str, length: Column | int) -> Column:
    return F.substring(F.col(bits), F.lit(1), F.lit(length) if isinstance(length, int) else length)


def shard_of_rows(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Add ``shard`` and ``shard_bytes`` to rows with columns ``id``, ``row`` and ``n_bytes``.

    ``shard`` is the bit prefix that the addresses in it share.
    """
    open_rows = sizes.withColumn("address", address("id", "row"))
    known, done = 0, []
    while True:
        open_bytes, rows = open_rows.agg(F.sum("n_bytes"), F.count("*")).first()
        if not rows:
            break
        more = EXTRA_BITS + max(0, math.ceil(math.log2(max(1, open_bytes / max_bytes))))
        depth = min(ADDRESS_BITS, known + more)
        cells = stored(
            open_rows.groupBy(_prefix("address", depth).alias("cell")).agg(
                F.sum("n_bytes").alias("cell_bytes"), F.count("*").alias("cell_rows")
            ),
            "cells",
        )
        prefixes = cells.withColumn("length", F.explode(F.sequence(F.lit(known), F.lit(depth)))).withColumn(
            "shard", _prefix("cell", F.col("length"))
        )
        totals = prefixes.groupBy("shard").agg(
            F.sum("cell_bytes").alias("shard_bytes"), F.sum("cell_rows").alias("shard_rows")
        )
        # The shortest prefix that fits is the shard; a document alone in its cell cannot be split.
        directory = stored(
            prefixes.join(totals, "shard")
            .where((F.col("shard_bytes") <= max_bytes) | (F.col("shard_rows") == 1) | (F.col("length") == ADDRESS_BITS))
            .groupBy("cell")
            .agg(F.min_by(F.struct("shard", "shard_bytes"), "length").alias("found")),
            "directory",
        )
        celled = open_rows.withColumn("cell", _prefix("address", depth))
        done.append(celled.join(directory, "cell").select(*sizes.columns, "found.*"))
        split_further = cells.join(directory, "cell", "left_anti").select("cell")
        if split_further.isEmpty():
            break
        open_rows = stored(celled.join(split_further, "cell", "left_semi").drop("cell"), "open-rows")
        known = depth
    if not done:
        return sizes.select("*", F.lit("").alias("shard"), F.col("n_bytes").alias("shard_bytes"))
    result = done[0]
    for part in done[1:]:
        result = result.union(part)
    return result


def _sizes(docs: DataFrame, id_col: str, text_col: str, row: Column) -> DataFrame:
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")
    return docs.select(F.col(id_col).alias("id"), row.alias("row"), size.alias("n_bytes"))


def assign_shards(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """One row (id, n_bytes, shard, shard_bytes) per document."""
    sizes = stored(_sizes(docs, id_col, text_col, F.monotonically_increasing_id()), "sizes")
    return shard_of_rows(sizes, max_bytes).drop("row").withColumnRenamed("id", id_col)


def write_shards(
    docs: DataFrame, path: str, *, id_col: str = "doc_id", text_col: str = "text", max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write all columns of ``docs`` as one Parquet folder ``shard=<bits>`` per shard; return the written table."""
    row, shard = free_name(docs, "row"), free_name(docs, "shard")
    table = numbered(docs, row)
    shards = shard_of_rows(stored(_sizes(table, id_col, text_col, F.col(row)), "sizes"), max_bytes)
    placed = table.join(shards.select(F.col("row").alias(row), F.concat(F.lit("b"), "shard").alias(shard)), row)
    placed.drop(row).repartition(shard).write.partitionBy(shard).parquet(path)
    return docs.sparkSession.read.parquet(path)
