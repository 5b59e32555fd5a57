"""Arranging a table's rows so that filters on several columns each skip most files.

Within a partition every column's values are mapped to even levels: by how many rows
come before them, not by the values themselves.  A Z-order curve over the levels puts
rows close together that are close in all columns, and stretches of the curve become
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVEL_BITS = 6


def _levels(df: DataFrame, partition: str, column: str) -> DataFrame:
    """Per partition and value of ``column``: its level, 0 to 63, by the rows of lesser values and half its own."""
    counts = df.groupBy(partition, column).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(partition).orderBy(column)) - F.col("_n") / 2
    total = F.sum("_n").over(Window.partitionBy(partition))
    return counts.select(partition, column, F.floor(before / total * (1 << LEVEL_BITS)).cast("int").alias(f"_level_{column}"))


def clustered(df: DataFrame, partition: str, columns: list[str], files: str) -> DataFrame:
    """The rows dealt to one task per file, each with the rows of one stretch of a Z-order curve over ``columns``.

    ``files`` is an SQL expression for the least number of files of a partition from
    its ``rows``.  The curve is cut where it enters a new cell, which keeps every
    file's value ranges apart; there are up to four cells for each file asked for.
    Cells with more than a file's share of rows are split.  Write the result without
    dealing the rows out again.
    """
    levelled = df.withColumn("_spread", F.xxhash64(*[f"`{c}`" for c in df.columns]))
    for column in columns:
        levelled = levelled.join(_levels(df, partition, column), [partition, column])
    top = LEVEL_BITS * len(columns)
    curve = " + ".join(
        f"(((`_level_{column}` >> {bit}) & 1) << {bit * len(columns) + place})"
        for place, column in enumerate(columns)
        for bit in range(LEVEL_BITS)
    )
    sizes = df.groupBy(partition).agg(F.count("*").alias("rows")).select(
        partition, F.col("rows").alias("_rows"), F.expr(files).alias("_files")
    )
    cell = F.expr(f"({curve}) >> greatest(0, {top - 1} - CAST(ceil(log2(_files)) AS INT))")
    in_cells = levelled.join(sizes, partition).withColumn("_cell", cell)
    parts = in_cells.groupBy(partition, "_cell").agg(F.ceil(F.count("*") * F.max("_files") / F.max("_rows")).alias("_parts"))
    total = parts.agg(F.sum("_parts")).first()[0] or 1
    first = F.sum("_parts").over(Window.orderBy(partition, "_cell")) - F.col("_parts")  # one row per cell
    numbered = in_cells.join(parts.withColumn("_first", first), [partition, "_cell"])
    return numbered.repartitionById(int(total), F.expr("CAST(_first + pmod(_spread, _parts) AS INT)")).select(*df.columns)


def files_per_value(stored: DataFrame, partition: str, columns: list[str]) -> DataFrame:
    """Per partition and column: rows, files, and in how many files' value ranges a value lies on average.

    ``stored`` is a table as read from its files.
    """
    parts = []
    for column in columns:
        per_file = stored.groupBy(partition, F.col("_metadata.file_path").alias("_path")).agg(
            F.count("*").alias("_n"), F.min(column).alias("_least"), F.max(column).alias("_most")
        )
        ranges = per_file.groupBy(partition).agg(
            F.sum("_n").alias("rows"), F.count("*").alias("files"), F.collect_list(F.struct("_least", "_most")).alias("_ranges")
        )
        hits = F.size(F.filter("_ranges", lambda r: F.col("_value").between(r["_least"], r["_most"])))
        values = stored.select(partition, F.col(column).alias("_value")).distinct().join(ranges, partition)
        per_value = values.groupBy(partition, "rows", "files").agg(F.avg(hits).alias("mean_files"))
        parts.append(per_value.select(partition, F.lit(column).alias("column_name"), "rows", "files", "mean_files"))
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result
