"""Sorted reports: positions by a sort order, and top-k.

``top_k`` keeps the order and the limit together so Spark plans a
``TakeOrderedAndProject``: every task keeps its own best k rows and only those
k × tasks rows meet in one place, whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableload.workspace import new_folder


def top_k(df: DataFrame, order: list[Column], k: int, columns: list[str], position: str = "pos") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``position`` column.

    ``order`` should end in a tie-break that makes the ranking total where it
    matters (an id, say).  Position numbering runs over the k kept rows only.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    kept = df.orderBy(*order).limit(k)
    # The window sees at most k rows: the limit above has already run.
    ranked = kept.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(position, *[F.col(f"`{c}`") for c in columns])


def with_positions(df: DataFrame, order: list[Column], position: str = "pos") -> DataFrame:
    """Number rows 1..n by ``order``.

    A global numbering needs one ordered sequence, so this is meant for small,
    already aggregated results (a per-origin count, say, bounded by the number
    of airports): the numbering is a single-task step over those rows only.
    """
    return df.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        position, *[F.col(f"`{c}`") for c in df.columns]
    )


def with_places(df: DataFrame, order: list[Column], place: str = "position", places_within: dict[str, str] | None = None) -> DataFrame:
    """Number all rows 1..n by ``order``, however many there are.

    Rows are sorted in ranges, one per task, and stored.  A range's first place
    follows from the sizes of the ranges before it, so no task sees more than its
    range.  ``places_within`` maps names of further columns to key columns: a row's
    place among the rows with its key (null is a key too), found in the same way.
    Tied rows get places in any order; even if all rows tie, they spread over the ranges.
    """
    row, part, spread = "_row", "_part", "_spread"
    sorted_rows = df.withColumn(spread, F.xxhash64(F.monotonically_increasing_id()))
    sorted_rows = sorted_rows.repartitionByRange(*order, F.col(spread)).sortWithinPartitions(*order, spread)
    path = new_folder(df.sparkSession, "sorted")
    sorted_rows.drop(spread).withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    placed = df.sparkSession.read.parquet(path).withColumn(part, F.shiftright(row, 33))  # the id's upper bits number the tasks
    names = [place]
    for name, key in {place: None, **(places_within or {})}.items():
        keys = [] if key is None else [F.col(f"`{key}`").alias("_key")]
        sizes = placed.groupBy(part, *keys).agg(F.count("*").alias("_size"))
        before = Window.partitionBy(*["_key"] * len(keys)).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
        starts = sizes.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")  # one row per range and key
        same = F.col(f"r.{part}") == F.col(f"s.{part}")
        if key is None:
            inside = F.col(row).bitwiseAND(F.lit((1 << 33) - 1)) + 1
        else:
            same &= F.col(f"r.`{key}`").eqNullSafe(F.col("s._key"))
            inside = F.row_number().over(Window.partitionBy(part, f"`{key}`").orderBy(row))
            names.append(name)
        numbered = placed.withColumn("_inside", inside)
        placed = numbered.alias("r").join(starts.alias("s"), same).select("r.*", (F.col("_inside") + F.col("_before")).alias(name)).drop("_inside")
    return placed.select(*names, *[f"`{c}`" for c in df.columns])
