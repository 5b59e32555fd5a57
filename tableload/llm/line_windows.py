"""Removal of repeated lines, found as windows of consecutive lines that occur again.

Every run of three consecutive lines that are not blank is one window, and
windows overlap.  The first occurrence of a window (smallest id, then row, then
line) stays.  All later ones go, in other texts and in the same text: the lines
that they cover are merged and cut.  Each line that is cut still stands at an
earlier place, so no content is lost.

Defined results: null and empty texts stay as they are; blank lines belong to no
window and stay; a text of fewer lines than a window stays whole; of texts with
the same id, or none, the one stored first counts as earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableload.llm.tables import free_name, numbered


def line_windows(text: str, size: int) -> list[tuple[int, bytes]]:
    """The number of each window's first line, with a digest of the window's lines."""
    lines = [(i, line) for i, line in enumerate(text.split("\n")) if line and not line.isspace()]
    return [
        (start, xxhash.xxh3_128_digest("\n".join([line for _, line in lines[k : k + size]])))
        for k, (start, _) in enumerate(lines[: max(0, len(lines) - size + 1)])
    ]


def without_windows(text: str, starts: list[int], size: int) -> tuple[str, int]:
    """``text`` without the lines covered by the windows that begin at ``starts``, and their number."""
    lines = text.split("\n")
    begins, open_lines = set(starts), 0
    kept = []
    for i, line in enumerate(lines):
        if i in begins:
            open_lines = size
        if not line or line.isspace():
            kept.append(line)
        elif open_lines:
            open_lines -= 1
        else:
            kept.append(line)
    return "\n".join(kept), len(lines) - len(kept)


def remove_repeated_lines(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 3,
    count_col: str | None = None,
) -> DataFrame:
    """``docs`` with repeated windows of lines cut out of the text.

    ``count_col`` names an optional new column for the number of lines cut.
    """
    row = free_name(docs, "row")
    table = numbered(docs, row)

    def windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lines, digests, ids = [], [], [], []
            for number, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                for line, digest in line_windows(text, window):
                    rows.append(number)
                    ids.append(key)
                    lines.append(line)
                    digests.append(digest)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(digests, pa.binary()),
                    pa.array(ids, batch.schema.field(1).type),
                    pa.array(rows, pa.int64()),
                    pa.array(lines, pa.int32()),
                ],
                names=["digest", "id", "row", "line"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    windows = (
        table.select(row, id_col, text_col)
        .where(F.col(text_col).contains("\n"))
        .mapInArrow(windows_of, f"digest binary, id {id_type}, row bigint, line int")
        .select("digest", F.struct(F.col("id").isNull().alias("no_id"), "id", "row", "line").alias("place"))
    )
    firsts = (
        windows.groupBy("digest")
        .agg(F.min("place").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    later = (
        windows.join(firsts, "digest")
        .where("place > first")
        .groupBy(F.col("place.row").alias(row))
        .agg(F.collect_list("place.line").alias("starts"))
    )

    starts = free_name(table, "starts")
    cut = F.pandas_udf(
        lambda texts, begins: pd.DataFrame(
            [(t, 0) if b is None else without_windows(t, list(b), window) for t, b in zip(texts, begins)],
            columns=["text", "lines"],
        ),
        "text string, lines int",
    )
    result = free_name(table, "result")
    joined = table.join(later.withColumnRenamed("starts", starts), row, "left").withColumn(result, cut(text_col, starts))
    kept = [F.col(f"{result}.text").alias(c) if c == text_col else F.col(c) for c in docs.columns]
    if count_col:
        kept.append(F.col(f"{result}.lines").alias(count_col))
    return joined.select(kept)
