"""JSON-lines feeds: reading, typed scanning and validation.

A feed is a set of files of JSON objects, one per line.  Two entry shapes are
supported:

* files at a location (local, HDFS, object store): :func:`read_feed_lines`
  gives one row per line with the file's path below that location;
* a table of lines that already carries ``file_name``, ``line_no``, ``line``.

Both are parsed by :func:`parse_feed` with the declared schema, never an
inferred one (see :mod:`tableload.functions.json_fields` for the typing rules).
Lines are parsed where they are read; the session's file-split settings decide
how many tasks share the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.functions.json_fields import first_failing_field, is_one_object, read_object, typed_object
from tableload.schemas import RecordSpec
from tableload.sources.files import relative_file_path

PARSED = "_parsed"
FAILED_FIELD = "field"
POSITION = "position"


def read_feed_lines(
    spark: SparkSession,
    uri: str,
    glob: str | None = None,
    skip_blank: bool = False,
    positions: bool = False,
) -> DataFrame:
    """Lines of every file under ``uri`` as ``file_name``, ``line``.

    ``file_name`` is the path below ``uri``, so files of the same name in
    different folders stay apart.  Lines end with a line feed, or a carriage
    return and a line feed; a final one ends the last line and does not start
    an empty one.  A blank line is not a JSON object and makes its file invalid
    unless ``skip_blank`` is set.  ``positions`` adds a column that orders the
    lines of a file.  ``glob`` optionally filters file names.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    place = F.struct(F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row"))
    lines = reader.text(uri).select(
        relative_file_path(F.col("_metadata.file_path"), uri).alias("file_name"),
        F.regexp_replace("value", "\r$", "").alias("line"),
        *([place.alias(POSITION)] if positions else []),
    )
    return lines.where(F.trim("line", F.lit(" \t")) != "") if skip_blank else lines


def _parse(lines: DataFrame, spec: RecordSpec, line_col: str = "line") -> tuple[DataFrame, Column]:
    """The other columns of ``lines`` with the parsed line in ``_parsed``, and that line's typed fields.

    The parse passes through a generator of one row.  Spark moves no expression
    across that, so filters and fields use its result and do not parse again.
    """
    keep = [F.col(f"`{c}`") for c in lines.columns if c != line_col]
    raw = read_object(F.col(line_col), spec.feed_schema)
    return lines.select(*keep, F.inline(F.array(F.struct(raw.alias(PARSED))))), typed_object(F.col(PARSED), spec.feed_schema)


def parse_feed(lines: DataFrame, spec: RecordSpec, line_col: str = "line") -> DataFrame:
    """Add the typed feed fields and ``field``, the first failing field (null when valid).

    Other columns of ``lines`` are kept in front.  The raw line is dropped.
    """
    parsed, fields = _parse(lines, spec, line_col)
    return parsed.select(
        *[F.col(f"`{c}`") for c in parsed.columns if c != PARSED],
        *[fields.getField(n).alias(n) for n in spec.feed_names],
        first_failing_field(fields, spec.feed_schema, spec.non_empty).alias(FAILED_FIELD),
    )


def scan_lines(lines: DataFrame, spec: RecordSpec) -> DataFrame:
    """One typed row per line: the key columns of ``lines`` and the declared fields."""
    parsed, fields = _parse(lines, spec)
    keep = [F.col(f"`{c}`") for c in parsed.columns if c != PARSED]
    return parsed.select(*keep, *[fields.getField(n).alias(n) for n in spec.feed_names])


def corrupt_lines(lines: DataFrame, spec: RecordSpec) -> DataFrame:
    """Lines that are not one complete JSON object, with their text unchanged."""
    return lines.where(~is_one_object(F.col("line")))


def validation_report(lines: DataFrame, spec: RecordSpec) -> DataFrame:
    """One row per invalid line: its key columns and the first failing field."""
    parsed = parse_feed(lines, spec)
    keep = [c for c in lines.columns if c != "line"]
    return parsed.where(F.col(FAILED_FIELD).isNotNull()).select(*keep, FAILED_FIELD)
