"""Folder trees of files as tables, and tables back into folder trees.

Reading
    :func:`read_binary_tree` and :func:`read_text_tree` use Spark's
    ``binaryFile`` source with recursive lookup: every executor reads its share
    of files, and each file is one row of relative ``path`` and its bytes (or
    its text, decoded as UTF-8 with each maximal invalid byte sequence replaced
    by one U+FFFD, inside the JVM).  Like every Spark file source they skip
    empty files and names starting with ``_`` or ``.`` (markers, checksums).
    :func:`read_all_files` lists *every* file, hidden and empty ones included.

Writing
    :func:`export_files` writes one file per row at ``<base>/<path>``.  Paths
    are checked by a Spark aggregation before anything is written: an absolute
    path, a ``..`` part or a repeated path fails the job.  Each task writes its
    rows to uniquely named files in a staging folder beside ``base`` and then
    renames each into place, so a retried or lost task never leaves a partial
    file under ``base``; the staging folder, created by this call, is removed
    at the end.  The export runs as one action inside the call, so a lazy
    result can never repeat it.  On a cluster ``base`` must be shared storage.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.sources.storage import Folder
from tableload.workspace import new_folder


def _path_part(uri: str) -> str:
    parsed = urlparse(uri)
    path = parsed.path if parsed.scheme else uri
    return path.rstrip("/")


def _relative(path: Column, base: str) -> Column:
    """The part of a listed file path after ``base`` (scheme and authority ignored)."""
    marker = F.lit(_path_part(base) + "/")
    return F.substring(path, F.instr(path, _path_part(base) + "/") + F.length(marker), F.lit(1 << 30))


def relative_file_path(address: Column, base: str) -> Column:
    """The path below ``base`` of a file's encoded address; its name where ``base`` is the file itself or a pattern."""
    decoded = F.try_url_decode(F.replace(address, F.lit("+"), F.lit("%2B")))
    below = F.instr(decoded, _path_part(base) + "/") > 0
    return F.when(below, _relative(decoded, base)).otherwise(F.substring_index(decoded, "/", -1))


def _visible(rel: Column) -> Column:
    name = F.element_at(F.split(rel, "/"), -1)
    return ~(name.startswith("_") | name.startswith("."))


def read_binary_tree(spark: SparkSession, base: str) -> DataFrame:
    """Every non-empty, non-hidden file under ``base``: relative ``path``, ``length``, ``content``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
    rel = _relative(F.col("path"), base)
    return (
        files.select(rel.alias("path"), F.col("length").cast("bigint").alias("length"), "content")
        .where((F.col("length") > 0) & _visible(F.col("path")))
    )


def utf8_text(content: Column) -> Column:
    """Bytes decoded as UTF-8; each maximal invalid subsequence becomes one U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def is_utf8(content: Column) -> Column:
    return F.is_valid_utf8(content.cast("string"))


def read_text_tree(spark: SparkSession, base: str) -> DataFrame:
    """Every non-empty, non-hidden file under ``base`` as relative ``path`` and whole-file ``text``."""
    files = read_binary_tree(spark, base)
    return files.select("path", utf8_text(F.col("content")).alias("text"))


# ------------------------------------------------------------------ listing everything


def filesystem_for(uri: str):
    """A pyarrow file system and the path inside it for ``uri`` (a plain path means the local disk)."""
    from pyarrow import fs as pafs

    parsed = urlparse(uri)
    if not parsed.scheme or parsed.scheme == "file":
        return pafs.LocalFileSystem(), _path_part(uri)
    filesystem, path = pafs.FileSystem.from_uri(uri)
    return filesystem, path.rstrip("/")


def worker_address(spark: SparkSession, base: str) -> str:
    """The full address of ``base`` as Spark resolves it; fails here if the workers could not write or list it."""
    address = Folder(spark, base).address
    try:
        filesystem_for(address)
    except Exception as error:
        raise ValueError(f"single files cannot be handled on the workers at {address}: {error}") from error
    return address


def list_tree(spark: SparkSession, base: str, folders_per_task: int = 200) -> DataFrame:
    """``path`` and ``length`` of every file under ``base``, hidden and empty ones included.

    The tree is listed level by level.  Each level's folders are spread over the
    workers, which list each folder once, and what they find is stored.
    """
    from pyarrow import fs as pafs

    address = worker_address(spark, base)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fsys, top = filesystem_for(address)
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                infos = fsys.get_file_info(pafs.FileSelector(f"{top}/{folder}".rstrip("/"), allow_not_found=True))
                yield pa.RecordBatch.from_arrays([
                    pa.array([posixpath.relpath(i.path, top) for i in infos], pa.string()),
                    pa.array([i.type == pafs.FileType.Directory for i in infos], pa.bool_()),
                    pa.array([i.size or 0 for i in infos], pa.int64()),
                ], names=["path", "is_folder", "length"])

    schema = "path string, is_folder boolean, length bigint"
    levels, folders, count = [], spark.createDataFrame([("",)], "path string"), 1
    while count:
        levels.append(new_folder(spark, "listing"))
        spread = folders.repartition(-(-count // folders_per_task), "path")
        spread.mapInArrow(listed, schema).write.parquet(levels[-1])
        folders = spark.read.schema(schema).parquet(levels[-1]).where("is_folder").select("path")
        count = folders.count()
    return spark.read.schema(schema).parquet(*levels).where("NOT is_folder").select("path", "length")


def read_all_files(spark: SparkSession, base: str, files_per_task: int = 500, max_bytes: int = 32 << 20) -> DataFrame:
    """Every file under ``base``, hidden and empty ones included: relative ``path`` and ``content``.

    The workers read the bytes in batches that end once they hold ``max_bytes``.
    """
    address = worker_address(spark, base)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fsys, top = filesystem_for(address)
        for batch in batches:
            paths, contents, size = [], [], 0
            for name in batch.column(0).to_pylist():
                with fsys.open_input_stream(f"{top}/{name}", compression=None) as stream:
                    contents.append(stream.read())
                paths.append(name)
                size += len(contents[-1])
                if size >= max_bytes:
                    yield _files_batch(paths, contents)
                    paths, contents, size = [], [], 0
            yield _files_batch(paths, contents)

    files = list_tree(spark, base).select("path")
    tasks = -(-files.count() // files_per_task) or 1
    return files.repartition(tasks, "path").mapInArrow(read, "path string, content binary")


def _files_batch(paths: list[str], contents: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(contents, pa.binary())], names=["path", "content"])


# ------------------------------------------------------------------ export


class BadExportPath(ValueError):
    """An export path that is absolute, climbs out of the base, or repeats."""


def _normal_path(path: Column) -> Column:
    """The path without empty and ``.`` parts, so that two spellings of one file compare equal."""
    return F.array_join(F.filter(F.split(path, "/"), lambda part: ~part.isin("", ".")), "/")


def path_problems(df: DataFrame, path_col: str = "path") -> DataFrame:
    """Paths that cannot be exported: ``path``, ``problem`` (absolute, parent part, repeated, empty)."""
    p = F.col(f"`{path_col}`")
    per_path = df.groupBy(_normal_path(p).alias("normal")).agg(F.count(F.lit(1)).alias("n"), F.min(p).alias("path"))
    problem = (
        F.when(F.col("normal").isNull() | (F.col("normal") == ""), F.lit("empty"))
        .when(F.col("path").startswith("/") | F.col("path").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit("absolute"))
        .when(F.array_contains(F.split(F.col("path"), "/"), ".."), F.lit("parent part"))
        .when(F.col("n") > 1, F.lit("repeated"))
    )
    return per_path.select("path", problem.alias("problem")).where(F.col("problem").isNotNull())


def export_files(df: DataFrame, base: str, path_col: str = "path", content_col: str = "content") -> int:
    """Write each row's bytes to ``<base>/<path>`` (folders created, files replaced); return the file count."""
    spark = df.sparkSession
    address = worker_address(spark, base)
    bad = path_problems(df, path_col).limit(5).collect()
    if bad:
        shown = ", ".join(f"{r.path!r} ({r.problem})" for r in bad)
        raise BadExportPath(f"cannot export: {shown}")
    staging = Folder(spark, f"{address}.staging-{uuid.uuid4().hex}")
    Folder(spark, address).create()
    staging.create()
    staged = staging.address

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fsys, top = filesystem_for(address)
        _, stage = filesystem_for(staged)
        for batch in batches:
            for path, content in zip(*batch.columns):
                target = f"{top}/{path.as_py()}"
                unfinished = f"{stage}/{uuid.uuid4().hex}"
                with fsys.open_output_stream(unfinished, compression=None) as out:
                    out.write(content.as_buffer() or b"")
                fsys.create_dir(posixpath.dirname(target), recursive=True)
                fsys.move(unfinished, target)
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], names=["files"])

    source = df.select(F.col(f"`{path_col}`").alias("path"), F.col(f"`{content_col}`").cast("binary").alias("content"))
    try:
        total = source.mapInArrow(write, "files long").agg(F.sum("files")).collect()[0][0]
    finally:
        staging.delete()
    return int(total or 0)


def export_text_files(df: DataFrame, base: str, path_col: str = "path", text_col: str = "text") -> int:
    """Write each row's text as UTF-8 bytes (no byte-order mark added, line endings kept)."""
    return export_files(
        df.select(F.col(f"`{path_col}`").alias("path"), F.encode(F.col(f"`{text_col}`"), "UTF-8").alias("content")),
        base,
    )
