"""File-tree jobs over a folder of input tables (``file_drop``).

``file_drop`` is a table of relative paths and file bytes.  These jobs export
it to a folder tree and read trees back as tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload import workspace
from tableload.sources.files import (
    export_files,
    export_text_files,
    is_utf8,
    read_all_files,
    read_binary_tree,
    utf8_text,
)
from tableload.sources.tables import read_table


def file_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "file_drop")


def text_files_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The UTF-8 rows of file_drop exported as text files; every file under the folder afterwards."""
    rows = file_rows(spark, tables_dir).where(is_utf8(F.col("content")))
    base = workspace.new_folder(spark, "text-export")
    export_text_files(rows.select("path", utf8_text(F.col("content")).alias("text")), base)
    return read_all_files(spark, base)


def binary_files_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file_drop row exported as a file; every file under the folder afterwards."""
    base = workspace.new_folder(spark, "binary-export")
    export_files(file_rows(spark, tables_dir).select("path", "content"), base)
    return read_all_files(spark, base)


def file_export_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file_drop exported to a tree and imported back; every importable file, byte for byte."""
    base = workspace.new_folder(spark, "file-tree")
    export_files(file_rows(spark, tables_dir).select("path", "content"), base)
    return read_binary_tree(spark, base).select("path", "content")
