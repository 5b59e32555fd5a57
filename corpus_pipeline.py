"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  ``run``
writes its rows as Parquet and reads them back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.llm import decontamination, jobs, line_windows, packing, quality, simhash
from tableload.sources.tables import read_table
from tableload.workspace import new_folder


def accepted_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = quality.quality_score(jobs.quality_model(spark, docs, tables_dir), F.col("text"))
    return docs.where(score >= jobs.ACCEPTED)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without runs of lines that stand elsewhere; n_chars follows the text."""
    cut = line_windows.remove_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_per_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def free_of_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all remaining documents, packed into training sequences."""
    return packing.pack_sequences(docs)


STAGES = [
    ("quality classifier", accepted_quality),
    ("line dedup", unrepeated_lines),
    ("near-duplicate removal", one_per_near_duplicate),
    ("benchmark decontamination", free_of_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's rows."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        result = stage(spark, docs, tables_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
