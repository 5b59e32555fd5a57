"""Corpus jobs over a folder of input tables: each function takes (spark, tables_dir)."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.llm import (
    best_fit,
    decontamination,
    language_model,
    licenses,
    line_windows,
    nearest,
    packing,
    passages,
    periodic_runs,
    quality,
    sharding,
    simhash,
    token_alignment,
)
from tableload.llm.tables import stored
from tableload.sources.tables import read_table

ACCEPTED = 0.7


def id_remainder(id_col: str, modulus: int) -> Column:
    """The CRC-32 of the id's digits modulo ``modulus``: a fold that no data change moves."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(modulus))


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality.QualityModel | None:
    """The quality classifier, fitted on three of the four folds of the labelled documents."""
    labels = read_table(spark, tables_dir, "labels").where(id_remainder("doc_id", 4) != 2)
    return quality.fit_quality(docs, labels)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality; one fold of labels is held out to measure the scores."""
    docs = read_table(spark, tables_dir, "documents")
    score = quality.quality_score(quality_model(spark, docs, tables_dir), F.col("text"))
    return docs.select(
        "doc_id",
        F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        score.alias("score"),
    ).withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def lines_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated runs of lines, and the number of lines cut."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_windows.remove_repeated_lines(docs, count_col="lines_cut")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that stands in a document."""
    return decontamination.contaminated(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 1024 tokens."""
    return packing.pack_sequences(read_table(spark, tables_dir, "documents"))


def whole_text_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, cut only where they are longer; ids as checksums."""
    packed = best_fit.pack_whole_texts(read_table(spark, tables_dir, "documents"))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        F.expr("CAST(octet_length(ids) DIV 4 AS BIGINT)").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Per document: its periodic runs' number, the longest one, and checksums of all runs and the collapsed text."""
    found = periodic_runs.periodic_runs(docs.select("doc_id", "text")).select("doc_id", "periodic.*")
    longest = "array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))"
    listed = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"
    return found.withColumn("longest", F.expr(longest)).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length DIV -longest.period").alias("exponent_milli"),
        F.sha2(F.expr(listed), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def alignment_summary(groups: pa.ListArray) -> pa.StructArray:
    """Per text: its tokens in both vocabularies, a checksum of its groups, and the pairs of ids that end together."""
    a, b = groups.values.field("a"), groups.values.field("b")
    stops = groups.offsets.to_numpy()
    sizes = [pa.array(np.diff(tokens.offsets.to_numpy()[stops]), pa.int64()) for tokens in (a, b)]
    last = [tokens.values.take(pc.subtract(tokens.offsets[1:], 1)) for tokens in (a, b)]
    links = pa.ListArray.from_arrays(groups.offsets, pa.StructArray.from_arrays(last, names=["a", "b"]))
    checksums = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in token_alignment.written(groups).to_pylist()]
    return pa.StructArray.from_arrays([*sizes, pa.array(checksums, pa.string()), links], names=["n_a", "n_b", "sha256", "links"])


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how two tokenizers align on it, and how usual its links between their tokens are in the corpus."""
    aligned = token_alignment.align_tokens(
        read_table(spark, tables_dir, "documents"),
        summary=alignment_summary,
        summary_type="struct<n_a:bigint,n_b:bigint,sha256:string,links:array<struct<a:int,b:int>>>",
    )
    documents = stored(
        aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "groups.*", F.size("groups.links").cast("bigint").alias("n_groups")),
        "alignments",
    )
    links = documents.select("row", F.inline("links"))
    counts = F.broadcast(token_alignment.pair_counts(links))
    usual = links.join(counts, ["a", "b"]).groupBy("row").agg(
        F.count("*").alias("n_links"), F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum")
    )
    zero_or = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return documents.drop("links").join(usual, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *zero_or, F.col("sha256").alias("groups_sha256")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, with shards of at most 64 MB of text."""
    return sharding.assign_shards(read_table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice that stands in a document."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents; a tenth of them is held out of the model."""
    docs = read_table(spark, tables_dir, "documents")
    return language_model.score_texts(docs, id_remainder("doc_id", 10) == 0)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of a document that stands earlier in the corpus."""
    return passages.repeated_passages(read_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
