"""Tip jobs over a folder of input tables (``tip_data``, ``record_schemas``).

Tips use the same functions as flights: the required-fields report, the
grouping count, top-k, and the unpartitioned table load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload import workspace
from tableload.functions.avsc import read_schema_text, spec_from_avsc
from tableload.functions.records import missing_field_counts
from tableload.operators.grouping import count_by
from tableload.operators.ordering import top_k
from tableload.plans import catalog
from tableload.plans.flight_jobs import database, define_from_schema
from tableload.plans.loads import define_table, load_feed_rows
from tableload.schemas import TIP
from tableload.sources.tables import read_table


def tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tip_data")


def tip_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tip field, the rows where it is null."""
    return missing_field_counts(tips(spark, tables_dir), TIP)


def tips_per_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tips per business id (exact string; null is a group)."""
    return count_by(tips(spark, tables_dir), "business_id")


def most_liked_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most-liked tips, ties broken by business, user, date and text."""
    df = tips(spark, tables_dir).where(F.col("likes").isNotNull())
    order = [
        F.col("likes").desc(),
        F.col("business_id").asc_nulls_last(),
        F.col("user_id").asc_nulls_last(),
        F.col("date").asc_nulls_last(),
        F.col("text").asc_nulls_last(),
    ]
    return top_k(df, order, 5, TIP.feed_names)


def tip_table_define(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the unpartitioned tip table defined from its schema document."""
    return define_from_schema(spark, tables_dir, "tip", None)


def tip_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tip rows into the tip table as Snappy Parquet; rows with a null go to a quarantine folder."""
    text = read_schema_text(read_table(spark, tables_dir, "record_schemas"), "tip")
    spec = spec_from_avsc(text, name="tip")
    table = define_table(
        spark, spec, f"{database(spark)}.{workspace.unique_name('tip')}", workspace.new_folder(spark, "tip")
    )
    quarantine = workspace.new_folder(spark, "tip-quarantine")
    load_feed_rows(spark, table, tips(spark, tables_dir), quarantine=quarantine)
    return spark.table(catalog.quote_ident(table.name)).select(*spec.stored_names)
