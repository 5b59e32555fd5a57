"""Catalog statements: databases, tables, partitions, statistics, views and caching.

Everything goes through the session catalog, which is a Hive metastore when
the caller's session is built with Hive support and Spark's in-memory catalog
otherwise.  Tables are ``USING parquet`` with an explicit location, so they
are external: dropping one leaves its files.

Partition values are always bound as SQL parameters, never spliced into the
statement text, so quotes, slashes or blanks in a key cannot break it.
Statements that touch many partitions are batched or run concurrently.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

def quote_ident(name: str) -> str:
    """Backtick-quote a (possibly qualified) identifier."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """``CREATE DATABASE IF NOT EXISTS``, optionally with its folder at ``location``."""
    sql = f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}"
    if location:
        sql += f" LOCATION {_string_literal(location)}"
    spark.sql(sql)


def column_ddl(schema: T.StructType, partition_column: str | None = None) -> str:
    cols = []
    for f in schema.fields:
        cols.append(f"{quote_ident(f.name)} {f.dataType.simpleString()}")
    if partition_column and partition_column not in schema.fieldNames():
        cols.append(f"{quote_ident(partition_column)} string")
    return ", ".join(cols)


def create_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    partition_column: str | None = None,
    location: str | None = None,
    if_not_exists: bool = True,
) -> None:
    """``CREATE TABLE ... USING parquet``, optionally partitioned and at a location (external)."""
    sql = f"CREATE TABLE {'IF NOT EXISTS ' if if_not_exists else ''}{quote_ident(table)} ({column_ddl(schema, partition_column)}) USING parquet"
    if partition_column:
        sql += f" PARTITIONED BY ({quote_ident(partition_column)})"
    if location:
        sql += f" LOCATION {_string_literal(location)}"
    spark.sql(sql)


def create_table_like(spark: SparkSession, table: str, template: str, location: str) -> None:
    """An external Parquet table with ``template``'s columns and partitioning, at ``location``."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_ident(table)} LIKE {quote_ident(template)} "
        f"USING parquet LOCATION {_string_literal(location)}"
    )


def drop_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {quote_ident(table)}")


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """Columns of ``table``: position (1-based), name, type and whether it is a partition column."""
    cols = spark.catalog.listColumns(table)
    rows = [(i + 1, c.name, c.dataType, bool(c.isPartition)) for i, c in enumerate(cols)]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string, is_partition boolean"
    )


def add_partitions(spark: SparkSession, table: str, column: str, values, batch: int = 500) -> None:
    """Register ``column=value`` partitions, idempotently (``ADD IF NOT EXISTS``), in batches."""
    values = list(values)
    for start in range(0, len(values), batch):
        chunk = values[start : start + batch]
        if not chunk:
            continue
        specs = " ".join(f"PARTITION ({quote_ident(column)} = :v{i})" for i in range(len(chunk)))
        spark.sql(
            f"ALTER TABLE {quote_ident(table)} ADD IF NOT EXISTS {specs}",
            args={f"v{i}": v for i, v in enumerate(chunk)},
        )


def empty_partitions(spark: SparkSession, table: str, column: str, schema: T.StructType, values) -> None:
    """Remove all rows of the partitions ``column=value``; ``schema`` holds the other columns."""
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {quote_ident(f.name)}" for f in schema.fields)
    for value in values:
        partition = f"{quote_ident(column)} = {_string_literal(value)}"
        spark.sql(f"INSERT OVERWRITE TABLE {quote_ident(table)} PARTITION ({partition}) SELECT {nothing} WHERE false")


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Discover every partition folder under the table's location and register the missing ones."""
    spark.catalog.recoverPartitions(table)


def refresh(spark: SparkSession, table: str) -> None:
    """Drop cached file listings; needed after every write to a table's path."""
    spark.catalog.refreshTable(table)


def analyze_partitions(spark: SparkSession, table: str, column: str, values, parallelism: int = 8) -> None:
    """``ANALYZE TABLE ... PARTITION (...) COMPUTE STATISTICS`` for each value: row count and size.

    Each statement reads only its partition (Parquet row counts come from file
    footers).  Statements run concurrently from a small thread pool, since
    Spark schedules jobs from several threads side by side.
    """
    values = list(values)

    def one(v):
        spark.sql(
            f"ANALYZE TABLE {quote_ident(table)} PARTITION ({quote_ident(column)} = :v) COMPUTE STATISTICS",
            args={"v": v},
        )

    if len(values) <= 1:
        for v in values:
            one(v)
        return
    with ThreadPoolExecutor(max_workers=min(parallelism, len(values))) as pool:
        list(pool.map(one, values))


_STATS = re.compile(r"^(\d+) bytes(?:, (\d+) rows)?$")


def partition_values(spark: SparkSession, table: str) -> list[str]:
    """Registered values of a single-column partitioned table, unescaped."""
    from urllib.parse import unquote

    rows = spark.sql(f"SHOW PARTITIONS {quote_ident(table)}").collect()
    out = []
    for r in rows:
        _, _, value = r.partition.partition("=")
        out.append(unquote(value))
    return out


def partition_statistics(spark: SparkSession, table: str, column: str, parallelism: int = 8) -> DataFrame:
    """Stored statistics of every registered partition: key, ``num_rows``, ``size_in_bytes``.

    Read from the catalog (``DESCRIBE EXTENDED ... PARTITION``), so this shows
    what was stored, not a fresh count.  Partitions never analysed show nulls.
    The lookups are metadata calls; they run from a small thread pool.
    """

    def one(value):
        desc = spark.sql(
            f"DESCRIBE EXTENDED {quote_ident(table)} PARTITION ({quote_ident(column)} = :v)", args={"v": value}
        ).collect()
        num_rows = size = None
        for r in desc:
            if r.col_name == "Partition Statistics":
                m = _STATS.match(r.data_type.strip())
                if m:
                    size = int(m.group(1))
                    num_rows = int(m.group(2)) if m.group(2) is not None else None
        return (value, num_rows, size)

    values = partition_values(spark, table)
    if len(values) > 1:
        with ThreadPoolExecutor(max_workers=min(parallelism, len(values))) as pool:
            rows = list(pool.map(one, values))
    else:
        rows = [one(v) for v in values]
    schema = T.StructType(
        [
            T.StructField(column, T.StringType()),
            T.StructField("num_rows", T.LongType()),
            T.StructField("size_in_bytes", T.LongType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def rows_per_partition(spark: SparkSession, table: str, column: str, name: str = "rows") -> DataFrame:
    """Rows read through the table per partition value (a live count, not stored statistics)."""
    return spark.table(table).groupBy(F.col(quote_ident(column))).agg(F.count(F.lit(1)).alias(name))


def cache_view(df: DataFrame, view: str) -> DataFrame:
    """Register ``df`` as a temporary view and cache it; later queries on the view reuse the cache."""
    df.createOrReplaceTempView(view)
    df.sparkSession.catalog.cacheTable(view)
    return df.sparkSession.table(view)
