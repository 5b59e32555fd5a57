"""Avro schema documents as table definitions.

:func:`schema_columns` reads a table of schema documents with Spark's JSON
reader, so any number of documents is handled in parallel: one output row
per field of each usable document, and :func:`schema_problems` names every
unusable document with the reason.  A document is usable when it is a valid
JSON record whose every field type is ``string``, ``int``, ``long`` or
``double``, or a union of ``null`` with one of them.

:func:`spec_from_avsc` turns one document into a :class:`RecordSpec` on the
driver, for configuring a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableload.functions.avro import parse_avsc
from tableload.schemas import RecordSpec

# Avro primitive type names and the table types they become.
TABLE_TYPES = {"string": "string", "int": "int", "long": "bigint", "double": "double"}

_DOC_SCHEMA = T.StructType(
    [
        T.StructField("type", T.VariantType()),
        T.StructField("name", T.StringType()),
        T.StructField("fields", T.ArrayType(T.StructType([
            T.StructField("name", T.VariantType()),
            T.StructField("type", T.VariantType()),
        ]))),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)


def _table_type(primitive: Column) -> Column:
    expr = F.lit(None).cast("string")
    for avro_name, table_name in TABLE_TYPES.items():
        expr = F.when(primitive == F.lit(avro_name), F.lit(table_name)).otherwise(expr)
    return expr


def _field_info(field: Column) -> Column:
    """struct(column_name, data_type, nullable, problem) for one Avro field."""
    t = field.getField("type")
    kind = F.schema_of_variant(t)
    name_ok = F.schema_of_variant(field.getField("name")) == F.lit("STRING")
    name = F.when(name_ok, F.variant_get(field.getField("name"), "$", "string"))
    plain = F.when(kind == F.lit("STRING"), F.variant_get(t, "$", "string"))
    members = F.when(kind.startswith("ARRAY"), F.try_variant_get(t, "$", "array<string>"))
    non_null = F.filter(members, lambda m: m != F.lit("null"))
    union_ok = (
        (F.size(members) == 2)
        & F.array_contains(members, F.lit("null"))
        & (F.size(non_null) == 1)
    )
    union_type = F.when(union_ok, F.try_element_at(non_null, F.lit(1)))
    data_type = F.coalesce(_table_type(plain), _table_type(union_type))
    nullable = F.when(_table_type(plain).isNotNull(), F.lit(False)).when(_table_type(union_type).isNotNull(), F.lit(True))
    problem = (
        F.when(~F.coalesce(name_ok, F.lit(False)), F.lit("field without a name"))
        .when(data_type.isNull(), F.concat(F.lit("field "), F.coalesce(name, F.lit("?")), F.lit(" has unsupported type ")
                                            , F.coalesce(kind, F.lit("missing"))))
    )
    return F.struct(
        name.alias("column_name"), data_type.alias("data_type"), nullable.alias("nullable"), problem.alias("problem")
    )


def _documents(docs: DataFrame, text_col: str) -> DataFrame:
    parsed = F.from_json(F.col(text_col), _DOC_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"})
    return docs.withColumn("_doc", parsed).withColumn(
        "_fields", F.transform(F.col("_doc.fields"), _field_info)
    ).withColumn(
        "_problem",
        F.when(F.col("_doc").isNull() | F.col("_doc._corrupt_record").isNotNull(), F.lit("not valid JSON"))
        .when(F.schema_of_variant(F.col("_doc.type")) != F.lit("STRING"), F.lit("not a record schema"))
        .when(F.variant_get(F.col("_doc.type"), "$", "string") != F.lit("record"), F.lit("not a record schema"))
        .when(F.coalesce(F.size(F.col("_fields")), F.lit(0)) <= 0, F.lit("record has no fields"))
        .otherwise(F.try_element_at(F.filter(F.col("_fields.problem"), lambda p: p.isNotNull()), F.lit(1))),
    )


def schema_columns(docs: DataFrame, name_col: str = "schema_name", text_col: str = "avsc") -> DataFrame:
    """One row per field of each usable document: name, position, column, table type, nullability."""
    usable = _documents(docs, text_col).where(F.col("_problem").isNull())
    return usable.select(F.col(name_col), F.posexplode("_fields").alias("pos", "f")).select(
        F.col(name_col).alias("schema_name"),
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("f.column_name").alias("column_name"),
        F.col("f.data_type").alias("data_type"),
        F.col("f.nullable").alias("nullable"),
    )


def schema_problems(docs: DataFrame, name_col: str = "schema_name", text_col: str = "avsc") -> DataFrame:
    """One row per unusable document: its name and the reason."""
    return (
        _documents(docs, text_col)
        .where(F.col("_problem").isNotNull())
        .select(F.col(name_col).alias("schema_name"), F.col("_problem").alias("reason"))
    )


def spec_from_avsc(text: str, name: str | None = None, renames: dict[str, str] | None = None,
                   partition_column: str | None = None, partition_source: str | None = None,
                   non_empty: tuple[str, ...] = ()) -> RecordSpec:
    """A :class:`RecordSpec` whose stored fields are the document's fields in order.

    ``renames`` maps feed names to stored names (``{"_id": "flight_id"}``); the
    feed schema uses the feed names.
    """
    record = parse_avsc(text)
    inverse = {dst: src for src, dst in (renames or {}).items()}
    feed = T.StructType(
        [T.StructField(inverse.get(f.name, f.name), f.spark_type, True) for f in record.fields]
    )
    return RecordSpec(
        name=name or record.name,
        feed_schema=feed,
        renames=dict(renames or {}),
        non_empty=non_empty,
        partition_column=partition_column,
        partition_source=partition_source,
    )


def read_schema_text(docs: DataFrame, schema_name: str, name_col: str = "schema_name", text_col: str = "avsc") -> str:
    """The text of one named schema document (a single small value, fetched to the driver)."""
    rows = docs.where(F.col(name_col) == F.lit(schema_name)).select(text_col).limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"expected exactly one schema document named {schema_name!r}, found {len(rows)}")
    return rows[0][0]
