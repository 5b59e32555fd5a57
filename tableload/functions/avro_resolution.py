"""Reading datums under another version of their schema.

Datums are decoded by the schema that wrote them.  A newer schema then reads the
decoded fields by the Avro specification's resolution rules: fields match by name or
by one of the reader's aliases, numbers are widened, written fields that the reader
lacks are dropped, and fields that the writer lacked take their default.  The reader's
fields may be nested: arrays, maps, records and optional values of them.

Everything is settled from the two documents before any datum is read.  A pair of
schemas that cannot be resolved fails there, with the field's name.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableload.functions.avro import PROBLEM, AvroField, UnusableSchema, decode_column, parse_avsc

#: What a written type may be read as.
WIDENINGS = {
    "int": ("int", "long", "float", "double"),
    "long": ("long", "float", "double"),
    "double": ("double",),
    "string": ("string", "bytes"),
}
SPARK_TYPES = {
    "null": T.NullType(), "boolean": T.BooleanType(), "int": T.IntegerType(), "long": T.LongType(),
    "float": T.FloatType(), "double": T.DoubleType(), "string": T.StringType(), "bytes": T.BinaryType(),
}
_MISSING = object()


def _optional(avro_type) -> tuple[object, bool]:
    """(the type without null, whether null is allowed)."""
    if not isinstance(avro_type, list):
        return avro_type, avro_type == "null"
    others = [t for t in avro_type if t != "null"]
    if len(others) != 1:
        raise UnusableSchema(f"union {avro_type!r} must hold one type, or null and one type")
    return others[0], len(others) < len(avro_type)


def spark_type(avro_type) -> T.DataType:
    """The column type for values of ``avro_type``, which may be nested."""
    avro_type, _ = _optional(avro_type)
    if isinstance(avro_type, str) and avro_type in SPARK_TYPES:
        return SPARK_TYPES[avro_type]
    kind = avro_type.get("type") if isinstance(avro_type, dict) else None
    if kind == "array":
        return T.ArrayType(spark_type(avro_type["items"]))
    if kind == "map":
        return T.MapType(T.StringType(), spark_type(avro_type["values"]))
    if kind == "record":
        return T.StructType([T.StructField(f["name"], spark_type(f["type"])) for f in avro_type["fields"]])
    if isinstance(kind, (str, dict, list)) and kind != avro_type:
        return spark_type(kind)  # a type in braces, such as {"type": "string"}
    raise UnusableSchema(f"unsupported type {avro_type!r}")


def default_value(avro_type, value):
    """``value`` as a default of ``avro_type``, with nested records filled up from their own defaults."""
    if isinstance(avro_type, list):  # a default belongs to the union's first type
        return default_value(avro_type[0], value)
    kind = avro_type.get("type") if isinstance(avro_type, dict) else avro_type
    if kind == "record" and isinstance(value, dict):
        fields = {f["name"]: (f["type"], value.get(f["name"], f.get("default", _MISSING))) for f in avro_type["fields"]}
        return {name: default_value(*field) for name, field in fields.items()}
    if kind == "array" and isinstance(value, list):
        return [default_value(avro_type["items"], v) for v in value]
    if kind == "map" and isinstance(value, dict):
        return {k: default_value(avro_type["values"], v) for k, v in value.items()}
    if isinstance(kind, (dict, list)):
        return default_value(kind, value)
    fits = {
        "null": value is None,
        "boolean": isinstance(value, bool),
        "int": type(value) is int and -(2**31) <= value < 2**31,
        "long": type(value) is int and -(2**63) <= value < 2**63,
        "float": type(value) in (int, float),
        "double": type(value) in (int, float),
        "string": isinstance(value, str),
    }
    if not fits.get(kind, False):
        raise UnusableSchema("missing default" if value is _MISSING else f"{value!r} is no default of type {kind!r}")
    return value


def _field_column(field: dict, written: dict[str, AvroField]) -> tuple[Column, Column | None]:
    """The reader's field from the decoded ones, and a condition under which a datum does not fit it."""
    target = spark_type(field["type"])
    source = next((written[n] for n in (field["name"], *field.get("aliases", [])) if n in written), None)
    if source is None:
        value = default_value(field["type"], field.get("default", _MISSING))
        schema = T.StructType([T.StructField("value", target)])
        return F.from_json(F.lit(json.dumps({"value": value})), schema).getField("value"), None
    kind, optional = _optional(field["type"])
    while isinstance(kind, dict) and kind.get("type") not in ("array", "map", "record"):
        kind = kind.get("type")
    if kind not in WIDENINGS[source.kind]:
        raise UnusableSchema(f"written as {source.kind!r}, which cannot be read as {kind!r}")
    column = F.col(f"`{source.name}`")
    return column.cast(target), column.isNull() if source.nullable and not optional else None


def resolve(writer: str, reader: str) -> tuple[dict[str, Column], Column]:
    """The reader's fields as columns over the writer's, and the name of a field that a datum does not fit, or null."""
    record, document = parse_avsc(writer), json.loads(reader)
    names = [document.get("name", ""), *document.get("aliases", [])]
    if record.name.rsplit(".", 1)[-1] not in [name.rsplit(".", 1)[-1] for name in names]:
        raise UnusableSchema(f"record {record.name!r} was written, not {names[0]!r}")
    written, columns, unfit = {f.name: f for f in record.fields}, {}, F.lit(None).cast("string")
    for field in document["fields"]:
        try:
            columns[field["name"]], missing = _field_column(field, written)
        except UnusableSchema as reason:
            raise UnusableSchema(f"field {field['name']!r}: {reason}") from None
        if missing is not None:
            unfit = F.coalesce(unfit, F.when(missing, F.lit(f"null in {field['name']}")))
    return columns, unfit


def decode_as(df: DataFrame, writer: str, reader: str, payload: str = "payload") -> DataFrame:
    """Expand ``payload``, written with one schema document, into the fields of another, and ``problem``.

    ``problem`` is as in :func:`tableload.functions.avro.decode_column`, or ``null
    in <field>`` where the reader requires a value that the datum lacks.  The other
    columns of ``df`` stay in front; their names must differ from both schemas' fields.
    """
    columns, unfit = resolve(writer, reader)
    keep = [c for c in df.columns if c != payload]
    decoded = decode_column(df, parse_avsc(writer), payload)
    problem = F.coalesce(F.col(PROBLEM), unfit)
    return decoded.select(
        *[f"`{c}`" for c in keep],
        *[F.when(problem.isNull(), column).alias(name) for name, column in columns.items()],
        problem.alias(PROBLEM),
    )
