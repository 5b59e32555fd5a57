"""Strict, schema-driven parsing of JSON-lines text.

Each line is parsed once by Spark's JSON reader (``from_json``).  String
fields are read as VARIANT values, so the JSON type of the value is known
exactly (Spark's typed reader would turn a number into text); numeric fields
are read with their declared types, with non-numeric number tokens refused
(Spark's typed reader is strict for numbers once quoted ``"NaN"`` and
``"Infinity"`` are ruled out).  That mixed read relies on Spark keeping the
good fields of a row with one bad field (``spark.sql.json.enablePartialResults``,
on by default); where a session turns that off, every field is read as a
VARIANT and cast afterwards, with the same results.  The rules:

* string fields take JSON strings only (a JSON number is a type error, not text);
* 32- and 64-bit integer fields take JSON integers within range (``1.5`` fails);
* double fields take JSON numbers of any form (a quoted number fails);
* keys match with exact case, extra keys are ignored.

A value of the wrong type gives null for that field only.  A line that is not
one JSON object (cut short, plain text, an array, a bare scalar, text after the
closing brace) gives null in every field and is flagged.

Spark's reader sets limits: an object with a key of over 50,000 characters, a number
of over 1,000 digits or more than 1,000 nested levels counts as no JSON object.

Everything here is a Column expression, so it stays inside Spark's generated
code: no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_FIELD = "_line"

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _variant_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.VariantType(), True) for f in schema.fields])


def _strict_value(v: Column, dtype: T.DataType) -> Column:
    """Cast one VARIANT value to ``dtype``; null unless its JSON type fits."""
    kind = F.schema_of_variant(v)
    target = dtype.simpleString()
    if isinstance(dtype, T.StringType):
        return F.when(kind == F.lit("STRING"), F.variant_get(v, "$", target))
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        # An integer can still be out of the target's range: that cast may fail, so it is tried.
        return F.when(kind.isin(*_INTEGRAL), F.try_variant_get(v, "$", target))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        number = kind.isin(*_INTEGRAL, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        return F.when(number, F.variant_get(v, "$", target))
    if isinstance(dtype, T.BooleanType):
        return F.when(kind == F.lit("BOOLEAN"), F.variant_get(v, "$", target))
    raise TypeError(f"unsupported field type {dtype.simpleString()}")


_NUMERIC = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)


def _partial_results() -> bool:
    spark = SparkSession.getActiveSession()
    if spark is None:
        return False
    return str(spark.conf.get("spark.sql.json.enablePartialResults", "false")).lower() == "true"


# A complete JSON string: no raw control character inside, backslashes always with what they escape.
_JSON_STRING = r'"[^"\\\x00-\x1F]*+(?:\\.[^"\\\x00-\x1F]*+)*+"'


def is_one_object(line: Column) -> Column:
    """True when the text is exactly one JSON object, white space around it allowed.

    Put into an array, one value gives one element, and two with another value
    behind it; text that closes the array early cannot satisfy both.  Spark's
    array functions also take single-quoted strings and raw control characters,
    so lines that hold such characters must have them inside, or not in,
    proper strings.
    """
    starts = F.trim(line, F.lit(" \t\r\n")).startswith("{")
    alone = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    closed = F.json_array_length(F.concat(F.lit("["), line, F.lit(",0]"))) == 2
    doubtful = line.rlike(r"['\x00-\x1F]")
    proper = F.when(doubtful, ~F.regexp_replace(line, _JSON_STRING, "").rlike("[\"']")).otherwise(F.lit(True))
    return F.coalesce(starts & alone & closed & proper, F.lit(False))


def read_object(line: Column, schema: T.StructType, mixed: bool | None = None) -> Column:
    """One JSON parse of the text: a struct of raw values, or null when the text is not one JSON object.

    ``mixed`` chooses the read (see the module notes); by default it follows
    the active session's partial-results setting.
    """
    mixed = _partial_results() if mixed is None else mixed
    read_schema = T.StructType(
        [T.StructField(f.name, f.dataType if mixed and isinstance(f.dataType, _NUMERIC) else T.VariantType()) for f in schema.fields]
    )
    options = {"allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
    return F.from_json(F.when(is_one_object(line), line), read_schema, options if mixed else {"mode": "PERMISSIVE"})


def typed_object(raw: Column, schema: T.StructType, mixed: bool | None = None) -> Column:
    """The strictly typed fields of a struct made by :func:`read_object`, and ``_line``: true when there is one."""
    mixed = _partial_results() if mixed is None else mixed
    values = [
        raw.getField(f.name) if mixed and isinstance(f.dataType, _NUMERIC) else _strict_value(raw.getField(f.name), f.dataType)
        for f in schema.fields
    ]
    return F.struct(*[v.alias(f.name) for f, v in zip(schema.fields, values)], raw.isNotNull().alias(LINE_FIELD))


def parse_object(line: Column, schema: T.StructType, mixed: bool | None = None) -> Column:
    """Both steps at once.  Where several fields are used, keep the steps apart, or Spark may parse for each of them."""
    return typed_object(read_object(line, schema, mixed), schema, mixed)


def first_failing_field(parsed: Column, schema: T.StructType, non_empty: tuple[str, ...] = ()) -> Column:
    """Name of the first declared field that is missing, null, mistyped or (for ``non_empty``) empty.

    ``'_line'`` when the text is not one JSON object; null when the line is valid.
    """
    branches = F.when(~parsed.getField(LINE_FIELD), F.lit(LINE_FIELD))
    for f in schema.fields:
        value = parsed.getField(f.name)
        bad = value.isNull()
        if f.name in non_empty:
            bad = bad | (value == F.lit(""))
        branches = branches.when(bad, F.lit(f.name))
    return branches
