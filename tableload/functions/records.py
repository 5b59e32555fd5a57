"""Record-level column logic: binding, projection to the storage layout, required fields.

All of it is plain Column expressions; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableload.schemas import RecordSpec

# Widening casts a typed bind may apply: source type -> target types it may become.
_WIDENINGS: dict[type, tuple[type, ...]] = {
    T.ByteType: (T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType),
    T.ShortType: (T.IntegerType, T.LongType, T.FloatType, T.DoubleType),
    T.IntegerType: (T.LongType, T.FloatType, T.DoubleType),
    T.LongType: (T.FloatType, T.DoubleType),
    T.FloatType: (T.DoubleType,),
}

# Placeholder values that make a guarded column non-nullable; never produced,
# because the guard raises first.
_PLACEHOLDERS = {
    T.StringType: "",
    T.IntegerType: 0,
    T.LongType: 0,
    T.ShortType: 0,
    T.ByteType: 0,
    T.DoubleType: 0.0,
    T.FloatType: 0.0,
    T.BooleanType: False,
}


class SchemaMismatch(ValueError):
    """A column is missing or cannot be widened to the record type."""


def typed_bind(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df``'s columns by exact name to ``schema``.

    Columns are returned in schema order.  A column whose type equals the
    declared one is kept; one that only needs widening (an integer into a
    double) is cast; a missing column or a narrowing / incompatible type raises
    :class:`SchemaMismatch` naming the column.  Extra columns are dropped.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in actual:
            raise SchemaMismatch(f"column {f.name!r} is missing")
        src = actual[f.name]
        if src == f.dataType:
            cols.append(F.col(f"`{f.name}`"))
        elif type(f.dataType) in _WIDENINGS.get(type(src), ()):
            cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
        else:
            raise SchemaMismatch(
                f"column {f.name!r} has type {src.simpleString()}, "
                f"which cannot be widened to {f.dataType.simpleString()}"
            )
    return df.select(*cols)


def to_stored(df: DataFrame, spec: RecordSpec) -> DataFrame:
    """Project feed-named columns onto the storage layout: renamed, in schema order."""
    return df.select(*[F.col(f"`{n}`").alias(spec.stored_name(n)) for n in spec.feed_names])


def from_stored(df: DataFrame, spec: RecordSpec) -> DataFrame:
    """Inverse of :func:`to_stored`: stored names back to feed names."""
    return df.select(*[F.col(f"`{spec.stored_name(n)}`").alias(n) for n in spec.feed_names])


def _bad(col: Column, name: str, spec: RecordSpec) -> Column:
    bad = col.isNull()
    if spec.feed_name(name) in spec.non_empty or name in spec.non_empty:
        bad = bad | (col == F.lit(""))
    return bad


def completeness(spec: RecordSpec, stored: bool = False) -> Column:
    """True when no field is null (and no ``non_empty`` field is ``''``)."""
    names = spec.stored_names if stored else spec.feed_names
    ok = F.lit(True)
    for n in names:
        ok = ok & ~_bad(F.col(f"`{n}`"), n, spec)
    return ok


def require_fields(df: DataFrame, spec: RecordSpec, stored: bool = True) -> DataFrame:
    """Guard every field of the record: the first row breaking the rule fails the job.

    The error names the field.  Because each guarded expression ends in a
    non-null placeholder that is never reached, Spark marks the columns
    non-nullable and Parquet writes them as required.  Other columns of ``df``
    (a partition column, say) pass through unchanged after the record fields.
    """
    names = spec.stored_names if stored else spec.feed_names
    schema = spec.stored_schema if stored else spec.feed_schema
    guarded = []
    for f, n in zip(schema.fields, names):
        col = F.col(f"`{n}`")
        message = f"required field '{n}' of record '{spec.name}' is null" + (
            " or empty" if (spec.feed_name(n) in spec.non_empty) else ""
        )
        guarded.append(
            F.coalesce(
                F.when(~_bad(col, n, spec), col),
                F.raise_error(F.lit(message)).cast(f.dataType),
                F.lit(_PLACEHOLDERS[type(f.dataType)]).cast(f.dataType),
            ).alias(n)
        )
    rest = [F.col(f"`{c}`") for c in df.columns if c not in names]
    return df.select(*guarded, *rest)


def missing_field_counts(df: DataFrame, spec: RecordSpec, stored_names: bool = True) -> DataFrame:
    """One row per field that at least one row breaks: ``field``, ``bad_rows``.

    A single pass computes every count as a partial aggregate; the result is
    then unpivoted, so the cost is one scan however many fields there are.
    """
    counts = [
        F.sum(F.when(_bad(F.col(f"`{n}`"), n, spec), 1).otherwise(0)).cast("bigint").alias(n)
        for n in spec.feed_names
    ]
    wide = df.agg(*counts)
    label = spec.stored_name if stored_names else (lambda n: n)
    pairs = [F.struct(F.lit(label(n)).alias("field"), F.col(f"`{n}`").alias("bad_rows")) for n in spec.feed_names]
    return (
        wide.select(F.explode(F.array(*pairs)).alias("p"))
        .select("p.field", "p.bad_rows")
        .where(F.col("bad_rows") > 0)
    )
