"""Bare Avro binary datums for flat records, as Arrow-batched Spark jobs.

A *bare datum* is one record's fields in schema order with no container
header, fingerprint or length prefix.  By the Avro specification:

* ``int`` and ``long`` are zigzag variable-length integers (at most 5 and 10 bytes);
* ``string`` is its UTF-8 byte length, encoded as a ``long``, then the bytes;
* ``double`` is 8 little-endian IEEE-754 bytes;
* a union with null is the branch index (a ``long``), then the branch's value.

Spark's own ``to_avro`` / ``from_avro`` live in the optional spark-avro module;
where it is not on the classpath these functions do the same work.  The
column jobs run inside ``mapInArrow``: each task receives Arrow record
batches of its partition, so work spreads over the cluster with the input's
partitioning and no shuffle, and each batch is coded with numpy by
:mod:`tableload.functions.avro_batch`.  The per-row functions here
(:func:`encode_record`, :func:`decode_record`, :func:`check_datum`) state the
same rules one datum at a time.  Only flat records of the four types above (or their null unions)
are supported; anything else is rejected when the schema is read.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tableload.functions.avro_batch import decode_batch, encode_batch

PRIMITIVES = {"string": T.StringType(), "int": T.IntegerType(), "long": T.LongType(), "double": T.DoubleType()}
ARROW = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "double": pa.float64()}

PROBLEM = "problem"
TRAILING = "trailing_bytes"


class UnusableSchema(ValueError):
    """An Avro schema document this codec cannot use, with the reason."""


@dataclass(frozen=True)
class AvroField:
    name: str
    kind: str  # one of PRIMITIVES
    null_branch: int | None = None  # union index of "null", when the field is a null union

    @property
    def nullable(self) -> bool:
        return self.null_branch is not None

    @property
    def spark_type(self) -> T.DataType:
        return PRIMITIVES[self.kind]


@dataclass(frozen=True)
class AvroRecord:
    name: str
    fields: tuple[AvroField, ...]

    def spark_schema(self, renames: dict[str, str] | None = None) -> T.StructType:
        renames = renames or {}
        return T.StructType(
            [T.StructField(renames.get(f.name, f.name), f.spark_type, True) for f in self.fields]
        )


def parse_avsc(text: str) -> AvroRecord:
    """Read a record schema document; raise :class:`UnusableSchema` with the reason otherwise."""
    try:
        doc = json.loads(text)
    except (TypeError, ValueError) as exc:
        raise UnusableSchema(f"not valid JSON: {exc}") from None
    if not isinstance(doc, dict) or doc.get("type") != "record":
        raise UnusableSchema("not a record schema")
    raw_fields = doc.get("fields")
    if not isinstance(raw_fields, list):
        raise UnusableSchema("record has no field list")
    fields = []
    for raw in raw_fields:
        if not isinstance(raw, dict) or not isinstance(raw.get("name"), str):
            raise UnusableSchema("field without a name")
        t = raw.get("type")
        if isinstance(t, str) and t in PRIMITIVES:
            fields.append(AvroField(raw["name"], t))
        elif isinstance(t, list) and len(t) == 2 and "null" in t:
            other = [x for x in t if x != "null"]
            if len(other) == 1 and isinstance(other[0], str) and other[0] in PRIMITIVES:
                fields.append(AvroField(raw["name"], other[0], t.index("null")))
            else:
                raise UnusableSchema(f"field {raw['name']!r} has unsupported union {t!r}")
        else:
            shown = t.get("type") if isinstance(t, dict) else t
            raise UnusableSchema(f"field {raw['name']!r} has unsupported type {shown!r}")
    if not fields:
        raise UnusableSchema("record has no fields")
    return AvroRecord(str(doc.get("name", "")), tuple(fields))


# ---------------------------------------------------------------- encoding


def _varint(zz: int, out: bytearray) -> None:
    while zz > 0x7F:
        out.append((zz & 0x7F) | 0x80)
        zz >>= 7
    out.append(zz)


def _zigzag(n: int, bits: int) -> int:
    return ((n << 1) ^ (n >> (bits - 1))) & ((1 << bits) - 1)


def encode_record(values, record: AvroRecord) -> bytes:
    """Encode one record (values in field order) as a bare datum."""
    out = bytearray()
    for f, v in zip(record.fields, values):
        if f.nullable:
            if v is None:
                _varint(_zigzag(f.null_branch, 64), out)
                continue
            _varint(_zigzag(1 - f.null_branch, 64), out)
        elif v is None:
            raise ValueError(f"field {f.name!r} is required but null")
        if f.kind == "string":
            data = v.encode("utf-8")
            _varint(_zigzag(len(data), 64), out)
            out += data
        elif f.kind == "int":
            _varint(_zigzag(int(v), 32), out)
        elif f.kind == "long":
            _varint(_zigzag(int(v), 64), out)
        else:
            out += struct.pack("<d", v)
    return bytes(out)


# ---------------------------------------------------------------- decoding


class _Malformed(Exception):
    pass


class _Truncated(Exception):
    pass


def _read_varint(buf: bytes, pos: int, max_bytes: int, bits: int) -> tuple[int, int]:
    raw = 0
    shift = 0
    for i in range(max_bytes):
        if pos >= len(buf):
            raise _Truncated
        b = buf[pos]
        pos += 1
        raw |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            raw &= (1 << bits) - 1
            value = (raw >> 1) ^ -(raw & 1)
            return value, pos
    raise _Malformed


def decode_record(buf: bytes, record: AvroRecord) -> tuple[list, int]:
    """Decode one datum; return (values, bytes consumed). Raises _Malformed / _Truncated."""
    pos = 0
    values = []
    for f in record.fields:
        if f.nullable:
            branch, pos = _read_varint(buf, pos, 10, 64)
            if branch not in (0, 1):
                raise _Malformed
            if branch == f.null_branch:
                values.append(None)
                continue
        if f.kind == "string":
            n, pos = _read_varint(buf, pos, 10, 64)
            if n < 0:
                raise _Malformed
            if pos + n > len(buf):
                raise _Truncated
            try:
                values.append(buf[pos : pos + n].decode("utf-8"))
            except UnicodeDecodeError:
                raise _Malformed from None
            pos += n
        elif f.kind == "int":
            v, pos = _read_varint(buf, pos, 5, 32)
            values.append(v)
        elif f.kind == "long":
            v, pos = _read_varint(buf, pos, 10, 64)
            values.append(v)
        else:
            if pos + 8 > len(buf):
                raise _Truncated
            values.append(struct.unpack_from("<d", buf, pos)[0])
            pos += 8
    return values, pos


def check_datum(buf: bytes | None, record: AvroRecord) -> tuple[list | None, str | None, bool]:
    """(values or None, problem or None, trailing bytes present)."""
    if buf is None:
        return None, "null", False
    try:
        values, used = decode_record(buf, record)
    except _Malformed:
        return None, "malformed", False
    except _Truncated:
        return None, "truncated", False
    return values, None, used < len(buf)


# ---------------------------------------------------------------- Spark jobs


def encode_column(
    df: DataFrame,
    record: AvroRecord,
    columns: list[str],
    payload: str = "payload",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``payload``: the bare datum of ``columns`` (one per record field, in order).

    ``keep`` names the input columns to return in front of the payload
    (default: all of them).
    """
    if len(columns) != len(record.fields):
        raise ValueError("one column per record field is needed")
    keep = list(df.columns) if keep is None else list(keep)
    source = df.select(*[f"`{c}`" for c in dict.fromkeys(keep + columns)])
    positions = [source.columns.index(c) for c in columns]
    keep_positions = [source.columns.index(c) for c in keep]
    out_schema = T.StructType([source.schema[c] for c in keep] + [T.StructField(payload, T.BinaryType(), True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = encode_batch([batch.column(i) for i in positions], record)
            arrays = [batch.column(i) for i in keep_positions] + [payloads]
            yield pa.RecordBatch.from_arrays(arrays, names=out_schema.fieldNames())

    return source.mapInArrow(run, out_schema)


def decode_column(
    df: DataFrame,
    record: AvroRecord,
    payload: str = "payload",
    keep: list[str] | None = None,
    renames: dict[str, str] | None = None,
) -> DataFrame:
    """Expand ``payload`` into typed record columns plus ``problem`` and ``trailing_bytes``.

    ``problem`` is null for a datum that holds one complete record, else
    ``'null'``, ``'malformed'`` or ``'truncated'`` (and the fields are null).
    ``trailing_bytes`` is true when bytes follow a complete record.
    """
    keep = [c for c in (df.columns if keep is None else keep) if c != payload]
    source = df.select(*[f"`{c}`" for c in keep], f"`{payload}`")
    fields = record.spark_schema(renames)
    out_schema = T.StructType(
        [source.schema[c] for c in keep]
        + list(fields.fields)
        + [T.StructField(PROBLEM, T.StringType(), True), T.StructField(TRAILING, T.BooleanType(), True)]
    )
    n_keep = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields_out, problems, trailing = decode_batch(batch.column(n_keep), record)
            arrays = [batch.column(i) for i in range(n_keep)] + fields_out + [problems, trailing]
            yield pa.RecordBatch.from_arrays(arrays, names=out_schema.fieldNames())

    return source.mapInArrow(run, out_schema)


UNKNOWN_SCHEMA = "unknown schema"


def check_column(
    df: DataFrame, records: dict[str, AvroRecord], schema_col: str = "schema_name", payload: str = "payload"
) -> DataFrame:
    """Replace ``payload`` by its ``problem`` against the schema that ``schema_col`` names.

    ``problem`` is as in :func:`decode_column`, ``'trailing_bytes'`` for a complete
    record with bytes behind it, ``'unknown schema'`` where ``records`` has no such
    name, or null.  All schemas are checked in one pass over the datums.
    """
    keep = [c for c in df.columns if c != payload]
    out_schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(PROBLEM, T.StringType(), True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(keep.index(schema_col)).to_pylist(), object)
            problems = np.full(len(names), UNKNOWN_SCHEMA, object)
            for name, record in records.items():
                rows = np.flatnonzero(names == name)
                if len(rows):
                    _, found, trailing = decode_batch(batch.column(len(keep)).take(pa.array(rows)), record)
                    extra = [TRAILING if t else None for t in trailing.to_pylist()]
                    problems[rows] = [p or e for p, e in zip(found.to_pylist(), extra)]
            arrays = [batch.column(i) for i in range(len(keep))] + [pa.array(problems.tolist(), pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, names=out_schema.fieldNames())

    return df.select(*[f"`{c}`" for c in keep], f"`{payload}`").mapInArrow(run, out_schema)
