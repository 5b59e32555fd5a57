"""Datums read under another version of their schema."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from tableload.functions.avro import UnusableSchema, encode_record, parse_avsc
from tableload.functions.avro_resolution import decode_as, resolve

WRITER = json.dumps({"type": "record", "name": "a.trip", "fields": [
    {"name": "id", "type": "int"}, {"name": "old", "type": ["null", "string"]}, {"name": "gone", "type": "double"},
]})


def reader(*fields: dict, **other) -> str:
    return json.dumps({"type": "record", "name": "trip", "fields": list(fields), **other})


def test_fields_are_matched_widened_and_filled_in(spark):
    record = parse_avsc(WRITER)
    rows = [(1, encode_record([7, "x", 1.0], record)), (2, encode_record([-8, None, 2.0], record)), (3, b"\x02"), (4, None)]
    place = {"type": "record", "name": "place", "fields": [
        {"name": "city", "type": "string"}, {"name": "tags", "type": {"type": "map", "values": ["null", "long"]}, "default": {"a": None}},
    ]}
    document = reader(
        {"name": "places", "type": {"type": "array", "items": place}, "default": [{"city": "Ulm"}]},
        {"name": "new", "type": ["string", "null"], "aliases": ["other", "old"]},
        {"name": "id", "type": ["null", "double"]},
        {"name": "level", "type": {"type": "long"}, "default": 3},
    )
    datums = spark.createDataFrame(rows, "n int, payload binary")
    found = {r.n: r.asDict(recursive=True) for r in decode_as(datums, WRITER, document).collect()}
    filled = {"places": [{"city": "Ulm", "tags": {"a": None}}], "level": 3, "problem": None}
    assert found[1] == {"n": 1, "new": "x", "id": 7.0, **filled} and found[2] == {"n": 2, "new": None, "id": -8.0, **filled}
    assert [(found[n]["problem"], found[n]["places"]) for n in (3, 4)] == [("truncated", None), ("null", None)]
    strict = decode_as(datums, WRITER, reader({"name": "old", "type": "string"})).orderBy("n")
    assert [r.problem for r in strict.collect()] == [None, "null in old", "truncated", "null"]


@pytest.mark.parametrize("field", [
    {"name": "bad", "type": "string"},
    {"name": "bad", "type": "int", "default": "1"},
    {"name": "bad", "type": "int", "default": 2**31},
    {"name": "bad", "type": "int", "aliases": ["gone"]},
    {"name": "bad", "type": ["null", "int", "string"], "default": None},
    {"name": "bad", "type": {"type": "array", "items": "int"}, "aliases": ["id"]},
    {"name": "bad", "type": {"type": "record", "name": "r", "fields": [{"name": "x", "type": "int"}]}, "default": {}},
])
def test_schemas_that_cannot_be_resolved_name_the_field(spark, field):
    with pytest.raises(UnusableSchema, match="bad"):
        resolve(WRITER, reader(field))
    with pytest.raises(UnusableSchema, match="trip"):
        resolve(WRITER, reader({"name": "id", "type": "int"}, name="journey"))
