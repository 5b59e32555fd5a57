"""Avro schema documents as table definitions, and Spark's own JSON reader with a declared schema."""

from __future__ import annotations

import os

from tableload.functions.avsc import schema_columns, schema_problems, spec_from_avsc
from tableload.schemas import FLIGHT_FEED_SCHEMA

# Made-up schema documents for this test, two of them deliberately unusable.
DOCS = [
    ("plain", '{"type": "record", "name": "p", "fields": [{"name": "a", "type": "string"}, {"name": "n", "type": "long"}]}'),
    ("spaced", '{ "type" : "record", "name" : "s",\n  "fields" : [ { "name" : "x", "type" : [ "null", "double" ] } ] }'),
    ("tail_null", '{"type": "record", "name": "t", "fields": [{"name": "i", "type": ["int", "null"]}]}'),
    ("with_map", '{"type": "record", "name": "m", "fields": [{"name": "tags", "type": {"type": "map", "values": "string"}}]}'),
    ("cut", '{"type": "record", "name": "c", "fields": [{"name": "a", "type": "str'),
    ("two_types", '{"type": "record", "name": "u", "fields": [{"name": "a", "type": ["int", "string"]}]}'),
    ("an_enum", '{"type": "enum", "name": "e", "symbols": ["A"]}'),
]


def test_usable_documents_become_columns(spark):
    docs = spark.createDataFrame(DOCS, "schema_name string, avsc string")
    got = sorted(tuple(r) for r in schema_columns(docs).collect())
    assert got == [
        ("plain", 1, "a", "string", False),
        ("plain", 2, "n", "bigint", False),
        ("spaced", 1, "x", "double", True),
        ("tail_null", 1, "i", "int", True),
    ]


def test_unusable_documents_are_reported(spark):
    docs = spark.createDataFrame(DOCS, "schema_name string, avsc string")
    reasons = {r.schema_name: r.reason for r in schema_problems(docs).collect()}
    assert set(reasons) == {"with_map", "cut", "two_types", "an_enum"}
    assert reasons["cut"] == "not valid JSON"
    assert reasons["an_enum"] == "not a record schema"
    assert "tags" in reasons["with_map"]


def test_spec_from_document_renames():
    spec = spec_from_avsc(DOCS[0][1], renames={"id": "a"})
    assert spec.feed_names == ["id", "n"] and spec.stored_names == ["a", "n"]
