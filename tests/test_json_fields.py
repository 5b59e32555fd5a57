"""Strict typing of feed lines and the first-failing-field rule, on hand-written lines."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from tableload.functions.json_fields import LINE_FIELD, parse_object
from tableload.schemas import FLIGHT, FLIGHT_FEED_SCHEMA
from tableload.sources.feed import corrupt_lines, scan_lines, validation_report

# Made-up feed lines for this test, including deliberately broken ones.
GOOD = (
    '{"_id": "F1", "dofW": 1, "carrier": "DL", "origin": "ATL", "dest": "BOS", "crsdephour": 9, '
    '"crsdeptime": 905.0, "depdelay": 41, "crsarrtime": 1130.0, "arrdelay": -3.0, "crselapsedtime": 145.0, '
    '"dist": 946.0, "tailnum": "N1", "remarks": "x"}'
)


def _with(**changes) -> str:
    import json

    doc = json.loads(GOOD)
    for key, value in changes.items():
        if value is ...:
            doc.pop(key)
        else:
            doc[key] = value
    return json.dumps(doc, ensure_ascii=False)


CASES = [
    ("good", GOOD, None),
    ("whole number widens", _with(depdelay=40), None),
    ("dofW 9 passes", _with(dofW=9), None),
    ("blank carrier passes", _with(carrier=" UA"), None),
    ("dofW 1.5", _with(dofW=1.5), "dofW"),
    ("quoted delay", _with(depdelay="35"), "depdelay"),
    ("null delay", _with(depdelay=None), "depdelay"),
    ("missing dist", _with(dist=...), "dist"),
    ("empty carrier", _with(carrier=""), "carrier"),
    ("numeric id", _with(_id=5), "_id"),
    ("int overflow", _with(crsdephour=2**31), "crsdephour"),
    ("wrong key case", _with(dofW=...).replace('"_id"', '"DofW": 3, "_id"'), "dofW"),
    ("two failures report the first", _with(origin=None, arrdelay="x"), "origin"),
    ("cut short", GOOD[:40], "_line"),
    ("not json", "ERROR: upstream feed timeout", "_line"),
    ("array", "[" + GOOD + "]", "_line"),
    ("text after the object", GOOD + " trailing", "_line"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("f.json", i + 1, line) for i, (_, line, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_first_failing_field(lines):
    report = {r.line_no: r.field for r in validation_report(lines, FLIGHT).collect()}
    for i, (label, _, expected) in enumerate(CASES):
        assert report.get(i + 1) == expected, label


def test_typed_values(lines):
    rows = {r.line_no: r for r in scan_lines(lines, FLIGHT).collect()}
    good = rows[1]
    assert (good._id, good.dofW, good.carrier, good.depdelay, good.dist) == ("F1", 1, "DL", 41.0, 946.0)
    assert rows[2].depdelay == 40.0
    assert rows[5].dofW is None and rows[5]._id == "F1"  # only the mistyped field is null
    assert rows[6].depdelay is None and rows[6].dist == 946.0
    assert rows[10]._id is None and rows[10].carrier == "DL"
    assert rows[4].carrier == " UA"
    for n in (14, 15, 16, 17):
        assert all(getattr(rows[n], f) is None for f in FLIGHT.feed_names)


def test_unicode_and_blanks_kept(spark):
    line = _with(origin="  Zürich ✈ ", dest="")
    df = spark.createDataFrame([("f", 1, line)], "file_name string, line_no bigint, line string")
    row = scan_lines(df, FLIGHT).collect()[0]
    assert row.origin == "  Zürich ✈ " and row.dest == ""


def test_corrupt_lines_keep_text(lines):
    bad = {r.line_no: r.line for r in corrupt_lines(lines, FLIGHT).collect()}
    assert set(bad) == {14, 15, 16, 17}
    assert bad[15] == "ERROR: upstream feed timeout"


# Made-up edge-case lines: both ways of reading must type them identically.
EDGE_LINES = [line for _, line, _ in CASES] + [
    '{"_id": "a", "dofW": -0, "depdelay": 1e400, "dist": -1e-320, "crsdeptime": 100000000000000000000000000000}',
    '{"_id": "a", "dofW": 2147483647, "crsdephour": -2147483648, "depdelay": "NaN", "arrdelay": "Infinity"}',
    '{"_id": "a", "dofW": 1E2, "carrier": true, "origin": {"x": 1}, "dest": ["y"], "dist": 12.5e1}',
    '{"_id": "dup", "_id": "dup2", "dofW": 1, "dofW": 2}',
    '  {"_id": "spaced"}  ',
    '{}',
    '',
    'null',
    '"text"',
    '{"_id": "x"} {"_id": "y"}',
    '{"_id": "esc\\"aped \\u00e9\\n", "origin": "\\ud83d\\ude00"}',
]


def test_mixed_and_variant_reads_agree(spark):
    from pyspark.sql import functions as F

    from tableload.functions.json_fields import first_failing_field, parse_object

    df = spark.createDataFrame([(i, line) for i, line in enumerate(EDGE_LINES)], "i int, line string")
    out = {}
    for mixed in (True, False):
        parsed = parse_object(F.col("line"), FLIGHT.feed_schema, mixed=mixed)
        rows = df.select(
            "i", parsed.alias("p"), first_failing_field(parsed, FLIGHT.feed_schema, FLIGHT.non_empty).alias("field")
        ).collect()
        out[mixed] = {r.i: (tuple(r.p), r.field) for r in rows}
    for i, line in enumerate(EDGE_LINES):
        assert out[True][i] == out[False][i], line


# Made-up lines, most of them deliberately corrupted, and whether each is exactly one JSON object.
ONE_OBJECT = [
    ('{"_id": "x"}', True),
    ('{"_id": "x"}\t\r', True),
    (' \t{"_id": "x"} ', True),
    ('{"_id": "it\'s [{ }] \\" fine"}', True),
    ("{}", True),
    ('{"_id": "x"} {"_id": "y"}', False),
    ('{"_id": "x"},{"_id": "y"}', False),
    ('{"_id": "x"}}', False),
    ('{"_id": "x"} junk}', False),
    ("{'_id': 'x'}", False),
    ('{"_id": "x", "extra": NaN}', False),
    ('{"_id": "x"}] [', False),
    ('{"_id": "x"},0] [', False),
    ('{"_id": "x', False),
    ('{"_id": "a\tb"}', False),
    ('[{"_id": "x"}]', False),
    ("", False),
    (None, False),
]


@pytest.mark.parametrize("mixed", [True, False])
def test_exactly_one_object(spark, mixed):
    df = spark.createDataFrame(list(enumerate(text for text, _ in ONE_OBJECT)), "n int, line string")
    parsed = df.select("n", parse_object(F.col("line"), FLIGHT_FEED_SCHEMA, mixed=mixed).alias("p")).orderBy("n")
    for row, (text, expected) in zip(parsed.collect(), ONE_OBJECT):
        assert row.p[LINE_FIELD] == expected, text
        assert expected or all(v is None for v in row.p[:-1]), text
