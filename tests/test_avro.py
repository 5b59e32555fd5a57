"""Bare Avro datums: golden bytes, problem detection, round trips (pure codec and as Spark jobs)."""

from __future__ import annotations

import math
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableload.functions.avro import (
    PROBLEM,
    TRAILING,
    AvroField,
    AvroRecord,
    UnusableSchema,
    check_datum,
    decode_column,
    decode_record,
    encode_column,
    encode_record,
    parse_avsc,
)
from tableload.functions.avro_batch import decode_batch, encode_batch

FLIGHT_AVSC = (
    '{"type": "record", "name": "flight", "fields": ['
    '{"name": "flight_id", "type": "string"}, {"name": "dofW", "type": "int"}, '
    '{"name": "carrier", "type": "string"}, {"name": "origin", "type": "string"}, '
    '{"name": "dest", "type": "string"}, {"name": "crsdephour", "type": "int"}, '
    '{"name": "crsdeptime", "type": "double"}, {"name": "depdelay", "type": "double"}, '
    '{"name": "crsarrtime", "type": "double"}, {"name": "arrdelay", "type": "double"}, '
    '{"name": "crselapsedtime", "type": "double"}, {"name": "dist", "type": "double"}]}'
)
TIP_AVSC = (
    '{"type":"record","name":"tip","fields":[{"name":"business_id","type":"string"},'
    '{"name":"date","type":"string"},{"name":"likes","type":"long"},{"name":"text","type":"string"},'
    '{"name":"type","type":"string"},{"name":"user_id","type":"string"}]}'
)

FLIGHT = parse_avsc(FLIGHT_AVSC)
TIP = parse_avsc(TIP_AVSC)


def single(kind: str) -> AvroRecord:
    return AvroRecord("one", (AvroField("v", kind),))


# Golden encodings of single values, in hex, from the Avro specification's rules.
@pytest.mark.parametrize(
    "kind,value,hex_bytes",
    [
        ("int", 0, "00"),
        ("int", -1, "01"),
        ("int", 63, "7e"),
        ("int", 64, "8001"),
        ("int", 2147483647, "feffffff0f"),
        ("int", -2147483648, "ffffffff0f"),
        ("long", -9223372036854775808, "ffffffffffffffffff01"),
        ("string", "", "00"),
        ("double", 1.5, "000000000000f83f"),
    ],
)
def test_golden_values(kind, value, hex_bytes):
    record = single(kind)
    assert encode_record([value], record).hex() == hex_bytes
    assert decode_record(bytes.fromhex(hex_bytes), record) == ([value], len(hex_bytes) // 2)


def test_golden_flight_and_tip():
    flight = ["F1", 1, "DL", "ATL", "BOS", 9, 905.0, 41.0, 1130.0, -3.0, 145.0, 946.0]
    flight_hex = (
        "0446310204444c0641544c06424f53120000000000488c4000000000008044400000000000a8914000000000000008c0"
        "00000000002062400000000000908d40"
    )
    assert encode_record(flight, FLIGHT).hex() == flight_hex
    tip = ["b1", "2017-01-02", 64, "café", "tip", "U1"]
    tip_hex = "04623114323031372d30312d303280010a636166c3a906746970045531"
    assert encode_record(tip, TIP).hex() == tip_hex
    assert check_datum(bytes.fromhex(tip_hex), TIP) == (tip, None, False)


def test_problems():
    good = encode_record(["b1", "2017-01-02", 64, "café", "tip", "U1"], TIP)
    assert check_datum(None, TIP)[1] == "null"
    assert check_datum(good[:-1], TIP)[1] == "truncated"
    assert check_datum(good[:5], TIP)[1] == "truncated"
    assert check_datum(b"", TIP)[1] == "truncated"
    assert check_datum(good + b"\x00\x01", TIP) == (["b1", "2017-01-02", 64, "café", "tip", "U1"], None, True)
    assert check_datum(b"\x03" + good[1:], TIP)[1] == "malformed"  # negative length
    assert check_datum(b"\x04\xff\xfe" + good[3:], TIP)[1] == "malformed"  # invalid UTF-8
    too_long_int = b"\x04F1" + b"\xff\xff\xff\xff\xff\x01"
    assert check_datum(too_long_int, FLIGHT)[1] == "malformed"


def test_nullable_union():
    record = parse_avsc('{"type":"record","name":"r","fields":[{"name":"a","type":["null","int"],"default":null}]}')
    assert encode_record([None], record) == b"\x00"
    assert encode_record([3], record) == b"\x02\x06"
    assert decode_record(b"\x02\x06", record) == ([3], 2)
    assert decode_record(b"\x00", record) == ([None], 1)


@pytest.mark.parametrize(
    "text",
    [
        '{"type": "record", "name": "x", "fields": [{"name": "tags", "type": {"type": "map", "values": "string"}}]}',
        '{"type": "record", "name": "x", "fields": [{"name": "a", "type": "strin',
        '{"type": "enum", "name": "x", "symbols": ["A"]}',
    ],
)
def test_unusable_schemas(text):
    with pytest.raises(UnusableSchema):
        parse_avsc(text)


texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=50)


@settings(max_examples=200, deadline=None)
@given(
    st.integers(-(2**31), 2**31 - 1),
    st.integers(-(2**63), 2**63 - 1),
    st.floats(allow_nan=False),
    texts,
)
def test_round_trip_property(i, n, x, s):
    record = AvroRecord("r", (AvroField("i", "int"), AvroField("n", "long"), AvroField("x", "double"), AvroField("s", "string")))
    data = encode_record([i, n, x, s], record)
    values, used = decode_record(data, record)
    assert used == len(data)
    assert values[:2] == [i, n] and values[3] == s
    assert struct.pack("<d", values[2]) == struct.pack("<d", x)


def test_spark_round_trip_keeps_bits(spark):
    rows = [
        ("F1", 1, "DL", "ATL", "BOS", 9, 905.0, -0.0, 1130.0, -3.0, 145.0, 5e-324),
        ("F1", 1, "DL", "ATL", "BOS", 9, 905.0, -0.0, 1130.0, -3.0, 145.0, 5e-324),
        ("Ünïcode ✈ 拉面", -2147483648, "", " UA", "AA ", 2147483647, math.inf, -1.5, 0.1, 1e300, -1e-300, 2.0),
    ]
    schema = ", ".join(f"{f.name} {f.spark_type.simpleString()}" for f in FLIGHT.fields)
    df = spark.createDataFrame(rows, schema)
    encoded = encode_column(df, FLIGHT, df.columns, keep=[])
    decoded = decode_column(encoded, FLIGHT, keep=[])
    out = decoded.collect()
    assert all(r[PROBLEM] is None and r[TRAILING] is False for r in out)
    got = sorted(tuple(r)[:12] for r in out)
    assert [tuple(struct.pack("<d", v) if isinstance(v, float) else v for v in r) for r in got] == [
        tuple(struct.pack("<d", v) if isinstance(v, float) else v for v in r) for r in sorted(rows)
    ]


def test_spark_decode_sets_problems(spark):
    good = encode_record(["b1", "2017-01-02", 64, "café", "tip", "U1"], TIP)
    rows = [(1, good), (2, good + b"\x00\x00"), (3, good[:7]), (4, None), (5, b"\x05")]
    df = spark.createDataFrame(rows, "datum_id bigint, payload binary")
    out = {r.datum_id: r for r in decode_column(df, TIP, keep=["datum_id"]).collect()}
    assert out[1][PROBLEM] is None and out[1].text == "café" and out[1].likes == 64
    assert out[2][PROBLEM] is None and out[2][TRAILING] is True
    assert out[3][PROBLEM] == "truncated" and out[3].text is None
    assert out[4][PROBLEM] == "null"
    assert out[5][PROBLEM] == "malformed"


# ---------------------------------------------------------------- batch codec against the per-row codec


NULLABLE = parse_avsc(
    '{"type":"record","name":"n","fields":[{"name":"a","type":["null","string"]},'
    '{"name":"b","type":["int","null"]},{"name":"c","type":"double"},{"name":"d","type":["null","long"]}]}'
)


def _per_row(payloads, record):
    fields, problems, trailing = [], [], []
    for buf in payloads:
        values, problem, extra = check_datum(buf, record)
        fields.append(values)
        problems.append(problem)
        trailing.append(extra)
    return fields, problems, trailing


def _batch(payloads, record):
    arrays, problems, trailing = decode_batch(pa.array(payloads, pa.binary()), record)
    columns = [a.to_pylist() for a in arrays]
    rows = [None if p is not None else [c[i] for c in columns] for i, p in enumerate(problems.to_pylist())]
    return rows, problems.to_pylist(), trailing.to_pylist()


def _same(a, b):
    return [_bits(r) if r else r for r in a[0]] == [_bits(r) if r else r for r in b[0]] and a[1:] == b[1:]


def _bits(row):
    return tuple(struct.pack("<d", v) if isinstance(v, float) else v for v in row)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.none(), st.binary(max_size=40)), max_size=30))
def test_batch_decode_matches_per_row_on_random_bytes(payloads):
    for record in (FLIGHT, TIP, NULLABLE):
        assert _same(_batch(payloads, record), _per_row(payloads, record))


rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), texts),
        st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
        st.floats(allow_nan=False),
        st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)),
    ),
    max_size=30,
)


@settings(max_examples=200, deadline=None)
@given(rows_strategy)
def test_batch_encode_matches_per_row(rows):
    columns = [
        pa.array([r[0] for r in rows], pa.string()),
        pa.array([r[1] for r in rows], pa.int32()),
        pa.array([r[2] for r in rows], pa.float64()),
        pa.array([r[3] for r in rows], pa.int64()),
    ]
    encoded = encode_batch(columns, NULLABLE).to_pylist()
    assert encoded == [encode_record(list(r), NULLABLE) for r in rows]
    decoded = _batch(encoded, NULLABLE)
    assert [_bits(r) for r in decoded[0]] == [_bits(list(r)) for r in rows]


def test_batch_codec_on_sliced_arrays():
    payloads = pa.array([encode_record(["b", "d", i, "t", "tip", "u"], TIP) for i in range(10)], pa.binary())
    arrays, problems, _ = decode_batch(payloads.slice(3, 4), TIP)
    assert arrays[2].to_pylist() == [3, 4, 5, 6]
    assert problems.null_count == 4
