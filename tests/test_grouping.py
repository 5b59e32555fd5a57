"""Grouping operators checked against brute force over small made-up rows."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import types as T

from tableload.operators.grouping import count_and_max, count_by, group_apply, record_chunks
from tableload.schemas import FLIGHT_FEED_SCHEMA


def rows():
    # Made-up flights: a hot key, a null key, an empty key, repeats and null delays.
    out = []
    for i in range(300):
        carrier = "WN" if i % 3 else ["DL", None, "", "dl"][i % 4]
        delay = None if i % 17 == 0 else float((i * 37) % 101 - 20)
        out.append((f"id{i % 250}", 1, carrier, "ATL", "BOS", 9, 905.0, delay, 1130.0, 1.0, 145.0, 946.0))
    out += out[:10]
    return out


def test_count_by(spark):
    df = spark.createDataFrame(rows(), FLIGHT_FEED_SCHEMA)
    got = {r.carrier: r["count"] for r in count_by(df, "carrier").collect()}
    assert got == dict(Counter(r[2] for r in rows()))


def test_group_apply_matches_brute_force(spark):
    df = spark.createDataFrame(rows(), FLIGHT_FEED_SCHEMA)
    partial, ps, merge, rs = count_and_max("depdelay")
    got = {r.carrier: (r.rows, r.max_depdelay) for r in group_apply(df, "carrier", ["depdelay"], partial, ps, merge, rs).collect()}
    expected = defaultdict(lambda: [0, None])
    for r in rows():
        e = expected[r[2]]
        e[0] += 1
        if r[7] is not None and (e[1] is None or r[7] > e[1]):
            e[1] = r[7]
    assert got == {k: tuple(v) for k, v in expected.items()}


def test_record_chunks_are_bounded(spark):
    df = spark.createDataFrame(rows(), FLIGHT_FEED_SCHEMA).repartition(3)
    chunks = record_chunks(df, "carrier", FLIGHT_FEED_SCHEMA.fieldNames(), max_rows=20).collect()
    assert Counter(tuple(x) for r in chunks for x in r.records) == Counter(rows())
    for r in chunks:
        assert 0 < len(r.records) <= 20
        assert [tuple(x) for x in r.records] == sorted(map(tuple, r.records), key=lambda rec: tuple((v is not None, v) for v in rec))


def test_group_apply_shuffles_only_what_it_needs(spark, scratch):
    spark.createDataFrame(rows(), FLIGHT_FEED_SCHEMA).write.parquet(scratch)
    partial, ps, merge, rs = count_and_max("depdelay")
    df = group_apply(spark.read.parquet(scratch), "carrier", ["depdelay"], partial, ps, merge, rs)
    text = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "ReadSchema: struct<carrier:string,depdelay:double>" in text
    plan = text[: text.index("(1)", text.index("(1)") + 3)]
    assert plan.count("Exchange") == 2  # the rows, then one row per piece


def test_group_apply_splits_a_hot_key(spark):
    import pyarrow as pa

    df = spark.createDataFrame(rows(), FLIGHT_FEED_SCHEMA).repartition(4)
    partial_schema = T.StructType([T.StructField("rows", T.LongType())])
    result_schema = T.StructType([T.StructField("rows", T.LongType()), T.StructField("parts", T.LongType())])

    def partial(batches):
        return pa.RecordBatch.from_arrays([pa.array([sum(b.num_rows for b in batches)], pa.int64())], names=["rows"])

    def merge(table):
        rows_col = table.column("rows").to_pylist()
        return pa.RecordBatch.from_arrays(
            [pa.array([sum(rows_col)], pa.int64()), pa.array([len(rows_col)], pa.int64())], names=["rows", "parts"]
        )

    applied = group_apply(df, "carrier", ["dest"], partial, partial_schema, merge, result_schema)
    out = {r.carrier: (r.rows, r.parts) for r in applied.collect()}
    assert {c: n for c, (n, _) in out.items()} == dict(Counter(r[2] for r in rows()))
    assert out["WN"][1] == 4
