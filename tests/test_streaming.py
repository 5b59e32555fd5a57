"""Streams: restarts resume without loss, and a replayed micro-batch does not double rows."""

from __future__ import annotations

import json
import os

from tableload import workspace
from tableload.functions.avro import AvroField, AvroRecord, encode_record
from tableload.plans.loads import define_table
from tableload.schemas import FLIGHT
from tableload.streaming.avro_stream import read_decoded, start_decode_stream
from tableload.streaming.feed_stream import FeedBatchWriter, start_feed_stream


def feed_line(i, carrier):
    return json.dumps({
        "_id": f"f{i}", "dofW": 1, "carrier": carrier, "origin": "ATL", "dest": "BOS", "crsdephour": 9,
        "crsdeptime": 905.0, "depdelay": float(i), "crsarrtime": 1130.0, "arrdelay": 1.0, "crselapsedtime": 145.0,
        "dist": 946.0,
    })


def write_file(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    tmp = os.path.join(folder, "." + name + ".tmp")
    with open(tmp, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    os.replace(tmp, os.path.join(folder, name))


def test_feed_stream_restarts_and_rejects(spark):
    source = workspace.new_folder(spark, "arrivals")
    table = define_table(spark, FLIGHT, f"test_stream.{workspace.unique_name('f')}", workspace.new_folder(spark, "f"))
    checkpoint = workspace.new_folder(spark, "ckpt")
    rejected = workspace.new_folder(spark, "rejected")
    # Made-up feed files; the second one holds a deliberately broken line.
    write_file(source, "flights20170101_00000.json", [feed_line(1, "DL"), feed_line(2, "UA")])
    write_file(source, "flights20170102_00000.json", [feed_line(3, "DL"), "{not json"])
    start_feed_stream(spark, source, table, checkpoint, rejected, max_files_per_trigger=1).awaitTermination()
    write_file(source, "flights20170103_00000.json", [feed_line(4, "DL"), feed_line(4, "DL")])
    start_feed_stream(spark, source, table, checkpoint, rejected, max_files_per_trigger=1).awaitTermination()
    start_feed_stream(spark, source, table, checkpoint, rejected, max_files_per_trigger=1).awaitTermination()
    ids = sorted(r.flight_id for r in spark.table(table.name).collect())
    assert ids == ["f1", "f2", "f4", "f4"]
    assert [r.file_name for r in spark.read.parquet(rejected).collect()] == ["flights20170102_00000.json"]


def test_replayed_batch_does_not_double(spark):
    table = define_table(spark, FLIGHT, f"test_stream.{workspace.unique_name('f')}", workspace.new_folder(spark, "f"))
    writer = FeedBatchWriter(table, workspace.new_folder(spark, "c"), workspace.new_folder(spark, "rejected"), stream="s")
    batch = spark.createDataFrame(
        [("a.json", feed_line(i, c)) for i, c in [(1, "DL"), (2, "DL"), (3, "UA"), (3, "UA")]],
        "file_name string, line string",
    )
    writer(batch, 7)
    writer(batch, 7)
    spark.catalog.refreshTable(table.name)
    assert sorted(r.flight_id for r in spark.table(table.name).collect()) == ["f1", "f2", "f3", "f3"]


def test_decode_stream_exactly_once(spark):
    record = AvroRecord("r", (AvroField("name", "string"), AvroField("n", "long")))
    bus = workspace.new_folder(spark, "bus")
    out = workspace.new_folder(spark, "out")
    quarantine = workspace.new_folder(spark, "q")
    checkpoint = workspace.new_folder(spark, "ckpt")
    good = [(i, "r", encode_record([f"n{i}", i], record)) for i in range(10)]
    schema = "datum_id bigint, schema_name string, payload binary"
    spark.createDataFrame(good[:5], schema).write.parquet(f"{bus}/w0")
    start_decode_stream(spark, f"{bus}/*", record, "r", out, quarantine, checkpoint).awaitTermination()
    spark.createDataFrame(good[5:] + [(99, "r", b"\x10")], schema).write.parquet(f"{bus}/w1")
    start_decode_stream(spark, f"{bus}/*", record, "r", out, quarantine, checkpoint).awaitTermination()
    got = sorted((r.datum_id, r.name, r.n) for r in read_decoded(spark, out, record).collect())
    assert got == [(i, f"n{i}", i) for i in range(10)]
    assert [r.datum_id for r in spark.read.parquet(quarantine).collect()] == [99]


def test_feed_stream_can_store_statistics(spark):
    from tableload.plans import catalog

    source = workspace.new_folder(spark, "arrivals")
    table = define_table(spark, FLIGHT, f"test_stream.{workspace.unique_name('f')}", workspace.new_folder(spark, "f"))
    # A made-up feed file.
    write_file(source, "flights20170101_00000.json", [feed_line(1, "DL"), feed_line(2, "DL"), feed_line(3, "UA")])
    start_feed_stream(
        spark, source, table, workspace.new_folder(spark, "ckpt"), workspace.new_folder(spark, "rej"), analyze=True
    ).awaitTermination()
    stats = {r.p_carrier: r.num_rows for r in catalog.partition_statistics(spark, table.name, "p_carrier").collect()}
    assert stats == {"DL": 2, "UA": 1}


def test_streams_into_one_table_keep_each_others_rows(spark):
    table = define_table(spark, FLIGHT, f"test_stream.{workspace.unique_name('f')}", workspace.new_folder(spark, "f"))
    rejected = workspace.new_folder(spark, "rejected")
    for n in (1, 2):
        source = workspace.new_folder(spark, "arrivals")
        write_file(source, "flights20170101_00000.json", [feed_line(n, "DL"), feed_line(10 * n, "DL")])
        write_file(source, "flights20170102_00000.json", ["{not json"])  # made up, deliberately broken
        start_feed_stream(spark, source, table, workspace.new_folder(spark, "ckpt"), rejected).awaitTermination()
    spark.catalog.refreshTable(table.name)
    assert sorted(r.flight_id for r in spark.table(table.name).collect()) == ["f1", "f10", "f2", "f20"]
    assert spark.read.parquet(rejected).count() == 2


def test_decode_streams_into_one_folder_keep_each_others_rows(spark):
    record = AvroRecord("r", (AvroField("name", "string"), AvroField("n", "long")))
    out, quarantine = workspace.new_folder(spark, "out"), workspace.new_folder(spark, "q")
    for n in (1, 2):
        bus = workspace.new_folder(spark, "bus")
        rows = [(n, "r", encode_record([f"n{n}", n], record)), (n + 10, "r", b"\x10")]  # the second is cut short
        spark.createDataFrame(rows, "datum_id bigint, schema_name string, payload binary").write.parquet(f"{bus}/w")
        checkpoint = workspace.new_folder(spark, "ckpt")
        start_decode_stream(spark, f"{bus}/*", record, "r", out, quarantine, checkpoint).awaitTermination()
    assert sorted(r.datum_id for r in read_decoded(spark, out, record).collect()) == [1, 2]
    kept = {r.datum_id: (bytes(r.payload), r.problem) for r in spark.read.parquet(quarantine).collect()}
    assert kept == {11: (b"\x10", "truncated"), 12: (b"\x10", "truncated")}
