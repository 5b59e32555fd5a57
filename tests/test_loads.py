"""Partitioned loads: guarded writes, dynamic partition replace, append, catalog registration and stats."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tableload import workspace
from tableload.functions.records import SchemaMismatch, missing_field_counts, require_fields, to_stored, typed_bind
from tableload.plans import catalog
from tableload.plans.loads import define_table, load_feed_rows, load_rows
from tableload.schemas import FLIGHT, FLIGHT_FEED_SCHEMA, TIP
from tableload.sources.parquet_tables import file_layout, read_partitioned, with_partition_column, write_partitioned

# Made-up flight rows for this test; carriers include quotes, slashes, blanks and digit-only codes.
ODD_KEYS = ["DL", "dl", "O'X", "a/b", "007", "9E", " UA", "AA "]


def flight_rows(spark, keys=ODD_KEYS, per_key=3, dofw=1):
    rows = []
    for k in keys:
        for i in range(per_key):
            rows.append((f"{k}-{i}", dofw, k, "ATL", "BOS", 9, 905.0, float(i * 20), 1130.0, -3.0, 145.0, 946.0))
    return spark.createDataFrame(rows, FLIGHT_FEED_SCHEMA)


@pytest.fixture()
def table(spark):
    location = workspace.new_folder(spark, "flight")
    return define_table(spark, FLIGHT, f"test_loads.{workspace.unique_name('flight')}", location)


def partition_counts(spark, table):
    return {r.p_carrier: r.rows for r in catalog.rows_per_partition(spark, table.name, "p_carrier").collect()}


def test_keys_survive_as_text(spark, table):
    keys = load_rows(spark, table, to_stored(flight_rows(spark), FLIGHT))
    assert sorted(keys) == sorted(ODD_KEYS)
    assert partition_counts(spark, table) == {k: 3 for k in ODD_KEYS}
    assert sorted(catalog.partition_values(spark, table.name)) == sorted(ODD_KEYS)
    back = read_partitioned(spark, table.location, FLIGHT.table_schema)
    assert {r.p_carrier for r in back.select("p_carrier").distinct().collect()} == set(ODD_KEYS)


def test_overwrite_replaces_only_present_partitions_and_append_adds(spark, table):
    load_rows(spark, table, to_stored(flight_rows(spark), FLIGHT))
    load_rows(spark, table, to_stored(flight_rows(spark, ["DL"], per_key=1), FLIGHT), mode="overwrite")
    counts = partition_counts(spark, table)
    assert counts["DL"] == 1 and counts["dl"] == 3 and counts["O'X"] == 3
    load_rows(spark, table, to_stored(flight_rows(spark, ["DL", "a/b"], per_key=2), FLIGHT), mode="append")
    counts = partition_counts(spark, table)
    assert counts["DL"] == 3 and counts["a/b"] == 5
    load_rows(spark, table, to_stored(flight_rows(spark, ["DL"]).limit(0), FLIGHT), mode="overwrite")
    assert partition_counts(spark, table) == counts


def test_failed_load_names_field_and_keeps_old_data(spark, table):
    load_rows(spark, table, to_stored(flight_rows(spark), FLIGHT))
    before = partition_counts(spark, table)
    bad = flight_rows(spark, ["DL", "ZZ"]).withColumn(
        "depdelay", F.when(F.col("_id") == "ZZ-2", F.lit(None)).otherwise(F.col("depdelay"))
    )
    with pytest.raises(Exception, match="depdelay"):
        load_rows(spark, table, to_stored(bad, FLIGHT))
    catalog.refresh(spark, table.name)
    assert partition_counts(spark, table) == before
    assert not glob.glob(os.path.join(table.location, "p_carrier=ZZ", "*.parquet"))


def test_tip_with_a_null_field_stores_nothing(spark):
    location = workspace.new_folder(spark, "tip")
    tips = define_table(spark, TIP, f"test_loads.{workspace.unique_name('tip')}", location)
    rows = [("b1", "2017-01-02", 3, "good", "tip", "u1"), ("b2", "2017-01-03", None, "fine", "tip", "u2")]
    df = spark.createDataFrame(rows, "business_id string, date string, likes bigint, text string, type string, user_id string")
    with pytest.raises(Exception, match="likes"):
        load_rows(spark, tips, df)
    catalog.refresh(spark, tips.name)
    assert spark.table(tips.name).count() == 0
    assert not glob.glob(os.path.join(location, "*.parquet"))


def test_empty_carrier_is_rejected(spark, table):
    rows = flight_rows(spark, ["DL", ""])
    with pytest.raises(Exception, match="carrier"):
        load_rows(spark, table, to_stored(rows, FLIGHT))


def test_written_files_are_snappy_with_required_columns(spark, table):
    load_rows(spark, table, to_stored(flight_rows(spark, ["DL"]), FLIGHT))
    files = glob.glob(os.path.join(table.location, "p_carrier=DL", "*.parquet"))
    assert files
    meta = pq.ParquetFile(files[0])
    schema = meta.schema
    assert [schema.column(i).name for i in range(len(schema))] == FLIGHT.stored_names
    assert all(schema.column(i).max_definition_level == 0 for i in range(len(schema)))
    assert meta.metadata.row_group(0).column(0).compression == "SNAPPY"


def test_partition_stats_are_stored(spark, table):
    load_rows(spark, table, to_stored(flight_rows(spark, ["DL", "UA"], per_key=4), FLIGHT))
    stats = {r.p_carrier: (r.num_rows, r.size_in_bytes) for r in catalog.partition_statistics(spark, table.name, "p_carrier").collect()}
    assert {k: v[0] for k, v in stats.items()} == {"DL": 4, "UA": 4}
    assert all(v[1] > 0 for v in stats.values())


def test_add_partitions_is_idempotent_and_recover_finds_the_rest(spark):
    path = workspace.new_folder(spark, "folder")
    data = with_partition_column(require_fields(to_stored(flight_rows(spark), FLIGHT), FLIGHT), "p_carrier", "carrier")
    keys = write_partitioned(data, path, "p_carrier")
    name = f"test_loads.{workspace.unique_name('ext')}"
    catalog.create_table(spark, name, FLIGHT.stored_schema, "p_carrier", path)
    assert spark.table(name).count() == 0
    catalog.add_partitions(spark, name, "p_carrier", keys[:2])
    catalog.add_partitions(spark, name, "p_carrier", keys[:2])
    catalog.refresh(spark, name)
    assert spark.table(name).count() == 6
    catalog.recover_partitions(spark, name)
    catalog.refresh(spark, name)
    assert sorted(catalog.partition_values(spark, name)) == sorted(ODD_KEYS)
    assert spark.table(name).count() == 3 * len(ODD_KEYS)


def test_layouts(spark):
    rows = to_stored(flight_rows(spark, ["DL", "UA"], per_key=50), FLIGHT).repartition(5)
    data = with_partition_column(rows, "p_carrier", "carrier")
    capped = workspace.new_folder(spark, "capped")
    write_partitioned(data, capped, "p_carrier", max_records_per_file=20)
    for r in file_layout(read_partitioned(spark, capped, FLIGHT.table_schema), "p_carrier").collect():
        assert r.rows == 50 and r.max_file_rows <= 20 and r.files >= 3


def test_quarantine_gets_incomplete_rows(spark, table):
    rows = flight_rows(spark, ["DL", "UA"]).withColumn(
        "origin", F.when(F.col("_id") == "UA-0", F.lit(None)).otherwise(F.col("origin"))
    )
    quarantine = workspace.new_folder(spark, "quarantine")
    load_feed_rows(spark, table, rows, quarantine=quarantine)
    assert [r._id for r in spark.read.parquet(quarantine).collect()] == ["UA-0"]
    assert partition_counts(spark, table) == {"DL": 3, "UA": 2}


def test_typed_bind(spark):
    df = spark.createDataFrame([("x", 1, "DL", "A", "B", 9, 1, 2.0, 3.0, 4.0, 5.0, 6.0)],
                               "_id string, dofW int, carrier string, origin string, dest string, crsdephour int, "
                               "crsdeptime int, depdelay double, crsarrtime double, arrdelay double, "
                               "crselapsedtime double, dist double")
    bound = typed_bind(df, FLIGHT_FEED_SCHEMA)
    assert bound.schema["crsdeptime"].dataType.simpleString() == "double"
    assert bound.collect()[0].crsdeptime == 1.0
    with pytest.raises(SchemaMismatch, match="dist"):
        typed_bind(df.drop("dist"), FLIGHT_FEED_SCHEMA)
    with pytest.raises(SchemaMismatch, match="dofW"):
        typed_bind(df.withColumn("dofW", F.lit(1.5)), FLIGHT_FEED_SCHEMA)


def test_missing_field_counts(spark):
    rows = flight_rows(spark, ["DL", ""], per_key=2).withColumn(
        "_id", F.when(F.col("_id") == "DL-0", F.lit(None)).otherwise(F.col("_id"))
    )
    got = {r.field: r.bad_rows for r in missing_field_counts(rows, FLIGHT).collect()}
    assert got == {"flight_id": 1, "carrier": 2}
