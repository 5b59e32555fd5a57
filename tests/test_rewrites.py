"""Corrections and compaction of stored tables, stopped runs included."""

from __future__ import annotations

import json
import os

import pytest

from tableload import workspace
from tableload.plans import catalog, rewrites
from tableload.plans.loads import define_table
from tableload.schemas import FLIGHT
from tableload.sources.parquet_tables import read_partitioned


def write_feed(folder: str, path: str, flights: list[tuple[str, str, float]], extra: str = "") -> None:
    """A made-up feed file; ``extra`` is appended as it is."""
    target = os.path.join(folder, path)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "w", newline="") as f:
        for key, carrier, delay in flights:
            record = {
                "_id": key, "dofW": 1, "carrier": carrier, "origin": "ATL", "dest": "BOS", "crsdephour": 9,
                "crsdeptime": 905.0, "depdelay": delay, "crsarrtime": 1130.0, "arrdelay": 1.0, "crselapsedtime": 145.0,
                "dist": 946.0,
            }
            f.write(json.dumps(record) + "\r\n")
        f.write(extra)


@pytest.fixture()
def table(spark):
    return define_table(spark, FLIGHT, f"test_rewrites.{workspace.unique_name('f')}", workspace.new_folder(spark, "f"))


def stored(spark, table) -> dict:
    rows = read_partitioned(spark, table.location, FLIGHT.table_schema).collect()
    assert len({r.flight_id for r in rows}) == len(rows)
    return {r.flight_id: (r.p_carrier, r.depdelay) for r in rows}


def test_later_records_replace_earlier_ones(spark, table, scratch):
    work = workspace.new_folder(spark, "work")
    write_feed(scratch, "day1/a/f.json", [("1", "DL", 1.0), ("2", "UA", 2.0), ("3", "007", 3.0), ("3", "007", 4.0)], " \t\n")
    write_feed(scratch, "day1/b/f.json", [("2", "UA", 9.0)], "no JSON")
    rewrites.merge_feed(spark, scratch, table, work)
    assert stored(spark, table) == {"1": ("DL", 1.0), "2": ("UA", 2.0), "3": ("007", 4.0)}
    corrections = workspace.new_folder(spark, "feed")
    write_feed(corrections, "day2/f.json", [("2", "DL", 5.0), ("4", "DL", 6.0)])
    expected = {"1": ("DL", 1.0), "2": ("DL", 5.0), "3": ("007", 4.0), "4": ("DL", 6.0)}
    for _ in range(2):
        report = rewrites.merge_feed(spark, corrections, table, work)
        assert [(r.file_name, r.rows, r.status) for r in report.collect()] == [("day2/f.json", 2, "loaded")]
        assert stored(spark, table) == expected


def stop(*_):
    raise KeyboardInterrupt
