"""The command line: ingest feed files into a table, then run both reports on it."""

from __future__ import annotations

import json
import os

from tableload import workspace
from tableload.cli import main, parse_args, run


def test_ingest_then_reports(spark, scratch, capsys):
    os.makedirs(scratch)
    # Made-up feed files for this test.
    rows = [("a", "DL", 50.0, "ATL"), ("b", "DL", 90.0, "BOS"), ("c", "UA", 45.0, "ATL"), ("d", "DL", 10.0, "ATL")]
    with open(os.path.join(scratch, "flights20170101_00000.json"), "w") as f:
        for flight_id, carrier, delay, origin in rows:
            f.write(json.dumps({
                "_id": flight_id, "dofW": 1, "carrier": carrier, "origin": origin, "dest": "LAX", "crsdephour": 9,
                "crsdeptime": 905.0, "depdelay": delay, "crsarrtime": 1130.0, "arrdelay": 1.0,
                "crselapsedtime": 145.0, "dist": 946.0,
            }) + "\n")
    table = f"test_cli.{workspace.unique_name('flight')}"
    location = workspace.new_folder(spark, "cli")
    for i in range(1100):  # made-up files that are not JSON, so that the report is long
        with open(os.path.join(scratch, f"flights20170102_{i:05d}.json"), "w") as f:
            f.write("no JSON")
    report = workspace.new_folder(spark, "report")
    assert main(["ingest", "--input", scratch, "--table", table, "--location", location, "--report", report]) == 0
    printed = capsys.readouterr().out
    assert "elapsed" in printed and "loaded\t1\t4" in printed and "rejected\t1100\t0" in printed
    assert spark.read.parquet(report).where("status = 'rejected'").count() == 1100
    top = run(spark, parse_args(["top-delays", "--table", table]))
    assert [(r.pos, r.depdelay) for r in top.collect()] == [(1, 90.0), (2, 50.0), (3, 45.0)]
    origins = run(spark, parse_args(["origins", "--table", table, "--carrier", "DL"]))
    assert [(r.pos, r.origin, r["count"]) for r in origins.collect()] == [(1, "BOS", 1), (2, "ATL", 2)]
    reopened = run(spark, parse_args(["origins", "--location", location, "--carrier", "DL"]))
    assert reopened.collect() == origins.collect()
