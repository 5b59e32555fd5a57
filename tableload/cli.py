"""Command line for the flight load and its reports, for ``spark-submit`` or ``python -m tableload``.

    spark-submit --py-files tableload.zip tableload/cli.py ingest \\
        --input hdfs:///landing/flights/ --table flight_loads.flight --location hdfs:///warehouse/flight

    ... top-delays --table flight_loads.flight
    ... origins --table flight_loads.flight --carrier DL

``ingest`` creates the database and table if missing, loads every JSON-lines
file under ``--input`` (each file atomically, later files replacing the
carrier partitions they hold, or appended with ``--mode append``), registers
and analyses the written partitions, writes the whole per-file report as Parquet
to ``--report``, and prints the files and rows per status and the elapsed time.
The reports read a catalogued ``--table``, or the folder that a finished session
loaded, given as ``--location``.  The session comes from ``SparkSession.builder.getOrCreate()``,
so master, catalog and ``spark.checkpoint.dir`` are whatever the submission
configures.
"""

from __future__ import annotations

import argparse
import sys
import time

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tableload import workspace
from tableload.operators.grouping import count_by
from tableload.operators.ordering import top_k, with_positions
from tableload.operators.selection import filter_above, select_columns
from tableload.plans import catalog
from tableload.plans.ingest import ingest_feed
from tableload.plans.loads import define_table
from tableload.schemas import FLIGHT
from tableload.sources.parquet_tables import read_partitioned

TOP_DELAY_COLUMNS = ["carrier", "origin", "dest", "depdelay", "crsdephour", "dist", "dofW"]


def _add_source(report: argparse.ArgumentParser) -> None:
    source = report.add_mutually_exclusive_group(required=True)
    source.add_argument("--table", help="qualified name of a table in the session's catalog")
    source.add_argument("--location", help="folder of a loaded table")


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tableload", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    ingest = sub.add_parser("ingest", help="load JSON-lines flight files into the partitioned table")
    ingest.add_argument("--input", required=True, help="folder (or file) of JSON-lines feed files")
    ingest.add_argument("--table", required=True, help="qualified table name, e.g. flight_loads.flight")
    ingest.add_argument("--location", required=True, help="folder holding the table's partitions")
    ingest.add_argument("--mode", choices=["overwrite", "append"], default="overwrite")
    ingest.add_argument("--glob", default=None, help="only files whose name matches, e.g. 'flights*.json'")
    ingest.add_argument("--report", default=None, help="folder for the per-file report (default: in the work folder)")
    ingest.add_argument("--work-dir", default=None, help="staging folder (default: under spark.checkpoint.dir)")

    top = sub.add_parser("top-delays", help="the five largest departure delays above 40 minutes")
    _add_source(top)
    top.add_argument("-k", type=int, default=5)

    origins = sub.add_parser("origins", help="one carrier's flights per origin, by origin code descending")
    _add_source(origins)
    origins.add_argument("--carrier", default="DL")
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace):
    """Run one command; returns the rows to print (files and rows per status for ``ingest``)."""
    if args.command == "ingest":
        table = define_table(spark, FLIGHT, args.table, args.location)
        work_dir = args.work_dir or workspace.new_folder(spark, "ingest")
        result = ingest_feed(spark, args.input, table, work_dir, mode=args.mode, glob=args.glob)
        report = args.report or f"{work_dir}/report"
        result.report.write.parquet(report)
        print(f"per-file report: {report}")
        files = F.count_distinct("file_name").alias("files")
        return spark.read.parquet(report).groupBy("status").agg(files, F.sum("rows").alias("rows"))
    if args.location:
        stored = read_partitioned(spark, args.location, FLIGHT.table_schema)
    else:
        stored = spark.table(catalog.quote_ident(args.table))
    if args.command == "top-delays":
        delayed = filter_above(stored, "depdelay", 40.0)
        return top_k(delayed, [F.col("depdelay").desc(), F.col("flight_id").asc()], args.k, TOP_DELAY_COLUMNS)
    rows = select_columns(stored.where(F.col("p_carrier") == args.carrier), "dest", "origin", "carrier")
    return with_positions(count_by(rows, "origin"), [F.col("origin").desc_nulls_last()])


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"tableload {args.command}").getOrCreate()
    started = time.perf_counter()
    result = run(spark, args)
    for row in result.orderBy(result.columns[0]).toLocalIterator():
        print(*row, sep="\t")
    print(f"elapsed {time.perf_counter() - started:.1f} s")
    return 0


if __name__ == "__main__":
    sys.exit(main())
