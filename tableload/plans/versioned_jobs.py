"""Reports kept beside versioned flight tables, made of figures stored per data file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload import workspace
from tableload.plans.flight_jobs import stored_complete
from tableload.plans.versions import FileSummary, VersionedTable, load_version, version_summary
from tableload.schemas import FLIGHT

#: Flights and those over 40 minutes late, per route.
ROUTES = FileSummary("routes", {"flights": "count(*)", "late": "count_if(depdelay > 40)"}, by=("origin", "dest"))

#: Sketches of the flight ids (at most 2 % off) and of the delays (ranks at most 0.5 % off).  NaN counts as the
#: longest delay; the delays' sketch would leave it out, so there infinity stands for it.
PROFILE = FileSummary("profile", {
    "rows": "count(*)",
    "max_depdelay": "max(depdelay)",
    "ids": "hll_sketch_agg(flight_id, 14)",
    "delays": "kll_sketch_agg_double(nanvl(depdelay, double('infinity')), 1000)",
})


def route_report(spark: SparkSession, table: VersionedTable, version: int | None = None) -> DataFrame:
    """Stored flights and late departures per carrier and route, without reading the table."""
    routes = version_summary(spark, table, "routes", version)
    return routes.groupBy(F.col("key").alias("p_carrier"), "origin", "dest").agg(
        F.sum("flights").alias("flights"), F.sum("late").alias("late")
    )


def partition_profile(spark: SparkSession, table: VersionedTable, version: int | None = None) -> DataFrame:
    """Per carrier: rows, largest delay, distinct flights and delay percentiles, from the files' merged sketches."""
    merged = version_summary(spark, table, "profile", version).groupBy(F.col("key").alias("p_carrier")).agg(
        F.sum("rows").alias("rows"),
        F.max("max_depdelay").alias("max_depdelay"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("flights"),
        F.expr("kll_merge_agg_double(delays)").alias("delays"),
    )
    percentiles = [
        F.expr(f"kll_sketch_get_quantile_double(delays, {p / 100}D)").alias(f"depdelay_p{p}") for p in (50, 90, 99)
    ]
    found = merged.select("p_carrier", "rows", "max_depdelay", "flights", *percentiles)
    unknown = F.isnan("max_depdelay")
    for p in (50, 90, 99):
        name = f"depdelay_p{p}"
        found = found.withColumn(name, F.when(unknown & (F.col(name) == float("inf")), float("nan")).otherwise(F.col(name)))
    return found


def daily_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One append per day of the week, then every carrier's profile."""
    table = VersionedTable(workspace.new_folder(spark, "profiled-flights"), FLIGHT, summaries=(PROFILE,))
    complete = stored_complete(spark, tables_dir)
    for (day,) in complete.select("dofW").distinct().orderBy("dofW").collect():
        load_version(spark, table, complete.where(F.col("dofW") == day), mode="append")
    return partition_profile(spark, table)
