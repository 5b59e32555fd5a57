"""Flight jobs over a folder of input tables.

Each function takes the SparkSession and ``tables_dir``, the folder holding
``flight_json.parquet``, ``flight_data.parquet`` and ``record_schemas.parquet``,
and returns a DataFrame.  Jobs that build tables or folders create them under
a fresh folder in the session's shared checkpoint directory and register them
under unique names in the ``flight_loads`` database, so repeated calls never
collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload import workspace
from tableload.functions.avsc import read_schema_text, spec_from_avsc
from tableload.functions.records import missing_field_counts, require_fields, to_stored, typed_bind
from tableload.operators.clustering import clustered, files_per_value
from tableload.operators.connections import missed_connections
from tableload.operators.grouping import count_and_max, count_by, group_apply, record_chunks
from tableload.operators.ordering import top_k, with_places, with_positions
from tableload.operators.selection import filter_above, filter_equals, select_columns
from tableload.plans import catalog
from tableload.plans.loads import LoadTable, define_table, load_feed_rows, load_rows, split_complete
from tableload.plans.rewrites import compact_table
from tableload.schemas import FLIGHT, FLIGHT_FEED_SCHEMA
from tableload.sources.feed import FAILED_FIELD, corrupt_lines, parse_feed, scan_lines, validation_report
from tableload.sources.parquet_tables import (
    file_layout,
    read_partitioned,
    with_partition_column,
    write_parquet,
    write_partitioned,
)
from tableload.sources.tables import read_table, scan_partitions

DATABASE = "flight_loads"

# The report columns of the top-delay query, in the order it selects them.
TOP_DELAY_COLUMNS = ["carrier", "origin", "dest", "depdelay", "crsdephour", "dist", "dofW"]


def database(spark: SparkSession) -> str:
    """The jobs' database, created on first use with its folder under the shared checkpoint directory."""
    catalog.ensure_database(spark, DATABASE, f"{workspace.checkpoint_root(spark)}/{DATABASE}.db")
    return DATABASE


def flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed flight rows (flight_data), all columns nullable."""
    return read_table(spark, tables_dir, "flight_data")


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed lines (flight_json): file_name, line_no, line."""
    return read_table(spark, tables_dir, "flight_json")


def complete_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """flight_data rows with no null field and a non-empty carrier."""
    complete, _ = split_complete(flights(spark, tables_dir), FLIGHT)
    return complete


def stored_spec(spark: SparkSession, tables_dir: str):
    """The flight record spec, with the stored field order taken from the 'flight' schema document."""
    text = read_schema_text(read_table(spark, tables_dir, "record_schemas"), "flight")
    return spec_from_avsc(
        text, name="flight", renames={"_id": "flight_id"}, partition_column="p_carrier",
        partition_source="carrier", non_empty=("carrier",),
    )


# ------------------------------------------------------------------ reading


def json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed line typed by the declared 12-field schema; nulls where a value is absent or unusable."""
    return scan_lines(feed_lines(spark, tables_dir), FLIGHT)


def json_corrupt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that are not one complete JSON object, unchanged, for inspection and replay."""
    return corrupt_lines(feed_lines(spark, tables_dir), FLIGHT).select("file_name", "line_no", "line")


def flight_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed line that cannot give a valid flight record, with its first failing field."""
    return validation_report(feed_lines(spark, tables_dir), FLIGHT).select("file_name", "line_no", "field")


def feed_file_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file: its lines, invalid lines, whether an ingest loads or rejects it, and the failing fields."""
    parsed = parse_feed(feed_lines(spark, tables_dir), FLIGHT)
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.col(FAILED_FIELD)).alias("invalid_lines"),
        F.array_join(F.array_sort(F.collect_set(F.col(FAILED_FIELD))), ",").alias("failed_fields"),
    )
    return per_file.select(
        "file_name",
        "lines",
        "invalid_lines",
        F.when(F.col("invalid_lines") == 0, F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
        F.when(F.col("invalid_lines") > 0, F.col("failed_fields")).alias("failed_fields"),
    )


def late_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file: records, records whose flight day (from the id) precedes the file's feed day, most days late.

    An overwrite load replaces whole carrier partitions with a file's records,
    so records that arrive days late are worth watching.  The feed day comes
    from the file name (``flightsYYYYMMDD_...``), the flight day from the id
    (``...-YYYYMMDD-...``); lines without a usable id count as records only.
    """
    typed = scan_lines(feed_lines(spark, tables_dir), FLIGHT)
    file_day = F.to_date(F.try_to_timestamp(F.regexp_extract("file_name", r"^flights(\d{8})_", 1), F.lit("yyyyMMdd")))
    flight_day = F.to_date(F.try_to_timestamp(F.regexp_extract("_id", r"-(\d{8})-", 1), F.lit("yyyyMMdd")))
    days_late = F.datediff(file_day, flight_day)
    return typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(days_late > 0, 1)).alias("late_records"),
        F.max(F.when(days_late > 0, days_late)).cast("int").alias("max_days_late"),
    )


def typed_bind_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """flight_data bound by name to the flight record type."""
    return typed_bind(flights(spark, tables_dir), FLIGHT_FEED_SCHEMA)


def record_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """flight_data mapped to the storage layout: ``_id`` renamed, fields in schema-document order."""
    return to_stored(flights(spark, tables_dir), stored_spec(spark, tables_dir))


def required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored field, the rows that break the required-fields rule."""
    return missing_field_counts(flights(spark, tables_dir), FLIGHT, stored_names=True)


# ------------------------------------------------------------------ analytics


def filter_dl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights of carrier DL exactly (case and blanks count)."""
    return filter_equals(flights(spark, tables_dir), "carrier", "DL")


def delayed_over_40(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights whose departure delay is strictly above 40 minutes."""
    return filter_above(flights(spark, tables_dir), "depdelay", 40.0)


def route_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination, origin and carrier of every flight."""
    return select_columns(flights(spark, tables_dir), "dest", "origin", "carrier")


def carrier_record_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight record, gathered per carrier in chunks of at most 1000."""
    return record_chunks(flights(spark, tables_dir), "carrier", FLIGHT.feed_names)


def carrier_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight records per carrier."""
    return count_by(flights(spark, tables_dir), "carrier", name="rows")


def dl_origin_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DL flights per origin airport."""
    dl = filter_equals(flights(spark, tables_dir), "carrier", "DL")
    return count_by(select_columns(dl, "dest", "origin", "carrier"), "origin")


def dl_origins_descending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DL flights per origin, numbered by origin code descending (not by count)."""
    counts = dl_origin_counts(spark, tables_dir)
    return with_positions(counts, [F.col("origin").desc_nulls_last()])


def top_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest departure delays above 40 minutes, ties by flight id."""
    df = filter_above(flights(spark, tables_dir), "depdelay", 40.0)
    return top_k(df, [F.col("depdelay").desc(), F.col("_id").asc_nulls_last()], 5, TOP_DELAY_COLUMNS)


def delay_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight's place by departure delay, the longest first, among all flights and within its carrier."""
    ties = [F.col(c).asc_nulls_last() for c in ("_id", "carrier", "origin", "dest", "crsdephour", "dist", "dofW")]
    columns = ["_id", "carrier", "origin", "dest", "depdelay", "crsdephour", "dist", "dofW"]
    delayed = flights(spark, tables_dir).where(F.col("depdelay").isNotNull()).select(*columns)
    return with_places(delayed, [F.col("depdelay").desc(), *ties], places_within={"carrier_position": "carrier"})


def carrier_count_and_max_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A function run over each carrier's rows on the workers: row count and largest delay."""
    partial, partial_schema, merge, result_schema = count_and_max("depdelay")
    df = flights(spark, tables_dir)
    return group_apply(df, "carrier", ["depdelay"], partial, partial_schema, merge, result_schema)


def delayed_flights_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delayed-flights SQL over the view ``flights``."""
    flights(spark, tables_dir).createOrReplaceTempView("flights")
    return spark.sql(
        "SELECT carrier, origin, dest, depdelay, crsdephour, dist, dofW FROM flights WHERE depdelay > 40"
    )


def cached_dl_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DL routes served from the cached view ``flights_cached``; the source is scanned once."""
    cached = catalog.cache_view(flights(spark, tables_dir), "flights_cached")
    return select_columns(filter_equals(cached, "carrier", "DL"), "dest", "origin", "carrier")


# ------------------------------------------------------------------ writing


def stored_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete flight rows in the storage layout."""
    return to_stored(complete_flights(spark, tables_dir), stored_spec(spark, tables_dir))


def parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows written as Snappy Parquet with every column required, read back."""
    spec = stored_spec(spark, tables_dir)
    path = workspace.new_folder(spark, "parquet-sink")
    write_parquet(require_fields(stored_complete(spark, tables_dir), spec), path)
    return spark.read.parquet(path)


def _write_flight_folder(spark, tables_dir, layout="balanced", max_records_per_file=None):
    spec = stored_spec(spark, tables_dir)
    path = workspace.new_folder(spark, "flight-folder")
    data = with_partition_column(require_fields(stored_complete(spark, tables_dir), spec), "p_carrier", "carrier")
    keys = write_partitioned(data, path, "p_carrier", layout=layout, max_records_per_file=max_records_per_file)
    return spec, path, keys


def partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows under ``p_carrier=<carrier>`` folders, read back with the key as text."""
    spec, path, _ = _write_flight_folder(spark, tables_dir)
    return read_partitioned(spark, path, spec.table_schema)


def partitioned_write_file_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier folder: rows, files and the largest file, written with at most 20000 rows per file."""
    spec, path, _ = _write_flight_folder(spark, tables_dir, max_records_per_file=20000)
    return file_layout(read_partitioned(spark, path, spec.table_schema), "p_carrier")


# ------------------------------------------------------------------ tables


def new_flight_table(spark: SparkSession, tables_dir: str, label: str = "flight") -> LoadTable:
    """A new, empty carrier-partitioned flight table at a fresh location."""
    spec = stored_spec(spark, tables_dir)
    location = workspace.new_folder(spark, label)
    return define_table(spark, spec, f"{database(spark)}.{workspace.unique_name(label)}", location)


def table_rows(spark: SparkSession, table: LoadTable) -> DataFrame:
    """Every stored row of ``table`` read through the catalog, partition column last."""
    return spark.table(catalog.quote_ident(table.name)).select(*table.spec.stored_names, table.partition_column)


def flight_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """flight_data as one load: complete rows into the partitioned table, the rest to a quarantine folder."""
    table = new_flight_table(spark, tables_dir)
    quarantine = workspace.new_folder(spark, "flight-quarantine")
    load_feed_rows(spark, table, flights(spark, tables_dir), quarantine=quarantine)
    return table_rows(spark, table)


def partition_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all complete rows, then replace the DL partition with the DL rows of day 1."""
    table = new_flight_table(spark, tables_dir)
    complete = stored_complete(spark, tables_dir)
    load_rows(spark, table, complete, mode="overwrite")
    second = complete.where((F.col("carrier") == "DL") & (F.col("dofW") == 1))
    load_rows(spark, table, second, mode="overwrite")
    return table_rows(spark, table)


def partition_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all complete rows, then append the DL rows again beside them."""
    table = new_flight_table(spark, tables_dir)
    complete = stored_complete(spark, tables_dir)
    load_rows(spark, table, complete, mode="overwrite")
    load_rows(spark, table, complete.where(F.col("carrier") == "DL"), mode="append")
    return table_rows(spark, table)


def _unregistered_table(spark, tables_dir):
    """A partitioned external table over a folder of complete rows, with no partition registered yet."""
    spec, path, keys = _write_flight_folder(spark, tables_dir)
    name = f"{database(spark)}.{workspace.unique_name('flight')}"
    catalog.create_table(spark, name, spec.stored_schema, "p_carrier", path)
    return LoadTable(name, path, spec), keys


def add_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register every written carrier partition, twice (the second time is a no-op); rows per partition."""
    table, keys = _unregistered_table(spark, tables_dir)
    catalog.add_partitions(spark, table.name, "p_carrier", keys)
    catalog.add_partitions(spark, table.name, "p_carrier", keys)
    catalog.refresh(spark, table.name)
    return catalog.rows_per_partition(spark, table.name, "p_carrier")


def recover_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register one partition by hand, then discover and register the rest in one pass."""
    table, keys = _unregistered_table(spark, tables_dir)
    catalog.add_partitions(spark, table.name, "p_carrier", keys[:1])
    catalog.recover_partitions(spark, table.name)
    catalog.refresh(spark, table.name)
    return catalog.rows_per_partition(spark, table.name, "p_carrier")


def partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute, store and read back each partition's row count and size."""
    table = new_flight_table(spark, tables_dir)
    load_rows(spark, table, stored_complete(spark, tables_dir), analyze=True)
    return catalog.partition_statistics(spark, table.name, "p_carrier")


def compacted_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One append per day of the week, then compaction to at most 20000 rows per file; the files per carrier."""
    max_rows = 20_000
    table = new_flight_table(spark, tables_dir)
    complete = stored_complete(spark, tables_dir)
    for (day,) in complete.select("dofW").distinct().orderBy("dofW").collect():
        load_rows(spark, table, complete.where(F.col("dofW") == day), mode="append", analyze=False)
    compact_table(spark, table, workspace.new_folder(spark, "compaction"), max_rows)
    stored = read_partitioned(spark, table.location, table.spec.table_schema)
    return file_layout(stored, "p_carrier", small_rows=max_rows // 2)


def clustered_table_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flight table clustered by origin, destination and hour; in how many files a value of each may lie."""
    table = new_flight_table(spark, tables_dir)
    columns = ["origin", "dest", "crsdephour"]
    rows = with_partition_column(stored_complete(spark, tables_dir), "p_carrier", "carrier")
    files = "CASE WHEN rows < 640 THEN greatest(1, rows DIV 100) ELSE 32 END"
    load_rows(spark, table, clustered(rows, "p_carrier", columns, files), layout="as_is")
    return files_per_value(read_partitioned(spark, table.location, table.spec.table_schema), "p_carrier", columns)


def reopened_table_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delays per carrier and origin, read by a new session that knows only the loaded table's folder."""
    table = new_flight_table(spark, tables_dir)
    load_feed_rows(spark, table, flights(spark, tables_dir))
    return delays_by_origin(read_partitioned(spark.newSession(), table.location, FLIGHT.table_schema))


def connections_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections that the schedule offers per carrier and airport, and how many of them delays broke."""
    return missed_connections(flights(spark, tables_dir))


def delays_by_origin(stored: DataFrame) -> DataFrame:
    """Per carrier and origin: flights, those over 40 minutes late, mean and largest departure delay."""
    return stored.groupBy("p_carrier", "origin").agg(
        F.count("*").alias("flights"),
        F.count_if(F.col("depdelay") > 40).alias("late"),
        F.avg("depdelay").alias("mean_depdelay"),
        F.max("depdelay").alias("max_depdelay"),
    )


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded flight table read through the catalog for carriers DL and UA only."""
    table = new_flight_table(spark, tables_dir)
    load_feed_rows(spark, table, flights(spark, tables_dir))
    return scan_partitions(spark, table.name, "p_carrier", ["DL", "UA"]).select(
        *table.spec.stored_names, "p_carrier"
    )


def _template_and_external(spark, tables_dir, schema_name="flight", partition_column="p_carrier", with_data=True):
    """Template table from a schema document, and an external Parquet table like it at a folder."""
    text = read_schema_text(read_table(spark, tables_dir, "record_schemas"), schema_name)
    spec = spec_from_avsc(text, name=schema_name, partition_column=partition_column)
    template = f"{database(spark)}.{workspace.unique_name(schema_name + '_template')}"
    catalog.create_table(
        spark, template, spec.stored_schema, partition_column, workspace.new_folder(spark, "template")
    )
    if with_data:
        _, path, _ = _write_flight_folder(spark, tables_dir)
    else:
        path = workspace.new_folder(spark, schema_name)
    external = f"{DATABASE}.{workspace.unique_name(schema_name)}"
    catalog.create_table_like(spark, external, template, path)
    if partition_column and with_data:
        catalog.recover_partitions(spark, external)
        catalog.refresh(spark, external)
    return template, external, spec


def external_table_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An external table made like the template over a folder of complete rows; every row through it."""
    _, external, spec = _template_and_external(spark, tables_dir)
    return spark.table(catalog.quote_ident(external)).select(*spec.stored_names, "p_carrier")


def drop_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the template; the external table keeps its definition and rows (counted per partition)."""
    template, external, _ = _template_and_external(spark, tables_dir)
    catalog.drop_table(spark, template)
    if catalog.table_exists(spark, template):
        raise RuntimeError(f"template {template} still exists after the drop")
    return catalog.rows_per_partition(spark, external, "p_carrier")


def define_from_schema(spark: SparkSession, tables_dir: str, schema_name: str, partition_column: str | None) -> DataFrame:
    """Template from a schema document, external table like it, template dropped; the columns left."""
    template, external, _ = _template_and_external(
        spark, tables_dir, schema_name=schema_name, partition_column=partition_column, with_data=False
    )
    catalog.drop_table(spark, template)
    if catalog.table_exists(spark, template):
        raise RuntimeError(f"template {template} still exists after the drop")
    return catalog.describe_columns(spark, external)


def flight_table_define(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the partitioned flight table defined from its schema document."""
    return define_from_schema(spark, tables_dir, "flight", "p_carrier")
