"""DuckDB statements stating what the flight, tip and file jobs return, over the input tables.

Each statement states what one job returns, independently of Spark, with
the input tables registered as views under their own names (``flight_data``,
``flight_json``, ``tip_data``, ``record_schemas``, ``file_drop``).  The tests
run both and compare the rows as multisets.
"""

from __future__ import annotations

# flight_data rows that satisfy the required-fields rule.
COMPLETE_FLIGHTS_CTE = """complete AS (
  SELECT * FROM flight_data
  WHERE _id IS NOT NULL AND dofW IS NOT NULL AND carrier IS NOT NULL AND carrier <> ''
    AND origin IS NOT NULL AND dest IS NOT NULL AND crsdephour IS NOT NULL
    AND crsdeptime IS NOT NULL AND depdelay IS NOT NULL AND crsarrtime IS NOT NULL
    AND arrdelay IS NOT NULL AND crselapsedtime IS NOT NULL AND dist IS NOT NULL)"""

STORED_COLUMNS = (
    "_id AS flight_id, dofW, carrier, origin, dest, crsdephour, crsdeptime, depdelay, "
    "crsarrtime, arrdelay, crselapsedtime, dist"
)

# Feed lines typed by the strict JSON rules: strings only from JSON strings,
# 32-bit integers only from JSON integers in range, doubles from any JSON number;
# a line that is not one JSON object gives nulls everywhere.
TYPED_FEED_CTE = """j AS (
  SELECT file_name, line_no, line,
         coalesce(try(json_valid(line)), false) AND try(json_type(line)) = 'OBJECT' AS is_object
  FROM flight_json),
k AS (
  SELECT file_name, line_no, line, is_object,
    CASE WHEN is_object THEN json_type(line, '$._id') END AS t_id, CASE WHEN is_object THEN line->>'$._id' END AS v_id,
    CASE WHEN is_object THEN json_type(line, '$.dofW') END AS t_dofw, CASE WHEN is_object THEN line->>'$.dofW' END AS v_dofw,
    CASE WHEN is_object THEN json_type(line, '$.carrier') END AS t_carrier, CASE WHEN is_object THEN line->>'$.carrier' END AS v_carrier,
    CASE WHEN is_object THEN json_type(line, '$.origin') END AS t_origin, CASE WHEN is_object THEN line->>'$.origin' END AS v_origin,
    CASE WHEN is_object THEN json_type(line, '$.dest') END AS t_dest, CASE WHEN is_object THEN line->>'$.dest' END AS v_dest,
    CASE WHEN is_object THEN json_type(line, '$.crsdephour') END AS t_crsdephour, CASE WHEN is_object THEN line->>'$.crsdephour' END AS v_crsdephour,
    CASE WHEN is_object THEN json_type(line, '$.crsdeptime') END AS t_crsdeptime, CASE WHEN is_object THEN line->>'$.crsdeptime' END AS v_crsdeptime,
    CASE WHEN is_object THEN json_type(line, '$.depdelay') END AS t_depdelay, CASE WHEN is_object THEN line->>'$.depdelay' END AS v_depdelay,
    CASE WHEN is_object THEN json_type(line, '$.crsarrtime') END AS t_crsarrtime, CASE WHEN is_object THEN line->>'$.crsarrtime' END AS v_crsarrtime,
    CASE WHEN is_object THEN json_type(line, '$.arrdelay') END AS t_arrdelay, CASE WHEN is_object THEN line->>'$.arrdelay' END AS v_arrdelay,
    CASE WHEN is_object THEN json_type(line, '$.crselapsedtime') END AS t_crselapsedtime, CASE WHEN is_object THEN line->>'$.crselapsedtime' END AS v_crselapsedtime,
    CASE WHEN is_object THEN json_type(line, '$.dist') END AS t_dist, CASE WHEN is_object THEN line->>'$.dist' END AS v_dist
  FROM j),
typed AS (
  SELECT file_name, line_no, line, is_object,
    CASE WHEN t_id = 'VARCHAR' THEN v_id END AS _id,
    CASE WHEN t_dofw IN ('BIGINT', 'UBIGINT') AND TRY_CAST(v_dofw AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(v_dofw AS INTEGER) END AS dofW,
    CASE WHEN t_carrier = 'VARCHAR' THEN v_carrier END AS carrier,
    CASE WHEN t_origin = 'VARCHAR' THEN v_origin END AS origin,
    CASE WHEN t_dest = 'VARCHAR' THEN v_dest END AS dest,
    CASE WHEN t_crsdephour IN ('BIGINT', 'UBIGINT') AND TRY_CAST(v_crsdephour AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(v_crsdephour AS INTEGER) END AS crsdephour,
    CASE WHEN t_crsdeptime IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(v_crsdeptime AS DOUBLE) END AS crsdeptime,
    CASE WHEN t_depdelay IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(v_depdelay AS DOUBLE) END AS depdelay,
    CASE WHEN t_crsarrtime IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(v_crsarrtime AS DOUBLE) END AS crsarrtime,
    CASE WHEN t_arrdelay IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(v_arrdelay AS DOUBLE) END AS arrdelay,
    CASE WHEN t_crselapsedtime IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(v_crselapsedtime AS DOUBLE) END AS crselapsedtime,
    CASE WHEN t_dist IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(v_dist AS DOUBLE) END AS dist
  FROM k),
validated AS (
  SELECT *,
    CASE WHEN NOT is_object THEN '_line'
         WHEN _id IS NULL THEN '_id' WHEN dofW IS NULL THEN 'dofW'
         WHEN carrier IS NULL OR carrier = '' THEN 'carrier'
         WHEN origin IS NULL THEN 'origin' WHEN dest IS NULL THEN 'dest'
         WHEN crsdephour IS NULL THEN 'crsdephour' WHEN crsdeptime IS NULL THEN 'crsdeptime'
         WHEN depdelay IS NULL THEN 'depdelay' WHEN crsarrtime IS NULL THEN 'crsarrtime'
         WHEN arrdelay IS NULL THEN 'arrdelay' WHEN crselapsedtime IS NULL THEN 'crselapsedtime'
         WHEN dist IS NULL THEN 'dist' END AS field
  FROM typed)"""

FEED_FIELDS = "_id, dofW, carrier, origin, dest, crsdephour, crsdeptime, depdelay, crsarrtime, arrdelay, crselapsedtime, dist"

# Every feed line typed by the declared schema.
FEED_LINES_TYPED_SQL = f"WITH {TYPED_FEED_CTE} SELECT file_name, line_no, {FEED_FIELDS} FROM typed"

# Feed lines that are not one JSON object.
NON_OBJECT_LINES_SQL = f"WITH {TYPED_FEED_CTE} SELECT file_name, line_no, line FROM typed WHERE NOT is_object"

# Invalid feed lines with their first failing field.
INVALID_LINES_SQL = f"WITH {TYPED_FEED_CTE} SELECT file_name, line_no, field FROM validated WHERE field IS NOT NULL"

# Per feed file: lines, invalid lines, the ingest decision and the sorted failing fields.
FEED_FILE_STATUS_SQL = f"""
WITH {TYPED_FEED_CTE}
SELECT file_name, count(*) AS lines, count(field) AS invalid_lines,
       CASE WHEN count(field) = 0 THEN 'loaded' ELSE 'rejected' END AS status,
       CASE WHEN count(field) > 0 THEN array_to_string(list_sort(list_distinct(list(field))), ',') END AS failed_fields
FROM validated GROUP BY file_name"""

# Per feed file: records, records whose flight day (from the id) precedes the feed day, most days late.
LATE_FEED_RECORDS_SQL = f"""
WITH {TYPED_FEED_CTE},
days AS (
  SELECT file_name,
         date_diff('day',
                   CAST(try_strptime(regexp_extract(_id, '-([0-9]{{8}})-', 1), '%Y%m%d') AS DATE),
                   CAST(try_strptime(regexp_extract(file_name, '^flights([0-9]{{8}})_', 1), '%Y%m%d') AS DATE)) AS late
  FROM typed)
SELECT file_name, count(*) AS records, count(*) FILTER (WHERE late > 0) AS late_records,
       CAST(max(late) FILTER (WHERE late > 0) AS INTEGER) AS max_days_late
FROM days GROUP BY file_name"""

ALL_FLIGHTS_SQL = "SELECT * FROM flight_data"

DL_FLIGHTS_SQL = "SELECT * FROM flight_data WHERE carrier = 'DL'"

DELAYED_OVER_40_SQL = "SELECT * FROM flight_data WHERE depdelay > 40"

ROUTE_COLUMNS_SQL = "SELECT dest, origin, carrier FROM flight_data"

STORED_PROJECTION_SQL = f"SELECT {STORED_COLUMNS} FROM flight_data"

FLIGHT_FIELD_NULL_COUNTS_SQL = """
SELECT field, bad_rows FROM (
  SELECT 'flight_id' AS field, count(*) FILTER (WHERE _id IS NULL) AS bad_rows FROM flight_data
  UNION ALL SELECT 'dofW', count(*) FILTER (WHERE dofW IS NULL) FROM flight_data
  UNION ALL SELECT 'carrier', count(*) FILTER (WHERE carrier IS NULL OR carrier = '') FROM flight_data
  UNION ALL SELECT 'origin', count(*) FILTER (WHERE origin IS NULL) FROM flight_data
  UNION ALL SELECT 'dest', count(*) FILTER (WHERE dest IS NULL) FROM flight_data
  UNION ALL SELECT 'crsdephour', count(*) FILTER (WHERE crsdephour IS NULL) FROM flight_data
  UNION ALL SELECT 'crsdeptime', count(*) FILTER (WHERE crsdeptime IS NULL) FROM flight_data
  UNION ALL SELECT 'depdelay', count(*) FILTER (WHERE depdelay IS NULL) FROM flight_data
  UNION ALL SELECT 'crsarrtime', count(*) FILTER (WHERE crsarrtime IS NULL) FROM flight_data
  UNION ALL SELECT 'arrdelay', count(*) FILTER (WHERE arrdelay IS NULL) FROM flight_data
  UNION ALL SELECT 'crselapsedtime', count(*) FILTER (WHERE crselapsedtime IS NULL) FROM flight_data
  UNION ALL SELECT 'dist', count(*) FILTER (WHERE dist IS NULL) FROM flight_data
) WHERE bad_rows > 0"""

ROWS_PER_CARRIER_SQL = "SELECT carrier, count(*) AS rows FROM flight_data GROUP BY carrier"

DL_FLIGHTS_PER_ORIGIN_SQL = "SELECT origin, count(*) AS count FROM flight_data WHERE carrier = 'DL' GROUP BY origin"

DL_ORIGINS_DESCENDING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY origin DESC NULLS LAST) AS INTEGER) AS pos, origin, count
FROM ({DL_FLIGHTS_PER_ORIGIN_SQL})"""

TOP_FIVE_DELAYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY depdelay DESC, _id ASC NULLS LAST) AS INTEGER) AS pos,
       carrier, origin, dest, depdelay, crsdephour, dist, dofW
FROM (SELECT * FROM flight_data WHERE depdelay > 40 ORDER BY depdelay DESC, _id ASC NULLS LAST LIMIT 5)"""

CARRIER_COUNT_AND_MAX_DELAY_SQL = (
    "SELECT carrier, count(*) AS rows, max(depdelay) AS max_depdelay FROM flight_data GROUP BY carrier"
)

DELAYED_SELECT_LIST_SQL = (
    "SELECT carrier, origin, dest, depdelay, crsdephour, dist, dofW FROM flight_data WHERE depdelay > 40"
)

DL_ROUTES_SQL = "SELECT dest, origin, carrier FROM flight_data WHERE carrier = 'DL'"

STORED_COMPLETE_SQL = f"WITH {COMPLETE_FLIGHTS_CTE} SELECT {STORED_COLUMNS} FROM complete"

STORED_COMPLETE_WITH_KEY_SQL = f"WITH {COMPLETE_FLIGHTS_CTE} SELECT {STORED_COLUMNS}, carrier AS p_carrier FROM complete"

DL_UA_PARTITIONS_SQL = (
    f"WITH {COMPLETE_FLIGHTS_CTE} SELECT {STORED_COLUMNS}, carrier AS p_carrier FROM complete "
    "WHERE carrier IN ('DL', 'UA')"
)

COMPLETE_ROWS_PER_CARRIER_SQL = (
    f"WITH {COMPLETE_FLIGHTS_CTE} SELECT carrier AS p_carrier, count(*) AS rows FROM complete GROUP BY carrier"
)

DELAYS_BY_ORIGIN_SQL = f"""
WITH {COMPLETE_FLIGHTS_CTE}
SELECT carrier AS p_carrier, origin, count(*) AS flights, count(*) FILTER (depdelay > 40) AS late,
       avg(depdelay) AS mean_depdelay, max(depdelay) AS max_depdelay
FROM complete GROUP BY carrier, origin"""

DL_DAY1_OVERWRITE_SQL = f"""
WITH {COMPLETE_FLIGHTS_CTE}
SELECT {STORED_COLUMNS}, carrier AS p_carrier FROM complete WHERE carrier <> 'DL'
UNION ALL
SELECT {STORED_COLUMNS}, carrier AS p_carrier FROM complete WHERE carrier = 'DL' AND dofW = 1"""

DL_APPENDED_TWICE_SQL = f"""
WITH {COMPLETE_FLIGHTS_CTE}
SELECT {STORED_COLUMNS}, carrier AS p_carrier FROM complete
UNION ALL
SELECT {STORED_COLUMNS}, carrier AS p_carrier FROM complete WHERE carrier = 'DL'"""

# Fields of every usable Avro schema document.
SCHEMA_DOCUMENT_COLUMNS_SQL = """
WITH docs AS (
  SELECT schema_name, avsc FROM record_schemas
  WHERE coalesce(try(json_valid(avsc)), false) AND json_type(avsc) = 'OBJECT'
    AND json_type(avsc, '$.type') = 'VARCHAR' AND avsc->>'$.type' = 'record'
    AND json_type(avsc, '$.fields') = 'ARRAY'),
f AS (
  SELECT schema_name, i AS position, json_extract(avsc, '$.fields[' || (i - 1) || ']') AS f
  FROM docs, range(1, CAST(json_array_length(avsc, '$.fields') AS BIGINT) + 1) r(i)),
t AS (
  SELECT schema_name, position, f->>'$.name' AS column_name,
    CASE WHEN json_type(f, '$.type') = 'VARCHAR' THEN f->>'$.type' END AS plain,
    CASE WHEN json_type(f, '$.type') = 'ARRAY' AND json_array_length(f, '$.type') = 2
              AND list_contains(json_extract_string(f, '$.type[*]'), 'null')
              AND len(list_filter(json_extract_string(f, '$.type[*]'), lambda x: x <> 'null')) = 1
         THEN list_filter(json_extract_string(f, '$.type[*]'), lambda x: x <> 'null')[1] END AS in_union
  FROM f),
typed AS (
  SELECT schema_name, position, column_name,
    CASE coalesce(plain, in_union) WHEN 'string' THEN 'string' WHEN 'int' THEN 'int'
         WHEN 'long' THEN 'bigint' WHEN 'double' THEN 'double' END AS data_type,
    plain IS NULL AS nullable
  FROM t),
usable AS (
  SELECT schema_name FROM typed GROUP BY schema_name
  HAVING count(*) FILTER (WHERE data_type IS NULL OR column_name IS NULL) = 0)
SELECT schema_name, CAST(position AS INTEGER) AS position, column_name, data_type, nullable
FROM typed WHERE schema_name IN (SELECT schema_name FROM usable)"""

DELAY_RANKING_SQL = """
SELECT position, row_number() OVER (PARTITION BY carrier ORDER BY position) AS carrier_position,
       _id, carrier, origin, dest, depdelay, crsdephour, dist, dofW
FROM (SELECT *, row_number() OVER (
          ORDER BY depdelay DESC, _id ASC NULLS LAST, carrier ASC NULLS LAST, origin ASC NULLS LAST, dest ASC NULLS LAST,
                   crsdephour ASC NULLS LAST, dist ASC NULLS LAST, dofW ASC NULLS LAST) AS position
      FROM flight_data WHERE depdelay IS NOT NULL)"""

# ---------------------------------------------------------------- tips

TIP_FIELD_NULL_COUNTS_SQL = """
SELECT field, bad_rows FROM (
  SELECT 'business_id' AS field, count(*) FILTER (WHERE business_id IS NULL) AS bad_rows FROM tip_data
  UNION ALL SELECT 'date', count(*) FILTER (WHERE date IS NULL) FROM tip_data
  UNION ALL SELECT 'likes', count(*) FILTER (WHERE likes IS NULL) FROM tip_data
  UNION ALL SELECT 'text', count(*) FILTER (WHERE text IS NULL) FROM tip_data
  UNION ALL SELECT 'type', count(*) FILTER (WHERE type IS NULL) FROM tip_data
  UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM tip_data
) WHERE bad_rows > 0"""

TIPS_PER_BUSINESS_SQL = "SELECT business_id, count(*) AS count FROM tip_data GROUP BY business_id"

MOST_LIKED_TIPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY likes DESC, business_id ASC NULLS LAST, user_id ASC NULLS LAST,
                                date ASC NULLS LAST, text ASC NULLS LAST) AS INTEGER) AS pos,
       business_id, date, likes, text, type, user_id
FROM (SELECT * FROM tip_data WHERE likes IS NOT NULL
      ORDER BY likes DESC, business_id ASC NULLS LAST, user_id ASC NULLS LAST, date ASC NULLS LAST, text ASC NULLS LAST
      LIMIT 5)"""

COMPLETE_TIPS_SQL = """
SELECT business_id, date, likes, text, type, user_id FROM tip_data
WHERE business_id IS NOT NULL AND date IS NOT NULL AND likes IS NOT NULL
  AND text IS NOT NULL AND type IS NOT NULL AND user_id IS NOT NULL"""

# ---------------------------------------------------------------- files

FILE_DROP_SQL = "SELECT path, content FROM file_drop"

UTF8_FILES_SQL = "SELECT path, content FROM file_drop WHERE try(decode(content)) IS NOT NULL"

IMPORTABLE_FILES_SQL = """
SELECT path, content FROM file_drop
WHERE octet_length(content) > 0 AND NOT regexp_matches(path, '(^|/)[_.][^/]*$')"""

IMPORTABLE_FILES_WITH_LENGTH_SQL = """
SELECT path, CAST(octet_length(content) AS BIGINT) AS length, content FROM file_drop
WHERE octet_length(content) > 0 AND NOT regexp_matches(path, '(^|/)[_.][^/]*$')"""
