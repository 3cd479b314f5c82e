"""Test-measurement CSV uploads: the legacy parser, responses and stored rows.

A test upload has a CSV header naming ``timi`` and ``value`` (quoted fields
allowed); each later record is mapped to the header by position, surplus
fields ignored, missing ones absent.  A record gives a row when both cells
are present, the time is an ISO-8601 date or date-time and the value a
float (NaN and infinities included).  Records are numbered from 1 per file,
failed ones included, with a distributed running count rather than a window
over the whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.functions.csvtext import field, iso_time, last_position, py_float, raw_fields, split_csv
from gridmeter.functions.joins import lookup_join
from gridmeter.functions.lineage import materialize
from gridmeter.functions.prefix import running_count
from gridmeter.schemas import ENDPOINT_TEST, WRITE_MODES
from gridmeter.sources.uploads import content_lines, file_headers


def test_records(files: DataFrame, lines: DataFrame, file_bound: int | None = None) -> DataFrame:
    """Every record of the test uploads with its number and parsed cells (null when failing)."""
    uploads = files.where(F.col("endpoint") == F.lit(ENDPOINT_TEST)).select("file_id")
    content = lookup_join(content_lines(lines), uploads, "file_id", "inner", file_bound)
    headers = file_headers(content).select(
        "file_id",
        split_csv(F.col("header")).alias("header_names"),
        "header_line_no",
    )
    recs = lookup_join(content, headers, "file_id", "inner", file_bound).where(
        F.col("line_no") > F.col("header_line_no")
    )
    fields = recs.select(
        "file_id",
        "line_no",
        "header_names",
        raw_fields(F.col("text")).alias("fields"),
    )
    cells = fields.select(
        "file_id",
        "line_no",
        field(F.col("fields"), last_position(F.col("header_names"), "timi")).alias("timi_cell"),
        field(F.col("fields"), last_position(F.col("header_names"), "value")).alias("value_cell"),
    )
    # The running count reads its input twice (rows and per-bucket totals);
    # the parsed cells are stored once instead of parsing the lines twice.
    numbered = running_count(materialize(cells), ["file_id"], "line_no", "record_no")
    return numbered.select(
        "file_id",
        "record_no",
        iso_time(F.col("timi_cell")).alias("timi"),
        py_float(F.col("value_cell")).alias("value"),
    )


def test_rows(files: DataFrame, lines: DataFrame, file_bound: int | None = None) -> DataFrame:
    """Parsed test-measurement rows: ``file_id, record_no, timi, value``."""
    return test_records(files, lines, file_bound).where(F.col("timi").isNotNull() & F.col("value").isNotNull())


def test_upload_responses(files: DataFrame, rows: DataFrame, file_bound: int | None = None) -> DataFrame:
    """Response per test upload: suffix, then at least one row, then write mode."""
    uploads = files.where(F.col("endpoint") == F.lit(ENDPOINT_TEST)).select("file_id", "file_name", "mode")
    counts = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_rows"))
    c = lookup_join(uploads, counts, "file_id", "left", file_bound).withColumn(
        "n_rows", F.coalesce(F.col("n_rows"), F.lit(0))
    )
    status = (
        F.when(~F.lower(F.col("file_name")).endswith(".csv"), F.lit(400))
        .when(F.col("n_rows") == 0, F.lit(400))
        .when(~F.col("mode").isin(*WRITE_MODES), F.lit(500))
        .otherwise(F.lit(200))
    )
    return c.select(
        "file_id",
        "mode",
        status.cast("int").alias("http_status"),
        F.when(status == F.lit(200), F.col("n_rows")).cast("bigint").alias("rows_processed"),
    )


def stored_test_rows(rows: DataFrame, responses: DataFrame, file_bound: int | None = None) -> DataFrame:
    """Rows appended to the test table: those of uploads answered 200 (record number dropped)."""
    answered = responses.where(F.col("http_status") == F.lit(200)).select("file_id")
    return lookup_join(rows, answered, "file_id", "inner", file_bound).select("timi", "value")


# DuckDB SQL stating what the test-measurement jobs return, over views named
# after the tables; tests compare the jobs with it.
_TEST_ROWS_CTE = """
content AS (
  SELECT l.file_id, l.line_no, regexp_replace(l.line, '\\r$', '') AS text
  FROM upload_lines l JOIN upload_files f ON f.file_id = l.file_id
  WHERE f.endpoint = 'test-measurement-data' AND regexp_replace(l.line, '\\r$', '') <> ''
),
heads AS (
  SELECT file_id, arg_min(text, line_no) AS header, min(line_no) AS header_no FROM content GROUP BY file_id
),
unquoted_heads AS (
  SELECT file_id, header_no,
         list_transform(regexp_extract_all(header || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND x LIKE '"%"' THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS names
  FROM heads
),
records AS (
  SELECT c.file_id, c.line_no,
         row_number() OVER (PARTITION BY c.file_id ORDER BY c.line_no) AS record_no,
         list_transform(regexp_extract_all(c.text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND x LIKE '"%"' THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS vals,
         h.names
  FROM content c JOIN unquoted_heads h ON h.file_id = c.file_id
  WHERE c.line_no > h.header_no
),
cells AS (
  SELECT file_id, record_no,
         CASE WHEN list_position(list_reverse(names), 'timi') IS NOT NULL
              THEN vals[len(names) - list_position(list_reverse(names), 'timi') + 1] END AS t,
         CASE WHEN list_position(list_reverse(names), 'value') IS NOT NULL
              THEN vals[len(names) - list_position(list_reverse(names), 'value') + 1] END AS v
  FROM records
),
parts AS (
  SELECT file_id, record_no, v,
         regexp_extract(t, '^(\\d{4})-(\\d{2})-(\\d{2})(?:[T ](\\d{2})(?::?(\\d{2})(?::?(\\d{2})(?:[.,](\\d+))?)?)?(?:Z|[+-]\\d{2}(?::?\\d{2}(?::?\\d{2}(?:[.,]\\d+)?)?)?)?)?$',
                        ['y', 'mo', 'd', 'h', 'mi', 's', 'f']) AS p,
         regexp_full_match(coalesce(t, ''), '(\\d{4})-(\\d{2})-(\\d{2})(?:[T ](\\d{2})(?::?(\\d{2})(?::?(\\d{2})(?:[.,](\\d+))?)?)?(?:Z|[+-]\\d{2}(?::?\\d{2}(?::?\\d{2}(?:[.,]\\d+)?)?)?)?)?') AS t_ok
  FROM cells
),
parsed AS (
  SELECT file_id, record_no,
         CASE WHEN t_ok AND coalesce(TRY_CAST(nullif(p.s, '') AS INTEGER), 0) < 60 THEN try(make_timestamp(
                CAST(p.y AS BIGINT), CAST(p.mo AS BIGINT), CAST(p.d AS BIGINT),
                coalesce(TRY_CAST(nullif(p.h, '') AS BIGINT), 0),
                coalesce(TRY_CAST(nullif(p.mi, '') AS BIGINT), 0),
                coalesce(TRY_CAST(nullif(p.s, '') AS DOUBLE), 0)
                  + coalesce(TRY_CAST('0.' || rpad(left(p.f, 6), 6, '0') AS DOUBLE), 0))) END AS timi,
         CASE WHEN regexp_full_match(trim(coalesce(v, ''), E' \\t\\r\\n\\f\\v'),
                '[+-]?(?:(?:\\d(?:_?\\d)*(?:\\.(?:\\d(?:_?\\d)*)?)?|\\.\\d(?:_?\\d)*)(?:[eE][+-]?\\d(?:_?\\d)*)?|(?i:nan|inf|infinity))')
              THEN TRY_CAST(replace(trim(v, E' \\t\\r\\n\\f\\v'), '_', '') AS DOUBLE) END AS value
  FROM parts
),
test_rows AS (SELECT * FROM parsed WHERE timi IS NOT NULL AND value IS NOT NULL),
test_counts AS (SELECT file_id, count(*) AS n FROM test_rows GROUP BY file_id),
test_answers AS (
  SELECT f.file_id, f.mode,
         CASE WHEN NOT ends_with(lower(f.file_name), '.csv') THEN 400
              WHEN coalesce(c.n, 0) = 0 THEN 400
              WHEN f.mode NOT IN ('single', 'bulk', 'fallback') THEN 500
              ELSE 200 END AS http_status,
         c.n
  FROM upload_files f LEFT JOIN test_counts c ON c.file_id = f.file_id
  WHERE f.endpoint = 'test-measurement-data'
)"""

CSV_TEST_MEASUREMENTS_SQL = (
    "WITH" + _TEST_ROWS_CTE + "\nSELECT file_id, CAST(record_no AS INTEGER) AS record_no, timi, value FROM test_rows"
)

TEST_MEASUREMENT_RESPONSES_SQL = (
    "WITH"
    + _TEST_ROWS_CTE
    + """
SELECT file_id, mode, CAST(http_status AS INTEGER) AS http_status,
       CASE WHEN http_status = 200 THEN n END AS rows_processed
FROM test_answers"""
)

TEST_MEASUREMENT_LOAD_SQL = (
    "WITH"
    + _TEST_ROWS_CTE
    + """
SELECT r.timi, r.value
FROM test_rows r JOIN test_answers a ON a.file_id = r.file_id
WHERE a.http_status = 200"""
)
