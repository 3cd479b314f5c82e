"""Upload files as tables: one row per upload request and one per raw line.

A file's lines are read in ``line_no`` order with a trailing carriage return
removed; empty lines are not content.  The first non-empty line is the
header, every later non-empty line a record.  The line table holds each
(file id, line number) once, so no de-duplication shuffle is needed.

Per-file facts (header, record count) are partial aggregates keyed by
file id, so a file holding a large share of all lines is combined map-side
before the shuffle; record rows are joined to their file's header through a
lookup with one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.functions.csvtext import strip_cr
from gridmeter.functions.joins import lookup_join
from gridmeter.schemas import MEASUREMENT_CSV_COLUMNS, WRITE_MODES


def content_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines without trailing CR: ``file_id, line_no, line, text``."""
    return lines.select("file_id", "line_no", "line", strip_cr("line").alias("text")).where(
        F.col("text") != F.lit("")
    )


def file_headers(content: DataFrame) -> DataFrame:
    """Per file: header text, its line number and the number of records."""
    return content.groupBy("file_id").agg(
        F.min_by("text", "line_no").alias("header"),
        F.min("line_no").alias("header_line_no"),
        (F.count(F.lit(1)) - 1).alias("records"),
    )


def record_lines(content: DataFrame, headers: DataFrame, file_bound: int | None = None) -> DataFrame:
    """Records (non-empty lines after the header) with their file's header facts."""
    return lookup_join(content, headers, "file_id", "inner", file_bound).where(
        F.col("line_no") > F.col("header_line_no")
    )


_FULL = sorted(MEASUREMENT_CSV_COLUMNS)
_SHORT = sorted(c for c in MEASUREMENT_CSV_COLUMNS if c != "notandi_heiti")


def measurement_file_check(
    files: DataFrame,
    lines: DataFrame,
    endpoint: str = "insert_measurements",
    file_bound: int | None = None,
) -> DataFrame:
    """Verdict per measurement upload: mode, file-name suffix, then header.

    Columns ``file_id, file_name, mode, verdict, records, header_names,
    header_line_no``;
    ``verdict`` is ``bad_mode``, ``bad_extension``, ``bad_header`` or
    ``accepted``; ``records`` counts non-empty lines after the header.
    """
    uploads = files.where(F.col("endpoint") == F.lit(endpoint)).select("file_id", "file_name", "mode")
    relevant = lookup_join(lines, uploads.select("file_id"), "file_id", "left_semi", file_bound)
    headers = file_headers(content_lines(relevant))
    joined = lookup_join(uploads, headers, "file_id", "left", file_bound)
    names = F.split(F.col("header"), ",", -1)
    sorted_names = F.array_sort(names)
    header_ok = F.col("header").isNotNull() & (
        (sorted_names == F.array(*[F.lit(c) for c in _FULL]))
        | (sorted_names == F.array(*[F.lit(c) for c in _SHORT]))
    )
    verdict = (
        F.when(~F.col("mode").isin(*WRITE_MODES), F.lit("bad_mode"))
        .when(~F.lower(F.col("file_name")).endswith(".csv"), F.lit("bad_extension"))
        .when(~header_ok, F.lit("bad_header"))
        .otherwise(F.lit("accepted"))
    )
    return joined.select(
        "file_id",
        "file_name",
        "mode",
        verdict.alias("verdict"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        names.alias("header_names"),
        "header_line_no",
    )


# DuckDB SQL stating what the measurement upload check returns, over views
# named after the tables; tests compare the check with it.
UPLOAD_FILE_CHECK_SQL = """
WITH content AS (
  SELECT file_id, line_no, regexp_replace(line, '\\r$', '') AS text
  FROM upload_lines
  WHERE regexp_replace(line, '\\r$', '') <> ''
),
heads AS (
  SELECT file_id, arg_min(text, line_no) AS header, count(*) - 1 AS records
  FROM content GROUP BY file_id
)
SELECT f.file_id,
       CASE WHEN f.mode NOT IN ('single', 'bulk', 'fallback') THEN 'bad_mode'
            WHEN NOT ends_with(lower(f.file_name), '.csv') THEN 'bad_extension'
            WHEN h.header IS NULL
              OR list_sort(string_split(h.header, ',')) NOT IN (
                   ['eining_heiti', 'gildi_kwh', 'notandi_heiti', 'sendandi_maelingar', 'tegund_maelingar', 'timi'],
                   ['eining_heiti', 'gildi_kwh', 'sendandi_maelingar', 'tegund_maelingar', 'timi'])
              THEN 'bad_header'
            ELSE 'accepted'
       END AS verdict,
       CAST(coalesce(h.records, 0) AS BIGINT) AS records
FROM upload_files f LEFT JOIN heads h ON h.file_id = f.file_id
WHERE f.endpoint = 'insert_measurements'
"""
