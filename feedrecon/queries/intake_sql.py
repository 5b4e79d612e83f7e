"""DuckDB reference SQL for the queries in ``intake.py``."""

from feedrecon.queries.terms_sql import (
    AS_OF,
    BEST_REPORT_ORDER,
    OUTCOME_EXPR,
    PLACEHOLDER_SSN,
    REPORTS_CTE,
    blank,
    date,
    key,
    route,
    score,
    status,
)

_COLUMNS = ("ss", "ln", "fn", "db", "g", "f_dod", "src", "q_factor")
_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'


def _split_csv_line(line: str) -> str:
    return f"""[if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all({line} || ',', '({_FIELD_PATTERN}),', 1)]"""


_COLUMN_PROJECTION = ", ".join(
    f"nullif(fields[list_position(names, '{name.upper()}')], '') AS {name}"
    for name in _COLUMNS
)

# Defines `headers` (one row per raw file) and `parsed` (data lines of files with all columns).
PARSED_LINES_CTE = f"""
first_lines AS (
    SELECT filename, regexp_replace(arg_min(line_text, line_no), '^' || chr(65279), '') AS header
    FROM csv_lines GROUP BY filename),
named AS (SELECT *, {_split_csv_line("header")} AS names FROM first_lines),
headers AS (
    SELECT *, [upper(c) FOR c IN {list(_COLUMNS)} IF NOT list_contains(names, upper(c))] AS missing
    FROM named),
data_lines AS (
    SELECT *, {_split_csv_line("line_text")} AS fields FROM csv_lines JOIN headers USING (filename)
    WHERE len(missing) = 0 AND line_text NOT IN ('', header, chr(65279) || header)),
picked AS (
    SELECT filename, line_no AS row_id, {_COLUMN_PROJECTION},
           regexp_full_match(line_text, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*')
               AND len(fields) = len(names) AS sound
    FROM data_lines),
parsed AS (
    SELECT *, {key("ss")} AS k, {date("f_dod")} AS dod, {score("q_factor")} AS score FROM picked)"""

VALIDATE_CSV_FILES = f"""
WITH {PARSED_LINES_CTE},
counts AS (
    SELECT filename, count(row_id) AS n_lines, count(*) FILTER (NOT sound) AS n_malformed,
           count(*) FILTER (sound AND k IS NULL) AS n_keyless,
           count(*) FILTER (sound AND NOT {blank("f_dod")} AND dod IS NULL) AS n_bad_dates,
           count(*) FILTER (sound AND NOT {blank("q_factor")} AND score IS NULL) AS n_bad_scores
    FROM headers LEFT JOIN parsed USING (filename) WHERE len(missing) = 0 GROUP BY filename)
SELECT filename, len(missing) = 0 AS accepted,
       coalesce(array_to_string(missing, ','), '') AS missing_columns, counts.* EXCLUDE (filename)
FROM headers LEFT JOIN counts USING (filename)
"""

DRY_RUN_CSV_FILES = f"""
WITH {PARSED_LINES_CTE}, {status()},
best AS (
    SELECT *, {route()} AS route FROM parsed WHERE sound AND k IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filename, k ORDER BY {BEST_REPORT_ORDER}) = 1)
SELECT filename, {OUTCOME_EXPR} AS outcome, count(*) AS n_keys
FROM best LEFT JOIN status USING (k) GROUP BY ALL
"""

QUARANTINE_FEED_ROWS = f"""
WITH {REPORTS_CTE},
checked AS (
    SELECT row_id, unnest([
        if(k IS NULL, 'missing_key', NULL),
        if(NOT regexp_full_match(k, '[0-9]{{9}}'), 'malformed_key', NULL),
        if(k = {PLACEHOLDER_SSN}, 'placeholder_key', NULL),
        if({blank("f_dod")}, 'missing_date', if(dod IS NULL, 'unreadable_date', NULL)),
        if(dod > {AS_OF}, 'future_date', NULL),
        if(dod < dob, 'death_before_birth', NULL),
        if({blank("q_factor")}, 'missing_score', if(score IS NULL, 'unreadable_score', NULL)),
        if(score < 0 OR score > 100, 'score_out_of_range', NULL)]) AS reason, file_id
    FROM reports)
FROM checked WHERE reason IS NOT NULL
"""

_UNPIVOTED_CELLS = " UNION ALL ".join(
    f"SELECT file_id, '{name}' AS column_name, if({blank(name)}, NULL, {name}) AS v FROM audit_rows"
    for name in _COLUMNS
)

FEED_QUALITY_PROFILE = f"""
WITH cells AS ({_UNPIVOTED_CELLS}),
totals AS (
    SELECT file_id, column_name, count(*) AS n_rows, count(*) - count(v) AS n_blank,
           count(DISTINCT v) AS n_distinct, CAST(max(length(v)) AS INT) AS max_length
    FROM cells GROUP BY ALL),
commonest AS (
    SELECT file_id, column_name, v AS top_value, count(*) AS top_count
    FROM cells WHERE v IS NOT NULL GROUP BY file_id, column_name, v
    QUALIFY row_number() OVER (PARTITION BY file_id, column_name ORDER BY count(*) DESC, v) = 1)
FROM totals LEFT JOIN commonest USING (file_id, column_name)
"""
