"""DuckDB reference SQL for the queries in ``ledger.py``."""

from feedrecon.queries.terms_sql import FILES_CTE, DEDUPLICATE_BY_FILENAME

MONTH_TOKENS_CTE = """tokens AS (
    SELECT request_id, split_part(typed, '/', 2) || lpad(split_part(typed, '/', 1), 2, '0') AS token
    FROM (SELECT request_id, trim(month_text, ' ') AS typed FROM reprocess_requests)
    WHERE regexp_full_match(typed, '[0-9]{1,2}/[0-9]{4}')
      AND TRY_CAST(split_part(typed, '/', 1) AS INT) BETWEEN 1 AND 12)"""

UNPROCESSED_FILES = f"""
WITH {FILES_CTE},
waiting AS (FROM files WHERE filename NOT IN (FROM file_ledger) {DEDUPLICATE_BY_FILENAME})
SELECT file_id, folder, filename, row_number() OVER (ORDER BY turn) AS position,
       (SELECT count(*) FROM audit_rows r WHERE r.file_id = waiting.file_id) AS n_rows,
       folder <> '2021/Jun-21' AS stranded
FROM waiting
"""

FILE_PERIOD_LABELS = f"""
WITH {FILES_CTE}
SELECT file_id, strftime(arrived_at, '%Y/%b-%y') AS due_folder,
       strftime(arrived_at, '%b-%d') AS report_name,
       strftime(arrived_at, '%m-%d-%Y') AS subject_date,
       strftime(arrived_at, '%Y%m') AS month_token,
       folder <> due_folder AS misfiled, contains(filename, month_token) AS name_has_token
FROM files
"""

APPEND_LEDGER = f"""
WITH {FILES_CTE}
SELECT filename, count(*) AS times_listed, false AS added FROM file_ledger GROUP BY filename
UNION ALL
SELECT DISTINCT filename, 1, true
FROM files WHERE folder = '2021/Jun-21' AND filename NOT IN (FROM file_ledger)
"""

LEDGER_MONTH_LOOKUP = f"""
WITH {MONTH_TOKENS_CTE}
SELECT request_id, filename, token AS month_token, count(*) AS times_listed
FROM tokens JOIN file_ledger ON contains(filename, token) GROUP BY ALL
"""

RESET_LEDGER_MONTHS = f"""
WITH {MONTH_TOKENS_CTE}
SELECT filename, count(*) AS times_listed FROM file_ledger
WHERE NOT EXISTS (FROM tokens WHERE contains(filename, token)) GROUP BY filename
"""

LEDGER_LATEST_NAMES = """
SELECT CAST(row_number() OVER (ORDER BY filename DESC) AS INT) AS position, filename
FROM file_ledger QUALIFY position <= 200
"""
