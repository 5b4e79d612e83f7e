"""DuckDB SQL equivalents of the queries in ``reconciliation.py``."""

from feedrecon.queries.terms_sql import (
    AS_OF,
    BEST_REPORT_ORDER,
    DELIVERED_CTE,
    FILE_BEST_CTE,
    REPORTS_CTE,
    RUN_CTE,
    route,
    sequential_runs_cte,
)

_DOD_PRIOR = f"died < inactive_file_date AND entered_date > {AS_OF} - INTERVAL 1 DAY"

ROUTE_FEED_ROWS = f"""
WITH {REPORTS_CTE}
SELECT row_id, k AS ss, dod AS f_dod, score AS q_factor,
       abs(date_diff('second', dod, {AS_OF})) AS age_seconds,
       coalesce(score = 100 AND age_seconds <= 365 * 86400, false) AS is_eligible,
       coalesce(score IS DISTINCT FROM 100 OR age_seconds >= 365 * 86400, false) AS needs_review
FROM reports
"""

WRITE_CLEAN_FEEDS = f"""
WITH {FILE_BEST_CTE}
SELECT file_id, k AS ss,
       row_number() OVER (PARTITION BY file_id ORDER BY {BEST_REPORT_ORDER}) AS position, row_id,
       nullif(ln, '') AS ln, nullif(fn, '') AS fn, nullif(db, '') AS db, nullif(g, '') AS g,
       nullif(f_dod, '') AS f_dod, nullif(src, '') AS src, nullif(q_factor, '') AS q_factor,
       nullif(remark, '') AS remark
FROM file_best
"""

MANUAL_REVIEW_QUEUE = f"""
WITH {RUN_CTE}
SELECT k AS ss, ln, fn, db, g, dod AS f_dod, src, score AS q_factor
FROM outcomes WHERE route = 'review' AND first_entered IS NULL
"""

ALREADY_ENTERED_DEATHS = f"""
WITH {RUN_CTE}
SELECT k AS ss, master_dod, dod AS f_dod
FROM outcomes WHERE route <> 'unrouted' AND master_dod IS NOT NULL
"""

ENTRY_PAYLOAD = f"""
WITH {RUN_CTE}
SELECT k AS ss, dod AS f_dod, 0 AS ssdi, 0 AS website, ' ' AS website_comment, 0 AS emails,
       ' ' AS emails_comment, 1 AS other, 'death_audit' AS other_comment,
       'AutoScript' AS usr_name, 0 AS dmf_matching, ' ' AS entry_comment, 0 AS com_serv
FROM pending
"""

ENTER_PENDING_DEATHS = f"WITH {RUN_CTE} FROM updated"

AUTO_ENTERED_DEATHS = f"""
WITH {RUN_CTE}
SELECT k AS ss, min(died) AS master_dod, score AS q_factor
FROM pending JOIN updated ON ssn = k GROUP BY k, score
"""

FAILED_ENTRIES = f"""
WITH {RUN_CTE}
SELECT k AS ss, dod AS f_dod FROM best
WHERE route = 'eligible' AND NOT EXISTS (FROM updated WHERE ssn = k AND entered_date IS NOT NULL)
"""

AUDIT_DEATH_BEFORE_COMPLETION = (
    f"WITH {RUN_CTE} SELECT rec_no, ssn FROM updated WHERE {_DOD_PRIOR}"
)

AUDIT_ENTERED_WITHOUT_DATE = """
SELECT ssn AS ss, CAST(NULL AS TIMESTAMP) AS master_dod, min(entered_date) AS entered_date
FROM person_records WHERE entered_date IS NOT NULL AND died IS NULL GROUP BY ssn
"""

_TITLES_CTE = """titles(outcome, section) AS (
    VALUES ('not_entered', 'Not Entered'), ('auto_entered', 'Auto Entered'),
           ('failed', 'Auto Enter Failed'), ('already_entered', 'Already Entered'))"""

PUBLISH_REPORT_BUNDLE = f"""
WITH {RUN_CTE}, {_TITLES_CTE},
lines AS (
    SELECT section, k AS ss, CAST(NULL AS BIGINT) AS rec_no
    FROM outcomes JOIN titles USING (outcome)
    UNION ALL
    SELECT 'DOD Prior to Completed', ssn, rec_no FROM updated WHERE {_DOD_PRIOR}
    UNION ALL
    SELECT DISTINCT 'Death Mismatches', ssn, NULL
    FROM updated WHERE entered_date IS NOT NULL AND died IS NULL)
FROM lines WHERE EXISTS (FROM outcomes WHERE outcome = 'auto_entered')
"""

RUN_SUMMARY_NOTICE = f"""
WITH {RUN_CTE},
counts AS (
    SELECT count(*) FILTER (outcome = 'auto_entered') AS auto_entered,
           count(*) FILTER (outcome = 'already_entered') AS already_entered,
           count(*) FILTER (outcome = 'not_entered') AS not_entered,
           count(*) FILTER (outcome = 'failed') AS failed,
           (SELECT count(*) FROM updated WHERE {_DOD_PRIOR}) AS dod_prior
    FROM outcomes)
SELECT *, auto_entered > 0 AS send, 'Death audit 06-15-2021' AS subject,
       concat('Automatically entered: ', auto_entered, chr(10),
              'Already entered: ', already_entered, chr(10),
              'Not entered: ', not_entered, chr(10),
              'Failed to automatically enter: ', failed, chr(10)) AS body
FROM counts
"""


def _reconciliation_cte(master_table: str, run_no: int, as_of: str) -> str:
    return f"""best_{run_no} AS (
    FROM delivered WHERE k IS NOT NULL AND arrived_at < {as_of}
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY {BEST_REPORT_ORDER}) = 1),
due_{run_no} AS (
    FROM best_{run_no} WHERE {route(as_of)} = 'eligible'
      AND NOT EXISTS (FROM {master_table} WHERE ssn = k AND entered_date IS NOT NULL)),
after_{run_no} AS (
    SELECT rec_no, ssn, if(k IS NULL, died, dod) AS died,
           if(k IS NULL, entered_date, {as_of}) AS entered_date,
           if(k IS NULL, run_no, {run_no}) AS run_no
    FROM {master_table} LEFT JOIN due_{run_no} ON k = ssn)"""


RECONCILE_REFRESHED_MASTER = f"""
WITH {DELIVERED_CTE},
old_master AS (SELECT *, NULL::INT AS run_no FROM person_records_prior),
{_reconciliation_cte("old_master", 1, "TIMESTAMP '2021-06-01 00:00:00'")},
refreshed AS (
    SELECT p.rec_no, p.ssn, if(run_no IS NULL, p.died, a.died) AS died,
           coalesce(a.entered_date, p.entered_date) AS entered_date, run_no
    FROM person_records p LEFT JOIN (FROM after_1 WHERE run_no = 1) a
      ON a.rec_no = p.rec_no AND a.ssn = if(p.entered_date IS NULL, p.ssn, NULL)),
{_reconciliation_cte("refreshed", 2, AS_OF)}
FROM after_2
"""

MAINTAIN_REPORT_ARCHIVE = f"""
WITH {sequential_runs_cte("filename NOT IN (FROM file_ledger)", "arrived_at")}, {_TITLES_CTE},
published AS (
    SELECT turn, filename, arrived_at, strftime(arrived_at, '%Y/%b-%y') AS folder
    FROM taken WHERE turn IN (SELECT turn FROM writes)),
copies AS (
    SELECT 'dated' AS kind, * FROM published WHERE arrived_at >= {AS_OF} - INTERVAL 30 DAY
    UNION ALL
    SELECT 'latest', * FROM published QUALIFY turn = max(turn) OVER (PARTITION BY folder)),
left_by AS (
    SELECT p.turn, arrived_at, ssn, inactive_file_date, if(k IS NULL, died, dod) AS died,
           coalesce(as_of, entered_date) AS entered_date
    FROM published p CROSS JOIN person_records LEFT JOIN writes w ON k = ssn AND w.turn <= p.turn),
sections AS (
    SELECT turn, section, count(k) AS n_lines
    FROM published CROSS JOIN titles LEFT JOIN outcomes USING (turn, outcome) GROUP BY ALL
    UNION ALL
    SELECT turn, 'DOD Prior to Completed', count(*) FILTER (
        died < inactive_file_date AND entered_date > arrived_at - INTERVAL 1 DAY)
    FROM left_by GROUP BY turn
    UNION ALL
    SELECT turn, 'Death Mismatches',
           count(DISTINCT [ssn]) FILTER (entered_date IS NOT NULL AND died IS NULL)
    FROM left_by GROUP BY turn)
SELECT kind, folder, filename, section, n_lines FROM copies JOIN sections USING (turn)
"""
