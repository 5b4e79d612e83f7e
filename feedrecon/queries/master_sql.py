"""DuckDB reference SQL for the queries in ``master.py``."""

from feedrecon.queries.terms_sql import AS_OF, BEST_CTE, REPORTS_CTE, status

LOOKUP_ENTERED_FOR_FEED = f"""
WITH {REPORTS_CTE}
SELECT DISTINCT ssn AS ss, entered_date, died AS master_dod
FROM person_records WHERE entered_date IS NOT NULL AND ssn IN (SELECT k FROM reports)
"""

FEED_MASTER_KEY_DIFF = f"""
WITH {REPORTS_CTE}, {status()},
reported AS (SELECT k, count(*) AS n FROM reports WHERE k IS NOT NULL GROUP BY k)
SELECT k AS ss,
       CASE WHEN n IS NULL THEN 'left_only' WHEN status.n_records IS NULL THEN 'right_only'
            ELSE 'both' END AS side,
       coalesce(n_records, 0) AS n_records, coalesce(n, 0) AS n_reports
FROM status FULL JOIN reported USING (k)
"""

FEED_MASTER_MATCHES = f"""
WITH {REPORTS_CTE}
SELECT row_id, rec_no, k AS ss, dod AS f_dod, score AS q_factor, died, entered_date
FROM reports JOIN person_records ON ssn = k
"""

DEATH_DATE_CONFLICTS = f"""
WITH {BEST_CTE}, {status()}
SELECT k AS ss, master_dod, dod AS f_dod, CAST(dod::DATE - master_dod::DATE AS INT) AS days_apart,
       source, score AS q_factor
FROM best JOIN status USING (k) WHERE dod::DATE <> master_dod::DATE
"""

NEWLY_ENTERED_SINCE_SNAPSHOT = f"""
WITH {REPORTS_CTE}, {status()}
SELECT k AS ss, master_dod, first_entered AS entered_date, max(score) AS q_factor
FROM reports JOIN status USING (k)
WHERE first_entered IS NOT NULL
  AND NOT EXISTS (FROM person_records_prior p WHERE p.ssn = k AND p.entered_date IS NOT NULL)
GROUP BY k, master_dod, first_entered
"""

MASTER_SNAPSHOT_CHANGES = """
WITH compared AS (
    SELECT rec_no,
           CASE WHEN o.rec_no IS NULL THEN 'added' WHEN n.rec_no IS NULL THEN 'removed'
                WHEN o.entered_date IS NULL AND n.entered_date IS NOT NULL THEN 'death_entered'
                WHEN o.entered_date IS NOT NULL AND n.entered_date IS NULL THEN 'death_withdrawn'
                WHEN o.died IS DISTINCT FROM n.died THEN 'date_changed' ELSE 'other' END AS change,
           CASE WHEN o.rec_no = n.rec_no THEN concat_ws(',',
                if(o.ssn IS DISTINCT FROM n.ssn, 'ssn', NULL),
                if(o.died IS DISTINCT FROM n.died, 'died', NULL),
                if(o.entered_date IS DISTINCT FROM n.entered_date, 'entered_date', NULL),
                if(o.inactive_file_date IS DISTINCT FROM n.inactive_file_date,
                   'inactive_file_date', NULL)) END AS changed_columns,
           o.died AS old_died, n.died AS new_died
    FROM person_records_prior o FULL JOIN person_records n USING (rec_no))
FROM compared WHERE changed_columns IS DISTINCT FROM ''
"""

MASTER_DUPLICATE_KEYS = """
SELECT ssn, count(*) AS n_records, count(entered_date) AS n_entered,
       count(DISTINCT died) AS n_dates, min(rec_no) AS first_rec_no,
       n_dates > 1 OR n_entered NOT IN (0, n_records) AS conflict
FROM person_records WHERE ssn IS NOT NULL GROUP BY ssn HAVING count(*) >= 2
"""

MASTER_INTEGRITY_AUDIT = f"""
WITH checked AS (
    SELECT rec_no, unnest([
        CASE WHEN coalesce(ssn, '') = '' THEN 'missing_key'
             WHEN NOT regexp_full_match(ssn, '[0-9]{{9}}') THEN 'malformed_key' END,
        if(died IS NOT NULL AND entered_date IS NULL, 'date_without_entry', NULL),
        if(died IS NULL AND entered_date IS NOT NULL, 'entry_without_date', NULL),
        if(entered_date < died, 'entered_before_death', NULL),
        if(died < born, 'died_before_birth', NULL),
        if(died > {AS_OF}, 'future_death', NULL)]) AS finding, ssn
    FROM person_records)
FROM checked WHERE finding IS NOT NULL
"""

ENTRY_DELAY_PERCENTILES = """
WITH months AS (
    SELECT strftime(entered_date, '%Y-%m') AS entry_month, count(*) AS n_records,
           list_sort(list(CAST(entered_date::DATE - died::DATE AS INT))) AS delays
    FROM person_records WHERE died IS NOT NULL AND entered_date IS NOT NULL GROUP BY ALL)
SELECT entry_month, n_records, delays[(n_records * 50 + 99) // 100] AS p50,
       delays[(n_records * 90 + 99) // 100] AS p90, delays[(n_records * 99 + 99) // 100] AS p99,
       delays[n_records] AS max_delay
FROM months
"""
