"""DuckDB SQL reference implementations of the queries in ``clerks.py``."""

from feedrecon.queries.terms_sql import (
    DELIVERED_CTE,
    PLACEHOLDER_SSN,
    REPORTS_CTE,
    clean,
    sequential_runs_cte,
    status,
)

# `calls`: deduplicated clerk entries with a non-null SSN. `latest`: the latest call per person.
CALLS_CTE = """calls AS (SELECT DISTINCT * FROM clerk_entries WHERE ssn IS NOT NULL),
latest AS (
    FROM calls
    QUALIFY row_number() OVER (PARTITION BY ssn ORDER BY called_at DESC, entry_id DESC) = 1)"""

MERGE_CLERK_ENTRIES = f"""
WITH {CALLS_CTE}
SELECT rec_no, p.ssn, if(entry_id IS NULL, p.died, c.died) AS died,
       coalesce(called_at, entered_date) AS entered_date, entry_id
FROM person_records p LEFT JOIN latest c
  ON c.ssn = p.ssn AND coalesce(p.entered_date, TIMESTAMP '-infinity') < c.called_at
"""

VERIFY_CLERK_ENTRIES = f"""
WITH {CALLS_CTE}
SELECT ssn, entry_id, count(rec_no) AS n_records,
       count(entered_date) FILTER (p.died IS NOT DISTINCT FROM c.died) AS n_agreeing,
       CASE WHEN n_records = 0 THEN 'unknown_key' WHEN n_agreeing = n_records THEN 'confirmed'
            WHEN n_agreeing > 0 THEN 'partial'
            WHEN count(*) FILTER (entered_date >= called_at) = 0 THEN 'lost'
            ELSE 'overwritten' END AS status
FROM latest c LEFT JOIN person_records p USING (ssn) GROUP BY ssn, entry_id
"""

DEATH_DATE_HISTORY = f"""
WITH {CALLS_CTE},
marked AS (
    SELECT *, row_number() OVER w = 1 OR died IS DISTINCT FROM lag(died) OVER w AS starts
    FROM calls WINDOW w AS (PARTITION BY ssn ORDER BY called_at, entry_id)),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY ssn ORDER BY called_at, entry_id) AS v
    FROM marked)
SELECT ssn, v AS version, died, min(called_at) AS valid_from,
       lead(min(called_at)) OVER (PARTITION BY ssn ORDER BY v) AS valid_to, count(*) AS n_entries
FROM numbered GROUP BY ssn, v, died
"""

TRACE_ENTERED_DEATHS = f"""
WITH {DELIVERED_CTE},
deaths AS (FROM person_records WHERE entered_date IS NOT NULL AND died IS NOT NULL),
by_call AS (
    SELECT rec_no, first(entry_id ORDER BY called_at DESC, entry_id DESC) AS entry_id
    FROM deaths JOIN clerk_entries USING (ssn, died)
    WHERE called_at <= entered_date GROUP BY rec_no),
by_report AS (
    SELECT rec_no, first(row_id ORDER BY arrived_at DESC, row_id) AS row_id
    FROM deaths JOIN delivered ON k = ssn AND dod = died
    WHERE score = 100 AND arrived_at <= entered_date GROUP BY rec_no)
SELECT rec_no, CASE WHEN entry_id IS NOT NULL THEN 'clerk' WHEN row_id IS NOT NULL THEN 'feed'
                    ELSE 'unexplained' END AS origin, entry_id, row_id
FROM deaths LEFT JOIN by_call USING (rec_no) LEFT JOIN by_report USING (rec_no)
"""

CLERK_CHANNEL_SUMMARY = f"""
WITH {DELIVERED_CTE},
entries AS (
    SELECT *, ssn IS NOT NULL
              AND NOT EXISTS (FROM delivered WHERE k = ssn AND arrived_at <= called_at) AS ahead
    FROM (SELECT DISTINCT * FROM clerk_entries)),
flags AS (
    SELECT entry_id, channel FROM entries
    UNPIVOT (flag FOR channel IN (ssdi, website, emails, other, dmf_matching, com_serv))
    WHERE flag = 1)
SELECT strftime(called_at, '%Y-%m') AS entry_month, coalesce(channel, 'none') AS channel,
       count(*) AS n_entries, count(DISTINCT ssn) AS n_keys,
       count(DISTINCT {clean("usr_name")}) AS n_clerks, count(*) FILTER (ahead) AS n_ahead
FROM entries LEFT JOIN flags USING (entry_id) GROUP BY ALL
"""

CLERK_CORRECTION_RATES = f"""
WITH {CALLS_CTE},
signed AS (SELECT *, coalesce({clean("usr_name")}, 'UNKNOWN') AS clerk FROM calls),
judged AS (
    SELECT c.clerk, c.died, first(n.clerk ORDER BY n.called_at, n.entry_id) AS corrector
    FROM signed c LEFT JOIN signed n
      ON n.ssn = c.ssn AND (n.called_at, n.entry_id) > (c.called_at, c.entry_id)
     AND c.died <> coalesce(n.died, TIMESTAMP 'infinity')
    GROUP BY c.entry_id, c.clerk, c.died)
SELECT clerk, count(*) AS n_calls, count(*) - count(died) AS n_undated,
       count(corrector) AS n_overruled, count(*) FILTER (corrector <> clerk) AS n_by_others,
       n_overruled / nullif(count(died), 0) AS share_overruled
FROM judged GROUP BY clerk
"""

_PROVENANCE_COLUMNS = """usr_name, ssdi, website, emails, other, dmf_matching, com_serv,
    website_comment, emails_comment, other_comment, entry_comment"""

MASTER_WITH_PROVENANCE = f"""
WITH {sequential_runs_cte("true", "arrived_at", "person_records_prior")}, {CALLS_CTE},
all_writes AS (
    SELECT ssn, died, called_at AS written_at, {_PROVENANCE_COLUMNS}, NULL::BIGINT AS file_id, entry_id
    FROM calls
    UNION ALL
    SELECT k, dod, as_of, 'AutoScript', 0, 0, 0, 1, 0, 0, ' ', ' ', 'death_audit', ' ',
           file_id, NULL
    FROM writes WHERE NOT EXISTS (FROM calls WHERE ssn = k AND called_at < as_of)),
last_writes AS (
    SELECT *, count(*) OVER (PARTITION BY ssn) AS n_writes FROM all_writes
    QUALIFY row_number() OVER (
        PARTITION BY ssn ORDER BY written_at DESC, entry_id DESC NULLS LAST) = 1)
SELECT rec_no, ssn, if(n_writes IS NULL, p.died, w.died) AS died,
       coalesce(written_at, entered_date) AS entered_date, {_PROVENANCE_COLUMNS}, file_id, entry_id,
       coalesce(n_writes, 0) AS n_writes
FROM person_records_prior p LEFT JOIN last_writes w USING (ssn)
"""

SETTLE_REVIEW_CASES = f"""
WITH {REPORTS_CTE}, {status()},
decided AS (
    FROM review_verdicts JOIN reports USING (row_id)
    WHERE confirmed IN (0, 1) AND k <> {PLACEHOLDER_SSN}
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY decided_at DESC, confirmed DESC, row_id) = 1)
SELECT k AS ss, row_id, confirmed, dod AS f_dod,
       CASE WHEN confirmed = 0 THEN if(first_entered IS NULL, 'dismissed', 'contested')
            WHEN first_entered IS NOT NULL THEN 'already_entered' WHEN dod IS NULL THEN 'no_date'
            WHEN n_records IS NULL THEN 'failed' ELSE 'written' END AS action,
       if(action = 'written', dod, status.master_dod) AS master_dod,
       if(action = 'written', n_records, 0) AS n_written
FROM decided LEFT JOIN status USING (k)
"""
