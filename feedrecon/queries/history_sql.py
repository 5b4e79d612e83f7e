"""DuckDB reference SQL for the queries in ``history.py``."""

from feedrecon.queries.terms_sql import (
    DELIVERED_CTE,
    FILE_BEST_CTE,
    FILES_CTE,
    DEDUPLICATE_BY_FILENAME,
    route,
    sequential_runs_cte,
    status,
)

_BACKFILL_CTE = sequential_runs_cte("true", "arrived_at", "person_records_prior")

UNFINISHED_LEDGER_FILES = f"""
WITH {FILE_BEST_CTE}, {status()},
taken AS (FROM files WHERE filename IN (FROM file_ledger) {DEDUPLICATE_BY_FILENAME}),
eligible AS (SELECT file_id, k FROM file_best WHERE {route("arrived_at")} = 'eligible')
SELECT file_id, filename, count(k) AS n_eligible,
       count(k) FILTER (n_records IS NULL) AS n_unknown,
       count(k) FILTER (n_records > 0 AND first_entered IS NULL) AS n_open,
       n_open > 0 AS needs_replay
FROM taken LEFT JOIN eligible USING (file_id) LEFT JOIN status USING (k)
GROUP BY file_id, filename
"""

REDELIVERED_FILES = f"""
WITH {FILES_CTE},
contents AS (
    SELECT file_id, count(*) AS n_rows,
           list_sort(list(CAST(to_json([ss, ln, fn, db, g, f_dod, src, q_factor]) AS TEXT))) AS body
    FROM audit_rows GROUP BY file_id)
SELECT file_id, n_rows, first(file_id) OVER (PARTITION BY body ORDER BY turn) AS original_file_id,
       original_file_id <> file_id AS is_copy,
       EXISTS (FROM files e WHERE e.filename = f.filename AND e.turn < f.turn) AS name_reused
FROM files f JOIN contents USING (file_id)
"""

CONSECUTIVE_FILE_DELTA = f"""
WITH {FILE_BEST_CTE},
sides AS (
    SELECT coalesce(n.turn, o.turn + 1) AS turn, n.k AS new_key, o.k AS old_key,
           n.dod IS NOT DISTINCT FROM o.dod AND n.score IS NOT DISTINCT FROM o.score AS same
    FROM file_best n FULL JOIN file_best o ON o.k = n.k AND o.turn + 1 = n.turn),
debuts AS (SELECT min(turn) AS turn FROM file_best GROUP BY k)
SELECT f.file_id, (SELECT file_id FROM files p WHERE p.turn = f.turn - 1) AS previous_file_id,
       count(new_key) FILTER (old_key IS NULL) AS n_added,
       count(old_key) FILTER (new_key IS NULL) AS n_dropped,
       count(*) FILTER (new_key = old_key AND NOT same) AS n_changed,
       count(*) FILTER (new_key = old_key AND same) AS n_same,
       (SELECT count(*) FROM debuts d WHERE d.turn = f.turn) AS n_new
FROM files f LEFT JOIN sides s ON s.turn = f.turn GROUP BY f.file_id, f.turn
"""

ROUTE_TRANSITIONS = f"""
WITH {FILE_BEST_CTE},
routed AS (SELECT k, turn, arrived_at, {route("arrived_at")} AS route FROM file_best),
moves AS (
    SELECT k, lag(route) OVER w AS from_route, route AS to_route,
           arrived_at::DATE - (lag(arrived_at) OVER w)::DATE AS days
    FROM routed WINDOW w AS (PARTITION BY k ORDER BY turn))
SELECT from_route, to_route, count(*) AS n_moves, count(DISTINCT k) AS n_keys,
       avg(days) AS mean_days
FROM moves WHERE from_route IS NOT NULL GROUP BY ALL
"""

FILE_OUTCOME_HISTORY = f"""
WITH {_BACKFILL_CTE}
SELECT file_id, count(*) FILTER (outcome = 'auto_entered') AS auto_entered,
       count(*) FILTER (outcome = 'already_entered') AS already_entered,
       count(*) FILTER (outcome = 'not_entered') AS not_entered,
       count(*) FILTER (outcome = 'failed') AS failed,
       count(*) FILTER (outcome = 'entered_no_date') AS entered_no_date,
       count(*) FILTER (outcome = 'unrouted') AS unrouted, auto_entered > 0 AS report_due
FROM taken LEFT JOIN outcomes USING (file_id) GROUP BY file_id
"""

DELIVERY_WITHDRAWAL_EFFECTS = f"""
WITH {_BACKFILL_CTE}
SELECT w.file_id, w.k AS ss, w.dod AS f_dod, r.file_id AS next_file_id, r.dod AS next_dod,
       CASE WHEN r.dod IS NULL THEN 'lost' WHEN r.dod::DATE = w.dod::DATE THEN 'delayed'
            ELSE 'redated' END AS effect
FROM writes w LEFT JOIN routed r ON r.k = w.k AND r.route = 'eligible' AND r.file_id <> w.file_id
QUALIFY row_number() OVER (PARTITION BY w.k ORDER BY r.turn) = 1
"""

REBUILD_MASTER_FROM_FILES = f"""
WITH {_BACKFILL_CTE}
SELECT rec_no, ssn, coalesce(dod, died) AS died, coalesce(as_of, entered_date) AS entered_date,
       file_id
FROM person_records_prior LEFT JOIN writes ON k = ssn
"""

ARCHIVE_FEED_BY_MONTH = f"""
WITH {DELIVERED_CTE}
SELECT strftime(arrived_at, '%Y-%m') AS arrival_month, count(DISTINCT file_id) AS n_files,
       count(*) AS n_rows, count(DISTINCT k) AS n_keys, min(dod) AS first_dod, max(dod) AS last_dod
FROM delivered GROUP BY ALL
"""

UPSERT_BEST_REPORTS = f"""
WITH {DELIVERED_CTE},
best AS (
    SELECT k AS ss, row_id, dod AS f_dod, score AS q_factor FROM delivered
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY score DESC NULLS LAST, turn, row_id) = 1),
seen AS (
    SELECT k AS ss, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
           count(DISTINCT file_id) AS n_files
    FROM delivered GROUP BY k)
FROM best JOIN seen USING (ss)
"""
