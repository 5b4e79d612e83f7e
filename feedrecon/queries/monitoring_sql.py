"""DuckDB reference SQL for the queries in ``monitoring.py``."""

from feedrecon.queries.terms_sql import (
    AS_OF,
    BEST_REPORT_ORDER,
    DELIVERED_CTE,
    PLACEHOLDER_SSN,
    REPORTS_CTE,
    RUN_CTE,
    route,
    status,
    within_days,
)

_SEEN_CTE = """seen AS (
    SELECT k, min(arrived_at) AS first_seen, count(DISTINCT file_id) AS n_files
    FROM delivered GROUP BY k)"""

OUTCOME_ROLLUP = f"""
WITH {RUN_CTE},
cells AS (SELECT source, coalesce(strftime(dod, '%Y-%m'), 'NONE') AS m, outcome FROM outcomes)
SELECT 'source_month' AS level, source, m AS death_month, outcome, count(*) AS n_keys
FROM cells GROUP BY ALL
UNION ALL SELECT 'source', source, 'ALL', outcome, count(*) FROM cells GROUP BY ALL
UNION ALL SELECT 'month', 'ALL', m, outcome, count(*) FROM cells GROUP BY ALL
UNION ALL SELECT 'total', 'ALL', 'ALL', outcome, count(*) FROM cells GROUP BY ALL
"""

RULE_SENSITIVITY = f"""
WITH {RUN_CTE},
limits AS (
    SELECT min_score, unnest([30, 90, 180, 365, 730]) AS max_days
    FROM (SELECT unnest([80, 90, 95, 99, 100]) AS min_score))
SELECT min_score, max_days, count(first_entered) AS n_entered,
       count(n_records) FILTER (first_entered IS NULL) AS n_would_enter,
       count(k) FILTER (n_records IS NULL) AS n_would_fail,
       count(*) FILTER (master_dod::DATE <> dod::DATE) AS n_conflicts
FROM limits LEFT JOIN outcomes ON score BETWEEN min_score AND 100 AND {within_days("max_days")}
GROUP BY min_score, max_days
"""

REVIEW_QUEUE_AGING = f"""
WITH {DELIVERED_CTE}, {status()}, {_SEEN_CTE},
best AS (FROM delivered QUALIFY row_number() OVER (PARTITION BY k ORDER BY {BEST_REPORT_ORDER}) = 1)
SELECT k AS ss, score AS q_factor, first_seen,
       CAST({AS_OF}::DATE - first_seen::DATE AS INT) AS days_open, n_files,
       row_number() OVER (ORDER BY first_seen, score DESC NULLS LAST, k) AS position
FROM best JOIN seen USING (k) JOIN status USING (k)
WHERE {route()} = 'review' AND first_entered IS NULL
"""

BACKLOG_BY_DAY = f"""
WITH {DELIVERED_CTE}, {status()}, {_SEEN_CTE},
cases AS (
    SELECT first_seen::DATE AS opened, first_entered::DATE AS closed
    FROM seen JOIN status USING (k) WHERE first_entered IS NULL OR first_entered >= first_seen),
days AS (SELECT d::DATE AS d FROM range(DATE '2020-11-01', DATE '2021-06-15', INTERVAL 1 DAY) t(d))
SELECT d AS backlog_day, count(*) FILTER (opened = d) AS n_opened,
       count(*) FILTER (closed = d) AS n_closed,
       count(opened) FILTER (closed IS NULL OR closed > d) AS n_open
FROM days LEFT JOIN cases ON opened <= d GROUP BY d
"""

FEED_COVERAGE_BY_MONTH = f"""
WITH {DELIVERED_CTE}, {status()}, {_SEEN_CTE}
SELECT strftime(master_dod, '%Y-%m') AS death_month, count(*) AS n_deaths,
       count(first_seen) AS n_reported, count(*) FILTER (first_seen <= first_entered) AS n_in_time,
       n_reported / n_deaths AS coverage
FROM status LEFT JOIN seen USING (k) WHERE master_dod IS NOT NULL GROUP BY death_month
"""

DEATH_DATE_CONSENSUS = f"""
WITH {REPORTS_CTE},
claims AS (
    SELECT DISTINCT k, source, dod::DATE AS d FROM reports
    WHERE k <> {PLACEHOLDER_SSN} AND dod IS NOT NULL),
votes AS (SELECT k, d, count(*) AS n FROM claims GROUP BY ALL),
spread AS (
    SELECT k, count(DISTINCT source) AS n_sources, count(DISTINCT d) AS n_days
    FROM claims GROUP BY k)
SELECT k AS ss, d AS death_day, n AS n_votes, n_sources, n_days,
       count(*) OVER (PARTITION BY k, n) > 1 AS tied
FROM votes JOIN spread USING (k) QUALIFY row_number() OVER (PARTITION BY k ORDER BY n DESC, d) = 1
"""

SOURCE_SCORECARD = f"""
WITH {REPORTS_CTE}, {status()},
personal AS (FROM reports WHERE k <> {PLACEHOLDER_SSN}),
best AS (
    FROM personal QUALIFY row_number() OVER (PARTITION BY source, k ORDER BY {BEST_REPORT_ORDER}) = 1),
sole AS (SELECT k FROM best GROUP BY k HAVING count(*) = 1)
SELECT source, (SELECT count(*) FROM personal p WHERE p.source = best.source) AS n_rows,
       count(*) AS n_keys, count(*) FILTER (score = 100) AS n_certain,
       count(*) FILTER (k IN (FROM sole)) AS n_sole,
       count(*) FILTER (dod IS NOT NULL AND master_dod IS NOT NULL) AS n_checked,
       count(*) FILTER (dod::DATE = master_dod::DATE) / nullif(n_checked, 0) AS agreement
FROM best LEFT JOIN status USING (k) GROUP BY source
"""

SOURCE_OVERLAP = f"""
WITH {DELIVERED_CTE},
firsts AS (
    SELECT k, source, min(arrived_at) AS seen, count(*) OVER (PARTITION BY source) AS n_keys
    FROM delivered WHERE k <> {PLACEHOLDER_SSN} GROUP BY k, source)
SELECT a.source AS source_a, b.source AS source_b, count(*) AS n_shared,
       n_shared / (a.n_keys + b.n_keys - n_shared) AS jaccard,
       count(*) FILTER (a.seen < b.seen) AS n_a_first,
       count(*) FILTER (b.seen < a.seen) AS n_b_first
FROM firsts a JOIN firsts b ON a.k = b.k AND a.source < b.source
GROUP BY a.source, b.source, a.n_keys, b.n_keys
"""

SOURCE_DATE_ERRORS = f"""
WITH {REPORTS_CTE}, {status()},
claims AS (
    SELECT DISTINCT k, source, dod::DATE AS a, master_dod::DATE AS b
    FROM reports JOIN status USING (k)
    WHERE k <> {PLACEHOLDER_SSN} AND dod IS NOT NULL AND master_dod IS NOT NULL),
counted AS (
    SELECT source,
           CASE WHEN a = b THEN 'none' WHEN abs(a - b) = 1 THEN 'off_by_one'
                WHEN strftime(a, '%m%d') = strftime(b, '%m%d') THEN 'wrong_year'
                WHEN strftime(a, '%Y%m%d') = strftime(b, '%Y%d%m') THEN 'day_month_swapped'
                WHEN last_day(a) = last_day(b) AND day(a) IN (1, 15) THEN 'filler_day'
                WHEN abs(a - b) <= 7 THEN 'within_a_week' ELSE 'other' END AS error,
           count(*) AS n_claims
    FROM claims GROUP BY ALL)
SELECT *, n_claims / sum(n_claims) OVER (PARTITION BY source) AS share FROM counted
"""

TIME_TO_ENTRY = f"""
WITH {DELIVERED_CTE}, {status()},
firsts AS (
    FROM delivered
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY turn, {BEST_REPORT_ORDER}) = 1),
cases AS (
    SELECT {route("arrived_at")} AS route, coalesce(first_entered <= {AS_OF}, false) AS entered,
           if(entered, first_entered, {AS_OF})::DATE - arrived_at::DATE AS waited
    FROM firsts JOIN status USING (k)
    WHERE arrived_at <= {AS_OF} AND (first_entered IS NULL OR first_entered >= arrived_at)),
steps AS (
    SELECT route, CAST(step AS INT) AS days_waited, count(*) AS n_waiting,
           count(*) FILTER (entered AND waited = step) AS n_entered
    FROM (SELECT DISTINCT route, waited AS step FROM cases) JOIN cases USING (route)
    WHERE waited >= step GROUP BY ALL)
SELECT *, 1 - product(1 - n_entered / n_waiting) OVER (PARTITION BY route ORDER BY days_waited)
          AS share_entered
FROM steps WHERE n_entered > 0
"""
