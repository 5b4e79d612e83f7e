"""DuckDB reference SQL for ``estimates.py``: expected results or ground truth for the estimates."""

from feedrecon.queries.terms_sql import (
    DELIVERED_CTE,
    PLACEHOLDER_SSN,
    REPORTS_CTE,
    RUN_CTE,
    status,
    within_days,
)

_LABELS_CTE = """labels AS (
    SELECT row_id, first(confirmed ORDER BY decided_at DESC, confirmed DESC) AS label
    FROM review_verdicts WHERE confirmed IS NOT NULL GROUP BY row_id)"""


def _voting_round_cte(number: int) -> str:
    return f"""winners_{number} AS (
    SELECT k, d AS winner FROM claims JOIN weights_{number - 1} USING (source) GROUP BY k, d
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY sum(weight) DESC, d) = 1),
weights_{number} AS MATERIALIZED (
    SELECT source, count(*) AS n_claims, count(*) FILTER (d = winner) AS n_winning,
           CAST(1000 * (n_winning + 1) // (n_claims + 2) AS INT) AS weight
    FROM claims JOIN winners_{number} USING (k) GROUP BY source)"""


SOURCE_RELIABILITY = f"""
WITH {REPORTS_CTE},
all_claims AS (
    SELECT DISTINCT k, source, dod::DATE AS d FROM reports
    WHERE k <> {PLACEHOLDER_SSN} AND dod IS NOT NULL),
claims AS MATERIALIZED (FROM all_claims QUALIFY count(DISTINCT source) OVER (PARTITION BY k) >= 2),
weights_0 AS (SELECT DISTINCT source, 1000 AS weight FROM claims),
{", ".join(map(_voting_round_cte, range(1, 11)))}
FROM weights_10
"""

# Isotonic regression via the max-min formula: the fitted value at a score is the maximum over
# starts <= score of the minimum over ends >= score of the mean label in [start, end].
SCORE_CALIBRATION = f"""
WITH {REPORTS_CTE}, {_LABELS_CTE},
points AS (
    SELECT score, count(*) AS n, count(*) FILTER (label = 1) AS yes
    FROM reports JOIN labels USING (row_id) WHERE score BETWEEN 0 AND 100 GROUP BY score),
spans AS (
    SELECT a.score AS low, b.score AS high, sum(b.yes) OVER w / sum(b.n) OVER w AS mean
    FROM points a JOIN points b ON a.score <= b.score
    WINDOW w AS (PARTITION BY a.score ORDER BY b.score)),
least_means AS (
    SELECT high AS score, min(mean) OVER (PARTITION BY low ORDER BY high DESC) AS mean FROM spans)
SELECT score AS q_factor, n AS n_labelled, yes AS n_confirmed, max(mean) AS probability
FROM points JOIN least_means USING (score) GROUP BY ALL
"""

SAFE_SCORE_LIMITS = f"""
WITH {RUN_CTE}, {_LABELS_CTE},
judged AS (
    SELECT source, floor(score)::INT AS s, count(*) AS n, count(*) FILTER (label = 1) AS yes
    FROM reports JOIN labels USING (row_id)
    WHERE k <> {PLACEHOLDER_SSN} AND score >= 0 AND score < 100 GROUP BY ALL),
queue AS (
    SELECT source, floor(score)::INT AS s FROM outcomes
    WHERE outcome = 'not_entered' AND k <> {PLACEHOLDER_SSN} AND score >= 0 AND score < 100
      AND {within_days(365)}),
spans AS (
    SELECT source, a.s AS low, b.s AS high, sum(n) OVER w AS n, sum(yes) OVER w AS yes
    FROM (SELECT source, s FROM judged UNION FROM queue) a JOIN judged b USING (source)
    WHERE a.s <= b.s WINDOW w AS (PARTITION BY source, a.s ORDER BY b.s)),
bands AS (
    SELECT source, low, max(n)::BIGINT AS n, max(yes)::BIGINT AS yes, max(yes) / max(n) AS p,
           min(high) = low AS is_judged, 1.645::DOUBLE AS z
    FROM spans WHERE high < low + 10 GROUP BY source, low)
SELECT source, low AS min_score,
       (SELECT count(*) FROM queue q WHERE q.source = b.source AND s >= low) AS n_cases_saved,
       n AS n_labelled, yes AS n_confirmed,
       (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
       AS least_rate
FROM bands b
WHERE is_judged AND least_rate >= 0.9
  AND NOT EXISTS (FROM spans o WHERE o.source = b.source AND o.low = b.low AND 10 * o.yes < 9 * o.n)
  AND NOT EXISTS (FROM bands o WHERE o.source = b.source AND o.low > b.low AND 10 * o.yes < 9 * o.n)
QUALIFY row_number() OVER (PARTITION BY source ORDER BY low) = 1
"""

UNREPORTED_DEATHS_ESTIMATE = f"""
WITH {DELIVERED_CTE},
firsts AS (
    SELECT strftime(dod, '%Y-%m') AS death_month, year(dod) * 12 + month(dod) - 24251 AS m,
           year(arrived_at) * 12 + month(arrived_at) - 24251 AS a
    FROM delivered WHERE k <> {PLACEHOLDER_SSN} AND dod IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY arrived_at, row_id) = 1),
kept AS (FROM firsts WHERE 0 <= m AND m <= a AND a <= 6),
factors AS (
    SELECT d, coalesce(count(*) FILTER (a - m <= d + 1)
                       / nullif(count(*) FILTER (a - m <= d), 0), 1) AS f
    FROM range(6) t(d) LEFT JOIN kept ON m <= 5 - d GROUP BY d)
SELECT death_month, count(*) AS n_reported,
       count(*) * coalesce((SELECT product(f) FROM factors WHERE d >= 6 - m), 1) AS expected
FROM kept GROUP BY death_month, m
"""

TRUE_DISTINCT_PERSONS = f"""
WITH {DELIVERED_CTE},
keyed AS (SELECT k, source AS s, strftime(arrived_at, '%Y-%m') AS m FROM delivered WHERE k <> '')
SELECT ['source_month', 'source', 'month', 'total'][grouping(s, m) + 1] AS level,
       coalesce(s, 'ALL') AS source, coalesce(m, 'ALL') AS arrival_month,
       count(*) AS n_rows, count(DISTINCT k) AS n_keys
FROM keyed GROUP BY CUBE (s, m) HAVING count(*) > 0
"""

TRUE_REPORTING_LAGS = f"""
WITH {DELIVERED_CTE}
SELECT source, list_sort(list(arrived_at::DATE - dod::DATE)) AS lags
FROM delivered WHERE dod IS NOT NULL GROUP BY source
"""

TRUE_KEY_COUNTS = f"""
WITH {REPORTS_CTE}
SELECT file_id, k AS ss, CAST(sum(count(*)) OVER (PARTITION BY file_id) AS BIGINT) AS n_rows,
       count(*) AS n
FROM reports WHERE k IS NOT NULL GROUP BY file_id, k
"""

TRUE_ENTERED_KEYS = f"""
WITH {REPORTS_CTE}, {status()}
SELECT DISTINCT k AS ss, first_entered IS NOT NULL AS entered
FROM reports LEFT JOIN status USING (k) WHERE k IS NOT NULL
"""

TRUE_FILE_OVERLAP = f"""
WITH {DELIVERED_CTE},
sets AS (SELECT file_id, list(DISTINCT k) AS keys FROM delivered WHERE k <> '' GROUP BY file_id)
SELECT a.file_id AS file_a, b.file_id AS file_b,
       len(list_intersect(a.keys, b.keys)) / len(list_distinct(a.keys || b.keys)) AS jaccard
FROM sets a JOIN sets b ON a.file_id < b.file_id
"""

LATER_UNCERTAIN_REPORTS = f"""
WITH {DELIVERED_CTE}, {_LABELS_CTE}
SELECT row_id, k AS ss, score, label FROM delivered LEFT JOIN labels USING (row_id)
WHERE k IS NOT NULL AND score IS DISTINCT FROM 100 AND arrived_at >= TIMESTAMP '2021-04-01'
"""
