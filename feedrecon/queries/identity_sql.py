"""DuckDB reference SQL for the queries in ``identity.py`` that have exact results."""

from feedrecon.queries.terms_sql import PLACEHOLDER_SSN, REPORTS_CTE, RUN_CTE, clean


def _capped_edit_distance(a: str, b: str) -> str:
    """Return SQL for edit distance capped at 2. DuckDB's built-in counts bytes, not characters."""
    return f"""CASE WHEN {a} = {b} THEN 0
        WHEN len([i FOR i IN range(1, greatest(length({a}), length({b})) + 1)
                  IF left({a}, i - 1) = left({b}, i - 1)
                     AND (substr({a}, i + 1) IN (substr({b}, i), substr({b}, i + 1))
                          OR substr({a}, i) = substr({b}, i + 1))]) > 0 THEN 1
        ELSE 2 END"""


IDENTITY_CHECK_BEFORE_ENTRY = f"""
WITH {RUN_CTE}
SELECT rec_no, k AS ss, row_id, {clean("ln")} = {clean("last_name")} AS same_last,
       {clean("fn")} = {clean("first_name")} AS same_first, dob::DATE = born::DATE AS same_birth,
       if(NOT same_last, 1, 0) + if(NOT same_first, 1, 0) + if(NOT same_birth, 1, 0) >= 2 AS suspect
FROM pending JOIN person_records ON ssn = k
"""

NEAR_KEY_CANDIDATES = f"""
WITH {RUN_CTE},
pairs AS (
    SELECT *, [i FOR i IN range(1, length(k) + 1) IF k[i] <> ssn[i]] AS d
    FROM outcomes JOIN person_records ON born::DATE = dob::DATE AND length(ssn) = length(k)
    WHERE n_records IS NULL)
SELECT k AS ss, rec_no, ssn, if(len(d) = 1, 'substitution', 'swap') AS kind,
       coalesce({clean("ln")} = {clean("last_name")}, false) AS same_last
FROM pairs
WHERE len(d) = 1
   OR (len(d) = 2 AND d[2] = d[1] + 1 AND k[d[1]] = ssn[d[2]] AND k[d[2]] = ssn[d[1]])
"""

LINK_KEYLESS_REPORTS = f"""
WITH {REPORTS_CTE},
pairs AS (
    SELECT row_id, rec_no, {clean("ln")} AS l1, {clean("last_name")} AS l2,
           {clean("fn")} AS f1, {clean("first_name")} AS f2
    FROM reports JOIN person_records ON born::DATE = dob::DATE
    WHERE k IS NULL OR k = {PLACEHOLDER_SSN}),
measured AS (
    SELECT *, {_capped_edit_distance("l1", "l2")} + {_capped_edit_distance("f1", "f2")} AS d FROM pairs)
SELECT row_id, first(rec_no ORDER BY d, rec_no) AS rec_no, min(d) AS distance,
       count(*) AS n_candidates
FROM measured WHERE d <= 1 GROUP BY row_id
"""

DEATHS_UNDER_OTHER_NUMBERS = f"""
WITH named AS (
    SELECT *, {clean("last_name")} AS l, {clean("first_name")} AS f,
           nullif(born::DATE, DATE '1900-01-01') AS b
    FROM person_records)
SELECT o.rec_no, o.ssn, min(d.rec_no) AS twin_rec_no, first(d.ssn ORDER BY d.rec_no) AS twin_ssn,
       first(d.died ORDER BY d.rec_no) AS died, count(*) AS n_twins
FROM named o JOIN named d USING (l, f, b)
WHERE d.died IS NOT NULL AND d.entered_date IS NOT NULL AND o.entered_date IS NULL
  AND NOT EXISTS (FROM named e WHERE e.ssn = o.ssn AND e.entered_date IS NOT NULL)
GROUP BY o.rec_no, o.ssn
"""

REPORT_CLUSTERS = f"""
WITH RECURSIVE {REPORTS_CTE},
named AS (
    SELECT row_id, nullif(k, {PLACEHOLDER_SSN}) AS k, {clean("ln")} AS l, {clean("fn")} AS f,
           dob::DATE AS b
    FROM reports),
led AS (
    SELECT row_id, k, if(k IS NULL, NULL, min(row_id) OVER (PARTITION BY k)) AS by_key,
           if(l IS NULL OR f IS NULL OR b IS NULL, NULL,
              min(row_id) OVER (PARTITION BY l, f, b)) AS by_name,
           coalesce(by_key, by_name, row_id) AS node
    FROM named),
edges(a, b) AS (SELECT by_key, by_name FROM led UNION SELECT by_name, by_key FROM led),
reach(node, origin) AS (
    SELECT a, a FROM edges
    UNION SELECT b, origin FROM reach JOIN edges ON a = node WHERE origin < b),
labelled AS (
    SELECT row_id, k, coalesce(origin, node) AS cluster_id
    FROM led LEFT JOIN (SELECT node, min(origin) AS origin FROM reach GROUP BY node) USING (node)),
sizes AS (
    SELECT cluster_id, count(*) AS n_rows, count(DISTINCT k) AS n_keys FROM labelled GROUP BY ALL)
SELECT row_id, cluster_id, n_rows, n_keys FROM labelled JOIN sizes USING (cluster_id)
"""
