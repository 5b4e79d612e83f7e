"""Shared DuckDB SQL expressions and CTEs that define the domain terms."""

AS_OF = "TIMESTAMP '2021-06-15 00:00:00'"
PLACEHOLDER_SSN = "'999999999'"
BEST_REPORT_ORDER = "score DESC NULLS LAST, row_id"


def key(expr: str) -> str:
    """Return SQL that zero-pads an SSN to nine characters; null if it is null or empty."""
    return f"CASE WHEN length({expr}) >= 9 THEN {expr} ELSE lpad(nullif({expr}, ''), 9, '0') END"


def blank(expr: str) -> str:
    """Return SQL that checks whether a string is null, empty or only spaces."""
    return f"(coalesce(trim({expr}, ' '), '') = '')"


def clean(expr: str) -> str:
    """Return SQL that trims and uppercases a string; null if it is blank."""
    return f"nullif(upper(trim({expr}, ' ')), '')"


def score(expr: str) -> str:
    """Return SQL that casts a string to a double; null unless it is a plain decimal."""
    return rf"""CASE WHEN regexp_full_match(trim({expr}, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
        THEN CAST(trim({expr}, ' ') AS DOUBLE) END"""


def date(expr: str) -> str:
    """Return SQL that parses a timestamp; null for unsupported formats and invalid dates."""
    trimmed = f"trim({expr}, ' ')"
    formats_by_pattern = {
        "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}": "%m/%d/%Y",
        "[0-9]{8}": "%Y%m%d",
        "[0-9]{4}-[0-9]{2}-[0-9]{2}": "%Y-%m-%d",
        "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}": "%Y-%m-%d %H:%M:%S",
        "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}": "%Y-%m-%dT%H:%M:%S",
    }
    branches = " ".join(
        f"WHEN regexp_full_match({trimmed}, '{pattern}') THEN try_strptime({trimmed}, '{fmt}')"
        for pattern, fmt in formats_by_pattern.items()
    )
    return (
        f"CASE WHEN regexp_matches({trimmed}, '^0000|/0000$') THEN NULL {branches} END"
    )


def within_days(days: object, as_of: str = AS_OF) -> str:
    """Return SQL that checks whether ``dod`` is at most ``days`` days before or after ``as_of``."""
    return f"abs(epoch_us({as_of}) - epoch_us(dod)) <= {days} * 86400000000"


def route(as_of: str = AS_OF) -> str:
    """Return SQL that derives a report's route from its ``score`` and ``dod``."""
    return f"""CASE WHEN score = 100 AND {within_days(365, as_of)} THEN 'eligible'
        WHEN score = 100 AND dod IS NULL THEN 'unrouted' ELSE 'review' END"""


def status(master_table: str = "person_records") -> str:
    """Return the ``status`` CTE, which aggregates the master's records by SSN."""
    return f"""status AS (
    SELECT ssn AS k, count(*) AS n_records, min(entered_date) AS first_entered,
           min(died) FILTER (entered_date IS NOT NULL) AS master_dod
    FROM {master_table} WHERE ssn IS NOT NULL GROUP BY ssn)"""


# The outcome of a routed report that is joined to `status`.
OUTCOME_EXPR = """CASE WHEN route = 'unrouted' THEN 'unrouted'
    WHEN master_dod IS NOT NULL THEN 'already_entered'
    WHEN first_entered IS NOT NULL THEN 'entered_no_date'
    WHEN route = 'review' THEN 'not_entered'
    WHEN n_records > 0 THEN 'auto_entered' ELSE 'failed' END"""

# `reports`: every raw report with its join key `k` and its parsed values.
REPORTS_CTE = f"""reports AS (
    SELECT *, {key("ss")} AS k, {score("q_factor")} AS score, {date("f_dod")} AS dod,
           {date("db")} AS dob, coalesce({clean("src")}, 'UNKNOWN') AS source
    FROM audit_rows)"""

# `files`: the deliveries, with `turn` as their sequence number in arrival order.
FILES_CTE = """files AS (
    SELECT *, row_number() OVER (ORDER BY arrived_at, file_id) AS turn
    FROM audit_files WHERE contains(filename, 'death_audit') AND ends_with(filename, '.csv'))"""

DEDUPLICATE_BY_FILENAME = (
    "QUALIFY row_number() OVER (PARTITION BY filename ORDER BY turn) = 1"
)

# `delivered`: reports joined to their delivery files.
DELIVERED_CTE = f"{REPORTS_CTE}, {FILES_CTE}, delivered AS (FROM reports JOIN files USING (file_id))"

# `file_best`: each person's best report in each delivery.
FILE_BEST_CTE = f"""{DELIVERED_CTE}, file_best AS (
    FROM delivered WHERE k IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, k ORDER BY {BEST_REPORT_ORDER}) = 1)"""

# `best`: each person's best report overall, with its route.
BEST_CTE = f"""{REPORTS_CTE}, best AS (
    SELECT *, {route()} AS route FROM reports WHERE k IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY {BEST_REPORT_ORDER}) = 1)"""

# A run over all reports as one feed: its `outcomes`, `pending` entries and `updated` master.
RUN_CTE = f"""{BEST_CTE}, {status()},
outcomes AS (SELECT *, {OUTCOME_EXPR} AS outcome FROM best LEFT JOIN status USING (k)),
pending AS (FROM outcomes WHERE route = 'eligible' AND first_entered IS NULL),
updated AS (
    SELECT rec_no, ssn, if(k IS NULL, died, dod) AS died,
           if(k IS NULL, entered_date, {AS_OF}) AS entered_date, inactive_file_date,
           k IS NOT NULL AS changed
    FROM person_records LEFT JOIN pending ON k = ssn)"""


def sequential_outcomes_cte(best_sql: str, master_table: str = "person_records") -> str:
    """Return the ``writes`` and ``outcomes`` CTEs for feeds processed sequentially.

    ``best_sql`` must select each feed's best reports, including ``turn`` and ``as_of``.
    """
    return f"""{status(master_table)},
routed AS (SELECT *, {route("as_of")} AS route FROM ({best_sql})),
writes AS (
    SELECT k, turn, file_id, dod, as_of FROM routed JOIN status USING (k)
    WHERE route = 'eligible' AND first_entered IS NULL
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY turn) = 1),
met AS (
    SELECT r.*, s.n_records, coalesce(s.master_dod, w.dod) AS master_dod,
           coalesce(s.first_entered, w.as_of) AS first_entered
    FROM routed r LEFT JOIN status s ON s.k = r.k
    LEFT JOIN writes w ON w.k = r.k AND w.turn < r.turn),
outcomes AS (SELECT *, {OUTCOME_EXPR} AS outcome FROM met)"""


def sequential_runs_cte(
    file_filter: str, as_of: str, master_table: str = "person_records"
) -> str:
    """Return CTEs that sequentially process the files matching ``file_filter``.

    ``taken`` holds the selected files, and ``writes`` and ``outcomes`` hold their results.
    """
    best_sql = f"SELECT *, {as_of} AS as_of FROM file_best WHERE file_id IN (SELECT file_id FROM taken)"
    return f"""{FILE_BEST_CTE},
taken AS (FROM files WHERE {file_filter} {DEDUPLICATE_BY_FILENAME}),
{sequential_outcomes_cte(best_sql, master_table)}"""
