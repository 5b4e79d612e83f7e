"""Test analytical queries on small synthetic datasets against hand-computed results."""

from datetime import date, datetime

import pytest

from feedrecon.queries.catalog import catalog
from tests.comparison import collect_sorted
from tests.invented import write_tables

A, B, C, D, E, G = (f"90000000{digit}" for digit in range(1, 7))
PLACEHOLDER_SSN = "999999999"


def may_datetime(day, hour=0):
    return datetime(2021, 5, day, hour)


def files(*arrival_times):
    return [
        (file_id, "f", f"death_audit_{file_id}.csv", ts, ts)
        for file_id, ts in enumerate(arrival_times)
    ]


def reports(*rows):
    """Build report rows from file ID, SSN and optional date of death, source and score."""
    return [
        (row_id, file_id, ssn, *[None] * 4, *rest)
        for row_id, (file_id, ssn, *rest) in enumerate(rows)
    ]


def add_row_numbers(*rows):
    return [(row_number, *row) for row_number, row in enumerate(rows)]


@pytest.fixture
def result(spark, tmp_path):
    return lambda name, **tables: collect_sorted(
        catalog()[name](spark, write_tables(tmp_path, **tables))
    )


def test_correction_is_attributed_to_clerk_who_changed_date(result):
    calls_by_ssn = {
        A: [(may_datetime(1), "X"), (may_datetime(2), "x "), (may_datetime(2), "Y")],
        B: [
            (None, "Y"),
            (may_datetime(1), "Z"),
            (may_datetime(1), "Y"),
            (may_datetime(3), "Z"),
        ],
        C: [(None, None)],
    }
    calls = add_row_numbers(
        *(
            (ssn, died, may_datetime(10, hour), may_datetime(11), clerk)
            for ssn, person_calls in calls_by_ssn.items()
            for hour, (died, clerk) in enumerate(person_calls)
        )
    )
    assert result("clerk_correction_rates", clerk_entries=calls + calls[:1]) == [
        ("UNKNOWN", 1, 1, 0, 0, None),
        ("X", 2, 0, 1, 0, 0.5),
        ("Y", 3, 1, 1, 1, 0.5),
        ("Z", 2, 0, 1, 0, 0.5),
    ]


def test_time_to_entry_right_censors_open_cases(result):
    """D arrived 5 days before the snapshot, so it is at risk on day 2 but censored by day 10."""
    entry_dates = {
        A: may_datetime(3),
        B: may_datetime(11),
        C: None,
        D: None,
        E: datetime(2021, 4, 1),
    }
    assert result(
        "time_to_entry",
        audit_files=files(may_datetime(1), datetime(2021, 6, 10)),
        audit_rows=reports(
            *((int(ssn == D), ssn, "4/1/2021", "S", "90") for ssn in (*entry_dates, G))
        ),
        person_records=add_row_numbers(
            *((ssn, None, entered_at) for ssn, entered_at in entry_dates.items())
        ),
    ) == [("review", 2, 4, 1, 0.25), ("review", 10, 2, 1, 1 - 0.75 * 0.5)]


def test_classifies_each_date_error_type(result):
    death_dates = [
        "3/4/2021",
        "20210304",
        "3/5/2021",
        "3/4/2020",
        "4/3/2021",
        "3/15/2021",
        "9/9/2019",
    ]
    actual = result(
        "source_date_errors",
        audit_rows=reports(
            *((0, A, death_date, "S") for death_date in death_dates),
            (0, B, death_dates[0], "S"),
        ),
        person_records=add_row_numbers(
            (A, datetime(2021, 3, 4), may_datetime(1)), (B, may_datetime(1), None)
        ),
    )
    error_types = [
        "none",
        "off_by_one",
        "wrong_year",
        "day_month_swapped",
        "filler_day",
        "other",
    ]
    assert actual == [("S", error_type, 1, 1 / 6) for error_type in sorted(error_types)]


def test_classifies_withdrawal_effects_as_lost_delayed_or_redated(result):
    first_delivery = [(0, ssn, "4/1/2021", "S", "100") for ssn in (A, B, C, D, G)]
    second_delivery = [(1, A, "4/1/2021", "S", "99"), (1, B, "4/1/2021", "S", "100")]
    april_first = datetime(2021, 4, 1)
    assert result(
        "delivery_withdrawal_effects",
        audit_files=files(may_datetime(1), may_datetime(8)),
        audit_rows=reports(
            *first_delivery, *second_delivery, (1, C, "5/2/2021", "S", "100")
        ),
        person_records_prior=add_row_numbers(
            (A,), (B,), (C,), (D, april_first, april_first)
        ),
    ) == [
        (0, A, april_first, None, None, "lost"),
        (0, B, april_first, 1, april_first, "delayed"),
        (0, C, april_first, 1, may_datetime(2), "redated"),
    ]


def test_matches_open_record_to_entered_death_by_name_and_birth_date(result):
    birth_date = datetime(1940, 1, 2)
    records = add_row_numbers(
        (A, may_datetime(1), may_datetime(2), None, "Alder", "Ann", birth_date),
        (B, may_datetime(3), may_datetime(4), None, "ALDER", "ann", birth_date),
        (C, None, None, None, " alder", "Ann", birth_date.replace(hour=8)),
        (A, None, None, None, "Alder", "Ann", birth_date),
        (D, None, None, None, "Alder", "Ann", datetime(1940, 1, 3)),
    )
    assert result("deaths_under_other_numbers", person_records=records) == [
        (2, C, 0, A, may_datetime(1), 2)
    ]


def test_projects_recent_months_from_historical_development_factors(result):
    """Counts grow from 2 to 3 in the first month of lag, and March's from 2 to 3 in the second."""
    file_month_pairs = [(0, 3), (1, 3), (2, 3), (1, 4), (2, 5), (2, 5)]
    rows = [
        (file_id, str(ssn), f"{month}/1/2021")
        for ssn, (file_id, month) in enumerate(file_month_pairs)
    ]
    assert result(
        "unreported_deaths_estimate",
        audit_files=files(
            datetime(2021, 3, 20), datetime(2021, 4, 20), may_datetime(20)
        ),
        audit_rows=reports(
            *rows, (2, "0", "5/1/2021"), (2, PLACEHOLDER_SSN, "5/1/2021")
        ),
    ) == [("2021-03", 3, 3.0), ("2021-04", 1, 1.5), ("2021-05", 2, 2 * 1.5 * 1.5)]


def test_outvoted_source_loses_ties_after_reweighting(result):
    """Z initially wins the tie for C with the earlier date, then loses once its weight drops."""
    claims = [(ssn, "5/2/2021", source) for ssn in (A, B) for source in "XY"]
    claims += [(ssn, "5/1/2021", "Z") for ssn in (A, B, C, D)] + [
        (C, "5/2/2021", "X")
    ] * 2
    assert result(
        "source_reliability", audit_rows=reports(*((0, *claim) for claim in claims))
    ) == [
        ("X", 3, 3, 800),
        ("Y", 2, 2, 750),
        ("Z", 3, 0, 200),
    ]


def test_entry_provenance_ignores_later_events(result):
    calls = [
        (A, may_datetime(1), may_datetime(9)),
        (A, may_datetime(1), may_datetime(10)),
        (B, may_datetime(1), may_datetime(11)),
        (C, may_datetime(2), may_datetime(9)),
    ]
    feed_rows = [
        (0, A, "100"),
        (0, B, "100"),
        (0, B, "100"),
        (0, C, "99"),
        (1, C, "100"),
    ]
    assert result(
        "trace_entered_deaths",
        person_records=add_row_numbers(
            *((ssn, may_datetime(1), may_datetime(10)) for ssn in (A, B, C)),
            (D, None, may_datetime(10)),
        ),
        clerk_entries=add_row_numbers(*calls),
        audit_files=files(may_datetime(10), may_datetime(11)),
        audit_rows=reports(
            *(
                (file_id, ssn, "5/1/2021", "S", score)
                for file_id, ssn, score in feed_rows
            )
        ),
    ) == [(0, "clerk", 1, 0), (1, "feed", None, 1), (2, "unexplained", None, None)]


def test_backlog_cases_open_on_arrival_and_close_on_entry(result):
    daily_rows = result(
        "backlog_by_day",
        audit_files=files(datetime(2020, 10, 1), may_datetime(2, 6), may_datetime(3)),
        audit_rows=reports((0, A), (1, B), (2, B), (1, C), (1, D), (1, G)),
        person_records=add_row_numbers(
            (A,),
            (B, None, may_datetime(4)),
            (C, None, may_datetime(2, 6)),
            (D, None, may_datetime(2)),
        ),
    )
    assert len(daily_rows) == 226 and daily_rows[0] == (date(2020, 11, 1), 0, 0, 1)
    early_may = [
        counts
        for day, *counts in daily_rows
        if date(2021, 5, 1) <= day <= date(2021, 5, 4)
    ]
    assert early_may == [[0, 0, 1], [2, 1, 2], [0, 0, 2], [0, 1, 1]]


def test_assigns_each_review_case_outcome(result):
    ssn_verdicts = [
        (A, 1),
        (B, 0),
        (C, 0),
        (D, 1),
        (E, 1),
        (G, 1),
        (PLACEHOLDER_SSN, 1),
    ]
    verdicts = [
        (row_id, may_datetime(9), verdict)
        for row_id, (_, verdict) in enumerate(ssn_verdicts)
    ]
    assert result(
        "settle_review_cases",
        audit_rows=reports(
            *((0, ssn, None if ssn == E else "5/1/2021") for ssn, _ in ssn_verdicts)
        ),
        review_verdicts=[
            *verdicts,
            (0, may_datetime(9), 0),
            (1, may_datetime(8), 1),
            (1, may_datetime(10), None),
        ],
        person_records=add_row_numbers(
            (A,),
            (A,),
            (B,),
            (C, may_datetime(2), may_datetime(3)),
            (D, None, may_datetime(3)),
            (E,),
        ),
    ) == [
        (A, 0, 1, may_datetime(1), "written", may_datetime(1), 2),
        (B, 1, 0, may_datetime(1), "dismissed", None, 0),
        (C, 2, 0, may_datetime(1), "contested", may_datetime(2), 0),
        (D, 3, 1, may_datetime(1), "already_entered", None, 0),
        (E, 4, 1, None, "no_date", None, 0),
        (G, 5, 1, may_datetime(1), "failed", None, 0),
    ]
