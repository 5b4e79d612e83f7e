"""Edge cases and boundary values for the column functions."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from feedrecon.functions import fields, periods, routing
from feedrecon.rules import Rules
from feedrecon.sources.tables import create_local_df

AS_OF = datetime(2021, 6, 15)


def evaluate_expression(spark, expression, values, data_type="string"):
    return dict(
        create_local_df(spark, zip(values), f"x {data_type}")
        .select("x", expression)
        .collect()
    )


def test_keys_are_padded_but_never_truncated_or_trimmed(spark):
    expected = {
        "1234": "000001234",
        "123456789": "123456789",
        "1234567890": "1234567890",
        " 12": "000000 12",
        " ": "00000000 ",
        "": None,
        None: None,
    }
    assert evaluate_expression(spark, fields.pad_key("x"), expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_score_accepts_only_plain_decimals(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {"100": 100.0, " 100.0 ": 100.0, "+7.25": 7.25, "-1": -1.0}
    expected |= dict.fromkeys(
        ["NaN", "Infinity", "1e2", "9.", ".9", "9d", "90\n", "\t9", "٣", ""]
    )
    assert evaluate_expression(spark, fields.parse_score("x"), expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_valid_dates_in_supported_formats(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = dict.fromkeys(
        ["5/1/2021", "05/01/2021", "20210501", " 2021-05-01 "], datetime(2021, 5, 1)
    )
    expected["2/29/2020"] = datetime(2020, 2, 29)
    expected["2021-05-01T23:59:59"] = datetime(2021, 5, 1, 23, 59, 59)
    # This timestamp falls in a DST gap in the session time zone.
    expected["2021-03-14 02:30:00"] = datetime(2021, 3, 14, 2, 30)
    invalid = [
        *(
            "2/29/2021",
            "4/31/2021",
            "13/1/2021",
            "0/1/2021",
            "5/0/2021",
            "5/1/21",
            "1/1/0000",
        ),
        *("20211301", "2021051", "2021-5-1", "2021-05", "2021", "2021-05-01 24:00:00"),
        *(
            "2021-05-01 10:00",
            "2021-05-01T10:00:00Z",
            "2021-05-01\n",
            "today",
            "",
            None,
        ),
        *("\n2021-05-01", "\t5/1/2021", "20210501 10:00:00", "2021-0501", "--", "$1"),
    ]
    expected |= dict.fromkeys(invalid)
    assert evaluate_expression(spark, fields.parse_date("x"), expected) == expected
    expected_dates = {text: value and value.date() for text, value in expected.items()}
    assert (
        evaluate_expression(spark, fields.parse_day("x"), expected_dates)
        == expected_dates
    )


def test_extra_date_formats(spark):
    parsed = evaluate_expression(
        spark, fields.parse_date("x", ["d.M.yyyy"]), ["3.5.2021", "3/5/2021", "?"]
    )
    assert parsed == {
        "3.5.2021": datetime(2021, 5, 3),
        "3/5/2021": datetime(2021, 3, 5),
        "?": None,
    }


def test_strict_parsing_raises_on_malformed_dates_but_not_blanks(spark):
    strict_expr = fields.parse_date("x", strict=True)
    assert evaluate_expression(spark, strict_expr, [" ", None]) == {
        " ": None,
        None: None,
    }
    with pytest.raises(SparkRuntimeException, match="Unreadable date: junk"):
        evaluate_expression(spark, strict_expr, ["junk"])


def test_sources_and_names_are_uppercased_and_trimmed_of_spaces_only(spark):
    sources = {" obit ": "OBIT", "  ": "UNKNOWN", None: "UNKNOWN"}
    names = {" Muñoz ": "MUÑOZ", "\tde la": "\tDE LA", " ": None}
    assert evaluate_expression(spark, fields.normalize_source("x"), sources) == sources
    assert evaluate_expression(spark, fields.clean_name("x"), names) == names


def test_month_parsing_is_consistent_between_spark_and_python(spark):
    valid = {"05/2021": "202105", " 5/2021 ": "202105", "12/1999": "199912"}
    invalid = [
        "00/2021",
        "13/2021",
        "005/2021",
        "05/21",
        "%/2021",
        "05 / 2021",
        "05/2021\n",
        "",
    ]
    tokens = evaluate_expression(spark, periods.month_token("x"), [*valid, *invalid])
    assert tokens == valid | dict.fromkeys(invalid)
    assert {text: f"{periods.parse_month(text):%Y%m}" for text in valid} == valid
    for text in invalid:
        with pytest.raises(ValueError, match="MM/YYYY"):
            periods.parse_month(text)


def test_period_labels_use_the_calendar_year(spark):
    days = [datetime(2020, month, 28, 23) for month in range(1, 13)]
    labels = evaluate_expression(
        spark, F.array(*periods.period_labels("x").values()), days, "timestamp_ntz"
    )
    assert labels[days[-1]] == ["2020/Dec-20", "Dec-28", "12-28-2020", "202012"]
    for day in days:
        assert labels[day][:2] == [periods.month_folder(day), periods.report_name(day)]
    assert periods.month_folder(date(2009, 1, 1)) == "2009/Jan-09"


def test_lookback_cutoff_preserves_time_of_day(spark):
    cutoff = periods.lookback_cutoff(datetime(2021, 3, 14, 9, 30), timedelta(days=1))
    assert spark.range(1).select(cutoff).first()[0] == datetime(2021, 3, 13, 9, 30)


@pytest.mark.parametrize(
    ("score", "age", "expected"),
    [
        (100.0, timedelta(days=10), (True, False, "eligible")),
        (100.0, timedelta(days=-364), (True, False, "eligible")),
        (100.0, timedelta(days=365), (True, True, "eligible")),
        (100.0, timedelta(days=365, seconds=1), (False, True, "review")),
        (100.0, None, (False, False, "unrouted")),
        (99.5, timedelta(days=10), (False, True, "review")),
        (110.0, timedelta(days=10), (False, True, "review")),
        (None, None, (False, True, "review")),
    ],
)
def test_routes_by_score_and_age(spark, score, age, expected):
    row = (score, age and AS_OF - age)
    report = create_local_df(spark, [row], "q_factor double, f_dod timestamp_ntz")
    routing_cols = (
        routing.is_eligible(AS_OF),
        routing.needs_review(AS_OF),
        routing.route(AS_OF),
    )
    assert tuple(report.select(*routing_cols).first()) == expected


def test_routing_uses_configured_thresholds(spark):
    rows = [(95.0, AS_OF - timedelta(days=days)) for days in (30, 31)]
    reports = create_local_df(spark, rows, "q_factor double, f_dod timestamp_ntz")
    rules = Rules(certain_score=95, max_age=timedelta(days=30))
    assert reports.select(routing.route(AS_OF, rules)).collect() == [
        ("eligible",),
        ("review",),
    ]
