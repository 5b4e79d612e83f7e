"""Predicates that route a parsed report (``q_factor``, ``f_dod``) to automatic entry or manual review."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedrecon.functions.fields import holds
from feedrecon.functions.periods import event_age, span
from feedrecon.rules import DEFAULT_RULES, ELIGIBLE, REVIEW, UNROUTED, Rules


def is_certain_match(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the supplier's score indicates a certain match. Never null."""
    return F.col("q_factor").eqNullSafe(rules.certain_score)


def is_eligible(as_of: datetime | Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the report is a certain match recent enough for automatic entry. Never null."""
    return is_certain_match(rules) & holds(
        event_age("f_dod", as_of) <= span(rules.max_age)
    )


def needs_review(as_of: datetime | Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the report is an uncertain match or has reached the age limit. Never null."""
    return ~is_certain_match(rules) | holds(
        event_age("f_dod", as_of) >= span(rules.max_age)
    )


def route(as_of: datetime | Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Assign exactly one route to each report.

    At exactly the age limit, both predicates are true and automatic entry takes precedence. A
    certain match without a date satisfies neither and is labeled unrouted so that it stays visible.
    """
    return (
        F.when(is_eligible(as_of, rules), ELIGIBLE)
        .when(needs_review(as_of, rules), REVIEW)
        .otherwise(UNROUTED)
    )
