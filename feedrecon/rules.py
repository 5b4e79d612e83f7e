"""Reconciliation business rules, with constants for routes and outcomes."""

from dataclasses import asdict, dataclass
from datetime import timedelta

# Routes: how a person's best report should be handled.
ELIGIBLE = "eligible"
REVIEW = "review"
UNROUTED = "unrouted"
REJECTED = "rejected"

# Outcomes: the result of processing a report. An unrouted report keeps UNROUTED as its outcome.
AUTO_ENTERED = "auto_entered"
ALREADY_ENTERED = "already_entered"
NOT_ENTERED = "not_entered"
FAILED = "failed"
ENTERED_NO_DATE = "entered_no_date"

REPORTED_OUTCOMES = (AUTO_ENTERED, ALREADY_ENTERED, NOT_ENTERED, FAILED)
OUTCOMES = (*REPORTED_OUTCOMES, ENTERED_NO_DATE, UNROUTED)

# Reasons for rejecting a line of a delivery.
KEYLESS = "keyless"
MALFORMED = "malformed"
REFUSED = "refused"

_DURATION_FIELDS = ("max_age", "audit_lookback")


@dataclass(frozen=True)
class Rules:
    """Settings that control which deaths are entered automatically and how runs are reported.

    Attributes:
        certain_score: The match score required for automatic entry.
        max_age: Maximum time between a death and the run time, in either direction, for
            automatic entry.
        audit_lookback: Lookback window for the audit of recently entered deaths.
        extra_date_formats: Fallback Spark date patterns to try when no default format matches.
        strict_dates: Refuse a delivery if the death date of a best report cannot be parsed.
        always_publish: Publish a report even if nothing was entered automatically.
        feed_name: The source feed name recorded on entries.
        user_name: The user that automatic entries are recorded under.
    """

    certain_score: float = 100.0
    max_age: timedelta = timedelta(days=365)
    audit_lookback: timedelta = timedelta(days=1)
    extra_date_formats: tuple[str, ...] = ()
    strict_dates: bool = False
    always_publish: bool = False
    feed_name: str = "death_audit"
    user_name: str = "AutoScript"

    def as_note(self) -> dict:
        """Serialize the rules to a JSON-compatible dict."""
        return asdict(self) | {
            name: getattr(self, name).total_seconds() for name in _DURATION_FIELDS
        }

    @classmethod
    def from_note(cls, data: dict) -> "Rules":
        """Deserialize rules from a dict produced by :meth:`as_note`."""
        durations = {name: timedelta(seconds=data[name]) for name in _DURATION_FIELDS}
        return cls(
            **data
            | durations
            | {"extra_date_formats": tuple(data["extra_date_formats"])}
        )


DEFAULT_RULES = Rules()
