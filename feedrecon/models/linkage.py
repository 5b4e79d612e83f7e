"""Unsupervised probabilistic record linkage between reports and master records.

Implements Fellegi and Sunter, "A Theory for Record Linkage" (1969). The weight of a field's
agreement level is the log ratio of its rate among true matches (``m``) to its rate among
non-matches (``u``). ``u`` is estimated from random pairs, and ``m`` is fitted by
expectation-maximisation (EM) to the counts of the candidates' agreement patterns. There are only
1,024 such patterns, regardless of table size.

The same blocking rule applies at every scale. A record is a candidate if it has the report's SSN,
either verbatim or reduced to digits; or its birth date and one of its names; or both names and a
close SSN or birth date. All other same-name records fall into a few agreement patterns, so they are
counted instead of paired.

Identities are serialized to one short ``text`` column and compared where the search pairs them, so
neither the many blocking keys of same-name records nor the pairs are shuffled for comparison.
Non-matches share a name and birth date by chance, so the pair count grows quadratically with table
size. Pairs are therefore pre-aggregated in the task that finds them: by pattern for fitting, and by
report and pattern for linking.
"""

import json
import logging
import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrecon.functions.agreement import (
    CLOSE,
    MAX_EDIT_DISTANCES,
    DIFFERENT,
    FIELDS,
    AGREEMENT_LEVELS,
    SAME,
    agreement,
    build_master_identity,
    build_report_identity,
)
from feedrecon.functions.fields import KEY_WIDTH, compute_once, holds, pad_key
from feedrecon.operators.crowds import pre_aggregate, search_groups
from feedrecon.operators.joins import skew_join
from feedrecon.operators.ordering import with_position
from feedrecon.session import run_concurrently
from feedrecon.sources.storage import materialize
from feedrecon.sources.tables import create_local_df

log = logging.getLogger(__name__)

# Inclusive (start, end) spans of a yyyy-MM-dd date. A single wrong digit falls within one span, so
# the rest of the string still matches.
_DATE_SPANS = [(1, 3), (4, 4), (6, 7), (9, 9), (10, 10)]

# All possible agreement patterns. Rows refer to a pattern by its index in this list.
PATTERNS = list(product(AGREEMENT_LEVELS, repeat=len(FIELDS)))

# Field delimiter and escape sequences for serialized identities. None of them contains a digit.
_SEPARATOR = "|"
_ESCAPES = [("~", "~a"), (_SEPARATOR, "~b")]

_INITIAL_MATCH_RATES = {SAME: 0.9, CLOSE: 0.05, DIFFERENT: 0.05}

# The possible agreement levels for non-missing values. Gender has no close level.
_WEIGHTED_FIELD_LEVELS = [
    (field, level)
    for field, level in product(FIELDS, _INITIAL_MATCH_RATES)
    if level != CLOSE or MAX_EDIT_DISTANCES[field]
]

# EM has converged once no rate changes by more than this.
_EM_TOLERANCE = 1e-9
_MAX_EM_STEPS = 1_000

PatternCounts = dict[tuple[str, ...], float]
AgreementRates = dict[tuple[str, str], float]


@dataclass(frozen=True)
class Weights:
    """``m`` and ``u`` probabilities by field and level, and the prior odds that a pair matches."""

    m: AgreementRates
    u: AgreementRates
    prior_odds: float

    def bits(self, field: str, level: str) -> float:
        """Return the match weight of an agreement level in bits, or 0 for a missing value."""
        key = field, level
        return math.log2(self.m[key] / self.u[key]) if key in self.m else 0.0

    def probability(self, pattern: tuple[str, ...]) -> float:
        """Return the match probability of a pair with this agreement pattern."""
        odds = self.prior_odds * 2 ** sum(map(self.bits, FIELDS, pattern))
        return odds / (1 + odds)

    def total(self) -> Column:
        """Return the sum of :meth:`bits` over the agreement levels of a row's ``pattern``."""
        totals = json.dumps(
            [sum(map(self.bits, FIELDS, pattern)) for pattern in PATTERNS]
        )
        return F.from_json(F.lit(totals), "array<double>")[F.col("pattern")]


def _estimate_rates(pattern_counts: PatternCounts) -> AgreementRates:
    """Estimate each level's rate among a field's non-missing values, smoothed to avoid zeros."""
    level_counts = Counter(dict.fromkeys(_WEIGHTED_FIELD_LEVELS, 0.5))
    for pattern, count in pattern_counts.items():
        for field_and_level in zip(FIELDS, pattern):
            level_counts[field_and_level] += count
    return {
        (field, level): level_counts[field, level]
        / sum(level_counts[field, other] for other in _INITIAL_MATCH_RATES)
        for field, level in _WEIGHTED_FIELD_LEVELS
    }


def fit_weights(
    candidates: PatternCounts, random_pairs: PatternCounts, n_pairs: int, n_reports: int
) -> Weights:
    """Fit the weights to pattern counts with EM. Of all ``n_pairs``, only candidates can match."""
    u = _estimate_rates(random_pairs)
    m = {(field, level): _INITIAL_MATCH_RATES[level] for field, level in u}
    weights = Weights(m, u, n_reports / 2 / max(n_pairs, 1))
    for _ in range(_MAX_EM_STEPS):
        matches = {
            pattern: n * weights.probability(pattern)
            for pattern, n in candidates.items()
        }
        n_matches, previous_m = sum(matches.values()), weights.m
        weights = Weights(
            _estimate_rates(matches), u, (n_matches + 0.5) / (n_pairs - n_matches + 0.5)
        )
        if all(
            abs(weights.m[key] - previous_m[key]) <= _EM_TOLERANCE for key in previous_m
        ):
            break
    else:
        log.warning(
            "The linkage weights have not converged after %d steps", _MAX_EM_STEPS
        )
    return weights


def _pattern_index() -> Column:
    """Compare ``reported`` with ``recorded`` and return the pattern's index in :data:`PATTERNS`."""
    level_indices = agreement(
        "reported", "recorded", range(len(AGREEMENT_LEVELS))
    ).values()
    return reduce(lambda acc, index: acc * len(AGREEMENT_LEVELS) + index, level_indices)


def _serialize_identity(identity_col: str) -> Column:
    """Serialize an identity to one delimited string, which is smaller to shuffle than five fields."""

    def escape(value: Column) -> Column:
        for char, escape_seq in _ESCAPES:
            value = F.replace(value, F.lit(char), F.lit(escape_seq))
        return F.coalesce(value, F.lit(""))

    values = (escape(F.col(identity_col)[field]) for field in FIELDS)
    return F.concat_ws(_SEPARATOR, *values).alias("text")


def _extract_escaped_field(field: str, text: str = "text") -> Column:
    """Extract a serialized identity's field without unescaping, which suffices to test equality."""
    prefix = F.substring_index(text, _SEPARATOR, FIELDS.index(field) + 1)
    value = F.substring_index(prefix, _SEPARATOR, -1)
    return F.when(value != "", value)


def _extract_field(field: str, text: str = "text") -> Column:
    """Extract and unescape one field from the output of :func:`_serialize_identity`."""
    value = _extract_escaped_field(field, text)
    for char, escape_seq in reversed(_ESCAPES):
        value = F.replace(value, F.lit(escape_seq), F.lit(char))
    return value


def _deserialize_pairs(pairs: DataFrame) -> DataFrame:
    """Add the ``reported`` and ``recorded`` structs, parsed from ``probe`` and ``member``."""
    for identity_col, text in (("reported", "probe"), ("recorded", "member")):
        fields = F.struct(
            *(_extract_field(field, text).alias(field) for field in FIELDS)
        )
        pairs = pairs.withColumn(identity_col, compute_once(fields))
    return pairs


def _hash_report_identity(get_field: Callable[[str], Column]) -> Column:
    """Hash a reported identity into a surrogate key to avoid shuffling its serialized text."""
    return F.xxhash64(*(F.coalesce(get_field(name), F.lit("")) for name in FIELDS))


def _normalize_number(number: Column) -> Column:
    """Reduce an SSN to its padded digits, if it has any. Identical raw values remain equal."""
    return F.coalesce(pad_key(F.regexp_replace(number, "[^0-9]", "")), number)


def _blocking_key(label: str, *values: Column) -> Column:
    """Hash the values into a blocking key, or return null if any of them is null."""
    joined = F.concat(F.lit(label), *(F.concat(F.lit("\0"), value) for value in values))
    return F.when(joined.isNotNull(), F.xxhash64(joined))


def _number_deletion_variants(number: Column) -> list[list[Column]]:
    """Return every variant of an SSN's first ``KEY_WIDTH`` characters with two of them deleted.

    No SSN is shorter than that, and each edit needs at most one deletion on either side. Close SSNs
    therefore share a variant regardless of length, even if one is a prefix of the other.
    """
    characters = [
        F.substring(number, position, 1) for position in range(1, KEY_WIDTH + 1)
    ]
    return list(
        map(list, combinations(characters, KEY_WIDTH - MAX_EDIT_DISTANCES["number"]))
    )


def _full_name_key(text: str = "text") -> Column:
    return _blocking_key(
        "", _extract_escaped_field("last", text), _extract_escaped_field("first", text)
    )


def _with_same_name_keys(df: DataFrame) -> DataFrame:
    """Add the blocking ``keys`` shared by same-name identities with close SSNs or birth dates.

    Other same-name records with the same gender and missing fields have the same match weight, so
    they are grouped into one ``kind``.
    """
    name_key = F.col("group")
    number = F.col("number")
    birth_date = F.col("born")
    number_variants = [[_normalize_number(number)], *_number_deletion_variants(number)]
    number_keys = F.array(
        *(F.xxhash64(name_key, *variant) for variant in number_variants)
    )
    masked_dates = (
        F.overlay(birth_date, F.lit("?" * (end - start + 1)), start)
        for start, end in _DATE_SPANS
    )
    date_keys = F.transform(
        F.array(*masked_dates), lambda date: F.xxhash64(name_key, F.lit("born"), date)
    )
    fields = F.struct(
        *(_extract_field(field).alias(field) for field in ("number", "born", "gender"))
    )
    return df.select("*", F.inline(F.array(fields))).select(
        *df.columns,
        F.xxhash64("gender", number.isNull(), birth_date.isNull()).alias("kind"),
        F.concat(
            F.when(number.isNull(), F.array()).otherwise(number_keys),
            F.when(birth_date.isNull(), F.array()).otherwise(date_keys),
        ).alias("keys"),
    )


def _with_number_key(df: DataFrame) -> DataFrame:
    return df.withColumn("keys", F.array("group"))


def _with_name_keys(df: DataFrame) -> DataFrame:
    """Add the blocking ``keys`` that combine the birth date with the last or first name."""
    birth_date = _extract_escaped_field("born")
    keys = (
        _blocking_key(name, _extract_escaped_field(name), birth_date)
        for name in ("last", "first")
    )
    return df.withColumn("keys", F.array_compact(F.array(*keys)))


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    """Reduce each pair to its IDs, agreement pattern and counts.

    ``person`` is null if the person has only one record.
    """
    return _deserialize_pairs(pairs).select(
        _hash_report_identity(F.col("reported").getField).alias("report_no"),
        F.col("id").alias("rec_no"),
        F.when(F.col("mark"), F.xxhash64("recorded.number")).alias("person"),
        _pattern_index().alias("pattern"),
        "stands_for",
        "crowd",
        F.lit(1).cast("long").alias("n_pairs"),
    )


def _find_candidate_pairs(
    reported: DataFrame, recorded: DataFrame, n_rows: int
) -> DataFrame:
    """Return candidate pairs and their ``pattern``, each from the first blocking pass to find it.

    Same-name records that match no blocking key compete as a group instead of being paired one by
    one. The first record of each ``kind`` wins the tie and represents the group, whose size is
    ``stands_for``. A group split across tasks yields one row per part, and ``crowd`` is set only on
    those rows.
    """

    def extract_number(text: str = "text") -> Column:
        return _normalize_number(_extract_escaped_field("number", text))

    search = partial(search_groups, reported, recorded, n_rows)
    names_differ = ~holds(_full_name_key("probe") == _full_name_key("member"))
    numbers_differ = ~holds(extract_number("probe") == extract_number("member"))
    by_number = search(_blocking_key("", extract_number()), _with_number_key).filter(
        names_differ
    )
    by_birth_date = search(
        _blocking_key("", _extract_escaped_field("born")), _with_name_keys
    )
    by_name = search(_full_name_key(), _with_same_name_keys)
    return _compare_pairs(
        by_name.union(by_number).union(
            by_birth_date.filter(names_differ & numbers_differ)
        )
    )


def _collapse_candidates(candidates: DataFrame) -> DataFrame:
    """Pre-aggregate candidates by report and pattern, breaking ties by the lowest ``rec_no``.

    Records with a ``person`` stay separate, since only each person's best record competes.
    """
    df = candidates.withColumn("apart", F.when(F.isnotnull("person"), F.col("rec_no")))
    measures = {"rec_no": "min", "stands_for": "sum", "n_pairs": "sum"}
    return pre_aggregate(df, measures).drop("apart")


def _merge_candidate_groups(candidates: DataFrame) -> DataFrame:
    """Merge the parts of each split group (``crowd``) of materialized candidates into one row."""
    first_record = F.min(F.struct("rec_no", "person", "pattern")).alias("first")
    merged = (
        candidates.dropna(subset="crowd")
        .groupBy("report_no", "crowd")
        .agg(first_record, F.sum("stands_for").alias("stands_for"))
        .select("report_no", "first.*", "stands_for")
    )
    return candidates.filter(F.isnull("crowd")).select(merged.columns).union(merged)


def _count_candidate_pairs(candidates: DataFrame) -> DataFrame:
    """Count ``n_pairs`` for the candidates' patterns in one pass. A split group is one pair."""
    is_partial = F.isnotnull("crowd")
    group_key = (
        F.when(is_partial, F.col("report_no"))
        .otherwise(F.col("pattern"))
        .alias("tally")
    )
    return candidates.groupBy("crowd", group_key).agg(
        F.min_by("pattern", "rec_no").alias("pattern"),
        F.when(is_partial, 1).otherwise(F.sum("n_pairs")).alias("n_pairs"),
    )


def _with_hash_position(df: DataFrame, salt: str, key: Column) -> DataFrame:
    """Materialize the rows with a ``position`` column ordered by a salted hash of ``key``."""
    return with_position(df, [F.xxhash64(F.lit(salt), key), key])


def _distinct_reports(report_identities: DataFrame) -> DataFrame:
    """Return the serialized ``text`` of each distinct reported identity."""
    serialized = report_identities.select(_serialize_identity("reported")).distinct()
    return _with_hash_position(
        serialized, "report_no", _hash_report_identity(_extract_field)
    )


def _distinct_records(master: DataFrame) -> DataFrame:
    """Deduplicate master identities by ``text``, keeping the lowest ``rec_no`` as ``id``.

    ``mark`` is set if the SSN has more than one distinct identity.
    """
    records = master.select(
        "rec_no", compute_once(build_master_identity()).alias("recorded")
    ).select("rec_no", "recorded.number", _serialize_identity("recorded"))
    shared_numbers = (
        records.groupBy("number")
        .agg((F.min(F.xxhash64("text")) != F.max(F.xxhash64("text"))).alias("mark"))
        .filter("mark")
    )
    deduplicated = (
        skew_join(records, shared_numbers, ["number"], "left", "rec_no")
        .groupBy("text", "mark")
        .agg(F.min("rec_no").alias("id"))
    )
    return _with_hash_position(deduplicated, "rec_no", F.col("id"))


def _sample_random_pairs(
    reported: DataFrame, recorded: DataFrame, n_buckets: int
) -> DataFrame:
    """Return the ``pattern`` of pseudo-random pairs that cover every report and every record.

    Both sides are assigned round-robin to ``n_buckets``, the row count of the smaller side.
    """

    def assign_buckets(df: DataFrame, text: str) -> DataFrame:
        return df.select(F.col("position") % max(n_buckets, 1), "text").toDF(
            "seat", text
        )

    pairs = assign_buckets(reported, "probe").join(
        assign_buckets(recorded, "member"), "seat"
    )
    return _deserialize_pairs(pairs).select(
        _pattern_index().alias("pattern"), F.lit(1).alias("n_pairs")
    )


def _count_patterns(pairs: DataFrame) -> PatternCounts:
    counts = pairs.groupBy("pattern").sum("n_pairs").collect()
    return {PATTERNS[index]: n for index, n in sorted(counts)}


class RecordLinkage:
    """Fits the :attr:`weights` on the candidate :attr:`pairs` of distinct identities.

    The candidate data needed by :meth:`links` is materialized during fitting. ``weights_only``
    skips this, so calling :meth:`links` then has to repeat the candidate search.
    """

    def __init__(
        self, reports: DataFrame, master: DataFrame, weights_only: bool = False
    ):
        self._spark = reports.sparkSession
        report_identities = reports.select(
            "row_id", compute_once(build_report_identity()).alias("reported")
        )
        self._reports = report_identities.select(
            "row_id",
            _hash_report_identity(F.col("reported").getField).alias("report_no"),
        )
        reported, recorded = run_concurrently(
            self._spark,
            [
                lambda: _distinct_reports(report_identities),
                lambda: _distinct_records(master),
            ],
        )
        n_reported, n_recorded = run_concurrently(
            self._spark, [reported.count, recorded.count]
        )
        n_buckets = min(n_reported, n_recorded)
        self._found = _find_candidate_pairs(reported, recorded, n_reported + n_recorded)
        candidates, random_pairs = run_concurrently(
            self._spark,
            [
                lambda: _count_patterns(
                    _count_candidate_pairs(
                        self._found if weights_only else self._rivals
                    )
                ),
                lambda: _count_patterns(
                    _sample_random_pairs(reported, recorded, n_buckets)
                ),
            ],
        )
        self.weights = fit_weights(
            candidates, random_pairs, n_reported * n_recorded, n_reported
        )

    @cached_property
    def pairs(self) -> DataFrame:
        """The individual candidate pairs, for inspection. Computed and materialized on first use."""
        return _merge_candidate_groups(materialize(self._found))

    @cached_property
    def _rivals(self) -> DataFrame:
        return materialize(_collapse_candidates(self._found))

    def weight_table(self) -> DataFrame:
        """Return the fitted ``m``, ``u`` and weight in bits for each field and agreement level."""
        m, u = self.weights.m, self.weights.u
        rows = [(*key, m[key], u[key], self.weights.bits(*key)) for key in m]
        return create_local_df(
            self._spark,
            rows,
            "field string, level string, m double, u double, weight double",
        )

    def links(self) -> DataFrame:
        """Return each report's best ``rec_no``, with its ``match_weight`` and ``probability``.

        Different persons compete for a report, but records with the same SSN do not. A report
        with no candidates gets a null ``rec_no`` and probability 0.
        """
        odds = self.weights.prior_odds * F.pow(2.0, "best.match_weight")
        total_odds = F.sum(odds * F.col("best.stands_for"))
        rank_key = F.struct(
            "match_weight", F.bitwise_not("rec_no"), "rec_no", "stands_for"
        )
        scored = _merge_candidate_groups(self._rivals).withColumn(
            "match_weight", self.weights.total()
        )
        best_per_person = (
            scored.dropna(subset="person")
            .groupBy("report_no", "person")
            .agg(F.max(rank_key).alias("best"))
        )
        best_matches = (
            scored.filter(F.isnull("person"))
            .select("report_no", rank_key.alias("best"))
            .union(best_per_person.drop("person"))
            .groupBy("report_no")
            .agg(F.max("best").alias("best"), total_odds.alias("all_odds"))
            .withColumn("probability", odds / (1 + F.col("all_odds")))
        )
        return (
            skew_join(self._reports, best_matches, ["report_no"], "left", "row_id")
            .select("row_id", "best.rec_no", "best.match_weight", "probability")
            .fillna(0.0, "probability")
        )
