"""Evaluate the trained models on held-out data. All person records built here are synthetic."""

import random
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feedrecon.functions.agreement import (
    FIELDS,
    agreement,
    build_master_identity,
    build_report_identity,
)
from feedrecon.models import confirmation
from feedrecon.models.delivery_norms import (
    MIN_HISTORY,
    DeliveryAnomalyDetector,
    detect_anomalies,
    profiles,
)
from feedrecon.models.linkage import PATTERNS, RecordLinkage
from feedrecon.models.verdicts import compute_safe_thresholds
from feedrecon.plans.deliveries import deliveries
from feedrecon.plans.feed import get_routed_reports
from feedrecon.plans.report import build_review_queue
from feedrecon.queries import estimates, estimates_sql, identity
from feedrecon.sources.tables import read_tables
from tests.comparison import get_data_folder, physical_plan, collect_sorted, run_sql
from tests.invented import write_tables

CUTOFF = datetime(2021, 4, 1)
CROWD = 64
MODEL_TABLES = ("audit_rows", "audit_files", "review_verdicts", "person_records")


def area_under_roc(scores_and_labels):
    negatives = sorted(score for score, label in scores_and_labels if label == 0)
    positives = [score for score, label in scores_and_labels if label == 1]
    u_statistic = (
        sum(bisect_left(negatives, s) + bisect_right(negatives, s) for s in positives)
        / 2
    )
    return u_statistic / len(positives) / len(negatives)


def test_confirmation_model_outperforms_raw_score_on_holdout(spark, home):
    folder = get_data_folder("sf0.01")
    tables = read_tables(spark, folder, *MODEL_TABLES)
    predictions, metrics = confirmation.backtest(*tables, CUTOFF, home)
    holdout = run_sql(estimates_sql.LATER_UNCERTAIN_REPORTS, folder).fetchall()
    assert collect_sorted(predictions, "row_id", "ss") == sorted(
        row[:2] for row in holdout
    )

    probabilities = dict(collect_sorted(predictions, "row_id", "probability"))
    model_auc = area_under_roc(
        [(probabilities[row_id], label) for row_id, *_, label in holdout]
    )
    score_auc = area_under_roc(
        [(-1e9 if s is None else s, label) for *_, s, label in holdout]
    )
    assert all(0 <= value <= 1 for value in probabilities.values())
    assert model_auc >= 0.8 and model_auc > score_auc
    reported_auc = dict(collect_sorted(metrics, "ranked_by", "area_under_roc"))
    assert reported_auc == pytest.approx(
        {"probability": model_auc, "score": score_auc}, abs=1e-3
    )


def test_confirmation_model_ignores_holdout_labels_and_recorded_deaths(
    spark, home, odd_folder
):
    reports, listing, verdicts, master = read_tables(spark, odd_folder, *MODEL_TABLES)
    baseline, _ = confirmation.backtest(
        reports, listing, verdicts, master, CUTOFF, home / "a"
    )
    train_verdicts = verdicts.join(baseline, "row_id", "left_anti")
    identities = master.drop("died", "entered_date", "inactive_file_date")
    predictions, _ = confirmation.backtest(
        reports, listing, train_verdicts, identities, CUTOFF, home / "b"
    )
    expected = dict(collect_sorted(baseline, "row_id", "probability"))
    assert dict(collect_sorted(predictions, "row_id", "probability")) == pytest.approx(
        expected, abs=1e-6
    )


def compute_limits(spark, tmp_path, reports, entered=()):
    """Compute safe score thresholds from (ssn, date, source, score, verdict) tuples."""
    folder = write_tables(
        tmp_path,
        audit_rows=[
            (n, 1, row[0], *[None] * 4, *row[1:4]) for n, row in enumerate(reports)
        ],
        review_verdicts=[(n, CUTOFF, row[4]) for n, row in enumerate(reports)],
        person_records=[(n, ssn, CUTOFF, CUTOFF) for n, ssn in enumerate(entered)],
    )
    tables = read_tables(
        spark, folder, "audit_rows", "review_verdicts", "person_records"
    )
    return collect_sorted(compute_safe_thresholds(*tables, CUTOFF, target=0.9))


def test_safe_threshold_requires_enough_verdicts_at_the_threshold(spark, tmp_path):
    verdicts = [("MANY", "95", 1)] * 2_000 + [("MANY", "80.5", 1)] * 40
    verdicts += [("MANY", "79", n % 2) for n in range(4)]
    verdicts += [("MANY", "60", n % 2) for n in range(100)] + [("MANY", "40", 1)] * 200
    verdicts += [("FEW", "99", 1)] * 9 + [("MANY", "75", None)]
    thresholds = compute_limits(
        spark, tmp_path, [(row[0], "3/1/2021", *row) for row in verdicts]
    )
    assert thresholds == [("MANY", 80, 1, 40, 40, pytest.approx(40 / (40 + 1.645**2)))]


def test_cases_saved_counts_only_open_cases_eligible_for_auto_entry(spark, tmp_path):
    reports = [("1", "3/1/2021", "S", "90", 1)] * 40 + [
        ("2", "3/1/2021", "S", "95", None)
    ]
    for ssn, dod, score in [
        ("999999999", "3/1/2021", "95"),
        ("3", "3/1/2021", "95"),
        ("4", "3/1/2019", "95"),
        ("5", None, "95"),
        ("6", "3/1/2021", "89"),
        ("7", "3/1/2021", "95"),
        ("7", "3/1/2021", "100"),
    ]:
        reports.append((ssn, dod, "S", score, None))
    assert compute_limits(spark, tmp_path, reports, entered=["000000003"])[0][:3] == (
        "S",
        90,
        2,
    )


def test_cases_saved_is_bounded_by_review_queue_size(spark):
    table_names = ("audit_rows", "review_verdicts", "person_records")
    reports, verdicts, master = read_tables(
        spark, get_data_folder("sf0.01"), *table_names
    )
    thresholds = compute_safe_thresholds(reports, verdicts, master, CUTOFF, 0.9)
    n_saved = sum(row.n_cases_saved for row in thresholds.collect())
    assert (
        0
        < n_saved
        < build_review_queue(get_routed_reports(reports, CUTOFF), master).count()
    )


def generate_population_and_reports(seed):
    """Return records, noisy reports and each report's true rec_no (None if not in the master)."""
    rng = random.Random(seed)

    def random_name():
        return "".join(rng.choices("abdegiklmnoprstuvé", k=rng.randint(4, 8)))

    def add_noise(text, typo_rate, alphabet="xyz"):
        pos = rng.randrange(len(text))
        corrupted = text[:pos] + rng.choice(alphabet) + text[pos + 1 :]
        return rng.choices(
            [text, corrupted, None], [1 - typo_rate - 0.03, typo_rate, 0.03]
        )[0]

    last_names = [random_name() for _ in range(300)]
    first_names = [random_name() for _ in range(60)]
    persons = [
        (
            str(rng.randrange(10**8, 10**9)),
            *(rng.choice(last_names), rng.choice(first_names)),
            *(datetime(1930, 1, 1) + timedelta(rng.randrange(9000)), rng.choice("FM")),
        )
        for _ in range(1200)
    ]
    # Add skew: one group shares a full name and another shares a placeholder SSN.
    persons[:CROWD] = [
        (ssn, "smith", "jo", *rest) for ssn, _, _, *rest in persons[:CROWD]
    ]
    persons[CROWD : 2 * CROWD] = [
        ("111111111", *rest) for _, *rest in persons[CROWD : 2 * CROWD]
    ]
    records = [
        (n, p[0], None, None, None, *p[1:]) for n, p in enumerate(persons[:1000])
    ]

    reports, ground_truth = [], {}
    for row_id in range(3000):
        person_idx = rng.randrange(len(persons))
        ssn, last, first, dob, gender = persons[person_idx]
        ssn = "999999999" if rng.random() < 0.3 else add_noise(ssn, 0.05, "0123456789")
        names = add_noise(last, 0.1), add_noise(first, 0.1)
        reports.append(
            (row_id, 1, ssn, *names, add_noise(f"{dob:%Y%m%d}", 0.05, "1"), gender)
        )
        ground_truth[row_id] = person_idx if person_idx < len(records) else None
    return records, reports, ground_truth


def test_linkage_finds_true_matches_without_labels(spark, tmp_path):
    records, reports, ground_truth = generate_population_and_reports(seed=3)
    folder = write_tables(
        tmp_path, person_records=records, audit_rows=[*reports, (-1, 1)]
    )
    linkage = RecordLinkage(*read_tables(spark, folder, "audit_rows", "person_records"))
    blank_link, *links = collect_sorted(
        linkage.links(), "row_id", "rec_no", "probability"
    )
    assert blank_link == (-1, None, 0.0)
    assert [row_id for row_id, *_ in links] == list(ground_truth)

    predicted = {
        row_id: rec_no for row_id, rec_no, probability in links if probability > 0.5
    }
    true_positives = {
        row_id for row_id, rec_no in predicted.items() if rec_no == ground_truth[row_id]
    }
    matchable_ids = {
        row_id for row_id, rec_no in ground_truth.items() if rec_no is not None
    }
    skewed_ids = {
        row_id for row_id in matchable_ids if ground_truth[row_id] < 2 * CROWD
    }
    assert len(true_positives) / len(predicted) > 0.99
    assert len(true_positives) / len(matchable_ids) > 0.95
    assert len(true_positives & skewed_ids) / len(skewed_ids) > 0.9

    bits = linkage.weights.bits
    assert bits("born", "same") > bits("first", "same") > bits("gender", "same") > 0
    assert bits("last", "close") > 0 > bits("last", "different")


def test_linkage_matches_reports_with_typos_regardless_of_name_block_size(
    spark, tmp_path
):
    rng = random.Random(4)
    records, reports, _ = generate_population_and_reports(seed=3)
    start_id = 10_000
    last_names = [f"crowd of {size}" for size in (16, 17, 5_000) for _ in range(size)]
    for n, last in enumerate(last_names, start=start_id):
        ssn = str(rng.randrange(10**8, 10**9))
        dob = datetime(1920, 1, 1)
        dob += timedelta(rng.randrange(25_000))
        records.append((n, ssn, None, None, None, last, "jo", dob, "F"))
        if n < start_id + 33 or n % 10 == 0:
            corrupted_ssn = f"{ssn[:4]}{int(ssn[4]) ^ 1}{ssn[5:]}"
            corrupted_dob = f"{dob:%Y%m}{dob.day + (10 if dob.day < 19 else -10):02d}"
            reports.append((n, 1, corrupted_ssn, last, "jo", corrupted_dob, "F"))
    folder = write_tables(tmp_path, person_records=records, audit_rows=reports)
    linkage = RecordLinkage(*read_tables(spark, folder, "audit_rows", "person_records"))
    typo_links = linkage.links().filter(F.col("row_id") >= start_id).collect()
    assert len(typo_links) == 533
    assert all(
        link.rec_no == link.row_id and link.probability > 0.9 for link in typo_links
    )
    assert linkage.pairs.count() < 5 * len(reports)


def test_fuzzy_ssn_match_disambiguates_same_name_records_without_dob(spark, tmp_path):
    records, reports, _ = generate_population_and_reports(seed=3)
    # Synthetic data: two people with the same name, and corrupted variants of the second SSN.
    records += [
        (
            10_000,
            "555001111",
            None,
            None,
            None,
            "twin",
            "jo",
            datetime(1940, 2, 3),
            "F",
        ),
        (
            10_001,
            "912386407",
            None,
            None,
            None,
            "twin",
            "jo",
            datetime(1951, 7, 19),
            "F",
        ),
    ]
    ssn_variants = [
        "912-38-6407",
        "912 38 6407",
        " 912386407",
        "9123864071234",
        "9123586407",
    ]
    ssn_variants += ["91238407", "912XX6407", "812386408", "123864075"]
    reports += [
        (n, 1, ssn, "twin", "jo", None, "F")
        for n, ssn in enumerate(ssn_variants, 10_000)
    ]
    folder = write_tables(tmp_path, person_records=records, audit_rows=reports)
    links = RecordLinkage(
        *read_tables(spark, folder, "audit_rows", "person_records")
    ).links()
    assert collect_sorted(links.filter("row_id >= 10000"), "rec_no") == [
        (10_001,)
    ] * len(ssn_variants)


def test_name_block_pattern_counts_match_cross_join(spark, tmp_path):
    rng = random.Random(5)

    def random_person():
        ssn = "".join(rng.choices("1112-", k=rng.randint(8, 12)))
        dob = datetime(
            rng.choice([1940, 1941, 1952]), rng.randint(9, 12), rng.randint(8, 13)
        )
        return rng.choice([ssn, ssn, None]), rng.choice([dob, None]), rng.choice("FMU")

    persons = list(enumerate(dict.fromkeys(random_person() for _ in range(300))))
    folder = write_tables(
        tmp_path,
        person_records=[
            (n, p[0], None, None, None, "twin", "jo", *p[1:]) for n, p in persons
        ],
        audit_rows=[
            (n, 1, ssn, "twin", "jo", dob and f"{dob:%Y%m%d}", gender)
            for n, (ssn, dob, gender) in persons
        ],
    )
    reports, master = read_tables(spark, folder, "audit_rows", "person_records")
    expected_df = (
        reports.select(build_report_identity().alias("a"))
        .crossJoin(master.select("rec_no", build_master_identity().alias("b")))
        .groupBy(*agreement("a", "b").values())
        .agg(F.count("*"), F.min("rec_no"))
    )
    pairs = RecordLinkage(reports, master).pairs
    pattern_stats = (
        pairs.groupBy("pattern").agg(F.sum("stands_for"), F.min("rec_no")).collect()
    )
    assert sorted(
        (*PATTERNS[idx], *rest) for idx, *rest in pattern_stats
    ) == collect_sorted(expected_df)


def test_linkage_does_not_shuffle_after_exploding_search_keys(
    spark, tmp_path, stored_tables
):
    records, reports, _ = generate_population_and_reports(seed=3)
    folder = write_tables(tmp_path, person_records=records, audit_rows=reports)
    RecordLinkage(*read_tables(spark, folder, "audit_rows", "person_records"))
    search_plans = [
        plan for plan in map(physical_plan, stored_tables) if "overlay(" in plan
    ]
    downstream_plans = [plan.split("overlay(")[0] for plan in search_plans]
    assert downstream_plans
    assert not any("Exchange" in fragment for fragment in downstream_plans)


def test_splitting_skewed_blocks_preserves_candidate_pairs(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(6)

    # Synthetic data: corrupted SSNs, and names with characters that the identity encoding escapes.
    def random_person():
        ssn = "".join(rng.choices("1112-|", k=rng.randint(8, 10)))
        names = rng.choice(
            [("a|b", "c"), ("a", "b|c"), ("a~b", "c"), ("a|b", None), ("~", "|")]
        )
        dob = datetime(rng.choice([1940, 1952]), 9, rng.randint(9, 11))
        return rng.choice([ssn, ssn, None]), *names, rng.choice([dob, dob, None])

    folder = write_tables(
        tmp_path,
        person_records=[
            (n, (p := random_person())[0], *[None] * 3, *p[1:], "F") for n in range(200)
        ],
        audit_rows=[
            (n, 1, *(p := random_person())[:3], p[3] and f"{p[3]:%Y%m%d}")
            for n in range(200)
        ],
    )
    reports, master = read_tables(spark, folder, "audit_rows", "person_records")
    unsplit_pairs = RecordLinkage(reports, master).pairs
    digits_sql = "lpad(regexp_replace({}.number, '[^0-9]', ''), 10, '0')".format
    expected_df = (
        reports.select(build_report_identity().alias("a"))
        .crossJoin(master.select(build_master_identity().alias("b")))
        .distinct()
        .filter(
            f"{digits_sql('a')} = {digits_sql('b')} OR a.last = b.last AND a.first = b.first"
            " OR a.born = b.born AND (a.last = b.last OR a.first = b.first)"
        )
        .groupBy(*agreement("a", "b").values())
        .count()
    )
    pattern_counts = unsplit_pairs.groupBy("pattern").sum("stands_for").collect()
    assert sorted((*PATTERNS[idx], n) for idx, n in pattern_counts) == collect_sorted(
        expected_df
    )

    monkeypatch.setattr("feedrecon.operators.crowds.BLOCK_ROWS", 8)
    assert collect_sorted(RecordLinkage(reports, master).pairs) == collect_sorted(
        unsplit_pairs
    )


@pytest.mark.parametrize(
    ("query", "rows_per_person"),
    [(identity.linkage_weights, 2), (identity.learned_record_linkage, 5)],
)
def test_coincidental_candidate_pairs_are_not_materialized_individually(
    spark, tmp_path, stored_tables, query, rows_per_person
):
    # Synthetic data: distinct people who all share a first name and date of birth.
    rng, dob = random.Random(7), datetime(1940, 2, 3)
    persons = [
        (n, str(rng.randrange(10**8, 10**9)), "".join(rng.choices("abdegiklmn", k=12)))
        for n in range(200)
    ]
    folder = write_tables(
        tmp_path,
        person_records=[
            (n, ssn, *[None] * 3, last, "jo", dob, "F") for n, ssn, last in persons
        ],
        audit_rows=[
            (n, 1, ssn, last, "jo", f"{dob:%Y%m%d}", "F") for n, ssn, last in persons
        ],
    )
    assert query(spark, folder).collect()
    assert sum(table.count() for table in stored_tables) <= rows_per_person * len(
        persons
    )


def test_aggregating_candidates_preserves_weights_and_links(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(8)
    ssns = [str(rng.randrange(10**8, 10**9)) for _ in range(100)] + [None] * 20

    # Synthetic data: low-cardinality names and birth dates, and some SSNs with multiple records.
    def random_person():
        names = rng.choice(["ash", "birch", "cedar"]), rng.choice(["jo", "max"])
        dob = datetime(rng.choice([1940, 1952]), 9, rng.randint(9, 11))
        return rng.choice(ssns), *names, dob

    folder = write_tables(
        tmp_path,
        person_records=[
            (n, (p := random_person())[0], *[None] * 3, *p[1:], "F") for n in range(120)
        ],
        audit_rows=[
            (n, 1, *(p := random_person())[:3], f"{p[3]:%Y%m%d}") for n in range(40)
        ],
    )
    tables = read_tables(spark, folder, "audit_rows", "person_records")
    baseline = RecordLinkage(*tables)
    candidates_by_report, expected = {}, set()
    for pair in baseline.pairs.collect():
        bits = sum(map(baseline.weights.bits, FIELDS, PATTERNS[pair.pattern]))
        candidate = baseline.weights.prior_odds * 2**bits, -pair.rec_no, pair.stands_for
        candidates_by_person = candidates_by_report.setdefault(pair.report_no, {})
        candidates_by_person.setdefault(pair.person or pair.rec_no, []).append(
            candidate
        )
    for candidates_by_person in candidates_by_report.values():
        best = [max(candidates) for candidates in candidates_by_person.values()]
        total_odds = sum(odds * n_pairs for odds, _, n_pairs in best)
        expected.add((-max(best)[1], round(max(best)[0] / (1 + total_odds), 12)))

    monkeypatch.setattr("feedrecon.operators.crowds.BLOCK_ROWS", 8)
    for linkage in (
        baseline,
        RecordLinkage(*tables),
        RecordLinkage(*tables, weights_only=True),
    ):
        assert linkage.weights == baseline.weights
        links = collect_sorted(linkage.links(), "rec_no", "probability")
        assert {
            (rec_no, round(probability, 12)) for rec_no, probability in links
        } == expected


def test_rare_categories_are_grouped_so_proportions_sum_to_one(spark, tmp_path):
    sources = [f"junk {n}" for n in range(1_200)] + ["OBIT"] * 800
    folder = write_tables(
        tmp_path,
        audit_rows=[
            (n, 1, "1", *[None] * 5, source) for n, source in enumerate(sources)
        ],
        audit_files=[(1, "2021/Apr-21", "death_audit.csv", CUTOFF, CUTOFF)],
    )
    features = (
        profiles(*read_tables(spark, folder, "audit_rows", "audit_files"))
        .first()
        .traits
    )
    constant_features = dict.fromkeys(
        ["score missing", "date missing", "number sound"], 1.0
    )
    assert features == {
        "size": features["size"],
        "source other": 0.6,
        "source OBIT": 0.4,
        **constant_features,
    }


def test_only_anomalous_deliveries_are_held(spark):
    result_df = estimates.unusual_delivery_detection(spark, get_data_folder("sf0.01"))
    hold_reasons = dict(collect_sorted(result_df.filter("hold"), "filename", "reasons"))
    assert hold_reasons.keys() == {
        "death_audit_20210610.csv",
        "death_audit_20210611_weak.csv",
    }
    assert hold_reasons["death_audit_20210610.csv"] == "size too low"
    assert "score certain too low" in hold_reasons["death_audit_20210611_weak.csv"]


def test_anomaly_detection_uses_only_earlier_deliveries(spark, odd_folder):
    reports, listing = read_tables(spark, odd_folder, "audit_rows", "audit_files")
    earlier = listing.filter("arrived_at < TIMESTAMP_NTZ '2021-06-08'")
    partial_df, full_df = (
        detect_anomalies(profiles(reports, deliveries(files)))
        for files in (earlier, listing)
    )
    assert set(collect_sorted(partial_df)) < set(collect_sorted(full_df))
    assert (
        partial_df.filter("deviation IS NULL").count()
        == MIN_HISTORY
        < partial_df.count()
    )


def test_anomaly_detector_flags_unseen_corrupted_delivery(spark, home):
    reports, listing = read_tables(
        spark, get_data_folder("sf0.01"), "audit_rows", "audit_files"
    )
    new_file = listing.filter("filename = 'death_audit_20210405.csv'").first()
    delivery = reports.filter(F.col("file_id") == new_file.file_id)
    arrived_at = new_file.arrived_at
    assert (
        DeliveryAnomalyDetector(home / "untrained").objection(
            delivery, new_file.filename, arrived_at
        )
        is None
    )

    detector = DeliveryAnomalyDetector(home / "trained")
    detector.learn(reports, listing.filter("arrived_at < TIMESTAMP_NTZ '2021-04-01'"))
    assert detector.objection(delivery, new_file.filename, arrived_at) is None
    for column, value, reason in [
        ("q_factor", "100", "score certain too high"),
        ("f_dod", "31.12.2020", "date missing too high"),
        ("src", "novel", "source NOVEL too high"),
    ]:
        corrupted_df = delivery.withColumn(column, F.lit(value))
        assert reason in detector.objection(
            corrupted_df, "death_audit_damaged.csv", arrived_at
        )
