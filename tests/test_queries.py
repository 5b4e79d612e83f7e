"""Test each exact query against its reference SQL implementation."""

import importlib
import re

import pytest

from feedrecon.operators import joins, sizes
from feedrecon.queries.catalog import catalog
from tests.comparison import assert_matches_sql, get_data_folder, physical_plan

QUERIES = catalog()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), ""
        )
    )
}

# These queries use different code paths for skewed keys, tables too large to broadcast,
# or a large number of slices.
SIZE_DEPENDENT_QUERIES = (
    "clerk_channel_summary",
    "clerk_correction_rates",
    "death_date_history",
    "deaths_under_other_numbers",
    "enter_pending_deaths",
    "feed_master_matches",
    "identity_check_before_entry",
    "link_keyless_reports",
    "lookup_entered_for_feed",
    "master_with_provenance",
    "merge_clerk_entries",
    "near_key_candidates",
    "publish_report_bundle",
    "rebuild_master_from_files",
    "reconcile_refreshed_master",
    "report_clusters",
    "review_queue_aging",
    "trace_entered_deaths",
    "validate_csv_files",
    "write_clean_feeds",
)

# These queries rely on map-side aggregation per person, so skewed keys need no splitting.
PRE_AGGREGATED_QUERIES = (
    "already_entered_deaths",
    "backlog_by_day",
    "delivery_withdrawal_effects",
    "entry_payload",
    "file_outcome_history",
    "manual_review_queue",
    "newly_entered_since_snapshot",
    "outcome_rollup",
    "route_transitions",
    "source_scorecard",
    "time_to_entry",
    "verify_clerk_entries",
)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_sample_data(spark, name, stored_tables):
    folder = get_data_folder("sf0.01")
    result_df = QUERIES[name](spark, folder)
    assert_matches_sql(result_df, SQL_STATEMENTS[name], folder)
    plans = "".join(map(physical_plan, [*stored_tables, result_df]))
    for slow_operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "EvalPython",
        "InPandas",
    ):
        assert slow_operator not in plans


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_edge_cases(spark, name, odd_folder):
    assert_matches_sql(
        QUERIES[name](spark, odd_folder), SQL_STATEMENTS[name], odd_folder
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_with_skew_handling_and_broadcast_disabled(
    spark, name, odd_folder, monkeypatch
):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "PROBE_SHARE", 1.0)
    monkeypatch.setattr(joins, "MIN_PROBE_HITS", 3)
    assert_matches_sql(
        QUERIES[name](spark, odd_folder), SQL_STATEMENTS[name], odd_folder
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", PRE_AGGREGATED_QUERIES)
def test_query_pre_aggregates_before_shuffling_by_person(spark, name, odd_folder):
    plan = physical_plan(QUERIES[name](spark, odd_folder))
    shuffle_subplans = re.findall(r"(?s)(?=hashpartitioning\(ssn?#(.*?)FileScan)", plan)
    assert shuffle_subplans
    assert all(
        re.search("Aggregate|WindowGroupLimit", subplan) for subplan in shuffle_subplans
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, name, empty_folder):
    result_df = QUERIES[name](spark, empty_folder)
    if name in SQL_STATEMENTS:
        assert_matches_sql(result_df, SQL_STATEMENTS[name], empty_folder)
    elif name == "linkage_weights":
        assert {row.weight for row in result_df.collect()} == {0}
    else:
        assert result_df.isEmpty()
