"""Tests for SimHash fingerprints and Hamming search against brute-force references."""

import re
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from feedrecon.llm.hamming import find_hamming_links
from feedrecon.llm.pigeonhole import optimize_thresholds, plan_search
from feedrecon.llm.simhash import drop_near_duplicates, group_near_duplicates, simhash
from feedrecon.operators import sizes
from feedrecon.sources.tables import create_local_df
from tests.comparison import physical_plan, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


def to_signed_int64(bits):
    return int.from_bytes(bits.to_bytes(8), signed=True)


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowercased)
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum((2 * sum(h >> n & 1 for h in hashes) > len(hashes)) << n for n in range(64))
    )


def reference_connected_components(nodes, links):
    components = {node: {node} for node in nodes}
    for a, b in links:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def brute_force_clusters(fingerprints, max_distance):
    pairs = combinations(fingerprints.items(), 2)
    links = [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, links)


def make_fingerprint_df(spark, fingerprints):
    return create_local_df(
        spark, fingerprints.items(), "node long, fingerprint long"
    ).coalesce(2)


def generate_skewed_fingerprints():
    """Generate fingerprint chains, flipping 1-7 bits per step; a third start from the same 40-bit prefix."""
    rng, fingerprints = Random(0), set()
    for chain in range(150):
        bits = rng.getrandbits(64 if chain % 3 else 24)
        for _ in range(4):
            bits ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
            fingerprints.add(to_signed_int64(bits))
    return dict(enumerate(fingerprints))


@pytest.mark.parametrize("number", range(len(EDGE_CASE_TEXTS)))
def test_simhash_matches_reference(number):
    assert simhash((EDGE_CASE_TEXTS[number] or "").encode()) == reference_simhash(
        EDGE_CASE_TEXTS[number]
    )


def test_thresholds_minimize_cost_under_sum_constraint():
    costs = np.random.default_rng(0).random((3, 6, 40)).cumsum(axis=1)
    for row, thresholds in enumerate(optimize_thresholds(costs).T):
        feasible = [
            candidate
            for candidate in product(range(-1, 5), repeat=3)
            if sum(candidate) == 2
        ]
        total_costs = [
            costs[range(3), np.add(candidate, 1), row].sum() for candidate in feasible
        ]
        assert tuple(thresholds) == feasible[np.argmin(total_costs)]


def test_plan_groups_correlated_bits_into_skipped_partition(spark):
    rng = Random(1)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 4))
    values = [
        to_signed_int64(
            rng.getrandbits(64) & ~correlated_mask | correlated_mask * (n % 2)
        )
        for n in range(2_000)
    ]
    plan = plan_search(
        make_fingerprint_df(spark, dict(enumerate(values))), distance=4, parts=4
    )
    assert sorted(plan.partitions[0]) == list(range(0, 64, 4))
    assert sorted(sum(plan.partitions, [])) == list(range(64))
    thresholds = plan.thresholds(np.array(values))
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 1).all()


@pytest.mark.parametrize(
    ("distance", "parts", "tile_rows", "broadcast"),
    [(4, None, 10_000, True), (4, 3, 60, False), (6, 4, 200, True), (1, 5, 200, True)],
)
def test_connected_components_match_brute_force(
    spark, monkeypatch, distance, parts, tile_rows, broadcast
):
    monkeypatch.setattr(
        sizes, "MAX_BROADCAST_BYTES", sizes.MAX_BROADCAST_BYTES * broadcast
    )
    fingerprints = generate_skewed_fingerprints()
    links = find_hamming_links(
        make_fingerprint_df(spark, fingerprints), distance, parts, tile_rows
    ).collect()
    assert reference_connected_components(fingerprints, links) == brute_force_clusters(
        fingerprints, distance
    )


def test_dense_cluster_is_connected_with_few_links(spark):
    cluster = dict(enumerate(range(2**10)))
    links = find_hamming_links(make_fingerprint_df(spark, cluster), 4).collect()
    assert set(reference_connected_components(cluster, links).values()) == {0} and len(
        links
    ) < 5 * len(cluster)


def test_groups_exact_and_near_duplicates(spark):
    texts = [generate_text(n % 20, 400) + " added" * (n // 20) for n in range(100)] + [
        generate_text(3, 400)
    ] * 50
    fingerprints = {n: simhash(text.encode()) for n, text in enumerate(texts)}
    clusters = brute_force_clusters(fingerprints, 4)
    grouped_df = group_near_duplicates(documents(spark, list(enumerate(texts))))
    assert collect_sorted(grouped_df) == [
        (n, fingerprints[n], clusters[n]) for n in fingerprints
    ]
    assert 20 <= len(set(clusters.values())) < 30 < len(set(fingerprints.values()))


def test_grouping_handles_duplicate_ids_with_different_texts(spark):
    doc_seeds = [(1, 0), (2, 1), (5, 0), (5, 1), (7, 2), (7, 3), (8, 3)]
    docs_df = documents(
        spark, [(doc_id, generate_text(seed, 80)) for doc_id, seed in doc_seeds]
    )
    actual = collect_sorted(group_near_duplicates(docs_df), "doc_id", "component_id")
    assert actual == [(1, 1), (2, 2), (5, 1), (5, 2), (7, 7), (7, 7), (8, 7)]


@pytest.mark.usefixtures("as_if_large")
def test_skewed_id_is_salted_and_deduplicated(spark, monkeypatch):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 0)
    distinct_rows = [(n, generate_text(n, 30)) for n in range(20)]
    docs_df = with_conflicting_columns(
        documents(spark, distinct_rows + [distinct_rows[7]] * 5_000)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert "SPARK_PARTITION_ID" in physical_plan(deduplicated_df).upper()
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted(deduplicated_df, "doc_id", "text") == distinct_rows


def test_handles_edge_case_documents_and_empty_input(odd_docs, no_docs):
    fingerprints = [
        (n, simhash((text or "").encode())) for n, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    clusters = brute_force_clusters(
        {n: fingerprint for n, fingerprint in fingerprints if n is not None}, 4
    )
    expected = [(n, fingerprint, clusters.get(n)) for n, fingerprint in fingerprints]
    assert collect_sorted(group_near_duplicates(odd_docs)) == sort_rows(expected)

    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert collect_sorted(deduplicated_df, "doc_id") == sort_rows(
        zip({None, *clusters.values()})
    )
    assert group_near_duplicates(no_docs).isEmpty()
