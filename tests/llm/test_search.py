"""Tests for top-k search against a brute-force Python reference."""

import math
from collections import Counter
from random import Random

import pytest

from feedrecon.llm.search import quantize_vectors, find_top_matches
from feedrecon.sources.tables import create_local_df
from tests.comparison import physical_plan, collect_sorted
from tests.llm.corpus import with_conflicting_columns


def make_sparse_vectors(spark, rows):
    schema = "id long, terms array<long>, weights array<long>"
    return with_conflicting_columns(create_local_df(spark, rows, schema))


def brute_force_top_k(queries, candidates, k, skip_own_id=True):
    def sum_by_term(terms, weights):
        vector = Counter()
        for term, weight in zip(terms, weights, strict=True):
            vector[term] += weight
        return vector

    matches = []
    for query_id, *query in sorted(queries):
        scores = {
            candidate_id: sum(
                sum_by_term(*query)[term] * weight
                for term, weight in sum_by_term(*vector).items()
            )
            for candidate_id, *vector in candidates
            if candidate_id != query_id or not skip_own_id
        }
        ranked = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), n) for n, score in scores.items()
        )
        matches += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(ranked[:k], start=1)
        ]
    return matches


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("n_terms", "largest"), [(6, 3), (400, 3), (6, 10**8), (6, 10**12)]
)
def test_top_k_matches_brute_force_across_tiles(spark, n_terms, largest):
    rng = Random(n_terms)

    def random_vector():
        terms = rng.choices(range(n_terms), k=rng.randrange(8))
        return terms, [rng.randint(-largest, largest) for _ in terms]

    shared_vector = random_vector()
    rows = [
        (n - 50, *(shared_vector if n % 3 == 0 else random_vector()))
        for n in range(200)
    ]
    matches_df = find_top_matches(
        make_sparse_vectors(spark, rows[::4]),
        make_sparse_vectors(spark, rows),
        4,
        tile_entries=120,
    )
    assert collect_sorted(matches_df) == brute_force_top_k(rows[::4], rows, 4)
    assert not any(
        operator in physical_plan(matches_df) for operator in ("Broadcast", "Cartesian")
    )


def test_handles_invalid_rows_duplicate_ids_and_empty_inputs(spark):
    valid_rows = [(1, [0], [-2]), (2, [0, 9], [3, 1]), (3, [], [])]
    invalid_rows = [
        (None, [0], [9]),
        (4, None, None),
        (5, [0], [None]),
        (6, [0, 1], [9]),
    ]
    vectors_df = make_sparse_vectors(
        spark, [*valid_rows, *invalid_rows, valid_rows[0], (2, [1], [1])]
    )
    matches_df = find_top_matches(vectors_df, vectors_df, 9, skip_own_id=False)
    assert collect_sorted(matches_df) == brute_force_top_k(
        valid_rows, valid_rows, 9, skip_own_id=False
    )
    assert find_top_matches(vectors_df, vectors_df.limit(0), 1).isEmpty()
    assert find_top_matches(vectors_df.limit(0), vectors_df, 1).isEmpty()


def test_quantization_rounds_down_and_drops_invalid_vectors(spark):
    vectors = [
        [0.5, 0.001, -0.001],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
    ]
    dense_df = create_local_df(
        spark, enumerate(vectors), "vec_id long, embedding array<float>"
    )
    quantized_df = quantize_vectors(with_conflicting_columns(dense_df), 256)
    assert collect_sorted(quantized_df) == [(0, [0, 2], [128, -1]), (1, [], [])]
