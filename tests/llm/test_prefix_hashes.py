"""Test prefix hashes against direct string comparison."""

from collections import Counter
from os.path import commonprefix
from random import Random

import pytest
from pyspark.sql import functions as F

from feedrecon.llm.prefix_hashes import (
    BASES,
    PRIMES,
    MIN_PASSAGE_LENGTH,
    PrefixHashes,
    with_common_extension,
    with_fingerprints,
    with_span_equality,
)
from feedrecon.sources.tables import create_local_df
from tests.comparison import collect_sorted
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, sort_rows, generate_text


def reference_fingerprint(text):
    fields = [len(text)]
    for base, prime in zip(BASES, PRIMES, strict=True):
        hash_value = 0
        for character in reversed(text):
            hash_value = (hash_value * base + ord(character) + 1) % prime
        fields.append(hash_value)
    return "".join(f"{field:08x}" for field in fields)


def reference_coverage(left_text, right_text):
    def iter_shingles(text):
        return (
            text[start : start + MIN_PASSAGE_LENGTH]
            for start in range(len(text) - MIN_PASSAGE_LENGTH + 1)
        )

    unmatched_counts = Counter(iter_shingles(right_text))
    covered_positions = set()
    for start, shingle in enumerate(iter_shingles(left_text)):
        if unmatched_counts.get(shingle):
            unmatched_counts[shingle] -= 1
            covered_positions.update(range(start, start + MIN_PASSAGE_LENGTH))
    return len(covered_positions)


def reference_similarity(left_text, right_text):
    if left_text == right_text:
        return 1.0
    prefix_len = len(commonprefix([left_text, right_text]))
    suffix_len = len(
        commonprefix([left_text[prefix_len:][::-1], right_text[prefix_len:][::-1]])
    )
    left, right = (
        text[prefix_len : len(text) - suffix_len] for text in (left_text, right_text)
    )
    shared_len = (
        prefix_len
        + suffix_len
        + min(reference_coverage(left, right), reference_coverage(right, left))
    )
    max_len = max(len(left_text), len(right_text))
    return min(shared_len, max_len - 1) / max_len


def compute_similarities(spark, pairs):
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    pairs_df = create_local_df(spark, rows, "n int, text string, new string").coalesce(
        2
    )
    compared_df = with_fingerprints(pairs_df, others={"new": "new"})
    return [
        similarity for _, similarity in collect_sorted(compared_df, "n", "near_new")
    ]


def test_edge_case_fingerprints_match_reference(odd_docs, no_docs):
    expected = [
        (doc_id, reference_fingerprint(text or ""))
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert collect_sorted(
        with_fingerprints(odd_docs), "doc_id", "fingerprint"
    ) == sort_rows(expected)
    assert with_fingerprints(no_docs).isEmpty()


def test_no_hash_collisions_on_thue_morse_or_null_byte_strings():
    thue_morse, complement = (
        "".join(pair[n.bit_count() % 2] for n in range(4096)) for pair in ("ab", "ba")
    )
    assert (
        len(
            set(PrefixHashes([thue_morse, complement, "", "\0", "\0\0"]).fingerprints())
        )
        == 5
    )


def test_computes_common_prefix_suffix_and_similarity(spark):
    long_text = generate_text(1, 30_000)[:100_000]
    cases = [
        (long_text, long_text, 100_000, 0, 1.0),
        (long_text, f"{long_text[:50_000]}#{long_text[75_000:]}", 50_000, 25_000, 0.75),
        ("aaaa", "aa", 2, 0, 0.5),
        ("😀b", "cb", 0, 1, 0.5),
        ("a", None, 0, 0, 0.0),
        (None, "", 0, 0, 1.0),
    ]
    pairs_df = create_local_df(
        spark, [case[:2] for case in cases], "text string, new string"
    )
    compared_df = with_fingerprints(pairs_df, others={"new": "new"})
    assert collect_sorted(
        compared_df.drop("fingerprint", "new_fingerprint")
    ) == sort_rows(cases)
    is_equal = F.col("fingerprint") == F.col("new_fingerprint")
    assert compared_df.filter(is_equal != (F.col("near_new") == 1)).isEmpty()


def test_similarity_includes_text_between_scattered_edits(spark):
    text = generate_text(1, 6_000)[:20_000]
    # Synthetic test data: corrupt every 200th character and the last one.
    edited = "".join(c if n % 200 else "#" for n, c in enumerate(text))[:-1] + "#"
    variants = [
        edited,
        text[9_000:] + text[:9_000],
        text[50:1_050] * 20,
        generate_text(2, 6_000)[:20_000],
    ]
    scattered, rotated, repeated, unrelated = compute_similarities(
        spark, [(text, variant) for variant in variants]
    )
    assert scattered == pytest.approx(1 - 101 / 20_000)
    assert 0.999 < rotated < 1
    assert repeated == pytest.approx(0.05, abs=0.001)
    assert unrelated < 0.01


def test_similarity_matches_reference_for_random_edits(spark):
    rng, pairs = Random(1), []
    # Synthetic test data: texts corrupted by insertions, deletions and repeated passages.
    for _ in range(300):
        text = edited = generate_text(rng.randrange(5), rng.randrange(120))
        for _ in range(rng.randrange(8)):
            position = rng.randrange(len(edited) + 1)
            insertion = rng.choice(["", "😀", "z" * 40, text[10:70]])
            edited = (
                edited[:position] + insertion + edited[position + rng.randrange(30) :]
            )
        pairs.append(rng.sample([text, edited], 2))
    assert compute_similarities(spark, pairs) == pytest.approx(
        [reference_similarity(*pair) for pair in pairs]
    )


def test_span_equality_and_common_extension_at_random_offsets(spark):
    rng, rows, expected = Random(0), [], []
    for row_id in range(600):
        left, right = (
            "".join(rng.choices("aaa😀", k=rng.randrange(30))) for _ in range(2)
        )
        i, j, size = (rng.choice([None, -1, *range(limit)]) for limit in (25, 25, 6))
        in_bounds = i in range(len(left) + 1) and j in range(len(right) + 1)
        spans_equal = common_before = common_after = None
        if in_bounds:
            common_before = len(commonprefix([left[:i][::-1], right[:j][::-1]]))
            common_after = len(commonprefix([left[i:], right[j:]]))
        if in_bounds and size in range(min(len(left) - i, len(right) - j) + 1):
            spans_equal = left[i : i + size] == right[j : j + size]
        rows.append((row_id, left, i, right, j, size))
        expected.append((row_id, spans_equal, common_before, common_after))
    spans_df = create_local_df(
        spark, rows, "n int, a string, i int, b string, j int, size int"
    )
    compared_df = with_span_equality(spans_df.coalesce(2), "a", "i", "b", "j", "size")
    extended_df = with_common_extension(compared_df, "a", "i", "b", "j")
    assert (
        collect_sorted(extended_df, "n", "spans_equal", "common_before", "common_after")
        == expected
    )
