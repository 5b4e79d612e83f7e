"""Test sequence packing against sequential best-fit decreasing and check document round trips."""

import zlib
from bisect import bisect_left, insort
from collections import Counter
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedrecon.llm.packing import assemble_sequences, pack_documents, pack_pieces
from feedrecon.llm.tokens import Vocabulary, resolve_vocabulary_path
from feedrecon.sources.tables import create_local_df
from tests.comparison import collect_sorted
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, sort_rows, with_conflicting_columns

RNG = Random(0)
LENGTHS = {
    "varied": [int(RNG.lognormvariate(3.5, 0.8)) % 100 + 1 for _ in range(3_000)],
    "all equal": [34] * 1_001,
    "tiny ones fill wide gaps": [51] * 20 + [1] * 1_500,
    "gaps take several in turn": [55] * 30 + [50] + [20] * 60 + [5] * 30,
}


def count_best_fit_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def get_sequence_sizes(packed_df):
    """Return the size of each sequence, asserting that its pieces are contiguous from offset 0."""
    sequence_sizes = Counter()
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_sizes[sequence_id]
        sequence_sizes[sequence_id] += length
    return list(sequence_sizes.values())


def pieces(spark, lengths):
    return with_conflicting_columns(
        create_local_df(spark, enumerate(lengths), "n int, length int")
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("case", LENGTHS)
def test_sequence_count_is_within_tolerance_of_sequential_best_fit(spark, case):
    packed_df = pack_pieces(pieces(spark, LENGTHS[case]), 100)
    assert collect_sorted(packed_df, "n", "length") == list(enumerate(LENGTHS[case]))
    sequence_sizes = get_sequence_sizes(packed_df)
    assert max(sequence_sizes) <= 100
    assert len(sequence_sizes) <= 1.002 * count_best_fit_bins(LENGTHS[case], 100)


def test_assigns_pieces_by_best_fit_and_isolates_invalid_lengths(spark):
    lengths = [60, 70, 80, 30, 30, 15, None, 0, -4, 101, 100]
    assignments = collect_sorted(
        pack_pieces(pieces(spark, lengths), 100), "n", "sequence_id", "offset"
    )
    first_piece_by_sequence = {
        sequence_id: n for n, sequence_id, offset in assignments if offset == 0
    }
    first_piece_ids = [
        first_piece_by_sequence[sequence_id] for _, sequence_id, _ in assignments
    ]
    assert first_piece_ids == [0, 1, 2, 1, 0, 2, 6, 7, 8, 9, 10]


def test_splits_packs_and_assembles_edge_case_documents(spark, odd_docs, no_docs):
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    capacity = 400
    expected = []
    tokenizer = Tokenizer.from_file(path)
    vocabulary = Vocabulary(spark, path, end_id=0)
    for doc_id, text, *_ in EDGE_CASE_DOCUMENTS:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, stop in enumerate(sorted(range(len(token_ids), 0, -capacity))):
            piece = token_ids[max(stop - capacity, 0) : stop]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    stop - len(piece),
                    piece.tobytes(),
                    zlib.crc32(piece),
                )
            )

    packed_df = pack_documents(odd_docs, vocabulary, capacity)
    assert collect_sorted(
        packed_df, "doc_id", "piece", "start", "ids", "ids_crc32"
    ) == sort_rows(expected)
    assert max(get_sequence_sizes(packed_df)) == capacity
    sequences = dict(
        collect_sorted(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for sequence_id, offset, token_ids in collect_sorted(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_ids)
    assert pack_documents(no_docs, vocabulary, capacity).isEmpty()
