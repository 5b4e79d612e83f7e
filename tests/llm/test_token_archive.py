"""Lossless round-trip tests for the rANS coder and token archive. Block corruption is synthetic."""

import re

import numpy as np
import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedrecon.llm import rans
from feedrecon.llm.token_archive import TokenArchive
from feedrecon.llm.tokens import Vocabulary, resolve_vocabulary_path
from feedrecon.sources.storage import Location
from tests.comparison import physical_plan, collect_sorted
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, sort_rows


def encode_symbols(symbols):
    coder = rans.RansCoder(rans.scale_frequencies(np.bincount(symbols)))
    return coder, *coder.encode(symbols)


@pytest.mark.parametrize("n_symbols", [1, 2, 511, 513, 70_001, 1_200_000])
@pytest.mark.parametrize("alphabet", [1, 2, 70_000])
def test_segments_decode_independently(n_symbols, alphabet):
    symbols = np.random.default_rng(0).zipf(1.3, n_symbols) % alphabet
    coder, stream, checkpoints = encode_symbols(symbols)
    segments = [
        coder.decode(stream, checkpoint) for checkpoint in reversed(checkpoints)
    ]
    assert np.array_equal(np.concatenate(segments[::-1]), symbols)
    assert len(checkpoints) == -(-n_symbols // (rans.MAX_LANES * rans.CHECKPOINT_ROWS))


def test_encoded_block_size_is_close_to_entropy():
    symbols = np.random.default_rng(1).zipf(1.2, 2**20) % 50_000
    _, stream, checkpoints = encode_symbols(symbols)
    entropy = -np.log2(np.bincount(symbols)[symbols] / len(symbols)).sum()
    assert (
        8 * (len(stream) + sum(len(checkpoint["states"]) for checkpoint in checkpoints))
        < 1.02 * entropy
    )


def test_corruption_is_detected_and_isolated_to_one_segment():
    symbols = np.random.default_rng(2).integers(0, 999, 600_000)
    coder, stream, (first_checkpoint, second_checkpoint) = encode_symbols(symbols)
    flipped_stream = (
        bytes([stream[0] ^ 0x80]) + stream[1:400] + b"\0\0\0\0" + stream[404:]
    )
    for corrupt_stream in (flipped_stream, stream[:1000]):
        with pytest.raises(rans.CorruptBlock):
            coder.decode(corrupt_stream, first_checkpoint)
    assert np.array_equal(
        coder.decode(flipped_stream, second_checkpoint),
        symbols[second_checkpoint["first"] :],
    )


def test_rejects_symbol_with_zero_frequency():
    with pytest.raises(ValueError, match="missing"):
        rans.RansCoder(rans.scale_frequencies(np.array([5, 0, 1]))).encode(
            np.array([0, 1])
        )


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary(spark, resolve_vocabulary_path("word_bpe_49k.json"), end_id=1)


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("word_bpe_49k.json"))
    rows = []
    offset = 0
    for doc_id, text, *_ in sort_rows(EDGE_CASE_DOCUMENTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        rows.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    return rows


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory, odd_docs, vocabulary):
    """Return an archive written as multiple files containing multiple blocks."""
    token_archive = TokenArchive(Location(spark, tmp_path_factory.mktemp("archive")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    token_archive.write(odd_docs, vocabulary, block_tokens=300)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return token_archive


def test_documents_round_trip_and_files_are_ordered(spark, archive, expected):
    assert collect_sorted(archive.documents()) == expected
    files = [entry.location.path for entry in archive.folder.find("blocks/part-*")]
    blocks = [block for file in files for block in spark.read.parquet(file).collect()]
    assert len(blocks) > len(files) > 1
    assert [doc_id for block in blocks for doc_id in block.doc_ids] == [
        row[0] for row in expected
    ]


def test_reads_arbitrary_token_spans(archive, expected):
    token_bytes = b"".join(ids for *_, ids in expected)
    for start, stop in [(3, 900), (50_000, 10**9), (7, 7)]:
        segments = collect_sorted(archive.span(start, stop))
        assert b"".join(ids for _, ids in segments) == token_bytes[4 * start : 4 * stop]


def test_span_prunes_files_outside_range(spark, archive, expected):
    token_bytes = b"".join(ids for *_, ids in expected)
    (previous_part, _), (part, boundary) = collect_sorted(
        spark.read.parquet(f"{archive.folder}/parts")
    )[1:3]
    for start, stop, first_part, last_part in [
        (boundary - 1, boundary, previous_part, previous_part),
        (boundary - 1, boundary + 1, previous_part, part),
        (boundary, boundary + 1, part, part),
    ]:
        span_df = archive.span(start, stop)
        assert re.search(
            rf"part#\d+ >= {first_part}\)+ AND \(part#\d+ <= {last_part}\)",
            physical_plan(span_df),
        )
        assert (
            b"".join(ids for _, ids in collect_sorted(span_df))
            == token_bytes[4 * start : 4 * stop]
        )


@pytest.mark.parametrize("damage", ["stream", "lengths"])
def test_reading_corrupt_archive_raises(spark, home, archive, damage):
    for table in ("frequencies", "parts"):
        (archive.folder / table).copy_to(home / table)
    corruptions = {
        "stream": F.substring("stream", 5, 10**9),
        "lengths": F.reverse("lengths"),
    }
    blocks_df = spark.read.parquet(f"{archive.folder}/blocks").withColumn(
        damage, corruptions[damage]
    )
    blocks_df.write.parquet(f"{home}/blocks")
    with pytest.raises(PythonException, match="CorruptBlock"):
        TokenArchive(home).documents().collect()


def test_empty_archive_round_trips_and_rejects_overwrite(home, no_docs, vocabulary):
    TokenArchive(home).write(no_docs, vocabulary)
    assert TokenArchive(home).documents().isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        TokenArchive(home).write(no_docs, vocabulary)
