"""Test the predefined queries on sample tables against plain Python, SQL or held-out labels."""

import html
import re
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedrecon.llm import queries, settings
from feedrecon.llm.sharding import with_shard
from feedrecon.llm.tokens import resolve_vocabulary_path
from tests.comparison import get_data_folder, collect_sorted
from tests.llm.test_packing import get_sequence_sizes, count_best_fit_bins
from tests.llm.test_simhash import brute_force_clusters, reference_simhash


def read_stored_rows(scale_factor, table, columns):
    path = f"{get_data_folder(scale_factor)}/{table}.parquet"
    return duckdb.sql(f"SELECT {columns} FROM '{path}' ORDER BY 1").fetchall()


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_every_document_has_a_shard(spark):
    assignments = collect_sorted(
        queries.shard_documents(spark, get_data_folder("sf0.001")), "doc_id", "shard"
    )
    assert [row[:1] for row in assignments] == read_stored_rows(
        "sf0.001", "documents", "doc_id"
    )
    assert all(0 <= shard < settings.N_SHARDS for _, shard in assignments)


def test_documents_round_trip_through_shard_partition_directories(
    spark, home, odd_docs, no_docs
):
    for name, docs_df in {"odd": odd_docs, "empty": no_docs}.items():
        docs_df.write.parquet(f"{home}/{name}/documents.parquet")
        sharded_df = queries.shard_documents(spark, f"{home}/{name}")
        expected_df = with_shard(docs_df, settings.N_SHARDS)
        assert sharded_df.dtypes == expected_df.dtypes
        assert collect_sorted(sharded_df) == collect_sorted(expected_df)
        files = sharded_df.select("shard", F.input_file_name()).collect()
        assert all(f"/shard={shard}/" in file for shard, file in files)


def test_archived_tokens_match_reference_tokenizer(spark):
    tokenizer = Tokenizer.from_file(
        resolve_vocabulary_path(settings.ARCHIVE_VOCABULARY)
    )
    expected, offset = [], 0
    for doc_id, text in read_stored_rows("sf0.001", "documents", "doc_id, text"):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert (
        collect_sorted(queries.archive_tokens(spark, get_data_folder("sf0.001")))
        == expected
    )


def test_language_detection_accuracy_on_held_out_documents(spark):
    true_labels = dict(read_stored_rows("sf0.01", "documents", "doc_id, lang"))
    actual = collect_sorted(
        queries.detect_document_languages(spark, get_data_folder("sf0.01"))
    )
    assert [row[:2] for row in actual] == [
        (doc_id, assign_fold(doc_id, 5) == 0) for doc_id in true_labels
    ]
    assert (
        np.mean(
            [
                lang == true_labels[doc_id]
                for doc_id, held_out, lang, _ in actual
                if held_out
            ]
        )
        > 0.98
    )


def test_extracted_page_text_matches_article_content(spark):
    expected = []
    for page_id, url, page in read_stored_rows("sf0.01", "pages", "page_id, url, html"):
        article = re.search("(?s)<article>.*</article>", page)[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert (
        collect_sorted(queries.extract_page_texts(spark, get_data_folder("sf0.01")))
        == expected
    )


def test_mixture_row_count_approximates_corpus_size(spark):
    assert queries.mix_documents(
        spark, get_data_folder("sf0.01")
    ).count() == pytest.approx(1e3, 0.1)


def test_nearest_vectors_match_reference_sql(spark):
    data_dir = get_data_folder("sf0.01")
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
    )
    expected = sorted(connection.execute(queries.NEAREST_VECTORS_SQL).fetchall())
    assert (
        collect_sorted(queries.find_nearest_vectors(spark, data_dir)) == expected != []
    )


def test_packing_layout_respects_capacity_and_approximates_best_fit(spark):
    packed_df = queries.build_packing_layout(spark, get_data_folder("sf0.001"))
    sequence_sizes = get_sequence_sizes(packed_df)
    lengths = [length for (length,) in collect_sorted(packed_df, "length")]
    assert max(sequence_sizes) == settings.SEQUENCE_TOKENS
    assert (
        len(sequence_sizes)
        <= count_best_fit_bins(lengths, settings.SEQUENCE_TOKENS) + 1
    )


def test_quality_classifier_recall_on_held_out_documents(spark):
    true_labels = dict(read_stored_rows("sf0.01", "labels", "doc_id, quality"))
    actual = collect_sorted(
        queries.score_document_quality(spark, get_data_folder("sf0.01"))
    )
    assert all(
        held_out == (assign_fold(doc_id, 4) == 2) for doc_id, held_out, *_ in actual
    )
    for label in (0, 1):
        predictions = [
            pred
            for doc_id, held_out, _, pred in actual
            if held_out and true_labels.get(doc_id) == label
        ]
        assert predictions.count(label) > 0.85 * len(predictions)


def test_near_duplicate_clusters_match_brute_force(spark):
    texts = read_stored_rows("sf0.001", "documents", "doc_id, text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts}
    clusters = brute_force_clusters(fingerprints, 4)
    expected = [
        (doc_id, f"{simhash % 2**64:016x}", clusters[doc_id])
        for doc_id, simhash in fingerprints.items()
    ]
    assert (
        collect_sorted(queries.find_near_duplicates(spark, get_data_folder("sf0.001")))
        == expected
    )
