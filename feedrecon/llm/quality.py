"""Score document quality with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. The model (a few hundred
kilobytes) is then broadcast, and scoring takes one pass over the full texts with no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    split_into_chunks,
    fit_network,
)
from feedrecon.llm.columns import sanitize_text
from feedrecon.llm.tasks import Columns, map_partitions, with_computed_columns
from feedrecon.operators.ordering import first_per_group


def _sample_labelled_texts(
    texts_df: DataFrame, labels_df: DataFrame, size: int, seed: int
) -> DataFrame:
    """Return the texts and labels of at most ``size`` ids. The text is not shuffled for sampling."""
    sampled_labels = (
        labels_df.filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(texts_df.select("id").distinct(), "id", "left_semi")
        .orderBy(F.xxhash64(F.lit(seed), "id"), "id")
        .limit(size)
    )
    return texts_df.join(F.broadcast(sampled_labels), "id")


def _chunk_texts(sample: DataFrame, max_chunks: int) -> DataFrame:
    """Return one row per id with at most ``max_chunks`` evenly spaced chunks of its text."""

    def sample_chunks(text: str) -> bytes:
        chunks = split_into_chunks(text.encode())
        positions = np.linspace(0, len(chunks) - 1, min(len(chunks), max_chunks))
        return chunks[positions.round().astype(int)].tobytes()

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            chunks = [sample_chunks(text.as_py()) for text in batch["text"]]
            yield {"id": batch["id"], "label": batch["label"], "chunks": chunks}

    chunked = map_partitions(sample, chunk_batches, "id long, label int, chunks binary")
    return first_per_group(chunked, ["id"], ["chunks"])


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    max_documents: int = 4_000,
    max_chunks: int = 48,
    steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network on the documents labelled 0 or 1 in ``labels``.

    Samples at most ``max_documents`` documents by id hash, and at most ``max_chunks`` evenly spaced
    chunks from each: 26 MB with the defaults. Training is deterministic for the same rows,
    regardless of partitioning.

    Null ids, other label values and labels with no matching document are ignored. Ids are
    deduplicated, keeping the lowest label. Unless both classes are present, every text gets the
    same score: 0.5 with no labels, at least 0.75 with only label 1, at most 0.25 with only label 0.
    """
    row_id = F.col(key).cast("long").alias("id")
    texts_df = docs.select(row_id, F.col(text).alias("text"))
    labels_df = labels.select(row_id, F.col(label).cast("int").alias("label"))
    sample = _sample_labelled_texts(texts_df, labels_df, max_documents, seed)
    chunked = _chunk_texts(sample.withColumn("text", sanitize_text("text")), max_chunks)
    examples = chunked.toArrow().sort_by("id")
    chunks = [
        np.frombuffer(data, np.uint16).reshape(-1, CHUNK_BYTES)
        for data in examples["chunks"].to_pylist()
    ]
    return fit_network(chunks, examples["label"].to_numpy(), steps, seed)


def with_quality(
    docs: DataFrame, network: ByteNetwork, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, replacing any existing column with that name.

    The score depends only on the full text, so duplicate rows get the same score. Null text is
    scored as empty text, which is one chunk of padding. Empty input produces empty output.
    """
    broadcast_network = docs.sparkSession.sparkContext.broadcast(network)

    def score_texts(texts: pa.Array) -> Iterator[Columns]:
        yield {
            "score": [
                broadcast_network.value.probability(data.as_py()) for data in texts
            ]
        }

    return with_computed_columns(
        docs, [sanitize_text(text).cast("binary")], score_texts, "score double"
    )
