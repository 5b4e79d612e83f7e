"""Extract the main text of web pages by classifying their text blocks with a decision tree.

The tree has a few dozen nodes and is serialized in the task closure. Extraction is a single pass
with no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.llm.columns import sanitize_text
from feedrecon.llm.decision_tree import Tree, classify, fit_tree
from feedrecon.llm.html_blocks import (
    FEATURES,
    compute_block_features,
    extract_text_blocks,
)
from feedrecon.llm.tasks import Columns, map_partitions, with_computed_columns


def label_blocks(pages_df: DataFrame) -> DataFrame:
    """Return ``text``, ``features`` and ``is_main`` per block for pages with ``main_blocks``."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for html, main_blocks in zip(
                batch["html"], batch["main_blocks"], strict=True
            ):
                blocks, main_texts = extract_text_blocks(html.as_py()), set(
                    main_blocks.as_py()
                )
                yield {
                    "text": [block.text for block in blocks],
                    "features": compute_block_features(blocks).tolist(),
                    "is_main": [block.text in main_texts for block in blocks],
                }

    labelled_df = pages_df.filter(F.col("main_blocks").isNotNull())
    schema = "text string, features array<double>, is_main boolean"
    return map_partitions(
        labelled_df.withColumn("html", sanitize_text("html")), label_batches, schema
    )


def fit_main_text_classifier(
    pages_df: DataFrame,
    max_blocks: int = 100_000,
    max_depth: int = 8,
    min_samples_leaf: int = 8,
) -> Tree:
    """Fit a decision tree on ``html`` pages whose article blocks are listed in ``main_blocks``.

    At most ``max_blocks`` blocks are sampled by hash. Pages with null ``main_blocks`` are ignored.
    If there are no training blocks, the tree classifies every block as main text.
    """
    sample = (
        label_blocks(pages_df)
        .select(F.xxhash64("text", "features").alias("draw"), "features", "is_main")
        .orderBy("draw", "is_main")
        .take(max_blocks)
    )
    features = np.reshape([row.features for row in sample], (-1, len(FEATURES)))
    labels = np.array([row.is_main for row in sample], bool)
    return fit_tree(features, labels, max_depth, min_samples_leaf)


def extract_main_text(html: str, tree: Tree) -> str:
    """Return the blocks classified as main text, in page order and joined by single spaces."""
    blocks = extract_text_blocks(html)
    block_features = zip(blocks, compute_block_features(blocks).tolist(), strict=True)
    return " ".join(
        block.text for block, features in block_features if classify(tree, features)
    )


def with_main_text(
    pages_df: DataFrame, tree: Tree, html_col: str = "html"
) -> DataFrame:
    """Add or replace ``text`` with the result of :func:`extract_main_text` on each full page.

    Pages that are null, empty or have no article produce an empty string. Malformed HTML is parsed
    on a best-effort basis. Duplicate rows get the same text, and empty input produces empty output.
    """

    def extract_batch(pages: pa.Array) -> Iterator[Columns]:
        yield {"text": [extract_main_text(page.as_py(), tree) for page in pages]}

    return with_computed_columns(
        pages_df, [sanitize_text(html_col)], extract_batch, "text string"
    )
