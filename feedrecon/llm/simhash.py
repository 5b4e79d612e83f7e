"""Near-duplicate detection using SimHash (Charikar, 2002) over word shingles.

Texts are read once and reduced to fingerprints. Fingerprints are deduplicated before the search,
so a text with millions of copies is searched only once. The search is exact, and duplicate groups
are the connected components of the resulting links.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedrecon.llm.columns import sanitize_text
from feedrecon.llm.hamming import find_hamming_links
from feedrecon.llm.tasks import Columns, with_computed_columns
from feedrecon.operators.components import connected_components
from feedrecon.operators.joins import filter_join, skew_join
from feedrecon.operators.ordering import first_per_group
from feedrecon.sources.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**15


def simhash(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash fingerprint of UTF-8 text as a signed 64-bit integer.

    The text is split on ASCII whitespace and only A-Z is lowercased. A bit is set if it is set in
    the XXH64 hash of more than half the shingles, including duplicates. Text shorter than a shingle
    is treated as a single shingle, and text with no words has fingerprint 0.
    """
    words = data.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = zip(
        *(islice(words, offset, None) for offset in range(width)), strict=False
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        batch = np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def with_simhash(
    docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace a ``fingerprint`` column of type long. Null text is treated as empty."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def hash_texts(texts: pa.Array) -> Iterator[Columns]:
        yield {"fingerprint": [simhash(data.as_py(), shingle_words) for data in texts]}

    return with_computed_columns(
        docs, [sanitize_text(text_col).cast("binary")], hash_texts, "fingerprint long"
    )


def _fingerprint_documents(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int
) -> DataFrame:
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    return with_simhash(texts, "text", shingle_words).drop("text")


def _find_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint``, its minimum id as ``node``, and its ``component_id``."""
    nodes = materialize(
        fingerprints.filter(F.col("doc_id").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(find_hamming_links(nodes, max_distance), "a", "b")
    return nodes.join(components, "node", "left").select(
        "fingerprint", "node", F.coalesce("component", "node").alias("component_id")
    )


def group_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and each
    component is labeled with its minimum id. Null, empty and blank texts have fingerprint 0 and are
    linked like any other. A row's component is determined by its fingerprint, even if its id is
    duplicated, but an id that is the minimum for several fingerprints merges their components. A
    row with a null id creates no links; it gets the component of an identical fingerprint, or null.
    Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(
        _fingerprint_documents(docs, id_col, text_col, shingle_words)
    )
    components = _find_components(fingerprints, max_distance).drop("node")
    labeled_df = skew_join(fingerprints, components, ["fingerprint"], "left", "doc_id")
    return labeled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum id in each :func:`group_near_duplicates` component.

    All columns are preserved. If any number of rows share that id, the one whose text sorts last is
    kept. Rows with a null id cannot be distinguished, so all of them are kept.
    """
    components = _find_components(
        _fingerprint_documents(docs, id_col, text_col, shingle_words), max_distance
    )
    roots = components.filter(F.col("node") == F.col("component_id"))
    canonical_df = filter_join(
        docs, materialize(roots.select(F.col("node").alias(id_col))), "left_semi"
    )
    deduplicated_df = first_per_group(canonical_df, [id_col], [F.desc(text_col)])
    return deduplicated_df.union(docs.filter(F.col(id_col).isNull()))
