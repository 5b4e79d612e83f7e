"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the table directory. All but the
last return only the columns of ``documents``. Every stage accepts empty input.
Run ``spark-submit corpus_pipeline.py TABLES OUTPUT`` to write the sequences.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.llm import settings
from feedrecon.llm.language import fit_language_filters, with_known_language
from feedrecon.llm.mixing import mix_sources
from feedrecon.llm.packing import assemble_sequences, pack_documents
from feedrecon.llm.quality import fit_quality_classifier, with_quality
from feedrecon.llm.queries import read_corpus_table
from feedrecon.llm.simhash import drop_near_duplicates
from feedrecon.llm.tokens import Vocabulary, resolve_vocabulary_path
from feedrecon.session import build_session
from feedrecon.sources.storage import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no corpus language.

    The language filters are fitted on rows with a ``lang`` label and applied to all rows. If no row
    is labeled, only texts without letters are dropped. Duplicate rows are kept or dropped together.
    """
    filters = fit_language_filters(docs)
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(COLUMNS)
    thresholds = settings.MIN_LANGUAGE_SCORE, settings.MIN_JOINT_LANGUAGE_SCORE
    return (
        with_known_language(docs, filters, *thresholds)
        .filter("known_language")
        .select(COLUMNS)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together. Training
    requires both good and poor examples; if either class is missing, all documents are kept.
    """
    classifier = fit_quality_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    if not classifier.is_trained:
        return docs.select(COLUMNS)
    scored = with_quality(docs, classifier)
    return scored.filter(F.col("score") >= settings.MIN_QUALITY_SCORE).select(COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group.

    Texts without words form one group. Rows with a null id are always kept.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to its target weight, then shuffle the documents.

    Repeated documents keep their ``doc_id``. Null is treated as a separate source.
    """
    return mix_sources(docs.select(COLUMNS), settings.MIXTURE).select(COLUMNS)


def _pack_docs(docs: DataFrame, keep_ids: bool) -> DataFrame:
    path = resolve_vocabulary_path(settings.PACKING_VOCABULARY)
    vocabulary = Vocabulary(docs.sparkSession, path, settings.PACKING_END_ID)
    return pack_documents(docs, vocabulary, settings.SEQUENCE_TOKENS, keep_ids)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk, duplicates included, to a sequence. Null text counts as empty."""
    return _pack_docs(docs, keep_ids=False)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def _apply_stages(
    stages: list[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    return _apply_stages(STAGES, spark, sf_dir)


def build_training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like :func:`run`, but return one row of token ids per sequence instead of the packing layout."""
    return assemble_sequences(
        _pack_docs(_apply_stages(STAGES[:-1], spark, sf_dir), keep_ids=True)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    arguments = parser.parse_args()
    build_training_sequences(build_session(), arguments.tables).write.parquet(
        arguments.output
    )
