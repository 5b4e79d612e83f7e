"""Queries that apply each operator to a full table, given a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.llm import settings
from feedrecon.llm.example_pages import generate_example_pages
from feedrecon.llm.language import fit_language_filters, with_language
from feedrecon.llm.main_text import fit_main_text_classifier, with_main_text
from feedrecon.llm.mixing import mix_sources
from feedrecon.llm.packing import pack_documents
from feedrecon.llm.quality import fit_quality_classifier, with_quality
from feedrecon.llm.search import quantize_vectors, find_top_matches
from feedrecon.llm.sharding import with_shard, write_shards
from feedrecon.llm.simhash import group_near_duplicates
from feedrecon.llm.token_archive import TokenArchive
from feedrecon.llm.tokens import Vocabulary, resolve_vocabulary_path
from feedrecon.sources.storage import ScratchDirectory

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``. It has at least the columns in :data:`SCHEMAS`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is in the given fold. Documents with a null id are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard the documents by id, write the shards, and read them back."""
    sharded = with_shard(
        read_corpus_table(spark, data_dir, "documents"), settings.N_SHARDS
    )
    output_dir = ScratchDirectory(spark, "shards").folder / "documents"
    write_shards(sharded, output_dir.path)
    return spark.read.schema(sharded.schema).parquet(output_dir.pattern)


def archive_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all token ids, read them back, and return each document's location and checksum."""
    path = resolve_vocabulary_path(settings.ARCHIVE_VOCABULARY)
    vocabulary = Vocabulary(spark, path, settings.ARCHIVE_END_ID)
    archive = TokenArchive(ScratchDirectory(spark, "archive").folder)
    archive.write(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    return archive.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on 80% and flagging the rest as ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(5, 0)
    )
    filters = fit_language_filters(docs.filter(~F.col("held_out")))
    return with_language(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length."""
    tree = fit_main_text_classifier(generate_example_pages(spark))
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"), tree)
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights, and shuffle them."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents"), settings.MIXTURE
    )


NEAREST_VECTORS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor({settings.VECTOR_SCALE} * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.weights, c.weights)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % {settings.QUERY_STRIDE} = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= {settings.N_MATCHES}
"""


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query vector's top matches by integer inner product, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = quantize_vectors(embeddings, settings.VECTOR_SCALE)
    queries = vectors.filter(F.col("id") % settings.QUERY_STRIDE == 0)
    return find_top_matches(queries, vectors, settings.N_MATCHES).withColumnRenamed(
        "id", "vec_id"
    )


def build_packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with its checksum."""
    path = resolve_vocabulary_path(settings.PACKING_VOCABULARY)
    vocabulary = Vocabulary(spark, path, settings.PACKING_END_ID)
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(docs, vocabulary, settings.SEQUENCE_TOKENS, keep_ids=False)


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, training on 75% and flagging the rest as ``held_out``."""
    held_out = _is_held_out(4, 2)
    docs = read_corpus_table(spark, data_dir, "documents")
    network = fit_quality_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= settings.MIN_QUALITY_SCORE).cast("int")
    return with_quality(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
