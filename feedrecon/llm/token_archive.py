"""Storage of a corpus's token ids in entropy-coded files that can be decoded in parallel.

An archive is a directory of three tables. Parquet is only the container format: it lets Spark
commit the files safely under task retries, on any file system, and split them for reading.

``frequencies``  The frequency table shared by all blocks, computed over the whole corpus.
``blocks``       Files sorted by ascending document id. Each row is an independent block of whole
                 documents: their ids and lengths, and the :mod:`rans` stream and checkpoints.
``parts``        The global token offset at which each file starts. It is written last, so its
                 presence marks the archive as complete.
"""

import zlib
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.llm import rans
from feedrecon.llm.arrays import (
    to_binary_column,
    bounded_slices,
    flatten_bytes,
    lengths_to_offsets,
)
from feedrecon.llm.columns import create_integer_table, sanitize_text
from feedrecon.llm.tasks import Columns, map_partitions, sum_batch_counts
from feedrecon.llm.tokens import Vocabulary
from feedrecon.operators.joins import dimension_join
from feedrecon.sources.storage import Location, ScratchDirectory

BLOCK_TOKENS = 2**21

_BLOCK_SCHEMA = (
    "start_in_part long, n_tokens long, doc_ids array<long>, lengths array<long>,"
    f" contents_crc32 long, checkpoints array<{rans.CHECKPOINT_TYPE}>, stream binary"
)

# Rows are megabytes long, so Parquet must check buffer sizes after each and keep row groups small.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def _contents_checksum(doc_ids: Sequence[int | None], lengths: Sequence[int]) -> int:
    filled_ids = [doc_id or 0 for doc_id in doc_ids]
    return zlib.crc32(np.array([filled_ids, lengths], "<i8"))


def _tokenize_texts(
    texts: DataFrame, vocabulary: Vocabulary, id_type: np.dtype
) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows, ids, offsets in vocabulary.encode(batch["text"]):
                packed_ids = to_binary_column(ids.astype(id_type), offsets)
                yield {"doc_id": batch["doc_id"][rows], "ids": packed_ids}

    return map_partitions(texts, tokenize, "doc_id long, ids binary")


def _count_token_ids(
    tokenized_df: DataFrame, id_type: np.dtype, vocab_size: int
) -> np.ndarray:
    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        ids = flatten_bytes(batch["ids"])[0].view(id_type)
        chunks = np.array_split(ids, len(ids) // BLOCK_TOKENS + 1)
        return sum(np.bincount(chunk, minlength=vocab_size) for chunk in chunks)

    return sum_batch_counts(tokenized_df.select("ids"), count_batch, vocab_size)


def _encode_blocks(
    sorted_df: DataFrame, id_type: np.dtype, frequencies: Broadcast, block_tokens: int
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        coder = rans.RansCoder(frequencies.value)
        start = 0
        for batch in batches:
            data, offsets = flatten_bytes(batch["ids"])
            lengths = np.diff(offsets) // id_type.itemsize
            for rows in bounded_slices(lengths, block_tokens):
                ids = data[offsets[rows.start] : offsets[rows.stop]].view(id_type)
                doc_ids = batch["doc_id"][rows].to_pylist()
                stream, checkpoints = coder.encode(ids)
                yield {
                    "start_in_part": [start],
                    "n_tokens": [len(ids)],
                    "doc_ids": [doc_ids],
                    "lengths": [lengths[rows]],
                    "contents_crc32": [_contents_checksum(doc_ids, lengths[rows])],
                    "checkpoints": [checkpoints],
                    "stream": [stream],
                }
                start += len(ids)

    return map_partitions(sorted_df, encode, _BLOCK_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Mapping]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield batch.slice(row, 1).to_pylist()[0]


class TokenArchive:
    """A token archive stored in a directory. Token ids are returned as little-endian uint32.

    Reading a corrupt block raises :class:`rans.CorruptBlock`.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self._spark = folder.spark

    def write(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        key: str = "doc_id",
        text: str = "text",
        block_tokens: int = BLOCK_TOKENS,
    ) -> None:
        """Tokenize the documents once and write their token ids. Fails if the archive exists.

        Every row is stored. Null or empty text is stored as just the end id, and a document longer
        than ``block_tokens`` gets its own block. Rows with a null id sort first, and duplicate ids
        are ordered deterministically. Other columns are ignored. Empty input gives an empty archive.
        """
        texts = docs.select(
            F.col(key).cast("long").alias("doc_id"), sanitize_text(text).alias("text")
        )
        id_type = np.min_scalar_type(vocabulary.size - 1)
        with ScratchDirectory(self._spark, "tokens") as scratch:
            staging_dir = scratch.folder / "ids"
            writer = _tokenize_texts(texts, vocabulary, id_type).write.options(
                **_LARGE_ROW_PARQUET_OPTIONS
            )
            writer.parquet(staging_dir.path, compression="zstd")
            tokenized_df = self._spark.read.parquet(staging_dir.pattern)

            frequencies = rans.scale_frequencies(
                _count_token_ids(tokenized_df, id_type, vocabulary.size)
            )
            frequencies_df = create_integer_table(
                self._spark, enumerate(frequencies.tolist()), "id", "frequency"
            )
            frequencies_df.write.parquet((self.folder / "frequencies").path)

            broadcast_frequencies = self._spark.sparkContext.broadcast(frequencies)
            sorted_df = tokenized_df.orderBy("doc_id", F.xxhash64("ids"))
            writer = _encode_blocks(
                sorted_df, id_type, broadcast_frequencies, block_tokens
            ).write
            writer.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(
                (self.folder / "blocks").path, compression="none"
            )
        self._write_parts()

    def _write_parts(self) -> None:
        sizes = sorted(self._stored_blocks().groupBy("part").sum("n_tokens").collect())
        offsets = lengths_to_offsets([size for _, size in sizes]).tolist()
        rows = [
            (part, start) for (part, _), start in zip(sizes, offsets[:-1], strict=True)
        ]
        parts = create_integer_table(self._spark, rows, "part", "part_start")
        parts.write.parquet((self.folder / "parts").path)

    def _stored_blocks(self) -> DataFrame:
        reader = self._spark.read.schema(f"{_BLOCK_SCHEMA}, part int")
        return reader.parquet((self.folder / "blocks").pattern)

    def _parts(self) -> DataFrame:
        return self._spark.read.parquet((self.folder / "parts").pattern)

    def blocks(self) -> DataFrame:
        """Return the encoded blocks, each with its global token offset as ``start``."""
        blocks_df = self._stored_blocks()
        joined_df = dimension_join(
            blocks_df, self._parts(), ["part"], "inner", "start_in_part"
        )
        return joined_df.withColumn(
            "start", F.col("part_start") + F.col("start_in_part")
        )

    def _blocks_between(self, start: int, stop: int) -> DataFrame:
        """Return the blocks overlapping ``[start, stop)``, skipping the data in all other files."""
        first_part, last_part = (
            F.max(F.when(F.col("part_start") <= position, F.col("part")))
            for position in (start, stop - 1)
        )
        part_bounds = (
            part or 0 for part in self._parts().agg(first_part, last_part).first()
        )
        overlaps = (F.col("start") < stop) & (
            F.col("start") + F.col("n_tokens") > start
        )
        return self.blocks().filter(F.col("part").between(*part_bounds) & overlaps)

    def _frequencies(self) -> Broadcast:
        table = self._spark.read.parquet(
            (self.folder / "frequencies").pattern
        ).toArrow()
        return self._spark.sparkContext.broadcast(
            table.sort_by("id")["frequency"].to_numpy()
        )

    def documents(self) -> DataFrame:
        """Decode documents to ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids``."""
        frequencies = self._frequencies()

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            coder = rans.RansCoder(frequencies.value)
            for block in _iter_blocks(batches):
                doc_ids = block["doc_ids"]
                lengths = block["lengths"]
                if _contents_checksum(doc_ids, lengths) != block["contents_crc32"]:
                    raise rans.CorruptBlock(
                        "The list of a block's documents is damaged"
                    )
                segments = [
                    coder.decode(block["stream"], checkpoint)
                    for checkpoint in block["checkpoints"]
                ]
                offsets = lengths_to_offsets(lengths)
                yield {
                    "doc_id": doc_ids,
                    "start": block["start"] + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": to_binary_column(np.concatenate(segments), offsets),
                }

        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_partitions(self.blocks(), decode, schema)

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the token ids in ``[start, stop)`` as segments with ``start`` and ``ids`` columns.

        Only the files covering the range are read, and decoding begins at the nearest checkpoint,
        so training can resume cheaply from any offset.
        """
        frequencies = self._frequencies()

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            coder = rans.RansCoder(frequencies.value)
            for block in _iter_blocks(batches):
                for checkpoint in block["checkpoints"]:
                    offset = block["start"] + checkpoint["first"]
                    low = max(start - offset, 0)
                    high = min(stop - offset, checkpoint["n_symbols"])
                    if low < high:
                        ids = coder.decode(block["stream"], checkpoint)[low:high]
                        yield {"start": [offset + low], "ids": [ids.tobytes()]}

        return map_partitions(
            self._blocks_between(start, stop), decode, "start long, ids binary"
        )
