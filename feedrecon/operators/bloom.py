"""A blocked Bloom filter stored as a table, so that building and probing are both distributed.

Each key maps to one block of four 64-bit words and sets two bits in each word. At 16 keys per
block the table takes 2.5 bytes per key and has a false positive rate of about 0.15%.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrecon.functions.fields import holds

KEYS_PER_BLOCK = 16
WORDS = ("word_0", "word_1", "word_2", "word_3")


def _block_index(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)).alias("block")


def _bit_masks(key: str) -> dict[str, Column]:
    """Return the key's bit mask for each word, using six bits of a second hash per position."""
    bit_hash = F.xxhash64(F.lit("bits"), key)

    def bit_mask(index: int) -> Column:
        position = F.shiftrightunsigned(bit_hash, 6 * index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    return {
        word: bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
        for i, word in enumerate(WORDS)
    }


def build_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter of the non-null keys, sized by their approximate distinct count."""
    n_keys = df.agg(F.approx_count_distinct(key, 0.03)).first()[0]
    n_blocks = n_keys // KEYS_PER_BLOCK + 1
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(_block_index(key, n_blocks))
        .agg(*(F.bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()))
        .withColumn("n_blocks", F.lit(n_blocks).cast("long"))
    )


def probe_filter(
    keys_df: DataFrame, key: str, filter_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` to distinct keys: false if definitely absent, true if possibly present."""
    first_block = filter_df.select("n_blocks").first()
    n_blocks = first_block[0] if first_block else 1
    all_bits_set = reduce(
        operator.and_,
        (
            F.col(word).bitwiseAND(mask) == mask
            for word, mask in _bit_masks(key).items()
        ),
    )
    return (
        keys_df.select("*", _block_index(key, n_blocks))
        .join(filter_df, "block", "left")
        .select(*keys_df.columns, holds(all_bits_set).alias(output_col))
    )
