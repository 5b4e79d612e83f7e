"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions.

A source's repetition rate is its target text size divided by its actual size. Each of its documents
appears a Poisson-distributed number of times with that mean, which handles both downsampling and
upsampling. Sampling is seeded by a hash of the document ID, or of the whole row if the ID is not
unique, so the mixture and its order are deterministic across task retries and repartitioning.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrecon.operators.joins import dimension_join, filter_join
from feedrecon.operators.names import unique_column_name
from feedrecon.sources.storage import materialize

# Higher rates are drawn as a sum of several Poisson variables, so that exp(-mean) cannot underflow.
_MAX_MEAN = 64.0

# Copies are exploded in ranges of this size, so that no row holds an array of all copy indices.
_RANGE_SIZE = 4096

# Rows are compared as JSON, which supports every type. These options keep microsecond precision.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Mixture:
    """Configuration for each source's target share of the text and the total output size.

    ``weights`` maps sources to relative weights. Unlisted sources get weight 0, and the weight of a
    source with no text is redistributed to the others. By default, a source's weight is its size
    to the power ``1 / temperature``: 1 preserves the proportions, and infinity makes them uniform.
    ``epochs`` is the expected output size as a multiple of the input size.
    """

    weights: Mapping[str | None, float] | None = None
    temperature: float = 2.0
    epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        values = [self.epochs, *(self.weights or {}).values()]
        if (
            not all(0 <= value < math.inf for value in values)
            or not self.temperature > 0
        ):
            raise ValueError(
                "Weights and epochs must be 0 or more, and the temperature above 0"
            )

    def weight(self, source_key: Column, size: Column) -> Column:
        """Return a source's relative weight."""
        if self.weights is None:
            return F.pow(size, 1 / self.temperature)
        keys = F.array(*(_source_key(F.lit(source)) for source in self.weights))
        values = F.array(*(F.lit(float(weight)) for weight in self.weights.values()))
        weight_map = F.map_from_arrays(
            keys.cast("array<string>"), values.cast("array<double>")
        )
        return F.coalesce(F.try_element_at(weight_map, source_key), F.lit(0.0))


def _source_key(source: Column) -> Column:
    """Build a null-safe join key that treats null as a separate source."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``."""
    # The tail probability beyond this count is below double-precision machine epsilon.
    max_count = F.ceil(mean + 9 * F.sqrt(mean) + 12)

    def build_state(pmf: Column, remaining: Column, count: Column) -> Column:
        return F.struct(
            pmf.alias("term"), (remaining - pmf).alias("left"), count.alias("count")
        )

    def update_state(acc: Column, count: Column) -> Column:
        next_state = build_state(acc["term"] * mean / count, acc["left"], count)
        return F.when(acc["left"] >= 0, next_state).otherwise(acc)

    initial_state = build_state(F.exp(-mean), probability, F.lit(0).cast("long"))
    return F.aggregate(F.sequence(F.lit(1), max_count), initial_state, update_state)[
        "count"
    ]


def poisson_count(rate: Column, seed: Column) -> Column:
    """Sample a Poisson count with mean ``rate``, deterministically for a given ``seed``."""
    n_draws = F.greatest(F.ceil(rate / _MAX_MEAN), F.lit(1))

    def add_draw(acc: Column, draw_index: Column) -> Column:
        uniform_sample = (
            F.shiftrightunsigned(F.xxhash64(seed, draw_index), 11) / 2.0**53
        )
        return acc + _poisson_quantile(rate / n_draws, uniform_sample)

    return F.aggregate(F.sequence(F.lit(1), n_draws), F.lit(0).cast("long"), add_draw)


def compute_repetition_rates(
    docs_df: DataFrame,
    mixture: Mixture,
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return each ``source`` with its ``size`` in characters, ``target_share`` and ``rate``."""
    size = F.col("size")
    weights_df = materialize(
        docs_df.groupBy(F.col(source_col).cast("string").alias("source"))
        .agg(F.sum(F.length(text_col)).alias("size"))
        .filter(size > 0)
        .withColumn("weight", mixture.weight(_source_key(F.col("source")), size))
    )
    total_size, total_weight = weights_df.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (mixture.epochs * (total_size or 0)) / size
    return weights_df.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def _split_into_ranges(count: Column) -> Column:
    """Split the indices 0 to ``count - 1`` into inclusive ``[start, end]`` ranges, one per row."""
    starts = F.sequence(F.lit(0), count - 1, F.lit(_RANGE_SIZE))
    ranges = F.transform(
        starts, lambda start: F.array(start, F.least(start + _RANGE_SIZE, count) - 1)
    )
    return F.explode(ranges)


def _explode_range(bounds: Column) -> Column:
    return F.explode(F.sequence(bounds[0], bounds[1]))


def _disambiguate_shuffle_keys(colliding_df: DataFrame) -> DataFrame:
    """Recompute ``shuffle_key`` as a hash of each row's content and its index among duplicates.

    To avoid skew, duplicate rows are counted before the shuffle, then expanded again from ranges
    repartitioned across all tasks.
    """
    n_partitions = int(
        colliding_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    row = F.col("row")
    return (
        colliding_df.select(F.struct("*").alias("row"))
        .groupBy(F.sha2(F.to_json(row, _TIMESTAMP_OPTIONS), 256).alias("content"))
        .agg(F.any_value(row).alias("row"), F.count("*").alias("count"))
        .withColumn("run", _split_into_ranges(F.col("count")))
        .repartition(n_partitions, "content", "run")
        .withColumn("number", _explode_range(F.col("run")))
        .select(
            row.withField("shuffle_key", F.xxhash64("content", "number")).alias("row")
        )
        .select("row.*")
    )


def _with_shuffle_keys(docs_df: DataFrame, id_col: str, seed: int) -> DataFrame:
    """Add a unique ``shuffle_key`` to each row. Finding duplicate keys reads only the ID column."""
    keyed_df = docs_df.withColumn(
        "shuffle_key", F.xxhash64(F.lit(seed), F.col(id_col).cast("string"))
    )
    duplicate_keys_df = materialize(
        keyed_df.groupBy("shuffle_key").count().filter("count > 1").drop("count")
    )
    if duplicate_keys_df.isEmpty():
        return keyed_df
    unique_df, colliding_df = (
        filter_join(keyed_df, duplicate_keys_df, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(_disambiguate_shuffle_keys(colliding_df))


def mix_sources(
    docs_df: DataFrame,
    mixture: Mixture,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Resample each document independently and return the result in a global random order.

    Adds the source's ``target_share`` and ``rate``, a zero-based ``copy`` index and the sort key
    ``shuffle_key``, replacing any columns with those names. Each copy gets its own key, so large
    sources, duplicate IDs and heavily repeated documents do not cause partition skew.

    Null is treated as a separate source. Null and empty texts have size 0 and use their source's
    rate; a source with no text at all is dropped. Rows with null or duplicate IDs, including exact
    duplicates, are each counted and sampled independently. Empty input produces empty output.
    """
    join_key = unique_column_name("source_key", docs_df)
    rates_df = compute_repetition_rates(docs_df, mixture, source_col, text_col).select(
        _source_key(F.col("source")).alias(join_key), "target_share", "rate"
    )
    keyed_df = _with_shuffle_keys(docs_df, id_col, mixture.seed).withColumn(
        join_key, _source_key(F.col(source_col))
    )
    joined_df = dimension_join(
        keyed_df.drop("target_share", "rate"),
        rates_df,
        [join_key],
        "inner",
        "shuffle_key",
    ).drop(join_key)

    # Wrap the count in a generator so Spark evaluates it once instead of again for the filter.
    n_copies = F.explode(F.array(poisson_count(F.col("rate"), F.col("shuffle_key"))))
    copy = F.col("copy")
    return (
        joined_df.withColumn("copy", n_copies)
        .filter(copy > 0)
        .withColumn("copy", _split_into_ranges(copy))
        .withColumn("copy", _explode_range(copy))
        .withColumn("shuffle_key", F.xxhash64(copy, "shuffle_key"))
        .orderBy("shuffle_key")
    )
