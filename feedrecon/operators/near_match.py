"""Find strings that may be one edit apart, without comparing all pairs in a block.

Each string is covered by a few windows that overlap by one character. One substitution, insertion,
deletion or adjacent transposition falls inside a single window and leaves the rest unchanged. Two
such strings share the prefix and suffix around some window, so an equi-join on that signature
finds every pair.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.operators.joins import many_to_many_join
from feedrecon.operators.sizes import is_broadcastable
from feedrecon.sources.storage import materialize


def _with_signatures(
    df: DataFrame, text_col: str, n_windows: int, length_deltas: Sequence[int]
) -> DataFrame:
    """Explode each row into one ``_signature`` per window and possible reference string length."""
    variants = [
        F.struct(F.lit(delta).alias("_change"), F.lit(window).alias("_window"))
        for delta in length_deltas
        for window in range(n_windows)
    ]
    last_idx = F.length(text_col) + F.col("_change") - 1
    window = F.col("_window")
    prefix = F.left(F.col(text_col), F.floor(window * last_idx / n_windows).cast("int"))
    suffix = F.right(
        F.col(text_col),
        (last_idx - F.floor((window + 1) * last_idx / n_windows)).cast("int"),
    )
    return df.select("*", F.inline(F.array(*variants))).select(
        *df.columns, F.xxhash64(last_idx, window, prefix, suffix).alias("_signature")
    )


def one_edit_candidates(
    probes: DataFrame,
    reference: DataFrame,
    blocking_cols: Sequence[str],
    text_cols: tuple[str, str],
    id_cols: tuple[str, str],
    n_windows: int,
    same_length: bool = False,
) -> DataFrame:
    """Return candidate pairs that match on ``blocking_cols`` and may be at most one edit apart.

    There are no false negatives, but false positives occur and a pair may appear once per window,
    so the caller must apply an exact check and deduplicate. A higher ``n_windows`` gives fewer
    false positives at the cost of a larger shuffle. ``text_cols`` and ``id_cols`` each name a
    column of ``probes`` and a column of ``reference``, in that order.

    ``probes`` should be materialized. If its signatures are small enough to broadcast,
    ``reference`` is read once and not shuffled.
    """
    length_deltas = (0,) if same_length else (-1, 0, 1)
    probes = _with_signatures(
        probes.dropna(subset=[*blocking_cols, text_cols[0]]),
        text_cols[0],
        n_windows,
        length_deltas,
    )
    reference = reference.dropna(subset=[*blocking_cols, text_cols[1]])
    join_keys = ["_signature", *blocking_cols]
    can_broadcast = is_broadcastable(probes)
    reference = _with_signatures(
        reference if can_broadcast else materialize(reference),
        text_cols[1],
        n_windows,
        (0,),
    )
    if can_broadcast:
        return F.broadcast(probes).join(reference, join_keys).drop("_signature")
    # Force a sort-merge join: Spark's size estimates ignore the explode and could trigger a broadcast.
    return many_to_many_join(probes, reference, join_keys, *id_cols, hint="merge").drop(
        "_signature"
    )
