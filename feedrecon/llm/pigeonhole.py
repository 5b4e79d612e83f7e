"""Plan a Hamming search using the generalised pigeonhole principle (Qin et al., "GPH", 2018).

Split the 64 bits into ``m`` partitions and assign each a threshold of at least -1, such that they
sum to ``distance - m + 1``. Any fingerprint within the distance is then within the threshold in at
least one partition. This holds for every such allocation, so each fingerprint can use the one with
the fewest estimated candidates, and skip (-1) a partition where its key is frequent.

The statistics cover all fingerprints and have a fixed size. They affect only the cost of a search,
never its result.
"""

import math
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedrecon.llm.tasks import sum_batch_counts

BITS = 64

# Histograms are built over segments of a partition's key that are at most this many bits wide.
_PIECE_BITS = 11

# A probe may have to be shuffled, so it costs about as much as verifying this many candidates.
_PROBE_COST = 32.0


@cache
def flip_masks(width: int, radius: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    flips = (
        bits for size in range(radius + 1) for bits in combinations(range(width), size)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in flips], np.int64)


def _ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, size) for size in range(radius + 1))


def extract_key(fingerprints: np.ndarray, bits: list[int]) -> np.ndarray:
    """Pack the given bits of each fingerprint into an integer key."""
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def _split_bits(bits: list[int]) -> list[list[int]]:
    return [
        segment.tolist()
        for segment in np.array_split(bits, math.ceil(len(bits) / _PIECE_BITS))
    ]


def choose_partition_count(n_fingerprints: int, distance: int) -> int:
    """Return the partition count with the lowest probe and candidate cost, assuming uniform bits."""

    def estimate_cost(parts: int) -> float:
        width = BITS // parts
        n_probes = sum(
            _ball_size(width, (distance - part) // parts) for part in range(parts)
        )
        return n_probes * (_PROBE_COST + n_fingerprints / 2**width)

    return min(range(2, max(distance, 1) + 2), key=estimate_cost)


def partition_correlated_bits(
    cooccurrence: np.ndarray, n_fingerprints: int, parts: int
) -> list[list[int]]:
    """Build equal-width partitions by greedily adding the bit most correlated with each so far.

    ``cooccurrence[i, j]`` counts the fingerprints with both bits ``i`` and ``j`` set. Grouping
    correlated bits confines skew to a few partitions, which the thresholds can then avoid.
    """
    joint = cooccurrence / max(n_fingerprints, 1)
    covariance = joint - np.outer(joint.diagonal(), joint.diagonal())
    std_product = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    is_constant = covariance.diagonal() == 0
    correlation = np.abs(covariance) / np.maximum(std_product, 1e-12) + np.outer(
        is_constant, is_constant
    )

    unassigned, partitions = list(range(BITS)), []
    for part in range(parts):
        bits: list[int] = []
        while len(bits) < (BITS + part) // parts:
            bits.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, bits or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(bits)
    return partitions


def _shares_by_distance(counts: np.ndarray, distance: int) -> np.ndarray:
    """Return the fraction of counted values at Hamming distance ``d`` from ``v``, as ``[d, v]``."""
    shares = np.zeros((distance + 1, len(counts)))
    shares[0] = counts / max(counts.sum(), 1)
    for bit in range(_PIECE_BITS):
        shares[1:] += shares[:-1, np.arange(len(counts)) ^ (1 << bit)]
    return shares


def optimize_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the thresholds ``[partition, row]`` with minimum total cost by dynamic programming.

    ``costs[partition, t + 1, row]`` is the cost of threshold ``t``, from -1 to the distance.
    """
    _, n_choices, n_rows = costs.shape
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        splits = [
            partition_costs[: total + 1] + min_costs[total::-1]
            for total in range(n_choices)
        ]
        choices.append(np.array([split.argmin(axis=0) for split in splits]))
        min_costs = np.array([split.min(axis=0) for split in splits])

    remaining = np.full(n_rows, n_choices - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(n_rows)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions, with a :func:`_shares_by_distance` table for each of their segments."""

    distance: int
    n_fingerprints: int
    partitions: list[list[int]]
    shares: list[list[np.ndarray]]

    def estimated_candidates(
        self, fingerprints: np.ndarray, partition: int
    ) -> np.ndarray:
        """Estimate how many fingerprints are within ``t`` bits in the partition, as ``[t, row]``.

        Assumes that the partition's segments are independent.
        """
        counts = np.zeros((self.distance + 1, len(fingerprints)))
        counts[0] = self.n_fingerprints
        segments = _split_bits(self.partitions[partition])
        for bits, shares in zip(segments, self.shares[partition], strict=True):
            pmf = shares[:, extract_key(fingerprints, bits)]
            counts = np.array(
                [(counts[: d + 1] * pmf[d::-1]).sum(0) for d in range(len(pmf))]
            )
        return counts.cumsum(axis=0)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return thresholds ``[partition, row]`` minimizing estimated probe and candidate cost."""
        costs = np.zeros((len(self.partitions), self.distance + 2, len(fingerprints)))
        for partition, bits in enumerate(self.partitions):
            probe_costs = [
                [_PROBE_COST * _ball_size(len(bits), t)]
                for t in range(self.distance + 1)
            ]
            costs[partition, 1:] = probe_costs + self.estimated_candidates(
                fingerprints, partition
            )
        return optimize_thresholds(costs)


def plan_search(df: DataFrame, distance: int, parts: int | None = None) -> SearchPlan:
    """Build a search plan in two passes over the ``fingerprint`` column of a materialized table."""
    fingerprints = df.select("fingerprint")
    total = fingerprints.count()

    def count_bit_pairs(batch: pa.RecordBatch) -> np.ndarray:
        bits = (batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS) & 1).astype(
            float
        )
        return (bits.T @ bits).astype(np.int64).ravel()

    cooccurrence = sum_batch_counts(fingerprints, count_bit_pairs, BITS * BITS).reshape(
        BITS, BITS
    )
    partitions = partition_correlated_bits(
        cooccurrence, total, parts or choose_partition_count(total, distance)
    )
    segments = [segment for bits in partitions for segment in _split_bits(bits)]

    def count_values(batch: pa.RecordBatch) -> np.ndarray:
        keys = (
            extract_key(batch["fingerprint"].to_numpy(), segment)
            for segment in segments
        )
        return np.concatenate(
            [np.bincount(key, minlength=2**_PIECE_BITS) for key in keys]
        )

    counts = sum_batch_counts(
        fingerprints, count_values, len(segments) * 2**_PIECE_BITS
    )
    tables = (
        _shares_by_distance(row, distance) for row in counts.reshape(len(segments), -1)
    )
    shares = [[next(tables) for _ in _split_bits(bits)] for bits in partitions]
    return SearchPlan(distance, total, partitions, shares)
