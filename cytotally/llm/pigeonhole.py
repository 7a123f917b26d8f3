"""Plan a Hamming-space search using the general pigeonhole principle (Qin et al., 2018).

The 64 bits are split into ``m`` partitions, with thresholds of at least -1 that sum to ``distance - m + 1``. Two codes
within the distance must then be within the threshold in at least one partition. Any such allocation finds every
neighbour, so each code uses the one with the fewest expected candidates. Estimates affect cost, not correctness.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 64

# Shuffling a probe to its bucket costs about as much as verifying this many candidates.
PROBE_COST = 48

# Partitions are split into fields of at most this many bits, with exact counts kept per field.
_FIELD_BITS = 16


@dataclass(frozen=True)
class ProbePlan:
    """Each partition's bit positions, and the ``compute_distance_distribution`` result for each of its fields."""

    distance: int
    num_codes: int
    partitions: list[np.ndarray]
    rings: list[list[np.ndarray]]

    def buckets(self, bits: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by (partition, code): the code's bits in the partition, prefixed by its index."""
        return np.stack(
            [
                index << 32 | _bits_to_int(bits, positions)
                for index, positions in enumerate(self.partitions)
            ]
        )

    def costs(self, bits: np.ndarray) -> np.ndarray:
        """Estimate probe and candidate cost by (partition, threshold + 1, code), assuming independent fields."""
        distances = range(self.distance + 1)
        costs = np.zeros((len(self.partitions), self.distance + 2, len(bits)))
        for cost, positions, distributions in zip(costs, self.partitions, self.rings):
            pmf, *other_pmfs = (
                distribution[:, _bits_to_int(bits, field)]
                for field, distribution in zip(_fields(positions), distributions)
            )
            for other_pmf in other_pmfs:
                pmf = np.stack(
                    [(pmf[: d + 1] * other_pmf[d::-1]).sum(axis=0) for d in distances]
                )
            num_probes = np.array([[comb(len(positions), d)] for d in distances])
            cost[1:] = np.cumsum(self.num_codes * pmf + PROBE_COST * num_probes, axis=0)
        return costs

    def probes(self, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of the bucket keys to probe and the row indices of the probing codes."""
        for positions, bucket_keys, thresholds in zip(
            self.partitions, self.buckets(bits), allocate_thresholds(self.costs(bits))
        ):
            for d in range(thresholds.max(initial=-1) + 1):
                flip_masks = np.fromiter(
                    map(sum, combinations(1 << np.arange(len(positions)), d)), np.int64
                )
                rows = np.flatnonzero(thresholds >= d)
                for chunk in np.array_split(
                    rows, len(rows) * len(flip_masks) // 2**20 + 1
                ):
                    yield (bucket_keys[chunk, None] ^ flip_masks).ravel(), np.repeat(
                        chunk, len(flip_masks)
                    )


def plan_probes(
    codes: DataFrame, distance: int, num_partitions: int | None = None
) -> ProbePlan:
    """Compute bit partitions and counts from the full ``code`` column. Only fixed-size aggregates are collected.

    ``num_partitions`` defaults to the count with the lowest estimated cost: more codes favour fewer, wider partitions.
    """
    if not 0 <= distance < BITS or not 2 <= (num_partitions or 2) <= BITS:
        raise ValueError(
            f"The distance must be from 0 to {BITS - 1}, with 2 to {BITS} partitions."
        )
    num_codes = codes.count()
    cooccurrence = _aggregate_bit_counts(
        codes, lambda bits: bits.T.astype(float) @ bits, BITS**2
    ).reshape(BITS, BITS)
    partitions = group_bits(
        cooccurrence / max(num_codes, 1),
        num_partitions or _choose_num_partitions(num_codes, distance),
    )

    fields = [field for positions in partitions for field in _fields(positions)]
    counts = _aggregate_bit_counts(
        codes,
        lambda bits: np.stack(
            [
                np.bincount(_bits_to_int(bits, field), minlength=2**_FIELD_BITS)
                for field in fields
            ]
        ),
        len(fields) * 2**_FIELD_BITS,
    )
    frequencies = iter(counts.reshape(len(fields), -1) / max(num_codes, 1))
    distributions = [
        [
            compute_distance_distribution(
                next(frequencies)[: 2 ** len(field)], distance
            )
            for field in _fields(positions)
        ]
        for positions in partitions
    ]
    return ProbePlan(distance, num_codes, partitions, distributions)


def unpack_bits(codes: np.ndarray) -> np.ndarray:
    """Unpack 64-bit codes into rows of bits, least significant first."""
    return np.unpackbits(codes.view(np.uint8), bitorder="little").reshape(-1, BITS)


def group_bits(cooccurrence: np.ndarray, num_partitions: int) -> list[np.ndarray]:
    """Group correlated bits into evenly sized partitions, given the fraction of codes with each pair of bits set.

    This concentrates skew in a few partitions, which can be given low thresholds, and keeps the others selective.
    """
    mean = cooccurrence.diagonal()
    std = np.sqrt(mean * (1 - mean))
    affinity = (np.abs(cooccurrence - np.outer(mean, mean)) + 1e-12) / (
        np.outer(std, std) + 1e-12
    )
    np.fill_diagonal(affinity, 0)
    unassigned, partitions = np.ones(BITS, bool), []
    for width in map(len, np.array_split(unassigned, num_partitions)):
        positions = []
        for _ in range(width):
            positions.append(
                np.where(
                    unassigned, affinity[positions or unassigned].sum(axis=0), -1
                ).argmax()
            )
            unassigned[positions[-1]] = False
        partitions.append(np.array(positions))
    return partitions


def compute_distance_distribution(frequencies: np.ndarray, distance: int) -> np.ndarray:
    """Return the fraction of codes exactly ``d`` bits from each value, indexed by (d, value), given value frequencies."""
    distribution = np.zeros((distance + 1, len(frequencies)), np.float32)
    values = np.arange(len(frequencies))
    distribution[0] = frequencies
    for bit in range(len(frequencies).bit_length() - 1):
        distribution[1:] += distribution[:-1, values ^ (1 << bit)]
    return distribution


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the lowest-cost valid thresholds, indexed by (partition, code), using vectorized dynamic programming.

    A threshold ``t`` uses ``t + 1`` units, and the total across partitions must be ``distance + 1``.
    """
    _, num_options, num_codes = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        totals = [
            cost[: units + 1] + min_costs[units::-1] for units in range(num_options)
        ]
        min_costs = np.stack([total.min(axis=0) for total in totals])
        choices.append(np.stack([total.argmin(axis=0) for total in totals]))
    remaining = np.full(num_codes, num_options - 1)
    allocated = []
    for choice in reversed(choices):
        allocated.append(choice[remaining, np.arange(num_codes)])
        remaining = remaining - allocated[-1]
    return np.stack([remaining, *reversed(allocated)]) - 1


def _choose_num_partitions(num_codes: int, distance: int) -> int:
    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        num_probes = sum(
            comb(width, unit // num_partitions) for unit in range(distance + 1)
        )
        return num_probes * (PROBE_COST + num_codes / 2**width)

    return min(range(2, max(distance, 1) + 2), key=estimate_cost)


def _fields(positions: np.ndarray) -> list[np.ndarray]:
    return np.array_split(positions, -(-len(positions) // _FIELD_BITS))


def _bits_to_int(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _aggregate_bit_counts(
    codes: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count_fn`` to the unpacked bits of each batch of codes and sum the counts into a flat array."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (
                count_fn(unpack_bits(batch["code"].to_numpy())).ravel()
                for batch in batches
            ),
            np.zeros(size),
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts != 0]}
        )

    partial_counts = codes.select("code").mapInArrow(
        count_partition, "cell long, count double"
    )
    indices, counts = (
        partial_counts.groupBy("cell").agg(F.sum("count")).toArrow().columns
    )
    return np.bincount(indices.to_numpy(), counts.to_numpy(), size)
