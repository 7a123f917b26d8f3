"""Scored adjacency lists, stored as table rows in Spark and as flat arrays inside a task.

Owners (sources) and nodes (targets) are indexed from 0. Tasks process blocks of consecutive indices.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from cytotally.functions.expressions import alias_exprs
from cytotally.llm.batches import (
    to_list_array,
    flatten_lists,
    list_sizes,
    concat_ranges,
    find_run_offsets,
)

ADJACENCY_SCHEMA = (
    "owner long, nodes array<long>, scores array<double>, fresh array<boolean>"
)


class Edges(NamedTuple):
    """A columnar edge list. Edge ``i`` goes from ``owners[i]`` to ``nodes[i]`` and is ``fresh`` until traversed."""

    owners: np.ndarray
    nodes: np.ndarray
    scores: np.ndarray
    fresh: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Edges":
        owners = np.repeat(table["owner"].to_numpy(), list_sizes(table["nodes"]))
        return cls(
            owners,
            flatten_lists(table["nodes"]),
            flatten_lists(table["scores"]),
            flatten_lists(table["fresh"]),
        )

    def to_lists(self) -> pa.Table:
        """Convert to an adjacency table with one row per run of edges with the same owner."""
        offsets = find_run_offsets(self.owners)
        list_columns = {
            name: to_list_array(getattr(self, name), offsets)
            for name in self._fields[1:]
        }
        return pa.table({"owner": self.owners[offsets[:-1]], **list_columns})

    def plus(self, other: "Edges") -> "Edges":
        return Edges(*map(np.concatenate, zip(self, other)))

    def pick(self, indexer: np.ndarray) -> "Edges":
        return Edges(*(column[indexer] for column in self))

    def reversed(self) -> "Edges":
        return self._replace(owners=self.nodes, nodes=self.owners)

    def floors(self, num_owners: int, k: int) -> np.ndarray:
        """Return each owner's k-th best score, or ``-inf`` if it has fewer edges. Expects the output of ``best(k)``."""
        degrees = np.bincount(self.owners, minlength=num_owners)
        thresholds = np.full(num_owners, -np.inf)
        thresholds[degrees == k] = self.scores[np.cumsum(degrees)[degrees == k] - 1]
        return thresholds

    def best(self, k: int) -> "Edges":
        """Return each owner's top ``k`` distinct nodes by descending score, breaking ties by the smaller node.

        A duplicated edge stays ``fresh`` only if none of its copies has been traversed.
        Either the owners or the nodes must come from one block, so that each pair can be encoded as one integer.
        """
        if not len(self.owners):
            return self
        pair_keys = (self.owners - self.owners.min()) * (np.ptp(self.nodes) + 1) + (
            self.nodes - self.nodes.min()
        )
        order = np.argsort(2 * pair_keys + self.fresh)
        order = order[find_run_offsets(pair_keys[order])[:-1]]
        # Complex numbers sort by real then imaginary part, and a stable sort is fast on input already ordered by owner.
        sort_keys = self.owners[order].astype(complex)
        sort_keys.imag = -self.scores[order]
        offsets = find_run_offsets(sort_keys.real)
        top_k_indices = concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))
        return self.pick(order[np.argsort(sort_keys, kind="stable")[top_k_indices]])


def group_by_block(df: DataFrame, index_col: str, block_size: int) -> GroupedData:
    """Group rows into blocks of ``block_size`` consecutive indices."""
    return df.select("*", *alias_exprs(block=f"{index_col} div {block_size}")).groupBy(
        "block"
    )


def group_into_separate_partitions(
    df: DataFrame, group_col: str, num_groups: int
) -> GroupedData:
    """Group rows by an id below ``num_groups``, one group per partition, so expensive groups never share a task."""
    return df.repartitionById(max(num_groups, 1), group_col).groupBy(group_col)


def choose_block_size(df: DataFrame, num_items: int, max_size: int) -> int:
    """Choose a block size that spreads ``num_items`` across all cores, capped at ``max_size``."""
    return max(
        1,
        min(max_size, -(-num_items // df.sparkSession.sparkContext.defaultParallelism)),
    )


def decode_vectors(vectors: pa.ChunkedArray | pa.Array, dtype: str) -> np.ndarray:
    """Decode vectors serialized as raw bytes into a matrix with one row per vector."""
    return np.frombuffer(
        b"".join(vectors.to_numpy(zero_copy_only=False)), dtype
    ).reshape(len(vectors), -1)
