"""Size-balanced sharding by histogram sort (Kalé and Krishnan, 1993). No Python workers are started.

Documents are sorted by a key whose high bits hash the text and whose low bits hash the id. This shuffles the corpus
while keeping identical texts (a *group*) adjacent. Candidate boundaries (*probes*) are evaluated by counting the exact
bytes below them, and refined until each boundary is within tolerance. The documents then move in a single shuffle.
"""

import heapq
from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

from cytotally.functions.expressions import alias_exprs
from cytotally.llm.checkpoints import checkpoint_dataframe
from cytotally.llm.corpus import nest_row, unnest_row
from cytotally.operators.ordering import KEY_RANGE, lookup_range_value, with_key_range

# Bytes per row in a shard, excluding the text.
ROW_OVERHEAD = 16
TOLERANCE = 0.01

_MEMBER_BITS = 23
_NUM_GROUPS = 2 ** (63 - _MEMBER_BITS)
_SHARD_KEY = (
    f"shiftleft(shiftrightunsigned(xxhash64(string(text)), {_MEMBER_BITS + 1}), {_MEMBER_BITS})"
    f" + pmod(xxhash64(doc_id), {2**_MEMBER_BITS})"
)
_ROW_SIZE = f"coalesce(octet_length(string(text)), 0) + {ROW_OVERHEAD}L"

_PROBES_PER_STEP = 16

# Each key interval is sorted by one task, so intervals are split to this size unless that would create too many.
_CELL_BYTES, _MOST_CELLS = 64 * 2**20, 2**15


class _KeyInterval(NamedTuple):
    """Key bounds, row count and byte size of the rows between two adjacent probes."""

    low: int
    high: int
    rows: int
    size: int

    @property
    def group(self) -> int:
        return self.low >> _MEMBER_BITS


def with_shards(
    docs: DataFrame, num_shards: int, tolerance: float = TOLERANCE
) -> DataFrame:
    """Add each row's ``size`` in bytes, its ``shard``, and its ``slot`` in the shard, numbered consecutively from 0.

    Every shard is within ``tolerance`` of the mean size, or within one document if documents exceed that margin.
    Identical texts are co-located unless they don't fit in one shard, in which case balance takes priority.
    The result depends only on the rows' ``doc_id`` and ``text``.

    Null text counts as zero bytes, and null is treated as a regular id. Rows with the same id and text get adjacent
    slots. Small inputs may leave some shards empty. Existing columns with the same names are overwritten.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError("There must be a shard, and a tolerance above 0.")
    keyed_df = nest_row(docs, key=_SHARD_KEY, size=_ROW_SIZE)
    key_sizes = checkpoint_dataframe(keyed_df.select("key", "size"))
    target_size = (key_sizes.agg(F.sum("size")).first()[0] or 0) / num_shards
    shard_by_group, remaining_capacity = _assign_oversized_groups(
        key_sizes, num_shards, target_size, tolerance
    )
    target_offsets = list(accumulate(remaining_capacity))[:-1]
    intervals = _refine_intervals(
        key_sizes, target_offsets, set(shard_by_group), target_size, tolerance
    )

    shards = []
    slot_offsets = []
    row_counts = [0] * num_shards
    byte_offset = 0
    for interval in intervals:
        shard = shard_by_group.get(
            interval.group, bisect_left(target_offsets, byte_offset + interval.size / 2)
        )
        byte_offset += 0 if interval.group in shard_by_group else interval.size
        shards.append(shard)
        slot_offsets.append(row_counts[shard])
        row_counts[shard] += interval.rows

    ranged_df = with_key_range(
        keyed_df, "key", [interval.low for interval in intervals[1:]]
    )
    index_in_range = expr(
        f"row_number() OVER (PARTITION BY {KEY_RANGE} ORDER BY key, row.doc_id) - 1"
    )
    slot = lookup_range_value(slot_offsets, "bigint") + index_in_range
    return unnest_row(
        ranged_df, size="size", shard=lookup_range_value(shards, "int"), slot=slot
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``with_shards`` output to a new Parquet directory, partitioned by shard with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _assign_oversized_groups(
    key_sizes: DataFrame, num_shards: int, target_size: float, tolerance: float
) -> tuple[dict[int, int], list[float]]:
    """Assign groups larger than the boundary tolerance to shards, and return each shard's remaining capacity as well.

    There are fewer than ``num_shards / tolerance`` such groups, as each exceeds ``tolerance * target_size`` bytes.
    """
    groups = key_sizes.groupBy(shiftright("key", _MEMBER_BITS).alias("group")).agg(
        *alias_exprs(size="sum(size)", n="count(*)")
    )
    oversized_groups = groups.filter(
        (col("n") > 1) & (col("size") > tolerance * target_size)
    ).select("size", "group")
    shard_by_group = {}
    loads = [(0, shard) for shard in range(num_shards)]
    for size, group in sorted(oversized_groups.collect(), reverse=True):
        load, shard = loads[0]
        if load + size <= target_size:
            shard_by_group[group] = shard
            heapq.heapreplace(loads, (load + size, shard))
    return shard_by_group, [
        target_size - load for load, _ in sorted(loads, key=lambda entry: entry[1])
    ]


def _refine_intervals(
    key_sizes: DataFrame,
    target_offsets: list[float],
    assigned_groups: set[int],
    target_size: float,
    tolerance: float,
) -> list[_KeyInterval]:
    """Split key intervals until each target byte offset, excluding assigned groups, is near an interval boundary."""
    num_shards = len(target_offsets) + 1
    boundary_groups = {
        *_evenly_spaced_ints(1, _NUM_GROUPS - 1, _PROBES_PER_STEP * num_shards),
        *assigned_groups,
        *(g + 1 for g in assigned_groups),
    }
    probes = {group << _MEMBER_BITS for group in boundary_groups if group < _NUM_GROUPS}
    max_interval_bytes = max(_CELL_BYTES, target_size * num_shards / _MOST_CELLS)
    while True:
        grouped_by_range = with_key_range(key_sizes, "key", sorted(probes)).groupBy(
            KEY_RANGE
        )
        range_stats = grouped_by_range.agg(
            *alias_exprs(
                low="min(key)", high="max(key)", rows="count(*)", size="sum(size)"
            )
        )
        intervals = sorted(
            _KeyInterval(*row) for row in range_stats.drop(KEY_RANGE).collect()
        )

        unassigned = [
            interval for interval in intervals if interval.group not in assigned_groups
        ]
        byte_offsets = [0, *accumulate(interval.size for interval in unassigned)]
        probe_counts = {
            interval: int(interval.size // max_interval_bytes) + 1
            for interval in intervals
            if interval.size > max_interval_bytes
        }
        for target in target_offsets:
            index = bisect_right(byte_offsets, target) - 1
            if (
                index < len(unassigned)
                and min(target - byte_offsets[index], byte_offsets[index + 1] - target)
                > tolerance * target_size / 2
            ):
                probe_counts[unassigned[index]] = _PROBES_PER_STEP
        new_probes = {
            probe
            for interval, count in probe_counts.items()
            for probe in _choose_probes(interval, count)
        }
        if not new_probes:
            return intervals
        probes |= new_probes


def _choose_probes(interval: _KeyInterval, count: int) -> set[int]:
    """Return probes that split an interval at group boundaries, or between rows if it contains only one group."""
    boundary_groups = _evenly_spaced_ints(
        interval.group + 1, interval.high >> _MEMBER_BITS, count
    )
    return {group << _MEMBER_BITS for group in boundary_groups} or _evenly_spaced_ints(
        interval.low + 1, interval.high, count
    )


def _evenly_spaced_ints(first: int, last: int, count: int) -> set[int]:
    """Return up to ``count`` evenly spaced integers from an inclusive range, which may be empty."""
    return {
        first + (last - first + 1) * step // (count + 1)
        for step in range(1, count + 1)
        if first <= last
    }
