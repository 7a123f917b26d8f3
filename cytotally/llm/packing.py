"""Batch variable-length training sequences, minimizing padding for a limited number of batch shapes.

Every sequence is padded to the upper bound of its length bucket. The bounds are chosen by dynamic programming over
the exact length histogram, and each bucket is then split into batches that fit a token budget.
"""

from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cytotally.functions.expressions import alias_exprs
from cytotally.llm.batches import sizes_to_offsets
from cytotally.llm.checkpoints import checkpoint_dataframe
from cytotally.llm.prefix_sums import with_prefix_sum
from cytotally.operators.keys import join_summary
from cytotally.operators.ordering import (
    KEY_RANGE,
    ROWS_PER_RANGE,
    lookup_range_value,
    with_key_range,
)

MAX_LENGTH = 4096
NUM_BUCKETS = 16
TOKEN_BUDGET = 65_536

_SEQUENCE_COLUMNS = ("doc_id", "n_tokens", "copy", "first_token", "length")
_MIN_RANGES = 64


def plan_batches(
    docs: DataFrame,
    max_length: int = MAX_LENGTH,
    num_buckets: int = NUM_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 0,
) -> DataFrame:
    """Assign all tokens to batches, given each document's ``doc_id`` and ``n_tokens``.

    Returns one row per sequence (``length`` tokens of a document, starting at ``first_token``) with its ``bucket``,
    ``padded_length``, ``batch`` (numbered from 0 across all buckets) and ``slot`` within the batch. A batch holds at
    most ``token_budget`` tokens, including padding, and only a bucket's last batch can be partially filled.

    Documents longer than ``max_length`` are split into several sequences; those with null or no tokens are dropped.
    Duplicate rows are all packed and distinguished by ``copy``, and null is treated as a regular id. Each bucket is
    shuffled deterministically by the seed. Other columns are ignored, and empty input produces no batches.
    """
    if not 0 < max_length <= token_budget or num_buckets < 1:
        raise ValueError(
            "A batch must have room for the longest sequence, and there must be a bucket."
        )
    sequences = checkpoint_dataframe(_split_into_sequences(docs, max_length))
    # Safe to collect: the histogram has at most max_length rows.
    histogram = np.array(
        sorted(sequences.groupBy("length").count().collect()), np.int64
    ).reshape(-1, 2)
    lengths, counts = histogram.T
    bounds = find_optimal_bucket_bounds(lengths, counts, num_buckets)

    bucket_sizes = np.diff(
        sizes_to_offsets(counts)[np.searchsorted(lengths, [0, *bounds], "right")]
    ).tolist()
    capacities = [token_budget // bound for bound in bounds]
    batch_offsets = accumulate(
        (-(-size // capacity) for size, capacity in zip(bucket_sizes, capacities)),
        initial=0,
    )
    bucketed_df = with_key_range(
        sequences, "length", [bound + 1 for bound in bounds[:-1]]
    ).select(
        *_SEQUENCE_COLUMNS,
        col(KEY_RANGE).alias("bucket"),
        lookup_range_value(bounds, "int").alias("padded_length"),
        lookup_range_value(capacities, "int").alias("capacity"),
        lookup_range_value(batch_offsets, "bigint").alias("first_batch"),
        *alias_exprs(
            lot=f"shiftrightunsigned(xxhash64({seed}, doc_id, n_tokens, copy, first_token), 1)"
        ),
    )

    range_width = 2**63 // max(
        _MIN_RANGES, max(bucket_sizes, default=0) // ROWS_PER_RANGE
    )
    ranged_df = bucketed_df.selectExpr("*", f"lot div {range_width} AS {KEY_RANGE}")
    ranked_df = with_prefix_sum(
        ranged_df, "1", "lot, doc_id, n_tokens, copy, first_token", group="bucket"
    )
    position_cols = alias_exprs(
        batch="first_batch + total_before div capacity",
        slot="int(total_before % capacity)",
    )
    return ranked_df.select(
        *_SEQUENCE_COLUMNS, "bucket", "padded_length", *position_cols
    )


def fill_batches(plan: DataFrame, tokens: DataFrame, pad_id: int = 0) -> DataFrame:
    """Build the planned batches from token ``ids``: one row per batch, with ``lengths`` and padded ``input_ids``.

    ``tokens`` must have one row per ``doc_id``. Batch size is bounded by the token budget, so a batch fits in any task.
    """
    padded_expr = f"concat(slice(ids, int(first_token) + 1, length), array_repeat({pad_id}, padded_length - length))"
    return (
        join_summary(plan, tokens.select("doc_id", "ids"), ["doc_id"])
        .groupBy("bucket", "batch")
        .agg(
            *alias_exprs(
                slots=f"sort_array(collect_list(struct(slot, length, {padded_expr} AS ids)))"
            )
        )
        .selectExpr(
            "bucket", "batch", "slots.length AS lengths", "slots.ids AS input_ids"
        )
    )


def find_optimal_bucket_bounds(
    lengths: np.ndarray, counts: np.ndarray, num_buckets: int
) -> list[int]:
    """Return at most ``num_buckets`` upper bounds that minimize padding, given a histogram sorted by ascending length.

    ``min_costs[j]`` is the minimum padded token count for the ``j`` shortest lengths; each pass allows one more bucket.
    The last bucket's optimal start is non-decreasing in ``j``, so a pass takes ``O(n log n)`` by divide and conquer.
    Ties are broken in favour of lower bounds.
    """
    cumulative_counts = sizes_to_offsets(counts)
    num_lengths = len(lengths)
    min_costs = np.concatenate([[0], lengths * cumulative_counts[1:]])
    backpointers = [np.zeros(num_lengths + 1, int)]
    for _ in range(min(num_buckets, num_lengths) - 1):
        next_costs = np.zeros_like(min_costs)
        best_starts = np.zeros(num_lengths + 1, int)
        stack = [(1, num_lengths, 0, num_lengths - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_start, min(max_start, end - 1) + 1)
                costs = min_costs[candidates] + lengths[end - 1] * (
                    cumulative_counts[end] - cumulative_counts[candidates]
                )
                next_costs[end], best_starts[end] = (
                    costs.min(),
                    min_start + costs.argmin(),
                )
                stack += [
                    (low, end - 1, min_start, best_starts[end]),
                    (end + 1, high, best_starts[end], max_start),
                ]
        min_costs = next_costs
        backpointers.append(best_starts)

    bounds, end = [], num_lengths
    while end:
        bounds.append(int(lengths[end - 1]))
        end = backpointers.pop()[end]
    return bounds[::-1]


def _split_into_sequences(docs: DataFrame, max_length: int) -> DataFrame:
    return (
        docs.select(*alias_exprs(doc_id="bigint(doc_id)", n_tokens="bigint(n_tokens)"))
        .filter("n_tokens > 0")
        .groupBy("doc_id", "n_tokens")
        .count()
        .selectExpr("doc_id", "n_tokens", "explode(sequence(0, count - 1)) AS copy")
        .selectExpr(
            "*", f"explode(sequence(0, n_tokens - 1, {max_length})) AS first_token"
        )
        .selectExpr("*", f"int(least({max_length}, n_tokens - first_token)) AS length")
    )
