"""Suffix array and longest common prefix (LCP) construction for many sequences, using only DataFrame operations.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993). A suffix's rank is the number of suffixes known to be
smaller, so refining one equivalence class of prefixes changes no other rank, and sequences whose suffixes all have
unique ranks exit the loop early. Each sequence ends in a unique sentinel smaller than all symbols, so no ties remain.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from cytotally.functions.expressions import UNBOUNDED_FRAME, alias_exprs, over
from cytotally.llm.checkpoints import checkpoint_dataframe
from cytotally.llm.prefix_sums import with_prefix_sum
from cytotally.operators.ordering import KEY_RANGE

# Distinct integer keys are bucketed into ranges of 2 ** RANGE_BITS, each processed by a single task.
RANGE_BITS = 12

# A suffix class is skewed if its size exceeds both this threshold and the average suffix count per shuffle partition.
_SMALL_CLASS_THRESHOLD = 256

_SUFFIX_COLUMNS = ("sequence", "offset", "preceded_by")


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Sort all suffixes of the ``symbols`` arrays, keyed by a unique ``sequence`` id. Both must be non-negative.

    Returns each suffix's ``sequence``, ``offset``, zero-based ``rank`` and ``lcp``, the length of its common prefix
    with the previous suffix in rank order. ``sequences`` is scanned several times, so it should be materialized.
    """
    return _with_lcp(_rank_suffixes(sequences), sequences)


def _rank_suffixes(sequences: DataFrame) -> DataFrame:
    """Compute each suffix's rank and ``parted_at``, the prefix length that first split it from its predecessor."""
    max_class_size = sequences.agg(F.sum(size("symbols"))).first()[0] or 1
    skew_threshold = max(
        _SMALL_CLASS_THRESHOLD,
        max_class_size
        // int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    initial_columns = alias_exprs(
        preceded_by="get(symbols, offset - 1)",
        rank="0L",
        parted_at="1",
        class_size=f"{max_class_size}L",
    )
    suffixes = sequences.selectExpr(
        "sequence", "symbols", "posexplode(symbols) AS (offset, next_rank)"
    )
    suffixes = suffixes.select("sequence", "offset", "next_rank", *initial_columns)
    checkpoints, prefix_length = [], 1
    while max_class_size:
        split = _split_small_classes(suffixes.filter(f"class_size <= {skew_threshold}"))
        if max_class_size > skew_threshold:
            split = split.unionByName(
                _split_skewed_classes(suffixes.filter(f"class_size > {skew_threshold}"))
            )
        checkpoints.append(checkpoint_dataframe(_update_ranks(split, prefix_length)))
        suffixes = checkpoints[-1].filter("NOT sorted")
        prefix_length = 2 * prefix_length
        max_class_size = suffixes.agg(F.max("class_size")).first()[0]
    return checkpoint_dataframe(
        reduce(DataFrame.union, checkpoints)
        .filter("sorted")
        .select(*_SUFFIX_COLUMNS, "rank", "parted_at")
    )


def _split_small_classes(suffixes: DataFrame) -> DataFrame:
    """Count the suffixes in the same class with a smaller (``total_before``) or equal (``count``) ``next_rank``."""
    window = "PARTITION BY rank ORDER BY next_rank"
    tie_count = f"count(*) OVER ({window} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
    return suffixes.select(
        "*", *alias_exprs(total_before=f"rank() OVER ({window}) - 1L", count=tie_count)
    )


def _split_skewed_classes(suffixes: DataFrame) -> DataFrame:
    """Add ``total_before`` and ``count`` with a distributed prefix sum, for classes too large to sort in one task."""
    subclass_counts = (
        suffixes.groupBy("rank", "next_rank")
        .count()
        .selectExpr("*", f"next_rank >> {RANGE_BITS} AS {KEY_RANGE}")
    )
    subclass_counts = with_prefix_sum(
        subclass_counts, "count", "next_rank", group="rank"
    ).drop(KEY_RANGE)
    return suffixes.join(subclass_counts, ["rank", "next_rank"])


def _update_ranks(split: DataFrame, prefix_length: int) -> DataFrame:
    """Rank the split classes, look up the rank ``prefix_length`` symbols ahead, and flag ``sorted`` sequences."""
    parted_at = f"if(total_before > 0, {prefix_length}, parted_at)"
    ranked = split.select(
        *_SUFFIX_COLUMNS,
        *alias_exprs(
            rank="rank + total_before", parted_at=parted_at, class_size="count"
        ),
    )
    lead_rank = (
        f"lead(rank, {prefix_length}) OVER (PARTITION BY sequence ORDER BY offset)"
    )
    is_sorted = f"max(class_size) {over(['sequence'], 'offset', UNBOUNDED_FRAME)} = 1"
    return ranked.select(
        "*",
        *alias_exprs(
            next_rank=f"coalesce({lead_rank}, -1 - sequence)", sorted=is_sorted
        ),
    )


def _with_lcp(ranked: DataFrame, sequences: DataFrame) -> DataFrame:
    """Add ``lcp``, comparing symbols only for irreducible values (Kärkkäinen, Manzini and Puglisi, 2009).

    If a suffix and its predecessor in rank order follow the same symbol, their common prefix ends where that of the
    suffix one offset earlier does. Otherwise, ``parted_at / 2 <= lcp < parted_at``.
    This takes at most ``n log n`` comparisons, regardless of the length and similarity of the sequences.
    """
    predecessors = ranked.select(
        *alias_exprs(
            rank="rank + 1",
            other="sequence",
            other_offset="offset",
            other_before="preceded_by",
        )
    )
    irreducible_pairs = (
        ranked.filter("parted_at > 1")
        .join(predecessors, "rank")
        .filter("NOT coalesce(preceded_by = other_before, false)")
        .selectExpr(
            "sequence", "offset", "other", "other_offset", "parted_at >> 1 AS half"
        )
    )
    predecessor_slice = "slice(symbols, other_offset + half + 1, half)"
    first_mismatch = (
        f"array_position(zip_with(mine, {predecessor_slice}, (a, b) -> a <=> b), false)"
    )
    prefix_ends = (
        irreducible_pairs.join(sequences.select("sequence", "symbols"), "sequence")
        .selectExpr(
            "* EXCEPT (symbols)",
            "array_append(slice(symbols, offset + half + 1, half), -1L) AS mine",
        )
        .join(sequences.selectExpr("sequence AS other", "symbols"), "other")
        .selectExpr(
            "sequence", "offset", f"offset + half + {first_mismatch} - 1 AS shared_upto"
        )
    )
    # Union the few compared suffixes in as rows with a null rank to avoid a join.
    lcp = "int(greatest(max(shared_upto) OVER (PARTITION BY sequence ORDER BY offset) - offset, 0))"
    combined = ranked.select("sequence", "offset", "rank").unionByName(
        prefix_ends, allowMissingColumns=True
    )
    return combined.select("sequence", "offset", "rank", *alias_exprs(lcp=lcp)).filter(
        "rank IS NOT NULL"
    )
