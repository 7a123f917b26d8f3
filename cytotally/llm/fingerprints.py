"""Document fingerprints as bottom-k sketches (Broder, 1997; Beyer et al., 2007).

A sketch is the sorted array of a text's ``k`` smallest distinct shingle hashes. This is a uniform sample of its
shingles, and sampling is consistent across texts, so sketches can be merged and compared without the original
texts. All results are exact for texts with fewer than ``k`` distinct shingles.

Sketches that are used together must have the same ``k`` and shingle width. The estimators take column names and
return null for a null sketch.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    explode_outer,
    expr,
    get,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from cytotally.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    apply_text_kernel,
    find_run_offsets,
)
from cytotally.llm.words import find_words, hash_shingles, hash_spans

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1


def compute_sketch(
    text_col: str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a full text of any length, ignoring differences in whitespace and ASCII case.

    A text with fewer than ``shingle_words`` words is a single shingle. A null or blank text has an empty sketch.
    """
    return apply_text_kernel(
        partial(_compute_sketch_batch, k=k, shingle_words=shingle_words),
        text_col,
        "array<bigint>",
    )


def merge_sketch_pair(left: str, right: str, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingles.

    Merging chunks that overlap by ``shingle_words - 1`` words gives the sketch of the full text.
    """
    return F.slice(array_sort(array_union(left, right)), 1, k)


def merge_sketches(
    df: DataFrame, keys: Sequence[str], sketch_col: str, k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches by key, such as per source or per chunked document. Null sketches count as empty.

    Each task emits at most ``k`` hashes per key, so skewed keys are safe.
    """
    hashes_df = df.select(
        struct(*keys).alias("key"), explode_outer(sketch_col).alias("hash")
    ).distinct()
    ranked_df = hashes_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY hash NULLS LAST) AS place"
    )
    bottom_k_df = (
        ranked_df.filter(f"place <= {k}")
        .groupBy("key")
        .agg(sort_array(collect_list("hash")).alias("hashes"))
    )
    return bottom_k_df.select("key.*", col("hashes").alias(sketch_col))


def estimate_jaccard(left: str, right: str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets; 1 if both are empty."""
    intersection_size = array_size(array_intersect(left, right))
    threshold = _common_hash_threshold(left, right, k)
    union_size = (
        _count_at_most(left, threshold)
        + _count_at_most(right, threshold)
        - intersection_size
    )
    return coalesce(
        try_divide(intersection_size, union_size), when(intersection_size == 0, 1.0)
    )


def estimate_containment(query: str, reference: str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``; 1 if ``query`` has none.

    Null if the query text is so much smaller that none of its hashes falls in the range that both sketches cover.
    """
    intersection_size = array_size(array_intersect(query, reference))
    estimate = try_divide(
        intersection_size,
        _count_at_most(query, _common_hash_threshold(query, reference, k)),
    )
    return coalesce(estimate, when(array_size(query) + intersection_size == 0, 1.0))


def estimate_distinct_shingles(sketch_col: str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the distinct shingle count. The estimate is unbiased, with a relative error near ``1 / sqrt(k)``."""
    return expr(
        f"coalesce({k - 1} / ((get({sketch_col}, {k - 1}) + 1D) / {_MAX_HASH}D), array_size({sketch_col}))"
    )


def sketch_to_hex(sketch_col: str) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return expr(
        f"array_join(transform({sketch_col}, hash -> lpad(hex(hash), 16, '0')), '')"
    )


def _common_hash_threshold(left: str, right: str, k: int) -> Column:
    """Return the hash value up to which both sketches contain every shingle of their text."""
    return least(get(left, k - 1), get(right, k - 1), lit(_MAX_HASH))


def _count_at_most(sketch_col: str, threshold: Column) -> Column:
    return array_size(F.filter(sketch_col, lambda value: value <= threshold))


def _compute_sketch_batch(texts: pa.Array, k: int, shingle_words: int) -> pa.Array:
    words = find_words(pc.ascii_lower(texts))
    word_hashes = hash_spans(words.data, words.starts, words.ends)
    sketches = []
    for start, end in pairwise(words.bounds):
        sorted_hashes = np.sort(
            hash_shingles(word_hashes[start:end], shingle_words) >> 1
        )
        sketches.append(sorted_hashes[find_run_offsets(sorted_hashes)[:-1][:k]])
    return to_list_array(
        np.concatenate(sketches).view(np.int64),
        sizes_to_offsets([len(sketch) for sketch in sketches]),
    )
