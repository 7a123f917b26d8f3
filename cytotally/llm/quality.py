"""Grade document quality with ordinal regression on hashed text features.

Uses the cumulative-link (proportional odds) model of McCullagh, 1980: one weight vector gives a document's
score, and ``P(grade <= j) = sigmoid(threshold[j] - score)`` for ascending thresholds. The model is fitted on a
bounded sample of rated documents and then applied to all documents without a shuffle.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from cytotally.functions.expressions import alias_exprs
from cytotally.llm.adam import Adam
from cytotally.llm.batches import (
    to_list_array,
    flatten_lists,
    list_sizes,
    sizes_to_offsets,
    apply_text_kernel,
    concat_ranges,
    find_run_offsets,
)
from cytotally.llm.checkpoints import checkpoint_dataframe
from cytotally.llm.corpus import nest_row, unnest_row
from cytotally.llm.words import find_words, hash_shingles, hash_spans, mix64

# Grades assigned by ``ratings_from_labels``, from worst to best.
TOXIC, POOR, CLEAN = 0, 1, 2

FEATURE_BITS = 20
MAX_EXAMPLES = 12_000
MAX_FEATURE_VALUES = 8_000_000

_TRAILING_PUNCTUATION = np.frombuffer(b".,;:!?", np.uint8)
_ENDING, _LENGTH, _REPETITION = (kind << 32 for kind in (1, 2, 3))

# Features seen in fewer examples than this get zero weight, since they would only overfit those examples.
_MIN_EXAMPLES = 3
_STEPS = 500
_BATCH = 256
_RATE = 1.0
_LASSO = 0.05


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending ``grades``, the ascending ``thresholds`` between them, and a weight per hashed feature."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def grade_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per grade."""
        features, values, offsets = _extract_features(texts)
        scores = np.add.reduceat(
            self.weights[features] * values, offsets[:-1], dtype=np.float64
        )
        return np.diff(_cumulative_probabilities(self.thresholds, scores))


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Map ``quality`` and ``toxic`` labels to a toxic, poor or clean grade, or null if they are inconclusive."""
    grade_expr = f"CASE toxic WHEN 1 THEN {TOXIC} WHEN 0 THEN CASE quality WHEN 0 THEN {POOR} WHEN 1 THEN {CLEAN} END END"
    return labels.select("doc_id", *alias_exprs(grade=grade_expr))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_feature_values: int = MAX_FEATURE_VALUES,
    seed: int = 0,
) -> OrdinalModel | None:
    """Fit the model to full texts and their integer ``grade``, joined on ``doc_id``. Return None if no rows match.

    Trains on a seeded random sample of at most ``max_examples`` rated documents, reduced further if it has more
    than ``max_feature_values`` features in total. Ratings with a null id or grade are dropped and exact duplicates
    are removed. Conflicting ratings for a document are all kept.
    """
    valid_ratings = ratings.select(
        *alias_exprs(doc_id="bigint(doc_id)", grade="int(grade)")
    ).dropna()
    valid_ratings = valid_ratings.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    sampled_ratings = valid_ratings.orderBy(
        xxhash64(lit(seed), "doc_id", "grade")
    ).limit(max_examples)
    examples = checkpoint_dataframe(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_ratings), "doc_id")
        .select(
            "grade",
            xxhash64(lit(seed), "doc_id", "grade", "text").alias("lot"),
            apply_text_kernel(
                _extract_feature_lists,
                "text",
                "struct<features: array<int>, values: array<float>>",
            ).alias("x"),
        )
        .selectExpr("lot", "grade", "x.*", "size(x.features) AS size")
    )
    example_sizes = (
        examples.select("lot", "size")
        .distinct()
        .orderBy("lot")
        .limit(max_examples)
        .toArrow()
    )
    if not example_sizes.num_rows:
        return None
    num_within_budget = np.searchsorted(
        np.cumsum(example_sizes["size"].to_numpy()), max_feature_values, "right"
    )
    sample = examples.filter(
        col("lot") <= example_sizes["lot"][max(num_within_budget, 1) - 1].as_py()
    )
    return _fit_ordinal_model(
        sample.dropDuplicates(["lot"]).toArrow().sort_by("lot"), seed
    )


def with_quality(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: int = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of a grade of at least ``min_grade``) and a ``keep`` flag.

    ``keep`` is true if that probability is at least ``min_probability``. Texts are scored in full, null is treated as
    empty, and identical texts get identical results. Without a model, both metrics are null and ``keep`` is true.
    Existing columns with the same names are overwritten.
    """
    if model is None:
        return unnest_row(
            nest_row(docs),
            expected_grade="double(NULL)",
            tail_probability="double(NULL)",
            keep="true",
        )

    def score_texts(texts: pa.Array) -> pa.Array:
        probabilities = model.grade_probabilities(texts)
        tail_probability = (
            probabilities[:, model.grades >= min_grade].sum(axis=1).clip(0, 1)
        )
        return pa.StructArray.from_arrays(
            [(probabilities * model.grades).sum(axis=1), tail_probability],
            ["expected", "tail"],
        )

    scored_df = nest_row(
        docs,
        grade=apply_text_kernel(
            score_texts, "text", "struct<expected: double, tail: double>"
        ),
    )
    meets_threshold = col("grade.tail") >= min_probability
    return unnest_row(
        scored_df,
        expected_grade="grade.expected",
        tail_probability="grade.tail",
        keep=meets_threshold,
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed features in CSR form: feature indices, values and row offsets. No row is empty.

    Words and two-byte suffixes are weighted by the square root of their relative frequency in the text. Two additional
    indicator features encode the text's log-length bucket and its repetition bucket.
    """
    data, starts, ends, word_offsets = find_words(pc.ascii_lower(texts))
    num_words = np.diff(word_offsets)
    has_trailing_punct = np.isin(data[ends - 1], _TRAILING_PUNCTUATION) & (
        ends - starts > 1
    )
    word_hashes = hash_spans(data, starts, ends - has_trailing_punct)
    suffixes = (
        data[np.maximum(ends - 2, starts)].astype(np.uint64) << 8 | data[ends - 1]
    )
    repetition_buckets = np.array(
        [
            _bigram_repetition_bucket(word_hashes[start:end])
            for start, end in pairwise(word_offsets)
        ],
        np.uint64,
    )
    length_buckets = np.log2(num_words + 1).astype(np.uint64)

    def pack_keys(rows: np.ndarray, *hash_arrays: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                rows << FEATURE_BITS | (hashes >> (64 - FEATURE_BITS)).view(np.int64)
                for hashes in hash_arrays
            ]
        )

    rows = np.arange(len(texts))
    indicator_keys = pack_keys(
        rows, mix64(length_buckets + _LENGTH), mix64(repetition_buckets + _REPETITION)
    )
    sorted_keys = np.sort(
        np.concatenate(
            [
                indicator_keys,
                pack_keys(
                    np.repeat(rows, num_words), word_hashes, mix64(suffixes + _ENDING)
                ),
            ]
        )
    )
    run_offsets = find_run_offsets(sorted_keys)
    distinct_keys = sorted_keys[run_offsets[:-1]]
    values = np.sqrt(
        np.diff(run_offsets) / np.maximum(num_words, 1)[distinct_keys >> FEATURE_BITS]
    ).astype(np.float32)
    values[np.searchsorted(distinct_keys, indicator_keys)] = 0.25
    return (
        (distinct_keys & (2**FEATURE_BITS - 1)).astype(np.int32),
        values,
        find_run_offsets(distinct_keys >> FEATURE_BITS),
    )


def _bigram_repetition_bucket(word_hashes: np.ndarray) -> int:
    bigrams = np.sort(hash_shingles(word_hashes, 2))
    return 10 * np.count_nonzero(bigrams[1:] == bigrams[:-1]) // max(len(bigrams), 1)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features, values, offsets = _extract_features(texts)
    return pa.StructArray.from_arrays(
        [to_list_array(features, offsets), to_list_array(values, offsets)],
        ["features", "values"],
    )


def _cumulative_probabilities(thresholds: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return ``P(grade <= j)`` for each score, with a leading column of zeros and a trailing column of ones."""
    return 0.5 + 0.5 * np.tanh(
        (np.concatenate([[-np.inf], thresholds, [np.inf]]) - scores[:, None]) / 2
    )


def likelihood_gradient(
    cuts: np.ndarray, scores: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the mean negative log-likelihood with respect to ``cuts`` and ``scores``.

    ``cuts`` holds the first threshold followed by the log gaps between thresholds, so any values give ordered
    thresholds. ``levels`` holds zero-based grade indices.
    """
    gaps = np.exp(cuts[1:])
    rows = np.arange(len(scores))
    cumulative = _cumulative_probabilities(cuts_to_thresholds(cuts), scores)
    lower = cumulative[rows, levels]
    upper = cumulative[rows, levels + 1]
    # A level's probability is upper * (1 - lower) * (1 - exp(-gap)), which can be differentiated without cancellation.
    gap_term = 1 / np.expm1(np.concatenate([[np.inf], gaps, [np.inf]]))[levels]
    upper_grad = np.bincount(levels, upper - 1 - gap_term, len(cuts) + 1)[:-1]
    lower_grad = np.bincount(levels, lower + gap_term, len(cuts) + 1)[1:]
    cut_grad = np.cumsum((upper_grad + lower_grad)[::-1])[::-1] * np.concatenate(
        [[1], gaps]
    )
    return cut_grad / len(scores), (1 - upper - lower) / len(scores)


def cuts_to_thresholds(cuts: np.ndarray) -> np.ndarray:
    """Convert cuts (the first threshold followed by log gaps) to ordered thresholds."""
    return np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))


def _fit_ordinal_model(sample: pa.Table, seed: int) -> OrdinalModel:
    """Maximize the L1-penalized log-likelihood with mini-batch Adam."""
    grades, levels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    all_weights = np.zeros(2**FEATURE_BITS, np.float32)
    if len(grades) == 1:
        return OrdinalModel(grades, np.zeros(0), all_weights)

    features = flatten_lists(sample["features"])
    values = flatten_lists(sample["values"])
    sizes = list_sizes(sample["features"])
    is_frequent = np.bincount(features, minlength=len(all_weights)) >= _MIN_EXAMPLES
    # All rare features share column 0, with a value of 0.
    columns = (np.cumsum(is_frequent, dtype=np.int32) * is_frequent)[features]
    values = values * is_frequent[features]
    weights = np.zeros(is_frequent.sum() + 1)
    cuts = np.zeros(len(grades) - 1)
    offsets = sizes_to_offsets(sizes)
    weight_optimizer = Adam([weights])
    cut_optimizer = Adam([cuts])
    rng = np.random.default_rng(seed)
    for step in range(_STEPS):
        batch = rng.integers(len(levels), size=_BATCH)
        indices = concat_ranges(offsets[batch], sizes[batch])
        scores = np.add.reduceat(
            weights[columns[indices]] * values[indices],
            sizes_to_offsets(sizes[batch])[:-1],
        )
        cut_grad, score_grad = likelihood_gradient(cuts, scores, levels[batch])
        weight_grad = np.bincount(
            columns[indices],
            values[indices] * np.repeat(score_grad, sizes[batch]),
            len(weights),
        )
        learning_rate = _RATE * (1 - step / _STEPS)
        weight_optimizer.step(
            [weight_grad + _LASSO / len(levels) * np.sign(weights)], learning_rate
        )
        cut_optimizer.step([cut_grad], learning_rate / 10)
    all_weights[is_frequent] = weights[1:]
    return OrdinalModel(grades, cuts_to_thresholds(cuts), all_weights)
