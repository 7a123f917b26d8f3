"""Language identification with a byte-level recurrent network.

The network is trained on a bounded sample of labelled text. It predicts language probabilities for every byte, and
a document's probabilities are the mean over its bytes. Texts are split into fixed-size windows, so thousands of them
are batched into one matrix multiplication and the cost per byte is independent of text length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, map_from_arrays

from cytotally.functions.arrays import constant_array
from cytotally.functions.expressions import alias_exprs
from cytotally.llm.batches import apply_text_kernel, concat_ranges, utf8_bytes
from cytotally.llm.corpus import nest_row, unnest_row
from cytotally.llm.gru import PADDING, Network, train

UNDETERMINED = "und"

MAX_EXCERPTS = 4000
EXCERPT_CHARS = 1000
MAX_LANGUAGES = 250
MIN_SCORE = 0.4

WINDOW_BYTES = 64
_WINDOW_BATCH_SIZE = 512
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier's labels and trained network. ``network`` is None if ``languages`` is empty."""

    languages: tuple[str, ...] = ()
    network: Network | None = None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return probabilities of shape (text, language), averaged over each text's bytes."""
        windows, text_indices = _split_into_windows(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            byte_probabilities = (
                self.network.label(windows[batch])
                * (windows[batch] != PADDING).T[:, None, :]
            )
            np.add.at(sums, text_indices[batch], byte_probabilities.sum(axis=0).T)
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language as ``lang`` and its probability as ``score``."""
        label_indices = np.zeros(len(texts), int)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            probabilities = self.probabilities(texts)
            label_indices = (probabilities.argmax(axis=1) + 1) * has_letter
            scores = probabilities.max(axis=1) * has_letter
        label_names = pa.array([UNDETERMINED, *self.languages])
        return pa.StructArray.from_arrays(
            [label_names.take(label_indices), scores.round(5)], ["lang", "score"]
        )


def fit_language_model(
    labelled_docs: DataFrame,
    max_excerpts: int = MAX_EXCERPTS,
    excerpt_chars: int = EXCERPT_CHARS,
    max_languages: int = MAX_LANGUAGES,
    units: int | None = None,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, skipping rows where either is null or the text has no letters.

    The training sample has at most ``max_excerpts`` distinct excerpts, each of ``excerpt_chars`` characters from a
    random offset in its text, stratified equally across the ``max_languages`` most frequent languages. It is
    deterministic given the rows and the seed. ``units`` per direction defaults to two per language, clamped to [8, 64].
    """
    examples = labelled_docs.select(
        *alias_exprs(text="string(text)", lang="string(lang)")
    ).filter("lang IS NOT NULL")
    counts = dict(
        examples.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_languages)
        .collect()
    )
    fractions = (max_excerpts / len(counts) / count for count in counts.values())
    sample_fraction = map_from_arrays(
        constant_array(counts, "string"), constant_array(fractions, "double")
    )[col("lang")]
    start_expr = f"int(pmod(xxhash64({seed}, text), greatest(length(text) - {excerpt_chars}, 0) + 1))"
    sample = (
        examples.selectExpr(
            "*", f"shiftrightunsigned(xxhash64({seed}, text), 11) / {2**53} AS lot"
        )
        .filter(col("lot") < sample_fraction)
        .selectExpr(
            "lot",
            "lang",
            f"substring(text, {start_expr} + 1, {excerpt_chars}) AS excerpt",
        )
        .filter(col("excerpt").rlike(_LETTER_PATTERN))
        .distinct()
        .orderBy(col("lot") / sample_fraction, "lang")
        .limit(max_excerpts)
        .toArrow()
    )
    if not sample.num_rows:
        return LanguageModel()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, text_indices = _split_into_windows(sample["excerpt"].combine_chunks())
    units = units or min(max(2 * len(languages), 8), 64)
    return LanguageModel(
        tuple(languages), train(windows, labels[text_indices], units, steps, seed)
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability as ``score``, using the full ``text`` as the only input.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model is empty.
    Ties go to the language that sorts first. Existing columns with the same names are replaced.
    """
    prediction = apply_text_kernel(
        model.predict, "text", "struct<lang: string, score: double>"
    )
    return unnest_row(
        nest_row(docs, guess=prediction), lang_pred="guess.lang", score="guess.score"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Apply ``with_language`` and keep rows with an identified language and a score of at least ``min_score``.

    An empty model can't score texts, so in that case only texts without letters are dropped.
    """
    is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return with_language(docs, model).filter(
        is_identified if model.languages else col("text").rlike(_LETTER_PATTERN)
    )


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' bytes as padded fixed-size windows, and the index of each window's source text."""
    data, offsets = utf8_bytes(texts)
    byte_lengths = np.diff(offsets)
    window_counts = -(-byte_lengths // WINDOW_BYTES)
    bytes_left = np.repeat(byte_lengths, window_counts) - WINDOW_BYTES * concat_ranges(
        0, window_counts
    )
    windows = np.full((len(bytes_left), WINDOW_BYTES), PADDING, np.int16)
    windows[np.arange(WINDOW_BYTES) < bytes_left[:, None]] = data
    return windows, np.repeat(np.arange(len(texts)), window_counts)
