"""Text tokenization with a pretrained tokenizer from the ``tokenizers`` library.

Most words in a corpus are repeated, so texts are pre-tokenized into pieces at boundaries that no token spans, and
each distinct piece is encoded once. The resulting ids match those from encoding the whole text.
"""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from tokenizers import Tokenizer

from cytotally.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    slice_by_weight,
    iter_text_slices,
    utf8_bytes,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

_SLICE_BYTES = 4 * 2**20
_CALL_BYTES = 4096
_CACHE_BYTES = 24 * 2**20

# Piecewise encoding is enabled only if it matches whole-text encoding on this text.
_PROBE_TEXT = (
    "It's a test,  isn't it? Yes.\n\nÉté naïve\N{NO-BREAK SPACE} \N{EM SPACE}  x. 12, 3.5 "
    "e\N{COMBINING ACUTE ACCENT} ΟΔΟΣ. 日本語 a.'s U.S. end,\n \tof it "
)


class Vocabulary:
    """A tokenizer definition broadcast to the executors. Defaults to a file in ``$TOKENIZER_DIR``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        end_id: int = END_OF_DOCUMENT,
    ) -> None:
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        self.end_id = end_id
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    @property
    def _encoder(self) -> "PieceEncoder":
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its piece cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = PieceEncoder(
                Tokenizer.from_str(worker_state["definition"])
            )
        return worker_state["encoder"]

    @property
    def bits(self) -> int:
        """The minimum bit width needed to store any token id."""
        return max(1, self.end_id, self._encoder.largest_id).bit_length()

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text token counts for each slice of ``texts``.

        Each text is encoded without truncation and followed by ``end_id``. Nulls are treated as empty strings.
        """
        for text_slice in iter_text_slices(texts, _SLICE_BYTES):
            ids, sizes = self._encoder.encode(text_slice)
            yield np.insert(ids, np.cumsum(sizes), self.end_id), sizes + 1

    def token_ids(self, text_expr: str) -> Column:
        """Return an array column of each text's token ids, including ``end_id``."""

        @arrow_udf("array<int>")
        def token_ids(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    to_list_array(ids, sizes_to_offsets(sizes))
                    for ids, sizes in self.encode(texts)
                ]
            )

        return token_ids.asNondeterministic()(expr(f"string({text_expr})"))

    def token_count(self, text_expr: str) -> Column:
        """Return a column of each text's token count, including ``end_id``."""

        @arrow_udf("bigint")
        def token_count(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    list(
                        map(self._encoder.count, iter_text_slices(texts, _SLICE_BYTES))
                    )
                )
                + 1
            )

        return token_count.asNondeterministic()(expr(f"string({text_expr})"))


class PieceEncoder:
    """Encodes texts piecewise, with a size-bounded cache of token ids per piece."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self.largest_id = max(tokenizer.get_vocab().values())
        self._pieces = pa.array([], pa.large_string())
        self._ids = np.zeros(0, "i4")
        self._sizes = np.zeros(0, "i4")
        probe = pa.array(
            [
                _PROBE_TEXT
                + " ".join(
                    token.content
                    for token in tokenizer.get_added_tokens_decoder().values()
                )
            ]
        )
        self.piecewise = np.array_equal(self._by_piece(probe)[0], self._whole(probe)[0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts. ``texts`` must not contain nulls."""
        return self._by_piece(texts) if self.piecewise else self._whole(texts)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text. In piecewise mode, this avoids materializing the full id array."""
        if not self.piecewise:
            return self._whole(texts)[1]
        pieces, text_offsets = _pre_tokenize(texts)
        _, _, sizes = self._look_up(pieces.dictionary)
        return np.diff(sizes_to_offsets(sizes[pieces.indices.to_numpy()])[text_offsets])

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids_per_text), np.int32), np.fromiter(
            map(len, ids_per_text), np.int64
        )

    def _by_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces, text_offsets = _pre_tokenize(texts)
        ids, starts, sizes = self._look_up(pieces.dictionary)
        piece_indices = pieces.indices.to_numpy()
        sizes = sizes[piece_indices]
        return ids[concat_ranges(starts[piece_indices], sizes)], np.diff(
            sizes_to_offsets(sizes)[text_offsets]
        )

    def _look_up(
        self, distinct_pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each piece's offset and length in it, encoding any cache misses."""
        matches = (
            pc.index_in(self._pieces, value_set=distinct_pieces)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = distinct_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )

        ids, sizes = [self._ids], [self._sizes]
        for batch_slice in slice_by_weight(
            pc.binary_length(cache_misses).to_numpy(), _CALL_BYTES
        ):
            pieces = cache_misses[batch_slice].to_numpy(zero_copy_only=False).tolist()
            encoding = self._tokenizer.encode(
                pieces, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            sizes.append(
                np.bincount(
                    np.array(encoding.word_ids, np.intp), minlength=len(pieces)
                ).astype(np.int32)
            )
        ids = np.concatenate(ids)
        sizes = np.concatenate(sizes)
        if self._pieces.nbytes + cache_misses.nbytes <= _CACHE_BYTES:
            self._pieces, self._ids, self._sizes = (
                pa.concat_arrays([self._pieces, cache_misses]),
                ids,
                sizes,
            )
        return ids, sizes_to_offsets(sizes)[cache_indices], sizes[cache_indices]


def _pre_tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into dictionary-encoded pieces and return them with the offsets delimiting each text's pieces.

    A new piece starts at each run of whitespace, and at a comma or full stop that follows a letter.
    """
    data, text_offsets = utf8_bytes(texts)
    previous, current = data[:-1], data[1:]
    follows_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    starts_whitespace = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > 0x20
    )
    split_points = (
        np.flatnonzero(
            starts_whitespace
            | (follows_letter & ((current == ord(",")) | (current == ord("."))))
        )
        + 1
    )
    # Non-ASCII whitespace starts with one of these UTF-8 lead bytes and must not be split from a following space.
    split_points = split_points[
        (data[split_points - 2] != 0xC2)
        & ((data[split_points - 3] < 0xE1) | (data[split_points - 3] > 0xE3))
    ]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points] = is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    pieces = pa.Array.from_buffers(
        pa.large_string(),
        len(piece_offsets) - 1,
        [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)],
    )
    return pieces.dictionary_encode(), np.searchsorted(piece_offsets, text_offsets)
