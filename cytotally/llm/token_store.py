"""On-disk storage of token ids, bit-packed to the minimum width that the vocabulary requires.

A store is a release with these files::

    ids/000017-<attempt>.bin   blocks of whole documents, in doc_id order within and across files
    index.parquet              per document: doc_id, start, n_tokens, file, block_offset, first, bits

A block begins at byte ``block_offset`` of its file. The id at index ``i`` starts at bit ``i * bits`` of the block,
least significant bit first, and a document's ids start at index ``first``. This allows random access to any id.
``start`` is the total number of ids in all preceding documents.

Each task attempt writes its own file, and the index references only the files of successful attempts.
"""

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cytotally.functions.expressions import alias_exprs
from cytotally.llm.batches import (
    to_list_array,
    read_uint64_at,
    sizes_to_offsets,
    concat_ranges,
)
from cytotally.llm.checkpoints import checkpoint_dataframe
from cytotally.llm.prefix_sums import with_prefix_sum
from cytotally.llm.tokenizing import Vocabulary
from cytotally.operators.ordering import KEY_RANGE
from cytotally.schema import InvalidInput
from cytotally.sources.filesystem import qualify_path
from cytotally.sources.releases import Release, latest_release, publishing

_LOCATION_SCHEMA = (
    "n_tokens long, file string, block_offset long, first long, bits long"
)
INDEX_SCHEMA = f"doc_id long, start long, {_LOCATION_SCHEMA}"

# Ids are packed and unpacked in batches to keep temporary arrays small. Must be a multiple of 8.
_ID_BATCH_SIZE = 2**16


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids below ``2 ** bits``, zero-padding the result to a byte boundary."""
    as_bytes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    chunks = (
        as_bytes[start : start + _ID_BATCH_SIZE]
        for start in range(0, len(ids), _ID_BATCH_SIZE)
    )
    bit_chunks = (
        np.unpackbits(chunk, bitorder="little").reshape(-1, 32)[:, :bits]
        for chunk in chunks
    )
    return b"".join(
        np.packbits(chunk, bitorder="little").tobytes() for chunk in bit_chunks
    )


def unpack_ids(packed: bytes, bits: int, indices: np.ndarray) -> np.ndarray:
    """Read the ids at ``indices`` from a bit-packed buffer. The indices may be in any order."""
    data = np.frombuffer(packed, np.uint8)
    ids = np.empty(len(indices), "<u4")
    for start in range(0, len(indices), _ID_BATCH_SIZE):
        bit_offsets = indices[start : start + _ID_BATCH_SIZE] * bits
        min_byte = bit_offsets.min() >> 3
        max_byte = bit_offsets.max() >> 3
        packed_words = read_uint64_at(
            data[min_byte : max_byte + 8], (bit_offsets >> 3) - min_byte
        )
        ids[start : start + _ID_BATCH_SIZE] = (
            packed_words >> (bit_offsets & 7).view(np.uint64)
        ) & (2**bits - 1)
    return ids


def write_token_store(
    docs: DataFrame, vocabulary: Vocabulary, location: str | None = None
) -> "TokenStore":
    """Tokenize each ``text`` without truncation and publish the ids in ascending ``doc_id`` order, nulls last.

    A null or empty text yields only the end-of-document id. Duplicate rows are kept, and ties on ``doc_id`` are
    broken by a hash of the text. Other columns are ignored, and empty input produces an empty store.
    The location must be on a file system accessible to both Spark and PyArrow.
    """
    keyed_docs = docs.select(
        *alias_exprs(
            doc_id="bigint(doc_id)", text="string(text)", tie="xxhash64(string(text))"
        )
    )
    sort_keys = [keyed_docs["doc_id"].asc_nulls_last(), "tie"]
    sorted_docs = (
        keyed_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("tie")
    )
    with publishing(docs.sparkSession, location) as release:
        write_partition = partial(
            _write_file, vocabulary=vocabulary, folder=_ids_folder(release)
        )
        doc_locations = checkpoint_dataframe(
            sorted_docs.mapInArrow(
                write_partition, f"doc_id long, {KEY_RANGE} long, {_LOCATION_SCHEMA}"
            )
        )
        index = with_prefix_sum(doc_locations, "n_tokens", "block_offset, first")
        release.write(
            index=index.selectExpr(
                "doc_id", "total_before AS start", *doc_locations.columns[2:]
            )
        )
    return TokenStore(release)


@dataclass(frozen=True)
class TokenStore:
    """Reader for a published token store. Results have the columns ``doc_id``, ``start`` and ``ids``."""

    release: Release

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "TokenStore":
        """Open the latest store published at ``location``."""
        release = latest_release(spark, location)
        if release is None:
            raise InvalidInput(f"No token store has been published at {location}")
        return cls(release)

    @property
    def index(self) -> DataFrame:
        return self.release.read("index", INDEX_SCHEMA)

    def documents(
        self, entries: DataFrame | None = None, as_bytes: bool = False
    ) -> DataFrame:
        """Read the token ids of all documents, or of the given index entries, fetching only the byte ranges needed.

        With ``as_bytes``, ids are returned as binary (little-endian uint32) instead of an array.
        """
        entries = self.index if entries is None else entries
        # Set the partition count explicitly: entries are much smaller than their ids, so shuffle size is misleading.
        num_partitions = int(
            entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        blocks = entries.repartition(num_partitions, "file", "block_offset").groupBy(
            "file", "block_offset"
        )
        folder = _ids_folder(self.release)
        return blocks.applyInArrow(
            lambda block: _read_block(block, folder, as_bytes),
            f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}",
        )

    def stretch(self, start: int, count: int) -> DataFrame:
        """Read ``count`` token ids from corpus offset ``start``, returning one row per overlapping document."""
        num_skipped = f"greatest({start} - start, 0)"
        end = f"least(start + n_tokens, {start + count})"
        overlapping = self.index.filter(
            f"start < {start + count} AND start + n_tokens > {start}"
        )
        clipped_columns = alias_exprs(
            start=f"start + {num_skipped}",
            first=f"first + {num_skipped}",
            n_tokens=f"{end} - start - {num_skipped}",
        )
        return self.documents(
            overlapping.select(
                "doc_id", "file", "block_offset", "bits", *clipped_columns
            )
        )


def _ids_folder(release: Release) -> str:
    return qualify_path(release.spark, f"{release.folder}/ids")


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(folder).scheme == "file":
        return fs.LocalFileSystem(), os.path.normpath(folder.removeprefix("file:"))
    return fs.FileSystem.from_uri(folder)


def _write_file(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, folder: str
) -> Iterator[pa.RecordBatch]:
    """Write one partition's token ids to a file and yield the location of each document."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"{partition_id:06d}-{uuid.uuid4().hex}.bin"
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    with file_system.open_output_stream(f"{path}/{file_name}") as file:
        for batch in chain([first_batch], batches):
            row_offset = 0
            for ids, sizes in vocabulary.encode(batch["text"]):
                constant_column = partial(pa.repeat, size=len(sizes))
                doc_locations = {
                    "doc_id": batch["doc_id"].slice(row_offset, len(sizes)),
                    KEY_RANGE: constant_column(partition_id),
                    "n_tokens": sizes,
                    "file": constant_column(file_name),
                    "block_offset": constant_column(file.tell()),
                    "first": sizes_to_offsets(sizes)[:-1],
                    "bits": constant_column(vocabulary.bits),
                }
                file.write(pack_ids(ids, vocabulary.bits))
                row_offset += len(sizes)
                yield pa.record_batch(doc_locations)


def _read_block(entries: pa.Table, folder: str, as_bytes: bool) -> pa.Table:
    file_name, block_offset, bits = (
        entries[column][0].as_py() for column in ("file", "block_offset", "bits")
    )
    first_indices = entries["first"].to_numpy()
    sizes = entries["n_tokens"].to_numpy()
    # Round the start down to a multiple of 8, since every eighth id is byte-aligned.
    start_index = int(first_indices.min()) // 8 * 8
    end_index = int((first_indices + sizes).max())
    num_bytes = ((end_index - start_index) * bits + 7) // 8
    file_system, path = _resolve_filesystem(folder)
    with file_system.open_input_file(f"{path}/{file_name}") as file:
        packed = file.read_at(num_bytes, block_offset + start_index * bits // 8)
    if len(packed) != num_bytes:
        raise EOFError(f"{folder}/{file_name} is shorter than its index says")

    ids = unpack_ids(packed, bits, concat_ranges(first_indices - start_index, sizes))
    offsets = sizes_to_offsets(sizes)
    if as_bytes:
        buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids)]
        column = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
            pa.binary()
        )
    else:
        column = to_list_array(ids.view(np.int32), offsets)
    return entries.select(["doc_id", "start"]).append_column("ids", column)
