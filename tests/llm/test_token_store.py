import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from cytotally.llm.jobs import store_token_ids
from cytotally.llm.token_store import (
    TokenStore,
    pack_ids,
    unpack_ids,
    write_token_store,
)
from cytotally.llm.tokenizing import DEFAULT_TOKENIZER, PieceEncoder
from cytotally.schema import InvalidInput
from tests.llm.support import (
    collect_dicts,
    documents,
    make_edge_case_documents,
    with_clashing_columns,
)
from tests.support.datasets import read_rows


def load_reference_tokenizer(name=DEFAULT_TOKENIZER):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 31, 32])
def test_bit_packed_ids_have_minimal_size_and_support_random_access(bits):
    rng = np.random.default_rng(bits)
    ids = rng.integers(2**bits, size=70_001)
    packed = pack_ids(ids, bits)
    indices = rng.permutation(len(ids))
    assert len(packed) == -(-len(ids) * bits // 8)
    assert np.array_equal(unpack_ids(packed, bits, indices), ids[indices])


def test_bit_order():
    assert pack_ids(np.array([1, 2, 7]), 3) == bytes([0b11_010_001, 0b1])


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_piecewise_encoding_matches_full_text_encoding(name):
    tokenizer = load_reference_tokenizer(name)
    encoder = PieceEncoder(load_reference_tokenizer(name))
    edge_cases = [*" \n\t\r\x1c\x85\xa0 　.,'sAé́Σ1", "the", " 's", "<|endoftext|>"]

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(edge_cases) | st.text(max_size=2)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        ids, token_counts = encoder.encode(pa.array(texts))
        actual = [
            text_ids.tolist()
            for text_ids in np.split(ids, np.cumsum(token_counts)[:-1])
        ]
        assert actual == [reference_token_ids(tokenizer, text) for text in texts]
        assert encoder.count(pa.array(texts)).tolist() == list(map(len, actual))

    assert encoder.piecewise
    assert_matches_reference()


def test_falls_back_to_full_text_encoding_when_tokens_span_spaces():
    encoder = PieceEncoder(
        Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")]))
    )
    assert not encoder.piecewise
    assert encoder.count(pa.array(["a a", ""])).tolist() == [2, 0]
    assert encoder.encode(pa.array(["a a"]))[0].tolist() == [2, 0]


def test_edge_case_rows_round_trip(spark, vocabulary, tmp_path):
    store_path = str(tmp_path / "token store")
    tokenizer = load_reference_tokenizer()
    write_token_store(
        with_clashing_columns(documents(spark, make_edge_case_documents())).repartition(
            4
        ),
        vocabulary,
        store_path,
    )
    store = TokenStore.open(spark, store_path)
    stored_rows = sorted(collect_dicts(store.documents()), key=lambda row: row["start"])

    expected = [
        (row["doc_id"], [*reference_token_ids(tokenizer, row["text"]), 2])
        for row in make_edge_case_documents()
    ]
    assert sorted(
        ((row["doc_id"], row["ids"]) for row in stored_rows), key=repr
    ) == sorted(expected, key=repr)
    assert [row["doc_id"] for row in stored_rows] == [
        *sorted(id_ for id_, _ in expected if id_ is not None),
        None,
    ]
    assert [row["start"] for row in stored_rows] == [
        0,
        *accumulate(len(row["ids"]) for row in stored_rows[:-1]),
    ]

    token_stream = [token for row in stored_rows for token in row["ids"]]
    files = sorted(Path(store.release.folder, "ids").iterdir())
    assert vocabulary.bits == 16 and b"".join(map(Path.read_bytes, files)) == pack_ids(
        np.array(token_stream), 16
    )
    range_rows = sorted(
        collect_dicts(store.stretch(9, 1000)), key=lambda row: row["start"]
    )
    assert (
        range_rows[0]["start"] == 9
        and [token for row in range_rows for token in row["ids"]]
        == token_stream[9:1009]
    )


def test_empty_input_creates_empty_store(spark, vocabulary, output_dir):
    with pytest.raises(InvalidInput):
        TokenStore.open(spark, output_dir)
    assert (
        write_token_store(documents(spark, []), vocabulary, output_dir)
        .documents()
        .collect()
        == []
    )


def test_job_reports_offsets_and_checksums(spark, corpus_dir):
    tokenizer = load_reference_tokenizer()
    expected = []
    offset = 0
    for row in sorted(
        read_rows(corpus_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*reference_token_ids(tokenizer, row["text"]), 2], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(map(tuple, store_token_ids(spark, corpus_dir).collect())) == expected
