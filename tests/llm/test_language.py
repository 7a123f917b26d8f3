import zlib

import numpy as np
import pyarrow as pa
import pytest

from cytotally.llm.gru import PADDING, Network
from cytotally.llm.jobs import identify_languages
from cytotally.llm.language import (
    fit_language_model,
    filter_by_language_score,
    with_language,
)
from tests.llm.support import (
    SYLLABLES,
    collect_dicts,
    documents,
    keeps_clashing_columns,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
    write_documents,
)
from tests.support.datasets import read_rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        {"text": generate_text(seed, 30, lang), "lang": lang}
        for seed in range(20)
        for lang in SYLLABLES
    ]
    rows += [
        {"text": None, "lang": "xx"},
        {"text": "1 2 3", "lang": "yy"},
        {"text": "no label", "lang": None},
    ]
    return fit_language_model(
        with_clashing_columns(documents(spark, rows * 2)), steps=60
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(5 * weights.astype(float) for weights in Network.untrained(3, 2, rng))
    )
    windows = np.array([[1, 2, 3, 1, 0], [3, 3, 2, PADDING, PADDING]])
    labels = np.array([0, 1])

    def loss(network):
        return -np.log(
            network.label(windows)[:, labels, [0, 1]][(windows != PADDING).T]
        ).mean()

    for name, gradient in network.gradient(windows, labels)._asdict().items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            loss(network._replace(**{name: getattr(network, name) + sign * step}))
            for sign in (1, -1)
        )
        assert (gradient * step).sum() / (
            (loss_plus - loss_minus) / 2
        ) == pytest.approx(1, abs=1e-5)


def test_prediction_uses_bidirectional_context():
    network = Network.untrained(4, 2, np.random.default_rng(0))
    middle_byte_probs = network.label(np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]))[1, 0]
    assert len(set(middle_byte_probs)) == 3


def test_long_text_is_scored_without_truncation(model):
    prefix = generate_text(1, 10_000, "aa")
    suffix = generate_text(2, 20_000, "bb")
    prefix_fraction = len(prefix.encode()) / len((prefix + suffix).encode())
    assert model.probabilities(pa.array([prefix + suffix]))[0] == pytest.approx(
        [prefix_fraction, 1 - prefix_fraction, 0], abs=0.02
    )


def test_edge_case_documents(spark, model):
    docs = with_clashing_columns(
        documents(spark, make_edge_case_documents())
    ).selectExpr("*", "'old' AS score")
    rows = collect_dicts(with_language(docs, model))
    assert (
        model.languages == tuple(SYLLABLES)
        and len(rows) == len(make_edge_case_documents())
        and keeps_clashing_columns(rows)
    )
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] in SYLLABLES, 0 < row["score"] <= 1) == (
            has_letter,
            has_letter,
        )
    retained_ids = {
        row["doc_id"]
        for row in filter_by_language_score(docs, model)
        .filter("lang_pred = 'aa'")
        .collect()
    }
    assert retained_ids >= {100, 201, 202, 203, None} and retained_ids.isdisjoint(
        {0, 10, 20, 50}
    )


def test_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_model(documents(spark, []))
    assert with_language(documents(spark, make_documents(["a"])), empty_model).select(
        "lang_pred", "score"
    ).first() == ("und", 0)
    assert filter_by_language_score(
        documents(spark, make_documents(["a", "1", None])), empty_model
    ).select("doc_id").collect() == [(0,)]
    assert with_language(documents(spark, []), model).collect() == []


def test_held_out_documents_are_classified_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    rows = read_rows(corpus_dir, "documents")
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    masked_rows = [
        {**row, "lang": "secret"} if row["doc_id"] in true_labels else row
        for row in rows
    ]
    predictions = collect_dicts(
        identify_languages(spark, write_documents(tmp_path, masked_rows)).filter(
            "held_out"
        )
    )
    assert {row["doc_id"] for row in predictions} == true_labels.keys()
    assert (
        np.mean([row["lang_pred"] == true_labels[row["doc_id"]] for row in predictions])
        > 0.97
    )
