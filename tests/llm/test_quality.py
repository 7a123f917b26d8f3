import numpy as np
import pytest

from cytotally.llm.corpus import read_documents, read_labels
from cytotally.llm.quality import (
    CLEAN,
    POOR,
    TOXIC,
    fit_quality_model,
    likelihood_gradient,
    ratings_from_labels,
    cuts_to_thresholds,
    with_quality,
)
from cytotally.sources.local import create_local_df
from tests.llm.support import (
    collect_dicts,
    documents,
    keeps_clashing_columns,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)

RATING_SCHEMA = "doc_id long, grade int"


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    params = rng.normal(size=3 + 12)
    levels = np.arange(12) % 4

    def loss(params):
        edges = np.array([-np.inf, *cuts_to_thresholds(params[:3]), np.inf])
        lower, upper = (
            1 / (1 + np.exp(params[3:] - edges[levels + offset])) for offset in (0, 1)
        )
        return -np.log(upper - lower).mean()

    numeric_gradient = [
        (loss(params + step) - loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    assert np.concatenate(
        likelihood_gradient(params[:3], params[3:], levels)
    ) == pytest.approx(numeric_gradient, abs=1e-7)


def test_keeps_only_clean_held_out_documents(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    docs = read_documents(spark, data_dir)
    ratings = ratings_from_labels(read_labels(spark, data_dir))
    model = fit_quality_model(docs, ratings.filter("doc_id % 4 > 0"))
    held_out_df = with_quality(
        docs.join(ratings.filter("doc_id % 4 = 0"), "doc_id"), model
    )
    keep_rates = dict(
        held_out_df.selectExpr("grade", "int(keep) AS kept")
        .groupBy("grade")
        .avg("kept")
        .collect()
    )
    assert (
        keep_rates[CLEAN] > 0.98 and keep_rates[POOR] < 0.1 and keep_rates[TOXIC] < 0.1
    )


def test_learns_five_ordinal_grades_from_bounded_sample(spark):
    grades = [1, 2, 3, 5, 9]
    texts = [
        f"{generate_text(n, 20)} {'fine ' * 2 * (n % 5)}{'dull ' * 2 * (4 - n % 5)}"
        for n in range(700)
    ]
    docs = documents(spark, make_documents(texts))
    ratings = create_local_df(
        spark, [(n, grades[n % 5]) for n in range(600)], RATING_SCHEMA
    )
    model = fit_quality_model(docs, ratings, max_examples=500)
    assert model.grades.tolist() == grades and (np.diff(model.thresholds) > 0).all()
    assert np.array_equal(
        model.weights,
        fit_quality_model(docs.repartition(3), ratings, max_examples=500).weights,
    )
    rows = collect_dicts(with_quality(docs.filter("doc_id >= 600"), model, min_grade=3))
    assert (
        np.mean(
            [abs(row["expected_grade"] - grades[row["doc_id"] % 5]) for row in rows]
        )
        < 0.3
    )
    assert np.mean([row["keep"] == (row["doc_id"] % 5 >= 2) for row in rows]) > 0.95


def test_edge_case_rows_get_valid_scores(spark):
    docs = with_clashing_columns(
        documents(spark, make_edge_case_documents())
    ).selectExpr("*", "'old' AS KEEP")
    ratings = [
        (0, 0),
        (10, 0),
        (100, 2),
        (202, 2),
        (202, 2),
        (202, 1),
        (203, None),
        (None, 1),
        (999, 2),
    ]
    rows = collect_dicts(
        with_quality(
            docs,
            fit_quality_model(docs, create_local_df(spark, ratings, RATING_SCHEMA)),
        )
    )
    assert (
        len(rows) == len(make_edge_case_documents())
        and keeps_clashing_columns(rows)
        and "KEEP" not in rows[0]
    )
    assert all(
        0 <= row["expected_grade"] <= 2
        and row["keep"] == (row["tail_probability"] >= 0.5)
        for row in rows
    )
    assert len({(row["text"] or "", row["expected_grade"]) for row in rows}) == len(
        {row["text"] or "" for row in rows}
    )


def test_handles_insufficient_training_data(spark):
    docs = documents(spark, make_documents(["a b", None]))
    empty_df = documents(spark, [])
    single_grade_df = create_local_df(spark, [(0, POOR)], RATING_SCHEMA)
    output_columns = ("expected_grade", "tail_probability", "keep")
    model = fit_quality_model(docs, single_grade_df, max_feature_values=1)
    assert (
        with_quality(docs, model).select(*output_columns).collect()
        == [(1.0, 0.0, False)] * 2
    )
    assert (
        fit_quality_model(empty_df, single_grade_df) is None
        and with_quality(empty_df, model).collect() == []
    )
    assert (
        with_quality(docs, None).select(*output_columns).collect()
        == [(None, None, True)] * 2
    )


def test_converts_labels_to_grades(spark):
    labels = [(0, 1, 0), (1, 0, 0), (2, 1, 1), (3, None, 1), (4, None, 0), (5, 1, None)]
    grades = dict(
        ratings_from_labels(
            create_local_df(spark, labels, "doc_id long, quality int, toxic int")
        ).collect()
    )
    assert grades == {0: CLEAN, 1: POOR, 2: TOXIC, 3: TOXIC, 4: None, 5: None}
