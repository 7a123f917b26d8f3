import logging

import numpy as np
import pytest

from cytotally.llm import graph_search, neighbour_graph
from cytotally.llm.adjacency import Edges
from cytotally.llm.graph_search import nearest_neighbours
from cytotally.llm.neighbour_graph import build_graph
from cytotally.sources.local import create_local_df
from tests.llm.support import with_clashing_columns
from tests.support.compare import assert_rows
from tests.support.event_log import collect_job_metrics

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    for query in query_ids:
        scores = (matrix * matrix[ids == query]).sum(axis=1)
        top_k = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query
        ][:k]
        yield from (
            (query, rank, int(ids[row]), float(scores[row]))
            for rank, row in enumerate(top_k, start=1)
        )


def test_search_widens_beam_to_reach_min_recall(spark, caplog):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(4500, 24)) * rng.uniform(0.9, 1.1, (4500, 1))
    matrix[:1500] = matrix[0]
    matrix[1500:1700] = matrix[1500] + rng.normal(0, 0.01, (200, 24))
    vectors = dict(zip(rng.permutation(4500).tolist(), matrix.tolist()))
    embeddings = create_local_df(spark, list(vectors.items()), EMBEDDING_SCHEMA)
    graph = build_graph(embeddings, degree=10)
    assert (
        graph.num_nodes == graph.lists.count() == 3001 and graph.members.count() == 4500
    )

    with caplog.at_level(logging.INFO, "cytotally"):
        actual = nearest_neighbours(
            graph, embeddings.filter("vec_id % 20 = 0"), 10, beam=16, min_recall=0.98
        ).collect()
    exact = {
        (query, vec_id): score
        for query, _, vec_id, score in brute_force_neighbours(
            vectors, range(0, 4500, 20), 10
        )
    }
    hits = {
        (query, vec_id): score
        for query, _, vec_id, score in actual
        if (query, vec_id) in exact
    }
    assert len(actual) == len(exact) and len(hits) >= 0.97 * len(exact)
    assert hits == pytest.approx({pair: exact[pair] for pair in hits}, rel=1e-12)
    assert 1 < len(caplog.records) <= 4


def test_search_distinguishes_near_duplicates_without_widening_beam(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 32))
    matrix[:1000] = matrix[0] + rng.normal(0, 0.003, (1000, 32))
    vectors = dict(
        enumerate((matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).tolist())
    )
    embeddings = create_local_df(spark, list(vectors.items()), EMBEDDING_SCHEMA)
    near_duplicates = embeddings.filter("vec_id < 1000 AND vec_id % 20 = 0")
    actual = nearest_neighbours(
        build_graph(embeddings), near_duplicates, 10, beam=64, min_recall=0
    ).collect()
    exact = {
        (query, vec_id)
        for query, _, vec_id, _ in brute_force_neighbours(
            vectors, range(0, 1000, 20), 10
        )
    }
    assert sum(
        (query, vec_id) in exact for query, _, vec_id, _ in actual
    ) >= 0.95 * len(exact)


def test_vectors_are_not_reshuffled_on_every_pass_and_hop(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "_SEGMENT_BYTES", 2000 * 16 * 8)
    monkeypatch.setattr(graph_search, "_QUERIES_PER_LANE", 150)
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(6000, 16)).tolist()))
    embeddings = create_local_df(spark, list(vectors.items()), EMBEDDING_SCHEMA)
    actual = []

    def search():
        graph = build_graph(embeddings)
        assert (graph.num_segments, graph.lists.count()) == (3, 6000)
        actual.extend(
            nearest_neighbours(
                graph, embeddings.filter("vec_id % 20 = 0"), 10
            ).collect()
        )
        return graph.lists

    assert (
        collect_job_metrics(spark, search, tmp_path).shuffle_bytes / len(vectors) < 3000
    )
    exact = {
        (query, vec_id): score
        for query, _, vec_id, score in brute_force_neighbours(
            vectors, range(0, 6000, 20), 10
        )
    }
    hits = {
        (query, vec_id): score
        for query, _, vec_id, score in actual
        if (query, vec_id) in exact
    }
    assert len(actual) == len(exact) and len(hits) >= 0.97 * len(exact)
    assert hits == pytest.approx({pair: exact[pair] for pair in hits}, rel=1e-12)


def test_edge_case_vectors_and_ties(spark):
    vectors = {
        1: [1, 0],
        2: [1, 0],
        3: [1, 5],
        4: [1, -5],
        5: [-2, 0],
        6: [3e38, 3e38],
        -7: [1e-40, 0],
        8: [1, 0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        *{**vectors, 8: [1]}.items(),
        (2, [1, 0]),
        (3, [9, 9]),
        (None, [1, 1]),
        *enumerate(invalid_vectors, start=20),
    ]
    embeddings = with_clashing_columns(create_local_df(spark, rows, EMBEDDING_SCHEMA))
    graph = build_graph(embeddings)
    for k in (2, 20):
        assert_rows(
            nearest_neighbours(graph, embeddings, k),
            brute_force_neighbours(vectors, vectors, k),
        )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    embeddings = create_local_df(spark, rows, "vec_id long, embedding array<double>")
    assert nearest_neighbours(build_graph(embeddings), embeddings, 3).collect() == []


def test_best_edges_are_deduplicated_and_preserve_visited_state():
    edges = [
        (7, 3, 0.5, True),
        (7, 3, 0.5, False),
        (7, 1, 0.5, True),
        (7, 9, 0.1, True),
        (2, 4, -1.0, True),
    ]
    best_edges = Edges(*map(np.array, zip(*edges))).best(2)
    assert list(zip(*best_edges)) == [
        (2, 4, -1.0, True),
        (7, 1, 0.5, True),
        (7, 3, 0.5, False),
    ]
