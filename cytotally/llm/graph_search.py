"""Batch approximate nearest neighbour search, using beam search over a neighbour graph.

In each graph segment, a query keeps a beam of the best nodes visited so far. Each hop scores the neighbours of the
beam's unexpanded nodes and adds the better ones to the beam. A task pairs one segment with a bounded partition of the
queries, so hops need no shuffle, and only each segment's top nodes are merged per query.
Neither the graph nor the queries have to fit on one machine.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from cytotally.functions.expressions import alias_exprs
from cytotally.llm.adjacency import (
    ADJACENCY_SCHEMA,
    Edges,
    group_into_separate_partitions,
    choose_block_size,
    group_by_block,
    decode_vectors,
)
from cytotally.llm.batches import (
    flatten_lists,
    list_sizes,
    concat_ranges,
    find_run_offsets,
)
from cytotally.llm.checkpoints import checkpoint_dataframe
from cytotally.llm.neighbour_graph import NeighbourGraph
from cytotally.llm.prefix_sums import with_prefix_sum
from cytotally.operators.ordering import sample_split_points, with_key_range

log = logging.getLogger(__name__)

BEAM_WIDTH = 192
MIN_RECALL = 0.93
RECALL_QUERIES = 200

_QUERIES_PER_LANE = 2**13
_QUERIES_AT_ONCE = 2**7
_MERGED_AT_ONCE = 2**19

# Early beam entries are soon replaced, so a hop expands only the best new nodes: at most this fraction of the beam.
_EXPANSION_FRACTION = 1 / 8


def nearest_neighbours(
    graph: NeighbourGraph,
    query_ids: DataFrame,
    k: int,
    beam: int = BEAM_WIDTH,
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Find the approximate top ``k`` other rows by inner product for each indexed ``vec_id`` in ``query_ids``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, which is computed in double precision from the
    input vectors. Ties go to the smaller id. If there are fewer than ``k`` other rows, all are returned. Queries are
    deduplicated, and ids that aren't indexed produce no rows.

    Recall is measured against brute-force results for a sample of the queries. While it is below ``min_recall``, the
    sample is searched again with twice the beam width. The full query set is then searched once.
    """
    query_members = checkpoint_dataframe(
        graph.members.join(query_ids.select("vec_id"), "vec_id", "left_semi")
    )
    query_nodes = graph.nodes.join(query_members, "node", "left_semi")
    numbered = with_prefix_sum(
        with_key_range(query_nodes, "node", sample_split_points(query_members, "node")),
        "1",
        "node",
    )
    queries = checkpoint_dataframe(
        numbered.selectExpr(
            "total_before AS owner", "node AS origin", "vector AS query"
        )
    )
    sample = checkpoint_dataframe(
        queries.orderBy(xxhash64("origin")).limit(RECALL_QUERIES)
    )
    exact = _brute_force(graph, sample.toArrow(), k)

    beam = max(beam, k + 1)
    while True:
        results = checkpoint_dataframe(
            _select_top_k_rows(graph, _search_segments(graph, sample, beam, k + 1), k)
        )
        recall = _compute_recall(results, exact)
        log.info(
            "A beam of %d finds %.1f%% of the nearest neighbours.", beam, 100 * recall
        )
        if recall >= min_recall or beam >= graph.num_nodes:
            break
        beam *= 2
    if queries.count() > RECALL_QUERIES:
        results = _select_top_k_rows(
            graph, _search_segments(graph, queries, beam, k + 1), k
        )

    neighbours_expr = f"slice(filter(best, row -> row.vec_id != query_id), 1, {k})"
    return (
        query_members.selectExpr("vec_id AS query_id", "node AS origin")
        .join(results.join(queries.drop("query"), "owner"), "origin")
        .selectExpr("query_id", f"posexplode({neighbours_expr}) AS (place, row)")
        .selectExpr("query_id", "place + 1 AS rank", "row.vec_id", "row.score")
    )


def _search_segments(
    graph: NeighbourGraph, queries: DataFrame, beam: int, count: int
) -> DataFrame:
    """Return each query's top ``count`` nodes across all segments."""
    num_queries = queries.count()
    num_segments = max(graph.num_segments, 1)
    dtype = graph.dtype
    num_query_partitions = max(-(-num_queries // _QUERIES_PER_LANE), 1)
    # With more segments, each holds fewer of a query's neighbours, so the per-segment beam can be narrower.
    width = max(math.ceil(beam / math.sqrt(num_segments)), count)

    def search_tile(segment: pa.Table, tile_queries: pa.Table) -> pa.Table:
        results = [
            Edges(
                *(
                    np.empty(0, field_type)
                    for field_type in (np.int64, np.int64, float, bool)
                )
            ).to_lists()
        ]
        segment = segment.sort_by("owner")
        node_ids = segment["owner"].to_numpy()
        vectors = decode_vectors(segment["vector"], dtype).astype(float)
        degrees = list_sizes(segment["places"])
        adjacency = np.repeat(
            np.arange(len(segment), dtype=np.int32)[:, None], degrees.max(), axis=1
        )
        adjacency[np.arange(degrees.max()) < degrees[:, None]] = flatten_lists(
            segment["places"]
        )
        for batch in tile_queries.to_batches(_QUERIES_AT_ONCE):
            best = _beam_search(
                adjacency,
                vectors,
                decode_vectors(batch["query"], dtype).astype(float),
                width,
            ).best(count)
            query_indices = batch["owner"].to_numpy()
            results.append(
                best._replace(
                    owners=query_indices[best.owners], nodes=node_ids[best.nodes]
                ).to_lists()
            )
        return pa.concat_tables(results)

    def merge_top_k(candidates: pa.Table) -> pa.Table:
        return Edges.of(candidates).best(count).to_lists()

    num_tiles = num_segments * num_query_partitions
    segment_tiles_expr = f"explode(sequence(segment * {num_query_partitions}, (segment + 1) * {num_query_partitions} - 1)) AS tile"
    query_tiles_expr = f"explode(sequence(int(owner % {num_query_partitions}), {num_tiles - 1}, {num_query_partitions})) AS tile"
    nodes_by_tile = group_into_separate_partitions(
        graph.lists.selectExpr("owner", "vector", "places", segment_tiles_expr),
        "tile",
        num_tiles,
    )
    queries_by_tile = group_into_separate_partitions(
        queries.selectExpr("owner", "query", query_tiles_expr), "tile", num_tiles
    )
    segment_results = nodes_by_tile.cogroup(queries_by_tile).applyInArrow(
        search_tile, ADJACENCY_SCHEMA
    )
    block_size = choose_block_size(
        queries, num_queries, _MERGED_AT_ONCE // (num_segments * count)
    )
    return group_by_block(segment_results, "owner", block_size).applyInArrow(
        merge_top_k, ADJACENCY_SCHEMA
    )


def _beam_search(
    adjacency: np.ndarray, vectors: np.ndarray, queries: np.ndarray, width: int
) -> Edges:
    """Return each query's final beam in a segment. Entry points are evenly spaced, and no node is scored twice."""
    num_nodes = len(vectors)
    max_expansions = math.ceil(width * _EXPANSION_FRACTION)
    visited = np.zeros(len(queries) * num_nodes, bool)

    def visit_nodes(query_indices: np.ndarray, candidate_nodes: np.ndarray) -> Edges:
        pairs = (
            query_indices.astype(np.int32)[:, None] * num_nodes + candidate_nodes
        ).ravel()
        pairs = np.sort(pairs[~visited.take(pairs)])
        pairs = pairs[find_run_offsets(pairs)[:-1]].astype(np.int64)
        visited[pairs] = True
        query_indices = pairs // num_nodes
        nodes = pairs - query_indices * num_nodes
        scores = np.empty(len(pairs))
        offsets = find_run_offsets(query_indices).tolist()
        for start, stop in zip(offsets, offsets[1:]):
            scores[start:stop] = np.einsum(
                "ij,j->i",
                vectors.take(nodes[start:stop], 0),
                queries[query_indices[start]],
            )
        return Edges(query_indices, nodes, scores, np.ones(len(query_indices), bool))

    entry_points = np.arange(min(width, num_nodes)) * num_nodes // min(width, num_nodes)
    beams = visit_nodes(np.arange(len(queries)), entry_points).best(width)
    while len(frontier := np.flatnonzero(beams.fresh)):
        offsets = find_run_offsets(beams.owners[frontier])
        to_expand = frontier[
            concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), max_expansions))
        ]
        beams.fresh[to_expand] = False
        candidates = visit_nodes(
            beams.owners[to_expand], adjacency[beams.nodes[to_expand]]
        )
        beams = beams.plus(
            candidates.pick(
                candidates.scores
                >= beams.floors(len(queries), width)[candidates.owners]
            )
        ).best(width)
    return beams


def _select_top_k_rows(graph: NeighbourGraph, beams: DataFrame, k: int) -> DataFrame:
    """Collect the top ``k + 1`` rows of each query's nodes as ``best``. The extra row allows for a self-match."""
    rank_template = "row_number() OVER (PARTITION BY {} ORDER BY {}) AS place"
    members = (
        graph.members.selectExpr("*", rank_template.format("node", "vec_id"))
        .filter(f"place <= {k + 1}")
        .drop("place")
    )
    candidates_expr = f"filter(arrays_zip(nodes, scores), entry -> coalesce(entry.scores >= get(scores, {k}), true))"
    return (
        beams.selectExpr("owner", f"inline({candidates_expr}) AS (node, score)")
        .join(members, "node")
        .selectExpr("*", rank_template.format("owner", "score DESC, vec_id"))
        .filter(f"place <= {k + 1}")
        .groupBy("owner")
        .agg(
            *alias_exprs(best="sort_array(collect_list(struct(place, vec_id, score)))")
        )
    )


def _brute_force(
    graph: NeighbourGraph, sample: pa.Table, k: int
) -> dict[int, set[int]]:
    """Return the exact neighbour ids for a bounded query sample, which every task scores against its own nodes."""
    if not len(sample):
        return {}
    query_indices = sample["owner"].to_numpy()
    queries = decode_vectors(sample["query"], graph.dtype)
    dtype = graph.dtype

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = queries.astype(float) @ decode_vectors(batch["vector"], dtype).T
            thresholds = -np.partition(-scores, min(k, len(batch) - 1), axis=1)[
                :, [min(k, len(batch) - 1)]
            ]
            rows, columns = np.nonzero(scores >= thresholds)
            edges = Edges(
                rows,
                batch["node"].to_numpy()[columns],
                scores[rows, columns],
                rows >= 0,
            ).best(k + 1)
            yield from edges._replace(
                owners=query_indices[edges.owners]
            ).to_lists().to_batches()

    best = _select_top_k_rows(
        graph, graph.nodes.mapInArrow(score_partition, ADJACENCY_SCHEMA), k
    )
    return {
        query_index: set(ids)
        for query_index, ids in best.select("owner", "best.vec_id").collect()
    }


def _compute_recall(results: DataFrame, exact: dict[int, set[int]]) -> float:
    """Return the fraction of the sample's exact neighbours that were found, excluding self-matches."""
    retrieved = dict(
        results.filter(col("owner").isin(list(exact)))
        .select("owner", "best.vec_id")
        .collect()
    )
    num_missed = sum(
        len(ids.difference(retrieved.get(query_index, ())))
        for query_index, ids in exact.items()
    )
    return 1 - num_missed / max(sum(len(ids) - 1 for ids in exact.values()), 1)
