"""Approximate nearest-neighbour graph by inner product, built with NN-descent (Dong, Charikar and Li, 2011).

NN-descent assumes that a neighbour's neighbour is likely a neighbour. Starting from random adjacency lists, each pass
scores the pairs within each list and keeps the best candidates per node. Nodes are partitioned into bounded segments,
each with its own graph, so a vector is shuffled once regardless of the number of passes. Adjacency lists are capped at
twice the degree, so a hub costs no more than any other node.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, size

from cytotally.functions.expressions import alias_exprs
from cytotally.llm.adjacency import (
    Edges,
    group_into_separate_partitions,
    choose_block_size,
    decode_vectors,
)
from cytotally.llm.batches import (
    to_list_array,
    flatten_lists,
    list_sizes,
    sizes_to_offsets,
    release_freed_memory,
)
from cytotally.llm.checkpoints import checkpoint_dataframe
from cytotally.llm.prefix_sums import with_prefix_sum
from cytotally.operators.ordering import sample_split_points, with_key_range

DEGREE = 32

# Cap each segment's node count and vector bytes. Small graphs aren't split just to increase parallelism.
_MOST_SEGMENT_NODES = 2**15
_SEGMENT_BYTES = 64 * 2**20
_SMALL_GRAPH = 2**12
_LISTS_PER_MERGE = 2**12
_LISTS_AT_ONCE = 64
_PROPOSALS_PER_MEETING = 3

_SEGMENT_ADJACENCY_SCHEMA = "segment int, owner long, vector binary, places array<int>"


@dataclass(frozen=True)
class NeighbourGraph:
    """An index over all valid rows of an embeddings table. Identical vectors share a node.

    ``members`` maps each ``vec_id`` to its ``node``, and ``nodes`` holds each node's ``vector`` as bytes of ``dtype``.
    Nodes are numbered in order of their smallest id and assigned to segments round-robin. ``lists`` has one row per
    node (``owner``) with its ``segment``, its ``vector`` and its neighbours' indices within the segment (``places``).
    """

    members: DataFrame
    nodes: DataFrame
    lists: DataFrame
    num_nodes: int
    num_segments: int
    dtype: str


def build_graph(
    embeddings: DataFrame,
    degree: int = DEGREE,
    min_update_rate: float = 0.3,
    max_passes: int = 30,
    seed: int = 0,
) -> NeighbourGraph:
    """Index each ``embedding`` by ``vec_id``, iterating until the fraction of new edges is below ``min_update_rate``.

    Rows are dropped if their id is null, or their vector is null, zero, or has a null or non-finite component.
    Shorter vectors are zero-padded. Rows with the same id are deduplicated by keeping the minimum vector.
    Other columns are ignored, and empty input produces an empty graph.
    """
    element_type, dtype = (
        ("float", "<f4")
        if dict(embeddings.dtypes)["embedding"] == "array<float>"
        else ("double", "<f8")
    )
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid_df = embeddings.select(
        *alias_exprs(
            vec_id="bigint(vec_id)",
            embedding=f"CAST(embedding AS array<{element_type}>)",
        )
    )
    valid_df = valid_df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    dimensions = valid_df.agg(F.max(size("embedding"))).first()[0] or 1
    vectors_df = valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    vectors_df = checkpoint_dataframe(
        vectors_df.select(
            "vec_id", _encode_vectors("embedding", dimensions, dtype).alias("vector")
        )
    )

    distinct_df = vectors_df.groupBy("vector").agg(F.min("vec_id").alias("vec_id"))
    numbered_df = with_prefix_sum(
        with_key_range(
            distinct_df, "vec_id", sample_split_points(vectors_df, "vec_id")
        ),
        "1",
        "vec_id",
    )
    nodes = checkpoint_dataframe(
        numbered_df.selectExpr("total_before AS node", "vector")
    )
    members = checkpoint_dataframe(vectors_df.join(nodes, "vector").drop("vector"))

    num_nodes = nodes.count()
    segment_size = max(
        choose_block_size(nodes, num_nodes, _MOST_SEGMENT_NODES), _SMALL_GRAPH
    )
    num_segments = -(
        -num_nodes // min(segment_size, max(_SEGMENT_BYTES // (8 * dimensions), 1))
    )

    def build_segment_graph(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by("owner")
        edges = _run_nn_descent(
            decode_vectors(segment["vector"], dtype),
            degree,
            min_update_rate,
            max_passes,
            seed,
        )
        offsets = sizes_to_offsets(np.bincount(edges.owners, minlength=len(segment)))
        release_freed_memory()
        return segment.append_column(
            "places", to_list_array(edges.nodes.astype(np.int32), offsets)
        )

    segmented_df = nodes.select(
        *alias_exprs(
            segment=f"int(node % {max(num_segments, 1)})", owner="node", vector="vector"
        )
    )
    adjacency_df = checkpoint_dataframe(
        group_into_separate_partitions(
            segmented_df, "segment", num_segments
        ).applyInArrow(build_segment_graph, _SEGMENT_ADJACENCY_SCHEMA)
    )
    return NeighbourGraph(members, nodes, adjacency_df, num_nodes, num_segments, dtype)


def _encode_vectors(column: str, dimensions: int, dtype: str) -> Column:
    @arrow_udf("binary")
    def to_bytes(vectors: pa.Array) -> pa.Array:
        padded = np.zeros((len(vectors), dimensions), dtype)
        padded[np.arange(dimensions) < list_sizes(vectors)[:, None]] += flatten_lists(
            vectors
        )
        return pa.array(map(bytes, padded), pa.binary())

    return to_bytes(column)


def _run_nn_descent(
    vectors: np.ndarray, degree: int, min_update_rate: float, max_passes: int, seed: int
) -> Edges:
    """Build a segment's adjacency lists, each holding a node's best forward and reverse neighbours."""
    # Scaling by a power of two is exact, and keeps the products within single precision.
    matrix = np.ldexp(vectors, -int(np.frexp(np.abs(vectors).max())[1])).astype(
        np.float32
    )
    owners = np.repeat(np.arange(len(matrix)), 2 * degree)
    random_neighbours = np.random.default_rng(seed % 2**64).integers(
        len(matrix), size=len(owners)
    )
    adjacency = Edges(
        owners,
        random_neighbours,
        np.zeros(len(owners), np.float32),
        np.ones(len(owners), bool),
    )
    knn_edges = adjacency.pick(~adjacency.fresh)
    for _ in range(max_passes):
        knn_edges = knn_edges._replace(fresh=np.zeros_like(knn_edges.fresh))
        neighbours, is_old = _pad_neighbour_lists(adjacency, len(matrix))
        for start in range(0, len(matrix), _LISTS_PER_MERGE):
            chunk = slice(start, start + _LISTS_PER_MERGE)
            candidates = _local_join(neighbours[chunk], is_old[chunk], matrix)
            meets_threshold = (
                candidates.scores
                >= knn_edges.floors(len(matrix), degree)[candidates.owners]
            )
            knn_edges = knn_edges.plus(candidates.pick(meets_threshold)).best(degree)
        adjacency = knn_edges.plus(knn_edges.reversed()).best(2 * degree)
        if adjacency.fresh.sum() < min_update_rate * max(len(adjacency.fresh), 1):
            break
    return adjacency


def _pad_neighbour_lists(
    adjacency: Edges, num_owners: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the adjacency lists as a matrix, padding each row with its owner, and a mask of the old entries."""
    sizes = np.bincount(adjacency.owners, minlength=num_owners)
    is_neighbour = np.arange(sizes.max() + 1) < sizes[:, None]
    neighbours = np.repeat(
        np.arange(num_owners)[:, None], is_neighbour.shape[1], axis=1
    )
    is_old = np.ones_like(is_neighbour)
    neighbours[is_neighbour], is_old[is_neighbour] = adjacency.nodes, ~adjacency.fresh
    return neighbours, is_old


def _local_join(
    neighbours: np.ndarray, is_old: np.ndarray, matrix: np.ndarray
) -> Edges:
    """Return each node's top-scoring candidates within each adjacency list, skipping pairs of two old entries."""
    shape = (*neighbours.shape, _PROPOSALS_PER_MEETING)
    candidates = np.empty(shape, np.int64)
    scores = np.empty(shape, np.float32)
    for start in range(0, len(neighbours), _LISTS_AT_ONCE):
        chunk = slice(start, start + _LISTS_AT_ONCE)
        node_ids = neighbours[chunk]
        vectors = matrix[neighbours[chunk]]
        products = vectors @ vectors.mT
        products[
            (is_old[chunk, :, None] & is_old[chunk, None, :])
            | (node_ids[:, :, None] == node_ids[:, None, :])
        ] = -np.inf
        for rank in range(_PROPOSALS_PER_MEETING):
            best_indices = products.argmax(axis=2, keepdims=True)
            candidates[chunk, :, rank] = np.take_along_axis(
                node_ids, best_indices[..., 0], axis=1
            )
            scores[chunk, :, rank] = np.take_along_axis(products, best_indices, axis=2)[
                ..., 0
            ]
            np.put_along_axis(products, best_indices, -np.inf, axis=2)

    is_valid = scores > -np.inf
    return Edges(
        np.broadcast_to(neighbours[..., None], shape)[is_valid],
        candidates[is_valid],
        scores[is_valid],
        is_valid[is_valid],
    )
