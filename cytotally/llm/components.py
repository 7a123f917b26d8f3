"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the node with the smallest hash among itself and its neighbours. Any graph
shrinks by a constant factor in expectation, so even long chains need only a logarithmic number of iterations.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from cytotally.functions.expressions import alias_exprs
from cytotally.llm.checkpoints import Checkpoint, checkpoint_dataframe


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with a representative node of its connected component as ``label``.

    Edges are given by the integer columns ``a`` and ``b``. Nodes that have only self-loops are omitted.
    """
    checkpoint, label_history = Checkpoint(), []
    edges_df = checkpoint.replace(_normalize_edges(edges_df))
    while not edges_df.isEmpty():
        hash_a, hash_b = (
            f"xxhash64({len(label_history)}, {endpoint})" for endpoint in ("a", "b")
        )
        min_hash_node = (
            f"min_by(if({hash_a} < {hash_b}, a, b), least({hash_a}, {hash_b}))"
        )
        endpoints_df = edges_df.selectExpr("a", "b", "explode(array(a, b)) AS node")
        label_history.append(
            checkpoint_dataframe(
                endpoints_df.groupBy("node").agg(*alias_exprs(label=min_hash_node))
            )
        )
        for endpoint in ("a", "b"):
            edges_df = _relabel_nodes(edges_df, endpoint, label_history[-1])
        edges_df = checkpoint.replace(_normalize_edges(edges_df))

    labels_df = (
        label_history.pop()
        if label_history
        else edges_df.selectExpr("a AS node", "b AS label")
    )
    for previous_labels_df in reversed(label_history):
        labels_df = _relabel_nodes(previous_labels_df, "label", labels_df)
    return labels_df


def reduce_to_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce one task's edges so that each node links only to the smallest node in its local component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_nodes(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined_df = df.join(
        labels_df.selectExpr(f"node AS {column}", "label AS new_name"), column, "left"
    )
    return joined_df.withColumn(column, coalesce("new_name", column)).select(df.columns)
