"""Connected components of any size, in a logarithmic number of iterations.

This is the alternating star contraction of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). It uses only aggregates and joins, so neither a component nor a node's neighbours
ever have to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotelake.functions import named_columns
from quotelake.operators.skew import skew_join
from quotelake.storage.scratch import materialize


def connected_components(
    pairs: DataFrame, group_cols: Sequence[str], src_col: str, dst_col: str
) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the minimum node of its component, within each group."""
    edges = pairs.filter(f"{src_col} != {dst_col}").select(
        *group_cols,
        *named_columns(
            node=f"greatest({src_col}, {dst_col})",
            parent=f"least({src_col}, {dst_col})",
        ),
    )
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges, group_cols):
        edges = materialize(
            _small_star(_large_star(edges, group_cols), group_cols), "edges"
        )
    members = edges.selectExpr(
        *group_cols, "explode(array(node, parent)) AS node", "parent AS root"
    )
    return members.distinct()


def _is_star_forest(edges: DataFrame, group_cols: Sequence[str]) -> bool:
    """Check for convergence: every node is either a root or a leaf with exactly one parent."""
    degrees = (
        _symmetrize_edges(edges, group_cols)
        .groupBy(*group_cols, "here")
        .agg(*named_columns(degree="count(*)", least="min(there)"))
    )
    return degrees.filter("least < here AND degree > 1").isEmpty()


def _large_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = _symmetrize_edges(edges, group_cols)
    min_nodes = adjacency.groupBy(*group_cols, "here").agg(
        *named_columns(lowest="least(min(there), here)")
    )
    larger_neighbours = skew_join(
        adjacency.filter("there > here"), min_nodes, [*group_cols, "here"]
    )
    return larger_neighbours.selectExpr(
        *group_cols, "there AS node", "lowest AS parent"
    ).distinct()


def _small_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node and all of its parents to its minimum parent."""
    min_parents = edges.groupBy(*group_cols, "node").agg(
        *named_columns(lowest="min(parent)")
    )
    joined = skew_join(edges, min_parents, [*group_cols, "node"])
    return joined.selectExpr(
        *group_cols, "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _symmetrize_edges(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return edges.selectExpr(
        *group_cols, "stack(2, node, parent, parent, node) AS (here, there)"
    )
