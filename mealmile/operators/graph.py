"""Compute connected components for graphs of any size, diameter or degree."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmile.operators.joins import lookup_join
from mealmile.operators.kernels import find_local_roots
from mealmile.sources.storage import materialize, release

# Maximum number of edges a task holds in memory at once (about 100 MB).
MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int | None = None
) -> DataFrame:
    """Map each connected `node` to its `component`, identified by a representative node.

    `edges` has bigint `src` and `dst` columns. The graph is contracted iteratively: each task finds
    the local components of its edges, each node maps to its lowest-ranked candidate root, and the
    edges between different roots form the next graph. Roots are ranked by a new hash in each
    iteration, so even a long chain shrinks by a constant factor per iteration.
    """
    max_edges_per_task = max_edges_per_task or MAX_EDGES_PER_TASK
    graph = materialize(_distinct_edges(edges))
    mappings = []
    while graph.count() > max_edges_per_task:
        candidates = materialize(
            _propose_roots(graph, len(mappings), max_edges_per_task)
        )
        best_root = F.min_by("root", "root_rank").alias("component")
        mappings.append(materialize(candidates.groupBy("node").agg(best_root)))
        root_edges = candidates.select(
            F.col("node").alias("src"), F.col("root").alias("dst")
        )
        contracted = _distinct_edges(
            _remap_nodes(
                _remap_nodes(root_edges, "src", mappings[-1]), "dst", mappings[-1]
            )
        )
        release(graph)
        graph = materialize(contracted)
        release(candidates)
    roots = _propose_roots(graph.coalesce(1), len(mappings), max_edges_per_task)
    components = materialize(roots.select("node", F.col("root").alias("component")))
    for mapping in reversed(mappings):
        components = materialize(_remap_nodes(mapping, "component", components))
    return components


def with_component(nodes: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`. An isolated node is its own component."""
    singletons = nodes.withColumn("component", F.col(node))
    return _remap_nodes(singletons, "component", connected_components(edges))


def with_component_aggregates(
    nodes: DataFrame, node: str, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Compute `aggregates` per connected component and join them back to each node."""
    labeled_nodes = with_component(nodes, node, edges)
    component_stats = materialize(labeled_nodes.groupBy("component").agg(*aggregates))
    return lookup_join(labeled_nodes, component_stats, ["component"], "inner").drop(
        "component"
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return edges.filter(F.col("src") != F.col("dst")).select(*endpoints).distinct()


def _propose_roots(graph: DataFrame, iteration: int, max_edges: int) -> DataFrame:
    # Within an iteration the hash is one-to-one on bigints, so ranks never tie.
    ranks = {
        f"{endpoint}_rank": F.xxhash64(F.lit(iteration), endpoint)
        for endpoint in ("src", "dst")
    }
    return graph.withColumns(ranks).mapInArrow(
        partial(find_local_roots, max_edges=max_edges),
        "node bigint, root bigint, root_rank bigint",
    )


def _remap_nodes(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the node ids in `column` using `mapping`, leaving unmapped ids unchanged."""
    joined = lookup_join(rows, mapping.toDF(column, "_moved"), [column])
    return joined.withColumn(column, F.coalesce("_moved", column)).select(*rows.columns)
