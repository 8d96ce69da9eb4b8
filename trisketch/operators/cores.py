"""2-core extraction, which prunes dangling trees from a graph while preserving all triangles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.operators.components import connected_components
from trisketch.operators.edges import symmetrize_edges, simple_edges
from trisketch.operators.skew import lookup_join, lookup_vertices
from trisketch.sources.scratch import MaterializedTable, materialize

# Leaf layers peeled per Spark job, and the number of jobs to run before pruning entire paths.
_LAYERS_PER_JOB = 4
_JOBS_BEFORE_PATH_PRUNING = 3


def two_core_edges(edges: DataFrame) -> DataFrame:
    """Return the ``(u, v)`` edges of the 2-core, the largest subgraph with all degrees >= 2.

    Leaves are peeled layer by layer, which converges quickly on most graphs. For deep trees, entire
    dangling paths are pruned between peeling rounds, so the iteration count is logarithmic in the
    path length. There is no iteration limit.
    """
    graph = materialize(simple_edges(edges)).rows
    while True:
        vertices = _peel_leaves(graph)
        graph = _induced_subgraph(graph, vertices.rows, vertices.count)
        if not vertices.metrics["leaves"]:
            return graph
        graph = materialize(_remove_dangling_paths(graph, vertices)).rows


def _peel_leaves(graph: DataFrame) -> MaterializedTable:
    """Peel a bounded number of leaf layers and return the remaining ``(vertex, degree, neighbors)``.

    ``neighbors`` is the XOR of the remaining neighbor IDs, which for a leaf is its only neighbor.
    Each leaf emits a delta row that removes it from that neighbor's state, avoiding an edge rescan.
    """
    vertices = _aggregate_vertex_state(
        symmetrize_edges(graph).selectExpr(
            "vertex", "1L AS degree", "neighbor AS neighbors"
        )
    )
    for _ in range(_JOBS_BEFORE_PATH_PRUNING):
        for _ in range(_LAYERS_PER_JOB):
            vertices = _aggregate_vertex_state(
                vertices.selectExpr(
                    "if(degree = 1, neighbors, vertex) AS vertex",
                    "if(degree = 1, -1, degree) AS degree",
                    "if(degree = 1, vertex, neighbors) AS neighbors",
                )
            )
        remaining = materialize(vertices, leaves=F.expr("count_if(degree = 1)"))
        if not remaining.metrics["leaves"]:
            break
        vertices = remaining.rows
    return remaining


def _aggregate_vertex_state(updates: DataFrame) -> DataFrame:
    return (
        updates.groupBy("vertex")
        .agg(F.sum("degree").alias("degree"), F.bit_xor("neighbors").alias("neighbors"))
        .filter("degree > 0")
    )


def _induced_subgraph(
    graph: DataFrame, vertices: DataFrame, max_vertices: int
) -> DataFrame:
    subgraph = lookup_vertices(
        graph, vertices.select("vertex"), ["u", "v"], "semi", table_rows=max_vertices
    )
    return subgraph.select("u", "v")


def _remove_dangling_paths(graph: DataFrame, vertices: MaterializedTable) -> DataFrame:
    """Remove every path that consists of vertices with degree <= 2 and ends in a leaf."""
    path_edges = _induced_subgraph(
        graph, vertices.rows.filter("degree <= 2"), vertices.count
    )
    paths = connected_components(path_edges)
    leaves = paths.rows.join(vertices.rows.filter("degree = 1"), "vertex", "semi")
    dangling = lookup_join(
        paths.rows,
        leaves.select("component").distinct(),
        ["component"],
        "semi",
        table_rows=paths.count,
    )
    return _induced_subgraph(
        graph, vertices.rows.join(dangling, "vertex", "anti"), vertices.count
    )
