"""Normalization of raw edges into a simple undirected graph, and row-level edge transformations.

Every graph operator accepts ``edges`` with columns ``src`` and ``dst``, or ``u`` and ``v`` as
returned by other operators. Input may be directed and contain duplicates, self-loops and nulls.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.errors import require_positive
from trisketch.functions.hashing import edge_hash_sql
from trisketch.operators.summaries import merge_summaries


def get_endpoint_columns(edges: DataFrame) -> tuple[str, str]:
    """Return the names of the two endpoint columns."""
    for endpoint_cols in (("src", "dst"), ("u", "v")):
        if set(endpoint_cols) <= set(edges.columns):
            return endpoint_cols
    raise ValueError(
        f"edges need the columns src and dst, or u and v; got {edges.columns}"
    )


def canonicalize_edges(edges: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return ``(*keep, u, v)`` with ``u < v``, dropping null endpoints and self-loops.

    Duplicates are preserved.
    """
    src, dst = get_endpoint_columns(edges)
    return edges.filter(f"{src} <> {dst}").selectExpr(
        *keep, f"least({src}, {dst}) AS u", f"greatest({src}, {dst}) AS v"
    )


def simple_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the deduplicated canonical edges as ``(*by, u, v)``, with ``u < v``."""
    return canonicalize_edges(edges, by).distinct()


def symmetrize_edges(graph: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each ``(u, v)`` edge in both directions as ``(*keep, vertex, neighbor)``."""
    return graph.selectExpr(*keep, "stack(2, u, v, v, u) AS (vertex, neighbor)")


def degrees(graph: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, vertex, degree)``, counting the ``(u, v)`` rows incident to each vertex."""
    return (
        symmetrize_edges(graph, by)
        .groupBy(*by, "vertex")
        .agg(F.count("*").alias("degree"))
    )


def edge_count(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, n_edges)``, counting duplicates and self-loops but not rows with a null endpoint."""
    src, dst = get_endpoint_columns(edges)
    return edges.groupBy(*by).agg(F.expr(f"count({src}, {dst}) AS n_edges"))


def edge_profile(edges: DataFrame) -> DataFrame:
    """Return a single-row profile of the raw edges and the simple graph derived from them."""
    src, dst = get_endpoint_columns(edges)
    input_stats = edges.selectExpr(
        f"count({src}, {dst}) AS n_edges",
        f"count_if({src} IS NULL OR {dst} IS NULL) AS n_null_rows",
        f"count_if({src} = {dst}) AS n_loops",
    )
    graph_stats = degrees(simple_edges(edges)).selectExpr(
        "coalesce(sum(degree), 0) div 2 AS n_simple",
        "count(*) AS n_vertices",
        "coalesce(max(degree), 0) AS max_degree",
    )
    return merge_summaries(input_stats, graph_stats)


def with_part(graph: DataFrame, parts: int, seed: int) -> DataFrame:
    """Prepend a hash partition ID, ``part``, in ``[0, parts)``. Duplicate edges get the same ID."""
    require_positive(parts=parts)
    # Make the column non-nullable; otherwise every null check on it would recompute the hash.
    partition_sql = f"coalesce(int({edge_hash_sql('u', 'v', seed)} % {parts}), 0)"
    return graph.selectExpr(f"{partition_sql} AS part", "*")


def split_edges(edges: DataFrame, parts: int, seed: int) -> DataFrame:
    """Return ``(part, u, v)``, splitting simple edges into ``parts`` reproducible random partitions."""
    return with_part(simple_edges(edges), parts, seed)
