"""Exact triangle counts per graph, vertex, edge and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trisketch.functions.utc import utc_date
from trisketch.operators.edges import symmetrize_edges, simple_edges, canonicalize_edges
from trisketch.operators.summaries import union_by_name
from trisketch.operators.triangle_search import find_triangles
from trisketch.sources.scratch import MaterializedTable, materialize


def triangle_count(
    edges: DataFrame, by: Sequence[str] = (), hubs: MaterializedTable | None = None
) -> DataFrame:
    """Return the exact count as ``(*by, triangles)``. Groups without a triangle are omitted."""
    return (
        find_triangles(edges, by, hubs=hubs)
        .groupBy(*by)
        .agg(F.count("*").alias("triangles"))
    )


def count_triangles_per_group(groups: DataFrame, triangles: DataFrame) -> DataFrame:
    """Count the rows of ``triangles`` for each distinct row of ``groups``, including zero counts.

    Uses a union rather than an outer join so that skewed groups are partially aggregated before
    the shuffle.
    """
    group_cols = groups.columns
    triangle_flags = triangles.select(*group_cols, F.lit(True).alias("found"))
    return (
        union_by_name(groups, triangle_flags)
        .groupBy(*group_cols)
        .agg(F.count("found").alias("triangles"))
    )


def list_triangles(edges: DataFrame) -> DataFrame:
    """Return one ``(u, v, w)`` row per triangle, with ``u < v < w``."""
    return find_triangles(edges).selectExpr(
        "least(a, b, c) AS u",
        "greatest(least(a, b), least(greatest(a, b), c)) AS v",
        "greatest(a, b, c) AS w",
    )


def explode_triangle_vertices(
    triangles: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode each triangle into three ``(*keep_cols, vertex)`` rows."""
    return triangles.selectExpr(*keep_cols, "stack(3, a, b, c) AS vertex")


def explode_triangle_edges(
    triangles: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode each triangle into ``(*keep_cols, side, u, v)`` rows; sides 0, 1, 2 are ab, ac, bc."""
    edges = triangles.selectExpr(
        *keep_cols, "stack(3, 0, a, b, 1, a, c, 2, b, c) AS (side, src, dst)"
    )
    return canonicalize_edges(edges, [*keep_cols, "side"])


def edge_triangles(edges: DataFrame) -> DataFrame:
    """Return ``(u, v, triangles)``, counting the common neighbors of each edge's endpoints."""
    return count_triangles_per_group(
        canonicalize_edges(edges), explode_triangle_edges(find_triangles(edges))
    )


def vertex_triangles(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, degree, triangles, clustering)``; ``clustering`` is null for degree 1."""
    triangle_vertices = explode_triangle_vertices(find_triangles(edges)).withColumn(
        "found", F.lit(True)
    )
    return (
        union_by_name(symmetrize_edges(simple_edges(edges)), triangle_vertices)
        .groupBy("vertex")
        .agg(F.count("neighbor").alias("degree"), F.count("found").alias("triangles"))
        .withColumn(
            "clustering",
            F.expr("try_divide(2 * triangles, degree * double(degree - 1))"),
        )
    )


def clustering_summary(edges: DataFrame) -> DataFrame:
    """Summarize triangles, wedges (two-edge paths), transitivity and mean clustering in one row."""
    totals = vertex_triangles(edges).selectExpr(
        "count(*) AS n_vertices",
        "coalesce(sum(degree), 0) div 2 AS n_simple",
        "coalesce(sum(triangles), 0) div 3 AS triangles",
        "coalesce(sum(degree * (degree - 1) div 2), 0) AS wedges",
        "avg(clustering) AS mean_clustering",
    )
    return totals.selectExpr(
        "* EXCEPT (mean_clustering)",
        "try_divide(3 * triangles, wedges) AS transitivity",
        "mean_clustering",
    )


def first_seen(edges: DataFrame, time_col: str) -> DataFrame:
    """Return ``(u, v, <time_col>)`` with each simple edge's earliest timestamp, or null if none."""
    return (
        canonicalize_edges(edges, [time_col])
        .groupBy("u", "v")
        .agg(F.min(time_col).alias(time_col))
    )


def triangle_growth_by_day(edges: DataFrame, time_col: str = "added_at") -> DataFrame:
    """Return ``(added_on, new_edges, new_triangles, total_triangles)`` per UTC day in one search.

    An edge is assigned to the day it was first seen, and a triangle to the day of its latest edge.
    Edges with only null timestamps are excluded.
    """
    dated_edges = materialize(
        first_seen(edges.dropna(subset=[time_col]), time_col).select(
            "u", "v", utc_date(time_col).alias("day")
        )
    ).rows
    dated_triangles = find_triangles(dated_edges, label="day").selectExpr(
        "greatest(day_ab, day_ac, day_bc) AS day", "true AS found"
    )
    daily_counts = (
        union_by_name(dated_edges, dated_triangles)
        .groupBy(F.col("day").alias("added_on"))
        .agg(F.count("u").alias("new_edges"), F.count("found").alias("new_triangles"))
    )
    # The unpartitioned window runs in a single task, but it processes only one row per day.
    cumulative_window = Window.orderBy("added_on")
    return daily_counts.withColumn(
        "total_triangles", F.sum("new_triangles").over(cumulative_window)
    )
