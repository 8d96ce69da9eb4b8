"""Partition a graph into subgraphs by hashing its vertices to colors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.errors import require_positive
from trisketch.functions.hashing import Hash, IndexedHash
from trisketch.operators.edges import simple_edges, canonicalize_edges
from trisketch.operators.summaries import merge_summaries
from trisketch.operators.triangle_search import find_triangles
from trisketch.operators.triangles import count_triangles_per_group
from trisketch.sources.scratch import materialize
from trisketch.sources.tables import create_summary_table


def same_color_sql(vertex_cols: Sequence[str], colors: int, coloring: Hash) -> str:
    """Build a SQL predicate that checks whether all vertices in ``vertex_cols`` have the same color."""
    require_positive(colors=colors)
    first, *others = (coloring.sql(col, colors) for col in vertex_cols)
    return "(" + " AND ".join(f"{first} = {other}" for other in others) + ")"


def explode_by_coloring(
    df: DataFrame,
    vertex_cols: Sequence[str],
    colors: int | str,
    colorings: Sequence[Hash],
) -> DataFrame:
    """Emit each row with ``(run, color)``, once per coloring in which all vertices in ``vertex_cols``
    have the same color. ``colors`` may be a SQL expression that depends on ``run``."""
    first, *others = (
        IndexedHash(colorings, "run").sql(col, colors) for col in vertex_cols
    )
    return (
        df.selectExpr("*", f"explode(sequence(0, {len(colorings) - 1})) AS run")
        .selectExpr("*", f"{first} AS color")
        .filter(" AND ".join(f"color = {other}" for other in others) or "true")
    )


def color_edges(edges: DataFrame, colors: int, coloring: Hash) -> DataFrame:
    """Return ``(u, v, cu, cv)``: each simple edge with its endpoint colors."""
    return _with_colors(simple_edges(edges), ["u", "v"], colors, coloring)


def monochrome_edges(edges: DataFrame, colors: int, coloring: Hash) -> DataFrame:
    """Return ``(color, u, v)`` for simple edges with same-color endpoints, filtered before the shuffle."""
    return _filter_monochrome(edges, colors, coloring).distinct()


def triangles_per_color(edges: DataFrame, colors: int, coloring: Hash) -> DataFrame:
    """Return ``(color, triangles)`` for each monochrome subgraph with at least one edge."""
    subgraphs = _filter_monochrome(edges, colors, coloring)
    # The subgraphs are vertex-disjoint, so they can be searched as one graph.
    triangles = find_triangles(subgraphs).selectExpr(
        f"{coloring.sql('a', colors)} AS color"
    )
    return count_triangles_per_group(subgraphs.select("color"), triangles)


def replicate_by_color_triple(
    edges: DataFrame, colors: int, coloring: Hash
) -> DataFrame:
    """Return ``(c1, c2, c3, u, v)``, replicating each edge to every sorted color triple that contains
    its endpoint colors, so each triple's subgraph holds all triangles with those three colors.
    """
    return _explode_color_triples(
        color_edges(edges, colors, coloring), str(colors), keep=["u", "v"]
    )


def triangles_per_color_triple(
    edges: DataFrame, colors: int, coloring: Hash
) -> DataFrame:
    """Return ``(c1, c2, c3, triangles)`` for each triple with an edge; counts sum to the exact total.

    The graph is searched once and the triangles are colored afterwards. This is equivalent to
    searching each triple's subgraph, but avoids shuffling ``colors`` copies of every edge.
    """
    pairs = _with_colors(
        canonicalize_edges(edges), ["u", "v"], colors, coloring
    ).select("cu", "cv")
    triangles = _with_colors(find_triangles(edges), ["a", "b", "c"], colors, coloring)
    return count_triangles_per_group(
        _explode_color_triples(pairs.distinct(), str(colors)),
        triangles.selectExpr(*_sorted_triple_exprs("ca", "cb", "cc")),
    )


def triangle_count_by_color_triple(
    edges: DataFrame, colors: int, coloring: Hash
) -> DataFrame:
    """Return ``(triangles)``, summed over all color triples. The count is exact for any coloring."""
    per_triple = triangles_per_color_triple(edges, colors, coloring)
    return per_triple.selectExpr("coalesce(sum(triangles), 0) AS triangles")


def color_subgraph_sizes(
    edges: DataFrame, color_counts: Sequence[int], coloring: Hash
) -> DataFrame:
    """Compute the monochrome and color-triple subgraph sizes for each number of colors in
    ``color_counts``. Only the counts per color pair are replicated to triples, never the edges.
    """
    color_counts = sorted(set(color_counts))
    require_positive(colors=min(color_counts, default=0))
    stack_args = ", ".join(
        f"{n}, {coloring.sql('u', n)}, {coloring.sql('v', n)}" for n in color_counts
    )
    pair_sizes = materialize(
        simple_edges(edges)
        .selectExpr(f"stack({len(color_counts)}, {stack_args}) AS (colors, cu, cv)")
        .groupBy("colors", "cu", "cv")
        .agg(F.count("*").alias("size"))
    ).rows
    monochrome_stats = (
        pair_sizes.filter("cu = cv")
        .groupBy("colors")
        .agg(
            F.sum("size").alias("n_monochrome"), F.max("size").alias("max_color_edges")
        )
    )
    triple_stats = (
        _explode_color_triples(pair_sizes, "colors", keep=["colors", "size"])
        .groupBy("colors", "c1", "c2", "c3")
        .agg(F.sum("size").alias("size"))
        .groupBy("colors")
        .agg(F.count("*").alias("n_triples"), F.max("size").alias("max_triple_edges"))
    )
    requested = create_summary_table(
        edges.sparkSession, [(n,) for n in color_counts], "colors int"
    )
    return merge_summaries(
        requested, monochrome_stats, triple_stats, by=["colors"]
    ).fillna(0)


def _with_colors(
    df: DataFrame, vertex_cols: Sequence[str], colors: int, coloring: Hash
) -> DataFrame:
    require_positive(colors=colors)
    return df.selectExpr(
        "*", *(f"{coloring.sql(col, colors)} AS c{col}" for col in vertex_cols)
    )


def _filter_monochrome(edges: DataFrame, colors: int, coloring: Hash) -> DataFrame:
    return (
        canonicalize_edges(edges)
        .filter(same_color_sql(["u", "v"], colors, coloring))
        .selectExpr(f"{coloring.sql('u', colors)} AS color", "u", "v")
    )


def _explode_color_triples(
    df: DataFrame, colors_sql: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each ``(cu, cv)`` row into one sorted triple per third color. ``colors_sql`` is a SQL
    expression for the number of colors."""
    with_third = df.selectExpr("*", f"explode(sequence(0, {colors_sql} - 1)) AS third")
    return with_third.selectExpr(*_sorted_triple_exprs("cu", "cv", "third"), *keep)


def _sorted_triple_exprs(x: str, y: str, z: str) -> list[str]:
    low = f"least({x}, {y}, {z})"
    high = f"greatest({x}, {y}, {z})"
    return [f"{low} AS c1", f"{x} + {y} + {z} - {low} - {high} AS c2", f"{high} AS c3"]
