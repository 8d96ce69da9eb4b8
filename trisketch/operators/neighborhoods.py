"""Neighborhood queries on selected vertices and vertex pairs that avoid a full graph search."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch import settings
from trisketch.operators.edges import symmetrize_edges, degrees, simple_edges
from trisketch.operators.ordering import with_position
from trisketch.operators.skew import lookup_join, lookup_vertices, repeat_rows
from trisketch.sources.scratch import MaterializedTable, materialize


def pair_neighborhoods(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``adjacent``, ``common_neighbors``, ``min_degree`` and ``max_degree`` to each
    ``(src, dst)`` row of ``pairs``. All four are null if an endpoint is null or the two are equal.

    For each distinct pair, only the neighbors of the lower-degree endpoint are expanded and checked
    against the other endpoint, so a pair with one hub costs no more than a pair with none.
    """
    graph = materialize(simple_edges(edges))
    vertex_degrees = materialize(degrees(graph.rows))
    should_swap = "coalesce(degree_u, 0) > coalesce(degree_v, 0)"
    query_pairs = materialize(
        lookup_vertices(
            simple_edges(pairs),
            vertex_degrees.rows,
            ["u", "v"],
            table_rows=vertex_degrees.count,
        ).selectExpr(
            f"if({should_swap}, v, u) AS vertex",
            f"if({should_swap}, u, v) AS other",
            f"coalesce(if({should_swap}, degree_v, degree_u), 0) AS min_degree",
            "greatest(degree_u, degree_v, 0) AS max_degree",
        )
    )
    candidate_edges = _expand_neighbors(query_pairs, graph.rows).selectExpr(
        "*", "least(other, reached) AS u", "greatest(other, reached) AS v"
    )
    existing_edges = graph.rows.withColumn("closed", F.lit(True))
    pair_stats = (
        lookup_join(
            candidate_edges, existing_edges, ["u", "v"], "left", table_rows=graph.count
        )
        .groupBy(
            F.least("vertex", "other").alias("_u"),
            F.greatest("vertex", "other").alias("_v"),
        )
        .agg(
            F.expr("count_if(closed AND reached = vertex) > 0 AS adjacent"),
            F.expr("count_if(closed AND reached <> vertex) AS common_neighbors"),
            F.max("min_degree").alias("min_degree"),
            F.max("max_degree").alias("max_degree"),
        )
    )
    # A null endpoint sets both join keys to the other endpoint, so like a self-loop it has no match.
    keyed_pairs = pairs.selectExpr(
        "*", "least(src, dst) AS _u", "greatest(src, dst) AS _v"
    )
    return lookup_join(
        keyed_pairs, pair_stats, ["_u", "_v"], "left", table_rows=query_pairs.count
    ).drop("_u", "_v")


def pair_common_neighbors(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``pairs`` with ``adjacent``, ``common_neighbors`` (the number of triangles an edge
    between them would close) and ``jaccard``, the Jaccard similarity of their neighbor sets.
    """
    union_size_sql = "min_degree + max_degree - common_neighbors"
    return (
        pair_neighborhoods(edges, pairs)
        .withColumn(
            "jaccard", F.expr(f"common_neighbors / greatest({union_size_sql}, 1)")
        )
        .drop("min_degree", "max_degree")
    )


def mean_clustering_estimate(
    edges: DataFrame, seed: int, error: float = 0.01, failure: float = 1e-6
) -> DataFrame:
    """Return ``(n_vertices, mean_clustering_est)`` over the vertices with at least two neighbors.

    Uses wedge sampling (Schank and Wagner, 2005): sample a vertex and two of its neighbors, then
    check whether the neighbors are adjacent. Hoeffding's inequality gives the sample size at which
    the estimate is off by more than ``error`` with probability at most ``failure``. That sample
    size does not grow with the graph.
    """
    if not (0 < error < 1 and 0 < failure < 1):
        raise ValueError(
            f"error and failure must lie between 0 and 1, got {error} and {failure}"
        )
    graph = materialize(simple_edges(edges)).rows
    centers = materialize(degrees(graph).filter("degree >= 2"))
    wedges = _sample_wedges(
        graph, centers, math.log(2 / failure) / (2 * error**2), seed
    )
    return lookup_join(
        graph, wedges.rows, ["u", "v"], table_rows=wedges.count
    ).selectExpr(
        f"{centers.count}L AS n_vertices",
        f"try_divide(coalesce(sum(draws), 0), {wedges.metrics['draws']}) AS mean_clustering_est",
    )


def _sample_wedges(
    graph: DataFrame, centers: MaterializedTable, n_samples: float, seed: int
) -> MaterializedTable:
    """Sample about ``n_samples`` wedges and return their endpoints as ``(u, v, draws)``.

    Every sampled center contributes the same number of wedges. Its neighbors are indexed once and
    each sample picks two indices, so sampling at a hub costs no more than at any other vertex.
    """
    sample_rate = n_samples / max(centers.count, 1)
    sampled_centers = materialize(
        centers.rows.filter(
            f"pmod(xxhash64({seed}, vertex), {2**53}) < {sample_rate * 2**53}D"
        )
    )
    neighbors = lookup_join(
        symmetrize_edges(graph),
        sampled_centers.rows,
        ["vertex"],
        "semi",
        table_rows=sampled_centers.count,
    )
    indexed_neighbors = with_position(neighbors, ["neighbor"], by=["vertex"])

    n_per_center = math.ceil(sample_rate)
    first_index = f"pmod(xxhash64({seed}, vertex, draw, 1), degree)"
    second_index = f"({first_index} + 1 + pmod(xxhash64({seed}, vertex, draw, 2), degree - 1)) % degree"
    samples = sampled_centers.rows.selectExpr(
        "*", f"explode(sequence(1, {n_per_center})) AS draw"
    ).selectExpr(
        "vertex", "draw", f"stack(2, {first_index} + 1, {second_index} + 1) AS position"
    )
    return materialize(
        lookup_join(
            indexed_neighbors,
            samples,
            ["vertex", "position"],
            table_rows=2 * n_per_center * sampled_centers.count,
        )
        .groupBy("vertex", "draw")
        .agg(F.min("neighbor").alias("u"), F.max("neighbor").alias("v"))
        .groupBy("u", "v")
        .agg(F.count("*").alias("draws")),
        draws=F.expr("coalesce(sum(draws), 0)"),
    )


def _expand_neighbors(query_pairs: MaterializedTable, graph: DataFrame) -> DataFrame:
    """Explode each pair into one row per ``reached`` vertex: ``vertex`` itself and each neighbor.

    Neighbor lists are split into slices of about ``listLength``, so a pair of hubs is processed in
    many small chunks and array sizes do not grow with the degree.
    """
    n_slices_sql = f"greatest(ceil(min_degree / {settings.max_list_length(graph.sparkSession)}), 1)"
    pairs_with_slices = query_pairs.rows.withColumn("slices", F.expr(n_slices_sql))
    slice_counts = pairs_with_slices.select("vertex", "slices").distinct()
    slices = materialize(
        lookup_join(
            symmetrize_edges(graph),
            slice_counts,
            ["vertex"],
            table_rows=query_pairs.count,
        )
        .groupBy("vertex", F.expr("pmod(xxhash64(neighbor), slices) AS slice"))
        .agg(F.collect_list("neighbor").alias("neighbors")),
        entries=F.expr("coalesce(sum(size(neighbors)), 0)"),
    )
    replicated_pairs = repeat_rows(pairs_with_slices, "slices", "slice")
    reached_sql = (
        "concat(coalesce(neighbors, array()), if(slice = 0, array(vertex), array()))"
    )
    return lookup_join(
        replicated_pairs,
        slices.rows,
        ["vertex", "slice"],
        "left",
        table_rows=slices.metrics["entries"],
    ).selectExpr(*query_pairs.rows.columns, f"explode({reached_sql}) AS reached")
