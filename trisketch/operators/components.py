"""Connected components and triangle-based community detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.stats import decimal_product, decimal_square
from trisketch.operators.edges import degrees, simple_edges
from trisketch.operators.skew import lookup_join, lookup_vertices
from trisketch.operators.triangles import edge_triangles
from trisketch.sources.scratch import MaterializedTable, materialize


def connected_components(edges: DataFrame) -> MaterializedTable:
    """Return ``(vertex, component)``, using an arbitrary member vertex as the component ID.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each vertex is merged into the
    vertex with the smallest hash in its closed neighborhood. The graph shrinks geometrically
    regardless of diameter, so long paths take O(log n) iterations and later iterations are cheap.
    """
    graph = materialize(simple_edges(edges))
    mappings = [_choose_representatives(graph.rows, seed=0)]
    while True:
        mapping = mappings[-1]
        relabeled = lookup_vertices(
            graph.rows, mapping.rows, ["u", "v"], table_rows=mapping.count
        )
        contracted = materialize(
            simple_edges(relabeled.selectExpr("leader_u u", "leader_v v"))
        )
        graph.release()
        graph = contracted
        if not graph.count:
            break
        mappings.append(_choose_representatives(graph.rows, seed=len(mappings)))

    labels = mappings[-1].rows
    n_labels = mappings[-1].count
    for mapping in reversed(mappings[:-1]):
        final_labels = labels.selectExpr("vertex AS leader", "leader AS final")
        joined = lookup_join(
            mapping.rows, final_labels, ["leader"], "left", table_rows=n_labels
        )
        labels = joined.selectExpr("vertex", "coalesce(final, leader) AS leader")
        n_labels = mapping.count
    components = materialize(labels.withColumnRenamed("leader", "component"))
    for table in (graph, *mappings):
        table.release()
    return components


def triangle_communities(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, community, community_size)`` for the connected components of the strong
    edges, using the smallest vertex ID as the community ID.

    An edge is strong if it belongs to a triangle and the closed neighborhoods of its endpoints have
    a cosine similarity of at least 0.5.
    """
    support = materialize(edge_triangles(edges)).rows
    vertex_degrees = materialize(degrees(support))
    strong_edges = lookup_vertices(
        support.filter("triangles >= 1"),
        vertex_degrees.rows,
        ["u", "v"],
        table_rows=vertex_degrees.count,
    ).filter(
        decimal_square("2 * (triangles + 2)")
        >= decimal_product("degree_u + 1", "degree_v + 1")
    )
    members = connected_components(strong_edges)
    communities = members.rows.groupBy("component").agg(
        F.min("vertex").alias("community"), F.count("*").alias("community_size")
    )
    labeled = lookup_join(
        members.rows, communities, ["component"], table_rows=members.count // 2
    )
    return labeled.drop("component")


def _choose_representatives(graph: DataFrame, seed: int) -> MaterializedTable:
    """Return ``(vertex, leader)``, where the leader has the closed neighborhood's smallest hash."""
    candidate_sql = f"if(xxhash64({seed}, u) <= xxhash64({seed}, v), u, v) AS offer"
    return materialize(
        graph.selectExpr("stack(2, u, v) AS vertex", candidate_sql)
        .groupBy("vertex")
        .agg(F.expr(f"min_by(offer, xxhash64({seed}, offer)) AS leader"))
    )
