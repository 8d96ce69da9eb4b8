"""Jobs that compute exact triangle counts. The input is ``graph_edges`` unless noted."""

from pyspark.sql import DataFrame, SparkSession

from trisketch.operators import baskets, changes, coloring, estimates, triangles
from trisketch.plans.defaults import COLORING, COLORINGS, COLORS
from trisketch.sources.tables import load_table


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles in the graph."""
    return triangles.triangle_count(load_table(spark, data_dir, "graph_edges"))


def triangle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exact triangle report for an edge table, in the same format as for edge files."""
    edges = load_table(spark, data_dir, "graph_edges")
    return estimates.triangle_report(edges, COLORS, COLORINGS, "exact")


def list_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each triangle once, with its vertices in ascending order."""
    return triangles.list_triangles(load_table(spark, data_dir, "graph_edges"))


def vertex_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's degree, triangle count and local clustering coefficient."""
    return triangles.vertex_triangles(load_table(spark, data_dir, "graph_edges"))


def edge_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles per edge. Counts are high within a community and zero for bridges."""
    return triangles.edge_triangles(load_table(spark, data_dir, "graph_edges"))


def clustering_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transitivity (the fraction of closed wedges) and the mean clustering coefficient."""
    return triangles.clustering_summary(load_table(spark, data_dir, "graph_edges"))


def triangle_growth_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges and triangles added to the graph each day."""
    return triangles.triangle_growth_by_day(load_table(spark, data_dir, "graph_edges"))


def triangle_delta_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles added and removed by applying the ``edge_changes`` change log."""
    return changes.triangle_delta_after_changes(
        load_table(spark, data_dir, "graph_edges"),
        load_table(spark, data_dir, "edge_changes"),
    )


def triangles_per_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles in each monochrome subgraph."""
    edges = load_table(spark, data_dir, "graph_edges")
    return coloring.triangles_per_color(edges, COLORS, COLORING)


def triangles_per_color_triple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles by sorted vertex colors. Each triangle belongs to exactly one triple."""
    edges = load_table(spark, data_dir, "graph_edges")
    return coloring.triangles_per_color_triple(edges, COLORS, COLORING)


def triangle_count_by_color_triple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum triangle counts over all color triples. The total must match :func:`triangle_count`."""
    edges = load_table(spark, data_dir, "graph_edges")
    return coloring.triangle_count_by_color_triple(edges, COLORS, COLORING)


def co_ordered_part_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact and estimated triangle counts among parts sharing an order in ``lineitem``."""
    line_items = load_table(spark, data_dir, "lineitem")
    return baskets.basket_triangles(
        line_items, "l_orderkey", "l_partkey", COLORS, COLORINGS
    )
