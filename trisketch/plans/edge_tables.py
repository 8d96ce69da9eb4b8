"""Jobs that clean, color, split and update the ``graph_edges`` table."""

from pyspark.sql import DataFrame, SparkSession

from trisketch.operators import coloring, edges, shuffling
from trisketch.plans.defaults import COLORING, COLORS, SEED, resolve_output_dir
from trisketch.sources.tables import load_table
from trisketch.stores.graph import GraphStore


def simple_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the simple undirected graph used for triangle counting."""
    return edges.simple_edges(load_table(spark, data_dir, "graph_edges"))


def edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edge rows and the null endpoints, self-loops and duplicates among them."""
    return edges.edge_profile(load_table(spark, data_dir, "graph_edges"))


def shuffle_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all edge rows in seeded random order, so any contiguous range is an unbiased sample."""
    return shuffling.shuffle_edges(load_table(spark, data_dir, "graph_edges"), SEED)


def split_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each edge to one of four random partitions, as sampled by the partition estimator."""
    return edges.split_edges(load_table(spark, data_dir, "graph_edges"), COLORS, SEED)


def color_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge with the hash-based colors of its endpoints."""
    return coloring.color_edges(
        load_table(spark, data_dir, "graph_edges"), COLORS, COLORING
    )


def monochrome_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges whose endpoints share a color, as sampled by the node-coloring estimator."""
    return coloring.monochrome_edges(
        load_table(spark, data_dir, "graph_edges"), COLORS, COLORING
    )


def replicate_by_color_triple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate edges into overlapping, independently searchable subgraphs, one per color triple."""
    graph = load_table(spark, data_dir, "graph_edges")
    return coloring.replicate_by_color_triple(graph, COLORS, COLORING)


def color_subgraph_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subgraph sizes for 2, 4, 8 and 16 colors, to help choose the number of colors."""
    graph = load_table(spark, data_dir, "graph_edges")
    return coloring.color_subgraph_sizes(graph, (2, 4, 8, 16), COLORING)


def merge_edge_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the graph store if needed, merge ``edge_changes`` into it, and return its edges."""
    store = GraphStore(spark, resolve_output_dir(spark, output_dir))
    store.create(load_table(spark, data_dir, "graph_edges"))
    store.merge(load_table(spark, data_dir, "edge_changes"))
    return store.edges()
