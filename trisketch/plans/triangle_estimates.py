"""Jobs that estimate triangle counts for ``graph_edges`` and evaluate their accuracy."""

from pyspark.sql import DataFrame, SparkSession

from trisketch.functions.hashing import draw_hashes
from trisketch.operators import (
    estimate_studies,
    estimates,
    neighborhoods,
    split_estimate,
)
from trisketch.operators.edges import simple_edges
from trisketch.operators.summaries import merge_summaries
from trisketch.plans.defaults import COLORINGS, COLORS, SEED, SKETCH
from trisketch.sources.tables import load_table


def triangle_estimate_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five node-coloring estimates and their running median."""
    edges = load_table(spark, data_dir, "graph_edges")
    return estimates.triangle_estimate_by_color(edges, COLORS, COLORINGS)


def triangle_estimate_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median of five node-coloring estimates as a single value."""
    edges = load_table(spark, data_dir, "graph_edges")
    return estimates.triangle_estimate_median(edges, COLORS, COLORINGS)


def triangle_estimate_seeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median estimate using seeded colorings that hash the full 64-bit vertex ID."""
    edges = load_table(spark, data_dir, "graph_edges")
    return merge_summaries(
        simple_edges(edges).selectExpr("count(*) AS n_simple"),
        estimates.triangle_estimate_median(edges, COLORS, draw_hashes(5, SEED)),
    )


def triangles_per_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the triangle counts of four random edge partitions and the resulting estimate."""
    return estimates.triangles_per_part(
        load_table(spark, data_dir, "graph_edges"), COLORS, SEED
    )


def triangle_estimate_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single triangle count estimate from four random edge partitions."""
    edges = load_table(spark, data_dir, "graph_edges")
    return estimates.triangle_estimate_by_partition(edges, COLORS, SEED)


def triangle_estimate_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count using the table's input splits as edge partitions.

    The estimate is unbiased provided the edges are stored in random order.
    """
    return split_estimate.triangle_estimate_as_stored(
        load_table(spark, data_dir, "graph_edges")
    )


def triangle_estimate_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count with 32, 16, 8, ... colors until five runs agree within 10%."""
    edges = load_table(spark, data_dir, "graph_edges")
    return estimate_studies.triangle_estimate_until_stable(edges, 32, COLORINGS)


def triangle_accuracy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the coloring and partition estimates to the exact count for 1, 2, 4 and 8 colors."""
    edges = load_table(spark, data_dir, "graph_edges")
    return estimate_studies.triangle_accuracy_sweep(
        edges, (1, 2, 4, 8), COLORINGS, SEED
    )


def triangle_scaling_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the estimate scales from the oldest 1/117 of the edges to the full graph."""
    edges = load_table(spark, data_dir, "graph_edges")
    return estimate_studies.triangle_scaling_study(
        edges, (1, 4, 16, 64, 117), 8, COLORINGS[:3]
    )


def top_triangle_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate node-coloring estimates for the 100 vertices with the highest triangle counts."""
    edges = load_table(spark, data_dir, "graph_edges")
    return estimate_studies.top_triangle_vertices(edges, 100, COLORS, COLORINGS)


def transitivity_from_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transitivity from triangle estimates and sketched degrees, without exact counts."""
    edges = load_table(spark, data_dir, "graph_edges")
    return estimates.transitivity_estimate(edges, COLORS, COLORINGS, SKETCH)


def mean_clustering_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean clustering coefficient to within 0.01 using wedge sampling."""
    return neighborhoods.mean_clustering_estimate(
        load_table(spark, data_dir, "graph_edges"), SEED
    )
