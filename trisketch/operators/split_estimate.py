"""Partition-based triangle estimation that uses a table's existing files as the partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.operators.edges import edge_count, get_endpoint_columns
from trisketch.operators.summaries import merge_summaries
from trisketch.operators.triangle_search import find_triangles


def triangle_estimate_as_stored(edges: DataFrame) -> DataFrame:
    """Return ``(n_edges, n_splits, triangles, estimate)``, scaling the within-file triangle count
    by the squared number of files that contain an edge. ``edges`` must come from a file source.

    The result depends only on the files, not on how Spark splits or combines them on read, and the
    search within a large file is still distributed. The estimate is unbiased only if the files are
    equally sized and the edges are deduplicated and randomly ordered: sorted edges co-locate
    triangles and inflate it. With a single file it is exact.
    """
    file_id = F.xxhash64(edges.metadataColumn("_metadata")["file_path"])
    edges_by_file = edges.select(
        file_id.alias("split"), *get_endpoint_columns(edges)
    ).dropna()
    edge_stats = edge_count(edges_by_file, ["split"]).selectExpr(
        "coalesce(sum(n_edges), 0) AS n_edges", "count(*) AS n_splits"
    )
    triangle_stats = find_triangles(edges_by_file, ["split"]).selectExpr(
        "count(*) AS triangles"
    )
    return merge_summaries(edge_stats, triangle_stats).selectExpr(
        "*", "n_splits * n_splits * triangles AS estimate"
    )
