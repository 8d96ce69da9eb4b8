"""Distributed triangle enumeration, shared by all counts, estimates and listings.

Each edge is oriented toward its higher-degree endpoint, and each vertex collects its out-neighbors
in a sorted adjacency list. An ordered triangle ``a, b, c`` is then found exactly once: ``c`` follows
``b`` in the list of ``a`` and is also in the list of ``b``. Two properties make this safe at scale:

* With ``m`` edges, no adjacency list exceeds ``max(listLength, sqrt(2m))`` entries regardless of
  skew, because a hub points only to hubs of equal or higher degree.
* Hubs have a high in-degree, so the join that looks up their adjacency lists is salted by degree.

Wedges (two-edge paths) are never expanded into rows; they are compared as arrays in generated code.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch import settings
from trisketch.operators.edges import degrees, canonicalize_edges
from trisketch.operators.skew import hot_keys, lookup_vertices, salted_join
from trisketch.operators.summaries import union_by_name
from trisketch.sources.scratch import MaterializedTable, materialize

VERTEX_COLUMNS = ("a", "b", "c")

# A tile indexes at most ``_EDGES_PER_ROW * taskRows`` edges, stored as arrays.
_EDGES_PER_ROW = 64
_MIN_TILE_COLORS = 8

# Up to this array length, a linear scan per value is faster than building a hash set.
_LINEAR_SCAN_THRESHOLD = 32


def find_hubs(edges: DataFrame, by: Sequence[str] = ()) -> MaterializedTable:
    """Return ``(*by, vertex, degree)`` for vertices in more than ``listLength`` edge rows."""
    return find_hubs_from_degrees(degrees(canonicalize_edges(edges, by), by))


def find_hubs_from_degrees(vertex_degrees: DataFrame) -> MaterializedTable:
    """Find hubs as in :func:`find_hubs`, using precomputed vertex degrees."""
    degree_threshold = settings.max_list_length(vertex_degrees.sparkSession)
    return materialize(
        vertex_degrees.filter(f"degree > {degree_threshold}"),
        max_degree=F.expr("coalesce(max(degree), 0)"),
    )


def choose_tile_colors(spark: SparkSession, n_edges: int) -> int:
    """Choose ``colors`` for :func:`find_triangles` so that each tile fits in one task."""
    min_tiles = n_edges / (_EDGES_PER_ROW * settings.max_task_rows(spark))
    return max(_MIN_TILE_COLORS, math.ceil(math.sqrt(2 * min_tiles)))


def find_triangles(
    edges: DataFrame,
    by: Sequence[str] = (),
    label: str | None = None,
    hubs: MaterializedTable | None = None,
    colors: int | None = None,
) -> DataFrame:
    """Return one ``(*by, a, b, c)`` row per triangle in each ``by`` group, skipping null keys.

    Hubs are ordered last among a triangle's vertices. If ``label`` is set, that edge column is
    returned as ``<label>_ab``, ``<label>_ac`` and ``<label>_bc``; duplicate edges must agree on it.

    Unless ``hubs`` is given, ``edges`` is scanned eagerly to find them and again when the result is
    computed, so materialize it first if it is expensive. Groups that are subgraphs of one graph can
    reuse that graph's hubs, in which case ``hubs`` omits the columns that identify the subgraphs.

    An adjacency list is shuffled once per vertex in it. If most lists are long, pass ``colors`` from
    :func:`choose_tile_colors` to shuffle them only once per color. This does not support ``label``.
    """
    if colors and label:
        raise ValueError("a search by colors cannot carry labels")
    hubs = hubs or find_hubs(edges, by)
    adjacency = _build_forward_adjacency_lists(edges, hubs, by, label)
    if colors:
        return _search_tiles(adjacency, by, colors)
    return _search_adjacency_lists(adjacency, hubs, by, label)


def count_edges_and_triangles(
    edges: DataFrame, by: Sequence[str], hubs: MaterializedTable
) -> DataFrame:
    """Return ``(*by, n_simple, triangles)`` for each group with an edge. The search already
    deduplicates edges, so counting them needs no extra shuffle."""
    adjacency = _build_forward_adjacency_lists(edges, hubs, by, None)
    triangles = _search_adjacency_lists(adjacency, hubs, by, None).selectExpr(
        *by, "true AS found"
    )
    return (
        union_by_name(adjacency.selectExpr(*by, "size(ids) AS size"), triangles)
        .groupBy(*by)
        .agg(F.sum("size").alias("n_simple"), F.count("found").alias("triangles"))
    )


def _search_adjacency_lists(
    adjacency: DataFrame, hubs: MaterializedTable, by: Sequence[str], label: str | None
) -> DataFrame:
    """Find triangles by joining and intersecting the adjacency lists of ``a`` and ``b``."""
    spark = adjacency.sparkSession
    if label:
        candidate_edges = adjacency.selectExpr(
            "*", "posexplode(if(size(ids) > 1, ids, NULL)) AS (i, b)"
        )
        a_exprs = ["ids AS ids_a", "labels AS labels_a", f"labels[i] AS {label}_ab"]
        b_exprs = ["ids AS ids_b", "labels AS labels_b"]
    else:
        candidate_edges = adjacency.selectExpr(
            "*", "posexplode(slice(ids, 1, size(ids) - 1)) AS (i, b)"
        )
        a_exprs = ["slice(ids, i + 2, size(ids)) AS ids_a"]
        b_exprs = ["ids AS ids_b"]

    hot_keys_df = None
    if hubs.metrics["max_degree"] > settings.max_task_rows(spark):
        hot_keys_df = hot_keys(hubs.rows.withColumnRenamed("vertex", "b"), "degree")
    joined_df = salted_join(
        candidate_edges.selectExpr(*by, "a", "b", *a_exprs),
        adjacency.selectExpr(*by, "a AS b", *b_exprs),
        ["b", *by],
        "inner",
        hot_keys_df,
    )
    if not label:
        return joined_df.selectExpr(
            *by, "a", "b", "explode(array_intersect(ids_b, ids_a)) AS c"
        )
    wedges = joined_df.selectExpr("*", "posexplode(ids_b) AS (at_b, c)")
    # Emit the results through a generator so downstream filters do not inline the binary search.
    match_expr = "stack(1, ids_a[at_a] = c, labels_a[at_a], labels_b[at_b])"
    return (
        _binary_search_third_vertex(
            wedges, max(settings.max_list_length(spark), hubs.count)
        )
        .selectExpr(
            *by,
            *VERTEX_COLUMNS,
            f"{label}_ab",
            f"{match_expr} AS (closed, {label}_ac, {label}_bc)",
        )
        .filter("closed")
        .drop("closed")
    )


def _search_tiles(adjacency: DataFrame, by: Sequence[str], colors: int) -> DataFrame:
    """Find triangles partitioned by *tile*, the color pair ``i <= j`` that ``b`` and ``c`` hash to.

    A tile receives the IDs of those two colors from every adjacency list. Its task hashes the edges
    between the colors and probes them with the lists, so no wedge is shuffled or sorted.
    """
    color_expr = f"pmod(xxhash64({{}}), {colors})".format
    buckets_expr = f"transform(sequence(0, {colors - 1}), i -> filter(ids, id -> {color_expr('id')} = i))"
    color_buckets = (
        adjacency.selectExpr(*by, "a", f"{buckets_expr} AS parts")
        .selectExpr("*", "posexplode(parts) AS (i, low)")
        .filter("size(low) > 0")
    )

    def partition_by_tile(df: DataFrame, *columns: str) -> DataFrame:
        tile_expr = "coalesce(int(greatest(i, j) * (greatest(i, j) + 1) div 2 + least(i, j)), 0) AS tile"
        n_tiles = colors * (colors + 1) // 2
        return df.selectExpr(tile_expr, *by, *columns).repartitionById(n_tiles, "tile")

    closing_edges = partition_by_tile(
        color_buckets.withColumn("j", F.expr(color_expr("a"))), "a AS b", "low AS ids_b"
    )
    bucket_pairs = color_buckets.selectExpr(
        "*", "posexplode(parts) AS (j, high)"
    ).filter("j >= i AND size(high) > int(i = j)")
    is_long_list = f"size(ids_a) > {_LINEAR_SCAN_THRESHOLD}"
    return (
        partition_by_tile(bucket_pairs, "a", "low", "if(i < j, high, NULL) AS high")
        .selectExpr(
            "*", "stack(2, low, coalesce(high, low), high, low) AS (ends, ids_a)"
        )
        .selectExpr("tile", *by, "a", "ids_a", "explode(ends) AS b")
        .join(closing_edges.hint("shuffle_hash"), ["tile", "b", *by])
        .selectExpr(
            "*",
            f"explode(if({is_long_list}, array_intersect(ids_b, ids_a), ids_b)) AS c",
        )
        .filter(f"{is_long_list} OR array_contains(ids_a, c)")
        .select(*by, *VERTEX_COLUMNS)
    )


def _binary_search_third_vertex(wedges: DataFrame, max_length: int) -> DataFrame:
    """Add ``at_a``, the index of ``c`` (if present) in the sorted array ``ids_a`` of at most
    ``max_length`` IDs. The binary search is unrolled so that it stays in whole-stage codegen.
    """
    wedges = wedges.selectExpr("*", "0 AS at_a")
    for step in (1 << bit for bit in reversed(range(max_length.bit_length()))):
        next_index_expr = (
            f"at_a + if(get(ids_a, at_a + {step}) <= c, {step}, 0) AS at_a"
        )
        wedges = wedges.selectExpr("* EXCEPT (at_a)", next_index_expr)
    return wedges


def _build_forward_adjacency_lists(
    edges: DataFrame, hubs: MaterializedTable, by: Sequence[str], label: str | None
) -> DataFrame:
    """Return ``(*by, a, ids[, labels])`` with the neighbors ranked above ``a``, sorted by rank, or
    by ID if ``label`` is set.

    Only hubs are ranked by degree; all other vertices rank below them by ID, which keeps the degree
    table small. Edges are deduplicated here, before the shuffle, so no ``distinct`` is needed.
    """
    # Spark must see every key as non-nullable. Otherwise it adds a null check to just one side of
    # the self-join and builds the adjacency lists twice instead of reusing one shuffle.
    graph = canonicalize_edges(edges, [*by, label] if label else by)
    for key in by:
        graph = graph.filter(f"{key} IS NOT NULL")
    is_forward = "coalesce(degree_u, 0) <= coalesce(degree_v, 0)"
    source_expr = (
        f"coalesce(if({is_forward}, u, v), cast(0 AS {dict(graph.dtypes)['u']})) AS a"
    )
    target_expr = f"struct(greatest(degree_u, degree_v, 0) AS degree, if({is_forward}, v, u) AS id)"
    if label:
        target_expr = f"struct(if({is_forward}, v, u) AS id, {label} AS label)"
    hub_group_cols = [key for key in by if key in hubs.rows.columns]
    # Spark sorts fastest on its first key, so the vertex precedes the low-cardinality ``by`` columns.
    return (
        lookup_vertices(
            graph, hubs.rows, ["u", "v"], table_rows=hubs.count, by=hub_group_cols
        )
        .groupBy(F.expr(source_expr), *by)
        .agg(F.expr(f"sort_array(collect_set({target_expr})) AS targets"))
        .selectExpr(
            *by,
            "a",
            "targets.id AS ids",
            *(["targets.label AS labels"] if label else []),
        )
    )
