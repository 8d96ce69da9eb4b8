"""Apply a change log of edge inserts and deletes to a graph.

A graph and its changes are both expressed as *edge states* ``(u, v, in_base, latest)``, where
``latest`` is ``(changed_at, change_id, present)``. States merge by taking the maximum, so merging
is associative and idempotent: arrival order, redeliveries and batch boundaries do not affect the
result. A deleted edge keeps its state as a tombstone, so a late, older insert cannot restore it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.operators.edges import symmetrize_edges, degrees, canonicalize_edges
from trisketch.operators.skew import lookup_join, lookup_vertices
from trisketch.operators.summaries import union_by_name
from trisketch.operators.triangle_search import VERTEX_COLUMNS, find_triangles
from trisketch.sources.scratch import MaterializedTable, materialize

STATE_SCHEMA = (
    "u bigint, v bigint, in_base boolean, "
    "latest struct<changed_at: timestamp, change_id: bigint, present: boolean>"
)

# Bit flags for ``seen``: whether an edge or triangle exists before and after the changes.
BEFORE, AFTER = 1, 2

# Prune only for batches this many times smaller than the stored graph; larger ones touch most of it.
_SMALL_BATCH_RATIO = 50


def base_states(edges: DataFrame) -> DataFrame:
    """Convert a base graph to edge states. They have no timestamp, so any change overrides them."""
    latest_sql = "struct(timestamp(NULL) AS changed_at, bigint(NULL) AS change_id, true AS present)"
    return canonicalize_edges(edges).selectExpr(
        "u", "v", "true AS in_base", f"{latest_sql} AS latest"
    )


def change_states(changes: DataFrame) -> DataFrame:
    """Convert a change log of ``(change_id, changed_at, src, dst, removed)`` to edge states."""
    latest_sql = "struct(changed_at, change_id, NOT removed AS present)"
    return canonicalize_edges(
        changes, ["changed_at", "change_id", "removed"]
    ).selectExpr("u", "v", "false AS in_base", f"{latest_sql} AS latest")


def merge_states(states: DataFrame) -> DataFrame:
    """Return the latest state for each edge, breaking timestamp ties by the highest ``change_id``."""
    # A numeric ordering key allows hash aggregation; max over a struct would sort the whole graph.
    order_sql = f"cast(unix_micros(latest.changed_at) AS decimal(18, 0)) * {2**64} + latest.change_id"
    latest_sql = """struct(
        max(latest.changed_at) AS changed_at,
        max_by(latest.change_id, order) AS change_id,
        coalesce(max_by(latest.present, order), true) AS present)"""
    return (
        states.withColumn("order", F.expr(order_sql))
        .groupBy("u", "v")
        .agg(F.max("in_base").alias("in_base"), F.expr(latest_sql).alias("latest"))
    )


def present_edges(merged_states: DataFrame) -> DataFrame:
    """Return ``(u, v, is_new)`` for the edges that are present in the merged states."""
    return merged_states.filter("latest.present").selectExpr(
        "u", "v", "NOT in_base AS is_new"
    )


def transitions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``(u, v, seen)`` for the edges present in the ``existing`` states (``BEFORE``) or
    after merging in the ``incoming`` states (``AFTER``)."""
    seen_sql = f"if(max(earlier).present, {BEFORE}, 0) + if(max(latest).present, {AFTER}, 0) AS seen"
    return (
        union_by_name(existing.withColumn("earlier", F.col("latest")), incoming)
        .groupBy("u", "v")
        .agg(F.expr(seen_sql))
        .filter("seen > 0")
    )


def insert_only_transitions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute :func:`transitions` for plain ``(u, v)`` rows of an insert-only graph."""
    return (
        union_by_name(existing.withColumn("was_known", F.lit(True)), incoming)
        .groupBy("u", "v")
        .agg(F.expr(f"if(any(was_known), {BEFORE + AFTER}, {AFTER}) AS seen"))
    )


def filter_candidate_edges(
    existing: DataFrame, n_existing: int, incoming: MaterializedTable
) -> DataFrame:
    """Filter ``existing`` to the edges ``(u, v)`` that may share a triangle with an incoming edge.

    Only the neighborhood of each incoming edge's lower-degree endpoint is kept, so a change at a hub
    does not pull in the hub's other edges. The rest of the graph is scanned once, but not grouped.
    """
    if n_existing <= _SMALL_BATCH_RATIO * incoming.count:
        return existing
    endpoints = (
        symmetrize_edges(incoming.rows)
        .selectExpr("vertex", "true AS touched")
        .distinct()
    )
    flagged = lookup_vertices(
        existing, endpoints, ["u", "v"], table_rows=2 * incoming.count
    )
    incident = materialize(
        flagged.filter("touched_u OR touched_v").select(*existing.columns)
    ).rows
    vertices = _find_candidate_vertices(incident, incoming)
    candidates = lookup_vertices(
        incident, vertices.rows, ["u", "v"], "semi", table_rows=vertices.count
    )
    return candidates.select(*existing.columns)


def triangle_transitions(edges: DataFrame) -> DataFrame:
    """Return ``(a, b, c, seen)`` from ``(u, v, seen)``. A triangle exists when all of its edges do.

    Both versions of the graph are searched in one pass, so a triangle with several changed edges is
    still emitted only once.
    """
    triangles = find_triangles(edges, label="seen")
    return triangles.selectExpr(*VERTEX_COLUMNS, "seen_ab & seen_ac & seen_bc AS seen")


def changed_triangles(edges: DataFrame) -> DataFrame:
    """Return the :func:`triangle_transitions` with a changed edge, from materialized ``(u, v, seen)``.

    The search expands from the lower-degree endpoint of each changed edge, so unchanged triangles are
    never visited. Each triangle is attributed to its lexicographically smallest changed edge.
    """
    unchanged = BEFORE + AFTER
    n_edges, n_changed = edges.selectExpr(
        "count(*)", f"count_if(seen < {unchanged})"
    ).first()
    if n_changed == n_edges:
        return triangle_transitions(edges)
    changed_edges = _orient_by_degree(
        edges.filter(f"seen < {unchanged}"), edges
    ).selectExpr("a", "b", "seen AS seen_ab")
    arcs = symmetrize_edges(edges, ["seen"]).toDF("seen_ac", "a", "c")

    def build_dedup_predicate(edge: str) -> str:
        edge_key = "array(least({0}, {1}), greatest({0}, {1}))".format
        return f"seen_{edge} = {unchanged} OR {edge_key(*edge)} > {edge_key(*'ab')}"

    wedges = (
        lookup_join(arcs, changed_edges, ["a"], table_rows=n_changed)
        .filter(build_dedup_predicate("ac"))
        .selectExpr("*", "least(b, c) AS u", "greatest(b, c) AS v")
    )
    return (
        lookup_join(
            wedges,
            edges.withColumnRenamed("seen", "seen_bc"),
            ["u", "v"],
            table_rows=n_edges,
        )
        .filter(build_dedup_predicate("bc"))
        .selectExpr(*VERTEX_COLUMNS, "seen_ab & seen_ac & seen_bc AS seen")
    )


def triangle_delta_after_changes(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row counting the triangles before and after the changes, and those gained and lost."""
    edge_transitions = materialize(
        transitions(base_states(edges), change_states(changes))
    )
    return triangle_transitions(edge_transitions.rows).selectExpr(
        f"count_if(seen & {BEFORE} > 0) AS triangles_before",
        f"count_if(seen = {AFTER}) AS gained",
        f"count_if(seen = {BEFORE}) AS lost",
        f"count_if(seen & {AFTER} > 0) AS triangles_after",
    )


def _orient_by_degree(edges: DataFrame, graph: DataFrame) -> DataFrame:
    """Add ``a``, the endpoint with the lower degree in ``graph``, and ``b``, the other endpoint.
    Edges with an endpoint missing from ``graph`` are dropped."""
    degree_table = materialize(degrees(graph))
    joined = lookup_vertices(
        edges, degree_table.rows, ["u", "v"], "inner", table_rows=degree_table.count
    )
    u_is_lower = "degree_u <= degree_v"
    return joined.selectExpr(
        *edges.columns, f"if({u_is_lower}, u, v) AS a", f"if({u_is_lower}, v, u) AS b"
    )


def _find_candidate_vertices(
    existing: DataFrame, incoming: MaterializedTable
) -> MaterializedTable:
    """Return ``vertex`` for each incoming edge's endpoints and the neighbors of its lower-degree
    endpoint, which include the third vertex of every triangle on that edge."""
    pivots = (
        _orient_by_degree(incoming.rows, existing).selectExpr("a AS vertex").distinct()
    )
    arcs = lookup_join(
        symmetrize_edges(existing),
        pivots,
        ["vertex"],
        "semi",
        table_rows=incoming.count,
    )
    candidates = union_by_name(arcs, symmetrize_edges(incoming.rows)).selectExpr(
        "neighbor AS vertex"
    )
    return materialize(candidates.distinct())
