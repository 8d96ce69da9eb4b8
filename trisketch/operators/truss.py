"""Truss decomposition: subgraphs in which every edge has a minimum triangle support.

Triangles are enumerated once. Each is then assigned a *level*, an upper bound on ``k - 2`` for the
densest k-truss that contains it. A triangle's level is lowered until each of its edges belongs to
that many triangles of at least that level.

Updating all levels synchronously would take one Spark job per step of the longest peeling cascade,
which is dozens even on small graphs. Instead, triangles are partitioned into bounded-size blocks
that co-locate neighbors. Each pass counts the triangles per level on edges shared between blocks,
and blocks whose levels are no longer supported by those totals peel to local convergence. The loop
stops when no such block remains. Block assignment affects only the number of passes, not the result.
"""

import math

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from trisketch import settings
from trisketch.errors import require_positive
from trisketch.operators import truss_block
from trisketch.operators.edges import canonicalize_edges
from trisketch.operators.skew import (
    find_hot_keys,
    lookup_join,
    lookup_vertices,
    with_salt,
)
from trisketch.operators.summaries import union_by_name
from trisketch.operators.triangle_search import find_hubs, find_triangles
from trisketch.operators.triangles import edge_triangles, explode_triangle_edges
from trisketch.sources.scratch import MaterializedTable, materialize
from trisketch.sources.tables import create_summary_table

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(truss_block)

_UNBOUNDED = 2**31 - 1
_ALL_SIDES_MASK = 0b111

# Number of hops through triangles that neighborhood labels propagate before blocks are assigned.
_LABEL_PROPAGATION_STEPS = 3


def k_truss(edges: DataFrame, k: int) -> DataFrame:
    """Return the k-truss as ``(u, v, triangles)``: the largest subgraph in which every edge belongs
    to at least ``k - 2`` of the subgraph's triangles, with each edge's triangle count.
    """
    require_positive(k=k)
    if k <= 2:
        return edge_triangles(edges)
    truss_triangles = _triangle_levels(edges, lowest=k - 2, highest=k - 2)
    return (
        explode_triangle_edges(truss_triangles)
        .groupBy("u", "v")
        .agg(F.count("*").alias("triangles"))
    )


def truss_numbers(edges: DataFrame) -> DataFrame:
    """Return ``(u, v, truss)`` with the largest ``k`` (at least 2) whose k-truss contains the edge."""
    edge_levels = explode_triangle_edges(
        _triangle_levels(edges, lowest=1, highest=_UNBOUNDED), ["level"]
    )
    return (
        union_by_name(canonicalize_edges(edges), edge_levels)
        .groupBy("u", "v")
        .agg(F.expr("coalesce(max(level), 0) + 2 AS truss"))
    )


def _triangle_levels(edges: DataFrame, lowest: int, highest: int) -> DataFrame:
    """Return ``(a, b, c, level)`` for triangles of level ``lowest`` or more, capped at ``highest``."""
    spark = edges.sparkSession
    hubs = find_hubs(edges)
    triangles = materialize(find_triangles(edges, hubs=hubs))
    n_blocks = max(
        settings.parallelism(spark),
        math.ceil(triangles.count / settings.max_task_rows(spark)),
    )
    assigned_triangles = _assign_blocks(triangles, hubs, n_blocks)
    state = _BlockStore(n_blocks)
    active_blocks = list(range(n_blocks))
    state.replace(
        active_blocks,
        assigned_triangles.withColumns(
            {"level": F.lit(highest), "shared_sides": F.lit(_ALL_SIDES_MASK)}
        ),
    )
    triangles.release()

    totals = materialize(_initial_totals(state.read()))
    while active_blocks:
        converged_df = _converge_blocks(
            state.read(active_blocks), totals.rows, active_blocks, lowest
        )
        state.replace(active_blocks, converged_df)
        totals.release()
        totals = materialize(
            _shared_totals(state.read()),
            unsettled=F.expr("collect_set(if(unsupported, block, NULL))"),
        )
        active_blocks = totals.metrics["unsettled"]
    return state.read().select("a", "b", "c", "level")


class _BlockStore:
    """Versioned storage for each block's triangles. A pass writes only the blocks it recomputed;
    every other block is read from the table of the last pass that updated it."""

    def __init__(self, n_blocks: int):
        self._pass_of = [0] * n_blocks
        self._tables: dict[int, MaterializedTable] = {}

    def replace(self, blocks: list[int], df: DataFrame) -> None:
        pass_id = max(self._pass_of) + 1
        self._tables[pass_id] = materialize(df.withColumn("pass", F.lit(pass_id)))
        for block in blocks:
            self._pass_of[block] = pass_id
        for stale_pass_id in self._tables.keys() - set(self._pass_of):
            self._tables.pop(stale_pass_id).release()

    def read(self, blocks: list[int] | None = None) -> DataFrame:
        versions = [
            (block, self._pass_of[block])
            for block in blocks or range(len(self._pass_of))
        ]
        tables = [
            self._tables[pass_id] for pass_id in {pass_id for _, pass_id in versions}
        ]
        spark = tables[0].rows.sparkSession
        df = spark.read.schema(tables[0].rows.schema).parquet(
            *(str(t.path) for t in tables)
        )
        versions_df = create_summary_table(spark, versions, "block int, pass int")
        return lookup_join(
            df, versions_df, ["block", "pass"], "semi", table_rows=len(versions)
        ).drop("pass")


def _converge_blocks(
    state: DataFrame, totals: DataFrame, blocks: list[int], lowest: int
) -> DataFrame:
    """Peel each of ``blocks`` to local convergence and return their updated ``state``."""
    spark = state.sparkSession
    blocks_df = create_summary_table(spark, [(block,) for block in blocks], "block int")
    totals = lookup_join(totals, blocks_df, ["block"], "semi", table_rows=len(blocks))

    def group_by_block(df: DataFrame) -> GroupedData:
        # One block per partition: a task with several would have to sort them and could spill.
        return df.repartitionById(max(blocks) + 1, "block").groupBy("block")

    def converge_block(
        triangles: pd.DataFrame, shared_totals: pd.DataFrame
    ) -> pd.DataFrame:
        return truss_block.converge_block(triangles, shared_totals, lowest)

    return (
        group_by_block(state)
        .cogroup(group_by_block(totals))
        .applyInPandas(converge_block, state.schema)
    )


def _assign_blocks(
    triangles: MaterializedTable, hubs: MaterializedTable, n_blocks: int
) -> DataFrame:
    """Return ``(block, a, b, c)``, co-locating each neighborhood unless it is too large for a block."""
    labels = _neighborhood_labels(triangles.rows, hubs)
    labeled_df = lookup_vertices(
        triangles.rows, labels.rows, ["a"], table_rows=labels.count
    ).selectExpr("coalesce(label_a, xxhash64(a)) AS label", "a", "b", "c")
    hot_labels = None
    if triangles.count > settings.max_task_rows(labeled_df.sparkSession):
        hot_labels = find_hot_keys(labeled_df.select("label"))
    if hot_labels is not None:
        labeled_df = with_salt(labeled_df, ["label"], hot_labels)
        labeled_df = labeled_df.withColumn("label", F.xxhash64("label", "_salt"))
    # Storing neighboring triangles together lets per-edge counts be aggregated before the shuffle
    # and improves compression in every pass.
    return (
        labeled_df.withColumn("block", F.expr(f"int(pmod(label, {n_blocks}))"))
        .repartitionById(n_blocks, "block")
        .sortWithinPartitions("label", "a", "b", "c")
        .select("block", "a", "b", "c")
    )


def _neighborhood_labels(
    triangles: DataFrame, hubs: MaterializedTable
) -> MaterializedTable:
    """Return ``(vertex, label)``, where the label is the minimum vertex hash within a few hops.

    Triangles containing a hub are excluded because they would merge all neighborhoods. The rest are
    scanned once; labels then propagate along their distinct ab and bc edges, which are far fewer.
    """
    non_hub_triangles = lookup_vertices(
        triangles, hubs.rows.select("vertex"), ["c"], "anti", table_rows=hubs.count
    )
    adjacency = materialize(
        non_hub_triangles.selectExpr(
            "stack(4, a, b, b, a, b, c, c, b) AS (vertex, neighbor)"
        )
        .groupBy("vertex")
        .agg(F.collect_set("neighbor").alias("ids"))
        .withColumn("ids", F.expr("array_append(ids, vertex)"))
    )

    def propagate_min_label(labeled_adjacency: DataFrame) -> MaterializedTable:
        candidate_labels = labeled_adjacency.selectExpr(
            "explode(ids) AS vertex", "label"
        )
        return materialize(
            candidate_labels.groupBy("vertex").agg(F.min("label").alias("label"))
        )

    min_hash = F.expr("array_min(transform(ids, id -> xxhash64(id)))")
    labels = propagate_min_label(adjacency.rows.withColumn("label", min_hash))
    for _ in range(_LABEL_PROPAGATION_STEPS - 2):
        labels = propagate_min_label(
            lookup_join(
                adjacency.rows, labels.rows, ["vertex"], table_rows=labels.count
            )
        )
    adjacency.release()
    return labels


def _count_shared_edges(state: DataFrame) -> DataFrame:
    """Return ``(u, v, block, level, count)`` for the edges flagged in the ``shared_sides`` bitmask.

    After this aggregation, even an edge between two hubs has only a few rows per block.
    """
    return (
        explode_triangle_edges(state, ["block", "level", "shared_sides"])
        .where("getbit(shared_sides, side) = 1")
        .groupBy("u", "v", "block", "level")
        .count()
    )


def _initial_totals(state: DataFrame) -> DataFrame:
    """Compute the initial :func:`_shared_totals`. All levels are equal, so no join is needed."""
    total = F.sum("count").over(Window.partitionBy("u", "v"))
    return (
        _count_shared_edges(state)
        .withColumn("total", total)
        .where("count < total")
        .drop("count")
    )


def _shared_totals(state: DataFrame) -> DataFrame:
    """Return ``(u, v, block, level, total, unsupported)``: global triangle counts per edge and level,
    for each block that shares the edge or assigns it a higher level than those totals support.
    """
    counts = _count_shared_edges(state).repartition("u", "v")
    totals = counts.groupBy("u", "v", "level").agg(F.sum("count").alias("total"))
    block_stats = counts.groupBy("u", "v", "block").agg(
        F.sum("count").alias("own"), F.max("level").alias("top")
    )
    edge_block_window = Window.partitionBy("u", "v", "block")
    support = F.expr("sum(if(level >= top, total, 0))").over(edge_block_window)
    return (
        block_stats.join(totals.hint("merge"), ["u", "v"])
        .withColumns(
            {
                "unsupported": support < F.col("top"),
                "all": F.sum("total").over(edge_block_window),
            }
        )
        .where("unsupported OR own < all")
        .drop("own", "top", "all")
    )
