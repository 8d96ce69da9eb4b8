"""Triangle counting in the co-occurrence graph of basket members, such as the parts of an order.

A basket of ``n`` members implies about ``n**2 / 2`` edges, so only baskets of up to ``listLength``
members are expanded into explicit edges. Members that belong to exactly the same large baskets are
grouped into one node of a quotient graph. Their edges and triangles are counted by multiplying group
sizes: a basket that holds a third of all rows becomes one node, and every count stays exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch import settings
from trisketch.errors import require_positive
from trisketch.functions.hashing import Hash
from trisketch.functions.stats import array_median_floor, decimal_square
from trisketch.operators.coloring import explode_by_coloring
from trisketch.operators.edges import simple_edges
from trisketch.operators.ordering import with_position
from trisketch.operators.skew import find_hot_keys, lookup_join, lookup_vertices
from trisketch.operators.summaries import union_by_name
from trisketch.operators.triangle_search import (
    VERTEX_COLUMNS,
    find_triangles,
    choose_tile_colors,
)
from trisketch.sources.scratch import MaterializedTable, materialize

_SUBGRAPH_KEYS = ["run", "color"]


@dataclass(frozen=True)
class _ColoringRuns:
    """Coloring runs: run 0 uses a single color for exact counts, and later runs feed the estimate."""

    colors: int
    colorings: Sequence[Hash]

    def assign(self, df: DataFrame, vertex_cols: Sequence[str]) -> DataFrame:
        """Replicate each row to every subgraph that contains all vertices in ``vertex_cols``."""
        colorings = [self.colorings[0], *self.colorings]
        return explode_by_coloring(
            df, vertex_cols, f"if(run = 0, 1, {self.colors})", colorings
        )

    def everywhere(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every subgraph."""
        per_run = df.selectExpr(
            "*", f"explode(sequence(0, {len(self.colorings)})) AS run"
        )
        max_color_sql = f"if(run = 0, 0, {self.colors - 1})"
        return per_run.selectExpr(
            "*", f"explode(sequence(0, {max_color_sql})) AS color"
        )


def basket_triangles(
    df: DataFrame,
    basket_col: str,
    member_col: str,
    colors: int,
    colorings: Sequence[Hash],
) -> DataFrame:
    """Return ``(n_edges, n_simple, triangles, color_estimate)`` for the co-occurrence graph of ``df``.

    ``n_edges`` counts row pairs with different members in a basket, ``n_simple`` counts distinct
    member pairs, and ``color_estimate`` is the median node-coloring estimate of ``triangles``.
    """
    require_positive(colors=colors, repetitions=len(colorings))
    runs = _ColoringRuns(colors, colorings)
    members = df.select(
        F.col(basket_col).alias("basket"), F.col(member_col).alias("vertex")
    ).dropna()
    small_baskets, large_members, n_edges = _split_baskets_by_size(members)
    edges = materialize(_small_basket_edges(small_baskets))
    large_counts = []
    if large_members is not None:
        groups, group_edges = _build_quotient_graph(large_members)
        edges = materialize(
            _exclude_large_basket_edges(edges.rows, groups, group_edges)
        )
        large_counts = _count_large_basket_contributions(
            edges.rows, groups.rows, group_edges.rows, runs
        )

    triangles = find_triangles(
        edges.rows, colors=choose_tile_colors(df.sparkSession, edges.count)
    )
    colored = runs.assign(triangles, VERTEX_COLUMNS)
    counts = union_by_name(
        colored.selectExpr("run", "1L AS triangles", "0L AS edges"), *large_counts
    )
    exact, *sampled = (
        f"coalesce(sum(if(run = {run}, triangles, 0)), 0)"
        for run in range(len(colorings) + 1)
    )
    return counts.selectExpr(
        f"{n_edges}L AS n_edges",
        f"{edges.count} + coalesce(sum(if(run = 0, edges, 0)), 0) AS n_simple",
        f"{exact} AS triangles",
        f"array({', '.join(f'{colors**2} * {count}' for count in sampled)}) AS color_estimate",
    ).withColumn("color_estimate", array_median_floor("color_estimate"))


def _split_baskets_by_size(
    members: DataFrame,
) -> tuple[DataFrame, DataFrame | None, int]:
    """Return the sorted ``ids`` of each small basket, ``(basket, vertex)`` for large baskets (or
    ``None``), and the number of row pairs with different members, computed without enumerating them.

    The rows are shuffled once: by basket, or by basket and member if a basket is too large for a task.
    """
    limit = settings.max_list_length(members.sparkSession)
    row_pairs = (decimal_square("sum(count)") - F.sum(decimal_square("count"))).alias(
        "row_pairs"
    )
    unordered_pair_count = F.expr("coalesce(sum(row_pairs), 0) div 2")
    large_dfs, n_edges = [], 0
    if (hot_keys := find_hot_keys(members.select("basket"))) is not None:
        hot_members = members.join(F.broadcast(hot_keys), "basket", "semi")
        counts = materialize(hot_members.groupBy("basket", "vertex").count()).rows
        large_dfs.append(counts.drop("count"))
        n_edges = (
            counts.groupBy("basket").agg(row_pairs).agg(unordered_pair_count).first()[0]
        )
        members = members.join(F.broadcast(hot_keys), "basket", "anti")
    baskets = materialize(
        members.repartition("basket")
        .groupBy("basket", "vertex")
        .count()
        .groupBy("basket")
        .agg(F.expr("sort_array(collect_list(vertex)) AS ids"), row_pairs),
        n_large=F.count_if(F.size("ids") > limit),
        n_edges=unordered_pair_count,
    )
    if baskets.metrics["n_large"]:
        large = baskets.rows.filter(F.size("ids") > limit)
        large_dfs.append(large.selectExpr("basket", "explode(ids) AS vertex"))
    small = baskets.rows.filter(F.size("ids") <= limit)
    return (
        small,
        union_by_name(*large_dfs) if large_dfs else None,
        n_edges + baskets.metrics["n_edges"],
    )


def _small_basket_edges(small_baskets: DataFrame) -> DataFrame:
    """Return the simple edges of baskets that have at most ``listLength`` members."""
    return (
        small_baskets.selectExpr("ids", "posexplode(ids) AS (i, v)")
        .selectExpr("explode(slice(ids, 1, i)) AS u", "v")
        .distinct()
    )


def _exact_quotient_sql(*factors: str, divisor: int) -> str:
    """Build SQL for a quotient that fits in 64 bits even if the intermediate product does not."""
    product = " * ".join(f"cast({factor} AS decimal(19, 0))" for factor in factors)
    return f"({product}) div {divisor}"


def _build_quotient_graph(
    members: DataFrame,
) -> tuple[MaterializedTable, MaterializedTable]:
    """Return ``(vertex, group)`` for large-basket members and ``(u, v)`` for groups sharing a basket.

    A group's ID is a 128-bit fingerprint of its baskets. The groups in a basket are paired tile by
    tile, so the work stays distributed across the cluster even when many large baskets overlap.
    """
    spark = members.sparkSession
    hash_exprs = (f"hex(bit_xor(xxhash64({seed}, basket)))" for seed in (1, 2))
    mapping = materialize(
        members.groupBy("vertex").agg(
            F.expr(f"concat_ws(':', {', '.join(hash_exprs)}) AS group")
        )
    )
    groups = (
        lookup_join(members, mapping.rows, ["vertex"], table_rows=mapping.count)
        .drop("vertex")
        .distinct()
    )
    tiles = (
        with_position(groups, ["group"], by=["basket"])
        .groupBy(
            "basket", F.expr(f"position div {settings.max_list_length(spark)} AS tile")
        )
        .agg(F.collect_list("group").alias("groups"))
    )
    pairs = (
        tiles.selectExpr(
            "basket", "groups AS later", "explode(sequence(0L, tile)) AS tile"
        )
        .repartition(settings.parallelism(spark), "basket", "tile")
        .join(tiles.hint("merge"), ["basket", "tile"])
        .selectExpr("explode(later) AS src", "groups")
        .selectExpr("src", "explode(groups) AS dst")
    )
    return mapping, materialize(simple_edges(pairs))


def _exclude_large_basket_edges(
    edges: DataFrame, groups: MaterializedTable, group_edges: MaterializedTable
) -> DataFrame:
    """Return ``(u, v, group_u, group_v)`` for explicit edges not already implied by a large basket."""
    grouped = (
        lookup_vertices(edges, groups.rows, ["u", "v"], table_rows=groups.count)
        .filter("(group_u = group_v) IS NOT TRUE")
        .selectExpr(
            "*", "least(group_u, group_v) AS low", "greatest(group_u, group_v) AS high"
        )
    )
    group_pairs = group_edges.rows.toDF("low", "high")
    unmatched = lookup_join(
        grouped, group_pairs, ["low", "high"], "anti", table_rows=group_edges.count
    )
    return unmatched.drop("low", "high")


def _count_large_basket_contributions(
    explicit_edges: DataFrame,
    groups: DataFrame,
    group_edges: DataFrame,
    runs: _ColoringRuns,
) -> list[DataFrame]:
    """Return partial counts ``(run, triangles[, edges])`` that sum to the number of edges inside
    large baskets and the number of triangles that contain such an edge."""
    sizes = materialize(
        runs.assign(groups, ["vertex"])
        .groupBy(*_SUBGRAPH_KEYS, F.col("group").alias("vertex"))
        .agg(F.count("*").alias("n"))
    )
    replicated_edges = runs.everywhere(group_edges)
    joined = lookup_vertices(
        replicated_edges,
        sizes.rows,
        ["u", "v"],
        "inner",
        table_rows=sizes.count,
        by=_SUBGRAPH_KEYS,
    )
    intra_group_counts = sizes.rows.selectExpr(
        "run",
        f"{_exact_quotient_sql('n', 'n - 1', divisor=2)} AS edges",
        f"{_exact_quotient_sql('n', 'n - 1', 'n - 2', divisor=6)} AS triangles",
    )
    inter_group_counts = joined.selectExpr(
        "run",
        "n_u * n_v AS edges",
        f"{_exact_quotient_sql('n_u', 'n_v', 'n_u + n_v - 2', divisor=2)} AS triangles",
    )

    # Aggregate explicit edges into weighted edges at two levels: group-to-group and vertex-to-group.
    colored_edges = runs.assign(explicit_edges, ["u", "v"])
    group_to_group = _count_parallel_edges(
        colored_edges.filter("group_u <> group_v").selectExpr(
            *_SUBGRAPH_KEYS,
            "least(group_u, group_v) AS u",
            "greatest(group_u, group_v) AS v",
        )
    )
    vertex_to_group = _count_parallel_edges(
        colored_edges.selectExpr(
            *_SUBGRAPH_KEYS,
            "stack(2, string(u), group_v, string(v), group_u) AS (u, v)",
        )
    )
    closed_wedges = vertex_to_group.selectExpr(
        "run", "bundle * (bundle - 1) div 2 AS triangles"
    )
    quotient = materialize(
        union_by_name(joined.drop("n_u", "n_v"), group_to_group, vertex_to_group)
    ).rows
    return [
        intra_group_counts,
        inter_group_counts,
        closed_wedges,
        _weight_quotient_triangles(quotient, sizes),
    ]


def _count_parallel_edges(edges: DataFrame) -> DataFrame:
    return edges.dropna().groupBy(*edges.columns).agg(F.count("*").alias("bundle"))


def _weight_quotient_triangles(
    quotient: DataFrame, sizes: MaterializedTable
) -> DataFrame:
    """Count the original triangles that each quotient graph triangle represents.

    Edges are either implicit (null ``bundle``) or aggregate ``bundle`` explicit edges. With three
    implicit edges, multiply the group sizes. With two, multiply the remaining edge's weight by the
    size of the opposite group. With one, multiply the weights of the two vertex-to-group edges from
    a single vertex, identified by its null size ``n``.
    """
    triangles = find_triangles(quotient, _SUBGRAPH_KEYS, label="bundle")
    with_sizes = lookup_vertices(
        triangles, sizes.rows, VERTEX_COLUMNS, table_rows=sizes.count, by=_SUBGRAPH_KEYS
    )
    return with_sizes.selectExpr(
        "run",
        """CASE int(bundle_ab IS NULL) + int(bundle_ac IS NULL) + int(bundle_bc IS NULL)
             WHEN 3 THEN n_a * n_b * n_c
             WHEN 2 THEN coalesce(bundle_ab * n_c, bundle_ac * n_b, bundle_bc * n_a)
             WHEN 1 THEN CASE WHEN n_a IS NULL THEN bundle_ab * bundle_ac
                              WHEN n_b IS NULL THEN bundle_ab * bundle_bc
                              WHEN n_c IS NULL THEN bundle_ac * bundle_bc END
           END AS triangles""",
    )
