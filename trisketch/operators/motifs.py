"""Triangle-based outlier detection, null model comparison and four-vertex motif counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trisketch import settings
from trisketch.errors import require_positive
from trisketch.operators.edges import symmetrize_edges, degrees, simple_edges
from trisketch.operators.ordering import with_position
from trisketch.operators.skew import lookup_join, lookup_vertices, repeat_rows
from trisketch.operators.summaries import merge_summaries, union_by_name
from trisketch.operators.triangle_search import (
    count_edges_and_triangles,
    find_hubs,
    find_triangles,
    find_hubs_from_degrees,
)
from trisketch.operators.triangles import (
    explode_triangle_vertices,
    explode_triangle_edges,
    triangle_count,
    vertex_triangles,
)
from trisketch.sources.scratch import MaterializedTable, materialize

# Induced count per motif, densest first: its subgraph count minus its occurrences in denser motifs.
_INDUCED_COUNT_EXPRS = {
    "clique": "cliques",
    "diamond": "diamonds - 6 * clique",
    "cycle": "cycles - diamond - 3 * clique",
    "tailed_triangle": "tails - 4 * diamond - 12 * clique",
    "star": "stars - tailed_triangle - 2 * diamond - 4 * clique",
    "path": "walks - 3 * triangles - 2 * tailed_triangle - 4 * cycle - 6 * diamond - 12 * clique",
}

# Target number of two-hop paths per task, as a multiple of ``taskRows``.
_PATHS_PER_ROW = 8


def triangle_outliers(edges: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return ``(vertex, degree, ego_edges, expected_edges, ratio, kind)`` per vertex of degree >= 2.

    The edge count of a vertex's ego network follows a power law in its degree (Akoglu, McGlohon and
    Faloutsos, 2010), fitted here by log-log least squares. A vertex is ``dense`` or ``sparse`` if
    it deviates from the fit by more than ``factor``, and ``usual`` otherwise.
    """
    ego_stats = materialize(
        vertex_triangles(edges)
        .filter("degree >= 2")
        .selectExpr("vertex", "degree", "degree + triangles AS ego_edges")
    ).rows
    slope, mean_log_degree, mean_log_edges = ego_stats.selectExpr(
        "if(min(degree) < max(degree), regr_slope(ln(ego_edges), ln(degree)), 0)",
        "coalesce(avg(ln(degree)), 0)",
        "coalesce(avg(ln(ego_edges)), 0)",
    ).first()
    expected = F.exp(mean_log_edges + slope * (F.ln("degree") - mean_log_degree))
    ratio = F.col("ego_edges") / expected
    kind = (
        F.when(ratio > factor, "dense")
        .when(ratio < 1 / factor, "sparse")
        .otherwise("usual")
    )
    return ego_stats.withColumns(
        {"expected_edges": expected, "ratio": ratio, "kind": kind}
    )


def rewire_edges(edges: DataFrame, runs: int, seed: int) -> DataFrame:
    """Generate configuration model random graphs as ``(run, u, v)``.

    Each edge is split into two stubs, which are then paired in hash order. The resulting self-loops
    and duplicate edges are dropped, so degrees are only approximately preserved.
    """
    return simple_edges(_pair_stubs(edges, runs, seed), ["run"])


def _pair_stubs(edges: DataFrame, runs: int, seed: int) -> DataFrame:
    """Return ``(run, u, v)`` for :func:`rewire_edges`, including self-loops and duplicate edges.

    Hashes are uniformly distributed, so their prefixes split the sort order into task-sized
    buckets. A hash is larger than its stub, so it is recomputed rather than shuffled. Stubs are
    paired within each sorted bucket; only the first and last may pair across a bucket boundary.
    """
    require_positive(runs=runs)
    spark = edges.sparkSession
    n_buckets = (
        max(
            settings.parallelism(spark) // runs,
            edges.count() // settings.max_task_rows(spark),
        )
        + 1
    )
    run_sql = f"int(bucket div {n_buckets})"
    hash_sql = f"md5(concat_ws(',', {seed}, {{}}, vertex, neighbor))".format
    bucket_sql = f"shiftright(bigint(conv(left({hash_sql('run')}, 8), 16, 10)) * {n_buckets}, 32)"
    stubs = (
        symmetrize_edges(simple_edges(edges))
        .sortWithinPartitions("vertex")
        .selectExpr(f"explode(sequence(0, {runs - 1})) AS run", "vertex", "neighbor")
        .selectExpr(
            f"coalesce(int(run * {n_buckets} + {bucket_sql}), 0) AS bucket",
            "vertex",
            "neighbor",
        )
    )
    offset_window = Window.partitionBy(F.expr(run_sql)).orderBy("bucket")
    # Count both columns so the stubs keep the same query plan and Spark reuses their shuffle.
    sizes = stubs.groupBy("bucket").agg(F.expr("count(vertex, neighbor) AS size"))
    offsets = sizes.select(
        "bucket", (F.sum("size").over(offset_window) - F.col("size")).alias("offset")
    )
    digest = F.unhex(F.expr(hash_sql(run_sql)))
    bucket_window = Window.partitionBy("bucket").orderBy(digest, "vertex", "neighbor")
    paired = materialize(
        lookup_join(
            stubs.repartitionById(runs * n_buckets, "bucket"),
            offsets,
            ["bucket"],
            table_rows=runs * n_buckets,
        )
        .withColumns(
            {
                "position": F.col("offset") + F.row_number().over(bucket_window) - 1,
                "next": F.lead("vertex").over(bucket_window),
            }
        )
        .filter("position % 2 = 0 OR position = offset")
        .selectExpr(
            f"{run_sql} AS run",
            "vertex AS u",
            "if(position % 2 = 0, next, NULL) AS v",
            "if(v IS NULL, position div 2, NULL) AS split_pair",
        )
    ).rows
    cross_bucket_pairs = materialize(
        paired.filter("v IS NULL")
        .groupBy("run", "split_pair")
        .agg(F.min("u").alias("u"), F.max("u").alias("v"))
    )
    return union_by_name(paired.filter("v IS NOT NULL"), cross_bucket_pairs.rows).drop(
        "split_pair"
    )


def compare_triangles_to_null_model(
    edges: DataFrame, runs: int, seed: int
) -> DataFrame:
    """Return ``(run, rewired_edges, rewired_triangles, triangles, lift)``. ``lift`` is the observed
    ``triangles`` divided by the mean over the :func:`rewire_edges` runs, or null if that is zero.
    """
    rewired_graphs = _pair_stubs(edges, runs, seed)
    # Rewiring never increases a degree, so the original graph's hubs can be reused for every run.
    hubs = find_hubs(edges)
    per_run = materialize(
        merge_summaries(
            edges.sparkSession.range(runs).selectExpr("int(id) AS run"),
            count_edges_and_triangles(rewired_graphs, ["run"], hubs).toDF(
                "run", "rewired_edges", "rewired_triangles"
            ),
            by=["run"],
        ).fillna(0),
        by_chance=F.avg("rewired_triangles"),
    )
    observed_count = triangle_count(edges, hubs=hubs)
    return per_run.rows.withColumn("triangles", observed_count.scalar()).withColumn(
        "lift", F.try_divide("triangles", F.lit(per_run.metrics["by_chance"]))
    )


def four_vertex_motifs(edges: DataFrame) -> DataFrame:
    """Return ``(motif, n_sets)``: the induced subgraph count of each connected four-vertex motif.

    Only triangles and cliques are enumerated (Pinar, Seshadhri and Vishal, 2017). Stars, paths,
    tailed triangles and diamonds are derived from degrees and triangle counts, so a hub costs only
    one row.
    """
    graph = materialize(simple_edges(edges))
    oriented_edges, vertex_degrees = _relabel_by_degree(graph)
    graph.release()
    hubs = find_hubs_from_degrees(vertex_degrees)
    triangles = materialize(find_triangles(oriented_edges.rows, hubs=hubs)).rows
    # A 4-clique is a triangle formed by the edges opposite its lowest-numbered vertex.
    cliques = find_triangles(triangles.toDF("apex", "src", "dst"), ["apex"], hubs=hubs)

    def sum_products(
        df: DataFrame, alias: str, *factors: str, divisor: int = 1
    ) -> DataFrame:
        product_sql = " * ".join(
            f"cast({factor} AS decimal(19, 0))" for factor in factors
        )
        sum_sql = f"cast(coalesce(sum({product_sql}), 0) / {divisor} AS decimal(38, 0))"
        return df.selectExpr(f"{sum_sql} AS {alias}")

    path_counts = _count_two_hop_paths(oriented_edges)
    triangles_per_edge = explode_triangle_edges(triangles).groupBy("u", "v").count()
    vertex_stats = merge_summaries(
        vertex_degrees,
        explode_triangle_vertices(triangles).groupBy("vertex").count(),
        by=["vertex"],
    )
    counts = merge_summaries(
        sum_products(
            vertex_degrees, "stars", "degree", "degree - 1", "degree - 2", divisor=6
        ),
        sum_products(oriented_edges.rows, "walks", "degree_u - 1", "degree_v - 1"),
        sum_products(vertex_stats, "tails", "count", "degree - 2"),
        sum_products(triangles_per_edge, "diamonds", "count", "count - 1", divisor=2),
        sum_products(
            path_counts.filter("count > 1"), "cycles", "count", "count - 1", divisor=2
        ),
        triangles.selectExpr("count(*) AS triangles"),
        cliques.selectExpr("cast(count(*) AS decimal(38, 0)) AS cliques"),
    )
    induced = counts.selectExpr(
        *(f"{formula} AS {name}" for name, formula in _INDUCED_COUNT_EXPRS.items())
    )
    return induced.unpivot([], list(_INDUCED_COUNT_EXPRS), "motif", "n_sets")


def _relabel_by_degree(graph: MaterializedTable) -> tuple[MaterializedTable, DataFrame]:
    """Relabel vertices by ascending degree, which keeps ids small and lists of higher-numbered
    neighbors short. Return ``(u, v, degree_u, degree_v)`` with ``u < v``, and ``(vertex, degree)``.
    """
    vertex_degrees = materialize(degrees(graph.rows))
    id_type = "int" if vertex_degrees.count < 2**31 else "bigint"
    id_mapping = with_position(vertex_degrees.rows, ["degree", "vertex"]).selectExpr(
        "vertex", "degree", f"{id_type}(position) AS number"
    )
    vertex_degrees.release()
    relabeled = lookup_vertices(
        graph.rows, id_mapping, ["u", "v"], table_rows=vertex_degrees.count
    ).selectExpr(
        "least(number_u, number_v) AS u",
        "greatest(number_u, number_v) AS v",
        "least(degree_u, degree_v) AS degree_u",
        "greatest(degree_u, degree_v) AS degree_v",
    )
    oriented_edges = materialize(
        relabeled, paths=F.expr("coalesce(sum(degree_u - 1), 0)")
    )
    return oriented_edges, id_mapping.selectExpr("number AS vertex", "degree")


def _count_two_hop_paths(oriented_edges: MaterializedTable) -> DataFrame:
    """Return ``(top, far, count)``: the number of two-hop paths from ``top`` to ``far`` on which
    ``top`` has the highest id. Two such paths form a 4-cycle. A path passes through a hub only if
    it starts at a larger hub.

    The ``far`` endpoints are shuffled by ``top`` as arrays and counted within each partition. To
    limit skew, a high-degree middle vertex has its neighbors split into slices, and a high-degree
    ``top`` has its endpoints sharded by hash.
    """
    spark = oriented_edges.rows.sparkSession
    slice_size = settings.max_list_length(spark)
    max_task_rows = settings.max_task_rows(spark)
    n_shards_sql = (
        f"int(ceil(degree_v * {slice_size} / {_PATHS_PER_ROW * max_task_rows}))"
    )
    directed_edges = oriented_edges.rows.selectExpr(
        f"stack(2, u, degree_u, v, {n_shards_sql}, v, degree_v, u, 0) AS (middle, degree, id, shares)"
    )
    low_degree_paths = (
        directed_edges.filter(f"degree BETWEEN 2 AND {slice_size}")
        .repartition(
            max(settings.parallelism(spark), oriented_edges.count // max_task_rows),
            "middle",
        )
        .groupBy("middle")
        .agg(F.expr("sort_array(collect_list(struct(id, shares))) AS around"))
        .selectExpr("around.id AS ids", "around.shares AS shares")
        .selectExpr("*", "posexplode(ids) AS (i, top)")
        .filter("i > 0 AND shares[i] > 0")
        .selectExpr("top", "shares[i] AS shares", "slice(ids, 1, i) AS ids")
    )
    hub_edges = directed_edges.filter(f"degree > {slice_size}").withColumn(
        "slices", F.ceil(F.col("degree") / slice_size)
    )
    slices = hub_edges.groupBy(
        "middle", F.expr("pmod(xxhash64(id), slices) AS slice")
    ).agg(F.collect_list("id").alias("ids"))
    replicated_edges = repeat_rows(hub_edges.filter("shares > 0"), "slices", "slice")
    hub_paths = replicated_edges.join(
        slices.hint("merge"), ["middle", "slice"]
    ).selectExpr("id AS top", "shares", "filter(ids, far -> far < id) AS ids")
    shards_sql = """if(shares = 1, array(struct(0 AS share, ids)),
        transform(ids, far -> struct(pmod(hash(far), shares) AS share, array(far) AS ids)))"""
    n_partitions = max(
        settings.parallelism(spark),
        oriented_edges.metrics["paths"] // (_PATHS_PER_ROW * max_task_rows),
    )
    return (
        union_by_name(low_degree_paths, hub_paths)
        .selectExpr("top", f"inline({shards_sql})")
        .repartition(n_partitions, "top", "share")
        .selectExpr("top", "share", "explode(ids) AS far")
        .groupBy("top", "share", "far")
        .count()
        .drop("share")
    )
