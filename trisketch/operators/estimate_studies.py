"""Triangle estimator accuracy, and sensitivity to the number of colors and the graph size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.errors import require_positive
from trisketch.functions.hashing import Hash, edge_hash_sql
from trisketch.functions.stats import array_median_floor
from trisketch.operators.coloring import explode_by_coloring, same_color_sql
from trisketch.operators.estimates import (
    color_estimates,
    sample_edges_by_color,
    scaled_counts,
)
from trisketch.operators.ordering import top_rows_with_ties, with_position
from trisketch.operators.triangle_search import VERTEX_COLUMNS, find_triangles
from trisketch.operators.triangles import explode_triangle_vertices, first_seen
from trisketch.sources.scratch import materialize
from trisketch.sources.tables import create_summary_table


def triangle_accuracy_sweep(
    edges: DataFrame, color_counts: Sequence[int], colorings: Sequence[Hash], seed: int
) -> DataFrame:
    """Return both estimates and their signed relative errors for each value in ``color_counts``.

    The exact count already enumerates every triangle, and a triangle's vertices determine which
    samples contain it, so a single search covers all runs of the coloring and partition estimators.
    """
    color_counts = sorted(set(color_counts))
    require_positive(colors=min(color_counts, default=0), repetitions=len(colorings))
    edge_hashes = [
        f"{edge_hash_sql(f'least({x}, {y})', f'greatest({x}, {y})', seed)} AS {x}{y}"
        for x, y in ("ab", "ac", "bc")
    ]
    agg_exprs = [F.count("*").alias("triangles")]
    row_structs = []
    for n in color_counts:
        run_colorings = colorings if n > 1 else colorings[:1]
        color_conditions = [
            same_color_sql(VERTEX_COLUMNS, n, coloring) for coloring in run_colorings
        ]
        partition_condition = f"ab % {n} = ac % {n} AND ab % {n} = bc % {n}"
        agg_exprs.append(scaled_counts(n, color_conditions).alias(f"by_color_{n}"))
        agg_exprs.append(
            scaled_counts(n, [partition_condition])[0].alias(f"by_part_{n}")
        )
        row_structs.append(
            F.struct(
                F.lit(n).alias("colors"),
                F.lit(len(run_colorings)).alias("repetitions"),
                "triangles",
                array_median_floor(f"by_color_{n}").alias("color_estimate"),
                F.col(f"by_part_{n}").alias("partition_estimate"),
            )
        )
    return (
        find_triangles(edges)
        .selectExpr("*", *edge_hashes)
        .agg(*agg_exprs)
        .select(F.inline(F.array(*row_structs)))
        .withColumn("color_err", _signed_relative_error("color_estimate"))
        .withColumn("partition_err", _signed_relative_error("partition_estimate"))
    )


def top_triangle_vertices(
    edges: DataFrame, k: int, colors: int, colorings: Sequence[Hash]
) -> DataFrame:
    """Return ``(vertex, triangles, estimate, rel_err)`` for the top ``k`` vertices by triangle
    count, including ties. ``estimate`` is the median node-coloring estimate of that count.
    """
    require_positive(k=k, repetitions=len(colorings))
    sample_flags = {
        f"kept_{run}": F.expr(same_color_sql(VERTEX_COLUMNS, colors, coloring))
        for run, coloring in enumerate(colorings)
    }
    per_vertex = materialize(
        explode_triangle_vertices(
            find_triangles(edges).withColumns(sample_flags), list(sample_flags)
        )
        .groupBy("vertex")
        .agg(
            F.count("*").alias("triangles"),
            scaled_counts(colors, list(sample_flags)).alias("estimates"),
        )
        .select(
            "vertex", "triangles", array_median_floor("estimates").alias("estimate")
        )
    )
    top_vertices = top_rows_with_ties(per_vertex.rows, "triangles", k).drop("kth")
    return top_vertices.withColumn("rel_err", F.abs(_signed_relative_error("estimate")))


def triangle_estimate_until_stable(
    edges: DataFrame, colors: int, colorings: Sequence[Hash], spread_percent: int = 10
) -> DataFrame:
    """Halve ``colors`` until the estimates span at most ``spread_percent`` of a positive median.

    Returns ``(colors, estimate, min_estimate, max_estimate, is_final)`` for each attempt. Larger
    samples are searched only if smaller ones fail to converge. A single color gives the exact count.
    """
    attempts, is_final = [], False
    while not is_final:
        estimate, min_estimate, max_estimate = (
            color_estimates(edges, colors, colorings)
            .select(
                array_median_floor("estimates"),
                F.array_min("estimates"),
                F.array_max("estimates"),
            )
            .first()
        )
        converged = (
            estimate > 0
            and 100 * (max_estimate - min_estimate) <= spread_percent * estimate
        )
        is_final = converged or colors == 1
        attempts.append((colors, estimate, min_estimate, max_estimate, is_final))
        colors //= 2
    return create_summary_table(
        edges.sparkSession,
        attempts,
        "colors int, estimate bigint, min_estimate bigint, max_estimate bigint, is_final boolean",
    )


def triangle_scaling_study(
    edges: DataFrame,
    steps: Sequence[int],
    colors: int,
    colorings: Sequence[Hash],
    time_col: str = "added_at",
) -> DataFrame:
    """Return ``(size_step, n_edges, estimate)`` for growing prefixes of the edges, oldest first.

    Step ``s`` covers ``s / max(steps)`` of the edges, so the last step is the full graph. A triangle
    belongs to every prefix that contains its latest edge, so a single search covers all steps.
    """
    steps = sorted(set(steps))
    require_positive(step=min(steps, default=0))
    graph = materialize(first_seen(edges, time_col))
    ordered = with_position(graph.rows, [F.asc_nulls_last(time_col), "u", "v"])
    sample = sample_edges_by_color(ordered, colors, colorings, keep=["position"])
    triangles = find_triangles(sample, label="position")
    run_triangles = explode_by_coloring(
        triangles, VERTEX_COLUMNS, colors, colorings
    ).selectExpr("run", "greatest(position_ab, position_ac, position_bc) AS newest")
    agg_exprs, row_structs = [], []
    for step in steps:
        n_edges = -(-graph.count * step // steps[-1])
        conditions = [
            f"run = {run} AND newest <= {n_edges}" for run in range(len(colorings))
        ]
        agg_exprs.append(scaled_counts(colors, conditions).alias(f"estimates_{step}"))
        row_structs.append(
            F.struct(
                F.lit(step).alias("size_step"),
                F.expr(f"{n_edges}L").alias("n_edges"),
                array_median_floor(f"estimates_{step}").alias("estimate"),
            )
        )
    return run_triangles.agg(*agg_exprs).select(F.inline(F.array(*row_structs)))


def _signed_relative_error(estimate_col: str) -> Column:
    return F.expr(f"try_divide({estimate_col} - triangles, triangles)")
