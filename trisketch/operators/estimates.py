"""Approximate triangle counting by edge sampling.

*Node coloring* (Pagh and Tsourakakis, 2012) samples edges whose endpoints share one of ``C`` colors.
*Edge partitioning* hashes edges into ``C`` partitions and searches each independently. Both methods
sample a triangle with probability ``1 / C**2``, so the count is scaled by ``C**2``.

Repeated runs, one per hash in ``colorings``, share a single search over the union of their samples.
Each triangle is then counted in the runs where it is monochromatic. Regardless of the number of
runs, this search is never larger than the exact one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trisketch.errors import require_positive
from trisketch.functions.hashing import Hash
from trisketch.functions.sketch_spec import SketchSpec
from trisketch.functions.stats import array_median_floor
from trisketch.operators.coloring import explode_by_coloring
from trisketch.operators.edges import (
    edge_count,
    simple_edges,
    canonicalize_edges,
    with_part,
)
from trisketch.operators.sketch import count_sketch, sketch_moments
from trisketch.operators.summaries import merge_summaries
from trisketch.operators.triangle_search import (
    VERTEX_COLUMNS,
    find_hubs,
    find_triangles,
)
from trisketch.operators.triangles import count_triangles_per_group, triangle_count
from trisketch.sources.scratch import MaterializedTable

MODES = ("approx", "exact")


def sample_edges_by_color(
    edges: DataFrame, colors: int, colorings: Sequence[Hash], keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*keep, u, v)`` for edges that are monochromatic in any run, with duplicates."""
    require_positive(colors=colors, repetitions=len(colorings))
    run_colorings = colorings if colors > 1 else colorings[:1]
    return explode_by_coloring(
        canonicalize_edges(edges, keep), ["u", "v"], colors, run_colorings
    ).drop("run", "color")


def scaled_counts(colors: int, conditions: Sequence[str]) -> Column:
    """Build an array aggregate of triangle counts per SQL condition, scaled by ``colors ** 2``."""
    counts_sql = ", ".join(
        f"{colors**2}L * count_if({condition})" for condition in conditions
    )
    return F.expr(f"array({counts_sql})")


def color_estimates(
    edges: DataFrame,
    colors: int,
    colorings: Sequence[Hash],
    by: Sequence[str] = (),
    hubs: MaterializedTable | None = None,
) -> DataFrame:
    """Return ``(*by, estimates)`` with one array element per run, 0 if it found no triangles."""
    triangles = find_triangles(
        sample_edges_by_color(edges, colors, colorings, by), by, hubs=hubs
    )
    run_estimates = scaled_counts(
        colors, [f"run = {run}" for run in range(len(colorings))]
    )
    return (
        explode_by_coloring(triangles, VERTEX_COLUMNS, colors, colorings)
        .groupBy(*by)
        .agg(run_estimates.alias("estimates"))
    )


def triangle_estimate_median(
    edges: DataFrame,
    colors: int,
    colorings: Sequence[Hash],
    by: Sequence[str] = (),
    hubs: MaterializedTable | None = None,
) -> DataFrame:
    """Return ``(*by, estimate)`` with the median estimate across runs, rounded down."""
    run_estimates = color_estimates(edges, colors, colorings, by, hubs)
    return run_estimates.select(*by, array_median_floor("estimates").alias("estimate"))


def triangle_estimate_by_color(
    edges: DataFrame, colors: int, colorings: Sequence[Hash]
) -> DataFrame:
    """Return each run's estimate and the running median as ``(run, estimate, median_estimate)``."""
    running_median = array_median_floor("slice(estimates, 1, run + 1)")
    return (
        color_estimates(edges, colors, colorings)
        .selectExpr("estimates", "posexplode(estimates) AS (run, estimate)")
        .select("run", "estimate", running_median.alias("median_estimate"))
    )


def triangles_per_part(edges: DataFrame, parts: int, seed: int) -> DataFrame:
    """Return ``(part, triangles, estimate)`` for each non-empty random edge partition."""
    partitioned_edges = with_part(canonicalize_edges(edges), parts, seed)
    triangles = find_triangles(partitioned_edges, ["part"], hubs=find_hubs(edges))
    counts = count_triangles_per_group(partitioned_edges.select("part"), triangles)
    global_window = Window.partitionBy()
    return counts.withColumn(
        "estimate", parts**2 * F.sum("triangles").over(global_window)
    )


def triangle_estimate_by_partition(
    edges: DataFrame,
    parts: int,
    seed: int,
    by: Sequence[str] = (),
    hubs: MaterializedTable | None = None,
) -> DataFrame:
    """Return ``(*by, estimate)``, scaling the within-partition triangle count by ``parts ** 2``."""
    partitioned_edges = with_part(canonicalize_edges(edges, by), parts, seed)
    triangles = find_triangles(
        partitioned_edges, [*by, "part"], hubs=hubs or find_hubs(edges, by)
    )
    return triangles.groupBy(*by).agg(F.expr(f"{parts**2}L * count(*) AS estimate"))


def transitivity_estimate(
    edges: DataFrame, colors: int, colorings: Sequence[Hash], spec: SketchSpec
) -> DataFrame:
    """Return ``(n_simple, triangle_estimate, wedge_estimate, transitivity_estimate)``.

    A vertex's degree is its frequency as an endpoint, so sketching the endpoints estimates the sum
    of squared degrees, and hence the wedge count, without building a degree table.
    """
    endpoints = simple_edges(edges).selectExpr("stack(2, u, v) AS item", "1 AS n_ends")
    summary = merge_summaries(
        sketch_moments(count_sketch(endpoints, spec, totals=["n_ends"])).select(
            "n_ends", "squares_est"
        ),
        triangle_estimate_median(edges, colors, colorings),
    )
    transitivity_sql = (
        "if(wedge_estimate > 0, 3 * triangle_estimate / wedge_estimate, NULL)"
    )
    return summary.selectExpr(
        "n_ends div 2 AS n_simple",
        "estimate AS triangle_estimate",
        "(squares_est - n_ends) / 2 AS wedge_estimate",
    ).selectExpr("*", f"{transitivity_sql} AS transitivity_estimate")


def compare_triangle_estimators(
    edges: DataFrame,
    colors: int,
    colorings: Sequence[Hash],
    seed: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``(*by, n_edges, colors, repetitions, color_estimate, partition_estimate)``."""
    hubs = find_hubs(edges, by)
    color_estimate = triangle_estimate_median(edges, colors, colorings, by, hubs)
    partition_estimate = triangle_estimate_by_partition(edges, colors, seed, by, hubs)
    report = merge_summaries(
        _build_report_header(edges, colors, len(colorings), by),
        color_estimate.withColumnRenamed("estimate", "color_estimate"),
        partition_estimate.withColumnRenamed("estimate", "partition_estimate"),
        by=by,
    )
    return report.fillna(0, ["color_estimate", "partition_estimate"])


def triangle_report(
    edges: DataFrame,
    colors: int,
    colorings: Sequence[Hash],
    mode: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``(*by, n_edges, colors, repetitions, mode, triangles)``.

    Mode ``approx`` reports the median node-coloring estimate. Mode ``exact`` reports the exact
    count, which is independent of colors and repetitions and is therefore computed once.
    """
    validate_report_options(colors, len(colorings), mode)
    if mode == "exact":
        counts = triangle_count(edges, by)
    else:
        counts = triangle_estimate_median(edges, colors, colorings, by).toDF(
            *by, "triangles"
        )
    header = _build_report_header(edges, colors, len(colorings), by).withColumn(
        "mode", F.lit(mode)
    )
    return merge_summaries(header, counts, by=by).fillna(0, ["triangles"])


def validate_report_options(
    colors: int, repetitions: int, mode: str = "approx"
) -> None:
    """Validate report options so that invalid values fail before any data is read."""
    require_positive(colors=colors, repetitions=repetitions)
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")


def _build_report_header(
    edges: DataFrame, colors: int, repetitions: int, by: Sequence[str]
) -> DataFrame:
    return edge_count(edges, by).selectExpr(
        "*", f"{colors} AS colors", f"{repetitions} AS repetitions"
    )
