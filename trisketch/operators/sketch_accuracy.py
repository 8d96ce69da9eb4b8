"""Accuracy reports that compare count sketch estimates with exact values."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trisketch.errors import require_positive
from trisketch.functions.interval import Interval
from trisketch.functions.sketch_spec import SketchSpec
from trisketch.functions.stats import array_median, normalized_moment, decimal_square
from trisketch.operators.frequency import (
    frequencies_in_interval,
    item_frequencies,
    top_k_with_ties,
)
from trisketch.operators.ordering import with_position
from trisketch.operators.sketch import (
    CELL_KEYS,
    CountSketch,
    count_sketch,
    estimate_frequencies_by_join,
    estimate_frequencies,
    merge_sketches,
    sketch_moments,
    sketch_updates,
)
from trisketch.operators.summaries import merge_summaries
from trisketch.sources.scratch import materialize
from trisketch.sources.tables import create_summary_table

# Maximum k for which a report lists the top items; above it, only their mean error is reported.
MAX_LISTED = 20


def second_moments(
    freqs: DataFrame, spec: SketchSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, n_items, n_distinct, f2, f2_est)``: the exact and estimated normalized second
    moments, computed in one pass over the frequencies. Both are null if there are no items.
    """
    return _build_moment_report(_sketch_with_totals(freqs, spec, by))


def top_k_errors(freqs: DataFrame, sketch: CountSketch, k: int) -> DataFrame:
    """Return ``(item, freq, est_freq, rel_err)`` for the exact top ``k`` items, including ties."""
    top_items = top_k_with_ties(freqs, k).select("item", "freq")
    return estimate_frequencies_by_join(sketch, top_items).selectExpr(
        "*", "abs(est_freq - freq) / freq AS rel_err"
    )


def top_k_mean_error(errors: DataFrame) -> DataFrame:
    """Return ``(avg_rel_err)``: the mean relative error of :func:`top_k_errors`, including ties."""
    return errors.agg(F.avg("rel_err").alias("avg_rel_err"))


def top_k_listing(
    freqs: DataFrame, sketch: CountSketch, k: int, max_k: int = MAX_LISTED
) -> DataFrame:
    """Return the top items as ``(position, item, freq, est_freq)``, sorted by descending frequency,
    then ascending item. The result is empty if ``k`` exceeds ``max_k``."""
    errors = top_k_errors(freqs, sketch, k).filter(F.lit(k <= max_k))
    ranked = with_position(errors, [F.desc("freq"), "item"])
    return ranked.select("position", "item", "freq", "est_freq").orderBy("position")


def frequency_report(
    items: DataFrame,
    spec: SketchSpec,
    interval: Interval,
    k: int,
    weight: str | None = None,
) -> DataFrame:
    """Return ``(n_items, n_in_range, n_distinct, avg_rel_err, f2, f2_est)``.

    Only ``n_items`` covers all items; the other columns cover items in the interval. The input is
    scanned once, and the sketch is built from the aggregated counts, which is cheaper and gives the
    same counters.
    """
    require_positive(k=k)
    counts = materialize(
        frequencies_in_interval(items, interval, weight),
        n_items=F.expr("coalesce(sum(freq), 0)"),
    )
    freqs = counts.rows.dropna()
    sketch = CountSketch(materialize(_sketch_with_totals(freqs, spec).cells).rows, spec)
    report = merge_summaries(
        _build_moment_report(sketch), top_k_mean_error(top_k_errors(freqs, sketch, k))
    )
    return report.selectExpr(
        f"{counts.metrics['n_items']}L AS n_items",
        "n_items AS n_in_range",
        "n_distinct",
        "avg_rel_err",
        "f2",
        "f2_est",
    )


def true_and_estimated_frequencies(
    items: DataFrame, spec: SketchSpec, weight: str | None = None
) -> DataFrame:
    """Return ``(item, freq, est_freq)`` per distinct item; the estimate uses only the sketch."""
    freqs = materialize(item_frequencies(items, weight)).rows
    return estimate_frequencies(count_sketch(freqs, spec, weight="freq"), freqs)


def sketch_error_by_frequency(items: DataFrame, spec: SketchSpec) -> DataFrame:
    """Aggregate the errors of all items by the number of ``digits`` in their exact frequency."""
    return (
        true_and_estimated_frequencies(items, spec)
        .withColumn("error", F.expr("abs(est_freq - freq)"))
        .groupBy(F.expr("length(string(freq)) AS digits"))
        .agg(
            F.count("*").alias("n_distinct"),
            F.expr("count_if(est_freq < 0) AS n_negative"),
            F.avg("error").alias("mean_abs_err"),
            F.max("error").alias("max_abs_err"),
            F.expr("avg(error / freq) AS avg_rel_err"),
        )
    )


def sketch_size_sweep(
    items: DataFrame, spec: SketchSpec, widths: Sequence[int], k: int
) -> DataFrame:
    """Return ``(depth, width, avg_rel_err, f2, f2_est)`` per width and depth up to ``spec.depth``.

    The items are sketched once, at the least common multiple of the widths. Folding its buckets
    modulo a width gives that narrower sketch exactly, and its first rows give a shallower one.
    """
    widths = sorted(set(widths))
    require_positive(width=min(widths, default=0), k=k)
    freqs = materialize(item_frequencies(items)).rows
    widest_spec = replace(spec, width=math.lcm(*widths))

    def fold_buckets(df: DataFrame) -> DataFrame:
        per_width = df.withColumn("width", F.explode(F.lit(widths)))
        return per_width.withColumn("bucket", F.expr("bucket % width"))

    folded = CountSketch(
        fold_buckets(_sketch_with_totals(freqs, widest_spec).cells),
        widest_spec,
        ("width",),
    )
    sketches = replace(folded, cells=materialize(merge_sketches(folded).cells).rows)
    moments = (
        sketch_moments(sketches)
        .selectExpr("*", f"explode(sequence(1, {spec.depth})) AS depth")
        .withColumn("squares_est", array_median("slice(row_squares, 1, depth)"))
    )
    depth_window = Window.partitionBy("width", "item").orderBy("row_id")
    errors = (
        fold_buckets(sketch_updates(top_k_with_ties(freqs, k), widest_spec))
        .join(sketches.cells, ["width", *CELL_KEYS])
        .withColumn(
            "votes", F.collect_list(F.expr("sign * counter")).over(depth_window)
        )
        .withColumn("est_freq", array_median("votes"))
        .groupBy(F.expr("row_id + 1 AS depth"), "width")
        .agg(F.expr("avg(abs(est_freq - freq) / freq) AS avg_rel_err"))
    )
    sizes = [(depth + 1, width) for depth in range(spec.depth) for width in widths]
    return merge_summaries(
        create_summary_table(items.sparkSession, sizes, "depth int, width int"),
        errors,
        _with_normalized_moments(moments).select("depth", "width", "f2", "f2_est"),
        by=["depth", "width"],
    )


def _sketch_with_totals(
    freqs: DataFrame, spec: SketchSpec, by: Sequence[str] = ()
) -> CountSketch:
    totals = {
        "n_items": F.col("freq"),
        "n_distinct": F.lit(1),
        "squares": decimal_square("freq"),
    }
    return count_sketch(freqs.withColumns(totals), spec, "freq", by, list(totals))


def _build_moment_report(sketch: CountSketch) -> DataFrame:
    moments = _with_normalized_moments(sketch_moments(sketch))
    return moments.select(*sketch.by, "n_items", "n_distinct", "f2", "f2_est")


def _with_normalized_moments(moments: DataFrame) -> DataFrame:
    return moments.withColumns(
        {
            "f2": normalized_moment("squares", "n_items"),
            "f2_est": normalized_moment("squares_est", "n_items"),
        }
    )
