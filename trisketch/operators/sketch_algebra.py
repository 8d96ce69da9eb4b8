"""Count sketch arithmetic for rolling windows, day-over-day changes and join size estimation."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.errors import require_positive
from trisketch.functions.sketch_spec import SketchSpec
from trisketch.functions.stats import decimal_product
from trisketch.operators.frequency import item_frequencies
from trisketch.operators.ordering import top_per_group
from trisketch.operators.sketch import (
    CELL_KEYS,
    CountSketch,
    count_sketch,
    estimate_frequencies_by_join,
    estimate_frequencies,
    merge_sketches,
)
from trisketch.operators.skew import lookup_join
from trisketch.operators.summaries import merge_summaries, union_by_name
from trisketch.sources.scratch import materialize


def rolling_sketches(daily_sketches: CountSketch, days: int) -> CountSketch:
    """Merge sketches keyed by one date column into rolling windows of ``days`` calendar days.
    The result has one window ending on each input date, keyed by ``last_day``."""
    require_positive(days=days)
    (date_col,) = daily_sketches.by
    window_cells = daily_sketches.cells.withColumn(
        "last_day",
        F.expr(f"explode(sequence({date_col}, date_add({date_col}, {days - 1})))"),
    )
    dates = daily_sketches.cells.selectExpr(f"{date_col} AS last_day").distinct()
    merged = merge_sketches(
        CountSketch(window_cells.drop(date_col), daily_sketches.spec, ("last_day",))
    )
    return replace(merged, cells=merged.cells.join(dates, "last_day", "semi"))


def top_frequency_changes(
    items: DataFrame, spec: SketchSpec, k: int, date_col: str = "sent_on"
) -> DataFrame:
    """Return ``(<date_col>, item, freq_change, est_change)`` for each day's top ``k`` items by
    absolute day-over-day change, including ties. The estimate uses the difference of the two daily
    sketches. A day is compared only if both it and the previous day have items."""
    freqs = materialize(item_frequencies(items, by=[date_col])).rows
    dates = freqs.select(date_col).distinct()
    comparable_dates = materialize(
        dates.intersect(dates.select(F.date_add(date_col, 1)))
    )

    def subtract_previous_day(
        df: DataFrame, keys: Sequence[str], value_col: str
    ) -> DataFrame:
        stack_sql = f"stack(2, {date_col}, {value_col}, date_add({date_col}, 1), -{value_col}) AS ({date_col}, {value_col})"
        signed_values = df.selectExpr(*keys, stack_sql)
        filtered = lookup_join(
            signed_values,
            comparable_dates.rows,
            [date_col],
            "semi",
            table_rows=comparable_dates.count,
        )
        return filtered.groupBy(date_col, *keys).agg(F.sum(value_col).alias(value_col))

    changes = materialize(
        subtract_previous_day(freqs, ["item"], "freq")
        .filter("freq <> 0")
        .selectExpr(date_col, "item", "freq AS freq_change", "abs(freq) AS size")
    )
    top_changes = top_per_group(changes.rows, "size", k, [date_col]).select(
        date_col, "item", "freq_change"
    )
    daily_sketches = count_sketch(freqs, spec, weight="freq", by=[date_col])
    diff_sketches = replace(
        daily_sketches,
        cells=subtract_previous_day(daily_sketches.cells, CELL_KEYS, "counter"),
    )
    return estimate_frequencies_by_join(diff_sketches, top_changes).withColumnRenamed(
        "est_freq", "est_change"
    )


def join_size_estimates(
    items: DataFrame, spec: SketchSpec, stream_col: str
) -> DataFrame:
    """Return ``(<stream_col>_a, <stream_col>_b, join_size, join_size_est)`` per pair of streams:
    the exact size of their join on ``item``, and the median inner product of their sketch rows.

    Both joins run on aggregated counts, so each join key has one row per stream regardless of skew.
    """
    freqs = materialize(item_frequencies(items, by=[stream_col])).rows
    sketch = count_sketch(freqs, spec, weight="freq", by=[stream_col])
    # Add a zero sentinel cell to every sketch row so that streams with no shared cells still join.
    sentinel_cells = sketch.cells.selectExpr(
        stream_col, "row_id", "-1 AS bucket", "0L AS counter"
    ).distinct()
    cells = materialize(union_by_name(sketch.cells, sentinel_cells)).rows
    pair_cols = [f"{stream_col}_a", f"{stream_col}_b"]

    def multiply_pairwise(
        df: DataFrame, join_keys: Sequence[str], value_col: str
    ) -> DataFrame:
        left, right = (
            df.selectExpr(
                *join_keys, f"{stream_col} {stream_col}_{side}", f"{value_col} {side}"
            )
            for side in "ab"
        )
        matches = left.join(right, list(join_keys)).filter(" < ".join(pair_cols))
        return matches.withColumn("product", decimal_product("a", "b"))

    exact = (
        multiply_pairwise(freqs, ["item"], "freq")
        .groupBy(*pair_cols)
        .agg(F.expr("double(sum(product)) AS join_size"))
    )
    estimated = (
        multiply_pairwise(cells, CELL_KEYS, "counter")
        .groupBy(*pair_cols, "row_id")
        .agg(F.expr("double(sum(product)) AS inner_product"))
        .groupBy(*pair_cols)
        .agg(F.median("inner_product").alias("join_size_est"))
    )
    return merge_summaries(exact, estimated, by=pair_cols).fillna(0.0, ["join_size"])


def learned_frequency_sketch(
    items: DataFrame, spec: SketchSpec, n_heavy: int, date_col: str = "sent_on"
) -> DataFrame:
    """Return ``(item, is_heavy, freq, est_freq)`` for the items after the first day.

    The first day's top ``n_heavy`` heavy hitters are counted exactly on later days and excluded
    from the sketch, where they would be the main source of error (Hsu et al., 2019).
    """
    require_positive(n_heavy=n_heavy)
    (first_day,) = items.filter("item IS NOT NULL").agg(F.min(date_col)).first()
    heavy_hitters = (
        item_frequencies(items.filter(F.col(date_col) == first_day))
        .orderBy(F.desc("freq"), "item")
        .limit(n_heavy)
        .selectExpr("item", "true AS is_heavy")
    )
    later_freqs = item_frequencies(items.filter(F.col(date_col) > first_day))
    flagged_freqs = materialize(
        lookup_join(
            later_freqs, heavy_hitters, ["item"], "left", table_rows=n_heavy
        ).fillna(False, ["is_heavy"])
    ).rows
    sketch = count_sketch(flagged_freqs.filter("NOT is_heavy"), spec, weight="freq")
    return estimate_frequencies(sketch, flagged_freqs).selectExpr(
        "item", "is_heavy", "freq", "if(is_heavy, freq, est_freq) AS est_freq"
    )
