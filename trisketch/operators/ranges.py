"""Batch range queries over a table of intervals ``(range_id, lo, hi)``.

Bounds are inclusive. An interval with a null bound, or with ``lo > hi``, matches nothing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.errors import require_positive
from trisketch.functions.sketch_spec import SketchSpec
from trisketch.operators.frequency import item_frequencies
from trisketch.operators.sketch_accuracy import second_moments
from trisketch.operators.skew import lookup_join
from trisketch.operators.summaries import merge_summaries, union_by_name
from trisketch.sources.scratch import materialize

# Cells at each grid level are 2 ** _GRID_LEVEL_BITS times as wide as at the previous level.
_GRID_LEVEL_BITS = 8

# KLL size parameter (rank error of about 0.03%) and the number of sketches in the final merge.
_KLL_SIZE = 8192
_KLL_FAN_IN = 256


def join_ranges(items: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each row of ``items`` to every interval that contains its item, adding ``range_id``.

    The range join runs as an equi-join. Each interval is binned at the finest of eight grid levels
    where it spans at most 256 cells, and each item is joined on its cell at every level in use.
    """
    shift_cases = " ".join(
        f"WHEN try_subtract(hi >> {shift}, lo >> {shift}) < {2**_GRID_LEVEL_BITS} THEN {shift}"
        for shift in range(0, 64, _GRID_LEVEL_BITS)
    )
    cells = materialize(
        ranges.filter("lo <= hi")
        .selectExpr("range_id", "bigint(lo) AS lo", "bigint(hi) AS hi")
        .selectExpr("*", f"CASE {shift_cases} END AS shift")
        .selectExpr("*", "explode(sequence(0L, (hi >> shift) - (lo >> shift))) AS step")
        .selectExpr("* EXCEPT (step)", "(lo >> shift) + step AS cell"),
        shifts=F.collect_set("shift"),
    )
    shifts = F.lit(sorted(cells.metrics["shifts"])).cast("array<int>")
    binned_items = items.withColumn("shift", F.explode(shifts)).selectExpr(
        "*", "bigint(item) >> shift AS cell"
    )
    return (
        lookup_join(binned_items, cells.rows, ["shift", "cell"], table_rows=cells.count)
        .filter("item BETWEEN lo AND hi")
        .select("range_id", *items.columns)
    )


def interval_frequency_reports(
    items: DataFrame, ranges: DataFrame, spec: SketchSpec
) -> DataFrame:
    """Return ``(range_id, n_in_range, n_distinct, f2, f2_est)``, using one sketch per interval.

    Items are aggregated before the join, so overlapping intervals fan out only distinct items.
    """
    moments = second_moments(
        join_ranges(item_frequencies(items), ranges), spec, ["range_id"]
    )
    return (
        merge_summaries(ranges.select("range_id"), moments, by=["range_id"])
        .withColumnRenamed("n_items", "n_in_range")
        .fillna(0, ["n_in_range", "n_distinct"])
    )


def quantile_summary(items: DataFrame, points: int = 2000) -> DataFrame:
    """Return ``(item, weight)``: evenly spaced quantiles, each representing equally many items.

    Uses KLL sketches (Karnin, Lang and Liberty, 2016), which compare items as 64-bit integers and
    need one scan and no shuffle of input rows. The sketches are merged in two stages. KLL uses
    unseeded randomness, so two summaries of a large table can differ within its error bound.
    """
    require_positive(points=points)
    ranks = ", ".join(f"{(point + 0.5) / points}D" for point in range(points))
    return (
        items.filter("item IS NOT NULL")
        .withColumn("tier", F.spark_partition_id() % _KLL_FAN_IN)
        .groupBy("tier")
        .agg(
            F.kll_sketch_agg_bigint("item", _KLL_SIZE).alias("kll"),
            F.count("*").alias("n"),
        )
        .agg(
            F.kll_merge_agg_bigint("kll", _KLL_SIZE).alias("kll"), F.sum("n").alias("n")
        )
        .filter("n > 0")
        .selectExpr(
            f"explode(kll_sketch_get_quantile_bigint(kll, array({ranks}))) AS item",
            f"n / {points} AS weight",
        )
    )


def interval_count_estimates(summary: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return ``(range_id, n_in_range_est)``, estimated from a :func:`quantile_summary` alone."""
    return (
        union_by_name(ranges.select("range_id"), join_ranges(summary, ranges))
        .groupBy("range_id")
        .agg(
            F.expr(
                "bigint(round(count(weight) * coalesce(max(weight), 0))) AS n_in_range_est"
            )
        )
    )
