"""The count sketch of Charikar, Chen and Farach-Colton (2002), stored as a table of counters.

Each occurrence adds a hashed sign to one hashed counter in every sketch row. The sketch is linear:
it can be built from counts instead of occurrences, and sketches can be added and subtracted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch import settings
from trisketch.errors import SettingsMismatch
from trisketch.functions.sketch_spec import SketchSpec
from trisketch.functions.stats import array_median, normalized_moment, decimal_square
from trisketch.operators.skew import lookup_join
from trisketch.operators.summaries import merge_summaries, union_by_name
from trisketch.sources.scratch import materialize

CELL_KEYS = ("row_id", "bucket")
CELL_SCHEMA = "row_id int, bucket int, counter bigint"

# Items are pre-aggregated modulo the hash period if all residues fit in a task's memory.
_MAX_FOLDED_PERIOD = 2**16


@dataclass(frozen=True)
class CountSketch:
    """One sketch per ``by`` group, with ``cells`` as ``(*by, row_id, bucket, counter, *totals)``.

    Storage is sparse: a counter that was never updated has no row and is treated as 0.
    """

    cells: DataFrame
    spec: SketchSpec
    by: tuple[str, ...] = ()

    @property
    def totals(self) -> list[str]:
        """Column names of the unsigned sums stored alongside each counter."""
        return [
            name
            for name in self.cells.columns
            if name not in (*self.by, *CELL_KEYS, "counter")
        ]


def sketch_updates(items: DataFrame, spec: SketchSpec) -> DataFrame:
    """Emit each non-null item once per sketch row, adding ``row_id``, ``bucket`` and ``sign``."""
    bucket = spec.bucket_sql("row_id")
    sign = spec.sign_sql("row_id")
    return (
        items.filter("item IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {spec.depth - 1})) AS row_id")
        .selectExpr("*", f"{bucket} AS bucket", f"{sign} AS sign")
    )


def count_sketch(
    items: DataFrame,
    spec: SketchSpec,
    weight: str | None = None,
    by: Sequence[str] = (),
    totals: Sequence[str] = (),
) -> CountSketch:
    """Build a count sketch from a batch or streaming DataFrame.

    Each task shuffles at most one row per sketch cell and group. ``weight`` names a column of
    occurrence counts; negative weights subtract occurrences. Columns in ``totals`` are summed in
    the same pass and reported by :func:`sketch_moments`.
    """
    weighted_items = items.selectExpr(
        *by, "item", f"bigint({weight or 1}) AS weight", *totals
    ).filter("item IS NOT NULL AND weight IS NOT NULL")
    total_aggs = [F.sum(name).alias(name) for name in totals]
    if spec.period and spec.period <= _MAX_FOLDED_PERIOD and not items.isStreaming:
        residue = F.expr(f"pmod(item, {spec.period}) AS item")
        weighted_items = weighted_items.groupBy(*by, residue).agg(
            F.sum("weight").alias("weight"), *total_aggs
        )
    cells = (
        sketch_updates(weighted_items, spec)
        .groupBy(*by, *CELL_KEYS)
        .agg(F.expr("sum(sign * weight) AS counter"), *total_aggs)
    )
    return CountSketch(cells, spec, tuple(by))


def merge_sketches(first: CountSketch, *others: CountSketch) -> CountSketch:
    """Merge sketches into one sketch of their combined inputs. Their parameters must match."""
    for other in others:
        if (other.spec, other.by, other.totals) != (first.spec, first.by, first.totals):
            raise SettingsMismatch(
                "only sketches of the same size, hashes and keys can be merged"
            )
    sums = (F.sum(name).alias(name) for name in ("counter", *first.totals))
    cells = union_by_name(first.cells, *(other.cells for other in others))
    return CountSketch(
        cells.groupBy(*first.by, *CELL_KEYS).agg(*sums), first.spec, first.by
    )


def estimate_frequencies(sketch: CountSketch, items: DataFrame) -> DataFrame:
    """Add ``est_freq`` to ``items``: the median of ``sign * counter`` across the sketch rows.

    Estimates may be negative, and are null for null items. The sketch size is checked first; if the
    counters can be broadcast, any number of items can be estimated without a shuffle.
    """
    spec, by = sketch.spec, sketch.by
    cells = materialize(sketch.cells.select(*by, *CELL_KEYS, "counter"))
    if cells.count > settings.max_broadcast_rows(items.sparkSession):
        distinct_items = items.select(*by, "item").distinct()
        estimates = materialize(
            estimate_frequencies_by_join(
                CountSketch(cells.rows, spec, by), distinct_items
            )
        )
        with_estimates = lookup_join(
            items, estimates.rows, [*by, "item"], "left", table_rows=estimates.count
        )
        return with_estimates.select(*items.columns, "est_freq")

    row_ids = range(spec.depth)
    item_cells = items.selectExpr(
        "*",
        *(
            f"{row_id * spec.width}L + {spec.bucket_sql(row_id)} AS _cell_{row_id}"
            for row_id in row_ids
        ),
    )
    for row_id in row_ids:
        counters = cells.rows.selectExpr(
            *by,
            f"row_id * {spec.width}L + bucket AS _cell_{row_id}",
            f"counter AS _counter_{row_id}",
        )
        item_cells = item_cells.join(
            F.broadcast(counters), [*by, f"_cell_{row_id}"], "left"
        )
    row_estimates_sql = ", ".join(
        f"{spec.sign_sql(row_id)} * coalesce(_counter_{row_id}, 0)"
        for row_id in row_ids
    )
    return item_cells.withColumn(
        "_votes", F.expr(f"if(item IS NULL, NULL, array({row_estimates_sql}))")
    ).select(*items.columns, array_median("_votes").alias("est_freq"))


def estimate_frequencies_by_join(sketch: CountSketch, items: DataFrame) -> DataFrame:
    """Like :func:`estimate_frequencies`, but implemented as a single lazy join.

    Rows must be distinct and have a non-null item. Suitable for small inputs such as the top items,
    and for sketches of any size.
    """
    return (
        sketch_updates(items, sketch.spec)
        .join(sketch.cells.drop(*sketch.totals), [*sketch.by, *CELL_KEYS], "left")
        .groupBy(*items.columns)
        .agg(F.expr("median(sign * coalesce(counter, 0)) AS est_freq"))
    )


def sketch_moments(sketch: CountSketch) -> DataFrame:
    """Return ``(*by, row_squares, *totals, squares_est)``.

    ``row_squares`` holds each sketch row's sum of squared counters. Their median, ``squares_est``,
    estimates the sum of squared frequencies (Alon, Matias and Szegedy, 1996).
    """
    row_squares_sql = ", ".join(
        f"double(coalesce(sum(square) FILTER (WHERE row_id = {row_id}), 0))"
        for row_id in range(sketch.spec.depth)
    )
    # Each item maps to exactly one cell per sketch row, so summing one row gives the group totals.
    totals = [
        f"coalesce(sum({name}) FILTER (WHERE row_id = 0), 0) AS {name}"
        for name in sketch.totals
    ]
    return (
        sketch.cells.withColumn("square", decimal_square("counter"))
        .groupBy(*sketch.by)
        .agg(*map(F.expr, [f"array({row_squares_sql}) AS row_squares", *totals]))
        .withColumn("squares_est", array_median("row_squares"))
    )


def f2_estimate(sketch: CountSketch, counts: DataFrame | None = None) -> DataFrame:
    """Return ``(*by, f2_est)``: the estimated second moment, normalized by ``n_in_range``, which
    must be one of the sketch's totals or a column of ``counts``."""
    moments = sketch_moments(sketch).drop("row_squares")
    if counts is not None:
        moments = merge_summaries(moments, counts, by=sketch.by)
    return moments.select(
        *sketch.by, normalized_moment("squares_est", "n_in_range").alias("f2_est")
    )
