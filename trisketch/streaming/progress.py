"""A log of a text stream's running statistics, with one row per batch."""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.functions.interval import Interval
from trisketch.functions.sketch_spec import SketchSpec
from trisketch.functions.stats import array_median, normalized_moment, decimal_square
from trisketch.operators.frequency import frequencies_in_interval
from trisketch.operators.sketch import CELL_KEYS, CELL_SCHEMA, CountSketch, count_sketch
from trisketch.operators.skew import lookup_join
from trisketch.operators.summaries import union_by_name
from trisketch.sources.line_streams import parse_items
from trisketch.sources.scratch import MaterializedTable, materialize
from trisketch.stores.versioned import merge_by, latest_by
from trisketch.streaming.batches import validate_batch_order, with_batch_numbers
from trisketch.streaming.job import StreamJob


class StreamProgress(StreamJob):
    """Maintains frequencies and a sketch for a stream of ``line``, and logs a summary per batch.

    The summary is updated incrementally: each batch adjusts the sums of squares by the deltas of
    only the items and counters it affects.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, spec: SketchSpec, interval: Interval
    ):
        super().__init__(
            spark, state_dir, sketch=spec.to_dict(), interval=astuple(interval)
        )
        self.spec, self.interval = spec, interval
        self._row_squares = [f"squares_{row_id}" for row_id in range(spec.depth)]
        self._sums = {
            **dict.fromkeys(["n_items", "n_in_range", "n_distinct"], "bigint"),
            **dict.fromkeys(["squares", *self._row_squares], "decimal(38, 0)"),
        }
        sums_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in self._sums.items()
        )
        self._log = self._table(
            "progress",
            f"batch_no bigint, {sums_schema}, version bigint",
            latest_by("batch_no"),
        )
        self._freqs = self._table(
            "frequencies", "item bigint, freq bigint", merge_by("item")
        )
        self._cells = self._table("sketch", CELL_SCHEMA, merge_by(*CELL_KEYS))

    def progress(self) -> DataFrame:
        """Return cumulative stats: ``(batch_no, n_items, n_in_range, n_distinct, f2, f2_est)``."""
        estimate = array_median(f"array({', '.join(self._row_squares)})")
        log_df = self._log.read().withColumn("squares_est", estimate)
        return log_df.select(
            "batch_no",
            "n_items",
            "n_in_range",
            "n_distinct",
            normalized_moment("squares", "n_in_range").alias("f2"),
            normalized_moment("squares_est", "n_in_range").alias("f2_est"),
        )

    def frequencies(self) -> DataFrame:
        """Return ``(item, freq)`` for the items in the interval."""
        return self._freqs.read()

    def sketch(self) -> CountSketch:
        """Return the sketch of the items in the interval."""
        return CountSketch(self._cells.read(), self.spec)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        items_df = parse_items(with_batch_numbers(batch_df, batch_id))
        counts = materialize(
            frequencies_in_interval(items_df, self.interval, by=["batch_no"]),
            first_no=F.min("batch_no"),
            last_no=F.max("batch_no"),
        )
        if not counts.count:
            return
        cells_df = materialize(
            count_sketch(counts.rows, self.spec, "freq", ["batch_no"]).cells
        ).rows
        # Commit the log first, because it is derived from the other tables' pre-batch state.
        if batch_id > self._log.version:
            validate_batch_order(
                self._log.facts.get("last_no"), counts.metrics["first_no"]
            )
            summaries_df = self._summaries(counts, cells_df)
            self._log.commit(
                summaries_df, batch_id, facts={"last_no": counts.metrics["last_no"]}
            )
        self._freqs.commit(counts.rows.dropna().drop("batch_no"), batch_id)
        self._cells.commit(cells_df.drop("batch_no"), batch_id)

    def _summaries(self, counts: MaterializedTable, cells_df: DataFrame) -> DataFrame:
        freqs_df = counts.rows.dropna()
        items_df = freqs_df.select("item").distinct()
        existing_df = self._freqs.read_unmerged()
        existing_df = lookup_join(
            existing_df, items_df, ["item"], "semi", table_rows=counts.count
        )
        row_delta_exprs = [
            f"if(row_id = {row_id}, gain, 0) AS {name}"
            for row_id, name in enumerate(self._row_squares)
        ]
        increments_df = union_by_name(
            self._log.read_unmerged()
            .orderBy(F.desc("version"), F.desc("batch_no"))
            .limit(1)
            .select(*self._sums),
            counts.rows.selectExpr("batch_no", "freq AS n_items"),
            _compute_second_moment_deltas(
                existing_df, freqs_df, ["item"], "freq"
            ).selectExpr(
                "batch_no",
                "freq AS n_in_range",
                "int(after = freq) AS n_distinct",
                "gain squares",
            ),
            _compute_second_moment_deltas(
                self._cells.read_unmerged(), cells_df, CELL_KEYS, "counter"
            ).selectExpr("batch_no", *row_delta_exprs),
        )
        # The previous summary has a null batch_no here, so it sorts first and seeds the sums.
        running_sum_exprs = [
            f"coalesce(sum({name}) OVER (ORDER BY batch_no), 0) AS {name}"
            for name in self._sums
        ]
        per_batch_df = merge_by("batch_no")(increments_df)
        return per_batch_df.selectExpr("batch_no", *running_sum_exprs).filter(
            "batch_no IS NOT NULL"
        )


def _compute_second_moment_deltas(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return incoming rows with the per-key running total ``after`` and the change in its square,
    ``gain``."""
    running_window = Window.partitionBy(*keys).orderBy("batch_no")
    return (
        union_by_name(incoming_df, existing_df)
        .withColumn("after", F.sum(value_col).over(running_window))
        .filter("batch_no IS NOT NULL")
        .withColumn(
            "gain", decimal_square("after") - decimal_square(f"after - {value_col}")
        )
    )
