"""Hourly estimates of a stream's second frequency moment (F2), which rises if a few items spike."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.functions.sketch_spec import SketchSpec
from trisketch.functions.stats import normalized_moment
from trisketch.functions.utc import utc_hour
from trisketch.operators.sketch import (
    CELL_KEYS,
    CELL_SCHEMA,
    CountSketch,
    count_sketch,
    merge_sketches,
    sketch_moments,
)
from trisketch.operators.skew import lookup_join
from trisketch.sources.scratch import materialize
from trisketch.stores.versioned import merge_by, latest_by
from trisketch.streaming.job import StreamJob

# Maximum number of ranges used to cover a batch's hours, which bounds the size of the scan filter.
_NUM_RANGES = 16


class HourlySecondMoment(StreamJob):
    """Maintains one sketch per UTC hour of the event-time column ``time``, including late rows.

    No hour is ever finalized, so sketches are kept in a table rather than the state store, which
    could never evict them. Each batch reads back only the hours it affects. Hours are stored as
    Unix seconds because Parquet data skipping does not work with Spark's default timestamp type.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        spec: SketchSpec,
        time: str = "sent_at",
    ):
        super().__init__(
            spark, state_dir, sketch=spec.to_dict(), time=time, hours="seconds"
        )
        self.spec, self.time = spec, time
        self._cells = self._table(
            "sketches",
            f"hour bigint, {CELL_SCHEMA}, n_items bigint",
            merge_by("hour", *CELL_KEYS),
        )
        self._moments = self._table(
            "moments",
            "hour_start timestamp, n_items bigint, f2_est double, version bigint",
            latest_by("hour_start"),
        )

    def moments(self) -> DataFrame:
        """Return ``(hour_start, n_items, f2_est)`` for each hour."""
        return self._moments.read().drop("version")

    def cells_around(self, hours_df: DataFrame) -> DataFrame:
        """Read the stored cells in a few ranges covering the distinct ``hour`` values given.

        The ranges are split at the largest gaps and pushed down to the Parquet scan, so a very late
        row adds only its own hour to the scan rather than every hour since.
        """
        gaps = (
            hours_df.select(
                F.lag("hour").over(Window.orderBy("hour")).alias("before"), "hour"
            )
            .union(hours_df.selectExpr("max(hour)", "NULL"))
            .orderBy(F.expr("hour - before").desc_nulls_first())
            .take(_NUM_RANGES + 1)
        )
        bounds = sorted(hour for gap in gaps for hour in gap if hour is not None)
        predicates = [
            f"hour BETWEEN {low} AND {high}"
            for low, high in zip(bounds[::2], bounds[1::2])
        ]
        return self._cells.read_unmerged().filter(" OR ".join(predicates) or "false")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        items_df = batch_df.dropna(subset=["item", self.time]).select(
            F.unix_seconds(utc_hour(self.time)).alias("hour"),
            "item",
            F.lit(1).alias("n_items"),
        )
        hours = materialize(items_df.select("hour").distinct())
        if not hours.count:
            return
        batch_sketch = count_sketch(
            items_df, self.spec, by=["hour"], totals=["n_items"]
        )
        self._cells.commit(batch_sketch.cells, batch_id)

        candidates_df = self.cells_around(hours.rows)
        affected_df = lookup_join(
            candidates_df, hours.rows, ["hour"], "semi", table_rows=hours.count
        )
        moments_df = sketch_moments(
            merge_sketches(CountSketch(affected_df, self.spec, batch_sketch.by))
        )
        output_columns = {
            "hour_start": F.timestamp_seconds("hour"),
            "f2_est": normalized_moment("squares_est", "n_items"),
        }
        self._moments.commit(moments_df.withColumns(output_columns), batch_id)
