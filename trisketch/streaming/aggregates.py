"""Running counts, frequencies and sketches of a stream with an ``item`` column.

Each job applies the corresponding batch operator to the stream and keeps its aggregates in Spark's
state store. There are no watermarks, so state never expires and late rows are always counted.
"""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from trisketch.functions.interval import Interval
from trisketch.functions.sketch_spec import SketchSpec
from trisketch.operators.frequency import filter_interval, item_counts, item_frequencies
from trisketch.operators.sketch import CELL_SCHEMA, CountSketch, count_sketch
from trisketch.stores.versioned import VersionedTable, latest_by
from trisketch.streaming.job import StreamJob

# Use RocksDB to keep state that grows with the input on disk rather than on the heap.
_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class _RunningAggregate(StreamJob):
    """Writes a streaming aggregation to a table: overwrites in complete mode, otherwise upserts."""

    table: VersionedTable

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.commit(
            batch_df, batch_id, replace=self.output_mode == "complete"
        ):
            # The state store only advances when the output is consumed, even for a replayed batch.
            batch_df.write.format("noop").mode("append").save()


class RunningCounts(_RunningAggregate):
    """Maintains running counts of all items and of the items within an interval."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, state_dir: str, interval: Interval):
        super().__init__(spark, state_dir, interval=astuple(interval))
        self.interval = interval
        self.table = self._table("counts", "n_items bigint, n_in_range bigint")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return item_counts(stream_df, self.interval)

    def counts(self) -> DataFrame:
        """Return ``(n_items, n_in_range)``. Both are zero before the first batch."""
        return self.table.read().selectExpr(
            "coalesce(max(n_items), 0) AS n_items",
            "coalesce(max(n_in_range), 0) AS n_in_range",
        )


class RunningFrequencies(_RunningAggregate):
    """Maintains exact frequencies of the items in an interval, upserting only changed rows."""

    output_mode = "update"
    spark_conf = _ROCKSDB_CONF

    def __init__(
        self, spark: SparkSession, state_dir: str, interval: Interval = Interval()
    ):
        super().__init__(spark, state_dir, interval=astuple(interval))
        self.interval = interval
        schema = "item bigint, freq bigint, version bigint"
        self.table = self._table("frequencies", schema, latest_by("item"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return item_frequencies(filter_interval(stream_df, self.interval))

    def frequencies(self) -> DataFrame:
        """Return the current frequencies as ``(item, freq)``."""
        return self.table.read().drop("version")


class RunningSketch(_RunningAggregate):
    """Maintains a count sketch of the items in an interval. Its counters are the only state."""

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        spec: SketchSpec,
        interval: Interval = Interval(),
    ):
        super().__init__(
            spark, state_dir, sketch=spec.to_dict(), interval=astuple(interval)
        )
        self.spec, self.interval = spec, interval
        self.table = self._table("sketch", CELL_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return count_sketch(filter_interval(stream_df, self.interval), self.spec).cells

    def sketch(self) -> CountSketch:
        """Return the sketch as of the latest batch."""
        return CountSketch(self.table.read(), self.spec)
