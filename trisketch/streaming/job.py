"""Base class for streaming jobs: state directory, persisted settings and query lifecycle."""

import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trisketch import settings
from trisketch.sources.paths import SharedPath
from trisketch.sources.scratch import scratch_scope
from trisketch.stores.pinned import save_or_validate_settings
from trisketch.stores.versioned import MergeFn, VersionedTable

_POLL_SECONDS = 0.1

# Jobs that start concurrently must not see or restore each other's session config overrides.
_start_lock = threading.Lock()


class StreamJob:
    """A streaming query that stores its checkpoint, settings and tables in ``state_dir``.

    To resume, recreate the job with the same directory and run it; different settings raise
    ``SettingsMismatch``. After a failure, Spark replays the last micro-batch with the same batch
    ID. Every table commit is keyed by that ID, so replays are idempotent.
    """

    output_mode = "append"
    spark_conf: dict[str, str] = {}

    def __init__(self, spark: SparkSession, state_dir: str, **job_settings):
        self.spark = spark
        self.state_dir = str(state_dir)
        self.checkpoint_dir = f"{state_dir}/checkpoint"
        self.finished = threading.Event()
        save_or_validate_settings(
            SharedPath(spark, state_dir), {"job": type(self).__name__, **job_settings}
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming part of the plan, which may keep state in Spark's state store."""
        return stream_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of :meth:`prepare`'s output and commit the results."""
        raise NotImplementedError

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        # A query copies the session config at startup, and its partition count is fixed after that.
        conf = {
            "spark.sql.shuffle.partitions": settings.parallelism(self.spark),
            **self.spark_conf,
        }
        with _start_lock, _session_conf(self.spark, conf):
            return (
                self._sink(writer)
                .option("checkpointLocation", self.checkpoint_dir)
                .start()
            )

    def run(self, stream_df: DataFrame, every: str | None = None) -> None:
        """Start the query and block until it terminates or the job sets ``finished``."""
        if self.finished.is_set():
            return
        query = self.start(stream_df, every)
        try:
            while not (query.awaitTermination(_POLL_SECONDS) or self.finished.is_set()):
                pass
        finally:
            query.stop()

    def backfill(self, streams: Iterable[DataFrame]) -> None:
        """Call :meth:`run` on each stream of complete batches, fetching the next only if needed."""
        for stream_df in streams:
            self.run(stream_df)
            if not self.wants_another_batch():
                return

    def wants_another_batch(self) -> bool:
        """Return whether another batch could still change the result."""
        return True

    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        def apply_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.apply(batch_df, batch_id)

        return writer.foreachBatch(apply_with_cleanup)

    def _table(
        self, name: str, schema: str, merge_fn: MergeFn | None = None
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.state_dir}/{name}", schema, merge_fn)


@contextmanager
def _session_conf(spark: SparkSession, values: dict) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
