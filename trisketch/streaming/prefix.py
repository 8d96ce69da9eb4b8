"""Jobs that consume a text stream up to an item-count threshold and report its statistics."""

from dataclasses import astuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from trisketch.errors import require_positive
from trisketch.functions.interval import Interval
from trisketch.functions.sketch_spec import SketchSpec
from trisketch.operators.frequency import filter_interval, item_frequencies
from trisketch.operators.sketch import count_sketch
from trisketch.operators.sketch_accuracy import frequency_report, top_k_listing
from trisketch.operators.skew import repeat_rows
from trisketch.sources.line_streams import parse_items
from trisketch.sources.scratch import materialize, scratch_path
from trisketch.streaming.batches import (
    validate_batch_order,
    has_batch_numbers,
    with_batch_numbers,
)
from trisketch.streaming.job import StreamJob

DEFAULT_THRESHOLD = 10_000_000


class StreamPrefix(StreamJob):
    """Accepts complete batches of ``line`` until the total item count reaches ``threshold``.

    The batch that crosses the threshold is kept in full, and then the job stops. Each batch is
    stored as per-item counts, in the same commit as the running total. Malformed lines are
    quarantined and never counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        threshold: int = DEFAULT_THRESHOLD,
        **job_settings,
    ):
        require_positive(threshold=threshold)
        super().__init__(spark, state_dir, threshold=threshold, **job_settings)
        self.threshold = threshold
        self._counts = self._table(
            "counts", "batch_no bigint, item bigint, freq bigint"
        )
        self._unreadable = self._table(
            "unreadable", "batch_no bigint, line string, freq bigint"
        )
        self._first_version = 0
        if self._counts.facts.get("closed"):
            self.finished.set()

    def counts(self) -> DataFrame:
        """Return ``(batch_no, item, freq)`` for the accepted batches."""
        return item_frequencies(self._counts.read(), "freq", ["batch_no"])

    def unreadable(self) -> DataFrame:
        """Return ``(batch_no, line)`` for malformed (non-integer) lines in the accepted batches."""
        return repeat_rows(self._unreadable.read(), "freq", "copy").select(
            "batch_no", "line"
        )

    def run_unreplayable(self, stream_df: DataFrame, every: str | None = None) -> None:
        """Run on a non-replayable source, such as a socket. Each call uses a new checkpoint and
        appends to the stored data. Do not mix with :meth:`run` on the same state directory.
        """
        self.checkpoint_dir = str(scratch_path(self.spark, "checkpoint"))
        self._first_version = max(self._counts.version, self._unreadable.version) + 1
        self.run(stream_df, every)

    def wants_another_batch(self) -> bool:
        return self._counts.facts.get("total", 0) < self.threshold

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        version = self._first_version + batch_id
        if self.finished.is_set() or version <= self._counts.version:
            return
        # Pre-aggregate identical lines so that each is parsed and cached only once.
        grouped_lines = with_batch_numbers(batch_df, version).groupBy(
            "batch_no", "line"
        )
        lines_df = parse_items(grouped_lines.agg(F.count("*").alias("freq"))).persist()
        try:
            self._admit(lines_df, version, has_batch_numbers(batch_df))
        finally:
            lines_df.unpersist()

    def _admit(self, lines_df: DataFrame, version: int, is_numbered: bool) -> None:
        state = {"total": 0, "last_no": None, **self._counts.facts}
        summary = self._judge(lines_df, is_numbered, state["total"], state["last_no"])
        if summary.first_no is None:
            return
        validate_batch_order(state["last_no"], summary.first_no)

        accepted_df = lines_df.filter(F.col("batch_no") <= summary.last_no)
        if summary.n_unreadable:
            self._unreadable.commit(accepted_df.filter("item IS NULL"), version)
        total = state["total"] + summary.n_items
        # A numbered batch may span micro-batches, so it is only complete once a later one arrives.
        is_closed = summary.any_refused or (total >= self.threshold and not is_numbered)
        metadata = {"total": total, "last_no": summary.last_no, "closed": is_closed}
        self._counts.commit(
            accepted_df.filter("item IS NOT NULL"), version, facts=metadata
        )
        if is_closed:
            self.finished.set()

    def _judge(
        self,
        lines_df: DataFrame,
        is_numbered: bool,
        total: int,
        last_batch_no: int | None,
    ) -> Row:
        """Summarize which batches in a micro-batch to accept. The window has one row per batch."""
        prior_count = F.expr(
            "sum(n_items) OVER (ORDER BY batch_no) - n_items" if is_numbered else "0"
        )
        is_accepted = (prior_count < self.threshold - total) | F.col(
            "batch_no"
        ).eqNullSafe(last_batch_no)
        return (
            lines_df.groupBy("batch_no")
            .agg(
                F.expr("sum(if(item IS NULL, 0, freq)) AS n_items"),
                F.sum("freq").alias("n_lines"),
            )
            .withColumn("gets_in", is_accepted)
            .selectExpr(
                "min(batch_no) AS first_no",
                "max(batch_no) FILTER (WHERE gets_in) AS last_no",
                "sum(if(gets_in, n_items, 0)) AS n_items",
                "sum(if(gets_in, n_lines - n_items, 0)) AS n_unreadable",
                "any(NOT gets_in) AS any_refused",
            )
            .first()
        )


class StreamFrequencyReport(StreamPrefix):
    """Reports exact and sketch-estimated statistics for a stream prefix.

    The sketch is linear, so building it from the stored counts gives the same counters as
    updating it item by item, and all statistics cover exactly the same batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        spec: SketchSpec,
        interval: Interval,
        k: int,
        threshold: int = DEFAULT_THRESHOLD,
    ):
        require_positive(k=k)
        super().__init__(
            spark,
            state_dir,
            threshold,
            sketch=spec.to_dict(),
            interval=astuple(interval),
        )
        self.spec = spec
        self.interval = interval
        self.k = k

    def report(self) -> DataFrame:
        """Return ``(n_items, n_in_range, n_distinct, avg_rel_err, f2, f2_est)``."""
        return frequency_report(
            self._counts.read(), self.spec, self.interval, self.k, "freq"
        )

    def listing(self) -> DataFrame:
        """Return ``(position, item, freq, est_freq)`` for the top items; empty if ``k > 20``."""
        in_range_df = filter_interval(self._counts.read(), self.interval)
        freqs_df = materialize(item_frequencies(in_range_df, "freq")).rows
        return top_k_listing(
            freqs_df, count_sketch(freqs_df, self.spec, "freq"), self.k
        )
