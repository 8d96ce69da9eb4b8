"""Jobs that process a stored table as a stream and return the final result.

If ``state_dir`` is set, a job persists its state there. A rerun resumes from that state and
processes the files or batches added since. Otherwise, the job starts fresh in a scratch directory.
"""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from trisketch.plans.defaults import (
    COLORINGS,
    INTERVAL,
    MIN_DELIVERIES,
    SKETCH,
    TOP_K,
    resolve_output_dir,
)
from trisketch.sources.replay import replay_in_order, replay_in_chunks, stream_table
from trisketch.sources.tables import load_table
from trisketch.streaming.aggregates import (
    RunningCounts,
    RunningFrequencies,
    RunningSketch,
)
from trisketch.streaming.bursts import BurstAlerts
from trisketch.streaming.heavy_hitters import HeavyHitters
from trisketch.streaming.hourly import HourlySecondMoment
from trisketch.streaming.ingest import ItemIngest
from trisketch.streaming.job import StreamJob
from trisketch.streaming.prefix import StreamFrequencyReport, StreamPrefix
from trisketch.streaming.progress import StreamProgress
from trisketch.streaming.redeliveries import DeduplicatedFrequencies
from trisketch.streaming.triangles import RunningTriangleCount, RunningTriangleEstimate


def read_item_stream(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Ingest ``item_lines`` into a typed table and quarantine malformed lines."""
    job = ItemIngest(spark, resolve_output_dir(spark, state_dir))
    job.run(stream_table(spark, data_dir, "item_lines"))
    return job.items()


def stream_prefix(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Ingest whole batches of ``item_lines`` until the item count reaches half the line count."""
    half_line_count = (load_table(spark, data_dir, "item_lines").count() + 1) // 2
    job = StreamPrefix(
        spark, resolve_output_dir(spark, state_dir), threshold=max(half_line_count, 1)
    )
    job.backfill(_deliver_item_lines(job, data_dir))
    return job.counts()


def stream_frequency_report(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Build the frequency report for ``item_lines``, stopping once 10 million items are read."""
    job = StreamFrequencyReport(
        spark, resolve_output_dir(spark, state_dir), SKETCH, INTERVAL, TOP_K
    )
    job.backfill(_deliver_item_lines(job, data_dir))
    return job.report()


def stream_top_k_listing(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Rank the 20 most frequent items, with their exact and estimated frequencies.

    Uses the same stream prefix as :func:`stream_frequency_report`.
    """
    job = StreamFrequencyReport(
        spark, resolve_output_dir(spark, state_dir), SKETCH, INTERVAL, k=20
    )
    job.backfill(_deliver_item_lines(job, data_dir))
    return job.listing()


def stream_progress_after_restart(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return running statistics per batch of ``item_lines``, restarting the job mid-stream."""
    initial_job = StreamProgress(
        spark, resolve_output_dir(spark, state_dir), SKETCH, INTERVAL
    )
    initial_job.backfill(
        islice(_deliver_item_lines(initial_job, data_dir), MIN_DELIVERIES - 1)
    )
    resumed_job = StreamProgress(spark, initial_job.state_dir, SKETCH, INTERVAL)
    resumed_job.backfill(_deliver_item_lines(resumed_job, data_dir, at_least=1))
    return resumed_job.progress()


def stream_item_counts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Maintain running item counts for ``item_feed``, both overall and within ``INTERVAL``."""
    job = RunningCounts(spark, resolve_output_dir(spark, state_dir), INTERVAL)
    job.run(stream_table(spark, data_dir, "item_feed"))
    return job.counts()


def stream_frequencies(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Maintain a table of exact frequencies within ``INTERVAL``, upserting on each batch."""
    job = RunningFrequencies(spark, resolve_output_dir(spark, state_dir), INTERVAL)
    job.run(stream_table(spark, data_dir, "item_feed"))
    return job.frequencies()


def stream_frequencies_without_redeliveries(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Compute exact frequencies, deduplicating redelivered rows by ``seq_no``."""
    job = DeduplicatedFrequencies(spark, resolve_output_dir(spark, state_dir))
    job.run(stream_table(spark, data_dir, "item_feed"))
    return job.frequencies()


def stream_count_sketch(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Maintain a count sketch of the items within ``INTERVAL`` using fixed-size state."""
    job = RunningSketch(spark, resolve_output_dir(spark, state_dir), SKETCH, INTERVAL)
    job.run(stream_table(spark, data_dir, "item_feed"))
    return job.sketch().cells


def stream_hourly_second_moment(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Estimate the hourly second moment to reveal bursts. Late rows update their hourly window."""
    job = HourlySecondMoment(spark, resolve_output_dir(spark, state_dir), SKETCH)
    job.run(stream_table(spark, data_dir, "item_feed"))
    return job.moments()


def stream_heavy_hitters(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Find the items that account for at least 1/200 of the stream, using 2,000 counters."""
    job = HeavyHitters(spark, resolve_output_dir(spark, state_dir), capacity=2000)
    job.run(stream_table(spark, data_dir, "item_feed"))
    return job.frequent(one_in=200)


def stream_burst_alerts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Flag items whose hourly rate reaches five times their rate over the preceding day.

    Late-arriving rows are included.
    """
    job = BurstAlerts(spark, resolve_output_dir(spark, state_dir))
    job.run(stream_table(spark, data_dir, "item_feed"))
    return job.alerts()


def stream_triangle_count(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Incrementally update the exact triangle count for each batch of ``graph_edges``."""
    job = RunningTriangleCount(spark, resolve_output_dir(spark, state_dir))
    inbox_dir = f"{job.state_dir}/inbox"
    job.backfill(
        replay_in_chunks(spark, data_dir, "graph_edges", inbox_dir, MIN_DELIVERIES)
    )
    return job.count()


def stream_triangle_estimate(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Update three triangle estimates from ``edge_changes``, storing only the sampled edges."""
    job = RunningTriangleEstimate(
        spark, resolve_output_dir(spark, state_dir), 8, COLORINGS[:3]
    )
    job.start_from(load_table(spark, data_dir, "graph_edges"))
    job.run(stream_table(spark, data_dir, "edge_changes"))
    return job.estimates()


def _deliver_item_lines(
    job: StreamJob, data_dir: str, at_least: int = MIN_DELIVERIES
) -> Iterator[DataFrame]:
    inbox_dir = f"{job.state_dir}/inbox"
    return replay_in_order(job.spark, data_dir, "item_lines", inbox_dir, at_least)
