"""End-to-end entry points for user-supplied files and sockets, called by the CLI.

Hash functions are generated from ``seed``. They are linear modulo ``prime``, or use all 64 bits if
``prime`` is ``None``. Parameters are validated before any input is read.
"""

from pyspark.sql import DataFrame, SparkSession

from trisketch import settings
from trisketch.errors import require_positive
from trisketch.functions.hashing import DEFAULT_PRIME, draw_hashes
from trisketch.functions.interval import Interval
from trisketch.functions.sketch_spec import SketchSpec
from trisketch.operators import estimates
from trisketch.operators.shuffling import with_random_position
from trisketch.sources.edge_files import read_edges, read_lines, write_lines
from trisketch.sources.line_streams import read_file_stream, read_socket_stream
from trisketch.sources.paths import SharedPath
from trisketch.sources.scratch import scratch_path
from trisketch.streaming.prefix import DEFAULT_THRESHOLD, StreamFrequencyReport

DEFAULT_SEED = 42
LIVE_BATCH_INTERVAL = "1 second"


def compare_triangle_estimators(
    spark: SparkSession,
    colors: int,
    repetitions: int,
    path: str,
    seed: int = DEFAULT_SEED,
    prime: int | None = DEFAULT_PRIME,
) -> DataFrame:
    """Return the median node-coloring and partition estimates for the edges at ``path``."""
    estimates.validate_report_options(colors, repetitions)
    colorings = draw_hashes(repetitions, seed, prime)
    return estimates.compare_triangle_estimators(
        read_edges(spark, path), colors, colorings, seed
    )


def triangle_report(
    spark: SparkSession,
    colors: int,
    repetitions: int,
    mode: str,
    path: str,
    seed: int = DEFAULT_SEED,
    prime: int | None = DEFAULT_PRIME,
) -> DataFrame:
    """Return the ``approx`` or ``exact`` triangle count for the edges in a file or directory."""
    estimates.validate_report_options(colors, repetitions, mode)
    colorings = draw_hashes(repetitions, seed, prime)
    return estimates.triangle_report(read_edges(spark, path), colors, colorings, mode)


def shuffle_file(
    spark: SparkSession, source: str, target: str, seed: int = DEFAULT_SEED
) -> None:
    """Write the raw lines from ``source`` in random order to the new directory ``target``."""
    if SharedPath(spark, target).exists():
        raise FileExistsError(f"{target} exists already")
    write_lines(
        with_random_position(read_lines(spark, source).select("line"), seed),
        target,
        "position",
    )


def folder_frequency_report(
    spark: SparkSession,
    folder: str,
    spec: SketchSpec,
    interval: Interval,
    k: int,
    *,
    threshold: int = DEFAULT_THRESHOLD,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> StreamFrequencyReport:
    """Consume the text files in ``folder`` until ``threshold`` items are read or no files remain.

    If ``follow`` is true, wait for new files instead of stopping. If ``state_dir`` is set, a later
    call resumes where this one stopped. The returned job exposes ``report()`` and ``listing()``.
    """
    require_positive(threshold=threshold)
    # Each line is at least two bytes, so a multi-file batch has at most threshold / 2 items.
    lines = read_file_stream(
        spark, folder, files_per_batch, min(threshold, settings.max_batch_bytes(spark))
    )
    job = StreamFrequencyReport(
        spark, _resolve_state_dir(spark, state_dir), spec, interval, k, threshold
    )
    job.run(lines, LIVE_BATCH_INTERVAL if follow else None)
    return job


def socket_frequency_report(
    spark: SparkSession,
    host: str,
    port: int,
    spec: SketchSpec,
    interval: Interval,
    k: int,
    *,
    threshold: int = DEFAULT_THRESHOLD,
    state_dir: str | None = None,
) -> StreamFrequencyReport:
    """Consume a text socket in one-second micro-batches until ``threshold`` items are received.

    Spark does not report when the sender disconnects, so a shorter stream must be interrupted.
    Items ingested up to that point persist in ``state_dir``, and a later call adds to that state.
    """
    lines = read_socket_stream(spark, host, port)
    job = StreamFrequencyReport(
        spark, _resolve_state_dir(spark, state_dir), spec, interval, k, threshold
    )
    job.run_unreplayable(lines, LIVE_BATCH_INTERVAL)
    return job


def _resolve_state_dir(spark: SparkSession, state_dir: str | None) -> str:
    return state_dir or str(scratch_path(spark, "state"))
