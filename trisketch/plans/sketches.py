"""Jobs that build, query and evaluate count sketches. The input is ``item_feed`` unless noted."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.interval import Interval
from trisketch.functions.parsing import floor_to_item
from trisketch.functions.sketch_spec import SketchSpec
from trisketch.operators import (
    frequency,
    ranges,
    sketch,
    sketch_accuracy,
    sketch_algebra,
)
from trisketch.plans.defaults import INTERVAL, SEED, SKETCH, TOP_K, resolve_output_dir
from trisketch.sources.scratch import materialize
from trisketch.sources.tables import load_table
from trisketch.stores.sketches import SketchStore


def sketch_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one signed counter update per item occurrence and sketch row."""
    items = load_table(spark, data_dir, "item_feed").select("seq_no", "item")
    return sketch.sketch_updates(items, SKETCH)


def count_sketch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a count sketch of all items, save it with its parameters, and return its counters."""
    store = SketchStore(spark, resolve_output_dir(spark, output_dir))
    store.save(sketch.count_sketch(load_table(spark, data_dir, "item_feed"), SKETCH))
    return store.load().cells


def merge_daily_sketches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save one sketch per day, then merge the saved sketches over a rolling three-day window."""
    store = SketchStore(spark, resolve_output_dir(spark, output_dir))
    store.save(
        sketch.count_sketch(_load_dated_items(spark, data_dir), SKETCH, by=["sent_on"])
    )
    return sketch_algebra.rolling_sketches(store.load(), days=3).cells


def estimate_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the item frequency for each point query in ``item_probes``."""
    item_sketch = sketch.count_sketch(load_table(spark, data_dir, "item_feed"), SKETCH)
    return sketch.estimate_frequencies(
        item_sketch, load_table(spark, data_dir, "item_probes")
    )


def frequency_estimates_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate all item frequencies with a sketch sized for an error of 2% of their L2 norm."""
    spec = SketchSpec.for_error(
        error=0.02, failure=1e-4, max_counters=1_000_000, seed=SEED
    )
    return sketch_accuracy.true_and_estimated_frequencies(
        load_table(spark, data_dir, "item_feed"), spec
    )


def sketch_with_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net and estimated ``item_tallies`` frequencies. Negative weights are retractions."""
    tallies = load_table(spark, data_dir, "item_tallies")
    freqs = sketch_accuracy.true_and_estimated_frequencies(
        tallies, SKETCH, weight="weight"
    )
    return freqs.withColumnRenamed("freq", "net_freq")


def learned_frequency_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate item frequencies after the first day with a learned sketch.

    The first day's 100 most frequent items are counted exactly and excluded from the sketch.
    """
    return sketch_algebra.learned_frequency_sketch(
        _load_dated_items(spark, data_dir), SKETCH, 100
    )


def f2_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the normalized second moment (F2) within ``INTERVAL`` without per-item counts."""
    items = frequency.filter_interval(
        load_table(spark, data_dir, "item_feed"), INTERVAL
    )
    occurrences = items.selectExpr("item", "1 AS n_in_range")
    return sketch.f2_estimate(
        sketch.count_sketch(occurrences, SKETCH, totals=["n_in_range"])
    )


def top_k_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sketch's per-item and mean relative error for the 100 most frequent items."""
    errors = materialize(
        sketch_accuracy.top_k_errors(
            *_load_frequencies_and_sketch(spark, data_dir), 100
        )
    )
    mean_error = sketch_accuracy.top_k_mean_error(errors.rows)
    return errors.rows.withColumn("avg_rel_err", mean_error.scalar())


def top_k_mean_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sketch's mean relative error for the 10 most frequent items."""
    errors = sketch_accuracy.top_k_errors(
        *_load_frequencies_and_sketch(spark, data_dir), TOP_K
    )
    return sketch_accuracy.top_k_mean_error(errors)


def top_k_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 10 most frequent items, with their exact and estimated frequencies."""
    return sketch_accuracy.top_k_listing(
        *_load_frequencies_and_sketch(spark, data_dir), TOP_K
    )


def frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report occurrence and distinct counts, exact and estimated F2, and the mean top-k error."""
    items = load_table(spark, data_dir, "item_feed")
    return sketch_accuracy.frequency_report(items, SKETCH, INTERVAL, TOP_K)


def weighted_frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the frequency report for ``item_tallies`` rows with a positive weight.

    Weights can be in the billions.
    """
    tallies = load_table(spark, data_dir, "item_tallies").filter("weight > 0")
    return sketch_accuracy.frequency_report(
        tallies, SKETCH, INTERVAL, TOP_K, weight="weight"
    )


def event_value_frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the frequency report for ``floor(events.value)`` using a sketch of width 32."""
    events = load_table(spark, data_dir, "events")
    items = events.select(floor_to_item(F.col("value")).alias("item"))
    narrow_spec = replace(SKETCH, width=32)
    return sketch_accuracy.frequency_report(items, narrow_spec, Interval(5, 150), TOP_K)


def interval_frequency_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and the exact and estimated F2 for each interval in ``item_ranges``."""
    return ranges.interval_frequency_reports(
        load_table(spark, data_dir, "item_feed"),
        load_table(spark, data_dir, "item_ranges"),
        SKETCH,
    )


def second_moment_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact and estimated second moment per feed as a measure of skew."""
    freqs = frequency.item_frequencies(
        load_table(spark, data_dir, "item_feed"), by=["feed"]
    )
    return sketch_accuracy.second_moments(freqs, SKETCH, ["feed"])


def sketch_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure accuracy across 20 depth and width combinations to help size a sketch."""
    items = load_table(spark, data_dir, "item_feed")
    return sketch_accuracy.sketch_size_sweep(
        items, SKETCH, (32, 256, 1024, 4096), TOP_K
    )


def sketch_error_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate errors by order of magnitude of frequency to show where the sketch is reliable."""
    items = load_table(spark, data_dir, "item_feed")
    return sketch_accuracy.sketch_error_by_frequency(items, SKETCH)


def feed_join_size_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact and estimated join size for each pair of feeds joined on ``item``."""
    items = load_table(spark, data_dir, "item_feed")
    return sketch_algebra.join_size_estimates(items, SKETCH, "feed")


def top_frequency_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 10 largest frequency changes, with estimates from sketch differences."""
    return sketch_algebra.top_frequency_changes(
        _load_dated_items(spark, data_dir), SKETCH, TOP_K
    )


def _load_dated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency.with_day(load_table(spark, data_dir, "item_feed"))


def _load_frequencies_and_sketch(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, sketch.CountSketch]:
    freqs = materialize(
        frequency.item_frequencies(load_table(spark, data_dir, "item_feed"))
    ).rows
    return freqs, sketch.count_sketch(freqs, SKETCH, weight="freq")
