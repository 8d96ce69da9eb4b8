"""Jobs that compute item frequency statistics on ``item_feed`` without a count sketch."""

from pyspark.sql import DataFrame, SparkSession

from trisketch.operators import cardinality, frequency, ranges
from trisketch.operators import heavy_intervals as heavy
from trisketch.plans.defaults import INTERVAL, TOP_K
from trisketch.sources.scratch import materialize
from trisketch.sources.tables import load_table


def filter_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose item falls within ``INTERVAL``."""
    items = load_table(spark, data_dir, "item_feed").select("seq_no", "item")
    return frequency.filter_interval(items, INTERVAL)


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item occurrences, both overall and within ``INTERVAL``."""
    return frequency.item_counts(load_table(spark, data_dir, "item_feed"), INTERVAL)


def item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact frequency of each item."""
    return frequency.item_frequencies(load_table(spark, data_dir, "item_feed"))


def distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct items within ``INTERVAL``."""
    return frequency.distinct_items(filter_interval(spark, data_dir))


def f2_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normalized second moment (F2), or collision probability, within ``INTERVAL``."""
    return frequency.f2_exact(
        frequency.item_frequencies(filter_interval(spark, data_dir))
    )


def kth_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum frequency among the top 10 items."""
    return frequency.kth_frequency(item_frequencies(spark, data_dir), TOP_K)


def top_k_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent items, including ties."""
    return frequency.top_k_with_ties(item_frequencies(spark, data_dir), TOP_K)


def top_items_by_feed_and_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent items per feed and day, including ties."""
    items = frequency.with_day(load_table(spark, data_dir, "item_feed"))
    return frequency.top_items_per_group(items, TOP_K, ["feed", "sent_on"])


def frequency_skew_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power-law exponent per feed. Feeds with less skew need wider sketches."""
    freqs = frequency.item_frequencies(
        load_table(spark, data_dir, "item_feed"), by=["feed"]
    )
    return frequency.frequency_skew_fit(freqs, ["feed"])


def distinct_items_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct item counts per feed from fixed-size summaries."""
    items = frequency.with_day(load_table(spark, data_dir, "item_feed"))
    return cardinality.distinct_items_estimate(items, ["feed"])


def interval_count_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of occurrences in each interval of ``item_ranges``.

    The estimates come from a quantile summary built independently of the intervals.
    """
    summary = materialize(
        ranges.quantile_summary(load_table(spark, data_dir, "item_feed"))
    )
    return ranges.interval_count_estimates(
        summary.rows, load_table(spark, data_dir, "item_ranges")
    )


def heavy_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's narrowest item ranges that account for at least 1% of its occurrences."""
    return heavy.heavy_intervals(
        load_table(spark, data_dir, "item_feed"), one_in=100, by="feed"
    )
