"""Exact frequencies and derived statistics for an integer ``item`` column.

Null items are ignored. The optional ``weight_col`` argument names a column of per-row occurrence
counts, so pre-aggregated input can be used in place of raw rows. Hot keys do not cause shuffle skew
because every aggregation is partially computed map-side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.functions.interval import Interval
from trisketch.functions.stats import normalized_moment, decimal_square
from trisketch.functions.utc import utc_date
from trisketch.operators.ordering import (
    kth_largest,
    top_per_group,
    top_rows_with_ties,
    value_ranks,
)
from trisketch.operators.skew import repeat_rows
from trisketch.sources.scratch import materialize


def filter_interval(items: DataFrame, interval: Interval) -> DataFrame:
    """Filter a batch or streaming DataFrame to rows whose item is in the interval."""
    return items.filter(interval.contains())


def with_day(
    items: DataFrame, time_col: str = "sent_at", day_col: str = "sent_on"
) -> DataFrame:
    """Add the UTC date of ``time_col`` as ``day_col``, dropping rows with a null item or timestamp."""
    return items.filter(f"item IS NOT NULL AND {time_col} IS NOT NULL").withColumn(
        day_col, utc_date(time_col)
    )


def item_counts(
    items: DataFrame, interval: Interval, weight_col: str | None = None
) -> DataFrame:
    """Return ``(n_items, n_in_range)``, the occurrence counts overall and within the interval."""
    occurrences = _occurrence_weight(weight_col)
    return items.agg(
        F.coalesce(F.sum(occurrences), F.lit(0)).alias("n_items"),
        F.coalesce(F.sum(F.when(interval.contains(), occurrences)), F.lit(0)).alias(
            "n_in_range"
        ),
    )


def item_frequencies(
    items: DataFrame, weight_col: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, item, freq)`` for batch or streaming input, ignoring rows with a null weight."""
    valid_items = items.filter(f"item IS NOT NULL AND {weight_col or 1} IS NOT NULL")
    freq = F.sum(weight_col) if weight_col else F.count("*")
    return valid_items.groupBy(*by, "item").agg(freq.alias("freq"))


def frequencies_in_interval(
    items: DataFrame,
    interval: Interval,
    weight_col: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return :func:`item_frequencies` within the interval, plus a null-item row that aggregates all
    out-of-range occurrences. Every group gets a row, even if all its items are null."""
    in_range_item = F.when(interval.contains(), F.col("item")).alias("item")
    return items.groupBy(*by, in_range_item).agg(
        F.sum(_occurrence_weight(weight_col)).alias("freq")
    )


def distinct_items(items: DataFrame) -> DataFrame:
    """Return the exact distinct item count as ``(n_distinct)``."""
    return items.agg(F.count_distinct("item").alias("n_distinct"))


def f2_exact(freqs: DataFrame) -> DataFrame:
    """Return ``(f2)``, the sum of squared frequencies over the squared total, or null if empty."""
    sums = freqs.agg(
        F.sum(decimal_square("freq")).alias("squares"), F.sum("freq").alias("total")
    )
    return sums.select(normalized_moment("squares", "total").alias("f2"))


def kth_frequency(freqs: DataFrame, k: int) -> DataFrame:
    """Return ``(kth_freq)``, the k-th largest frequency, or the smallest if fewer than k items exist."""
    return kth_largest(freqs, "freq", k).toDF("kth_freq")


def top_k_with_ties(freqs: DataFrame, k: int) -> DataFrame:
    """Return ``(item, freq, kth_freq)`` for the ``k`` most frequent items, including ties."""
    return top_rows_with_ties(freqs, "freq", k).withColumnRenamed("kth", "kth_freq")


def top_items_per_group(items: DataFrame, k: int, by: Sequence[str]) -> DataFrame:
    """Return ``(*by, item, freq, freq_rank)`` for the top ``k`` items per group, including ties."""
    freqs = materialize(item_frequencies(items, by=by)).rows
    return top_per_group(freqs, "freq", k, by).selectExpr(
        *by, "item", "freq", "rank AS freq_rank"
    )


def frequency_skew_fit(freqs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, n_distinct, exponent, intercept)`` from a least-squares fit of Zipf's law,
    ``ln(freq) = intercept - exponent * ln(rank)``, with one point per item.

    Items need no sorting because those with equal frequency occupy a known range of ranks.
    """
    points = repeat_rows(value_ranks(freqs, "freq", by), "ties", "tie").selectExpr(
        *by, "ln(ahead + tie + 1) AS x", "ln(freq) AS y"
    )
    is_uniform = "count(*) > 1 AND min(y) = max(y)"
    return points.groupBy(*by).agg(
        F.count("*").alias("n_distinct"),
        F.expr(f"if({is_uniform}, 0D, -regr_slope(y, x)) AS exponent"),
        F.expr("regr_intercept(y, x) AS intercept"),
    )


def _occurrence_weight(weight_col: str | None) -> Column:
    return F.expr(f"if(item IS NULL, 0, {weight_col or 1})")
