"""Batch numbering and order validation for text streams.

A stream may include producer-assigned batch numbers in ``batch_no``. They must be non-decreasing
across micro-batches, but a micro-batch may contain several batches and a batch may span
micro-batches. Without that column, each micro-batch is treated as one batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.errors import BatchOutOfOrder


def has_batch_numbers(lines_df: DataFrame) -> bool:
    """Return whether the input has a ``batch_no`` column."""
    return "batch_no" in lines_df.columns


def with_batch_numbers(lines_df: DataFrame, default_batch_no: int) -> DataFrame:
    """Return ``(batch_no, line)``, using ``default_batch_no`` if the input has no batch numbers."""
    batch_no = (
        F.col("batch_no") if has_batch_numbers(lines_df) else F.lit(default_batch_no)
    )
    return lines_df.select(batch_no.cast("bigint").alias("batch_no"), "line")


def validate_batch_order(last_committed: int | None, first_incoming: int) -> None:
    """Reject out-of-order batches, which could invalidate results that are already committed."""
    if last_committed is not None and first_incoming < last_committed:
        raise BatchOutOfOrder(
            f"batch {first_incoming} arrived after batch {last_committed}"
        )
