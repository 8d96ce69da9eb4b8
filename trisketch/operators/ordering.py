"""Row numbering and ranking without moving a whole table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trisketch.errors import require_positive
from trisketch.operators.skew import lookup_join
from trisketch.sources.scratch import materialize


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` per ``by`` group, sorted by ``order_by``. Keys must be non-null."""
    return with_position_presorted(
        df.repartitionByRange(*by, *order_by).sortWithinPartitions(*by, *order_by), by
    )


def with_position_presorted(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Like :func:`with_position`, for rows already sorted across and within partitions.

    Rows are numbered within each partition. Only the partition sizes, one row per task, go through
    a window to compute offsets. The sorted rows are materialized first, because range boundaries
    are sampled and must not change between the two reads.
    """
    index_cols = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    indexed = materialize(df.withColumns(index_cols)).rows
    offset_window = Window.partitionBy(*by).orderBy("_range")
    offsets = materialize(
        indexed.groupBy(*by, "_range")
        .agg(F.count("*").alias("size"), F.max("_row").alias("last_row"))
        .select(
            *by,
            "_range",
            (F.sum("size").over(offset_window) - F.col("last_row")).alias("_offset"),
        )
    )
    return lookup_join(
        indexed, offsets.rows, [*by, "_range"], table_rows=offsets.count
    ).select(*df.columns, F.expr("_row + _offset AS position"))


def kth_largest(df: DataFrame, value_col: str, k: int) -> DataFrame:
    """Return one row with ``kth``: the k-th largest value, or the minimum if there are fewer."""
    require_positive(k=k)
    return (
        df.select(value_col)
        .orderBy(F.desc(value_col))
        .limit(k)
        .agg(F.min(value_col).alias("kth"))
    )


def top_rows_with_ties(df: DataFrame, value_col: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``value_col``, including ties, with the threshold as ``kth``.

    Each task contributes only its local top ``k`` to the threshold; tied rows stay distributed.
    """
    return df.withColumn("kth", kth_largest(df, value_col, k).scalar()).filter(
        f"{value_col} >= kth"
    )


def value_ranks(df: DataFrame, count_col: str, by: Sequence[str]) -> DataFrame:
    """For each group and distinct value of ``count_col``, count the rows with that value (``ties``)
    and the rows with a larger value (``ahead``).

    Counts that sum to ``n`` have at most ``sqrt(2n)`` distinct values, so the window stays small
    even if one group holds most of the table.
    """
    rank_window = Window.partitionBy(*by).orderBy(F.desc(count_col))
    return (
        df.groupBy(*by, count_col)
        .agg(F.count("*").alias("ties"))
        .withColumn("ahead", F.sum("ties").over(rank_window) - F.col("ties"))
    )


def top_per_group(
    df: DataFrame, count_col: str, k: int, by: Sequence[str]
) -> DataFrame:
    """Return the rows in each group whose ``rank`` by descending ``count_col`` is at most ``k``."""
    require_positive(k=k)
    ranks = materialize(
        value_ranks(df, count_col, by)
        .filter(f"ahead < {k}")
        .selectExpr(*by, count_col, "int(ahead + 1) AS rank")
    )
    return lookup_join(df, ranks.rows, [*by, count_col], table_rows=ranks.count)
