"""Approximate distinct counts using fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A high-volume day has one sketch per task. They are merged in two stages, with this final fan-in.
_FAN_IN = 256


def distinct_items_estimate(
    items: DataFrame, by: Sequence[str], day_col: str = "sent_on", precision: int = 14
) -> DataFrame:
    """Estimate daily and cumulative distinct item counts.

    Returns ``(*by, <day_col>, n_items, distinct_est, running_distinct_est)``.

    Each day is summarized by a theta sketch, the ``2 ** precision`` smallest hashes of its items;
    the default has a standard error of 0.8%. Unlike Spark's HyperLogLog sketch, it depends only on
    the set of items, so duplicating or reordering rows does not change the estimates.
    """
    running_window = Window.partitionBy(*by).orderBy(day_col)
    return (
        items.filter("item IS NOT NULL")
        .withColumn("tier", F.spark_partition_id() % _FAN_IN)
        .groupBy(*by, day_col, "tier")
        .agg(
            F.count("*").alias("n"),
            F.theta_sketch_agg("item", precision).alias("sketch"),
        )
        .groupBy(*by, day_col)
        .agg(
            F.sum("n").alias("n_items"),
            F.theta_union_agg("sketch", precision).alias("sketch"),
        )
        .withColumn(
            "running", F.theta_union_agg("sketch", precision).over(running_window)
        )
        .select(
            *by,
            day_col,
            "n_items",
            F.theta_sketch_estimate("sketch").alias("distinct_est"),
            F.theta_sketch_estimate("running").alias("running_distinct_est"),
        )
    )
