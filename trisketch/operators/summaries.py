"""Helpers for combining separately computed aggregates into one report."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_summaries(*summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge summaries, each with at most one row per ``by`` group, into one wide row per group.

    Using a union and an aggregation avoids a join and lets Spark compute the inputs concurrently.
    """
    combined_df = union_by_name(*summaries)
    agg_exprs = [
        F.expr(f"max({name}) AS {name}")
        for name in combined_df.columns
        if name not in by
    ]
    return combined_df.groupBy(*by).agg(*agg_exprs)
