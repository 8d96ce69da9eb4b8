"""Tests for the join and ordering operators that spread hot keys across tasks to avoid skew."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import configured, get_executed_plan, rows
from trisketch import settings
from trisketch.operators.ordering import (
    top_per_group,
    top_rows_with_ties,
    with_position,
)
from trisketch.operators.skew import lookup_join, repeat_rows

N = 30_000


@pytest.fixture(autouse=True)
def many_small_tasks(spark):
    conf = {
        settings.BROADCAST_ROWS: "100",
        settings.TASK_ROWS: "200",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, conf):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0."""
    return spark.range(N).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 5000, 1)) AS key"
    )


def largest_task_share(df):
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("first_key", [0, 1])
def test_salted_lookup_matches_plain_join(spark, skewed, how, first_key):
    lookup_df = spark.range(first_key, 3000).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(skewed, lookup_df, ["key"], how, table_rows=3000)
    assert rows(joined_df) == rows(skewed.join(lookup_df, "key", how))


def test_hot_key_is_spread_across_partitions(spark, skewed):
    lookup_df = spark.range(5000).toDF("key")
    assert largest_task_share(skewed.join(lookup_df.hint("merge"), "key")) > 0.5
    assert (
        largest_task_share(lookup_join(skewed, lookup_df, ["key"], table_rows=5000))
        < 0.25
    )


@pytest.mark.parametrize("on", [["key"], ["key", "other"]])
def test_null_keys_are_spread_across_partitions(spark, on):
    null_keys_df = spark.range(N).selectExpr(
        "id", "if(id % 10 = 0, id, NULL) key", "key other"
    )
    lookup_df = spark.range(N).selectExpr(
        *(f"id AS {name}" for name in on), "-id AS value"
    )
    joined_df = lookup_join(null_keys_df, lookup_df, on, "left", table_rows=N)
    assert largest_task_share(joined_df) < 0.25
    assert rows(joined_df) == rows(null_keys_df.join(lookup_df, on, "left"))


def test_lookup_table_is_broadcast_only_within_threshold(spark, skewed):
    def get_join_plan(n_rows):
        return get_executed_plan(
            lookup_join(
                skewed, spark.range(n_rows).toDF("key"), ["key"], table_rows=n_rows
            )
        )

    assert "SortMergeJoin" not in get_join_plan(100)
    assert "SortMergeJoin" in get_join_plan(101)


def test_repeat_rows_spreads_large_fanout_across_partitions(spark):
    repeat_counts = [1, 200, 201, N]
    repeated_df = repeat_rows(
        spark.range(1).select(F.explode(F.lit(repeat_counts)).alias("n")), "n", "copy"
    )
    assert rows(repeated_df) == [(n, copy) for n in repeat_counts for copy in range(n)]
    assert largest_task_share(repeated_df) < 2 / settings.parallelism(spark) + 0.05


def test_positions_match_row_number_when_group_spans_partitions(skewed):
    non_null_df = skewed.dropna()
    numbered_df = with_position(non_null_df, [F.desc("id")], by=["key"])
    row_number_expr = "bigint(row_number() OVER (PARTITION BY key ORDER BY id DESC))"
    assert rows(numbered_df) == rows(non_null_df.selectExpr("*", row_number_expr))


@pytest.mark.parametrize("k", [1, 3, 40, 1000])
def test_top_k_matches_window_rank(spark, k):
    scores_df = spark.range(200).selectExpr(
        "id", "id % 3 AS team", "int(sqrt(id)) AS score"
    )
    global_rank_df = scores_df.selectExpr(
        "id", "rank() OVER (ORDER BY score DESC) AS rank"
    )
    team_rank_df = scores_df.selectExpr(
        "id", "rank() OVER (PARTITION BY team ORDER BY score DESC) AS rank"
    )
    global_top_df = top_rows_with_ties(scores_df, "score", k).select("id")
    team_top_df = top_per_group(scores_df, "score", k, ["team"]).select("id", "rank")
    assert rows(global_top_df) == rows(
        global_rank_df.filter(f"rank <= {k}").select("id")
    )
    assert rows(team_top_df) == rows(team_rank_df.filter(f"rank <= {k}"))
