"""Test count sketches on hand-checked input and the guarantees of the approximate jobs."""

import math
import random
from collections import Counter

import pytest

from tests.helpers import (
    MAX_LONG,
    MIN_LONG,
    get_executed_plan,
    create_items_df,
    rows,
    read_table_rows,
)
from trisketch.errors import SettingsMismatch
from trisketch.functions.hashing import LinearHash
from trisketch.functions.interval import Interval
from trisketch.functions.sketch_spec import SketchSpec
from trisketch.operators import frequency, ranges, sketch_accuracy
from trisketch.operators.cardinality import distinct_items_estimate
from trisketch.operators.sketch import (
    count_sketch,
    estimate_frequencies,
    merge_sketches,
)
from trisketch.plans.catalog import JOBS
from trisketch.sources.tables import SCHEMAS, create_summary_table

ITEMS = [1, 1, 2, 9, 3, 1, 2, 3, 0, 4, 1, 2, 3, 5, 7, None]
ONE_TO_FIVE = Interval(1, 5)
HASHES = (LinearHash(1, 0), LinearHash(4096, 0), LinearHash(2048, 1))


def small_spec(depth=3):
    return SketchSpec(3, HASHES[:depth], HASHES[:depth])


@pytest.fixture
def in_range(spark):
    return frequency.filter_interval(create_items_df(spark, ITEMS), ONE_TO_FIVE)


def test_count_sketch_counters(in_range):
    cells = rows(count_sketch(in_range, small_spec()).cells)
    assert [counter for *_, counter in cells] == [3, 3, -2, -1, -1, 2, 4, 2, 2]


@pytest.mark.parametrize(
    "depth, estimates, mean_error, squares",
    [(3, [3, 2, 2, -2, -2], 11 / 36, 22), (2, [2, 0.5, 2.5, -2.5, -0.5], 0.5, 14)],
)
def test_estimates_for_odd_and_even_depth(
    spark, in_range, depth, estimates, mean_error, squares
):
    spec = small_spec(depth)
    queries_df = create_items_df(spark, [1, 2, 3, 4, 5, None])
    result = rows(estimate_frequencies(count_sketch(in_range, spec), queries_df))
    assert [estimate for _, estimate in result] == [*estimates, None]
    report_df = sketch_accuracy.frequency_report(
        create_items_df(spark, ITEMS), spec, ONE_TO_FIVE, k=2
    )
    assert rows(report_df) == [
        pytest.approx((15, 12, 5, mean_error, 36 / 144, squares / 144))
    ]


def test_top_k_listing_includes_ties_and_is_empty_for_large_k(in_range):
    freqs_df = frequency.item_frequencies(in_range)
    sketch = count_sketch(in_range, small_spec())
    top_rows = sketch_accuracy.top_k_listing(freqs_df, sketch, k=2).collect()
    assert list(map(tuple, top_rows)) == [
        (1, 1, 4, 3.0),
        (2, 2, 3, 2.0),
        (3, 3, 3, 2.0),
    ]
    assert sketch_accuracy.top_k_listing(freqs_df, sketch, k=20).count() == 5
    assert sketch_accuracy.top_k_listing(freqs_df, sketch, k=21).count() == 0
    with pytest.raises(ValueError):
        frequency.top_k_with_ties(freqs_df, 0)


@pytest.mark.parametrize("prime", [None, 8191, 2**31 - 1])
def test_sketches_are_additive_and_exact_for_single_item(spark, prime):
    spec = SketchSpec.seeded(4, 16, seed=3, prime=prime)
    left_df = create_items_df(spark, range(-50, 90))
    right_df = create_items_df(spark, [MIN_LONG] * 30)
    merged = merge_sketches(count_sketch(left_df, spec), count_sketch(right_df, spec))
    assert rows(merged.cells) == rows(count_sketch(left_df.union(right_df), spec).cells)
    assert rows(sketch_accuracy.true_and_estimated_frequencies(right_df, spec)) == [
        (MIN_LONG, 30, 30.0)
    ]


def test_merging_sketches_with_different_specs_raises(in_range):
    with pytest.raises(SettingsMismatch):
        merge_sketches(
            count_sketch(in_range, small_spec(2)), count_sketch(in_range, small_spec(3))
        )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_executed_plan(JOBS["f2_exact"](spark, sample_dir))
    assert "GreaterThanOrEqual(item,1), LessThanOrEqual(item,1000000000000)" in plan
    assert "ReadSchema: struct<item:bigint>" in plan


def test_point_queries_do_not_shuffle(spark, sample_dir):
    assert "hashpartitioning" not in get_executed_plan(
        JOBS["estimate_frequencies"](spark, sample_dir)
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_sketch_meets_target_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = Counter(item for (item,) in read_table_rows(data_dir, "item_feed", "item"))
    del exact[None]
    result = rows(JOBS["frequency_estimates_to_target"](spark, data_dir))
    assert [row[:2] for row in result] == sorted(exact.items())
    tolerance = 0.02 * math.hypot(*exact.values())
    assert (
        sum(abs(estimate - freq) > tolerance for _, freq, estimate in result)
        <= len(exact) // 1000
    )


def test_distinct_estimates_per_feed_and_day(spark, odd_dir):
    feed_rows = read_table_rows(odd_dir, "item_feed", "feed", "sent_at", "item")
    feed_rows = [
        (name, sent_at.date(), item)
        for name, sent_at, item in feed_rows
        if sent_at and item is not None
    ]
    result = rows(JOBS["distinct_items_estimate"](spark, odd_dir))
    assert [row[:2] for row in result] == sorted({row[:2] for row in feed_rows})
    for name, day, n_items, daily_distinct, cumulative_distinct in result:
        items = [row[2] for row in feed_rows if row[:2] == (name, day)]
        items_to_date = {
            row[2] for row in feed_rows if row[0] == name and row[1] <= day
        }
        assert (n_items, daily_distinct, cumulative_distinct) == (
            len(items),
            len(set(items)),
            len(items_to_date),
        )


def test_large_distinct_estimates_are_accurate_and_ignore_duplicates_and_partitioning(
    spark,
):
    items_df = spark.range(600_000).selectExpr(
        "id div 200000 AS sent_on", "id % 500000 * 8191 item"
    )
    result = rows(distinct_items_estimate(items_df, []).drop("n_items"))
    exact = [(0, 200_000, 200_000), (1, 200_000, 400_000), (2, 200_000, 500_000)]
    assert result == [pytest.approx(row, rel=0.05) for row in exact]
    for variant_df in (items_df.union(items_df).repartition(13), items_df.coalesce(1)):
        assert rows(distinct_items_estimate(variant_df, []).drop("n_items")) == result


def test_range_join_on_all_magnitudes(spark):
    rng = random.Random(5)
    values = [
        rng.choice([-1, 1]) * rng.getrandbits(rng.randrange(1, 64)) for _ in range(300)
    ]
    values += [MIN_LONG, MAX_LONG, -1, 0, 255, 256]
    intervals = [(i, *rng.sample(values, 2)) for i in range(200)]
    intervals += [
        (200 + i, lo, min(lo + 2 ** (i % 64), MAX_LONG)) for i, lo in enumerate(values)
    ]
    ranges_df = create_summary_table(spark, intervals, SCHEMAS["item_ranges"])
    assert rows(
        ranges.join_ranges(create_items_df(spark, values), ranges_df)
    ) == sorted(
        (i, item) for i, lo, hi in intervals for item in values if lo <= item <= hi
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_interval_counts_are_within_half_a_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    items = [
        item
        for (item,) in read_table_rows(data_dir, "item_feed", "item")
        if item is not None
    ]
    intervals = sorted(read_table_rows(data_dir, "item_ranges", "range_id", "lo", "hi"))
    result = rows(JOBS["interval_count_estimates"](spark, data_dir))
    assert [row[0] for row in result] == [interval[0] for interval in intervals]
    for (_, lo, hi), (_, estimate) in zip(intervals, result):
        if lo is None or hi is None or lo > hi:
            assert estimate == 0
        else:
            exact = sum(lo <= item <= hi for item in items)
            assert 0 <= estimate <= len(items)
            assert abs(estimate - exact) <= math.ceil(len(items) / 200)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("frequency_estimates_to_target", []),
        ("distinct_items_estimate", []),
        ("stream_heavy_hitters", []),
        ("shuffle_edges", []),
        ("shuffle_edge_files", []),
        ("triangle_estimate_seeded", [(0, 0)]),
        ("triangle_estimate_as_stored", [(0, 0, 0, 0)]),
        ("mean_clustering_estimate", [(0, None)]),
    ],
)
def test_randomized_jobs_on_empty_tables(spark, empty_dir, name, expected):
    assert rows(JOBS[name](spark, empty_dir)) == expected
