"""Tests for triangle search and the counts and estimates built on it."""

import math
import random
import statistics

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.brute_force import clique
from tests.helpers import (
    configured,
    create_edges_df,
    get_executed_plan,
    rows,
    read_table_rows,
)
from tests.odd_tables import EDGE_CASE_IDS
from trisketch.functions.hashing import LinearHash, draw_hashes
from trisketch.operators import coloring, estimates, triangles
from trisketch.operators.baskets import basket_triangles
from trisketch.operators.edges import edge_profile, simple_edges, split_edges
from trisketch.operators.split_estimate import triangle_estimate_as_stored
from trisketch.operators.triangle_search import find_triangles
from trisketch.plans import triangle_estimates
from trisketch.sources.tables import load_table, create_summary_table

PARITY = LinearHash(1, 0)
K6 = clique(range(6))

graphs = st.lists(
    st.tuples(*[st.sampled_from([*EDGE_CASE_IDS, None])] * 2), max_size=60
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(edge_lists=st.lists(graphs, min_size=20, max_size=20))
def test_finds_each_triangle_once_per_group(spark, edge_lists):
    edges = [(key, *edge) for key, graph in enumerate(edge_lists) for edge in graph]
    triangles_df = find_triangles(
        create_summary_table(spark, edges, "key int, src bigint, dst bigint"), ["key"]
    )
    assert sorted(
        (key, *sorted(vertices)) for key, *vertices in triangles_df.collect()
    ) == sorted(
        (key, *vertices)
        for key, graph in enumerate(edge_lists)
        for vertices in brute_force.triangles(graph)
    )


def test_search_preserves_edge_labels(spark, odd_dir, tight_limits):
    edges_df = simple_edges(load_table(spark, odd_dir, "graph_edges"))
    actual = find_triangles(
        edges_df.selectExpr("*", "u ^ v AS tag"), label="tag"
    ).collect()
    assert len(actual) == len(brute_force.triangles(rows(edges_df)))
    assert all([ab, ac, bc] == [a ^ b, a ^ c, b ^ c] for a, b, c, ab, ac, bc in actual)


def test_hub_with_smallest_id_avoids_quadratic_work(spark):
    n = 300_000
    wheel_df = spark.range(1, n + 1).selectExpr(
        f"stack(2, 0L, id, id, id % {n} + 1) AS (src, dst)"
    )
    assert rows(triangles.triangle_count(wheel_df)) == [(n,)]


@pytest.mark.parametrize("by", [[], ["half"]])
def test_adjacency_lists_are_shuffled_once(spark, sample_dir, by):
    edges_df = load_table(spark, sample_dir, "graph_edges").selectExpr(
        "*", "nullif(src & 1, 2) half"
    )
    plan = get_executed_plan(triangles.triangle_count(edges_df, by))
    assert plan.count("partial_collect_set") == 1
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan


def test_handles_duplicates_self_loops_and_nulls(spark):
    edges_df = create_edges_df(
        spark, [(1, 2), (2, 1), (1, 2), (2, 3), (3, 1), (3, 3), (None, 9)]
    )
    assert rows(edge_profile(edges_df)) == [(6, 1, 1, 3, 3, 2)]
    assert rows(simple_edges(simple_edges(edges_df))) == [(1, 2), (1, 3), (2, 3)]
    assert rows(triangles.triangle_count(edges_df)) == [(1,)]


def test_counts_and_estimates_for_k6_colored_by_parity(spark):
    edges_df = create_edges_df(spark, K6)
    assert rows(coloring.triangles_per_color(edges_df, 2, PARITY)) == [(0, 1), (1, 1)]
    assert rows(estimates.triangle_estimate_median(edges_df, 2, [PARITY])) == [(8,)]
    counts_by_triple = [(0, 0, 0, 1), (0, 0, 1, 9), (0, 1, 1, 9), (1, 1, 1, 1)]
    assert (
        rows(coloring.triangles_per_color_triple(edges_df, 2, PARITY))
        == counts_by_triple
    )
    assert rows(split_edges(edges_df, 2, 42).groupBy("part").count().drop("part")) == [
        (6,),
        (9,),
    ]
    assert rows(estimates.triangle_estimate_by_partition(edges_df, 2, 42)) == [(12,)]


@pytest.mark.parametrize("colors", [1, 3, 7])
def test_color_triple_subgraphs_can_be_searched_independently(spark, odd_dir, colors):
    edges_df = load_table(spark, odd_dir, "graph_edges")
    hash_fn = LinearHash(5003, 77)
    replicated = rows(coloring.replicate_by_color_triple(edges_df, colors, hash_fn))
    counts_by_triple = rows(
        coloring.triangles_per_color_triple(edges_df, colors, hash_fn)
    )
    for *triple, count in counts_by_triple:
        subgraph_triangles = brute_force.triangles(
            [row[3:] for row in replicated if list(row[:3]) == triple]
        )
        color_triples = [
            sorted((5003 * x + 77) % 8191 % colors for x in vertices)
            for vertices in subgraph_triangles
        ]
        assert color_triples.count(triple) == count
    all_triangles = brute_force.triangles([row[3:] for row in replicated])
    assert sum(row[3] for row in counts_by_triple) == len(all_triangles)


def test_estimates_are_exact_with_single_color_or_partition(spark):
    report_df = estimates.compare_triangle_estimators(
        create_edges_df(spark, K6), 1, draw_hashes(2, 5), 5
    )
    assert rows(report_df) == [(15, 1, 2, 20, 20)]


def test_empty_run_counts_as_zero_and_even_length_median_rounds_down(spark):
    runs_df = estimates.triangle_estimate_by_color(
        create_edges_df(spark, clique([0, 3, 6])), 3, [PARITY, LinearHash(4096, 0)]
    )
    assert rows(runs_df) == [(0, 9, 9), (1, 0, 4)]


@pytest.mark.parametrize(
    "colors, runs, mode", [(0, 1, "exact"), (2, 0, "exact"), (2, 1, "quick")]
)
def test_report_rejects_invalid_options(spark, colors, runs, mode):
    with pytest.raises(ValueError):
        estimates.triangle_report(
            create_edges_df(spark, K6), colors, [PARITY] * runs, mode
        )


def test_seeded_estimate_is_within_four_standard_deviations(spark, sample_dir):
    support = brute_force.edge_support(
        read_table_rows(sample_dir, "graph_edges", "src", "dst")
    )
    exact_count = sum(support.values()) // 3
    n_edge_sharing_pairs = sum(math.comb(count, 2) for count in support.values())
    n_simple, estimate = triangle_estimates.triangle_estimate_seeded(
        spark, sample_dir
    ).first()
    assert n_simple == len(support) and estimate % 16 == 0
    assert abs(estimate - exact_count) <= 4 * math.sqrt(
        15 * exact_count + 6 * n_edge_sharing_pairs
    )


def test_wide_hashes_are_unbiased_when_linear_hashes_collide(spark):
    edges_df = create_edges_df(spark, clique(range(0, 60 * 8191, 8191)))
    exact_count = math.comb(60, 3)
    (linear_estimates,) = estimates.color_estimates(
        edges_df, 4, draw_hashes(2, 1, prime=8191)
    ).first()
    (wide_estimates,) = estimates.color_estimates(
        edges_df, 4, draw_hashes(25, 1)
    ).first()
    assert linear_estimates == [16 * exact_count] * 2
    assert statistics.mean(wide_estimates) == pytest.approx(exact_count, rel=0.1)


@pytest.mark.parametrize("read_bytes", ["300", "1g"])
def test_estimate_as_stored_counts_per_file_regardless_of_partition_size(
    spark, tmp_path, read_bytes
):
    edges = clique(range(70))
    random.Random(1).shuffle(edges)
    splits = [edges[start::16] for start in range(16)]
    for split_id, split in enumerate(splits):
        table = pa.table(list(np.transpose(split)), ["src", "dst"])
        pq.write_table(table, tmp_path / f"{split_id}.parquet", row_group_size=80)
    n_local_triangles = sum(len(brute_force.triangles(split)) for split in splits)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": read_bytes}):
        result_df = triangle_estimate_as_stored(spark.read.parquet(str(tmp_path)))
        assert rows(result_df) == [
            (len(edges), 16, n_local_triangles, 256 * n_local_triangles)
        ]


def test_estimate_as_stored_is_exact_for_one_split(spark, odd_dir):
    exact_count = len(
        brute_force.triangles(read_table_rows(odd_dir, "graph_edges", "src", "dst"))
    )
    result = triangle_estimates.triangle_estimate_as_stored(spark, odd_dir).first()
    assert (result.n_splits, result.estimate) == (1, exact_count)


@pytest.mark.parametrize(
    "sizes", [[30, 25, 20, 12, 9, 8] + [5] * 40 + [2] * 150, [10] * 40]
)
def test_mixed_size_and_overlapping_baskets_match_brute_force(
    spark, tight_limits, sizes
):
    rng = random.Random(3)
    baskets = [rng.choices(range(-40, 40), k=size) for size in sizes]
    basket_rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs = [(x, y) for basket in baskets for x, y in clique(basket) if x != y]
    expected_triangles = brute_force.triangles(pairs)
    n_monochrome = sum(
        len({x % 8191 % 2 for x in vertices}) == 1 for vertices in expected_triangles
    )
    baskets_df = create_summary_table(spark, basket_rows, "cart int, article bigint")
    assert rows(basket_triangles(baskets_df, "cart", "article", 2, [PARITY])) == [
        (
            len(pairs),
            len(brute_force.normalize_edges(pairs)),
            len(expected_triangles),
            4 * n_monochrome,
        )
    ]


def test_large_basket_is_counted_without_enumerating_pairs(spark):
    n = 3_000_000
    baskets_df = spark.range(n).selectExpr("0 AS cart", "id AS article")
    n_pairs = math.comb(n, 2)
    n_triples = math.comb(n, 3)
    assert rows(basket_triangles(baskets_df, "cart", "article", 1, [PARITY])) == [
        (n_pairs, n_pairs, n_triples, n_triples)
    ]
