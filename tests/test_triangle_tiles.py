import random
from math import comb

import pytest

from tests import brute_force
from tests.helpers import create_edges_df, rows
from tests.shuffles import BYTES, shuffled
from trisketch.functions.hashing import LinearHash
from trisketch.operators.baskets import basket_triangles
from trisketch.operators.triangle_search import find_triangles


def test_wedges_within_baskets_are_not_shuffled(spark):
    baskets_df = spark.range(480).selectExpr("id div 120 AS cart", "id AS article")
    counts_df, shuffle_bytes = shuffled(
        BYTES,
        lambda: basket_triangles(baskets_df, "cart", "article", 1, [LinearHash(1, 0)]),
    )
    n_pairs = 4 * comb(120, 2)
    n_triples = 4 * comb(120, 3)
    assert rows(counts_df) == [(n_pairs, n_pairs, n_triples, n_triples)]
    assert shuffle_bytes < 8 * n_triples


@pytest.mark.parametrize("colors", [1, 2, 8])
def test_color_partitioned_search_finds_each_triangle_once(spark, tight_limits, colors):
    edges = random.Random(2).choices(brute_force.clique(range(-45, 45)), k=6000) + [
        (None, 1)
    ]
    actual = find_triangles(create_edges_df(spark, edges), colors=colors).collect()
    assert sorted(tuple(sorted(vertices)) for vertices in actual) == sorted(
        brute_force.triangles(edges)
    )
