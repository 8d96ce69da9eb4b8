"""Test cores, trusses, communities and link prediction against brute force and held-out labels."""

import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.brute_force import clique, path
from tests.helpers import (
    LOW_LIMITS_CONF,
    configured,
    create_edges_df,
    rows,
    read_table_rows,
)
from trisketch.operators.components import connected_components
from trisketch.operators.cores import two_core_edges
from trisketch.operators.link_model import link_prediction
from trisketch.operators.neighborhoods import mean_clustering_estimate
from trisketch.operators.truss import k_truss, truss_numbers
from trisketch.operators.truss_block import converge_block
from trisketch.plans import triangle_estimates
from trisketch.settings import LIST_LENGTH, TASK_ROWS
from trisketch.sources.scratch import materialize
from trisketch.sources.tables import load_table


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def graph(request, spark):
    """Yield a data directory and its edges; ``odd_dir`` runs with the large-data plans."""
    data_dir = request.getfixturevalue(request.param)
    with configured(spark, LOW_LIMITS_CONF if request.param == "odd_dir" else {}):
        yield data_dir, read_table_rows(data_dir, "graph_edges", "src", "dst")


def collect_edge_values(df):
    result = rows(df)
    assert len({row[:2] for row in result}) == len(result)
    return {(u, v): value for u, v, value in result}


def test_two_core_removes_deep_trees_but_keeps_bridges_and_cycles(spark):
    core = clique([0, 1, 2]) + path(range(2, 80)) + clique([79, 80, 81])
    core += path([*range(100, 160), 100])
    trees = path([40, *range(1000, 4000)]) + path([2000, *range(5000, 5500)])
    trees += path(range(-900, -100))
    assert rows(two_core_edges(create_edges_df(spark, core + trees))) == sorted(
        brute_force.normalize_edges(core)
    )


def test_connected_components_of_long_paths(spark):
    edges_df = create_edges_df(spark, path(range(5000)) + path(range(-300, -1)))
    components_df = connected_components(edges_df).rows
    assert rows(components_df.groupBy("component").count().drop("component")) == [
        (299,),
        (5000,),
    ]


def test_k_truss_handles_long_peeling_cascade(spark, monkeypatch):
    # Every non-boundary edge of a triangulated cylinder has support 2, so peeling converges slowly.
    def vertex_id(ring, offset):
        return 4 * ring + offset % 4

    cylinder = [
        (vertex_id(ring, offset), neighbor)
        for ring in range(60)
        for offset in range(4)
        for neighbor in (
            vertex_id(ring, offset + 1),
            vertex_id(ring + 1, offset),
            vertex_id(ring + 1, offset + 1),
        )
    ]
    cliques = clique(range(-4, 0))
    cliques += [
        edge
        for start in range(1000, 1200, 4)
        for edge in clique(range(start, start + 4))
    ]
    row_counts = []

    def materialize_spy(df, **metrics):
        materialized = materialize(df, **metrics)
        row_counts.extend([materialized.count] * ("pass" in df.columns))
        return materialized

    monkeypatch.setattr("trisketch.operators.truss.materialize", materialize_spy)
    assert collect_edge_values(
        k_truss(create_edges_df(spark, cylinder + cliques), 4)
    ) == dict.fromkeys(cliques, 2)
    assert row_counts[-1] < len(brute_force.triangles(cliques))


def test_trusses_of_random_graphs_partitioned_into_many_blocks(spark):
    rng = random.Random(11)
    edges = [
        edge
        for start in range(0, 400, 20)
        for edge in rng.sample(clique(range(start, start + 22)), rng.randrange(40, 150))
    ]
    with configured(spark, {LIST_LENGTH: "2", TASK_ROWS: "200"}):
        assert collect_edge_values(
            truss_numbers(create_edges_df(spark, edges))
        ) == brute_force.truss_numbers(edges)
        assert collect_edge_values(
            k_truss(create_edges_df(spark, edges), 6)
        ) == brute_force.k_truss(edges, 6)


def test_truss_numbers_are_not_capped(spark):
    edges = clique(range(140))
    assert collect_edge_values(
        truss_numbers(create_edges_df(spark, edges))
    ) == dict.fromkeys(edges, 140)


def test_two_truss_keeps_all_edges(spark):
    edges = clique(range(3)) + [(2, 3)]
    assert collect_edge_values(
        k_truss(create_edges_df(spark, edges), 2)
    ) == brute_force.edge_support(edges)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.sets(st.sampled_from(clique(range(11))), min_size=31))
def test_single_block_converges_to_fixed_point(edges):
    triangles_pdf = pd.DataFrame(
        sorted(brute_force.triangles(edges)), columns=["a", "b", "c"]
    )
    empty_shared_pdf = pd.DataFrame(columns=["u", "v", "level", "total"], dtype="int64")
    converged_pdf = converge_block(
        triangles_pdf.assign(level=99), empty_shared_pdf, lowest=1
    )
    expected = brute_force.truss_numbers(edges)
    assert list(converged_pdf["level"] + 2) == [
        min(expected[edge] for edge in clique(tri))
        for tri in triangles_pdf.itertuples(index=False)
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_mean_clustering_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    n, exact = brute_force.mean_clustering(
        read_table_rows(data_dir, "graph_edges", "src", "dst")
    )
    result_df = triangle_estimates.mean_clustering_estimate(spark, data_dir)
    assert rows(result_df) == [(n, pytest.approx(exact, abs=0.01))]


def test_mean_clustering_is_deterministic_with_fewer_samples_than_vertices(
    spark, medium_dir
):
    n, exact = brute_force.mean_clustering(
        read_table_rows(medium_dir, "graph_edges", "src", "dst")
    )
    edges_df = load_table(spark, medium_dir, "graph_edges")
    first, second = (
        rows(mean_clustering_estimate(df, seed=3, error=0.05))
        for df in (
            edges_df,
            edges_df.selectExpr("dst AS src", "src AS dst").repartition(5),
        )
    )
    assert first == second == [(n, pytest.approx(exact, abs=0.05))]


def test_mean_clustering_of_star_does_not_sample_per_neighbor(spark):
    star_df = spark.range(1, 300_000).selectExpr("0L AS src", "id AS dst")
    assert rows(mean_clustering_estimate(star_df, seed=1)) == [(1, 0.0)]


def area_under_curve(scores, labels):
    ranks, positives = scores.rank(), labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_link_scores_ignore_direction_and_held_out_labels(spark, odd_dir):
    edges_df, pairs_df = (
        load_table(spark, odd_dir, name) for name in ("graph_edges", "vertex_pairs")
    )
    flipped_df = pairs_df.repartition(3).selectExpr(
        "pair_id",
        "dst AS src",
        "src AS dst",
        "held_out",
        "linked <> held_out AS linked",
    )
    scores = rows(link_prediction(edges_df, pairs_df))
    assert rows(link_prediction(edges_df, flipped_df)) == scores

    adjacency = brute_force.build_adjacency(
        read_table_rows(odd_dir, "graph_edges", "src", "dst")
    )
    assert [row[:2] for row in scores] == [
        (pair_id, len(adjacency[src] & adjacency[dst]) if src != dst else 0)
        for pair_id, src, dst, _, held_out in rows(pairs_df)
        if held_out
    ]


@pytest.mark.parametrize(
    "label, score", [("true", 1.0), ("false", 0.0), ("boolean(NULL)", 0.5)]
)
def test_link_scores_with_single_class_or_null_labels(spark, odd_dir, label, score):
    edges_df = create_edges_df(spark, random.Random(1).sample(clique(range(9)), 20))
    pairs_df = load_table(spark, odd_dir, "vertex_pairs")
    scored_df = link_prediction(
        edges_df, pairs_df.selectExpr("* EXCEPT (linked)", f"{label} AS linked")
    )
    assert {row.score for row in scored_df.collect()} == {score}
