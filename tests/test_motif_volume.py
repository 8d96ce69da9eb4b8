from math import comb

from tests.helpers import create_edges_df, rows
from tests.shuffles import ROWS, shuffled
from trisketch.operators.motifs import four_vertex_motifs


def test_wedges_are_not_shuffled_individually(spark):
    # Incidence graph of points and non-vertical lines over GF(q): no two wedges share both endpoints.
    q = 31
    coords = [(x, y) for x in range(q) for y in range(q)]
    edges = [
        (x * q + (a * x + b) % q, -1 - a * q - b) for a, b in coords for x in range(q)
    ]
    motifs_df, n_shuffle_rows = shuffled(
        ROWS, lambda: four_vertex_motifs(create_edges_df(spark, edges))
    )
    assert {motif: n for motif, n in rows(motifs_df) if n} == {
        "path": q**3 * (q - 1) ** 2,
        "star": 2 * q * q * comb(q, 3),
    }
    assert n_shuffle_rows < q * q * comb(q, 2)
