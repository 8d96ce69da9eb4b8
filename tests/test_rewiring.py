from hashlib import md5

from tests import brute_force
from tests.helpers import configured, create_edges_df, rows
from tests.shuffles import ROWS, shuffled
from trisketch.operators.motifs import rewire_edges
from trisketch.settings import TASK_ROWS


def test_stubs_are_shuffled_once_and_paired_across_buckets(spark):
    edges = brute_force.path(range(-1000, 1001))
    stubs = edges + [(y, x) for x, y in edges]
    expected = []
    for run in range(3):
        sorted_stubs = sorted(
            (md5(f"42,{run},{x},{y}".encode()).hexdigest(), x) for x, y in stubs
        )
        endpoints = [x for _, x in sorted_stubs]
        expected += [
            (run, *edge)
            for edge in brute_force.normalize_edges(
                zip(endpoints[::2], endpoints[1::2])
            )
        ]
    with configured(spark, {TASK_ROWS: "300"}):
        rewired_df, n_shuffle_rows = shuffled(
            ROWS, lambda: rewire_edges(create_edges_df(spark, edges), 3, 42)
        )
    assert rows(rewired_df) == sorted(expected)
    assert n_shuffle_rows < 1.05 * (len(edges) + 3 * len(stubs) + len(expected))
