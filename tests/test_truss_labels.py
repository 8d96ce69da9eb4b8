from itertools import combinations

from tests.helpers import configured, create_edges_df, rows
from tests.shuffles import ROWS, shuffled
from trisketch.operators.triangle_search import find_hubs
from trisketch.operators.truss import _neighborhood_labels
from trisketch.settings import BROADCAST_ROWS
from trisketch.sources.tables import create_summary_table


def test_label_propagation_does_not_shuffle_triangles(spark):
    triangles = [
        vertices
        for start in (0, 100)
        for vertices in combinations(range(start, start + 30), 3)
    ]
    triangles_df = create_summary_table(
        spark, triangles, "a bigint, b bigint, c bigint"
    )
    hubs = find_hubs(create_edges_df(spark, [(0, 1)]))
    with configured(spark, {BROADCAST_ROWS: "0"}):
        labels, n_shuffled_rows = shuffled(
            ROWS, lambda: _neighborhood_labels(triangles_df, hubs)
        )
    assert rows(labels.rows.groupBy("label").count().drop("label")) == [(30,), (30,)]
    assert n_shuffled_rows < len(triangles)
