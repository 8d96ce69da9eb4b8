from tests.helpers import create_edges_df, rows
from trisketch.operators.triangle_search import find_hubs
from trisketch.operators.truss import _assign_blocks
from trisketch.sources.scratch import materialize


def test_each_block_is_assigned_to_its_own_partition(spark):
    disjoint_triangles_df = spark.range(0, 1200, 3, 4).selectExpr(
        "id AS a", "id + 1 AS b", "id + 2 AS c"
    )
    assigned_df = _assign_blocks(
        materialize(disjoint_triangles_df),
        find_hubs(create_edges_df(spark, [(0, 1)])),
        5,
    )
    block_partitions = rows(assigned_df.selectExpr("block", "spark_partition_id()"))
    assert len(block_partitions) == 400
    assert set(block_partitions) == {(block, block) for block in range(5)}
