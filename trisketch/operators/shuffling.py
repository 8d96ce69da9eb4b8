"""Random permutations that depend only on the seed and row values, not on the physical layout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.operators.edges import get_endpoint_columns
from trisketch.operators.ordering import with_position_presorted
from trisketch.operators.skew import repeat_rows


def sort_randomly(
    df: DataFrame, id_cols: Sequence[str], seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Sort by ``by``, then randomly within each group. ``id_cols`` must uniquely identify rows."""
    sort_cols = [*by, "_draw", *id_cols]
    hashed = df.withColumn("_draw", F.xxhash64(F.lit(seed), *id_cols))
    return (
        hashed.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("_draw")
    )


def with_random_position(df: DataFrame, seed: int) -> DataFrame:
    """Add a random ``position`` to rows that have no unique key.

    Duplicate rows are counted and numbered so that each copy is positioned independently.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    numbered = repeat_rows(row_counts, "_copies", "_copy").drop("_copies")
    return with_position_presorted(
        sort_randomly(numbered, numbered.columns, seed)
    ).drop("_copy")


def shuffle_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(src, dst, position)`` with a random position for each edge.

    Rows with a null endpoint are dropped; duplicates and self-loops are kept.
    """
    return with_random_position(
        edges.select(*get_endpoint_columns(edges)).dropna(), seed
    )
