"""Hierarchical heavy hitters (Cormode et al., 2003): the narrowest ranges meeting a frequency threshold.

A level-``k`` block contains the items that share all but their lowest ``k`` bits. Counts are first
aggregated at every eighth level. A block can meet the threshold only if its ancestors do, so the
intermediate levels are counted only within the few frequent coarse blocks.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.errors import require_positive
from trisketch.operators.frequency import item_frequencies
from trisketch.operators.skew import lookup_join
from trisketch.sources.scratch import materialize

_STRIDE = 8
_COARSEST = 64 - _STRIDE


def heavy_intervals(items: DataFrame, one_in: int, by: str) -> DataFrame:
    """Return ``(by, lo, hi, n_in_range, n_own)`` for each group's heavy blocks.

    A block is heavy if its discounted count ``n_own``, which excludes occurrences in heavy
    descendants, is at least ``1 / one_in`` of the group total.
    """
    require_positive(one_in=one_in)
    leaves = item_frequencies(items, by=[by]).selectExpr(
        by, "0 level", "item block", "freq"
    )
    coarse_blocks = materialize(_roll_up_blocks(leaves, by, range(0, 64, _STRIDE))).rows
    top_blocks = coarse_blocks.filter(f"level = {_COARSEST}")
    totals = materialize(top_blocks.groupBy(by).agg(F.sum("freq").alias("total")))

    def filter_frequent(blocks: DataFrame) -> DataFrame:
        with_totals = lookup_join(blocks, totals.rows, [by], table_rows=totals.count)
        return with_totals.filter(f"{one_in} * freq >= total")

    child_blocks = lookup_join(
        coarse_blocks.withColumn("parent", F.shiftright("block", _STRIDE)),
        filter_frequent(coarse_blocks).selectExpr(
            by, f"level - {_STRIDE} AS level", "block AS parent"
        ),
        [by, "level", "parent"],
        "semi",
        table_rows=totals.count * one_in * 64 // _STRIDE,
    )
    candidates = filter_frequent(
        _roll_up_blocks(
            top_blocks.unionByName(child_blocks.drop("parent")), by, range(_STRIDE)
        )
    )

    def add_discounted_counts(group: pa.Table) -> pa.Table:
        """Compute ``n_own`` bottom-up. A group has at most ``one_in`` frequent blocks per level."""
        group = group.sort_by("level")
        covered_counts, discounted_counts = Counter(), []
        for row in group.to_pylist():
            n_covered = covered_counts[row["level"], row["block"]]
            discounted_counts.append(row["freq"] - n_covered)
            is_heavy = one_in * discounted_counts[-1] >= row["total"]
            covered_counts[row["level"] + 1, row["block"] >> 1] += (
                row["freq"] if is_heavy else n_covered
            )
        return group.append_column("n_own", pa.array(discounted_counts, pa.int64()))

    schema = f"{candidates.schema.toDDL()}, n_own bigint"
    discounted_blocks = candidates.groupBy(by).applyInArrow(
        add_discounted_counts, schema
    )
    return discounted_blocks.filter(f"{one_in} * n_own >= total").selectExpr(
        by,
        "shiftleft(block, level) AS lo",
        "shiftleft(block, level) | ~shiftleft(-1L, level) AS hi",
        "freq AS n_in_range",
        "n_own",
    )


def _roll_up_blocks(blocks: DataFrame, by: str, level_offsets: range) -> DataFrame:
    """Roll up block counts to the ancestor at each offset in ``level_offsets``."""
    return (
        blocks.withColumn("step", F.explode(F.lit(list(level_offsets))))
        .groupBy(
            by,
            F.expr("level + step AS level"),
            F.expr("bigint(block) >> step AS block"),
        )
        .agg(F.sum("freq").alias("freq"))
    )
