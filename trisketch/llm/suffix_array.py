"""Repeat detection with a distributed suffix array built by prefix doubling (Manber and Myers, 1993).

The input holds multiple sequences, with one row per symbol: ``(slot, remaining, length, symbol)``.
A slot is a globally ordered offset, consecutive within a sequence. ``remaining`` is the number of
symbols from a slot to the end of its sequence, and ``length`` is the length of the whole sequence.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trisketch import settings
from trisketch.llm.frames import checkpoint
from trisketch.operators.ordering import with_position
from trisketch.operators.skew import lookup_join
from trisketch.sources.scratch import MaterializedTable

# Number of suffix array blocks whose unresolved entries are merged for the next pass.
_FAN_IN = 64
_RESOLVED_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("position", "slot", "lcp", "source")]
)


def longest_repeats(symbols: DataFrame) -> DataFrame:
    """Return ``(slot, length, source)`` for each slot that starts a previously seen substring:
    the length of the longest such substring and the slot of an earlier occurrence."""
    suffixes = rank_suffixes(symbols)
    distinct = checkpoint(
        suffixes.rows.groupBy("ranks", "remaining").agg(F.min("slot").alias("slot"))
    )
    key_exprs = ["remaining", "element_at(ranks, -1) AS last_rank"]
    duplicates = lookup_join(
        suffixes.rows.selectExpr("slot", *key_exprs),
        distinct.rows.selectExpr("slot AS source", *key_exprs),
        ["remaining", "last_rank"],
        table_rows=distinct.count,
    ).filter("slot > source")
    factors = _longest_previous_factors(
        suffix_array(distinct.rows, suffixes.rows), distinct.count
    )
    return duplicates.selectExpr("slot", "remaining AS length", "source").union(factors)


def rank_suffixes(symbols: DataFrame) -> MaterializedTable:
    """Return ``(slot, remaining, ranks)``; ``ranks[k]`` ranks the suffix's first ``2**k`` symbols.

    The last rank covers the whole suffix, so sorting the rank arrays sorts the suffixes. Each
    iteration sorts only the distinct rank pairs, regardless of their frequency, and a sequence is
    finished as soon as a single rank covers it.
    """
    df = symbols.selectExpr(
        "slot", "remaining", "length", "symbol rank", "array(symbol) ranks"
    )
    sequence_window = Window.partitionBy(F.expr("slot + remaining")).orderBy("slot")
    states, span = {}, 1
    while True:
        state = states[span] = checkpoint(
            df.withColumn("next", F.lead("rank", span, -1).over(sequence_window)),
            unfinished=F.count_if(F.col("length") > span),
        )
        if not state.metrics["unfinished"]:
            break
        active = state.rows.filter(f"length > {span}")
        pairs = active.select("rank", "next").distinct().orderBy("rank", "next")
        new_ranks = checkpoint(
            pairs.withColumn("doubled", F.monotonically_increasing_id())
        )
        df = lookup_join(
            active, new_ranks.rows, ["rank", "next"], table_rows=new_ranks.count
        ).selectExpr(
            "slot",
            "remaining",
            "length",
            "doubled AS rank",
            f"if(remaining > {span}, array_append(ranks, doubled), ranks) AS ranks",
        )
        span *= 2
    finished = [
        state.rows.filter(f"length <= {span}") for span, state in states.items()
    ]
    suffixes = checkpoint(
        reduce(DataFrame.union, finished).select("slot", "remaining", "ranks")
    )
    for state in states.values():
        state.release()
    return suffixes


def suffix_array(distinct_suffixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Sort ``distinct_suffixes`` and return ``(position, slot, lcp)``. Positions start at 1, and
    ``lcp`` is the length of the longest common prefix (LCP) with the preceding suffix.

    Two suffixes with ``k`` matching ranks share ``2**(k - 1)`` symbols. The comparison skips those
    and looks up the next ranks in ``suffixes``, so each iteration resolves one more bit of the LCP.
    """
    ordered = with_position(distinct_suffixes, ["ranks"])
    previous = ordered.selectExpr(
        "position + 1 position",
        "slot other",
        "ranks other_ranks",
        "remaining other_remaining",
    )
    pairs = ordered.join(previous, "position", "left").withColumn("lcp", F.expr("0L"))
    match_count_sql = (
        "size(filter(zip_with(ranks, other_ranks, (a, b) -> a = b), same -> same))"
    )
    resolved = []
    while True:
        compared = checkpoint(
            pairs.withColumn("agreeing", F.expr(match_count_sql))
            .withColumn(
                "skip", F.expr("if(agreeing > 0, shiftleft(1L, agreeing - 1), 0L)")
            )
            .withColumn(
                "open", F.expr("skip > 0 AND skip < least(remaining, other_remaining)")
            )
            .selectExpr("position", "slot", "other", "lcp + skip AS lcp", "open"),
            open=F.count_if("open"),
        )
        resolved.append(
            compared.rows.filter("NOT open").select("position", "slot", "lcp")
        )
        if not compared.metrics["open"]:
            return reduce(DataFrame.union, resolved)
        left = suffixes.selectExpr("slot here", "ranks", "remaining")
        right = suffixes.selectExpr(
            "slot there", "ranks other_ranks", "remaining other_remaining"
        )
        pairs = (
            compared.rows.filter("open")
            .join(left, F.expr("here = slot + lcp"))
            .join(right, F.expr("there = other + lcp"))
        )


def _longest_previous_factors(entries: DataFrame, n_entries: int) -> DataFrame:
    """Return ``(slot, lcp, source)``: each suffix's longest common prefix with any earlier suffix.

    Blocks of the suffix array resolve their LCP intervals in parallel. The few entries whose
    interval crosses a block boundary are carried over into progressively larger blocks.
    """
    block_size, resolved = settings.max_task_rows(entries.sparkSession), []

    def resolve_block(block: pa.Table) -> pa.Table:
        return _traverse_lcp_intervals(block, is_whole=block_size >= n_entries)

    while True:
        blocks = entries.groupBy(F.expr(f"(position - 1) div {block_size}"))
        df = checkpoint(
            blocks.applyInArrow(
                resolve_block, "position long, slot long, lcp long, source long"
            )
        ).rows
        resolved.append(df.filter("source IS NOT NULL").select("slot", "lcp", "source"))
        if block_size >= n_entries:
            return reduce(DataFrame.union, resolved)
        entries, block_size = df.filter("source IS NULL"), block_size * _FAN_IN


def _traverse_lcp_intervals(block: pa.Table, is_whole: bool) -> pa.Table:
    """Traverse the LCP intervals bottom-up with a stack (Crochemore, Ilie and Smyth, 2008).

    An entry shares its deepest interval with the neighbor that has the longer common prefix. If that
    neighbor starts earlier, it is the entry's source and represents it in all enclosing intervals.
    """
    block = block.sort_by("position")
    entries = list(
        zip(*(block[name].to_pylist() for name in ("position", "slot", "lcp")))
    )
    resolved, stack = [], []
    for position, slot, lcp in entries + [(0, 0, 0)] * is_whole:
        while stack:
            top_position, top_slot, top_lcp = stack[-1]
            if lcp >= top_lcp and slot < top_slot:
                source = slot
            elif top_lcp >= lcp and len(stack) > 1 and stack[-2][1] < top_slot:
                source = stack[-2][1]
            elif lcp or top_lcp:
                break
            if depth := max(lcp, top_lcp):
                resolved.append((top_position, top_slot, depth, source))
            lcp = min(lcp, top_lcp)
            stack.pop()
        stack.append((position, slot, lcp))
    rows = resolved + [(*entry, None) for entry in stack]
    return pa.table(list(map(list, zip(*rows))), schema=_RESOLVED_SCHEMA)
