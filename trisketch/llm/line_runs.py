"""Line deduplication: remove later occurrences of maximal repeated runs of lines.

Lines are encoded as ids. A unique line cannot be part of a repeat, so unique lines split documents
into sequences of recurring lines, and a suffix array over those sequences finds the repeated runs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trisketch.errors import require_positive
from trisketch.llm.frames import checkpoint, document_key, unnest_rows, left_join_lookup
from trisketch.llm.suffix_array import longest_repeats
from trisketch.operators.skew import lookup_join

_WHITE_SPACE = " \t\x0b\x0c\r"


def repeated_line_runs(
    docs_df: DataFrame, min_lines: int = 1, min_chars: int = 20, min_documents: int = 20
) -> DataFrame:
    """Find the maximal runs of lines that also start at an earlier position.

    Returns ``(doc_id, first_line, last_line, n_lines, source_id, source_line)``, with zero-based
    line numbers. Positions are ordered by ``doc_id``, nulls first, and then by line.

    Lines are trimmed before comparison, and blank lines are skipped. A run is reported if it has at
    least ``min_lines`` lines and ``min_chars`` characters, so short lines count only when several
    repeat together. A run with fewer characters is also reported, as boilerplate, if it contains a
    multi-word line or a pair of consecutive lines shared by at least ``min_documents`` documents.
    """
    return _find_runs(docs_df, min_lines, min_chars, min_documents)[0].select(
        "key.doc_id", "run.*"
    )


def remove_repeated_lines(
    docs_df: DataFrame, min_lines: int = 1, min_chars: int = 20, min_documents: int = 20
) -> DataFrame:
    """Remove the runs found by :func:`repeated_line_runs` from ``text``, keeping every row.

    Adds the ``runs`` and ``n_removed_lines`` columns; the count includes blank lines inside a run.
    The first occurrence of a line is always kept. Text without repeats, including null or empty
    text, is unchanged, and a fully duplicated text becomes empty. Rows with the same id and text
    are treated as one document; different texts with the same id are ordered by hash.
    """
    runs_df, n_runs = _find_runs(docs_df, min_lines, min_chars, min_documents)
    runs_by_doc_df = runs_df.groupBy("key").agg(
        F.array_sort(F.collect_list("run")).alias("runs")
    )
    joined_df = left_join_lookup(docs_df, document_key(), runs_by_doc_df, n_runs)
    n_removed_expr = """aggregate(
        transform(runs, (run, i) -> run.last_line + 1
            - greatest(run.first_line, get(runs, i - 1).last_line + 1)),
        0L, (total, lines) -> total + lines)"""
    return unnest_rows(
        joined_df,
        text=F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(
            _remove_runs()
        ),
        n_removed_lines=F.coalesce(F.expr(n_removed_expr), F.lit(0)),
        runs=F.coalesce("runs", F.array()),
    )


def _find_runs(
    docs_df: DataFrame, min_lines: int, min_chars: int, min_documents: int
) -> tuple[DataFrame, int]:
    """Return the repeated runs as a ``(key, run)`` DataFrame, along with its row count."""
    require_positive(
        min_lines=min_lines, min_chars=min_chars, min_documents=min_documents
    )
    lines_df = _recurring_lines(docs_df)
    # Repeats from consecutive lines of a run share an end slot; the earliest contains the rest.
    maximal_runs_df = (
        longest_repeats(lines_df)
        .groupBy(F.expr("slot + length - 1 AS end"))
        .agg(F.min("slot").alias("slot"), F.min_by("source", "slot").alias("source"))
    )
    starts_df = lines_df.selectExpr(
        "slot", "key", "line AS first_line", "so_far - chars AS before"
    )
    boilerplate_df = _find_boilerplate_ends(lines_df, min_chars, min_documents)
    ends_df = lines_df.selectExpr("slot AS end", "line AS last_line", "so_far")
    sources_df = lines_df.selectExpr(
        "slot AS source", "key.doc_id AS source_id", "line AS source_line"
    )
    runs = checkpoint(
        maximal_runs_df.withColumn("n_lines", F.expr("int(end - slot + 1)"))
        .join(ends_df, "end")
        .join(starts_df, "slot")
        .join(boilerplate_df, "slot", "left")
        .filter(f"n_lines >= {min_lines}")
        .filter(f"so_far - before >= {min_chars} OR boilerplate_end <= end")
        .transform(
            lambda df: lookup_join(
                df, sources_df, ["source"], table_rows=lines_df.count()
            )
        )
        .selectExpr(
            "key",
            "struct(first_line, last_line, n_lines, source_id, source_line) AS run",
        )
    )
    return runs.rows, runs.count


def _find_boilerplate_ends(
    lines_df: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    """Return ``(slot, boilerplate_end)``: the earliest end slot at which a short run starting at
    ``slot`` contains a phrase shared by at least ``min_documents`` documents."""
    single_lines_df = lines_df.filter(
        f"several_words AND chars < {min_chars}"
    ).selectExpr("key", "slot", "slot AS end", "symbol", "-1L AS next_symbol")
    line_pairs_df = lines_df.filter(f"chars + next.chars < {min_chars}").selectExpr(
        "key", "slot", "slot + 1 AS end", "symbol", "next.symbol AS next_symbol"
    )
    phrases_df = single_lines_df.union(line_pairs_df)
    phrase_keys = ["symbol", "next_symbol"]
    frequent = checkpoint(
        phrases_df.groupBy(*phrase_keys)
        .agg(F.count_distinct("key").alias("n_documents"))
        .filter(f"n_documents >= {min_documents}")
    )
    return (
        lookup_join(
            phrases_df, frequent.rows, phrase_keys, "semi", table_rows=frequent.count
        )
        .selectExpr(f"explode(sequence(slot - {min_chars - 1}, slot)) AS slot", "end")
        .groupBy("slot")
        .agg(F.min("end").alias("boilerplate_end"))
    )


def _recurring_lines(docs_df: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, encoded as :mod:`suffix_array` symbols.

    Each row includes the document ``key``, ``line`` number, length in ``chars`` and a
    ``several_words`` flag, plus the cumulative character count (``so_far``) and ``next`` line
    within its sequence.
    """
    numbered_lines = F.transform(
        F.split("text", "\n"),
        lambda text, line_number: F.struct(
            line_number.alias("line"), F.btrim(text, F.lit(_WHITE_SPACE)).alias("text")
        ),
    )
    non_blank_lines = F.filter(numbered_lines, lambda entry: entry["text"] != "")
    lines = checkpoint(
        docs_df.select(document_key().alias("key"), "text")
        .select("key", F.posexplode(non_blank_lines).alias("place", "entry"))
        .selectExpr(
            "key",
            "place",
            "entry.line",
            "length(entry.text) AS chars",
            r"entry.text RLIKE r'\s' AS several_words",
            "xxhash64(entry.text) AS id_high",
            "xxhash64(1, entry.text) AS id_low",
        )
    )
    symbols = checkpoint(
        lines.rows.groupBy("id_high", "id_low")
        .count()
        .filter("count > 1")
        .select("id_high", "id_low", F.monotonically_increasing_id().alias("symbol"))
    )
    doc_window = Window.partitionBy("key").orderBy("place")
    seq_window = Window.partitionBy("key", "sequence")
    recurring = checkpoint(
        lookup_join(
            lines.rows, symbols.rows, ["id_high", "id_low"], table_rows=symbols.count
        )
        .select("key", "place", "line", "chars", "several_words", "symbol")
        .repartitionByRange("key")
        .distinct()
        .withColumn("sequence", F.col("place") - F.row_number().over(doc_window))
        .withColumns(
            {
                "length": F.count("*").over(seq_window),
                "remaining": (
                    F.max("place").over(seq_window) - F.col("place") + 1
                ).cast("long"),
                "so_far": F.sum("chars").over(seq_window.orderBy("place")),
                "next": F.lead(F.struct("symbol", "chars")).over(
                    seq_window.orderBy("place")
                ),
            }
        )
        .sortWithinPartitions("key", "place")
        .withColumn("slot", F.monotonically_increasing_id())
    )
    lines.release()
    symbols.release()
    return recurring.rows


def _remove_runs() -> Column:
    """Rebuild the text from the lines outside the sorted ``runs``, splitting it only once."""
    return F.expr(
        r"""transform(array(split(row.text, '\n')), lines -> array_join(flatten(zip_with(
            array_prepend(transform(runs, run -> run.last_line + 1), 0),
            array_append(transform(runs, run -> run.first_line), size(lines)),
            (start, stop) -> slice(lines, start + 1, greatest(stop - start, 0)))), '\n'))[0]"""
    )
