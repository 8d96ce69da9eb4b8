import random
from os.path import commonprefix

from tests.helpers import read_table_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)
from trisketch.llm import jobs
from trisketch.llm.line_runs import remove_repeated_lines, repeated_line_runs
from trisketch.llm.suffix_array import longest_repeats, rank_suffixes, suffix_array
from trisketch.sources.tables import create_summary_table


def random_sequences(spark):
    """Return a DataFrame of symbols and a mapping from each slot to its suffix."""
    rng = random.Random(5)
    sequences = [
        rng.choices(range(3), [5, 2, 1], k=rng.randint(1, 12)) for _ in range(40)
    ]
    sequences += [[0] * 15, [0, 1] * 6, sequences[3]]
    rows, suffixes = [], {}
    for seq_id, sequence in enumerate(sequences):
        for pos, symbol in enumerate(sequence):
            rows.append(
                (100 * seq_id + pos, len(sequence) - pos, len(sequence), symbol)
            )
            suffixes[100 * seq_id + pos] = sequence[pos:]
    schema = "slot bigint, remaining bigint, length bigint, symbol bigint"
    return create_summary_table(spark, rows, schema), suffixes


def brute_force_dedup_lines(rows, min_chars=20):
    """Remove every run of lines that has at least ``min_chars`` characters and also occurs earlier."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        for start, (first, _) in enumerate(non_blank):
            run_hash, n_chars = None, 0
            for last, line in non_blank[start:]:
                run_hash = hash((run_hash, line))
                n_chars = n_chars + len(line)
                if run_hash in seen and n_chars >= min_chars:
                    removed.update(range(first, last + 1))
                seen.add(run_hash)
        result[doc_id] = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
    return result


def test_suffix_array_is_sorted_with_correct_lcp(spark):
    symbols_df, suffixes = random_sequences(spark)
    ranked_df = rank_suffixes(symbols_df).rows
    entries = (
        suffix_array(ranked_df.dropDuplicates(["ranks"]), ranked_df)
        .sort("position")
        .collect()
    )
    sorted_suffixes = sorted(map(list, set(map(tuple, suffixes.values()))))
    assert [suffixes[entry.slot] for entry in entries] == sorted_suffixes
    expected_lcp = [
        len(commonprefix(pair)) for pair in zip([[], *sorted_suffixes], sorted_suffixes)
    ]
    assert [entry.lcp for entry in entries] == expected_lcp


def test_longest_repeats_across_many_blocks(spark, tight_limits):
    symbols_df, suffixes = random_sequences(spark)
    repeats = {row.slot: row for row in longest_repeats(symbols_df).collect()}
    for slot, suffix in suffixes.items():
        lcp_by_slot = {
            i: len(commonprefix([suffix, suffixes[i]])) for i in suffixes if i < slot
        }
        if max_lcp := max(lcp_by_slot.values(), default=0):
            assert repeats[slot].length == max_lcp == lcp_by_slot[repeats[slot].source]
        else:
            assert slot not in repeats


def test_runs_are_maximal_and_reference_their_source(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\n\n c \r\nd\ny\na"), (3, "x\nb\nz")]
    runs_df = repeated_line_runs(documents(spark, rows), min_lines=2, min_chars=1)
    assert sorted(runs_df.collect()) == [(2, 1, 4, 3, 1, 1), (3, 0, 1, 2, 2, 0)]


def test_edge_case_rows_and_high_frequency_line(spark, tight_limits):
    footer = "Subscribe to our newsletter"
    long_line = "word " * 100_000
    rows = [(i, f"Yes.\nStory {i}\n{footer}") for i in range(10, 70)]
    rows += [
        (1, ""),
        (2, "\n \n"),
        (3, long_line),
        (4, f"new\n{long_line}\n"),
        (5, long_line),
    ]
    rows += [(6, "ten chars.\nten again.\nend"), (7, "ten chars.\n\nten again.\nother")]
    edge_cases = [
        (8, None),
        (None, "A line without any id"),
        *[(9, "One row that is there twice")] * 2,
    ]
    result = remove_repeated_lines(
        add_conflicting_columns(documents(spark, rows + edge_cases))
    ).collect()
    assert len(result) == len(rows + edge_cases)
    assert {row.doc_id: row.text for row in result} == brute_force_dedup_lines(
        rows
    ) | dict(edge_cases)
    removed_counts = {row.doc_id: row.n_removed_lines for row in result if row.runs}
    assert removed_counts == {4: 1, 5: 1, 7: 3} | dict.fromkeys(range(11, 70), 1)
    assert_conflicting_columns_preserved(result)


def test_removes_short_phrases_shared_by_many_documents(spark):
    rows = [
        (i, f"Read more\nStory {i}\nYes.\nEnd {i}\nHome\n\nAbout") for i in range(20)
    ]
    rows += [(i, f"Story {i}\nI see.\nEnd {i}\nI see.") for i in range(20, 39)]
    rows += [
        rows[-1],
        (40, "Oh\nRead more\nfirst"),
        (41, "Oh\nRead more\nsecond\nHome"),
    ]
    result = (
        remove_repeated_lines(documents(spark, rows)).select("doc_id", "text").collect()
    )
    cleaned = {i: f"Story {i}\nYes.\nEnd {i}" for i in range(1, 20)}
    assert dict(result) == dict(rows) | cleaned | {40: "Oh\nfirst", 41: "second\nHome"}


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_sample_corpus(spark, sample_dir):
    result_df = jobs.without_repeated_lines(spark, sample_dir).select("doc_id", "text")
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert dict(result_df.collect()) == brute_force_dedup_lines(rows) != dict(rows)
