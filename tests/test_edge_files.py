"""Tests for reading, validating, writing and shuffling edge files. Bad lines are synthetic."""

import gzip
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from tests import odd_tables
from tests.helpers import (
    configured,
    create_edges_df,
    rows,
    read_table_rows,
    read_part_lines,
)
from tests.odd_tables import EDGE_CASE_IDS
from trisketch.errors import MalformedEdgeFile
from trisketch.operators.datasets import load_edge_datasets
from trisketch.operators.shuffling import shuffle_edges
from trisketch.plans import edge_files as jobs
from trisketch.plans import edge_tables
from trisketch.sources.edge_files import read_edges, write_edges
from trisketch.sources.tables import load_table
from trisketch.stores.edge_archive import EdgeArchive
from trisketch.stores.text_datasets import read_datasets, write_datasets


def test_round_trip_preserves_direction_duplicates_and_self_loops(spark, tmp_path):
    edges = [*zip(EDGE_CASE_IDS, reversed(EDGE_CASE_IDS)), (1, 2), (1, 2), (3, 3)]
    write_edges(create_edges_df(spark, [*edges, (None, 1)]), str(tmp_path / "out"))
    loaded_df = read_edges(spark, str(tmp_path / "out"))
    assert loaded_df.dtypes == [("src", "bigint"), ("dst", "bigint")]
    assert rows(loaded_df) == sorted(edges)


def test_write_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "precious").write_text("1,2\n")
    with pytest.raises(AnalysisException):
        write_edges(create_edges_df(spark, [(3, 4)]), str(tmp_path))
    assert (tmp_path / "precious").read_text() == "1,2\n"


def test_reads_gzip_files_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "edges.txt.gz").write_bytes(gzip.compress(b"1,2\r\n2,3"))
    assert rows(read_edges(spark, str(tmp_path / "*.gz"))) == [(1, 2), (2, 3)]


def test_missing_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_edges(spark, str(tmp_path / "absent"))


def test_reports_first_malformed_line_across_input_splits(spark, tmp_path):
    lines = [f"{i},{i + 1}" for i in range(2000)]
    lines[1233], lines[1900] = "12;34", ""
    (tmp_path / "edges.txt").write_text("\n".join(lines))
    message = r"edges.txt, line 1234: short: '12;34' \(bad lines in all: 2\)"
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        with pytest.raises(MalformedEdgeFile, match=message):
            read_edges(spark, str(tmp_path / "edges.txt"))


def test_rejected_datasets_are_logged_with_malformed_line(
    spark, odd_dir, tmp_path, caplog
):
    write_datasets(
        load_table(spark, odd_dir, "edge_lines"), str(tmp_path / "files"), "line_id"
    )
    load_edge_datasets(read_datasets(spark, str(tmp_path / "files")))
    junk_message, blank_message = (record.getMessage() for record in caplog.records)
    assert "'junk'" in junk_message and "line 1: not_integer: 'src,dst'" in junk_message
    assert "'one blank'" in blank_message and "line 51: blank" in blank_message


def write_archive(data_dir, files):
    """Write the lines of the given files to an ``edge_lines`` table in random order."""
    lines = [(name, line) for name, content in files.items() for line in content]
    records = [(3 * index, *line) for index, line in enumerate(lines)]
    random.Random(0).shuffle(records)
    data_dir.mkdir()
    return odd_tables.write(data_dir, {"edge_lines": records})


@pytest.mark.parametrize(
    "job",
    [
        jobs.read_edges,
        jobs.compare_triangle_estimators,
        jobs.triangle_report_approx,
        jobs.triangle_report_exact,
    ],
)
def test_reports_first_malformed_line_of_each_rejected_file(
    spark, tmp_path, caplog, job
):
    files = {
        f"bad {n}": ["1,2"] * n + [f"first {n}", "3,4", "second"] for n in range(25)
    }
    files |= {
        "long": ["1,2"] * 2000 + ["x" * 5000] + ["5,6"] * 500 + [""],
        "good": ["1,2"],
    }
    data_dir = write_archive(tmp_path / "tables", files)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        job(spark, data_dir, str(tmp_path / "refusals"))
    expected = [(f"bad {n}", 2, n + 1, "short", f"first {n}") for n in range(25)]
    expected.append(("long", 2, 2001, "short", "x" * 5000))
    assert rows(spark.read.parquet(str(tmp_path / "refusals"))) == sorted(expected)
    for name, _, line_no, reason, line in expected:
        assert f"{name!r}, line {line_no}: {reason}: {line!r}" in caplog.text


def test_reingestion_replaces_only_changed_files(spark, tmp_path):
    bom_line = "\N{BYTE ORDER MARK}1,2"
    store_path = str(tmp_path / "store")
    files = {
        "a": ["1,2", "+02, 1", "2,3,x"],
        "b": ["4,4"],
        "c": ["7,8", bom_line],
        "d": [bom_line],
    }
    expected = [
        ("a", True, 3, 0, None, None, 2, 3),
        ("b", True, 1, 0, None, None, 0, 0),
        ("c", False, 2, 1, 2, bom_line, None, None),
        ("d", False, 1, 1, 1, bom_line, None, None),
    ]
    initial_dir = write_archive(tmp_path / "first", files)
    assert rows(jobs.ingest_edge_files(spark, initial_dir, store_path)) == expected
    stored_files = set((tmp_path / "store").rglob("*"))
    assert rows(jobs.ingest_edge_files(spark, initial_dir, store_path)) == expected
    assert set((tmp_path / "store").rglob("*")) == stored_files
    assert rows(EdgeArchive(spark, store_path).graphs()) == [("a", 1, 2), ("a", 2, 3)]

    updated_dir = write_archive(
        tmp_path / "second", {"a": ["1,2", f"~{bom_line}"], "c": ["8,7"]}
    )
    expected[0] = ("a", False, 2, 1, 2, f"~{bom_line}", None, None)
    expected[2] = ("c", True, 1, 0, None, None, 1, 2)
    assert rows(jobs.ingest_edge_files(spark, updated_dir, store_path)) == expected
    assert rows(EdgeArchive(spark, store_path).graphs()) == [("c", 7, 8)]


def test_malformed_lines_are_quarantined(spark, odd_dir, tmp_path):
    result = rows(
        jobs.validate_edge_files(spark, odd_dir, str(tmp_path / "quarantine"))
    )
    assert result and rows(spark.read.parquet(str(tmp_path / "quarantine"))) == result


def assert_uncorrelated(values, positions):
    correlation = pd.Series(values).rank().corr(pd.Series(positions))
    assert abs(correlation) <= 5 / np.sqrt(len(values))


def test_shuffled_edges_are_a_random_permutation(spark, odd_dir):
    shuffled = rows(edge_tables.shuffle_edges(spark, odd_dir))
    edges = [
        edge
        for edge in read_table_rows(odd_dir, "graph_edges", "src", "dst")
        if None not in edge
    ]
    src, dst, positions = zip(*shuffled)
    assert list(zip(src, dst)) == sorted(edges)
    assert sorted(positions) == list(range(1, len(edges) + 1))
    assert_uncorrelated(src, positions)
    assert_uncorrelated(dst, positions)
    duplicate_positions = [position for *edge, position in shuffled if edge == [7, 0]]
    assert max(duplicate_positions) - min(duplicate_positions) > 0.8 * len(edges)


def test_shuffled_edges_depend_on_seed_not_partitioning(spark, odd_dir, tight_limits):
    edges_df = load_table(spark, odd_dir, "graph_edges")
    expected = rows(shuffle_edges(edges_df, seed=1))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert rows(shuffle_edges(edges_df.repartition(5), seed=1)) == expected
    assert rows(shuffle_edges(edges_df, seed=2)) != expected


def test_shuffled_files_are_written_in_position_order(spark, odd_dir, tmp_path):
    output_dir = tmp_path / "shuffled"
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        shuffled = rows(jobs.shuffle_edge_files(spark, odd_dir, str(output_dir)))
    original = sorted(
        read_table_rows(odd_dir, "edge_lines", "line_id", "dataset", "line")
    )
    assert [row[:3] for row in shuffled] == original
    lines_by_partition = {
        child.name: read_part_lines(child) for child in output_dir.glob("name=*")
    }
    name_mapping = dict(rows(spark.read.parquet(f"{output_dir}/_names/part-*")))
    datasets = {row[1] for row in original}
    for dataset in datasets:
        expected_lines = sorted(
            (row[3], row[2]) for row in shuffled if row[1] == dataset
        )
        name = name_mapping.get(dataset, f"{dataset}.txt")
        assert (
            list(enumerate(lines_by_partition.pop(f"name={name}"), 1)) == expected_lines
        )
    assert not lines_by_partition
    assert {
        row.dataset for row in read_datasets(spark, str(output_dir)).collect()
    } == datasets

    big_positions = [row[3] for row in shuffled if row[1] == "big"]
    assert len(list((output_dir / "name=big.txt").glob("part-*"))) > 1
    assert_uncorrelated(range(len(big_positions)), big_positions)
    assert rows(jobs.shuffle_edge_files(spark, odd_dir)) == shuffled
